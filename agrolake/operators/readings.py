"""Hourly readings: projection to the sensor table, the soil pH placeholder,
normalisation of handoff rows and latest-value selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions import keyed_draw
from agrolake.functions.hours import hour_text, parse_hour, trim_ws
from agrolake.operators.payload import READING_MEASURES

SENSOR_TABLE_COLUMNS = ("timestamp", "sensor_id", *READING_MEASURES, "soil_ph")
HANDOFF_MEASURES = (*READING_MEASURES, "soil_ph")

# Range of the synthetic soil pH placeholder.
PH_LOW, PH_HIGH = 6.0, 7.0


def soil_ph(sensor_id: Column, hour_key: Column, seed: int = keyed_draw.DEFAULT_SEED,
            low: float = PH_LOW, high: float = PH_HIGH) -> Column:
    """Synthetic soil pH placeholder for a sensor hour, uniform in [low, high] with
    two decimals.  It is not a measurement; it depends only on the sensor, the
    hour text and the seed, so reruns and overlapping files agree on it."""
    u = keyed_draw.unit_draw(keyed_draw.draw_key("ph", seed, sensor_id, hour_key))
    return keyed_draw.uniform_2dp(u, low, high)


def ph_fill(readings: DataFrame, seed: int = keyed_draw.DEFAULT_SEED, sensor_col: str = "sensor_id",
            time_col: str = "timestamp", low: float = PH_LOW, high: float = PH_HIGH) -> DataFrame:
    """Adds the ``soil_ph`` placeholder keyed by sensor and time text."""
    return readings.withColumn("soil_ph", soil_ph(F.col(sensor_col), F.col(time_col), seed, low, high))


def sensor_project(hours: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sensor-table column order (timestamp, sensor_id, four measures, soil_ph) after ``extra``."""
    return hours.select(*extra, *SENSOR_TABLE_COLUMNS)


def handoff_rows(readings: DataFrame) -> DataFrame:
    """Handoff rows with ``sensor_id`` trimmed and ``hour`` parsed from either text form."""
    return (readings
            .withColumn("sensor_id", trim_ws(F.col("sensor_id")))
            .withColumn("hour", parse_hour(F.col("timestamp"))))


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
           values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest in ``order``.

    Written as ``max(struct(order..., values...))``, an aggregate that combines
    on the map side before the shuffle, so neither repeated rows nor a hot key
    reach the reducer whole.  A value that is also in ``order`` is packed once.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed_as = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v) for v in values if v not in packed_as])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{packed_as.get(v, v)}").alias(v) for v in values]))


def latest_export(readings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Current value per (sensor_id, hour): the row of the latest export file,
    ties broken by the larger file path; nulls of the winner are kept."""
    rows = handoff_rows(readings)
    return latest(rows, ["sensor_id", "hour", *extra_keys], ["exported_at", "source_file"],
                  [*HANDOFF_MEASURES, "source_file", "exported_at"])


def ph_for_hour(sensor_id: Column, hour: Column, seed: int = keyed_draw.DEFAULT_SEED) -> Column:
    """Placeholder pH keyed by the canonical text of a parsed hour."""
    return soil_ph(sensor_id, hour_text(hour), seed)
