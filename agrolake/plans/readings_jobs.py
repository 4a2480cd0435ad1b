"""Jobs over the handed-off readings (``sensor_readings``), alone or reconciled
with the API responses.

Handoff rows are normalised the same way everywhere: the sensor id is trimmed,
the hour is read from either text form, and full copies of a row count once.
Exports overlap, so most jobs first take the *latest* value of each sensor
hour (the row of the latest export, ties to the larger file path), computed as
a map-side-combinable ``max(struct(...))`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions import keyed_draw
from agrolake.operators import payload as pl
from agrolake.operators.readings import (HANDOFF_MEASURES, handoff_rows, latest, latest_export,
                                         ph_for_hour)
from agrolake.functions.hours import parse_hour
from agrolake.plans.weather_jobs import api_candidates, responses
from agrolake.session import run_dir
from agrolake.sources.day_tables import upsert_days
from agrolake.sources.tables import read_table

LATEST_COLUMNS = ("sensor_id", "hour", *HANDOFF_MEASURES, "source_file", "exported_at")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def export_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current reading per (sensor, hour) from overlapping exports; the latest export wins."""
    return latest_export(readings(spark, tables_dir)).select(*LATEST_COLUMNS)


def daily_summary(latest_rows: DataFrame) -> DataFrame:
    """Per (sensor_id, day) statistics over latest hourly values, nulls ignored."""
    return (latest_rows.groupBy("sensor_id", "day")
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.min("air_temperature").alias("min_air_temperature"),
                 F.max("air_temperature").alias("max_air_temperature"),
                 F.avg("air_temperature").alias("mean_air_temperature"),
                 F.avg("air_humidity").alias("mean_air_humidity"),
                 F.min("soil_temperature").alias("min_soil_temperature"),
                 F.max("soil_temperature").alias("max_soil_temperature"),
                 F.avg("soil_moisture").alias("mean_soil_moisture")))


def latest_by_day(rows: DataFrame) -> DataFrame:
    """Latest value per sensor hour, with its ``day``.

    Overlapping exports are combined before the shuffle, so a sensor that is exported
    often sends no more rows than any other.
    """
    rows = handoff_rows(rows).withColumn("day", F.to_date("hour"))
    return latest(rows, ["sensor_id", "day", "hour"], ["exported_at", "source_file"],
                  [*HANDOFF_MEASURES, "source_file", "exported_at"])


def sensor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and calendar day: temperature extremes and means over the latest hourly values."""
    return daily_summary(latest_by_day(readings(spark, tables_dir)))


def sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: span of handed-off hours, hour and file counts, and nulls among latest values."""
    raw = readings(spark, tables_dir)
    cur = latest_export(raw)
    per_hour = (cur.groupBy("sensor_id")
                .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                     F.count(F.lit(1)).alias("n_hours"),
                     *[F.count(F.when(F.col(m).isNull(), 1)).alias(f"null_{m}") for m in pl.READING_MEASURES]))
    files = (handoff_rows(raw).select("sensor_id", "source_file").distinct()
             .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_files")))
    return (per_hour.join(files, "sensor_id")
            .select("sensor_id", "first_hour", "last_hour", "n_hours", "n_files",
                    *[f"null_{m}" for m in pl.READING_MEASURES]))


def hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours inside each sensor's handed-off hourly series.

    Hours are reduced to distinct (sensor, hour) pairs first (a combinable
    aggregate), so the per-sensor ordering below holds at most one row per hour
    of the covered span, whatever the number of files or copies.
    """
    present = handoff_rows(readings(spark, tables_dir)).select("sensor_id", "hour").distinct()
    nxt = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    steps = present.withColumn("next_hour", nxt).filter(F.col("next_hour").isNotNull())
    diff_h = F.expr("cast(cast(next_hour - hour as interval hour) as bigint)")
    return (steps.withColumn("d", diff_h).filter(F.col("d") > 1)
            .select("sensor_id",
                    (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("next_hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    (F.col("d") - 1).alias("n_missing")))


# Declared ranges of handoff columns, bounds included; nulls are not out of range.
VALUE_RANGES = {"air_humidity": (0.0, 100.0), "soil_moisture": (0.0, 1.0), "soil_ph": (6.0, 7.0)}


def range_violations(rows: DataFrame) -> DataFrame:
    """One row per distinct handoff row and column outside its declared range."""
    norm = handoff_rows(rows)
    checks = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                       ((F.col(c) < lo) | (F.col(c) > hi)).alias("bad"))
              for c, (lo, hi) in VALUE_RANGES.items()]
    return (norm.select("sensor_id", "hour", "source_file", F.inline(F.array(*checks)))
            .filter(F.col("bad")).drop("bad").distinct())


def reading_range_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine handed-off readings with values outside their ranges; returns the quarantine table."""
    path = out_dir or run_dir(spark, "reading_quarantine") + "/quarantine"
    range_violations(readings(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_export_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose rows were loaded more than once."""
    raw = readings(spark, tables_dir)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("source_file")
            .agg(F.min(F.regexp_replace("sensor_id", r"^\s+|\s+$", "")).alias("sensor_id"),
                 F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .filter(F.col("n_rows") > F.col("n_distinct")))


def approx_daily_active_sensors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sensors with readings per day (HyperLogLog++, relative error ``rsd``)."""
    rows = handoff_rows(readings(spark, tables_dir).select("sensor_id", "timestamp"))
    return (rows.groupBy(F.to_date("hour").alias("day"))
            .agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("approx_sensors")))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per-sensor 5th, 50th and 95th percentile of latest air temperatures (rank error n/accuracy)."""
    cur = latest_export(readings(spark, tables_dir)).filter(F.col("air_temperature").isNotNull())
    q = F.percentile_approx("air_temperature", [0.05, 0.5, 0.95], accuracy)
    return (cur.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sensor_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def soil_ph_placeholder(spark: SparkSession, tables_dir: str, seed: int = keyed_draw.DEFAULT_SEED) -> DataFrame:
    """A repeatable synthetic soil pH for every handed-off sensor hour (stored values ignored)."""
    hours = handoff_rows(readings(spark, tables_dir).select("sensor_id", "timestamp")) \
        .select("sensor_id", "hour").distinct()
    return hours.withColumn("soil_ph", ph_for_hour(F.col("sensor_id"), F.col("hour"), seed))


def latest_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted API value per (sensor_id, hour): latest fetched_at, then larger
    response_id, then first position."""
    c = (api_candidates(responses(spark, tables_dir))
         .withColumn("hour", parse_hour(F.col("timestamp"))).withColumn("neg_pos", -F.col("pos")))
    return latest(c, ["sensor_id", "hour"], ["fetched_at", "response_id", "neg_pos"],
                  [*pl.READING_MEASURES, "response_id", "fetched_at"])


def handoff_vs_api_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor hours where a latest handed-off measure differs from the latest API value."""
    exp = latest_export(readings(spark, tables_dir)).select(
        "sensor_id", "hour", *[F.col(m).alias(f"e_{m}") for m in pl.READING_MEASURES])
    api = latest_api(spark, tables_dir).select(
        "sensor_id", "hour", *[F.col(m).alias(f"a_{m}") for m in pl.READING_MEASURES])
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"e_{m}").alias("export_value"),
                               F.col(f"a_{m}").alias("api_value")) for m in pl.READING_MEASURES])
    return (exp.join(api, ["sensor_id", "hour"])
            .select("sensor_id", "hour", F.inline(pairs))
            .filter(~F.col("export_value").eqNullSafe(F.col("api_value"))))


MERGED_COLUMNS = ("sensor_id", "hour", *pl.READING_MEASURES, "origin", "as_of")
# What decides between two values of a sensor hour, the most telling first.
HISTORY_ORDER = ("as_of", "is_api", "response_id", "source_file", "neg_pos")


def history_candidates(exports: DataFrame, updates: DataFrame) -> DataFrame:
    """Values for sensor hours from handoff rows and API candidates, with their ``day``.

    The latest stamp (exported_at or fetched_at) is to win; on equal stamps the API,
    then the larger response_id or file path, then the first position.
    """
    h = handoff_rows(exports).select(
        "sensor_id", "hour", *pl.READING_MEASURES, F.col("exported_at").alias("as_of"),
        F.lit(0).alias("is_api"), F.lit(None).cast("bigint").alias("response_id"),
        "source_file", F.lit(0).alias("neg_pos"), F.lit("export").alias("origin"))
    u = updates.select(
        "sensor_id", parse_hour(F.col("timestamp")).alias("hour"), *pl.READING_MEASURES,
        F.col("fetched_at").alias("as_of"), F.lit(1).alias("is_api"), "response_id",
        F.lit(None).cast("string").alias("source_file"), (-F.col("pos")).alias("neg_pos"),
        F.lit("api").alias("origin"))
    return h.unionByName(u).withColumn("day", F.to_date("hour"))


def merge_history(exports: DataFrame, log: DataFrame, table_path: str) -> DataFrame:
    """Upsert handoff rows and logged responses into the history at ``table_path``, which is
    created if missing; returns the whole history.

    Only days that the input touches are read and replaced, so new responses alone cost
    what they bring.  A run that was stopped loses no earlier reading: the next one, over
    whatever input, first finishes what the stopped one had merged.
    """
    # Responses unfold to many times their size.  Dealt out by day first, they are sorted in
    # as many parts as the shuffle has, and not all at once by the task that has read them.
    candidates = history_candidates(exports, api_candidates(log)).repartition("sensor_id", "day")
    upsert_days(candidates, table_path,
                ["sensor_id", "day", "hour"], HISTORY_ORDER, [*pl.READING_MEASURES, "origin", *HISTORY_ORDER])
    return exports.sparkSession.read.parquet(table_path).select(*MERGED_COLUMNS)


def sensor_history_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Keep the most recent value of every sensor hour, from exports or the API, in a table
    keyed by sensor and hour.  A rerun over the same input leaves the same rows."""
    return merge_history(readings(spark, tables_dir), responses(spark, tables_dir),
                         table_path or run_dir(spark, "sensor_history") + "/history")
