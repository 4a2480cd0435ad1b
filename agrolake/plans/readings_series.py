"""Jobs that read each sensor's hours as a series: humid spells, warmth over the year, versions of
a value over time, and gaps filled from neighbours.

Exports are combined to one row per sensor hour before a series is put in order, so even a
sensor that is exported all the time has no more rows to order than its hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.operators.neighbours import day_filler
from agrolake.operators.payload import READING_MEASURES
from agrolake.operators.places import KM_NEARBY, in_cube, in_cubes_within, sound_coordinates
from agrolake.operators.readings import handoff_rows, latest
from agrolake.plans.readings_jobs import readings
from agrolake.session import run_dir
from agrolake.sources.staging import staged
from agrolake.sources.tables import read_table

def latest_measures(rows: DataFrame, measures: Sequence[str] = READING_MEASURES) -> DataFrame:
    """Latest handed-off ``measures`` of each sensor hour, with its ``day``; unreadable hours are left out."""
    named = handoff_rows(rows).filter(F.col("hour").isNotNull()).withColumn("day", F.to_date("hour"))
    return latest(named, ["sensor_id", "day", "hour"], ["exported_at", "source_file"], measures)


def humid_spells(hours: DataFrame, min_humidity: float = 70, min_hours: int = 6) -> DataFrame:
    """Longest runs of consecutive hours with at least ``min_humidity`` percent, if they last ``min_hours``.

    An absent hour or one without humidity ends a run.  Hours of one run share the hour that
    is left when each steps back by its rank.
    """
    humid = hours.filter(F.col("air_humidity") >= min_humidity)
    rank = F.row_number().over(Window.partitionBy("sensor_id").orderBy("hour"))
    return (humid.withColumn("_rank", rank).withColumn("_run", F.expr("hour - make_dt_interval(0, _rank)"))
            .groupBy("sensor_id", "_run")
            .agg(F.min("hour").alias("spell_start"), F.max("hour").alias("spell_end"), F.count("*").alias("n_hours"),
                 F.avg("air_temperature").alias("mean_air_temperature"))
            .filter(F.col("n_hours") >= min_hours).drop("_run"))


def infection_periods(spark: SparkSession, tables_dir: str, min_humidity: float = 70, min_hours: int = 6) -> DataFrame:
    """Long humid spells at each sensor, in which leaf diseases spread."""
    return humid_spells(latest_measures(readings(spark, tables_dir), ("air_humidity", "air_temperature")),
                        min_humidity, min_hours)


def heat_sums(hours: DataFrame, base_temperature: float = 10) -> DataFrame:
    """Degree days of each sensor and day, and their sum since the start of the year.

    A day counts the mean of its lowest and highest temperature above ``base_temperature``.
    Hours are combined to days first, so a sum runs over 366 rows at most.
    """
    above = (F.min("air_temperature") + F.max("air_temperature")) / 2 - base_temperature
    days = (hours.filter(F.col("air_temperature").isNotNull()).groupBy("sensor_id", "day")
            .agg(F.round(F.greatest(above, F.lit(0.0)), 2).alias("degree_days")))
    so_far = Window.partitionBy("sensor_id", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("sensor_id", "day", "degree_days", F.round(F.sum("degree_days").over(so_far), 2).alias("heat_sum"),
                       F.count("*").over(so_far).alias("n_days"))


def growing_degree_days(spark: SparkSession, tables_dir: str, base_temperature: float = 10) -> DataFrame:
    """Warmth that each site has gathered over the year, day by day."""
    return heat_sums(latest_measures(readings(spark, tables_dir), ("air_temperature",)), base_temperature)


def history_versions(rows: DataFrame) -> DataFrame:
    """Each version of a sensor hour's measures, with the time from which and until which it was current.

    A version lasts while exports repeat its values; values that return after others are a
    new one.  ``valid_to`` is null for the version that still holds.
    """
    exports = latest(handoff_rows(rows).filter(F.col("hour").isNotNull()), ["sensor_id", "hour", "exported_at"],
                     ["source_file"], READING_MEASURES)
    in_time = Window.partitionBy("sensor_id", "hour").orderBy("exported_at")
    values = F.struct(*READING_MEASURES)
    changes = exports.withColumn("_before", F.lag(values).over(in_time)).filter(~F.col("_before").eqNullSafe(values))
    return changes.select("sensor_id", "hour", F.col("exported_at").alias("valid_from"),
                          F.lead("exported_at").over(in_time).alias("valid_to"), *READING_MEASURES)


def readings_as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The readings as they stood at ``moment``, from a table of versions."""
    return (versions.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
            .drop("valid_from", "valid_to"))


def sensor_history_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each sensor hour to a new table, a folder per month of the hours.

    ``readings_as_of`` rebuilds from it what an earlier analysis or training set has seen.
    ``out_dir`` must not exist yet.
    """
    path = out_dir or run_dir(spark, "history_versions")
    versions = history_versions(readings(spark, tables_dir))
    (versions.withColumn("month", F.trunc("hour", "month")).hint("rebalance", F.col("month"))
     .write.partitionBy("month").parquet(path))
    return spark.read.parquet(path).select(*versions.columns)


def fill_from_neighbours(hours: DataFrame, sites: DataFrame, km: float = KM_NEARBY) -> DataFrame:
    """Each sensor's series from its first to its last hour, with missing measures taken from the
    nearest other sensor within ``km`` that has them; ``n_filled`` counts them.

    ``hours`` hold one row per sensor hour.  At equal distance the smaller sensor_id gives.
    Filled values never fill others.  Sensors without sound coordinates neither give nor take.

    Readings meet by day and area, and each missing measure looks for the nearest there, so
    neither many sensors close together nor long gaps multiply the rows that are exchanged.
    """
    sites = sites.filter(sound_coordinates()).select("sensor_id", "latitude", "longitude")
    area = ["_x", "_y", "_z", "day"]
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    stretches = (hours.withColumn("_last", F.greatest(F.coalesce(following - hour, "hour"), "hour"))
                 .withColumn("day", F.explode(F.sequence(F.to_date("hour"), F.to_date("_last"), F.expr("INTERVAL 1 DAY"))))
                 .join(in_cube(sites, km), "sensor_id", "left").withColumnRenamed("hour", "_read"))
    known = (hours.filter(F.coalesce(*READING_MEASURES).isNotNull()).withColumn("day", F.to_date("hour"))
             .join(in_cubes_within(sites, km), "sensor_id"))
    known = known.select(*[F.col(c).alias(c) for c in known.columns])  # both sides have the columns of ``hours``
    schema = "sensor_id string, hour timestamp_ntz, " + "".join(f"{m} double, " for m in READING_MEASURES) + "n_filled int"
    return stretches.groupBy(*area).cogroup(known.groupBy(*area)).applyInArrow(day_filler(READING_MEASURES, km), schema)


def neighbour_gap_fill(spark: SparkSession, tables_dir: str, km: float = KM_NEARBY) -> DataFrame:
    """Unbroken hourly series of each sensor, completed from the nearest sites that have a measure."""
    hours = staged(latest_measures(readings(spark, tables_dir)).drop("day"), "latest_hours")
    return fill_from_neighbours(hours, read_table(spark, tables_dir, "field_sites"), km)
