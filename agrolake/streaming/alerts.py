"""Alerts for sensors that fall silent, kept from a stream of handoff rows.

What is remembered of a sensor is not its reports but the periods in which it reported
without a long break.  A late report is a period of no length that joins, extends or splits
the silences around it, so the alerts depend only on which rows have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions.hours import trim_ws
from agrolake.session import path_exists
from agrolake.streaming._tables import start

SILENT_DAYS = 7
PERIODS = "sensor_id string, first_report timestamp_ntz, last_report timestamp_ntz"


def reports(rows: DataFrame) -> DataFrame:
    """Handoff rows as reporting periods: one of no length for each sensor and export time."""
    at = F.col("exported_at")
    return rows.select(trim_ws(F.col("sensor_id")).alias("sensor_id"), at.alias("first_report"), at.alias("last_report")).distinct()


def joined_periods(periods: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Periods of a sensor with at most ``silent_days`` between them become one."""
    in_time = Window.partitionBy("sensor_id").orderBy("first_report", "last_report")
    reached = F.max("last_report").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.coalesce(F.col("first_report") > F.col("_reached") + F.make_dt_interval(F.lit(silent_days)), F.lit(True))
    return (periods.withColumn("_reached", reached).withColumn("_period", F.sum(breaks.cast("int")).over(in_time))
            .groupBy("sensor_id", "_period").agg(F.min("first_report").alias("first_report"), F.max("last_report").alias("last_report"))
            .drop("_period"))


def silences(periods: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """One row per silence: after each period but the newest of a sensor, and after that one too once
    any sensor has reported more than ``silent_days`` later.  ``resumed_at`` is null while it lasts."""
    newest = periods.agg(F.max("last_report")).scalar()
    alert_at = F.col("last_report") + F.make_dt_interval(F.lit(silent_days))
    resumed = F.lead("first_report").over(Window.partitionBy("sensor_id").orderBy("first_report"))
    return (periods.select("sensor_id", "last_report", alert_at.alias("alert_at"), resumed.alias("resumed_at"))
            .filter(F.col("resumed_at").isNotNull() | (F.col("alert_at") < newest)))


def silent_sensor_stream(rows: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                         silent_days: int = SILENT_DAYS):
    """Start a stream that keeps the reporting periods of all sensors and raises alerts.

    Each batch writes the periods anew, to ``table_path``/periods/<batch>, from those of the batch
    before.  A batch that is repeated after a stop therefore starts from the same ones.
    Silences that it brings to light, mostly while they last, go to ``table_path``/raised,
    each once.  ``read_silences`` gives all of them as they stand.
    """
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, now = (f"{table_path}/periods/{n}" for n in (batch_id - 1, batch_id))
        known = spark.read.schema(PERIODS).parquet(before) if batch_id else spark.createDataFrame([], PERIODS)
        if not path_exists(spark, now):
            written.append(now)
        joined_periods(known.unionByName(reports(batch)), silent_days).write.mode("overwrite").parquet(now)
        found = silences(spark.read.schema(PERIODS).parquet(now), silent_days)
        (found.join(silences(known, silent_days), ["sensor_id", "last_report"], "left_anti")
         .write.mode("overwrite").parquet(f"{table_path}/raised/batch={batch_id}"))
        for old in [p for p in written if p not in (before, now)]:  # no later batch starts from these
            _files(spark, old).delete(_path(spark, old), True)
            written.remove(old)
    return start(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def read_silences(spark: SparkSession, table_path: str, silent_days: int = SILENT_DAYS) -> DataFrame:
    """All silences after the last whole batch of the stream that writes to ``table_path``."""
    root = f"{table_path}/periods"
    batches = [int(f.getPath().getName()) for f in _files(spark, root).listStatus(_path(spark, root))]
    last = max(n for n in batches if path_exists(spark, f"{root}/{n}/_SUCCESS"))
    return silences(spark.read.schema(PERIODS).parquet(f"{root}/{last}"), silent_days)


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
