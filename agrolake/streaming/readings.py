"""Current-readings table and daily summaries, kept up to date from a stream of
handoff rows.

The current table holds one row per (sensor_id, hour), partitioned by ``day``.
Each micro-batch is reduced to its own latest value per sensor hour, merged
with the current rows of the days it touches, and those day partitions alone
are replaced (dynamic partition overwrite).  A late file older than the current
winner changes nothing, a newer one replaces it, and a replayed batch produces
the same partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.operators.readings import HANDOFF_MEASURES, handoff_rows
from agrolake.plans.readings_jobs import daily_summary
from agrolake.session import path_exists
from agrolake.sources.day_tables import merge_days, replace_days
from agrolake.streaming._tables import start

KEYS = ["sensor_id", "day", "hour"]
ORDER = ["exported_at", "source_file"]
VALUES = [*HANDOFF_MEASURES, "source_file", "exported_at"]
CURRENT_COLUMNS = ("sensor_id", "hour", *HANDOFF_MEASURES, "source_file", "exported_at")


def upsert_latest(batch: DataFrame, table_path: str, merged_path: str) -> DataFrame:
    """Merge one batch of handoff rows into the current table; returns the days it touched,
    whole.  A replayed batch must name the same ``merged_path``."""
    rows = handoff_rows(batch).withColumn("day", F.to_date("hour"))
    return merge_days(rows, table_path, merged_path, KEYS, ORDER, VALUES)


class _MergedDays:
    """Folders of merged days beside a stream's checkpoint, one per batch.

    A folder goes once a later batch has begun, which Spark starts only after it has
    noted the earlier one as done; only folders that this run wrote are removed.
    """

    def __init__(self, checkpoint: str):
        self.root, self.written = checkpoint.rstrip("/") + "-merged", []

    def folder(self, spark: SparkSession, batch_id: int) -> str:
        path = f"{self.root}/{batch_id}"
        for old in [p for p in self.written if p != path]:
            where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
            self.written.remove(old)
        if path not in self.written and not path_exists(spark, path):
            self.written.append(path)
        return path


def latest_readings_stream(rows: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream that upserts every batch of handoff rows into the current table."""
    merged = _MergedDays(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, table_path, merged.folder(batch.sparkSession, batch_id))
    return start(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def daily_summary_stream(rows: DataFrame, table_path: str, summary_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start a stream that keeps the current table and the per-sensor daily summary.

    A batch re-summarises exactly the days it touched, so a newer export revises its
    day and an older one leaves it unchanged.
    """
    merged = _MergedDays(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = upsert_latest(batch, table_path, merged.folder(batch.sparkSession, batch_id))
        replace_days(daily_summary(days), summary_path)
    return start(rows.writeStream.foreachBatch(write), checkpoint, trigger)


def read_current(spark, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CURRENT_COLUMNS)
