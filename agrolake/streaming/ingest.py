"""Sensor ingest from a stream of logged weather responses.

Repeated log rows are dropped on ``response_id`` with streaming state, so a
copy arriving in a later batch is never ingested twice.  Each batch's readings
and failures are written to folders named by the batch id, replaced as a
whole, so a batch replayed after a stop writes the same rows again instead of
adding them twice.  Run with an ``availableNow`` trigger, this is the
restartable batch ingest: stopped at any point, a rerun on the same checkpoint
finishes the handoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolake.plans.weather_jobs import (FAILED_COLUMNS, INGEST_COLUMNS, checked_responses,
                                         failed_responses, ingest_readings)
from agrolake.streaming._tables import start


def ingest_stream(log: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start ingesting; readings go to ``out_dir/readings``, failures to ``out_dir/failed``."""
    deduped = log.dropDuplicates(["response_id"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        chk = checked_responses(batch).persist()
        ingest_readings(chk, dedupe=False).write.mode("overwrite") \
            .parquet(f"{out_dir}/readings/batch={epoch_id}")
        failed_responses(chk).write.mode("overwrite").parquet(f"{out_dir}/failed/batch={epoch_id}")
        chk.unpersist()

    return start(deduped.writeStream.foreachBatch(write), checkpoint, trigger)


def read_ingested(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Readings and failures written so far."""
    return (spark.read.parquet(f"{out_dir}/readings").select(*INGEST_COLUMNS),
            spark.read.parquet(f"{out_dir}/failed").select(*FAILED_COLUMNS))
