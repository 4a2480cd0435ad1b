"""Tables of one row per key, partitioned by ``day``, that are brought up to date a few days at a time."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.operators.readings import latest
from agrolake.session import path_exists


def replace_days(rows: DataFrame, path: str) -> None:
    """Writes ``rows`` over the days they hold; other days stay.

    Spark sizes the files when it writes: small days share a task, large ones are split.
    """
    (rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def merge_days(rows: DataFrame, table_path: str, merged_path: str, keys: Sequence[str], order: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """Merge ``rows`` into a table that keeps the row greatest in ``order`` for each of ``keys``;
    returns the days they touch, whole.

    ``keys`` include ``day``, and ``values`` the columns of ``order``, by which later rows are
    judged.  The merged days are first written to ``merged_path``, a folder of this merge
    alone.  Replacing a day deletes it for a moment; if the job stops there, the same call
    finds the folder complete and writes the days from it, rather than merging with a
    table that has lost them.
    """
    spark = rows.sparkSession
    if not path_exists(spark, f"{merged_path}/_SUCCESS"):
        incoming = latest(rows, keys, order, values)
        if not path_exists(spark, table_path):  # there is no earlier day to lose
            replace_days(incoming, table_path)
            return spark.read.schema(incoming.schema).parquet(table_path)
        incoming = incoming.persist()
        # Dates pick the partitions to read; rows without an hour have a partition too.
        day = F.coalesce(F.col("day").cast("string"), F.lit(""))
        days = [r[0] for r in incoming.select(day).distinct().collect()]
        current = spark.read.schema(incoming.schema).parquet(table_path).filter(day.isin(days))
        latest(current.unionByName(incoming), keys, order, values).write.mode("overwrite").parquet(merged_path)
        incoming.unpersist()
    merged = spark.read.parquet(merged_path)
    replace_days(merged, table_path)
    return merged


def upsert_days(rows: DataFrame, table_path: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> None:
    """Merges ``rows`` into the table (see ``merge_days``), creating it if missing.

    May be stopped at any point and started again with other rows: merged days lie in a
    folder beside the table, and if a run was stopped before all of them were in the table,
    the next one writes them first.
    """
    spark = rows.sparkSession
    beside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path.rstrip("/") + "-merged")
    files = beside.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def finished(path: str) -> None:
        files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_APPLIED")).close()

    for left in [f.getPath().toString() for f in files.listStatus(beside)] if files.exists(beside) else []:
        if path_exists(spark, f"{left}/_SUCCESS") and not path_exists(spark, f"{left}/_APPLIED"):
            replace_days(spark.read.parquet(left), table_path)
            finished(left)
    if not path_exists(spark, table_path):
        return replace_days(latest(rows, keys, order, values), table_path)
    own = f"{beside.toString()}/{uuid.uuid4().hex}"
    merge_days(rows, table_path, own, keys, order, values)
    finished(own)
    files.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own), True)
