"""Handed-off readings in the forms that other systems load: nested documents and monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.functions.hours import hour_text
from agrolake.operators.readings import HANDOFF_MEASURES, latest_export
from agrolake.plans.readings_jobs import latest_by_day, readings
from agrolake.session import run_dir
from agrolake.sources.handoff import monthly_csv_read, monthly_csv_write

DOCUMENT_SCHEMA = ("sensor_id string, day date, readings array<struct<timestamp: string, "
                   + ", ".join(f"{m}: double" for m in HANDOFF_MEASURES) + ">>")


def sensor_documents(rows: DataFrame) -> DataFrame:
    """One document per sensor and day, with the latest value of each hour in order.

    Exports are combined per hour first, so a document gathers the hours of one day only.
    """
    entry = F.struct(hour_text(F.col("hour")).alias("timestamp"), *HANDOFF_MEASURES)
    return (latest_by_day(rows).filter(F.col("hour").isNotNull())
            .groupBy("sensor_id", "day").agg(F.sort_array(F.collect_list(entry)).alias("readings")))


def sensor_documents_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a document per sensor and day as JSON text, one per line, for a document database.

    The documents are built from all exports and replace those of an earlier run, so a
    sensor's day never has two.  Null measures are written as null.
    """
    path = out_dir or run_dir(spark, "sensor_documents")
    (sensor_documents(readings(spark, tables_dir)).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))
    return spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(path)


def sensor_monthly_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand off the latest readings with one folder per sensor and one CSV file per month.

    Replaces earlier output, and returns the rows of all files as read back.
    """
    path = out_dir or run_dir(spark, "sensor_months")
    current = latest_export(readings(spark, tables_dir)).filter(F.col("hour").isNotNull())
    monthly_csv_write(current.withColumn("timestamp", hour_text(F.col("hour"))), path)
    month = F.trunc(F.to_date(F.substring("timestamp", 1, 10)), "month")
    return monthly_csv_read(spark, path).select("sensor_id", month.alias("month"), "timestamp", *HANDOFF_MEASURES)
