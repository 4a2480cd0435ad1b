"""Stored input tables, one parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("field_sites", "weather_responses", "sensor_readings", "image_files")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
