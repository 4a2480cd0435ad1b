"""Both collection jobs in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolake.operators import catalog as cat
from agrolake.plans.catalog_jobs import write_catalog
from agrolake.plans.weather_jobs import responses, run_sensor_ingest
from agrolake.session import run_dir
from agrolake.sources.tables import read_table


def collection_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand off the sensor readings and the image catalog, and report the rows of each.

    Rows are counted while they are written, and the report is kept beside the outputs.
    A job that finds nothing reports 0.
    """
    base = out_dir or run_dir(spark, "collection")
    sensors = run_sensor_ingest(spark, responses(spark, tables_dir), f"{base}/sensor")
    images = write_catalog(cat.image_catalog(read_table(spark, tables_dir, "image_files")), f"{base}/image_catalog.csv")
    counts = [("sensor_data", sensors.n_readings), ("image_catalog", images.n_images)]
    spark.createDataFrame(counts, "dataset string, n_rows bigint").coalesce(1).write.mode("overwrite").parquet(f"{base}/counts")
    return spark.read.parquet(f"{base}/counts")
