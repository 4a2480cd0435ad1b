"""CSV handoff of the two output tables, and typed read-back.

Writers follow the conventions of a plain pandas ``to_csv``: a header row, no
index, double quotes doubled inside quoted fields, empty fields for nulls and
empty strings, and surrounding spaces kept.  Output is a folder of part files
with no promised row order.  Readers declare the schema, check the header
against it, and never infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_COLUMNS = ("timestamp", "sensor_id", "air_temperature", "air_humidity",
                  "soil_temperature", "soil_moisture", "soil_ph")
CATALOG_COLUMNS = ("filename", "plant_name", "disease_type", "file_path", "dataset_split")

SENSOR_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("air_temperature", T.DoubleType()),
    T.StructField("air_humidity", T.DoubleType()),
    T.StructField("soil_temperature", T.DoubleType()),
    T.StructField("soil_moisture", T.DoubleType()),
    T.StructField("soil_ph", T.DoubleType(), metadata={
        "comment": "synthetic placeholder, not a measurement"}),
])
CATALOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS])

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _plain_number(c: F.Column) -> F.Column:
    """Whole values without '.0' (61 rather than 61.0); other values as Spark prints doubles."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when((c == F.floor(c)) & (F.abs(c) < 1e15), F.floor(c).cast("string"))
            .otherwise(c.cast("string")))


def _write_csv(df: DataFrame, path: str, single_file: bool) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def sensor_csv_write(readings: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the seven sensor columns with a header, replacing earlier output.

    Humidity is printed without '.0' when whole, as the handoff files carry it.
    """
    out = readings.select(
        F.col("timestamp").cast("string").alias("timestamp"),
        "sensor_id", "air_temperature",
        _plain_number(F.col("air_humidity")).alias("air_humidity"),
        "soil_temperature", "soil_moisture", "soil_ph")
    _write_csv(out, path, single_file)


def monthly_csv_write(readings: DataFrame, path: str) -> None:
    """Write the seven sensor columns to one folder per sensor with one file per month below it.

    ``timestamp`` is text that starts with the year and month.  Replaces earlier output.
    Tasks put their files in place themselves, since one process would take long to move
    so many; a run that was stopped leaves some of them, but no _SUCCESS file.
    """
    out = readings.select("timestamp", "sensor_id", "air_temperature", _plain_number(F.col("air_humidity")).alias("air_humidity"),
                          "soil_temperature", "soil_moisture", "soil_ph",
                          F.col("sensor_id").alias("sensor"), F.substring("timestamp", 1, 7).alias("month"))
    (out.repartition("sensor", "month").sortWithinPartitions("sensor", "month", "timestamp")
     .write.mode("overwrite").partitionBy("sensor", "month")
     .options(**_WRITE_OPTIONS, **{"mapreduce.fileoutputcommitter.algorithm.version": "2"}).csv(path))


def monthly_csv_read(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all monthly files, with ``timestamp`` as text."""
    schema = T.StructType([T.StructField("timestamp", T.StringType()), *SENSOR_SCHEMA.fields[1:]])
    # The files hold all columns, so names of folders need not be read as values.
    return spark.read.schema(schema).options(**_READ_OPTIONS, recursiveFileLookup="true").csv(path).select(*SENSOR_COLUMNS)


def catalog_csv_write(catalog: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the five catalog columns with a header, creating parent folders and
    replacing earlier output."""
    _write_csv(catalog.select(*CATALOG_COLUMNS), path, single_file)


def handoff_csv_read(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read a handoff folder back with its declared types.

    ``table`` is ``"sensor"`` or ``"catalog"``.  A file whose header names or
    order differ from the declared columns fails the read.  Catalog values are
    never null, so empty fields come back as ''.
    """
    if table == "sensor":
        schema = SENSOR_SCHEMA
    elif table == "catalog":
        schema = CATALOG_SCHEMA
    else:
        raise ValueError(f"unknown handoff table {table!r}")
    reader = (spark.read.schema(schema).options(**_READ_OPTIONS)
              .option("multiLine", "true" if multi_line else "false"))
    df = reader.csv(path)
    if table == "catalog":
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATALOG_COLUMNS])
    return df
