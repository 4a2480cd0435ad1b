"""Tables written between the steps of an operator, in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agrolake.session import run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a fresh folder, so that later steps neither repeat its work nor
    depend on the executors that did it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
