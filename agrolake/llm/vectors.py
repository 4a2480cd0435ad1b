"""Embedding vectors as whole numbers, so that their sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, *keep: str, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The columns ``keep`` and ``_x``, each entry times ``scale`` rounded down.

    Leaves out rows whose vector is null or empty, or has an entry that is null, not a
    number or beyond 2 ** 31 / ``scale``.
    """
    scaled = F.transform(rows[vector], lambda c: c.cast("double") * scale)
    fit = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < 2.0 ** 31, F.lit(False)))
    return (rows.select(*keep, scaled.alias("_x"), (fit & (F.size(scaled) > 0)).alias("_fit")).filter("_fit")
            .select(*keep, F.expr("transform(_x, c -> cast(floor(c) as int))").alias("_x")))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def of_length(rows: DataFrame, length: int) -> DataFrame:
    return rows.filter(F.size("_x") == length)


def usual_length(rows: DataFrame) -> int:
    """The length that most vectors have, 0 if there are none."""
    found = rows.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found["length"] if found else 0
