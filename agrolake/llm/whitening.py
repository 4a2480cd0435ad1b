"""Whitening of embeddings: projections on their principal components, each of variance 1.

Spark sums the scatter of the centred vectors, task by task.  Its pivoted Cholesky factor
is triangular and has one column for each dimension that the vectors span.  One-sided
Jacobi rotations make these columns orthogonal: their squared norms are then the
eigenvalues of the covariance, and the normalised columns its eigenvectors.  The squared
matrix is never rotated itself, which keeps small eigenvalues precise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.sources.staging import staged
from agrolake.llm.vectors import matrix, of_length, usual_length, whole_vectors
from agrolake.sources.tables import read_table


@dataclass
class Whitening:
    """``n`` vectors with ``sums`` by dimension; ``axes`` (one row each) belong to ``variances``,
    which fall.  ``explained`` is each one's share of all variance, and ``identity_error`` how
    far the covariance of the whitened vectors is from the identity at most."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums, float) / self.n) @ self.axes.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact sum of the squares of ``n * x - sums``."""
        off = vectors.astype(object) * self.n - np.array(self.sums, object)
        return (off * off).sum(axis=1).tolist()


def pivoted_cholesky(square: np.ndarray) -> np.ndarray:
    """A factor f with f @ f.T = ``square``, lower triangular once its rows are in the order
    of the pivots.  It has a column for each pivot that isn't lost in rounding."""
    left, order = square.diagonal().copy(), np.arange(len(square))
    least = len(square) * np.finfo(float).eps * left.max(initial=0)
    factor = np.zeros_like(square)
    for k in range(len(square)):
        best = k + left[order[k:]].argmax()
        if left[order[best]] <= least:
            return factor[:, :k]
        order[[k, best]] = order[[best, k]]
        at, rest = order[k], order[k + 1:]
        factor[at, k] = np.sqrt(left[at])
        factor[rest, k] = (square[rest, at] - factor[rest, :k] @ factor[at, :k]) / factor[at, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: rotates pairs of columns until each two are orthogonal.  Returns them
    as rows.  In each round, every column has another partner, and all pairs turn at once."""
    columns = np.concatenate([factor, np.zeros((len(factor), factor.shape[1] % 2))], axis=1).T.copy()
    half, seats = len(columns) // 2, np.arange(len(columns))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(2 * half - 1):
            i, j = seats[:half], seats[half:][::-1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if turn.any():
                worst = max(worst, (np.abs(ab[turn]) / np.sqrt(aa[turn] * bb[turn])).max())
                lean = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(lean < 0, -1, 1) / (np.abs(lean) + np.hypot(1, lean))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[i[turn]], columns[j[turn]] = cosine * a[turn] - sine * b[turn], sine * a[turn] + cosine * b[turn]
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-14:
            break
    return columns


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (as rows) and eigenvalues above rounding error, the largest first."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns ** 2).sum(1)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > len(covariance) * np.finfo(float).eps * variances.max(initial=0)]
    axes = columns[order] / np.sqrt(variances[order])[:, None]
    return axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(1)])[:, None], variances[order]


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure``, a flat array for each batch: first within tasks, then by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = vectors.select("_x").mapInArrow(run, f"place bigint, part {kind}")
    exact = "decimal(38,0)" if kind == "bigint" else kind
    return parts.groupBy("place").agg(F.sum(F.col("part").cast(exact)).alias("total")).toPandas().sort_values("place")["total"].to_numpy()


def learn_whitening(vectors: DataFrame, components: int = 4, vector: str = "embedding", scale: int = 256) -> Whitening | None:
    """Whitening by up to ``components`` axes, learned from each different vector once.

    Vectors are read as whole numbers (see ``whole_vectors``).  Those of another length than
    most have teach nothing.  Dimensions without variance give no axis; without any vector
    there is no model.
    """
    different = staged(whole_vectors(vectors, vector=vector, scale=scale).distinct(), "different-vectors")
    if not (length := usual_length(different)):
        return None
    taught = of_length(different, length)
    n, *sums = map(int, _totals(taught, lambda x: np.concatenate([[len(x)], x.sum(0, dtype=np.int64)]), "bigint"))
    mean = np.array(sums, float) / n
    covariance = _totals(taught, lambda x: ((x - mean).T @ (x - mean)).ravel(), "double").reshape(length, length) / n
    axes, variances = principal_axes((covariance + covariance.T) / 2)
    model = Whitening(n, sums, axes[:components], variances[:components], variances[:components] / max(covariance.trace(), 1e-300))
    if k := len(model.axes):
        def spread(x: np.ndarray) -> np.ndarray:
            white = np.concatenate([model.project(x), np.ones((len(x), 1))], axis=1)
            return (white.T @ white).ravel()

        found = _totals(taught, spread, "double").reshape(k + 1, k + 1) / n
        model.identity_error = float(np.abs(found[:k, :k] - np.outer(found[k, :k], found[k, :k]) - np.eye(k)).max())
    return model


def whitened(vectors: DataFrame, model: Whitening | None, keep: tuple[str, ...] = ("vec_id",), vector: str = "embedding",
             scale: int = 256) -> DataFrame:
    """The columns ``keep`` of every vector that can be read, its exact ``deviation`` (the sum
    over dimensions of (n * x - sum) ** 2) and ``whitened``, its projection on each axis.

    Vectors of another length than the model's are left out, repeated rows aren't.  Without
    a model, there are no rows.
    """
    rows = whole_vectors(vectors, *keep, vector=vector, scale=scale)
    rows = of_length(rows, len(model.sums)) if model else rows.limit(0)
    shared, places = vectors.sparkSession.sparkContext.broadcast(model), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(places))
                white = shared.value.project(x)
                ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:places], pa.array(shared.value.deviations(x), pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], [*batch.schema.names[:places], "deviation", "whitened"])

    return rows.mapInArrow(run, T.StructType([
        *rows.schema.fields[:places], T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first four components, one row each, with the component's share
    of all variance.  ``deviation`` is null where a long can't hold it."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = learn_whitening(vectors)
    shares = F.array(*map(F.lit, model.explained.tolist())) if model else F.array().cast("array<double>")
    return (whitened(vectors, model).select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error")))
