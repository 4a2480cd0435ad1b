"""Hard negatives for contrastive training: rows of another label that score nearly as well
for an anchor as its positives.

Anchors are searched against all rows, a bounded block of anchors at a time.  Of every
vector, a task keeps the mean and the deviation of each segment.  The score of two
segments is the product of their means, plus or minus at most the product of their
deviations, so a few numbers bound the score of a pair.  Pairs whose bounds miss the
wanted range are discarded, the others are bounded again on shorter segments, and the
rest is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.sources.staging import staged
from agrolake.llm.vectors import matrix, of_length, usual_length, whole_vectors
from agrolake.session import run_dir

#: Segments of a vector, coarse and fine.
SEGMENTS = (4, 16)
#: Queries that are sent to all tasks at once (under 1 kB each).
AT_ONCE = 100_000
#: Queries and rows that are compared at once.
QUERIES, ROWS = 512, 2_000


def summary(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment, times the root of its length, and its deviation from the mean."""
    edges = np.unique(np.linspace(0, x.shape[1], segments + 1).astype(int))
    means = np.add.reduceat(x, edges[:-1], axis=1) / np.sqrt(np.diff(edges))
    return means, np.sqrt(np.maximum(np.add.reduceat(x * x, edges[:-1], axis=1) - means ** 2, 0))


class Search:
    """The best ``count`` rows so far for some queries.

    A query wants rows of its own label (``same``) or of any other, but not itself (``own``),
    with a score between ``low`` and ``high``.
    """

    def __init__(self, queries: pa.Table, count: int):
        self.count, self.x = count, matrix(queries.column("_x").combine_chunks()).astype(float)
        self.levels = [summary(self.x, s) for s in SEGMENTS]
        self.key, self.own, self.label, self.same, self.low, self.high = (
            queries.column(n).to_numpy() for n in ("query", "own", "label", "same", "low", "high"))
        self.low, none = self.low.copy(), np.zeros(0)
        self.best = (none.astype(int), none, none.astype(np.int64))

    def look(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Takes these rows into account."""
        rows, queries = np.arange(len(x)), np.arange(len(self.x))
        open_ = ((labels[:, None] == self.label) == self.same) & (ids[:, None] != self.own)
        for (mean, deviation), (own_mean, own_deviation) in zip([*levels, (x, None)], [*self.levels, (self.x, None)]):
            some, wanted = open_.any(1), open_.any(0)
            rows, queries, open_ = rows[some], queries[wanted], open_[some][:, wanted]
            score = mean[rows] @ own_mean[queries].T
            # Scores are whole numbers, so half of one covers all rounding.
            off = 0.5 if deviation is None else deviation[rows] @ own_deviation[queries].T + 0.5
            open_ &= (score + off >= self.low[queries]) & (score - off <= self.high[queries])
        i, j = np.nonzero(open_)
        found = zip(self.best, (queries[j], score[i, j], ids[rows[i]]))
        query, score, id_ = (np.concatenate(pair) for pair in found)
        order = np.lexsort((id_, -score, query))
        query, score, id_ = query[order], score[order], id_[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.count - 1
        self.low[query[last]] = score[last]
        self.best = tuple(part[rank < self.count] for part in (query, score, id_))


def best_rows(rows: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` of the ``count`` best rows for each query;
    ties go to the smaller id.

    ``rows`` hold ``id``, ``label`` and ``_x``; ``queries`` what ``Search`` needs, and a key ``query``.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "best-rows")
    blocks = -(-queries.count() // AT_ONCE)
    for k in range(max(blocks, 1)):
        block = queries.filter(F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1))) == k)
        shared = spark.sparkContext.broadcast(block.select("query", "own", "label", "same", "low", "high", "_x").toArrow())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [Search(shared.value.slice(at, QUERIES), count) for at in range(0, len(shared.value), QUERIES)]
            for batch in batches:
                for at in range(0, batch.num_rows if searches else 0, ROWS):
                    part = batch.slice(at, ROWS)
                    x = matrix(part.column("_x")).astype(float)
                    levels = [summary(x, s) for s in SEGMENTS]
                    for search in searches:
                        search.look(part.column("id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False), x, levels)
            for search in searches:
                query, score, id_ = search.best
                yield pa.RecordBatch.from_arrays([pa.array(search.key[query]), pa.array(score.astype(np.int64)), pa.array(id_)], ["query", "score", "id"])

        found = rows.select("id", "label", "_x").mapInArrow(run, "query bigint, score bigint, id bigint")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        found.select("query", rank.alias("rank"), "id", "score").filter(F.col("rank") <= count).write.mode("append").parquet(path)
    return spark.read.schema("query bigint, rank int, id bigint, score bigint").parquet(path)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, for each row for
    which ``is_anchor`` holds.

    A score is the inner product with the anchor, of vectors read as whole numbers (see
    ``whole_vectors``); it is exact below 2 ** 53.  An anchor's positives are its best other rows of
    the same label, ties by the smaller id.  The negatives of a positive are the best rows of
    other labels that score no more than it, and ``percent`` per cent of it at least.

    Rows without an id, a label or a readable vector take no part, nor do vectors of another
    length than most have.  Repeated rows count each, but none is a positive of its own id.
    """
    usable = whole_vectors(vectors.filter("vec_id is not null and label is not null"), "vec_id", "label", is_anchor.alias("_anchor"), vector=vector, scale=scale)
    rows = staged(usable.select(F.col("vec_id").cast("bigint").alias("id"), "label", "_anchor", "_x"), "vectors")
    rows = of_length(rows, usual_length(rows))
    key = F.monotonically_increasing_id().alias("query")
    anchors = staged(rows.filter("_anchor").select(
        key, F.col("id").alias("own"), "label", "_x", F.lit(True).alias("same"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")), "anchors")
    near = best_rows(rows, anchors, positives).select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = staged(near.join(anchors.select("query", "own", "label", "_x"), "query").select(
        key, "own", "label", "_x", F.lit(False).alias("same"), F.ceil(F.col("positive_score") * percent / 100).cast("double").alias("low"),
        F.col("positive_score").cast("double").alias("high"), "positive_id", "positive_score"), "positives")
    return best_rows(rows, pairs, negatives).join(pairs.select("query", "own", "positive_id", "positive_score"), "query").select(
        F.col("own").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
