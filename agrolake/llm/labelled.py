"""Classifiers of documents: a bounded training sample, one training task, parallel scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.llm.text_arrays import slices


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``y`` (0 or 1) of at most ``max_rows`` labelled ids, chosen by a hash of the id.

    Ids that are null, unlabelled or labelled both ways teach nothing.  Only ids and labels
    are sorted; the chosen ones, whose number is bounded, are sent to the documents.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min(label).alias("y"), F.max(label).alias("_most"))
              .filter("y = _most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "y"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def train(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Runs ``fit`` over the whole bounded sample in one task and returns the packed model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            table = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("text", "ascending")])
            yield pa.RecordBatch.from_arrays([pa.array([fit(table)], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(found[0].model) if found else b""


def scored(docs: DataFrame, model: bytes, score: Callable[[bytes, pa.Array], np.ndarray],
           keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and its ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[text].alias("_text"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(score(shared.value, part.column(0)), pa.float64())],
                    [*part.schema.names[1:], "score"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[1:], T.StructField("score", T.DoubleType())]))


def row_sums(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(rows, values, n_rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
