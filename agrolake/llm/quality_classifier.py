"""Quality of documents: logistic regression on hashed word n-grams, learned by
follow-the-regularised-leader updates and scored as sparse dot products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.labelled import fold, row_sums, scored, sigmoid, train, training_sample
from agrolake.llm.text_arrays import SPACES, distinct, flat_bytes, shingles, slices, words
from agrolake.sources.tables import read_table

#: Features are hashed to so many bits.
BITS = 20
#: Words are runs of letters and digits, or of marks; white space parts them.
_CLASSES = np.array([0 if b in SPACES else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)

_REPEATED = np.uint64(1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each row, each once: feature, row and value.  Values
    grow with the count, and make every text a vector of length 1.  All pairs of a word with
    itself are one feature, which shows text that repeats itself."""
    found = words(*flat_bytes(texts), _CLASSES)
    pairs, of = shingles(found, 2)
    same = (found.hashes[1:] == found.hashes[:-1])[found.rows[1:] == found.rows[:-1]]
    pairs[same] = _REPEATED
    keys, rows = np.concatenate([found.hashes, pairs]), np.concatenate([found.rows, of])
    order = np.argsort(rows, kind="stable")
    index, rows, counts = distinct((keys[order] >> np.uint64(64 - BITS)).astype(np.int32), rows[order], len(texts))
    return index, rows, counts / np.sqrt(np.bincount(rows, counts.astype(float) ** 2, len(texts)))[rows]


def fit(sample: pa.Table, passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> bytes:
    """Weights after ``passes`` over the sample in a fixed random order; the last one is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in sample.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            index, of, value = features(part.column("text"))
            cuts = np.searchsorted(of, np.arange(part.num_rows + 1))
            rows += [(np.append(index[a:b], 1 << BITS), np.append(value[a:b], 0.3)) for a, b in zip(cuts, cuts[1:])]
    y = sample.column("y").to_numpy()

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0) / ((beta + np.sqrt(n[i])) / alpha + l2)

    draw = np.random.default_rng(7)
    for _ in range(passes):
        for k in draw.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            g = (sigmoid(w @ x) - y[k]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(slice(None)).astype(np.float32).tobytes()


def score(model: bytes, texts: pa.Array) -> np.ndarray:
    """Chance that a text is good; without a model (nothing was labelled), one half."""
    if not model:
        return np.full(len(texts), 0.5)
    w = np.frombuffer(model, np.float32)
    index, rows, value = features(texts)
    return sigmoid(row_sums(w[index] * value, rows, len(texts)) + 0.3 * w[-1])


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document and ``score``, the chance that it is good.

    Learns ``labels.quality`` (1 is good) from at most ``max_rows`` labelled documents.
    Null and empty texts get the score of a text without words.  Repeated rows are scored
    each; other columns of ``docs`` play no part.
    """
    return scored(docs, train(training_sample(docs, labels, "quality", max_rows), fit), score, keep)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document.  A fifth of the ids is held out from learning, so that
    its scores show how well the model does on documents it hasn't seen."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return quality_scores(docs, labels.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
