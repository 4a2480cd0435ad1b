"""Toxicity of documents: a linear classifier of character n-grams whose features are
scaled by naive Bayes log-count ratios.

An n-gram's ratio says how much likelier it is in a toxic text.  Scaling by it lets
a few telling n-grams outweigh the thousands of neutral ones in a long text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.labelled import fold, row_sums, scored, sigmoid, train, training_sample
from agrolake.llm.text_arrays import distinct, flat_chars, letters, slices
from agrolake.sources.tables import read_table

#: Features are hashed to so many bits.
BITS = 20
SIZES = (4, 6)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each row, each once: feature and row.  Whatever isn't a
    letter is a space, so that an n-gram tells how a word starts or ends."""
    codes, offsets = flat_chars(texts)
    codes = np.where(letters(codes), codes, np.uint32(32))
    lengths, parts, owners = np.diff(offsets), [], []
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    for size in SIZES:
        h = np.full(max(len(codes) - size + 1, 0), size, np.uint32)
        for k in range(size):
            h = (h ^ codes[k:k + len(h)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        whole = row[:len(h)] == row[size - 1:]
        parts.append((h[whole] >> np.uint32(32 - BITS)).astype(np.int32))
        owners.append(row[:len(h)][whole])
    rows = np.concatenate(owners)
    order = np.argsort(rows, kind="stable")
    return distinct(np.concatenate(parts)[order], rows[order], len(texts))[:2]


def fit(sample: pa.Table, least: float = 1.0, sure: float = 3.0, l2: float = 1e-4, steps: int = 150) -> bytes:
    """Weight of each hashed n-gram times its ratio; the last one is the bias.  Ratios under
    ``least``, or under ``sure`` times their standard error, count as none, so that what few
    texts hold by chance plays no part, however many texts there are."""
    found, start = [], 0
    for batch in sample.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            index, rows = features(part.column("text"))
            found.append((index, rows + start))
            start += part.num_rows
    index, rows = (np.concatenate(x) for x in zip(*found))
    y = sample.column("y").to_numpy().astype(float)
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    toxic = np.bincount(index, y[rows], 1 << BITS)
    clean = np.bincount(index, minlength=1 << BITS) - toxic
    ratio = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((clean + 0.5) / (start - y.sum() + 1))
    error = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    ratio[np.abs(ratio) < np.maximum(least, sure * error)] = 0
    told = ratio[index] != 0
    used, column = np.unique(index[told], return_inverse=True)
    rows, value = rows[told], ratio[index[told]]
    w, step = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    w[-1] = np.log(share / (1 - share))
    for _ in range(steps):
        off = sigmoid(row_sums(w[column] * value, rows, start) + w[-1]) - y
        g = np.append(np.bincount(column, off[rows] * value, len(used)), off.sum()) / start + l2 * w
        step += g * g
        w -= 0.1 * g / np.sqrt(step + 1e-12)
    out = np.zeros((1 << BITS) + 1, np.float32)
    out[used], out[-1] = w[:-1] * ratio[used], w[-1]
    return out.tobytes()


def score(model: bytes, texts: pa.Array) -> np.ndarray:
    """Chance that a text is toxic; without a model (nothing was labelled), 0."""
    if not model:
        return np.zeros(len(texts))
    w = np.frombuffer(model, np.float32)
    index, rows = features(texts)
    return sigmoid(row_sums(w[index], rows, len(texts)) + w[-1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document and ``score``, the chance that it is toxic.

    Learns ``labels.toxic`` from at most ``max_rows`` labelled documents.  Null and empty
    texts get the score of a text without n-grams.  Repeated rows are scored each; other
    columns of ``docs`` play no part.
    """
    return scored(docs, train(training_sample(docs, labels, "toxic", max_rows), fit), score, keep)


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document.  A third of the ids is held out from learning, so that
    its scores show how well the model does on documents it hasn't seen."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    return toxicity_scores(docs, labels.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
