"""Token counts of a BPE vocabulary with word ends.

The pre-tokens that a batch brings for the first time are held together as ragged
arrays.  Each step merges, in all of them at once, the pair of lowest rank that each
sequence holds, until no sequence has a pair left; the symbols that survive are the
tokens.  A pre-token's count is remembered, so a text costs one look-up per word.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.llm.text_arrays import slices
from agrolake.sources.tables import read_table

_NO_RANK = np.iinfo(np.int64).max
#: Known words that one Python worker keeps; it starts afresh beyond them.
MEMO_SIZE = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself where
    it is printable Latin-1, else the next free character from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """Counts tokens by a tokenizer file's vocabulary, merges, split pattern and special strings."""

    def __init__(self, source: str):
        self.source = source
        model = (spec := json.loads(source))["model"]
        vocab = model["vocab"]
        letters, end = _byte_letters(), model["end_of_word_suffix"]
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[letters[b] + end] for b in range(256)], np.int64)
        self.size = len(vocab)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.find = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def __reduce__(self):
        return WordBpe, (self.source,)

    def merge_all(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token (none is empty)."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        last = np.zeros(len(data), bool)
        last[np.cumsum(lengths) - 1] = True
        ids = np.where(last, self.final[data], self.inner[data])
        row = np.repeat(np.arange(len(pieces)), lengths)
        counts = lengths.copy()
        while len(ids) > 1:
            key = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == key) & (row[:-1] == row[1:]), self.ranks[at], _NO_RANK), _NO_RANK)
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            active = lowest < _NO_RANK
            take = active & (rank == lowest)
            # Of neighbouring equal pairs, as in "aaaa", every second one merges, from the left.
            hits = np.flatnonzero(take)
            run = np.flatnonzero(np.append(True, np.diff(hits) != 1)) if len(hits) else hits
            offset = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[offset % 2 == 0]
            ids[hits] = self.merged[rank[hits]]
            active[hits + 1] = False
            np.subtract.at(counts, row[hits], 1)
            ids, row = ids[active], row[active]
        return counts

    def learn(self, words: set[str]) -> None:
        """Adds the counts of words without white space."""
        if len(self.known) + len(words) > MEMO_SIZE:
            self.known.clear()
        split: dict[str, tuple[int, list[str]]] = {}
        for word in words:
            parts = self.special.split(word) if self.special else [word]
            split[word] = len(parts) - 1, list(chain.from_iterable(map(self.find, map(normal, parts))))
        pieces = list({p for _, found in split.values() for p in found})
        counts = dict(zip(pieces, self.merge_all([p.encode() for p in pieces]).tolist())) if pieces else {}
        for word, (n, found) in split.items():
            self.known[word] = n + sum(map(counts.__getitem__, found))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        words = [text.split(" ") for text in texts]
        new = {w for ws in words for w in ws if w not in self.known} if self.known else set(chain.from_iterable(words))
        if len(self.known) + len(new) > MEMO_SIZE:
            new = set(chain.from_iterable(words))
        self.learn(new)
        return [sum(map(self.known.__getitem__, ws)) for ws in words]


def normal(text: str) -> str:
    """Composed and in lower case, letter by letter (so a final sigma stays a common one)."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def count_tokens(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the columns ``keep``, then ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the JSON text of a tokenizer file.  Null counts as empty: 0 and 0.
    Special strings inside a text count as one token each.  Repeated rows are counted
    each, and other columns of ``docs`` play no part.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(WordBpe(tokenizer))
    rows = docs.select(docs[text].alias("_text"), F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("bigint").alias("n_bytes"), *keep)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = bpe.value
        for batch in batches:
            for part in slices(batch, "_text"):
                n = counter.count([x or "" for x in part.column(0).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[2:], part.column(1), pa.array(n, pa.int64())],
                                                 [*part.schema.names[2:], "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, T.StructType([
        *rows.schema.fields[2:], rows.schema.fields[1], T.StructField("n_tokens", T.LongType())]))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
