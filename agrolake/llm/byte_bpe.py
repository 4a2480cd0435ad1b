"""Byte-level BPE encoding and decoding of whole texts.

Merges are taken from a queue of merge ranks: one bucket per rank holds the positions
where that merge is possible, a two-level bitmap of filled buckets gives the lowest rank
with a find-first-set, and entries that a neighbour's merge has made stale are skipped.
A merge costs the same in a pre-token of ten bytes and of ten million, so no text is cut.
All new pre-tokens of a batch share one queue, whose buckets are then long enough to be
merged as arrays.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.llm.text_arrays import slices
from agrolake.sources.tables import read_table

#: How the vocabulary's texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A leaf of the bitmap covers so many bits of rank.
_BITS = 8
_LOW = (1 << _BITS) - 1
#: Known chunks (of 50 characters) that one Python worker keeps; beyond them, it starts afresh
#: with the next batch.
MEMO_SIZE = 100_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Rank of each token from a file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def joined_ranks(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every two tokens that join to a third, as sorted keys, and the rank of the third."""
    found = {ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items()
             for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
    keys, joined = (np.fromiter(x, np.int64, len(found)) for x in (found.keys(), found.values()))
    order = np.argsort(keys)
    return np.append(keys[order], -1), np.append(joined[order], -1)


class _Filled:
    """A two-level bitmap of the ranks whose buckets aren't empty."""

    def __init__(self) -> None:
        self.leaves: dict[int, int] = {}
        self.top = 0

    def add(self, rank: int) -> None:
        leaf = rank >> _BITS
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & _LOW)
        self.top |= 1 << leaf

    def lowest(self) -> int:
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        return leaf << _BITS | (bits & -bits).bit_length() - 1

    def remove(self, rank: int) -> None:
        leaf = rank >> _BITS
        self.leaves[leaf] &= ~(1 << (rank & _LOW))
        if not self.leaves[leaf]:
            self.top &= ~(1 << leaf)


class ByteBpe:
    """Encoder and decoder for one vocabulary.  A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, joined: tuple[np.ndarray, np.ndarray] | None = None):
        self.ranks, self.split, self.joined = ranks, split, joined or joined_ranks(ranks)
        self._start()

    def _start(self) -> None:
        self.byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.find = regex.compile(self.split).findall
        self.pieces, self.chunks, self.held = _Pieces(self), {}, 0

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.split, self.joined)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token: the lowest rank first, ties from the left."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        after, before, here = list(range(1, n + 1)), list(range(-1, n - 1)), [-1] * n
        buckets: dict[int, list[int]] = {}
        filled = _Filled()

        def offer(at: int, end: int) -> None:
            rank = here[at] = ranks.get(piece[at:end], -1)
            if rank >= 0:
                if not (bucket := buckets.setdefault(rank, [])):
                    filled.add(rank)
                heappush(bucket, at)

        for at in range(n - 1):
            offer(at, at + 2)
        while filled.top:
            rank = filled.lowest()
            at = heappop(buckets[rank])
            if not buckets[rank]:
                filled.remove(rank)
            if here[at] != rank:
                continue
            gone = after[at]
            end = after[at] = after[gone]
            here[gone] = here[at] = -1
            if end < n:
                before[end] = at
                offer(at, after[end])
            if at:
                offer(before[at], end)
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each two tokens joined, -1 where that is no token."""
        keys, joined = self.joined
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(keys[:-1], wanted)
        return np.where(keys[at] == wanted, joined[at], -1)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many pre-tokens, none of them empty, from one queue of ranks.

        A merge may make one of a lower or the same rank possible, which must then go first.
        Few vocabularies have such merges; pre-tokens in which one turns up are merged alone.  One
        that is a token itself stays whole.
        """
        ends = np.cumsum([len(p) for p in pieces])
        token = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        after, before, gone = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n, dtype=np.int32), np.zeros(n, bool)
        border = np.zeros(n + 1, bool)
        border[0] = border[ends] = True
        here = np.full(n, -1, np.int32)
        buckets: dict[int, list[np.ndarray]] = {}
        filled, alone = _Filled(), [np.zeros(0, int)]

        def offer(at: np.ndarray) -> np.ndarray:
            """Notes the rank at which each position joins the next one of its pre-token."""
            end = after[at]
            here[at] = -1
            at, end = at[~border[end]], end[~border[end]]
            ranks = here[at] = self._join(token[at], token[end])
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, start, stop in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
                if rank not in buckets:
                    buckets[rank] = []
                    filled.add(rank)
                buckets[rank].append(at[start:stop])
            return at[(ranks >= 0) & (ranks <= lowest)]

        lowest = -1
        offer(np.arange(n, dtype=np.int32))
        while filled.top:
            lowest = filled.lowest()
            filled.remove(lowest)
            at = np.sort(np.concatenate(buckets.pop(lowest)))
            at = at[(here[at] == lowest) & (np.diff(at, prepend=-1) > 0)]
            if (tied := after[at[:-1]] == at[1:]).any():
                # In a run of one token, every second position is taken, from the left.
                place = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(True, ~tied), place, 0))
                at = at[(place - first) % 2 == 0]
            lost = after[at]
            end = after[at] = after[lost]
            # Where two merges touch, the first one meets the second's left part for a moment.
            beside = np.flatnonzero((end[:-1] == at[1:]) & ~border[at[1:]])
            met = self._join(np.full(len(beside), lowest), token[at[beside + 1]])
            alone.append(at[beside[(met >= 0) & (met <= lowest)]])
            before[end], token[at] = at, lowest
            gone[lost], here[lost] = True, -1
            alone.append(offer(np.concatenate([at, before[at[~border[at]]]])))
        left = np.flatnonzero(~gone)
        packed = token[left].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(left, np.append(0, ends))).tolist()
        ids = [packed[start:stop] for start, stop in zip(cuts, cuts[1:])]
        whole = {k for k, piece in enumerate(pieces) if piece in self.ranks}
        for k in whole.union(np.searchsorted(ends, np.concatenate(alone), side="right").tolist()):
            ids[k] = np.array(self.merge(pieces[k]), "<u4").tobytes()
        return ids

    def learn(self, texts: list[str]) -> None:
        """Merges the pre-tokens of ``texts`` that aren't known yet, all at once."""
        if self.held > MEMO_SIZE:
            self.held = 0
            self.chunks.clear()
            self.pieces.clear()
        seen: set[str] = set()
        for text in texts:
            seen.update(text.split(" "))
        seen.difference_update(self.chunks)
        new = [c for c in seen if c and not c[0].isspace() and not c[-1].isspace()]
        # Most chunks are one word of plain letters, which is one pre-token.
        words = [" " + c for c in new if c.isascii() and c.isalpha()]
        others = {c: tuple(self.find(" " + c)) for c in new if not (c.isascii() and c.isalpha())}
        pieces = list(set(words).union(*others.values()).difference(self.pieces))
        if pieces:
            self.pieces.update(zip(pieces, self.merge_all([p.encode() for p in pieces])))
        ids = self.pieces.__getitem__
        self.chunks.update((w[1:], ids(w)) for w in words)
        self.chunks.update((c, b"".join(map(ids, found))) for c, found in others.items())
        self.held += len(new) + sum(map(len, new)) // 50

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        A single space between two visible characters always starts a pre-token, so
        texts are looked up chunk by chunk; where white space meets white space, or a chunk
        hasn't been learned, the whole text goes through the split pattern.
        """
        start, *rest = text.split(" ")
        if not start[-1:].isspace():
            try:
                return b"".join([self.pack(start), *map(self.chunks.__getitem__, rest)])
            except KeyError:
                pass
        return self.pack(text)

    def pack(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Packed ids of pre-tokens; those that weren't learned are merged when they are asked for."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.bpe.merge(piece.encode()), "<u4").tobytes()
        if len(piece) < 100:
            self[piece] = packed
            self.bpe.held += 1
        return packed


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",),
                     text: str = "text", decoded: bool = True) -> DataFrame:
    """One row per document: the columns ``keep``, then ``token_ids`` (packed little-endian
    unsigned 32-bit integers), ``n_tokens`` and ``decoded`` (the bytes that the ids give back).
    Without ``decoded``, the bytes are compared with the text right away, and a difference
    ends the job.

    A null text counts as empty: no ids, no bytes.  Repeated rows are encoded each, and
    other columns of ``docs``, whatever their names, play no part.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))
    rows = docs.select(docs[text].alias("_text"), *keep)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.value
        for batch in batches:
            for part in slices(batch, "_text", 4 << 20):
                texts = [x or "" for x in part.column(0).to_pylist()]
                coder.learn(texts)
                packed = [coder.encode(x) for x in texts]
                columns = [*part.columns[1:], pa.array(packed, pa.binary()), pa.array([len(x) // 4 for x in packed], pa.int64())]
                if decoded:
                    columns.append(pa.array(map(coder.decode, packed), pa.binary()))
                elif any(coder.decode(ids) != x.encode() for ids, x in zip(packed, texts)):
                    raise ValueError("token ids don't give the text back")
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([*rows.schema.fields[1:], T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()),
                           *[T.StructField("decoded", T.BinaryType())] * decoded])
    return rows.mapInArrow(encode, schema)


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the decoded bytes, which
    show that two runs, or two encoders, agree without comparing texts.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_documents(read_table(spark, tables_dir, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
