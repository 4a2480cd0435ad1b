"""Texts of Arrow batches as flat numpy arrays: bytes, words and their hashes.

The operators read texts batch by batch inside Spark tasks.  Work on whole batches
is done on one byte array with row offsets, never on one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit keys (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``max_bytes`` of text each, so that
    working arrays stay small.  A longer text makes a run of its own and stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset of each row (one more than rows); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Maximal runs of bytes of one class; ``first[i]:first[i + 1]`` are the words of row i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray | None = None) -> Words:
    """Words with a 64-bit hash each.  ``classes`` maps a byte to its class, 0 between
    words; without it, words are what white space parts."""
    kind = (~_IS_SPACE if classes is None else classes)[data].astype(np.uint8)
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    return Words(starts, ends, run_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte run: a polynomial over keyed bytes, so a prefix sum serves all runs."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    within = np.arange(len(data)) - np.repeat(
        np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(within.max()) + 1, _ODD, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_KEYS[data] * powers[within])])
        return mixed(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def shingles(tokens: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and its row, in text order.  With ``short``, a row
    of fewer words (at least one) gives its whole sequence as one shingle."""
    with np.errstate(over="ignore"):
        h, row, counts = tokens.hashes, tokens.rows, np.diff(tokens.first)
        n = max(len(h) - size + 1, 0)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = mixed(out * _ODD + h[k:k + n])
        whole = row[:n] == row[size - 1:size - 1 + n]
        out, of = out[whole], row[:n][whole]
        if short and (few := np.flatnonzero((counts > 0) & (counts < size))).size:
            extra = []
            for i in few:
                x = np.full(1, counts[i], np.uint64)
                for k in range(tokens.first[i], tokens.first[i + 1]):
                    x = mixed(x * _ODD + h[k:k + 1])
                extra.append(x)
            out, of = np.concatenate([out, *extra]), np.concatenate([of, few])
            order = np.argsort(of, kind="stable")
            out, of = out[order], of[order]
    return out, of


def distinct(keys: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once per row, sorted within the row, its row and its count; ``rows`` must be in order."""
    keys, cuts = keys.copy(), np.searchsorted(rows, np.arange(n_rows + 1)).tolist()
    for start, end in zip(cuts, cuts[1:]):
        keys[start:end].sort()
    keep = np.ones(len(keys), bool)
    keep[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(keep)
    return keys[at], rows[at], np.diff(np.append(at, len(keys)))


@cache
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x20000)])


def letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters; those of the later planes of rare ideographs all are."""
    return np.where(codes < 0x20000, _letter_table()[np.minimum(codes, 0x1FFFF)], codes < 0xE0000)


def flat_chars(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all rows, in lower case, and the offset of each row; null is empty."""
    texts = [(x or "").lower() for x in column.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)]) if texts else np.zeros(1, np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets
