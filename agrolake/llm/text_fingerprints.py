"""Near-duplicate documents by 64-bit fingerprints (SimHash).

A bit of a fingerprint is what most hashes of the text's shingles have there, so texts
that differ in a few words get fingerprints that differ in a few bits.

1. Documents of one fingerprint become one class, however many there are.
2. A fingerprint is cut into two blocks more than the bits that may differ.  Linked ones
   then agree in at least two blocks, so classes are grouped by every pair of blocks.
3. Within a group, a table holds the Hamming distance of each fingerprint to reference
   fingerprints.  Two that are near each other are about as far from any third one, so a
   pair is discarded as soon as its distances to one reference differ by too much.  What
   is left is verified bit by bit.
4. Linked classes form components, named by their smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agrolake.operators.components import connected_components
from agrolake.sources.staging import staged
from agrolake.llm.text_arrays import slices
from agrolake.sources.tables import read_table

SEED = 42
#: Fingerprints to which all distances are measured.
REFERENCES = np.random.default_rng(17).integers(0, 1 << 64, 16, dtype=np.uint64)
#: Members of a group that are compared in one task; a larger group is cut into blocks.
BLOCK = 50_000
#: Up to so many members, all pairs of a group are looked at.
FEW = 64
#: A megabyte of text, to the end of a word.
_PART = re.compile(rb"\S.{0,1000000}\S*", re.S)
_BYTES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> Iterator[int]:
    """Hash of every run of ``size`` words, or of all words where there are fewer."""
    seen: list[bytes] = []
    whole = False
    for part in _PART.finditer(text.lower()):
        seen += part[0].split()
        if len(seen) >= size:
            whole = True
            yield from map(xxh64_intdigest, map(b" ".join, zip(*(seen[k:] for k in range(size)))), repeat(SEED))
            seen = seen[len(seen) - size + 1:]
    if seen and not whole:
        yield xxh64_intdigest(b" ".join(seen), SEED)


def fingerprints(texts: list[bytes | None], size: int) -> np.ndarray:
    """Fingerprint of each text; one without words has no bit set."""
    found = [np.fromiter(shingle_hashes(x or b"", size), np.uint64) for x in texts]
    counts = np.array([len(x) for x in found], np.int64)
    out, real = np.zeros(len(texts), np.uint64), np.flatnonzero(counts)
    if not len(real):
        return out
    # Bits are counted eight at a time, in the bytes of a sum, which hold up to 255 each.
    hashes, counts = np.concatenate(found), counts[real]
    runs = -(-counts // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(counts) - counts - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    for shift in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(shift) & _BYTES, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        most = 2 * np.add.reduceat(sums.astype(np.int64), first_run) > counts[:, None]
        out[real] |= (most.astype(np.uint64) << np.arange(shift, 64, 8, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return out


def near(distances: np.ndarray, prints: np.ndarray, one: np.ndarray, other: np.ndarray, reach: int) -> np.ndarray:
    """Which of the pairs (``one``, ``other``) differ in at most ``reach`` bits."""
    at = np.arange(len(one))
    for reference in distances.T:
        at = at[np.abs(reference[one[at]] - reference[other[at]]) <= reach]
    return at[np.bitwise_count(prints[one[at]] ^ prints[other[at]]) <= reach]


def _spread(distances: np.ndarray, prints: np.ndarray, reach: int) -> np.ndarray:
    """First member that links lead to, for each member of one group.  Those reached are
    compared with the rest only, so a large group of copies costs little."""
    first, rest = np.arange(len(prints)), np.arange(len(prints))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        ahead = [seed]
        while ahead and len(rest):
            found = near(distances, prints, np.broadcast_to(ahead.pop(), len(rest)), rest, reach)
            first[rest[found]] = seed
            ahead += rest[found].tolist()
            rest = np.delete(rest, found)
    return first


def linked(groups: np.ndarray, prints: np.ndarray, reach: int) -> np.ndarray:
    """For each member of groups that lie one after the other, the position of the first
    member that links within its group lead to."""
    n = len(prints)
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if n else np.zeros(0, int)
    sizes = np.diff(np.append(starts, n))
    first = np.arange(n)
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        first[start:start + size] = start + _spread(distances[start:start + size], prints[start:start + size], reach)
    at, step, pairs = np.flatnonzero(np.repeat(sizes, sizes) <= FEW), 0, []
    while len(at):
        step += 1
        at = at[at + step < n]
        at = at[groups[at] == groups[at + step]]
        found = at[near(distances, prints, at, at + step, reach)]
        pairs.append((found, found + step))
    one, other = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, int) for k in (0, 1))
    while True:
        least, before = np.minimum(first[one], first[other]), first.copy()
        np.minimum.at(first, one, least)
        np.minimum.at(first, other, least)
        first = first[first]
        if (first == before).all():
            return first


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``key``, cut only where one key ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and held[-1].column(key)[0].as_py() != keys[0]:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def near_fingerprints(classes: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all classes (``id``, ``print``) within ``reach`` bits of each other."""
    masks = [sum(1 << int(bit) for bit in block) for block in np.array_split(np.arange(64), reach + 2)]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)))
    keyed = classes.select("id", "print", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # Every block of a large group meets every other one; a small group is one block.
    members = (keyed.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.when(F.col("blocks") == 1, F.col("key")).otherwise(
                   F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("group"), "id", "print"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            groups, ids, prints = (table.column(n).to_numpy() for n in ("group", "id", "print"))
            first = linked(groups, prints.view(np.uint64), reach)
            moved = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])

    return members.repartition("group").sortWithinPartitions("group", "id").mapInArrow(run, "a bigint, b bigint")


def fingerprint_components(docs: DataFrame, size: int = 5, reach: int = 4, text: str = "text") -> DataFrame:
    """``doc_id`` of every document, its ``print`` (64 bits as a long) and ``component_id``, the
    smallest id that links lead to.

    Words are parted by white space, and A-Z count as a-z.  A text of fewer than ``size``
    words is one shingle; texts without words (null ones too) have no bit set, and are linked
    like any other.  Fingerprints are linked if at most ``reach`` bits differ.  Rows without
    an id are linked with nothing and have no component.  Rows that share an id are compared
    each; other columns of ``docs`` play no part.
    """
    rows = docs.select(docs[text].cast("binary").alias("_text"), F.col("doc_id").cast("bigint").alias("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(fingerprints(part.column(0).to_pylist(), size).view(np.int64))], ["doc_id", "print"])

    prints = staged(rows.mapInArrow(run, "doc_id bigint, print bigint"), "fingerprints")
    classes = staged(prints.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "classes")
    components = connected_components(near_fingerprints(classes, reach))
    changed = (classes.join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component"), "copies", "id")
               .filter("copies > 1 or component < id").select("print", "component"))
    return prints.join(changed, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document by 4-word shingles, as 16 hexadecimal digits, and its component."""
    found = fingerprint_components(read_table(spark, tables_dir, "documents"), 4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
