"""Near-duplicate documents by MinHash, with every link confirmed on whole shingle sets.

Each permutation of the shingles gives two signature values, the smallest and the
largest hash, so a signature costs half the hash evaluations of a common one.  Bands of
the signature bring similar documents together.  Then:

1. Documents of equal shingle sets become one class, however many there are.
2. Classes that share a band join a group.  Groups are loose: they only bound where
   links can lie.
3. Within a group, classes are compared by an index of their shingles, and those already
   linked are taken out of it, so that a large group of copies isn't compared pair by pair.
4. Linked classes form components, named by their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.operators.components import connected_components
from agrolake.sources.staging import staged
from agrolake.llm.text_arrays import distinct, flat_bytes, lower_ascii, mixed, shingles, slices, words
from agrolake.sources.tables import read_table

#: A pair of similarity 0.85 shares none of the bands once in 200,000 pairs, one of 0.8 once in 3,000.
BANDS, VALUES = 26, 6
_DRAWN = np.random.default_rng(11).integers(1, 1 << 63, (2, BANDS * VALUES // 2), dtype=np.uint64)
_FACTORS, _SHIFTS = _DRAWN[0] | np.uint64(1), _DRAWN[1]
#: Ids up to which a table (8 bytes each) is sent to all executors; beyond them the join shuffles.
SMALL = 4_000_000
#: Shingles of a group that are compared in one task; a larger group is cut into blocks.
BLOCK = 8_000_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, and where each row's start (one more than rows)."""
    data, offsets = flat_bytes(texts)
    keys, rows = shingles(words(lower_ascii(data), offsets), size, short=True)
    keys, rows, _ = distinct(keys, rows, len(texts))
    return keys, np.searchsorted(rows, np.arange(len(texts) + 1))


def set_keys(keys: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two sums over each set that together name it."""
    with np.errstate(over="ignore"):
        return [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[first]).view(np.int64)
                for x in (keys, mixed(keys ^ _SHIFTS[0]))]


def band_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key for each band of each set that isn't empty."""
    real = first[:-1][np.diff(first) > 0]
    out = np.zeros((len(real), BANDS), np.uint64)
    if len(real):
        with np.errstate(over="ignore"):
            for p, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                h = keys * factor + shift
                band = p * 2 // VALUES
                for edge in (np.minimum, np.maximum):
                    out[:, band] = mixed(out[:, band] + edge.reduceat(h, real)) + np.uint64(band)
    return out.view(np.int64)


def sketches(docs: DataFrame, size: int, keep: tuple[str, ...], text: str) -> DataFrame:
    """The columns ``keep``, the set's size ``n_shingles`` and keys ``set_a`` and ``set_b``, and its ``bands``."""
    rows = docs.select(docs[text].alias("_text"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                keys, first = shingle_sets(part.column(0), size)
                counts = np.diff(first)
                bands = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]), pa.int32()), pa.array(band_keys(keys, first).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(counts, pa.int64()), *map(pa.array, set_keys(keys, first)), bands],
                    [*part.schema.names[1:], "n_shingles", "set_a", "set_b", "bands"])

    return rows.mapInArrow(run, T.StructType([
        *rows.schema.fields[1:], *(T.StructField(n, T.LongType()) for n in ("n_shingles", "set_a", "set_b")),
        T.StructField("bands", T.ArrayType(T.LongType()))]))


def linked(ids: np.ndarray, keys: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id that links of similarity ``percent`` / 100 lead to.

    Spreads from one set at a time to sets not reached yet, whose shingles are indexed.
    """
    sizes, n = np.diff(first), len(ids)
    owner = np.repeat(np.arange(n), sizes)
    _, token, uses = np.unique(keys, return_inverse=True, return_counts=True)
    shared = uses[token] > 1
    token, owner = token[shared], owner[shared]
    common = np.bincount(owner, minlength=n)
    cuts = np.concatenate([[0], np.cumsum(common)])
    open_ = 100 * common >= percent * sizes  # the others share too little with all others
    smallest = ids.copy()

    def index() -> tuple[np.ndarray, np.ndarray]:
        live = open_[owner]
        order = np.argsort(token[live], kind="stable")
        return owner[live][order], np.concatenate([[0], np.cumsum(np.bincount(token[live], minlength=len(uses)))])

    (holders, start), indexed = index(), open_.sum()
    for seed in np.argsort(ids, kind="stable"):
        if not open_[seed]:
            continue
        open_[seed], ahead = False, [seed]
        while ahead:
            x = ahead.pop()
            if 2 * open_.sum() < indexed:
                (holders, start), indexed = index(), open_.sum()
            mine = token[cuts[x]:cuts[x + 1]]
            counts = start[mine + 1] - start[mine]
            at = np.repeat(start[mine] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            both = np.bincount(holders[at], minlength=n)
            near = np.flatnonzero(open_ & (both > 0) & (100 * both >= percent * (sizes[x] + sizes - both)))
            open_[near], smallest[near] = False, ids[seed]
            ahead += near.tolist()
    return smallest


def _confirmed(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that make every group's similar sets connected; ``members`` holds ``id``,
    ``group`` and ``shingles``."""
    sizes = members.groupBy("group").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks"))
    # Every block of a large group meets every other one; a small group is one block.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = (members.join(sizes, "group").withColumn("_own", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "shingles", "group", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j")))

    def compare(table: pa.Table) -> pa.Table:
        ids, sets = table.column("id").to_numpy(), table.column("shingles").combine_chunks()
        first = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        smallest = linked(ids, sets.flatten().to_numpy(), first, percent)
        return pa.table({"a": ids, "b": smallest}).filter(pa.array(ids != smallest))

    return blocks.groupBy("group", "_i", "_j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``doc_id`` of every document, the size ``n_shingles`` of its shingle set and
    ``component_id``, the smallest id that links lead to.

    Words are parted by white space, A-Z count as a-z, and a text of fewer than ``size``
    words is one shingle.  Two documents are linked if their sets share ``percent`` per cent
    of their union.  Texts without words (null ones too) are linked with nothing, nor are
    rows without an id, whose component is null.  Rows that share an id are compared each.
    """
    rows = staged(sketches(docs, size, ("doc_id",), text), "sketches")
    real = rows.filter("n_shingles > 0 and doc_id is not null")
    classes = staged(real.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies")), "classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("_last")).filter("pivot < _last")
    loose = connected_components(banded.join(pivots.select("band", "pivot"), "band").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    groups = loose.withColumnRenamed("component", "group")
    groups = groups.unionByName(groups.select(F.col("group").alias("id"), "group").distinct())
    members = staged(classes.join(groups, "id").select("id", "group", "set_a", "set_b"), "members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                keys, first = shingle_sets(part.column(0), size)
                a, b = set_keys(keys, first)
                right = pa.array((a == part.column("set_a").to_numpy()) & (b == part.column("set_b").to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("group"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys.view(np.int64)))],
                    ["id", "group", "shingles"]).filter(right)

    sent = F.broadcast(members) if members.count() <= SMALL else members
    texts = docs.select(docs[text].alias("_text"), F.col("doc_id").alias("id")).join(sent, "id")
    found = texts.select("_text", "id", "group", "set_a", "set_b").mapInArrow(sets, "id bigint, group bigint, shingles array<bigint>")
    components = connected_components(_confirmed(found, percent))
    changed = (classes.join(components, "id", "left")
               .select("set_a", "set_b", F.coalesce("component", "id").alias("component"), "copies", "id")
               .filter("copies > 1 or component < id"))
    return (rows.join(changed.select("set_a", "set_b", "component"), ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by 3-word shingles and a similarity of
    0.85, and whether the document is the one that its component keeps."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 3, 85).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
