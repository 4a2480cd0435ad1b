"""Test items of benchmarks inside documents.

A document holds many more shingles than a test item, so a MinHash signature of the
document would lose the item.  Instead, items are partitioned by size, and each
partition keeps a few hashes of its items, as many as leave at least one in any text
that contains enough of the item.  They are the lowest ones among the shingles that the
fewest items share, so that a phrase of many questions doesn't lead to all of them.
Documents are searched for these hashes, and only pairs with a hit are compared shingle
by shingle.  An item shorter than a shingle is searched for as one run of all its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.sources.staging import staged
from agrolake.sources.tables import read_table

#: Rows of hashes or ids (16 bytes each) up to which a table is sent to all executors;
#: beyond them the join shuffles.
SMALL = 2_000_000
#: Characters of scripts that part no words by spaces (Thai to Tibetan, Burmese, Khmer, kana,
#: Chinese); each counts as a word.  The range ahead rules most others out at once.
_UNSPACED = (r"(?=[\u0E00-\x{323AF}])[\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
             r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}]")


def _worded(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the ``_words`` of every text: runs of letters and digits in any case, and
    single characters of scripts without spaces."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")
    return texts.select(key, F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("_words"))


def _runs(length: int) -> str:
    """SQL for the hash of every run of ``length`` words."""
    run = ", ".join(f"_words[i + {k}]" for k in range(length))
    return (f"if(size(_words) < {length}, cast(array() as array<bigint>), "
            f"transform(sequence(0, size(_words) - {length}), i -> xxhash64({run})))")


def shingled(texts: DataFrame, key: str, text: str, lengths: list[int]) -> DataFrame:
    """``key`` and the hash of every run of as many words as one of ``lengths``."""
    return _worded(texts, key, text).select(key, F.explode(F.expr(f"concat({', '.join(map(_runs, lengths))})")).alias("shingle"))


def item_shingles(items: DataFrame, text: str, size: int) -> DataFrame:
    """``item_id``, the hash of every run of ``size`` words, or of all words where there are
    fewer, the ``length`` of these runs and the item's ``n_words``."""
    runs = " ".join(f"when {k} then {_runs(k)}" for k in range(1, size + 1))
    return (_worded(items, "item_id", text).withColumn("n_words", F.size("_words"))
            .withColumn("length", F.least("n_words", F.lit(size))).filter("length > 0")
            .select("item_id", "n_words", "length", F.explode(F.expr(f"case length {runs} end")).alias("shingle")).distinct())


def _sent(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL else table


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8,
               text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, the share ``containment`` of the item's shingles that the document
    holds, and the item's ``n_words``, for every pair in which it reaches the given value.

    Rows that share a ``doc_id`` count as one document, and those that share an ``item_id``
    as one item.  Rows without an id and texts without words are in no pair.  An item of fewer
    than ``size`` words is in every document that has them in a row, common words too.
    """
    shingles = staged(item_shingles(items.filter("item_id is not null"), text, size), "item-shingles")
    lengths = [r[0] for r in shingles.select("length").distinct().collect()] or [size]
    shared = shingles.groupBy("shingle").agg(F.count_distinct("item_id").alias("n_items"))
    sizes = staged(shingles.join(shared, "shingle").groupBy("item_id").agg(
        F.max("n_words").alias("n_words"), F.count_distinct("shingle").alias("n_shingles"),
        F.sort_array(F.collect_set(F.struct("n_items", "shingle"))).alias("_rarest")), "item-sizes")
    # An item of a partition has up to twice its least number of shingles.  A text that holds
    # the given share of them lacks fewer than the sketch keeps.
    most = F.pow(2.0, F.floor(F.log2("n_shingles")) + 1)
    kept = F.slice("_rarest", 1, F.floor(most * (1 - containment) + 1e-9).cast("int") + 1)
    sketches = staged(sizes.select("item_id", F.explode(kept).alias("_kept")).select("item_id", "_kept.shingle"), "item-sketches")
    named = docs.filter("doc_id is not null")
    hits = staged(shingled(named, "doc_id", text, lengths).join(_sent(sketches.select("shingle").distinct()), "shingle")
                  .select("doc_id", "shingle").distinct(), "hits")
    pairs = hits.join(sketches, "shingle").select("doc_id", "item_id").distinct()
    again = named.join(_sent(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    held = (shingled(again, "doc_id", text, lengths).join(_sent(shingles.select("shingle").distinct()), "shingle")
            .select("doc_id", "shingle").distinct())
    return (pairs.join(shingles.select("item_id", "shingle").distinct(), "item_id").join(held, ["doc_id", "shingle"])
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"))
            .join(_sent(sizes.select("item_id", "n_words", "n_shingles")), "item_id")
            .select("doc_id", "item_id", (F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_words")
            .filter(F.col("containment") >= containment))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
