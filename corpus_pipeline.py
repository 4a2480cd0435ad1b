"""From raw documents to training tokens, one stage after the other.

Each stage takes the documents that the one before it kept, and its result is written
and read again, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm import benchmark_leaks, byte_bpe, near_duplicates, personal_data, quality_classifier
from agrolake.sources.staging import staged
from agrolake.sources.tables import read_table


#: Words of the shortest benchmark item that costs a document its place.  Shorter ones turn up in
#: clean texts by chance; ``benchmark_leaks.benchmark_leaks`` reports them.
LEAST_ITEM_WORDS = 8


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier gives less than 0.3.  Null texts are scored
    as empty ones; each row is judged alone, whatever its id."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    scores = quality_classifier.quality_scores(rows, read_table(spark, tables_dir, "labels"), keep=("document",))
    return scores.filter("score >= 0.3").select("document.*")


def with_own_keys(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, its ``text``, and a key of its own as ``doc_id``: merged
    sources may repeat ids or lack them.  Written, so that the keys stay the same."""
    return staged(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("document")), "rows")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate component (5-word shingles, similarity 0.8):
    the one with the smallest id.  Rows count each, even if they share an id or have none, which
    comes last.  Texts without words, null ones too, have no copies and stay."""
    rows = with_own_keys(docs)
    found = staged(near_duplicates.near_duplicates(rows), "components")
    copies = found.filter("component_id < doc_id").select("doc_id", "component_id")
    first = copies.select("component_id").distinct().select(F.col("component_id").alias("doc_id"), "component_id")
    members = staged(copies.unionByName(first), "copies")
    ids = rows.select("doc_id", F.col("document.doc_id").alias("_id"))
    kept = members.join(ids, "doc_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "doc_id"))["doc_id"].alias("doc_id"))
    dropped = staged(members.join(kept, "doc_id", "left_anti").select("doc_id"), "duplicates")
    return rows.join(dropped, "doc_id", "left_anti").select("document.*")


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of at least ``LEAST_ITEM_WORDS`` words.  Each
    row is judged alone, whatever its id; null texts stay."""
    rows = with_own_keys(docs)
    found = benchmark_leaks.find_leaks(rows, read_table(spark, tables_dir, "benchmark"))
    leaks = staged(found.filter(F.col("n_words") >= LEAST_ITEM_WORDS).select("doc_id").distinct(), "leaks")
    return rows.join(leaks, "doc_id", "left_anti").select("document.*")


def redacted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts their characters anew.  All
    rows stay, and a null text stays null."""
    found = personal_data.redacted(docs)
    return found.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else found


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of each text, once its ids have been decoded
    and give the text back.  A null text has no ids; all rows stay."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, ranks, decoded=False)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark leaks", unleaked_documents),
    ("personal data", redacted_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
