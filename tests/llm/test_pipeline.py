"""The pipeline's stages on stored tables with odd rows, and with columns that share names used inside."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(odd_dir + "/documents.parquet")
    for name in ("score", "known", "document", "component_id", "_text"):
        docs = docs.withColumn(name, F.lit("own"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, odd_dir).select(*docs.columns), "test-stage")
        assert docs.filter("known = 'own' and document = 'own'").count() == docs.count() > 0, name
    assert docs.count() < before
    assert docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").count() == 0
    assert docs.filter(F.col("text").rlike(r"[a-z0-9]@mail\d+\.example\.com")).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert last.columns == ["doc_id", "token_ids", "n_tokens"] and last.count() == docs.count()


def test_rows_that_repeat_or_lack_ids_are_judged_each(spark, odd_dir):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    docs = spark.createDataFrame([(7, a), (7, b), (3, a), (None, c), (None, c), (None, d), (9, d), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, odd_dir)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(3, a), (7, b), (None, c), (9, d), (None, None)]))
    item = spark.read.parquet(odd_dir + "/benchmark.parquet").filter("length(text) > 60").first()["text"]
    docs = spark.createDataFrame([(7, a), (7, item), (None, item), (None, c)], "doc_id long, text string")
    assert sorted(map(str, map(tuple, corpus_pipeline.unleaked_documents(spark, docs, odd_dir).collect()))) == sorted(map(str, [(7, a), (None, c)]))


def test_short_benchmark_items_cost_no_document(spark, scratch_dir):
    """Made-up benchmark: a common word, a short question and a long one."""
    long_item = "which of these two towers by the sea was built first"
    spark.createDataFrame([(1, "the"), (2, "who wrote faust"), (3, long_item)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat"), (2, "Who wrote Faust?"), (3, f"so {long_item}?"), (4, None)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.unleaked_documents(spark, docs, scratch_dir).collect()) == [1, 2, 4]


def test_very_long_texts(spark, odd_dir):
    text = " ".join(f"word{i % 9973}" for i in range(200_000)) + " write to someone@mail.example"  # made up
    docs = spark.createDataFrame([(1, text, 5), (2, text, 5), (3, "short", 5)], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.unleaked_documents, corpus_pipeline.redacted_documents):
        docs = corpus_pipeline.staged(stage(spark, docs, odd_dir), "test-stage")
    clean = text.replace("someone@mail.example", "[EMAIL]")
    assert sorted(map(tuple, docs.collect())) == [(1, clean, len(clean)), (3, "short", 5)]
    tokens = corpus_pipeline.encoded_documents(spark, docs, odd_dir).collect()
    assert sorted(r["n_tokens"] > 200_000 for r in tokens) == [False, True]


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(odd_dir + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, odd_dir), "test-stage")
    assert docs.count() == 0
