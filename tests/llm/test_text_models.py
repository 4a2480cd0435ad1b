"""Classifiers and languages: held-out accuracy on the stored documents, and exact parts by brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agrolake.llm import language_id, quality_classifier, toxicity


def _accuracy(scored, labels, label):
    told = scored.filter("held_out").join(labels.dropDuplicates(["doc_id"]), "doc_id")
    return told.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root + "/sf0.1"


def test_quality_of_unseen_documents(spark, tables):
    labels = spark.read.parquet(tables + "/labels.parquet")
    assert _accuracy(quality_classifier.document_quality(spark, tables), labels, "quality") > 0.97


def test_toxicity_of_unseen_documents(spark, tables):
    labels = spark.read.parquet(tables + "/labels.parquet")
    scored = toxicity.document_toxicity(spark, tables)
    assert _accuracy(scored, labels, "toxic") > 0.97
    assert _accuracy(scored, labels.filter("toxic = 1"), "toxic") > 0.75
    assert _accuracy(scored, labels.filter("toxic = 0"), "toxic") > 0.99


def test_language_of_unseen_documents(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).filter("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_mixed_text_has_a_span_for_each_language(spark):
    # Made up for the test: two languages of two words each, and one in another script.
    rows = [(i, text * 5, lang) for i, (text, lang) in enumerate([("bada boda ", "x"), ("kiki tiki ", "y"), ("жук лук ", "z")] * 4)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, "bada boda " * 9 + "kiki tiki " * 12 + "жук"), (2, None), (3, "12 !"), (None, "лук")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_id.label_languages(mixed, model, penalty=3.0).collect()}
    assert [(s["start"], s["end"], s["lang"]) for s in got[1]["spans"]] == [(0, 89, "x"), (90, 209, "y"), (210, 213, "z")]
    assert got[1]["lang_pred"] == "y" and got[None]["lang_pred"] == "z"
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (2, 3)] == [("und", 0.0)] * 2


def test_blocks_give_the_path_of_one_pass():
    lengths = [0, 1, 63, 64, 65, 300, 0, 129]
    first = np.concatenate([[0], np.cumsum(lengths)])
    scores = (np.random.default_rng(0).normal(size=(first[-1], 3)) * 3).astype(np.float32)
    labels = language_id.viterbi(scores, first, 4.0)
    for start, end in zip(first, first[1:]):
        best, came = np.zeros(3), []
        for word in scores[start:end]:
            top = best.argmax()
            came.append(np.where(best[top] - 4 > best, top, np.arange(3)))
            best = np.maximum(best, best[top] - 4) + word
        at, path = best.argmax(), []
        for back in came[::-1]:
            path.append(at)
            at = back[at]
        assert path[::-1] == labels[start:end].tolist()


@pytest.mark.parametrize("job", [quality_classifier.quality_scores, toxicity.toxicity_scores])
def test_scores_without_labels_and_of_odd_texts(spark, job):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "some words here", "c")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, 0), (1, None, None), (None, 0, 1)], none.schema)
    for labels in (none, some):
        assert all(0 <= r["score"] <= 1 for r in job(docs, labels).collect())
        assert job(docs, labels).count() == 3
    assert job(docs.limit(0), some).count() == 0


def test_repeated_words_share_a_feature():
    found = [quality_classifier.features(pa.array([t]))[0] for t in ("so so so", "no no no")]
    assert len(set(found[0]) & set(found[1])) == 1
