"""Near-duplicates and benchmark leaks against brute force over small made-up texts."""

import random

import pytest

from agrolake.llm import benchmark_leaks as leaks
from agrolake.llm import near_duplicates as nd
from agrolake.llm.benchmark_leaks import find_leaks
from agrolake.operators.components import connected_components


def _words(draw, n):
    return [draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(500)) for _ in range(n)]


def _texts():
    """Groups of copies with a few words changed, exact copies, and texts alone."""
    draw = random.Random(4)
    texts = []
    for size in (1, 2, 5, 60):
        base = _words(draw, 120)
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randrange(9)):
                copy[draw.randrange(len(copy))] = "changed" + str(draw.randrange(10 ** 6))
            texts += [" ".join(copy)] * draw.choice([1, 1, 2])
    return texts + ["one two", "One  TWO", "one", "", " \n", None]


def _components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    own = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    own[i] = own[j] = min(own[i], own[j])
    return own, [len(s) for s in sets]


@pytest.mark.parametrize("size, percent, block", [(3, 85, nd.BLOCK), (5, 80, nd.BLOCK), (3, 85, 1000)])
def test_components_match_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bands string")
    got = {r["doc_id"]: r for r in nd.near_duplicates(docs, size, percent).collect()}
    own, sizes = _components(texts, size, percent)
    assert [got[i]["component_id"] for i in range(len(texts))] == own
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in nd.near_duplicates(docs, 3).collect() if r["doc_id"]) == [("3", 3), ("7", 3), ("7", 3)]
    assert nd.near_duplicates(docs, 3).filter("doc_id is null").first()["component_id"] is None
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 200)}


def test_leaks_match_brute_force(spark):
    draw = random.Random(2)
    items = [" ".join(_words(draw, n)) for n in (4, 5, 9, 30, 31, 64, 65, 80)]
    texts = []
    for k in range(60):
        words = items[k % len(items)].split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = "other"
        texts.append(" ".join(_words(draw, draw.randrange(400)) + words + _words(draw, 50)).upper())

    def shingles(text, size):
        words = text.lower().split()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    expected = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items)
                if (n := min(5, len(item.split()))) and len((s := shingles(item, n)) & shingles(t, n)) >= 0.8 * len(s) - 1e-12}
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[3]), (99, None), (1, texts[1])], "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (None, items[3]), (50, None), (2, items[2])], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, tests).collect()} == expected
    assert len(expected) > 20
    assert find_leaks(docs, tests.limit(0)).count() == 0 and find_leaks(docs.limit(0), tests).count() == 0


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "日本で一番高い山は何ですか"), (3, "中国的首都"), (4, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(10, "Quiz: who wrote FAUST, and when"), (11, "who wrote of Faust"), (12, "問題。日本で一番高い山は何ですか？富士山です"),
                                  (13, "北京是中国的首都。"), (14, "中国的大首都"), (15, "")], "doc_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, items).collect()} == {(10, 1, 1.0, 3), (12, 2, 1.0, 13), (13, 3, 1.0, 5)}


def test_a_phrase_that_many_items_share_leads_to_none_of_them(spark, monkeypatch):
    """Made-up questions that begin alike, in documents that only share their beginning."""
    phrase = "which one of the following statements about this picture is true"
    items = [f"{phrase} a{i} b{i} c{i} d{i} e{i} f{i}" for i in range(40)]
    texts = [f"{phrase} or is it not x{i}" for i in range(200)] + [f"so {items[7]} yes", items[8].upper()]
    docs = spark.createDataFrame([(i, t, "own", 5) for i, t in enumerate(texts)], "doc_id long, text string, shingle string, n_words int")
    tests = spark.createDataFrame([(i, t, "own", 5) for i, t in enumerate(items)], "item_id long, text string, shingle string, length int")
    pairs = []
    keep = leaks.staged
    monkeypatch.setattr(leaks, "staged", lambda df, name: pairs.append((name, table := keep(df, name))) or table)
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, tests).collect()} == {(200, 7), (201, 8)}
    assert {r["doc_id"] for r in dict(pairs)["hits"].collect()} == {200, 201}


def test_an_item_in_a_very_long_text(spark):
    words = [f"w{i % 7919}" for i in range(300_000)]
    item = " ".join(f"q{i}" for i in range(12))
    docs = spark.createDataFrame([(1, " ".join([*words, item, *words])), (2, " ".join(words))], "doc_id long, text string")
    assert [r["doc_id"] for r in find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()] == [1]
