"""Fingerprints and their components against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from agrolake.llm import text_fingerprints as tf

SCHEMA = "doc_id long, text string, print string"


def _print(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _components(prints, reach):
    own = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= reach:
                    own[i] = own[j] = min(own[i], own[j])
    return own


def _texts():
    draw = random.Random(8)
    texts = []
    for size in (1, 2, 40):
        base = [f"w{draw.randrange(900)}" for _ in range(400)]
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(400)] = f"Changed{draw.randrange(10 ** 6)}"
            texts += [" ".join(copy)] * draw.choice([1, 1, 2])
    return texts + [None, "", " \n", "one", "ONE", "one two", "é Ü x y z", "a b\x0bc\x1cd e " * 300]


def test_components_match_brute_force(spark):
    texts = _texts()
    prints = [_print(t, 4) for t in texts]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in tf.fingerprint_components(docs, 4).collect()}
    assert [got[i]["print"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == _components(prints, 4)


def _clusters():
    """Fingerprints in chains and clusters."""
    draw = random.Random(3)
    prints = [0, 2 ** 64 - 1]
    for _ in range(250):
        x = draw.choice([draw.getrandbits(64), *prints])
        for _ in range(draw.randrange(1, 7)):
            x ^= 1 << draw.randrange(64)
        prints.append(x)
    return list(dict.fromkeys(prints))


@pytest.mark.parametrize("few", [tf.FEW, 1000])
def test_links_of_large_and_small_groups(monkeypatch, few):
    monkeypatch.setattr(tf, "FEW", few)
    prints = _clusters()
    groups = np.repeat([5, 6], [len(prints), 3])
    found = tf.linked(groups, np.array(prints + prints[:3], np.uint64), 4)
    assert found.tolist() == _components(prints, 4) + [len(prints) + k for k in _components(prints[:3], 4)]


@pytest.mark.parametrize("block", [tf.BLOCK, 20])
def test_every_link_is_found(spark, monkeypatch, block):
    monkeypatch.setattr(tf, "BLOCK", block)
    prints = _clusters()
    classes = spark.createDataFrame([(i, x - 2 ** 64 * (x >> 63)) for i, x in enumerate(prints)], "id long, print long")
    found = dict(map(tuple, tf.connected_components(tf.near_fingerprints(classes, 4)).collect()))
    assert [found.get(i, i) for i in range(len(prints))] == _components(prints, 4)


def test_a_very_long_text_is_read_whole(monkeypatch):
    text = ("ab " * 700_000 + "c d e").encode()
    assert len(np.fromiter(tf.shingle_hashes(text, 4), np.uint64)) == 700_000
    assert tf.fingerprints([text, None], 4).tolist() == [_print("ab ab ab ab", 4), 0]


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", ""), (7, "a b", ""), (7, "a b", ""), (3, "a b", "")], SCHEMA)
    got = [(r["doc_id"], r["component_id"]) for r in tf.fingerprint_components(docs).collect()]
    assert sorted(map(str, got)) == ["(3, 3)", "(7, 3)", "(7, 3)", "(None, None)"]
    assert tf.fingerprint_components(docs.limit(0)).count() == 0
