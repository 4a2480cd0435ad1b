"""Hard negatives against scoring all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agrolake.llm import hard_negatives as hn


def _expected(rows, is_anchor):
    """Rows are (id, label, whole numbers)."""
    out = []
    for a, label, x in filter(is_anchor, rows):
        scored = sorted((-int(x @ y), b, other) for b, other, y in rows if b != a)
        for s, positive in [(s, b) for s, b, other in scored if other == label][:5]:
            wanted = [(t, b) for t, b, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, positive, k + 1, b, -s, -t) for k, (t, b) in enumerate(wanted)]
    return sorted(out)


def _vectors(draw, n, dims, spread):
    centres = draw.normal(size=(6, dims))
    return (centres[draw.integers(0, 6, n)] + spread * draw.normal(size=(n, dims))).round(1)


@pytest.mark.parametrize("dims, spread, at_once", [(64, 0.5, hn.AT_ONCE), (3, 1.0, 7), (17, 0.0, hn.AT_ONCE)])
def test_all_pairs_agree(spark, monkeypatch, dims, spread, at_once):
    monkeypatch.setattr(hn, "AT_ONCE", at_once)
    draw = np.random.default_rng(dims)
    x, labels = _vectors(draw, 400, dims, spread), draw.integers(0, 4, 400)
    odd = [(None, 1, [1.0] * dims), (900, None, [1.0] * dims), (910, 1, None), (920, 1, [None] * dims), (930, 2, [float("nan")] * dims), (940, 2, [1.0])]
    rows = [(i, int(k), v.tolist()) for i, (k, v) in enumerate(zip(labels, x))]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, label int, embedding array<double>, id string").repartition(5)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    whole = [(i, k, np.floor(np.array(v) * 256).astype(int)) for i, k, v in rows]
    expected = _expected(whole, lambda r: r[0] % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, "a", [1.0, 2.0]), (2, "b", [1.0, 2.0])], "vec_id long, label string, embedding array<double>")
    assert hn.hard_negatives(table, F.lit(False)).count() == hn.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(table, F.lit(True)).count() == 0  # no other row of the same label


def test_bounds_hold_every_score():
    draw = np.random.default_rng(0)
    x, y = draw.integers(-300, 300, (2, 100, 37)).astype(float)
    for segments in (1, 4, 16, 100):
        (a, da), (b, db) = hn.summary(x, segments), hn.summary(y, segments)
        assert (np.abs(x @ y.T - a @ b.T) <= da @ db.T + 1e-6).all()


def test_a_query_keeps_its_best_rows_over_many_parts():
    queries = pa.table({"query": [7], "own": [0], "label": [1], "same": [False], "low": [-1.0], "high": [50.0], "_x": [[1, 0]]})
    search, ids = hn.Search(queries, 2), np.arange(100)
    for part in np.array_split(ids, 9):
        x = np.stack([part % 60, part], axis=1).astype(float)
        search.look(part, part % 2, x, [hn.summary(x, s) for s in hn.SEGMENTS])
    assert [p.tolist() for p in search.best] == [[0, 0], [50, 48], [50, 48]]
