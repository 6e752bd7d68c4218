"""Mined negatives against a comparison of all pairs, and how much the coordinate lists rule out."""
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardkiln.llm import negatives as n

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, is_anchor):
    """As the definitions read, with Python's whole numbers."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in whole.items():
        if is_anchor(a):
            scores = sorted((-sum(x * y for x, y in zip(v, other)), i, their == label) for i, (their, other) in whole.items()
                            if i != a and len(other) == len(v))
            for p, positive, _ in [s for s in scores if s[2]][:5]:
                fit = [(s, i) for s, i, same in scores if not same and 30 * -p <= 100 * -s <= 90 * -p]
                out += [(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(fit[:10], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as rank", "3 as v").repartition(3)
    return sorted(tuple(r) for r in n.mine(docs, F.col("id") % 10 == 0, **options).collect())


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(n, "BUCKET", 50)
    monkeypatch.setattr(n, "BLOCK", 8)
    monkeypatch.setattr(n, "SHELF", 3)
    rng = np.random.default_rng(int(10 * spread))
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(0, 6, 700)] + spread * rng.normal(size=(700, 12))) * rng.choice([0.3, 1, 5], 700)[:, None]
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[20][1], i % 3) for i in range(150)]  # copies of one vector under many ids
    rows += [(2000, None, 1), (2010, [1.0] * 12, None), (2020, [float("nan")] + [1.0] * 11, 1), (2030, [None] + [1.0] * 11, 1),
             (2040, [float("inf")] * 12, 1), (2050, [0.0] * 12, 1), (2060, [], 1), (2070, [], 2), (2080, [2.0, 1.0], 1),
             (2081, [2.0, 1.0], 1), (2082, [1.0, 0.7], 2), (2090, [1.0] * 12, 77), (-10, [-1.0] * 12, 1), (None, [1.0] * 12, 1)]
    got = mined(spark, rows)
    assert got == plain(rows, lambda i: i % 10 == 0)
    assert len(got) > 1000


def test_repeated_rows_and_empty_tables(spark):
    rows = [(10 * i, [1.0, i / 9], i % 2) for i in range(9)]
    assert mined(spark, rows * 2) == plain(rows, lambda i: True)
    assert mined(spark, []) == []
    assert mined(spark, rows[:1]) == []


@pytest.mark.parametrize("dense, most", [(1.0, 0.2), (n.DENSE, 0.6)])
def test_lists_rule_out_most_rows_of_a_clustered_table(monkeypatch, dense, most):
    monkeypatch.setattr(n, "DENSE", dense)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(200, 16))
    v = np.round(300 * (centres[rng.integers(0, 200, 4000)] + 0.05 * rng.normal(size=(4000, 16)))).astype(np.int32)
    lengths = np.linalg.norm(v, axis=1)
    order = np.argsort(lengths)
    labels = np.zeros(4000, np.int64)
    low = np.full((40, 1), 0) + np.int64(0.9 * lengths[::100].astype(int)[:, None] ** 2)
    search = n.Search(np.arange(0, 4000, 100), labels[::100], v[::100], low, np.full((40, 1), 1 << 62), True, 5)
    for part in np.split(order, 40):
        units = n._units(v[part], lengths[part])
        search.visit(n.Bucket(part, labels[part], v[part], units, np.argsort(units, 0).T, lengths[part].min(), lengths[part].max()))
    scores = v[::100].astype(np.int64) @ v.T.astype(np.int64)
    for i, a in enumerate(range(0, 4000, 100)):
        exact = sorted((-s, j) for j, s in enumerate(scores[i].tolist()) if j != a and s >= low[i, 0])[:5]
        own = search.best[0][0] == i
        assert list(zip(-search.best[0][1][own], search.best[0][2][own])) == exact
    assert search.scored < most * scores.size
