"""Links and groups against all pairs."""
import numpy as np

from boardkiln.llm.embeddings import near_duplicates


def expected(rows, cosine=0.93):
    ok = lambda e: e and all(x is not None and np.isfinite(x) for x in e) and any(e)
    links = [set() for _ in rows]
    for i, (a, e, k) in enumerate(rows):
        for j, (b, f, m) in enumerate(rows[:i]):
            if None not in (a, b, k, m) and k == m and ok(e) and ok(f) and len(e) == len(f):
                x, y = np.float32(e).astype(float), np.float32(f).astype(float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                    links[i].add(j)
                    links[j].add(i)
    low = [r[0] for r in rows]
    for _ in rows:
        low = [min([low[i], *(low[j] for j in links[i])]) if low[i] is not None else None for i in range(len(rows))]
    return sorted(((r[0], len(links[i]), low[i]) for i, r in enumerate(rows)), key=str)


def compare(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as key", "2 as node", "3 as n")
    got = near_duplicates(df).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == expected(rows)


def test_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        base = rng.normal(size=16)
        for _ in range(rng.choice([1, 2, 12])):
            rows.append((len(rows) * 7 % 1009, (base + rng.normal(0, rng.choice([0.05, 0.3]), 16)).tolist(), int(i % 2)))
    rows += [(5000 + i, rows[3][1], rows[3][2]) for i in range(30)]
    compare(spark, rows)


def test_odd_rows(spark):
    v, nan, inf = [1.0, 2.0, 0.0], float("nan"), float("inf")
    compare(spark, [(1, v, 1), (2, v, 1), (2, v, 1), (3, v, None), (4, v, 2), (None, v, 1), (5, None, 1), (6, [], 1), (7, [0.0] * 3, 1),
                    (8, [nan, 1.0, 1.0], 1), (9, [inf, 1.0, 1.0], 1), (10, [1.0, None, 0.0], 1), (11, [1.0], 1), (12, [2.0], 1),
                    (13, [-1.0], 1), (14, [1e30, 2e30, 0.0], 1), (15, [1.0, 2.0], 1), (16, [1e-40, 2e-40, 0.0], 1)])
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_short_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(1000 * size + i, rng.normal(size=size).tolist(), size) for size in range(1, 9) for i in range(60)]
    compare(spark, rows)
