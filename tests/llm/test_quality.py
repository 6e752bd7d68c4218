"""Votes against a plain search for neighbours, and held-out accuracy on texts made up for the test."""
import random

import numpy as np
import pytest

from boardkiln.llm import quality as q


def test_votes_follow_the_definition():
    rng = np.random.default_rng(2)
    rows, labels = rng.random((80, 30)).astype(np.float32), rng.integers(0, 2, 80).astype(float)
    voters = q.Voters.of(rows, labels)
    for row, got in zip(rows[:9], voters.vote(rows[:9])):
        x = (row - voters.centre) @ voters.directions
        near = sorted(((v @ x / np.linalg.norm(x), y) for v, y in zip(voters.vectors, labels)), reverse=True)[:q.NEIGHBOURS]
        weights = [np.exp(q.STEEPNESS * (c - 1)) for c, _ in near]
        assert got == pytest.approx(np.dot(weights, [y for _, y in near]) / sum(weights), abs=1e-4)


def test_learns_style_and_handles_odd_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.choice([2, 4, 7])))
    bad = [lambda: " | ".join(word() for _ in range(50)), lambda: f"{word()} " * 50, lambda: "!! ".join(word().upper() for _ in range(50))]
    text = lambda good: ". ".join(" ".join(word() for _ in range(8)) for _ in range(6)) if good else rng.choice(bad)()
    rows = [(i, text(i % 3 > 0)) for i in range(500)] + [(600, None), (601, ""), (None, "x"), (3, "again " * 9), (3, "again " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as quality", "2 as features", "3 as label")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(350)] + [(None, 1), (600, None), (7, 9)], "doc_id long, quality int")
    got = q.score_documents(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= q.CUT) != (r.doc_id % 3 > 0) for r in got if r.doc_id and 350 <= r.doc_id < 500) <= 5
    assert {r.score for r in q.score_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert q.score_documents(docs.limit(0), labels).count() == 0
