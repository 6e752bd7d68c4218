"""The network's quick scoring against its plain definition, calibration, and odd rows.  Texts are made up for the tests."""
import random

import numpy as np
import pyarrow as pa
import pytest

from boardkiln.llm import toxicity as t


def test_scores_follow_the_definition():
    network = t.Network(3)
    texts = ["", "one", "two words", "the longer text has some more words", "x", None]
    found, ids = t.word_ids(pa.array(texts))
    got = network.logits(network.table(), ids, found.first)
    for i in range(len(texts)):
        vectors = network.embedding[ids[found.first[i]:found.first[i + 1]]].sum(1)
        want = network.start[0]
        for k, n in enumerate(t.WIDTHS):
            values = [sum(vectors[a + j] @ network.filters[k][j] for j in range(n)) for a in range(len(vectors) - n + 1)]
            want += np.maximum(np.max([*values, np.zeros(t.FILTERS)], axis=0), 0) @ network.output[k]
        assert got[i] == pytest.approx(want, abs=1e-4)


def test_cut_makes_fewest_errors():
    z, y = np.array([0.0, 1, 2, 5, 6]), np.array([0, 0, 1, 1, 1])
    assert 1 < t._cut(z, y, np.ones(5)) < 2
    assert t._cut(z, np.zeros(5, int), np.ones(5)) > 6


def test_learns_and_handles_odd_rows(spark):
    rng = random.Random(1)  # "blorg" stands for an abusive word, met with endings of all kinds
    text = lambda bad: " ".join(rng.choices([f"w{i}" for i in range(200)], k=40) + [f"blorg{rng.choice('abcdefgh')}"] * bad)
    rows = [(i, text(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (601, None), (602, ""), (None, "w1 blorgx"), (5, "w1 w2")], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as toxic", "2 as label", "3 as features")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (601, None), (7, 5)], "doc_id long, toxic int")
    got = t.score_documents(docs, labels).collect()
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    wrong = [r for r in got if r.doc_id and 400 <= r.doc_id < 600 and (r.score >= t.CUT) != (r.doc_id % 3 == 0)]
    assert len(wrong) <= 4
    assert {r.score for r in t.score_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert t.score_documents(docs.limit(0), labels).count() == 0
