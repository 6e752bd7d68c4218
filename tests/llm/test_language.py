"""Span labels against all sequences of languages, on sentences made up for the tests."""
from itertools import product

import numpy as np
import pytest

from boardkiln.llm.language import best_path, identify

EXAMPLES = {
    "en": ["the house stands near the river and the children play there", "she was reading when they came with the others"],
    "de": ["das Haus steht nicht weit vom Fluss und die Kinder spielen dort", "sie hat gelesen als die anderen schon zurück waren"],
    "ru": ["дом стоит у реки и дети играют там", "она читала когда пришли другие"],
}


def test_best_path_of_all():
    rng = np.random.default_rng(1)
    sizes = [0, 5, 1, 7, 3, 0]
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 3, (first[-1], 3)).astype(np.float32)
    got = best_path(scores, first, 2.5)
    value = lambda p, s: sum(s[i, k] for i, k in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
    for a, b in zip(first, first[1:]):
        best = max(value(p, scores[a:b]) for p in product(range(3), repeat=b - a))
        assert value(got[a:b], scores[a:b]) == pytest.approx(best, abs=1e-4)


def test_languages_and_spans(spark):
    examples = spark.createDataFrame([(t, k) for k, ts in EXAMPLES.items() for t in ts * 30] + [(None, "en"), ("x", None)],
                                     "text string, lang string")
    mixed = "The children were near the house. Die Kinder spielen nicht weit von dem Haus und lesen. Они играли там"
    texts = [mixed, None, "", "123 -- !", "the river and the house", "дети играют", "das Haus und die Kinder", "Ελλάδα", "the " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'de' as lang", "1 as score")
    got = {r.doc_id: r.language for r in identify(docs, examples).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5, 6, 8)] == ["und", "und", "und", "en", "ru", "de", "en"]
    assert got[7].lang in EXAMPLES and got[1].score == 0 and got[4].score == 1
    assert [mixed[s.start:s.end] for s in got[0].spans] == [
        "The children were near the house", "Die Kinder spielen nicht weit von dem Haus und lesen", "Они играли там"]
    assert [s.lang for s in got[0].spans] == ["en", "de", "ru"]
    assert {r.language.lang for r in identify(docs, examples.limit(0)).collect()} == {"und"}
    assert identify(docs.limit(0), examples).count() == 0
