"""Measures against a plain version, reliability on made-up votes, and verdicts on texts made up for the test."""
import random
import re
from collections import Counter

import numpy as np
import pytest

from boardkiln.llm import rules

ODD = [None, "", " \t\n\r ", "one", "a a a a", "a b c a b", "# $ | <b>\n\n# $ | <b>\n # $ | <b>", "é\xa0ü ж\x0bx\x00y",
       "x\n y\nx\ny \n y\n", "a\nb\na\n", "same line\r\nsame line\nsame line", "word " * 40_000 + "\nend", "z" * 1_500_000]


def plain(text):
    """The five main measures, as their definitions read."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_measures_follow_their_definitions(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab #é\n", [5, 5, 6, 1, 1, 2], k=rng.randrange(200))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for r in rules.judge(rows).collect():
        assert tuple(r.m)[:5] == plain(texts[r.doc_id]), texts[r.doc_id] and texts[r.doc_id][:80]
        n, again = r.m.n_words, r.m.n_repeat_words
        assert r.failed == (n < 50 or 100 * again > 50 * n)
        assert not (r.failed and r.kept)


def test_reliability_is_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    good, right = rng.random(50_000) < 0.7, np.array([0.95, 0.8, 0.7, 0.9, 0.6])
    votes = np.where((rng.random((len(good), 5)) < right) == good[:, None], 1, -1) * (rng.random((len(good), 5)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = rules.Reliability.of(patterns, counts.astype(float))
    assert found.good == pytest.approx(0.7, abs=0.03)
    assert found.right == pytest.approx(np.stack([right, right], 1), abs=0.04)
    verdict = found.probability(votes) > 0.5
    best_single = ((votes[:, 0] > 0) == good).mean()
    assert (verdict == good).mean() > best_single


def test_poor_texts_go_and_clean_ones_stay(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.choice([3, 4, 7])))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)) for _ in range(8)) + "."
    poor = [lambda: " ".join(word() + "%%%" for _ in range(70)), lambda: " ".join(word().upper() + "!!" for _ in range(70)),
            lambda: " | ".join(word() for _ in range(70))]
    rows = [(i, rng.choice(poor)() if i % 6 == 0 else prose()) for i in range(600)]
    rows += [(None, None), (7, ""), (7, rows[1][1]), (7, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as m", "2 as kept", "3 as n_words")
    kept = rules.without_poor(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i in range(600) if i % 6] + [7, 7])
    assert rules.judge(docs.limit(0)).count() == rules.without_poor(docs.limit(0)).count() == 0
