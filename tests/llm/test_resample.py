"""Scores, draw and ranks against a plain version.  All texts are made up for the test."""
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from boardkiln.llm import resample as r


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_draw(rows, target, percent):
    """``doc_id: n_features, weight, score, rank``, as the definitions read."""
    found = [(i, *plain_features(text)) for i, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in plain_features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out = {}
    for i, _, f in found:
        weight = sum(map(gain, f)) // max(len(f), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-out[i][2], i) for i, n, _ in found if n >= 20)
    for rank, (_, i) in enumerate(able[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return out


def test_documents_are_drawn_as_defined(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abCDé9", k=rng.randrange(1, 6)))
    rows = [(i, rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.randrange(60)))) for i in range(800)]
    rows += [(900, None), (901, ""), (902, "x" * 70_000 + " y"), (903, "One " * 50_000), (904, "ä" * 40 + " " + "b" * 200)]
    target = [" ".join(word() for _ in range(300)), None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 as rank", "2 as words", "3 as row")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = {x.doc_id: [x.n_features, x.weight, x.score, x.rank] for x in r.resample(docs, items).collect()}
    assert got == plain_draw(rows, target, 25)
    assert sum(x[3] is not None for x in got.values()) > 100


@pytest.mark.parametrize("parts", [1, 7])
def test_cutoff_is_exact_among_ties(spark, parts):
    rng = random.Random(parts)
    keys = [(rng.choice([-5, 0, rng.randrange(50)]), rng.randrange(3), i) for i in range(3000)]
    table = spark.createDataFrame(keys, "low long, id long, row long").repartition(parts)
    for place in (1, 2, 700, 1500, 2999, 3000):
        assert tuple(r.cutoff(table, place)) == sorted(keys)[place - 1]


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, None)], "doc_id long, text string")
    got = r.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(x["rank"] for x in got if x["rank"]) == [1, 2, 3, 4]
    assert [x.score for x in got if x.doc_id == 3][0] == [x.score for x in got if x.doc_id == 3][1]
    assert r.resample(docs.limit(0), docs).count() == r.draw(docs, docs, percent=0).count() == 0


def test_hashes_equal_crc32():
    texts = ["", "a", "Ab cD", "ж" * 50 + " " + "q" * 63 + " " + "q" * 64 + " " + "q" * 65]
    _, text, bucket = r.features(pa.array(texts))
    for i, t in enumerate(texts):
        assert sorted(bucket[text == i].tolist()) == sorted(plain_features(t)[1])
