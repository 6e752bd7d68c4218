"""Benchmark passages against a word-by-word search.  All texts are made up for the tests."""
import random
import re

import pytest

from boardkiln.llm.decontaminate import find_items, without_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    for doc_id, text in docs:
        have, hit, ids = split(text), set(), set()
        for item_id, item in items:
            want = split(item)
            n = min(window, len(want))
            windows = {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if n else set()
            for i in range(len(have) - n + 1):
                if n and tuple(have[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= {str(item_id)} - {"None"}
        yield doc_id, len(have), len(hit), sorted(ids)


def compare(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as key", "3 as row")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "4 as doc_id", "5 as words")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in find_items(d, b).collect()), key=str)
    assert got == sorted(expected(docs, items), key=str)
    return d, b, got


def test_random_passages(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["ab", "Ab", "é", "c1", "dd", "ee,", "f-g"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 6, 11, 25]))) for i in range(12)]
    docs = [(i, f"{text(20)}. {rng.choice(items)[1].upper() if i % 3 else ''} {text(9)}") for i in range(60)]
    _, _, got = compare(spark, docs, items)
    assert any(r[2] for r in got)


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(30))
    items = [(1, words), (1, words), (2, None), (3, ""), (4, "solo"), (None, "null id here"), (5, "?!")]
    docs = [(1, None), (2, ""), (3, words), (3, words), (3, "other"), (None, "x null ID here"), (4, "Solo solo"),
            (5, "w0 w1 w2 w3 w4 w5 w6 w7 w8"), (6, (words + "\n") * 400), (7, "w3 w4 w5 w6 w7-w8 w9 w10 w11 w12")]
    d, b, _ = compare(spark, docs, items)
    kept = without_items(d, b)
    assert kept.columns == d.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5]


@pytest.mark.parametrize("docs,items", [([], [(1, "a b c")]), ([(1, "a b c")], [])])
def test_empty_tables(spark, docs, items):
    compare(spark, docs, items)
