"""Fingerprints and groups against a comparison of all pairs.  All texts are made up for the tests."""
import random

import pytest
from pyspark.sql import functions as F

from boardkiln.llm.simhash import fingerprint, first_of_each, near_duplicates, near_links


def groups(pairs, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_fingerprint_agrees_with_sparks_hash(spark):
    """Spark's xxhash64 is XXH64 with seed 42, so one shingle's fingerprint equals it."""
    texts = ["one", "Two  words", "three little Words", "é x\ty"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    norm = F.translate(F.regexp_replace("t", "[ \t]+", " "), "TW", "tw")
    for r in df.select("t", F.xxhash64(norm).alias("h")).collect():
        assert fingerprint(r.t) == r.h
    bits = [fingerprint(t) for t in ("a b c", "b c d")]
    assert fingerprint("A b\nc D") == bits[0] & bits[1]  # over half of two is both
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("radius", [0, 3])
def test_links_connect_what_all_pairs_do(spark, radius):
    rng = random.Random(radius)
    marks = {rng.getrandbits(64) - (1 << 63) for _ in range(150)} | {0, -1}
    for m in list(marks):
        for _ in range(rng.choice([0, 0, 5, 40])):
            m ^= sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 3, 4])))
            marks.add(m)
    found = near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), radius).collect()
    exact = [(a, b) for a in marks for b in marks if a < b and ((a ^ b) % 2**64).bit_count() <= radius]
    assert groups(found, marks) == groups(exact, marks)
    assert len(found) < 20 * len(marks)


def test_documents(spark):
    rng = random.Random(1)
    base = " ".join(f"w{rng.randrange(9999)}" for _ in range(3000))
    rows = [(5, base), (3, base), (3, base), (9, base + " end"), (2, "Other words here"), (None, "other WORDS here"),
            (7, None), (8, ""), (None, "nobody knows this one"), (None, "nobody knows this one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as mark", "2 as component_id")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (9, 3), (2, 2), (None, 2), (7, 7), (8, 7),
                          (None, None), (None, None)], key=str)
    kept = first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "7", "None"]
    assert near_duplicates(docs.limit(0)).count() == first_of_each(docs.limit(0)).count() == 0
