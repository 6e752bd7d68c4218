"""Shared passages against a search for common runs of words.  Texts are made up for the tests."""
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from boardkiln.llm import passages
from boardkiln.llm.passages import repeated
from boardkiln.llm.tables import stage


def test_planted_passages(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    line, passages, rows, expected = text(12), [text(rng.choice([51, 60, 200])) for _ in range(12)], [], {}
    for i in range(240):
        words = text(rng.choice([10, 60, 300])) + line + text(30)
        if i % 3 == 0:
            p = passages[i // 3 % 12]
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
            expected[i] = (at, at + len(p))
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, ""), (302, "few words"), (302, "few words"), (303, rows[1][1]), (303, rows[1][1]), (None, rows[0][1])]
    near = text(100)
    rows += [(400, " ".join(near)), (401, " ".join(near[:70] + ["changed"] + near[71:])), (402, "same " * 20_000), (403, "same " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as start", "3 as signature")
    got = {}
    for r in repeated(docs).collect():
        got.setdefault(r.doc_id, set()).add((r.start, r.end, r.first_id))
    for i, (a, b) in expected.items():
        assert any(s <= a + 1 and e >= b - 1 and e - s <= b - a + 2 for s, e, _ in got[i])
    n = len(rows[1][1].split())
    assert got[303] == ({(0, n, 1)} if n >= 50 else set())
    assert 400 in got and 401 in got and None in got
    assert not got.keys() - expected.keys() - {1, 303, 400, 401, 402, 403, None}
    assert repeated(docs.limit(0)).count() == 0


def test_inserted_and_missing_words(spark):
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    long, block = text(1000), text(400)
    inserted = [w for i in range(0, 1000, 49) for w in [*long[i:i + 49], "new"]]
    missing = [w for i, w in enumerate(long) if i % 45]
    added = block[:200] + text(60) + block[200:]
    rows = [(1, long), (2, text(70) + inserted + text(90)), (3, missing), (4, text(33) + block), (5, added + text(20))]
    got = {(r.doc_id, r.start, r.end) for r in repeated(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()}
    spans = lambda doc: [(a, b) for i, a, b in got if i == doc]
    assert any(b - a > 950 for a, b in spans(1))
    assert any(a >= 65 and b - a > 950 for a, b in spans(2)) and any(b - a > 900 for a, b in spans(3))
    assert (33, 433) in spans(4) and (0, 460) in spans(5)


def test_passages_around_a_frequent_line(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    line, rows, expected = text(40), [], {}
    for i in range(700):
        words = text(30) + line + text(30)
        rows.append((i, " ".join(words)))
    for i in range(1000, 1200, 2):
        before, after = text(7), text(8)
        for k in (i, i + 1):
            rows.append((k, " ".join(text(20) + before + line + after + text(20))))
            expected[k] = i
    got = {}
    for r in repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, set()).add((r.start, r.end, r.first_id))
    missing = [k for k, i in expected.items() if not any(s <= 20 and e >= 75 and f in (i, i + 1) for s, e, f in got.get(k, ()))]
    assert not missing


def test_recall_of_short_near_copies(spark):
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(1_000_000)}" for _ in range(n)]
    rows, expected = [], []
    runs = lambda t, a: {tuple(t[i:i + 5]) for i in range(a, a + 46)}
    for i in range(0, 3000, 2):
        passage = text(50)
        other = [*passage]
        other[rng.randrange(50)] = "changed"
        one, two = text(20) + passage + text(20), text(15) + other + text(25)
        rows += [(i, " ".join(one)), (i + 1, " ".join(two))]
        # Every window of one text with every window of the other.
        a, b = ([runs(t, k) for k in range(len(t) - 49)] for t in (one, two))
        if any(len(x & y) >= 0.8 * len(x | y) for x in a for y in b):
            expected.append(i)
    found = {r.doc_id for r in repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(expected) > 1400 and len(found & set(expected)) >= 0.99 * len(expected)


def test_signatures_of_unshared_texts_are_not_written(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(1_000_000)}" for _ in range(n))
    shared, copied, written = text(60), text(300), {}

    def counted(df, name):
        table = stage(df, name)
        written[name] = max(written.get(name, 0), table.count())
        return table

    monkeypatch.setattr(passages, "stage", counted)
    rows = [(i, text(300)) for i in range(400)] + [(500, f"{text(40)} {shared}"), (501, f"{shared} {text(30)}")]
    rows += [(600 + i, copied) for i in range(50)]
    got = {(r.doc_id, r.first_id) for r in repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, _ in got} == {500, 501, *range(600, 650)} and {f for i, f in got if i >= 600} == {600}
    # The 400 other texts and the copies have some 60,000 signatures.
    assert written["signatures"] < 500


def test_memory_does_not_grow_with_the_batch():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(300)) for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(len(texts))), "text": texts})
    everything = np.full(1 << 10, 255, np.uint8)
    for function in (passages._minima(46), passages._signatures(46, everything), passages._runs):
        tracemalloc.start()
        rows = sum(b.num_rows for b in function(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows >= len(texts) and peak < 50e6


def test_workers_get_small_batches(spark, monkeypatch):
    name, during = "spark.sql.execution.arrow.maxBytesPerBatch", set()
    before = spark.conf.get(name)
    monkeypatch.setattr(passages, "stage", lambda df, folder: during.add(spark.conf.get(name)) or stage(df, folder))
    text = " ".join(f"w{i}" for i in range(60))
    assert repeated(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).count() == 2
    assert during == {str(passages.BATCH_BYTES)} and spark.conf.get(name) == before
