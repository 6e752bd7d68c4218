"""Credential spans against the patterns applied to whole texts.  All credentials here are made up for the tests."""
import random
import re

from pyspark.sql import functions as F

from boardkiln.llm.secrets import learn, redact, scan

ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, b, kind in sorted(spans)]


def text_of(rng):
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    parts = [lambda: rng.choice(["wörter", "ſecret", "und", "therebetween", "mail.example.com", "AKIA", "token: api_key: "]),
             lambda: f"{rng.choice(['Password', 'API_KEY', 'apikey', 'toKen'])}{rng.choice(['=', ' : ', '": '])}"
                     f"{rng.choice(['', chr(34)])}{some('abcXYZ019+/_.=-', rng.choice([5, 12, 30]))}",
             lambda: "AKIA" + some(upper + digits, rng.choice([6, 16])), lambda: some("0123456789abcdef", rng.choice([12, 40]))]
    return " ".join(rng.choices(parts, [9, 1, 1, 1])[0]() for _ in range(rng.choice([1, 20, 200])))


def test_base_spans_stay_and_new_formats_are_found(spark):
    rng = random.Random(3)
    rows = [(i, text_of(rng)) for i in range(300)]
    fresh = "AKIB" + "Q7Z2M5K8P1X4T6W9"  # built like an access key, but not one by the pattern
    rows += [(900, f"see {fresh} there"), (901, None), (902, ""), (903, "é" * 50_000 + " token=" + "a1" * 9), (903, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kind", "2L as n_chars", "3 as secrets_")
    got = {(r.doc_id, r.text): [tuple(s) for s in r.secrets] for r in scan(docs).collect()}
    for doc_id, text in rows:
        assert [s for s in got[doc_id, text] if s[0] != "format"] == expected(text)
    assert got[900, f"see {fresh} there"] == [("format", 4, 24)]
    ordinary = [s for r in got.values() for s in r if s[0] == "format"]
    assert len(ordinary) < 10
    clean = {(r.doc_id, r.text) for r in redact(docs).where(F.col("n_chars").eqNullSafe(F.length("text"))).collect()}
    assert {(900, "see [secret] there"), (901, None), (902, ""), (903, "x")} <= clean and len(clean) == len(set(rows))
    assert not any(expected(text) for _, text in clean)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [r.secrets for r in scan(docs).collect()] == [[]]
    assert scan(docs.limit(0)).count() == 0


def test_a_kind_in_few_texts_is_learned_from_all_of_them(spark):
    rng = random.Random(5)
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
    rows = [(f"{i} plain words and another-longish-word {key() if i % 20 == 0 else ''}",) for i in range(800)]
    formats = learn(spark.createDataFrame(rows, "text string"), texts=30)
    assert len(formats.credentials) == 1 and formats.ordinary is not None
