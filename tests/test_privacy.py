"""Personal-data screening against a plain-Python model using Python's own regex engine."""
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from boardkiln.functions.pii import EMAIL, PHONE, first_match, masked
from boardkiln.operators import merge as M
from boardkiln.operators import privacy as P

SFS = ["odd", "sf0.1"]


def test_allow_pii_skips_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    rows = P.pii_gate(M.merge_of(spark, root), allow_pii=True).collect()
    assert rows and all(r.n_findings is None and r.blocked is False for r in rows)


# Values made up for the test; none belongs to a real person.
VALUES = [
    ("010-1234-5678", "010-12…", None),
    ("011 123 4567", "011 12…", None),
    ("01912345678", "019123…", None),
    ("010-１２３４-５６７８", "010-１２…", None),
    ("0.0101234567", "010123…", None),
    ("kim+a@example.com", None, "kim+a@…"),
    ("홍길동@예시.한국", None, "홍길동@예시…"),
    ("a@b.co", None, "a@b.co…"),
    ("012-1234-5678", None, None),
    ("02-123-4567", None, None),
    ("010.1234.5678", None, None),
    ("+82-10-1234-5678", None, None),
    ("root@localhost", None, None),
]


def test_value_rules(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in VALUES], "v string")
    got = df.select(masked(first_match(F.col("v"), PHONE)).alias("p"), masked(first_match(F.col("v"), EMAIL)).alias("e")).collect()
    assert [(r.p, r.e) for r in got] == [(p, e) for _, p, e in VALUES]


def test_line_boundary_of_scan_window(spark):
    # Made-up numbers on body lines 5,999 and 6,000 of one file.
    body = ["2021-01,1"] * 5998 + ["x,010-1234-5678"] + ["y,010-9999-8888"]
    text = "\n".join(["mon,v"] + body) + "\n"
    files = spark.createDataFrame([("a.csv", bytearray(text.encode()), dt.datetime(2026, 1, 1))],
                                  "path string, content binary, modified_at timestamp_ntz")
    boards = spark.createDataFrame([("b", "t", ["a.csv"])], "board string, template string, sources array<string>")
    m = M.Merge(boards, files)
    limited = P.value_hits(m, "phone", 5999).collect()
    assert [(r.n_lines_hit, r.first_match) for r in limited] == [(1, "010-1234-5678")]
    whole = P.value_hits(m, "phone").collect()
    assert [(r.n_lines_hit, r.first_match) for r in whole] == [(2, "010-1234-5678")]


def test_long_address_like_runs_scan_quickly(spark):
    import time

    # A made-up 20,000-character run of address characters with no '@', then one address.
    text = "a" * 20000 + " b@c.de"
    df = spark.createDataFrame([(text,)], "t string")
    start = time.time()
    row = df.select(F.regexp_count("t", F.lit(EMAIL)).alias("n"), first_match(F.col("t"), EMAIL).alias("m")).first()
    assert (row.n, row.m) == (1, "b@c.de")
    assert time.time() - start < 20
