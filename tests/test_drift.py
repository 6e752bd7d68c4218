"""Changes between written extracts, on made-up files and against a plain comparison of the tables."""
import csv
import datetime as dt
import io
import os
import re

from boardkiln.operators.drift import extract_drift, extract_drift_job
from boardkiln.sources.tables import EXTRACT_FILES, read_table


def decoded(content):
    for codec in ("utf-8-sig", "cp949"):
        try:
            return content.decode(codec)
        except UnicodeDecodeError:
            pass


def value(text):
    return float(text) if text is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) else None


def plain(files):
    by_extract = {}
    for path, extract, at, content in files:
        text = decoded(bytes(content))
        rows = [r for r in csv.reader(io.StringIO((text or "").replace("\r\n", "\n").strip("\n"), newline="")) if r]
        if rows and "mon" in rows[0]:
            cells = {}
            for row in rows[1:]:
                named = dict(zip(rows[0], row + [None] * len(rows[0])))
                if mon := named.pop("mon"):
                    cells.update({(mon, metric): value(v) for metric, v in named.items()})
            by_extract.setdefault(extract, []).append((at, path, cells))
    out = []
    for extract, own in by_extract.items():
        own.sort(key=lambda f: f[:2])
        for (_, before, old), (at, path, new) in zip(own, own[1:]):
            for key in old.keys() | new.keys():
                a, b = old.get(key), new.get(key)
                out.append((extract, path, at, before, *key, a, b, None if None in (a, b) else b - a))
    return sorted(out, key=str)


def test_versions_with_different_columns_months_and_ends(spark):
    texts = ["mon,orders,paid\n2024-01,10,5.0\n2024-02,7,\n", "﻿mon,paid,orders\r\n2024-01,5,1.0E1\r\n2024-03,1,2\r\n",
             "paid,mon,orders\n1,2024-01,3\n2,2024-01,x\n\n", "", "a,b\n1,2\n", "mon,orders,\"new, quoted\"\n2024-01,4,8\n2024-0", "mon\n2024-01\n"]
    rows = [(f"w{i}/sales.csv", "sales", dt.datetime(2024, 5, 1 + i // 2), bytearray(t.encode())) for i, t in enumerate(texts)]
    rows += [("x.csv", "single", dt.datetime(2024, 5, 1), bytearray(b"mon,n\n2024-01,1\n")), ("bad.csv", "sales", dt.datetime(2024, 5, 2), bytearray(b"mon,n\n\xff\xff"))]
    got = sorted((tuple(r) for r in extract_drift(spark.createDataFrame(rows, EXTRACT_FILES)).collect()), key=str)
    assert got == plain(rows)
    changes = {(r[1], r[4], r[5]): r[6:] for r in got}
    assert changes["w1/sales.csv", "2024-01", "orders"] == (10, 10, 0)
    assert changes["w2/sales.csv", "2024-01", "orders"] == (10, None, None)  # the repeated month's last record
    assert changes["w1/sales.csv", "2024-02", "orders"] == (7, None, None)
    assert changes["w5/sales.csv", "2024-01", "new, quoted"] == (None, 8, None)


def test_tables(spark, data_root):
    for folder in ("sf0.1", "odd"):
        root = os.path.join(data_root, folder)
        rows = [tuple(r) for r in read_table(spark, root, "extract_files").collect()]
        assert sorted((tuple(r) for r in extract_drift_job(spark, root).collect()), key=str) == plain(rows)
