"""CSV decoding, line splitting, merging and merge checks, against a plain-Python model."""
import csv
import io
import os

import pytest
from boardkiln.operators import merge as M
from boardkiln.sources.csvfiles import decode_files

SFS = ["sf0.01", "odd", "sf0.1"]


def count_records(text):
    body = text.split("\n", 1)[1] if "\n" in text else ""
    rows = list(csv.reader(io.StringIO(text.split("\n", 1)[0] + "\n" + body, newline="")))
    return sum(1 for r in rows[1:] if r)


# Byte-level files; the content is made up for the test.
CASES = {
    "bom.csv": b"\xef\xbb\xbfk,v\na,1\n",
    "cp949.csv": "지표,값\n똠방,1\n".encode("cp949"),
    "bad.csv": b"\xff\xff",
    "crlf.csv": b"\r\nk,v\r\na,1\r\n\r\n",
    "inner.csv": b"k,v\na,1\n\nb,2\n",
    "quoted.csv": b'k,v\na,"x\ny"\n',
    "zero.csv": b"",
    "newlines.csv": b"\n\n\n",
    "header.csv": b"k,v\n",
    "swapped.csv": b"v,k\n2,b\n",
    "lonecr.csv": b"k,v\ra,1\n",
}


def small_tables(spark, boards):
    import datetime as dt

    files = spark.createDataFrame([(p, bytearray(c), dt.datetime(2026, 1, 1)) for p, c in CASES.items()],
                                  "path string, content binary, modified_at timestamp_ntz")
    b = spark.createDataFrame(boards, "board string, template string, sources array<string>")
    return b, files


def test_byte_level_cases(spark):
    boards = [
        ("bom", "t", ["bom.csv"]), ("cp949", "t", ["cp949.csv"]), ("bad", "t", ["bad.csv"]),
        ("crlf", "t", ["crlf.csv"]), ("inner", "t", ["inner.csv"]), ("quoted", "t", ["quoted.csv"]),
        ("zero", "t", ["zero.csv"]), ("newlines", "t", ["newlines.csv"]), ("header", "t", ["header.csv"]),
        ("two", "t", ["bom.csv", "bom.csv"]), ("swapped", "t", ["bom.csv", "swapped.csv"]),
        ("missing", "t", ["bom.csv", "nowhere.csv"]), ("lonecr", "t", ["lonecr.csv"]),
    ]
    b, files = small_tables(spark, boards)
    m = M.Merge(b, files)
    enc = {r.path: (r.encoding, r.text) for r in decode_files(files).collect()}
    assert enc["bom.csv"] == ("utf-8-bom", "k,v\na,1\n")
    assert enc["cp949.csv"] == ("cp949", "지표,값\n똠방,1\n")
    assert enc["bad.csv"] == ("undecodable", None)
    assert enc["zero.csv"] == ("utf-8", "")
    status = {r.board: r.reason for r in m.status.collect()}
    assert status == {"bom": None, "cp949": None, "bad": "undecodable", "crlf": None, "inner": None, "quoted": None,
                      "zero": "empty_file", "newlines": "empty_file", "header": None, "two": None, "swapped": None,
                      "missing": "source_missing", "lonecr": None}
    text = {r.board: r.csv_text for r in m.assembled().collect()}
    assert text["crlf"] == "k,v\na,1\n"
    assert text["two"] == "k,v\na,1\na,1\n"
    assert text["swapped"] == "k,v\na,1\n2,b\n"
    assert text["header"] == "k,v\n"
    assert text["lonecr"] == "k,v\ra,1\n"
    counts = {r.board: (r.n_lines, r.n_records) for r in M.record_counts(m).collect()}
    assert counts["inner"] == (3, 2)
    assert counts["quoted"] == (2, 1)
    assert counts["header"] == (0, 0)
    gate = {r.board: r.no_rows for r in M.empty_input_gate(m).collect()}
    assert gate["header"] is True and gate["two"] is False and gate["zero"] is None
    mism = {(r.board, r.position) for r in M.header_mismatches(m).collect()}
    assert mism == {("swapped", 1)}


def test_order_survives_many_partitions(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        a = {r.board: r.csv_text for r in M.assemble_csv_job(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    b = {r.board: r.csv_text for r in M.assemble_csv_job(spark, root).collect()}
    assert a == b


def test_one_typed_table_for_each_header(spark):
    """Columns of boards with the same header get one type; a repeated name keeps both of its columns."""
    import datetime as dt

    from boardkiln.operators import typed

    texts = {"a": "mon,v,v\n2024-01,1,x\n2024-02,2,\n", "b": "mon,v,v\n2024-03,2.5,3\n",
             "c": "day,Board\n2024-01-05,\"7,5\"\n2024-01-06,8,9\n", "d": "k\n"}
    files = spark.createDataFrame([(p, bytearray(t.encode()), dt.datetime(2026, 1, 1)) for p, t in texts.items()],
                                  "path string, content binary, modified_at timestamp_ntz")
    boards = spark.createDataFrame([(p, "t", [p]) for p in texts], "board string, template string, sources array<string>")
    m = M.Merge(boards, files)
    tables = typed.typed_tables(m)
    assert set(tables) == {("mon", "v", "v"), ("day", "Board")}
    both, days = tables["mon", "v", "v"], tables["day", "Board"]
    assert both.dtypes == [("board", "string"), ("record_no", "bigint"), ("mon", "string"), ("v", "double"), ("v_2", "string")]
    assert sorted(tuple(r) for r in both.collect()) == [("a", 1, "2024-01", 1.0, "x"), ("a", 2, "2024-02", 2.0, None), ("b", 1, "2024-03", 2.5, "3")]
    assert days.dtypes[2:] == [("day", "date"), ("Board_2", "string"), ("_c2", "bigint")]
    assert sorted(tuple(r)[2:] for r in days.collect()) == [(dt.date(2024, 1, 5), "7,5", None), (dt.date(2024, 1, 6), "8", 9)]
    long = {(r.board, r.record_no, r.column_no): (r.column_name, r.value, r.bigint_value, r.date_value) for r in typed.long_values(m).collect()}
    assert long["a", 1, 1] == ("v", "1", 1, None) and long["a", 1, 2] == ("v", "x", None, None)
    assert long["c", 1, 0] == ("day", "2024-01-05", None, dt.date(2024, 1, 5))


def test_records_are_counted_as_pythons_csv_does(spark):
    """Texts made up for the test: stray, doubled, unclosed and empty quotes, also across the parts of a board."""
    import datetime as dt
    import random

    rng = random.Random(7)
    texts = ['k,v\n5" pipe,1\na,2\nb,3', 'k\n"a""\n"",b"\nc', 'k\n"open\n\nx,y', 'k\n""\n"" "\n"a"b"c\n,"\n\n"']
    texts += ["k\n" + "".join(rng.choices('a", \n', [3, 4, 2, 1, 3], k=rng.randrange(40))).strip("\n") for _ in range(300)]
    files = spark.createDataFrame([(str(i), bytearray(t.encode()), dt.datetime(2026, 1, 1)) for i, t in enumerate(texts)],
                                  "path string, content binary, modified_at timestamp_ntz")
    sources = {str(i): [str(i)] for i in range(len(texts))} | {f"all-{i}": [str(j) for j in range(i, i + 6)] for i in range(200)}
    boards = spark.createDataFrame([(b, "t", s) for b, s in sources.items()], "board string, template string, sources array<string>")
    for r in M.record_counts(M.Merge(boards, files)).collect():
        parts = [texts[int(s)].strip("\n").split("\n") for s in sources[r.board]]
        merged = "\n".join(parts[0] + [line for p in parts[1:] for line in p[1:]]) + "\n"
        assert r.n_records == sum(1 for row in csv.reader(io.StringIO(merged, newline="")) if row) - 1, merged


def test_typed_read_keeps_every_field_and_digit(spark):
    """Records made up for the test: empty first fields, stray and unclosed quotes, long and padded numbers."""
    from pyspark.sql import functions as F

    from boardkiln.operators import typed

    text = ',b,c\nabc"def,2\n"x, ""y""\nz",3\n"open,4\n,\n'
    cut = F.filter(F.regexp_extract_all(F.lit(text), F.lit(typed.RECORD), 1), lambda r: r != "")
    got = spark.range(1).select(F.explode(cut).alias("r")).select(typed.split_fields(F.col("r")).alias("f")).collect()
    assert [r.f for r in got] == [["", "b", "c"], ['abc"def', "2"], ['x, "y"\nz', "3"], ['"open', "4"], ["", ""]]


def test_decoding_sets_its_own_session_options(spark, data_root):
    from boardkiln.session import REQUIRED_CONF

    fresh = spark.newSession()
    for option in REQUIRED_CONF:
        fresh.conf.unset(option)
    assert M.csv_ingest_job(fresh, f"{data_root}/sf0.01").where("encoding = 'cp949'").count() > 0


def test_reads_only_declared_files(spark):
    b, files = small_tables(spark, [("one", "t", ["bom.csv", "header.csv"]), ("two", "t", ["bom.csv"])])
    assert sorted(r.path for r in M.Merge(b, files).facts.select("path").collect()) == ["bom.csv", "header.csv"]
