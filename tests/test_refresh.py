"""Extract refresh, CSV export format and caller-supplied SQL extracts."""
import os

import pytest
from pyspark.sql import functions as F

import oracle
from boardkiln.operators import metrics
from boardkiln.plans import refresh as R
from boardkiln.sources.csvout import write_csv_file
from boardkiln.sources.extract import run_sql
from boardkiln.sources.tables import read_table


def test_refresh_writes_passing_extracts(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    def ex(tag):
        return R.standard_extracts(spark, read_table(spark, root, "service_orders"),
                                   read_table(spark, root, "members"), f"{scratch}/_work-{tag}")
    res = R.refresh(spark, ex("a"), scratch)
    rows = {r.extract: (r.n_rows, r.passed, r.written) for r in res.status.collect()}
    assert rows == {"monthly_scorecard": (72, True, True), "growth_scoreboard": (72, True, True),
                    "first_order_yoy": (63, True, True)}
    assert not res.failed
    raw = open(f"{scratch}/monthly_scorecard.csv", "rb").read()
    assert raw.startswith("﻿mon,n_orders,n_customers,revenue\n".encode())
    assert b"\r" not in raw and raw.endswith(b"\n")
    _, want = oracle.duck(root, metrics.MONTHLY_SCORECARD_SQL + " order by 1")
    body = raw.decode("utf-8-sig").split("\n")[1:-1]
    assert body == [",".join(str(x) for x in r) for r in want]
    first = {n: open(f"{scratch}/{n}.csv", "rb").read() for n in rows}
    R.refresh(spark, ex("b"), scratch)
    assert {n: open(f"{scratch}/{n}.csv", "rb").read() for n in rows} == first


@pytest.mark.parametrize("n,passed", [(0, False), (9, False), (10, True)])
def test_min_rows_gate_keeps_previous_file(spark, scratch, n, passed):
    path = f"{scratch}/x.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("old\n")
    extracts = {"x": lambda: spark.range(n).select(F.col("id").alias("k"))}
    res = R.refresh(spark, extracts, scratch)
    assert [(r.n_rows, r.passed, r.written) for r in res.status.collect()] == [(n, passed, passed)]
    assert res.failed is (not passed)
    content = open(path, encoding="utf-8-sig").read()
    assert (content == "old\n") is (not passed)


def test_failed_extract_does_not_stop_others(spark, scratch):
    extracts = {"few": lambda: spark.range(3), "many": lambda: spark.range(12)}
    res = R.refresh(spark, extracts, scratch)
    assert {r.extract: r.written for r in res.status.collect()} == {"few": False, "many": True}
    assert res.failed and os.path.exists(f"{scratch}/many.csv") and not os.path.exists(f"{scratch}/few.csv")


def test_restart_after_stop(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")

    def ex(tag):
        return R.standard_extracts(spark, read_table(spark, root, "service_orders"),
                                   read_table(spark, root, "members"), f"{scratch}/_work-{tag}")
    with pytest.raises(R.RefreshStopped):
        R.refresh(spark, ex("a"), scratch, stop_after=1)
    assert os.path.exists(f"{scratch}/monthly_scorecard.csv") and not os.path.exists(f"{scratch}/first_order_yoy.csv")
    res = R.refresh(spark, ex("b"), scratch)
    once = f"{scratch}/once"
    R.refresh(spark, ex("c"), once)
    for n in ("monthly_scorecard", "growth_scoreboard", "first_order_yoy"):
        assert open(f"{scratch}/{n}.csv", "rb").read() == open(f"{once}/{n}.csv", "rb").read()
    assert res.status.count() == 3


def test_csv_field_format(spark, scratch):
    # Made-up rows exercising quoting, nulls, empty text and numbers.
    df = spark.createDataFrame(
        [(1, 'a,b', 0.5, None), (2, 'say "hi"', 1e7, ""), (3, "two\nlines", None, "plain")],
        "k bigint, t string, d double, u string")
    path = f"{scratch}/f.csv"
    write_csv_file(spark, df, path, ["k"])
    text = open(path, "rb").read().decode("utf-8")
    assert text == '﻿k,t,d,u\n1,"a,b",0.5,\n2,"say ""hi""",10000000,\n3,"two\nlines",,plain\n'
    lines = R.read_csv_lines(spark, path).collect()
    assert lines[0].line == "﻿k,t,d,u" and lines[0].line_no == 0


def test_sql_extract_variables_are_scoped(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed = read_table(spark, root, "service_orders")
    df = run_sql(spark, "select count(*) as n from feed where order_id >= :lo and order_id < session.hi",
                 {"lo": 0}, [("base", "100L"), ("hi", "session.base * 1000000000L")], {"feed": feed})
    assert df.first().n == feed.where("order_id < 100000000000").count()
    # the variables are gone once the extract is built, so nothing reaches the next one
    with pytest.raises(Exception):
        spark.sql("select session.hi").collect()


def test_sql_extract_reaches_the_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    feed = read_table(spark, root, "service_orders")
    df = run_sql(spark, "select order_id from feed where member_id = :m", {"m": 5}, views={"feed": feed})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(member_id), EqualTo(member_id,5)]" in plan


def test_partitioned_warehouse_read_needs_bounds(spark):
    from boardkiln.sources.extract import read_warehouse

    with pytest.raises(ValueError):
        read_warehouse(spark, "jdbc:none://nowhere", "select 1 as k", partition_column="k", num_partitions=4)


def test_sql_extracts_keep_variables_apart(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    feed = read_table(spark, root, "service_orders")
    views = {"feed": feed}
    sql = "select order_id from feed where ordered_at < session.until"
    specs = {
        "to_2022": R.SqlExtract(sql, variables=(("until", "timestamp_ntz'2022-01-01 00:00:00'"),)),
        "to_2024": R.SqlExtract(sql, variables=(("until", "timestamp_ntz'2024-01-01 00:00:00'"),)),
        "with_param": R.SqlExtract("select order_id from feed where ordered_at < :until",
                                   {"until": "2023-01-01"}),
    }
    res = R.refresh(spark, R.sql_extracts(spark, specs, views), scratch)
    counts = {r.extract: r.n_rows for r in res.status.collect()}
    assert counts["to_2022"] == feed.where("ordered_at < timestamp_ntz'2022-01-01 00:00:00'").count()
    assert counts["to_2024"] == feed.where("ordered_at < timestamp_ntz'2024-01-01 00:00:00'").count()
    assert counts["with_param"] == feed.where("ordered_at < timestamp_ntz'2023-01-01 00:00:00'").count()
    with pytest.raises(Exception):
        spark.sql("select session.until").collect()
