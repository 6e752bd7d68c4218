"""The regular publishing run, a caller's own extracts, and rollback of broken pages."""
import json
import os

from boardkiln.operators.publish import check_boards
from boardkiln.plans import build as B
from boardkiln.plans import publishing as P
from boardkiln.plans import refresh as R
from boardkiln.sources.tables import read_table


def tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def test_regular_run_embeds_what_it_wrote(spark, data_root, scratch):
    feed, members, templates = tables(spark, os.path.join(data_root, "sf0.01"), "service_orders", "members", "templates")
    result = P.refresh_and_publish(spark, feed, members, templates, scratch, "20260101-000000")
    pages = {r.page: r for r in result.pages.collect()}
    assert set(pages) == {"index.html", "growth.html", "first-order-yoy.html"}
    for page, extract, _ in P.METRIC_BOARDS:
        text = open(f"{scratch}/extracts/{extract}.csv", encoding="utf-8-sig", newline="").read()
        assert pages[page].reason is None and pages[page].csv_text == text and pages[page].n_rows == text.count("\n") - 1
    rates = [line.rsplit(",", 1)[1] for line in pages["first-order-yoy.html"].csv_text.splitlines()[1:]]
    assert all(not r or len(r.partition(".")[2]) == 4 for r in rates) and any(rates)
    assert B.read_manifests(spark, scratch).count() == 1 and not result.failed

    # No orders any more: every extract fails its minimum, so the earlier files are published again.
    again = P.refresh_and_publish(spark, feed.limit(0), members, templates, scratch, "20260101-000001")
    assert again.failed and {r.page: r.csv_text for r in again.pages.collect()} == {p: r.csv_text for p, r in pages.items()}
    none = P.refresh_and_publish(spark, feed.limit(0), members, templates, f"{scratch}/new", "20260101-000002")
    assert {(r.reason, r.csv_text) for r in none.pages.collect()} == {("source_missing", None)}


def test_own_extracts_run_each_for_itself(spark, scratch):
    jobs = [{"name": "ok", "sql": "SELECT k, session.b AS b FROM t WHERE k < session.a", "variables": [["a", "12"], ["b", "session.a * 2"]]},
            {"name": "broken", "sql": "SELECT nowhere FROM t"}, {"name": "fails", "sql": "SELECT raise_error('made up') AS x FROM t", "min_rows": 0},
            {"name": "leaks", "sql": "SELECT session.a AS a FROM t"}, {"name": "few", "sql": "SELECT k FROM t LIMIT 4"},
            {"name": "enough", "sql": "SELECT k FROM t WHERE k < :most", "params": {"most": 4}, "min_rows": 4}]
    with open(f"{scratch}/jobs.json", "w") as f:
        json.dump(jobs, f)
    with open(f"{scratch}/few.csv", "w") as f:
        f.write("earlier\n")
    spark.range(3).createOrReplaceTempView("t")
    result = R.custom_extracts(spark, R.load_jobs(f"{scratch}/jobs.json"), {"t": spark.range(20).toDF("k")}, scratch)
    assert {r.extract: (r.n_rows, r.written) for r in result.status.collect()} == {
        "ok": (12, True), "broken": (None, False), "fails": (None, False), "leaks": (None, False), "few": (4, False), "enough": (4, True)}
    assert result.failed and set(result.errors) == {"broken", "fails", "leaks"}
    assert open(f"{scratch}/few.csv").read() == "earlier\n"
    assert open(f"{scratch}/ok.csv", encoding="utf-8-sig").read().splitlines()[:3] == ["k,b", "0,24", "1,24"]
    assert spark.table("t").count() == 3  # the caller's own view is back
    spark.catalog.dropTempView("t")


def test_table_extracts(spark, data_root):
    import duckdb

    root = os.path.join(data_root, "sf0.01")
    lines = {}
    for r in R.custom_extracts_job(spark, root).orderBy("line_no").collect():
        lines.setdefault(r.extract, []).append(r.line)
    want = duckdb.sql(f"""select strftime(signed_up_at, '%Y-%m'), count(*) from '{root}/members.parquet'
                          where signed_up_at >= timestamp '2023-01-01' group by 1 order by 1""").fetchall()
    assert lines["signup_months"] == ["﻿mon,signups"] + [f"{m},{n}" for m, n in want]
    regions = duckdb.sql(f"""select coalesce(region_code, ''), count(distinct order_id) from '{root}/service_orders.parquet'
                             where ordered_at >= timestamp '2025-01-01' and ordered_at < timestamp '2026-01-01' group by 1 order by 1""").fetchall()
    assert lines["region_orders"] == ["﻿region_code,n_orders"] + [f"{m},{n}" for m, n in regions]
    assert "member_types" not in lines  # too few rows


def test_broken_boards_go_back_to_their_newest_sound_page(spark, data_root, scratch):
    for folder in ("sf0.1", "odd"):
        boards, pages = tables(spark, os.path.join(data_root, folder), "boards", "published_pages")
        found = check_boards(boards, pages).where("rule != 'missing'").select("board", "build_id").distinct().collect()
        out = f"{scratch}/{folder}"
        restored, failed = P.rollback(spark, boards, pages, out, "20270101-000000")
        rows = restored.collect()
        assert sorted((r.board, r.broken_build) for r in rows) == sorted((r.board, r.build_id) for r in found)
        assert failed == any(r.restored_build is None for r in rows)
        bodies = {(r.page, r.build_id): r.body for r in pages.collect()}
        for r in rows:
            assert r.body == (r.restored_build and bodies[r.board, r.restored_build].replace(r.restored_build, "20270101-000000"))
        published = [r for r in rows if r.body]
        if published:
            manifest = B.read_manifests(spark, out).first()
            assert [e.out for e in manifest.boards] == sorted(r.board for r in published)
            later = pages.union(B.read_pages(spark, out).select(*pages.columns))
            second, _ = P.rollback(spark, boards, later, out, "20270102-000000")
            assert second.where("body is not null").isEmpty() and B.read_manifests(spark, out).count() == 1
    assert published or rows
