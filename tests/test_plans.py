"""Physical plans: pruned scans, pushed filters, no Python in the hot path, and results
that do not depend on the partition count."""
import os

import pytest

from boardkiln.operators import merge, metrics, orders, privacy, publish


def plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [metrics.monthly_scorecard_job, metrics.growth_scoreboard_job,
                                 metrics.first_order_yoy_job, metrics.top_members_job])
def test_metrics_skip_free_text(spark, data_root, job):
    p = plan(job(spark, os.path.join(data_root, "sf0.01")))
    scans = [ln for ln in p.splitlines() if "FileScan parquet" in ln and "service_orders" in ln]
    assert scans and all("memo" not in s and "coupon_code" not in s for s in scans)


@pytest.mark.parametrize("job", [orders.current_orders_job, metrics.scorecard_by_segment_job, merge.assemble_csv_job,
                                 privacy.pii_findings_job, publish.audit_artifacts_job, merge.row_counts_job])
def test_no_python_in_plans(spark, data_root, job):
    p = plan(job(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_member_filter_reaches_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    from boardkiln.sources.tables import read_table

    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "service_orders")
    p = plan(orders.validate_feed(feed).where(F.col("member_id") == 7))
    assert "PushedFilters: [IsNotNull(member_id), EqualTo(member_id,7)]" in p


def test_results_do_not_depend_on_partition_count(spark, data_root):
    root = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    for n in ("3", "29"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        outs.append((sorted(metrics.growth_scoreboard_job(spark, root).collect()),
                     sorted(metrics.first_order_yoy_job(spark, root).collect()),
                     sorted(privacy.pii_findings_job(spark, root).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    import oracle

    root = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        for job, sql in ((metrics.weekly_scorecard_job, metrics.WEEKLY_SCORECARD_SQL),
                         (publish.build_stamp_job, publish.BUILD_STAMP_SQL),
                         (orders.late_arrivals_job, orders.LATE_ARRIVALS_SQL)):
            ok, msg = oracle.compare(job(spark, root), root, sql)
            assert ok, msg
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
