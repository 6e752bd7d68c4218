"""Order-feed and metric jobs against expected-result SQL over the same tables."""
import os

import pytest

import oracle
from boardkiln.operators import identity, metrics, orders

CASES = [
    (orders.ingest_order_changes_job, orders.INGEST_ORDER_CHANGES_SQL),
    (orders.current_orders_job, orders.CURRENT_ORDERS_SQL),
    (orders.late_arrivals_job, orders.LATE_ARRIVALS_SQL),
    (orders.order_feed_quality_job, orders.ORDER_FEED_QUALITY_SQL),
    (orders.orphan_orders_job, orders.ORPHAN_ORDERS_SQL),
    (metrics.monthly_scorecard_job, metrics.MONTHLY_SCORECARD_SQL),
    (metrics.growth_scoreboard_job, metrics.GROWTH_SCOREBOARD_SQL),
    (metrics.first_order_yoy_job, metrics.FIRST_ORDER_YOY_SQL),
    (metrics.weekly_scorecard_job, metrics.WEEKLY_SCORECARD_SQL),
    (metrics.scorecard_by_segment_job, metrics.SCORECARD_BY_SEGMENT_SQL),
    (metrics.retention_cohorts_job, metrics.RETENTION_COHORTS_SQL),
    (metrics.top_members_job, metrics.TOP_MEMBERS_SQL),
    (metrics.service_mix_job, metrics.SERVICE_MIX_SQL),
    (metrics.coupon_performance_job, metrics.COUPON_PERFORMANCE_SQL),
    (metrics.region_scorecard_job, metrics.REGION_SCORECARD_SQL),
    (metrics.scorecard_restatement_job, metrics.SCORECARD_RESTATEMENT_SQL),
    (identity.member_identity_groups_job, identity.MEMBER_IDENTITY_GROUPS_SQL),
    (identity.scorecard_by_person_job, identity.SCORECARD_BY_PERSON_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, sf, job, sql):
    root = os.path.join(data_root, sf)
    ok, msg = oracle.compare(job(spark, root), root, sql)
    assert ok, msg


def _exact(spark, root):
    cols, rows = oracle.duck(root, metrics.MONTHLY_SCORECARD_SQL)
    return {r[0]: r for r in rows}


def test_approx_customers_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    exact = _exact(spark, root)
    got = metrics.approx_monthly_customers_job(spark, root).collect()
    assert {r.mon for r in got} == set(exact)
    for r in got:
        want = exact[r.mon]
        assert r.n_orders == want[1]
        assert abs(r.n_customers_est - want[2]) <= 0.05 * want[2]


def test_quantile_ranks_within_one_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    sql = f"select strftime(ordered_at, '%Y-%m') as mon, list(paid_won order by paid_won) as v from ({metrics._COUNTED}) where paid_won is not null group by 1"
    _, rows = oracle.duck(root, sql)
    values = {m: v for m, v in rows}
    for r in metrics.order_value_quantiles_job(spark, root).collect():
        v = values[r.mon]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            target = q * len(v)
            assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v), (r.mon, q, x)


def test_heavy_members_cover_every_large_share(spark, data_root):
    root = os.path.join(data_root, "odd")
    _, rows = oracle.duck(root, f"select member_id, count(*) from ({metrics._COUNTED}) where member_id is not null group by 1")
    counts = dict(rows)
    total = sum(counts.values())
    got = {r.member_id: r.est_orders for r in metrics.approx_top_members_job(spark, root).collect()}
    assert len(got) <= 20
    for m, c in counts.items():
        if c > total / 20:
            assert m in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.001 * total
