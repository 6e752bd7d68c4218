"""Metric extracts over counted orders (current versions that are not cancelled or refunded).

Heavy members are the main hazard: one corporate account can hold a large share of all
orders.  Per-member work therefore starts from partial aggregates (member-months, or
min/max per member) instead of windows over raw orders, so no task receives one
member's full order history.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardkiln.functions.text import month_label
from boardkiln.operators.orders import CURRENT_ORDERS_SQL, METRIC_COLUMNS, counted_orders, current_orders
from boardkiln.sources.tables import read_table

DEFAULT_START = "2021-01-01"


def _revenue() -> F.Column:
    return F.coalesce(F.sum("paid_won"), F.lit(0)).cast("bigint")


def monthly_scorecard(counted: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per calendar month of ``ordered_at``."""
    return counted.groupBy(month_label(F.col("ordered_at")).alias("mon")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("member_id").alias("n_customers"),
        _revenue().alias("revenue"),
    )


def member_months(counted: DataFrame) -> DataFrame:
    """Distinct (member, month start) pairs of counted orders with a member."""
    return (
        counted.where(F.col("member_id").isNotNull())
        .select("member_id", F.trunc(F.col("ordered_at"), "month").alias("m"))
        .distinct()
    )


def growth_scoreboard(counted: DataFrame) -> DataFrame:
    """Active members per month split into new, retained (active the month before) and
    returned (active earlier, then a gap)."""
    mm = member_months(counted)
    w = Window.partitionBy("member_id").orderBy("m")
    tagged = mm.select(
        "m",
        (F.row_number().over(w) == 1).alias("is_new"),
        (F.lag("m").over(w) == F.add_months(F.col("m"), -1)).alias("is_retained"),
    )
    return tagged.groupBy(month_label(F.col("m")).alias("mon")).agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if("is_new").alias("new"),
        F.count_if(~F.col("is_new") & F.coalesce(F.col("is_retained"), F.lit(False))).alias("retained"),
        F.count_if(~F.col("is_new") & ~F.coalesce(F.col("is_retained"), F.lit(False))).alias("returned"),
    )


def first_two_orders(counted: DataFrame) -> DataFrame:
    """Per member: the first and second counted order times, ordered by (ordered_at, order_id).

    Ranks above two are dropped before the shuffle as well as after it, so a member with a
    large share of all orders sends two rows from each task.
    """
    w = Window.partitionBy("member_id").orderBy("ordered_at", "order_id")
    ranked = counted.where(F.col("member_id").isNotNull()).select(
        "member_id", "ordered_at", F.row_number().over(w).alias("rank")).where("rank <= 2")
    return ranked.groupBy("member_id").agg(
        F.min(F.when(F.col("rank") == 1, F.col("ordered_at"))).alias("first_at"),
        F.min(F.when(F.col("rank") == 2, F.col("ordered_at"))).alias("second_at"),
    )


def first_order_yoy(counted: DataFrame, members: DataFrame) -> DataFrame:
    """Per month of first orders: first orders, second orders within 90 days, sign-ups,
    the share of sign-ups converted within 30 days, and last year's first-order figures."""
    fo = first_two_orders(counted)
    within = F.col("second_at") <= F.timestamp_add("DAY", F.lit(90), F.col("first_at"))
    monthly = fo.groupBy(month_label(F.col("first_at")).alias("mon")).agg(
        F.count(F.lit(1)).alias("first_orders"),
        F.count_if(F.coalesce(within, F.lit(False))).alias("second_within_90d"),
    )
    sign = members.select("member_id", "signed_up_at").join(fo.select("member_id", "first_at"), "member_id", "left")
    converted = (F.col("first_at") >= F.col("signed_up_at")) & (
        F.col("first_at") <= F.timestamp_add("DAY", F.lit(30), F.col("signed_up_at"))
    )
    signups = sign.groupBy(month_label(F.col("signed_up_at")).alias("mon")).agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(F.coalesce(converted, F.lit(False))).alias("converted"),
    )
    last_year = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("mon"), F.lit("-01"))), 12), "yyyy-MM").alias("mon"),
        F.col("first_orders").alias("first_orders_ly"),
        F.col("second_within_90d").alias("second_within_90d_ly"),
    )
    return (
        monthly.join(last_year, "mon", "left")
        .join(signups, "mon", "left")
        .select(
            "mon", "first_orders", "second_within_90d", "first_orders_ly", "second_within_90d_ly",
            F.coalesce(F.col("signups"), F.lit(0)).cast("bigint").alias("signups"),
            F.when(F.col("signups") > 0, F.col("converted") / F.col("signups")).cast("double").alias("first_order_rate"),
        )
    )


def weekly_scorecard(counted: DataFrame) -> DataFrame:
    """Orders, customers and revenue per week (starting Monday) and service line."""
    week = F.to_date(F.date_trunc("week", F.col("ordered_at"))).alias("week_start")
    return counted.groupBy(week, "service").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("member_id").alias("customers"),
        _revenue().alias("revenue"),
    )


def scorecard_by_segment(counted: DataFrame) -> DataFrame:
    """Month x service x channel figures with service subtotals and month totals.

    A rollup; ``grouping_id`` tells a subtotal from a real null service or channel.
    """
    r = counted.rollup(month_label(F.col("ordered_at")).alias("mon"), "service", "channel").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("member_id").alias("n_customers"),
        _revenue().alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2)
    return r.where(F.col("gid") != 7).select(
        "mon", level.cast("int").alias("level"), "service", "channel", "n_orders", "n_customers", "revenue"
    )


def retention_cohorts(counted: DataFrame) -> DataFrame:
    """Per cohort (month of first order) and months since: cohort size and active members."""
    mm = member_months(counted)
    cohort_of = mm.groupBy("member_id").agg(F.min("m").alias("cohort_m"))
    sizes = cohort_of.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("m"), F.col("cohort_m")).cast("int")
    active = (
        mm.join(cohort_of, "member_id")
        .groupBy("cohort_m", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_m").select(
        month_label(F.col("cohort_m")).alias("cohort"), "months_since", "cohort_size", "active"
    )


def member_totals(counted: DataFrame) -> DataFrame:
    """Counted orders and revenue per member (null member left out)."""
    return counted.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
    )


def top_members(counted: DataFrame, k: int = 20) -> DataFrame:
    """Exact top ``k`` members by counted orders, ties to the smaller member id.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps k rows), so
    only k rows per partition reach the final merge; ranks are numbered on those k rows.
    """
    top = member_totals(counted).orderBy(F.col("orders").desc(), F.col("member_id").asc()).limit(k)
    w = Window.orderBy(F.col("orders").desc(), F.col("member_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "orders", "revenue")


def heavy_members(counted: DataFrame, k: int = 20) -> DataFrame:
    """Members holding more than 1/k of all counted orders with a member.

    One scan: per-member counts are combined map-side, and the total is the sum of those
    counts, so the threshold needs no second pass over orders.  Counts are exact, which
    satisfies any error bound; at most k-1 members can exceed the threshold.
    """
    per = member_totals(counted).select("member_id", F.col("orders").alias("est_orders"))
    total = per.agg(F.sum("est_orders")).scalar()
    return per.where(F.col("est_orders") * k > total)


def approx_monthly_customers(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly orders (exact) and distinct customers estimated with HyperLogLog++."""
    return counted.groupBy(month_label(F.col("ordered_at")).alias("mon")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("member_id", rsd).cast("double").alias("n_customers_est"),
    )


def order_value_quantiles(counted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: count and approximate 50th, 90th and 99th percentiles of ``paid_won``."""
    q = F.percentile_approx("paid_won", [0.5, 0.9, 0.99], accuracy)
    agg = counted.where(F.col("paid_won").isNotNull()).groupBy(
        month_label(F.col("ordered_at")).alias("mon")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("mon", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def service_mix(counted: DataFrame) -> DataFrame:
    """Per month and service line: counted orders and their share of the month's orders.

    The month totals come from the same grouped counts (a window over the month's few
    service rows), so the orders are aggregated once.
    """
    per = counted.groupBy(month_label(F.col("ordered_at")).alias("mon"), "service").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    total = F.sum("n_orders").over(Window.partitionBy("mon"))
    return per.select("mon", "service", "n_orders", (F.col("n_orders") / total).cast("double").alias("share"))


def scorecard_restatement(feed: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Per month: the scorecard as the feed stood ``lookback_days`` before its newest load,
    against the scorecard now, and whether late versions changed it.

    The earlier state is the same current-order step over the rows loaded by then
    (a pushed-down filter on ``loaded_at``); the cutoff is a scalar subquery.
    """
    cutoff = feed.agg(F.timestamp_add("DAY", F.lit(-lookback_days), F.max("loaded_at"))).scalar()
    then = monthly_scorecard(counted_orders(
        current_orders(feed.where(F.col("loaded_at") <= cutoff), METRIC_COLUMNS, versions=False), DEFAULT_START))
    now = monthly_scorecard(counted_orders(current_orders(feed, METRIC_COLUMNS, versions=False), DEFAULT_START))
    t = then.select("mon", *[F.col(c).alias(f"{c}_then") for c in ("n_orders", "n_customers", "revenue")])
    n = now.select("mon", *[F.col(c).alias(f"{c}_now") for c in ("n_orders", "n_customers", "revenue")])
    j = t.join(n, "mon", "full")
    changed = ~(F.col("n_orders_then").eqNullSafe(F.col("n_orders_now"))
                & F.col("n_customers_then").eqNullSafe(F.col("n_customers_now"))
                & F.col("revenue_then").eqNullSafe(F.col("revenue_now")))
    return j.select("mon", "n_orders_then", "n_orders_now", "n_customers_then", "n_customers_now",
                    "revenue_then", "revenue_now", changed.alias("restated"))


def region_scorecard(counted: DataFrame) -> DataFrame:
    """Per month and service area: counted orders, distinct customers and revenue."""
    return counted.groupBy(month_label(F.col("ordered_at")).alias("mon"), "region_code").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("member_id").alias("n_customers"),
        _revenue().alias("revenue"),
    )


def coupon_performance(counted: DataFrame) -> DataFrame:
    """Per month and coupon: orders, customers, discount given and amount charged."""
    return counted.where(F.col("coupon_code").isNotNull()).groupBy(
        month_label(F.col("ordered_at")).alias("mon"), "coupon_code"
    ).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("member_id").alias("n_customers"),
        F.coalesce(F.sum("discount_won"), F.lit(0)).cast("bigint").alias("discount"),
        _revenue().alias("revenue"),
    )


# -- jobs over a folder of tables -------------------------------------------------------

def _counted(spark: SparkSession, root: str, start_date: str | None = None) -> DataFrame:
    feed = read_table(spark, root, "service_orders")
    return counted_orders(current_orders(feed, METRIC_COLUMNS, versions=False), start_date)


def monthly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_scorecard(_counted(spark, root, DEFAULT_START))


def growth_scoreboard_job(spark: SparkSession, root: str) -> DataFrame:
    return growth_scoreboard(_counted(spark, root))


def first_order_yoy_job(spark: SparkSession, root: str) -> DataFrame:
    return first_order_yoy(_counted(spark, root), read_table(spark, root, "members"))


def weekly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_scorecard(_counted(spark, root))


def scorecard_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    return scorecard_by_segment(_counted(spark, root))


def retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(_counted(spark, root))


def top_members_job(spark: SparkSession, root: str) -> DataFrame:
    return top_members(_counted(spark, root))


def approx_top_members_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_members(_counted(spark, root))


def approx_monthly_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_customers(_counted(spark, root, DEFAULT_START))


def service_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return service_mix(_counted(spark, root))


def scorecard_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    return scorecard_restatement(read_table(spark, root, "service_orders"))


def region_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "service_orders")
    cols = ["member_id", "ordered_at", "status", "paid_won", "region_code"]
    return region_scorecard(counted_orders(current_orders(feed, cols, versions=False)))


def coupon_performance_job(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "service_orders")
    cols = ["member_id", "ordered_at", "status", "paid_won", "coupon_code", "discount_won"]
    return coupon_performance(counted_orders(current_orders(feed, cols, versions=False)))


def order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_quantiles(_counted(spark, root))


# -- expected results as DuckDB SQL over the tables registered under their own names ---

# Counted orders without a start date.
_COUNTED = f"select * from ({CURRENT_ORDERS_SQL}) where status not in ('cancelled', 'refunded')"

MONTHLY_SCORECARD_SQL = f"""
select strftime(ordered_at, '%Y-%m') as mon, count(*)::bigint as n_orders,
       count(distinct member_id)::bigint as n_customers, coalesce(sum(paid_won), 0)::bigint as revenue
from ({_COUNTED}) where ordered_at >= timestamp '2021-01-01' group by 1
"""

GROWTH_SCOREBOARD_SQL = f"""
with mm as (select distinct member_id, date_trunc('month', ordered_at) as m from ({_COUNTED}) where member_id is not null),
t as (select m, row_number() over (partition by member_id order by m) = 1 as is_new,
             coalesce(lag(m) over (partition by member_id order by m) = m - interval 1 month, false) as is_ret
      from mm)
select strftime(m, '%Y-%m') as mon, count(*)::bigint as active, count_if(is_new)::bigint as new,
       count_if(not is_new and is_ret)::bigint as retained, count_if(not is_new and not is_ret)::bigint as returned
from t group by 1
"""

FIRST_ORDER_YOY_SQL = f"""
with r as (select member_id, ordered_at,
                  row_number() over (partition by member_id order by ordered_at, order_id) as rn
           from ({_COUNTED}) where member_id is not null),
f as (select member_id, max(case when rn = 1 then ordered_at end) as first_at,
             max(case when rn = 2 then ordered_at end) as second_at
      from r where rn <= 2 group by 1),
mo as (select strftime(first_at, '%Y-%m') as mon, count(*)::bigint as first_orders,
              count_if(second_at <= first_at + interval 90 day)::bigint as second_within_90d
       from f group by 1),
s as (select strftime(m.signed_up_at, '%Y-%m') as mon, count(*)::bigint as signups,
             count_if(f.first_at >= m.signed_up_at and f.first_at <= m.signed_up_at + interval 30 day) as conv
      from members m left join f using (member_id) group by 1)
select mo.mon, mo.first_orders, mo.second_within_90d, ly.first_orders as first_orders_ly,
       ly.second_within_90d as second_within_90d_ly, coalesce(s.signups, 0)::bigint as signups,
       case when s.signups > 0 then s.conv / s.signups end::double as first_order_rate
from mo
left join mo ly on ly.mon = strftime(strptime(mo.mon || '-01', '%Y-%m-%d') - interval 12 month, '%Y-%m')
left join s on s.mon = mo.mon
"""

WEEKLY_SCORECARD_SQL = f"""
select date_trunc('week', ordered_at)::date as week_start, service, count(*)::bigint as orders,
       count(distinct member_id)::bigint as customers, coalesce(sum(paid_won), 0)::bigint as revenue
from ({_COUNTED}) group by 1, 2
"""

SCORECARD_BY_SEGMENT_SQL = f"""
select mon, case grouping(mon, service, channel) when 0 then 0 when 1 then 1 else 2 end::int as level,
       service, channel, count(*)::bigint as n_orders, count(distinct member_id)::bigint as n_customers,
       coalesce(sum(paid_won), 0)::bigint as revenue
from (select strftime(ordered_at, '%Y-%m') as mon, service, channel, member_id, paid_won from ({_COUNTED}))
group by rollup (mon, service, channel)
having grouping(mon, service, channel) in (0, 1, 3)
"""

RETENTION_COHORTS_SQL = f"""
with mm as (select distinct member_id, date_trunc('month', ordered_at) as m from ({_COUNTED}) where member_id is not null),
co as (select member_id, min(m) as cm from mm group by 1),
sz as (select cm, count(*)::bigint as cohort_size from co group by 1)
select strftime(co.cm, '%Y-%m') as cohort, datediff('month', co.cm, mm.m)::int as months_since,
       sz.cohort_size, count(*)::bigint as active
from mm join co using (member_id) join sz using (cm) group by all
"""

TOP_MEMBERS_SQL = f"""
select * from (
  select row_number() over (order by orders desc, member_id)::int as rank, member_id, orders, revenue
  from (select member_id, count(*)::bigint as orders, coalesce(sum(paid_won), 0)::bigint as revenue
        from ({_COUNTED}) where member_id is not null group by 1))
where rank <= 20
"""

SERVICE_MIX_SQL = f"""
select strftime(ordered_at, '%Y-%m') as mon, service, count(*)::bigint as n_orders,
       (count(*) / sum(count(*)) over (partition by strftime(ordered_at, '%Y-%m')))::double as share
from ({_COUNTED}) group by 1, 2
"""

COUPON_PERFORMANCE_SQL = f"""
select strftime(ordered_at, '%Y-%m') as mon, coupon_code, count(*)::bigint as n_orders,
       count(distinct member_id)::bigint as n_customers, coalesce(sum(discount_won), 0)::bigint as discount,
       coalesce(sum(paid_won), 0)::bigint as revenue
from ({_COUNTED}) where coupon_code is not null group by 1, 2
"""

REGION_SCORECARD_SQL = f"""
select strftime(ordered_at, '%Y-%m') as mon, region_code, count(*)::bigint as n_orders,
       count(distinct member_id)::bigint as n_customers, coalesce(sum(paid_won), 0)::bigint as revenue
from ({_COUNTED}) group by 1, 2
"""

# The scorecard over the feed as loaded 30 days before its newest load, against now.
SCORECARD_RESTATEMENT_SQL = f"""
with cut as (select max(loaded_at) - interval 30 day as c from service_orders),
then_card as (
  select strftime(ordered_at, '%Y-%m') as mon, count(*)::bigint as n_orders,
         count(distinct member_id)::bigint as n_customers, coalesce(sum(paid_won), 0)::bigint as revenue
  from (select * from ({CURRENT_ORDERS_SQL.replace("from service_orders where order_id is not null",
                                                   "from service_orders where order_id is not null and loaded_at <= (select c from cut)")}))
  where status not in ('cancelled', 'refunded') and ordered_at >= timestamp '2021-01-01' group by 1),
now_card as ({MONTHLY_SCORECARD_SQL})
select coalesce(t.mon, n.mon) as mon, t.n_orders as n_orders_then, n.n_orders as n_orders_now,
       t.n_customers as n_customers_then, n.n_customers as n_customers_now,
       t.revenue as revenue_then, n.revenue as revenue_now,
       not (t.n_orders is not distinct from n.n_orders and t.n_customers is not distinct from n.n_customers
            and t.revenue is not distinct from n.revenue) as restated
from then_card t full join now_card n on t.mon = n.mon
"""
