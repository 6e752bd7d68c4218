"""The order change feed: validation, current state and feed quality.

The feed holds one row per loaded version of an order.  Versions of one order are
ordered by ``updated_at``; rows equal in ``order_id`` and ``updated_at`` are copies.
Everything here is a grouped aggregate with map-side partial aggregation, so a member
or a group of copies holding a large share of the rows never lands in one task.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.text import month_label, normalise_status
from boardkiln.sources.tables import ORDER_COLUMNS, read_table

# Order statuses the service knows, in lifecycle order.
KNOWN_STATUSES = ["placed", "picked_up", "washing", "out_for_delivery", "delivered", "cancelled", "refunded"]
# Statuses whose orders are left out of every metric.
VOID_STATUSES = ["cancelled", "refunded"]


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its status normalised and a quarantine ``reason`` (null when valid)."""
    status = normalise_status(F.col("status"))
    reason = (
        F.when(
            F.col("order_id").isNull() | F.col("ordered_at").isNull()
            | F.col("status").isNull() | F.col("updated_at").isNull(),
            F.lit("missing_field"),
        )
        .when(~status.isin(KNOWN_STATUSES), F.lit("unknown_status"))
        .when(F.col("updated_at") < F.col("ordered_at"), F.lit("time_order"))
    )
    cols = [status.alias("status") if c == "status" else F.col(c) for c in ORDER_COLUMNS]
    return feed.select(*cols, reason.alias("reason"))


# Columns the metric jobs read from the current state; narrower than the feed, so the
# scan skips free text such as memos.
METRIC_COLUMNS = ["member_id", "ordered_at", "status", "service", "channel", "paid_won"]


def current_orders(feed: DataFrame, columns: list[str] | None = None, versions: bool = True) -> DataFrame:
    """Latest version of every order, by ``updated_at`` and regardless of load order.

    One aggregation keyed by ``order_id``: ``max_by`` picks the newest version and the
    count of distinct ``updated_at`` values counts versions, so copies count once and
    replaying the feed in any batch split gives the same table.  ``columns`` limits the
    carried columns (the struct hides them from column pruning, so only these are read).
    """
    value_cols = [c for c in (columns or ORDER_COLUMNS) if c != "order_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("updated_at"))
    aggs = [latest.alias("v")]
    if versions:
        aggs.append(F.count_distinct("updated_at").alias("n_versions"))
    agg = feed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)
    cols = [F.col("order_id")] + [
        (normalise_status(F.col("v.status")) if c == "status" else F.col(f"v.{c}")).alias(c)
        for c in value_cols
    ]
    return agg.select(*cols, *(["n_versions"] if versions else []))


def counted_orders(current: DataFrame, start_date: str | None = None) -> DataFrame:
    """Current orders that enter metrics: not cancelled or refunded, from ``start_date`` on."""
    cond = ~F.col("status").isin(VOID_STATUSES)
    if start_date is not None:
        cond = cond & (F.col("ordered_at") >= F.to_timestamp_ntz(F.lit(start_date)))
    return current.where(cond)


def late_arrivals(feed: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per order month: distinct versions, versions loaded after the month's figures were
    due (first instant of the next month plus ``grace_days``), and orders affected.

    Rows equal in ``order_id`` and ``updated_at`` are copies of one version, so versions
    are de-duplicated on that key and only four narrow columns are shuffled.
    """
    due = F.timestamp_add(
        "DAY", F.lit(grace_days),
        F.to_timestamp_ntz(F.add_months(F.trunc(F.col("ordered_at"), "month"), 1)),
    )
    versions = feed.select("order_id", "updated_at", "ordered_at", "loaded_at").dropDuplicates(["order_id", "updated_at"])
    rows = versions.withColumn("late", F.col("loaded_at") > due)
    return rows.groupBy(month_label(F.col("ordered_at")).alias("mon")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("late").alias("late_versions"),
        F.count_distinct(F.when(F.col("late"), F.col("order_id"))).alias("late_orders"),
    )


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per load day: rows, exact repeats, late rows, unknown statuses, rows without member.

    Rows equal in ``order_id`` and ``updated_at`` are exact copies, so they share every
    column, ``loaded_at`` included, and land on the same day.  One aggregation on that
    key folds copies (map-side, so a huge group of copies is no hot spot) carrying only
    the columns the report needs; the daily figures are sums weighted by copy count.
    """
    copies = feed.groupBy("order_id", "updated_at").agg(
        F.count(F.lit(1)).alias("n"), F.first("loaded_at").alias("loaded_at"),
        F.first("status").alias("status"), F.first("member_id").alias("member_id"),
    )
    status = normalise_status(F.col("status"))
    n = F.col("n")
    return copies.groupBy(F.to_date(F.col("loaded_at")).alias("load_date")).agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeats"),
        F.sum(F.when(F.col("loaded_at") > F.timestamp_add("HOUR", F.lit(24), F.col("updated_at")), n)
              .otherwise(0)).alias("late"),
        F.sum(F.when(status.isNull() | ~status.isin(KNOWN_STATUSES), n).otherwise(0)).alias("unknown_status"),
        F.sum(F.when(F.col("member_id").isNull(), n).otherwise(0)).alias("no_member"),
    )


def orphan_orders(current: DataFrame, members: DataFrame) -> DataFrame:
    """Current orders with no member, an unknown member, or placed before sign-up.

    The directory is read as it is, so Spark picks the join by its size and splits members
    that hold a large share of orders, and the orders without one, over several tasks.
    """
    dirs = members.select("member_id", "signed_up_at", F.lit(True).alias("known"))
    j = current.select("order_id", "member_id", "ordered_at").join(dirs, "member_id", "left")
    problem = (
        F.when(F.col("member_id").isNull(), F.lit("no_member"))
        .when(F.col("known").isNull(), F.lit("unknown_member"))
        .when(F.col("ordered_at") < F.col("signed_up_at"), F.lit("before_signup"))
    )
    return j.select("order_id", "member_id", problem.alias("problem")).where(F.col("problem").isNotNull())


# -- jobs over a folder of tables -------------------------------------------------------

def ingest_order_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_feed(read_table(spark, root, "service_orders"))


def current_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(read_table(spark, root, "service_orders"))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_table(spark, root, "service_orders"))


def order_feed_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_quality(read_table(spark, root, "service_orders"))


def orphan_orders_job(spark: SparkSession, root: str) -> DataFrame:
    current = current_orders(read_table(spark, root, "service_orders"), ["member_id", "ordered_at"], versions=False)
    return orphan_orders(current, read_table(spark, root, "members"))


# -- expected results as DuckDB SQL over the tables registered under their own names ---

# Current version of each order, status normalised; shared by the order metrics below.
CURRENT_ORDERS_SQL = """
select order_id, member_id, ordered_at,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) as status,
       service, channel, region_code, gross_won, discount_won, paid_won, coupon_code,
       delivered_at, memo, updated_at, loaded_at, n_versions
from (select *, row_number() over (partition by order_id order by updated_at desc) as rn,
             count(distinct updated_at) over (partition by order_id) as n_versions
      from service_orders where order_id is not null)
where rn = 1
"""

INGEST_ORDER_CHANGES_SQL = """
select order_id, member_id, ordered_at, st as status, service, channel, region_code, gross_won,
       discount_won, paid_won, coupon_code, delivered_at, memo, updated_at, loaded_at,
       case when order_id is null or ordered_at is null or status is null or updated_at is null then 'missing_field'
            when st not in ('placed','picked_up','washing','out_for_delivery','delivered','cancelled','refunded') then 'unknown_status'
            when updated_at < ordered_at then 'time_order' end as reason
from (select *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) as st from service_orders)
"""

LATE_ARRIVALS_SQL = """
with d as (select distinct * from service_orders),
t as (select *, loaded_at > date_trunc('month', ordered_at) + interval 1 month + interval 7 day as late from d)
select strftime(ordered_at, '%Y-%m') as mon, count(*)::bigint as versions,
       count_if(late)::bigint as late_versions, count(distinct case when late then order_id end)::bigint as late_orders
from t group by 1
"""

ORDER_FEED_QUALITY_SQL = """
with g as (select order_id, member_id, ordered_at, status, service, channel, region_code, gross_won,
                  discount_won, paid_won, coupon_code, delivered_at, memo, updated_at, loaded_at, count(*) as n
           from service_orders group by all),
h as (select *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) as st from g)
select cast(loaded_at as date) as load_date, sum(n)::bigint as rows, sum(n - 1)::bigint as repeats,
       sum(case when loaded_at > updated_at + interval 24 hour then n else 0 end)::bigint as late,
       sum(case when st is null or st not in ('placed','picked_up','washing','out_for_delivery','delivered',
                'cancelled','refunded') then n else 0 end)::bigint as unknown_status,
       sum(case when member_id is null then n else 0 end)::bigint as no_member
from h group by 1
"""

ORPHAN_ORDERS_SQL = f"""
with cur as ({CURRENT_ORDERS_SQL})
select c.order_id, c.member_id,
       case when c.member_id is null then 'no_member'
            when m.member_id is null then 'unknown_member'
            when c.ordered_at < m.signed_up_at then 'before_signup' end as problem
from cur c left join members m on c.member_id = m.member_id
where c.member_id is null or m.member_id is null or c.ordered_at < m.signed_up_at
"""
