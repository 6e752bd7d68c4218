"""Figures about time within the order feed: open orders day by day, and how a running month will end."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardkiln.functions.text import month_label, normalise_status
from boardkiln.operators.orders import VOID_STATUSES
from boardkiln.sources.tables import read_table

OPEN_STATUSES = ["placed", "picked_up", "washing", "out_for_delivery"]
#: Earlier months that an outlook learns from.
MONTHS = 12


def open_orders_daily(feed: DataFrame) -> DataFrame:
    """``day, status, n_orders, oldest_ordered_at``: the orders that are open at the end of each day.

    A version stands from the day it is made to the day before the next one.  Orders with the
    same two days and status are counted together before they are spread over the days between,
    so what is spread grows with the calendar and not with the orders.
    """
    versions = feed.where(F.col("order_id").isNotNull()).groupBy("order_id", "updated_at").agg(
        F.min(normalise_status(F.col("status"))).alias("status"), F.min("ordered_at").alias("ordered_at"))
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))  # an order has few versions
    last_day = F.lit(feed.agg(F.to_date(F.max("updated_at"))).first()[0])
    standing = versions.withColumn("until", F.coalesce(F.date_sub(F.to_date(following), 1), last_day)).withColumn("since", F.to_date("updated_at"))
    spans = standing.where(F.col("status").isin(OPEN_STATUSES) & (F.col("since") <= F.col("until"))).groupBy("status", "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.min("ordered_at").alias("oldest"))
    return spans.withColumn("day", F.explode(F.sequence("since", "until"))).groupBy("day", "status").agg(
        F.sum("n").alias("n_orders"), F.min("oldest").alias("oldest_ordered_at"))


def month_outlook(feed: DataFrame, day: int = 15) -> DataFrame:
    """``mon, so_far, estimate, actual``: counted orders of each month as they stood at the end of ``day``, and at its end.

    The twelve months before tell by how much a month still grows from its own cutoff to a later
    one.  Each order is judged once at the cutoffs of its month and of the twelve after, from the
    versions loaded by then, so rows loaded later never change an estimate.
    """
    month = F.to_date(F.date_trunc("month", F.col("ordered_at")))
    void = normalise_status(F.col("status")).isin(VOID_STATUSES)
    versions = feed.where("order_id is not null").groupBy("order_id", "updated_at").agg(
        F.min("loaded_at").alias("loaded_at"), F.min(month).alias("month"), F.max(void).alias("void"))
    orders = versions.groupBy("order_id").agg(F.min("month").alias("month"), F.array_sort(F.collect_list(F.struct("updated_at", "loaded_at", "void"))).alias("v"))
    # Whether the newest version known at a cutoff counts; null where none is known yet.
    counts = lambda known: F.coalesce(~F.element_at(known, -1)["void"], F.lit(False))
    cutoff = lambda k: (F.add_months("month", k) + F.make_dt_interval(F.lit(day))).cast("timestamp_ntz")
    some = lambda v: F.when(F.size(v) > 0, v)
    loaded_by = lambda time: F.filter("v", lambda x: x["loaded_at"] < time)
    at = [counts(some(loaded_by(cutoff(k)))) for k in range(MONTHS + 1)]
    sums = orders.groupBy("month").agg(F.count_if(counts(F.col("v"))).alias("final"), F.array(*[F.count_if(c) for c in at]).alias("known"))

    # From here on there is one row for each calendar month.
    ends = feed.agg(F.max("loaded_at").alias("loaded"), F.date_trunc("month", F.max("ordered_at")).cast("date").alias("running")).first()
    first = sums.where("final > 0").agg(F.min("month")).first()[0]
    earlier = sums.select(F.posexplode("known").alias("k", "later"), "month", F.col("known")[0].alias("then")).where("k > 0").groupBy(
        F.expr("add_months(month, k)").alias("month")).agg((F.sum("later") / F.nullif(F.sum("then"), F.lit(0))).alias("growth"))
    so_far = F.col("known")[0]
    return sums.join(earlier, "month", "left").where(
        (F.col("final") > 0) & (F.col("month") >= F.add_months(F.lit(first), 12)) & (cutoff(0) <= F.lit(ends.loaded))).select(
        month_label(F.col("month")).alias("mon"), so_far.alias("so_far"), (so_far * F.coalesce("growth", F.lit(1.0))).alias("estimate"),
        F.when(F.col("month") != F.lit(ends.running), F.col("final")).alias("actual"))


# -- jobs over a folder of tables -------------------------------------------------------

def open_orders_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return open_orders_daily(read_table(spark, root, "service_orders"))


def month_outlook_job(spark: SparkSession, root: str) -> DataFrame:
    return month_outlook(read_table(spark, root, "service_orders"))


# -- expected results as DuckDB SQL over the tables registered under their own names ---

OPEN_ORDERS_DAILY_SQL = """
with days as (select unnest(generate_series((select min(updated_at)::date from service_orders),
                                            (select max(updated_at)::date from service_orders), interval 1 day))::date as day),
v as (select distinct order_id, updated_at, lower(trim(status)) as status, ordered_at from service_orders),
w as (select *, lead(updated_at) over (partition by order_id order by updated_at) as next from v)
select day, status, count(*)::bigint as n_orders, min(ordered_at) as oldest_ordered_at
from days join w on updated_at < day + interval 1 day and (next is null or next >= day + interval 1 day)
where status in ('placed', 'picked_up', 'washing', 'out_for_delivery') group by all
"""
