"""Whether members order more often after first using a service than members who never do.

An order counts for every start point whose period before or after holds it.  Orders and
start points therefore meet by member and calendar month: a start point is listed under the
few months that its periods touch.  So a member with a large share of all orders is spread
over as many keys as there are months, and no order is compared with far-off start points.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardkiln.functions.text import month_label
from boardkiln.operators.orders import CURRENT_ORDERS_SQL, counted_orders, current_orders
from boardkiln.sources.storage import stage
from boardkiln.sources.tables import read_table


def _month(ts: F.Column) -> F.Column:
    return F.to_date(F.date_trunc("month", ts))


def start_points(orders: DataFrame, service: str, days: int) -> DataFrame:
    """``member_id, month, start, adopter``: adopters start once, at their first order of
    ``service``; all other members start anew at their first order of each month.

    Only members who have ordered for at least ``days`` by then are compared.
    """
    used = F.when(F.col("service") == service, F.col("ordered_at"))
    months = orders.groupBy("member_id", _month(F.col("ordered_at")).alias("month")).agg(
        F.min("ordered_at").alias("first"), F.min(used).alias("used"))
    member = Window.partitionBy("member_id")  # a row for each month, however many orders
    known = months.select("member_id", "month", "first", F.min("first").over(member).alias("since"), F.min("used").over(member).alias("adopted"))
    starts = known.where("adopted is null or month = to_date(date_trunc('month', adopted))").select(
        "member_id", "month", F.coalesce("adopted", "first").alias("start"), "since", F.col("adopted").isNotNull().alias("adopter"))
    return starts.where(F.timestamp_add("DAY", F.lit(days), "since") <= F.col("start")).drop("since")


def service_effect(counted: DataFrame, service: str = "premium_care", days: int = 90) -> DataFrame:
    """Per month in which members first use ``service``: how many they and the others are, their mean orders in the
    ``days`` before and after their start, and how much more the users' mean has grown.

    The order at the start itself counts on neither side.  Months whose last ``days`` after
    aren't over yet are left out.
    """
    orders = stage(counted.where(F.col("member_id").isNotNull()).select("member_id", "ordered_at", "service"), "member-orders")
    newest = F.lit(orders.agg(F.max("ordered_at")).first()[0])
    complete = F.timestamp_add("DAY", F.lit(days), F.add_months("month", 1).cast("timestamp_ntz")) <= newest
    starts = stage(start_points(orders, service, days).where(complete), "start-points")

    begin, end = (F.timestamp_add("DAY", F.lit(d), "start") for d in (-days, days))
    near = starts.select("month", "adopter", "start", begin.alias("begin"), end.alias("end"), "member_id").withColumn(
        "ordered_in", F.explode(F.sequence(_month(F.col("begin")), _month(F.col("end")), F.expr("interval 1 month"))))
    when = orders.select("member_id", "ordered_at", _month(F.col("ordered_at")).alias("ordered_in"))
    at = F.col("ordered_at")
    side = F.when((at >= F.col("begin")) & (at < F.col("start")), "before").when((at > F.col("start")) & (at <= F.col("end")), "after")
    found = near.join(when, ["member_id", "ordered_in"]).select("month", "adopter", side.alias("side")).where("side is not null")
    sums = found.groupBy("month").agg(*[F.count_if((F.col("adopter") == who) & (F.col("side") == s)).alias(f"{name}_{s}_n")
                                        for name, who in (("adopters", True), ("others", False)) for s in ("before", "after")])
    groups = starts.groupBy("month").agg(F.count_if("adopter").alias("adopters"), F.count_if(~F.col("adopter")).alias("others"))

    # A mean over no members is null.
    mean = lambda group, s: F.when(F.col(group) > 0, F.coalesce(f"{group}_{s}_n", F.lit(0)) / F.col(group)).alias(f"{group}_{s}")
    means = groups.where("adopters > 0").join(sums, "month", "left").select(
        month_label(F.col("month")).alias("mon"), "adopters", "others",
        *[mean(group, s) for group in ("adopters", "others") for s in ("before", "after")])
    return means.withColumn("effect", F.expr("(adopters_after - adopters_before) - (others_after - others_before)"))


# -- jobs over a folder of tables -------------------------------------------------------

def service_effect_job(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "service_orders")
    return service_effect(counted_orders(current_orders(feed, ["member_id", "ordered_at", "status", "service"], versions=False)))


# -- expected results as DuckDB SQL over the tables registered under their own names ---

SERVICE_EFFECT_SQL = f"""
with c as (select member_id, ordered_at as t, service from ({CURRENT_ORDERS_SQL})
           where status not in ('cancelled', 'refunded') and member_id is not null),
m as (select member_id, min(t) as since, min(t) filter (service = 'premium_care') as adopted from c group by 1),
s as (select member_id, adopted as start, since, true as adopter from m where adopted is not null
      union all
      select member_id, min(t), any_value(since), false from c join m using (member_id)
      where adopted is null group by member_id, date_trunc('month', t)),
k as (select * from s where since + interval 90 day <= start
      and date_trunc('month', start) + interval 1 month + interval 90 day <= (select max(t) from c)),
n as (select k.member_id, k.start, k.adopter,
             count(*) filter (t >= start - interval 90 day and t < start) as before,
             count(*) filter (t > start and t <= start + interval 90 day) as after
      from k join c using (member_id) group by all),
r as (select strftime(start, '%Y-%m') as mon, count(*) filter (adopter) as adopters, count(*) filter (not adopter) as others,
             avg(before) filter (adopter) as adopters_before, avg(after) filter (adopter) as adopters_after,
             avg(before) filter (not adopter) as others_before, avg(after) filter (not adopter) as others_after
      from n group by 1)
select *, (adopters_after - adopters_before) - (others_after - others_before) as effect from r where adopters > 0
"""
