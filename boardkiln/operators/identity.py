"""Grouping member accounts that belong to one person.

Two accounts are linked when their normalised phones or e-mails are equal; a person is
a connected component of these links.  Each shared value links its accounts as a star
around the value (never all pairs); values that only one account has are left out at once.

Components are found by merging: every round, each value picks one of its accounts and
each account goes over to one that its values picked.  Only accounts that were picked stay
for the next round, and only with values that still link several of them, so each round
works on a fraction of the rows before it.  In the end the moves are followed back from
the last round to the first.  Picking goes by a hash that differs in every round, so a long chain
of accounts is halved each time, however its ids are ordered.

Both sides of a join by a value or an account are staged tables or shuffled for the join, which
lets Spark split a value or a group that many accounts share.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.text import strip_space
from boardkiln.operators.metrics import DEFAULT_START
from boardkiln.operators.orders import CURRENT_ORDERS_SQL, counted_orders, current_orders
from boardkiln.functions.text import month_label
from boardkiln.sources.storage import stage
from boardkiln.sources.tables import read_table

FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def phone_key(col: Column) -> Column:
    """Digits of a phone number: full-width digits made ASCII, +82 made 0, the rest dropped."""
    ascii_digits = F.translate(col, FULL_WIDTH_DIGITS, "0123456789")
    domestic = F.regexp_replace(ascii_digits, r"^\+82", "0")
    d = F.regexp_replace(domestic, "[^0-9]", "")
    return F.when(d != "", d)


def email_key(col: Column) -> Column:
    e = F.lower(strip_space(col))
    return F.when(e != "", e)


def member_keys(members: DataFrame) -> DataFrame:
    """``member_id, key``: each member's linking values, tagged by kind."""
    p = members.select("member_id", F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key"))
    e = members.select("member_id", F.concat(F.lit("e:"), email_key(F.col("email"))).alias("key"))
    return p.unionByName(e).where(F.col("member_id").isNotNull() & F.col("key").isNotNull())


def shared_links(members: DataFrame) -> DataFrame:
    """``node, link``: the members that share a value with others; the smallest of them names the link.

    Values with the same smallest member are one link, as that member connects them.
    """
    keys = member_keys(members)
    shared = stage(keys.groupBy("key").agg(F.min("member_id").alias("link"), F.max("member_id").alias("last"))
                   .where("link != last").select("key", "link"), "shared-values")
    return stage(keys.join(shared, "key").select(F.col("member_id").alias("node"), "link"), "member-links")


def merge_linked(links: DataFrame) -> DataFrame:
    """``node, root``: nodes have the same root if, and only if, links connect them.

    ``links`` is a staged table of ``node, link``.  Nodes without a link to others are left out.
    """
    moves = []
    while True:
        def first(column: str) -> Column:
            return F.min_by(column, F.xxhash64(column, F.lit(len(moves))))

        picked = stage(links.groupBy("link").agg(first("node").alias("pick"), F.min("node").alias("low"), F.max("node").alias("high"))
                       .where("low != high").select("link", "pick"), "picked-members")
        if picked.isEmpty():
            break
        offers = stage(links.join(picked, "link").select("node", "pick"), "member-offers")
        moves.append(stage(offers.groupBy("node").agg(first("pick").alias("root")), "member-moves"))
        # Links that picked the same node are one from now on, as that node connects them.
        links = stage(offers.join(moves[-1], "node").select(F.col("root").alias("node"), F.col("pick").alias("link"))
                      .distinct(), "member-links")
    if not moves:
        return links.select("node", F.col("node").alias("root")).limit(0)
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    return roots


def identity_groups(members: DataFrame) -> DataFrame:
    """``member_id, group_id, group_size``: group_id is the smallest member id of the person."""
    linked = stage(merge_linked(shared_links(members)), "linked-members")
    groups = stage(linked.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size")),
                   "member-groups")
    linked = linked.join(groups, "root").select(F.col("node").alias("member_id"), "group_id", "group_size")
    ids = members.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return ids.join(linked, "member_id", "left").select(
        "member_id", F.coalesce("group_id", "member_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def scorecard_by_person(counted: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly orders, accounts, people (merged accounts) and revenue.

    Orders are first folded to one row per month and account, so the join to the
    groups sees at most one row per account and month, however many orders an
    account holds.
    """
    per_account = counted.groupBy(month_label(F.col("ordered_at")).alias("mon"), "member_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("paid_won").alias("paid"),
    )
    g = groups.select("member_id", "group_id")
    j = per_account.join(g, "member_id", "left").withColumn(
        "person", F.when(F.col("member_id").isNotNull(), F.coalesce(F.col("group_id"), F.col("member_id")))
    )
    return j.groupBy("mon").agg(
        F.sum("n").alias("n_orders"),
        F.count_distinct("member_id").alias("n_accounts"),
        F.count_distinct("person").alias("n_people"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("revenue"),
    )


# -- jobs over a folder of tables -------------------------------------------------------

def member_identity_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return identity_groups(read_table(spark, root, "members"))


def scorecard_by_person_job(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "service_orders")
    counted = counted_orders(current_orders(feed, ["member_id", "ordered_at", "status", "paid_won"], versions=False), DEFAULT_START)
    return scorecard_by_person(counted, identity_groups(read_table(spark, root, "members")))


# -- expected results as DuckDB SQL over the tables registered under their own names ---

MEMBER_IDENTITY_GROUPS_SQL = r"""
with recursive k as (
  select member_id, 'p:' || regexp_replace(regexp_replace(translate(phone, '０１２３４５６７８９', '0123456789'),
                                           '^\+82', '0'), '[^0-9]', '', 'g') as key from members
  union
  select member_id, 'e:' || lower(trim(email)) from members),
keys as (select * from k where key not in ('p:', 'e:') and key is not null),
edges as (select a.member_id as src, b.member_id as dst from keys a join keys b using (key)),
cc(member_id, label) as (
  select member_id, member_id from members
  union
  select e.dst, cc.label from cc join edges e on e.src = cc.member_id),
g as (select member_id, min(label) as group_id from cc group by 1)
select member_id, group_id, count(*) over (partition by group_id)::bigint as group_size from g
"""

SCORECARD_BY_PERSON_SQL = f"""
with grp as ({MEMBER_IDENTITY_GROUPS_SQL}),
c as (select * from ({CURRENT_ORDERS_SQL}) where status not in ('cancelled', 'refunded')
      and ordered_at >= timestamp '2021-01-01')
select strftime(c.ordered_at, '%Y-%m') as mon, count(*)::bigint as n_orders,
       count(distinct c.member_id)::bigint as n_accounts,
       count(distinct case when c.member_id is not null then coalesce(grp.group_id, c.member_id) end)::bigint as n_people,
       coalesce(sum(c.paid_won), 0)::bigint as revenue
from c left join grp using (member_id) group by 1
"""
