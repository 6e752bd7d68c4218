"""Landing the order feed: clean and quarantine tables, and the upserted current state."""
import os

import pytest
from pyspark.sql import functions as F

import oracle
from boardkiln.operators import orders
from boardkiln.plans.feed import CurrentOrders, ingest_feed
from boardkiln.sources.tables import read_table, table_path


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ingest_writes_clean_and_quarantine(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = ingest_feed(spark, table_path(root, "service_orders"), scratch)
    ok, msg = oracle.compare(out, root, orders.INGEST_ORDER_CHANGES_SQL)
    assert ok, msg
    clean = spark.read.parquet(f"{scratch}/clean")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert "reason" not in clean.columns and bad.where("reason is null").isEmpty()
    assert clean.count() + bad.count() == read_table(spark, root, "service_orders").count()


@pytest.mark.parametrize("pieces", [1, 3])
def test_upserts_are_idempotent_and_split_free(spark, data_root, scratch, pieces):
    root = os.path.join(data_root, "odd")
    feed = read_table(spark, root, "service_orders")
    bounds = feed.agg(F.percentile_approx("loaded_at", [i / pieces for i in range(1, pieces)])).first()[0] \
        if pieces > 1 else []
    edges = [None] + list(bounds) + [None]
    table = CurrentOrders(spark, scratch)
    batches = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") <= F.lit(hi))
        batches.append(feed.where(cond))
    for b in batches:
        table.upsert(b)
    first = table.read()
    ok, msg = oracle.compare(first, root, orders.CURRENT_ORDERS_SQL)
    assert ok, msg
    table.upsert(batches[0])  # replaying a batch changes nothing
    assert same(table.read(), first)


def test_a_batch_leaves_the_files_of_other_months_alone(spark, data_root, scratch):
    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "service_orders")
    table = CurrentOrders(spark, scratch)
    table.upsert(feed.where("loaded_at < timestamp_ntz'2024-06-01'"))
    before = table.months()
    later = feed.where("ordered_at >= timestamp_ntz'2024-05-01' and ordered_at < timestamp_ntz'2024-06-01'")
    assert table.upsert(later) == 1
    assert os.listdir(f"{scratch}/data/version=1").count("mon=2024-05") == 1
    assert [n for n in os.listdir(f"{scratch}/data/version=1") if n.startswith("mon=")] == ["mon=2024-05"]
    assert table.months() == before | {"2024-05": 1}
    assert table.upsert(feed, version=1) == 1 and table.months() == before | {"2024-05": 1}  # merged before
    table.upsert(feed)
    assert same(table.read(), orders.current_orders(feed))
