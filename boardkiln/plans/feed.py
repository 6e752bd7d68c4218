"""Landing the order change feed: validation into clean and quarantine tables, and a
current-state table kept up to date by idempotent upserts.

The current-state table holds, per order, its newest row and the set of distinct
``updated_at`` values seen, so merging a batch is a union and a grouped aggregate:
replaying a batch, or splitting the feed into batches in any way, gives the same table.
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.text import month_label, normalise_status
from boardkiln.operators.orders import validate_feed
from boardkiln.sources import storage
from boardkiln.sources.tables import ORDER_COLUMNS, SERVICE_ORDERS, table_path

VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def ingest_feed(spark: SparkSession, feed_path: str, out_root: str) -> DataFrame:
    """Read a feed file with its declared schema, then write ``clean`` (valid rows) and
    ``quarantine`` (rows with a reason) under ``out_root``; returns both, read back."""
    out_root = out_root.rstrip("/")
    checked = validate_feed(spark.read.schema(SERVICE_ORDERS).parquet(feed_path))
    # Two map-only passes over the feed (validation is a projection), no shuffle.
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_root}/clean")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out_root}/quarantine")
    clean = spark.read.parquet(f"{out_root}/clean").withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(f"{out_root}/quarantine")
    return clean.unionByName(bad).select(*ORDER_COLUMNS, "reason")


def _as_state(feed: DataFrame) -> DataFrame:
    """A batch folded to one row per order: newest row and its set of versions."""
    latest = F.max_by(F.struct(*[F.col(c) for c in VALUE_COLUMNS]), F.col("updated_at"))
    return feed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        latest.alias("v"), F.collect_set("updated_at").alias("vs")
    )


class CurrentOrders:
    """A current-state order table under ``root``, upserted batch by batch.

    An order keeps its ``ordered_at`` in every version, so the table is kept by order month:

      data/version=<n>/mon=<month>/   the months that upsert ``n`` changed
      index/version=<n>/              which version holds each month, written last

    A batch reads and writes its own months only; the index goes on pointing to the files of
    all others.  Readers see the newest index, so they see an upsert whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return committed(self.spark, f"{self.root}/index", "version")

    def months(self, version: int | None = None) -> dict[str, int]:
        """The version that holds each month."""
        done = self.versions()
        if not done:
            return {}
        index = self.spark.read.schema("mon string, held int").parquet(f"{self.root}/index/version={done[-1] if version is None else version}")
        return {r.mon: r.held for r in index.collect()}

    def _state(self, held: dict[str, int]) -> DataFrame:
        paths = [f"{self.root}/data/version={v}/mon={m}" for m, v in sorted(held.items())]
        return self.spark.read.schema(_STATE).parquet(*paths) if paths else self.spark.createDataFrame([], _STATE)

    def upsert(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge ``batch`` into the table; returns the version number.

        With a ``version``, such as a stream's batch number, a batch that was merged before is
        left out, so it can be handed over again after a stop.
        """
        done = self.versions()
        number = version if version is not None else done[-1] + 1 if done else 0
        if done and number <= done[-1]:
            return number
        held, incoming = self.months(), _as_state(batch)
        month = F.coalesce(month_label(F.col("v.ordered_at")), F.lit("none"))
        if held:
            incoming = storage.stage(incoming.withColumn("mon", month), "order-batch")
            touched = [r.mon for r in incoming.select("mon").distinct().collect()]  # calendar months
            old = self._state({m: held[m] for m in touched if m in held})
            incoming = old.unionByName(incoming.drop("mon")).groupBy("order_id").agg(
                F.max_by(F.col("v"), F.col("v.updated_at")).alias("v"),
                F.array_distinct(F.flatten(F.collect_list("vs"))).alias("vs"))
        data = f"{self.root}/data/version={number}"
        if not storage.exists(self.spark, data):
            staging = f"{self.root}/_staging-{number}-{uuid.uuid4().hex}"
            # Rows of a month are brought together, so that it isn't spread over a file of every task.
            incoming.withColumn("mon", month).hint("rebalance", "mon").write.partitionBy("mon").parquet(staging)
            storage.commit_folder(self.spark, staging, data)
        held |= {m: number for m in self.changed(number)}
        staging = f"{self.root}/_staging-index-{number}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(sorted(held.items()), "mon string, held int").coalesce(1).write.parquet(staging)
        storage.commit_folder(self.spark, staging, f"{self.root}/index/version={number}")
        return number

    def changed(self, version: int) -> list[str]:
        """The months that a version wrote."""
        return [n.split("=", 1)[1] for n in storage.list_folders(self.spark, f"{self.root}/data/version={version}") if n.startswith("mon=")]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The newest state as the current-orders table, of all ``months`` or those given."""
        held = self.months()
        s = self._state(held if months is None else {m: v for m, v in held.items() if m in months})
        cols = [F.col("order_id")] + [
            (normalise_status(F.col("v.status")) if c == "status" else F.col(f"v.{c}")).alias(c)
            for c in VALUE_COLUMNS
        ]
        return s.select(*cols, F.size("vs").cast("bigint").alias("n_versions"))


_STATE = "order_id bigint, v struct<" + ", ".join(c.replace(" ", ":") for c in SERVICE_ORDERS.split(", ")[1:]) + ">, vs array<timestamp_ntz>"


def committed(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of the folders ``<name>=<number>`` under ``root``, which are moved there when complete."""
    return sorted(int(n.split("=", 1)[1]) for n in storage.list_folders(spark, root) if n.startswith(f"{name}="))


# -- jobs over a folder of tables -------------------------------------------------------

def ingest_order_changes_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    return ingest_feed(spark, table_path(root, "service_orders"), run_folder(spark, "ingest"))


def current_orders_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    table = CurrentOrders(spark, run_folder(spark, "current-orders"))
    table.upsert(spark.read.schema(SERVICE_ORDERS).parquet(table_path(root, "service_orders")))
    return table.read()
