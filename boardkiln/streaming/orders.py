"""The order change feed as a stream: current-state table and monthly scorecard.

Each micro-batch is merged into a :class:`~boardkiln.plans.feed.CurrentOrders` table under its
batch number, so a batch that is handed over again after a stop changes nothing.  Full rows
live in that table alone; the stream itself keeps no state.  The scorecard is restated after
each batch for the months that the batch touched, reading just those months.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.operators.metrics import DEFAULT_START, monthly_scorecard
from boardkiln.operators.orders import counted_orders
from boardkiln.plans.feed import CurrentOrders
from boardkiln.sources.tables import SERVICE_ORDERS, read_table
from boardkiln.streaming.versions import committed_batches, write_batch

SCORECARD = "mon string, n_orders bigint, n_customers bigint, revenue bigint"


def feed_stream(spark: SparkSession, source_dir: str, max_files: int = 1) -> DataFrame:
    """The feed files under ``source_dir`` as a stream, oldest file first."""
    return spark.readStream.schema(SERVICE_ORDERS).option("maxFilesPerTrigger", max_files).option(
        "recursiveFileLookup", "true").parquet(source_dir)


class OrderStream:
    """Runs the feed stream and keeps the current orders (and optionally the scorecard) under ``out_root``."""

    def __init__(self, spark: SparkSession, out_root: str, scorecard: bool = False, start_date: str = DEFAULT_START):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.orders = CurrentOrders(spark, f"{self.root}/orders")
        self.card_root = f"{self.root}/scorecard"
        self.scorecard = scorecard
        self.start_date = start_date

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.upsert(batch, batch_id)
        if self.scorecard:
            self._restate(batch_id)

    def _restate(self, batch_id: int) -> None:
        touched = self.orders.changed(batch_id)
        fresh = monthly_scorecard(counted_orders(self.orders.read(touched), self.start_date))
        earlier = [b for b in committed_batches(self.spark, self.card_root) if b < batch_id]
        if earlier:
            previous = self.spark.read.schema(SCORECARD).parquet(f"{self.card_root}/batch_id={earlier[-1]}")
            fresh = previous.where(~F.col("mon").isin(touched)).unionByName(fresh)
        write_batch(fresh.coalesce(1), self.card_root, batch_id)

    def run(self, feed: DataFrame, checkpoint: str) -> None:
        """Process everything available now, then stop (restartable from ``checkpoint``)."""
        feed.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start().awaitTermination()

    def replay(self, feed: DataFrame, batches: int = 3) -> None:
        """Load a feed's history as it would have arrived: in ``batches`` of about equal size, by ``loaded_at``.

        Each lands as files of its own and is then streamed from where the one before ended.
        """
        edges = feed.agg(F.percentile_approx("loaded_at", [i / batches for i in range(1, batches)])).first()[0] or [] if batches > 1 else []
        for i, (low, high) in enumerate(zip([None, *edges], [*edges, None])):
            # Rows without a time come first.
            part = feed.where(F.coalesce(F.col("loaded_at") > F.lit(low), F.lit(low is None)) if low else F.lit(True)).where(
                F.coalesce(F.col("loaded_at") <= F.lit(high), F.lit(low is None)) if high else F.lit(True))
            part.write.parquet(f"{self.root}/landing/{i}")
            self.run(feed_stream(self.spark, f"{self.root}/landing", max_files=1000), f"{self.root}/_checkpoint")

    def current(self) -> DataFrame:
        return self.orders.read()

    def latest_scorecard(self) -> DataFrame:
        done = committed_batches(self.spark, self.card_root)
        return self.spark.read.schema(SCORECARD).parquet(f"{self.card_root}/batch_id={done[-1]}") if done else \
            self.spark.createDataFrame([], SCORECARD)


# -- jobs over a folder of tables -------------------------------------------------------

def _replayed(spark: SparkSession, root: str, scorecard: bool) -> OrderStream:
    from boardkiln.session import run_folder

    stream = OrderStream(spark, run_folder(spark, "order-stream"), scorecard)
    stream.replay(read_table(spark, root, "service_orders"))
    return stream


def stream_order_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return _replayed(spark, root, scorecard=False).current()


def stream_monthly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return _replayed(spark, root, scorecard=True).latest_scorecard()
