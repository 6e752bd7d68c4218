"""The regular publishing run, and going back from a broken page.

``refresh_and_publish`` refreshes the metric extracts, embeds each in its board and publishes
the pages as a new version.  ``rollback`` publishes the newest sound version of every board
whose newest page breaks an audit rule.  Both write under the output root that
:mod:`boardkiln.plans.build` describes.
"""
from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.operators.publish import distinct_pages, newest_sound, of_versions, unpack_pages
from boardkiln.plans import build as B
from boardkiln.plans import refresh as R
from boardkiln.sources import storage
from boardkiln.sources.tables import read_table

#: The boards of the regular run: page, extract and template.
METRIC_BOARDS = [
    ("index.html", "monthly_scorecard", "templates/월간_지표판_v1.html"),
    ("growth.html", "growth_scoreboard", "templates/고객_증감판_v1.html"),
    ("first-order-yoy.html", "first_order_yoy", "templates/첫주문_전환판_v1.html"),
]


@dataclass
class PublishingResult:
    """``pages``: ``page, reason, n_rows, csv_text``, the last two null where ``reason`` tells why a page wasn't published."""

    pages: DataFrame
    refresh: R.RefreshResult
    build: B.BuildResult
    failed: bool


def written_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files of ``folder`` by name, in the layout of ``csv_files``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    return found.select(F.substring_index(F.url_decode("path"), "/", -1).alias("path"), "content",
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def refresh_and_publish(spark: SparkSession, feed: DataFrame, members: DataFrame, templates: DataFrame, out_root: str,
                        build_id: str, built_at: dt.datetime | None = None, min_rows: int = 10) -> PublishingResult:
    """Refresh the extracts under ``extracts/``, then publish their boards as version ``build_id``.

    An extract that fails leaves its earlier file, which its board then shows; without one
    the board isn't published.  Conversion rates are written with four decimals, since longer
    fractions can look like phone numbers to the screening.
    """
    extracts_root = f"{out_root.rstrip('/')}/extracts"
    storage.mkdirs(spark, extracts_root)
    work = f"{extracts_root}/_staging/counted-{uuid.uuid4().hex}"
    try:
        extracts = R.standard_extracts(spark, feed, members, work)
        first_orders = extracts["first_order_yoy"]
        extracts["first_order_yoy"] = lambda: first_orders().withColumn("first_order_rate", F.col("first_order_rate").cast("decimal(20,4)"))
        refreshed = R.refresh(spark, extracts, extracts_root, min_rows)
    finally:
        storage.remove_own(spark, work)

    boards = spark.createDataFrame([(page, template, [f"{extract}.csv"]) for page, extract, template in METRIC_BOARDS],
                                   "board string, template string, sources array<string>")
    built = B.build(spark, boards, templates, written_files(spark, extracts_root), out_root, build_id, built_at)
    published = B.read_pages(spark, out_root).where(F.col("build_id") == build_id)
    texts = unpack_pages(published).select(F.col("page").alias("board"), F.col("text").alias("csv_text"))
    pages = built.status.join(texts, "board", "left").select(F.col("board").alias("page"), "reason", "n_rows", "csv_text")
    return PublishingResult(pages, refreshed, built, refreshed.failed or built.failed)


def restored_pages(boards: DataFrame, pages: DataFrame, build_id: str) -> DataFrame:
    """``board, broken_build, restored_build, body`` for every board whose newest page breaks a rule.

    ``body`` is the newest earlier version that breaks none, with ``build_id`` in place of its own
    id, so that browsers drop what they keep of the broken one; null if there is no such version.
    """
    broken = storage.stage(newest_sound(boards, pages).where("sound_build is null or sound_build < newest_build"), "broken-boards")
    versions = broken.select(F.col("board").alias("page"), F.col("sound_build").alias("build_id")).where("build_id is not null")
    old = distinct_pages(of_versions(pages, versions)).select(F.col("page").alias("board"), "body")
    return broken.join(old, "board", "left").select(
        "board", F.col("newest_build").alias("broken_build"), F.col("sound_build").alias("restored_build"),
        F.replace("body", F.col("sound_build"), F.lit(build_id)).alias("body"))


def rollback(spark: SparkSession, boards: DataFrame, pages: DataFrame, out_root: str, build_id: str,
             built_at: dt.datetime | None = None) -> tuple[DataFrame, bool]:
    """Publish the restored pages as version ``build_id``; returns them, and whether a broken board has no sound version.

    Nothing is written if nothing can be restored, and earlier versions are never touched.
    The manifest is written last, so readers see all restored pages or none.
    """
    out_root = out_root.rstrip("/")
    restored = storage.stage(restored_pages(boards, pages, build_id), "restored-pages")
    found = restored.where("body is not null").select(F.col("board").alias("page"), "body", F.lit(build_id).alias("build_id"))
    if not found.isEmpty():
        B.publish_version(spark, found, out_root, build_id)
        rows = unpack_pages(found).select(F.col("page").alias("board"), (F.col("n_lines") - 1).alias("n_rows"))
        table = boards.select("board", "sources").join(restored.where("body is not null"), "board").join(rows, "board").select(
            "board", "sources", F.when(F.size("sources") > 0, F.col("n_rows")).alias("n_rows"),
            F.octet_length("body").cast("bigint").alias("n_bytes"), F.lit(True).alias("passed"))
        B.write_manifest(spark, table, out_root, build_id, built_at or dt.datetime.now(dt.timezone.utc))
    return restored, not restored.where("body is null").isEmpty()


# -- jobs over a folder of tables -------------------------------------------------------

def refresh_and_publish_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    build_id, built_at = B.now_stamp()
    return refresh_and_publish(spark, read_table(spark, root, "service_orders"), read_table(spark, root, "members"),
                               read_table(spark, root, "templates"), run_folder(spark, "publishing"), build_id, built_at).pages


def rollback_broken_boards_job(spark: SparkSession, root: str, build_id: str = B.EXAMPLE_BUILD_ID) -> DataFrame:
    from boardkiln.session import run_folder

    return rollback(spark, read_table(spark, root, "boards"), read_table(spark, root, "published_pages"),
                    run_folder(spark, "rollback"), build_id)[0]
