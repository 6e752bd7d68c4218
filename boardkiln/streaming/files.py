"""Delivered CSV files as a stream: per-file screening and board rebuilds.

Screening is a stateless projection of each file, written to a Parquet sink whose
commit log gives exactly-once output across restarts.  Rebuilding keeps a log of
arrived files; each micro-batch rebuilds, as one new version, the boards whose
sources have all arrived and were touched by the batch.  Which boards these are follows
from paths and times alone; only their own files are then read.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.pii import RULES, header_keywords, lines_hit
from boardkiln.operators.merge import board_parts
from boardkiln.plans.build import STATUS_COLUMNS, build, build_table
from boardkiln.sources.csvfiles import body, decode_files, file_facts
from boardkiln.sources import storage
from boardkiln.sources.tables import CSV_FILES, read_table, table_path
from boardkiln.streaming.versions import batch_dir, committed_batches, write_batch


def files_stream(spark: SparkSession, source_dir: str, glob: str | None = None, max_files: int = 1) -> DataFrame:
    r = spark.readStream.schema(CSV_FILES).option("maxFilesPerTrigger", max_files)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(source_dir)


def screen(files: DataFrame) -> DataFrame:
    """``path, encoding, empty, header_hits, phone_lines, email_lines``, each file on its own."""
    f = file_facts(decode_files(files))
    usable = F.col("norm").isNotNull() & ~F.col("blank_header")
    return f.select(
        "path", "encoding",
        F.when(F.col("norm").isNotNull(), F.col("blank_header")).alias("empty"),
        F.when(usable, F.size(header_keywords(F.col("header")))).cast("bigint").alias("header_hits"),
        F.when(usable, lines_hit(body(F.col("norm")), RULES["phone"])).alias("phone_lines"),
        F.when(usable, lines_hit(body(F.col("norm")), RULES["email"])).alias("email_lines"),
    )


def run_screen(files: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Screen every file available now into the sink ``out``; returns the sink's rows."""
    q = (screen(files).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return files.sparkSession.read.parquet(out)


class BoardRebuild:
    """Rebuilds boards as their source files arrive, one build version per batch."""

    def __init__(self, spark: SparkSession, boards: DataFrame, templates: DataFrame, out_root: str,
                 allow_pii: bool = False):
        self.spark = spark
        self.boards = boards
        self.templates = templates
        self.root = out_root.rstrip("/")
        self.log_root = f"{self.root}/arrived"
        self.build_root = f"{self.root}/builds"
        self.site = f"{self.root}/site"
        self.allow_pii = allow_pii

    def arrived(self) -> DataFrame:
        """``path, modified_at, batch_id`` of the latest version of every path that has arrived."""
        if not committed_batches(self.spark, self.log_root):
            return self.spark.createDataFrame([], "path string, modified_at timestamp_ntz, batch_id int")
        log = self.spark.read.parquet(self.log_root)
        latest = log.groupBy("path").agg(F.max(F.struct("modified_at", "batch_id")).alias("v"))
        return latest.select("path", "v.modified_at", "v.batch_id")

    def contents(self, boards: DataFrame) -> DataFrame:
        """The latest version of the files that ``boards`` declare."""
        wanted = storage.stage(self.arrived().join(board_parts(boards), "path", "left_semi"), "wanted-files")
        # One number for each batch at most; only these batches' folders are opened.
        batches = [r.batch_id for r in wanted.select("batch_id").distinct().collect()]
        if not batches:
            return self.spark.createDataFrame([], CSV_FILES)
        log = self.spark.read.option("basePath", self.log_root).parquet(*[batch_dir(self.log_root, b) for b in batches])
        same = (log.path == wanted.path) & (log.batch_id == wanted.batch_id) & log.modified_at.eqNullSafe(wanted.modified_at)
        return log.join(wanted, same, "left_semi").select("path", "content", "modified_at")

    def _build_of(self, batch_id: int) -> tuple[str, dt.datetime]:
        """The build id and time of a batch: its newest file's time, but later than all earlier builds.

        They are stored before the build starts, so a batch that runs again resumes its build.
        """
        spark = self.spark
        if batch_id not in committed_batches(spark, self.build_root):
            newest = spark.read.parquet(batch_dir(self.log_root, batch_id)).agg(F.max("modified_at")).first()[0]
            at = (newest or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).replace(microsecond=0)
            if committed_batches(spark, self.build_root):
                last = spark.read.parquet(self.build_root).agg(F.max("built_at")).first()[0]
                at = max(at, last + dt.timedelta(seconds=1))
            write_batch(spark.createDataFrame([(at,)], "built_at timestamp_ntz"), self.build_root, batch_id)
        at = spark.read.parquet(batch_dir(self.build_root, batch_id)).first().built_at
        return at.strftime("%Y%m%d-%H%M%S"), at.replace(tzinfo=dt.timezone.utc)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        files = batch.select("path", "content", "modified_at").dropDuplicates(["path", "modified_at"])
        write_batch(files, self.log_root, batch_id)
        mine = spark.read.parquet(batch_dir(self.log_root, batch_id)).select("path")
        parts = board_parts(self.boards)
        waiting = parts.join(self.arrived(), "path", "left_anti")
        touched = parts.join(mine, "path", "left_semi").select("board")
        if batch_id == 0:
            touched = touched.unionByName(self.boards.where(F.size("sources") == 0).select("board"))
        affected = self.boards.join(touched, "board", "left_semi").join(waiting, "board", "left_anti")
        affected = storage.stage(affected, "affected-boards")
        if affected.isEmpty():
            return
        build_id, built_at = self._build_of(batch_id)
        build(spark, affected, self.templates, self.contents(affected), self.site, build_id, built_at,
              allow_pii=self.allow_pii, resume=True)

    def run(self, files: DataFrame, checkpoint: str) -> None:
        q = (files.writeStream.foreachBatch(self._on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def status(self) -> DataFrame:
        """Every board's latest status; boards never rebuilt are judged on the arrived files."""
        runs = f"{self.site}/runs"
        if storage.list_folders(self.spark, runs):
            r = self.spark.read.parquet(runs)
            latest = r.groupBy("board").agg(F.max_by(F.struct(*STATUS_COLUMNS[1:]), "build_id").alias("s"))
            built = latest.select("board", *[F.col(f"s.{c}").alias(c) for c in STATUS_COLUMNS[1:]])
        else:
            built = self.spark.createDataFrame([], "board string, passed boolean, reason string, n_rows bigint, n_bytes bigint")
        rest = self.boards.join(built.select("board"), "board", "left_anti")
        judged = build_table(rest, self.templates, self.contents(rest), "00000000-000000", self.allow_pii).select(*STATUS_COLUMNS)
        return built.unionByName(judged)


# -- jobs over a folder of tables -------------------------------------------------------

def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """The table ``csv_files`` as a stream, be it a single Parquet file or a folder of them."""
    path = table_path(root, "csv_files")
    if storage.is_folder(spark, path):
        return files_stream(spark, path, max_files=1000)
    return files_stream(spark, root, "csv_files.parquet")


def stream_csv_screen_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    out = run_folder(spark, "csv-screen")
    return run_screen(delivered_files(spark, root), f"{out}/sink", f"{out}/_checkpoint")


def stream_board_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    out = run_folder(spark, "board-stream")
    r = BoardRebuild(spark, read_table(spark, root, "boards"), read_table(spark, root, "templates"), out)
    r.run(delivered_files(spark, root), f"{out}/_checkpoint")
    return r.status()
