"""Building, publishing and auditing boards as immutable versions.

Layout under an output root:

  pages/build_id=<id>/      one row per published page (page, body)
  runs/build_id=<id>/       the build's status rows, one per board
  manifest/build_id=<id>/   the manifest as JSON, written last
  _staging/table-<id>/      everything a build computed, kept until its manifest is written
  _staging/<run>/           work folders of running builds, invisible to readers

Each version folder is written in full under ``_staging`` and moved into place with
one rename, so readers see a version completely or not at all.  A reader takes the
greatest build id that has a manifest, so a build that stops part-way leaves the
previous complete version in force; rerunning it with the same build id resumes and
finishes it without writing anything twice.  A resumed build goes on from the stopped
one's table, so its pages, status and manifest agree even if a source has changed since.
"""
from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.payload import DATA_MARKER, ID_MARKER, STAMP_FORMAT, pack
from boardkiln.operators.merge import Merge, select_boards
from boardkiln.operators.privacy import pii_gate
from boardkiln.operators.publish import audit
from boardkiln.session import shared_root
from boardkiln.sources import storage
from boardkiln.sources.tables import read_table

STATUS_COLUMNS = ["board", "passed", "reason", "n_rows", "n_bytes"]
MANIFEST_SCHEMA = (
    "build_id string, built_at timestamp, "
    "boards array<struct<out:string,rows:bigint,bytes:bigint,src:array<string>>>"
)


class BuildStopped(RuntimeError):
    """Raised by a build told to stop after a stage; used to exercise recovery."""


@dataclass
class BuildResult:
    build_id: str
    status: DataFrame
    audit: DataFrame
    failed: bool


def build_table(boards: DataFrame, templates: DataFrame, files: DataFrame, build_id: str,
                allow_pii: bool = False, scan_rows: int | None = None) -> DataFrame:
    """``board, passed, reason, n_rows, n_bytes, body, sources`` for every board.

    The first failing check gives the reason: template_missing, marker_missing,
    source_missing, undecodable or empty_file (first failing source), pii (unless
    allowed), no_rows.  Passing data boards get their template with the payload and
    build id filled in; static boards (no sources) get their template unchanged.
    """
    m = Merge(boards, files)
    gate = pii_gate(m, allow_pii, scan_rows).select("board", "blocked")
    text = m.assembled().select("board", "csv_text", "n_lines")
    t = templates.select("template", F.col("body").alias("tbody"))
    j = (
        boards.join(t, "template", "left")
        .join(m.status.select("board", F.col("reason").alias("merge_reason")), "board", "left")
        .join(gate, "board", "left")
        .join(text, "board", "left")
    )
    static = F.size("sources") == 0
    reason = (
        F.when(F.col("tbody").isNull(), F.lit("template_missing"))
        .when(static, F.lit(None))
        .when(~F.contains(F.col("tbody"), F.lit(DATA_MARKER)), F.lit("marker_missing"))
        .when(F.col("merge_reason").isNotNull(), F.col("merge_reason"))
        .when(F.coalesce(F.col("blocked"), F.lit(False)), F.lit("pii"))
        .when(F.col("n_lines") < 1, F.lit("no_rows"))
    )
    rendered = F.replace(F.replace(F.col("tbody"), F.lit(DATA_MARKER), pack(F.col("csv_text"))),
                         F.lit(ID_MARKER), F.lit(build_id))
    body = F.when(reason.isNull(), F.when(static, F.col("tbody")).otherwise(rendered))
    out = j.select("board", "sources", reason.cast("string").alias("reason"), body.alias("body"),
                   F.when(~static, F.col("n_lines")).alias("n_lines"))
    return out.select(
        "board", F.col("reason").isNull().alias("passed"), "reason",
        F.when(F.col("reason").isNull(), F.col("n_lines")).cast("bigint").alias("n_rows"),
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        "body", "sources",
    )


def manifest_row(spark: SparkSession, table: DataFrame, build_id: str, built_at: dt.datetime) -> DataFrame:
    """The build's manifest: one row holding an entry per passed board, sorted by name."""
    static = F.size("sources") == 0
    entry = F.struct(
        F.col("board").alias("out"), F.col("n_rows").alias("rows"), F.col("n_bytes").alias("bytes"),
        F.when(~static, F.col("sources")).alias("src"),
    )
    entries = table.where("passed").agg(F.array_sort(F.collect_list(entry)).alias("boards"))
    return entries.select(
        F.lit(build_id).alias("build_id"),
        F.lit(built_at).cast("timestamp").alias("built_at"),
        F.coalesce(F.col("boards"), F.array().cast("array<struct<out:string,rows:bigint,bytes:bigint,src:array<string>>>")).alias("boards"),
    )


def write_manifest(spark: SparkSession, table: DataFrame, out_root: str, build_id: str, built_at: dt.datetime) -> None:
    """Append the manifest of a version whose pages are in place."""
    staging = f"{out_root}/_staging/manifest-{build_id}-{uuid.uuid4().hex}"
    manifest_row(spark, table, build_id, built_at).coalesce(1).write.option("ignoreNullFields", "false").json(staging)
    storage.commit_folder(spark, staging, f"{out_root}/manifest/build_id={build_id}")


def read_manifests(spark: SparkSession, out_root: str) -> DataFrame:
    """Committed manifests under ``out_root`` (the build_records layout)."""
    path = f"{out_root}/manifest"
    if not storage.list_folders(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(path).select("build_id", "built_at", "boards")


def read_pages(spark: SparkSession, out_root: str) -> DataFrame:
    """Pages of every version that has a manifest (the published_pages layout)."""
    committed = read_manifests(spark, out_root).select("build_id")
    pages = spark.read.parquet(f"{out_root}/pages").join(committed, "build_id", "left_semi")
    return pages.select("page", "build_id", "body")


def now_stamp() -> tuple[str, dt.datetime]:
    t = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return t.strftime("%Y%m%d-%H%M%S"), t


def build(spark: SparkSession, boards: DataFrame, templates: DataFrame, files: DataFrame, out_root: str,
          build_id: str, built_at: dt.datetime | None = None, allow_pii: bool = False,
          only: str | None = None, resume: bool = False, stop_after: str | None = None) -> BuildResult:
    """Build, publish and audit boards as version ``build_id`` under ``out_root``.

    ``only`` restricts everything (build, manifest, audit) to the boards whose name or
    template contains it.  Without ``resume`` an existing version is an error; with it,
    a stopped build of the same id is finished and a finished one is returned as is.
    ``stop_after`` ("table", "pages", "status") stops the build after that stage.
    """
    if not build_id or len(build_id) != len(STAMP_FORMAT):
        raise ValueError(f"build id must look like {STAMP_FORMAT}: {build_id!r}")
    built_at = built_at or dt.datetime.now(dt.timezone.utc)
    out_root = out_root.rstrip("/")
    if only is not None:
        boards = select_boards(boards, only)
    pages_dir = f"{out_root}/pages/build_id={build_id}"
    runs_dir = f"{out_root}/runs/build_id={build_id}"
    manifest_dir = f"{out_root}/manifest/build_id={build_id}"

    if storage.exists(spark, manifest_dir):
        if not resume:
            raise FileExistsError(f"version {build_id} is already published under {out_root}")
        return _result(spark, boards, pages_dir, runs_dir, build_id)
    if not resume and (storage.exists(spark, pages_dir) or storage.exists(spark, runs_dir)):
        raise FileExistsError(f"version {build_id} already exists under {out_root}")

    staging = f"{out_root}/_staging/{build_id}-{uuid.uuid4().hex}"
    # One evaluation of the whole build, written once: pages, status and manifest are
    # all derived from this table, so they agree and nothing is computed twice.
    table_dir = f"{out_root}/_staging/table-{build_id}"
    computed = storage.exists(spark, table_dir)
    if computed and not resume:
        raise FileExistsError(f"version {build_id} was begun under {out_root}; resume it")
    if not computed:
        build_table(boards, templates, files, build_id, allow_pii).write.parquet(f"{staging}/table")
        storage.commit_folder(spark, f"{staging}/table", table_dir)
    table = spark.read.parquet(table_dir)
    if stop_after == "table":
        raise BuildStopped("table")

    if not storage.exists(spark, pages_dir):
        table.where("passed").select(F.col("board").alias("page"), "body").write.parquet(f"{staging}/pages")
        storage.commit_folder(spark, f"{staging}/pages", pages_dir)
    if stop_after == "pages":
        raise BuildStopped("pages")

    if not storage.exists(spark, runs_dir):
        table.select(*STATUS_COLUMNS).write.parquet(f"{staging}/status")
        storage.commit_folder(spark, f"{staging}/status", runs_dir)
    if stop_after == "status":
        raise BuildStopped("status")

    # The audit of the written pages runs here, before the manifest is appended.
    result = _result(spark, boards, pages_dir, runs_dir, build_id)
    write_manifest(spark, table, out_root, build_id, built_at)
    storage.remove_own(spark, staging)
    if not computed:
        storage.remove_own(spark, table_dir)
    return result


def _result(spark: SparkSession, boards: DataFrame, pages_dir: str, runs_dir: str, build_id: str) -> BuildResult:
    status = spark.read.parquet(runs_dir).join(boards.select("board"), "board", "left_semi").select(*STATUS_COLUMNS)
    pages = spark.read.parquet(pages_dir).select("page", F.lit(build_id).alias("build_id"), "body")
    # Stored before anything looks at the status, so every build is audited, also one with failed boards.
    shared_root(spark)
    findings = audit(pages, boards).checkpoint()
    failed = not findings.isEmpty() or not status.where(~F.col("passed")).isEmpty()
    return BuildResult(build_id, status, findings, failed)


def publish_version(spark: SparkSession, pages: DataFrame, out_root: str, build_id: str) -> DataFrame:
    """Write ``page, body`` rows as version ``build_id``; fails when the version exists.

    Returns the written version read back, with ``n_bytes`` per page.
    """
    final = f"{out_root.rstrip('/')}/pages/build_id={build_id}"
    if storage.exists(spark, final):
        raise FileExistsError(f"version {build_id} already exists")
    staging = f"{out_root.rstrip('/')}/_staging/{build_id}-{uuid.uuid4().hex}"
    pages.select("page", "body").write.parquet(staging)
    storage.commit_folder(spark, staging, final)
    back = spark.read.parquet(final)
    return back.select("page", F.lit(build_id).alias("build_id"), "body",
                       F.octet_length("body").cast("bigint").alias("n_bytes"))


# -- jobs over a folder of tables -------------------------------------------------------

# Fixed build id and time for the pure (non-writing) render and manifest jobs, so their
# output is reproducible.
EXAMPLE_BUILD_ID = "20270101-000000"
EXAMPLE_BUILT_AT = dt.datetime(2027, 1, 1, 0, 5, 0, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "boards"), read_table(spark, root, "templates"),
            read_table(spark, root, "csv_files"))


def render_reports_job(spark: SparkSession, root: str, build_id: str = EXAMPLE_BUILD_ID) -> DataFrame:
    t = build_table(*_inputs(spark, root), build_id)
    return t.where("passed").select("board", F.lit(build_id).alias("build_id"), "body")


def build_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """A full build into a fresh folder, returning its manifest read back from the JSON."""
    from boardkiln.session import run_folder

    out = run_folder(spark, "build")
    build(spark, *_inputs(spark, root), out, EXAMPLE_BUILD_ID, EXAMPLE_BUILT_AT)
    return read_manifests(spark, out)


def publish_versioned_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    build_id, _ = now_stamp()
    t = build_table(*_inputs(spark, root), build_id)
    return publish_version(spark, t.where("passed").select(F.col("board").alias("page"), "body"),
                           run_folder(spark, "publish"), build_id)


def build_boards_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    build_id, built_at = now_stamp()
    return build(spark, *_inputs(spark, root), run_folder(spark, "build"), build_id, built_at).status


def build_selected_boards_job(spark: SparkSession, root: str, only: str = "scorecard") -> DataFrame:
    from boardkiln.session import run_folder

    build_id, built_at = now_stamp()
    return build(spark, *_inputs(spark, root), run_folder(spark, "build"), build_id, built_at, only=only).status


def build_restart_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    """A build stopped after writing its pages, then resumed with the same build id."""
    from boardkiln.session import run_folder

    out = run_folder(spark, "build")
    build_id, built_at = now_stamp()
    try:
        build(spark, *_inputs(spark, root), out, build_id, built_at, stop_after="pages")
    except BuildStopped:
        pass
    return build(spark, *_inputs(spark, root), out, build_id, built_at, resume=True).status
