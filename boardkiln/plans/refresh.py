"""Refreshing the metric extracts and exporting them as CSV files.

Each extract is computed once and staged as Parquet, so the row-count gate and the
CSV write see the same rows.  A passing extract replaces its file in one rename; a
failing one, or one whose query can't run, leaves the previous file as it was, and the
other extracts still run.
Every extract gets its own arguments, so no setting carries from one into the next.
"""
from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.operators import metrics
from boardkiln.operators.orders import METRIC_COLUMNS, counted_orders, current_orders
from boardkiln.sources import storage
from boardkiln.sources.csvout import write_csv_file
from boardkiln.sources.tables import read_table

STATUS_SCHEMA = "extract string, n_rows bigint, passed boolean, written boolean"


class RefreshStopped(RuntimeError):
    """Raised by a refresh told to stop part-way; used to exercise recovery."""


@dataclass
class RefreshResult:
    """``errors`` tells why a query could not run, by extract."""

    status: DataFrame
    failed: bool
    errors: dict[str, str] = field(default_factory=dict)


def standard_extracts(spark: SparkSession, feed: DataFrame, members: DataFrame, work_dir: str,
                      start_date: str = metrics.DEFAULT_START) -> dict[str, Callable[[], DataFrame]]:
    """The three metric extracts, each built from its own arguments when called.

    The current counted orders they all start from are computed once and staged in
    ``work_dir``, so the order feed is shuffled once for all three extracts.
    """
    current = counted_orders(current_orders(feed, METRIC_COLUMNS, versions=False))
    current.write.parquet(work_dir)

    def counted(start=None):
        return counted_orders(spark.read.parquet(work_dir), start)

    return {
        "monthly_scorecard": lambda: metrics.monthly_scorecard(counted(start_date)),
        "growth_scoreboard": lambda: metrics.growth_scoreboard(counted()),
        "first_order_yoy": lambda: metrics.first_order_yoy(counted(), members),
    }


@dataclass
class SqlExtract:
    """An extract written as SQL: named parameters, ordered session variables and the rows it needs at least."""

    sql: str
    params: dict | None = None
    variables: tuple = ()
    min_rows: int = 10


#: Extracts that need only the raw tables: orders per service area, sign-ups and members.
TABLE_EXTRACTS = {
    "region_orders": SqlExtract(
        """SELECT region_code, count(DISTINCT order_id) AS n_orders FROM service_orders
           WHERE ordered_at >= session.since AND ordered_at < session.until GROUP BY region_code""",
        variables=(("since", "timestamp_ntz'2025-01-01'"), ("until", "session.since + interval '1' year"))),
    "signup_months": SqlExtract(
        """SELECT date_format(signed_up_at, 'yyyy-MM') AS mon, count(*) AS signups FROM members
           WHERE signed_up_at >= session.since GROUP BY 1""",
        variables=(("since", "timestamp_ntz'2023-01-01'"),)),
    "member_types": SqlExtract("SELECT member_type, count(*) AS n_members FROM members GROUP BY member_type"),
}


def load_jobs(path: str) -> dict[str, SqlExtract]:
    """Extracts from a JSON file: a list of objects with ``name``, ``sql`` and, if wanted, ``params``,
    ``variables`` (pairs of a name and an SQL expression, in order) and ``min_rows``."""
    jobs = json.loads(Path(path).read_text("utf-8"))
    names = [job["name"] for job in jobs]
    if len(set(names)) < len(names):
        raise ValueError(f"{path} names an extract twice")
    return {job["name"]: SqlExtract(job["sql"], job.get("params"), tuple(map(tuple, job.get("variables", ()))), job.get("min_rows", 10))
            for job in jobs}


def sql_extracts(spark: SparkSession, specs: dict[str, SqlExtract], views: dict[str, DataFrame]
                 ) -> dict[str, Callable[[], DataFrame]]:
    """Extracts defined as SQL, for :func:`refresh`.  Each one declares its own variables
    when it is built and drops them right after, so none carries into the next."""
    from boardkiln.sources.extract import run_sql

    return {name: (lambda spec=spec: run_sql(spark, spec.sql, spec.params, spec.variables, views))
            for name, spec in specs.items()}


def refresh(spark: SparkSession, extracts: dict[str, Callable[[], DataFrame]], out_root: str,
            min_rows: int | dict[str, int] = 10, stop_after: int | None = None) -> RefreshResult:
    """Run every extract, gate it on ``min_rows`` (one number, or one by name) and export the passing ones.

    Files go to ``<out_root>/<extract>.csv``.  An extract that can't run has null rows in the
    status.  ``stop_after`` stops the run after that
    many extracts (recovery tests); a rerun simply recomputes and rewrites, and since
    each file is replaced in one rename it is always a complete version.
    """
    out_root = out_root.rstrip("/")
    rows, errors = [], {}
    for i, (name, make) in enumerate(extracts.items()):
        if stop_after is not None and i >= stop_after:
            raise RefreshStopped(name)
        staged = f"{out_root}/_staging/{name}-{uuid.uuid4().hex}"
        try:
            make().write.parquet(staged)
        except (PySparkException, Py4JJavaError, ValueError) as e:
            errors[name] = str(e)
            rows.append((name, None, False, False))
            continue
        df = spark.read.parquet(staged)
        n = df.count()
        passed = n >= (min_rows[name] if isinstance(min_rows, dict) else min_rows)
        if passed:
            write_csv_file(spark, df, f"{out_root}/{name}.csv")
        storage.remove_own(spark, staged)
        rows.append((name, n, passed, passed))
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    return RefreshResult(status, not all(r[2] for r in rows), errors)


def custom_extracts(spark: SparkSession, jobs: dict[str, SqlExtract], views: dict[str, DataFrame], out_root: str) -> RefreshResult:
    """Run a caller's list of SQL extracts over ``views``, in order, each with its own variables and row minimum."""
    return refresh(spark, sql_extracts(spark, jobs, views), out_root, {name: job.min_rows for name, job in jobs.items()})


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line``: a written CSV file split on LF (line 0 is the header)."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("line_no", "line")) \
        .select(F.col("line_no").cast("bigint"), "line")


# -- jobs over a folder of tables -------------------------------------------------------

def _run(spark: SparkSession, root: str, out: str, stop_after: int | None = None) -> RefreshResult:
    work = f"{out}/_staging/counted-{uuid.uuid4().hex}"
    extracts = standard_extracts(spark, read_table(spark, root, "service_orders"),
                                 read_table(spark, root, "members"), work)
    try:
        return refresh(spark, extracts, out, stop_after=stop_after)
    finally:
        storage.remove_own(spark, work)


def refresh_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    return _run(spark, root, run_folder(spark, "extracts")).status


def extract_restart_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after its first extract, then run again to completion."""
    from boardkiln.session import run_folder

    out = run_folder(spark, "extracts")
    try:
        _run(spark, root, out, stop_after=1)
    except RefreshStopped:
        pass
    return _run(spark, root, out).status


def csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.session import run_folder

    path = f"{run_folder(spark, 'export')}/monthly_scorecard.csv"
    write_csv_file(spark, metrics.monthly_scorecard_job(spark, root), path, ["mon"])
    return read_csv_lines(spark, path)


def custom_extracts_job(spark: SparkSession, root: str, jobs: dict[str, SqlExtract] | None = None) -> DataFrame:
    """The lines of every file that the jobs wrote."""
    from boardkiln.session import run_folder

    out = run_folder(spark, "extracts")
    views = {name: read_table(spark, root, name) for name in ("service_orders", "members")}
    status = custom_extracts(spark, jobs or TABLE_EXTRACTS, views, out).status
    lines = spark.createDataFrame([], "extract string, line_no bigint, line string")
    for r in status.where("written").collect():
        lines = lines.union(read_csv_lines(spark, f"{out}/{r.extract}.csv").select(F.lit(r.extract), "line_no", "line"))
    return lines


# A caller-supplied extract: monthly counted orders and revenue for one service line,
# with the start date as a named parameter and derived values as session variables.
EXAMPLE_EXTRACT_SQL = """
SELECT date_format(ordered_at, 'yyyy-MM') AS mon,
       count(*) AS n_orders,
       count(DISTINCT member_id) AS n_customers,
       coalesce(sum(paid_won), 0) AS revenue
FROM current_orders
WHERE status NOT IN ('cancelled', 'refunded')
  AND ordered_at >= :start_date
  AND ordered_at < session.end_at
  AND coalesce(service, '') = session.service_line
GROUP BY 1
"""


def sql_extract_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.sources.extract import run_sql

    feed = read_table(spark, root, "service_orders")
    views = {"current_orders": current_orders(feed, METRIC_COLUMNS, versions=False)}
    variables = [("service_line", "'wash_fold'"), ("end_at", "timestamp_ntz'2027-01-01 00:00:00'")]
    return run_sql(spark, EXAMPLE_EXTRACT_SQL, {"start_date": "2021-01-01"}, variables, views)
