"""Personal-data screening of merged boards, templates and the service's own tables.

Board body scans run per source file: a board's body is the concatenation of its
parts' bodies (lines after each file's header), and no rule spans a line feed, so
per-file hit counts and first matches combine exactly.  A file that feeds several
boards is scanned once, and no board's lines are gathered into one task.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.functions.pii import KEYWORDS, RULES, count_matches, first_match, header_keywords, lines_hit, masked
from boardkiln.operators.merge import Merge, merge_of
from boardkiln.sources.tables import read_table


def header_hits(m: Merge) -> DataFrame:
    """``board, keyword``: keywords in the merged header (line 0 of the first source)."""
    first = m.parts.where(F.col("position") == 0).join(m.status.where("ok").select("board"), "board", "left_semi")
    return first.select("board", F.explode(header_keywords(F.col("header"))).alias("keyword"))


def _scan(text: F.Column) -> list[F.Column]:
    """Hit-line counts and first matches of both value rules over one text."""
    out = []
    for rule, pattern in RULES.items():
        out.append(lines_hit(text, pattern).alias(f"{rule}_hits"))
        out.append(first_match(text, pattern).alias(f"{rule}_first"))
    return out


def _part_scans(m: Merge, scan_rows: int | None) -> DataFrame:
    """Per usable part of a board, both rules over its body lines (all of them, or those
    within the first ``scan_rows`` body lines of the board)."""
    if scan_rows is None:
        per_file = m.facts.where(F.col("norm").isNotNull()).select("path", *_scan(F.col("body")))
        return m.ok_parts.join(per_file, "path").drop("path", "offset")
    body = m.ok_parts.join(m.facts.select("path", "body"), "path")
    window = F.slice(F.split(F.col("body"), "\n", -1), 1, F.greatest(F.lit(scan_rows) - F.col("offset"), F.lit(0)))
    limited = F.when(F.col("body") == "", F.lit("")).otherwise(F.array_join(window, "\n"))
    return body.select("board", "position", *_scan(limited))


def value_scan(m: Merge, scan_rows: int | None = None) -> DataFrame:
    """Per merged board: hit-line count and first match of every value rule, in one pass.

    A board's first match comes from its first part (in declared order) that has one.
    """
    aggs = []
    for rule in RULES:
        aggs.append(F.sum(f"{rule}_hits").cast("bigint").alias(f"{rule}_hits"))
        aggs.append(F.min(F.when(F.col(f"{rule}_first").isNotNull(),
                                 F.struct("position", F.col(f"{rule}_first").alias("m")))).alias(f"{rule}_first"))
    agg = _part_scans(m, scan_rows).groupBy("board").agg(*aggs)
    return agg.select("board", *[c for rule in RULES for c in (F.col(f"{rule}_hits"), F.col(f"{rule}_first.m").alias(f"{rule}_first"))])


def value_hits(m: Merge, rule: str, scan_rows: int | None = None) -> DataFrame:
    """``board, n_lines_hit, first_match`` for boards with a matching body line."""
    v = value_scan(m, scan_rows)
    return v.where(F.col(f"{rule}_hits") > 0).select(
        "board", F.col(f"{rule}_hits").alias("n_lines_hit"), F.col(f"{rule}_first").alias("first_match")
    )


def findings(m: Merge, scan_rows: int | None = None) -> DataFrame:
    """All findings per board: header keywords, then the first phone and e-mail values, masked."""
    head = header_hits(m).select(
        "board", F.lit("header").alias("rule"), "keyword",
        F.lit(None).cast("bigint").alias("n_hits"), F.lit(None).cast("string").alias("preview"),
    )
    v = value_scan(m, scan_rows)
    rows = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_hits").alias("n_hits"),
                 masked(F.col(f"{rule}_first")).alias("preview"))
        for rule in RULES
    ])
    values = v.select("board", F.explode(rows).alias("r")).where(F.col("r.n_hits") > 0).select(
        "board", "r.rule", F.lit(None).cast("string").alias("keyword"), "r.n_hits", "r.preview"
    )
    return head.unionByName(values)


def pii_gate(m: Merge, allow_pii: bool = False, scan_rows: int | None = None) -> DataFrame:
    """``board, n_findings, blocked`` for each board whose merge succeeds.

    With ``allow_pii`` nothing is scanned: ``n_findings`` is null and nothing is blocked.
    """
    ok = m.status.where("ok").select("board")
    if allow_pii:
        return ok.select("board", F.lit(None).cast("bigint").alias("n_findings"), F.lit(False).alias("blocked"))
    n = findings(m, scan_rows).groupBy("board").agg(F.count(F.lit(1)).alias("n"))
    return ok.join(n, "board", "left").select(
        "board", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_findings"),
        (F.coalesce(F.col("n"), F.lit(0)) > 0).alias("blocked"),
    )


def masked_members(members: DataFrame) -> DataFrame:
    """``member_id, column_name, preview`` for member phone and e-mail values holding a match."""
    out = None
    for column, rule in (("phone", "phone"), ("email", "email")):
        part = members.select(
            "member_id", F.lit(column).alias("column_name"),
            masked(first_match(F.col(column), RULES[rule])).alias("preview"),
        ).where(F.col("preview").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def template_scan(templates: DataFrame) -> DataFrame:
    """``template, rule, n_matches, preview`` for template bodies holding phone or e-mail values."""
    out = None
    for rule, pattern in RULES.items():
        part = templates.select(
            "template", F.lit(rule).alias("rule"),
            count_matches(F.col("body"), pattern).cast("bigint").alias("n_matches"),
            masked(first_match(F.col("body"), pattern)).alias("preview"),
        ).where(F.col("n_matches") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def column_keyword(name: str) -> str | None:
    low = name.lower()
    return next((k for k in KEYWORDS if k in low), None)


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per string column: first keyword in its name and rows with phone or e-mail values.

    All columns are counted in one pass over the table (a single global aggregate that
    Spark combines per partition), then unpivoted.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).rlike(RULES["phone"])).alias(f"{c}__phone"))
        aggs.append(F.count_if(F.col(c).rlike(RULES["email"])).alias(f"{c}__email"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(column_keyword(c)).cast("string").alias("keyword"),
                 F.col(f"{c}__phone").cast("bigint").alias("phone_rows"),
                 F.col(f"{c}__email").cast("bigint").alias("email_rows"))
        for c in cols
    ])
    return wide.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.keyword", "r.phone_rows", "r.email_rows"
    )


# -- jobs over a folder of tables -------------------------------------------------------

def pii_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return header_hits(merge_of(spark, root))


def pii_phone_job(spark: SparkSession, root: str) -> DataFrame:
    return value_hits(merge_of(spark, root), "phone")


def pii_email_job(spark: SparkSession, root: str) -> DataFrame:
    return value_hits(merge_of(spark, root), "email")


def pii_findings_job(spark: SparkSession, root: str) -> DataFrame:
    return findings(merge_of(spark, root))


def pii_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return pii_gate(merge_of(spark, root))


def masked_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return masked_members(read_table(spark, root, "members"))


def template_pii_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return template_scan(read_table(spark, root, "templates"))


def table_pii_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(read_table(spark, root, "service_orders"), "service_orders").unionByName(
        table_profile(read_table(spark, root, "members"), "members")
    )
