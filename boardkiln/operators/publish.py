"""Payloads, rendered pages, audits and the history of published builds.

Pages and build records are read as tables: ``published_pages`` (page, build_id, body)
and ``build_records`` (one manifest per row).  Rows equal in (page, build_id) are
copies.  Each job first reduces a page to the few values it needs, then removes copies,
so page bodies aren't shuffled.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardkiln.functions.payload import (
    DATA_MARKER, ID_MARKER, SCRIPT_TAG, find_payload, pack, payload_status, stamp, stamp_time, unpacked_text,
)
from boardkiln.operators.merge import Merge, board_parts, merge_of
from boardkiln.sources.storage import stage
from boardkiln.sources.tables import read_table


def payloads(m: Merge) -> DataFrame:
    """``board, payload, n_chars`` for every assembled board."""
    return m.assembled().select("board", pack(F.col("csv_text")).alias("payload")).select(
        "board", "payload", F.length("payload").cast("bigint").alias("n_chars")
    )


def payload_overhead(m: Merge) -> DataFrame:
    """CSV bytes against base64 characters per board."""
    a = m.assembled().select("board", "csv_text", F.col("n_bytes").alias("csv_bytes"))
    p = a.select("board", "csv_bytes", F.length(pack(F.col("csv_text"))).cast("bigint").alias("payload_chars"))
    return p.select(
        "board", "csv_bytes", "payload_chars",
        F.when(F.col("csv_bytes") != 0, F.col("payload_chars") / F.col("csv_bytes")).cast("double").alias("ratio"),
    )


def distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(["page", "build_id"])


def _page_facts(pages: DataFrame) -> DataFrame:
    """Each page with its payload, payload status, text and line count."""
    p = pages.select("page", "build_id", "body", find_payload(F.col("body")).alias("payload"))
    p = p.withColumn("status", payload_status(F.col("payload")))
    p = p.withColumn("text", F.when(F.col("status") == "ok", unpacked_text(F.col("payload"))))
    return p.withColumn("n_lines", F.regexp_count(F.col("text"), F.lit("\n")).cast("bigint"))


def unpack_pages(pages: DataFrame) -> DataFrame:
    """``page, build_id, status, text, n_lines``: the embedded CSV of each page version."""
    return distinct_pages(_page_facts(pages).select("page", "build_id", "status", "text", "n_lines"))


def _broken(pages: DataFrame) -> DataFrame:
    """``page, build_id, rules``: names of the audit rules each page version breaks.

    ``payload_missing`` is among them for static pages, too, which need no payload.
    """
    f = _page_facts(pages)
    body, status = F.col("body"), F.col("status")
    rules = F.array_compact(F.array(
        F.when(F.contains(body, F.lit(DATA_MARKER)), F.lit("data_marker_left")),
        F.when(F.contains(body, F.lit(ID_MARKER)), F.lit("id_marker_left")),
        F.when(~F.contains(body, F.lit(SCRIPT_TAG)), F.lit("no_script")),
        F.when(status == "corrupt", F.lit("payload_corrupt")),
        F.when((status == "ok") & (F.col("n_lines") < 2), F.lit("payload_too_short")),
        F.when(status == "not_found", F.lit("payload_missing")),
    ))
    return distinct_pages(f.select("page", "build_id", rules.alias("rules")))


# A static page breaks no rule by having no payload.
_COUNTS = "rule != 'payload_missing' or not coalesce(static, false)"


def audit(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """``page, build_id, rule``: every audit rule each page version breaks."""
    static = boards.select(F.col("board").alias("page"), (F.size("sources") == 0).alias("static"))
    found = _broken(pages).select("page", "build_id", F.explode("rules").alias("rule"))
    return found.join(static, "page", "left").where(_COUNTS).select("page", "build_id", "rule")


def of_versions(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """The pages among ``versions`` (``page, build_id``), a small table next to the pages."""
    return pages.join(stage(versions.select("page", "build_id"), "page-versions"), ["page", "build_id"], "left_semi")


def check_boards(boards: DataFrame, pages: DataFrame) -> DataFrame:
    """``board, rule, build_id, static``: rules broken by the newest page of every board."""
    newest = pages.groupBy("page").agg(F.max("build_id").alias("build_id"))
    f = _broken(of_versions(pages, newest)).withColumnRenamed("page", "board")
    b = boards.select("board", (F.size("sources") == 0).alias("static"))
    rules = F.when(F.col("build_id").isNull(), F.array(F.lit("missing"))).otherwise(F.col("rules"))
    found = b.join(f, "board", "left").select("board", F.explode(rules).alias("rule"), "build_id", "static")
    return found.where(_COUNTS)


def newest_sound(boards: DataFrame, pages: DataFrame) -> DataFrame:
    """``board, newest_build, sound_build``: of every board with a page its newest version, and the newest that breaks no rule."""
    kinds = boards.select(F.col("board").alias("page"), (F.size("sources") == 0).alias("static"))
    counted = F.filter("rules", lambda r: ~(F.col("static") & (r == "payload_missing")))
    found = _broken(pages).join(kinds, "page").withColumn("sound", F.size(counted) == 0)
    return found.groupBy(F.col("page").alias("board")).agg(
        F.max("build_id").alias("newest_build"), F.max(F.when(F.col("sound"), F.col("build_id"))).alias("sound_build"))


def artifact_sizes(pages: DataFrame) -> DataFrame:
    n = F.octet_length("body").cast("bigint")
    return distinct_pages(pages.select("page", "build_id", n.alias("n_bytes"), (n / 1024.0).alias("kb")))


def build_stamps(records: DataFrame) -> DataFrame:
    """Each record's stamp of its build time, its id read back as a time, and the run time."""
    t = stamp_time(F.col("build_id"))
    lag = F.expr("(unix_micros(built_at) - unix_micros(id_time)) div 1000000")
    return records.select("build_id", "built_at", stamp(F.col("built_at")).alias("stamp"), t.alias("id_time")).select(
        "build_id", "built_at", "stamp", "id_time", lag.cast("bigint").alias("lag_seconds")
    )


def manifest_entries(records: DataFrame) -> DataFrame:
    """One row per record and entry: ``build_id, built_at, out, rows, bytes, src``."""
    return records.select("build_id", "built_at", F.explode("boards").alias("e")).select(
        "build_id", "built_at", "e.out", "e.rows", "e.bytes", "e.src"
    )


def latest_published(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Newest version of each page that is both recorded in a manifest and present."""
    recorded = manifest_entries(records).select("build_id", F.col("out").alias("page")).distinct()
    usable = artifact_sizes(pages).join(recorded, ["page", "build_id"])
    return usable.groupBy("page").agg(
        F.max("build_id").alias("build_id"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max_by("n_bytes", "build_id").alias("n_bytes"),
    )


def id_collisions(records: DataFrame) -> DataFrame:
    """Build ids recorded by two or more manifests."""
    outs = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.transform("boards", lambda e: e["out"])))))
    return records.groupBy("build_id").agg(
        F.count(F.lit(1)).alias("n_records"), outs.alias("outs"),
        F.min("built_at").alias("first_built"), F.max("built_at").alias("last_built"),
    ).where(F.col("n_records") > 1)


def size_history(records: DataFrame) -> DataFrame:
    """Each board's recorded rows and bytes per build, with bytes of its previous build."""
    e = manifest_entries(records).withColumn("t", F.unix_micros("built_at"))
    w = Window.partitionBy("out").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max_by(F.col("bytes"), F.col("t")).over(w)
    h = e.select(F.col("out").alias("board"), "build_id", "built_at", "rows", "bytes", prev.alias("prev_bytes"))
    growth = F.when(F.col("prev_bytes") != 0, F.col("bytes") / F.col("prev_bytes"))
    return h.withColumn("growth", growth.cast("double"))


def stale_pages(m: Merge, pages: DataFrame, records: DataFrame) -> DataFrame:
    """Whether each board's newest usable page still embeds what its sources give now."""
    latest = unpack_pages(of_versions(pages, latest_published(pages, records)))
    data_boards = m.boards.where(F.size("sources") > 0).select("board")
    now = m.assembled().select("board", "csv_text")
    j = data_boards.join(latest.withColumnRenamed("page", "board"), "board").join(now, "board", "left")
    current = F.when((F.col("status") == "ok") & F.col("csv_text").isNotNull(), F.col("text") == F.col("csv_text"))
    return j.select("board", "build_id", current.alias("current"))


def board_freshness(boards: DataFrame, files: DataFrame, pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per board with sources and a usable page: its newest source file time, the time of
    the build it shows, and how many seconds the page lags behind its data.

    File times are wall-clock times without a zone; build times are UTC instants and are
    compared as UTC wall-clock times.  A negative lag means the page is newer than every
    source.
    """
    parts = board_parts(boards).join(files.select("path", "modified_at"), "path")
    newest = parts.groupBy("board").agg(F.max("modified_at").alias("newest_source_at"))
    latest = latest_published(pages, records).select(F.col("page").alias("board"), "build_id")
    built = manifest_entries(records).groupBy(F.col("out").alias("board"), "build_id").agg(
        F.max("built_at").alias("built_at"))
    j = newest.join(latest, "board").join(built, ["board", "build_id"])
    built_utc = F.convert_timezone(None, F.lit("UTC"), F.col("built_at"))
    return j.select(
        "board", "build_id", "newest_source_at", built_utc.alias("built_at_utc"),
        F.timestamp_diff("SECOND", built_utc, F.col("newest_source_at")).alias("lag_seconds"),
    )


# -- jobs over a folder of tables -------------------------------------------------------

def pack_payload_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads(merge_of(spark, root))


def payload_overhead_job(spark: SparkSession, root: str) -> DataFrame:
    return payload_overhead(merge_of(spark, root))


def unpack_payload_job(spark: SparkSession, root: str) -> DataFrame:
    return unpack_pages(read_table(spark, root, "published_pages"))


def audit_artifacts_job(spark: SparkSession, root: str) -> DataFrame:
    return audit(read_table(spark, root, "published_pages"), read_table(spark, root, "boards"))


def check_boards_job(spark: SparkSession, root: str) -> DataFrame:
    return check_boards(read_table(spark, root, "boards"), read_table(spark, root, "published_pages"))


def artifact_size_job(spark: SparkSession, root: str) -> DataFrame:
    return artifact_sizes(read_table(spark, root, "published_pages"))


def build_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    return build_stamps(read_table(spark, root, "build_records"))


def latest_published_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_published(read_table(spark, root, "published_pages"), read_table(spark, root, "build_records"))


def build_id_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return id_collisions(read_table(spark, root, "build_records"))


def board_size_history_job(spark: SparkSession, root: str) -> DataFrame:
    return size_history(read_table(spark, root, "build_records"))


def board_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return board_freshness(read_table(spark, root, "boards"), read_table(spark, root, "csv_files"),
                           read_table(spark, root, "published_pages"), read_table(spark, root, "build_records"))


def stale_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_pages(merge_of(spark, root), read_table(spark, root, "published_pages"),
                       read_table(spark, root, "build_records"))


# -- expected results as DuckDB SQL over the tables registered under their own names ---

# Page versions with their payload facts; shared by the page checks below.
_PAGE_FACTS = r"""
with p as (select page, build_id, any_value(body) as body from published_pages group by 1, 2),
x as (select *, regexp_extract(body, '\}\)\(''([A-Za-z0-9+/=]{40,})''\)', 1) as m from p),
y as (select *, case when m = '' then null else m end as payload from x),
z as (select *, case when payload is null then 'not_found'
                     when length(payload) % 4 != 0 or not regexp_matches(payload, '^[A-Za-z0-9+/]*={0,2}$') then 'corrupt'
                     when try(decode(from_base64(payload))) is null then 'corrupt'
                     else 'ok' end as status from y)
select page, build_id, body, status, case when status = 'ok' then decode(from_base64(payload)) end as text from z
"""

UNPACK_PAYLOAD_SQL = f"""
select page, build_id, status, text, (length(text) - length(replace(text, chr(10), '')))::bigint as n_lines
from ({_PAGE_FACTS})
"""

AUDIT_ARTIFACTS_SQL = f"""
with f as ({_PAGE_FACTS}),
g as (select f.*, (length(text) - length(replace(text, chr(10), ''))) as n_lines,
             coalesce(len(b.sources) = 0, false) as static
      from f left join boards b on b.board = f.page),
r as (select page, build_id, unnest([
        case when contains(body, '__BAKED_CSV__') then 'data_marker_left' end,
        case when contains(body, '__BUILD_ID__') then 'id_marker_left' end,
        case when not contains(body, '<script') then 'no_script' end,
        case when status = 'corrupt' then 'payload_corrupt' end,
        case when status = 'ok' and n_lines < 2 then 'payload_too_short' end,
        case when status = 'not_found' and not static then 'payload_missing' end]) as rule from g)
select page, build_id, rule from r where rule is not null
"""

CHECK_BOARDS_SQL = f"""
with f as ({_PAGE_FACTS}),
n as (select * from f qualify row_number() over (partition by page order by build_id desc) = 1),
g as (select b.board, n.build_id, n.body, n.status, len(b.sources) = 0 as static,
             (length(n.text) - length(replace(n.text, chr(10), ''))) as n_lines
      from boards b left join n on n.page = b.board),
r as (select board, build_id, static, unnest(case when build_id is null then ['missing'] else [
        case when contains(body, '__BAKED_CSV__') then 'data_marker_left' end,
        case when contains(body, '__BUILD_ID__') then 'id_marker_left' end,
        case when not contains(body, '<script') then 'no_script' end,
        case when status = 'corrupt' then 'payload_corrupt' end,
        case when status = 'ok' and n_lines < 2 then 'payload_too_short' end,
        case when status = 'not_found' and not static then 'payload_missing' end] end) as rule from g)
select board, rule, build_id, static from r where rule is not null
"""

ARTIFACT_SIZE_SQL = """
select page, build_id, octet_length(encode(any_value(body)))::bigint as n_bytes,
       octet_length(encode(any_value(body))) / 1024.0 as kb
from published_pages group by 1, 2
"""

BUILD_STAMP_SQL = """
select build_id, built_at, strftime(built_at at time zone 'UTC', '%Y%m%d-%H%M%S') as stamp,
       case when regexp_matches(build_id, '^\\d{8}-\\d{6}$') then try_strptime(build_id || '+00', '%Y%m%d-%H%M%S%z') end as id_time,
       trunc(epoch_us(built_at - id_time) / 1000000)::bigint as lag_seconds
from build_records
"""

LATEST_PUBLISHED_SQL = """
with e as (select distinct build_id, unnest(boards).out as page from build_records),
p as (select page, build_id, any_value(body) as body from published_pages group by 1, 2),
u as (select p.* from p join e using (page, build_id))
select page, max(build_id) as build_id, count(*)::bigint as n_versions,
       arg_max(octet_length(encode(body)), build_id)::bigint as n_bytes
from u group by 1
"""

BUILD_ID_COLLISIONS_SQL = """
select build_id, count(*)::bigint as n_records,
       list_sort(list_distinct(flatten(list([b.out for b in boards])))) as outs,
       min(built_at) as first_built, max(built_at) as last_built
from build_records group by 1 having count(*) > 1
"""

BOARD_SIZE_HISTORY_SQL = """
with e as (select build_id, built_at, unnest(boards) as b from build_records),
f as (select b.out as board, build_id, built_at, b.rows as rows, b.bytes as bytes from e),
h as (select f.*, (select arg_max(g.bytes, g.built_at) from f g
                   where g.board = f.board and g.built_at < f.built_at) as prev_bytes from f)
select *, case when prev_bytes != 0 then bytes / prev_bytes end::double as growth from h
"""

BOARD_FRESHNESS_SQL = """
with e as (select distinct build_id, unnest(boards).out as page from build_records),
p as (select distinct page, build_id from published_pages),
latest as (select page as board, max(build_id) as build_id from p join e using (page, build_id) group by 1),
src as (select b.board, max(f.modified_at) as newest_source_at
        from (select board, unnest(sources) as path from boards) b join csv_files f using (path) group by 1),
bt as (select r.build_id, x.out as board, max(r.built_at) as built_at
       from build_records r, unnest(r.boards) as t(x) group by 1, 2)
select s.board, l.build_id, s.newest_source_at, (bt.built_at at time zone 'UTC') as built_at_utc,
       trunc(epoch(s.newest_source_at) - epoch(bt.built_at at time zone 'UTC'))::bigint as lag_seconds
from src s join latest l on l.board = s.board join bt on bt.board = s.board and bt.build_id = l.build_id
"""
