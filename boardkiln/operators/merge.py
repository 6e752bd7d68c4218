"""Merging each board's CSV sources and the checks on the merge.

A board declares an ordered list of source files.  Its merge is the first file's
lines, then the lines after the header of every later file, by position.  Work is
kept at file level wherever possible: the declared files are decoded once and staged
with their facts (line count, header), a board's status comes from its few part rows,
and the full text is only exploded into lines when line-level output is asked for.
The part table is staged too, so Spark knows that it is small and sends it to the texts.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardkiln.sources.csvfiles import body, decode_files, file_facts, split_lines
from boardkiln.sources.storage import stage
from boardkiln.sources.tables import read_table


def board_parts(boards: DataFrame) -> DataFrame:
    """``board, template, position, path``: one row per declared source, in order."""
    return boards.select("board", "template", F.posexplode("sources").alias("position", "path")).select(
        "board", "template", F.col("position").cast("int"), "path"
    )


def part_status(parts: DataFrame, facts: DataFrame) -> DataFrame:
    """Each part with its file's facts, a failure tag and the seq offset of its lines.

    ``problem`` is ``source_missing``, ``undecodable`` or ``empty_file`` (null when
    usable); ``kept`` counts the lines the part adds to the merge; ``offset`` is the seq
    of the part's first added line minus its first kept ``line_no``.
    """
    f = facts.select("path", "encoding", "n_lines", "header", "blank_header")
    j = parts.join(f, "path", "left")
    problem = (
        F.when(F.col("encoding").isNull(), F.lit("source_missing"))
        .when(F.col("encoding") == "undecodable", F.lit("undecodable"))
        .when(F.col("blank_header"), F.lit("empty_file"))
    )
    kept = F.when(F.col("position") == 0, F.col("n_lines")).otherwise(F.col("n_lines") - 1)
    w = Window.partitionBy("board").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return j.select("board", "template", "position", "path", "encoding", "n_lines", "header",
                    problem.alias("problem"), kept.alias("kept")).withColumn(
        "offset", F.coalesce(F.sum("kept").over(w), F.lit(0))
        - F.when(F.col("position") == 0, 0).otherwise(1)
    )


def board_status(parts: DataFrame) -> DataFrame:
    """Per board with sources: whether the merge succeeds, why not, and merged line count.

    ``reason`` follows the build's order: any missing source first, then the first
    undecodable or empty source in declared order.
    """
    first_bad = F.min(F.when(F.col("problem").isin("undecodable", "empty_file"),
                             F.struct("position", "problem")))
    first_blank = F.min(F.when(F.col("problem") == "empty_file", F.struct("position", "path")))
    agg = parts.groupBy("board").agg(
        F.count_if(F.col("problem") == "source_missing").alias("n_missing"),
        first_bad.alias("bad"),
        first_blank.alias("blank"),
        F.sum("kept").alias("n_merged"),
    )
    reason = F.when(F.col("n_missing") > 0, F.lit("source_missing")).otherwise(F.col("bad.problem"))
    return agg.select(
        "board",
        reason.alias("reason"),
        reason.isNull().alias("ok"),
        F.col("blank.path").alias("empty_source"),
        F.when(reason.isNull(), F.col("n_merged")).alias("n_merged"),
    )


class Merge:
    """The merge of every board's sources, built once and shared by the checks.

    Only files that a board declares are read, in one pass over their bytes.  Their text
    and facts are staged; every status, check and merge reads the columns it needs there.
    Checks that look at facts alone pass ``texts=False``, and no text is written.
    """

    def __init__(self, boards: DataFrame, files: DataFrame, texts: bool = True):
        self.boards = boards
        declared = board_parts(boards)
        wanted = files.join(declared.select("path"), "path", "left_semi")
        facts = file_facts(decode_files(wanted))
        facts = stage(facts if texts else facts.drop("norm"), "decoded-files")
        self.facts = facts.withColumn("body", body(F.col("norm"))) if texts else facts
        self.parts = stage(part_status(declared, facts), "board-parts")
        self.status = board_status(self.parts)
        ok = self.status.where("ok").select("board")
        self.ok_parts = self.parts.join(ok, "board", "left_semi").select("board", "position", "path", "offset")

    def lines(self) -> DataFrame:
        """``board, seq, line``: the merged lines of every board whose merge succeeds."""
        texts = self.facts.select("path", "norm")
        exploded = self.ok_parts.join(texts, "path").select(
            "board", "position", "offset",
            F.posexplode(split_lines(F.col("norm"))).alias("line_no", "line"),
        )
        return exploded.where((F.col("position") == 0) | (F.col("line_no") > 0)).select(
            "board", (F.col("offset") + F.col("line_no")).cast("bigint").alias("seq"), "line"
        )

    def part_texts(self) -> DataFrame:
        """Each usable part with the text it adds: all of the first file, the body of later ones."""
        t = self.facts.select("path", "norm", "body", "n_lines")
        return self.ok_parts.join(t, "path").select(
            "board", "position", "offset",
            F.when(F.col("position") == 0, F.col("norm")).otherwise(F.col("body")).alias("text"),
            F.when(F.col("position") == 0, F.col("n_lines")).otherwise(F.col("n_lines") - 1).alias("kept"),
        )

    def assembled(self) -> DataFrame:
        """``board, csv_text, n_bytes, n_lines``: merged lines joined by LF, one final LF.

        Only the few part texts of a board are gathered, never its individual lines.
        """
        parts = self.part_texts().where(F.col("kept") > 0)
        agg = parts.groupBy("board").agg(F.array_sort(F.collect_list(F.struct("position", "text"))).alias("p"))
        text = F.concat(F.array_join(F.transform("p", lambda x: x["text"]), "\n"), F.lit("\n"))
        return agg.select("board", text.alias("csv_text")).select(
            "board", "csv_text",
            F.octet_length("csv_text").cast("bigint").alias("n_bytes"),
            (F.regexp_count(F.col("csv_text"), F.lit("\n")) - 1).cast("bigint").alias("n_lines"),
        )


def header_mismatches(m: Merge) -> DataFrame:
    """Later parts whose header differs from the first part's, exactly."""
    usable = m.parts.where(F.col("problem").isNull())
    first = usable.where(F.col("position") == 0).select("board", F.col("header").alias("first_header"))
    later = usable.where(F.col("position") > 0)
    return later.join(first, "board").where(F.col("header") != F.col("first_header")).select(
        "board", "position", "path", "header", "first_header"
    )


def empty_input_gate(m: Merge) -> DataFrame:
    return m.status.select(
        "board", "empty_source",
        F.when(F.col("ok"), F.col("n_merged") <= 1).alias("no_rows"),
    )


def missing_inputs(boards: DataFrame, templates: DataFrame, files: DataFrame) -> DataFrame:
    """Declared templates and sources that do not exist (exact, case-sensitive)."""
    tmpl = boards.join(templates.select("template"), "template", "left_anti").select(
        "board", F.lit("template").alias("kind"), F.lit(None).cast("int").alias("position"),
        F.col("template").alias("name"),
    )
    src = board_parts(boards).join(files.select("path"), "path", "left_anti").select(
        "board", F.lit("source").alias("kind"), "position", F.col("path").alias("name")
    )
    return tmpl.unionByName(src)


def select_boards(boards: DataFrame, only: str) -> DataFrame:
    """Boards whose name or template contains ``only``; an error when none does."""
    picked = boards.where(F.contains("board", F.lit(only)) | F.contains("template", F.lit(only)))
    if picked.isEmpty():
        raise ValueError(f"no board or template contains {only!r}")
    return picked.select("board", "template", "sources")


# What a line does to the state of the reader: 0 between records, 1 inside a quoted field.  A
# quote opens a field only at the field's start.  Once all closed fields are taken out, one
# that is still there was left open.  Going on inside a field is like opening it at the start
# of the line.
_CLOSED = r"""(^|,)"(?:[^"]++|"")*+\""""
_AFTER = f"""if(instr(x, '"') = 0, {{state}},
    cast(regexp_replace(concat(if({{state}} = 1, '"', ''), x), r'{_CLOSED}', '$1') rlike '(^|,)"' as int))"""

# A record ends with each line that leaves the reader between records, unless it is an empty
# line there.  Each part is folded once for both states it may begin in, so parts chain in
# order without re-reading their lines.
_PART_TALLY = f"""
aggregate(lines, named_struct('s0', 0, 's1', 1, 'n0', 0L, 'n1', 0L), (acc, x) -> transform(
  array(named_struct('t0', {_AFTER.format(state='acc.s0')}, 't1', {_AFTER.format(state='acc.s1')})),
  t -> named_struct('s0', t.t0, 's1', t.t1,
      'n0', acc.n0 + if(t.t0 = 0 and not (x = '' and acc.s0 = 0), 1, 0),
      'n1', acc.n1 + if(t.t1 = 0 and not (x = '' and acc.s1 = 0), 1, 0)))[0])
"""

# A field that is still open at the end of the text ends there, and its record with it.
_BOARD_TALLY = """
aggregate(p, named_struct('s', 0, 'n', 0L), (acc, x) -> named_struct(
    's', if(acc.s = 0, x.t.s0, x.t.s1), 'n', acc.n + if(acc.s = 0, x.t.n0, x.t.n1)), acc -> acc.n + acc.s)
"""


def record_counts(m: Merge) -> DataFrame:
    """``board, n_lines, n_records`` for every board with sources (nulls when the merge fails)."""
    parts = m.part_texts().where(F.col("kept") > 0).select(
        "board", "position", F.split(F.col("text"), "\n", -1).alias("lines")
    ).select("board", "position", F.expr(_PART_TALLY).alias("t"))
    per_board = parts.groupBy("board").agg(F.array_sort(F.collect_list(F.struct("position", "t"))).alias("p"))
    records = per_board.select("board", (F.expr(_BOARD_TALLY) - 1).cast("bigint").alias("n_records"))
    return m.status.join(records, "board", "left").select(
        "board", F.when(F.col("ok"), F.col("n_merged") - 1).cast("bigint").alias("n_lines"), "n_records"
    )


def min_rows_gate(counts: DataFrame, min_rows: int = 10) -> DataFrame:
    """Boards with at least ``min_rows`` CSV records pass; a failed merge never passes."""
    return counts.select(
        "board", F.col("n_records").alias("n_rows"),
        F.coalesce(F.col("n_records") >= min_rows, F.lit(False)).alias("passed"),
    )


def head_sample(m: Merge, n: int = 5999) -> DataFrame:
    """The first ``n`` body lines of each merged board (header excluded)."""
    return m.lines().where((F.col("seq") >= 1) & (F.col("seq") <= n))


# -- jobs over a folder of tables -------------------------------------------------------

def merge_of(spark: SparkSession, root: str, texts: bool = True) -> Merge:
    return Merge(read_table(spark, root, "boards"), read_table(spark, root, "csv_files"), texts)


def csv_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_files(read_table(spark, root, "csv_files"))


def normalize_lines_job(spark: SparkSession, root: str) -> DataFrame:
    from boardkiln.sources.csvfiles import file_lines

    return file_lines(decode_files(read_table(spark, root, "csv_files")))


def merge_csv_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_of(spark, root).lines()


def empty_input_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return empty_input_gate(merge_of(spark, root, texts=False))


def assemble_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_of(spark, root).assembled()


def csv_header_check_job(spark: SparkSession, root: str) -> DataFrame:
    return header_mismatches(merge_of(spark, root, texts=False))


def missing_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_inputs(read_table(spark, root, "boards"), read_table(spark, root, "templates"),
                          read_table(spark, root, "csv_files"))


def select_datasets_job(spark: SparkSession, root: str, only: str = "scorecard") -> DataFrame:
    return select_boards(read_table(spark, root, "boards"), only)


def row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return record_counts(merge_of(spark, root))


def min_rows_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return min_rows_gate(record_counts(merge_of(spark, root)))


def head_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return head_sample(merge_of(spark, root))
