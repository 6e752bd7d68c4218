"""Reading merged board CSVs as typed records, for use outside the page.

Boards have different headers.  So all boards are read at once either into a long table
with a row for each field and a column for each type, or into one ordinary typed table for
each distinct header.  Records are cut from each source
file's text with one pattern that keeps quoted commas, doubled quotes and line feeds
inside their field, so parsing runs per file in the scan's tasks and a board's
records are never gathered into one task.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.operators.merge import Merge, merge_of
from boardkiln.sources.storage import stage

# A quote opens a field only at the field's start; one that is never closed is an ordinary
# character.  Quoted fields may hold commas, doubled quotes and line feeds.  Possessive
# quantifiers keep long fields linear.
QUOTED = r'"(?:[^"]++|"")*+"'
# A record: fields with commas between them, up to a line feed.
RECORD = rf'((?:{QUOTED})?+[^,\n]*+(?:,(?:{QUOTED})?+[^,\n]*+)*+)\n'
# A field of a record that has a comma put before it, so that no match is ever empty.
FIELD = rf',((?:{QUOTED})?+[^,]*+)'

# Types tried in order.  The first type wins that every non-empty value of a column can be
# cast to and has the shape of.  Numbers with leading zeros or more digits than the type
# keeps stay text, and so does a month label, since dates must be written out in full.
TYPES = {
    "bigint": r"^[+-]?(0|[1-9]\d*)$",
    "double": r"^[+-]?(0|[1-9]\d{0,14})?(\.\d*)?([eE][+-]?\d+)?$",
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "timestamp": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$",
}


def split_records(text: F.Column) -> F.Column:
    """The records of a normalised CSV text, header first; an empty line is none."""
    return F.filter(F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(RECORD), 1), lambda r: r != "")


def split_fields(record: F.Column) -> F.Column:
    """The fields of one record, quotes removed and doubled quotes made single."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1),
        lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                         F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def records(m: Merge) -> DataFrame:
    """``board, record_no, fields``: every CSV record of every merged board.

    ``record_no`` 0 is the header.  A record's number is its part's first merged line
    number plus its index among the part's records: unique and in merge order (a part
    never has more records than lines), and the line number of the record's first line
    whenever no field spans lines.  It needs no shuffle.
    """
    parts = m.part_texts().where(F.col("kept") > 0)
    exploded = parts.select("board", "position", "offset", F.posexplode(split_records(F.col("text"))).alias("i", "rec"))
    first_line = F.when(F.col("position") == 0, F.lit(0)).otherwise(F.lit(1))
    return exploded.select(
        "board", (F.col("offset") + first_line + F.col("i")).cast("bigint").alias("record_no"),
        split_fields(F.col("rec")).alias("fields"),
    )


def _cells(m: Merge) -> DataFrame:
    """``board, record_no, names, column_no, column_name, value`` for every field after the header."""
    # Column names come from the merged header line held in the per-file metadata, so the
    # records are parsed once; the header table is one row per board.
    return _body(m).select("board", "record_no", "names", F.posexplode("fields").alias("column_no", "value")).select(
        "board", "record_no", "names", "column_no",
        F.coalesce(F.try_element_at("names", F.col("column_no") + 1), F.concat(F.lit("_c"), F.col("column_no"))).alias("column_name"),
        F.when(F.col("value") != "", F.col("value")).alias("value"))


def _body(m: Merge) -> DataFrame:
    first = m.parts.where(F.col("position") == 0).join(m.status.where("ok").select("board"), "board", "left_semi")
    return records(m).where(F.col("record_no") > 0).join(first.select("board", split_fields(F.col("header")).alias("names")), "board")


def _kinds(cells: DataFrame, *keys: str) -> DataFrame:
    """The first type that every value of a column fits, for each column number within ``keys``."""
    checks = [F.count_if(F.col("value").isNotNull() & ~(F.col("value").rlike(shape) & F.col("value").try_cast(t).isNotNull())).alias(t)
              for t, shape in TYPES.items()]
    kinds = cells.groupBy(*keys, "column_no").agg(*checks, F.count("value").alias("n"))
    data_type = F.lit("string")
    for t in reversed(list(TYPES)):
        data_type = F.when((F.col(t) == 0) & (F.col("n") > 0), F.lit(t)).otherwise(data_type)
    return kinds.select(*keys, "column_no", data_type.alias("data_type"))


def long_values(m: Merge) -> DataFrame:
    """Every field after the header: ``board, record_no, column_no, column_name, value, data_type``, and
    the value once more in the column of its type, ``bigint_value`` to ``timestamp_value``."""
    cells = _cells(m).drop("names")
    # One row per board column; adaptive execution broadcasts it from its measured size.
    typed = cells.join(_kinds(cells, "board"), ["board", "column_no"])
    kind = {"timestamp": "timestamp_ntz"}
    return typed.select(
        "board", F.col("record_no").cast("bigint"), "column_no", "column_name", "value", "data_type",
        *[F.when(F.col("data_type") == t, F.col("value").try_cast(kind.get(t, t))).alias(f"{t}_value") for t in TYPES])


def typed_tables(m: Merge) -> dict[tuple[str, ...], DataFrame]:
    """One table for each distinct header: ``board, record_no``, then a typed column for every field.

    All boards with that header are in it.  A name that the header repeats gets a number from
    its second use on (``v``, ``v_2``), as does one that would clash; fields beyond the header are ``_c<number>``.
    """
    body = stage(_body(m), "board-records")
    cells = body.select("names", F.posexplode("fields").alias("column_no", "value")).withColumn("value", F.when(F.col("value") != "", F.col("value")))
    kinds: dict[tuple[str, ...], dict[int, str]] = {}
    for r in _kinds(cells, "names").collect():  # a row for each column of each header, however many records
        kinds.setdefault(tuple(r.names), {})[r.column_no] = r.data_type
    tables = {}
    for names, types in kinds.items():
        columns, used = [], {"board", "record_no"}
        for i in range(max(len(names), max(types) + 1)):
            name, n = names[i] if i < len(names) else f"_c{i}", 1
            while (label := name if n == 1 else f"{name}_{n}").lower() in used:
                n += 1
            used.add(label.lower())
            field = F.nullif(F.get("fields", F.lit(i)), F.lit(""))
            columns.append(field.cast(types.get(i, "string").replace("timestamp", "timestamp_ntz")).alias(label))
        tables[names] = body.where(F.col("names") == F.array(*map(F.lit, names))).select("board", "record_no", *columns)
    return tables


def csv_typed_read_job(spark: SparkSession, root: str) -> DataFrame:
    return long_values(merge_of(spark, root))
