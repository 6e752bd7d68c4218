"""Delivered CSV files: per-file decoding and line normalisation.

A file is one row (``path``, ``content``).  Each file is decoded as a whole, because
one bad byte anywhere decides how the whole file is read: UTF-8 (with or without a
byte-order mark), else Windows code page 949, else undecodable.  Everything here is a
per-row projection, so it runs in the scan's tasks with no shuffle.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardkiln.session import prepare

# Java's name for Windows code page 949 (Unified Hangul Code).  Plain ``cp949`` or
# ``EUC-KR`` in Java are different tables and corrupt some syllables.
CP949 = "x-windows-949"
UTF8_BOM = bytes.fromhex("efbbbf")
REPLACEMENT = "�"


def decode_files(files: DataFrame) -> DataFrame:
    """``path, encoding, text``: UTF-8 (BOM dropped), else CP949, else undecodable (null text).

    CP949 decoding replaces bad bytes with U+FFFD, which no CP949 sequence decodes to,
    so a replacement character marks the file undecodable.
    """
    prepare(files.sparkSession)
    content = F.col("content")
    valid_utf8 = F.call_function("is_valid_utf8", content)
    has_bom = F.substring(content, 1, 3) == F.lit(UTF8_BOM)
    as_utf8 = content.cast("string")
    as_cp949 = F.decode(content, CP949)
    encoding = (
        F.when(valid_utf8 & has_bom, F.lit("utf-8-bom"))
        .when(valid_utf8, F.lit("utf-8"))
        .when(~F.contains(as_cp949, F.lit(REPLACEMENT)), F.lit("cp949"))
        .otherwise(F.lit("undecodable"))
    )
    text = (
        F.when(valid_utf8 & has_bom, F.expr("substr(cast(content as string), 2)"))
        .when(valid_utf8, as_utf8)
        .when(~F.contains(as_cp949, F.lit(REPLACEMENT)), as_cp949)
    )
    return files.select("path", encoding.alias("encoding"), text.alias("text"))


def normalised(text: Column) -> Column:
    """CRLF to LF, then line feeds removed from both ends (not spaces, not lone CRs)."""
    return F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), r"^\n+|\n+\z", "")


def split_lines(text: Column) -> Column:
    """Lines of a normalised text, keeping inner empty lines."""
    return F.split(text, "\n", -1)


def file_lines(decoded: DataFrame) -> DataFrame:
    """``path, line_no, line``: one row per line of each decodable file, line 0 the header."""
    return decoded.where(F.col("text").isNotNull()).select(
        "path", F.posexplode(split_lines(normalised(F.col("text")))).alias("line_no", "line")
    ).select("path", F.col("line_no").cast("bigint"), "line")


def is_blank(col: Column) -> Column:
    """Empty or Unicode white space only."""
    return col.rlike(r"(?U)^\s*\z")


def body(norm: Column) -> Column:
    """A normalised text after line 0; empty when it has only a header."""
    at = F.instr(norm, "\n")
    return F.when(at > 0, F.substring(norm, at + 1, F.length(norm))).otherwise(F.lit(""))


def file_facts(decoded: DataFrame) -> DataFrame:
    """Per decoded file: normalised text, line count, header and blank-header flag.

    See :func:`body` for the text after line 0.
    """
    t = normalised(F.col("text"))
    return decoded.select("path", "encoding", t.alias("norm")).select(
        "path",
        "encoding",
        "norm",
        (F.regexp_count(F.col("norm"), F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
        F.substring_index(F.col("norm"), "\n", 1).alias("header"),
        is_blank(F.substring_index(F.col("norm"), "\n", 1)).alias("blank_header"),
    )
