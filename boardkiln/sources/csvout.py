"""Writing a table as one CSV file in the extract format.

UTF-8 with a byte-order mark, one header line of column names, then the rows in key
order; fields joined by commas, integers in plain decimal, null as an empty field,
text quoted only when it holds a comma, quote or line break (quotes doubled), LF line
ends.  Every field is formatted by Spark expressions and written with the text
writer, so the bytes do not depend on CSV writer defaults.  The file is written in a
staging folder and moved over the old one in a single rename, so readers see the old
complete file or the new complete one.
"""
from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from boardkiln.sources import storage

BOM = "﻿"


def csv_field(col: Column, dtype) -> Column:
    """One field as extract text."""
    if isinstance(dtype, (DoubleType, FloatType)):
        # Plain decimal notation (never 1.0E7), trailing zeros of the fraction dropped.
        txt = col.cast("decimal(38,12)").cast("string")
        txt = F.regexp_replace(F.regexp_replace(txt, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")
    else:
        txt = col.cast("string")
    if isinstance(dtype, StringType):
        quoted = F.concat(F.lit('"'), F.replace(txt, F.lit('"'), F.lit('""')), F.lit('"'))
        txt = F.when(txt.rlike('[,"\r\n]'), quoted).otherwise(txt)
    return F.coalesce(txt, F.lit(""))


def csv_lines(df: DataFrame, order_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The header line (``h`` = 0) and the row lines (``h`` = 1) with their sort keys."""
    order_by = order_by or df.columns
    fields = [csv_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    body = df.select(*order_by, F.concat_ws(",", *fields).alias("line"))
    header = BOM + ",".join(csv_quote(c) for c in df.columns)
    spark = df.sparkSession
    head = spark.createDataFrame([(header,)], "line string").select(F.lit(0).alias("h"), "line")
    rows = body.select(F.lit(1).alias("h"), *order_by, "line")
    return head, rows


def csv_quote(name: str) -> str:
    if any(c in name for c in ',"\r\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_csv_file(spark: SparkSession, df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as the single extract-format file ``path``, replacing it atomically."""
    order_by = order_by or df.columns
    head, rows = csv_lines(df, order_by)
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    # One file is one task's work, so that task sorts as it writes, spilling to disk if need be.
    ordered = head.select("h", "line").unionByName(rows.select("h", "line", *order_by), allowMissingColumns=True)
    ordered.repartition(1).sortWithinPartitions("h", *order_by).select("line").write.text(staging)
    parts = storage.list_files(spark, staging, ".txt")
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    storage.replace_file(spark, parts[0], path)
    storage.remove_own(spark, staging)
