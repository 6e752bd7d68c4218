"""How the figures of written extracts change from one refresh to the next.

Every value of a file is new in that file and old in the next one of its extract.  Listed in
both roles, the values of two neighbouring files meet in one aggregation, also where only one
of them has a month or a metric.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardkiln.operators.typed import split_fields, split_records
from boardkiln.sources.csvfiles import decode_files, normalised
from boardkiln.sources.storage import stage
from boardkiln.sources.tables import read_table

MONTH = "mon"
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """A number in any usual notation; null for anything else."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def readable_extracts(files: DataFrame) -> DataFrame:
    """``path, extract, refreshed_at, names, records``: decodable files whose header names a month column."""
    text = decode_files(files).where("text is not null").select("path", split_records(normalised(F.col("text"))).alias("r"))
    parsed = text.where("size(r) > 0").select("path", split_fields(F.element_at("r", 1)).alias("names"), F.slice("r", 2, F.size("r")).alias("records"))
    return files.select("path", "extract", "refreshed_at").join(parsed.where(F.array_contains("names", MONTH)), "path")


def extract_drift(files: DataFrame) -> DataFrame:
    """``extract, path, refreshed_at, previous_path, mon, metric, old_value, new_value, change`` for every file but each extract's first.

    Columns match by name.  If a file repeats a month, its last record counts, and of columns
    with the same name the last.  A record without a month, as a cut-off line can be, is left out.
    """
    readable = stage(readable_extracts(files), "readable-extracts")
    order = Window.partitionBy("extract").orderBy("refreshed_at", "path")
    near = readable.select("path", "extract", "refreshed_at").withColumn("previous_path", F.lag("path").over(order)).withColumn(
        "next_path", F.lead("path").over(order))

    rows = readable.select("path", "names", F.posexplode("records").alias("row", "record")).select(
        "path", "names", "row", split_fields(F.col("record")).alias("fields"))
    month = F.try_element_at("fields", F.array_position("names", MONTH).cast("int"))
    cells = rows.withColumn(MONTH, month).where(F.col(MONTH) != "").select(
        "path", MONTH, "row", "fields", F.posexplode("names").alias("at", "metric")).where(F.col("metric") != MONTH).select(
        "path", MONTH, "metric", F.struct("row", "at").alias("place"), number(F.try_element_at("fields", F.col("at") + 1)).alias("value"))

    roles = cells.join(near.select("path", "next_path"), "path").select(
        MONTH, "metric", "place", "value", F.explode(F.array(
            F.struct(F.col("path").alias("path"), F.lit(True).alias("new")),
            F.struct(F.col("next_path").alias("path"), F.lit(False).alias("new")))).alias("role")).select("*", "role.*").where("path is not null")
    last = lambda new: F.max_by("value", F.when(F.col("new") == new, F.col("place")))
    changes = roles.groupBy("path", MONTH, "metric").agg(last(False).alias("old_value"), last(True).alias("new_value"))
    return changes.join(near.where("previous_path is not null").drop("next_path"), "path").select(
        "extract", "path", "refreshed_at", "previous_path", MONTH, "metric", "old_value", "new_value",
        (F.col("new_value") - F.col("old_value")).alias("change"))


# -- jobs over a folder of tables -------------------------------------------------------

def extract_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_drift(read_table(spark, root, "extract_files"))
