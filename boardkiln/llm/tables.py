"""Reading the corpus tables, and intermediate results kept in the shared folder."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardkiln.session import run_folder


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, computes the rows once for all later uses, and survives lost
    executors.  Spark also knows the size of the result, and joins it accordingly.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
