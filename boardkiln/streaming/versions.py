"""Batch-numbered result folders shared by the streaming jobs."""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from boardkiln.sources import storage


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in storage.list_folders(spark, root) if n.startswith("batch_id="))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
    spark = df.sparkSession
    final = batch_dir(root, batch_id)
    if storage.exists(spark, final):
        return False
    staging = f"{root}/_staging-{batch_id}-{uuid.uuid4().hex}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging)
    storage.commit_folder(spark, staging, final)
    return True
