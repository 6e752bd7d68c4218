"""A bounded sample of labelled documents to fit a classifier on."""
from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(documents: DataFrame, labels: DataFrame, label: str, features: Column,
             per_class: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The labels, 0 or 1, and the lists ``features`` of at most ``per_class`` labelled documents of each class.

    The choice goes by a hash of the id, so it is the same in every run.  Only the ids of
    the sample are broadcast, and only its features leave the executors, as Arrow data.
    """
    rows = labels.select("doc_id", F.col(label).alias("label")).where(F.col("doc_id").isNotNull())
    one = [rows.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    texts = documents.select("doc_id", "text")
    found = texts.join(F.broadcast(one[0].union(one[1])), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("key"), F.col("label").cast("int").alias("label"), features.alias("features")).toArrow()
    order = np.argsort(found.column("key").to_numpy(), kind="stable")
    lists = [x.values.to_numpy() for x in found.column("features")]
    return found.column("label").to_numpy()[order], [lists[i] for i in order]


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == fold
