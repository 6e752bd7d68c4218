"""Connected components of a graph of links, in Spark and within one batch."""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardkiln.llm.tables import stage


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the links ``a[i]``-``b[i]``, at most one for each node.

    However many links a group has, what leaves the task grows with its nodes only.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            moved = low != np.arange(len(low))
            return nodes[moved], nodes[low[moved]]
        low = new


def components(links: DataFrame) -> DataFrame:
    """``node, component``: for every node of the links ``a``-``b`` the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do.  A node's neighbours are never gathered;
    each step joins them to one minimum, and Spark splits that join where a node has very
    many.  A node that is linked to no other isn't in the result.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        low = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest-neighbours")
        stars = stage(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .distinct(), "large-stars")
        low = stage(stars.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
        edges = stage(stars.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(low).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
