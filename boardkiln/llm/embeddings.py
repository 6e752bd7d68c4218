"""Near-duplicate vectors by cosine: a range join in subspaces, then an exact check.

Vectors of length one are rotated at random and cut into up to :data:`SUBSPACES` blocks.  If two are
within a squared distance, they are within an equal share of it in at least one block.  So
each block is joined on its own: vectors meet if they lie in the same or neighbouring cells
of a grid over the block's first two coordinates, as wide as the block's share reaches.
Tasks compare cells with cells, check the cosine of what is close enough in the block, and
return link counts and as few links as connect the same vectors.  A pair that is close in
several blocks counts in the first of them.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm.components import components, forest
from boardkiln.llm.tables import read, stage

COSINE = 0.93
SUBSPACES = 4
#: Vectors in a block of rows; a fuller cell is cut into several.
BLOCK = 512
#: Room for rounding in a block's share of the squared distance.
SLACK = 1e-9


def _cuts(size: int) -> np.ndarray:
    """Where the blocks of a vector begin and end; each has two components at least, or the only one."""
    return np.linspace(0, size, max(min(SUBSPACES, size // 2), 1) + 1).astype(int)


def _reach(cosine: float, size: int) -> float:
    return (2 - 2 * cosine) / (len(_cuts(size)) - 1) + SLACK


def _rotated(cosine: float) -> Callable:
    """Unit vectors after the rotation, with a grid cell for each subspace."""
    rotations: dict[int, np.ndarray] = {}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            for size in np.unique(sizes).tolist():
                if size not in rotations:
                    rotations[size], _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
                own = np.flatnonzero(sizes == size)
                x = flat[np.repeat(sizes == size, sizes)].reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                x = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ rotations[size]
                cuts = _cuts(size)
                first = x[:, cuts[:-1]]
                second = x[:, cuts[:-1] + 1] if size > 1 else np.zeros_like(first)
                cells = np.floor(np.stack([first, second], 2) / _reach(cosine, size) ** 0.5).astype(np.int32)
                lists = lambda v, n: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * n, pa.int32()), pa.array(v.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(own)) for c in ("label", "node", "copies")]
                    + [pa.array([size] * len(x), pa.int32()), lists(x, size), lists(cells, 2 * (len(cuts) - 1))],
                    ["label", "node", "copies", "size", "unit", "cells"])

    return rows


def _compare(cosine: float) -> Callable:
    """Of each pair of blocks: links ``a, b`` of a forest, and rows ``a, n`` of link counts."""
    def close(x: np.ndarray, y: np.ndarray, k: int) -> np.ndarray:
        a, b = _cuts(x.shape[1])[k:k + 2]
        return ((x[:, a:b] - y[:, a:b]) ** 2).sum(1) <= _reach(cosine, x.shape[1])  # the same for a pair wherever it is computed

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, same, nodes, others, copies, their, x, y in _rows(batches):
            i, j = np.nonzero(x @ y.T >= cosine)
            if same:
                once = i < j
                i, j = i[once], j[once]
            found = close(x[i], y[j], k)
            for earlier in range(k):
                found &= ~close(x[i], y[j], earlier)
            i, j = i[found], j[found]
            if len(i):
                a, b = forest(nodes[i], others[j])
                one, two = np.bincount(i, their[j], len(x)), np.bincount(j, copies[i], len(y))
                node = np.concatenate([a, nodes[one > 0], others[two > 0]])
                n = np.concatenate([np.zeros(len(a)), one[one > 0], two[two > 0]]).astype(np.int64)
                link = pa.array(np.concatenate([b, node[len(b):]]), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), link, pa.array(n)], ["a", "b", "n"])

    return rows


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            get = lambda c: batch.column(c)[i]
            array = lambda c: get(c).values.to_numpy(zero_copy_only=False)
            size = get("size").as_py()
            units = [get(c).values.flatten().to_numpy().reshape(-1, size) for c in ("units", "their_units")]
            yield (get("k").as_py(), get("same").as_py(), array("nodes"), array("others"), array("copies"),
                   array("their_copies"), *units)


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors with equal labels and a cosine of at least ``cosine``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.  Returns a row
    for every row: ``vec_id, n_links`` (other rows linked directly, copies included) and
    ``component_id`` (the smallest ``vec_id`` that links lead to).  A vector links with
    nothing if it, a component, its label or its id is null, if a component isn't finite,
    or if it is zero or empty; vectors of different lengths don't link either.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~bad
    key = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    keyed = vectors.select("vec_id", "embedding", "label", key.alias("key"))
    groups = stage(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").cast("bigint").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "distinct-vectors")

    kind = groups.schema["label"].dataType.simpleString()
    cells = groups.select("label", "node", "copies", "embedding").mapInArrow(
        _rotated(cosine), f"label {kind}, node bigint, copies bigint, size int, unit array<double>, cells array<int>")
    # The row of each subspace, in pieces of bounded size however full its cell is.
    placed = stage(cells.select("*", F.explode(F.expr("sequence(0, cast(size(cells) / 2 as int) - 1)")).alias("k")).select(
        "label", "size", "k", F.col("cells")[2 * F.col("k")].alias("x"), F.col("cells")[2 * F.col("k") + 1].alias("y"),
        "node", "copies", "unit"), "vector-cells")
    cell = ["label", "size", "k", "x", "y"]
    full = placed.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    # Written before grouping, or Spark would keep to the join's partitions and a full cell to one task.
    sized = stage(placed.join(stage(full, "cell-sizes"), cell), "sized-cells")
    blocks = stage(sized.groupBy(
        *cell, F.pmod(F.xxhash64("node"), "parts").alias("part")).agg(
        F.collect_list(F.struct("node", "copies", "unit")).alias("v")), "vector-blocks")
    steps = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy")) for a, b in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    visits = blocks.withColumn("s", F.explode(steps)).select(
        "label", "size", "k", (F.col("x") + F.col("s.dx")).alias("x"), (F.col("y") + F.col("s.dy")).alias("y"),
        ((F.col("s.dx") == 0) & (F.col("s.dy") == 0)).alias("home"), "part", "v")
    pairs = visits.join(blocks.select(*cell, F.col("part").alias("other"), F.col("v").alias("w")), cell)
    pairs = pairs.where("not home or part <= other").select(
        "k", "size", F.expr("home and part = other").alias("same"), F.col("v.node").alias("nodes"),
        F.col("w.node").alias("others"), F.col("v.copies").alias("copies"), F.col("w.copies").alias("their_copies"),
        F.col("v.unit").alias("units"), F.col("w.unit").alias("their_units"))
    found = stage(pairs.mapInArrow(_compare(cosine), "a bigint, b bigint, n bigint"), "vector-links")

    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    members = components(found.where("a != b"))
    known = stage(groups.select("key", "node", "copies").join(counts, "node", "left").join(members, "node", "left").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component")),
        "vector-groups")
    return keyed.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", F.col("vec_id").cast("bigint")).alias("component_id"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per vector its links, its group, and whether it is the one of its group to keep."""
    found = near_duplicates(read(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
