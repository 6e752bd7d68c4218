"""Hard negatives: for an anchor and a positive, the other-label vectors that come close but not too close.

Vectors are compared by their inner product.  They are kept in buckets of similar length,
each with a sorted list of every coordinate.  For an anchor, the scores it still needs and a
bucket's lengths say how small the angle to a vector must be; so each of the anchor's largest
coordinates limits what a vector can hold there.  The shortest of these stretches is read
from its list, the others cut it down, and what is left is scored exactly.  Buckets that are
too short for the score are skipped, and where coordinates rule out little, the whole bucket
is scored by one matrix product.

Anchors are a stated part of the rows.  Blocks of them visit all buckets, which are
spread over tasks; each task hands on the best few rows for each anchor.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardkiln.llm.tables import read, stage

POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most this many hundredths of the positive's score.
LOW, HIGH = 30, 90
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Longer vectors take no part: a hundred times a score has to fit 64 bits.
LONGEST = 2.0 ** 28
#: Rows in a bucket and in a block of anchors, and how many buckets one task visits in turn.
BUCKET, BLOCK, SHELF = 4096, 1024, 16
#: Coordinates of an anchor that limit the candidates.
FOCUS = 4
#: Above this share of a bucket, one matrix product is faster than picking rows.
DENSE = 0.1
_NEVER = 1 << 62


def _whole(vectors: DataFrame) -> DataFrame:
    """``id, label, v, length``: usable rows with whole components; of rows that share an id, the first by label and vector."""
    x = F.col("embedding")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LONGEST / SCALE))
    whole = F.transform(x, lambda c: F.floor(SCALE * c.cast("double")).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine).select(
        F.col("vec_id").cast("bigint").alias("id"), F.struct(F.xxhash64("label").alias("label"), whole.alias("v")).alias("r"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c))
    return rows.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*").withColumn("length", length).where(F.col("length") <= LONGEST)


def _packed(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Rows sorted by length in groups of up to ``most``, each with equal ``keys`` and lengths within a tenth."""
    near = F.floor(F.log(F.greatest("length", F.lit(1.0))) / np.log(1.1))
    placed = rows.withColumn("near", near).withColumn("size", F.size("v")).orderBy(*keys, "size", "length", "id")
    placed = placed.withColumn("place", F.expr(f"monotonically_increasing_id() div {most}"))
    fields = [c for c in rows.columns if c not in keys]
    return placed.groupBy("place", *keys, "size", "near").agg(
        F.min("length").alias("shortest"), F.max("length").alias("longest"), F.collect_list(F.struct(*fields)).alias("rows")).select(
        *keys, "size", "shortest", "longest", *[F.col("rows")[f].alias(f) for f in fields if f != "v"],
        F.flatten("rows.v").alias("v"), F.monotonically_increasing_id().alias("no"))


def _matrix(cell: pa.Scalar, rows: int) -> np.ndarray:
    flat = cell.values.to_numpy()
    return flat.reshape(rows, len(flat) // rows)


def _with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each bucket its sorted coordinate lists: for each coordinate the rows by its share of their length."""
    for batch in batches:
        lists = []
        for v, lengths in zip(batch.column("v"), batch.column("length")):
            unit = _units(_matrix(v, len(lengths)), lengths.values.to_numpy())
            lists.append(np.argsort(unit, axis=0, kind="stable").T.ravel().astype(np.int16))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int16()))], [*batch.schema.names, "lists"])


def _units(v: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return v / np.maximum(lengths, 1e-300)[:, None]


class Bucket(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    v: np.ndarray
    units: np.ndarray
    lists: np.ndarray  # coordinate, place: row
    shortest: float
    longest: float


class Search:
    """The best rows so far for a block of anchors; each has ``windows`` of scores from ``low`` to ``high``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int):
        self.ids, self.labels, self.v, self.high, self.same, self.most = ids, labels, v, high, same, most
        self.length = np.linalg.norm(v, axis=1)
        self.least = low.copy()  # of each window the score that still counts
        self.full = np.zeros(low.shape, bool)
        self.focus = np.argsort(-np.abs(v), axis=1, kind="stable")[:, :FOCUS]
        self.best = [(np.zeros(0, np.int64),) * 3 for _ in range(low.shape[1])]  # anchor, score, id
        self.scored = 0  # pairs whose inner product was computed

    def ranges(self, bucket: Bucket) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``possible, low, high``: whether the bucket can hold a score that counts, and between which shares of a
        row's length each focus coordinate then lies.  All follow from the triangle inequality for angles."""
        open_ = self.least <= self.high
        low = np.where(open_, self.least, _NEVER).min(1).astype(float)
        high = np.where(open_, self.high, -_NEVER).max(1).astype(float)
        size = np.maximum(self.length, 1e-300)
        cosine = lambda score, long, short: score / (size * np.maximum(np.where(score > 0, long, short), 1e-300))
        least, most = cosine(low, bucket.longest, bucket.shortest), cosine(high, bucket.shortest, bucket.longest)
        possible = open_.any(1) & (least <= 1 + 1e-9) & (most >= -1 - 1e-9)
        wide, narrow = np.arccos(np.clip(least, -1, 1))[:, None], np.arccos(np.clip(most, -1, 1))[:, None]
        own = np.arccos(np.clip(np.take_along_axis(self.v, self.focus, 1) / size[:, None], -1, 1))
        near = np.maximum(np.maximum(own - wide, narrow - own), 0)
        far = np.minimum(np.minimum(own + wide, 2 * np.pi - own - narrow), np.pi)
        return possible, np.cos(far) - 1e-6, np.cos(np.minimum(near, np.pi)) + 1e-6

    def visit(self, bucket: Bucket) -> None:
        possible, low, high = self.ranges(bucket)
        anchors = np.flatnonzero(possible)
        n = len(bucket.ids)
        if not len(anchors) or not n:
            return
        if not self.v.shape[1]:
            self._score_all(anchors, bucket)
            return
        # Where each focus coordinate's stretch begins and ends in its sorted list.
        begin, end = np.zeros(self.focus.shape, int), np.full(self.focus.shape, n)
        for c in np.unique(self.focus[anchors]):
            rows, k = np.nonzero(self.focus == c)
            values = bucket.units[bucket.lists[c], c]
            begin[rows, k] = np.searchsorted(values, low[rows, k], "left")
            end[rows, k] = np.searchsorted(values, high[rows, k], "right")
        shortest = (end - begin).argmin(1)
        count = np.take_along_axis(end - begin, shortest[:, None], 1)[:, 0]
        few = anchors[(count[anchors] <= DENSE * n)]
        picked = []
        for i in few.tolist():
            k = shortest[i]
            rows = bucket.lists[self.focus[i, k], begin[i, k]:end[i, k]]
            near = bucket.units[rows[:, None], self.focus[i]]
            picked.append(rows[((near >= low[i]) & (near <= high[i])).all(1)])
        if picked:
            at, rows = np.repeat(few, [len(p) for p in picked]), np.concatenate(picked).astype(int)
            for k in range(0, len(at), 1 << 16):
                a, b = at[k:k + (1 << 16)], rows[k:k + (1 << 16)]
                self._keep(a, np.einsum("ij,ij->i", self.v[a].astype(np.int64), bucket.v[b]), bucket, b)
            self.scored += len(at)
        many = anchors[count[anchors] > DENSE * n]
        if len(many):
            self._score_all(many, bucket)

    def _allowed(self, anchors: np.ndarray, bucket: Bucket, rows: np.ndarray | slice) -> np.ndarray:
        """Rows of the wanted label, other than the anchor itself."""
        other = bucket.ids[rows] != self.ids[anchors]
        return other & ((bucket.labels[rows] == self.labels[anchors]) == self.same)

    def _score_all(self, anchors: np.ndarray, bucket: Bucket) -> None:
        if self.length.max() * bucket.longest < 2 ** 53:  # then every partial sum is exact in double precision
            scores = (self.v[anchors].astype(float) @ bucket.v.T.astype(float)).astype(np.int64)
        else:
            scores = self.v[anchors].astype(np.int64) @ bucket.v.T.astype(np.int64)
        self.scored += scores.size
        scores = np.where(self._allowed(anchors[:, None], bucket, slice(None)), scores, -_NEVER)
        for k in range(len(self.best)):
            hit = (scores >= self.least[anchors, k][:, None]) & (scores <= self.high[anchors, k][:, None])
            new = np.flatnonzero(~self.full[anchors, k])
            if len(new) and scores.shape[1] > self.most:  # only the best of this bucket count
                own = np.where(hit[new], scores[new], -_NEVER)
                hit[new] &= scores[new] >= np.partition(own, -self.most, axis=1)[:, -self.most, None]
            i, rows = np.nonzero(hit)
            self._merge(k, anchors[i], scores[i, rows], bucket.ids[rows])

    def _keep(self, anchors: np.ndarray, scores: np.ndarray, bucket: Bucket, rows: np.ndarray) -> None:
        fine = self._allowed(anchors, bucket, rows)
        for k in range(len(self.best)):
            hit = fine & (scores >= self.least[anchors, k]) & (scores <= self.high[anchors, k])
            self._merge(k, anchors[hit], scores[hit], bucket.ids[rows[hit]])

    def _merge(self, k: int, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(anchors):
            return
        anchors, scores, ids = (np.concatenate(x) for x in zip(self.best[k], (anchors, scores, ids)))
        order = np.lexsort((ids, -scores, anchors))
        anchors, scores, ids = anchors[order], scores[order], ids[order]
        place = np.arange(len(anchors)) - np.searchsorted(anchors, anchors)
        kept = place < self.most
        self.best[k] = anchors[kept], scores[kept], ids[kept]
        last = place == self.most - 1
        self.least[anchors[last], k], self.full[anchors[last], k] = scores[last], True

    def results(self) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*self.best)]
        window = np.repeat(np.arange(len(self.best)), [len(b[0]) for b in self.best])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[columns[0]]), pa.array(window.astype(np.int32)), pa.array(columns[1]), pa.array(columns[2])],
            ["anchor", "window", "score", "id"])


def _searched(same: bool, most: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = block = None
        for batch in batches:
            for i in range(batch.num_rows):
                cell = lambda c: batch.column(c)[i]
                array = lambda c: cell(c).values.to_numpy()
                if (no := cell("block").as_py()) != block:
                    if search:
                        yield search.results()
                    ids, block = array("anchors"), no
                    search = Search(ids, array("anchor_labels"), _matrix(cell("anchor_v"), len(ids)),
                                    _matrix(cell("low"), len(ids)), _matrix(cell("high"), len(ids)), same, most)
                ids = array("id")
                v = _matrix(cell("v"), len(ids))
                search.visit(Bucket(ids, array("label"), v, _units(v, array("length")), cell("lists").values.to_numpy().reshape(v.T.shape),
                                    cell("shortest").as_py(), cell("longest").as_py()))
        if search:
            yield search.results()

    return rows


def best_matches(anchors: DataFrame, rows: DataFrame, same: bool, most: int) -> DataFrame:
    """``anchor, window, score, id, rank``: for each anchor and window of scores the ``most`` best rows.

    ``rows`` has ``id, label, v, length``; ``anchors`` also has arrays ``low`` and ``high`` of
    one length, a window for each place.  ``same`` tells whether rows of the anchor's label
    are searched, or those of all others.  Equal scores are ranked by id.
    """
    keys = ["part", "size"]
    # Rows of one label are all that a search for the same label has to visit.
    part = F.col("label") if same else F.lit(0).cast("bigint")
    buckets = _packed(rows.withColumn("part", part), ["part"], BUCKET)
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in buckets.schema)
    buckets = stage(buckets.mapInArrow(_with_lists, f"{kind}, lists array<smallint>"), "vector-buckets")
    shelves = F.ceil(F.count(F.lit(1)) / SHELF).alias("shelves")
    sizes = stage(buckets.groupBy(*keys).agg(shelves), "bucket-counts")
    blocks = _packed(anchors.withColumn("part", part), ["part"], BLOCK).select(
        *keys, F.col("no").alias("block"), F.col("id").alias("anchors"), F.col("label").alias("anchor_labels"),
        F.col("v").alias("anchor_v"), F.flatten("low").alias("low"), F.flatten("high").alias("high"))
    visits = blocks.join(sizes, keys).withColumn("shelf", F.explode(F.expr("sequence(0, shelves - 1)"))).drop("shelves")
    shelved = buckets.join(sizes, keys).withColumn("shelf", F.pmod(F.xxhash64("no"), "shelves")).drop("shelves", "no")
    # A merge join hands each block all buckets of its shelf in turn, so what one yields narrows the next.
    found = visits.hint("merge").join(shelved, [*keys, "shelf"]).mapInArrow(
        _searched(same, most), "anchor bigint, window int, score bigint, id bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         low: int = LOW, high: int = HIGH) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` tells by ``id`` which rows are
    anchors.  An anchor's positives are the best rows of its label, its negatives the best of
    other labels that score from ``low`` to ``high`` hundredths of the positive's score.
    Rows take no part if an id, a label, a vector or a component is null, if a component
    isn't finite, or if a vector is longer than 2^20.  Of rows that share an id, the first by
    label and vector counts.  Vectors of different sizes don't meet.
    """
    rows = stage(_whole(vectors), "whole-vectors")
    chosen = rows.where(anchors)
    one = lambda x: F.array(F.lit(x).cast("bigint"))
    near = stage(best_matches(chosen.withColumn("low", one(-_NEVER + 1)).withColumn("high", one(_NEVER)), rows, True, positives)
                 .select("anchor", "rank", "score", "id"), "positives")
    of_each = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    # A window is empty where its lower end is above the upper one, as for places without a positive.
    down = lambda x: f"(({x}) - pmod({x}, 100L)) div 100"  # hundredths, rounded down
    ends = lambda x, none: F.expr(f"transform(sequence(1, {positives}), i -> if(i > size(p), {none}L, {x}))")
    windows = of_each.select("id", ends(f"-({down(f'-{low} * p[i - 1].score')})", 1).alias("low"),
                             ends(down(f"{high} * p[i - 1].score"), 0).alias("high"))
    found = best_matches(chosen.join(windows, "id"), rows, False, negatives)
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Negatives for every hundredth vector; every seventh has the label after its own."""
    vectors = read(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(vectors.withColumn("label", label), F.col("id") % 100 == 0)
