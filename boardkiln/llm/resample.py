"""Drawing the documents that look most like a target collection.

A document is described by hashed counts of its words and pairs of words.  Each hash bucket
gains as much as it is more frequent in the target than in the corpus, on a logarithmic
scale, and a document's weight is the mean gain of its features.  Random noise, fixed by the
document's id, is added to the weights, so that taking the highest scores draws without
replacement in proportion to the likelihood ratio.

The lowest score drawn is found exactly without sorting the corpus: every batch of rows
tells its median, the median of these, weighted by the rows behind each, splits what remains,
and a fixed share falls on the side that cannot hold the cutoff.  Only the documents drawn
are sorted.
"""
from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.tables import read, stage

BUCKETS = 10_000
#: Gains are kept as whole thousandths.
SCALE = 1000
#: Documents with fewer words are never drawn; of the others, this many in a hundred are.
LEAST_WORDS, PERCENT = 20, 25
#: Sets one draw apart from the next.
SEED = 7
#: Longer words are hashed one by one.
LONG = 64

_CRC = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_CRC ^= _CRC[0]


def _crc(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]`` behind bytes whose CRC-32 is ``before``; all advance together, longest first."""
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes, crc = starts[order], (ends - starts)[order], ~before[order]
    long = int(np.searchsorted(-sizes, -LONG, "left"))
    for k in range(int(sizes[long]) if long < len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -k, "left"))  # those longer than k
        part = crc[long:n]
        crc[long:n] = _CRC[(part ^ data[starts[long:n] + k]) & 255] ^ (part >> 8)
    crc = ~crc
    for i in range(long):
        crc[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(crc[i]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, text, bucket``: the words of each text, and every word and pair of neighbours with its text and bucket."""
    found = w.split(texts)
    folded, count = w.WORD[found.data], np.diff(found.first)
    text = np.repeat(np.arange(len(texts)), count)
    one = _crc(folded, found.starts, found.ends, np.zeros(len(text), np.uint32))
    next_to = np.flatnonzero(text[1:] == text[:-1])
    space = ~one[next_to]
    space = ~(_CRC[(space ^ 0x20) & 255] ^ (space >> 8))
    two = _crc(folded, found.starts[next_to + 1], found.ends[next_to + 1], space)
    return count, np.concatenate([text, text[next_to]]), np.concatenate([one, two]) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in w.pieces(batch.column(0)):
                total += np.bincount(features(part)[2], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Of each bucket the logarithm of its share in the target over that in the corpus, both smoothed by one."""
    total, aimed = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (total + BUCKETS) / ((s + 1) * (aimed + BUCKETS))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _weights(gain: np.ndarray) -> Callable:
    @F.arrow_udf("struct<words:bigint,features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros((3, 0), np.int64)]
        for part in w.pieces(texts):
            words, text, bucket = features(part)
            n, total = np.bincount(text, minlength=len(part)), np.zeros(len(part), np.int64)
            np.add.at(total, text, gain[bucket])
            out.append(np.stack([words, n, total // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out, 1)], ["words", "features", "weight"])

    return weigh


class Key(NamedTuple):
    """A row's place in the order of drawing: higher scores first, then smaller ids, then earlier rows."""

    low: int  # the score with its sign turned
    id: int
    row: int

    def beyond(self, sign: str = ">") -> str:
        """The condition for rows behind this one, or before it with ``<``."""
        return (f"low {sign} {self.low}L or low = {self.low}L and "
                f"(id {sign} {self.id}L or id = {self.id}L and row {sign} {self.row}L)")


def _medians(pivot: Key | None) -> Callable:
    """Of the rows before and behind ``pivot`` their number, and the weighted median of their batches' medians."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[tuple[Key, int]]] = {False: [], True: []}
        for batch in batches:
            low, ids, row = (c.to_numpy() for c in batch.columns)
            behind, same = np.ones(len(low), bool), np.zeros(len(low), bool)
            if pivot:
                same = (low == pivot.low) & (ids == pivot.id)
                behind = (low > pivot.low) | (low == pivot.low) & (ids > pivot.id) | same & (row > pivot.row)
                same &= row == pivot.row
            for side in (False, True):
                own = np.flatnonzero((behind == side) & ~same)
                if len(own):
                    at = own[np.lexsort((row[own], ids[own], low[own]))[len(own) // 2]]
                    found[side].append((Key(int(low[at]), int(ids[at]), int(row[at])), len(own)))
        out = [{"behind": side, **weighted_median(x)._asdict(), "n": sum(n for _, n in x)} for side, x in found.items() if x]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("behind", pa.bool_()), *((c, pa.int64()) for c in ("low", "id", "row", "n"))]))

    return rows


def weighted_median(keys: list[tuple[Key, int]]) -> Key:
    """The first key that has half of all weight up to it."""
    half, total = sum(n for _, n in keys) / 2, 0
    for key, n in sorted(keys):
        total += n
        if total >= half:
            break
    return key


def cutoff(keys: DataFrame, place: int) -> Key:
    """The key at ``place``, from 1, among the distinct rows ``low, id, row``.

    Only one row for each task and side reaches the driver.  A quarter or more of a batch's
    rows lie on either side of each pivot, less where batches differ much, so the rounds grow
    with the logarithm of the rows.  What remains is written anew whenever seven eighths are
    gone; so all rounds together read a small multiple of the rows.
    """
    pivot, written = None, 0
    while True:
        sides = keys.mapInArrow(_medians(pivot), "behind boolean, low bigint, id bigint, row bigint, n bigint").collect()
        before = sum(r.n for r in sides if not r.behind)
        if pivot and place == before + 1:
            return pivot
        behind = place > before
        if pivot:
            keys = keys.where(pivot.beyond(">" if behind else "<"))
            place -= before + 1 if behind else 0
        left = [(Key(r.low, r.id, r.row), r.n) for r in sides if r.behind == behind]
        pivot, size = weighted_median(left), sum(n for _, n in left)
        if size * 8 < written:
            keys = stage(keys, "cutoff-candidates")
        if not written or size * 8 < written:
            written = size


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with a column ``rank`` from 1, by its order; no task numbers more than its own part."""
    placed = stage(drawn.orderBy("low", "id", "row").withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    part = F.shiftright("place", 33)  # the task that wrote the row; the lower bits count within it
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [r.n for r in sizes]).tolist()
    starts = drawn.sparkSession.createDataFrame([(r.part, n) for r, n in zip(sizes, before)], "part bigint, before bigint")
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn(
        "rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``documents``.

    ``doc_id`` is a whole number; ``target`` has ``text``; other columns are ignored.  ``rank``
    counts from 1 by falling score and is null for documents that aren't drawn.  Null and
    empty texts have no features and a weight of 0.  Rows with a null id come last among equal
    scores, and rows that share an id are drawn each on its own.
    """
    gain = gains(bucket_counts(documents), bucket_counts(target))
    share = (F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), "doc_id"), 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    scored = stage(documents.select("doc_id", _weights(gain)("text").alias("w"), F.monotonically_increasing_id().alias("row")).select(
        "doc_id", "w.*", "row", (F.col("w.weight") + F.floor(-SCALE * F.log(-F.log(share)))).alias("score")), "document-scores")
    keyed = scored.withColumn("low", -F.col("score")).withColumn("id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)))
    able = keyed.where(F.col("words") >= LEAST_WORDS)
    columns = ["doc_id", F.col("words").alias("n_words"), F.col("features").alias("n_features"), "weight", "score"]
    number = able.count() * percent // 100
    if not number:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = cutoff(able.select("low", "id", "row"), number)
    others = keyed.where((F.col("words") < LEAST_WORDS) | F.expr(last.beyond()))
    drawn = _ranked(able.where(~F.expr(last.beyond())))
    return drawn.select(*columns, "rank").union(others.select(*columns, F.lit(None).cast("bigint")))


def draw(documents: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The ids of the documents drawn, best first by ``rank``."""
    return resample(documents, target, percent, seed).where("rank is not null").select("doc_id", "rank")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document how much it looks like the benchmark's texts, and its rank if it is drawn."""
    found = resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
