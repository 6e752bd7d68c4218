"""Near-duplicate documents by SimHash, compared exactly tile by tile.

Documents with the same fingerprint are one candidate.  Candidates are sorted into tiles by
the number of set bits in each quarter of the fingerprint.  Every bit in which two
fingerprints differ changes one of these counts by one, so two tiles whose counts differ by
more than the radius in all cannot hold a pair, and are skipped.  The tiles that remain are
compared whole with an exclusive-or and a bit count: nothing is missed or estimated.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm.components import components, forest
from boardkiln.llm.tables import read, stage

SHINGLE = 3
RADIUS = 3
#: Parts of a fingerprint whose bits are counted for its tile.
PARTS = 4
#: Fingerprints in a block; a larger tile is cut into several.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit majority vote of the shingles' hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: lower() changes A-Z only, split() is by ASCII space
    if not words:
        return 0
    ends = np.cumsum([len(x) + 1 for x in words])
    n = max(1, len(words) - shingle + 1)
    text, last = b" ".join(words), (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_digest
    votes = np.zeros(64, np.int64)
    first = [0, *ends[:n - 1].tolist()]
    for k in range(0, n, 1 << 14):
        hashes = b"".join([digest(text[a:b], 42) for a, b in zip(first[k:k + (1 << 14)], last[k:k + (1 << 14)])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def _fingerprints(shingle: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "mark"])

    return rows


def _near(radius: int) -> Callable:
    """Links between two blocks of fingerprints, reduced to as few as connect the same ones."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for a, b in zip(batch.column("marks"), batch.column("others")):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= radius)
                a, b = a[i], b[j]
                if (a != b).any():
                    x, y = forest(a, b)
                    left.append(x)
                    right.append(y)
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])

    return rows


def near_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints ``mark`` (distinct) at most ``radius`` bits apart."""
    width, base = 64 // PARTS, 64 // PARTS + 1
    tile = sum(F.bit_count(F.expr(f"shiftrightunsigned(mark, {k * width}) & {(1 << width) - 1}")) * base ** k
               for k in range(PARTS)).cast("int")
    tiles = marks.select("mark", tile.alias("tile"))
    # No more than base ** PARTS (83,521) rows, whatever the number of documents.
    sizes = stage(tiles.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "tile-sizes")
    blocks = stage(
        tiles.join(F.broadcast(sizes), "tile").groupBy("tile", F.pmod(F.xxhash64("mark"), "blocks").alias("block"))
        .agg(F.collect_list("mark").alias("marks")), "fingerprint-blocks")
    # Steps to the tiles within reach; of each pair of opposite steps, one is enough.
    steps = {sum(d * base ** k for k, d in enumerate(s)) for s in product(range(-radius, radius + 1), repeat=PARTS)
             if s >= (0,) * PARTS and sum(map(abs, s)) <= radius}
    other = blocks.select(F.col("tile").alias("to"), F.col("block").alias("other"), F.col("marks").alias("others"))
    visits = blocks.withColumn("to", F.explode(F.array(*[F.col("tile") + F.lit(s) for s in sorted(steps)]))).join(
        F.broadcast(sizes.select(F.col("tile").alias("to"))), "to")
    pairs = visits.join(other, "to").where((F.col("tile") != F.col("to")) | (F.col("block") <= F.col("other")))
    return pairs.select("marks", "others").mapInArrow(_near(radius), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    ``documents`` has ``doc_id, text``; other columns are ignored.  Returns a row for every
    row: ``doc_id, mark`` (the fingerprint as a signed number) and ``component_id``, the
    smallest ``doc_id`` in the group (null if none of its rows has one).  Null texts and
    texts without words have fingerprint 0 and are linked like any other.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    docs = stage(documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle), f"doc_id {kind}, mark bigint"),
                 "fingerprints")
    marks = stage(docs.groupBy("mark").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = stage(components(near_links(marks, radius)), "fingerprint-groups").withColumnRenamed("node", "mark")
    named = marks.join(groups, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = stage(named.select("mark", "component").join(stage(least, "group-ids"), "component")
                .select("mark", "component_id"), "fingerprint-ids")
    return docs.join(ids, "mark").select("doc_id", "mark", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal, and the smallest document of its group."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Of rows that repeat that ``doc_id``, one stays.  A group none of whose rows has a
    ``doc_id`` keeps one row as well.
    """
    # Fields of a struct compare equal where both are null, and sort after the rest by the first field.
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    found = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle, radius)
    keep = stage(found.select(F.col("component_id").alias("_row")).distinct(), "kept-documents")
    return documents.withColumn("_row", key).join(keep, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
