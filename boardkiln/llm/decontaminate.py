"""Benchmark passages in documents: an exact set-containment join with prefix filtering.

An item is cut into windows of ``window`` consecutive words.  A document can only contain
a window if it contains each of the window's shingles, so one necessary shingle, the one
that is rarest in the corpus, is enough to find every candidate.  The place of that
shingle in the window says where the window would have to begin and how many words the
document needs on both sides; what remains is compared word by word.

One pass over the documents looks each shingle up in a bit table of fixed size and keeps
the few that may belong to an item, together with the words around them.  Corpus counts,
prefix choice and comparison all work on those.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.keybits import key_bits, maybe_in
from boardkiln.llm.tables import read, stage

WINDOW = 10
SHINGLE = 5
_MARKS = "key bigint, place int, words array<string>"


def _lower(text: str) -> str:
    return text.encode().lower().decode()  # of bytes, lower() changes A-Z only


def _item_windows(window: int, shingle: int) -> Callable:
    """Every shingle of every window: its hash, its place in the window, and the window's words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in w.steps(b, "text")):
            found = w.split(batch.column("text"))
            lengths = np.diff(found.first)
            out: list[tuple] = []
            for size in {min(n, window) for n in lengths.tolist() if n}:
                short = min(size, shingle)
                hashes, starts = w.shingles(found, short)
                at = dict(zip(starts.tolist(), hashes.view(np.int64).tolist()))
                for i in np.flatnonzero(np.minimum(lengths, window) == size).tolist():
                    item = batch.column("item_id")[i].as_py()
                    for a in range(found.first[i], found.first[i + 1] - size + 1):
                        text = [_lower(found.text(k, k + 1)) for k in range(a, a + size)]
                        out += [(item, short, at[a + p], p, text) for p in range(size - short + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, _types(batch.column("item_id").type))],
                ["item_id", "n", "key", "place", "words"])

    def _types(item: pa.DataType) -> list[pa.DataType]:
        return [item, pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.string())]

    return rows


def _document_marks(bits: np.ndarray, sizes: list[int], window: int) -> Callable:
    """For each document its number of words, and the shingles that may be an item's with the words around."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in w.steps(b, "text")):
            found = w.split(batch.column("text"))
            marks: list[list | None] = [None] * batch.num_rows
            for size in sizes:
                hashes, starts = w.shingles(found, size)
                hit = np.flatnonzero(maybe_in(bits, hashes))
                texts = np.searchsorted(found.first, starts[hit], "right") - 1
                for i, a, key in zip(texts.tolist(), starts[hit].tolist(), hashes[hit].view(np.int64).tolist()):
                    low = max(int(found.first[i]), a + size - window)
                    high = min(int(found.first[i + 1]), a + window)
                    near = [_lower(found.text(k, k + 1)) for k in range(low, high)]
                    marks[i] = marks[i] or []
                    marks[i].append({"key": key, "at": a - int(found.first[i]), "before": a - low, "near": near})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.first), pa.int64()), pa.array(marks, _mark_type())],
                ["doc_id", "n_words", "marks"])

    return rows


def _mark_type() -> pa.DataType:
    return pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int64()), ("before", pa.int32()),
                               ("near", pa.list_(pa.string()))]))


def find_items(documents: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Which item windows each document contains.

    ``documents`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns are
    ignored.  Returns a row for every row of ``documents``: ``doc_id, n_words, n_hit``
    (words inside any occurrence of a window) and ``item_ids`` (sorted strings, without
    repeats and nulls).  Null and empty texts have no words; an item without words is
    found nowhere; an item with fewer than ``window`` words is one window.  Rows that
    share a ``doc_id`` are judged each by its own text.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    shingles = stage(items.select("item_id", "text").mapInArrow(
        _item_windows(window, shingle), f"item_id {kind}, n int, key bigint, place int, words array<string>"),
        "item-shingles")
    sizes = sorted(r.n for r in shingles.select("n").distinct().collect())  # no more than `shingle` values
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = stage(documents.select("doc_id", "text").mapInArrow(
        _document_marks(key_bits(shingles), sizes, window),
        f"doc_id {kind}, n_words bigint, marks array<struct<key:bigint,at:bigint,before:int,near:array<string>>>",
    ).withColumn("row", F.monotonically_increasing_id()), "document-shingles")
    marks = texts.select("row", F.explode("marks").alias("m")).select("row", "m.*")

    # The necessary shingle of a window: the one with the fewest occurrences in the corpus.
    # One that never occurs rules its window out, and so drops out of the join.
    counts = marks.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    rarest = F.min_by(F.struct("key", "place"), F.struct(F.coalesce("count", F.lit(0)), "place"))
    prefixes = stage(shingles.join(counts, "key", "left").groupBy("item_id", "words").agg(rarest.alias("p"))
                     .select("item_id", "words", "p.*"), "item-prefixes")
    from_word = F.col("before") - F.col("place")
    size = F.size("words")
    same = F.when((from_word >= 0) & (from_word + size <= F.size("near")), F.slice("near", from_word + 1, size))
    hits = marks.join(prefixes, "key").where(same == F.col("words"))
    start = F.col("at") - F.col("place")
    found = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct(start.alias("a"), (start + size).alias("b")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.expr("""aggregate(spans, struct(0L as n, 0L as upto), (s, x) -> struct(
        s.n + greatest(x.b - greatest(x.a, s.upto), 0L) as n, greatest(s.upto, x.b) as upto), s -> s.n)""")
    return texts.drop("marks").join(found.select("row", covered.alias("n_hit"), "item_ids"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark windows, and a digest of the items they come from."""
    found = find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_items(documents: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    key = F.xxhash64("text")  # a text decides alone, whatever ids its rows have
    found = find_items(documents.select(key.alias("doc_id"), "text"), items, window, shingle)
    return documents.join(stage(found.where("n_hit > 0").select(F.col("doc_id").alias("_text")).distinct(), "leaks"),
                          key == F.col("_text"), "left_anti")
