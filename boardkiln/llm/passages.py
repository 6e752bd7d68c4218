"""Passages that several documents share, word for word or nearly.

Every run of five words is hashed by several functions.  Where one function has its minimum at
the same place for neighbouring windows of a passage's length, these windows form a compact
window: a node of the Cartesian tree over the hashes that is at least as wide.  Such nodes
are exactly the minima of a sliding window, and are computed that way.  Overlapping compact
windows of two functions gives intervals of windows that share both minima, a signature.  Most signatures
occur in one text only.  So the minima of the first function are counted before, and only
signatures whose minimum occurs twice are written.  Copies of a text are signed once.

Texts with a signature in common are compared with one of them, so a passage in a million
documents makes a million pairs and not their square.  Around the intervals of both texts,
the longest stretches are found of whose runs at least :data:`SIMILARITY` are common, also
where words were inserted or are missing.

The text chosen for a signature may have only a part of a passage, such as a frequent line.
Windows with runs that it lacks get a new signature that includes the least of these runs.
Texts that share it are compared in the same way, until no two texts share one.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.keybits import key_bits, maybe_in
from boardkiln.llm.tables import read, stage

WORDS = 50
SHINGLE = 5
SIMILARITY = 0.8
#: Pairs of hash functions.  Two windows alike enough share both minima of a pair in 0.8² of all cases, and those of
#: at least one of five pairs in more than 99 %.
BANDS = 5

#: Bytes that Spark hands to a Python worker at once, and bytes of text that one step works on.  Hashes, places and minima
#: take some 20 times the text, and an executor has a worker for each core.
BATCH_BYTES = 4 << 20
STEP = 1 << 20
#: Runs that one step compares, of both texts and of the windows that they share; a larger pair makes a step of its own.
RUNS = 1 << 17

_PLACE = np.uint64((1 << 16) - 1)  # low bits of a hash give way to its place, to be read from the minimum
_BAND = np.uint64(7)  # low bits of a signature that tell its pair of functions
_COMPARED = pa.schema([(n, pa.int64()) for n in ("key", "start", "end", "lead", "lead_start", "lead_end", "signature")]
                      + [(n, pa.int32()) for n in ("place", "first", "last")])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span, n = 1, len(values) - width + 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


class _Windows:
    """The windows of a passage's length in a batch of texts, and their minima by any hash function."""

    def __init__(self, texts: pa.Array, width: int):
        found, self.width = w.split(texts), width
        self.hashes, starts = w.shingles(found, SHINGLE)
        n, ends = max(len(self.hashes) - width + 1, 0), np.searchsorted(starts, found.first)
        self.text = np.repeat(np.arange(len(texts)), np.diff(ends))
        self.places = np.arange(len(self.hashes)) - ends[self.text]  # counted from the start of the text
        self.full = self.text[len(self.text) - n:] == self.text[:n]  # the window is in one text

    def minima(self, function: int) -> np.ndarray:
        return _lowest((w.mix(self.hashes ^ np.uint64(function)) & ~_PLACE) | (self.places.astype(np.uint64) & _PLACE), self.width)

    def heads(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last window of every run of equal values; windows that cross texts make runs of their own, left out."""
        new = np.append(True, (values[1:] != values[:-1]) | (np.diff(self.text[:len(values)]) != 0) | (self.full[1:] != self.full[:-1]))
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(new)) - 1
        return head[self.full[head]], last[self.full[head]]


def _minimum_key(low: np.ndarray) -> np.ndarray:
    """40 bits for the run at a minimum, which take less room than 64 when they are shuffled."""
    return (w.mix(low >> np.uint64(16)) >> np.uint64(24)).view(np.int64)


def _minima(width: int) -> Callable:
    """``key``: the minima of the first function of each pair, once for each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in w.steps(b, "text", STEP)):
            windows = _Windows(batch.column("text"), width)
            for band in range(BANDS if len(windows.full) else 0):
                low = windows.minima(2 * band + 1)
                head, _ = windows.heads(low)
                keys = _minimum_key(low[head])
                once = np.unique(w.mix(keys.view(np.uint64)) + windows.text[head].astype(np.uint64), return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(keys[once])], ["key"])

    return rows


def _signatures(width: int, shared: np.ndarray) -> Callable:
    """``key, signature, place, first, last``: the place of one minimum, and the windows that share the signature.

    Windows whose first minimum isn't in the bits ``shared`` are left out.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in w.steps(b, "text", STEP)):
            windows = _Windows(batch.column("text"), width)
            keys = batch.column("key").to_numpy()
            for band in range(BANDS if len(windows.full) else 0):
                low = [windows.minima(2 * band + k + 1) for k in (0, 1)]
                signature = w.mix((low[0] >> np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) + (low[1] >> np.uint64(16)))
                signature = signature & ~_BAND | np.uint64(band)
                head, last = windows.heads(signature)
                known = maybe_in(shared, _minimum_key(low[0][head]))
                head, last = head[known], last[known]
                first = windows.places[head]
                place = first + ((low[0][head] - first.astype(np.uint64)) & _PLACE).astype(np.int64)
                columns = [keys[windows.text[head]], signature[head].view(np.int64), place, first, first + last - head]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:2]]
                                                 + [pa.array(c, pa.int32()) for c in columns[2:]],
                                                 ["key", "signature", "place", "first", "last"])

    return rows


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed runs of five words of each text."""
    for part in (s for b in batches for s in w.steps(b, "text", STEP)):
        found = w.split(part.column("text"))
        hashes, starts = w.shingles(found, SHINGLE)
        ends = np.searchsorted(starts, found.first)
        yield pa.RecordBatch.from_arrays([part.column("key"), pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))], ["key", "runs"])


def _only(bits: np.ndarray, inside: bool, then: Callable | None = None) -> Callable:
    """Applies ``then`` to the rows whose key may be in ``bits``, or to those whose key is surely not."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (b.filter(pa.array(maybe_in(bits, b.column("key").to_numpy()) == inside)) for b in batches)
        return then(some) if then else some

    return rows


def _spread(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``size`` numbers from each ``first`` on, one after the other: which range each is of, and the number."""
    return np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)


class _Side(NamedTuple):
    """One text of each pair: the runs that came along, where those of each pair start, and where its text ends."""

    runs: np.ndarray
    at: np.ndarray
    ends: np.ndarray


def _nearest(mine: np.ndarray, other: np.ndarray, expected: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int) -> np.ndarray:
    """Where each run stands in ``other`` from ``low`` up to ``high``, nearest to the place expected; -1 if it isn't within ``reach``."""
    near = np.clip(expected, low, high - 1)
    if not reach:
        return np.where((near == expected) & (other[near] == mine), expected, -1)
    known = np.sort(other.astype(np.int64) << 32 | np.arange(len(other)))
    sought = mine.astype(np.int64) << 32
    at = np.searchsorted(known, sought | near)
    found, best = np.full(len(mine), -1), np.full(len(mine), reach + 1)
    for k in (np.maximum(at - 1, 0), np.minimum(at, len(known) - 1)):
        place = known[k] - sought
        far = np.abs(place - expected)
        better = (place >= low) & (place < high) & (far < best)
        found[better], best[better] = place[better], far[better]
    return found


def _alike(at: np.ndarray, place: np.ndarray, width: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """The stretches of two texts that are alike enough and not part of a longer one.

    ``at`` and ``place`` tell where common runs stand in the texts.  Each common run adds to a sum and each
    other run between them takes from it, so that it is negative where too few are common.  A
    stretch that is too short takes in the runs next to it, which count as different.
    """
    others = np.append(0, np.cumsum(np.diff(at) - 1 + np.abs(np.diff(place) - 1)))
    before = (1 - similarity) * np.arange(len(at)) - similarity * others
    after = before + 1 - similarity
    highest = np.maximum.accumulate(after[::-1])[::-1]
    last = np.searchsorted(-highest, 1e-9 - before, "right") - 1
    found = []
    for k in np.flatnonzero(np.diff(np.maximum.accumulate(last), prepend=-1)):
        part = place[k:last[k] + 1]
        if len(part) * 2 < width:
            continue
        a, b, c, d = int(at[k]), int(at[last[k]]) + 1, int(part.min()), int(part.max()) + 1
        if after[last[k]] - before[k] + 1e-9 >= similarity * (max(width - b + a, 0) + max(width - d + c, 0)):
            found.append((a, b, c, d))
    return found


def _different(side: _Side, pair: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The different runs from ``a`` to ``b``, sorted, each with the number of its stretch in the upper half."""
    stretch, at = _spread(side.at[pair] + a, b - a)
    runs = np.sort(stretch << 32 | side.runs.view(np.uint32)[at])
    return runs[np.append(True, runs[1:] != runs[:-1])[:len(runs)]]


def _near(parts: np.ndarray, pair: np.ndarray, sets: np.ndarray, gap: np.ndarray, reach: int, mine: _Side, other: _Side,
          width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``start, pair, at, place``: the common runs around each group of windows, and where each group's runs start.

    A group is the windows of one of the ``sets`` that lie at most ``gap`` apart.
    """
    order = np.lexsort((parts[:, 0], sets))
    parts, pair, sets, gap = parts[order], pair[order], sets[order], gap[order]
    ends = np.maximum.accumulate(sets << 32 | parts[:, 1])
    new = np.append(True, (sets[1:] != sets[:-1]) | (parts[1:, 0] > (ends[:-1] & 0xFFFFFFFF) + np.maximum(gap, 3 * width)[1:]))
    head = np.flatnonzero(new)
    pair = pair[head]
    a, c = (np.maximum(np.minimum.reduceat(parts[:, k], head) - width, 0) for k in (0, 3))
    b, d = (np.minimum(np.maximum.reduceat(parts[:, k], head) + 2 * width, np.diff(side.at)[pair]) for k, side in ((1, mine), (4, other)))
    # The part whose place is the last before each run tells where the run is expected.
    group = np.cumsum(new) - 1
    parts = parts[np.lexsort((parts[:, 2], group))]
    of, run = _spread(a, b - a)
    passed = np.cumsum(np.bincount((np.cumsum(b - a) - b)[group] + parts[:, 2], minlength=len(run)))
    shift = (parts[:, 2] - parts[:, 5])[np.maximum(passed - 1, head[of])]
    # The stretches of the other texts follow one another, so that one search serves all.
    _, there = _spread(other.at[pair] + c, d - c)
    high = np.cumsum(d - c)
    low = high - d + c
    place = _nearest(mine.runs[mine.at[pair][of] + run], other.runs[there], run - shift + (low - c)[of], low[of], high[of], reach)
    common = place >= 0
    of = of[common]
    start = np.flatnonzero(np.append(True, of[1:] != of[:-1])[:len(of)])
    return start, pair[of[start]], run[common], place[common] - (low - c)[of]


def _common(mine: _Side, other: _Side, parts: np.ndarray, pair: np.ndarray, longest: np.ndarray, width: int, similarity: float) -> np.ndarray:
    """``pair, start, end, start, end``: passages of the two texts of each pair, in runs, near the windows that share a signature.

    ``parts`` has the columns ``first, last, place`` of both texts.  Windows are taken together
    if they are equally far from their partners, then if nearly so, as words may be inserted
    or missing, and then if an insertion of up to ``longest`` runs can lie between them.  So a passage that is
    common word for word comes out as well where it is part of a longer one that is nearly so.

    If the sets of runs from a group's first common run to its last are alike, this is all.
    """
    shift = parts[:, 2] - parts[:, 5]
    order = np.lexsort((shift, pair))
    parts, pair, shift = parts[order], pair[order], shift[order]
    found, compared, before = [], set(), None
    for gap in (np.zeros(len(pair), np.int64), np.full(len(pair), width), np.maximum(longest, width)[pair]):
        new = np.append(True, (pair[1:] != pair[:-1]) | (np.diff(shift) > gap[1:]))[:len(pair)]
        count = np.bincount(pair[new], minlength=len(longest))
        some = (gap <= width) if before is None or (gap == width).all() else (gap > width) & (count != before)[pair]
        before = count
        if not some.any():
            continue
        start, of, at, place = _near(parts[some], pair[some], np.cumsum(new)[some], gap[some], min(gap.max(), width), mine, other, width)
        if not len(start):
            continue
        size = np.diff(np.append(start, len(at)))
        a, b, c, d = at[start], at[start + size - 1] + 1, np.minimum.reduceat(place, start), np.maximum.reduceat(place, start) + 1
        short = np.maximum(width - b + a, 0) + np.maximum(width - d + c, 0)
        most = np.minimum(b - a, d - c)
        enough = most >= similarity * (most + short)  # else too short, even if all runs are common
        breaks = np.append(0, np.cumsum(np.diff(place) != 1))
        whole = enough & (b - a == size) & (d - c == size) & (size >= width) & (breaks[start + size - 1] == breaks[start])  # equal run for run
        rest = np.flatnonzero(enough & ~whole)
        one, two = _different(mine, of[rest], a[rest], b[rest]), _different(other, of[rest], c[rest], d[rest])
        both = np.sort(np.concatenate([one, two]))
        one, two, both = (np.bincount(x >> 32, minlength=len(rest)) for x in (one, two, both[1:][both[1:] == both[:-1]]))
        whole[rest] = both >= similarity * (one + two - both + short[rest])
        found.append(np.stack([of, a, b, c, d], 1)[whole])
        for i in np.flatnonzero(~whole & (size * 2 >= width)):
            x, y = (v[start[i]:start[i] + size[i]] for v in (at, place))
            if (same := (of[i], x.tobytes(), y.tobytes())) not in compared:
                compared.add(same)
                found += [np.array([[of[i], *z]]) for z in _alike(x, y, width, similarity)]
    pair, a, b, c, d = np.concatenate([np.zeros((0, 5), np.int64), *found]).T
    a, c = (np.minimum(x, np.maximum(side.ends[pair] - width, 0)) for x, side in ((a, mine), (c, other)))
    return np.unique(np.stack([pair, a, np.maximum(b, a + width), c, np.maximum(d, c + width)], 1), axis=0)


def _rest(mine: np.ndarray, other: np.ndarray, parts: np.ndarray, base: np.ndarray, signatures: np.ndarray, width: int) -> list[np.ndarray]:
    """``part, signature, place, first, last`` of the windows that have runs which their partner lacks.

    ``parts`` has the columns ``first, last`` of both sides, and ``base`` tells where each part's text starts in ``mine``.
    The least of these runs makes the new signature, so texts that share the whole window meet
    again, and those that share only what the partner has as well do not.
    """
    part, at = _spread(parts[:, 0], parts[:, 1] - parts[:, 0] + width)
    partner, there = _spread(parts[:, 2], parts[:, 3] - parts[:, 2] + width)
    runs = mine.view(np.uint32)[at]
    sought, known = part << 32 | runs, np.sort(partner << 32 | other.view(np.uint32)[there])
    known = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought
    at -= base[part]
    old = signatures.view(np.uint64)
    hashes = (w.mix(runs ^ old[part]) & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
    low = _lowest(np.where(known, ~np.uint64(0), hashes), width)
    head = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (part[1:len(low)] != part[:len(low) - 1])))
    last = np.append(head[1:], len(low)) - 1
    # Windows that cross parts are left out, and those that the partner has whole.
    ends = (np.cumsum(parts[:, 1] - parts[:, 0] + width) - width)[part[head]]
    good = (head <= ends) & (low[head] != ~np.uint64(0))
    head, last = head[good], np.minimum(last, ends)[good]
    signature = w.mix(old[part[head]] + (low[head] >> np.uint64(16))) & ~_BAND | old[part[head]] & _BAND
    place = at[head] + ((low[head] - at[head].astype(np.uint64)) & _PLACE).astype(np.int64)
    return [part[head], signature.view(np.int64), place, at[head], at[last]]


def _lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values of all lists, and where each list starts and the last one ends."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten(), offsets - offsets[0]


def _steps(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of pairs with at most :data:`RUNS` runs, or one pair."""
    runs, lead_runs, parts = (_lists(batch.column(c))[1] for c in ("runs", "lead_runs", "parts"))
    total, a = runs + lead_runs + parts * width, 0
    while a < len(batch):
        b = max(a + 1, int(np.searchsorted(total, total[a] + RUNS, "right")) - 1)
        yield batch.slice(a, b - a)
        a = b


def _verified(width: int, similarity: float) -> Callable:
    """Passages that are alike enough: where they lie in the text and in the one it is compared with, in words.

    Windows that the other text doesn't have whole come out as rows with a new signature.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in _steps(b, width)):
            keys, leads, start, lead_start, size, lead_size = (
                batch.column(c).to_numpy().astype(np.int64) for c in ("key", "lead", "start", "lead_start", "size", "lead_size"))
            (runs, at), (lead_runs, lead_at), (parts, part_at) = (_lists(batch.column(c)) for c in ("runs", "lead_runs", "parts"))
            runs, lead_runs = runs.to_numpy(), lead_runs.to_numpy()
            signatures, *places = (c.to_numpy() for c in parts.flatten())
            row = np.repeat(np.arange(len(keys)), np.diff(part_at))
            # Places count from the first of the runs that came along.
            parts = np.stack(places, 1).astype(np.int64) - np.repeat(np.stack([start, lead_start], 1)[row], 3, axis=1)
            differ = (keys != leads)[row]
            pair, *found = _common(_Side(runs, at, size - start), _Side(lead_runs, lead_at, lead_size - lead_start), parts[differ], row[differ],
                                   np.minimum(size, lead_size) // 4, width, similarity).T
            a, b, c, d = (x + y[pair] for x, y in zip(found, (start, start + SHINGLE - 1, lead_start, lead_start + SHINGLE - 1)))
            sides = parts[:, [0, 1, 3, 4]] + np.stack([at[row], at[row], lead_at[row], lead_at[row]], 1)
            part, *again = _rest(runs, lead_runs, sides, (at[:-1] - start)[row], signatures, width)
            for names, columns in ((["key", "start", "end", "lead", "lead_start", "lead_end"], [keys[pair], a, b, leads[pair], c, d]),
                                   (["key", "signature", "place", "first", "last"], [keys[row[part]], *again])):
                columns = dict(zip(names, columns))
                n = len(columns["key"])
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                                  for f in _COMPARED], schema=_COMPARED)

    return rows


def _around(side: str, width: int) -> list[Column]:
    """The runs around a pair's windows in one of its texts, where they start, and how many the text has."""
    start = F.greatest(F.array_min(f"parts.{side}first") - width, F.lit(0))
    end = F.array_max(f"parts.{side}last") + 2 * width
    return [F.slice("all_runs", start + 1, end - start).alias(f"{side}runs"), start.alias(f"{side}start"), F.size("all_runs").alias(f"{side}size")]


def _pairs(signatures: DataFrame) -> DataFrame:
    """``key, lead, parts``: each text with the ones chosen for its signatures, and the windows that share them."""
    member = F.struct("key", "place", "first", "last")
    leads = stage(signatures.groupBy("signature").agg(
        F.min_by(member, F.xxhash64("key", F.col("signature").bitwiseAND(int(_BAND)))).alias("lead"), F.min("key").alias("a"), F.max("key").alias("b"),
    ).where("a != b").select("signature", "lead"), "signature-leads")
    part = F.struct("signature", "first", "last", "place", *(F.col(f"lead.{c}").alias(f"lead_{c}") for c in ("first", "last", "place")))
    # The chosen text may have the signature at other places as well, with something else around it.
    return stage(signatures.join(leads, "signature").where("key != lead.key or place != lead.place").groupBy(
        "key", F.col("lead.key").alias("lead")).agg(F.collect_set(part).alias("parts")), "passage-pairs")


@contextmanager
def _batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this context Python workers get at most ``size`` bytes at once, or one row."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def repeated(documents: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``words`` words that another document has as well.

    ``documents`` has ``doc_id, text``; other columns are ignored.  Returns a row for each
    passage of each document: ``doc_id, start, end`` (words, end exclusive), and
    ``first_id, first_start``, where the passage stands in the document that it was
    compared with.  That document has a row of its own that points to itself, so the rows
    with equal ``first_id, first_start`` tell who shares the passage.  A text that several
    rows have is a passage as a whole.  Null and shorter texts have none.
    """
    with _batches(documents.sparkSession, BATCH_BYTES):  # all that runs in Python is staged in here
        return _repeated(documents, words - SHINGLE + 1, similarity)


def _repeated(documents: DataFrame, width: int, similarity: float) -> DataFrame:
    texts = documents.select("doc_id", F.xxhash64("text").alias("key"), "text").where("text is not null")
    ids = texts.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    copies = stage(ids.where("copies > 1").select("key"), "repeated-texts")
    copied = key_bits(copies, copies.count())
    texts_only = texts.select("key", "text")
    once = stage(texts_only.mapInArrow(_only(copied, True), "key bigint, text string").groupBy("key").agg(F.first("text").alias("text")), "texts-once")

    def each(function: Callable, schema: str) -> DataFrame:
        """Applies a function to every different text once."""
        return texts_only.mapInArrow(_only(copied, False, function), schema).union(once.mapInArrow(function, schema))

    minima = stage(each(_minima(width), "key bigint").groupBy("key").count().where("count > 1").select("key"), "shared-minima")
    signatures = stage(each(_signatures(width, key_bits(minima, minima.count())), "key bigint, signature bigint, place int, first int, last int"),
                       "signatures")
    pairs = _pairs(signatures)

    wanted = pairs.select("key").union(pairs.select(F.col("lead").alias("key"))).union(copies)
    runs = stage(each(_only(key_bits(wanted, wanted.count()), True, _runs), "key bigint, runs array<int>"), "passage-runs")
    all_runs, found = runs.withColumnRenamed("runs", "all_runs"), None
    while found is None or not pairs.isEmpty():
        # The few texts of later rounds are a small table, so the runs of the others aren't moved.
        mine, leads = (all_runs.join(stage(pairs.select(F.col(side).alias("key")).distinct(), "passage-keys"), "key", "left_semi")
                       .withColumnRenamed("key", side) for side in ("key", "lead"))
        near = pairs.join(mine, "key").select("key", "lead", "parts", *_around("", width))
        near = near.join(leads, "lead").select("key", "lead", "parts", "runs", "start", "size", *_around("lead_", width))
        compared = stage(near.mapInArrow(
            _verified(width, similarity), ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'bigint'}" for f in _COMPARED)), "passages")
        passages = compared.where("signature is null").select("key", "start", "end", "lead", "lead_start", "lead_end")
        found = found.union(passages) if found else passages
        pairs = _pairs(compared.where("signature is not null").select("key", "signature", "place", "first", "last"))

    size = (F.size("runs") + SHINGLE - 1).cast("bigint")
    whole = runs.where(F.size("runs") >= width).join(copies, "key").select(
        "key", F.lit(0).cast("bigint").alias("start"), size.alias("end"), F.col("key").alias("lead"), F.lit(0).cast("bigint").alias("lead_start"))
    spans = found.select("key", "start", "end", "lead", "lead_start").union(
        found.select("lead", "lead_start", "lead_end", "lead", "lead_start")).union(whole).distinct()
    first = stage(ids.join(spans.select(F.col("lead").alias("key")).distinct(), "key", "left_semi").select(
        F.col("key").alias("lead"), "first_id"), "passage-documents")
    spans = stage(spans.join(first, "lead"), "passage-spans")
    return texts.select("doc_id", "key").join(spans, "key").select(
        "doc_id", "start", "end", "first_id", F.col("lead_start").alias("first_start"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages of 50 words or more that documents share."""
    return repeated(read(spark, root, "documents"))
