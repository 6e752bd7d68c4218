"""SentencePiece encoding and decoding with a lattice of pieces built by joins.

A text can be cut wherever no piece spans the place, such as before spaces and between letters
and punctuation.  Each part, called a word here, is encoded on its own.  Words are
strung together to units of some hundred characters, with a character between them that no piece holds.  Every substring of a word up to the
length of the longest piece is looked up with an equi-join; the pieces found are the edges
of the lattice, and a fold over the edges of a unit decides where it is cut:

* ``merges``, for models of the byte-pair type: edges are taken by rank, and one is merged
  if it spans exactly two of the parts that stand.  This gives the same ids as the
  SentencePiece library; the path with the best sum of scores would not.
* ``viterbi``, for unigram models: the path with the best sum of scores.

The most frequent words of the corpus are encoded once and shared with all tasks.  All
other words are encoded with their document; both ways go through the same lattice.
"""
from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.tables import read, stage

#: Words that are shared with all tasks; the table takes about 60 bytes for each.
FREQUENT = 400_000
#: Documents that these words are chosen from.
FREQUENT_TEXTS = 50_000
#: Bytes of a shared word at most, with the spaces before it.  Texts without spaces can be single words of any length.
SHARED = 48
MARK = "▁"  # stands for a space in the pieces
BREAK = "\x01"  # stands between the words of a unit; no piece holds it
#: Characters of a unit, unless a word is longer and pieces span all places in it; also how far one row of the lattice reaches.
UNIT = 256
#: Bytes of texts that Spark hands to a Python worker at a time, unless a single text is longer.
BATCH_BYTES = 4 << 20


class Vocabulary(NamedTuple):
    """The pieces by id (spaces as in texts), their scores, the id of each byte, and of the unknown piece."""

    pieces: list[str | None]
    scores: list[float]
    bytes: list[int]
    unknown: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        known = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        return cls([None if special(i) else model.id_to_piece(i).replace(MARK, " ") for i in ids],
                   [model.get_score(i) for i in ids],
                   [known.get(f"<0x{b:02X}>", model.unk_id()) for b in range(256)], model.unk_id())

    def longest(self) -> int:
        return max(len(p) for p in self.pieces if p)


def _edges(units: DataFrame, keys: list[str], vocabulary: Vocabulary) -> DataFrame:
    """Of each unit the pieces of two characters or more: where they start, their length, score and rank by score."""
    spark, longest = units.sparkSession, vocabulary.longest()
    ranks = {s: r for r, s in enumerate(sorted(set(vocabulary.scores), reverse=True))}
    table = spark.createDataFrame([(p, float(s), ranks[s]) for p, s in zip(vocabulary.pieces, vocabulary.scores) if p],
                                  "piece string, score double, rank bigint").withColumn("hash", F.xxhash64("piece"))
    n = F.length("unit")
    # For an inner explode or a key that may be null Spark adds a filter that works out the whole
    # expression once more.  So the outer form is used, and the join drops what holds no piece.
    parts = units.select(*keys, F.explode_outer(F.sequence(F.lit(0), n - 1, F.lit(UNIT))).alias("from"), "unit").select(
        *keys, "from", F.expr(f"substring(unit, from + 1, {UNIT + longest - 1})").alias("part"))
    starts = parts.select(*keys, "from", "part", F.explode_outer(F.expr(f"sequence(1, least({UNIT}, length(part)))")).alias("a"))
    # A piece ends before the next space, other than those it begins with.
    near = starts.select(*keys, (F.col("from") + F.col("a") - 1).alias("start"), F.expr(f"substring(part, a, {longest})").alias("near"))
    near = near.withColumn("near", F.substring_index("near", BREAK, 1))
    spaces = F.length("near") - F.length(F.ltrim("near"))
    stop = F.expr("locate(' ', near, spaces + 1)")
    size = F.when(stop > 0, stop - 1).otherwise(F.length("near"))
    spans = near.withColumn("spaces", F.when(F.startswith("near", F.lit(" ")), spaces).otherwise(0)).withColumn("size", size)
    spans = spans.select(*keys, "start", "near", F.explode_outer(F.expr("if(size > 1, sequence(2, size), null)")).alias("size")).select(
        *keys, "start", "size", "near", F.xxhash64(F.expr("substring(near, 1, size)")).alias("hash"))
    # The vocabulary is a fixed file of some ten thousand pieces, whatever the corpus.
    # A single number is looked up much faster than strings; the pieces found are then compared.  The
    # lengths are subtracted, since Spark would make an equation of the two a second key.
    found = spans.join(F.broadcast(table), "hash").where(F.startswith("near", "piece") & (F.col("size") - F.length("piece") == 0))
    return found.drop("hash", "near")


def _merged(edges: str) -> str:
    """A byte 1 or 0 for each place of the unit: whether a piece begins or ends there after all merges.

    An edge is a number made of its rank, start and length, so that they sort by rank.
    """
    return f"""aggregate({edges}, cast(repeat('1', length(unit) + 1) as binary), (cuts, e) ->
        if(cast(substring(cuts, cast(shiftright(e, 6) & 4294967295 as int) + 1, cast(e & 63 as int) + 1) as string)
               rlike '^10*10*1$',
           overlay(cuts placing cast(repeat('0', cast(e & 63 as int) - 1) as binary)
                   from cast(shiftright(e, 6) & 4294967295 as int) + 2), cuts))"""


def _viterbi(edges: str) -> str:
    """The same for the path with the best sum of scores; ``edges`` are sorted by their end."""
    best = f"""aggregate({edges}, array(named_struct('total', 0D, 'a', 0)), (best, e) ->
        if(size(best) <= e.b,
           concat(best, array(named_struct('total', best[e.a].total + e.score, 'a', e.a))),
           if(best[e.b].total < best[e.a].total + e.score,
              concat(slice(best, 1, e.b), array(named_struct('total', best[e.a].total + e.score, 'a', e.a))), best)))"""
    back = """aggregate(sequence(1, length(unit)), named_struct('at', length(unit), 'cuts', '1'), (s, i) ->
        if(s.at > 0, named_struct('at', best[s.at].a, 'cuts', concat('1', repeat('0', s.at - best[s.at].a - 1), s.cuts)), s),
        s -> cast(s.cuts as binary))"""
    return f"transform(array({best}), best -> {back})[0]"


def cut_units(units: DataFrame, keys: list[str], vocabulary: Vocabulary, path: str = "merges") -> DataFrame:
    """``keys, unit, cuts`` for every row of ``keys, unit``; ``keys`` tell rows apart."""
    edges = _edges(units, keys, vocabulary)
    if path == "merges":
        edge = F.shiftleft("rank", 38) + F.shiftleft(F.col("start").cast("bigint"), 6) + F.col("size")
        found = edges.groupBy(*keys).agg(F.array_sort(F.collect_list(edge)).alias("e"))
        cuts = F.expr(_merged("coalesce(e, cast(array() as array<bigint>))"))
    else:
        letters = units.select(*keys, F.posexplode(F.split("unit", "")).alias("start", "piece"))
        table = units.sparkSession.createDataFrame(
            [(p, float(s)) for p, s in zip(vocabulary.pieces, vocabulary.scores) if p and len(p) == 1], "piece string, score double")
        # As in the library, an unknown character costs more than any piece.
        single = letters.join(F.broadcast(table), "piece", "left").select(
            *keys, "start", F.lit(1).alias("size"), F.coalesce("score", F.lit(min(vocabulary.scores) - 10)).alias("score"))
        every = edges.select(*keys, "start", "size", "score").union(single)
        edge = F.struct((F.col("start") + F.col("size")).alias("b"), F.col("start").alias("a"), "score")
        found = every.groupBy(*keys).agg(F.array_sort(F.collect_list(edge)).alias("e"))
        cuts = F.expr(_viterbi("e"))
    return units.join(found, keys, "left").select(*keys, "unit", cuts.alias("cuts"))


# -- words of a batch of texts ------------------------------------------------------------

def _bonds(vocabulary: Vocabulary) -> np.ndarray:
    """For each two bytes whether they stand side by side in a piece or a character, at 256 times the first plus the second."""
    bonds = np.zeros((256, 256), bool)
    bonds[:, 0x80:0xC0] = True
    for piece in filter(None, vocabulary.pieces):
        letters = np.frombuffer(piece.encode(), np.uint8)
        bonds[letters[:-1], letters[1:]] = True
    return bonds.ravel()


def _words(texts: pa.Array, bonds: np.ndarray) -> w.Words:
    """The words of ``" " + text``; an empty text has none."""
    texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = w.text_bytes(texts)
    starts = _word_starts(data, offsets, bonds)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return w.Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, w.hashes(data + np.uint8(1), starts, ends))


def _word_starts(data: np.ndarray, offsets: np.ndarray, bonds: np.ndarray) -> np.ndarray:
    starts = np.zeros(len(data), bool)
    starts[1:] = ~bonds[data[:-1].astype(np.uint16) << 8 | data[1:]]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def _strings(letters: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """One string up to each of ``ends`` but the first, which is 0."""
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters))


class Lookup(NamedTuple):
    """Ids of words by the words' 64-bit hashes, sorted."""

    keys: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, first: np.ndarray, ids: np.ndarray) -> Lookup:
        keys, at = np.unique(keys, return_index=True)
        sizes = np.diff(first)[at]
        return cls(keys, np.concatenate([[0], np.cumsum(sizes)]), ids[_runs(first[at], sizes)])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        return np.where(self.keys[at] == hashes, at, -1) if len(self.keys) else np.full(len(hashes), -1)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` numbers, then the same for the others."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _ids(units: pa.Array, cuts: pa.Array, pieces: Lookup, vocabulary: Vocabulary, bonds: np.ndarray) -> Lookup:
    """The ids of all words of the units, which are cut into pieces at ``cuts``."""
    data, offsets = w.text_bytes(units)
    marks, places = w.text_bytes(cuts.cast(pa.string()))
    begins = np.delete(marks, places[1:] - 1) == 0x31  # for each character; the end of a unit has a mark, too
    starts = np.flatnonzero((data & 0xC0) != 0x80)[begins]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    at = pieces.find(w.hashes(data + np.uint8(1), starts, ends))
    # A character that is no piece has an id for each of its bytes, or a single one where the model has none for bytes.
    bytewise = vocabulary.bytes[0] != vocabulary.unknown
    sizes = np.where(at >= 0, 1, ends - starts if bytewise else 1)
    ids = np.repeat(np.where(at >= 0, pieces.ids[at], vocabulary.unknown), sizes).astype(np.int32)
    if bytewise:
        other = np.repeat(at < 0, sizes)
        ids[other] = np.array(vocabulary.bytes, np.int32)[data[_runs(starts[at < 0], sizes[at < 0])]]
    words = _word_starts(data, offsets, bonds)
    first = np.append(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, words)], len(ids))
    return Lookup.of(w.hashes(data + np.uint8(1), words, np.append(words[1:], len(data))[:len(words)]), first, ids)


def _neighbours(vocabulary: Vocabulary) -> np.ndarray:
    """All pairs of characters that stand side by side in a piece, as sorted numbers."""
    return np.unique(_side_by_side("\n\n".join(p for p in vocabulary.pieces if p)))


def _side_by_side(text: str) -> np.ndarray:
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters[:-1] << 32 | letters[1:]


def open_places(word: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Bytes of a long word before which it can be cut, about a unit apart, since no piece spans the place."""
    pairs = _side_by_side(word.tobytes().decode("utf-8"))
    free, chosen, at = np.flatnonzero(~np.isin(pairs, neighbours)) + 1, [], 0
    while (k := int(np.searchsorted(free, at + UNIT))) < len(free):
        at = int(free[k])
        chosen.append(at)
    return np.flatnonzero((word & 0xC0) != 0x80)[np.array(chosen, int)]


def _counted(bonds: np.ndarray) -> Callable:
    """``word, n``: how often each word of up to :data:`SHARED` bytes stands in a stretch of the texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in w.steps(b, "text")):
            found = _words(batch.column("text"), bonds)
            _, at, n = np.unique(found.hashes, return_index=True, return_counts=True)
            sizes = found.ends[at] - found.starts[at]
            at, n, sizes = at[sizes <= SHARED], n[sizes <= SHARED], sizes[sizes <= SHARED]
            words = _strings(found.data[_runs(found.starts[at], sizes)], np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.RecordBatch.from_arrays([words, pa.array(n, pa.int64())], ["word", "n"])

    return rows


def frequent_words(documents: DataFrame, vocabulary: Vocabulary, most: int = FREQUENT, texts: int = FREQUENT_TEXTS) -> DataFrame:
    """The ``most`` most frequent words of up to :data:`SHARED` bytes in about ``texts`` documents, less those tied with the first one left out.

    Which words are shared changes the work, not the ids, so a part of the documents is enough to choose them.
    """
    part = documents.where("text != ''").select("text")
    share = texts / max(part.count(), 1)
    chosen = part if share >= 1 else part.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = chosen.mapInArrow(_counted(_bonds(vocabulary)), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stage(counts.where("n > 1"), "word-counts")
    least, total = 2, 0  # how many words share a count: few rows, since large counts are rare
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        total += row.words
        if total > most:
            least = row.n + 1
            break
    return counts.where(F.col("n") >= least).select("word")


def encode(documents: DataFrame, vocabulary: Vocabulary, most: int = FREQUENT, path: str = "merges") -> DataFrame:
    """``documents`` with a column ``ids``, the pieces of ``text``; null and empty texts have none.

    A text that holds the mark for spaces itself is encoded as if it held spaces.
    """
    # A Python worker holds several copies of a batch of texts with their units.
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    known_pieces = [i for i, p in enumerate(vocabulary.pieces) if p]
    data, offsets = w.text_bytes(pa.array([vocabulary.pieces[i] for i in known_pieces]))
    pieces = Lookup.of(w.hashes(data + np.uint8(1), offsets[:-1], offsets[1:]), np.arange(len(known_pieces) + 1),
                       np.array(known_pieces, np.int32))
    bonds = _bonds(vocabulary)
    # Each unit becomes thousands of rows, so partitions aren't to be merged because the units are small.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(most // 25 + 1)).alias("bucket")
    frequent = frequent_words(documents, vocabulary, most).groupBy(bucket).agg(F.concat_ws(BREAK, F.collect_list("word")).alias("unit"))
    frequent = cut_units(stage(frequent, "frequent-words").repartition(tasks, "bucket"), ["bucket"], vocabulary, path).select("unit", "cuts").toArrow()
    units, cuts = (pa.concat_arrays(frequent.column(c).chunks or [pa.array([], t)])
                   for c, t in (("unit", pa.string()), ("cuts", pa.binary())))
    known = _ids(units, cuts, pieces, vocabulary, bonds)
    neighbours = _neighbours(vocabulary)

    def rare_units(found: w.Words, common: np.ndarray) -> pa.ListArray:
        """The words that have no place among the frequent ones, each once for a text, as units that make them up in order."""
        rare = np.flatnonzero(common < 0)
        text = np.searchsorted(found.first, rare, "right") - 1
        _, once = np.unique(w.mix(found.hashes[rare]) + text.astype(np.uint64), return_index=True)
        once.sort()
        rare, text = rare[once], text[once]
        sizes = found.ends[rare] - found.starts[rare] + 1  # with the break before each word
        ends = np.concatenate([[0], np.cumsum(sizes)])
        letters = np.full(ends[-1], ord(BREAK), np.uint8)
        letters[_runs(ends[:-1] + 1, sizes - 1)] = found.data[_runs(found.starts[rare], sizes - 1)]
        # A unit begins with each text, and wherever another stretch of letters begins.
        new = np.flatnonzero(np.diff(text * (len(letters) + 1) + ends[:-1] // UNIT, prepend=-1))
        begins, text = ends[new], text[new]
        for k in np.flatnonzero(sizes > 2 * UNIT):
            more = ends[k] + open_places(letters[ends[k]:ends[k + 1]], neighbours)
            at = np.searchsorted(begins, more)
            begins, text = np.insert(begins, at, more), np.insert(text, at, text[at - 1])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(found.first))), pa.int32()),
                                        _strings(letters, np.append(begins, len(letters))))

    @F.arrow_udf("array<string>")
    def others(texts: pa.Array) -> pa.Array:
        words = (_words(part, bonds) for part in w.pieces(texts, 1 << 20))
        return pa.concat_arrays([rare_units(found, known.find(found.hashes)) for found in words])

    @F.arrow_udf("array<int>")
    def assemble(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in w.pieces(texts, 1 << 20):
            found = _words(part, bonds)
            common = known.find(found.hashes)
            # A word can go on in the next unit, so those of a text are joined again.
            units = pc.binary_join(rare_units(found, common), "")
            some = pc.not_equal(units, "")
            rare = _ids(units.filter(some), cuts.slice(at, len(part)).filter(some), pieces, vocabulary, bonds)
            other = rare.find(found.hashes)
            if (np.maximum(common, other) < 0).any():
                raise RuntimeError("a word was not encoded")
            ids = np.concatenate([known.ids, rare.ids])
            first = np.concatenate([known.first[:-1], rare.first[:-1] + len(known.ids)])
            place = np.where(common >= 0, common, other + len(known.keys))
            sizes = np.concatenate([np.diff(known.first), np.diff(rare.first)])[place]
            ends = np.concatenate([[0], np.cumsum(sizes)])[found.first]
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[_runs(first[place], sizes)], pa.int32())))
            at += len(part)
        return pa.concat_arrays(parts)

    # Rows are told apart by id and text, so copies of a text don't meet in one task.
    key = F.xxhash64(*[F.col(c) for c in documents.columns if c in ("doc_id", "text")])
    rare = documents.select(key.alias("_key"), others("text").alias("units")).select("_key", F.posexplode_outer("units").alias("no", "unit"))
    # Both uses of the units filter these, so that they share one shuffle.  Repeated rows have the same units; one of each is enough.
    rare = rare.where("_key is not null and no is not null")
    rare = rare.repartition(tasks, "_key", "no").dropDuplicates(["_key", "no"])
    # Only the cuts move on, since the units can be told from the text.  The mark at the end of each unit is the first of the next.
    cuts = cut_units(rare, ["_key", "no"], vocabulary, path).select(
        "_key", "no", F.expr("substring(cast(cuts as string), 1, length(unit))").alias("cuts"))
    lists = cuts.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct("no", "cuts"))).alias("u")).select(
        "_key", F.concat(F.array_join("u.cuts", ""), F.lit("1")).alias("_cuts"))
    joined = documents.withColumn("_key", key).join(lists, "_key", "left")
    return joined.withColumn("ids", assemble("text", "_cuts")).drop("_key", "_cuts")


def decoder(vocabulary: Vocabulary) -> Callable[[Column | str], Column]:
    """A function of a column of ids: the text they stand for.  Bytes that make no character become U+FFFD."""
    byte = {i: bytes([b]) for b, i in enumerate(vocabulary.bytes) if i != vocabulary.unknown}
    values = [byte.get(i, (p or "").encode()) for i, p in enumerate(vocabulary.pieces)]
    values[vocabulary.unknown] = " ⁇ ".encode()
    table = pa.array(values, pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        def texts() -> Iterator[str | None]:
            for k in range(0, len(ids), 64):
                part = ids.slice(k, 64)
                data = table.take(part.flatten())
                joined = pc.binary_join(pa.LargeListArray.from_arrays(
                    pa.array(part.offsets.to_numpy().astype(np.int64) - part.offsets[0].as_py()), data), b"")
                for text in joined:
                    yield text.as_py()[1:].decode("utf-8", "replace")  # without the space before the first word
        return pa.array(texts(), pa.string())

    return decode


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Per document its ids, their number, and whether they decode to the text again."""
    vocabulary = Vocabulary.load(model or default_model())
    encoded = encode(read(spark, root, "documents").select("doc_id", "text"), vocabulary)
    same = decoder(vocabulary)("ids") == F.coalesce(F.translate("text", MARK, " "), F.lit(""))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", same.alias("round_trip"))
