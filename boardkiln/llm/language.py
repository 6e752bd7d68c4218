"""Languages of a text, span by span.

Each word is scored for every learned language by its groups of three bytes.  Its script
first narrows the candidates to languages that are written in it.  A Viterbi pass then
finds the best sequence of languages when every change between two words costs
:data:`SWITCH`, so that a single odd word doesn't count as a passage in another language.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.samples import held_out
from boardkiln.llm.tables import read

UNDETERMINED = "und"
#: What a change of language costs, as a natural logarithm.
SWITCH = 12.0
BUCKETS = 1 << 16
#: Letters: ASCII without regard to case, and everything beyond it.
LETTER = np.where((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39), 0, w.WORD).astype(np.uint8)

#: The first UTF-8 bytes that characters of a script have, both ends included.
SCRIPTS = {"latin": (0x41, 0xCB), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
           "arabic": (0xD8, 0xDD), "indic": (0xE0, 0xE0), "georgian": (0xE1, 0xE1), "kana": (0xE3, 0xE3),
           "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED)}
SCRIPT = np.zeros(256, np.uint8)
for _k, (_low, _high) in enumerate(SCRIPTS.values()):
    SCRIPT[_low:_high + 1] = _k
SCRIPT[0x80:0xC0] = 0  # later bytes of a character tell nothing
#: Share of a language's words from which it counts as written in a script.
WRITTEN = 0.01


def _groups(found: w.Words) -> np.ndarray:
    """For each byte the bucket of the three bytes around it; a word's edges count as a byte of their own."""
    folded = np.concatenate([[0], LETTER[found.data], [0]]).astype(np.uint32)
    code = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)


def _scripts(found: w.Words) -> np.ndarray:
    return np.maximum.reduceat(SCRIPT[found.data], found.starts) if len(found.starts) else np.zeros(0, np.uint8)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, bucket, n``: groups of bytes, and after them words by script, summed over the partition."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(counts[at], pa.int64())], ["lang", "bucket", "n"])
        totals.clear()

    for batch in (s for b in batches for s in w.steps(b, "text")):
        found = w.split(batch.column("text"), LETTER)
        groups, scripts = _groups(found), _scripts(found)
        names, code = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        of_byte, of_word = np.repeat(code, np.diff(found.offsets)), np.repeat(code, np.diff(found.first))
        for k, lang in enumerate(names.tolist()):
            counts = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
            counts[:BUCKETS] += np.bincount(groups[of_byte == k], minlength=BUCKETS)
            counts[BUCKETS:] += np.bincount(scripts[of_word == k], minlength=len(SCRIPTS))
        if len(totals) > 50:
            yield from flush()
    yield from flush()


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray
    written: np.ndarray

    def words(self, found: w.Words) -> np.ndarray:
        """A score for each word and language; 0 for all where the word's script belongs to none."""
        if not len(found.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        each = self.scores[_groups(found)]
        each[LETTER[found.data] == 0] = 0
        total = np.add.reduceat(each, found.starts)
        may = self.written[_scripts(found)]
        total[~may & may.any(1)[:, None]] -= 1e4
        total[~may.any(1)] = 0
        return total


def learn(documents: DataFrame) -> Model:
    """Counts over all documents with a ``lang``; null texts and languages tell nothing."""
    rows = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(_counts, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow().to_pandas()  # at most 65,546 numbers for each language
    languages = sorted(set(counts["lang"]))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"] if len(counts) else 0
    groups, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(groups / groups.sum(0))
    written = scripts >= WRITTEN * np.maximum(scripts.sum(0), 1)
    middle = scores.sum(1, keepdims=True) / max(1, len(languages))
    return Model(languages, (scores - middle).astype(np.float32), written)


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word.  All texts advance together by one word at a time, longest first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # texts longer than k words
    total = np.zeros((len(order), scores.shape[1]), np.float64)
    came = np.empty(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for k, n in enumerate(running.tolist()):
        now = total[:n]
        top = now.argmax(1)
        jump = now[np.arange(n), top] - switch
        at = starts[:n] + k
        came[at] = np.where(now >= jump[:, None], stay, top[:, None])
        np.maximum(now, jump[:, None], out=now)
        now += scores[at]
    out, label = np.empty(len(scores), np.int16), total.argmax(1).astype(np.int16)
    for k in range(len(running) - 1, -1, -1):
        n = running[k]
        at = starts[:n] + k
        out[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return out


def labeller(model: Model) -> Callable:
    """A function of a text column: ``lang`` (of most letters), ``score`` (their share) and ``spans`` in characters."""
    spans_type = "array<struct<lang:string,start:bigint,end:bigint>>"

    @F.arrow_udf(f"struct<lang:string,score:double,spans:{spans_type}>")
    def label(texts: pa.Array) -> pa.Array:
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        parts = []
        for part in w.pieces(texts):
            found, n = w.split(part, LETTER), len(model.languages)
            text = np.repeat(np.arange(len(part)), np.diff(found.first))
            path = best_path(model.words(found), found.first) if n else np.full(len(text), 0, np.int16)
            letters = np.bincount(text * (n + 1) + path, found.ends - found.starts, len(part) * (n + 1)).reshape(-1, n + 1)
            best, total = letters.argmax(1), letters.sum(1)
            best[total == 0] = n
            # A span begins where the text or the language changes, and ends with its last word.
            head = np.flatnonzero(np.diff(text * (n + 1) + path, prepend=-1))
            last = np.append(head[1:], len(text))[:len(head)] - 1
            character = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
            base = character[found.offsets[text[head]]] if len(head) else np.zeros(0, np.int64)
            rows = pa.StructArray.from_arrays([
                names.take(pa.array(path[head])), pa.array(character[found.starts[head]] - base, pa.int64()),
                pa.array(character[found.ends[last]] - base, pa.int64())], ["lang", "start", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[head], np.arange(len(part) + 1)), pa.int32()), rows)
            share = letters[np.arange(len(part)), best] / np.maximum(total, 1)
            parts.append(pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(share), spans],
                                                    ["lang", "score", "spans"]))
        return pa.concat_arrays(parts)

    return label


def identify(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """``documents`` with ``language``: its ``lang``, ``score`` and ``spans``.

    ``examples`` has ``text, lang``.  A text that is null or has no letter is ``und`` with
    score 0 and no spans; so is every text if there are no examples.
    """
    model = learn(examples)
    found = labeller(model)(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    return documents.withColumn("language", found)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document its main language; a quarter of the documents is kept from learning."""
    documents, out = read(spark, root, "documents"), held_out(F.col("doc_id"), 4, 2)
    found = identify(documents.select("doc_id", "text"), documents.where(~out))
    return found.select("doc_id", out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
                        "language.spans")
