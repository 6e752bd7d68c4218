"""Document quality by rules that vote or abstain, weighted by how reliable each turns out to be.

A text is measured once.  Every rule looks at the measures and calls the text good or poor,
or abstains.  No single vote decides: expectation-maximisation over the vote patterns of all
documents estimates how often each rule is right about good and about poor texts, and this
accuracy turns a document's votes into the probability that it is good.  There are at most
three to the power of the number of rules patterns, so what is fitted has a fixed size
however many documents there are.
"""
from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from boardkiln.llm import words as w
from boardkiln.llm.tables import read, stage

#: Words are whatever stands between ASCII white space; no byte of UTF-8 is 255, so adding one is safe.
TOKEN = np.array([0 if b == 0x20 or 0x09 <= b <= 0x0D else b + 1 & 255 for b in range(256)], np.uint8)
SYMBOLS = b"#*$%&|<>"
WINDOW = 3
#: Texts with fewer words, or with a larger share of repeated ones, fail whatever the votes.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines",
            "n_letters", "n_capitals", "n_lettered_words", "n_marked_words")

#: When each rule calls a text poor, and when good, by its measures.
RULES: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "symbols": lambda m: (m.n_symbols > 0.1 * m.n_words, m.n_symbols <= 0.02 * m.n_words),
    "repeated_words": lambda m: (m.n_repeat_words > 0.3 * m.n_words, m.n_repeat_words <= 0.1 * m.n_words),
    "repeated_lines": lambda m: (m.n_dup_lines > 0.3 * m.n_lines, (m.n_lines > 3) & (m.n_dup_lines == 0)),
    "word_length": lambda m: (~m.word_chars.between(3 * m.n_words, 12 * m.n_words), m.word_chars.between(4 * m.n_words, 9 * m.n_words)),
    "capitals": lambda m: (m.n_capitals > 0.4 * m.n_letters, m.n_capitals <= 0.2 * m.n_letters),
    "words_with_letters": lambda m: (m.n_lettered_words < 0.8 * m.n_words, m.n_lettered_words >= 0.95 * m.n_words),
    "doubled_marks": lambda m: (m.n_marked_words > 0.1 * m.n_words, m.n_marked_words <= 0.01 * m.n_words),
    "ended_lines": lambda m: ((m.n_lines > 3) & (m.n_ended_lines < 0.2 * m.n_lines), m.n_ended_lines >= 0.7 * m.n_lines),
}

_LINE = np.arange(1, 257).astype(np.uint8)
_LINE[0x0A] = 0
_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_LETTER = _CAPITAL.copy()
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_END = np.isin(np.arange(256), list(b".!?:;\"')"))


def _measured(texts: pa.Array) -> list[np.ndarray]:
    found = w.split(texts, TOKEN)
    data, n = found.data, len(texts)
    text = np.repeat(np.arange(n), np.diff(found.first))  # of each word
    count = lambda mask: np.bincount(text[mask], minlength=n)

    def in_texts(which: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(found.offsets, np.flatnonzero(which[data]), "right") - 1, minlength=n)

    def in_words(which: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(which)])
        return total[found.ends] - total[found.starts]

    begins = (data & 0xC0) != 0x80  # the first byte of each character
    windows, starts = w.shingles(found, WINDOW)
    _, at, times = np.unique(w.mix(windows) + text[starts].astype(np.uint64), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(text) + WINDOW, bool)
    for k in range(WINDOW):
        repeated[starts[times[at] > 1] + k] = True

    # Lines end at line feeds and at the ends of texts; only those with a word count.
    breaks = np.flatnonzero(data == 0x0A)
    heads = np.unique(np.concatenate([found.offsets[:-1], breaks + 1]))
    heads = heads[heads < len(data)]
    tails = np.minimum(np.append(heads[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, heads)])
    first = np.searchsorted(found.starts, heads)
    last = np.searchsorted(found.starts, tails) - 1
    worded = last >= first
    last = last[worded]
    own = text[last]
    lines = w.mix(w.hashes(_LINE[data], heads, tails)[worded]) + own.astype(np.uint64)
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False

    final = found.ends - 1
    mark = ~(_LETTER | _DIGIT)[data[final]] & (final > found.starts) & (data[final - 1] == data[final])
    return [np.diff(found.first), np.bincount(text, in_words(begins), n), in_texts(_SYMBOL), np.bincount(own[again], minlength=n),
            count(repeated[:len(text)]), np.bincount(own, minlength=n), np.bincount(own[_END[data[final[last]]]], minlength=n),
            in_texts(_LETTER), in_texts(_CAPITAL), count(in_words(_LETTER[data]) > 0), count(mark)]


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    """What the rules look at, for each text; null counts as empty.  Lines and windows are compared by 64-bit hashes."""
    parts = [_measured(part) for part in w.pieces(texts)]
    columns = [np.concatenate([p[k] for p in parts] or [[]]).astype(np.int64) for k in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


class Reliability(NamedTuple):
    """The share of good texts, and how often each rule, when it votes, is right about poor and about good ones."""

    good: float
    right: np.ndarray  # rule, poor or good text

    @classmethod
    def of(cls, votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> Reliability:
        """``votes`` has a row of -1, 0 and 1 for each pattern, ``counts`` how many documents show it.

        The first guess trusts the rules, and one vote for poor outweighs one for good.  As a
        prior, each rule is taken to be right on two of three of a hundredth of the documents.
        """
        poor, fine, total = votes < 0, votes > 0, counts.sum()
        p = (fine.sum(1) + 0.5) / (fine.sum(1) + 4 * poor.sum(1) + 1)
        for _ in range(rounds):
            on_poor, on_good = counts * (1 - p), counts * p
            right = np.stack([on_poor @ poor, on_good @ fine], 1) + 0.02 / 3 * total
            wrong = np.stack([on_poor @ fine, on_good @ poor], 1) + 0.01 / 3 * total
            model = cls(float((on_good.sum() + 1) / (total + 2)), right / (right + wrong))
            before, p = p, model.probability(votes)
            if np.abs(p - before).max() < 1e-9:
                break
        return model

    def weights(self) -> tuple[float, np.ndarray]:
        """The log-odds of a good text, and what each rule's vote for poor, its silence and its vote for good add."""
        poor, good = self.right.T
        added = np.stack([np.log((1 - good) / poor), np.zeros(len(good)), np.log(good / (1 - poor))], 1)
        return float(np.log(self.good / (1 - self.good))), added

    def probability(self, votes: np.ndarray) -> np.ndarray:
        base, added = self.weights()
        return 1 / (1 + np.exp(-(base + added[np.arange(votes.shape[1]), votes + 1].sum(1))))


def _votes(m: Column) -> Column:
    """One digit for each rule: 0 for poor, 1 where it abstains, 2 for good.  A text without words gets no votes."""
    def vote(poor: Column, good: Column) -> Column:
        return F.when(m.n_words == 0, "1").when(poor, "0").when(good, "2").otherwise("1")

    return F.concat(*[vote(*rule(m)) for rule in RULES.values()])


def estimate(measured: DataFrame) -> Reliability | None:
    """How reliable each rule is, from the column ``m`` of all documents; None if there are none."""
    rows = measured.groupBy(_votes(F.col("m")).alias("votes")).agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()
    return Reliability.of(np.array([[int(v) - 1 for v in r.votes] for r in rows]), np.array([r.n for r in rows], float)) if rows else None


def good(m: Column, reliability: Reliability | None) -> tuple[Column, Column]:
    """The probability that a text is good, and whether it is kept."""
    if reliability is None:
        return F.lit(None).cast("double"), F.lit(False)
    base, added = reliability.weights()
    votes, odds = _votes(m), F.lit(base)
    for k, each in enumerate(added.tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, each)), F.substring(votes, k + 1, 1).cast("int") + 1)
    probability = 1 / (1 + F.exp(-odds))
    return probability, ~failed(m) & (probability >= 0.5)


def failed(m: Column) -> Column:
    return (m.n_words < LEAST_WORDS) | (m.n_repeat_words > MOST_REPEATED * m.n_words)


def judge(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measures ``m``, ``failed``, ``probability`` and ``kept`` for every row of ``documents``.

    Null and empty texts have no words and fail.  Rows are judged each by its own text,
    whatever their ids; copies count as often as they occur.  Other columns are ignored.
    """
    measured = stage(documents.select("doc_id", measures("text").alias("m")), "text-measures")
    probability, kept = good(F.col("m"), estimate(measured))
    return measured.select("doc_id", "m", failed(F.col("m")).alias("failed"), probability.alias("probability"), kept.alias("kept"))


def without_poor(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    reliability = estimate(documents.select(measures("text").alias("m")))
    return documents.where(good(measures("text"), reliability)[1])


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document its main measures, whether it fails outright, and whether it is kept."""
    return judge(read(spark, root, "documents")).select(
        "doc_id", *[F.col("m")[m].alias(m) for m in MEASURES[:5]], F.col("failed").alias("base_failed"), "kept", "probability")
