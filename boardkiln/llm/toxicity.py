"""Toxic documents by a convolutional text classifier, trained in numpy.

A word is looked up under hashes of itself and of its first four and five bytes, so words
with a known beginning and a new ending share what was learned.  The sum of these vectors
goes through filters one, two and three words wide, each filter keeps its largest value
over the text, and a logistic output weighs those.

For scoring, embedding and filters are multiplied once, so that a word costs three rows
of one table.  The cut-off is calibrated for each language, which is told from the text by
its commonest words, and scores are shifted so that every cut-off is :data:`CUT`.
"""
from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.samples import held_out, labelled
from boardkiln.llm.tables import read

CUT = 0.3
#: Most labelled documents of each class to learn from.
PER_CLASS = 2500
BUCKETS = 1 << 15
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Texts that training looks at, repeats included.
STEPS = 24_000

#: The commonest words of some languages.
COMMON = {
    "en": "the of and to in is that it for was on are as with",
    "de": "der die und das den von ist des auf für im dem nicht ein",
    "fr": "le les des et est une du dans qui par pour au sur pas",
    "es": "el los las que y una por con para del se no lo su",
}


def word_ids(texts: pa.Array) -> tuple[w.Words, np.ndarray]:
    """The words of the texts, and three rows of the embedding for each."""
    found = w.split(texts)
    hashes = np.stack([found.hashes, w.beginnings(found, 4), w.beginnings(found, 5)], axis=1)
    return found, ((hashes + np.arange(3, dtype=np.uint64) * np.uint64(0x51ED)) % np.uint64(BUCKETS)).astype(np.int32)


def languages(found: w.Words) -> np.ndarray:
    """For each text the place in :data:`COMMON` of the language with most common words, or -1."""
    counts = []
    for common in COMMON.values():
        known = np.isin(found.hashes, w.split(pa.array([common])).hashes)
        counts.append(np.diff(np.concatenate([[0], np.cumsum(known)])[found.first]))
    counts = np.stack(counts)
    return np.where(counts.max(0) > 0, counts.argmax(0), -1)


class Network:
    """Embedding, filters and output layer, with a cut-off for each language."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, (n * SIZE) ** -0.5, (n, SIZE, FILTERS)).astype(np.float32) for n in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.output = rng.uniform(0.2, 0.6, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.start = np.zeros(1, np.float32)
        self.cuts = np.zeros(len(COMMON) + 1)  # the last is for texts in no known language

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, rate: float = 0.05) -> None:
        """Gradient steps on one text at a time; only the words under a filter's largest value get any.

        What occurs in a single text stays without a vector, or the network would learn
        such words by heart instead of those that texts have in common.  Some clean texts are
        cut short, so that short texts aren't taken for toxic.
        """
        rng = np.random.default_rng(1)
        seen = sum((np.bincount(np.unique(t), minlength=BUCKETS) for t in texts), np.zeros(BUCKETS, int))
        self.embedding[seen < 2] = 0
        squares = [np.full_like(x, 1e-2) for x in (self.embedding, *self.filters, self.bias, self.output, self.start)]

        def step(x: np.ndarray, total: np.ndarray, at: object, slope: np.ndarray) -> None:
            total[at] += slope * slope
            x[at] -= rate * slope / np.sqrt(total[at])

        for _ in range(min(40, steps // len(texts) + 1)):
            for t in rng.permutation(len(texts)):
                ids = texts[t]
                if not labels[t] and rng.random() < 0.3 and len(ids):  # any part of a clean text is clean
                    a = rng.integers(len(ids))
                    ids = ids[a:a + rng.integers(1, 40)]
                vectors = self.embedding[ids].sum(1)
                pooled, places = np.zeros_like(self.bias), np.full(self.bias.shape, -1)
                for k, n in enumerate(WIDTHS):
                    if len(ids) >= n:
                        values = sum(vectors[j:len(ids) - n + 1 + j] @ self.filters[k][j] for j in range(n)) + self.bias[k]
                        top = values.argmax(0)
                        best = values[top, np.arange(FILTERS)]
                        pooled[k], places[k] = np.maximum(best, 0), np.where(best > 0, top, -1)
                z = float((pooled * self.output).sum() + self.start[0])
                miss = np.float32(1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[t])
                if abs(miss) < 0.01:
                    continue
                back = miss * self.output
                step(self.output, squares[-2], slice(None), miss * pooled + 1e-4 * self.output)
                step(self.start, squares[-1], slice(None), np.full(1, miss))
                for k, f in zip(*np.nonzero(places >= 0)):
                    a = places[k, f]
                    under = vectors[a:a + WIDTHS[k]]
                    into = back[k, f] * self.filters[k][:, :, f]
                    step(self.filters[k], squares[1 + k], (slice(None), slice(None), f), back[k, f] * under)
                    step(self.bias, squares[-3], (k, f), back[k, f])
                    for j in range(WIDTHS[k]):
                        known = np.unique(ids[a + j])
                        step(self.embedding, squares[0], known[seen[known] > 1], into[j])

    def table(self) -> np.ndarray:
        """Embedding times filters: for each row all filters, by their width and word."""
        return np.concatenate([self.embedding @ part for f in self.filters for part in f], axis=1)

    def logits(self, table: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The output before the sigmoid for texts whose words are ``ids[first[i]:first[i + 1]]``."""
        sums = table[ids[:, 0]]
        for k in range(1, ids.shape[1]):
            sums += table[ids[:, k]]
        out = np.full(len(first) - 1, self.start[0], np.float64)
        column = 0
        for k, n in enumerate(WIDTHS):
            full = np.flatnonzero(np.diff(first) >= n)
            if len(full):
                values = sums[:len(ids) - n + 1, column:column + FILTERS].copy()
                for j in range(1, n):
                    values += sums[j:len(ids) - n + 1 + j, column + j * FILTERS:column + (j + 1) * FILTERS]
                spans = np.stack([first[full], first[full + 1] - n + 1], axis=1).ravel()
                best = np.maximum.reduceat(np.concatenate([values, values[:1]]), spans)[::2]
                out[full] += np.maximum(best + self.bias[k], 0) @ self.output[k]
            column += n * FILTERS
        return out

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, spoken: np.ndarray, share: float) -> None:
        """For each language, the cut with the fewest errors when ``share`` of all texts has label 1."""
        weights = np.where(labels == 1, share / max(1, (labels == 1).sum()), (1 - share) / max(1, (labels == 0).sum()))
        self.cuts[:] = _cut(logits, labels, weights)
        for k in range(len(COMMON)):
            own = spoken == k
            if min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= 20:
                self.cuts[k] = _cut(logits[own], labels[own], weights[own])


def _cut(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Midway in the gap between values where a cut makes the fewest errors by weight."""
    order = np.argsort(logits)
    values = np.concatenate([logits[order[:1]] - 2, logits[order], logits[order[-1:]] + 2])
    wrong = np.cumsum(np.concatenate([[0], np.where(labels[order] == 1, weights[order], -weights[order])]))
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    widest = best[np.argmax(values[best + 1] - values[best])]
    return float((values[widest] + values[widest + 1]) / 2)


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> Network | None:
    """A network fitted on a sample of the labelled documents; None without both classes.

    One in five documents of the sample isn't trained on but sets the cut-offs.
    """

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        parts = []
        for part in w.pieces(texts):
            found, ids = word_ids(part)
            head = languages(found)
            flat = np.insert(ids.ravel(), found.first[:-1] * 3, head)  # the language goes first
            parts.append(pa.ListArray.from_arrays(pa.array(found.first * 3 + np.arange(len(found.first)), pa.int32()),
                                                  pa.array(flat, pa.int32())))
        return pa.concat_arrays(parts)

    y, sample = labelled(documents, labels, label, features("text"), per_class)
    if len(set(y)) < 2:
        return None
    spoken = np.array([x[0] for x in sample])
    texts = [x[1:].reshape(-1, 3) for x in sample]
    check = np.arange(len(y)) % 5 == 0
    network = Network()
    network.fit([t for t, c in zip(texts, check) if not c], y[~check])
    first = np.cumsum([0, *(len(texts[i]) for i in np.flatnonzero(check))])
    if len(set(y[check])) < 2:
        return network
    logits = np.concatenate([network.logits(network.table(), texts[i], np.array([0, len(texts[i])]))
                             for i in np.flatnonzero(check)])
    common = {r["label"]: r["n"] for r in labels.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n")).where("label in (0, 1)").collect()}
    network.calibrate(logits, y[check], spoken[check], common[1] / (common[0] + common[1]))
    return network


def scorer(network: Network | None) -> Callable:
    """A function of a text column: 0 to 1, at least :data:`CUT` where the text counts as toxic."""
    table = network and network.table()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if network is None:
            return pa.array(np.zeros(len(texts)))
        parts = [np.zeros(0)]
        for part in w.pieces(texts, 1 << 20):
            found, ids = word_ids(part)
            z = network.logits(table, ids, found.first) - network.cuts[languages(found)]
            parts.append(np.where(np.diff(found.first) > 0, z, -np.inf))
        z = np.concatenate(parts) + np.log(CUT / (1 - CUT))
        return pa.array(1 / (1 + np.exp(-np.clip(z, -700, 700))))

    return score


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with a column ``score``, which is 0 for null texts and those without words.

    ``labels`` has ``doc_id, toxic``; rows with another label than 0 or 1 aren't learned
    from.  Without examples of both, every score is 0.
    """
    return documents.withColumn("score", scorer(train(documents, labels))("text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document a toxicity score; a quarter of the documents is kept from learning."""
    documents, out = read(spark, root, "documents").select("doc_id", "text"), held_out(F.col("doc_id"), 4, 2)
    scored = score_documents(documents, read(spark, root, "labels").where(~out))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below :data:`CUT`, with all their columns."""
    return documents.where(scorer(train(documents, labels))("text") < CUT)
