"""Document quality by a vote of the most similar labelled documents.

A text is described by hashed counts of its words and of its style: groups of three
characters by kind (small or capital letter, digit, the mark itself), and words that repeat
the one before.  The leading directions of a labelled sample turn these counts into short
latent-semantic vectors.  The sample's vectors go to all tasks, every document is compared
with every one of them, and the nearest vote, weighted by their similarity.
"""
from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.samples import held_out, labelled
from boardkiln.llm.tables import read

CUT = 0.3
#: Most labelled documents of each class; also the bound on what is broadcast.
PER_CLASS = 1500
WORDS, STYLES = 2048, 2048
DIRECTIONS = 64
NEIGHBOURS = 25
#: How steeply a neighbour's vote falls with its distance.
STEEPNESS = 10.0

#: Kinds of characters: letters and digits by class, everything else as it is.
KIND = np.arange(256, dtype=np.uint32)
for _low, _high, _kind in ((0x30, 0x39, 0x30), (0x41, 0x5A, 0x41), (0x61, 0x7A, 0x61), (0x80, 0xFF, 0x61)):
    KIND[_low:_high + 1] = _kind


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``WORDS + STYLES + 1`` counts for each text, damped and of length one."""
    found, n, width = w.split(texts), len(texts), WORDS + STYLES + 1
    text = np.repeat(np.arange(n), np.diff(found.first))
    kinds = np.concatenate([[10, 10], KIND[found.data]]).astype(np.uint32)
    groups = ((kinds[:-2] << 16) | (kinds[1:-1] << 8) | kinds[2:]) * np.uint32(2654435761)
    of_byte = np.repeat(np.arange(n), np.diff(found.offsets))
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])) + 1
    at = np.concatenate([text * width + (found.hashes % np.uint64(WORDS)).astype(np.int64),
                         of_byte * width + WORDS + (groups >> np.uint32(21)).astype(np.int64),
                         text[again] * width + WORDS + STYLES])
    counts = np.bincount(at, minlength=n * width).reshape(n, width).astype(np.float32)
    size = np.maximum(np.diff(found.first), 1)[:, None]
    damped = np.log1p(counts * (100 / size))  # by share, so that long and short texts compare
    damped[:, WORDS:] *= 2
    damped[:, -1] *= 4
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-9)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Voters(NamedTuple):
    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, labels: np.ndarray) -> Voters:
        """The latent directions are the leading singular ones, found by a few rounds of subspace iteration."""
        centre = rows.mean(0)
        rows = rows - centre
        basis = np.random.default_rng(5).normal(size=(rows.shape[1], min(DIRECTIONS, *rows.shape))).astype(np.float32)
        for _ in range(4):
            basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
        return cls(centre, basis, _unit(rows @ basis), labels)

    def vote(self, rows: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest voters of each row."""
        near = _unit((rows - self.centre) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.exp(STEEPNESS * (np.take_along_axis(near, at, 1) - 1))
        return (weight * self.labels[at]).sum(1) / weight.sum(1)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> Voters | None:
    """Voters from a sample with as many documents of either class; None without both."""

    @F.arrow_udf("array<float>")
    def rows(texts: pa.Array) -> pa.Array:
        parts = [features(part) for part in w.pieces(texts, 1 << 20)]
        return pa.concat_arrays([pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()),
                                                          pa.array(x.ravel())) for x in parts])

    y, sample = labelled(documents, labels, label, rows("text"), per_class)
    return Voters.of(np.stack(sample), y.astype(np.float64)) if len(set(y.tolist())) == 2 else None


def scorer(voters: Voters | None) -> Callable:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if voters is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(np.concatenate([voters.vote(features(x)) for x in w.pieces(texts, 1 << 20)] or [np.zeros(0)]))

    return score


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1; null counts as the empty text.

    ``labels`` has ``doc_id, quality``; rows with another label than 0 or 1 have no vote.
    Without examples of both, every score is 0.
    """
    return documents.withColumn("score", scorer(train(documents, labels))("text"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document a quality score; a fifth of the documents is kept from learning."""
    documents, out = read(spark, root, "documents").select("doc_id", "text"), held_out(F.col("doc_id"), 5, 0)
    scored = score_documents(documents, read(spark, root, "labels").where(~out))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
