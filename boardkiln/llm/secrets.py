"""Credentials in texts: fixed patterns, and strings that are built like those.

What the patterns find in all texts is taken as labelled credentials, and an automaton is
inferred for each kind from a sample of its strings.  One more learns what other long strings look like.
Every long string is then scored: it counts as a credential if some kind's format explains
it as well as it does the kind's own examples, and far better than the ordinary one.
"""
from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardkiln.llm import words as w
from boardkiln.llm.automata import Automaton
from boardkiln.llm.tables import read, stage

#: Characters of a credential, and its least length.
TOKEN = np.array([b if chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_.=-") else 0 for b in range(256)], np.uint8)
LEAST = 12

KINDS = ("assign", "access", "hex", "format")
#: Texts are lower-cased before this one.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")

#: Strings that each kind of credential is learned from.
SAMPLE_STRINGS = 400
#: Ordinary strings are in every text and more varied, so ten times as many are taken, from this many texts.
ORDINARY = 10
ORDINARY_TEXTS = 20_000
#: A string must be this much likelier (natural logarithm) as a credential: ordinary ones are far more frequent.
MARGIN = 16.0


def _long_strings(texts: pa.Array) -> tuple[w.Words, np.ndarray]:
    found = w.split(texts, TOKEN)
    return found, np.flatnonzero(found.ends - found.starts >= LEAST)


def base_spans(text: bytes, long: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``start, kind, end`` in bytes, sorted; ``long`` are the text's long strings, which hold the last two kinds."""
    spans = []
    low = text.lower()  # of bytes: changes A-Z only
    if any(x in low for x in ASSIGN_WORDS):
        spans = [(m.start(), 0, m.end()) for m in _ASSIGN_BYTES.finditer(low) if len(m[2]) >= LEAST]
    for a, b in long:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text, a, b)]
    return sorted(spans)


_ASSIGN_BYTES = re.compile(ASSIGN.pattern.encode())


class Formats(NamedTuple):
    """Automata of credentials, each with the least log-likelihood a character of its own examples, and the ordinary one."""

    credentials: list[tuple[Automaton, float]]
    ordinary: Automaton | None

    def matches(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if not self.credentials or self.ordinary is None:
            return np.zeros(len(starts), bool)
        # A word in capitals is as ordinary as in small letters, though ten times rarer.
        small = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data)
        usual = np.maximum(*(self.ordinary.log_likelihood(x, starts, lengths) + rare
                             for x, rare in ((data, 0), (small, np.log(0.1)))))
        found = np.zeros(len(starts), bool)
        for automaton, least in self.credentials:
            own = automaton.log_likelihood(data, starts, lengths)
            found |= (own / lengths >= least) & (own - usual >= MARGIN)
        return found


def _strings(texts: pa.Array, ordinary: list[bool]) -> list[list[dict]]:
    """For each text its credentials by kind and, where ``ordinary`` says so, its other long strings as kind -1."""
    found, at = _long_strings(texts)
    out = []
    for i, own in enumerate(np.split(at, np.searchsorted(at, found.first[1:-1]))):
        base = found.offsets[i]
        text = found.data[base:found.offsets[i + 1]].tobytes()
        long = [(int(found.starts[k] - base), int(found.ends[k] - base)) for k in own]
        spans = base_spans(text, long)
        values = [(kind, re.split(rb"""[:=]\x20*["']?""", text[a:b], maxsplit=1)[1] if kind == 0 else text[a:b])
                  for a, kind, b in spans]
        if ordinary[i]:
            values += [(-1, text[a:b]) for a, b in long if not any(a < y and x < b for x, _, y in spans)]
        out.append([{"kind": k, "value": v.decode()} for k, v in dict.fromkeys(values)])
    return out


def learn(documents: DataFrame, texts: int = ORDINARY_TEXTS, strings: int = SAMPLE_STRINGS) -> Formats:
    """Formats inferred from the credentials of all documents, and from the ordinary strings of the ``texts`` distinct
    texts with the smallest hashes.  Of each kind the strings with the smallest hashes are taken."""

    @F.arrow_udf("array<struct<kind:int,value:string>>")
    def candidates(column: pa.Array, ordinary: pa.Array) -> pa.Array:
        kind, rows, at = pa.list_(pa.struct([("kind", pa.int32()), ("value", pa.string())])), [], 0
        for part in w.pieces(column):
            rows += _strings(part, ordinary.slice(at, len(part)).to_pylist())
            at += len(part)
        return pa.array(rows, kind)

    key = F.xxhash64("text")
    last = documents.select(key.alias("key")).distinct().orderBy("key").limit(texts).agg(F.max("key")).first()[0]
    found = documents.select(F.explode(candidates("text", key <= F.lit(last))).alias("s")).select("s.*").distinct()
    chosen = {}
    if last is not None:
        found = stage(found, "secret-examples")
        for kind, most in ((-1, ORDINARY * strings), (0, strings), (1, strings), (2, strings)):
            rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(most).collect()
            chosen[kind] = [r.value.encode() for r in rows]
    formats = []
    for kind in (0, 1, 2):
        if len(own := chosen.get(kind, [])) >= 20:
            automaton = Automaton(own)
            sizes = np.array([len(x) for x in own])
            each = automaton.log_likelihood(np.frombuffer(b"".join(own), np.uint8), np.cumsum(sizes) - sizes, sizes) / sizes
            formats.append((automaton, float(np.quantile(each, 0.02))))
    return Formats(formats, Automaton(chosen[-1]) if chosen.get(-1) else None)


def find(texts: pa.Array, formats: Formats) -> list[list[tuple[int, int, int]]]:
    """For each text ``start, kind, end`` in bytes; spans found by format don't overlap others."""
    found, at = _long_strings(texts)
    like = formats.matches(found.data, found.starts[at], found.ends[at] - found.starts[at])
    out = []
    for i, own in enumerate(np.split(np.arange(len(at)), np.searchsorted(at, found.first[1:-1]))):
        base = found.offsets[i]
        text = found.data[base:found.offsets[i + 1]].tobytes()
        long = [(int(found.starts[k] - base), int(found.ends[k] - base)) for k in at[own]]
        spans = base_spans(text, long)
        more = [(a, 3, b) for (a, b), yes in zip(long, like[own]) if yes and not any(a < y and x < b for x, _, y in spans)]
        out.append(sorted(spans + more))
    return out


def spans_of(formats: Formats) -> Callable:
    """A function of a text column: its credentials as ``kind``, ``start`` and ``end`` (exclusive) in characters."""

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(column: pa.Array) -> pa.Array:
        rows = []
        for part in w.pieces(column):
            data, offsets = w.text_bytes(part)
            for base, found in zip(offsets.tolist(), find(part, formats)):
                places = sorted({x for a, _, b in found for x in (a, b)})
                heads = [np.count_nonzero((data[base + a:base + b] & 0xC0) != 0x80)
                         for a, b in zip([0, *places], places)]
                at = dict(zip(places, np.cumsum(heads).tolist()))
                rows.append([{"kind": KINDS[k], "start": at[a], "end": at[b]} for a, k, b in found])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, kind)

    return spans


def scan(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``secrets``, sorted by start; null and empty texts have none."""
    return documents.withColumn("secrets", spans_of(learn(documents))("text"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many credentials of each fixed pattern, a digest of them, and all spans."""
    listed = lambda which: F.concat_ws(",", F.transform(which, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    base = F.filter("secrets", lambda s: s.kind != KINDS[3])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return scan(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each credential in ``text`` replaced by ``mark``, and ``n_chars`` counted anew if it is there."""
    formats = learn(documents)

    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        out = []
        for part in w.pieces(column):
            for text, found in zip(part, find(part, formats)):
                if found:
                    data, kept, at = text.as_py().encode(), [], 0
                    for a, _, b in found:
                        if b > at:
                            kept += [data[at:max(a, at)], mark.encode() if a >= at else b""]
                            at = b
                    out.append(b"".join([*kept, data[at:]]).decode())
                else:
                    out.append(text.as_py())
        return pa.array(out, pa.string())

    cleaned = documents.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else cleaned
