"""Words of Arrow text batches as numpy arrays: where they are and a 64-bit hash of each.

Working on the UTF-8 bytes of a whole batch avoids one Python object for each word.  A
word alphabet is a table of 256 bytes: 0 for bytes between words, else the byte that
stands for it in the hash, so that letter case folds in the same step.
"""
from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Digits, ASCII letters without regard to case, and everything beyond ASCII.
WORD = np.array([b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0
                 for b in range(256)], np.uint8)

#: Bytes of text that one step works on; a longer text makes a step of its own.
STEP = 4 << 20
CHUNK = 1 << 19

_P = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all of its bits (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


_UP = _powers(_P, CHUNK + 1)
_DOWN = _powers(np.uint64(pow(int(_P), -1, 1 << 64)), CHUNK + 1)


class Words(NamedTuple):
    """``text``'s words are ``first[text]`` up to ``first[text + 1]``; offsets are in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def text(self, a: int, b: int) -> str:
        """The bytes from word ``a`` to the end of word ``b - 1`` as text."""
        return self.data[self.starts[a]:self.ends[b - 1]].tobytes().decode("utf-8", "replace")


def steps(batch: pa.RecordBatch, column: str, size: int = STEP) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``size`` bytes of text, or one row."""
    yield from (batch.slice(a, b - a) for a, b in _cuts(batch.column(column), size))


def pieces(texts: pa.Array, size: int = STEP) -> Iterator[pa.Array]:
    """The same for an array of texts."""
    yield from (texts.slice(a, b - a) for a, b in _cuts(texts, size))


def _cuts(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    _, offsets = text_bytes(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        yield a, b
        a = b


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, wide)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, wide)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0]).astype(np.int64)


def split(texts: pa.Array, alphabet: np.ndarray = WORD) -> Words:
    data, offsets = text_bytes(texts)
    folded = alphabet[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    first_byte = inside.copy()
    first_byte[1:] &= ~inside[:-1]
    heads = offsets[:-1]  # a text starts a word even if the text before it ends in one
    first_byte[heads] = inside[heads]
    starts = np.flatnonzero(first_byte)
    last_byte = inside[:-1] & (~inside[1:] | first_byte[1:])
    ends = np.flatnonzero(last_byte) + 1
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes(folded, starts, ends))


def hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial in the bytes of each word, mixed; 0 bytes don't count.

    Words don't overlap and are sorted.  Those of more than :data:`CHUNK` bytes go one by one.
    """
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = int(np.searchsorted(ends, starts[a] + CHUNK, "right"))
        if b == a:
            tail = folded[starts[a]:ends[a]]
            total = np.zeros(1, np.uint64)
            for k in range(0, len(tail), CHUNK):  # one block's value carries into the next
                part = tail[k:k + CHUNK].astype(np.uint64)
                total = mix(total + (part * _UP[:len(part)]).sum(keepdims=True))
            out[a], a = total[0], a + 1
            continue
        base = starts[a]
        values = folded[base:ends[b - 1]] * _UP[:ends[b - 1] - base]
        at = starts[a:b] - base
        out[a:b] = np.add.reduceat(values, at) * _DOWN[at]
        a = b
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, starts``: every run of ``size`` words within one text, by its first word."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hashes[:n - size + 1].copy()
    for k in range(1, size):
        total *= _P
        total += words.hashes[k:n - size + 1 + k]
    room = np.repeat(words.first[1:], np.diff(words.first))[:n - size + 1]  # where each word's text ends
    starts = np.flatnonzero(np.arange(n - size + 1) + size <= room)
    return mix(total[starts]), starts


def beginnings(words: Words, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of each word, or of the whole word if it is shorter."""
    total = np.zeros(len(words.starts), np.uint64)
    for k in range(size):
        at = words.starts + k
        inside = at < words.ends
        total[inside] += WORD[words.data[at[inside]]] * _UP[k]
    return mix(total)
