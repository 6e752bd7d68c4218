"""A table of bits that tells which keys may be in a DataFrame, small enough for every task."""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB, if the number of keys isn't given.  The more there are, the more others pass as well.
BITS = 1 << 24
#: 256 MB, however many keys are given.
MOST_BITS = 1 << 31


def key_bits(keys: DataFrame, count: int = 0) -> np.ndarray:
    """The bits of a column ``key`` of 64-bit hashes, combined in Spark, 64 to a row.

    With the ``count`` of keys the table has at least eight bits for each, up to :data:`MOST_BITS`.
    """
    size = min(max(BITS, 1 << (8 * count).bit_length()), MOST_BITS)
    rows = keys.groupBy(F.expr(f"cast((key & {size - 1}) div 64 as int)").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((key & {size - 1}) % 64 as int))")).alias("bits")).toArrow().to_pandas()
    table = np.zeros(size // 64, np.int64)
    table[rows["at"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def maybe_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set: always for keys of the DataFrame, seldom for others."""
    slot = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
