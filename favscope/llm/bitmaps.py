"""Bitmaps of a fixed size that stand for a set of 64-bit ids, built by Spark and small enough to broadcast at any scale.

An id in the set is always found. One outside it may be found too, so a bitmap saves
work and a later exact step decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def member_bits(ids: DataFrame, n_bits: int) -> np.ndarray:
    """A bitmap of ``n_bits`` bits, a power of two from 32,768 on, with the bit of every ``id`` set."""
    bit = F.col("id").bitwiseAND(n_bits - 1) + 1
    parts = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(n_bits // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def in_bitmap(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be in the set."""
    bit = ids & (8 * len(bitmap) - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
