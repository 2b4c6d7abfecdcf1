"""Feature hashing of tag ids into embedding buckets (Bloom embeddings).

The hash works on 32-bit two's-complement integers with wraparound and an
arithmetic right shift::

    m(x) = (x >> 16) XOR x
    H(x) = m(c * m(c * m(x))),  c = 0x45D9F3B

Rounds are chained, ``h1 = H(v)``, ``h2 = H(h1)`` and so on, and the buckets of
a value are ``h1 mod B``, ``B - 1 - (h2 mod B)``, ``h3 mod B`` and
``B - 1 - (h4 mod B)`` with non-negative remainders.

Spark has no wrapping 32-bit multiply under ANSI mode, so values are carried
in longs: the product of an int32 and ``c`` fits in 59 bits, and
``(p << 32) >> 32`` wraps it back to int32. Every round is one fold over its
five stages, because ``m`` names its input twice and a nested expression would
double in size at every stage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_MULTIPLIER = 0x45D9F3B
HASH_ROUNDS = 4
DEFAULT_BUCKETS = 4096


def _wrap32(x: Column) -> Column:
    return F.shiftright(F.shiftleft(x, 32), 32)


def hash_round(x: Column) -> Column:
    """``H(x)``: five stages (mix, multiply, mix, multiply, mix) folded over a short sequence.

    Expressed as one ``aggregate`` so the expression stays the same size
    whatever the stage count; a chain of aliased projections instead makes the
    optimizer's constraint inference grow exponentially once a join sits on
    top of it.
    """
    def stage(acc, i):
        mixed = F.shiftright(acc, 16).bitwiseXOR(acc)
        multiplied = _wrap32(acc * F.lit(HASH_MULTIPLIER))
        return F.when(i % 2 == 1, mixed).otherwise(multiplied)

    return F.aggregate(F.sequence(F.lit(1), F.lit(5)), x.cast("long"), stage)


def with_hash_rounds(df: DataFrame, value_col: str, prefix: str = "_h", rounds: int = HASH_ROUNDS) -> DataFrame:
    """Add columns ``{prefix}1`` .. ``{prefix}{rounds}``: the chained hash of ``value_col``."""
    out = df.withColumn(f"{prefix}1", hash_round(F.col(value_col)))
    for r in range(2, rounds + 1):
        out = out.withColumn(f"{prefix}{r}", hash_round(F.col(f"{prefix}{r - 1}")))
    return out


def bucket_of(h: Column, rnd: int, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of round ``rnd`` (1-based) from its hash value; even rounds are complemented."""
    rem = F.pmod(h, F.lit(buckets))
    return (F.lit(buckets - 1) - rem if rnd % 2 == 0 else rem).cast("int")


def hash_rounds_np(values: np.ndarray, rounds: int = HASH_ROUNDS) -> list[np.ndarray]:
    """The same chained hash on NumPy arrays, for use inside Arrow batches."""
    x, out = np.asarray(values).astype(np.int32), []
    factor = np.int32(HASH_MULTIPLIER)
    with np.errstate(over="ignore"):
        for _ in range(rounds):
            x = (x ^ (x >> 16)) * factor
            x = (x ^ (x >> 16)) * factor
            x = x ^ (x >> 16)
            out.append(x.astype(np.int64))
    return out


def buckets_np(values: np.ndarray, buckets: int = DEFAULT_BUCKETS, rounds: int = HASH_ROUNDS) -> np.ndarray:
    """Bucket matrix of shape ``values.shape + (rounds,)``."""
    hs = hash_rounds_np(values, rounds)
    cols = []
    for r, h in enumerate(hs, start=1):
        rem = np.mod(h, buckets)
        cols.append(buckets - 1 - rem if r % 2 == 0 else rem)
    return np.stack(cols, axis=-1).astype(np.int64)
