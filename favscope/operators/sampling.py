"""Seeded sampling, batching and shuffling of posts.

Every draw is a function of ``(seed, id)`` only: rows are ordered by
``xxhash64(seed, id)``, so results never depend on file order, partitioning
or retries after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from favscope.operators.ordered import DEFAULT_MAX_ROWS, positions
from favscope.operators.selection import values_at

DEFAULT_BATCH = 4096


def seeded_hash(seed: int, id_col: str = "id") -> Column:
    """A uniform 64-bit hash of the id under ``seed``."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.col(id_col).cast("long"))


def sample(df: DataFrame, size: int = DEFAULT_BATCH, seed: int = 0) -> DataFrame:
    """``min(size, N)`` distinct rows, each equally likely: the smallest hashes.

    Planned as a map-side top-k, so only ``size`` rows per partition move.
    """
    keyed = df.withColumn("_h", seeded_hash(seed))
    return keyed.orderBy("_h", "id").limit(size).drop("_h")


def shuffle_positions(df: DataFrame, seed: int = 0, max_rows: int = DEFAULT_MAX_ROWS,
                      out_col: str = "position") -> DataFrame:
    """A seeded permutation: ``position`` 1..N by hash order, computed chunk-wise."""
    keyed = df.withColumn("_h", seeded_hash(seed))
    return positions(keyed, "_h", "id", max_rows=max_rows, out_col=out_col).drop("_h")


def assign_batches(df: DataFrame, batch_size: int = DEFAULT_BATCH, seed: int = 0,
                   max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Split rows into batches of ``batch_size`` in seeded order; only the last batch is short."""
    ranked = shuffle_positions(df, seed, max_rows, out_col="_rank")
    return ranked.withColumn("batch", F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("int")).drop("_rank")


def with_heldout(df: DataFrame, fraction: float = 0.1, seed: int = 0, out_col: str = "_held") -> DataFrame:
    """Mark ``round(fraction * N)`` rows as held out: those with the smallest hashes of their ids.

    Only the largest of these hashes is looked up. Nothing is sorted, so the result can be read many times.
    """
    held = int(round(fraction * df.count()))
    if not held:
        return df.withColumn(out_col, F.lit(False))
    last = values_at(df.select(seeded_hash(seed).alias("_h")), "_h", [held - 1])[held - 1]
    return df.withColumn(out_col, seeded_hash(seed) <= F.lit(last))
