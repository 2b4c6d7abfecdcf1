"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(small: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``small`` marked for broadcast when its rows take at most ``max_bytes`` as JSON text, else unchanged.

    Measuring runs one job over the small side; beyond the limit the join
    stays a shuffle join and adaptive execution handles skewed keys.
    """
    size = small.agg(F.sum(F.length(F.to_json(F.struct(*small.columns))))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small
