"""Exact order statistics of columns of any size: medians, and the rows at given ranks.

Nothing is sorted as a whole. A quantile sketch of fixed size first brackets each wanted
rank between two values, and a count of what lies below the bracket turns the rank into
one inside it. Brackets narrow until few distinct values are left, and those are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch of this accuracy misplaces a rank by at most one row in so many.
ACCURACY = 10_000
#: Distinct values that are counted one by one.
COUNTED_VALUES = 20_000


def values_at(df: DataFrame, column: str, ranks: list[int], counted: int = COUNTED_VALUES) -> dict[int, float]:
    """The values at some ranks, counted from 0, of a numeric column in ascending order; nulls are left out."""
    return {rank: _value_at(df.select(F.col(column).alias("v")).where("v is not null"), rank, counted) for rank in sorted(set(ranks))}


def _value_at(values: DataFrame, rank: int, counted: int):
    """The value at ``rank``, by narrowing the range that holds it."""
    before = 0
    while True:
        inside = values.agg(F.count("*").alias("n"), F.approx_count_distinct("v").alias("kinds"), F.min("v"), F.max("v")).first()
        n, kinds, low, high = inside
        if low == high:
            return low
        if kinds <= counted:
            for value, times in values.groupBy("v").count().orderBy("v").toLocalIterator():
                if rank < before + times:
                    return value
                before += times
        share = (rank - before) / n
        near = values.agg(F.percentile_approx("v", [max(0.0, share - 2 / ACCURACY), min(1.0, share + 2 / ACCURACY)], ACCURACY)).first()[0]
        below, upto = values.agg(F.count_if(F.col("v") < near[0]), F.count_if(F.col("v") <= near[1])).first()
        # Whatever the sketch's error, the rank lies in one of these three ranges.
        if rank < before + below:
            values = values.where(F.col("v") < near[0])
        elif rank < before + upto:
            values, before = values.where(F.col("v").between(*near)), before + below
        else:
            values, before = values.where(F.col("v") > near[1]), before + upto
