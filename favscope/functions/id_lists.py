"""Member lists of pools, written as ``{a,b,c}`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"


def member_items(post_ids: Column) -> Column:
    """The list text stripped of braces and split on commas; empty items are dropped.

    ``'{}'`` gives an empty array and null gives null.
    """
    items = F.split(F.btrim(post_ids, F.lit("{}")), ",", -1)
    return F.filter(items, lambda item: item != F.lit(""))


def item_as_long(item: Column) -> Column:
    """A member item read as a long; an item that is not a whole number fails the job."""
    return F.when(
        ~item.rlike(WHOLE_NUMBER),
        F.raise_error(F.concat(F.lit("pool member is not a whole number: "), item)).cast("long"),
    ).otherwise(item.cast("long"))
