"""One table of dated versions in place of a full copy of every dump.

A version says what a post looked like from its dump ``valid_from`` on, up to but not including
``valid_to`` (null: still so in the newest dump). A post that is missing from a dump has no version there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favscope.sources.dumps import one_row_per_post

_SPAN = ("first", "last")


def _numbered(dates: list[dt.date]):
    """Columns for the place of a date among ``dates`` and for the date at a place."""
    places = F.create_map(*[F.lit(v) for k, date in enumerate(dates) for v in (date, k)])
    return (lambda date: places[date]), (lambda place: F.get(F.array(*[F.lit(d) for d in dates]), place))


def _folded(spans: DataFrame) -> DataFrame:
    """Join neighbouring spans of a post that do not differ."""
    content = F.struct(*[c for c in spans.columns if c not in _SPAN])
    in_order = Window.partitionBy("id").orderBy("first")
    follows = content.eqNullSafe(F.lag(content).over(in_order)) & (F.col("first") == F.lag("last").over(in_order) + 1)
    numbered = spans.withColumn("_new", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("_version", F.sum("_new").over(in_order))
    kept = [F.first(c).alias(c) for c in spans.columns if c not in (*_SPAN, "id")]
    return numbered.groupBy("id", "_version").agg(F.min("first").alias("first"), F.max("last").alias("last"), *kept).drop("_version")


def with_dump(history: DataFrame | None, dates: list[dt.date], rows: DataFrame, date: dt.date) -> DataFrame:
    """``history``, which holds the dumps of ``dates``, with one more dump, in whatever order dumps arrive.

    A version that spans the new dump's date is cut there, the dump's rows are put in, and neighbours that
    do not differ are joined again. A dump that is in already changes nothing.
    """
    if date in dates:
        return history
    all_dates = sorted([*dates, date])
    place_of, date_at = _numbered(all_dates)
    new = all_dates.index(date)
    spans = one_row_per_post(rows.drop("dump_date")).withColumns({"first": F.lit(new), "last": F.lit(new)})
    if history is not None:
        last = F.coalesce(place_of(F.col("valid_to")), F.lit(len(all_dates))) - 1
        # A version that ended at the dump after the new one ended before the new one too, as far as is known.
        last = F.when(last == new, last - 1).otherwise(last)
        old = history.withColumns({"first": place_of(F.col("valid_from")), "last": last}).drop("valid_from", "valid_to")
        before = old.where(F.col("first") < new).withColumn("last", F.least("last", F.lit(new - 1)))
        after = old.where(F.col("last") > new).withColumn("first", F.greatest("first", F.lit(new + 1)))
        spans = spans.unionByName(before).unionByName(after)
    rest = [c for c in spans.columns if c not in ("id", *_SPAN)]
    return _folded(spans).select("id", date_at(F.col("first")).alias("valid_from"), date_at(F.col("last") + 1).alias("valid_to"), *rest)


def at(history: DataFrame, date: dt.date) -> DataFrame:
    """The posts of a dump as they were, one row per id."""
    valid = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return history.where(valid).drop("valid_from", "valid_to").withColumn("dump_date", F.lit(date))
