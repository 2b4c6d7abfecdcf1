"""Cleaning, filling and standardising live posts into the regressor's inputs.

Order matters: deleted posts are dropped before the creation-time backfill
and before any statistic, so they neither supply nor receive values. The
scaling statistics (median and sample deviation per measure) form a small
table that is saved with the model, so a later dump is scaled exactly as the
training dump was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.functions.tags import count_tags
from favscope.functions.timestamps import DEFAULT_EPOCH, hours_since, parse_dump_time
from favscope.operators.ordered import DEFAULT_MAX_ROWS, fill_backward, fill_forward
from favscope.operators.selection import values_at

MEASURES = ("age", "fav_count", "tag_count", "up_score", "down_score", "comment_count")
COUNTERS = ("fav_count", "up_score", "down_score", "comment_count")
RAW_COLUMNS = ("id", "created_at", "rating", "tag_string", "fav_count", "up_score", "down_score", "comment_count")


def backfill_created(live_posts: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Parse ``created_at`` and fill nulls from the next live post in id order.

    Adds ``filled``: true where the value came from another post. Trailing
    nulls stay null.
    """
    parsed = live_posts.withColumn("_created_raw", parse_dump_time(F.col("created_at")))
    out = fill_backward(parsed, "_created_raw", "id", max_rows=max_rows, out_col="created_at")
    return out.withColumn("filled", F.col("_created_raw").isNull() & F.col("created_at").isNotNull()) \
        .drop("_created_raw")


def raw_measures(live_posts: DataFrame, epoch: dt.datetime = DEFAULT_EPOCH,
                 max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per live post: the six measures as doubles, before scaling, plus ``rating``."""
    filled = backfill_created(live_posts, max_rows)
    return filled.select(
        "id",
        hours_since(F.col("created_at"), epoch).cast("double").alias("age"),
        "rating",
        F.col("fav_count").cast("double").alias("fav_count"),
        count_tags(F.col("tag_string")).cast("double").alias("tag_count"),
        F.col("up_score").cast("double").alias("up_score"),
        F.col("down_score").cast("double").alias("down_score"),
        F.col("comment_count").cast("double").alias("comment_count"),
    )


def scaler_statistics(measures: DataFrame, names=MEASURES) -> DataFrame:
    """One row per measure: non-null count, exact median and sample deviation.

    One aggregation pass computes all of them; ``median`` interpolates, so an
    even count gives the mean of the middle two.
    """
    aggs = []
    for m in names:
        aggs += [F.count(m).alias(f"{m}__n"), F.median(m).alias(f"{m}__median"),
                 F.stddev_samp(m).alias(f"{m}__stddev")]
    wide = measures.agg(*aggs)
    stack = ", ".join(f"'{m}', `{m}__n`, `{m}__median`, `{m}__stddev`" for m in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (measure, n, median, stddev)") \
        .select("measure", F.col("n").cast("long"), F.col("median").cast("double"), F.col("stddev").cast("double"))


def bounded_scaler_statistics(measures: DataFrame, names=MEASURES) -> DataFrame:
    """As :func:`scaler_statistics`, with exact medians in bounded memory.

    ``median`` keeps every distinct value in one task. Here the values in the middle are narrowed down instead,
    in a few passes over a stored copy of the measures.
    """
    stored = measures.select(*names).checkpoint()
    wide = stored.agg(*[f(m).alias(f"{m}__{part}") for m in names for part, f in (("n", F.count), ("stddev", F.stddev_samp))]).first()
    rows = []
    for m in names:
        n = wide[f"{m}__n"]
        middle = values_at(stored, m, [(n - 1) // 2, n // 2]) if n else {}
        median = (middle[(n - 1) // 2] + middle[n // 2]) / 2 if n else None
        rows.append((m, n, None if median is None else float(median), wide[f"{m}__stddev"]))
    return measures.sparkSession.createDataFrame(rows, "measure string, n long, median double, stddev double")


def approx_scaler_statistics(measures: DataFrame, names=COUNTERS, accuracy: int = 10_000) -> DataFrame:
    """As :func:`scaler_statistics` with a bounded-memory approximate median.

    ``percentile_approx`` with ``accuracy`` ``a`` has rank error at most
    ``n / a``; the default keeps it far inside one percent of ``n``.
    """
    aggs = []
    for m in names:
        aggs += [F.count(m).alias(f"{m}__n"), F.percentile_approx(m, 0.5, accuracy).alias(f"{m}__median"),
                 F.stddev_samp(m).alias(f"{m}__stddev")]
    wide = measures.agg(*aggs)
    stack = ", ".join(f"'{m}', `{m}__n`, cast(`{m}__median` as double), `{m}__stddev`" for m in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (measure, n, median, stddev)") \
        .select("measure", F.col("n").cast("long"), F.col("median").cast("double"), F.col("stddev").cast("double"))


def stats_dict(stats: DataFrame) -> dict:
    """The statistics table (one row per measure, a handful of rows) as literals for expressions."""
    return {r["measure"]: (r["median"], r["stddev"]) for r in stats.collect()}


def scaled(value, median, stddev):
    """``(x - median) / stddev``; zero or undefined deviation gives 0, null stays null."""
    x = F.col(value) if isinstance(value, str) else value
    if stddev is None or stddev == 0 or stddev != stddev or median is None:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x - F.lit(float(median))) / F.lit(float(stddev))


def standardize(measures: DataFrame, stats: dict, names=MEASURES) -> DataFrame:
    """Replace each named column by its standardised value under ``stats``."""
    return measures.withColumns({m: scaled(m, *stats[m]) for m in names if m in stats})


def fill_scaled_age(prepared: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """After scaling, a null ``age`` takes the previous live post's scaled age in id order."""
    return fill_forward(prepared, "age", "id", max_rows=max_rows)


def prepare(live_posts: DataFrame, stats: dict | None = None, epoch: dt.datetime = DEFAULT_EPOCH,
            max_rows: int = DEFAULT_MAX_ROWS, large: bool = False):
    """Live posts to standardised measures. Returns ``(prepared, stats_table)``.

    With ``stats`` given (from a saved model) nothing is refitted. Medians are exact either way; ``large`` finds
    them in bounded memory.
    """
    measures = raw_measures(live_posts, epoch, max_rows)
    table = None
    if stats is None:
        table = bounded_scaler_statistics(measures) if large else scaler_statistics(measures)
        stats = stats_dict(table)
    return standardize(measures, stats), (table, stats)
