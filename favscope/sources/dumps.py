"""Reading the landed dumps and reducing them to current rows.

A dump table holds one row per record per dump file, tagged with
``dump_date``. Readers select columns by name, so extra columns or another
column order in the files do not matter.

*Current* rows are those of the greatest ``dump_date``; exact repeats count
once, and an id with several different rows keeps the one with the latest
``updated_at`` (nulls lowest), then the largest ``fav_count``. Remaining ties
are broken by further columns so that the choice never depends on file order
or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from favscope.functions.timestamps import sortable_dump_time

POST_COLUMNS = (
    "id", "uploader_id", "created_at", "updated_at", "rating", "tag_string", "file_ext",
    "fav_count", "up_score", "down_score", "comment_count", "is_deleted",
)

#: What decides which row of a post counts.
ORDER_COLUMNS = (
    "id", "updated_at", "fav_count", "up_score", "comment_count", "down_score", "is_deleted", "tag_string", "created_at",
    "rating", "file_ext", "uploader_id",
)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``{base}/{name}.parquet``)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def latest_dump_date(df: DataFrame) -> dt.date | None:
    """The greatest ``dump_date`` of a table (one scalar; metadata-only on date-partitioned data)."""
    return df.agg(F.max("dump_date")).first()[0]


def latest_dump(df: DataFrame) -> DataFrame:
    """Rows of the greatest ``dump_date``, as a literal filter that reaches the scan."""
    newest = latest_dump_date(df)
    if newest is None:
        return df.limit(0)
    return df.where(F.col("dump_date") == F.lit(newest))


def _winner_order():
    """Newest update first, then most favourites. The other columns only make the choice the same everywhere."""
    return [c.desc_nulls_last() for c in (
        sortable_dump_time(F.col("updated_at")), *(F.col(name) for name in ORDER_COLUMNS if name != "id"))]


# Ordering of the winner within an id, in DuckDB spelling, for reference queries.
WINNER_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in ("TRY_CAST(updated_at AS TIMESTAMP)", *ORDER_COLUMNS[1:]))


def one_row_per_post(rows: DataFrame, newest_dump_first: bool = False) -> DataFrame:
    """Reduce rows to one per id by the winner order.

    With ``newest_dump_first`` rows of several dumps compete and the greatest
    ``dump_date`` wins first. ``row_number() = 1`` over ``partitionBy(id)``
    lets Spark insert a partial group limit before the shuffle, so repeated
    rows are dropped map-side.
    """
    order = _winner_order()
    if newest_dump_first:
        order = [F.col("dump_date").desc_nulls_last(), *order]
    w = Window.partitionBy("id").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_posts(posts: DataFrame, columns=None) -> DataFrame:
    """One row per post of the newest posts dump, with raw values."""
    newest = latest_dump(posts)
    if columns is not None:
        keep = list(dict.fromkeys([*columns, *ORDER_COLUMNS]))
        newest = newest.select(*keep)
    out = one_row_per_post(newest)
    return out.select(*columns) if columns is not None else out


def live(posts: DataFrame) -> DataFrame:
    """Posts whose ``is_deleted`` flag is exactly ``'f'``; null or other flags are not live."""
    return posts.where(F.col("is_deleted") == F.lit("f"))


def live_current_posts(posts: DataFrame, columns=None) -> DataFrame:
    """Live rows of the current posts."""
    cols = None if columns is None else list(dict.fromkeys([*columns, "is_deleted"]))
    out = live(current_posts(posts, cols))
    return out.select(*columns) if columns is not None else out


# DuckDB reference views for current and live posts, shared by the reference queries.
CURRENT_POSTS_CTE = f"""
latest_posts AS (
  SELECT * FROM posts WHERE dump_date = (SELECT max(dump_date) FROM posts)
),
current_posts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {WINNER_ORDER_SQL}) AS _rn
    FROM latest_posts
  ) WHERE _rn = 1
),
live_posts AS (
  SELECT * FROM current_posts WHERE is_deleted = 'f'
)"""

CURRENT_POSTS_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id, uploader_id, created_at, updated_at, rating, tag_string, file_ext,
       fav_count, up_score, down_score, comment_count, is_deleted
FROM current_posts
"""

LIVE_POSTS_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id, is_deleted, rating, fav_count FROM live_posts
"""
