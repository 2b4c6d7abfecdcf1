"""Jobs on how posts hang together over time and with one another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favscope.operators import families, history, residuals
from favscope.plans.refresh import work_dir
from favscope.sources import dumps
from favscope.sources.dumps import CURRENT_POSTS_CTE
from favscope.sources.landing import commit_table, committed_parts


def stored_history(spark: SparkSession, store: str) -> tuple[DataFrame | None, list[dt.date]]:
    """The newest committed history of a store and the dumps it holds."""
    version = max(committed_parts(spark, f"{store}/history", "v"), default=0)
    if not version:
        return None, []
    dates = spark.read.parquet(f"{store}/dumps/v{version:04d}").collect()
    return spark.read.parquet(f"{store}/history/v{version:04d}"), sorted(r["dump_date"] for r in dates)


def take_in(spark: SparkSession, store: str, rows: DataFrame, date: dt.date) -> None:
    """Add the ``rows`` of one dump to the stored history; late and repeated dumps are welcome."""
    known, dates = stored_history(spark, store)
    if date in dates:
        return
    version = max(committed_parts(spark, f"{store}/history", "v"), default=0) + 1
    named = f"{store}/dumps/v{version:04d}"
    spark.createDataFrame([(d,) for d in [*dates, date]], "dump_date date").coalesce(1).write.mode("overwrite").parquet(named)
    commit_table(history.with_dump(known, dates, rows, date), f"{store}/history/v{version:04d}")


def post_history(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Fold all posts dumps into one stored table of dated versions."""
    store = store or work_dir(spark, base, "post-history")
    posts = dumps.load(spark, base, "posts")
    for (date,) in sorted(posts.select("dump_date").distinct().collect()):
        take_in(spark, store, posts.where(F.col("dump_date") == F.lit(date)), date)
    return stored_history(spark, store)[0]


def post_families(spark: SparkSession, base: str) -> DataFrame:
    """Live posts grouped through their parent links, with the best of each family marked."""
    posts = dumps.load(spark, base, "posts")
    current = dumps.current_posts(posts, ["id", "parent_id", "fav_count", "is_deleted"])
    return families.post_families(current, residuals.best_scores(dumps.load(spark, base, "scores"), dumps.latest_dump_date(posts)))


POST_FAMILIES_SQL = f"""
WITH RECURSIVE {CURRENT_POSTS_CTE},
links AS (
  SELECT id AS a, parent_id AS b FROM current_posts WHERE parent_id IS NOT NULL
  UNION SELECT parent_id, id FROM current_posts WHERE parent_id IS NOT NULL
),
reached AS (SELECT id, id AS other FROM live_posts UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a),
best_scores AS (
  SELECT id, max(fav_score) AS fav_score FROM scores WHERE dump_date = (SELECT max(dump_date) FROM posts) GROUP BY id
),
families AS (
  SELECT r.id, min(r.other) AS family_id, count(*) AS family_size FROM reached r JOIN live_posts p ON p.id = r.other GROUP BY r.id
)
SELECT id, family_id, family_size,
       row_number() OVER (PARTITION BY family_id ORDER BY fav_score * fav_count DESC NULLS LAST, id DESC) = 1 AS best
FROM families JOIN live_posts USING (id) LEFT JOIN best_scores USING (id)
"""
