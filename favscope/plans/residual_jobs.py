"""Jobs that set committed scores beside what posts really got.

Each takes ``(spark, base)``, where ``base`` also holds the table ``scores``: ``id``, ``fav_score``
and the ``dump_date`` of the posts that were scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from favscope.operators import residuals
from favscope.operators.vocabulary import VOCABULARY_CTE, tag_vocabulary
from favscope.plans.refresh import work_dir
from favscope.sources import csv_dumps, csv_files, dumps
from favscope.sources.dumps import CURRENT_POSTS_CTE, WINNER_ORDER_SQL


def _scored(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return residuals.scored_live_posts(dumps.load(spark, base, "posts"), dumps.load(spark, base, "scores"), columns)


def rating_residual_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per content rating: live posts, and the mean target and adjusted score of the scored ones."""
    return residuals.by_rating(_scored(spark, base, "rating"))


def expectation_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Mean expected and observed favourites in each tenth of the scored live posts, by score."""
    return residuals.calibration(_scored(spark, base))


def uploader_smoothed_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Uploaders ranked by the last value of the moving average of their posts' adjusted scores."""
    return residuals.smoothed_leaderboard(_scored(spark, base, "uploader_id"))


def tag_pair_residual(spark: SparkSession, base: str) -> DataFrame:
    """Mean adjusted score of the posts that carry both tags of each frequent pair."""
    return residuals.tag_pairs(_scored(spark, base, "tag_string"), tag_vocabulary(dumps.load(spark, base, "tags")))


def score_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each post's adjusted score moved from the second newest dump to the newest."""
    posts, scores = dumps.load(spark, base, "posts"), dumps.load(spark, base, "scores")
    dates = sorted(r[0] for r in posts.select("dump_date").distinct().collect())
    previous = dates[-2] if len(dates) > 1 else dates[-1] - dt.timedelta(days=1)
    return residuals.drift(*(residuals.scored_live_posts(posts, scores, date=d) for d in (previous, dates[-1])))


def export_scored_posts(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write every live post with all its columns and its ``fav_score`` as CSV, and read the files back.

    Without ``path`` the files go to a folder under the one that ``spark.checkpoint.dir`` names.
    """
    path = path or work_dir(spark, base, "scored-posts")
    posts = dumps.load(spark, base, "posts")
    date = dumps.latest_dump_date(posts)
    names = [f.name for f in csv_dumps.SCHEMAS["posts"]]
    out = dumps.live_current_posts(posts, [*names, "dump_date"]).join(
        residuals.best_scores(dumps.load(spark, base, "scores"), date), "id", "left")
    csv_files.write_csv(out, path)
    return csv_files.read_csv(spark, path, out.schema)


SCORED_CTE = f"""{CURRENT_POSTS_CTE},
spread AS (SELECT median(fav_count) AS middle, stddev_samp(fav_count) AS deviation FROM live_posts),
best AS (
  SELECT id, max(fav_score) AS fav_score FROM scores WHERE dump_date = (SELECT max(dump_date) FROM posts) GROUP BY id
),
scored AS (
  SELECT *, target - fav_score AS adjusted_score
  FROM (SELECT *, CASE WHEN coalesce(deviation, 0) = 0 THEN 0.0 ELSE (fav_count - middle) / deviation END AS target
        FROM live_posts, spread) LEFT JOIN best USING (id)
)"""

RATING_RESIDUAL_SUMMARY_SQL = f"""
WITH {SCORED_CTE}
SELECT rating, count(*) AS posts, avg(target) FILTER (fav_score IS NOT NULL) AS mean_target, avg(adjusted_score) AS mean_adjusted
FROM scored GROUP BY rating
"""

EXPECTATION_CALIBRATION_SQL = f"""
WITH {SCORED_CTE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY fav_score, id) AS r, count(*) OVER () AS n FROM scored WHERE fav_score IS NOT NULL
)
SELECT CAST(10 * (r - 1) // n + 1 AS INTEGER) AS band, count(*) AS posts, avg(fav_score) AS mean_expected, avg(target) AS mean_observed
FROM ranked GROUP BY band
"""

UPLOADER_SMOOTHED_LEADERBOARD_SQL = f"""
WITH {SCORED_CTE},
aged AS (
  SELECT *, row_number() OVER (PARTITION BY uploader_id ORDER BY id DESC) - 1 AS later FROM scored WHERE adjusted_score IS NOT NULL
),
ends AS (
  SELECT uploader_id, count(*) AS posts, sum(0.1 * 0.9 ** later * adjusted_score) / (1 - 0.9 ** count(*)) AS smoothed
  FROM aged GROUP BY uploader_id
)
SELECT row_number() OVER (ORDER BY smoothed DESC, uploader_id) AS position, * FROM ends
"""

TAG_PAIR_RESIDUAL_SQL = f"""
WITH {SCORED_CTE}, {VOCABULARY_CTE},
carried AS (
  SELECT DISTINCT id, adjusted_score, tag FROM (SELECT id, adjusted_score, unnest(string_split(tag_string, ' ')) AS tag FROM scored)
  WHERE tag IN (SELECT name FROM vocabulary)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, avg(a.adjusted_score) AS mean_adjusted
FROM carried a JOIN carried b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag HAVING 100 * count(*) >= (SELECT count(*) FROM live_posts)
"""

SCORE_DRIFT_SQL = f"""
WITH dates AS (SELECT DISTINCT dump_date FROM posts ORDER BY dump_date DESC LIMIT 2),
live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dump_date, id ORDER BY {WINNER_ORDER_SQL}) AS place
    FROM posts WHERE dump_date IN (SELECT dump_date FROM dates)
  ) WHERE place = 1 AND is_deleted = 'f'
),
spread AS (SELECT dump_date, median(fav_count) AS middle, stddev_samp(fav_count) AS deviation FROM live GROUP BY dump_date),
best AS (SELECT id, dump_date, max(fav_score) AS fav_score FROM scores GROUP BY id, dump_date),
adjusted AS (
  SELECT id, dump_date,
         CASE WHEN coalesce(deviation, 0) = 0 THEN 0.0 ELSE (fav_count - middle) / deviation END - fav_score AS adjusted_score
  FROM live JOIN spread USING (dump_date) JOIN best USING (id, dump_date)
)
SELECT id, a.adjusted_score AS previous, b.adjusted_score AS latest, b.adjusted_score - a.adjusted_score AS drift
FROM adjusted a JOIN adjusted b USING (id)
WHERE a.dump_date = (SELECT min(dump_date) FROM dates) AND b.dump_date = (SELECT max(dump_date) FROM dates)
  AND a.dump_date < b.dump_date
"""

EXPORT_SCORED_POSTS_SQL = f"""
WITH {SCORED_CTE}
SELECT id, uploader_id, created_at, md5, source, rating, image_width, image_height, tag_string, fav_count, file_ext, parent_id,
       file_size, comment_count, description, duration, updated_at, is_deleted, is_pending, is_flagged, score, up_score,
       down_score, dump_date, fav_score
FROM scored
"""
