"""Landing, validation, merging and the scheduled daily refresh.

Work folders default to sub-folders of ``spark.checkpoint.dir``; every step
that commits output skips work that is already committed, so a stopped run
resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favscope.operators import curation, merge, pools as pool_ops, validation
from favscope.plans import scoring
from favscope.session import checkpoint_root, qualified_path
from favscope.sources import dumps, landing
from favscope.sources.dumps import WINNER_ORDER_SQL

DEFAULT_RUN_DATE = dt.date(2026, 12, 1)


def work_dir(spark: SparkSession, base: str, name: str) -> str:
    digest = hashlib.sha1(qualified_path(spark, base).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/favscope/{name}-{digest}"


def _sources(spark, base):
    return {name: dumps.load(spark, base, name) for name in landing.DUMP_TABLES}


def ingest_daily_dumps(spark: SparkSession, base: str, run_date: dt.date = DEFAULT_RUN_DATE,
                       root: str | None = None) -> DataFrame:
    """Land posts, tags and pools from the run date's dump (or the day before), reporting the dump used."""
    root = root or work_dir(spark, base, "landing")
    return landing.land(spark, _sources(spark, base), root, run_date)


def validate_posts_dump(spark: SparkSession, base: str) -> DataFrame:
    """Rule violations of the newest posts dump; violating rows go to a quarantine table."""
    quarantine = f"{work_dir(spark, base, 'quarantine')}/posts"
    return validation.validate_posts(dumps.load(spark, base, "posts"), quarantine)


def validate_pools_dump(spark: SparkSession, base: str) -> DataFrame:
    """Rule violations of the newest pools dump; badly formatted lists go to a quarantine table."""
    quarantine = f"{work_dir(spark, base, 'quarantine')}/pools"
    return validation.validate_pools(dumps.load(spark, base, "pools"), dumps.load(spark, base, "posts"), quarantine)


def merge_posts_dump(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Upsert the newest posts dump into a stored table that holds the previous dump.

    The store keeps versions ``v0001``, ``v0002``... each committed atomically;
    the newest committed version is the table. Dumps may arrive in any order,
    and each is merged once: a small committed table marks its date.
    """
    store = store or work_dir(spark, base, "posts-store")
    posts = dumps.load(spark, base, "posts")
    dates = sorted(r[0] for r in posts.select("dump_date").distinct().collect())
    for date in dates:
        done = f"{store}/merged-{date}"
        if landing.committed(spark, done):
            continue
        version = _latest_version(spark, store)
        stored = spark.read.parquet(version) if version else None
        merged = merge.upsert(stored, posts.where(F.col("dump_date") == F.lit(date)))
        landing.commit_table(merged, f"{store}/v{_version_number(version) + 1:04d}")
        landing.commit_table(spark.range(1), done)
    return spark.read.parquet(_latest_version(spark, store)).select(*merge.MERGED_COLUMNS)


def _version_number(path: str | None) -> int:
    return 0 if path is None else int(path.rstrip("/").rsplit("/v", 1)[1])


def _latest_version(spark: SparkSession, store: str) -> str | None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(store)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("v")
                   and ".tmp-" not in s.getPath().getName())
    for name in reversed(names):
        path = f"{store}/{name}"
        if landing.committed(spark, path):
            return path
    return None


def daily_refresh(spark: SparkSession, base: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Land the day's dumps, score live posts with a fitted or committed model, curate the top 32 link.

    Returns one row: the dumps used, the number of ids chosen and the link's
    query string. Scores, the curated ids and the link are written next to the
    landed snapshots.
    """
    root = work_dir(spark, base, "daily")
    report = landing.land(spark, _sources(spark, base), f"{root}/landing", run_date).collect()
    used = {r["table_name"]: r["dump_date"] for r in report}
    snap = {name: landing.read_snapshot(spark, f"{root}/landing", name, date) for name, date in used.items()}
    scores_path = f"{root}/scores-{used['posts'].isoformat()}"
    if not landing.committed(spark, scores_path):
        model_dir = f"{root}/model-{used['posts'].isoformat()}"
        weights, spec, features = scoring.fit_or_load_features(spark, snap["posts"], snap["tags"], model_dir)
        landing.commit_table(scoring.score(features, weights, spec), scores_path)
    scores = spark.read.parquet(scores_path)
    posts = dumps.current_posts(snap["posts"], ["id", "rating", "file_ext", "tag_string", "fav_count", "is_deleted"])
    chosen = curation.curate(scores, dumps.live(posts), pool_ops.pooled_post_ids(snap["pools"]))
    # The link is built from the written selection, so curation runs once.
    chosen.write.mode("overwrite").parquet(f"{root}/curated-{run_date.isoformat()}")
    link = curation.selection_link(spark.read.parquet(f"{root}/curated-{run_date.isoformat()}"))
    link.write.mode("overwrite").parquet(f"{root}/link-{run_date.isoformat()}")
    text = ",".join(f"{name}={used[name].isoformat()}" for name in ("posts", "pools", "tags"))
    return spark.read.parquet(f"{root}/link-{run_date.isoformat()}").select(
        F.lit(text).alias("dumps_used"), "n_ids", "query")


# Reference statements in DuckDB SQL over the dump tables.

INGEST_DAILY_DUMPS_SQL = """
WITH chosen AS (
  SELECT 'posts' AS table_name,
         CASE WHEN EXISTS (SELECT 1 FROM posts WHERE dump_date = DATE '2026-12-01') THEN DATE '2026-12-01'
              ELSE DATE '2026-11-30' END AS dump_date
  UNION ALL
  SELECT 'tags',
         CASE WHEN EXISTS (SELECT 1 FROM tags WHERE dump_date = DATE '2026-12-01') THEN DATE '2026-12-01'
              ELSE DATE '2026-11-30' END
  UNION ALL
  SELECT 'pools',
         CASE WHEN EXISTS (SELECT 1 FROM pools WHERE dump_date = DATE '2026-12-01') THEN DATE '2026-12-01'
              ELSE DATE '2026-11-30' END
)
SELECT c.table_name, c.dump_date,
       CASE c.table_name
         WHEN 'posts' THEN (SELECT count(*) FROM posts p WHERE p.dump_date = c.dump_date)
         WHEN 'tags' THEN (SELECT count(*) FROM tags t WHERE t.dump_date = c.dump_date)
         ELSE (SELECT count(*) FROM pools o WHERE o.dump_date = c.dump_date) END AS rows
FROM chosen c
"""

MERGE_POSTS_DUMP_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dump_date, id ORDER BY {WINNER_ORDER_SQL}) AS _rn FROM posts
),
per_dump AS (SELECT * FROM ranked WHERE _rn = 1),
newest AS (SELECT * FROM per_dump WHERE dump_date = DATE '2026-12-01'),
older AS (SELECT * FROM per_dump WHERE dump_date = DATE '2026-11-30' AND id NOT IN (SELECT id FROM newest))
SELECT id, created_at, updated_at, rating, tag_string, fav_count, up_score, down_score, comment_count,
       file_ext, is_deleted, dump_date
FROM (SELECT * FROM newest UNION ALL SELECT * FROM older)
"""

VALIDATE_POSTS_DUMP_SQL = r"""
WITH rows AS (SELECT * FROM posts WHERE dump_date = (SELECT max(dump_date) FROM posts)),
flags AS (
  SELECT
    coalesce(rating NOT IN ('s', 'q', 'e'), true) AS bad_rating,
    coalesce(is_deleted NOT IN ('t', 'f'), true) AS bad_flag,
    created_at IS NULL AS null_created,
    (created_at IS NOT NULL AND NOT coalesce(regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
        AND try_strptime(split_part(created_at, '.', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
    OR (updated_at IS NOT NULL AND NOT coalesce(regexp_matches(updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
        AND try_strptime(split_part(updated_at, '.', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_timestamp,
    coalesce(tag_string = '' OR starts_with(tag_string, ' ') OR ends_with(tag_string, ' ') OR contains(tag_string, '  '), false)
      AS empty_tag_token,
    coalesce(fav_count < 0 OR up_score < 0 OR comment_count < 0 OR down_score > 0, false) AS negative_count
  FROM rows
),
distinct_rows AS (SELECT DISTINCT * FROM rows)
SELECT 'bad_rating' AS rule, count(*) FILTER (WHERE bad_rating) AS violations FROM flags
UNION ALL SELECT 'bad_flag', count(*) FILTER (WHERE bad_flag) FROM flags
UNION ALL SELECT 'null_created', count(*) FILTER (WHERE null_created) FROM flags
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (WHERE bad_timestamp) FROM flags
UNION ALL SELECT 'empty_tag_token', count(*) FILTER (WHERE empty_tag_token) FROM flags
UNION ALL SELECT 'negative_count', count(*) FILTER (WHERE negative_count) FROM flags
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM rows) - (SELECT count(*) FROM distinct_rows)
UNION ALL SELECT 'conflicting_id', (SELECT count(*) FROM (SELECT id FROM distinct_rows GROUP BY id HAVING count(*) > 1))
"""

VALIDATE_POOLS_DUMP_SQL = r"""
WITH p AS (SELECT * FROM pools WHERE dump_date = (SELECT max(dump_date) FROM pools)),
items AS (
  SELECT id, CAST(item AS BIGINT) AS post_id FROM (
    SELECT id, unnest(list_filter(string_split(trim(post_ids, '{}'), ','), lambda x: x <> '')) AS item
    FROM p WHERE post_ids IS NOT NULL
  ) WHERE regexp_matches(item, '^[0-9]+$')
),
post_ids AS (SELECT DISTINCT id FROM posts WHERE dump_date = (SELECT max(dump_date) FROM posts))
SELECT 'null_list' AS rule, count(*) FILTER (WHERE post_ids IS NULL) AS violations FROM p
UNION ALL SELECT 'empty_list', count(*) FILTER (WHERE post_ids = '{}') FROM p
UNION ALL SELECT 'bad_format', count(*) FILTER (WHERE post_ids <> '{}' AND NOT regexp_matches(post_ids, '^\{[0-9]+(,[0-9]+)*\}$')) FROM p
UNION ALL SELECT 'repeated_member', coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM items GROUP BY id, post_id)), 0)
UNION ALL SELECT 'missing_post', (SELECT count(*) FROM items WHERE post_id NOT IN (SELECT id FROM post_ids))
"""


# ---------------------------------------------------------------------------
# Streaming versions
# ---------------------------------------------------------------------------

def _table_paths(base: str) -> dict:
    return {name: f"{base.rstrip('/')}/{name}.parquet" for name in landing.DUMP_TABLES}


def stream_ingest_dumps(spark: SparkSession, base: str) -> DataFrame:
    """Stream the dump tables into the landing area; the newest dump per table and its rows."""
    from favscope.streaming import dumps as streams
    return streams.ingest(spark, _table_paths(base), work_dir(spark, base, "stream-landing"))


def stream_upsert_posts(spark: SparkSession, base: str) -> DataFrame:
    """Keep a posts table current from streamed dump rows, one row per post id."""
    from favscope.streaming import dumps as streams
    return streams.upsert_posts(spark, _table_paths(base)["posts"], work_dir(spark, base, "stream-upsert"))


def stream_score_new_posts(spark: SparkSession, base: str) -> DataFrame:
    """Score streamed posts rows with the committed model, appending scores for new or changed live rows."""
    from favscope.streaming import dumps as streams
    posts, tags = dumps.load(spark, base, "posts"), dumps.load(spark, base, "tags")
    weights, spec, vocab, codes, stats, _ = scoring.fit_or_load(spark, posts, tags,
                                                                scoring.default_model_dir(spark, base))
    return streams.score_new_posts(spark, _table_paths(base)["posts"], work_dir(spark, base, "stream-scores"),
                                   weights, spec, vocab, codes, stats)


STREAM_INGEST_DUMPS_SQL = """
WITH counts AS (
  SELECT 'posts' AS table_name, dump_date, count(*) AS rows FROM posts GROUP BY dump_date
  UNION ALL SELECT 'tags', dump_date, count(*) FROM tags GROUP BY dump_date
  UNION ALL SELECT 'pools', dump_date, count(*) FROM pools GROUP BY dump_date
)
SELECT table_name, dump_date, rows FROM counts c
WHERE dump_date = (SELECT max(dump_date) FROM counts d WHERE d.table_name = c.table_name)
"""

STREAM_UPSERT_POSTS_SQL = f"""
SELECT id, updated_at, tag_string, fav_count, is_deleted, dump_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dump_date DESC, {WINNER_ORDER_SQL}) AS _rn FROM posts
) WHERE _rn = 1
"""
