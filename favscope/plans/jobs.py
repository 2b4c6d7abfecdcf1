"""Jobs over a folder of dump tables.

Every function here takes ``(spark, base)``, where ``base`` is a folder
holding ``posts.parquet``, ``tags.parquet`` and ``pools.parquet``, and returns
a DataFrame without running it. They are the entry points a scheduler calls;
the operators they compose live in :mod:`favscope.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favscope.functions.timestamps import hours_since, parse_dump_time
from favscope.operators import curation, pools as pool_ops
from favscope.operators.pools import POOL_MEMBERS_CTE, POOL_MEMBERS_SQL, POOLED_POST_IDS_SQL
from favscope.sources import dumps
from favscope.sources.dumps import CURRENT_POSTS_CTE, CURRENT_POSTS_SQL, LIVE_POSTS_SQL
from favscope.functions.tags import count_tags as _count_tags_expr
from favscope.operators import prepare as prep, sampling
from favscope.operators.ordered import smoothed_series
from favscope.operators import features as feat, vocabulary as vocab_ops
from favscope.operators.vocabulary import (
    BUCKET_LOAD_SQL, HASH_BUCKETS_SQL, TAG_VOCABULARY_LITERAL_SQL, TAG_VOCABULARY_SQL, VOCABULARY_CTE,
)


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return dumps.load(spark, base, "posts")


def _pools(spark: SparkSession, base: str) -> DataFrame:
    return dumps.load(spark, base, "pools")


def _tags(spark: SparkSession, base: str) -> DataFrame:
    return dumps.load(spark, base, "tags")


def current_posts(spark: SparkSession, base: str) -> DataFrame:
    """The newest posts dump reduced to one row per post, raw values kept."""
    return dumps.current_posts(_posts(spark, base), dumps.POST_COLUMNS)


def live_posts(spark: SparkSession, base: str) -> DataFrame:
    """Current posts whose ``is_deleted`` flag is exactly ``'f'``."""
    return dumps.live_current_posts(_posts(spark, base), ["id", "is_deleted", "rating", "fav_count"])


def parse_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Current posts' creation and update times as ``TIMESTAMP_NTZ``, fraction dropped."""
    cur = dumps.current_posts(_posts(spark, base), ["id", "created_at", "updated_at"])
    return cur.select(
        "id",
        parse_dump_time(F.col("created_at")).alias("created_at"),
        parse_dump_time(F.col("updated_at")).alias("updated_at"),
    )


def pool_members(spark: SparkSession, base: str) -> DataFrame:
    """One row per pool member with its 1-based position in the pool."""
    return pool_ops.pool_members(_pools(spark, base))


def pooled_post_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct post ids that belong to any pool."""
    return pool_ops.pooled_post_ids(_pools(spark, base))


def exclude_pooled(spark: SparkSession, base: str) -> DataFrame:
    """Live current posts that belong to no pool."""
    live = dumps.live_current_posts(_posts(spark, base), ["id"])
    return curation.exclude_pooled(live, pool_ops.pooled_post_ids(_pools(spark, base)))


def exclude_blocklisted(spark: SparkSession, base: str) -> DataFrame:
    """Live current posts whose tag text holds none of the blocked words."""
    live = dumps.live_current_posts(_posts(spark, base), ["id", "tag_string"])
    return curation.exclude_blocklisted(live)


# Reference statements in DuckDB SQL over the dump tables, one per job above.

PARSE_TIMESTAMPS_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id,
       strptime(split_part(created_at, '.', 1), '%Y-%m-%d %H:%M:%S') AS created_at,
       strptime(split_part(updated_at, '.', 1), '%Y-%m-%d %H:%M:%S') AS updated_at
FROM current_posts
"""

EXCLUDE_POOLED_SQL = f"""
WITH {CURRENT_POSTS_CTE}, {POOL_MEMBERS_CTE}
SELECT id FROM live_posts WHERE id NOT IN (SELECT id FROM pooled_ids WHERE id IS NOT NULL)
"""

EXCLUDE_BLOCKLISTED_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id, tag_string FROM live_posts
WHERE NOT (contains(tag_string, 'humor') OR contains(tag_string, 'meme') OR contains(tag_string, 'comic'))
"""


# ---------------------------------------------------------------------------
# Preparation of live posts
# ---------------------------------------------------------------------------


_PREP_COLUMNS = ["id", "uploader_id", "created_at", "rating", "tag_string", "fav_count", "up_score",
                 "down_score", "comment_count"]


def _live(spark, base, columns=_PREP_COLUMNS):
    return dumps.live_current_posts(_posts(spark, base), columns)


def fill_created_backward(spark: SparkSession, base: str) -> DataFrame:
    """Live posts' creation times, nulls filled from the next live post in id order."""
    return prep.backfill_created(_live(spark, base, ["id", "created_at"])).select("id", "created_at", "filled")


def post_age_hours(spark: SparkSession, base: str) -> DataFrame:
    """Whole hours from the epoch to each live post's backfilled creation time."""
    filled = prep.backfill_created(_live(spark, base, ["id", "created_at"]))
    return filled.select("id", hours_since(F.col("created_at")).alias("age_hours"))


def count_tags(spark: SparkSession, base: str) -> DataFrame:
    """Spaces plus one in each live post's raw tag text."""
    return _live(spark, base, ["id", "tag_string"]).select("id", _count_tags_expr(F.col("tag_string")).alias("tag_count"))


def scaler_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Median and sample deviation of each measure over live posts."""
    return prep.scaler_statistics(prep.raw_measures(_live(spark, base)))


def standardize_measures(spark: SparkSession, base: str) -> DataFrame:
    """Every measure of live posts scaled by its median and sample deviation."""
    prepared, _ = prep.prepare(_live(spark, base))
    return prepared.select("id", *prep.MEASURES)


def approx_standardize(spark: SparkSession, base: str) -> DataFrame:
    """The counters of live posts scaled with approximate medians."""
    live = _live(spark, base, ["id", *prep.COUNTERS])
    measures = live.select("id", *[F.col(c).cast("double").alias(c) for c in prep.COUNTERS])
    stats = prep.stats_dict(prep.approx_scaler_statistics(measures))
    return prep.standardize(measures, stats, prep.COUNTERS)


def prepare_posts(spark: SparkSession, base: str) -> DataFrame:
    """Live posts cleaned, filled and standardised into the regressor's numeric inputs."""
    prepared, _ = prep.prepare(_live(spark, base))
    return prepared.select("id", "age", "rating", "fav_count", "tag_count", "up_score", "down_score", "comment_count")


def fill_age_forward(spark: SparkSession, base: str) -> DataFrame:
    """Scaled ages, nulls taking the previous live post's scaled age."""
    prepared, _ = prep.prepare(_live(spark, base))
    return prep.fill_scaled_age(prepared.select("id", "age")).select("id", "age")


def target_stats(spark: SparkSession, base: str, batch_size: int = 4096, epochs: float = 1.0) -> DataFrame:
    """Live post count, batches per epoch, weight updates and the target's spread."""
    live = _live(spark, base, ["id", "fav_count"])
    agg = live.agg(F.count(F.lit(1)).alias("n_posts"), F.stddev_samp("fav_count").alias("fav_stddev"),
                   F.median("fav_count").alias("fav_median"))
    batches = F.ceil(F.lit(float(epochs)) * F.col("n_posts") / F.lit(batch_size)).cast("long")
    return agg.select(
        F.col("n_posts").cast("long"), batches.alias("batches"),
        F.greatest(batches - 1, F.lit(0).cast("long")).alias("updates"),
        F.col("fav_stddev").cast("double"), F.col("fav_median").cast("double"),
    )


def smooth_metric(spark: SparkSession, base: str, decay: float = 0.9) -> DataFrame:
    """Bias-corrected moving average of favourites along each uploader's posts in id order."""
    live = _live(spark, base, ["id", "uploader_id", "fav_count"])
    return smoothed_series(live, "fav_count", "id", ["uploader_id"], decay).select("id", "uploader_id", "t", "smoothed")


def sample_batches(spark: SparkSession, base: str, size: int = 4096, seed: int = 0) -> DataFrame:
    """One seeded sample of distinct live posts."""
    return sampling.sample(_live(spark, base, ["id"]), size, seed).select("id")


def assign_training_batches(spark: SparkSession, base: str, batch_size: int = 4096, seed: int = 0) -> DataFrame:
    """Every live post put in one seeded batch of ``batch_size``."""
    return sampling.assign_batches(_live(spark, base, ["id"]), batch_size, seed).select("id", "batch")


def shuffle_rows(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """A seeded permutation of live posts as an explicit position."""
    return sampling.shuffle_positions(_live(spark, base, ["id"]), seed).select("id", "position")


_MEASURES_CTE = f"""{CURRENT_POSTS_CTE},
parsed AS (
  SELECT id, strptime(split_part(created_at, '.', 1), '%Y-%m-%d %H:%M:%S') AS created_raw, rating, tag_string,
         fav_count, up_score, down_score, comment_count
  FROM live_posts
),
filled AS (
  SELECT *, coalesce(created_raw, first_value(created_raw IGNORE NULLS) OVER (
           ORDER BY id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS created_at
  FROM parsed
),
measures AS (
  SELECT id, rating,
         CAST(date_sub('hour', TIMESTAMP '2007-02-10 00:00:00', created_at) AS DOUBLE) AS age,
         CAST(fav_count AS DOUBLE) AS fav_count,
         CAST(length(tag_string) - length(replace(tag_string, ' ', '')) + 1 AS DOUBLE) AS tag_count,
         CAST(up_score AS DOUBLE) AS up_score, CAST(down_score AS DOUBLE) AS down_score,
         CAST(comment_count AS DOUBLE) AS comment_count
  FROM filled
),
stats AS (
  SELECT {", ".join(f"median({m}) AS {m}_med, stddev_samp({m}) AS {m}_sd" for m in prep.MEASURES)} FROM measures
),
scaled AS (
  SELECT id, rating, {", ".join(
      f"CASE WHEN {m} IS NULL THEN NULL WHEN {m}_sd IS NULL OR {m}_sd = 0 THEN 0.0 "
      f"ELSE ({m} - {m}_med) / {m}_sd END AS {m}" for m in prep.MEASURES)}
  FROM measures, stats
)"""

FILL_CREATED_BACKWARD_SQL = f"""
WITH {_MEASURES_CTE}
SELECT id, created_at, created_raw IS NULL AND created_at IS NOT NULL AS filled FROM filled
"""

POST_AGE_HOURS_SQL = f"""
WITH {_MEASURES_CTE}
SELECT id, date_sub('hour', TIMESTAMP '2007-02-10 00:00:00', created_at) AS age_hours FROM filled
"""

COUNT_TAGS_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT id, CAST(length(tag_string) - length(replace(tag_string, ' ', '')) + 1 AS BIGINT) AS tag_count FROM live_posts
"""

SCALER_STATISTICS_SQL = f"""
WITH {_MEASURES_CTE}
{" UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS n, CAST(median({m}) AS DOUBLE) AS median, stddev_samp({m}) AS stddev FROM measures"
    for m in prep.MEASURES)}
"""

STANDARDIZE_MEASURES_SQL = f"""
WITH {_MEASURES_CTE}
SELECT id, {", ".join(prep.MEASURES)} FROM scaled
"""

PREPARE_POSTS_SQL = f"""
WITH {_MEASURES_CTE}
SELECT id, age, rating, fav_count, tag_count, up_score, down_score, comment_count FROM scaled
"""

FILL_AGE_FORWARD_SQL = f"""
WITH {_MEASURES_CTE}
SELECT id, coalesce(age, last_value(age IGNORE NULLS) OVER (
         ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS age
FROM scaled
"""

TARGET_STATS_SQL = f"""
WITH {CURRENT_POSTS_CTE},
a AS (SELECT count(*) AS n, stddev_samp(fav_count) AS sd, CAST(median(fav_count) AS DOUBLE) AS med FROM live_posts)
SELECT n AS n_posts, CAST(ceil(n / 4096.0) AS BIGINT) AS batches,
       greatest(CAST(ceil(n / 4096.0) AS BIGINT) - 1, 0) AS updates, sd AS fav_stddev, med AS fav_median
FROM a
"""


# ---------------------------------------------------------------------------
# Vocabulary, tag lookup and tag reports
# ---------------------------------------------------------------------------



def tag_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Active tags numbered by rarity from 1."""
    return vocab_ops.tag_vocabulary(_tags(spark, base))


def tag_vocabulary_literal(spark: SparkSession, base: str) -> DataFrame:
    """The tag numbering as a sorting permutation over file order."""
    return vocab_ops.tag_vocabulary_literal(_tags(spark, base))


def rating_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each rating label of live posts with its 0-based code."""
    return vocab_ops.rating_codes(_live(spark, base, ["id", "rating"]))


def hash_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Every vocabulary id and padding id 0 with its four embedding buckets."""
    return vocab_ops.hash_buckets(vocab_ops.tag_vocabulary(_tags(spark, base)))


def bucket_load(spark: SparkSession, base: str) -> DataFrame:
    """How many vocabulary tags share each bucket per hashing round."""
    return vocab_ops.bucket_load(vocab_ops.tag_vocabulary(_tags(spark, base)))


def lookup_tag_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each live post's tokens with their vocabulary ids."""
    return feat.lookup_tag_ids(_live(spark, base, ["id", "tag_string"]), vocab_ops.tag_vocabulary(_tags(spark, base)))


def post_tag_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each live post's 32 tag slots."""
    return feat.post_tag_ids(_live(spark, base, ["id", "tag_string"]), vocab_ops.tag_vocabulary(_tags(spark, base)))


def truncation_report(spark: SparkSession, base: str) -> DataFrame:
    """Live posts whose known tags overflow the 32 slots."""
    return feat.truncation_report(_live(spark, base, ["id", "tag_string"]), vocab_ops.tag_vocabulary(_tags(spark, base)))


def unknown_tag_report(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of live posts the vocabulary does not know."""
    tags = _tags(spark, base)
    return feat.unknown_tag_report(_live(spark, base, ["id", "tag_string"]), vocab_ops.tag_vocabulary(tags),
                                   dumps.latest_dump(tags))


def recount_tag_usage(spark: SparkSession, base: str) -> DataFrame:
    """Live usage of every dump tag beside its stale post count."""
    return feat.recount_tag_usage(_live(spark, base, ["id", "tag_string"]), dumps.latest_dump(_tags(spark, base)))


_TOKENS_CTE = f"""{CURRENT_POSTS_CTE}, {VOCABULARY_CTE},
split_posts AS (SELECT id, string_split(tag_string, ' ') AS toks FROM live_posts),
tokens AS (
  SELECT id, CAST(i AS INTEGER) AS position, toks[i] AS token
  FROM (SELECT id, toks, unnest(generate_series(1, len(toks))) AS i FROM split_posts)
),
looked_up AS (
  SELECT t.id, t.position, t.token, v.tag_id FROM tokens t LEFT JOIN vocabulary v ON t.token = v.name
),
known AS (
  SELECT p.id, CAST(count(l.tag_id) AS INTEGER) AS n_known,
         coalesce(list_sort(list(l.tag_id) FILTER (WHERE l.tag_id IS NOT NULL)), []) AS ids
  FROM live_posts p LEFT JOIN looked_up l USING (id) GROUP BY p.id
)"""

LOOKUP_TAG_IDS_SQL = f"WITH {_TOKENS_CTE}\nSELECT id, position, token, tag_id FROM looked_up"

POST_TAG_IDS_SQL = f"""
WITH {_TOKENS_CTE}
SELECT id, n_known, list_concat(ids[1:32], list_transform(range(32 - len(ids[1:32])), lambda x: 0)) AS id_tag FROM known
"""

TRUNCATION_REPORT_SQL = f"""
WITH {_TOKENS_CTE}
SELECT id, n_known, n_known - 32 AS n_dropped, ids[32] AS kept_max FROM known WHERE n_known > 32
"""

UNKNOWN_TAG_REPORT_SQL = f"""
WITH {_TOKENS_CTE}
SELECT token, count(DISTINCT id) AS posts, token IN (SELECT name FROM latest_tags) AS in_dump
FROM looked_up WHERE tag_id IS NULL AND token <> '' GROUP BY token
"""

RECOUNT_TAG_USAGE_SQL = f"""
WITH {_TOKENS_CTE}
SELECT t.name, t.post_count AS dump_count,
       (SELECT count(DISTINCT k.id) FROM tokens k WHERE k.token = t.name) AS live_count
FROM latest_tags t
"""

RATING_CODES_SQL = f"""
WITH {CURRENT_POSTS_CTE}
SELECT rating AS label, CAST(row_number() OVER (ORDER BY rating) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT rating FROM live_posts)
"""
