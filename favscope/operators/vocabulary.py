"""Tag vocabulary, rating codes and hashed embedding buckets.

The vocabulary numbers the tags in use (``post_count > 0``) of the newest
tags dump from 1 by ``(post_count, name)``, name in code point order, so the
rarest tag is 1 and 0 stays free for padding. It is saved with a fitted model
so that a new dump cannot silently renumber tags under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favscope.functions.hashing import DEFAULT_BUCKETS, HASH_ROUNDS, bucket_of, with_hash_rounds
from favscope.operators.ordered import DEFAULT_MAX_ROWS, positions
from favscope.sources.dumps import latest_dump

# The content rating labels a post may carry.
RATING_LABELS = ("e", "q", "s")
# Their codes in model inputs, whichever of them a dump happens to hold.
FEATURE_RATING_CODES = {label: code for code, label in enumerate(RATING_LABELS)}


def tag_vocabulary(tags: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``name, post_count, tag_id`` for the active tags of the newest dump; ids dense from 1."""
    active = latest_dump(tags).where(F.col("post_count") > 0).select("name", "post_count")
    ranked = positions(active, "post_count", "name", max_rows=max_rows, out_col="_pos")
    return ranked.select("name", "post_count", F.col("_pos").cast("int").alias("tag_id"))


def tag_vocabulary_literal(tags: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """The numbering as a sorting permutation over file order (ascending ``tags.id``).

    With positions ``p`` counted from 0 in file order and ``P`` the positions
    listed by ascending ``post_count`` (ties in file order), the row at
    position ``i`` gets ``P[i]``; retired tags are dropped afterwards.
    """
    newest = latest_dump(tags).select("id", "name", "post_count")
    by_file = positions(newest, "id", "id", max_rows=max_rows, out_col="_p").withColumn("_p", F.col("_p") - 1)
    by_count = positions(by_file, "post_count", "id", max_rows=max_rows, out_col="_r") \
        .select((F.col("_r") - 1).alias("_i"), F.col("_p").alias("tag_id"))
    out = by_file.join(by_count, by_file["_p"] == by_count["_i"], "inner")
    return out.where(F.col("post_count") > 0).select("name", F.col("tag_id").cast("int").alias("tag_id"))


def rating_codes(live_posts: DataFrame) -> DataFrame:
    """``label, code``: each rating label's 0-based place in code point order.

    A null label or one outside ``e``, ``q``, ``s`` fails the job. After that
    check at most three rows remain, so the numbering window is tiny.
    """
    labels = live_posts.select(F.col("rating").alias("label")).distinct()
    checked = labels.select(
        F.when(F.col("label").isNull() | ~F.col("label").isin(*RATING_LABELS),
               F.raise_error(F.concat(F.lit("unexpected rating label: "), F.coalesce(F.col("label"), F.lit("null")))))
        .otherwise(F.col("label")).alias("label")
    )
    return checked.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("code"))


def rating_code_expr(codes: dict, column: str = "rating"):
    """A CASE expression mapping labels to their saved codes; any other label fails the job."""
    col = F.col(column)
    expr = None
    for label, code in sorted(codes.items()):
        expr = F.when(col == F.lit(label), F.lit(int(code))) if expr is None else expr.when(col == F.lit(label), F.lit(int(code)))
    bad = F.raise_error(F.concat(F.lit("unexpected rating label: "), F.coalesce(col, F.lit("null")))).cast("int")
    return expr.otherwise(bad) if expr is not None else bad


def hash_buckets(vocab: DataFrame, buckets: int = DEFAULT_BUCKETS, include_padding: bool = True) -> DataFrame:
    """``tag_id, b1..b4``: the embedding buckets of each vocabulary id (and of padding id 0)."""
    ids = vocab.select("tag_id")
    if include_padding:
        ids = ids.unionByName(ids.sparkSession.range(1).select(F.lit(0).cast("int").alias("tag_id")))
    hashed = with_hash_rounds(ids, "tag_id")
    return hashed.select("tag_id", *[bucket_of(F.col(f"_h{r}"), r, buckets).alias(f"b{r}") for r in range(1, HASH_ROUNDS + 1)])


def bucket_load(vocab: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``round, bucket, tags``: how many vocabulary ids share each bucket per round."""
    b = hash_buckets(vocab, buckets, include_padding=False)
    stacked = b.selectExpr("stack(4, 1, b1, 2, b2, 3, b3, 4, b4) AS (round, bucket)")
    return stacked.groupBy("round", "bucket").agg(F.count(F.lit(1)).alias("tags")) \
        .select(F.col("round").cast("int"), F.col("bucket").cast("int"), F.col("tags").cast("long"))


VOCABULARY_CTE = """
latest_tags AS (
  SELECT * FROM tags WHERE dump_date = (SELECT max(dump_date) FROM tags)
),
vocabulary AS (
  SELECT name, post_count, CAST(row_number() OVER (ORDER BY post_count, name) AS INTEGER) AS tag_id
  FROM latest_tags WHERE post_count > 0
)"""

TAG_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE}\nSELECT name, post_count, tag_id FROM vocabulary"

TAG_VOCABULARY_LITERAL_SQL = """
WITH latest_tags AS (
  SELECT * FROM tags WHERE dump_date = (SELECT max(dump_date) FROM tags)
),
by_file AS (SELECT name, post_count, id, row_number() OVER (ORDER BY id) - 1 AS p FROM latest_tags),
by_count AS (SELECT p, row_number() OVER (ORDER BY post_count, id) - 1 AS i FROM by_file)
SELECT f.name, CAST(c.p AS INTEGER) AS tag_id
FROM by_file f JOIN by_count c ON f.p = c.i
WHERE f.post_count > 0
"""


def _hash_stages_sql(source: str) -> str:
    """DuckDB CTE chain computing ``x1..x4`` (the four chained hash rounds) of ``tag_id``."""
    ctes = [f"hs0 AS (SELECT tag_id, CAST(tag_id AS BIGINT) AS x FROM {source})"]
    stage, kept = 0, []
    for r in range(1, HASH_ROUNDS + 1):
        for step in ("mix", "mul", "mix", "mul", "mix"):
            prev = f"hs{stage}"
            stage += 1
            carry = "".join(f", {k}" for k in kept)
            if step == "mix":
                expr = "xor(CAST(floor(x / 65536.0) AS BIGINT), x)"
            else:
                expr = ("CASE WHEN ((x * 73244475) % 4294967296 + 4294967296) % 4294967296 >= 2147483648 "
                        "THEN ((x * 73244475) % 4294967296 + 4294967296) % 4294967296 - 4294967296 "
                        "ELSE ((x * 73244475) % 4294967296 + 4294967296) % 4294967296 END")
            ctes.append(f"hs{stage} AS (SELECT tag_id{carry}, {expr} AS x FROM {prev})")
        kept.append(f"x{r}")
        prev = f"hs{stage}"
        stage += 1
        carry = "".join(f", {k}" for k in kept[:-1])
        ctes.append(f"hs{stage} AS (SELECT tag_id{carry}, x AS x{r}, x FROM {prev})")
    ctes.append(f"hashed AS (SELECT * FROM hs{stage})")
    return ",\n".join(ctes)


_BUCKETS_SELECT = ("CAST(((x1 % 4096) + 4096) % 4096 AS INTEGER) AS b1, "
                   "CAST(4095 - ((x2 % 4096) + 4096) % 4096 AS INTEGER) AS b2, "
                   "CAST(((x3 % 4096) + 4096) % 4096 AS INTEGER) AS b3, "
                   "CAST(4095 - ((x4 % 4096) + 4096) % 4096 AS INTEGER) AS b4")

HASH_BUCKETS_SQL = f"""
WITH {VOCABULARY_CTE},
ids AS (SELECT tag_id FROM vocabulary UNION ALL SELECT 0),
{_hash_stages_sql("ids")}
SELECT CAST(tag_id AS INTEGER) AS tag_id, {_BUCKETS_SELECT} FROM hashed
"""

BUCKET_LOAD_SQL = f"""
WITH {VOCABULARY_CTE},
ids AS (SELECT tag_id FROM vocabulary),
{_hash_stages_sql("ids")},
b AS (SELECT {_BUCKETS_SELECT} FROM hashed),
stacked AS (
  SELECT 1 AS round, b1 AS bucket FROM b UNION ALL SELECT 2, b2 FROM b
  UNION ALL SELECT 3, b3 FROM b UNION ALL SELECT 4, b4 FROM b
)
SELECT CAST(round AS INTEGER) AS round, bucket, count(*) AS tags FROM stacked GROUP BY round, bucket
"""
