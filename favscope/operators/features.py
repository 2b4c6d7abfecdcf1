"""Tag tokens, tag slot vectors and the model-ready feature table.

Tokens are looked up in the vocabulary with a join: the vocabulary is
broadcast when its size check passes (the tag dump is bounded), which keeps
the token rows partitioned by post id, so regrouping them per post needs no
second shuffle. Beyond the limit the join shuffles on the token and adaptive
execution splits the partitions of popular tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.functions.tags import tokenize
from favscope.operators.joins import broadcast_if_small

DEFAULT_SLOTS = 32


def tokens(live_posts: DataFrame) -> DataFrame:
    """``id, position, token``: one row per token of each post's tag text, empty tokens included."""
    return live_posts.select("id", F.posexplode(tokenize(F.col("tag_string"))).alias("_pos", "token")) \
        .select("id", (F.col("_pos") + 1).cast("int").alias("position"), "token")


def lookup_tag_ids(live_posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``id, position, token, tag_id``: each token with its vocabulary id, null when unknown."""
    names = broadcast_if_small(vocab.select(F.col("name").alias("token"), "tag_id"))
    return tokens(live_posts).join(names, on="token", how="left").select("id", "position", "token", "tag_id")


def known_ids(looked_up: DataFrame) -> DataFrame:
    """``id, n_known, ids``: each post's matched ids, ascending, repeats kept."""
    return looked_up.groupBy("id").agg(F.sort_array(F.collect_list("tag_id")).alias("ids")) \
        .select("id", F.size("ids").cast("int").alias("n_known"), "ids")


def slot_vector(ids, k: int = DEFAULT_SLOTS):
    """The first ``k`` of ascending ids, right-padded with 0 to exactly ``k``."""
    head = F.slice(ids, 1, k)
    return F.concat(head, F.array_repeat(F.lit(0), F.lit(k) - F.size(head)))


def post_tag_ids(live_posts: DataFrame, vocab: DataFrame, k: int = DEFAULT_SLOTS) -> DataFrame:
    """``id, n_known, id_tag``: each post's ``k`` rarest known tag ids, ascending, zero-padded."""
    known = known_ids(lookup_tag_ids(live_posts, vocab))
    return known.select("id", "n_known", slot_vector(F.col("ids"), k).alias("id_tag"))


def truncation_report(live_posts: DataFrame, vocab: DataFrame, k: int = DEFAULT_SLOTS) -> DataFrame:
    """Posts with more than ``k`` known tags: how many they lose and the largest id kept."""
    known = known_ids(lookup_tag_ids(live_posts, vocab))
    return known.where(F.col("n_known") > k).select(
        "id", "n_known", (F.col("n_known") - k).cast("int").alias("n_dropped"),
        F.element_at("ids", k).cast("int").alias("kept_max"),
    )


def unknown_tag_report(live_posts: DataFrame, vocab: DataFrame, dump_names: DataFrame) -> DataFrame:
    """Non-empty tokens the vocabulary lacks, with the number of posts carrying each.

    ``in_dump`` tells whether the newest tags dump has the exact name (a
    retired tag). Pairs are de-duplicated per post before counting.
    """
    unknown = lookup_tag_ids(live_posts, vocab).where(F.col("tag_id").isNull() & (F.col("token") != ""))
    counts = unknown.select("id", "token").distinct().groupBy("token").agg(F.count(F.lit(1)).alias("posts"))
    names = broadcast_if_small(dump_names.select(F.col("name").alias("token")).distinct().withColumn("_in", F.lit(True)))
    return counts.join(names, on="token", how="left").select(
        "token", F.col("posts").cast("long"), F.coalesce(F.col("_in"), F.lit(False)).alias("in_dump"))


def recount_tag_usage(live_posts: DataFrame, dump_tags: DataFrame) -> DataFrame:
    """Each dump tag's stale ``post_count`` beside the number of live posts that carry it."""
    names = dump_tags.select("name", F.col("post_count").alias("dump_count"))
    small = broadcast_if_small(names.select(F.col("name").alias("token")))
    # A post is one row, so its repeated tokens are dropped within the row, before anything is shuffled or kept.
    pairs = live_posts.select(F.explode(F.array_distinct(tokenize(F.col("tag_string")))).alias("token")).join(
        small, on="token", how="left_semi")
    counts = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("live_count")).withColumnRenamed("token", "name")
    return names.join(counts, on="name", how="left").select(
        "name", F.col("dump_count").cast("long"), F.coalesce(F.col("live_count"), F.lit(0)).cast("long").alias("live_count"))


FEATURE_ORDER = ("id", "age", "rating", "fav_count", "tag_count", "up_score", "down_score", "comment_count", "id_tag")


def feature_table(prepared: DataFrame, slots: DataFrame, codes: dict) -> DataFrame:
    """Join prepared measures (age already forward-filled) with tag slots and rating codes."""
    from favscope.operators.vocabulary import rating_code_expr

    joined = prepared.join(slots.select("id", "id_tag"), on="id", how="inner")
    return joined.withColumn("rating", rating_code_expr(codes)).select(*FEATURE_ORDER)
