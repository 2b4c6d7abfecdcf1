"""Curation: pick the best standalone posts under configurable filters.

All filters are column predicates that Catalyst pushes toward the scan; the
pooled-id exclusion is an anti join against the distinct member ids, and the
top-k is planned as a map-side ``TakeOrderedAndProject`` (or, per group, as a
window with a partial group limit before the shuffle). Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from favscope.functions.tags import DEFAULT_BLOCKLIST, contains_any

DEFAULT_FORMATS = ("png", "jpg", "webp")
DEFAULT_RATING = "s"
DEFAULT_K = 32


def exclude_pooled(posts: DataFrame, pooled_ids: DataFrame) -> DataFrame:
    """Posts whose id is not among ``pooled_ids`` (a one-column ``id`` frame).

    An anti join, so a null member or an empty pool excludes nothing.
    """
    return posts.join(pooled_ids.select("id"), on="id", how="left_anti")


def exclude_blocklisted(posts: DataFrame, blocklist=DEFAULT_BLOCKLIST, column: str = "tag_string") -> DataFrame:
    """Drop posts whose tag text holds a blocked word anywhere (case-sensitive substring)."""
    return posts.where(~contains_any(F.col(column), blocklist))


def allowed_formats(posts: DataFrame, formats=DEFAULT_FORMATS) -> DataFrame:
    return posts.where(F.col("file_ext").isin(*formats))


def rating_filter(posts: DataFrame, rating: str = DEFAULT_RATING) -> DataFrame:
    return posts.where(F.col("rating") == F.lit(rating))


def join_scores(scores: DataFrame, posts: DataFrame, columns=("fav_count", "rating", "file_ext")) -> DataFrame:
    """Inner join of a score table with posts on ``id``; unmatched rows on either side drop out."""
    return scores.join(posts.select("id", *[c for c in columns if c != "id"]), on="id", how="inner")


def top_k(df: DataFrame, key: Column, k: int = DEFAULT_K, key_name: str = "sort_key") -> DataFrame:
    """The ``k`` rows with the largest ``key``, ties to the larger id, nulls lowest.

    ``position`` numbers the kept rows from 1 by key then id ascending, so the
    best row is last. The limit is the feature here: it is planned as a
    map-side top-k, and only ``k`` rows reach the final numbering.
    """
    keyed = df.select("id", key.cast("double").alias(key_name))
    best = keyed.orderBy(F.col(key_name).desc_nulls_last(), F.col("id").desc()).limit(k)
    w = Window.orderBy(F.col(key_name).asc_nulls_first(), F.col("id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("position"), "id", key_name)


def top_k_per_group(df: DataFrame, group: str, key: Column, k: int = DEFAULT_K, key_name: str = "sort_key") -> DataFrame:
    """Top ``k`` per value of ``group`` with the same ordering as :func:`top_k`.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a group holding most rows still sends only ``k`` rows per
    input partition to its final task.
    """
    keyed = df.select(group, "id", key.cast("double").alias(key_name))
    w_best = Window.partitionBy(group).orderBy(F.col(key_name).desc_nulls_last(), F.col("id").desc())
    kept = keyed.withColumn("_rank", F.row_number().over(w_best)).where(F.col("_rank") <= k)
    return kept.withColumn(
        "position",
        (F.count(F.lit(1)).over(Window.partitionBy(group)) - F.col("_rank") + 1).cast("int"),
    ).select(group, "position", "id", key_name)


def curation_candidates(scored_posts: DataFrame, pooled_ids: DataFrame, blocklist=DEFAULT_BLOCKLIST,
                        formats=DEFAULT_FORMATS, rating: str | None = DEFAULT_RATING) -> DataFrame:
    """Scored posts that are standalone, not blocklisted, in an allowed format and rating."""
    out = exclude_blocklisted(allowed_formats(scored_posts, formats), blocklist)
    if rating is not None:
        out = rating_filter(out, rating)
    return exclude_pooled(out, pooled_ids)


def curate(scores: DataFrame, posts: DataFrame, pooled_ids: DataFrame, k: int = DEFAULT_K,
           score_col: str = "fav_score", blocklist=DEFAULT_BLOCKLIST, formats=DEFAULT_FORMATS,
           rating: str = DEFAULT_RATING) -> DataFrame:
    """The ``k`` best standalone posts by ``score * fav_count`` (the raw count).

    ``scores`` holds ``id`` and ``score_col``; ``posts`` the current posts
    (deleted posts have no score, so the inner join drops them).
    """
    scored = join_scores(scores.select("id", score_col), posts,
                         columns=("fav_count", "rating", "file_ext", "tag_string"))
    cands = curation_candidates(scored, pooled_ids, blocklist, formats, rating)
    return top_k(cands, F.col(score_col) * F.col("fav_count"), k)


def curate_per_rating(scores: DataFrame, posts: DataFrame, pooled_ids: DataFrame, k: int = DEFAULT_K,
                      score_col: str = "fav_score", blocklist=DEFAULT_BLOCKLIST,
                      formats=DEFAULT_FORMATS) -> DataFrame:
    """The curation top ``k`` chosen separately within each content rating."""
    scored = join_scores(scores.select("id", score_col), posts,
                         columns=("fav_count", "rating", "file_ext", "tag_string"))
    cands = curation_candidates(scored, pooled_ids, blocklist, formats, rating=None)
    return top_k_per_group(cands, "rating", F.col(score_col) * F.col("fav_count"), k)


def curate_by_key(candidates: DataFrame, key_col: str, pooled_ids: DataFrame, k: int = DEFAULT_K,
                  blocklist=DEFAULT_BLOCKLIST, formats=DEFAULT_FORMATS, rating: str = DEFAULT_RATING) -> DataFrame:
    """Curation ranked by an arbitrary per-post column, e.g. the adjusted score."""
    cands = curation_candidates(candidates, pooled_ids, blocklist, formats, rating)
    return top_k(cands, F.col(key_col), k, key_name=key_col)


def selection_link(selection: DataFrame) -> DataFrame:
    """One row: the URL query listing the selected ids in position order, and their count.

    ``query`` is ``'tags='`` plus the form-URL-encoding of ``'id:'`` and the
    ids joined by commas; the site's base URL is not part of it.
    """
    agg = selection.agg(
        F.array_sort(F.collect_list(F.struct("position", F.col("id").cast("string").alias("id")))).alias("_sel")
    )
    ids = F.transform(F.col("_sel"), lambda s: s["id"])
    text = F.concat(F.lit("id:"), F.array_join(ids, ","))
    return agg.select(
        F.concat(F.lit("tags="), F.url_encode(text)).alias("query"),
        F.size(F.col("_sel")).cast("int").alias("n_ids"),
    )
