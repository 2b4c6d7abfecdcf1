"""Losses, calibration and residual summaries over score tables.

A score table holds ``id`` and a prediction of the standardised target
(``fav_score``); ``adjusted_score = target - fav_score`` is how far a post
beats (positive) or misses its expected favourites, in target standard
deviations. Every metric is one aggregation with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.functions.tags import tokenize
from favscope.operators.joins import broadcast_if_small
from favscope.operators.prepare import scaled, scaler_statistics, stats_dict


def standardized_target(live_posts: DataFrame, stats: dict | None = None) -> DataFrame:
    """``id, target``: ``fav_count`` scaled by its median and sample deviation over the given posts."""
    raw = live_posts.select("id", F.col("fav_count").cast("double").alias("fav_count"))
    if stats is None:
        stats = stats_dict(scaler_statistics(raw, ["fav_count"]))
    return raw.select("id", scaled("fav_count", *stats["fav_count"]).alias("target"))


def with_adjusted(targets: DataFrame, scores: DataFrame, score_col: str = "fav_score") -> DataFrame:
    """``id, target, fav_score, adjusted_score`` for ids present in both tables."""
    joined = targets.join(scores.select("id", F.col(score_col).alias("fav_score")), on="id", how="inner")
    return joined.withColumn("adjusted_score", F.col("target") - F.col("fav_score"))


def l2_loss(scored: DataFrame, target: str = "target", pred: str = "fav_score") -> DataFrame:
    """``n, loss``: mean of ``0.5 * (target - pred)^2`` over rows where both are present."""
    ok = scored.where(F.col(target).isNotNull() & F.col(pred).isNotNull())
    return ok.agg(F.count(F.lit(1)).alias("n"), F.avg(0.5 * F.pow(F.col(target) - F.col(pred), 2)).alias("loss"))


def pinball_loss(scored: DataFrame, q: float = 0.99, target: str = "target", pred: str = "fav_score") -> DataFrame:
    """``n, loss``: mean of ``max(q r, (q - 1) r)`` with ``r = target - pred``."""
    ok = scored.where(F.col(target).isNotNull() & F.col(pred).isNotNull())
    r = F.col(target) - F.col(pred)
    return ok.agg(F.count(F.lit(1)).alias("n"), F.avg(F.greatest(F.lit(q) * r, F.lit(q - 1.0) * r)).alias("loss"))


def variance_gap(scored: DataFrame, pred: str = "fav_score") -> DataFrame:
    """``n, gap``: distance of the population variance of predictions from 1."""
    ok = scored.where(F.col(pred).isNotNull())
    return ok.agg(F.count(F.lit(1)).alias("n"), F.abs(F.var_pop(pred) - F.lit(1.0)).alias("gap"))


def tag_residual_summary(adjusted: DataFrame, live_posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per vocabulary tag on live posts: distinct posts and their mean adjusted score.

    ``(id, tag)`` pairs are de-duplicated on the id partitioning before the
    per-tag aggregate, whose partial sums keep popular tags cheap.
    """
    names = broadcast_if_small(vocab.select(F.col("name").alias("token")))
    pairs = live_posts.select("id", F.explode(tokenize(F.col("tag_string"))).alias("token")) \
        .join(names, on="token", how="left_semi").distinct()
    with_score = pairs.join(adjusted.select("id", "adjusted_score"), on="id", how="inner")
    return with_score.groupBy(F.col("token").alias("name")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("adjusted_score").alias("mean_adjusted"))


def uploader_feedback_summary(adjusted: DataFrame, live_posts: DataFrame) -> DataFrame:
    """Per uploader: live posts, raw favourites and mean adjusted score."""
    rows = live_posts.select("id", "uploader_id", "fav_count").join(adjusted.select("id", "adjusted_score"), "id", "left")
    return rows.groupBy("uploader_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("fav_count").cast("long").alias("fav_total"),
        F.avg("adjusted_score").alias("mean_adjusted"))
