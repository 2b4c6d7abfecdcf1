"""How far posts beat or miss what their scores expect, summed up by rating, uploader, tag pair and band.

All of these start from :func:`scored_live_posts`, which sets the committed scores of a dump beside
that dump's live posts.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.functions.tags import tokenize
from favscope.operators.joins import broadcast_if_small
from favscope.operators.ordered import CHUNK, DEFAULT_MAX_ROWS, ordered_chunks, positions
from favscope.operators.prepare import scaled, scaler_statistics, stats_dict
from favscope.sources import dumps

DECAY = 0.9


def best_scores(scores: DataFrame, date: dt.date) -> DataFrame:
    """``id, fav_score``: the largest score of each id among those of one dump."""
    return scores.where(F.col("dump_date") == F.lit(date)).groupBy("id").agg(F.max("fav_score").alias("fav_score"))


def scored_live_posts(posts: DataFrame, scores: DataFrame, columns: tuple[str, ...] = (), date: dt.date | None = None) -> DataFrame:
    """Live posts of a dump (the newest by default): ``id``, ``columns``, ``target``, ``fav_score`` and ``adjusted_score``.

    ``target`` is standardised over all live posts. A post without a score of the same dump has null in the
    last two columns, and of several scores the largest counts.
    """
    date = date or dumps.latest_dump_date(posts)
    needed = list(dict.fromkeys(["id", *columns, *dumps.ORDER_COLUMNS]))
    live = dumps.live(dumps.one_row_per_post(posts.where(F.col("dump_date") == F.lit(date)).select(*needed)))
    stats = stats_dict(scaler_statistics(live.select(F.col("fav_count").cast("double").alias("fav_count")), ["fav_count"]))
    target = scaled(F.col("fav_count").cast("double"), *stats["fav_count"])
    return live.withColumn("target", target).join(best_scores(scores, date), "id", "left").select(
        "id", *columns, "target", "fav_score", (F.col("target") - F.col("fav_score")).alias("adjusted_score"))


def by_rating(scored: DataFrame) -> DataFrame:
    """Per rating: all its posts, and the mean target and adjusted score of its scored ones."""
    return scored.groupBy("rating").agg(
        F.count("*").alias("posts"), F.avg(F.when(F.col("fav_score").isNotNull(), F.col("target"))).alias("mean_target"),
        F.avg("adjusted_score").alias("mean_adjusted"))


def drift(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """``id, previous, latest, drift``: adjusted scores of the posts scored in both of two dumps."""
    before, after = (df.where("adjusted_score is not null").select("id", F.col("adjusted_score").alias(name))
                     for df, name in ((previous, "previous"), (latest, "latest")))
    return before.join(after, "id").withColumn("drift", F.col("latest") - F.col("previous"))


def calibration(scored: DataFrame, bands: int = 10, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Expected against observed favourites in bands of equal size by score; sizes differ by at most one.

    Posts are numbered exactly in chunks cut by row count, so neither equal scores nor a heavy tail put
    many of them in one task.
    """
    known = scored.where("fav_score is not null").select("id", "target", "fav_score")
    n = known.count()
    ranked = positions(known, "fav_score", "id", max_rows=max_rows, out_col="rank")
    band = (F.floor(F.lit(bands) * (F.col("rank") - 1) / F.lit(max(n, 1))) + 1).cast("int")
    return ranked.groupBy(band.alias("band")).agg(
        F.count("*").alias("posts"), F.avg("fav_score").alias("mean_expected"), F.avg("target").alias("mean_observed"))


def _run_ends(decay: float):
    """Reduce sorted rows ``(owner, chunk, id, x)`` to one row for each run of an owner's rows: its length and last state."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            owner, chunk, x = (batch[c].to_numpy(zero_copy_only=False) for c in ("owner", CHUNK, "x"))
            first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (chunk[1:] != chunk[:-1])])
            length = np.diff(np.r_[first, len(x)])
            after = np.repeat(first + length, length) - 1 - np.arange(len(x))
            yield pa.record_batch({"owner": owner[first], "first": batch["id"].to_numpy()[first], "n": length,
                                   "state": np.add.reduceat((1 - decay) * decay**after.astype(float) * x, first)})
    return run


def smoothed_leaderboard(scored: DataFrame, decay: float = DECAY, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Uploaders by the last value of the moving average of their adjusted scores, in id order.

    A run of posts is summed up by its length and the state at its end, and two neighbouring runs merge into
    one such pair. So an uploader with a large share of all posts is split over many tasks, and no row per post
    is returned. Posts without an uploader are left out.
    """
    posts = scored.where("adjusted_score is not null and uploader_id is not null").select(
        F.col("uploader_id").alias("owner"), "id", F.col("adjusted_score").alias("x"))
    runs = ordered_chunks(posts, "id", max_rows=max_rows).repartition("owner", CHUNK).sortWithinPartitions("owner", CHUNK, "id")
    ends = runs.select("owner", CHUNK, "id", "x").mapInArrow(_run_ends(decay), "owner long, first long, n long, state double")
    merge = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "n", "state"))), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("state")),
        lambda a, b: F.struct((a["n"] + b["n"]).alias("n"), (F.pow(F.lit(decay), b["n"]) * a["state"] + b["state"]).alias("state")))
    total = ends.groupBy(F.col("owner").alias("uploader_id")).agg(merge.alias("all")).select(
        "uploader_id", F.col("all.n").alias("posts"), (F.col("all.state") / (1 - F.pow(F.lit(decay), F.col("all.n")))).alias("smoothed"))
    ranked = positions(total.withColumn("worst_last", -F.col("smoothed")), "worst_last", "uploader_id", max_rows=max_rows)
    return ranked.select("position", "uploader_id", "posts", "smoothed")


def tag_pairs(scored: DataFrame, vocab: DataFrame, share: float = 0.01) -> DataFrame:
    """Per two tags that at least ``share`` of the posts carry together: their posts and mean adjusted score.

    Both tags of a frequent pair are frequent themselves. Rare tags are therefore dropped before any pair is
    formed, and at most ``tags per post / share`` tags can be frequent, however many posts there are.
    """
    least = math.ceil(round(share * scored.count(), 6))
    names = broadcast_if_small(vocab.select(F.col("name").alias("tag")).distinct())
    carried = scored.select("id", "adjusted_score", F.explode(F.array_distinct(tokenize(F.col("tag_string")))).alias("tag")).join(
        names, "tag", "left_semi")
    frequent = carried.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("tag")
    of_post = carried.join(broadcast_if_small(frequent), "tag", "left_semi").groupBy("id").agg(
        F.first("adjusted_score").alias("adjusted_score"), F.sort_array(F.collect_list("tag")).alias("tags"))
    first = of_post.select("adjusted_score", "tags", F.posexplode("tags").alias("place", "tag_a"))
    both = first.select("adjusted_score", "tag_a", F.explode(F.expr("slice(tags, place + 2, size(tags))")).alias("tag_b"))
    return both.groupBy("tag_a", "tag_b").agg(
        F.count("*").alias("posts"), F.avg("adjusted_score").alias("mean_adjusted")).where(F.col("posts") >= least)
