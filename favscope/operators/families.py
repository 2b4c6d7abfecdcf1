"""Posts that are versions of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.operators.graph import components


def post_families(current: DataFrame, scores: DataFrame) -> DataFrame:
    """``id, family_id, family_size, best`` for the live ones of ``current`` posts.

    A post and its parent are of one family, also when the parent is deleted or gone. A family is named after its
    smallest live id. The best post has the largest ``fav_score * fav_count``, ties to the larger id; posts without
    a score come last. Families are summed up and joined back, so a very large one is no single task's work.
    """
    links = current.where("parent_id is not null and parent_id != id").select(F.col("parent_id").alias("a"), F.col("id").alias("b"))
    grouped = components(links).withColumnRenamed("node", "id")
    live = current.where("is_deleted = 'f'").select("id", "fav_count").join(grouped, "id", "left").join(scores, "id", "left").select(
        "id", F.coalesce("component", "id").alias("family"), (F.col("fav_score") * F.col("fav_count")).alias("merit"))
    rank = F.struct(F.col("merit").isNotNull(), "merit", "id")
    families = live.groupBy("family").agg(F.min("id").alias("family_id"), F.count("*").alias("family_size"), F.max(rank).alias("first"))
    return live.join(families, "family").select("id", "family_id", "family_size", (F.col("id") == F.col("first.id")).alias("best"))
