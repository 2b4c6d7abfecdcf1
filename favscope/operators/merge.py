"""Upserting a newer posts dump into a stored posts table, keyed by post id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favscope.sources.dumps import one_row_per_post

MERGED_COLUMNS = ("id", "created_at", "updated_at", "rating", "tag_string", "fav_count", "up_score", "down_score",
                  "comment_count", "file_ext", "is_deleted", "dump_date")


def upsert(stored: DataFrame | None, dump_rows: DataFrame, columns=MERGED_COLUMNS) -> DataFrame:
    """Rows of ``dump_rows`` (one dump, reduced to one row per id) replace stored rows of the same id and no newer dump.

    Dumps may arrive in any order: per id, the newest dump that has it wins.

    Ids missing from the dump keep their stored row: absence is not deletion.
    Applying the same dump twice gives the same table.
    """
    keep = list(dict.fromkeys([*columns, "uploader_id"]))
    newest = one_row_per_post(dump_rows.select(*[c for c in keep if c in dump_rows.columns])).select(*columns)
    if stored is None:
        return newest
    both = newest.withColumn("_new", F.lit(1)).unionByName(stored.select(*columns).withColumn("_new", F.lit(0)))
    order = Window.partitionBy("id").orderBy(F.col("dump_date").desc_nulls_last(), F.col("_new").desc())
    return both.withColumn("_place", F.row_number().over(order)).where("_place = 1").select(*columns)
