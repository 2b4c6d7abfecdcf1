"""Pool member lists: parsing, membership and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.functions.id_lists import item_as_long, member_items
from favscope.sources.dumps import latest_dump


def pool_members(pools: DataFrame) -> DataFrame:
    """One row per non-empty member item of the newest pools dump.

    ``position`` is the 1-based index among non-empty items; a member listed
    twice gives two rows. ``'{}'`` and null lists give no rows.
    """
    newest = latest_dump(pools).select(F.col("id").alias("pool_id"), member_items(F.col("post_ids")).alias("_items"))
    return newest.select(
        "pool_id",
        F.posexplode("_items").alias("_pos", "_item"),
    ).select(
        "pool_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        item_as_long(F.col("_item")).alias("post_id"),
    )


def pooled_post_ids(pools: DataFrame) -> DataFrame:
    """Distinct post ids named by any pool of the newest dump.

    The distinct runs with a map-side partial aggregate, so a post that sits
    in many pools is collapsed before the shuffle.
    """
    newest = latest_dump(pools).select(F.explode(member_items(F.col("post_ids"))).alias("_item"))
    return newest.select(item_as_long(F.col("_item")).alias("id")).distinct()


POOL_MEMBERS_CTE = """
latest_pools AS (
  SELECT * FROM pools WHERE dump_date = (SELECT max(dump_date) FROM pools)
),
pool_items AS (
  SELECT id AS pool_id, list_filter(string_split(trim(post_ids, '{}'), ','), lambda x: x <> '') AS items
  FROM latest_pools WHERE post_ids IS NOT NULL
),
pool_positions AS (
  SELECT pool_id, items, unnest(generate_series(1, len(items))) AS i FROM pool_items
),
pool_members AS (
  SELECT pool_id, CAST(i AS INTEGER) AS position, CAST(items[i] AS BIGINT) AS post_id
  FROM pool_positions
),
pooled_ids AS (
  SELECT DISTINCT post_id AS id FROM pool_members
)"""

POOL_MEMBERS_SQL = f"WITH {POOL_MEMBERS_CTE}\nSELECT pool_id, position, post_id FROM pool_members"

POOLED_POST_IDS_SQL = f"WITH {POOL_MEMBERS_CTE}\nSELECT id FROM pooled_ids"
