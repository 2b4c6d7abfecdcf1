"""Physical plans: filters reach the scan, top-k stays map-side, no row-at-a-time Python."""

import os

from pyspark.sql import functions as F

from favscope.operators import curation, pools as pool_ops
from favscope.plans import jobs
from favscope.sources import dumps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_dump_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.live_posts(spark, _base()))
    assert "PushedFilters: [IsNotNull(dump_date), EqualTo(dump_date" in plan
    assert "ReadSchema: struct<id:bigint" in plan
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_one_row_per_post_limits_before_the_shuffle(spark):
    plan = _plan(jobs.current_posts(spark, _base()))
    assert "WindowGroupLimit" in plan


def test_curation_is_a_map_side_top_k(spark):
    base = _base()
    posts = dumps.current_posts(dumps.load(spark, base, "posts"))
    scores = dumps.live(posts).select("id", (F.col("id") % 7).cast("double").alias("fav_score"))
    chosen = curation.curate(scores, posts, pool_ops.pooled_post_ids(dumps.load(spark, base, "pools")))
    plan = _plan(chosen)
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan


def test_per_rating_top_k_limits_each_partition(spark):
    rows = spark.range(10_000).select("id", (F.col("id") % 3).alias("rating"), (F.col("id") % 97).alias("key"))
    plan = _plan(curation.top_k_per_group(rows, "rating", F.col("key"), 32))
    assert plan.count("WindowGroupLimit") >= 2


def test_fills_have_no_python_and_split_windows(spark):
    from favscope.operators.prepare import backfill_created

    live = dumps.live_current_posts(dumps.load(spark, _base(), "posts"), ["id", "created_at"])
    plan = _plan(backfill_created(live, max_rows=500))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    window = [line for line in plan.split("\n") if "Window [last(_created_raw" in line][0]
    assert "windowspecdefinition(_chunk" in window
