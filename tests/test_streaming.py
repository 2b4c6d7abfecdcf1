"""Streaming jobs give the batch answer whatever the file order, batching or restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of_duck, rows_of_spark
from favscope.plans.refresh import STREAM_UPSERT_POSTS_SQL
from favscope.streaming import dumps as streams

def _split_files(spark, base, parts, seed):
    """Copy the posts table into ``parts`` files of shuffled rows (newer dump rows may come first)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts = spark.read.parquet(f"{base}/posts.parquet")
    shuffled = posts.withColumn("_r", F.rand(seed)).withColumn("_part", F.floor(F.col("_r") * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_r", "_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    landing = f"{folder}/landing"
    os.makedirs(landing)
    for p in reversed(range(parts)):
        src = [f for f in os.listdir(f"{folder}/part{p}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/part{p}/{src}", f"{landing}/posts-{p:03d}.parquet")
    return landing


@pytest.mark.parametrize("parts,per_trigger", [(5, 1), (3, 2)])
def test_upsert_matches_batch_winner(spark, parts, per_trigger):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = _split_files(spark, base, parts, seed=parts)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streams.upsert_posts(spark, landing, out, max_files_per_trigger=per_trigger, merge_every=2)
    want = rows_of_duck(duck(base, ("posts",)), STREAM_UPSERT_POSTS_SQL)
    assert rows_of_spark(got) == want
    # A restart from the checkpoint finds nothing new and changes nothing.
    again = streams.upsert_posts(spark, landing, out, max_files_per_trigger=per_trigger, merge_every=2)
    assert rows_of_spark(again) == want


def test_ingest_counts_newest_dump(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = _split_files(spark, base, 4, seed=1)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streams.ingest(spark, {"posts": landing}, out, max_files_per_trigger=1).collect()
    want = duck(base, ("posts",)).execute(
        "SELECT dump_date, count(*) FROM posts GROUP BY dump_date ORDER BY dump_date DESC LIMIT 1").fetchall()[0]
    assert [(r["table_name"], r["dump_date"], r["rows"]) for r in got] == [("posts", want[0], want[1])]
    snap = streams.snapshot(spark, out, "posts")
    assert snap.count() == want[1]
