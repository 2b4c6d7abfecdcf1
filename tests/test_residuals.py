"""Residual jobs against their DuckDB reference statements, and by hand on a few posts."""

import datetime as dt

import pytest

from conftest import assert_same, duck, sf_dir
from favscope.operators import residuals
from favscope.operators.ordered import CHUNK, chunks_by_count
from favscope.plans import residual_jobs as jobs

CASES = {
    "rating_residual_summary": (jobs.rating_residual_summary, jobs.RATING_RESIDUAL_SUMMARY_SQL),
    "expectation_calibration": (jobs.expectation_calibration, jobs.EXPECTATION_CALIBRATION_SQL),
    "uploader_smoothed_leaderboard": (jobs.uploader_smoothed_leaderboard, jobs.UPLOADER_SMOOTHED_LEADERBOARD_SQL),
    "tag_pair_residual": (jobs.tag_pair_residual, jobs.TAG_PAIR_RESIDUAL_SQL),
    "score_drift": (jobs.score_drift, jobs.SCORE_DRIFT_SQL),
    "export_scored_posts": (jobs.export_scored_posts, jobs.EXPORT_SCORED_POSTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder), ("posts", "tags", "pools", "scores")), sql)


def scored(spark, rows):
    return spark.createDataFrame(rows, "id long, uploader_id long, tag_string string, target double, fav_score double, adjusted_score double")


def test_leaderboard_by_hand(spark):
    rows = [(1, 7, "", 0.0, 0.0, 2.0), (2, 8, "", 0.0, 0.0, 1.0), (3, 7, "", 0.0, 0.0, 4.0), (4, 9, "", 0.0, None, None)]
    got = [tuple(r) for r in residuals.smoothed_leaderboard(scored(spark, rows)).orderBy("position").collect()]
    assert [r[:3] for r in got] == [(1, 7, 2), (2, 8, 1)]
    assert [r[3] for r in got] == pytest.approx([(0.9 * 0.2 + 0.4) / (1 - 0.81), 1.0])


def test_a_split_uploader_keeps_its_average(spark):
    rows = [(k, k % 20 and 1, "", 0.0, 0.0, float((k * 37) % 101)) for k in range(1, 3000)]
    whole, split = (sorted(map(tuple, residuals.smoothed_leaderboard(scored(spark, rows), max_rows=m).collect())) for m in (10_000, 100))
    assert [r[:3] for r in whole] == [r[:3] for r in split]
    assert [r[3] for r in whole] == pytest.approx([r[3] for r in split])


def test_bands_differ_by_at_most_one(spark):
    rows = [(k, 1, "", float(k), float(k // 500), 0.0) for k in range(1003)]
    bands = residuals.calibration(scored(spark, rows), max_rows=50).orderBy("band").collect()
    assert [b.posts for b in bands] == [101, 100, 100, 101, 100, 100, 101, 100, 100, 100]
    assert bands[0].mean_observed == 50.0


def test_chunks_hold_equal_shares_of_a_heavy_tail(spark):
    rows = [(1 if k % 10 else 10**9 + k, k) for k in range(20_000)]
    chunked, n = chunks_by_count(spark.createDataFrame(rows, "count long, id long"), ["count", "id"], 1000)
    sizes = [r["count"] for r in chunked.groupBy(CHUNK).count().collect()]
    assert n == len(sizes) == 20 and max(sizes) <= 2000
    ends = chunked.selectExpr("_chunk", "struct(count, id) as place").groupBy(CHUNK).agg({"place": "max"}).orderBy(CHUNK).collect()
    assert [e[1] for e in ends] == sorted(e[1] for e in ends)


def test_rare_tags_form_no_pairs(spark):
    # Made-up posts with hundreds of tags each, of which only three are frequent.
    rows = [(k, 1, " ".join(["b", "a", "a", *(f"rare{k}-{i}" for i in range(300)), *["c"] * (k % 2)]), 0.0, 0.0, float(k)) for k in range(40)]
    names = spark.createDataFrame([(t,) for r in rows for t in r[2].split(" ")], "name string")
    got = {(r.tag_a, r.tag_b): (r.posts, r.mean_adjusted) for r in residuals.tag_pairs(scored(spark, rows), names, 0.5).collect()}
    assert got == {("a", "b"): (40, 19.5), ("a", "c"): (20, 20.0), ("b", "c"): (20, 20.0)}


def test_scores_of_another_dump_do_not_count(spark):
    day = dt.date(2026, 1, 2)
    posts = spark.read.parquet(sf_dir("sf0.001") + "/posts.parquet")
    scores = posts.select("id").distinct().selectExpr("id", "1.0D as fav_score").withColumn("dump_date", residuals.F.lit(day))
    assert residuals.scored_live_posts(posts, scores).where("fav_score is not null").isEmpty()
