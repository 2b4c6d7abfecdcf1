"""Operators on the eight-post fixture, against answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixture_tables as fx
from favscope.operators import curation, features as feat, metrics, pools as pool_ops, prepare as prep
from favscope.operators import vocabulary as vocab_ops
from favscope.sources import dumps


@pytest.fixture(scope="module")
def live(spark):
    return dumps.live_current_posts(fx.posts(spark))


def test_vocabulary_ranked(spark):
    got = {r["name"]: r["tag_id"] for r in vocab_ops.tag_vocabulary(fx.tags(spark), max_rows=2).collect()}
    assert got == {"comical": 1, "lake": 2, "tree": 3, "sky": 4}


def test_vocabulary_literal(spark):
    got = {r["name"]: r["tag_id"] for r in vocab_ops.tag_vocabulary_literal(fx.tags(spark), max_rows=2).collect()}
    assert got == {"comical": 0, "lake": 1, "sky": 2, "tree": 4}


def test_rating_codes(spark, live):
    got = {r["label"]: r["code"] for r in vocab_ops.rating_codes(live).collect()}
    assert got == {"e": 0, "q": 1, "s": 2}


def test_rating_codes_reject_unknown_label(spark):
    bad = fx.posts(spark).withColumn("rating", F.when(F.col("id") == 2, F.lit("x")).otherwise(F.col("rating")))
    with pytest.raises(Exception):
        vocab_ops.rating_codes(dumps.live_current_posts(bad)).collect()


def test_fav_count_statistics(spark, live):
    stats = prep.stats_dict(prep.scaler_statistics(prep.raw_measures(live), ["fav_count"]))
    median, sd = stats["fav_count"]
    assert median == 15
    assert sd == pytest.approx(14.099983, abs=1e-6)


@pytest.mark.parametrize("max_rows", [1, 3, 1000])
def test_hours_after_fills_and_scaled_target(spark, live, max_rows):
    raw = {r["id"]: r for r in prep.raw_measures(live, max_rows=max_rows).collect()}
    assert {i: raw[i]["age"] for i in raw} == {1: 5, 2: 24, 4: 24, 5: 48, 6: 72, 7: 96, 8: None}
    assert {i: raw[i]["tag_count"] for i in raw} == {1: 2, 2: 1, 4: 3, 5: 3, 6: 3, 7: 2, 8: 1}
    prepared, _ = prep.prepare(live, max_rows=max_rows)
    filled = {r["id"]: r for r in prep.fill_scaled_age(prepared, max_rows).collect()}
    want = {1: -0.354610, 2: -1.063831, 4: 1.063831, 5: 0.354610, 6: 1.773052, 7: -0.709221, 8: 0.0}
    for i, v in want.items():
        assert filled[i]["fav_count"] == pytest.approx(v, abs=1e-6)
    assert filled[8]["age"] == filled[7]["age"]


def test_tag_slots(spark, live):
    vocab = vocab_ops.tag_vocabulary(fx.tags(spark))
    slots = {r["id"]: r for r in feat.post_tag_ids(live, vocab, k=2).collect()}
    assert slots[1]["id_tag"] == [3, 4]
    assert slots[2]["id_tag"] == [4, 0]
    assert slots[4]["id_tag"] == [1, 2]
    assert slots[5]["id_tag"] == [2, 3]
    assert slots[6]["id_tag"] == [2, 3]
    assert slots[7]["id_tag"] == [4, 0]
    assert slots[8]["id_tag"] == [2, 0]
    trunc = {r["id"]: (r["n_known"], r["n_dropped"], r["kept_max"])
             for r in feat.truncation_report(live, vocab, k=2).collect()}
    assert trunc == {4: (3, 1, 2), 6: (3, 1, 3)}


def test_unknown_and_recount(spark, live):
    vocab = vocab_ops.tag_vocabulary(fx.tags(spark))
    unknown = {r["token"]: (r["posts"], r["in_dump"]) for r in feat.unknown_tag_report(live, vocab, fx.tags(spark)).collect()}
    assert unknown == {"unlisted": (1, False), "retired": (1, True)}
    recount = {r["name"]: (r["dump_count"], r["live_count"]) for r in feat.recount_tag_usage(live, fx.tags(spark)).collect()}
    assert recount == {"sky": (50, 5), "tree": (30, 3), "retired": (0, 1), "lake": (10, 4), "comical": (5, 1)}


def test_pool_members(spark):
    rows = sorted(tuple(r) for r in pool_ops.pool_members(fx.pools(spark)).collect())
    assert rows == [(1, 1, 6), (1, 2, 100), (3, 1, 6)]
    assert sorted(r["id"] for r in pool_ops.pooled_post_ids(fx.pools(spark)).collect()) == [6, 100]


def test_curation_and_link(spark):
    posts = dumps.current_posts(fx.posts(spark))
    pooled = pool_ops.pooled_post_ids(fx.pools(spark))
    chosen = curation.curate(fx.scores(spark), dumps.live(posts), pooled)
    rows = sorted((r["position"], r["id"], r["sort_key"]) for r in chosen.collect())
    assert rows == [(1, 7, pytest.approx(-1.0)), (2, 8, 3.75), (3, 1, 5.0)]
    link = curation.selection_link(chosen).first()
    assert link["query"] == "tags=id%3A7%2C8%2C1"
    assert link["n_ids"] == 3


def test_empty_selection_link(spark):
    empty = spark.createDataFrame([], "position int, id long, sort_key double")
    link = curation.selection_link(empty).first()
    assert (link["query"], link["n_ids"]) == ("tags=id%3A", 0)


def test_blocklist_is_case_sensitive_substring(spark):
    rows = spark.createDataFrame([(1, "comical_face"), (2, "webcomic"), (3, "COMIC"), (4, ""), (5, "a memes b")],
                                 "id long, tag_string string")
    kept = sorted(r["id"] for r in curation.exclude_blocklisted(rows).collect())
    assert kept == [3, 4]


def test_top_k_ties_and_nulls(spark):
    rows = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, None), (4, 0.5)], "id long, key double")
    got = [(r["position"], r["id"]) for r in curation.top_k(rows, F.col("key"), 3).orderBy("position").collect()]
    assert got == [(1, 4), (2, 1), (3, 2)]


def test_adjusted_score_is_shift_invariant(spark, live):
    shifted = live.withColumn("fav_count", F.col("fav_count") + 1000)
    scores = fx.scores(spark)
    a = {r["id"]: r["adjusted_score"] for r in metrics.with_adjusted(metrics.standardized_target(live), scores).collect()}
    b = {r["id"]: r["adjusted_score"] for r in metrics.with_adjusted(metrics.standardized_target(shifted), scores).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_constant_measure_scales_to_zero(spark):
    rows = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "id long, x double")
    stats = prep.stats_dict(prep.scaler_statistics(rows, ["x"]))
    got = {r["id"]: r["x"] for r in prep.standardize(rows, stats, ["x"]).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None}


def test_bad_timestamp_fails(spark):
    from favscope.functions.timestamps import parse_dump_time
    bad = spark.createDataFrame([("2007-02-10 5:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_dump_time(F.col("t"))).collect()


def test_hours_do_not_depend_on_session_zone(spark):
    from favscope.functions.timestamps import hours_since, parse_dump_time
    rows = spark.createDataFrame([("2007-03-11 03:30:00",), ("2007-02-09 22:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [r[0] for r in rows.select(hours_since(parse_dump_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = [r[0] for r in rows.select(hours_since(parse_dump_time(F.col("t")))).collect()]
    assert ny == utc == [(dt.datetime(2007, 3, 11, 3, 30) - dt.datetime(2007, 2, 10)).days * 24 + 3, -1]
