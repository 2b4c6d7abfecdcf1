"""Versions fold and unfold whatever the order of dumps, and families follow parent links."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, sf_dir
from favscope.operators import history
from favscope.plans import history_jobs
from favscope.sources import dumps

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3, 5)]


def dump(spark, contents):
    """Made-up posts of one dump: ``{id: favourites}``."""
    posts = dumps.load(spark, sf_dir("sf0.001"), "posts").drop("dump_date").limit(1)
    rows = spark.createDataFrame(list(contents.items()), "id long, fav_count long")
    return rows.crossJoin(F.broadcast(posts.drop("id", "fav_count"))).select(posts.columns).withColumn("dump_date", F.lit(None).cast("date"))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2, 1), (2, 0, 3, 3, 1)])
def test_dumps_fold_in_any_order(spark, order):
    contents = [{1: 5, 2: 1, 3: 0}, {1: 5, 2: 2}, {1: 5, 2: 2, 3: 0}, {1: 6, 2: 2, 3: 0}]
    known, dates = None, []
    for k in order:
        known = history.with_dump(known, dates, dump(spark, contents[k]), DAYS[k]).checkpoint()
        dates = sorted({*dates, DAYS[k]})
    got = sorted((r.id, r.fav_count, r.valid_from, r.valid_to) for r in known.collect())
    assert got == [(1, 5, DAYS[0], DAYS[3]), (1, 6, DAYS[3], None), (2, 1, DAYS[0], DAYS[1]), (2, 2, DAYS[1], None),
                   (3, 0, DAYS[0], DAYS[1]), (3, 0, DAYS[2], None)]
    for day, content in zip(DAYS, contents):
        assert {r.id: r.fav_count for r in history.at(known, day).collect()} == content


def test_stored_history_gives_back_every_dump(spark):
    base, store = sf_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    versions = history_jobs.post_history(spark, base, store)
    posts = dumps.load(spark, base, "posts")
    for (date,) in posts.select("dump_date").distinct().collect():
        want = dumps.one_row_per_post(posts.where(F.col("dump_date") == F.lit(date)))
        got = history.at(versions, date)
        assert got.count() == want.count() and got.select(want.columns).exceptAll(want).isEmpty()
    assert history_jobs.post_history(spark, base, store).count() == versions.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_families_match_reference(spark, folder):
    base = sf_dir(folder)
    assert_same(history_jobs.post_families(spark, base), duck(base, ("posts", "scores")), history_jobs.POST_FAMILIES_SQL)
