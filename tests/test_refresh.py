"""The scheduled refresh: its link lists the written selection in order, and a rerun repeats it."""

import datetime as dt
import os
import tempfile
import urllib.parse

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from favscope.operators import merge, model as mdl
from favscope.plans import refresh, scoring
from favscope.sources import dumps


def _base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_link_lists_the_written_selection_and_reruns_repeat_it(spark):
    base = _base()
    first = refresh.daily_refresh(spark, base).collect()
    assert len(first) == 1
    row = first[0]
    root = refresh.work_dir(spark, base, "daily")
    chosen = spark.read.parquet(f"{root}/curated-{refresh.DEFAULT_RUN_DATE.isoformat()}").orderBy("position")
    ids = [str(r["id"]) for r in chosen.collect()]
    assert 0 < len(ids) <= 32 and row["n_ids"] == len(ids)
    assert len(set(ids)) == len(ids)
    assert row["query"].startswith("tags=")
    assert urllib.parse.unquote_plus(row["query"][len("tags="):]) == "id:" + ",".join(ids)
    assert row["dumps_used"].startswith("posts=")
    # The rerun loads the committed model and scores, so it must give the same link.
    again = refresh.daily_refresh(spark, base).collect()
    assert again == first


def test_scores_after_a_fresh_fit_equal_scores_after_a_reload(spark):
    """The fit scores with the features it trained on; a reload rebuilds them from the saved model."""
    base = _base()
    posts, tags = dumps.load(spark, base, "posts"), dumps.load(spark, base, "tags")
    model_dir = scoring.default_model_dir(spark, base, "reload-check")
    fresh = {r["id"]: r["fav_score"] for r in scoring.score_with_model(spark, posts, tags, model_dir).collect()}
    again = {r["id"]: r["fav_score"] for r in scoring.score_with_model(spark, posts, tags, model_dir).collect()}
    assert fresh and fresh == again


def test_a_refit_becomes_the_model_in_use(spark, monkeypatch):
    """Fits are made up here: each one commits a model that can be told apart."""
    base, fits = sf_dir("sf0.001"), []

    def fit(features, spec, **args):
        fits.append(len(fits) + 1)
        return np.full(mdl.parameter_count(spec), float(len(fits))), spark.createDataFrame([], "step long, loss double")

    monkeypatch.setattr(scoring.training, "fit", fit)
    posts, tags = dumps.load(spark, base, "posts"), dumps.load(spark, base, "tags")
    store, spec = tempfile.mkdtemp(prefix="run-", dir="/tmp"), mdl.ModelSpec(width=4, buckets=8, hidden=(4, 4), cross_ranks=(1,))
    used = [scoring.fit_or_load(spark, posts, tags, store, refit=refit, spec=spec)[0][0] for refit in (False, False, True, False, True, False)]
    assert used == [1, 1, 2, 2, 3, 3]


def test_bad_live_rows_stop_every_scoring_run(spark):
    base = sf_dir("sf0.001")
    posts, tags = dumps.load(spark, base, "posts"), dumps.load(spark, base, "tags")
    bad = posts.withColumn("updated_at", F.lit("yesterday"))  # made up for the test
    with pytest.raises(ValueError, match="timestamp"):
        scoring.score_with_model(spark, bad, tags, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_dumps_merge_in_any_order(spark):
    posts = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "posts.parquet"))
    days = [posts.where(F.col("dump_date") == r[0]) for r in posts.select("dump_date").distinct().orderBy("dump_date").collect()]
    forward, backward = None, None
    for day in days:
        forward = merge.upsert(forward, day)
    for day in reversed(days):
        backward = merge.upsert(backward, day)
    assert forward.count() == posts.select("id").distinct().count()
    assert forward.exceptAll(backward).count() == 0 and backward.exceptAll(forward).count() == 0
