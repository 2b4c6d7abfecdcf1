"""Fitting on executors: it learns, it is reproducible, and a committed model reloads exactly."""

import os
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from favscope.operators import model as mdl, readout

SPEC = mdl.ModelSpec(width=16, buckets=256, cross_ranks=(4, 4), hidden=(64, 64), slots=6)


def _features(spark, n=3000, seed=0):
    """Made-up feature rows: the target is a sum of per-tag effects, a rating effect and noise."""
    rng = np.random.default_rng(seed)
    effects = rng.normal(size=200)
    rows = []
    for i in range(n):
        k = int(rng.integers(1, 7))
        tags = sorted(rng.integers(1, 200, k).tolist())
        rating = int(rng.integers(0, 3))
        target = effects[tags].sum() + 0.5 * rating + 0.3 * rng.normal()
        rows.append((i + 1, float(rng.normal()), rating, float(target), tags + [0] * (6 - k)))
    return spark.createDataFrame(rows, "id long, age double, rating int, fav_count double, id_tag array<int>")


def test_ridge_is_chosen_on_posts_left_out():
    rng = np.random.default_rng(1)
    x = np.c_[rng.normal(size=(120, 60)), np.ones(120)]
    for signal, least, most in ((0.0, 0.1, 10.0), (50.0, 1e-7, 1e-3)):
        y = signal * x[:, :5].sum(axis=1) + rng.normal(size=120)
        folds = [readout.Moments.terms(x[f::5], y[f::5]) for f in range(5)]
        assert least <= readout.best_ridge(folds) <= most
