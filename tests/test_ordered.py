"""Chunked ordered scans agree with a single in-memory pass, whatever the chunk size."""

import random

import numpy as np
import pandas as pd
import pytest

from favscope.operators import prepare, selection
from favscope.operators.ordered import ema_scan, fill_backward, fill_forward, positions, segmented_ema, smoothed_series


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    ids = rng.choice(np.arange(1, 10 * n), size=n, replace=False)
    # One key holds about a third of the rows, the rest are spread thin.
    keys = np.where(rng.random(n) < 0.35, 7, rng.integers(0, 40, n))
    vals = rng.normal(size=n)
    vals[rng.random(n) < 0.3] = np.nan
    vals[np.argsort(ids)[:3]] = np.nan
    vals[np.argsort(ids)[-4:]] = np.nan
    pdf = pd.DataFrame({"id": ids.astype("int64"), "k": keys.astype("int64"), "v": vals})
    return pdf, spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "id long, k long, v double")


@pytest.mark.parametrize("max_rows", [7, 50, 10_000])
def test_fills_match_pandas(spark, max_rows):
    pdf, df = _frame(spark)
    ordered = pdf.sort_values("id")
    back = dict(zip(ordered["id"], ordered["v"].bfill()))
    fwd = dict(zip(ordered["id"], ordered["v"].ffill()))
    got_b = {r["id"]: r["v"] for r in fill_backward(df, "v", "id", max_rows=max_rows).collect()}
    got_f = {r["id"]: r["v"] for r in fill_forward(df, "v", "id", max_rows=max_rows).collect()}
    for i in back:
        assert (got_b[i] is None and np.isnan(back[i])) or got_b[i] == pytest.approx(back[i])
        assert (got_f[i] is None and np.isnan(fwd[i])) or got_f[i] == pytest.approx(fwd[i])


@pytest.mark.parametrize("max_rows", [7, 50, 10_000])
def test_keyed_fill_and_positions(spark, max_rows):
    pdf, df = _frame(spark)
    ordered = pdf.sort_values(["k", "id"])
    want = dict(zip(ordered["id"], ordered.groupby("k")["v"].bfill()))
    got = {r["id"]: r["v"] for r in fill_backward(df, "v", "id", ["k"], max_rows=max_rows).collect()}
    for i in want:
        assert (got[i] is None and np.isnan(want[i])) or got[i] == pytest.approx(want[i])
    pos = {r["id"]: r["position"] for r in positions(df, "id", "id", ["k"], max_rows=max_rows).collect()}
    want_pos = dict(zip(ordered["id"], ordered.groupby("k").cumcount() + 1))
    assert pos == want_pos


def test_ema_scan_matches_loop():
    x = np.random.default_rng(0).normal(size=1000) * 50
    s, want = 3.0, []
    for v in x:
        s = 0.9 * s + 0.1 * v
        want.append(s)
    assert np.allclose(ema_scan(x, 0.9, init=3.0), want, rtol=1e-10, atol=1e-10)


@pytest.mark.parametrize("max_rows", [9, 10_000])
def test_smoothed_series_splits_hot_key(spark, max_rows):
    pdf, df = _frame(spark)
    pdf = pdf.assign(v=pdf["v"].fillna(1.0))
    df = spark.createDataFrame(pdf, "id long, k long, v double")
    got = {r["id"]: (r["t"], r["smoothed"]) for r in smoothed_series(df, "v", "id", ["k"], 0.9, max_rows).collect()}
    for _, grp in pdf.sort_values("id").groupby("k"):
        s = 0.0
        for t, (i, v) in enumerate(zip(grp["id"], grp["v"]), start=1):
            s = 0.9 * s + 0.1 * v
            assert got[i][0] == t
            assert got[i][1] == pytest.approx(s / (1 - 0.9 ** t), rel=1e-9)


def test_segmented_ema_matches_loop_with_resets_and_nulls():
    rng = np.random.default_rng(5)
    n = 3000
    x = rng.normal(size=n) * 20
    x[[17, 900, 901]] = np.nan
    starts = rng.random(n) < 0.02
    starts[0] = True
    init = rng.normal(size=n)
    got = segmented_ema(x, starts, init, 0.9)
    s = 0.0
    for i in range(n):
        if starts[i]:
            s = init[i]
        s = 0.9 * s + 0.1 * x[i]
        if np.isnan(s):
            assert np.isnan(got[i])
        else:
            assert got[i] == pytest.approx(s, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("max_rows", [9, 10_000])
def test_smoothed_series_across_small_arrow_batches(spark, max_rows):
    pdf, _ = _frame(spark, n=300, seed=11)
    # A null key is a group of its own, and null values poison the rest of their key.
    pdf = pdf.assign(k=pdf["k"].astype("Int64").where(pdf["id"] % 13 != 0, pd.NA))
    rows = [(int(i), None if pd.isna(k) else int(k), None if np.isnan(v) else float(v))
            for i, k, v in zip(pdf["id"], pdf["k"], pdf["v"])]
    df = spark.createDataFrame(rows, "id long, k long, v double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = {r["id"]: (r["t"], r["smoothed"]) for r in smoothed_series(df, "v", "id", ["k"], 0.9, max_rows).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(pdf)
    for _, grp in pdf.sort_values("id").groupby("k", dropna=False):
        s = 0.0
        for t, (i, v) in enumerate(zip(grp["id"], grp["v"]), start=1):
            s = 0.9 * s + 0.1 * v
            assert got[i][0] == t
            if np.isnan(s):
                assert got[i][1] is None or np.isnan(got[i][1])
            else:
                assert got[i][1] == pytest.approx(s / (1 - 0.9 ** t), rel=1e-9)


@pytest.mark.parametrize("counted", [20_000, 5])
def test_values_at_ranks_are_exact(spark, counted):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) ** 3 for _ in range(4000)] + [0.25] * 3000 + [None] * 50
    rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(5).persist()
    ordered = sorted(v for v in values if v is not None)
    ranks = [0, 1, 17, 3499, 3500, 5000, len(ordered) - 1]
    assert selection.values_at(rows, "x", ranks, counted) == {k: ordered[k] for k in ranks}


def test_bounded_medians_equal_exact_ones(spark):
    measures = spark.range(5001).selectExpr("id * id * 1.0D as a", "if(id < 4, id, null) * 1.0D as b", "cast(null as double) as c")
    names = ("a", "b", "c")
    got, want = (sorted(map(tuple, f(measures, names).collect())) for f in (prepare.bounded_scaler_statistics, prepare.scaler_statistics))
    assert got == [pytest.approx(row) for row in want]
