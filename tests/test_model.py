"""The regressor's arithmetic: sizes, gradients, the update and weight tables."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from favscope.functions.hashing import buckets_np
from favscope.operators import model as mdl

SMALL = mdl.ModelSpec(width=4, buckets=16, cross_ranks=(2, 2), hidden=(5, 3), slots=6)


def _batch(spec, n=9, seed=0):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "id_tag": [list(rng.integers(0, 60, spec.slots)) for _ in range(n)],
        "rating": rng.integers(0, 3, n), "age": rng.normal(size=n), "fav_count": rng.normal(size=n),
    })
    return mdl.batch_from_pandas(pdf, spec)


def test_default_size():
    assert mdl.parameter_count(mdl.ModelSpec()) == 1_606_649


@pytest.mark.parametrize("kind", ["l2", "pinball"])
def test_gradient_matches_finite_differences(kind):
    w = mdl.init_weights(SMALL, 1)
    b = _batch(SMALL)
    _, grad = mdl.loss_and_grad(w, b, SMALL, kind)
    num = np.zeros_like(w)
    for i in range(len(w)):
        up, down = w.copy(), w.copy()
        up[i] += 1e-6
        down[i] -= 1e-6
        num[i] = (mdl.objective(mdl.forward(up, b, SMALL), b.target, kind)[0]
                  - mdl.objective(mdl.forward(down, b, SMALL), b.target, kind)[0]) / 2e-6
    assert np.max(np.abs(num - grad)) < 1e-7


def test_gradient_of_common_tags_and_no_table_of_posts_by_buckets(monkeypatch):
    monkeypatch.setattr(mdl, "LONG_RUN", 3)
    spec = mdl.ModelSpec(width=2, buckets=50_000, cross_ranks=(1,), hidden=(2, 2), slots=6)
    batch, vectors = _batch(spec, 400), np.random.default_rng(0).normal(size=(400, 2))
    expected, got = np.zeros((2, spec.buckets, 2))
    np.add.at(expected, buckets_np(batch.slots, spec.buckets, spec.rounds).reshape(400, -1), vectors[:, None])
    tracemalloc.start()
    mdl.Carriers(batch.slots, spec).add(got, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(got, expected) and peak < 400 * spec.buckets / 10


def test_update_is_deterministic_and_moves_weights():
    w = mdl.init_weights(SMALL, 2)
    b = _batch(SMALL)
    s1, l1 = mdl.sharpness_aware_update(mdl.TrainState.fresh(w), b, SMALL, 10)
    s2, l2 = mdl.sharpness_aware_update(mdl.TrainState.fresh(w), b, SMALL, 10)
    assert l1 == l2 and np.array_equal(s1.weights, s2.weights)
    assert s1.step == 1 and not np.array_equal(s1.weights, w)
    assert np.all(np.isfinite(s1.weights)) and np.all(s1.scales >= 0) and np.any(s1.scales > 0)


def test_updates_lower_the_loss():
    state, b, losses = mdl.TrainState.fresh(mdl.init_weights(SMALL, 6)), _batch(SMALL, 64), []
    for _ in range(200):
        state, loss = mdl.sharpness_aware_update(state, b, SMALL, 200, peak=1e-2)
        losses.append(loss)
    assert losses[-1] < 0.5 * losses[0]


def test_schedule_shape():
    lrs = [mdl.onecycle_lr(s, 100) for s in range(101)]
    assert lrs[0] == pytest.approx(1e-3 / 25)
    assert max(lrs) == pytest.approx(1e-3) and int(np.argmax(lrs)) == 30
    assert lrs[85] == pytest.approx(1e-3 / 25)
    assert lrs[100] == pytest.approx(1e-3 / 25 / 1e4)


def test_weight_rows_round_trip():
    w = mdl.init_weights(SMALL, 3).astype(np.float32).astype(np.float64)
    rows = mdl.weights_to_rows(w, SMALL)
    assert sum(len(v) for _, _, v in rows) == mdl.parameter_count(SMALL)
    assert np.array_equal(mdl.weights_from_rows(rows, SMALL), w)


def test_padding_counts_in_tag_sum():
    w = mdl.init_weights(SMALL, 5)
    b0 = _batch(SMALL, 1)
    b0.slots[:] = 0
    from favscope.functions.hashing import buckets_np
    b0.buckets = buckets_np(b0.slots, SMALL.buckets, SMALL.rounds).reshape(1, -1)
    _, cache = mdl.forward(w, b0, SMALL, keep=True)
    emb = mdl.unflatten(w, SMALL)["tag_embedding"]
    want = (emb[0] + emb[15] + emb[0] + emb[15]) * SMALL.slots / np.sqrt(4 * SMALL.slots)
    assert np.allclose(cache["x"][0, :SMALL.width], want)


def test_scoring_needs_little_memory():
    """No table of posts by embedding buckets, which for these posts would take 128 MB."""
    spec = mdl.ModelSpec()
    weights, batch = mdl.init_weights(spec), _batch(spec, 4096)
    tracemalloc.start()
    mdl.forward(weights, batch, spec)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 64e6


def test_posts_of_one_age_share_its_time_features(monkeypatch):
    weights, batch, sizes, sine = mdl.init_weights(SMALL), _batch(SMALL, 50), [], np.sin
    batch.age[:] = 0.5
    monkeypatch.setattr(np, "sin", lambda values: sizes.append(len(values)) or sine(values))
    mdl.forward(weights, batch, SMALL)
    assert sizes == [1]
