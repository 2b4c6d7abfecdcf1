"""The feedback regressor: hashed tag embeddings, a cross network and a perceptron.

Per post the model reads its 32 tag slots, its rating code and its scaled
age::

    z = sum over slots and hash rounds of E[bucket] / sqrt(rounds * slots)
    t = sin(w * age + b)
    r = R[rating]
    x = [z, t, r]
    y = x; repeat per cross layer: y = y + x * V(U(y))     (low-rank cross layers)
    prediction = MLP(x + y)                                (GELU, tanh form)

This module holds the arithmetic only, on NumPy arrays, so it runs inside
Arrow batches on executors: the forward pass, a hand-written backward pass,
the sharpness-aware update and the conversion between a flat weight vector
and the ``(tensor, row, values)`` weight table. Spark-side orchestration lives
in :mod:`favscope.operators.training`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np

from favscope.functions.hashing import buckets_np


@dataclass(frozen=True)
class ModelSpec:
    """Sizes of the regressor. The defaults give 1,606,649 parameters."""

    width: int = 256
    buckets: int = 4096
    cross_ranks: tuple = (16, 16, 16, 16)
    hidden: tuple = (512, 68, 382)
    rounds: int = 4
    slots: int = 32
    ratings: int = 3

    def to_dict(self) -> dict:
        return {k: list(v) if isinstance(v, tuple) else v for k, v in asdict(self).items()}

    @staticmethod
    def from_dict(d: dict) -> "ModelSpec":
        return ModelSpec(**{k: tuple(v) if isinstance(v, list) else v for k, v in d.items()})


def tensor_shapes(spec: ModelSpec) -> list[tuple[str, tuple]]:
    """Named tensors in their fixed order."""
    w, d = spec.width, 3 * spec.width
    shapes = [("tag_embedding", (spec.buckets, w)), ("rating_embedding", (spec.ratings, w)),
              ("time_kernel", (1, w)), ("time_bias", (w,))]
    for i, r in enumerate(spec.cross_ranks):
        shapes += [(f"cross{i}_u_kernel", (d, r)), (f"cross{i}_u_bias", (r,)),
                   (f"cross{i}_v_kernel", (r, d)), (f"cross{i}_v_bias", (d,))]
    sizes = [d, *spec.hidden, 1]
    for i in range(len(sizes) - 1):
        shapes += [(f"dense{i}_kernel", (sizes[i], sizes[i + 1])), (f"dense{i}_bias", (sizes[i + 1],))]
    return shapes


def parameter_count(spec: ModelSpec) -> int:
    return int(sum(np.prod(s) for _, s in tensor_shapes(spec)))


def unflatten(flat: np.ndarray, spec: ModelSpec) -> dict:
    """Views of the flat vector, one per named tensor."""
    out, off = {}, 0
    for name, shape in tensor_shapes(spec):
        n = int(np.prod(shape))
        out[name] = flat[off:off + n].reshape(shape)
        off += n
    return out


def init_weights(spec: ModelSpec, seed: int = 42) -> np.ndarray:
    """Scaled normal embeddings and LeCun-normal kernels (truncated at two deviations); zero biases."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(parameter_count(spec), dtype=np.float64)
    params = unflatten(flat, spec)

    def trunc(shape, std):
        x = rng.standard_normal(shape)
        bad = np.abs(x) > 2
        while bad.any():
            x[bad] = rng.standard_normal(bad.sum())
            bad = np.abs(x) > 2
        return x * std / 0.87962566103423978

    for name, shape in tensor_shapes(spec):
        if name.endswith("bias"):
            continue
        if name.endswith("embedding"):
            params[name][...] = trunc(shape, 1.0 / math.sqrt(shape[1]))
        else:
            params[name][...] = trunc(shape, 1.0 / math.sqrt(shape[0]))
    return flat


# --------------------------------------------------------------------------- batches

#: Posts that go through the network together: few enough for intermediate results to stay in a processor's cache.
ROWS_AT_ONCE = 512
#: From so many vectors on a run is summed up as a matrix product, together with so many others.
LONG_RUN, LONG_RUNS_AT_ONCE = 64, 256


@dataclass
class Batch:
    """Model inputs of a batch of posts."""

    slots: np.ndarray        # (n, slots) int tag ids, 0 = padding
    rating: np.ndarray       # (n,) int codes
    age: np.ndarray          # (n,) scaled age
    target: np.ndarray | None = None
    carriers: Carriers | None = field(default=None, repr=False)

    def __len__(self):
        return len(self.rating)

    def parts(self) -> Iterator[Batch]:
        """The batch in pieces of ``ROWS_AT_ONCE`` posts."""
        for start in range(0, len(self), ROWS_AT_ONCE):
            yield Batch(*[None if x is None else x[start:start + ROWS_AT_ONCE] for x in (self.slots, self.rating, self.age, self.target)])


def _sums_of_runs(vectors: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sums of ``vectors[order]`` over the runs that begin at the ascending positions ``first``.

    Long runs are summed up as a matrix product. Short ones are added up side by side, one vector of each at a time.
    """
    length = np.diff(np.append(first, len(order)))
    by_length = np.argsort(-length, kind="stable")
    length, first = length[by_length], first[by_length]
    sums = np.zeros((len(first), vectors.shape[1]), vectors.dtype)
    n_long = int(np.searchsorted(-length, -LONG_RUN))
    for start in range(0, n_long, LONG_RUNS_AT_ONCE):
        runs = range(start, min(start + LONG_RUNS_AT_ONCE, n_long))
        times = np.stack([np.bincount(order[first[k]:first[k] + length[k]], minlength=len(vectors)) for k in runs])
        sums[start:start + len(runs)] = times.astype(vectors.dtype) @ vectors
    for k in range(int(length[n_long]) if n_long < len(length) else 0):
        some = slice(n_long, int(np.searchsorted(-length, -k)))
        sums[some] += np.take(vectors, order[first[some] + k], axis=0)
    out = np.empty_like(sums)
    out[by_length] = sums
    return out


class Carriers:
    """The posts of a batch by tag and the tags by embedding bucket, for the gradient of the embedding."""

    def __init__(self, slots: np.ndarray, spec: ModelSpec):
        self.padding = (slots == 0).sum(axis=1)
        post, slot = np.nonzero(slots)
        tags = slots[post, slot]
        order = np.argsort(tags, kind="stable")
        values, self.first = np.unique(tags[order], return_index=True)
        self.post = post[order]
        buckets = buckets_np(np.append(values, 0), spec.buckets, spec.rounds).reshape(-1)
        order = np.argsort(buckets, kind="stable")
        self.tag = order // spec.rounds
        self.buckets, self.first_tag = np.unique(buckets[order], return_index=True)

    def add(self, gradient: np.ndarray, vectors: np.ndarray) -> None:
        """Add each post's vector to the rows of all buckets that its slots hit, as often as they do."""
        by_tag = np.concatenate([_sums_of_runs(vectors, self.post, self.first), (self.padding.astype(vectors.dtype) @ vectors)[None]])
        gradient[self.buckets] += _sums_of_runs(by_tag, self.tag, self.first_tag)


def tag_sums(embedding: np.ndarray, slots: np.ndarray, spec: ModelSpec) -> np.ndarray:
    """The scaled sum of each post's tag vectors. A tag's own vector is put together once for all posts.

    Posts are taken in the order of their last filled slot, so that the padding after it is added as one product.
    """
    values, number = np.unique(np.append(slots, 0), return_inverse=True)
    padding, number, buckets = number[-1], number[:-1].reshape(slots.shape), buckets_np(values, spec.buckets, spec.rounds)
    vectors = sum(np.take(embedding, buckets[:, k], axis=0) for k in range(spec.rounds))
    used = ((slots != 0) * np.arange(1, slots.shape[1] + 1)).max(axis=1, initial=0)
    order = np.argsort(-used, kind="stable")
    summed = (slots.shape[1] - used[order])[:, None].astype(embedding.dtype) * vectors[padding]
    for k, some in enumerate(np.searchsorted(-used[order], -np.arange(slots.shape[1]))):
        summed[:some] += np.take(vectors, number[order[:some], k], axis=0)
    out = np.empty_like(summed)
    out[order] = summed * embedding.dtype.type(1.0 / math.sqrt(spec.rounds * spec.slots))
    return out


def batch_from_pandas(pdf, spec: ModelSpec, with_target: bool = True) -> Batch:
    """Arrays from a pandas frame with ``id_tag``, ``rating``, ``age`` and ``fav_count`` columns.

    A missing age (only possible before the first dated post) reads as 0,
    the median after scaling.
    """
    n = len(pdf)
    slots = np.zeros((n, spec.slots), dtype=np.int64)
    if n:
        stacked = np.stack([np.asarray(v, dtype=np.int64)[: spec.slots] for v in pdf["id_tag"]])
        slots[:, : stacked.shape[1]] = stacked
    age = pdf["age"].astype("float64").fillna(0.0).to_numpy()
    rating = pdf["rating"].astype("int64").to_numpy()
    target = pdf["fav_count"].astype("float64").to_numpy() if with_target and "fav_count" in pdf else None
    return Batch(slots=slots, rating=rating, age=age, target=target)


# --------------------------------------------------------------------------- forward / backward

_GELU_K = math.sqrt(2.0 / math.pi)


def _gelu(a):
    t = a * a
    t *= 0.044715 * _GELU_K
    t += _GELU_K
    t *= a
    np.tanh(t, out=t)
    out = t + 1.0
    out *= a
    out *= 0.5
    return out, t


def gelu(a: np.ndarray) -> np.ndarray:
    """The activation of the perceptron's hidden layers."""
    if a.dtype != np.float64:
        return _gelu(a)[0]
    # The same function through exp, which takes a fraction of tanh's time in double precision.
    out = a * a
    out *= -2 * 0.044715 * _GELU_K
    out -= 2 * _GELU_K
    out *= a
    with np.errstate(over="ignore"):
        np.exp(out, out=out)
    out += 1.0
    return np.divide(a, out, out=out)


def _gelu_grad(a, t):
    out = a * a
    out *= 3 * 0.044715 * _GELU_K
    out += _GELU_K
    out *= a
    out *= 1.0 - t * t
    out += t
    out += 1.0
    out *= 0.5
    return out


def forward(flat: np.ndarray, batch: Batch, spec: ModelSpec, keep: bool = False, tag_sum: np.ndarray | None = None,
            entering: bool = False):
    """Predictions of shape ``(n,)``; with ``keep`` also the intermediates for :func:`backward`.

    ``tag_sum`` replaces the scaled sum of tag vectors that the batch's slots would give. With ``entering`` the
    network stops early and returns what enters its last hidden layer.
    """
    if not keep and len(batch) > ROWS_AT_ONCE:
        return np.concatenate([
            forward(flat, part, spec, tag_sum=None if tag_sum is None else tag_sum[k * ROWS_AT_ONCE:(k + 1) * ROWS_AT_ONCE], entering=entering)
            for k, part in enumerate(batch.parts())])
    p = unflatten(flat, spec)
    z = tag_sums(p["tag_embedding"], batch.slots, spec) if tag_sum is None else tag_sum
    ages, number = np.unique(batch.age.astype(flat.dtype, copy=False), return_inverse=True)
    pre_t = ages[:, None] * p["time_kernel"][0][None, :] + p["time_bias"][None, :]
    x = np.concatenate([z, np.take(np.sin(pre_t), number, axis=0), np.take(p["rating_embedding"], batch.rating, axis=0)], axis=1)
    y = x
    cross = []
    for i in range(len(spec.cross_ranks)):
        u = y @ p[f"cross{i}_u_kernel"] + p[f"cross{i}_u_bias"]
        v = u @ p[f"cross{i}_v_kernel"]
        v += p[f"cross{i}_v_bias"]
        if keep:
            cross.append((y, u, v))
            y = y + x * v
        else:
            v *= x
            v += y
            y = v
    h = x + y
    layers = []
    n_dense = len(spec.hidden) + 1
    for i in range(n_dense):
        if entering and i == n_dense - 2:
            return h
        a = h @ p[f"dense{i}_kernel"]
        a += p[f"dense{i}_bias"]
        if i == n_dense - 1:
            out, tanh = a, None
        else:
            out, tanh = _gelu(a) if keep else (gelu(a), None)
        if keep:
            layers.append((h, a, tanh))
        h = out
    pred = h[:, 0]
    if not keep:
        return pred
    return pred, dict(x=x, pre_t=pre_t[number], cross=cross, layers=layers)


def backward(flat: np.ndarray, batch: Batch, spec: ModelSpec, cache: dict, dpred: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Add the gradient of ``sum(dpred * pred)`` with respect to the flat weights to ``grad``, except for the tag embedding.

    Returns the gradient with respect to each post's scaled sum of tag vectors.
    """
    p, g = unflatten(flat, spec), unflatten(grad, spec)
    w = spec.width
    dh = dpred[:, None].astype(flat.dtype)
    n_dense = len(spec.hidden) + 1
    for i in reversed(range(n_dense)):
        h_in, a, tanh = cache["layers"][i]
        if tanh is not None:
            dh *= _gelu_grad(a, tanh)
        g[f"dense{i}_kernel"] += h_in.T @ dh
        g[f"dense{i}_bias"] += dh.sum(axis=0)
        dh = dh @ p[f"dense{i}_kernel"].T
    x = cache["x"]
    dx, dy, dv = dh.copy(), dh, np.empty_like(dh)
    for i in reversed(range(len(spec.cross_ranks))):
        y_in, u, v = cache["cross"][i]
        dx += np.multiply(dy, v, out=dv)
        np.multiply(dy, x, out=dv)
        g[f"cross{i}_v_kernel"] += u.T @ dv
        g[f"cross{i}_v_bias"] += dv.sum(axis=0)
        du = dv @ p[f"cross{i}_v_kernel"].T
        g[f"cross{i}_u_kernel"] += y_in.T @ du
        g[f"cross{i}_u_bias"] += du.sum(axis=0)
        dy += np.matmul(du, p[f"cross{i}_u_kernel"].T, out=dv)
    dx += dy
    dz, dt, dr = dx[:, :w], dx[:, w:2 * w], dx[:, 2 * w:]
    dpre = dt * np.cos(cache["pre_t"])
    g["time_kernel"][0] += batch.age.astype(flat.dtype, copy=False) @ dpre
    g["time_bias"] += dpre.sum(axis=0)
    for code in range(spec.ratings):
        mask = batch.rating == code
        if mask.any():
            g["rating_embedding"][code] += dr[mask].sum(axis=0)
    return dz * flat.dtype.type(1.0 / math.sqrt(spec.rounds * spec.slots))


def objective(pred: np.ndarray, target: np.ndarray, kind: str = "l2", q: float = 0.99):
    """Batch loss and its gradient with respect to the predictions.

    ``l2``: mean ``0.5 (target - pred)^2``. ``pinball``: mean
    ``max(q r, (q - 1) r)`` with ``r = target - pred``.
    """
    n = len(pred)
    r = target - pred
    if kind == "l2":
        return float(np.mean(0.5 * r * r)), -r / n
    if kind == "pinball":
        loss = float(np.mean(np.maximum(q * r, (q - 1.0) * r)))
        return loss, np.where(r > 0, -q, np.where(r < 0, 1.0 - q, 0.0)) / n
    raise ValueError(f"unknown objective {kind}")


def loss_and_grad(flat, batch, spec, kind="l2", q=0.99):
    if batch.carriers is None:
        batch.carriers = Carriers(batch.slots, spec)
    total, grad, sums = 0.0, np.zeros_like(flat), []
    for part in batch.parts():
        pred, cache = forward(flat, part, spec, keep=True)
        loss, dpred = objective(pred, part.target, kind, q)
        share = len(part) / len(batch)
        total += share * loss
        sums.append(backward(flat, part, spec, cache, share * dpred, grad))
    batch.carriers.add(unflatten(grad, spec)["tag_embedding"], np.concatenate(sums))
    return total, grad


# --------------------------------------------------------------------------- optimiser

PEAK_LR = 1e-3
#: Weights that are updated together, for the same reason as ``ROWS_AT_ONCE``.
WEIGHTS_AT_ONCE = 1 << 14


def onecycle_lr(step, total: int, peak: float = PEAK_LR, pct_start=0.3, pct_final=0.85, div=25.0, final_div=1e4):
    """Linear one-cycle rate: from peak/div up to peak at 30% of the steps, back by 85%, then toward zero."""
    bounds = np.array([0, int(pct_start * total), int(pct_final * total), total], dtype=np.float64)
    values = np.array([peak / div, peak, peak / div, peak / div / final_div])
    s = float(step)
    if s >= bounds[-1]:
        return float(values[-1])
    for i in range(3):
        lo, hi = bounds[i], bounds[i + 1]
        if lo <= s < hi:
            return float(values[i] + (s - lo) / max(hi - lo, 1.0) * (values[i + 1] - values[i]))
    return float(values[-1])


@dataclass
class TrainState:
    """Weights with Adam's running means of squared gradients (``scales``) and of gradients (``moment``)."""

    weights: np.ndarray
    scales: np.ndarray
    moment: np.ndarray
    step: int = 0

    @staticmethod
    def fresh(weights: np.ndarray) -> "TrainState":
        return TrainState(weights, np.zeros_like(weights), np.zeros_like(weights), 0)


def sharpness_aware_update(state: TrainState, batch: Batch, spec: ModelSpec, total_steps: int, kind: str = "l2",
                           q: float = 0.99, peak: float = PEAK_LR, radius: float = 0.05, dtype=np.float32):
    """One sharpness-aware minimisation step (Foret et al., 2021) on top of Adam; returns ``(new_state, loss)``.

    The weights first climb to the worst point within ``radius``, along the
    gradient. Adam (Kingma and Ba, 2015, with its usual constants) then steps
    from the original weights by the gradient at that point. The loss is the
    batch objective at the original weights. Gradients are computed in
    ``dtype``; the optimiser's state stays in double precision.
    """
    loss, slope = loss_and_grad(state.weights.astype(dtype), batch, spec, kind, q)
    climb = radius * slope / (np.linalg.norm(slope) + 1e-12)
    _, slope = loss_and_grad((state.weights + climb).astype(dtype), batch, spec, kind, q)
    new = TrainState(*[np.empty_like(x) for x in (state.weights, state.scales, state.moment)], state.step + 1)
    rate = onecycle_lr(new.step, total_steps, peak) / (1 - 0.9**new.step)
    for start in range(0, len(slope), WEIGHTS_AT_ONCE):
        some = slice(start, start + WEIGHTS_AT_ONCE)
        now = slope[some].astype(np.float64)
        new.moment[some] = 0.9 * state.moment[some] + 0.1 * now
        new.scales[some] = 0.999 * state.scales[some] + 0.001 * now**2
        size = np.sqrt(new.scales[some] / (1 - 0.999**new.step)) + 1e-8
        new.weights[some] = state.weights[some] - rate * new.moment[some] / size
    return new, loss


# --------------------------------------------------------------------------- weight tables

def weights_to_rows(flat: np.ndarray, spec: ModelSpec):
    """``(tensor, row, values)`` rows: one per first-axis row of a matrix, one per vector."""
    rows = []
    for name, arr in unflatten(flat, spec).items():
        if arr.ndim == 1:
            rows.append((name, 0, arr.astype(np.float32)))
        else:
            for i in range(arr.shape[0]):
                rows.append((name, i, arr[i].astype(np.float32)))
    return rows


def weights_from_rows(rows, spec: ModelSpec) -> np.ndarray:
    """Inverse of :func:`weights_to_rows`."""
    flat = np.zeros(parameter_count(spec), dtype=np.float64)
    params = unflatten(flat, spec)
    for name, row, values in rows:
        target = params[name]
        if target.ndim == 1:
            target[...] = np.asarray(values, dtype=np.float64)
        else:
            target[row] = np.asarray(values, dtype=np.float64)
    return flat
