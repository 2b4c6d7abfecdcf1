"""The regressor's last layer, fitted to all posts at once while the layers before it stay as they are.

Executors sum up what the fit needs from the last hidden layer, and the sums are added in a tree
whose nodes take a fixed number of parts. The driver solves a system of that layer's width.

A fit that takes many steps keeps what enters the last hidden layer of each post, which is narrow. A
step then costs a small share of the whole network, and no shuffle.

For the mean that is ridge regression. The sums are kept apart by fold, so the ridge that predicts
left-out posts best is found without reading the posts again. For a quantile the pinball loss itself
is minimised: it is smoothed (a logistic function instead of its kink), Newton steps are taken, and
the smoothing shrinks from round to round (Fernandes, Guerre and Horta, 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.operators import model as mdl
from favscope.operators.sampling import seeded_hash

FOLDS = 5
FAN_IN = 32
ROWS_PER_PART = 50_000
LEAST_PARTS = 20
ROWS_AT_ONCE = 2048
#: Ridge penalties to choose from, as shares of the mean squared length of a hidden feature.
RIDGES = 10.0 ** np.arange(-7, 2)
#: Smoothing of the pinball loss in each round, as shares of the residuals' spread.
SMOOTHING = (1.0, 0.3, 0.1, 0.03)
NEWTON_STEPS = 4
#: Bounds of the logarithm of a variance, so that no spread becomes zero or infinite.
LOG_VARIANCE = (-18.0, 18.0)
COLUMNS = ("id", "age", "rating", "fav_count", "id_tag")
SUMS = "part long, sums binary"


def before_last_hidden(weights: np.ndarray, batch: mdl.Batch, spec: mdl.ModelSpec) -> np.ndarray:
    """What enters the last hidden layer."""
    return mdl.forward(weights, batch, spec, entering=True)


def last_hidden(weights: np.ndarray, entering: np.ndarray, spec: mdl.ModelSpec) -> np.ndarray:
    """The last hidden layer from what enters it, with a constant 1 at the end."""
    p, number = mdl.unflatten(weights, spec), len(spec.hidden) - 1
    out = np.ones((len(entering), spec.hidden[-1] + 1))
    out[:, :-1] = mdl.gelu(entering @ p[f"dense{number}_kernel"] + p[f"dense{number}_bias"])
    return out


def hidden_layer(weights: np.ndarray, batch: mdl.Batch, spec: mdl.ModelSpec) -> np.ndarray:
    """What the last layer sees of each post, with a constant 1 at the end."""
    return last_hidden(weights, before_last_hidden(weights, batch, spec), spec)


class HiddenPosts:
    """All posts as they enter the last hidden layer, dealt to parts.

    A post's part, and so its fold, depends on its id and the seed alone, and posts are in id order, so sums over
    them do not depend on how the features were partitioned. ``with`` keeps the posts on the executors' disks. Without
    it they are added up as they leave the network, by the same Python worker.
    """

    def __init__(self, features: DataFrame, weights: np.ndarray, spec: mdl.ModelSpec, seed: int = 0):
        self.parts = FOLDS * -(-max(features.count() // ROWS_PER_PART, LEAST_PARTS) // FOLDS)
        self.known, self.spec = features.sparkSession.sparkContext.broadcast(weights), spec
        known = self.known

        def enter(batches):
            for pdf in batches:
                for start in range(0, len(pdf), ROWS_AT_ONCE):
                    some = pdf.iloc[start:start + ROWS_AT_ONCE]
                    entering = before_last_hidden(known.value, mdl.batch_from_pandas(some, spec), spec)
                    yield pd.DataFrame({"part": some["part"], "target": some["fav_count"], "entering": [row.tobytes() for row in entering]})

        self.enter, self.kept = enter, None
        part = F.pmod(seeded_hash(seed), F.lit(self.parts)).alias("part")
        # A given number of partitions keeps adaptive execution from putting all parts of a small table into one task.
        self.posts = features.select(*COLUMNS, part).repartition(self.parts, "part").sortWithinPartitions("part", "id")

    def __enter__(self) -> HiddenPosts:
        self.kept = self.posts.mapInPandas(self.enter, "part long, target double, entering binary").persist(StorageLevel.DISK_ONLY)
        return self

    def __exit__(self, *_) -> None:
        self.kept.unpersist()
        self.kept = None

    def part_sums(self, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
        """``part, sums``: ``terms(last hidden layer, targets)`` summed over the posts of each part."""
        known, spec, enter = self.known, self.spec, self.enter

        def add_posts(batches):
            sums: dict[int, np.ndarray] = {}
            for pdf in batches:
                for part, posts in pdf.groupby("part"):
                    for start in range(0, len(posts), ROWS_AT_ONCE):
                        some = posts.iloc[start:start + ROWS_AT_ONCE]
                        entering = np.frombuffer(b"".join(some["entering"])).reshape(len(some), -1)
                        sums[part] = sums.get(part, 0.0) + terms(last_hidden(known.value, entering, spec), some["target"].to_numpy())
            yield pd.DataFrame({"part": list(sums), "sums": [total.tobytes() for total in sums.values()]})

        if self.kept:
            return self.kept.mapInPandas(add_posts, SUMS)
        return self.posts.mapInPandas(lambda batches: add_posts(enter(batches)), SUMS)

    def summed(self, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
        """``terms(last hidden layer, targets)`` summed over all posts of each fold."""
        def add_parts(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("part")
            total = np.sum([np.frombuffer(s) for s in pdf["sums"]], axis=0)
            return pd.DataFrame({"part": pdf["parent"].iloc[:1], "sums": [total.tobytes()]})

        rows, parts = self.part_sums(terms), self.parts
        while parts > FOLDS:
            parent = F.floor(F.col("part") / (FOLDS * FAN_IN)) * FOLDS + F.col("part") % FOLDS
            rows = rows.withColumn("parent", parent).groupBy("parent").applyInPandas(add_parts, SUMS)
            parts = FOLDS * -(-parts // (FOLDS * FAN_IN))
        out: dict[int, np.ndarray] = {}
        for number, sums in sorted(rows.collect()):
            out[number % FOLDS] = out.get(number % FOLDS, 0.0) + np.frombuffer(sums)
        return out


def summed(features: DataFrame, weights: np.ndarray, spec: mdl.ModelSpec,
           terms: Callable[[np.ndarray, np.ndarray], np.ndarray], seed: int = 0) -> dict[int, np.ndarray]:
    """``terms(last hidden layer, targets)`` summed over all posts of each fold, for a fit that needs one pass."""
    return HiddenPosts(features, weights, spec, seed).summed(terms)


@dataclass
class Moments:
    """Number of posts, sum of squared targets, and products of hidden features with targets and with each other."""

    n: float
    square: float
    moment: np.ndarray
    gram: np.ndarray

    @staticmethod
    def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(y), y @ y], y @ x, (x.T @ x).ravel()])

    @staticmethod
    def of(sums: np.ndarray) -> "Moments":
        width = round(((4 * (len(sums) - 2) + 1) ** 0.5 - 1) / 2)
        return Moments(sums[0], sums[1], sums[2:2 + width], sums[2 + width:].reshape(width, width))

    def penalty(self, ridge: float) -> np.ndarray:
        """The ridge as a matrix; the constant is not held back."""
        out = np.eye(len(self.moment)) * ridge * np.trace(self.gram) / len(self.moment)
        out[-1, -1] = 0.0
        return out

    def solve(self, ridge: float) -> np.ndarray:
        return _solve(self.gram + self.penalty(ridge), self.moment)

    def error(self, coefficients: np.ndarray) -> float:
        """Sum of squared errors."""
        return self.square - 2 * coefficients @ self.moment + coefficients @ self.gram @ coefficients


def _solve(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(matrix, values)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(matrix, values, rcond=None)[0]


def best_ridge(folds: list[np.ndarray]) -> float:
    """The ridge with the least squared error on posts left out, each fold in turn."""
    total = np.sum(folds, axis=0)
    pairs = [(Moments.of(total - fold), Moments.of(fold)) for fold in folds] if len(folds) > 1 else []
    errors = [sum(left_out.error(rest.solve(ridge)) for rest, left_out in pairs) for ridge in RIDGES]
    return float(RIDGES[int(np.argmin(errors))])


def with_readout(weights: np.ndarray, spec: mdl.ModelSpec, coefficients: np.ndarray) -> np.ndarray:
    """The weights with another last layer."""
    out, last = weights.copy(), len(spec.hidden)
    params = mdl.unflatten(out, spec)
    params[f"dense{last}_kernel"][:, 0], params[f"dense{last}_bias"][0] = coefficients[:-1], coefficients[-1]
    return out


def solve_readout(features: DataFrame, weights: np.ndarray, spec: mdl.ModelSpec, kind: str = "l2", q: float = 0.99) -> np.ndarray:
    """The weights with the last layer that fits all posts best: their mean (``l2``) or their ``q`` quantile (``pinball``)."""
    posts = HiddenPosts(features, weights, spec)
    with posts if kind == "pinball" else nullcontext():
        folds = list(posts.summed(Moments.terms).values())
        if not folds:
            return weights
        ridge, moments = best_ridge(folds), Moments.of(np.sum(folds, axis=0))
        coefficients = moments.solve(ridge)
        if kind == "pinball":
            coefficients = _quantile(posts, q, coefficients, moments, ridge)
    return with_readout(weights, spec, coefficients)


def pinball_terms(coefficients: np.ndarray, q: float, width: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The pinball loss, and value, slope and curvature of its smoothed form, at some coefficients."""
    def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        r = y - x @ coefficients
        below = 0.5 * (1 - np.tanh(r / (2 * width)))  # the logistic function of -r / width
        smooth = q * r + width * np.logaddexp(0.0, -r / width)
        curve = (x * (below * (1 - below) / width)[:, None]).T @ x
        return np.concatenate([[np.maximum(q * r, (q - 1) * r).sum(), smooth.sum()], (below - q) @ x, curve.ravel()])
    return terms


def _quantile(posts: HiddenPosts, q: float, coefficients: np.ndarray, moments: Moments, ridge: float) -> np.ndarray:
    """Minimise the pinball loss from the least-squares fit on; of all coefficients tried, the best are returned."""
    spread = max((moments.error(coefficients) / moments.n) ** 0.5, 1e-6)
    held_back = moments.penalty(ridge) * q * (1 - q) / spread
    size, best = len(coefficients), (np.inf, coefficients)

    def at(point, width):
        nonlocal best
        sums = sum(posts.summed(pinball_terms(point, q, width)).values())
        best = min(best, (sums[0], point), key=lambda tried: tried[0])
        value = sums[1] + point @ held_back @ point / 2
        return value, sums[2:2 + size] + held_back @ point, sums[2 + size:].reshape(size, size) + held_back

    for share in SMOOTHING:
        coefficients = _newton(lambda point: at(point, share * spread), coefficients)
    return best[1]


def _newton(at: Callable, point: np.ndarray) -> np.ndarray:
    """Minimise a convex function by Newton steps, halved until they help; ``at(point)`` gives value, slope and curvature."""
    value, slope, curve = at(point)
    for _ in range(NEWTON_STEPS):
        move = _solve(curve + 1e-9 * np.trace(curve) / len(point) * np.eye(len(point)), slope)
        for _ in range(8):
            new = at(point - move)
            if new[0] <= value:
                break
            move = move / 2
        else:
            break
        gain, point, (value, slope, curve) = value - new[0], point - move, new
        if gain < 1e-4 * abs(value):
            break
    return point


@dataclass
class Gaussian:
    """Per post a mean and the logarithm of a variance, both linear in the last hidden layer."""

    mean: np.ndarray
    log_variance: np.ndarray

    def of(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x @ self.mean, np.exp(np.clip(x @ self.log_variance, *LOG_VARIANCE) / 2)


def fit_gaussian(features: DataFrame, weights: np.ndarray, spec: mdl.ModelSpec) -> Gaussian:
    """The mean and spread of every post's target by maximum likelihood.

    Given the means, the likelihood is concave in the spreads' coefficients, and given the spreads, the means are a
    weighted least-squares fit. Each is solved in turn, from the plain least-squares fit on.
    """
    with HiddenPosts(features, weights, spec) as posts:
        return _gaussian(posts, spec.hidden[-1] + 1)


def _gaussian(posts: HiddenPosts, size: int) -> Gaussian:
    folds = list(posts.summed(Moments.terms).values())
    if not folds:
        return Gaussian(np.zeros(size), np.zeros(size))
    ridge, moments = best_ridge(folds), Moments.of(np.sum(folds, axis=0))
    mean = moments.solve(ridge)
    start = np.zeros(size)
    start[-1] = np.clip(np.log(max(moments.error(mean) / moments.n, 1e-300)), *LOG_VARIANCE)
    held_back = moments.penalty(ridge)

    def spreads(mean):
        def at(point):
            sums = sum(posts.summed(_spread_terms(mean, point)).values())
            return sums[0] + point @ held_back @ point / 2, sums[1:1 + size] + held_back @ point, sums[1 + size:].reshape(size, size) + held_back
        return at

    log_variance = _newton(spreads(mean), start)
    weighted = Moments.of(sum(posts.summed(_weighted_terms(log_variance)).values()))
    mean = weighted.solve(ridge)
    return Gaussian(mean, _newton(spreads(mean), log_variance))


def _spread_terms(mean: np.ndarray, log_variance: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Negative log-likelihood in the spreads' coefficients, with slope and curvature."""
    def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        s = np.clip(x @ log_variance, *LOG_VARIANCE)
        share = (y - x @ mean) ** 2 * np.exp(-s)
        return np.concatenate([[(s + share).sum() / 2], (1 - share) @ x / 2, ((x * share[:, None]).T @ x).ravel() / 2])
    return terms


def _weighted_terms(log_variance: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """As :meth:`Moments.terms`, each post weighted by the inverse of its variance."""
    def terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        root = np.exp(-np.clip(x @ log_variance, *LOG_VARIANCE) / 2)
        return Moments.terms(x * root[:, None], y * root)
    return terms


def confident_scores(features: DataFrame, weights: np.ndarray, spec: mdl.ModelSpec, fit: Gaussian) -> DataFrame:
    """``id, target, expected, spread, confident_score``: by how many of its own spreads each post beats its expectation."""
    known = features.sparkSession.sparkContext.broadcast((weights, fit))

    def score(batches):
        weights, fit = known.value
        for pdf in batches:
            for start in range(0, len(pdf), 4096):
                part = pdf.iloc[start:start + 4096]
                expected, spread = fit.of(hidden_layer(weights, mdl.batch_from_pandas(part, spec), spec))
                yield pd.DataFrame({"id": part["id"], "target": part["fav_count"], "expected": expected, "spread": spread,
                                    "confident_score": (part["fav_count"] - expected) / spread})

    return features.select(*COLUMNS).mapInPandas(score, "id long, target double, expected double, spread double, confident_score double")


def mean_surprise(scored: DataFrame) -> DataFrame:
    """``model, constant``: the mean of ``ln(spread) + confident_score^2 / 2``, and the same for the best constant Gaussian."""
    return scored.agg(F.avg(F.log("spread") + F.pow("confident_score", F.lit(2)) / 2).alias("model"),
                      (F.log(F.stddev_pop("target")) + 0.5).alias("constant"))


def crossfit(features: DataFrame, spec: mdl.ModelSpec, seed: int = 0) -> DataFrame:
    """``id, fold, target, fav_score, adjusted_score``: each post scored by a model fitted to the other folds only.

    The layers before the last keep their random start, because weights trained on all posts would know the post's
    own favourites. One pass sums up every fold, and each fold's last layer is solved from the sums of the others.
    """
    weights = mdl.init_weights(spec)
    sums = summed(features, weights, spec, Moments.terms, seed)
    fits = np.zeros((FOLDS, spec.hidden[-1] + 1))
    for fold in range(FOLDS):
        others = [sums[k] for k in sorted(sums) if k != fold]
        if others:
            fits[fold] = Moments.of(np.sum(others, axis=0)).solve(best_ridge(others))
    known = features.sparkSession.sparkContext.broadcast((weights, fits))

    def score(batches):
        weights, fits = known.value
        for pdf in batches:
            for start in range(0, len(pdf), 4096):
                part = pdf.iloc[start:start + 4096]
                x = hidden_layer(weights, mdl.batch_from_pandas(part, spec), spec)
                expected = (x * fits[part["fold"].to_numpy() - 1]).sum(axis=1)
                yield pd.DataFrame({"id": part["id"], "fold": part["fold"], "target": part["fav_count"], "fav_score": expected,
                                    "adjusted_score": part["fav_count"] - expected})

    fold = (F.pmod(seeded_hash(seed), F.lit(FOLDS)) + 1).cast("int").alias("fold")
    return features.select(*COLUMNS, fold).mapInPandas(score, "id long, fold int, target double, fav_score double, adjusted_score double")
