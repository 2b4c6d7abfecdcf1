"""Toxicity scores from a character n-gram classifier with naive Bayes features.

Every n-gram of characters that a text contains is a feature of value 1. Each
feature is scaled by its log-count ratio: how much likelier it is in toxic
texts than in others. A logistic regression over the scaled features then gives
the score. N-grams rather than words catch word stems with changing endings.

The fit reads a bounded sample of the labelled rows (``max_rows``) and keeps
the ``max_features`` n-grams with the strongest evidence, so what reaches the
Spark driver has a fixed bound. Counting n-grams and scoring run in tasks.

Texts are lower-cased for A-Z. A null or empty text has no n-grams and gets the
score of the intercept. Rows with a null text or label are not learnt from.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.words import LOWER, mix, text_slices

SIZES = (3, 4, 5)
#: N-grams take some 50 times the memory of their text.
SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x100000001B3)
_TABLE_BITS = np.uint64(22)


@dataclass
class ToxicityModel:
    """Sorted n-gram fingerprints, the weight of each, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    @property
    def learnt(self) -> bool:
        """False if the labels told nothing, so that every text gets the same score."""
        return bool(self.weights.any())

    def table(self) -> np.ndarray:
        """Which leading bits any known n-gram has: a fast first test for the many unknown ones."""
        seen = np.zeros(1 << int(_TABLE_BITS), bool)
        seen[self.grams >> (np.uint64(64) - _TABLE_BITS)] = True
        return seen


def _gram_slices(texts: pa.Array):
    """Per slice of texts: first row, then for each n-gram size the text number and fingerprint of every n-gram."""
    texts = pc.fill_null(texts, "")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    for row, offsets, data in text_slices(texts, SLICE_BYTES):
        n = len(offsets) - 1
        chars = np.frombuffer(LOWER[data].tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
        text = np.repeat(np.arange(n), lengths[row:row + n])
        code, found = chars, []
        for size in range(2, max(SIZES) + 1):
            code = code[:-1] * _BASE + chars[size - 1:]
            if size in SIZES and len(code):
                whole = text[:len(code)] == text[size - 1:]
                found.append((text[:len(code)][whole], mix(code[whole] + np.uint64(size))))
        yield row, n, found


def _known(found, model_grams: np.ndarray, table: np.ndarray):
    """Distinct ``(text number, feature number)`` pairs of the n-grams that the model knows."""
    pairs = []
    for text, grams in found:
        maybe = np.flatnonzero(table[grams >> (np.uint64(64) - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(model_grams, grams[maybe]), len(model_grams) - 1)
        hit = model_grams[at] == grams[maybe]
        pairs.append(text[maybe][hit] * len(model_grams) + at[hit])
    return np.divmod(np.unique(np.concatenate(pairs)), len(model_grams)) if pairs else (np.empty(0, int),) * 2


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = 20_000,
        max_features: int = 20_000, min_rows: int = 3, penalty: float = 1.0) -> ToxicityModel:
    """Learn from at most ``max_rows`` rows of ``labelled``, drawn by a hash of all columns but the label.

    With an id among the columns, equal texts are drawn one by one.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, max_rows / max(rows.count(), 1))
    # A hash of the texts' own columns can be tested before a join with the labels, a random number cannot.
    place = F.pmod(F.xxhash64(*(c for c in labelled.columns if c != label)), F.lit(1_000_000))
    drawn = rows.where(place < int(share * 1_000_000)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.rand(0).alias("draw")).persist()

    def count_grams(batches):
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for row, n, found in _gram_slices(batch["text"]):
                toxic = labels[row:row + n] > 0
                for texts, grams in found:
                    order = np.lexsort((grams, texts))
                    texts, grams = texts[order], grams[order]
                    new = np.ones(len(grams), bool)
                    new[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
                    values, which = np.unique(grams[new], return_inverse=True)
                    hits = np.bincount(which, toxic[texts[new]], len(values)).astype(np.int64)
                    yield pa.record_batch({"gram": values.view(np.int64), "toxic": hits,
                                           "other": np.bincount(which, minlength=len(values)) - hits})

    try:
        sample, limit = drawn, 1.0
        while (count := sample.count()) > max_rows:  # by chance, or because whole rows repeat
            limit *= 0.98 * max_rows / count
            sample = drawn.where(F.col("draw") < limit)
        sample = sample.select("text", "label")
        totals = sample.groupBy("label").count().collect()
        toxic_rows = sum(r["count"] for r in totals if r["label"] > 0)
        other_rows = sum(r["count"] for r in totals if r["label"] <= 0)
        if not toxic_rows or not other_rows:
            # One class alone says nothing about n-grams: every text gets that class's share.
            return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), _log_odds(toxic_rows + 0.5, other_rows + 0.5))
        ratio = F.log((F.col("toxic") + 1) / F.lit(toxic_rows + 2.0)) - F.log((F.col("other") + 1) / F.lit(other_rows + 2.0))
        chosen = (
            sample.mapInArrow(count_grams, "gram long, toxic long, other long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(F.col("toxic") + F.col("other") >= min_rows).withColumn("ratio", ratio)
            .orderBy((F.abs("ratio") * F.sqrt(F.least(F.col("toxic") + F.col("other"), F.lit(toxic_rows)))).desc(), "gram")
            .limit(max_features).select("gram", "ratio").toPandas()
        )
        grams = chosen["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(grams)
        grams, ratios = grams[order], chosen["ratio"].to_numpy(float)[order]
        if not len(grams):
            return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), _log_odds(toxic_rows, other_rows))
        shared = labelled.sparkSession.sparkContext.broadcast(ToxicityModel(grams, ratios, 0.0))

        def features(batches):
            table = shared.value.table()
            for batch in batches:
                labels = batch["label"].to_numpy(zero_copy_only=False)
                for row, n, found in _gram_slices(batch["text"]):
                    texts, ids = _known(found, shared.value.grams, table)
                    cuts = np.searchsorted(texts, np.arange(n + 1))
                    yield pa.record_batch({"label": labels[row:row + n].astype(np.int32), "ids": pa.array(
                        [ids[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

        points = sample.mapInArrow(features, "label int, ids binary").toPandas()
    finally:
        drawn.unpersist()
    weights, intercept = _logistic(points["ids"], (points["label"] > 0).to_numpy(float), ratios, penalty)
    return ToxicityModel(grams, weights, intercept)


def _log_odds(a: float, b: float) -> float:
    return float(np.log(a / b))


def _logistic(rows, target: np.ndarray, ratios: np.ndarray, penalty: float, steps: int = 200):
    """L2-penalised logistic regression on binary features times ``ratios``, by accelerated gradient descent.

    A text's feature vector is scaled to length 1 over the root of the mean length, so that step sizes are stable.
    """
    ids = np.concatenate([np.frombuffer(r, np.int32) for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])
    value = ratios[ids]
    squares = np.bincount(row, value**2, len(rows))
    rate = 4.0 / (squares.max() + 1.0)
    w, b = np.zeros(len(ratios)), _log_odds(target.sum(), len(target) - target.sum())
    ahead_w, ahead_b = w, b
    for step in range(steps):
        score = np.bincount(row, value * ahead_w[ids], len(rows)) + ahead_b
        error = (1.0 / (1.0 + np.exp(-score)) - target) / len(target)
        slope = np.bincount(ids, value * error[row], len(ratios)) + penalty / len(target) * ahead_w
        new_w, new_b = ahead_w - rate * slope, ahead_b - rate * error.sum()
        pull = step / (step + 3.0)
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    return w * ratios, float(b)


def score(df: DataFrame, model: ToxicityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
          out: str = "score") -> DataFrame:
    """The columns ``keep`` and ``out``: how likely each text is toxic, from 0 to 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows = df.select(*dict.fromkeys([*keep, text]))

    def run(batches):
        table, known = shared.value.table(), shared.value
        for batch in batches:
            for row, n, found in _gram_slices(batch[text]):
                texts, ids = _known(found, known.grams, table)
                total = known.intercept + np.bincount(texts, known.weights[ids], n)
                scores = pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -700, 700))))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(row, n) for c in keep), scores], [*keep, out])

    schema = df.select(*keep).withColumn(out, F.lit(0.0)).schema
    return rows.mapInArrow(run, schema)


def toxicity_scores(spark, base: str) -> DataFrame:
    """Score every document; learns from four fifths of the labelled ones and marks the rest as held out."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = fit(documents.join(labels, "doc_id"))
    return score(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
