"""Scoring jobs: features, fitting, committed models and scores.

``build_features`` turns live posts into model-ready rows; ``fit_or_load``
reuses a committed model or fits and commits one; ``score`` applies a model to
a feature table and reports, per post, the expected standardised favourites
(``fav_score``) and how far the post beats them (``adjusted_score``).
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favscope.operators import features as feat, model as mdl, prepare as prep, training, validation, vocabulary as vocab_ops
from favscope.operators.ordered import DEFAULT_MAX_ROWS
from favscope.session import checkpoint_root, ensure_checkpoint_dir, qualified_path
from favscope.sources import dumps, model_store

#: From so many live posts on, medians are found in bounded memory.
LARGE_DUMP = 20_000_000
POST_INPUT_COLUMNS = ["id", "uploader_id", "created_at", "rating", "tag_string", "fav_count", "up_score",
                      "down_score", "comment_count", "file_ext"]


def live_inputs(posts: DataFrame) -> DataFrame:
    return dumps.live_current_posts(posts, POST_INPUT_COLUMNS)


def build_features(live_posts: DataFrame, vocab: DataFrame, codes: dict, stats: dict | None = None,
                   k: int = feat.DEFAULT_SLOTS, max_rows: int = DEFAULT_MAX_ROWS, persist: bool = True):
    """``(features, scaler_table_or_None, stats)`` for live posts.

    With ``persist`` the table is checkpointed into ``spark.checkpoint.dir``:
    training and scoring read it several times, and the checkpoint cuts the
    lineage back to the dumps.
    """
    cached = persist and not live_posts.is_cached
    if cached:
        # The measures, the scaler and the tag slots each read the live posts;
        # keep them for the duration of the build instead of reducing the dump
        # to current rows again for every pass.
        live_posts = live_posts.persist(StorageLevel.MEMORY_AND_DISK)
    # Counting fills the kept copy, which every later pass reads.
    large = stats is None and persist and live_posts.count() > LARGE_DUMP
    prepared, (table, stats) = prep.prepare(live_posts, stats, max_rows=max_rows, large=large)
    prepared = prep.fill_scaled_age(prepared, max_rows)
    slots = feat.post_tag_ids(live_posts, vocab, k)
    features = feat.feature_table(prepared, slots, codes)
    if persist:
        ensure_checkpoint_dir(features.sparkSession)
        features = features.checkpoint(eager=True)
        if table is not None:
            table = table.checkpoint(eager=True)
    if cached:
        live_posts.unpersist()
    return features, table, stats


def fit_inputs(posts: DataFrame, tags: DataFrame, persist: bool = True):
    """Fit vocabulary, rating codes and scaler on the dumps; build the feature table."""
    live = live_inputs(posts)
    if persist:
        live = live.persist(StorageLevel.MEMORY_AND_DISK)
    vocab = vocab_ops.tag_vocabulary(tags)
    if persist:
        ensure_checkpoint_dir(vocab.sparkSession)
        vocab = vocab.checkpoint(eager=True)
    codes = dict(vocab_ops.FEATURE_RATING_CODES)
    codes_df = live.sparkSession.createDataFrame(list(codes.items()), "label string, code int")
    features, table, stats = build_features(live, vocab, codes, persist=persist)
    if persist:
        live.unpersist()
    return dict(live=live, vocab=vocab, codes_df=codes_df, codes=codes, features=features, scaler=table, stats=stats)


def default_model_dir(spark: SparkSession, base: str, name: str = "model") -> str:
    """A model folder under ``spark.checkpoint.dir``, one per input folder."""
    digest = hashlib.sha1(qualified_path(spark, base).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/favscope/{name}-{digest}"


def fit_or_load(spark: SparkSession, posts: DataFrame, tags: DataFrame, model_dir: str, refit: bool = False,
                spec: mdl.ModelSpec | None = None, **fit_args):
    """Load the newest committed model of the store ``model_dir``, or fit on the dumps and commit one.

    Returns ``(weights, spec, vocab, codes, stats, fitted)``. With ``refit`` a new model is fitted and
    committed as the store's next version, which later runs load. Fails when live posts carry a bad rating or timestamp.
    """
    return _fit_or_load(spark, posts, tags, model_dir, refit, spec, **fit_args)[:6]


def fit_or_load_features(spark: SparkSession, posts: DataFrame, tags: DataFrame, model_dir: str,
                         refit: bool = False, spec: mdl.ModelSpec | None = None, **fit_args):
    """``(weights, spec, features)``: the model at ``model_dir`` and the dump's live posts as its inputs.

    After a fresh fit the feature table the fit trained on is reused: it is
    checkpointed, so scoring does not rebuild it from the dump a second time.
    A loaded model builds the features with its own vocabulary, rating codes
    and scaler, so nothing is refitted.
    """
    weights, spec, vocab, codes, stats, _, features = _fit_or_load(spark, posts, tags, model_dir, refit, spec,
                                                                    **fit_args)
    if features is None:
        features, _, _ = build_features(live_inputs(posts), vocab, codes, stats)
    return weights, spec, features


def _fit_or_load(spark, posts, tags, model_dir, refit, spec, **fit_args):
    validation.fail_on_live_violations(posts)
    newest = model_store.latest(spark, model_dir)
    if newest and not refit:
        weights, spec, vocab, codes, stats, _ = model_store.load(spark, newest)
        return weights, spec, vocab, codes, stats, False, None
    spec = spec or mdl.ModelSpec()
    inputs = fit_inputs(posts, tags)
    weights, losses = training.fit(inputs["features"], spec, **fit_args)
    # Score with the weights exactly as they are stored, so a reload reproduces the same scores.
    weights = weights.astype("float32").astype("float64")
    model_store.save(spark, model_store.next_version(spark, model_dir), weights, spec, inputs["vocab"], inputs["codes_df"], inputs["scaler"],
                     {"fit": {k: v for k, v in fit_args.items()}}, losses)
    return weights, spec, inputs["vocab"], inputs["codes"], inputs["stats"], True, inputs["features"]


def score(features: DataFrame, weights, spec: mdl.ModelSpec) -> DataFrame:
    """``id, fav_score, adjusted_score`` (``adjusted = target - fav_score``) for every feature row."""
    return training.predict(features, weights, spec, keep=("id", "fav_count")).select(
        "id", "fav_score", (F.col("fav_count") - F.col("fav_score")).alias("adjusted_score"))


def score_with_model(spark: SparkSession, posts: DataFrame, tags: DataFrame, model_dir: str,
                     refit: bool = False, **fit_args) -> DataFrame:
    """Scores of the newest dump's live posts under the committed (or freshly fitted) model.

    Features are built with the model's own vocabulary, rating codes and
    scaler, so nothing is refitted on a loaded model.
    """
    weights, spec, features = fit_or_load_features(spark, posts, tags, model_dir, refit, **fit_args)
    return score(features, weights, spec)


def write_scores(scores: DataFrame, path: str, columns=("id", "fav_score")) -> None:
    """Write a score table as a CSV folder with a header, replacing earlier output."""
    scores.select(*columns).write.mode("overwrite").option("header", True).csv(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """A score CSV folder read back with ``id`` as a long and ``fav_score`` as a double."""
    return spark.read.option("header", True).schema("id long, fav_score double").csv(path)
