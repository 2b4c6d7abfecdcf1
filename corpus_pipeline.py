"""Turn a table of documents into training ids: filter, de-duplicate, decontaminate and encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the stage before kept and ``sf_dir`` the folder with the tables
``labels`` and ``benchmark``, and returns the documents that go on. The last
stage returns piece ids. Rows without a ``doc_id`` are never dropped as copies
or as contaminated. Without labels of both kinds nothing is dropped as toxic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favscope.llm import contamination, line_runs, near_duplicates, pieces, toxicity
from favscope.operators.joins import broadcast_if_small
from favscope.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn from the labelled documents and drop every document that the classifier calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    if not model.learnt:
        return docs
    scored = toxicity.score(docs, model, keep=tuple(docs.columns), out="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and the documents of which nothing is left."""
    left = line_runs.delete_repeated_runs(docs)
    changed = F.col("removed_lines") > 0
    return left.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document that is stored several times."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    left = docs.join(broadcast_if_small(copies), "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    stored = ["doc_id", "_text"]
    repeated = broadcast_if_small(left.where("doc_id is not null").groupBy(*stored).count().where("count > 1").drop("count"))
    once, again = left.join(repeated, stored, "left_anti"), left.join(repeated, stored, "left_semi")
    return once.unionByName(again.dropDuplicates(stored)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    found = contamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = found.where("contaminated").select("doc_id")
    return docs.join(broadcast_if_small(hit), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    coded = pieces.encode(docs.select("doc_id", "lang", "source", "text"), pieces.PieceModel(pieces.default_model()))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet under the shared folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
