"""Near-duplicate documents from HyperMinHash sketches, verified on full shingle sets.

A document's shingle set is sketched into 128 registers. A shingle's fingerprint
picks a register, and the register keeps the smallest fingerprint seen there in
compressed form: its count of leading zeros and ten bits of mantissa. Documents
that share a band of four registers are candidates. Their similarity is then
estimated from all registers, corrected for registers that agree by accident,
and candidates that could reach the threshold are verified on the full sets.
Before texts are read, pairs are dropped whose counts of shingles by cell prove that they differ too much.

Two documents at similarity 0.8 share one of 32 bands with probability
1 - (1 - 0.8^4)^32, which is above 0.9999999.

Groups of copies never turn into all their pairs. Documents with equal sets are
one class. Every class is first compared with a single centre, the most central class
that it shares a band with. What is still in different components after that is compared in
pairs where few classes share a band, and by its rarest shingles where many do
(:mod:`favscope.llm.rare_shingles`), so the first step saves work and loses no link.

Texts are lower-cased for A-Z, and words are runs of anything but blanks. Null,
empty and blank texts have an empty set and are linked with nothing. A row
without an id can be dropped as a copy but never represents a group. Rows that
repeat an id share its component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.jaccard_join import most_apart
from favscope.llm.rare_shingles import central_pairs, pairs_across, rare_meetings
from favscope.llm.shingles import shingle_sets
from favscope.llm.words import mix, text_slices
from favscope.operators.graph import components
from favscope.operators.joins import broadcast_if_small

SHINGLE = 5
REGISTERS, BAND = 128, 4
MANTISSA_BITS = 10
CELLS = 128
THRESHOLD = 0.8
#: Buckets of more classes than this are settled by rare shingles.
PAIRED_CLASSES = 16
BUCKET = ["band", "key"]


def registers(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers, one row of ``REGISTERS`` per set; 0 is an empty register."""
    bits = np.uint64(REGISTERS.bit_length() - 1)
    out = np.zeros((len(bounds) - 1) * REGISTERS, np.uint16)
    slot = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * REGISTERS + (values >> (np.uint64(64) - bits)).astype(int)
    first = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]][:len(slot)])  # values ascend, so the smallest comes first
    fraction, exponent = np.frexp((values[first] << bits).astype(float))
    zeros = np.minimum(64 - exponent, 62)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).clip(0).astype(int)
    out[slot[first]] = ((zeros + 1) << MANTISSA_BITS) | mantissa
    return out.reshape(-1, REGISTERS)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float = THRESHOLD):
    """Estimated Jaccard similarity of sketched sets, and its standard error at the threshold."""
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    accidental = 0.17 / (1 << MANTISSA_BITS) * 4 * n_a * n_b / (n_a + n_b) ** 2
    return equal / used - accidental, np.sqrt(threshold * (1 - threshold) / used)


def cell_counts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall in each cell, up to 255. Two sets differ in no fewer shingles than their counts do."""
    n = len(bounds) - 1
    cell = np.repeat(np.arange(n), np.diff(bounds)) * CELLS + (values % np.uint64(CELLS)).astype(np.int64)
    return np.minimum(np.bincount(cell, minlength=n * CELLS), 255).astype(np.uint8).reshape(n, CELLS)


def sketches(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the whole set (``low``, ``high``), its registers and its cell counts."""
    def run(batches):
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"]):
                n = len(offsets) - 1
                values, bounds = shingle_sets(data, offsets, SHINGLE)
                owner, size = np.repeat(np.arange(n), np.diff(bounds)), np.diff(bounds)
                low, high = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                np.add.at(low, owner, mix(values))
                np.add.at(high, owner, mix(values ^ np.uint64(0x5555555555555555)))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, n), "n_shingles": size.astype(np.int64),
                    "low": low.view(np.int64), "high": high.view(np.int64),
                    "registers": pa.array([r.tobytes() for r in registers(values, bounds)], pa.binary()),
                    "cells": pa.array([c.tobytes() for c in cell_counts(values, bounds)], pa.binary())})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, low long, high long, registers binary, cells binary")


def _bands(classes: DataFrame) -> DataFrame:
    """A row for each class and each band in which any of its registers is in use."""
    def run(batches):
        for batch in batches:
            grid = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            row, band = np.nonzero(grid)
            yield pa.record_batch({"node": batch["node"].to_numpy()[row], "band": band.astype(np.int32),
                                   "key": grid[row, band].view(np.int64)})

    return classes.select("node", "registers").mapInArrow(run, "node long, band int, key long")


def _likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose estimate is within five standard errors of the threshold or above, and whose cell counts allow a link."""
    percent = round(100 * threshold)

    def run(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            n_a, n_b = batch["na"].to_numpy(), batch["nb"].to_numpy()
            value, error = estimate(a, b, n_a, n_b, threshold)
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16) for c in ("ca", "cb"))
            near = np.abs(a - b).sum(axis=1) <= most_apart(n_a + n_b, percent)
            yield batch.select(["a", "b"]).filter(pa.array(near & (value + 5 * error >= threshold)))

    sides = [classes.select(F.col("node").alias(c), F.col("registers").alias(f"r{c}"), F.col("cells").alias(f"c{c}"),
                            F.col("n_shingles").alias(f"n{c}")) for c in ("a", "b")]
    smaller, larger = F.least("na", "nb"), F.greatest("na", "nb")
    return pairs.join(sides[0], "a").join(sides[1], "b").where(100 * smaller >= percent * larger).mapInArrow(
        run, "a long, b long")


def _each_set(texts: pa.Array):
    """The shingle set of each text in turn."""
    for _, offsets, data in text_slices(texts):
        values, bounds = shingle_sets(data, offsets, SHINGLE)
        yield from (values[x:y] for x, y in zip(bounds, bounds[1:]))


def _verified(pairs: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """The pairs with similarity ``threshold`` or more on their full sets.

    Texts are shuffled instead of sets, because text compresses well and fingerprints do not.
    """
    def compare(batches):
        for batch in batches:
            nodes, keep, last, centre = batch["a"].to_numpy(), [], None, None
            first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]][:len(nodes)])  # pairs of one centre lie together
            centres = _each_set(batch["text_a"].take(pa.array(first)))
            for node, other in zip(nodes.tolist(), _each_set(batch["text_b"])):
                if node != last:
                    last, centre = node, next(centres)
                both = len(np.intersect1d(centre, other, assume_unique=True))
                keep.append(100 * both >= round(100 * threshold) * (len(centre) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = documents.join(broadcast_if_small(wanted), "node").dropDuplicates(["node"])
    sides = [texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after further links, each of which joins two whole groups."""
    for side in ("a", "b"):
        named = groups.select(F.col("node").alias(side), "component")
        links = links.join(named, side).withColumn(side, F.col("component")).drop("component")
    joined = components(links).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return groups.join(joined, "component", "left").select("node", F.coalesce("into", "component").alias("component")).checkpoint()


def _mixed(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets with more than one component.

    Adds each row's ``component``, the bucket's commonest one (``main``) and its number of rows (``size``).
    """
    rows = bands.select(*BUCKET, "node").join(groups, "node")
    mixed = rows.groupBy(*BUCKET, "component").count().groupBy(*BUCKET).agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("size"),
        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    return rows.join(mixed, BUCKET).checkpoint()


def _open_pairs(rows: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes that share a bucket but are in different components.

    Rare shingles settle every pair of which both classes are in crowded buckets, so small buckets need not pair these.
    """
    crowded = rows.where(F.col("size") > PAIRED_CLASSES).select("node").distinct()
    small = rows.where(F.col("size") <= PAIRED_CLASSES).drop("size").join(
        crowded.withColumn("crowded", F.lit(True)), "node", "left").fillna(False, ["crowded"])
    few = pairs_across(small, BUCKET, ~(F.col("crowded") & F.col("other_crowded")))
    crowded = texts.join(broadcast_if_small(crowded), "node").dropDuplicates(["node"])
    return few.union(rare_meetings(crowded, groups, SHINGLE, round(100 * threshold))).distinct()


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept`` (it is that id).

    Documents are linked from a similarity of ``threshold`` on, a whole number of hundredths and at least 0.8.
    """
    rows = sketches(documents, doc_id, text).checkpoint()
    same = ["n_shingles", "low", "high"]
    classes = rows.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("registers").alias("registers"), F.first("cells").alias("cells")).checkpoint()
    nodes = classes.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"), F.first("cells").alias("cells"))
    texts = documents.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    bands = _bands(nodes)
    sizes = bands.groupBy(*BUCKET).agg(F.count("*").alias("size")).where("size > 1")
    shared = bands.join(sizes, BUCKET).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        return _verified(_likely(pairs, nodes, threshold), texts, threshold)

    groups = _merged(nodes.select("node", F.col("node").alias("component")), links(central_pairs(shared, BUCKET)))
    groups = _merged(groups, links(_open_pairs(_mixed(shared, groups), groups, texts, threshold)))
    named = classes.join(groups, "node", "left").select(*same, F.col("component").alias("component_id"))
    linked = rows.where("n_shingles > 0").join(named, same).select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                                            F.col("component_id").isNull()))


def near_duplicate_documents(spark, base: str) -> DataFrame:
    """Group the documents at a similarity of 0.85 or more; ``kept`` marks one of each group."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), threshold=0.85)
