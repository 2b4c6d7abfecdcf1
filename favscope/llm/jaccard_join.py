"""Exact join of documents by the Jaccard similarity of their shingle sets, through enumerated partitions.

Sets are put into bands by size, so that similar sets lie in one band or in neighbouring ones.
Two sets of a band that reach the threshold differ in at most ``k`` shingles. The domain of all
shingles is cut into so many cells that, for such a pair, at least one cell holds no more than one
of those shingles. Each cell is cut into three parts, of which two are then the same for both sets.
A set's signatures are the contents of every two parts of a cell, so similar sets always share one.

Documents with equal sets are one class. Each class is first compared with the most central class
it shares a signature with. What that leaves open is settled by pairs, but never by all pairs of
a large group. Signatures of few classes give their pairs. Classes that share a signature with
many others are compared by their rarest shingles: ordered from the rarest on, two similar sets
must share a shingle early in both, and how early depends on both sizes. Copies with changes of
their own begin with shingles that no other has, and so they meet nobody there. Neither way
drops or caps anything. A pair is ruled out early only by a proven lower bound on its difference,
and every link is confirmed on the full sets.

Texts are lower-cased for A-Z, and words are runs of anything but blanks. A text of fewer words
than a shingle is one shingle. Null, empty and blank texts have an empty set and are linked with
nothing. Rows without an id are linked with nothing and have no component. Rows that repeat an
id are compared each with its own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.bitmaps import in_bitmap, member_bits
from favscope.llm.rare_shingles import central_pairs, open_rows, pairs_across, rare_meetings
from favscope.llm.shingles import shingle_sets
from favscope.llm.words import mix, text_slices
from favscope.operators.graph import components
from favscope.operators.joins import broadcast_if_small

SHINGLE = 4
PERCENT = 85
#: Signatures of more classes than this are settled by rare shingles.
PAIRED_CLASSES = 16
PARTS = 3
#: Sets with so many cells get spare ones.
SPARED_FROM = 8
DIGEST_CELLS = 256
FILTER_BITS = 1 << 27
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SAME = ["n_shingles", "low", "high"]


def band_tops(percent: int) -> np.ndarray:
    """The largest size of each band; a set and one at least ``percent`` as large lie at most one band apart."""
    tops, size = [], 1
    while size < 1 << 40:
        tops.append(size * 100 // percent)
        size = tops[-1] + 1
    return np.array(tops)


def most_apart(total, percent: int):
    """How many shingles two linked sets with ``total`` shingles between them can differ in."""
    return total * (100 - percent) // (100 + percent)


def _classes(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, the set's size and 128-bit fingerprint, and how many shingles fall in each cell."""
    def run(batches):
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"]):
                n = len(offsets) - 1
                values, bounds = shingle_sets(data, offsets, SHINGLE)
                size = np.diff(bounds)
                owner = np.repeat(np.arange(n), size)
                low, high = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                np.add.at(low, owner, mix(values))
                np.add.at(high, owner, mix(values ^ _FACTOR))
                cells = np.bincount(owner * DIGEST_CELLS + (values % np.uint64(DIGEST_CELLS)).astype(np.int64), minlength=n * DIGEST_CELLS)
                digests = np.minimum(cells, 255).astype(np.uint8).reshape(n, -1)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, n), "text_key": batch["text_key"].slice(row, n), "n_shingles": size,
                    "low": low.view(np.int64), "high": high.view(np.int64),
                    "digest": pa.array([d.tobytes() for d in digests], pa.binary())})

    return documents.mapInArrow(run, "doc_id long, text_key long, n_shingles long, low long, high long, digest binary")


def enumerate_signatures(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of some sets and the number of the set that each belongs to.

    Two empty parts would be a signature that many unrelated sets share. Larger sets have spare cells, so that linked
    sets agree in one cell more than they have spare ones. A set with no more empty signatures than spare cells leaves
    these out: it still agrees with any linked set in a cell where neither has one. A set with more keeps them all.
    """
    tops, size = band_tops(percent), np.diff(bounds)
    band = np.searchsorted(tops, size)
    keys, owners = [], []
    for with_band in (band, band + 1):
        apart = most_apart(2 * tops[with_band], percent)
        needed = np.where((apart > 0) & (size > 0), apart // 2 + 1, 0)
        spare = np.where(needed >= SPARED_FROM, 1 + needed // 64, 0)
        cells = needed + spare
        chosen = np.repeat(cells > 0, size)
        owner = np.repeat(np.arange(len(size)), size)[chosen]
        before = np.cumsum(cells) - cells
        part = PARTS * before[owner] + (values[chosen] % (PARTS * cells[owner]).astype(np.uint64)).astype(np.int64)
        contents = np.zeros((int(cells.sum()), PARTS), np.uint64)
        np.add.at(contents.reshape(-1), part, mix(values[chosen]))
        used = np.bincount(part, minlength=contents.size).reshape(contents.shape) > 0
        owner = np.repeat(np.arange(len(size)), cells)
        crowded = np.bincount(owner, used.sum(axis=1) <= 1, len(size)) > spare
        cell = ((with_band[owner] << 40) + np.arange(len(owner)) - before[owner]).astype(np.uint64)
        for left_out in range(PARTS):
            others = [k for k in range(PARTS) if k != left_out]
            key = mix(cell * np.uint64(PARTS) + np.uint64(left_out))
            for k in others:
                key = mix(key * _FACTOR + contents[:, k])
            keep = used[:, others].any(axis=1) | crowded[owner]
            keys.append(key[keep].view(np.int64))
            owners.append(owner[keep])
    return np.concatenate(keys), np.concatenate(owners)


def _signatures(texts: DataFrame, percent: int, shared: np.ndarray | None = None) -> DataFrame:
    """``(key, node)`` for each signature, or only for those in the bitmap ``shared``."""
    bits = texts.sparkSession.sparkContext.broadcast(shared)

    def run(batches):
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"]):
                keys, owners = enumerate_signatures(*shingle_sets(data, offsets, SHINGLE), percent)
                if bits.value is not None:
                    keep = in_bitmap(bits.value, keys)
                    keys, owners = keys[keep], owners[keep]
                yield pa.record_batch({"key": keys, "node": batch["node"].to_numpy()[row + owners]})

    return texts.mapInArrow(run, "key long, node long")


def _shared_signatures(texts: DataFrame, percent: int) -> DataFrame:
    """``(key, node, size)`` for the signatures of two or more classes, ``size`` of them.

    A bitmap of fixed size with all shared signatures keeps nearly all others out of the second shuffle.
    """
    found = _signatures(texts, percent).groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    bits = member_bits(found.where("least != most").select(F.col("key").alias("id")), FILTER_BITS)
    rows = _signatures(texts, percent, bits).distinct()
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "key").checkpoint()


def _confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold on their full sets.

    Pairs that differ too much in size, or in how many shingles fall in each cell, are dropped before texts are read.
    """
    def near(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, DIGEST_CELLS).astype(np.int16)
                    for c in ("digest_a", "digest_b"))
            total = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(np.abs(a - b).sum(axis=1) <= most_apart(total, percent)))

    def sets(texts):
        for _, offsets, data in text_slices(texts):
            values, bounds = shingle_sets(data, offsets, SHINGLE)
            yield from (values[x:y] for x, y in zip(bounds, bounds[1:]))

    def compare(batches):
        for batch in batches:
            nodes, keep, last, centre = batch["a"].to_pylist(), [], None, None
            first = [k for k, node in enumerate(nodes) if not k or node != nodes[k - 1]]  # pairs of one class lie together
            centres = sets(batch["text_a"].take(pa.array(first, pa.int64())))
            for node, other in zip(nodes, sets(batch["text_b"])):
                if node != last:
                    last, centre = node, next(centres)
                both = len(np.intersect1d(centre, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(centre) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (classes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("digest").alias(f"digest_{c}"))
            for c in ("a", "b"))
    fits = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    pairs = pairs.join(a, "a").join(b, "b").where(fits).mapInArrow(near, "a long, b long").checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = _texts(documents, classes.join(wanted, "node", "left_semi")).dropDuplicates(["node"])
    a, b = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _texts(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """``(node, text)`` for some classes."""
    named = classes.select(F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"), "node")
    return documents.join(broadcast_if_small(named), ["doc_id", "text_key"]).select("node", "text")


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest id reachable by links.

    Documents are linked when their sets share ``percent`` hundredths of their union or more.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                                 F.xxhash64(text).alias("text_key"))
    rows = _classes(documents)
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy(*_SAME).agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("digest").alias("digest")).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()
    shared = _shared_signatures(_texts(documents, classes), percent)

    def grouped(links: DataFrame) -> DataFrame:
        """All classes with a shared signature and their components."""
        found = components(links)
        return shared.select("node").distinct().join(found, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")).checkpoint()

    central = central_pairs(shared, ["key"]).checkpoint()
    links = _confirmed(central, classes, documents, percent).checkpoint()
    groups = grouped(links)
    mixed = open_rows(shared.join(groups, "node"), ["key"]).checkpoint()
    few = pairs_across(mixed.where(F.col("size") <= PAIRED_CLASSES), ["key"]).distinct()
    crowded = mixed.where(F.col("size") > PAIRED_CLASSES).select("node").distinct()
    rare = rare_meetings(_texts(documents, classes.join(crowded, "node", "left_semi")), groups, SHINGLE, percent).distinct()
    links = links.union(_confirmed(few.union(rare).distinct(), classes, documents, percent))
    named = classes.join(components(links), "node", "left").select(*_SAME, F.coalesce("component", "node").alias("component"), "first.doc_id")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = named.join(smallest, "component").select(*_SAME, "component_id")
    linked = rows.where("n_shingles > 0").join(known, _SAME, "left")
    return linked.unionByName(rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def joined_documents(spark, base: str) -> DataFrame:
    """The documents with the groups that links of a similarity of 0.85 or more form."""
    return similar_documents(spark.read.parquet(f"{base}/documents.parquet"))
