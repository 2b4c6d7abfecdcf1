"""Ranked search for whole texts: the best documents for every item of a set of queries.

A document's score for an item is the sum, over the item's terms, of a weight that
falls with the number of documents holding the term, times a factor that grows with
the term's occurrences and saturates sooner in short documents.

Documents are read in segments. A segment keeps one row of factors per query term, and
whether a factor is positive is the term's presence bitmap over the segment's documents.
For each item the bitmaps of its terms are combined into one mask per document, which
groups the documents by the exact set of terms they match. No document of a group can
score more than the sum of the largest factors of the group's terms, so groups are
scored from the highest such bound down, until the next bound is below the scores
already held. Every task hands on its best documents for each item, and Spark ranks those.

Items are looked up in blocks of at most ``block_terms`` terms, and only one block is
broadcast at a time, so a set of queries may have any size.

Null and empty texts have no terms: such documents count nowhere and such items find
nothing. Of several texts under one item id the smallest counts. Documents without an
id count in the statistics but are not ranked. Rows that repeat are separate documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favscope.llm.words import ALPHANUMERIC, LOWER, span_hashes, text_slices, word_spans

TOP = 20
SEGMENT_BYTES = 4 << 20
SEGMENT_CELLS = 4 << 20
_N_DOCUMENTS, _N_TERMS = -1, -2


def _terms(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and text number of every term."""
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), text


@dataclass
class Block:
    """Some items: their ids, all their distinct terms (ascending), and per item its terms' numbers and repeats."""

    ids: list
    terms: np.ndarray
    items: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each term of a block."""

    documents: int
    terms: int
    weights: np.ndarray


def blocks(items: DataFrame, item_id: str, text: str, block_terms: int) -> Iterator[Block]:
    """The items with terms, as blocks of at most ``block_terms`` terms (a longer item is a block of its own)."""
    def pack(found):
        terms = np.unique(np.concatenate([t for _, t in found]))
        counted = [np.unique(t, return_counts=True) for _, t in found]
        return Block([i for i, _ in found], terms, [(np.searchsorted(terms, t), n) for t, n in counted])

    held, size = [], 0
    rows = items.groupBy(F.col(item_id).alias("id")).agg(F.min(text).alias("text")).where("text is not null")
    for row in rows.toLocalIterator():
        data = np.frombuffer(row["text"].encode(), np.uint8)
        terms, _ = _terms(np.array([0, len(data)]), data)
        if held and size + len(terms) > block_terms:
            yield pack(held)
            held, size = [], 0
        if len(terms):
            held.append((row["id"], terms))
            size += len(terms)
    if held:
        yield pack(held)


def _postings(batch: pa.RecordBatch, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: first row, terms of each text, and text, term number and occurrences of each posting."""
    for row, offsets, data in text_slices(batch["text"], SEGMENT_BYTES):
        words, text = _terms(offsets, data)
        length = np.bincount(text, minlength=len(offsets) - 1)
        number = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        asked = terms[number] == words
        posting, occurrences = np.unique(text[asked] * len(terms) + number[asked], return_counts=True)
        yield row, length, posting // len(terms), posting % len(terms), occurrences


def statistics(documents: DataFrame, block: Block) -> Statistics:
    """Count documents, terms, and the documents that hold each term of ``block``, over the whole table."""
    terms = documents.sparkSession.sparkContext.broadcast(block.terms)

    def count(batches):
        held, totals = np.zeros(len(terms.value), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, length, _, number, _ in _postings(batch, terms.value):
                held += np.bincount(number, minlength=len(held))
                totals += [np.count_nonzero(length), length.sum()]
        seen = np.flatnonzero(held)
        yield pa.record_batch({"term": np.r_[_N_DOCUMENTS, _N_TERMS, seen], "n": np.r_[totals, held[seen]]})

    sums = dict(documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n = sums.get(_N_DOCUMENTS, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * sums.get(k, 0) + 1))) for k in range(len(block.terms))]
    return Statistics(n, sums.get(_N_TERMS, 0), np.array(weights, np.int64))


class Best:
    """The best documents of one item so far, highest score first and then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """No document with a lower score can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort([ids, -scores])[:self.size]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def _masks(present: np.ndarray) -> np.ndarray:
    """One value per column of a boolean matrix, equal for equal columns."""
    packed = np.packbits(present, axis=0)
    wide = np.zeros((packed.shape[1], -(-packed.shape[0] // 8) * 8), np.uint8)
    wide[:, :packed.shape[0]] = packed.T
    return wide.view(np.uint64 if wide.shape[1] == 8 else f"V{wide.shape[1]}").ravel()


def rank_groups(factors: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer ``best`` every document that can still enter it.

    ``factors`` has a row for each of the item's terms and a column for each document. Documents are
    grouped by the terms they match, and groups are scored by descending bound.
    """
    present = factors > 0
    masks, first, group = np.unique(_masks(present), return_index=True, return_inverse=True)
    bounds = (weights * factors.max(axis=1, initial=0)) @ present[:, first]
    order = np.argsort(-bounds, kind="stable")
    place = np.empty(len(masks), np.int64)
    place[order] = np.arange(len(masks))
    documents = np.argsort(place[group], kind="stable")
    ends = np.cumsum(np.bincount(place[group], minlength=len(masks)))
    bounds, done, scored, step = bounds[order], 0, 0, best.size
    while done < len(bounds) and bounds[done] >= best.least:
        open_groups = int(np.searchsorted(-bounds, -best.least, "right"))
        done = min(int(np.searchsorted(ends, scored + step)) + 1, open_groups)
        chosen = documents[scored:ends[done - 1]]
        best.add(weights @ factors[:, chosen], ids[chosen])
        scored, step = int(ends[done - 1]), 2 * step


def _search_block(documents: DataFrame, block: Block, top: int) -> DataFrame:
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((block, statistics(documents, block)))
    step = max(1, SEGMENT_CELLS // len(block.terms))

    def run(batches):
        block, known = shared.value
        best = [Best(top) for _ in block.items]
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, length, text, number, occurrences in _postings(batch, block.terms):
                damping = 100 - 25 + (25 * length * known.documents) // max(known.terms, 1)
                factor = (1_000_000_000 * occurrences) // (1000 * occurrences + 12 * damping[text])
                for start in range(0, len(length), step):
                    a, b = np.searchsorted(text, [start, start + step])
                    factors = np.zeros((len(block.terms), min(step, len(length) - start)), np.int64)
                    factors[number[a:b], text[a:b] - start] = factor[a:b]
                    some = ids[row + start:row + start + factors.shape[1]]
                    for (terms, repeats), found in zip(block.items, best):
                        rank_groups(factors[terms], known.weights[terms] * repeats, some, found)
        yield pa.record_batch({
            "item": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
            "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})

    return documents.where("doc_id is not null").mapInArrow(run, "item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", item_id: str = "item_id",
           text: str = "text", block_terms: int = 1 << 14) -> DataFrame:
    """Each item's ``top`` documents with a score above 0: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Equal scores rank by ascending ``doc_id``.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")]
    for block in blocks(items, item_id, text, block_terms):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")
        found.append(_search_block(documents, block, top).join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
