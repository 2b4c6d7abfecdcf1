"""Find benchmark passages in training documents through a positional inverted index.

The index is partitioned by document: each row is a segment of whole documents
and holds, for every distinct word, the ascending positions at which it stands.
A benchmark passage is looked up by taking the position lists of its words,
shifting each by the word's place in the passage, and intersecting them from
the rarest word on. Only positions that survive every list are exact matches.

A benchmark may have any size: it is looked up in blocks of at most
``block_words`` words, and only one such block is broadcast at a time.

Null and empty texts have no words; they are neither hit nor hit others. Rows
that repeat are separate documents. Items that repeat an id count once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.words import ALPHANUMERIC, LOWER, span_hashes, text_slices, word_spans

WINDOW = 13
SEGMENT_BYTES = 4 << 20
_HIGH = np.uint64(32)


def _words(offsets, data):
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), text


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents, where each ends, and every word's ascending positions.

    Numbers are stored as little-endian binary: ``ends`` (int64) per document, ``terms`` (uint64, ascending)
    and ``counts`` (int32) per distinct word, and ``positions`` (int32) word by word.
    """
    def segments(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"], SEGMENT_BYTES):
                n = len(offsets) - 1
                words, texts = _words(offsets, data)
                order = np.argsort(words, kind="stable").astype(np.int32)
                ordered = words[order]
                first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
                ends = np.cumsum(np.bincount(texts, minlength=n)).astype(np.int64)
                ids = batch["doc_id"].slice(row, n)
                number += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (
                        ends, ordered[first], np.diff(np.r_[first, len(ordered)]).astype(np.int32), order))],
                    ["segment", "doc_ids", "ends", "terms", "counts", "positions"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        segments, f"segment long, doc_ids array<{kind}>, ends binary, terms binary, counts binary, positions binary")


@dataclass
class Passages:
    """A block of benchmark items: its distinct words, and windows as rows of word numbers (-1: beyond the end)."""

    items: list
    terms: np.ndarray
    windows: np.ndarray
    window_item: np.ndarray
    item_words: list


def _passages(rows, window: int) -> Passages:
    texts = pa.array([r["text"] for r in rows], pa.string())
    hashed = [_words(offsets, data) + (first, len(offsets) - 1) for first, offsets, data in text_slices(texts)]
    words = [w[t == k] for w, t, _, n in hashed for k in range(n)]
    terms = np.unique(np.concatenate(words)) if words else np.empty(0, np.uint64)
    numbered = [np.searchsorted(terms, w) for w in words]
    cut = [(k, w[s:s + window]) for k, w in enumerate(numbered) if len(w) for s in range(max(1, len(w) - window + 1))]
    grid = np.full((len(cut), window), -1)
    for line, (_, w) in zip(grid, cut):
        line[:len(w)] = w
    return Passages([r["item_id"] for r in rows], terms, grid, np.array([k for k, _ in cut], int), numbered)


class _Segment:
    """The position lists that a block of passages needs, as one sorted array of (word number, position)."""

    def __init__(self, row, terms: np.ndarray):
        known = np.frombuffer(row["terms"], np.uint64)
        counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
        positions = np.frombuffer(row["positions"], np.int32)
        self.ends = np.frombuffer(row["ends"], np.int64)
        at = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
        here = known[at] == terms if len(known) else np.zeros(len(terms), bool)
        self.counts = np.where(here, counts[at] if len(known) else 0, 0)
        self.first = np.cumsum(self.counts) - self.counts
        begin = (np.cumsum(counts) - counts)[at] if len(known) else self.first
        self.positions = positions[_ranges(begin, self.counts)].astype(np.int64)
        self.keys = (np.repeat(np.arange(len(terms)), self.counts) << 32) | self.positions

    def stands(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Is ``position`` in the list of ``term``?"""
        key = (term << 32) | position
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return (self.keys[at] == key) & (position >= 0)

    def near(self, term: int, position: np.ndarray, span: int) -> np.ndarray:
        """Does ``term`` stand within ``span`` words of each position?"""
        low = (term << 32) | np.maximum(position - span, 0)
        at = np.minimum(np.searchsorted(self.keys, low), len(self.keys) - 1)
        return (self.keys[at] >= low) & (self.keys[at] <= ((term << 32) | (position + span)))


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``begin .. begin + count``, one after another."""
    return np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)


def _exact(segment: _Segment, block: Passages, order: np.ndarray, limit: int = 1 << 21):
    """Window numbers and start positions of all exact occurrences, at most about ``limit`` candidates at a time."""
    counts = np.where(block.windows >= 0, segment.counts[block.windows], 1)
    live = np.flatnonzero(counts.all(axis=1))
    rarest = order[live, 0]
    lists = segment.counts[block.windows[live, rarest]]
    cuts = np.flatnonzero(np.diff(np.cumsum(lists) // limit, prepend=-1)).tolist() + [len(live)]
    for a, b in zip(cuts, cuts[1:]):
        part, column = live[a:b], rarest[a:b]
        term = block.windows[part, column]
        window = np.repeat(part, lists[a:b])
        start = segment.positions[_ranges(segment.first[term], lists[a:b])] - np.repeat(column, lists[a:b])
        for step in range(1, block.windows.shape[1]):
            column = order[window, step]
            term = block.windows[window, column]
            fits = (term < 0) | segment.stands(np.maximum(term, 0), start + column)
            window, start = window[fits], start[fits]
        size = (block.windows[window] >= 0).sum(axis=1)
        doc = np.searchsorted(segment.ends, start, "right")
        whole = (start >= 0) & (doc == np.searchsorted(segment.ends, start + size - 1, "right"))
        yield window[whole], start[whole], size[whole], doc[whole]


def find_passages(index: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                  window: int = WINDOW, near_terms: int = 5, near_span: int = 2 * WINDOW,
                  block_words: int = 1_000_000) -> DataFrame:
    """Per document: words, runs of words hit by a benchmark window, and the items matched exactly or nearby.

    A window is ``window`` consecutive words of an item (a shorter item is one window). An item matches
    nearby when its ``near_terms`` rarest words all stand within ``near_span`` words of the rarest.
    ``runs`` holds ``(start, end)`` word numbers within the document. ``index`` is read once for the word
    counts and once for the lookup, so pass one that is stored.
    """
    spark = index.sparkSession
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-words // (2 * block_words)) or 1  # a word and the gap after it take two characters at least
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    found = []
    for k in range(blocks):
        block = _passages(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect(), window)
        shared = spark.sparkContext.broadcast(block)
        totals = _term_totals(index, shared)
        masked = np.where(block.windows >= 0, totals[block.windows], np.iinfo(np.int64).max)
        order = spark.sparkContext.broadcast(np.argsort(masked, axis=1, kind="stable"))
        rare = spark.sparkContext.broadcast([
            sorted(set(w[totals[w] > 0].tolist()), key=lambda t: (totals[t], t))[:near_terms] for w in block.item_words])
        found.append(index.mapInArrow(
            _matcher(shared, order, rare, near_terms, near_span),
            f"segment long, place int, doc_id {kind}, n_words long, runs array<struct<start:long,end:long>>, "
            "items array<string>, near_items array<string>"))
    if blocks == 1:
        return found[0].drop("segment", "place")
    merged = reduce(DataFrame.unionByName, found).groupBy("segment", "place", "doc_id").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"))
    return merged.drop("segment", "place").withColumn("runs", _union_runs(F.col("runs"))).withColumn(
        "near_items", F.array_except("near_items", "items"))


def _union_runs(runs):
    """Join runs that touch or overlap."""
    def add(done, run):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(last["end"] >= run["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
            .otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast("array<struct<start:long,end:long>>"), add)


def _term_totals(index: DataFrame, shared) -> np.ndarray:
    """How often each word of the block stands in the whole index."""
    def count(batches):
        for batch in batches:
            for terms, counts in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist()):
                known, wanted = np.frombuffer(terms, np.uint64), shared.value.terms
                _, at, number = np.intersect1d(known, wanted, assume_unique=True, return_indices=True)
                yield pa.record_batch({"term": number, "n": np.frombuffer(counts, np.int32)[at].astype(np.int64)})

    totals = np.zeros(len(shared.value.terms), np.int64)
    rows = index.select("terms", "counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for term, n in rows.toPandas().itertuples(index=False):
        totals[term] = n
    return totals


def _matcher(shared, order, rare, near_terms: int, near_span: int):
    def match(batches):
        for batch in batches:
            for row in batch.to_pylist():
                segment, block = _Segment(row, shared.value.terms), shared.value
                n_docs, n_words = len(segment.ends), int(segment.ends[-1]) if len(segment.ends) else 0
                edge, pairs = np.zeros(n_words + 1, np.int64), set()
                if len(segment.keys):
                    for window, start, size, doc in _exact(segment, block, order.value):
                        np.add.at(edge, start, 1)
                        np.add.at(edge, start + size, -1)
                        pairs.update(zip(doc.tolist(), block.window_item[window].tolist()))
                hit = np.cumsum(edge)[:n_words] > 0
                begins = np.r_[0, segment.ends[:-1]].astype(np.int64)
                turn = np.diff(np.r_[0, hit.astype(np.int8), 0])
                inner = begins[(begins > 0) & (begins < n_words)]
                inner = inner[hit[inner] & hit[inner - 1]]  # a run never crosses from one document to the next
                starts = np.sort(np.r_[np.flatnonzero(turn == 1), inner])
                ends = np.sort(np.r_[np.flatnonzero(turn == -1), inner])
                runs = [[] for _ in range(n_docs)]
                for doc, a, b in zip(np.searchsorted(segment.ends, starts, "right").tolist(), starts.tolist(), ends.tolist()):
                    runs[doc].append({"start": a - int(begins[doc]), "end": b - int(begins[doc])})
                items, near = [[] for _ in range(n_docs)], [[] for _ in range(n_docs)]
                for doc, item in pairs:
                    items[doc].append(block.items[item])
                for item, terms in enumerate(rare.value):
                    if len(terms) < near_terms or not segment.counts[terms].all():
                        continue
                    at = segment.positions[segment.first[terms[0]]:segment.first[terms[0]] + segment.counts[terms[0]]]
                    for term in terms[1:]:
                        at = at[segment.near(term, at, near_span)]
                    for doc in set(np.searchsorted(segment.ends, at, "right").tolist()):
                        if (doc, item) not in pairs:
                            near[doc].append(block.items[item])
                yield pa.record_batch({
                    "segment": pa.array([row["segment"]] * n_docs, pa.int64()), "place": pa.array(range(n_docs), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], batch["doc_ids"].type.value_type),
                    "n_words": np.diff(np.r_[0, segment.ends]).astype(np.int64),
                    "runs": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    "items": pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
                    "near_items": pa.array([sorted(set(x)) for x in near], pa.list_(pa.string()))})
    return match


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_passages`` over ``documents``, with ``n_hit`` and ``contaminated``: at least a twentieth of the words are hit."""
    found = find_passages(build_index(documents).checkpoint(), benchmark)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark, base: str) -> DataFrame:
    """Per document: words, words hit by benchmark windows, a digest of the items found, and the verdict."""
    found = contaminated(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))
