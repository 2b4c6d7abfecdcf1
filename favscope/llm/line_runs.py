"""Delete repeated runs of lines from documents, through a suffix array over line ids.

Every line that has a word becomes a number. Prefix doubling ranks the suffixes
of these sequences: the rank of ``2h`` lines follows from the ranks of the first
``h`` and the next ``h``. Each round sorts the distinct pairs of ranks across the
cluster and drops pairs that stand only once, because no repeated run begins there.

A run is long enough when it has ``min_words`` words. For each line, the shortest
such run that begins there and the shortest that ends there are looked up among the
suffixes that share them. All but the first occurrence of each (by document id, then
line) are deleted. Every line of a longer repeated run lies in one of these short runs
within it, so exactly the lines of every maximal repeated run go, and doubling can stop
at ``min_words`` lines.

Null and empty texts have no lines. Rows that repeat both id and text are one
document stored twice: they keep the same lines. A null id counts as the smallest
id. Extra columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.words import NOT_BLANK, span_hashes, text_slices, word_spans
from favscope.operators.joins import broadcast_if_small

MIN_WORDS = 10
_NOT_END = np.arange(256) != 10


def _lines(data: np.ndarray, offsets: np.ndarray):
    """Start, end, text number and word count of each line that has a word."""
    starts, ends, text = word_spans(data, offsets, _NOT_END)
    words, _, _ = word_spans(data, offsets, NOT_BLANK)
    count = np.bincount(np.searchsorted(starts, words, "right") - 1, minlength=len(starts)) if len(starts) else starts
    return starts[count > 0], ends[count > 0], text[count > 0], count[count > 0]


def _sequences(documents: DataFrame, min_words: int) -> DataFrame:
    """A row per line: document, place among its lines, line id, and the lengths in lines of the runs to look up from there.

    These are the runs of ``min_words`` words that are the shortest from their first line on or up to their last line.
    """
    def run(batches):
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"]):
                starts, ends, text, words = _lines(data, offsets)
                first = np.searchsorted(text, np.arange(len(offsets)))
                total = np.r_[0, np.cumsum(words)]
                line = np.arange(len(starts))
                reach = np.searchsorted(total, total[:-1] + min_words)
                back = np.searchsorted(total, total[1:] - min_words, "right") - 1
                onward, backward = reach <= first[text + 1], back >= first[text]
                begin = np.r_[line[onward], back[backward]]
                # A line has a word at least, so no length exceeds min_words.
                begin, need = np.divmod(np.unique(begin * (min_words + 1) + np.r_[reach[onward], line[backward] + 1] - begin),
                                        min_words + 1)
                needs = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, np.arange(len(starts) + 1)), pa.int32()),
                                                 pa.array(need, pa.int32()))
                rows = pa.array(row + text)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(rows), "copy": batch["copy"].take(rows),
                    "place": line - first[text], "line": span_hashes(data, starts, ends).view(np.int64),
                    "needs": needs})

    return documents.mapInArrow(run, "doc_id long, copy long, place long, line long, needs array<int>")


def _ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose ``key`` occurs more than once, with its ``rank`` in sorted order instead."""
    repeated = rows.groupBy(*key).count().where("count > 1").select(*key)
    # Ids ascend within a partition and from one to the next, so they follow the order of the sorted ranges.
    ranks = repeated.repartitionByRange(*key).sortWithinPartitions(*key).withColumn(
        "_rank", F.monotonically_increasing_id()).checkpoint()
    return rows.join(ranks, key).drop(*key).withColumnRenamed("_rank", "rank")


def later_copies(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, copy, place, need)``: runs of ``need`` lines from ``place`` on that also occur earlier."""
    where = ["doc_id", "copy"]
    # Distinct, because a document stored m times would give m * m rows a line in every join below.
    rows = _ranked(_sequences(documents, min_words), ["line"]).distinct().checkpoint()
    height, found = 1, None
    while True:
        # A run of height to 2 * height lines is two overlapping runs of height lines.
        tails = rows.select(*where, F.col("place").alias("tail"), F.col("rank").alias("tail_rank"))
        ready = rows.select(*where, "place", "rank", F.explode("needs").alias("need")).where(
            (F.col("need") >= height) & (F.col("need") < 2 * height)).withColumn(
            "tail", F.col("place") + F.col("need") - height).join(tails, [*where, "tail"])
        key = ["need", "rank", "tail_rank"]
        firsts = ready.groupBy(*key).agg(F.min(F.struct(*where, "place")).alias("first"), F.count("*").alias("size"))
        copies = ready.join(firsts.where("size > 1"), key).where(F.struct(*where, "place") != F.col("first")) \
            .select(*where, "place", "need")
        found = copies if found is None else found.union(copies)
        height *= 2
        if rows.where(F.array_max("needs") >= height).isEmpty():
            return found
        tails = tails.withColumn("place", F.col("tail") - height // 2).drop("tail")
        rows = _ranked(rows.join(tails, [*where, "place"]), ["rank", "tail_rank"]).checkpoint()


def delete_repeated_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the later copies of repeated line runs, and with ``removed_lines``."""
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63))
    known = documents.select(key.alias("doc_id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    runs = later_copies(known, min_words).groupBy("doc_id", "copy").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("place", F.col("place") + F.col("need") - 1)))).alias("_places")
    ).select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), "_places").checkpoint()
    joined = documents.join(broadcast_if_small(runs), (key == F.col("_doc")) & (F.xxhash64(text) == F.col("_copy")),
                            "left").drop("_doc", "_copy")

    names = documents.columns

    def run(batches):
        for batch in batches:
            texts, removed = batch[text].to_pylist(), [0] * batch.num_rows
            for k in np.flatnonzero(batch["_places"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                drop, place, kept = set(batch["_places"][k].as_py()), -1, []
                for line in texts[k].split("\n"):
                    place += bool(line.strip(" \t\n\x0b\x0c\r"))
                    if not (line.strip(" \t\n\x0b\x0c\r") and place in drop):
                        kept.append(line)
                texts[k], removed[k] = "\n".join(kept), len(drop)
            columns = {c: pa.array(texts, pa.string()) if c == text else batch[c] for c in names}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(removed, pa.int64())], [*columns, "removed_lines"])

    return joined.mapInArrow(run, documents.withColumn("removed_lines", F.lit(0).cast("long")).schema)


def documents_without_repeated_runs(spark, base: str) -> DataFrame:
    """Every document with the later copies of repeated line runs deleted."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return delete_repeated_runs(documents)
