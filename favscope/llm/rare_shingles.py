"""Similar texts in crowded groups, found without comparing all pairs of a group.

Each set of shingles is ordered from the rarest shingle on. Two similar sets must then share a
shingle early in both, and how early depends on both sizes. Copies that each have changes of
their own begin with shingles that no other text has, and so they meet nobody there.

Rarity is counted in a table of fixed size. Shingles that share a slot count together, which makes
the order less apt but never wrong, because every text uses the same one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.shingles import shingle_sets
from favscope.llm.words import text_slices

FREQUENCY_SLOTS = 1 << 20


def overlap_needed(total, percent: int):
    """How many shingles two sets with ``total`` shingles between them must share to be linked."""
    return -(-total * percent // (100 + percent))


def central_pairs(rows: DataFrame, on: list[str]) -> DataFrame:
    """Each class with the most central one of all that it shares a bucket with.

    The class whose buckets hold the most rows is the most central: among changed copies of one text, the least changed.
    ``rows`` has a ``node`` in each bucket and the bucket's ``size``.
    """
    degree = rows.groupBy("node").agg(F.sum("size").alias("degree"))
    centres = rows.join(degree, "node").groupBy(*on).agg(F.max(F.struct("degree", "node")).alias("centre"))
    return rows.join(centres, on).groupBy(F.col("node").alias("b")).agg(F.max("centre").alias("centre")).select(
        F.col("centre.node").alias("a"), "b").where("a != b")


def open_rows(rows: DataFrame, on: list[str]) -> DataFrame:
    """The rows of buckets with several components, with each bucket's commonest component as ``main``."""
    counts = rows.groupBy(*on, "component").count()
    mains = counts.groupBy(*on).agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                    F.count("*").alias("parts")).where("parts > 1").drop("parts")
    return rows.join(mains, on)


def pairs_across(rows: DataFrame, on: list[str], keep=None) -> DataFrame:
    """Pairs of one bucket but of different components; one of the two is outside the bucket's main component."""
    other = rows.select(*on, *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in (*on, "main")])
    met = rows.where("component != main").join(other, on).where("component != other_component")
    met = met if keep is None else met.where(keep)
    return met.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))


def size_step(size: np.ndarray) -> np.ndarray:
    """Sizes up to 256 each have a step of their own, larger ones share steps of two hundredths."""
    return np.where(size <= 256, size, 256 + np.floor(np.log(np.maximum(size, 256) / 256) / np.log(1.02)) + 1).astype(np.int64)


def early_shingles(values: np.ndarray, frequency: np.ndarray, percent: int):
    """Where a similar set could first meet this one, when both are ordered from the rarest shingle on.

    Returns rows ``(shingle, step, place, larger)``: as the smaller set of a pair, this one shows its early
    shingles under its own size; as the larger one, it looks for them under each size a partner can have,
    as long as enough shingles are left after ``place`` for that size.
    """
    size = len(values)
    seen = frequency[(values % np.uint64(len(frequency))).astype(np.int64)]
    order = np.lexsort([values, seen])
    values, others = values[order], seen[order] > 1
    place = np.flatnonzero(others[:size - int(overlap_needed(2 * size, percent)) + 1])
    smaller = (values[place], np.full(len(place), int(size_step(np.array(size)))), place, np.zeros(len(place), bool))
    sizes = np.arange(-(-size * percent // 100), size + 1)
    steps, first = np.unique(size_step(sizes), return_index=True)
    last = size - overlap_needed(size + sizes[first], percent)
    place = np.flatnonzero(others[:int(last.max(initial=-1)) + 1])
    at, step = np.nonzero(place[:, None] <= last[None, :])
    larger = (values[place[at]], steps[step], place[at], np.ones(len(at), bool))
    return tuple(np.concatenate(x) for x in zip(smaller, larger))


def rare_meetings(texts: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs of texts in different components that meet early among their rarest shingles.

    ``texts`` has ``node`` and ``text``, ``groups`` has ``node`` and ``component``. Every pair that shares ``percent``
    hundredths of its shingles is found, unless the two are of one component already.
    """
    def count(batches):
        for batch in batches:
            for _, offsets, data in text_slices(batch["text"]):
                values, _ = shingle_sets(data, offsets, shingle)
                slots, n = np.unique(values % np.uint64(FREQUENCY_SLOTS), return_counts=True)
                yield pa.record_batch({"slot": slots.astype(np.int64), "n": n})

    def place(batches):
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"]):
                values, bounds = shingle_sets(data, offsets, shingle)
                for k in range(len(offsets) - 1):
                    one = values[bounds[k]:bounds[k + 1]]
                    value, step, at, larger = early_shingles(one, frequency.value, percent)
                    n = len(value)
                    yield pa.record_batch({
                        "shingle": value.view(np.int64), "step": step, "place": at, "larger": pa.array(larger),
                        "size": np.full(n, len(one)), "node": np.full(n, batch["node"][row + k].as_py())})

    counts = texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.least(F.sum("n"), F.lit(2**31 - 1)).alias("n"))
    slots = np.zeros(FREQUENCY_SLOTS, np.int32)
    for slot, n in counts.toLocalIterator():
        slots[slot] = n
    frequency = texts.sparkSession.sparkContext.broadcast(slots)
    on = ["shingle", "step"]
    rows = texts.mapInArrow(place, "shingle long, step long, place long, larger boolean, size long, node long").join(groups, "node")
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    total = F.col("size") + F.col("other_size")
    fits = (F.col("larger") != F.col("other_larger")) & (left * (100 + percent) >= total * percent)
    return pairs_across(open_rows(rows, on).checkpoint(), on, fits)
