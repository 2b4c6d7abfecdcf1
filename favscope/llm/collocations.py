"""Phrases whose words stand together more often than chance, mined level by level from stored occurrences.

Texts are cut into pieces at punctuation and line ends, and phrases never cross a
piece. The occurrences of all frequent phrases of one length are a stored relation,
sorted by position, in which a gap separates pieces. Joining the relation with itself
at adjacent positions gives the occurrences one word longer: a phrase can only be
frequent if both the phrase without its last word and the one without its first are.
Spark counts the longer phrases, the frequent ones are kept, and their occurrences
become the next relation.

Occurrences are matched with the frequent phrases through a bitmap of fixed size, so
nothing that is broadcast grows with the corpus. A rare phrase that slips through
falls out at its exact count one step later.

A phrase's score compares its count with what its two parts would give by chance, at
the cut where that is least surprising. A phrase that never occurs outside a longer
frequent phrase is left out in favour of that one.

Everything is counted per language; a null language is ``und``. Null and empty texts
have no words. Rows that repeat count as often as they stand there.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from favscope.llm.bitmaps import in_bitmap, member_bits
from favscope.llm.words import LOWER, mix, span_hashes, text_slices, word_spans
from favscope.operators.joins import broadcast_if_small
from favscope.session import checkpoint_root, remove_folder

SHORTEST, LONGEST = 2, 5
MIN_COUNT = 100
TOP = 2000
SLICE_BYTES = 2 << 20
MERGED_AT_ONCE = 1 << 19
FILTER_BITS = 1 << 26
NO_LANGUAGE = "und"
_BYTES = np.arange(256)
#: Bytes that end a piece.
PIECE_END = np.isin(_BYTES, [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D])
_IN_WORD = ~PIECE_END & ~np.isin(_BYTES, [0x20, 0x09])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
OCCURRENCES = "at array<int>, phrase array<long>"


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of the phrase that overlapping phrases ``left`` and ``right``, one word apart, make together."""
    return mix(left.view(np.uint64) * _FACTOR + right.view(np.uint64)).view(np.int64)


def _words(batch: pa.RecordBatch):
    """Per run of texts: its bytes, the words' bounds, ids, positions and row numbers.

    An id stands for a word of one language. Positions rise by one within a piece and by more between pieces.
    """
    languages = pc.fill_null(batch["lang"], NO_LANGUAGE).dictionary_encode()
    names = languages.dictionary.to_pylist()
    names = np.array([int(span_hashes(np.frombuffer(b"=" + x.encode(), np.uint8), np.array([0]), np.array([1 + len(x.encode())]))[0])
                      for x in names], np.uint64)
    language = names[languages.indices.to_numpy()]
    for row, offsets, data in text_slices(batch["text"], SLICE_BYTES):
        data = LOWER[data]
        starts, ends, text = word_spans(data, offsets, _IN_WORD)
        ids = mix(span_hashes(data, starts, ends) ^ language[row + text]).view(np.int64)
        at = np.arange(len(starts)) + np.cumsum(PIECE_END[data])[starts] + text
        yield data, starts, ends, ids, at.astype(np.int32), row + text


def count_words(texts: DataFrame) -> DataFrame:
    """``(id, lang, word, a)`` for every word, and a row without a word for each language's total."""
    def run(batches):
        for batch in batches:
            languages = pc.fill_null(batch["lang"], NO_LANGUAGE)
            for data, starts, ends, ids, _, row in _words(batch):
                found, first, n = np.unique(ids, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.record_batch({"id": found, "lang": languages.take(pa.array(row[first])), "word": words, "a": n})
                totals = pc.value_counts(languages.take(pa.array(row)))
                yield pa.record_batch({"id": np.zeros(len(totals), np.int64), "lang": totals.field("values"),
                                       "word": pa.nulls(len(totals), pa.string()), "a": totals.field("counts")})

    return texts.mapInArrow(run, "id long, lang string, word string, a long").groupBy("id", "lang", "word").agg(
        F.sum("a").alias("a"))


def _relation(at: np.ndarray, phrase: np.ndarray, row: np.ndarray) -> pa.RecordBatch:
    """The sorted occurrences of each text as one row."""
    bounds = np.r_[np.flatnonzero(np.r_[True, row[1:] != row[:-1]][:len(row)]), len(row)].astype(np.int32)
    return pa.record_batch({"at": pa.ListArray.from_arrays(pa.array(bounds), pa.array(at)),
                            "phrase": pa.ListArray.from_arrays(pa.array(bounds), pa.array(phrase))})


def _adjacent(batch: pa.RecordBatch):
    """Merge the occurrences of each row with themselves one position on: ``(at, left phrase, right phrase, row)``."""
    bounds = np.r_[0, np.cumsum(batch["at"].value_lengths().to_numpy())]
    at, phrase = (batch[c].flatten().to_numpy() for c in ("at", "phrase"))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + MERGED_AT_ONCE, "right")) - 1)
        a, b = bounds[start], bounds[end]
        row = np.repeat(np.arange(start, end), np.diff(bounds[start:end + 1]))
        first = np.flatnonzero((at[a + 1:b] == at[a:b - 1] + 1) & (row[1:] == row[:-1])) if b > a else np.empty(0, int)
        yield at[a + first], phrase[a + first], phrase[a + first + 1], row[first]
        start = end


def frequent_words(texts: DataFrame, counted: DataFrame) -> DataFrame:
    """The occurrences of the words in ``counted``."""
    bits = texts.sparkSession.sparkContext.broadcast(member_bits(counted, FILTER_BITS))

    def run(batches):
        for batch in batches:
            for _, _, _, ids, at, row in _words(batch):
                keep = in_bitmap(bits.value, ids)
                yield _relation(at[keep], ids[keep], row[keep])

    return texts.mapInArrow(run, OCCURRENCES)


def count_longer(occurrences: DataFrame, min_count: int) -> DataFrame:
    """``(id, left, right, a)`` for every phrase one word longer that occurs ``min_count`` times or more."""
    def pairs(batches):
        for batch in batches:
            for _, left, right, _ in _adjacent(batch):
                _, first, n = np.unique(_pair(left, right), return_index=True, return_counts=True)
                order = np.argsort(left[first])  # equal neighbours take little room in the shuffle
                first, n = first[order], n[order]
                yield pa.record_batch({"left": left[first], "right": right[first], "a": n})

    def name(batches):
        for batch in batches:
            yield batch.append_column("id", pa.array(_pair(batch["left"].to_numpy(), batch["right"].to_numpy())))

    counts = occurrences.mapInArrow(pairs, "left long, right long, a long").groupBy("left", "right").agg(F.sum("a").alias("a"))
    return counts.where(F.col("a") >= min_count).mapInArrow(name, "left long, right long, a long, id long")


def extend(occurrences: DataFrame, counted: DataFrame) -> DataFrame:
    """The occurrences of the phrases in ``counted``, from those of the phrases one word shorter."""
    bits = occurrences.sparkSession.sparkContext.broadcast(member_bits(counted, FILTER_BITS))

    def run(batches):
        for batch in batches:
            for at, left, right, row in _adjacent(batch):
                phrase = _pair(left, right)
                keep = in_bitmap(bits.value, phrase)
                yield _relation(at[keep], phrase[keep], row[keep])

    return occurrences.mapInArrow(run, OCCURRENCES)


def _spelled(counted: DataFrame, shorter: DataFrame) -> DataFrame:
    """Give counted phrases their words, and the counts of all their first and last parts, from those one word shorter."""
    left = shorter.select(F.col("id").alias("left"), "lang", "words", "heads")
    right = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "tails")
    return counted.join(left, "left").join(right, "right").select(
        "id", "left", "right", "lang", F.concat("words", F.array("last")).alias("words"), "a",
        F.concat("heads", F.array("a")).alias("heads"), F.concat(F.array("a"), "tails").alias("tails"))


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score each phrase at its least surprising cut; ``l`` and ``r`` are the counts of the two parts there."""
    wide = "cast({} as decimal(19, 0))".format
    cut = f"""array_min(transform(sequence(1, size(words) - 1), k -> struct(
        {wide("1000 * a")} * {wide("n")} div ({wide("heads[k - 1]")} * {wide("tails[k]")}) as score,
        k, heads[k - 1] as l, tails[k] as r)))"""
    return phrases.join(broadcast_if_small(totals), "lang").withColumn("cut", F.expr(cut)).select(
        "id", "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, and ``n`` all words of the language. Equal scores
    rank by descending ``a`` and then by phrase.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"

    def stored(occurrences: DataFrame, size: int) -> DataFrame:
        occurrences.write.parquet(f"{folder}/{size}")
        return spark.read.parquet(f"{folder}/{size}")

    texts = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    words = count_words(texts).where((F.col("a") >= min_count) | F.col("word").isNull()).checkpoint()
    totals = words.where("word is null").select("lang", F.col("a").alias("n"))
    one = F.array("a")
    levels = [words.where("word is not null").select("id", "lang", F.array("word").alias("words"), "a", one.alias("heads"), one.alias("tails"))]
    occurrences = stored(frequent_words(texts, levels[0]), 1)
    for size in range(SHORTEST, LONGEST + 1):
        levels.append(_spelled(count_longer(occurrences, min_count), levels[-1]).checkpoint())
        if size < LONGEST:
            occurrences = stored(extend(occurrences, levels[-1]), size)
        remove_folder(spark, f"{folder}/{size - 1}")
    found = reduce(DataFrame.union, levels[2:], levels[1])
    within = F.explode(F.array(F.struct(F.col("left").alias("id"), "a"), F.struct(F.col("right").alias("id"), "a"))).alias("part")
    covered = found.select(within).select("part.*").distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(found.join(covered, ["id", "a"], "left_anti"), totals).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return collocations(spark.read.parquet(f"{base}/documents.parquet"))
