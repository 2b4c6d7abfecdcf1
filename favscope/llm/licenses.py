"""Find short licence notices in documents, tolerating small errors.

A notice of ``n`` letters may hold ``n // 10`` errors. It is split into one more
piece than that, so at least one piece stands in the text unchanged. Those exact
pieces locate candidates, and the ``regex`` library's bounded-error matching
verifies each one and gives its span and errors.

Texts are lower-cased for A-Z and reduced to their words (runs of ASCII letters
and digits and of all non-ASCII characters) with one space between. A null text
has no words. Repeated rows are scanned one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favscope.llm.words import ALPHANUMERIC, LOWER, text_slices

#: Label of each notice.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "under the mit license": "mit",
    "under the apache license": "apache",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
#: Notices whose exact places are counted.
EXACT = ("cc by", "general public license", "all rights reserved")
_WORDS_ONLY = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8)


class _Notice:
    def __init__(self, phrase: str, label: str):
        self.phrase, self.label, self.errors = phrase, label, len(phrase) // 10
        cuts = [len(phrase) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.seeds = [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        limit = f"{{e<={self.errors}}}" if self.errors else ""
        self.pattern = regex.compile(f"(?b) ((?:{regex.escape(phrase, literal_spaces=True)}){limit}) ")

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """``(errors, start, end)`` of each place, best first among those that overlap."""
        places, seen = set(), set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if start not in seen:
                    seen.add(start)
                    low, high = max(0, start - self.errors - 1), start + len(self.phrase) + self.errors + 1
                    if match := self.pattern.search(text, low, high):
                        places.add((sum(match.fuzzy_counts), match.start(1), match.end(1)))
                at = text.find(seed, at + 1)
        best: list[tuple[int, int, int]] = []
        for place in sorted(places):
            if all(place[2] <= start or place[1] >= end for _, start, end in best):
                best.append(place)
        return best


def find_notices(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: dict[str, str] | None = None) -> DataFrame:
    """Per row: the id, ``n_words``, and ``spans``: phrase, label, first word, words covered and errors of each notice."""
    notices = NOTICES if notices is None else notices

    def run(batches):
        known = [_Notice(*item) for item in notices.items()]
        for batch in batches:
            for row, offsets, data in text_slices(batch["text"]):
                plain, counts, found = _WORDS_ONLY[data].tobytes(), [], []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    words = plain[a:b].split()
                    joined = f" {b' '.join(words).decode()} "
                    counts.append(len(words))
                    found.append([
                        {"phrase": notice.phrase, "label": notice.label, "word": joined.count(" ", 0, start) - 1,
                         "words": joined.count(" ", start, end) + 1, "errors": errors}
                        for notice in known for errors, start, end in notice.find(joined)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(counts)), pa.array(counts, pa.int64()), pa.array(found, spans)],
                    ["doc_id", "n_words", "spans"])

    spans = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64()),
                                ("words", pa.int64()), ("errors", pa.int64())]))
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, "
                                "spans array<struct<phrase:string,label:string,word:long,words:long,errors:long>>")


def license_scan(spark, base: str) -> DataFrame:
    """Licence labels of every document, the exact places of the main notices, and how closely the best notice fits."""
    found = find_notices(spark.read.parquet(f"{base}/documents.parquet"))
    exact = F.filter("spans", lambda s: s["phrase"].isin(*EXACT) & (s["errors"] == 0))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    fit = F.transform("spans", lambda s: 1 - s["errors"] / F.length(s["phrase"]))
    return found.withColumn("_exact", exact).select(
        "doc_id", "n_words", F.size("_exact").cast("long").alias("n_base"),
        F.array_min(F.transform("_exact", lambda s: s["word"])).alias("first_word"),
        F.array_max(F.transform("_exact", lambda s: s["word"])).alias("last_word"),
        labels("_exact").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(fit), F.lit(0.0)).alias("score"))
