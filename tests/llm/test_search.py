"""Ranked search equals scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from favscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(documents, items, top):
    counts = [(k, Counter(terms(text))) for k, text in documents]
    n_documents = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for k, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                    m = 100 - 25 + (25 * sum(c.values()) * n_documents) // n_terms
                    score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m))
            if score > 0 and k is not None:
                scores.append((-score, k))
        out |= {(item, rank): (k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)}
    return out


def made_up_rows():
    """Invented words, Zipf-like; repeated texts for ties, and texts that are hardly texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeénrstü7", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n):
        return " ".join(words[int(rng.paretovariate(0.6)) % 400].title() + rng.choice(["", ",", "--", "\n"]) for _ in range(n))

    texts = [prose(rng.randint(1, 120)) for _ in range(300)]
    texts += texts[:40] + [None, "", " \x00 !", prose(30_000), "\x1c"]
    documents = list(enumerate(texts)) + [(None, texts[0])]
    rng.shuffle(documents)
    items = [(k, prose(rng.randint(1, 60))) for k in range(30)]
    items += [(30, None), (31, ""), (32, " ".join(words[:150])), (33, "nowhere"), (34, texts[0]), (34, texts[0])]
    return documents, items


@pytest.mark.parametrize("block_terms, cells", [(1 << 14, 1 << 22), (200, 2000)])
def test_search(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(lexical_search, "SEGMENT_CELLS", cells)
    documents, items = made_up_rows()
    frame = spark.createDataFrame([(k, t, "x", 1) for k, t in documents], "doc_id long, text string, rank string, item long")
    found = lexical_search.search(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()}
    assert got == brute_force(documents, dict(items).items(), 20)


def test_groups_below_the_bound_are_not_scored():
    factors = np.zeros((2, 1000), np.int64)
    factors[0], factors[1, :20] = 5, 9
    offered = []

    class Recorded(lexical_search.Best):
        def add(self, scores, ids):
            offered.extend(ids.tolist())
            super().add(scores, ids)

    best = Recorded(20)
    lexical_search.rank_groups(factors, np.array([1, 10]), np.arange(1000), best)
    assert sorted(best.ids.tolist()) == sorted(offered) == list(range(20))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(empty, items.limit(0)).count() == 0
