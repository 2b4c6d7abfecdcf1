"""Joined documents equal those linked by comparing every pair of shingle sets."""

import random
import re

import numpy as np
import pytest

from favscope.llm import jaccard_join
from favscope.llm.jaccard_join import enumerate_signatures
from favscope.llm.rare_shingles import early_shingles


def made_up_rows():
    """Invented words: copies with a few changes each, one large group of them, and texts that are hardly texts."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeénrstü", k=rng.randint(2, 7))) for _ in range(500)]

    def changed(text, times):
        out = text.split(" ")
        for _ in range(times):
            out[rng.randrange(len(out))] = "".join(rng.choices("xyz", k=6))
        return " ".join(out)

    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    for text in texts[:25]:
        texts += [text.upper(), *(changed(text, rng.randint(1, 4)) for _ in range(3)), text + " end", " ".join(text.split(" ")[3:])]
    crowd = " ".join(rng.choices(words, k=120))
    texts += [changed(crowd, rng.randint(0, 7)) for _ in range(120)]
    texts += [None, None, "", " \n\t ", "a", "a b c", "A b  C", "ab " * 300, "x" * 5000, " ".join(rng.choices(words, k=20_000))]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, texts[3]), (5, "quite another text under one id"), (None, texts[0]), (None, None)]
    rng.shuffle(rows)
    return rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[a:a + 4]) for a in range(max(1, len(words) - 3))) if words else frozenset()


def brute_force(rows):
    sets = sorted({(k, shingles(text)) for k, text in rows if k is not None and shingles(text)}, key=lambda x: x[0])
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if 100 * len(one & other) >= 85 * len(one | other) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    smallest = {one: sets[find(a)][0] for a, (_, one) in enumerate(sets)}
    return sorted(((k, len(s), None if k is None else smallest.get(s, k)) for k, s in ((k, shingles(t)) for k, t in rows)), key=repr)


@pytest.mark.parametrize("paired", [16, 2])
def test_similar_documents(spark, monkeypatch, paired):
    monkeypatch.setattr(jaccard_join, "PAIRED_CLASSES", paired)
    rows = made_up_rows()
    frame = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, node long, key string")
    found = jaccard_join.similar_documents(frame.repartition(4))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(rows)


def test_no_documents(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def similar_sets(rng, size):
    """A set and one that differs from it as much as two linked sets can."""
    one = rng.integers(0, 2**63, size).astype(np.uint64)
    gone = rng.integers(0, size * 15 // 185 + 1)
    other = np.r_[one[gone:], rng.integers(0, 2**63, gone).astype(np.uint64)]
    return np.unique(one), np.unique(other)


def test_similar_sets_share_a_signature_and_an_early_shingle():
    rng = np.random.default_rng(7)
    for size in [*range(7, 60), 120, 300, 2000] * 3:
        one, other = similar_sets(rng, size)
        both = len(np.intersect1d(one, other))
        if 100 * both < 85 * (len(one) + len(other) - both) or np.array_equal(one, other):
            continue
        keys, owner = enumerate_signatures(np.r_[one, other], np.array([0, len(one), len(one) + len(other)]), 85)
        assert set(keys[owner == 0]) & set(keys[owner == 1])
        frequency = np.full(64, 2, np.int32)
        met = [{(s, t) for s, t, _, larger in zip(*early_shingles(x, frequency, 85)) if larger == wanted}
               for x, wanted in ((max(one, other, key=len), True), (min(one, other, key=len), False))]
        assert met[0] & met[1]
