"""Mined phrases equal those found by counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from favscope.llm import collocations


def brute_force(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[a:a + size]) for a in range(len(words) - size + 1))
    out = set()
    for lang, seen in counts.items():
        n = sum(c for phrase, c in seen.items() if len(phrase) == 1)
        found = {phrase: c for phrase, c in seen.items() if len(phrase) > 1 and c >= least}
        inside = set()
        for longer, c in found.items():
            for size in range(2, len(longer)):
                inside |= {longer[a:a + size] for a in range(len(longer) - size + 1) if c >= seen[longer[a:a + size]]}
        scored = []
        for phrase, a in found.items():
            if phrase not in inside:
                cuts = [(1000 * a * n // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        out |= {(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


def made_up_rows():
    """Invented words in set phrases, punctuation of every kind, and texts that are hardly texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdéü-", k=rng.randint(1, 4))) for _ in range(40)]
    phrases = [rng.choices(words, k=k) for k in (2, 3, 4, 5, 6, 7) for _ in range(3)]
    rows = []
    for _ in range(300):
        text = ""
        for _ in range(rng.randint(0, 30)):
            text += " ".join(rng.choice(phrases) if rng.random() < 0.4 else rng.choices(words, k=2)) + rng.choice([" ", "\t", "  ", ". ", ",", "\r\n", "\x0b", "!"])
        rows.append((text.title() if rng.random() < 0.2 else text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), (" . ", "fr"), ("a " * 5000, "en"), ("\x1c \x00", "en")] + rows[:5]


@pytest.mark.parametrize("least, top, bits", [(5, 2000, 1 << 26), (12, 7, 1 << 15)])
def test_collocations(spark, monkeypatch, least, top, bits):
    # With few filter bits most rare phrases slip through the filter, and exact counts still drop them.
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    rows = made_up_rows()
    frame = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, a long")
    found = collocations.collocations(frame.repartition(4), min_count=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, least, top)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 20


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits(spark):
    row = [(1, "en", ["a", "b"], 10**13, [10**13, 10**13], [10**13, 10**13])]
    phrases = spark.createDataFrame(row, "id long, lang string, words array<string>, a long, heads array<long>, tails array<long>")
    totals = spark.createDataFrame([("en", 10**15)], "lang string, n long")
    assert collocations.scored(phrases, totals).first()["score"] == 100_000
