"""Every text operator against a brute-force version on small made-up documents, odd rows included."""

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from favscope.llm import (
    contamination, licenses, line_runs, near_duplicates, pieces, quality_rules, token_shards, toxicity,
)

SCHEMA = "doc_id long, text string, score string, ids string, kept string"
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SOLID = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented words; copies, near copies, shared passages and lines, and texts that are hardly texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeénrstü", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(w + rng.choice(["", "", "", ",", ".\n"]) for w in rng.choices(words, k=n))

    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    passage = prose(40)
    texts += [prose(30) + "\n" + passage + "\n" + prose(30) for _ in range(10)]
    for base in texts[:8]:
        texts.append(base)
        near = base.split(" ")
        near[len(near) // 2] = "changed"
        texts += [" ".join(near), base.upper(), base + " end"]
    texts += [None, None, "", " \n\t ", "a", "a b c", "ab " * 300, "x" * 5000, prose(20_000), "\n\n\n", "<|endoftext|> \x1c!  \n x",
              "Licensed under CC-BY. CC BY cc by", "GNU Generl Public Licence", "General Public License", "All rights  reserved", "日本語 ▁ text"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(k, text) for k, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The made-up documents, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "s", "i", "k") for k, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("paired, percent", [(16, 85), (1, 80)])
def test_near_duplicates(monkeypatch, documents, rows, empty, paired, percent):
    monkeypatch.setattr(near_duplicates, "PAIRED_CLASSES", paired)
    sets = {}
    for k, text in rows:
        words = SOLID.findall(lower(text))
        sets[k] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in range(a + 1, len(rows)):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    found = near_duplicates.near_duplicates(documents, threshold=percent / 100)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()}
    assert got == {k: (len(s), find(k), find(k) == k) for k, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_texts_with_a_common_passage_are_not_compared(spark):
    """At a similarity of 0.64 many estimates still allow 0.8, but the cell counts do not."""
    common = [f"c{k}" for k in range(160)]
    texts = [(k, " ".join([*common, *(f"{k}-{j}" for j in range(40))])) for k in range(40)]
    texts.append((40, texts[0][1] + " more"))
    classes = near_duplicates.sketches(spark.createDataFrame(texts, "doc_id long, text string")).withColumnRenamed("doc_id", "node")
    pairs = spark.range(41).select(F.col("id").alias("a")).join(spark.range(41).select(F.col("id").alias("b"))).where("a < b")
    found = {tuple(r) for r in near_duplicates._likely(pairs, classes, 0.8).collect()}
    assert (0, 40) in found and len(found) < 40


def test_estimate_follows_similarity():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64 - 1, 3000, dtype=np.uint64)
    a, b = np.sort(values[:2000]), np.sort(values[500:2500])
    ra, rb = (near_duplicates.registers(x, np.array([0, 2000])) for x in (a, b))
    value, _ = near_duplicates.estimate(ra, rb, np.array([2000]), np.array([2000]))
    assert abs(value[0] - 0.6) < 0.15


@pytest.mark.parametrize("block_words", [1_000_000, 60])
def test_contamination(spark, documents, rows, empty, block_words):
    texts = [t for _, t in rows]
    items = [(1, " ".join(ALNUM.findall(lower(texts[62]))[30:75])), (2, "a b"), (10, texts[3]), (3, None), (4, ""), (None, "a"), (10, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    known = {}
    for item, text in items:
        words = ALNUM.findall(lower(text))
        for a in range(max(1, len(words) - 12) if words and item else 0):
            known.setdefault(tuple(words[a:a + 13]), set()).add(str(item))
    want = {}
    for k, text in rows:
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for size in {len(w) for w in known}:
            for a in range(len(words) - size + 1):
                if items_here := known.get(tuple(words[a:a + size])):
                    hit.update(range(a, a + size))
                    found |= items_here
        want[k] = (len(words), len(hit), sorted(found))
    index = contamination.build_index(documents).checkpoint()
    got = {r.doc_id: (r.n_words, sum(x.end - x.start for x in r.runs), sorted(r["items"]))
           for r in contamination.find_passages(index, benchmark, block_words=block_words).collect()}
    assert got == want and any(n for _, n, _ in want.values())
    assert contamination.contaminated(empty, benchmark).count() == 0
    assert contamination.contaminated(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_quality_counts(documents, rows, empty):
    want = {}
    for k, text in rows:
        text = text or ""
        words, lines = SOLID.findall(text), [x for x in text.split("\n") if SOLID.search(x)]
        runs = [tuple(words[a:a + 8]) for a in range(len(words) - 7)]
        count, covered = Counter(runs), set()
        for a, run in enumerate(runs):
            if count[run] > 1:
                covered.update(range(a, a + 8))
        want[k] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    judged = quality_rules.judge(documents)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged.collect()}
    assert got == want
    assert judged.where("kept and base_failed").count() == 0
    assert quality_rules.judge(empty).count() == 0


def test_rules_are_ordered_by_rejections_per_second(spark):
    rules = [quality_rules.Rule("never", F.col("id") < 0), quality_rules.Rule("always", F.col("id") >= 0)]
    assert [r.name for r in quality_rules.order_rules(spark.range(1000).cache(), rules)] == ["always", "never"]


def test_licenses(documents, rows, empty):
    found = {r.doc_id: r for r in licenses.find_notices(documents).collect()}
    for k, text in rows:
        words, want = ALNUM.findall(lower(text)), set()
        for phrase in licenses.EXACT:
            size = len(phrase.split())
            want |= {(a, phrase) for a in range(len(words)) if " ".join(words[a:a + size]) == phrase}
        assert found[k].n_words == len(words)
        assert {(s.word, s.phrase) for s in found[k].spans if s.errors == 0 and s.phrase in licenses.EXACT} == want
    fuzzy = next(k for k, t in rows if t == "GNU Generl Public Licence")
    assert [(s.label, s.word, s.words, s.errors) for s in found[fuzzy].spans] == [("gpl", 1, 3, 2)]
    assert licenses.find_notices(empty).count() == 0


def test_pieces_equal_the_library(documents, rows, empty):
    import sentencepiece

    model = pieces.PieceModel(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    coded = pieces.decode(pieces.encode(documents.select("doc_id", "text"), model), model)
    for r in coded.collect():
        assert r.ids == (None if r.text is None else library.encode(r.text))
        assert r.decoded == (r.text and r.text.replace("▁", " "))
    assert sorted(pieces.encode_and_decode(documents.select("doc_id", "text"), model).collect()) == sorted(coded.collect())
    assert pieces.encode(empty, model).count() == 0


def test_token_shards(spark, documents, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, start, want = Tokenizer.from_file(token_shards.default_tokenizer()), 0, {}
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t in rows}
    for k, _ in rows:
        want[k] = (start, len(ids[k]), zlib.crc32(np.array(ids[k], "<u4").tobytes()))
        start += len(ids[k])
    path = str(tmp_path / "shards")
    token_shards.write_shards(documents, path, token_shards.default_tokenizer())
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_shards.read_documents(spark, path).collect()} == want
    assert {r.doc_id: r.ids for r in token_shards.lookup(spark, path, [5, 7, 10**9]).collect()} == {5: ids[5], 7: ids[7]}


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(token_shards.KeyIndex.build(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_line_runs(documents, rows, empty):
    lines = [[line for line in (text or "").split("\n") if SOLID.search(line)] for _, text in rows]
    earlier, want = {}, {}
    for (k, text), own in zip(rows, lines):
        gone = set()
        for a, line in enumerate(own):
            for other, b in earlier.setdefault(line, []):
                size = 0  # lines of the whole repeated run
                while own[a + size:a + size + 1] == other[b + size:b + size + 1] != []:
                    size += 1
                if len(SOLID.findall(" ".join(own[a:a + size]))) >= line_runs.MIN_WORDS:
                    gone.update(range(a, a + size))
            earlier[line].append((own, a))
        place = iter(range(len(own)))
        left = [line for line in (text or "").split("\n") if not (SOLID.search(line) and next(place) in gone)]
        want[k] = ("\n".join(left), len(gone))
    got = line_runs.delete_repeated_runs(documents)
    assert got.columns == [*documents.columns, "removed_lines"]
    assert {r.doc_id: (r.text or "", r.removed_lines) for r in got.collect()} == want
    assert line_runs.delete_repeated_runs(empty).count() == 0


def test_line_runs_of_stored_copies_and_rows_without_id(spark):
    run = "one two three four five six\nseven eight nine ten\neleven"
    stored = spark.createDataFrame([(2, "c\n" + run), (1, "b\n" + run), (1, "b\n" + run), (None, run + "\na")],
                                   "doc_id long, text string")
    left = line_runs.delete_repeated_runs(stored).collect()
    assert sorted(map(tuple, left), key=str) == [(1, "b", 3), (1, "b", 3), (2, "c", 3), (None, run + "\na", 0)]
    found = line_runs.later_copies(stored.select("doc_id", F.xxhash64("text").alias("copy"), "text")).collect()
    assert len(found) == len(set(found)) > 0


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeinrst", k=5)) for _ in range(200)]
    texts = []
    for k in range(1200):
        text = rng.choices(words, k=40)
        if k % 6 == 0:  # made-up slurs: one stem with changing endings
            text[rng.randrange(40)] = "zorgu" + rng.choice("aeiou") + rng.choice("lmnr")
        texts.append((k, " ".join(text), int(k % 6 == 0)))
    rows = spark.createDataFrame([*texts, (None, None, None), (5000, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.where("doc_id % 5 != 0"))
    held = toxicity.score(rows.where("doc_id % 5 = 0 or doc_id is null"), model, keep=("doc_id", "toxic")).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)
    nothing = toxicity.fit(rows.where("toxic = 9"))
    assert toxicity.score(rows, nothing).where("score = 0.5").count() == rows.count()
    assert toxicity.score(empty.select("doc_id", "text"), model).count() == 0


def test_toxicity_learns_from_a_bounded_sample(spark, monkeypatch):
    rows = spark.range(3000).selectExpr(
        "id", "case id % 3 when 0 then null when 1 then 'always the same text' else concat('text number ', id) end as text",
        "cast(id % 7 = 0 as int) as toxic")
    learnt, logistic = [], toxicity._logistic
    monkeypatch.setattr(toxicity, "_logistic", lambda ids, *rest: learnt.append(list(ids)) or logistic(ids, *rest))
    for max_rows in (100, 300, 5000):
        toxicity.fit(rows, max_rows=max_rows)
        most = Counter(learnt[-1]).most_common(1)[0][1]
        assert 0.7 * min(max_rows, 2000) < len(learnt[-1]) <= min(max_rows, 2000)
        assert 0.3 < most / len(learnt[-1]) < 0.7
        toxicity.fit(rows.drop("id"), max_rows=max_rows)
        assert len(learnt[-1]) <= max_rows
