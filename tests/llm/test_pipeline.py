"""The stages of the corpus pipeline, each on what the one before it kept."""

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from favscope.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeénrst", k=rng.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    rows = [(k, text, "en", "web", None if text is None else len(text)) for k, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda k: (k is None, k))


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_nothing_is_toxic_when_nothing_was_learnt(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    docs = table(spark, [(k, prose(k, 30)) for k in range(9)] + [(9, None), (10, "")])
    assert ids(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) == list(range(11))


def test_toxic_documents_go(spark, tmp_path):
    # Made-up labels: toxic is whatever holds one invented word.
    texts = [(k, prose(k, 40) + (" zzgrobzz" if k % 3 == 0 else "")) for k in range(120)]
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    assert ids(corpus_pipeline.drop_toxic(spark, table(spark, texts), str(tmp_path))) == [k for k in range(120) if k % 3]


def test_repeated_lines_stay_once(spark):
    line = prose(1, 60)
    docs = table(spark, [(0, f"{prose(2, 9)}\n{line}\n{prose(3, 9)}"), (1, f"{prose(4, 9)}\n{line}\n{prose(5, 9)}"), (2, line), (3, None), (4, "")])
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left.keys() == {0, 1, 3, 4} and line in left[0] and line not in left[1] and prose(5, 9) in left[1]


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 200)
    texts = [(5, text), (3, text), (3, text), (7, text + " end"), (1, prose(2, 50)), (1, prose(2, 50)), (None, text), (None, prose(9, 9)), (8, None), (9, "")]
    assert ids(corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), "")) == [1, 3, 8, 9, None, None]


def test_benchmark_passages_go(spark, tmp_path):
    item = prose(1, 40)
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(0, prose(2, 30) + " " + item), (1, prose(3, 5000) + " " + item), (2, prose(4, 30)), (3, None), (None, prose(5, 20))])
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [1, 2, 3, None]


def test_texts_are_encoded_whole(spark):
    texts = {0: prose(1, 300), 1: "x", 2: "", 3: None}
    got = {r.doc_id: r for r in corpus_pipeline.encode(spark, table(spark, texts.items()), "").collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    assert {k: r.ids for k, r in got.items()} == {k: None if t is None else library.encode(t) for k, t in texts.items()}
    assert all(r.ids is None or r.n_tokens == len(r.ids) for r in got.values())


def test_stages_pass_documents_on(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.select("doc_id")
        stage(spark, docs, base).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.select("doc_id").exceptAll(before).count() == 0
        assert 0 < docs.count() <= left
        left = docs.count()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert left > 800
