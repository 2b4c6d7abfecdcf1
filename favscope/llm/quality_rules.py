"""Text quality rules as a short-circuit cascade of column expressions.

``measure`` adds the counts that the rules read. ``cascade`` returns the name of
the first rule that a row fails. The order is chosen from a sample: each rule is
timed and its rejections counted, and the rules with the most rejections per
second come first. Later rules are not evaluated for rows already rejected. The
order changes the time and the reported rule, never which rows are kept.

Everything runs inside Spark's expressions. A null text has no words. Rows are
judged one by one, so repeated rows get the same verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column


def base_rules() -> list[Rule]:
    """Rules every document has to pass: enough words, and few of them in repeated passages."""
    return [Rule("too_short", F.col("n_words") < 20),
            Rule("repetitive", 100 * F.col("n_repeat_words") > 30 * F.col("n_words"))]


def default_rules(text: str = "text") -> list[Rule]:
    """Further signs of text that is no prose."""
    value = F.col(text)
    return [
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("repeated_lines", (F.col("n_dup_lines") >= 3) & (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))),
        Rule("capitals", 2 * F.regexp_count(value, F.lit(r"\p{Lu}")) > F.col("word_chars")),
        Rule("few_letters", 2 * F.regexp_count(value, F.lit(r"\p{L}")) < F.col("word_chars")),
        Rule("cut_lines", 10 * F.regexp_count(value, F.lit(r"(\.\.\.|…)[\x20\x09\x0B-\x0D]*(\n|$)")) > 3 * F.col("n_lines")),
    ]


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` and ``n_repeat_words``.

    ``n_repeat_words`` counts the words inside runs of eight words that stand twice or more in the text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(value, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANK))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    runs = F.when(F.size("_words") >= WINDOW, F.transform(
        # Word by word, because slice() copies the whole array each time.
        F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda k: F.xxhash64(*[F.get("_words", k + i) for i in range(WINDOW)])))
    # Only texts with a repeated run pay for sorting their runs.
    ordered = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(
        F.transform("_runs", lambda run, place: F.struct(run.alias("run"), place.alias("place")))))

    def repeated(item, k):
        return (F.get("_ordered", k - 1)["run"] == item["run"]) | (F.get("_ordered", k + 1)["run"] == item["run"])

    places = F.sort_array(F.transform(
        F.filter("_ordered", lambda item, k: F.coalesce(repeated(item, k), F.lit(False))), lambda item: item["place"]))
    covered = F.aggregate(
        F.transform("_places", lambda place, k: F.least(F.coalesce(F.get("_places", k + 1) - place, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, step: total + step)
    return (
        df.withColumns({"_words": words, "_lines": lines})
        .withColumns({
            "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "_runs": runs})
        .drop("_words", "_lines").withColumn("_ordered", ordered).drop("_runs")
        .withColumn("_places", places).drop("_ordered")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        # Filters on the counts stay above a generator. Pushed below, they would evaluate every step again.
        .select(*df.columns, F.inline(F.array(F.struct(*MEASURES)))))


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on ``sample``, a small table that should be cached."""
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.fails).count()
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def cascade(rules: list[Rule]) -> Column:
    """The name of the first rule that the row fails, or null. A rule that comes out null is passed."""
    return F.coalesce(*[F.when(rule.fails, rule.name) for rule in rules])


def judge(documents: DataFrame, text: str = "text", sample_rows: int = 2_000) -> DataFrame:
    """``documents`` with its counts, ``base_failed``, ``rejected_by`` and ``kept``.

    The rules are ordered on about ``sample_rows`` rows.
    """
    measured = measure(documents, text)
    share = min(1.0, sample_rows / max(documents.count(), 1))
    sample = measure(documents.sample(share, seed=7), text).persist()
    try:
        sample.count()
        further = order_rules(sample, default_rules(text))
    finally:
        sample.unpersist()
    failed = F.lit(False)
    for rule in base_rules():
        failed = failed | rule.fails
    return (measured.withColumn("base_failed", failed)
            .withColumn("rejected_by", cascade(base_rules() + further))
            .withColumn("kept", F.col("rejected_by").isNull()))


def judged_documents(spark, base: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return judge(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed", "kept")
