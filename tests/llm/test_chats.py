"""Role repair costs no more than any other legal repair, and cut conversations come out whole."""

import itertools
import random

import pytest

from favscope.llm import chat_format as chats


def cheapest(sources, costs):
    """Try every assignment of roles."""
    best = float("inf")
    for roles in itertools.product(range(3), repeat=len(sources)):
        before, total = chats.START, 0.0
        for source, role in zip(sources, roles):
            extra = chats._inserted(before, role)
            if extra is None:
                break
            total += 0 if source == role else costs.unknown if source > 2 else costs.relabel
            total += costs.merge * (role == before) + costs.insert * (extra >= 0)
            before = role
        else:
            best = min(best, total)
    return best


def test_repair_is_cheapest():
    rng = random.Random(1)
    for _ in range(150):
        sources = bytes(rng.choices(range(4), k=rng.randint(1, 6)))
        assert chats.repair(sources, chats.Costs())[0] == cheapest(sources, chats.Costs())


@pytest.mark.parametrize("parts", ["1", "7"])
def test_a_long_conversation_is_rendered_whole(spark, parts):
    # Made-up turns: roles at random, some unknown or missing, and one turn number twice.
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "User", None, "bot"]
    turns = [(1, k, rng.choice(roles), f"t{k}") for k in range(400)] + [(2, 0, "user", None), (2, 0, "user", None), (None, 1, "user", "x")]
    was = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", was)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(out) == len(turns)
    long = sorted((r for r in out if r.conv_id == 1), key=lambda r: r.place)
    assert [r.place for r in long] == list(range(400)) and [r.turn for r in long] == list(range(400))
    number = {role: k for k, role in enumerate(chats.ROLES)}
    sources = bytes(number.get((r or "").lower(), 3) for _, _, r, _ in turns[:400])
    costs, total, before = chats.Costs(), 0.0, chats.START
    for source, r in zip(sources, long):
        total += chats._step(source, costs)[before, number[r.role]]
        before = number[r.role]
    assert total == chats.repair(sources, costs)[0]
    text = "".join(r.rendered for r in long)
    assert text.count("<|im_start|>") == text.count("<|im_end|>") and text.endswith("<|im_end|>\n")


def test_no_conversations(spark):
    assert chats.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
