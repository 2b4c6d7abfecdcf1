"""Repair the roles of conversations at the least cost, and render them for training.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, the user first. Dynamic programming over
that automaton chooses, for each turn, whether to keep its role, relabel it,
merge it into the turn before, or insert an empty turn ahead of it.

A conversation may be longer than one task should hold. Turns are therefore
dealt out in order, by ranges that may cut a conversation. Each cut piece
reports its cheapest cost between every pair of roles; from those few numbers
the best roles at the cuts follow, and every piece is solved by itself.

Turns are ordered by number, then role, then text. Roles are read without regard
to case (A-Z). A null or unknown role takes any role at a small cost, a null text
is empty, repeated turns are merged like any two turns of one role, and turns
without a conversation id form one conversation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
START = len(ROLES)
#: Roles that may follow each role; the last entry is for the start.
NEXT = ((1,), (2,), (1,), (0, 1))


@dataclass(frozen=True)
class Costs:
    relabel: float = 2.0
    unknown: float = 0.5
    merge: float = 1.0
    insert: float = 3.0


@dataclass(frozen=True)
class Template:
    """What stands before and after a turn's text, and between texts merged into one turn."""

    begin: str = "<|im_start|>{role}\n"
    end: str = "<|im_end|>\n"
    joint: str = "\n\n"


def _inserted(before: int, role: int) -> int | None:
    """The role of the empty turn that makes ``role`` legal after ``before``; -1: none needed; None: impossible."""
    if role == before or role in NEXT[before]:
        return -1
    return next((x for x in NEXT[before] if role in NEXT[x]), None)


@lru_cache(maxsize=None)
def _step(source: int, costs: Costs) -> np.ndarray:
    """Cost of giving a turn of role ``source`` each role (columns) after each role (rows)."""
    table = np.full((START + 1, len(ROLES)), np.inf)
    for before in range(START + 1):
        for role in range(len(ROLES)):
            extra = _inserted(before, role)
            if extra is not None:
                named = 0.0 if source == role else costs.unknown if source >= len(ROLES) else costs.relabel
                table[before, role] = named + costs.merge * (role == before) + costs.insert * (extra >= 0)
    return table


@lru_cache(maxsize=100_000)
def repair(sources: bytes, costs: Costs, entry: int = START, leave: int | None = None) -> tuple[float, bytes]:
    """The least cost and the roles for a run of turns after role ``entry``, ending in ``leave`` if it is given."""
    cost, back = _step(sources[0], costs)[entry], []
    for source in sources[1:]:
        total = cost[:, None] + _step(source, costs)[:-1]
        back.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    role = int(cost.argmin()) if leave is None else leave
    roles = [role]
    for choice in reversed(back):
        roles.append(int(choice[roles[-1]]))
    return float(cost[role]), bytes(reversed(roles))


def _pieces(batches):
    """The rows of a partition as one table, the number of each turn's role, and the bounds of each conversation."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return None
    table = pa.Table.from_batches(batches).combine_chunks()
    ids = table["conv_id"].to_pylist()
    number = {role: k for k, role in enumerate(ROLES)}
    sources = bytes(number.get(role, len(ROLES)) for role in table["role"].to_pylist())
    bounds = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
    return table, ids, sources, list(zip(bounds, bounds[1:]))


def _cuts(turns: DataFrame, costs: Costs) -> dict:
    """For the first and last conversation of each partition: role before it, role it ends in, rows before, is it the end."""
    def summarise(batches):
        if found := _pieces(batches):
            _, ids, sources, bounds = found
            for place in {0, len(bounds) - 1}:
                a, b = bounds[place]
                table = [[repair(sources[a:b], costs, entry, leave)[0] for leave in range(len(ROLES))]
                         for entry in range(START + 1)]
                yield pa.record_batch({
                    "part": [TaskContext.get().partitionId()], "place": [place], "last": [place == len(bounds) - 1],
                    "conv_id": pa.array([ids[a]], turns_type), "n": [b - a], "cost": pa.array([sum(table, [])], pa.list_(pa.float64()))})

    kind = turns.schema["conv_id"].dataType.simpleString()
    turns_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    # Two rows per partition at most.
    rows = sorted(turns.mapInArrow(summarise, f"part long, place long, last boolean, conv_id {kind}, n long, cost array<double>")
                  .collect(), key=lambda r: (r["part"], r["place"]))
    chains: list[list] = []
    for k, row in enumerate(rows):
        goes_on = k and row["place"] == 0 and rows[k - 1]["last"] and rows[k - 1]["conv_id"] == row["conv_id"]
        chains[-1].append(row) if goes_on else chains.append([row])
    known = {}
    for chain in chains:
        cost, back = np.array(chain[0]["cost"]).reshape(START + 1, -1)[START], []
        for row in chain[1:]:
            total = cost[:, None] + np.array(row["cost"]).reshape(START + 1, -1)[:-1]
            back.append(total.argmin(axis=0))
            cost = total.min(axis=0)
        leave = [int(cost.argmin())]
        for choice in reversed(back):
            leave.append(int(choice[leave[-1]]))
        before, entry = 0, START
        for row, role in zip(chain, reversed(leave)):
            known[row["part"], row["place"]] = (entry, role, before, row is chain[-1])
            before, entry = before + row["n"], role
    return known


def format_chats(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", costs: Costs = Costs(), template: Template = Template()) -> DataFrame:
    """Per turn: its ``place`` in the conversation, repaired ``role``, ``action``, the role ``inserted`` before it, and ``rendered``.

    The ``rendered`` texts of a conversation, joined in the order of ``place``, are the conversation as one string.
    """
    rows = conversations.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                                F.translate(role, ascii_uppercase, ascii_lowercase).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    turns = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    cuts = _cuts(turns, costs)

    def render(batches):
        found = _pieces(batches)
        if not found:
            return
        table, _, sources, bounds = found
        places, roles, actions, inserted, rendered = [], [], [], [], []
        texts = table["text"].to_pylist()
        for place, (a, b) in enumerate(bounds):
            entry, leave, offset, ends = cuts.get((TaskContext.get().partitionId(), place), (START, None, 0, True))
            before = entry
            for k, new in enumerate(repair(sources[a:b], costs, entry, leave)[1]):
                extra, merged = _inserted(before, new), new == before
                lead = template.joint if merged else "" if before == START else template.end
                if extra >= 0:
                    lead += template.begin.format(role=ROLES[extra]) + template.end
                lead += "" if merged else template.begin.format(role=ROLES[new])
                places.append(offset + k)
                roles.append(ROLES[new])
                actions.append("merge" if merged else "keep" if sources[a + k] == new else "relabel")
                inserted.append(ROLES[extra] if extra >= 0 else None)
                rendered.append(lead + texts[a + k] + (template.end if ends and a + k == b - 1 else ""))
                before = new
        out = {"conv_id": table["conv_id"], "place": pa.array(places, pa.int64()), "turn": table["turn"],
               "role": pa.array(roles), "action": pa.array(actions), "inserted": pa.array(inserted, pa.string()),
               "rendered": pa.array(rendered)}
        yield from pa.table(out).to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return turns.mapInArrow(render, f"conv_id {kinds['conv_id']}, place long, turn {kinds['turn']}, role string, "
                                    "action string, inserted string, rendered string")


def formatted_chats(spark, base: str) -> DataFrame:
    """Repair and render every conversation."""
    return format_chats(spark.read.parquet(f"{base}/conversations.parquet"))
