"""Chat formatting with minimum-cost role repair.

A legal chat is an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Conversations that break this are
repaired at the least cost: turns of one role in a row are merged, wrong roles
relabelled, or empty turns put in between.

A conversation is worked off in blocks of turns. What a block costs from each
role before it to each role after it is a small table; chaining these tables
fixes the roles at the block borders, and the blocks are then repaired apart.
So no task holds a whole conversation, however long.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ship_by_value
from ledgerline.sources.tables import table_path

BLOCK_TURNS = 512
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
MERGE, INSERT, RELABEL, NEVER = 1, 2, 3, 10**9
CLOSE = "<|end|>\n"


def step_cost(before: int, role: int) -> int:
    """Cost of a turn of ``role`` after one of ``before``: legal, merged, or with an empty turn between."""
    if (before, role) in ((START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)):
        return 0
    if before == role:
        return MERGE
    return NEVER if role == SYSTEM else INSERT


STEP = [[NEVER if role == START else step_cost(before, role) for role in range(4)] for before in range(4)]
FINISH = [0, 2 * INSERT, INSERT, 0]


def to_go(roles: list[int], after: list[int]) -> list[list[int]]:
    """Least cost from each state before each turn to the end, given the cost from each state after the last."""
    costs = [after]
    for seen in reversed(roles):
        turn = [RELABEL * (role != seen) + costs[-1][role] for role in range(4)]
        costs.append([min(NEVER, *(STEP[before][role] + turn[role] for role in range(4))) for before in range(4)])
    return costs[::-1]


def repair(roles: list[int], before: int, after: list[int]) -> list[int]:
    """The repaired role of each turn: of equally cheap ones the first in the order of ``ROLES``."""
    costs, out = to_go(roles, after), []
    for seen, rest in zip(roles, costs[1:]):
        before = min(range(4), key=lambda role: STEP[before][role] + RELABEL * (role != seen) + rest[role])
        out.append(before)
    return out


def opening(before: int, role: int) -> str:
    """What stands between the text of two turns, empty turns and all."""
    if before == role:
        return "\n"
    closed = "" if before == START else CLOSE
    empty = "" if STEP[before][role] == 0 else f"<|{ROLES[USER if role == ASSISTANT else ASSISTANT]}|>\n{CLOSE}"
    return f"{closed}{empty}<|{ROLES[role]}|>\n"


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, list]]:
    """Consecutive rows with equal keys, across batches."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for key, members in itertools.groupby(rows, key=lambda r: tuple(getattr(r, k) for k in keys)):
        yield key, list(members)


def frames(rows: Iterator[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    while part := list(itertools.islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


# Stands for a NULL conversation, as NULL keys never join.
NO_CONVERSATION = -(2**63)


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations of ``conv_id, turn, role, text`` rows.

    Turns count in order of ``turn``, NULL first, then role and text; repeated
    rows count once. Unknown and NULL roles are relabelled; a NULL text is
    empty; turns with a NULL ``conv_id`` make up one conversation. Returns one
    row per turn: ``conv_id, turn, seen_role, role, action`` (``keep``,
    ``merge`` or ``relabel``), ``inserted`` (an empty turn stands before it) and
    ``rendered``. The ``rendered`` texts of a conversation, in
    the order of ``block, place``, make up the whole formatted chat.
    """
    ship_by_value(sys.modules[__name__])
    names = F.create_map(*[x for k, name in enumerate(ROLES[1:], 1) for x in (F.lit(name), F.lit(k))])
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_CONVERSATION)).alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("seen_role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    rows = rows.select(
        "*",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(2**40))).cast("long").alias("block"),
        F.coalesce(names[F.lower(F.trim("seen_role"))], F.lit(0)).alias("code"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62))).alias("at"),
    )
    order = ["conv_id", "block", "at", "seen_role", "text"]

    def block_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tables() -> Iterator[tuple]:
            for key, members in groups(batches, ["conv_id", "block"]):
                roles = [m.code for m in members]
                ends = [to_go(roles, [0 if s == end else NEVER for s in range(4)])[0] for end in range(4)]
                yield *key, [ends[end][start] for start in range(4) for end in range(4)]

        yield from frames(tables(), ["conv_id", "block", "costs"])

    def borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def chained() -> Iterator[tuple]:
            for (conv,), blocks in groups(batches, ["conv_id"]):
                after = [FINISH]
                for b in reversed(blocks):
                    after.append([min(b.costs[4 * s + e] + after[-1][e] for e in range(4)) for s in range(4)])
                state = START
                for b, rest in zip(blocks, after[-2::-1]):
                    end = min(range(4), key=lambda e: b.costs[4 * state + e] + rest[e])
                    yield conv, b.block, state, end, b.block == blocks[-1].block
                    state = end

        yield from frames(chained(), ["conv_id", "block", "enter", "leave", "final"])

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rendered() -> Iterator[tuple]:
            for (conv, block), members in groups(batches, ["conv_id", "block"]):
                state, leave, final = members[0].enter, members[0].leave, members[0].final
                fixed = repair([m.code for m in members], state, [0 if s == leave else NEVER for s in range(4)])
                for place, (m, role) in enumerate(zip(members, fixed)):
                    text = opening(state, role) + m.text
                    if final and place == len(members) - 1:
                        text += CLOSE if FINISH[role] == 0 else opening(role, ASSISTANT) + CLOSE
                    action = "relabel" if role != m.code else "merge" if role == state else "keep"
                    inserted = STEP[state][role] == INSERT
                    turn = None if m.at == -(2**62) else m.at
                    yield conv, block, place, turn, m.seen_role, ROLES[role], action, inserted, text
                    state = role

        columns = ["conv_id", "block", "place", "turn", "seen_role", "role", "action", "inserted", "rendered"]
        for frame in frames(rendered(), columns):
            yield frame.astype({"turn": "Int64"})

    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    costs = (
        rows.select("conv_id", "block", "at", "seen_role", "text", "code")
        .repartition(partitions, "conv_id", "block")
        .sortWithinPartitions(*order)
        .select("conv_id", "block", "code")
        .mapInPandas(block_tables, "conv_id long, block long, costs array<long>")
    )
    fixed = (
        costs.repartition(partitions, "conv_id")
        .sortWithinPartitions("conv_id", "block")
        .mapInPandas(borders, "conv_id long, block long, enter int, leave int, final boolean")
    )
    return (
        rows.join(fixed, ["conv_id", "block"])
        .repartition(partitions, "conv_id", "block")
        .sortWithinPartitions(*order)
        .mapInPandas(
            render,
            "conv_id long, block long, place int, turn long, seen_role string, role string, action string, "
            "inserted boolean, rendered string",
        )
        .withColumn("conv_id", F.nullif("conv_id", F.lit(NO_CONVERSATION)))
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with legal turns, rendered for training."""
    return format_chats(spark.read.parquet(table_path(data_dir, "conversations")))
