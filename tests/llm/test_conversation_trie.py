"""The conversation trie against one built in memory, on made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerline.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, node string, shard string"


def plain_trie(rows):
    """Every node from its members, one by one."""
    paths = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in rows if c is not None]
    members = {}
    for c, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((c, len(path)))
    below = {node: [n for n in members if n[: len(node)] == node] for node in members}
    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c, size in convs if size == len(node))))
        children = {n for n in below[node] if len(n) == len(node) + 1}
        leaves = [n for n in below[node] if len(below[n]) == 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below[node] if n)
        parent = min(members[node[:-1]])[0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs)[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return out


def key(row):
    return [-1 if x is None else x for x in row]


@pytest.mark.parametrize("shards", [1, 4, 23])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, shards):
    monkeypatch.setattr(conversation_trie, "CHUNK_IDS", 3)
    monkeypatch.setattr(conversation_trie, "BATCH_ROWS", 7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        rng = random.Random(shards)
        turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "b c", "", None]))
        rows = [(k, [turn() for _ in range(rng.randint(0, 4))]) for k in range(150)]
        copied = [("user", "hello there"), ("assistant", "hi")]
        rows += [(1000 + k, copied) for k in range(80)] + [(7, copied), (7, copied), (-3, None), (None, copied)]
        rows += [(2000 + k, copied + [("user", f"turn {j}") for j in range(60 + k)]) for k in range(3)]
        table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
        got = [tuple(r) for r in conversation_trie.prefix_trie(table).collect()]
        assert sorted(got, key=key) == sorted(plain_trie(rows), key=key)
        assert conversation_trie.prefix_trie(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
