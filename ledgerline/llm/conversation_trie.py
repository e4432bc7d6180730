"""The trie of all conversations: which openings they share, and what caching those would save.

Conversations are sorted by their turns and cut into shards, so most nodes of
the trie lie within one shard, which finishes them while it reads its rows
once. Only beginnings of the paths at which the shards are cut can lie in
several. The trie of these splitters, the skeleton, goes to every task; each
shard hands on what it has of a skeleton node, and the parts are added up.
"""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.mixing import word_count
from ledgerline.session import ship_by_value
from ledgerline.sources.sinks import cut_lineage

# Conversations drawn for each shard to find where to cut; they decide its size, never a result.
DRAWN_PER_SHARD = 50
# Ids of a skeleton node's complete conversations that are handed on together.
CHUNK_IDS = 1000
BATCH_ROWS = 5000
PARTS = (
    "node int, parent int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, words long, shard int, chunk long, ids string"
)
KINDS = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
PARTS_SCHEMA = pa.schema([(name, KINDS[kind]) for name, kind in map(str.split, PARTS.split(", "))])
RESULT = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def shared_turns(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two paths have in common from the start."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Skeleton:
    """The trie of the splitters' paths, its nodes numbered so that parents come first; 0 is the root."""

    def __init__(self, splitters: list[tuple[list[bytes], int]]):
        self.splitters = splitters
        self.parents, self.ways, path = [-1], [], []
        for turns, _ in splitters:
            way = self.ways[-1][: shared_turns(path, turns) + 1] if self.ways else [0]
            for _ in turns[len(way) - 1 :]:
                self.parents.append(way[-1])
                way = [*way, len(self.parents) - 1]
            self.ways.append(way)
            path = turns

    def along(self, shard: int, path: list[bytes]) -> list[int]:
        """The skeleton nodes on a path of this shard: only the splitters on both sides of it can share any."""
        sides = [k for k in (shard - 1, shard) if 0 <= k < len(self.splitters)]
        ways = [self.ways[k][: shared_turns(self.splitters[k][0], path) + 1] for k in sides]
        return max(ways, key=len, default=[0])


class Node:
    """An open node: what the rows read so far have of it, skeleton nodes below it left out."""

    __slots__ = ("number", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "chunk", "waiting")

    def __init__(self, number: int | None, words: int):
        self.number, self.words, self.conv_id = number, words, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = self.chunk = 0
        self.ends: list[str] = []
        self.waiting: list[list] = []

    def add(self, other: Node) -> None:
        """Count a finished part of the subtree in."""
        if other.conv_id is not None:
            self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_leaves += other.n_leaves
        self.saved += other.saved

    def finish(self) -> None:
        """All members are in: the node's own share of its subtree's sums."""
        self.n_leaves += not self.n_children
        self.saved += (self.n_convs - 1) * self.words


def rows_of_shards(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[list]:
    """Read sorted shards once; give finished nodes, and the parts of skeleton nodes, as rows of ``PARTS``."""
    way: list[Node] = []
    path: list[bytes] = []
    at = None

    def chunk_row(node: Node) -> list:
        ids, node.ends, node.chunk = ",".join(node.ends), [], node.chunk + 1
        return [node.number, *[None] * 10, at, node.chunk, ids]

    def close() -> Iterator[list]:
        node, depth = way.pop(), len(way)
        if node.number is not None:
            if node.ends:
                yield chunk_row(node)
            sums = [node.n_convs, node.n_children, node.n_leaves, node.saved]
            yield [node.number, None, depth, node.conv_id, None, *sums, None, node.words, at, None, None]
            return
        node.finish()
        for row in node.waiting:
            row[4] = node.conv_id
            yield row
        parent = way[-1]
        parent.add(node)
        parent.n_children += 1
        ends = hashlib.sha256(",".join(node.ends).encode()).hexdigest()
        sums = [node.n_convs, node.n_children, node.n_leaves, node.saved]
        row = [None, parent.number, depth, node.conv_id, None, *sums, ends, node.words, at, None, None]
        if parent.number is None:
            parent.waiting.append(row)
        else:
            yield row

    for batch in batches:
        for shard, turns, words, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            keep = shared_turns(path, turns) + 1 if shard == at else 0
            while len(way) > keep:
                yield from close()
            if len(way) <= len(turns):
                numbers = skeleton.along(shard, turns)
                for depth in range(len(way), len(turns) + 1):
                    number = numbers[depth] if depth < len(numbers) else None
                    way.append(Node(number, words[depth - 1] if depth else 0))
            at, path, end = shard, turns, way[-1]
            end.n_convs += 1
            end.conv_id = conv_id if end.conv_id is None else min(end.conv_id, conv_id)
            end.ends.append(str(conv_id))
            if end.number is not None and len(end.ends) == CHUNK_IDS:
                yield chunk_row(end)
    while way:
        yield from close()


def record_batches(rows: Iterator[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, ends_sha256`` of id chunks that come in order; no node's ids are held together."""

    def hashed() -> Iterator[list]:
        node, digest = None, None
        for batch in batches:
            for number, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if number != node:
                    if digest:
                        yield [node, digest.hexdigest()]
                    node, digest = number, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if digest:
            yield [node, digest.hexdigest()]

    yield from record_batches(hashed(), pa.schema([("node", pa.int32()), ("ends_sha256", pa.string())]))


def add_up(parts: list, parents: list[int]) -> pa.Table:
    """The finished skeleton nodes from the sums of their parts, children before parents."""
    nodes = [Node(k, 0) for k in range(len(parents))]
    depths = [0] * len(parents)
    for r in parts:
        node = nodes[r.node]
        node.words, node.conv_id, depths[r.node] = r.words, r.conv_id, r.depth
        node.n_convs, node.n_children, node.n_leaves, node.saved = r.n_convs, r.n_children, r.n_leaves, r.saved_tokens
    for node in reversed(nodes):
        node.finish()
        if node.number:
            parent = nodes[parents[node.number]]
            parent.add(node)
            parent.n_children += 1
    made = {
        "node": pa.array([n.number for n in nodes], pa.int32()),
        "depth": pa.array(depths, pa.int64()),
        "conv_id": pa.array([n.conv_id for n in nodes], pa.int64()),
        "parent_conv_id": pa.array([None, *(nodes[p].conv_id for p in parents[1:])], pa.int64()),
        "n_convs": pa.array([n.n_convs for n in nodes], pa.int64()),
        "n_children": pa.array([n.n_children for n in nodes], pa.int64()),
        "n_leaves": pa.array([n.n_leaves for n in nodes], pa.int64()),
        "saved_tokens": pa.array([n.saved for n in nodes], pa.int64()),
    }
    return pa.table(made)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) to whole conversations.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``. NULL roles and texts are empty, NULL arrays have no
    turns; rows without ``conv_id`` are left out, rows that repeat one count
    each, other columns are not read, and an empty table gives no rows.

    Returns ``conv_id`` (the smallest with this beginning), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` and ``ends_sha256``. ``saved_tokens`` are the words that
    need not be read again if every turn at or below the node is kept for the
    next conversation that shares it. ``ends_sha256`` is the digest of the ids
    of the conversations that end here, ascending and joined by commas.

    A conversation's turns enter the sort as 16-byte digests. Splitters are
    drawn by chance: they may change a run's course, but not its result.
    """
    ship_by_value(sys.modules[__name__])
    spark = conversations.sparkSession
    role = lambda t: F.coalesce(t["role"], F.lit(""))
    text = lambda t: F.coalesce(t["text"], F.lit(""))
    digest = lambda t: F.unhex(F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    turns = F.coalesce(F.col("turns"), F.array().cast(conversations.schema["turns"].dataType))
    rows = cut_lineage(
        conversations.where(F.col("conv_id").isNotNull()).select(
            F.transform(turns, digest).alias("path"),
            F.transform(turns, lambda t: word_count(t["text"])).alias("words"),
            F.col("conv_id").cast("long").alias("conv_id"),
        ),
        "paths",
    )
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = rows.count()
    if not size:
        return spark.createDataFrame([], PARTS).select(*RESULT)
    drawn = rows.sample(min(1.0, shards * DRAWN_PER_SHARD / size), seed=1).select("path", "conv_id").collect()
    drawn = sorted((list(map(bytes, r.path)), r.conv_id) for r in drawn)
    cuts = {len(drawn) * k // shards for k in range(1, shards)} if drawn else set()
    skeleton = Skeleton([drawn[k] for k in sorted(cuts)])
    shared = spark.sparkContext.broadcast(skeleton)

    @F.arrow_udf("int")
    def shard_of(paths: pa.Array, ids: pa.Array) -> pa.Array:
        splitters = shared.value.splitters
        return pa.array([bisect_right(splitters, x) for x in zip(paths.to_pylist(), ids.to_pylist())], pa.int32())

    parts = cut_lineage(
        rows.select(shard_of("path", "conv_id").alias("shard"), "*")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(lambda batches: record_batches(rows_of_shards(batches, shared.value), PARTS_SCHEMA), PARTS),
        "trie-parts",
    )

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    of_skeleton = parts.where(F.col("node").isNotNull())
    summed = of_skeleton.where(F.col("ids").isNull()).groupBy("node").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *sums
    )
    nodes = spark.createDataFrame(add_up(summed.collect(), skeleton.parents))
    ends = (
        of_skeleton.where(F.col("ids").isNotNull())
        .repartition(shards, "node")
        .sortWithinPartitions("node", "shard", "chunk")
        .select("node", "ids")
        .mapInArrow(hash_ends, "node int, ends_sha256 string")
    )
    no_ends = F.lit(hashlib.sha256().hexdigest())
    finished = parts.where(F.col("node").isNull()).drop("node")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (
        finished.join(above, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
        .select(*RESULT)
        .unionByName(
            nodes.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends)).select(*RESULT)
        )
    )
