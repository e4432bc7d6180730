"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish
time is the number of its source's words up to its end, divided by the
source's target; the mix is all documents in order of finish time, cut where
the budget is used up. Any stretch of the mix then holds the sources in about
their target shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# A source's shuffled documents are summed up in slices, so that no task holds a whole source.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Share ``budget * all sizes`` out by weight, no source above ``max_repeats`` times its size.

    ``sizes`` has one row per source: ``source, weight, source_size``. What a
    full source leaves goes to the others by weight. Full sources are those
    with the least capacity per unit of weight: in that order, the first
    source whose capacity covers its part of what is left sets the level for
    itself and all after it. Adds ``target``.
    """
    capacity = F.col("source_size") * F.lit(max_repeats)
    by_room = Window.orderBy(capacity / F.col("weight"), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(budget) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    leveled = sizes.select("*", level.alias("_level"), (capacity / F.col("weight") >= level).alias("_open"))
    shared = F.min(F.when(F.col("_open"), F.struct(capacity / F.col("weight"), "source", "_level"))).over(everything)
    return leveled.select(
        *sizes.columns, F.least(capacity, F.coalesce(shared["_level"] * F.col("weight"), capacity)).alias("target")
    )


def queue(
    docs: DataFrame,
    weights: Sequence[float],
    budget: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Every document with its turns in the mix, in no particular order.

    ``docs`` needs ``doc_id, text, source``; ids are unique. Sources in order
    of their names, NULL last, take the weights in turn. The mix has ``budget``
    times the words of all documents. Each source is shuffled by a hash of the
    document id and ``seed`` and repeats its documents in that order, up to
    ``max_repeats`` times. The targets use up the budget at virtual time 1; the
    document that a source is at then is taken up to the last word that fits.

    Returns ``doc_id, size, source, source_size, target`` and ``turns``: for
    each copy of the document its number (from 0), virtual ``finish`` time and
    ``taken``, the words that the mix takes of it. NULL texts have no words; an
    empty table gives no rows. Results do not depend on partitioning.
    """
    at = F.xxhash64(F.lit(seed), "doc_id")
    sized = cut_lineage(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            at.alias("_at"),
            F.shiftright(at, 64 - SLICE_BITS).alias("_slice"),
        ),
        "sized",
    )
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    sources = slices.groupBy("source").agg(F.sum("_words").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    targets = source_targets(sources.select("source", "source_size", weight.alias("weight")), budget, max_repeats)

    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "_slice", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    in_slice = Window.partitionBy("source", "_slice").orderBy("_at", "doc_id")
    summed = sized.select(
        "doc_id",
        "source",
        "size",
        "_slice",
        F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
    )
    placed = join_on(join_on(summed, starts, ["source", "_slice"]), targets, ["source"])

    def turn_of(copy: Column) -> Column:
        end = F.col("_start") + F.col("_upto") + copy * F.col("source_size")
        fits = F.round("target").cast("bigint") - (end - F.col("size"))
        return F.struct(
            copy.alias("copy"),
            F.try_divide(end.cast("double"), F.col("target")).alias("finish"),
            F.least(F.col("size"), F.greatest(fits, F.lit(0))).alias("taken"),
        )

    turns = F.array(*[turn_of(F.lit(k)) for k in range(max_repeats)])
    return placed.select("doc_id", "size", "source", "source_size", "target", turns.alias("turns"))


def stream(queued: DataFrame) -> DataFrame:
    """The mix itself: document copies in order of virtual finish time, up to the budget.

    Documents without words come along once, free of charge, unless their turn
    lies past the budget.
    """
    free = (F.col("size") == 0) & (F.col("copy") == 0) & (F.coalesce("finish", F.lit(0.0)) <= 1)
    return (
        queued.select("doc_id", "size", "source", F.inline("turns"))
        .where((F.col("taken") > 0) | free)
        .orderBy("finish", "source", "doc_id", "copy")
    )


def join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join in which a NULL key part equals NULL; the keys appear once."""
    other = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    same = [left[k].eqNullSafe(other[f"_r_{k}"]) for k in keys]
    return left.join(other, same).drop(*[f"_r_{k}" for k in keys])


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it was."""
    return F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), n), "")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds 150% of all words, sources weighed 5, 2, 1 in turn.

    One row per document, those left out too: ``doc_id, size, source_size,
    target`` (of its source) and ``taken``, repeats counted.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    queued = queue(documents, weights=(5, 2, 1), budget=1.5, max_repeats=2)
    taken = F.aggregate(F.col("turns.taken"), F.lit(0).cast("bigint"), lambda total, words: total + words)
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
