"""How far the sources of each language diverge in their choice of words.

The vocabulary of a language is every term that enough of its documents hold.
It is built in three steps: documents per term are counted, the kept terms are
sorted and turned into transducers that give each its ordinal, and the texts
are streamed through those to count every source's terms. Sources are then
compared over blocks of the vocabulary, so no task holds all of it.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import term_transducer
from ledgerline.session import ship_by_value
from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import table_path

# Bytes of a term, A-Z as a-z; every other byte separates terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
BLOCK_BYTES = 1 << 22
# Distinct terms that a task counts before it hands the counts on.
KEPT_TERMS = 500_000
# Terms of one transducer, and bytes of all that one pass over the texts takes along.
SHARD_TERMS = 50_000
PASS_BYTES = 64 << 20
# Ordinals compared by one task at a time, as a power of two.
BLOCK_BITS = 12
SHARE_UNIT = 10**9
TOP_TERMS = 10


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """A text's terms, in lists of bounded size."""
    at = 0
    while at < len(text):
        block = text[at : at + BLOCK_BYTES].translate(TERM_BYTES)
        at += BLOCK_BYTES
        while at < len(text) and block[-1:] != b" ":  # up to the end of the last term
            more = text[at : at + 1024].translate(TERM_BYTES)
            end = more.find(b" ")
            block += more if end < 0 else more[: end + 1]
            at += len(more) if end < 0 else end + 1
        yield block.split()


def texts_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, bytes]]:
    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            yield lang.as_py(), source.as_py(), text.as_py()


def documents_per_term(docs: DataFrame) -> DataFrame:
    """``lang, term, docs``: documents of the language that hold the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                columns = [[lang] * len(counts), list(counts), list(counts.values())]
                kinds = (pa.string(), pa.binary(), pa.int64())
                yield pa.record_batch([*map(pa.array, columns, kinds)], names=["lang", "term", "docs"])
            held.clear()

        held: dict[str, Counter] = defaultdict(Counter)
        for lang, _, text in texts_by_group(batches):
            held[lang].update({term for terms in terms_of(text) for term in terms})
            if sum(map(len, held.values())) > KEPT_TERMS:
                yield from handed_on()
        yield from handed_on()

    return docs.mapInArrow(count, "lang string, term binary, docs long").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs")
    )


def sorted_vocabulary(kept: DataFrame) -> DataFrame:
    """``ordinal, lang, term, key`` of kept ``lang, term`` rows, ordinals in the order of languages and terms.

    The upper half of an ordinal is the number of its range of about ``SHARD_TERMS`` terms.
    """
    kept = cut_lineage(kept.select("lang", "term"), "kept-terms")
    shards = kept.count() // SHARD_TERMS + 1
    keyed = kept.withColumn("key", F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "term"))
    ranged = keyed.repartitionByRange(shards, "key").sortWithinPartitions("key")
    return cut_lineage(ranged.select(F.monotonically_increasing_id().alias("ordinal"), "*"), "vocabulary")


def transducers(vocabulary: DataFrame) -> DataFrame:
    """One transducer for each range: ``first`` ordinal, ``first_key`` and the ``packed`` transducer."""

    def built(_: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ordinal")
        keys = rows["key"].to_pylist()
        columns = {"first": rows["ordinal"][:1], "first_key": keys[:1], "packed": [term_transducer.build(keys).pack()]}
        return pa.table(columns)

    shard = F.shiftright("ordinal", 33).alias("shard")
    packed = vocabulary.select("ordinal", "key", shard).groupBy("shard")
    return packed.applyInArrow(built, "first long, first_key binary, packed binary")


def term_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``lang, source, ordinal, n``: how often each source holds each kept term.

    Every source has a row without ordinal too, so that none is lost. One pass
    over the texts takes transducers of ``PASS_BYTES`` along; a vocabulary
    that needs more takes more passes.
    """
    packed = cut_lineage(transducers(vocabulary), "transducers")
    passes: list[list[int]] = [[]]
    taken = 0
    for first, size in packed.select("first", F.octet_length("packed")).orderBy("first").collect():
        if passes[-1] and taken + size > PASS_BYTES:
            passes.append([])
            taken = 0
        passes[-1].append(first)
        taken += size

    def count_with(ranges: list[tuple[int, bytes, bytes]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(ranges)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded = [(first, key, term_transducer.Transducer.unpack(x)) for first, key, x in shared.value]

            def handed_on() -> Iterator[pa.RecordBatch]:
                for (lang, source), counts in held.items():
                    terms = sorted(counts)
                    keys = [lang.encode() + b"\0" + term for term in terms]
                    cuts = [bisect_left(keys, key) for _, key, _ in loaded] + [len(keys)]
                    ordinals = [np.full(cuts[0], -1)]
                    for (first, _, transducer), a, b in zip(loaded, cuts, cuts[1:]):
                        found = transducer.ordinals(keys[a:b])
                        ordinals.append(np.where(found < 0, -1, found + first))
                    ordinals = np.concatenate(ordinals)
                    n = np.fromiter(map(counts.__getitem__, terms), np.int64, len(terms))[ordinals >= 0]
                    ordinals = pa.array([None, *ordinals[ordinals >= 0].tolist()], pa.int64())
                    columns = [pa.array([x] * len(ordinals), pa.string()) for x in (lang, source)]
                    columns += [ordinals, pa.array(np.concatenate(([0], n)))]
                    yield pa.record_batch(columns, names=["lang", "source", "ordinal", "n"])
                held.clear()

            held: dict[tuple[str, str], Counter] = defaultdict(Counter)
            size = 0
            for lang, source, text in texts_by_group(batches):
                counts = held[lang, source]
                size -= len(counts)
                for terms in terms_of(text):
                    counts.update(terms)
                size += len(counts)
                if size > KEPT_TERMS:
                    yield from handed_on()
                    size = 0
            yield from handed_on()

        return docs.mapInArrow(count, "lang string, source string, ordinal long, n long")

    counted = None
    for firsts in passes:
        rows = packed.where(F.col("first").isin(firsts)).orderBy("first").collect() if firsts else []
        part = count_with([tuple(r) for r in rows])
        counted = part if counted is None else counted.union(part)
    return counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(``SHARE_UNIT`` * counts / total), exact for totals under 2**53: long division, three digits at a time."""
    out, rest = counts // total, counts % total
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_block(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Compare all sources of a language over one block of its vocabulary.

    Gives for each two sources their summed divergence (``item`` is the other
    source), and for each source its ``TOP_TERMS`` most overused terms.
    """
    names, totals = sources["source"], sources["total"].to_numpy()
    ordinals, row = np.unique(counts["ordinal"].to_numpy(), return_inverse=True)
    table = np.zeros((len(ordinals), len(names)), np.int64)
    table[row, pc.index_in(counts["source"], names).to_numpy()] = counts["n"].to_numpy()
    spread = 2 * sources["terms"][0].as_py()
    p = share(table + 2, totals + spread)
    q = share(table.sum(axis=1) + 2, np.int64(totals.sum() + spread))
    columns: dict[str, list] = {"source": [], "item": [], "ordinal": [], "value": []}

    def add(source: str, items: list, found: list, values: np.ndarray) -> None:
        for name, column in zip(columns, ([source] * len(values), items, found, values.tolist())):
            columns[name] += column

    labels = names.to_pylist()
    for k, source in enumerate(labels):
        add(source, labels, [None] * len(labels), divergence(p[:, k : k + 1], p).sum(axis=0))
        over = np.flatnonzero((table[:, k] > 0) & (p[:, k] > q))
        values = divergence(p[over, k], q[over])
        best = np.lexsort((ordinals[over], -values))[:TOP_TERMS]
        add(source, [None] * len(best), ordinals[over][best].tolist(), values[best])
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    made = {k: pa.array(v, kind) for (k, v), kind in zip(columns.items(), kinds)}
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(made["source"]), pa.string()), **made})


def audit_sources(docs: DataFrame, min_docs: int) -> DataFrame:
    """Rank, for every source of every language, the other sources and its own most overused terms.

    ``docs`` needs ``text, lang, source``; NULL in any of them counts as empty,
    repeated rows count each time, other columns are not read, and an empty
    table gives no rows. Terms are runs of letters and non-ASCII characters,
    A-Z as a-z; a language keeps those that at least ``min_docs`` of its
    documents hold. A term's share of a source is smoothed by 2 and given in
    billionths; two shares p and q diverge by ``(p - q)**2 // (p + q)``.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every
    other source of the language by summed divergence, 0 in a language without
    kept terms. Part ``term`` has the ``TOP_TERMS`` terms that the source holds
    and uses more than its language does. Greater values come first, then
    items in byte order.
    """
    ship_by_value(sys.modules[__name__], term_transducer)
    texts = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    vocabulary = sorted_vocabulary(documents_per_term(texts).where(F.col("docs") >= min_docs))
    counts = cut_lineage(term_counts(texts, vocabulary), "term-counts")
    sources = cut_lineage(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), "sources")

    block = F.shiftright("ordinal", BLOCK_BITS).alias("block")
    blocks = vocabulary.groupBy("lang", block).agg(F.count("*").alias("terms"))
    sizes = blocks.groupBy("lang").agg(F.sum("terms").alias("terms"))
    against = blocks.select("lang", "block").join(sizes, "lang").join(sources, "lang")
    compared = cut_lineage(
        counts.where(F.col("ordinal").isNotNull())
        .select("*", block)
        .groupBy("lang", "block")
        .cogroup(against.groupBy("lang", "block"))
        .applyInArrow(compare_block, "lang string, source string, item string, ordinal long, value long"),
        "compared",
    )

    order = Window.partitionBy("lang", "source")
    summed = compared.where(F.col("ordinal").isNull()).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (
        sources.select("lang", "source")
        .join(sources.select("lang", F.col("source").alias("item")), "lang")
        .where(F.col("source") != F.col("item"))
        .join(summed, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "item")))
    )
    best = (
        compared.where(F.col("ordinal").isNotNull())
        .withColumn("rank", F.row_number().over(order.orderBy(F.desc("value"), "ordinal")))
        .where(F.col("rank") <= TOP_TERMS)
    )
    terms = best.drop("item").join(vocabulary.select("ordinal", F.col("term").cast("string").alias("item")), "ordinal")
    return pairs.unionByName(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, over terms that at least 10 documents of a language hold."""
    return audit_sources(spark.read.parquet(table_path(data_dir, "documents")), min_docs=10)
