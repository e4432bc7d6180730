"""Text quality from an interpolated modified Kneser-Ney model of trusted text.

The model is over words, two at a time. A text's loss is a sum over its
distinct words and pairs of words. Every task takes along what the common ones
add; the counts of the others are joined with the model's table, and those that
the model lacks stay behind. All trusted text counts, in two halves: each text
is judged by the model of the half that it is not in. A text is judged by how much its loss exceeds the
entropy of its own words: a word repeated over and over is easy to predict, but
no text of such little variety is like trusted text. Documents that are odder
than nearly all trusted text of the same language and length go.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import wordhash
from ledgerline.session import ship_by_value
from ledgerline.sources.sinks import cut_lineage, discard
from ledgerline.sources.tables import table_path

# Words are hashed to 32 bits, so that a pair of them is one number. The lowest values stand for no word at all, and
# for what is before the first word of a text and after its last.
NONE, EDGE = 0, 1
SLICE_BYTES = 1 << 22
# Losses are summed up as whole numbers of this size, so that their order doesn't matter.
UNIT = 1e-6
# Words and pairs that make up more than this part of the trusted text are common: every task takes them along.
COMMON = 1 / 4_000_000
# Bits that tell which other words and pairs the model knows.
KNOWN_BITS = 1 << 27
# A gram's bit is its remainder by this prime just below, to which both of its words add.
BIT_OF = 134_217_689
SCANNED = ["doc_id", "lang", "n_bytes", "n_words", "variety", "adds", "grams", "counts"]
# A text may exceed its threshold by this much: short of it, clean text unlike the trusted sample would go.
MARGIN = 0.3
# Texts are counted, and pairs of words joined, in so many parts one after the other: disk holds the shuffled rows of one.
PARTS = 3
# Fewer trusted documents than this set no threshold of their own.
LEAST_TRUSTED = 10


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` characters, one row at least."""
    at = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield at, k
            at, size = k, 0
        size += len(text)
    if at < len(texts):
        yield at, len(texts)


def words_in(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The row number and hashed words of each text."""
    texts = batch["text"].to_pylist()
    for a, b in slices(texts):
        yield from enumerate(wordhash.words_of([t.encode() for t in texts[a:b]]), a)


def pairs_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all pairs of words, the edges of the text included, and of the first word of each pair alone."""
    short = np.maximum(words >> np.uint64(32), np.uint64(EDGE + 1))
    edge = np.array([EDGE], np.uint64)
    first = np.concatenate((edge, short)) << np.uint64(32)
    return (first | np.concatenate((short, edge))).view(np.int64), (first | np.uint64(NONE)).view(np.int64)


def pair_counts(docs: DataFrame) -> DataFrame:
    """``gram, n``: how often each pair of words occurs in the ``text`` column."""
    ship_by_value(sys.modules[__name__], wordhash)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                found = [pairs_of(words)[0] for words in wordhash.words_of([t.encode() for t in texts[a:b]]) if len(words)]
                if found:
                    counts = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, counts)], ["gram", "n"])

    counted = docs.select("text").mapInArrow(run, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def part_of(*columns: str | Column) -> Column:
    """One of ``PARTS`` numbers, by hash."""
    return F.pmod(F.xxhash64(*columns, F.lit("part")), F.lit(PARTS))


def in_parts(part: Callable[[int], DataFrame], name: str) -> DataFrame:
    """All rows of ``part(0)``, ``part(1)`` and so on, each written before the next is worked out."""
    return reduce(DataFrame.union, [cut_lineage(part(k), name) for k in range(PARTS)])


def discounts(counts: DataFrame) -> Column:
    """The modified Kneser-Ney discount of a count ``n``, from how many counts are 1, 2, 3 and 4."""
    ones, twos, threes, fours = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    if not all((ones, twos, threes)):
        return F.least("n", F.lit(0.75))
    y = ones / (ones + 2 * twos)
    d = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    # Odd counts of counts, as small corpora have, must leave each count a share and free another.
    d = [min(max(x, 0.1), k - 0.1) for k, x in enumerate(d, 1)]
    n = F.col("n")
    return F.when(n == 1, d[0]).when(n == 2, d[1]).otherwise(d[2])


def train(docs: DataFrame) -> tuple[DataFrame, float | None]:
    """What each known word and pair adds to a text's loss, as ``gram, adds, common``, and the loss of an unknown word.

    The latter is None if ``docs`` have no words. A pair that was seen has the probability of its discounted count plus the
    first word's freed mass times the second word's own probability; others
    have the latter part only. So a text's loss is that of as many unknown
    words, plus what its known words and then its known pairs change in it. A
    word's own probability counts after how many others it occurs, not how often.
    """
    parts = in_parts(lambda k: pair_counts(docs.where(part_of("doc_id") == k)), "part-pairs")
    counted = in_parts(lambda k: parts.where(part_of("gram") == k).groupBy("gram").agg(F.sum("n").alias("n")), "word-pairs")
    discard(parts)
    first, second = F.shiftright("gram", 32), F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF))
    words = cut_lineage(counted.groupBy(second.alias("word")).agg(F.count("*").alias("n")), "words")
    cut = discounts(words)
    known, total, freed, tokens = (
        words.agg(F.count("*"), F.sum("n"), F.sum(cut)).first() + counted.agg(F.sum("n")).first()
    )
    if not known:
        return counted.select("gram", F.col("n").alias("adds"), F.lit(False).alias("common")), None
    # As many words as are known are taken to be unknown.
    unknown = freed / total / (2 * known)
    own = words.select("word", ((F.col("n") - cut) / total + unknown).alias("p"))
    cut_pair = discounts(counted)
    contexts = counted.groupBy(first.alias("context")).agg(F.sum("n").alias("total"), F.sum(cut_pair).alias("freed"))
    contexts = contexts.join(own.select(F.shiftright(F.shiftleft("word", 32), 32).alias("context"), "p"), "context")
    contexts = cut_lineage(contexts, "contexts")
    single = contexts.select(
        F.shiftleft("context", 32).alias("gram"),
        (F.log(F.lit(unknown)) - F.log("p") - F.log(F.col("freed") / F.col("total"))).alias("adds"),
        F.col("total").alias("n"),
    )

    # Both joins deal out a pair's number and count only; its words and discount are worked out where they are needed.
    def double(k: int) -> DataFrame:
        in_part = counted.where(part_of(first) == k)
        return (
            in_part.join(contexts.where(part_of("context") == k).select("context", "freed"), first == F.col("context"))
            .select("gram", "n", "freed")
            .join(own, second == F.col("word"))
            .withColumn("adds", -F.log1p((F.col("n") - cut_pair) / (F.col("freed") * F.col("p"))))
        )

    def finished(grams: DataFrame) -> DataFrame:
        adds = F.round(F.col("adds") / UNIT).cast("long").alias("adds")
        return grams.select("gram", adds, (F.col("n") > tokens * COMMON).alias("common"))

    model = in_parts(lambda k: finished(double(k)), "language-model").union(cut_lineage(finished(single), "language-model"))
    for table in (counted, words, contexts):
        discard(table)
    return model, -np.log(unknown)


def known_grams(model: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every task takes along of a model: the common grams in order, what each adds, and a bit for each other one.

    There are at most ``2 / COMMON`` common grams, and ``KNOWN_BITS`` bits.
    """
    common = model.where("common").select("gram", "adds").toArrow()
    grams, adds = common["gram"].to_numpy(), common["adds"].to_numpy()
    order = np.argsort(grams)
    bit = F.pmod("gram", F.lit(BIT_OF)) + 1
    parts = model.where("NOT common").groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    parts = cut_lineage(parts, "known-bits")
    bits = np.zeros((KNOWN_BITS >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    discard(parts)
    return grams[order], adds[order], bits.ravel()


def scan(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """What one pass over the texts gives for each: sizes, variety, what its common grams add, and its other known grams.

    Returns ``doc_id, lang, n_bytes, n_words, variety, adds, grams, counts``;
    ``variety`` is the entropy of the document's own words. A few grams that the
    model lacks may be among ``grams``, as several share a bit. ``shared`` holds the model's ``known_grams``.
    """
    ship_by_value(sys.modules[__name__], wordhash)

    def found(words: np.ndarray) -> tuple:
        common, adds, bits = shared.value
        own, n_own = np.unique(words.view(np.int64), return_counts=True)
        share = n_own / len(words)
        pairs, first = pairs_of(words)
        grams, n = np.unique(np.concatenate((pairs, first)), return_counts=True)
        at = np.minimum(np.searchsorted(common, grams), max(len(common) - 1, 0))
        is_common = common[at] == grams if len(common) else np.zeros(len(grams), bool)
        bit = grams % BIT_OF
        rare = ~is_common & (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        total = int((adds[at[is_common]] * n[is_common]).sum()) if len(common) else 0
        return len(words), -(share * np.log(share)).sum(), total, grams[rare], n[rare]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (0, 0.0, 0, np.empty(0, np.int64), np.empty(0, np.int64))
        for whole in batches:
            for a, b in slices(whole["text"].to_pylist()):
                batch = whole.slice(a, b - a)
                rows = [found(words) if len(words) else nothing for _, words in words_in(batch)]
                sizes, variety, adds, grams, counts = zip(*rows)
                ends = pa.array(np.cumsum([0, *map(len, grams)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (grams, counts)]
                columns = [batch["doc_id"], batch["lang"], batch["n_bytes"], *map(pa.array, (sizes, variety, adds)), *lists]
                yield pa.RecordBatch.from_arrays(columns, SCANNED)

    kinds = ("long", "string", "long", "long", "double", "long", "array<long>", "array<long>")
    sized = docs.select("doc_id", "lang", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(run, ", ".join(map(" ".join, zip(SCANNED, kinds))))


def score(docs: DataFrame, model: DataFrame, unknown: float | None) -> DataFrame:
    """``doc_id, lang, n_bytes, variety, loss``: the mean loss over each whole text's words; NULL without words, id or model.

    Only grams that the model may know leave the pass over the texts. They are
    joined with the ``model``, dealt out by gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known_grams(model))
    scanned = cut_lineage(scan(docs, shared), "scanned")
    shared.destroy()
    grams = scanned.where("doc_id IS NOT NULL").select(
        "doc_id", F.inline(F.arrays_zip(F.col("grams").alias("gram"), F.col("counts").alias("n")))
    )
    rare = model.where("NOT common").select("gram", F.col("adds").alias("each"))

    def sums_of(k: int) -> DataFrame:
        met = grams.where(part_of("gram") == k).join(rare.where(part_of("gram") == k), "gram")
        return met.groupBy("doc_id").agg(F.sum(F.col("n") * F.col("each")).alias("rest"))

    parts = in_parts(sums_of, "part-losses")
    sums = parts.groupBy("doc_id").agg(F.sum("rest").alias("rest"))
    # The end of a text is predicted like a word.
    added = (F.col("adds") + F.coalesce("rest", F.lit(0))) * UNIT / (F.col("n_words") + 1)
    loss = F.when(F.expr("n_words > 0 AND doc_id IS NOT NULL"), F.lit(unknown).cast("double") + added)
    scored = scanned.join(sums, "doc_id", "left").select("doc_id", "lang", "n_bytes", "variety", loss.alias("loss"))
    scored = cut_lineage(scored, "losses")
    for table in (scanned, parts):
        discard(table)
    return scored


def thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """``lang, length, limit, n`` from scored trusted documents, for each class with enough of them and for all (NULLs)."""
    return (
        scored.rollup("lang", "length")
        .agg(
            (F.percentile_approx(F.col("loss") - F.col("variety"), quantile, 10_000) + MARGIN).alias("limit"),
            F.count("loss").alias("n"),
        )
        .where((F.col("n") >= LEAST_TRUSTED) | F.col("lang").isNull())
    )


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """Perplexity of each document, and whether it is like trusted text of its language and length.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``lang``; ``trusted`` has the
    ``doc_id`` of known good ones. Documents are dealt into two halves by hash, and
    each half is scored by a model of all trusted text of the other: so all of it
    trains, and all of it sets the thresholds, though no text is scored by a model
    that has seen it. A threshold is the ``quantile`` of loss less variety among the
    trusted documents of the same language and length class (powers of 4), plus
    ``MARGIN`` and the document's own variety. Where these are fewer than ``LEAST_TRUSTED``, those of the whole
    language count, and if they are too few as well, all. Without trusted text
    nothing can be judged and all is kept; so are documents without words or
    ``doc_id``. A NULL language is one of its own.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("lang", F.lit("")).alias("lang"),
    )
    known = cut_lineage(trusted.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "trusted")
    first = F.xxhash64("doc_id") % 2 == 0
    halves = []
    for scores, trains in ((first, ~first), (~first, first)):
        model, unknown = train(texts.where(trains).join(known, "doc_id", "left_semi"))
        halves.append(score(texts.where(scores), model, unknown))
        discard(model)
    length = F.floor(F.log(F.greatest("n_bytes", F.lit(1)).cast("double")) / F.log(F.lit(4.0)) + 1e-9)
    scored = halves[0].union(halves[1]).withColumn("length", length)
    limits = cut_lineage(thresholds(scored.join(known, "doc_id"), quantile), "limits")
    of_class = limits.where("length IS NOT NULL").select("lang", "length", "limit")
    of_lang = limits.where("lang IS NOT NULL AND length IS NULL").select("lang", F.col("limit").alias("of_lang"))
    of_all = limits.where("lang IS NULL").select(F.col("limit").alias("of_all"))
    limited = scored.join(of_class, ["lang", "length"], "left").join(of_lang, "lang", "left")
    limit = F.coalesce("limit", "of_lang", "of_all") + F.col("variety")
    return limited.join(of_all, F.lit(True), "left").select(
        "doc_id",
        "n_bytes",
        F.exp("loss").alias("perplexity"),
        F.exp(limit).alias("threshold"),
        F.coalesce(F.col("loss") <= limit, F.lit(True)).alias("kept"),
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people have labelled as good."""
    return spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1").select("doc_id")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the labelled good ones, and whether it is kept."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return judge(documents, trusted_documents(spark, data_dir))
