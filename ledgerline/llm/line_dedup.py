"""Removal of repeated lines, near-equal ones included, across a whole corpus.

A line is a row of symbols: its characters, or for longer lines its words, each
hashed to one character. So the edits allowed grow with the line, from two
letters to several words. Near-equal lines are found with a segment-partition
join: cut a line into one segment more than the edits allowed, and at least one
segment stands unchanged in the other line, near the same place. The outer
segments are placed by the nearer end of the line, so that lines of unequal length
need no keys of their own. Lines that share a segment are verified with a banded
edit distance, first with the line of each segment that shares most segments, then
with lines not yet linked whose symbol counts allow it. Short lines are compared
as a whole, by their hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.sources.sinks import cut_lineage, discard
from ledgerline.sources.tables import table_path

# Lines of fewer than MOST_WORDS words are compared by character, with this many edits.
CHAR_EDITS = 2
MOST_WORDS = 20
# Shorter lines repeat another only if they equal it: so few characters are near each other by chance.
LEAST_CHARS = 24
# Lines are compared by word from the first of these numbers of words, with one edit more from each on.
# Each must be a length that ``rounded`` leaves as it is.
WORD_STEPS = (10, 20, 40, 80)
BLANKS = " \t\r\f\v"
# Size of the bit tables, a multiple of 64 * CHUNK: 4 MB each. The driver sends them along with every stage that uses one,
# which takes many times that of its memory.
BITS = 1 << 25
CHUNK = 1024
# Lines are told apart by which of so many classes of symbols they hold an odd number of times.
CLASSES = 256

# The places at which a segment is looked up, for each number of edits, as (the segment's number, how far it is moved).
# If the unchanged segment is the first with as many edits before it as segments, those after it are at most as many as
# segments after it. So seen from the nearer end, it has moved by no more places than there are segments outside it. Of two
# lines, that in which it stands further on finds it moved, the other one in place.
PLACES = {
    edits: [(part, moved) for part in range(edits + 1) for moved in range(min(part, edits - part) + 1)]
    for edits in range(1, len(WORD_STEPS) + 1)
}


def coded_words(words: Column) -> Column:
    """One character for each word, out of 49,152 that take four hexadecimal digits each."""
    code = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xC000)) + 0x1000))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def edits_allowed(by_word: Column, length: Column) -> Column:
    """Edits between a line of ``length`` symbols and one that is as long or longer."""
    steps = sum((length >= step).cast("int") for step in WORD_STEPS)
    return F.when(by_word, steps).otherwise(CHAR_EDITS)


def rounded(length: Column) -> Column:
    """A length rounded down to three binary digits; lengths from 8 on stay apart by an eighth at least."""
    digits = F.length(F.bin(length)) - 3
    return F.call_function("shiftleft", F.call_function("shiftright", length, digits), digits)


def segment_keys(rows: DataFrame) -> DataFrame:
    """``key, id``: keys under which near-equal rows of symbols (``id, by_word, symbols, length``) meet.

    Rows are cut as if they had their rounded length, symbols in the middle being
    left over; those that may be near a row of the next smaller one also as if they
    had that.
    """
    least = F.when(F.col("by_word"), WORD_STEPS[0]).otherwise(LEAST_CHARS)
    shortest = F.greatest(F.col("length") - edits_allowed(F.col("by_word"), F.col("length")), least)
    cut = F.explode(F.array_distinct(F.array(rounded(F.col("length")), rounded(shortest)))).alias("cut")
    sized = rows.select("id", "by_word", "symbols", "length", cut)
    sized = sized.withColumn("edits", edits_allowed(F.col("by_word"), F.col("cut")))
    places = F.array(*[
        F.array(*[F.struct(F.lit(part).alias("part"), F.lit(moved).alias("moved")) for part, moved in listed])
        for listed in PLACES.values()
    ])
    placed = sized.select("*", F.inline(F.element_at(places, F.col("edits"))))
    start, end = (F.floor(F.col("cut") * (F.col("part") + k) / (F.col("edits") + 1)).cast("int") for k in (0, 1))
    size = end - start - F.least(F.col("part"), F.col("edits") - F.col("part"))
    left_over = F.when(2 * F.col("part") > F.col("edits"), F.col("length") - F.col("cut")).otherwise(0)
    text = F.col("symbols").substr(start + left_over + F.col("moved") + 1, size)
    return placed.select(F.xxhash64("by_word", "cut", "part", text).alias("key"), "id")


def meetings(keys: DataFrame) -> DataFrame:
    """``key, id, centre, members`` for keys that several rows have.

    The centre is the member that shares most keys with others: in a group of
    near-equal lines, one with few changes, to which most others are near.
    """
    group = Window.partitionBy("key")
    shared = keys.select("key", "id", F.min("id").over(group).alias("lo"), F.max("id").over(group).alias("hi"))
    shared = cut_lineage(shared.where("lo < hi").select("key", "id").distinct(), "line-segments")
    sizes = shared.groupBy("key").agg(F.count("*").alias("members"))
    rank = shared.join(sizes, "key").groupBy("id").agg(F.sum("members").alias("rank"))
    centres = shared.join(rank, "id").groupBy("key").agg(
        F.max(F.struct("rank", "id"))["id"].alias("centre"), F.count("*").alias("members")
    )
    met = cut_lineage(shared.join(centres, "key"), "line-meetings")
    discard(shared)
    return met


def bit_table(keys: DataFrame) -> Column:
    """A bit for each key of a one-column table, as one value for ``has_bit``: ``BITS`` bits, however many keys."""
    bit = F.pmod(F.col(keys.columns[0]), F.lit(BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    empty = keys.sparkSession.range(BITS // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("mask"))
    words = keys.select(F.floor(bit / 64).alias("word"), mask.alias("mask")).union(empty)
    words = words.groupBy("word").agg(F.bit_or("mask").alias("mask"))
    chunks = words.groupBy(F.floor(F.col("word") / CHUNK).alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"].alias("masks")
    )
    return chunks.agg(F.sort_array(F.collect_list(F.struct("chunk", "masks")))["masks"]).scalar()


def has_bit(table: Column, key: Column) -> Column:
    """Whether a key's bit is set; always so for keys of the table, rarely for others while it is thinly filled."""
    bit = F.pmod(key, F.lit(BITS))
    masks = F.get(table, F.floor(bit / (64 * CHUNK)).cast("int"))
    return F.getbit(F.get(masks, (F.floor(bit / 64) % CHUNK).cast("int")), (bit % 64).cast("int")) == 1


def odd_symbols(symbols: Column) -> Column:
    """A bit for each class of symbols (the code point modulo ``CLASSES``) of which a row has an odd number."""
    classes = F.transform(F.split(symbols, ""), lambda symbol: F.ascii(symbol) % CLASSES)

    def bits(word: int) -> Column:
        own = F.filter(classes, lambda c: F.floor(c / 64) == word)
        one = F.lit(1).cast("bigint")
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda odd, c: odd.bitwiseXOR(F.call_function("shiftleft", one, c % 64)))

    return F.array(*[bits(word) for word in range(CLASSES // 64)])


def are_near(a: str, b: str, by_word: str) -> Column:
    """Whether two lines (structs of ``length, symbols, odd``) are within their edits.

    A symbol replaced changes two bits at most, one inserted or left out a single
    bit. So the edit distance is worked out only where lengths and bits allow it.
    """
    length, other = F.col(f"{a}.length"), F.col(f"{b}.length")
    edits, longer = edits_allowed(F.col(by_word), F.least(length, other)), F.abs(length - other)
    changed = sum(F.bit_count(F.col(f"{a}.odd")[k].bitwiseXOR(F.col(f"{b}.odd")[k])) for k in range(CLASSES // 64))
    near = F.call_function("levenshtein", f"{a}.symbols", f"{b}.symbols", edits) >= 0
    return F.when((longer <= edits) & (changed <= 2 * edits - longer), near).otherwise(False)


def near(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``a, b`` pairs that are within their edits, from ``rows`` (``id, by_word, symbols, length``)."""
    one = rows.select(F.col("id").alias("a"), "by_word", *[F.col(c).alias(f"{c}_a") for c in ("symbols", "length")])
    other = rows.select(F.col("id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("symbols", "length")])
    both = pairs.join(one, "a").join(other, "b")
    edits = edits_allowed(F.col("by_word"), F.least("length_a", "length_b"))
    both = both.where(F.abs(F.col("length_a") - F.col("length_b")) <= edits)
    return both.where(F.call_function("levenshtein", "symbols_a", "symbols_b", edits) >= 0).select("a", "b")


def with_components(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` and the ``component`` of each ``id``, its own id if it has no link."""
    return members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))


def in_parts(members: DataFrame) -> DataFrame:
    """The members of keys whose members belong to several components."""
    apart = members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return members.join(apart.select("key"), "key", "left_semi")


def middle_members(members: DataFrame) -> DataFrame:
    """``key, middle``: of each key, the member whose odd symbols are nearest to the usual ones.

    Usual is what two of three members, picked by hash, have in common. Copies of one
    line are changed in different places, so that this is close to the line itself.
    """
    picked = members.groupBy("key").agg(*[F.min_by("line.odd", F.xxhash64("id", F.lit(k))).alias(f"odd_{k}") for k in range(3)])
    a, b, c = (F.col(f"odd_{k}") for k in range(3))
    words = range(CLASSES // 64)
    usual = [a[k].bitwiseAND(b[k]).bitwiseOR(a[k].bitwiseAND(c[k])).bitwiseOR(b[k].bitwiseAND(c[k])) for k in words]
    picked = picked.select("key", F.array(*usual).alias("usual"))
    distance = sum(F.bit_count(F.col("line.odd")[k].bitwiseXOR(F.col("usual")[k])) for k in words)
    nearest = F.min(F.struct(distance.alias("distance"), "id", "component", "line"))
    return members.join(picked, "key").groupBy("key").agg(nearest.alias("middle"))


def near_lines(rows: DataFrame) -> DataFrame:
    """Links ``a, b`` between near-equal rows of symbols that join all that are linked through others.

    ``rows`` has ``id, by_word, symbols, length``, each row once.
    """
    met = meetings(segment_keys(rows))
    stars = met.where("id != centre")
    stars = stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    stars = cut_lineage(stars, "line-stars")
    texts = rows.where(has_bit(bit_table(stars.select("a").union(stars.select("b"))), F.col("id")))
    texts = cut_lineage(texts, "line-symbols")
    links = cut_lineage(near(stars, texts), "line-links")

    # Groups that this leaves in parts are compared with a member in their middle, then the parts with each other.
    found = cut_lineage(components(links), "line-components")
    held = cut_lineage(in_parts(with_components(met.where("members > 2").select("key", "id"), found)), "line-marks")
    marked = texts.join(held.select("id").distinct(), "id", "left_semi")
    marked = marked.select("id", "by_word", F.struct("length", "symbols", odd_symbols(F.col("symbols")).alias("odd")).alias("line"))
    held = cut_lineage(held.join(marked, "id"), "line-apart")
    held = cut_lineage(held.join(middle_members(held), "key"), "line-middles")
    met_middle = held.where((F.col("component") != F.col("middle.component")) & are_near("line", "middle.line", "by_word"))
    links = cut_lineage(links.union(met_middle.select("id", "middle.id").distinct()), "line-links")

    found = cut_lineage(components(links), "line-components")
    held = held.select("key", "id", "by_word", "line", F.col("middle.id").alias("middle"))
    held = cut_lineage(in_parts(with_components(held, found)), "line-parts")
    central = held.where("id = middle").select("key", F.col("component").alias("central"))
    one = held.join(central, "key").where("component != central")
    one = one.select("key", "by_word", F.col("id").alias("a"), F.col("component").alias("part"), F.col("line").alias("line_a"))
    other = held.select(F.col("key").alias("met"), F.col("id").alias("b"), "component", F.col("line").alias("line_b"))
    apart = (F.col("key") == F.col("met")) & (F.col("part") != F.col("component"))
    return links.union(one.join(other, apart & are_near("line_a", "line_b", "by_word")).select("a", "b").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one, as ``doc_id, n_lines, dropped`` (line numbers from 0) per document.

    ``docs`` needs ``doc_id`` (unique) and ``text``. Lines end at ``\\n``; white
    space around them doesn't count. Equal lines form a group, and so do lines
    linked by a few edits: up to ``CHAR_EDITS`` characters between lines of
    ``LEAST_CHARS`` characters or more and fewer than ``MOST_WORDS`` words, and
    between lines of 10, 20, 40 or 80 words or more (the shorter one counts) up to
    1, 2, 3 or 4 words inserted, left out or replaced. Words end at single spaces
    and are compared by hash. Of each group the line with the smallest doc_id and
    number stays. Empty lines never repeat one another. NULL texts count as empty.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)))
    lines = texts.select("doc_id", F.posexplode(trimmed).alias("at", "line")).where("line != ''")
    # As above, exploding the words keeps them from being split anew for each use.
    lines = lines.select("doc_id", "at", "line", F.explode(F.array(F.split("line", " "))).alias("words"))
    # Ids are even; id + 1 stands for the line as a row of words.
    keyed = lines.select(
        F.xxhash64("line").bitwiseAND(F.lit(-2)).alias("id"),
        "doc_id",
        "at",
        F.when((F.size("words") < MOST_WORDS) & (F.char_length("line") >= LEAST_CHARS), F.col("line")).alias("chars"),
        F.when(F.size("words") >= WORD_STEPS[0], coded_words(F.col("words"))).alias("words"),
    )
    keyed = cut_lineage(keyed, "lines")
    by_char = keyed.select("id", F.lit(False).alias("by_word"), F.col("chars").alias("symbols"))
    by_word = keyed.select((F.col("id") + 1).alias("id"), F.lit(True).alias("by_word"), F.col("words").alias("symbols"))
    rows = by_char.union(by_word).where("symbols IS NOT NULL").distinct()
    rows = cut_lineage(rows.withColumn("length", F.char_length("symbols")), "line-rows")
    written, keyed = keyed, cut_lineage(keyed.select("id", "doc_id", "at"), "line-places")
    discard(written)
    links = near_lines(rows).select(*[F.col(c).bitwiseAND(F.lit(-2)).alias(c) for c in ("a", "b")])

    firsts = keyed.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    grouped = firsts.join(components(links), F.col("id") == F.col("node"), "left")
    grouped = grouped.select("id", "first", F.coalesce("component", "id").alias("component"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    verdict = grouped.join(stays, "component").select("id", "stays")
    dropped = (
        keyed.select("id", "doc_id", "at")
        .join(verdict, "id")
        .where(F.struct("doc_id", "at") != F.col("stays"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    )
    counts = texts.select("doc_id", F.size(F.split("text", "\n")).alias("n_lines"))
    return counts.join(dropped, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(dropped, at)), "\n")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of all documents: how many lines each has, and which of them repeat an earlier line."""
    return repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
