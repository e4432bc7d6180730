"""Similarity join of documents on word shingles with PartEnum signatures.

Two sets that are similar enough differ in at most ``k`` shingles, ``k`` being
set by the sizes. The domain of shingle hashes is cut into groups of
partitions, few enough that in one group at most one partition differs. So of
each group's subsets that leave one partition out, the two sets agree on one in
some group, and that subset's content is a signature they share.

Similar sets are then found without listing all pairs of a group. Every
signature's members are compared with the one that shares most signatures,
first by small sketches that bound how much two sets differ, then exactly.
Only where that leaves several components, the members of different ones are
matched once more by their rarest shingles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import wordhash
from ledgerline.llm.components import components
from ledgerline.llm.wordhash import mix, shingle_set, words_of
from ledgerline.session import ship_by_value
from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import table_path

# Set sizes are cut into bands; a band's greatest size is this many times its least.
BAND = 1.5
# Partitions in a group; the signatures leave out one each.
PARTS = 2
# Counters for the rough frequency of shingles.
BUCKETS = 1 << 22
# Signatures are first counted by their lowest 40 bits, which shuffle in half the space.
KEY_MASK = (1 << 40) - 1
SIGNATURE_BITS = 1 << 27
# 64-bit words of the sketch that goes along with each rare shingle.
SKETCH_WORDS = 8


def band_of(size: int) -> tuple[int, int]:
    """Number and greatest size of the band that a set size falls in."""
    band, top = 0, 1
    while size > top:
        band, top = band + 1, int(top * BAND) + 1
    return band, top


def most_different(top: int, percent: int) -> int:
    """How many shingles two similar sets of up to ``top`` shingles can have that the other lacks."""
    return 2 * top * (100 - percent) // (100 + percent)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted shingle set, for its own size band and the next if similar sets reach into it.

    All subsets but ``differ`` hold the same in a similar set. So among the first
    ``differ + 1`` that hold anything, one is shared, and the rest are left out.
    Empty subsets, which many sets share, count only for a set with fewer others.
    """
    size = len(shingles)
    band, top = band_of(size)
    greatest = 100 * size // percent
    bands = [(band, top, min(greatest, top))]
    if greatest > top:
        bands.append((band + 1, int(top * BAND) + 1, greatest))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
    out = []
    for number, most, partner in bands:
        differ = (size + partner) * (100 - percent) // (100 + percent)
        fewest = most_different(most, percent)
        groups = -(-(fewest + fewest // 32 + 2) // PARTS)
        cuts = (np.arange(1, groups * PARTS) * ((1 << 64) / (groups * PARTS))).astype(np.uint64)
        at = np.concatenate(([0], np.searchsorted(shingles, cuts), [size]))
        content = (sums[at[1:]] - sums[at[:-1]]).reshape(groups, PARTS)
        sizes = np.diff(at).astype(np.uint64).reshape(groups, PARTS)
        rest = content.sum(axis=1, keepdims=True) - content
        counts = sizes.sum(axis=1, keepdims=True) - sizes
        place = np.arange(groups * PARTS, dtype=np.uint64).reshape(groups, PARTS) + np.uint64(number << 32)
        found = mix(mix(rest + counts) + place).ravel()
        filled = np.flatnonzero(counts.ravel())
        out.append(found[filled[: differ + 1]] if len(filled) > differ else found)
    return np.concatenate(out)


def sketch(shingles: np.ndarray, buckets: int | None = None) -> bytes:
    """A bit for each hash bucket, set if the bucket has an odd number of shingles.

    Two sets differ in at least as many shingles as their sketches in bits.
    Unless given, there are at least as many buckets (a power of 2) as shingles.
    """
    buckets = buckets or 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).view(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def sketch_distance(one: np.ndarray, other: np.ndarray) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the shorter."""
    while len(one) != len(other):
        one, other = (one, other) if len(one) > len(other) else (other, one)
        half = len(one) // 2
        one = one[:half] ^ one[half:]
    return int(np.bitwise_count(one ^ other).sum())


def shingled(docs: DataFrame, size: int, percent: int | None, shared: list[str] | None = None) -> DataFrame:
    """``doc_id, n_shingles, node`` (a hash of the set), its sketch, and its signatures, or the set itself without ``percent``.

    ``shared`` names the files of ``shared_signatures``: other signatures are then left out.
    """
    ship_by_value(sys.modules[__name__], wordhash)
    kind, name = ("array<long>", "signatures") if percent else ("binary", "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared is None else read_bits(shared)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_set(w, size) for w in words_of([t.encode() for t in batch["text"].to_pylist()])]
                nodes = [int(mix(np.array([mix(s).sum() + np.uint64(len(s))]))[0].astype(np.int64)) for s in sets]
                if percent:
                    found = [signatures(s, percent) if len(s) else s for s in sets]
                    if bits is not None:
                        found = [f[has_bit(bits, f)] for f in found]
                    ends = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
                    last = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                else:
                    last = pa.array([s.tobytes() for s in sets], pa.binary())
                counts = pa.array([len(s) for s in sets], pa.int64())
                sketches = pa.array([sketch(s) for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], counts, pa.array(nodes, pa.int64()), sketches, last],
                    ["doc_id", "n_shingles", "node", "sketch", name],
                )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id long, n_shingles long, node long, sketch binary, {name} {kind}")


def shared_signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A bit for each signature that more than one document has, as ``part, bits``.

    Most signatures are one document's alone; with these bits they needn't be
    shuffled with their documents. Signatures that share a bit only let a few
    more through. The table has ``SIGNATURE_BITS`` bits at most.
    """
    key = F.col("signature").bitwiseAND(KEY_MASK)
    signed = shingled(docs, size, percent).select(F.explode("signatures").alias("signature"))
    several = signed.groupBy(key.alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    bit = F.col("key") % SIGNATURE_BITS + 1
    return several.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )


def read_bits(files: list[str]) -> np.ndarray:
    """The bits of ``shared_signatures``, eight to a byte."""
    out = np.zeros((SIGNATURE_BITS >> 15, 1 << 12), np.uint8)
    for uri in files:
        fs, path = pafs.FileSystem.from_uri(uri)
        table = pads.dataset(path, filesystem=fs, format="parquet").to_table()
        for part, bits in zip(table["part"].to_pylist(), table["bits"].to_pylist()):
            out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def has_bit(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
    at = (found & np.uint64(KEY_MASK)) % np.uint64(SIGNATURE_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs that may be similar enough by their sizes and sketches (``node, n_shingles, sketch``)."""

    @F.arrow_udf("int")
    def distance(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = zip(one, other)
        views = ((np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) for x, y in pairs)
        return pa.array([sketch_distance(x, y) for x, y in views], pa.int32())

    first = sketches.select(F.col("node").alias("a"), F.col("sketch").alias("_a"), F.col("n_shingles").alias("_na"))
    second = sketches.select(F.col("node").alias("b"), F.col("sketch").alias("_b"), F.col("n_shingles").alias("_nb"))
    sized = F.least("_na", "_nb") * 100 >= F.greatest("_na", "_nb") * percent
    both = pairs.join(first, "a").join(second, "b").where(sized)
    apart = both.select("a", "b", (F.col("_na") + F.col("_nb")).alias("_n"), distance("_a", "_b").alias("_d"))
    return apart.where(F.col("_d") * (100 + percent) <= F.col("_n") * (100 - percent)).select("a", "b")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose shingle sets are similar enough, from the sets themselves."""

    @F.arrow_udf("int")
    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        counts = []
        for x, y in zip(one, other):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            counts.append(int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()))
        return pa.array(counts, pa.int32())

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"), F.col("n_shingles").alias("_na"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"), F.col("n_shingles").alias("_nb"))
    both = pairs.join(first, "a").join(second, "b")
    counted = both.select("a", "b", (F.col("_na") + F.col("_nb")).alias("_n"), shared("_a", "_b").alias("_i"))
    return counted.where(100 * F.col("_i") >= percent * (F.col("_n") - F.col("_i"))).select("a", "b")


def tally(sets: DataFrame) -> DataFrame:
    """``bucket, n``: about how often shingles occur, by hash bucket; those that a task sees once are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data = b"".join(batch["shingles"].to_pylist())
            np.add.at(counts, np.frombuffer(data, np.uint64) % np.uint64(BUCKETS), 1)
        seen = np.flatnonzero(counts > 1)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    return sets.select("shingles").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def rare_matches(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different ``component`` that share a shingle among the first of both.

    Similar sets always do, whatever order all shingles are in: a common one is
    among each set's first ``n - ceil(n * percent / 100) + 1``. In order of
    their rough frequency the first ones are rare, so few sets meet. The places
    of the common shingle bound what the rest can share, and a sketch of each set
    bounds how much the two differ, so few pairs that aren't similar leave the join.
    """
    words = [f"w{k}" for k in range(SKETCH_WORDS)]
    files = cut_lineage(tally(sets), "shingle-counts").inputFiles()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(BUCKETS, np.int64)
        for uri in files:
            fs, path = pafs.FileSystem.from_uri(uri)
            table = pads.dataset(path, filesystem=fs, format="parquet").to_table()
            often[table["bucket"].to_numpy()] = table["n"].to_numpy()
        for batch in batches:
            firsts, sketches = [], []
            for raw in batch["shingles"].to_pylist():
                values = np.frombuffer(raw, np.uint64)
                sketches.append(np.frombuffer(sketch(values, 64 * SKETCH_WORDS), np.int64))
                order = np.argsort(often[values % np.uint64(BUCKETS)], kind="stable")
                firsts.append(values[order[: len(values) + (-len(values) * percent) // 100 + 1]].view(np.int64))
            sizes = [len(f) for f in firsts]
            row = pa.array(np.repeat(np.arange(len(firsts)), sizes))
            kept = [batch[c].take(row) for c in ("node", "n_shingles", "component")]
            kept += [pa.array(w).take(row) for w in np.stack(sketches, axis=1)]
            at = np.concatenate([np.arange(n) for n in sizes])
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(at), pa.array(np.concatenate(firsts))],
                ["node", "n", "component", *words, "at", "shingle"],
            )

    first = sets.select("node", "n_shingles", "component", "shingles").mapInArrow(
        run, f"node long, n long, component long, {' long, '.join(words)} long, at long, shingle long"
    )
    first = cut_lineage(first, "rare-shingles")
    mixed = first.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    keyed = first.join(mixed.select("shingle"), "shingle")
    carried = ["node", "n", "at", "component", *words]
    x = keyed.select("shingle", *[F.col(c).alias(f"x_{c}") for c in carried])
    y = keyed.select(F.col("shingle").alias("other"), *[F.col(c).alias(f"y_{c}") for c in carried])
    reach = F.least(F.col("x_n") - F.col("x_at"), F.col("y_n") - F.col("y_at")) + F.least("x_at", "y_at")
    fits = reach * (100 + percent) >= (F.col("x_n") + F.col("y_n")) * percent
    apart = sum(F.bit_count(F.col(f"x_{w}").bitwiseXOR(F.col(f"y_{w}"))) for w in words)
    near = apart * (100 + percent) <= (F.col("x_n") + F.col("y_n")) * (100 - percent)
    others = F.col("x_component") < F.col("y_component")
    met = x.join(y, (F.col("shingle") == F.col("other")) & others & fits & near)
    return met.select(F.col("x_node").alias("a"), F.col("y_node").alias("b")).distinct()


def link_similar(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; NULL counts as empty. Words
    are runs of non-space characters with A-Z lower-cased; fewer words than
    ``size`` make one shingle, and documents without words are linked with
    nothing. Shingles are compared by a 64-bit hash. Returns one row per
    document: ``doc_id, n_shingles, component_id`` (the smallest doc_id that
    links lead to, itself included) and ``set_copies``, the documents with the
    same set.
    """
    shared = cut_lineage(shared_signatures(docs, size, percent), "shared-signatures").inputFiles()
    table = cut_lineage(shingled(docs, size, percent, shared), "signatures")
    filled = table.where("n_shingles > 0")
    signed = filled.select("node", F.explode("signatures").alias("signature"))
    met = signed.groupBy("signature").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    members = cut_lineage(signed.join(met.select("signature"), "signature").distinct(), "members")

    groups = members.groupBy("signature").agg(F.count("*").alias("members"))
    rank = members.join(groups, "signature").groupBy("node").agg(F.sum("members").alias("rank"))
    centres = members.join(rank, "node").groupBy("signature").agg(
        F.max(F.struct("rank", "node"))["node"].alias("centre"), F.count("*").alias("members")
    )
    around = cut_lineage(members.join(centres, "signature"), "around")
    pairs = around.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()

    nodes = filled.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("set_copies"),
        F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("sketch").alias("sketch"),
    )
    nodes = cut_lineage(nodes, "nodes")
    pairs = cut_lineage(close(pairs, nodes, percent), "close-pairs")

    def sets_of(wanted: DataFrame) -> DataFrame:
        owners = wanted.distinct().join(nodes, "node").select("doc_id")
        return cut_lineage(shingled(docs.select("doc_id", "text").join(owners, "doc_id"), size, None), "shingle-sets")

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    links = cut_lineage(similar(pairs, sets_of(ends), percent), "similar")

    # Signatures with members in several components, other than pairs, which are settled.
    found = components(links)
    labelled = around.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.where("members > 2").groupBy("signature").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi")
    ).where("lo < hi")
    still = cut_lineage(labelled.join(split.select("signature"), "signature").select("node", "component").distinct(), "open")
    sets = sets_of(still.select("node"))
    more = similar(close(rare_matches(sets.join(still, "node"), percent), nodes, percent), sets, percent)
    linked = components(links.union(more))

    placed = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(least, "component").select("node", "component_id", "set_copies")
    return (
        table.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(named, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("set_copies", F.lit(1)).alias("set_copies"),
        )
    )


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose sets of three-word shingles are at least 90% alike."""
    return link_similar(spark.read.parquet(table_path(data_dir, "documents")), size=3, percent=90)
