"""Secret scan that tells live credentials from copied examples by who owns them.

Patterns find credential-like strings. Each value's hash is then counted over
the whole corpus: a value that many owners have is an example that people copy
from manuals; a value that few have looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import table_path

# Kind, pattern, the group that holds the secret value, and its least length.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value_start:int,value:binary>>"
RANKED = "array<struct<start:int,rank:int,end:int,kind:string>>"


def spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Where a pattern matches: code-point offsets, end exclusive, with the hash of each secret value.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(found.alias("hit"), F.slice(between, 1, F.size(found)).alias("gap"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["hit"])
        value = F.regexp_extract(piece["hit"], pattern, group) if group else piece["hit"]
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            (end - F.char_length(value)).alias("value_start"),
            F.unhex(F.sha2(value, 256)).alias("value"),
        )
        spans = F.when(F.char_length(value) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, empty, add, lambda done: done["spans"])).otherwise(
        F.array().cast(SPAN)
    )


def find_secrets(
    docs: DataFrame, repo_col: str = "doc_id", owner_col: str = "source", example_owners: int = 4
) -> DataFrame:
    """Credential spans of each document, with a verdict on each secret value.

    ``docs`` needs ``doc_id, text`` and the columns that name a text's
    repository and owner; ids are unique. A value that at least
    ``example_owners`` owners have is an ``example``, any other is ``live``.
    NULL texts count as empty, a NULL owner as one owner.

    Returns one row per document: ``doc_id``, ``matches`` (array of ``start,
    rank, end, kind`` and the value's place and SHA-256, in order) and
    ``values`` (array of ``start, end, verdict, owners, repositories``; values
    that two patterns find appear once).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [spans_of(text, k, *pattern) for k, pattern in enumerate(PATTERNS)]
    matched = cut_lineage(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col(repo_col).cast("string").alias("repo"),
            F.col(owner_col).cast("string").alias("owner"),
            F.array_sort(F.concat(*found)).alias("matches"),
        ),
        "secrets",
    )
    values = matched.select("doc_id", "repo", "owner", F.inline("matches")).select(
        "doc_id", "repo", "owner", "value", F.col("value_start").alias("start"), "end"
    )
    owners = (
        values.groupBy("value", "owner", "repo")
        .agg(F.lit(1).alias("_one"))
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    verdict = F.when(F.col("owners") >= example_owners, "example").otherwise("live")
    judged = (
        values.join(owners, "value")
        .groupBy("doc_id")
        .agg(
            F.array_sort(
                F.collect_set(F.struct("start", "end", verdict.alias("verdict"), "owners", "repositories"))
            ).alias("values")
        )
    )
    return matched.select("doc_id", "matches").join(judged, "doc_id", "left")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential-like strings of every document, and which of them look live.

    ``n_assign, n_access, n_hex`` count the pattern matches, ``base_sha256``
    digests their places, and ``spans`` lists them as ``kind:start:end`` together
    with a ``live`` or ``example`` span for each secret value.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(documents)

    def shown(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("matches", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def ranked(s: Column, rank: Column, kind: str) -> Column:
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), s[kind].alias("kind"))

    base = F.transform("matches", lambda s: ranked(s, s["rank"], "kind"))
    verdicts = F.transform("values", lambda s: ranked(s, F.lit(len(PATTERNS)), "verdict"))
    everything = F.array_sort(F.concat(base, F.coalesce(verdicts, F.array().cast(RANKED))))
    return found.select(
        "doc_id",
        *[count(p[0]) for p in PATTERNS],
        F.sha2(shown(base), 256).alias("base_sha256"),
        shown(everything).alias("spans"),
        F.coalesce(F.size(F.filter("values", lambda v: v["verdict"] == "live")), F.lit(0)).alias("n_live"),
    )
