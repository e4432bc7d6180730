"""Quality rules as a short-circuit cascade.

Every rule is timed and counted on a sample of the documents. The rule that
rejects most per second of work comes first, so that most bad documents never
meet the expensive rules. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.mixing import WORD
from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import table_path

NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def with_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of each text; NULL counts as empty.

    Adds ``n_words, word_chars, n_symbols, n_lines, n_dup_lines`` and
    ``n_repeat_words``, the words inside three-word windows that the text has
    more than once. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    lines = F.filter(F.split(F.col("text"), "\n"), lambda line: line.rlike(NOT_SPACE))
    windows = F.when(
        F.size("_words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    )
    counted = words.select(
        "doc_id",
        "text",
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        lines.alias("_lines"),
        windows.alias("_windows"),
    )
    # Only texts that repeat a window need its places: sorted by hash, equal windows are neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    placed = counted.select(
        "doc_id",
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(repeats, placed).alias("_placed"),
    )
    twice = F.filter(
        "_placed",
        lambda p, i: (p["w"] == F.get("_placed", i - 1)["w"]) | (p["w"] == F.get("_placed", i + 1)["w"]),
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2))))
    return placed.select(
        "doc_id",
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def default_rules() -> dict[str, Column]:
    """What makes a text unfit, over its text and measures; a NULL outcome does not reject."""
    capitals = F.char_length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    ends = F.regexp_count("text", F.lit(r"[!?]{2}"))
    return {
        "symbols": 5 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": (F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
        "capitals": 2 * capitals > F.col("word_chars"),
        "shouting": 5 * ends > F.col("n_words"),
    }


def cascade_order(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second of work, on the table's first ``sample_rows`` rows.

    The sample decides only the order in which rules are tried.
    """
    sample = cut_lineage(with_measures(docs.limit(sample_rows)), "rule-sample")
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-worth[name], name))


def apply_rules(measured: DataFrame, rules: Mapping[str, Column], order: list[str], first: Column) -> DataFrame:
    """Add ``kept``: false where ``first`` or any rule rejects; later rules are not tried after a rejection."""
    rejects = reduce(lambda done, name: done | F.coalesce(rules[name], F.lit(False)), order, first)
    return measured.withColumn("kept", ~rejects)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules.

    ``base_failed`` marks texts under 50 words and those of which over half the
    words lie in repeated three-word windows; the other rules see the rest.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    measured = with_measures(documents)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = default_rules()
    order = cascade_order(documents, rules)
    return apply_rules(measured.withColumn("base_failed", base_failed), rules, order, F.col("base_failed")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
