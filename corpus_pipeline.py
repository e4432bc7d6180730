"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
leaves, with the columns of ``documents`` (``doc_id, text, lang, source,
n_chars``); the last returns token ids. Columns beyond these are dropped.
Documents are told apart by ``doc_id``: the first stage leaves out those with a
NULL one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, jaccard_join, language_model, line_dedup, mixing
from ledgerline.sources.sinks import checkpoint_root
from ledgerline.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds odd."""
    judged = language_model.judge(docs, language_model.trusted_documents(spark, data_dir))
    return docs.select(*COLUMNS).join(judged.where("kept"), "doc_id", "left_semi")


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which nothing is left."""
    found = line_dedup.repeated_lines(docs).where(F.size("dropped") > 0).select("doc_id", "dropped")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        line_dedup.without_lines(F.col("text"), F.col("dropped"))
    )
    left = docs.select(*COLUMNS).join(found, "doc_id", "left").withColumn("text", text)
    return (
        left.where(F.col("dropped").isNull() | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(F.col("dropped").isNull(), F.col("n_chars")).otherwise(F.char_length("text")))
        .select(*COLUMNS)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that shares 80% of its five-word shingles."""
    linked = jaccard_join.link_similar(docs, size=5, percent=80)
    return docs.select(*COLUMNS).join(linked.where("doc_id = component_id"), "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their weights: documents come once, twice or not at all.

    The mix has about as many words as its input. The document at which a
    source's share ends comes whole or not at all, whichever brings the source
    nearer to its target.
    """
    queued = mixing.queue(docs, weights=(5, 2, 1), budget=1.0, max_repeats=2)
    mixed = mixing.stream(queued).where("2 * taken >= size").select("doc_id")
    return docs.select(*COLUMNS).join(mixed, "doc_id")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = docs.select("doc_id", "source", bpe.encode(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("source mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage and read again by the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
