"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest, so that
a new batch meets it in a sort-merge anti-join that moves only the batch.
Digests the index lacks are appended to it.
"""

from __future__ import annotations

import hashlib
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import checkpoint_root, cut_lineage
from ledgerline.sources.tables import table_path


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    Texts without other letters take ``lower``, which has a fast path for them.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class DigestIndex:
    """Digests of all texts admitted so far, each with the id of the row that stays.

    ``path`` is a folder on shared storage; opening it again in another
    session continues the same index. ``buckets`` is fixed when the index is
    made; choose it so that a bucket's digests fit a task (about 50 bytes each).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def admit(self, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch's new texts to the index and decide on each of its rows.

        Texts are equal when identical after lower-casing A-Z; NULL counts as
        empty. Of equal texts in the batch the largest id stays, unless an
        earlier batch brought the text: then that batch's row stays. Returns
        ``doc_id, keep_id, group_size, kept, text_sha256``, one row per batch
        row; ``group_size`` counts equal texts in the batch. Rows that repeat an
        id share its decision, an empty batch gives no rows, and other columns
        of the batch are not read.

        Admitting the same batch again, say after a lost job, changes nothing:
        rows that the index already names as staying are still kept.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        digests = cut_lineage(
            batch.select(
                F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(lower_ascii(text), 256)).alias("digest")
            ),
            "digests",
        )
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        index = self.spark.table(self.name)
        groups.select("digest", "keep_id").hint("merge").join(index, "digest", "left_anti").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        decided = (
            groups.select("digest", "group_size").hint("merge").join(self.spark.table(self.name), "digest")
        )
        return digests.join(decided, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all documents against a new index: which row stays for each text, and how many share it."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, f"{checkpoint_root(spark)}/digest-index-{uuid.uuid4().hex}", buckets)
    return index.admit(documents)
