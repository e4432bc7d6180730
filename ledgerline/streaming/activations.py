"""App activation counts kept current from the event log read as a stream.

The log folder is read as a file stream with the declared schema. Redelivered
events are dropped by ``log_id`` within a 31-day event-time watermark, so
the deduplication state stays bounded; counts are kept per UTC+8 day window,
category, channel and app, and each micro-batch emits the counts it changed.
The emitted rows are merged into a versioned result table keyed by the
group, newest count winning. Progress, deduplication state and counts live
under the session's checkpoint folder, so a restarted query neither loses
nor double-counts events.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefn import local_day
from ledgerline.plans.acquisition import app_category
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingParams
from ledgerline.sources.schemas import TRACKING_LOG
from ledgerline.sources.sinks import checkpoint_root, output_path
from ledgerline.sources.tables import table_path
from ledgerline.sources.versions import committed_version, read_version, write_version

# Events count up to 30 days after their day, so up to 31 days after the start of it.
LATE_TOLERANCE = "31 days"
KEYS = ["day", "category", "channel", "app"]
COUNTS = "day date, category string, channel string, app int, active_num bigint"


def activation_stream(spark: SparkSession, log_path: str, p: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Streaming counts of qualifying app activations per local day, category, channel and app."""
    events = (
        spark.readStream.schema(TRACKING_LOG)
        .option("recursiveFileLookup", "true")
        .parquet(log_path)
    )
    sdk = F.col("sdk_type")
    app = F.when(sdk.isin(*p.app1_codes), F.lit(1)).when(sdk.isin(*p.app2_codes), F.lit(2))
    rows = (
        events.where(
            (F.col("event_type") == "app_activation")
            & F.col("channel").isNotNull()
            & F.col("time_first_access").isNotNull()
            & app.isNotNull()
        )
        .select("log_id", "channel", app.alias("app"), F.timestamp_millis("time_created").alias("event_time"))
        .withWatermark("event_time", LATE_TOLERANCE)
        .dropDuplicatesWithinWatermark(["log_id"])
    )
    # Day windows start at local midnight: 16:00 UTC of the previous day for UTC+8.
    offset = f"{24 - p.offset_hours} hours" if p.offset_hours else "0 hours"
    counted = rows.groupBy(
        F.window("event_time", "1 day", "1 day", offset).alias("w"),
        app_category(p).alias("category"),
        "channel",
        "app",
    ).agg(F.sum(F.when(F.col("channel") == p.partner_channel, 0).otherwise(1)).cast("long").alias("active_num"))
    day = local_day(F.unix_millis(F.col("w.start")), p.offset_hours)
    return counted.select(day.alias("day"), "category", "channel", "app", "active_num")


def merge_counts(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Replace the counts of the groups in ``batch`` and keep the rest, as version ``batch_id``.

    A micro-batch replayed after a restart writes the same version again
    from the same previous version, so the result does not change.
    """
    updates = batch.select(*KEYS, "active_num").persist()
    previous = committed_version(spark, root, below=batch_id)
    merged = updates
    if previous is not None:
        prev = read_version(spark, root, previous, COUNTS)
        kept = prev.join(updates.select(*KEYS), [prev[k].eqNullSafe(updates[k]) for k in KEYS], "left_anti")
        merged = kept.unionByName(updates)
    write_version(merged, root, batch_id)
    updates.unpersist()


def run_activation_stream(
    spark: SparkSession, log_path: str, result_root: str, checkpoint: str, p: LendingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Process every log file available now, then return the current counts.

    The counts lie under the id that the query has in its checkpoint: a new
    checkpoint counts the whole log into a new table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_counts(spark, batch, f"{result_root}/{query_id}", batch_id)

    query = (
        activation_stream(spark, log_path, p)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    root = f"{result_root}/{query.id}"
    version = committed_version(spark, root)
    return spark.createDataFrame([], COUNTS) if version is None else read_version(spark, root, version, COUNTS)


def channel_activations_stream(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Counts over the whole event log of ``data_dir``, kept in this source's own result and checkpoint."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return run_activation_stream(
        spark,
        table_path(data_dir, "tracking_log"),
        output_path(spark, f"channel_activations/{key}"),
        f"{checkpoint_root(spark)}/channel_activations/{key}",
        params,
    )
