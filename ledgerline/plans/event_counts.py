"""Daily event counts brought up to date from the log days that arrived since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingParams
from ledgerline.functions.timefn import local_day
from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import log_after
from ledgerline.sources.versions import read_version, write_version

KEYS = ["day", "event_type", "channel"]
STORED = "day date, event_type string, channel string, n bigint"


def count_events(events: DataFrame, p: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Events per local day, type and channel (as stored), each ``log_id`` once."""
    once = events.select("log_id", "time_created", "event_type", "channel").dropDuplicates(["log_id"])
    day = local_day("time_created", p.offset_hours)
    return once.groupBy(day.alias("day"), "event_type", "channel").agg(F.count("*").alias("n"))


def add_arrivals(
    spark: SparkSession, data_dir: str, root: str, since: str, p: LendingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Add the log days after ``since`` to the counts at ``root``; return the groups that changed.

    The counts are a versioned table whose version is the last arrival day
    (``yyyyMMdd``) it covers. The new version starts from that of ``since``, so
    running the same update again writes the same counts.
    """
    arrived = log_after(spark, data_dir, "tracking_log", since)
    before = read_version(spark, root, int(since), STORED).select(*KEYS, F.col("n").alias("n_before"), F.lit(0).alias("n_added"))
    added = count_events(arrived, p).select(*KEYS, F.lit(0).alias("n_before"), F.col("n").alias("n_added"))
    counts = before.union(added).groupBy(*KEYS).agg(F.sum("n_before").alias("n_before"), F.sum("n_added").alias("n_added"))
    counts = cut_lineage(counts.withColumn("n_after", F.col("n_before") + F.col("n_added")), "event-counts")
    last = arrived.agg(F.max("dt")).first()[0]
    if last is not None:
        write_version(counts.select(*KEYS, F.col("n_after").alias("n")), root, int(last))
    return counts.where("n_added > 0")
