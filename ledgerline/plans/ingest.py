"""Landing jobs: validated daily order partitions, a current-state order table and the event log.

Each job reads with the declared schema, sends rows it cannot use to a
quarantine table with a reason, and writes its output so that a rerun (or a
restart after a failure) yields the same files:

* the order snapshot replaces exactly one ``dt=`` partition;
* the current-state table is written as a new numbered version per merge;
  a version counts only once its commit record is written, after its rows,
  so a stopped merge leaves the previous state in place and merging the same
  rows again changes nothing;
* the event log replaces only the event days it touches.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.timefn import local_day
from ledgerline.operators.relational import latest_per_key
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingParams
from ledgerline.sources.schemas import LOAN_ORDERS, TRACKING_LOG
from ledgerline.sources.sinks import output_path, overwrite_partition, overwrite_touched_partitions, replace_table
from ledgerline.sources.tables import read_table
from ledgerline.sources.versions import committed_version, read_version, write_version

ORDER_STATUSES = ("R", "C", "P", "F", "X")
ORDER_TERMS = (1, 3, 6, 12, 24)
EVENT_TYPES = ("app_activation", "web_signup", "ab_assignment", "offer")


@dataclass(frozen=True)
class IngestParams:
    lending: LendingParams = DEFAULT_PARAMS
    statuses: tuple = ORDER_STATUSES
    terms: tuple = ORDER_TERMS
    event_types: tuple = EVENT_TYPES


DEFAULT_INGEST = IngestParams()


def _source_key(data_dir: str) -> str:
    """A short stable name for an input folder, so each source keeps its own target tables."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


# ---------------------------------------------------------------- order snapshot


def order_reject_reason(p: IngestParams) -> Column:
    """Why an order row is unusable, or NULL when it is fine (first failing rule wins)."""
    booked = F.col("status").isin(*p.lending.booked_statuses)
    missing = F.col("id").isNull() | F.col("account_id").isNull() | F.col("status").isNull()
    missing = missing | F.col("terms").isNull() | F.col("principal").isNull()
    return (
        F.when(missing, "missing_field")
        .when(~F.col("status").isin(*p.statuses), "unknown_status")
        .when(~F.col("terms").isin(*p.terms), "unknown_terms")
        .when(F.col("principal") <= 0, "non_positive_principal")
        .when(booked & F.col("time_payout").isNull(), "booked_without_payout")
        .when(booked & (F.col("time_payout") < F.col("time_created")), "payout_before_creation")
    )


def validated_orders(spark: SparkSession, data_dir: str, p: IngestParams) -> tuple[DataFrame, DataFrame]:
    """Clean current rows (one per id, newest ``time_updated``) and the rejected rows with reasons."""
    rows = read_table(spark, data_dir, "loan_orders").where(F.col("dt") == p.lending.run_dt)
    tagged = rows.withColumn("reason", order_reject_reason(p))
    rejected = tagged.where(F.col("reason").isNotNull())
    clean = latest_per_key(tagged.where(F.col("reason").isNull()).drop("reason"), ["id"], ["time_updated"])
    return clean, rejected


def loan_order_ingest(
    spark: SparkSession, data_dir: str, params: IngestParams = DEFAULT_INGEST, root: str | None = None
) -> DataFrame:
    """Validate one day's order snapshot and replace that day's clean partition; return it as written."""
    clean, rejected = validated_orders(spark, data_dir, params)
    dt = params.lending.run_dt
    table = output_path(spark, "loan_orders_clean", root)
    overwrite_partition(rejected.drop("dt"), output_path(spark, "quarantine/loan_orders", root), "dt", dt)
    overwrite_partition(clean.drop("dt"), table, "dt", dt)
    return spark.read.schema(LOAN_ORDERS).parquet(table).where(F.col("dt") == dt)


# ---------------------------------------------------------------- current-state table


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a current-state order table, or None."""
    v = committed_version(spark, root)
    return None if v is None else read_version(spark, root, v, LOAN_ORDERS)


def merge_newest(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Per id the newest ``time_updated`` of target and updates; exact repeats count once.

    Ties on ``time_updated`` resolve on the remaining columns, so the result
    does not depend on the order or the number of merges.
    """
    rows = updates if target is None else target.unionByName(updates)
    return latest_per_key(rows, ["id"], ["time_updated"])


def upsert_orders(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Merge ``updates`` into the state table at ``root`` as a new version and return the new state."""
    v = committed_version(spark, root)
    merged = merge_newest(read_state(spark, root), updates.select(*LOAN_ORDERS.fieldNames()))
    nxt = 0 if v is None else v + 1
    write_version(merged, root, nxt)
    return read_version(spark, root, nxt, LOAN_ORDERS)


def order_state_upsert(
    spark: SparkSession, data_dir: str, params: IngestParams = DEFAULT_INGEST, root: str | None = None
) -> DataFrame:
    """Merge the run day's order rows into the current-state order table of this source."""
    rows = read_table(spark, data_dir, "loan_orders").where(F.col("dt") == params.lending.run_dt)
    target = output_path(spark, f"order_state/{_source_key(data_dir)}", root)
    return upsert_orders(spark, rows, target)


# ---------------------------------------------------------------- event log


def tracking_log_ingest(
    spark: SparkSession, data_dir: str, params: IngestParams = DEFAULT_INGEST, root: str | None = None
) -> DataFrame:
    """Read the log folder recursively, drop redeliveries, tag late arrivals, write by event day."""
    raw = read_table(spark, data_dir, "tracking_log", recursive=True)
    known = F.col("event_type").isin(*params.event_types)
    # Redeliveries are identical copies, so the type filter may run before the deduplication.
    rejected = raw.where(~known).dropDuplicates(["log_id"])
    replace_table(rejected, output_path(spark, f"quarantine/tracking_log/{_source_key(data_dir)}", root))
    event_day = local_day(F.col("time_created"), params.lending.offset_hours)
    arrival = F.to_date(F.col("dt"), "yyyyMMdd")
    clean = raw.where(known).dropDuplicates(["log_id"]).select(
        *TRACKING_LOG.fieldNames(), event_day.alias("event_day"), (arrival > event_day).alias("late")
    )
    # Rebalancing on the day lets adaptive execution split a hot day over several tasks and merge
    # small days, so each day is written as a few files of sensible size.
    laid_out = clean.hint("rebalance", "event_day")
    table = output_path(spark, f"tracking_log_by_day/{_source_key(data_dir)}", root)
    overwrite_touched_partitions(laid_out, table, ["event_day"])
    schema = T.StructType(
        [*TRACKING_LOG.fields, T.StructField("late", T.BooleanType()), T.StructField("event_day", T.DateType())]
    )
    written = spark.read.schema(schema).parquet(table)
    return written.select(*TRACKING_LOG.fieldNames(), "event_day", "late")
