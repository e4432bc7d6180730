"""The overdue mart: principal due, and seven days overdue, per registration cohort and day.

The channel ROI report joins the mart's partition of its run day. Cohorts are
those of the registration attribution; every loan of their accounts counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decimals import money
from ledgerline.plans import acquisition as acq
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams
from ledgerline.sources.schemas import OVERDUE_SNAPSHOTS
from ledgerline.sources.sinks import output_path, overwrite_partition

# An instalment counts once it was billed this many days before the run day.
DAYS_DUE = 7
MEASURES = ("registered_num", "bill7_principal", "overdue7_principal")


def overdue_cohorts(inp: LendingInputs) -> DataFrame:
    """The run day's mart from the loans themselves; a cohort without due instalments has zeros."""
    p = inp.p
    due = inp.valid_instalments_where(
        inp.day("billing_date") <= F.date_sub(F.lit(p.run_day), DAYS_DUE), "principal", "overdue_principal_7"
    )
    per_order = due.groupBy("order_id").agg(
        F.sum("principal").alias("_due"), F.sum("overdue_principal_7").alias("_overdue")
    )
    booked = inp.current_orders(["account_id", "status"]).where(F.col("status").isin(*p.booked_statuses))
    per_account = (
        booked.select("account_id", F.col("id").alias("order_id"))
        .join(per_order, "order_id")
        .groupBy("account_id")
        .agg(F.sum("_due").alias("_due"), F.sum("_overdue").alias("_overdue"))
    )
    accounts = acq.registrations(inp).where(F.col("business_type").isNotNull())
    return (
        accounts.select("account_id", *acq.COHORT_KEYS)
        .join(per_account, "account_id", "left")
        .groupBy(*acq.COHORT_KEYS)
        .agg(
            F.count("*").alias("registered_num"),
            money(F.coalesce(F.sum("_due"), F.lit(0))).alias("bill7_principal"),
            money(F.coalesce(F.sum("_overdue"), F.lit(0))).alias("overdue7_principal"),
        )
        .select("reg_day", "category", F.col("channel_label").alias("channel_name"),
                F.col("business_type").alias("app_id"), *MEASURES)
    )


def snapshot_of_cohorts(inp: LendingInputs) -> DataFrame:
    """The mart's run-day partition per cohort, its rows of one cohort added up."""
    mart = inp.table("overdue_snapshots").where(F.col("dt") == inp.p.run_dt)
    renamed = mart.withColumnsRenamed({"channel_name": "channel_label", "app_id": "business_type"})
    registered, *amounts = MEASURES
    return renamed.groupBy(*acq.COHORT_KEYS).agg(
        F.sum(registered).alias("snapshot_registered"), *[money(F.sum(c)).alias(c) for c in amounts]
    )


def overdue_mart_refresh(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, root: str | None = None
) -> DataFrame:
    """Write the run day's partition of the mart, leave its other days alone, and return the partition."""
    inp = LendingInputs(spark, data_dir, params)
    path = overwrite_partition(overdue_cohorts(inp), output_path(spark, "overdue_mart", root), "dt", params.run_dt)
    columns = [f for f in OVERDUE_SNAPSHOTS.fieldNames() if f not in ("snapshot_id", "dt")]
    written = spark.read.schema(OVERDUE_SNAPSHOTS).parquet(path)
    return written.select(*columns, F.lit(params.run_dt).alias("dt"))
