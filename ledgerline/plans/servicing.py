"""Money due on booked loans: what is still to come in, and how overdue principal ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decimals import money, safe_ratio
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams
from ledgerline.sources.schemas import FEE_COLUMNS

# Days overdue at which a loan enters each stage; every instalment is in stage 0.
STAGES = (0, 1, 3, 7, 16, 31, 61, 91)


def booked_orders(inp: LendingInputs) -> DataFrame:
    """``order_id, funding_provider`` of the run day's booked orders."""
    orders = inp.current_orders(["status", "funding_provider"])
    return orders.where(F.col("status").isin(*inp.p.booked_statuses)).select(
        F.col("id").alias("order_id"), "funding_provider"
    )


def receivables(inp: LendingInputs) -> DataFrame:
    """Unpaid principal and fees per due month and funding provider; amounts already overdue have rows of their own."""
    due = inp.day("billing_date")
    fees = sum(F.coalesce(c, F.lit(0)) for c in FEE_COLUMNS)
    unpaid = inp.valid_instalments_where(
        F.col("status") == "I",
        F.date_format(due, "yyyy-MM").alias("due_month"),
        (due < F.lit(inp.p.run_day)).alias("overdue"),
        "principal",
        fees.alias("fees"),
    )
    # One row per order first: instalments already lie by order, and orders are then counted without a distinct.
    per_order = unpaid.groupBy("order_id", "due_month", "overdue").agg(
        F.count("*").alias("n"), F.sum("principal").alias("principal"), F.sum("fees").alias("fees")
    )
    keys = ["due_month", "funding_provider", "overdue"]
    return per_order.join(booked_orders(inp), "order_id").groupBy(*keys).agg(
        F.count("*").alias("n_orders"),
        F.sum("n").alias("n_instalments"),
        money(F.sum("principal")).alias("principal"),
        money(F.sum("fees")).alias("fees"),
    )


def roll_rates(inp: LendingInputs) -> DataFrame:
    """How many instalments, and how much principal, went on from each overdue stage to the next.

    An instalment counts in a stage only if it was due long enough ago to have
    reached the next one by the run day.
    """
    due = inp.day("billing_date")
    reached = F.array_union(F.array(F.lit(0)), F.transform("overdue_log", lambda e: e["overdue_days"]))
    steps = F.array(*[
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(later).alias("next_stage"),
            F.array_contains("reached", later).alias("rolled"),
        )
        for stage, later in zip(STAGES, STAGES[1:])
    ])
    old_enough = F.filter(
        steps,
        lambda s: F.array_contains("reached", s["stage"]) & (F.date_add("due", s["next_stage"]) <= F.lit(inp.p.run_day)),
    )
    rows = inp.valid_instalments_where(
        F.col("extension_times") == 0, due.alias("due"), "principal", reached.alias("reached")
    ).join(booked_orders(inp), "order_id")
    rows = rows.select(
        F.date_format("due", "yyyy-MM").alias("due_month"), "funding_provider", "principal", F.inline(old_enough)
    )
    rolled = F.coalesce("rolled", F.lit(False))
    sums = rows.groupBy("due_month", "funding_provider", "stage", "next_stage").agg(
        F.count("*").alias("n_stage"),
        F.count_if(rolled).alias("n_next"),
        money(F.sum("principal")).alias("principal_stage"),
        money(F.sum(F.when(rolled, F.col("principal")).otherwise(0))).alias("principal_next"),
    )
    return sums.withColumn("roll_rate", safe_ratio("principal_next", "principal_stage", 6))


def receivables_calendar(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Money still to come in from booked loans per due month and funding provider, overdue amounts apart."""
    return receivables(LendingInputs(spark, data_dir, params))


def overdue_roll_rates(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of principal that rolls from each overdue stage to the next, per due month and funding provider."""
    return roll_rates(LendingInputs(spark, data_dir, params))
