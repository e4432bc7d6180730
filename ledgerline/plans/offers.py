"""Which loan terms were on offer when an order was placed, and A/B delinquency by vintage.

An offer batch is every offer event of one account at one instant. For an
order, the relevant batch is the account's latest one at or before the
order's creation (an as-of lookup that keeps every tied row of the batch).
From the batch come the term-availability flags, the term-lock class and
the voluntary-lower-loan label. The vintage report follows booked orders of
an experiment's arms through their instalments' overdue history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decimals import money, round_half_up, safe_ratio
from ledgerline.functions.timefn import local_midnight_ms
from ledgerline.operators.relational import any_flags, asof_latest_time, earliest_per_key
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams
from ledgerline.plans.loan_economics import unpaid_at
from ledgerline.sources.sinks import output_path, replace_table

OFFERS_FROM = date(2020, 1, 1)
OFFERED_TERMS = (1, 3, 6, 12)
MID_TERMS = (3, 6, 12)
HIGH_LIMIT = 8000
EXPERIMENT_PROJECT = 58
EXPERIMENT_AFTER = date(2020, 8, 20)
POPULATION_STATUSES = ("R", "C")


# Order columns the offer reports read; one column set lets both reads share one scan and shuffle.
ORDER_COLUMNS = ["account_id", "status", "time_created", "time_payout", "terms", "principal", "total_credits",
                 "funding_provider"]


def _offered_terms(inp: LendingInputs, since: date = OFFERS_FROM) -> DataFrame:
    """Booked orders since ``since``, one row per distinct term of the account's latest offer batch.

    Rows carry the order columns the offer reports need, so the reports
    read and deduplicate the order snapshot once.
    """
    p = inp.p
    start_ms = local_midnight_ms(since, p.offset_hours)
    orders = inp.current_orders(ORDER_COLUMNS)
    orders = orders.where(F.col("status").isin(*p.booked_statuses) & (F.col("time_created") >= start_ms)).select(
        F.col("id").alias("order_id"), "account_id", F.col("time_created").alias("order_created"),
        "total_credits", "funding_provider", "time_payout", "terms", "principal",
    )
    products = inp.fee_products.select(F.col("id").alias("candidate_id"), F.col("terms").alias("term"))
    # Only distinct offer times and terms are used, so redelivered copies need no deduplication.
    offers = inp.log("offer", ["loan_account_id", "candidate_id", "time_created"], dedupe=False)
    offers = offers.where(F.col("time_created") >= start_ms).join(products, "candidate_id").select(
        F.col("loan_account_id").alias("account_id"), F.col("time_created").alias("offer_time"), "term"
    )
    matched = asof_latest_time(orders, offers, "account_id", "order_created", "offer_time", "offer_time")
    batch = offers.select("account_id", "offer_time", "term").distinct()
    return matched.join(batch, ["account_id", "offer_time"], "left")


def offers_for_orders(inp: LendingInputs, since: date = OFFERS_FROM) -> DataFrame:
    """Per booked order since ``since``: each distinct term of the account's latest offer batch."""
    return _offered_terms(inp, since).select(
        "order_id", "account_id", "order_created", "offer_time", "term", "total_credits", "funding_provider"
    )


def availability(inp: LendingInputs) -> DataFrame:
    """Per booked order paid out from 2020 to the run day: whether terms 1, 3, 6 and 12 were offered."""
    p = inp.p
    offered = _offered_terms(inp).withColumn("payout_day", inp.day("time_payout")).where(
        (F.col("payout_day") >= F.lit(OFFERS_FROM)) & (F.col("payout_day") <= F.lit(p.run_day))
    )
    order_cols = ["order_id", "payout_day", "terms", "principal", "total_credits", "funding_provider"]
    return any_flags(offered, order_cols, "term", OFFERED_TERMS, "offered_")


def lock_class() -> F.Column:
    """Term-lock class of the chosen term given the offered flags."""
    t = F.col("terms")
    flag = {k: F.coalesce(F.col(f"offered_{k}"), F.lit(False)) for k in MID_TERMS}
    n_offered = sum(flag[k].cast("int") for k in MID_TERMS)
    own = F.when(t == 3, flag[3]).when(t == 6, flag[6]).when(t == 12, flag[12]).otherwise(F.lit(False))
    missing = F.when(~flag[3], "No3").when(~flag[6], "No6").when(~flag[12], "No12")
    mid = (
        F.when(~own, F.lit(None))
        .when(n_offered == 1, "Absolute_locked")
        .when(n_offered == 3, "Unlocked")
        .when(n_offered == 2, missing)
    )
    return F.when(t == 1, "Term_1").when(t == 24, "Term_24").when(t.isin(*MID_TERMS), mid)


def lower_loan(threshold: int = HIGH_LIMIT) -> F.Column:
    """Voluntarily_lower_loan or Normal for limits at or above the threshold, else NULL."""
    high = F.col("total_credits") >= threshold
    offered_3 = F.coalesce(F.col("offered_3"), F.lit(False))
    return F.when(high & offered_3, "Voluntarily_lower_loan").when(high, "Normal")


def term_report(inp: LendingInputs) -> DataFrame:
    """One row per booked order with offered terms, term-lock class and lower-loan label."""
    rows = availability(inp)
    return rows.select(
        "order_id", "payout_day", "terms", "principal", "total_credits", "funding_provider",
        *[f"offered_{k}" for k in OFFERED_TERMS],
        lock_class().alias("lock_class"), lower_loan().alias("lower_loan"),
    )


def lock_distribution(report: DataFrame) -> DataFrame:
    """Per payout month and lock class: orders, principal, and the class's share of the month."""
    month = F.date_format("payout_day", "yyyy-MM")
    per = report.groupBy(month.alias("payout_month"), "lock_class").agg(
        F.count(F.lit(1)).alias("n_orders"), money(F.sum("principal")).alias("principal")
    )
    month_total = F.sum("n_orders").over(Window.partitionBy("payout_month"))
    share = round_half_up(F.col("n_orders").cast(T.DecimalType(20, 0)) / month_total, 6)
    return per.select("payout_month", "lock_class", "n_orders", "principal", share.alias("share"))


def first_assignments(inp: LendingInputs, project: int = EXPERIMENT_PROJECT, after: date = EXPERIMENT_AFTER) -> DataFrame:
    """Per user and local day: the earliest A/B assignment of ``project`` (ties: lowest log id)."""
    a = inp.log("ab_assignment", ["user_id", "project_id", "result", "time_created"])
    a = a.where((F.col("project_id") == project) & (inp.day("time_created") > F.lit(after)))
    a = a.select("user_id", inp.day("time_created").alias("a_day"), "time_created", "log_id", "result")
    first = earliest_per_key(a, ["user_id", "a_day"], ["time_created", "log_id"])
    arm = F.when(F.col("result") == "T", "T").otherwise("F")
    return first.select("user_id", "a_day", "log_id", arm.alias("arm"))


def attributed_orders(inp: LendingInputs, orders: DataFrame | None = None) -> DataFrame:
    """Orders created after the cut-off with the user's first assignment of that day (others drop)."""
    if orders is None:
        orders = inp.current_orders(["user_id", "time_created"])
    orders = orders.where(inp.day("time_created") > F.lit(EXPERIMENT_AFTER)).withColumn(
        "a_day", inp.day("time_created")
    )
    return orders.join(first_assignments(inp), ["user_id", "a_day"]).drop("a_day")


def experiment_orders(inp: LendingInputs) -> DataFrame:
    """Booked orders of the experiment's population, each with its arm."""
    p = inp.p
    orders = inp.current_orders(["account_id", "user_id", "status", "time_payout", "time_created",
                                 "product_user_type", "terms", "principal"])
    orders = orders.where(
        F.col("status").isin(*p.booked_statuses) & (inp.day("time_payout") > F.lit(EXPERIMENT_AFTER))
    )
    population = inp.accounts.where(F.col("pop_status").isin(*POPULATION_STATUSES)).select(
        F.col("id").alias("account_id"), "risk_flow_id"
    )
    orders = orders.join(population, "account_id")
    return attributed_orders(inp, orders)


def effect(inp: LendingInputs) -> DataFrame:
    """31-day delinquency of both arms per user type and term, their difference and its 95% confidence interval.

    Orders count once their first instalment has been due for 31 days.
    """
    due_long_ago = F.date_add(inp.day("billing_date"), 31) <= F.lit(inp.p.run_day)
    first_due = (F.col("instalment_no") == 1) & (F.col("extension_times") == 0) & due_long_ago
    late = F.exists("overdue_log", lambda e: e["overdue_days"] == 31)
    firsts = inp.valid_instalments_where(first_due, F.coalesce(late, F.lit(False)).alias("late"))
    firsts = firsts.groupBy("order_id").agg(F.bool_or("late").alias("bad"))
    rows = experiment_orders(inp).join(firsts, F.col("id") == F.col("order_id"))
    arms = {"t": F.col("arm") == "T", "f": F.col("arm") == "F"}
    counts = [F.count_if(is_arm).alias(f"n_{a}") for a, is_arm in arms.items()]
    bad = [F.count_if(is_arm & F.col("bad")).alias(f"bad_{a}") for a, is_arm in arms.items()]
    keys = ["product_user_type", "terms"]
    rates = rows.groupBy(*keys).agg(*counts, *bad).select(
        *keys, "n_t", "bad_t", "n_f", "bad_f", *[F.try_divide(f"bad_{a}", f"n_{a}").alias(f"rate_{a}") for a in arms]
    )
    variance = sum(F.try_divide(F.col(f"rate_{a}") * (1 - F.col(f"rate_{a}")), F.col(f"n_{a}")) for a in arms)
    diff, margin = F.col("rate_t") - F.col("rate_f"), 1.96 * F.sqrt(variance)
    return rates.select("*", diff.alias("diff"), (diff - margin).alias("low"), (diff + margin).alias("high"))


def vintage(inp: LendingInputs) -> DataFrame:
    """A/B delinquency per instalment number, payout month, user type, term, arm and risk flow."""
    orders = experiment_orders(inp).select(
        F.col("id").alias("order_id"),
        F.date_format(inp.day("time_payout"), "yyyy-MM").alias("payout_month"),
        "product_user_type", "terms", "arm", "risk_flow_id",
        F.col("principal").alias("order_principal"),
    )
    inst = inp.valid_instalments_where(
        None, "instalment_no", "principal", "extension_times",
        *[f"overdue_principal_{k}" for k in (1, 3, 7, 16, 31)], unpaid_at(31).alias("_unpaid"),
        F.exists("overdue_log", lambda e: e["overdue_days"] == 31).alias("_overdue_31"),
    ).drop("id")
    rows = orders.join(inst, "order_id")
    not_extended = F.col("extension_times") == 0
    first_due = not_extended & (F.col("instalment_no") == 1)
    keys = ["instalment_no", "payout_month", "product_user_type", "terms", "arm", "risk_flow_id"]
    agg = rows.groupBy(*keys).agg(
        money(F.sum(F.when(not_extended, F.col("principal")).otherwise(0))).alias("principal_due"),
        *[
            money(F.sum(F.when(first_due, F.col(f"overdue_principal_{k}")).otherwise(0))).alias(f"overdue_{k}")
            for k in (1, 3, 7, 16, 31)
        ],
        money(F.sum("order_principal")).alias("order_principal"),
        money(F.sum(F.coalesce("_unpaid", F.lit(0)))).alias("unpaid_31"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_overdue_31")).alias("n_overdue"),
    )
    ratio = F.when(F.col("order_principal") == 0, F.lit(None)).otherwise(
        round_half_up(F.col("unpaid_31") / F.col("order_principal"), 6)
    )
    return agg.select(*keys, "principal_due", *[f"overdue_{k}" for k in (1, 3, 7, 16, 31)], "order_principal",
                      "unpaid_31", ratio.alias("ratio"), "n_rows", "n_overdue")


# Queries over a data folder -------------------------------------------------


def conversion(inp: LendingInputs) -> DataFrame:
    """Offer batches per month and set of terms offered, how many led to a booked order, and the principal lent.

    A batch is all offers that an account got at one time. An order belongs to
    its account's latest batch up to its creation; orders without one don't count.
    """
    p = inp.p
    products = inp.fee_products.select(F.col("id").alias("candidate_id"), F.col("terms").alias("term"))
    # Only the set of terms is used, so redelivered copies need no deduplication.
    offers = inp.log("offer", ["loan_account_id", "candidate_id", "time_created"], dedupe=False)
    offers = offers.where(F.col("loan_account_id").isNotNull()).join(products, "candidate_id")
    terms = F.array_join(F.sort_array(F.collect_set("term")).cast("array<string>"), ",").alias("offered_terms")
    batches = offers.groupBy(F.col("loan_account_id").alias("account_id"), F.col("time_created").alias("offered")).agg(terms)
    orders = inp.current_orders(["account_id", "status", "time_created", "principal"])
    orders = orders.where(F.col("status").isin(*p.booked_statuses)).select("account_id", "time_created", "principal")
    placed = asof_latest_time(orders, batches, "account_id", "time_created", "offered", "offered")
    sold = placed.groupBy("account_id", "offered").agg(F.count("*").alias("orders"), F.sum("principal").alias("principal"))
    month = F.date_format(inp.day("offered"), "yyyy-MM").alias("month")
    return (
        batches.join(sold, ["account_id", "offered"], "left")
        .groupBy(month, "offered_terms")
        .agg(
            F.count("*").alias("batches"),
            F.count("orders").alias("converted"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            money(F.coalesce(F.sum("principal"), F.lit(0))).alias("principal"),
        )
        .withColumn("conversion", safe_ratio("converted", "batches", 4))
    )


def offers_at_order(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per booked order since 2020: each term of the account's latest offer batch at order time."""
    return offers_for_orders(LendingInputs(spark, data_dir, params))


def term_availability(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per booked order paid out since 2020: whether terms 1, 3, 6 and 12 were offered."""
    rows = availability(LendingInputs(spark, data_dir, params))
    return rows.select("order_id", "payout_day", "terms", "principal", *[f"offered_{k}" for k in OFFERED_TERMS])


def term_lock_class(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per booked order: its term-lock class."""
    rows = availability(LendingInputs(spark, data_dir, params))
    return rows.select("order_id", "terms", lock_class().alias("lock_class"))


def voluntary_lower_loan(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per booked order: its voluntary-lower-loan label."""
    rows = availability(LendingInputs(spark, data_dir, params))
    return rows.select("order_id", "total_credits", lower_loan().alias("lower_loan"))


def order_term_report(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, table_path: str | None = None
) -> DataFrame:
    """Replace the order-term report table and return it as written."""
    path = table_path or output_path(spark, "order_term_report")
    return replace_table(term_report(LendingInputs(spark, data_dir, params)), path)


def term_lock_distribution(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Booked orders and principal per payout month and term-lock class, with the class's share."""
    return lock_distribution(term_report(LendingInputs(spark, data_dir, params)))


def experiment_attribution(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per order: the user's first A/B assignment of the project on the order's creation day."""
    rows = attributed_orders(LendingInputs(spark, data_dir, params))
    return rows.select(F.col("id").alias("order_id"), "user_id", "log_id", "arm")


def vintage_delinquency(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, table_path: str | None = None
) -> DataFrame:
    """Replace the vintage delinquency table and return it as written."""
    path = table_path or output_path(spark, "vintage_delinquency")
    return replace_table(vintage(LendingInputs(spark, data_dir, params)), path)


def experiment_effect(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Whether the experiment's arms differ in 31-day delinquency, per user type and term."""
    return effect(LendingInputs(spark, data_dir, params))


def offer_conversion(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Which loan offers sell, per month and set of terms offered."""
    return conversion(LendingInputs(spark, data_dir, params))
