"""Acquisition reports: channel attribution, activations, spend and the cohort funnel.

An app activation or a web sign-up is attributed to a second-level channel
and a first-level category; loan accounts inherit the channel of their web
campaign or their own app channel. Cohorts are (registration day, category,
channel, business type) and the funnel counts what each cohort did within
fixed day horizons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decimals import money, round_half_up
from ledgerline.functions.jsontext import is_one_json_value
from ledgerline.functions.timefn import within_days
from ledgerline.operators.relational import full_join_coalesced, latest_per_key
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams
from ledgerline.sources.sinks import output_path, overwrite_partition, replace_table

COHORT_KEYS = ["reg_day", "category", "channel_label", "business_type"]


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def app_category(p: LendingParams) -> F.Column:
    """First-level category of an app channel."""
    ch = F.col("channel")
    up = F.upper(ch)
    ios = up.contains(p.ios_pattern) | (ch == p.ios_channel)
    sem = _any([up.startswith(x) for x in p.sem_upper_prefixes]) | ch.startswith(p.sem_exact_prefix)
    return F.when(ios, "IOS").when(sem, "SEM_ANDROID").otherwise("ANDROID")


def web_category(p: LendingParams) -> F.Column:
    """First-level category of a web campaign (its ``stat`` and ``ads_type``)."""
    stat = F.col("stat")
    sem = _any([stat.startswith(x) for x in p.web_sem_prefixes])
    return F.when(sem, "SEM_H5").when(F.col("ads_type") == p.feed_ads_type, "信息流").otherwise("H5")


def classified_app_activations(
    inp: LendingInputs, recursive: bool = False, run_day_cut: bool = True, dedupe: bool = True
) -> DataFrame:
    """App activations with a channel and a first access, classified; up to the run day unless ``run_day_cut`` is off."""
    p = inp.p
    acts = inp.log(
        "app_activation", ["ad_id", "channel", "sdk_type", "time_created", "time_first_access"], recursive, dedupe
    )
    keep = F.col("channel").isNotNull() & F.col("time_first_access").isNotNull() & inp.known_sdk()
    if run_day_cut:
        keep = keep & (inp.day("time_created") <= F.lit(p.run_day))
    acts = acts.where(keep)
    return acts.select(
        "log_id",
        inp.day("time_created").alias("day"),
        "ad_id",
        "channel",
        app_category(p).alias("category"),
        inp.app_of().alias("app"),
    )


def latest_web_signups(inp: LendingInputs, recursive: bool = False) -> DataFrame:
    """Per phone number, the latest eligible web sign-up with its campaign's channel and category."""
    p = inp.p
    # Identical redelivered copies collapse in the newest-per-phone step, so no separate deduplication.
    web = inp.log("web_signup", ["mobile", "sdk_type", "act_id", "time_updated"], recursive, dedupe=False)
    web = web.where((inp.day("time_updated") <= F.lit(p.run_day)) & inp.known_sdk())
    latest = latest_per_key(web, ["mobile"], ["time_updated", "log_id"])
    joined = latest.join(inp.campaigns, latest["act_id"] == inp.campaigns["id"], "left")
    return joined.select(
        "mobile",
        "log_id",
        inp.day("time_updated").alias("day"),
        "act_id",
        F.col("stat").alias("channel"),
        web_category(p).alias("category"),
        inp.app_of().alias("app"),
    )


def channel_categories(inp: LendingInputs) -> DataFrame:
    """One first-level category per channel seen in app activations or web sign-ups.

    Both kinds of event come from one scan of the log and one aggregation:
    app activations group by their (channel, category) pair, web sign-ups by
    phone number keeping the newest one. Redelivered copies cannot change
    either result, so the log is not deduplicated first.
    """
    p = inp.p
    cols = ["event_type", "channel", "sdk_type", "time_created", "time_first_access", "mobile", "act_id", "time_updated"]
    log = inp.table("tracking_log").where(F.col("event_type").isin("app_activation", "web_signup")).select(
        "log_id", *cols
    )
    is_app = F.col("event_type") == "app_activation"
    app_ok = (
        F.col("channel").isNotNull()
        & F.col("time_first_access").isNotNull()
        & (inp.day("time_created") <= F.lit(p.run_day))
    )
    web_ok = inp.day("time_updated") <= F.lit(p.run_day)
    rows = log.where(inp.known_sdk() & F.when(is_app, app_ok).otherwise(web_ok))
    grouped = rows.groupBy(
        is_app.alias("_app"),
        F.when(is_app, F.col("channel")).alias("_channel"),
        F.when(is_app, app_category(p)).alias("_category"),
        F.when(~is_app, F.col("mobile")).alias("_mobile"),
    ).agg(F.max(F.when(~is_app, F.struct("time_updated", "log_id", "act_id"))).alias("_latest"))
    # One linear plan (no branch to prune differently): web rows look up their campaign, app rows match none.
    joined = grouped.join(inp.campaigns, F.col("_latest.act_id") == inp.campaigns["id"], "left")
    seen = joined.select(
        F.when(F.col("_app"), F.col("_channel")).otherwise(F.col("stat")).alias("channel"),
        F.when(F.col("_app"), F.col("_category")).otherwise(web_category(p)).alias("category"),
    ).where(F.col("channel").isNotNull())
    least = seen.groupBy("channel").agg(F.min("category").alias("category"))
    ch = F.col("channel")
    category = (
        F.when(ch == p.partner_channel, "THIRD_PARTY")
        .when(ch == p.forced_android_channel, "ANDROID")
        .otherwise(F.col("category"))
    )
    return least.select("channel", category.alias("category"))


def registrations(inp: LendingInputs, extra_cols: tuple = ()) -> DataFrame:
    """Loan accounts registered up to the run day with channel, business type and category."""
    p = inp.p
    acc = inp.accounts.where(inp.day("time_created") <= F.lit(p.run_day))
    acc = acc.select("id", "app_id", "act_id", "channel_name", "time_created", *extra_cols)
    camp = inp.campaigns.select(F.col("id").alias("_camp_id"), F.col("stat").alias("_stat"))
    acc = acc.join(camp, acc["act_id"] == camp["_camp_id"], "left")
    channel = F.when(F.col("act_id").isNotNull(), F.col("_stat")).otherwise(F.col("channel_name"))
    acc = acc.select(
        F.col("id").alias("account_id"),
        inp.day("time_created").alias("reg_day"),
        channel.alias("channel"),
        F.when(F.col("app_id").isin(1, 2), F.col("app_id")).alias("business_type"),
        *extra_cols,
    )
    # Written first, the small map has a known size, and accounts needn't be shuffled by their few channels.
    cats = inp.keep(channel_categories(inp)).withColumnRenamed("channel", "_map_channel")
    acc = acc.join(cats, acc["channel"] == cats["_map_channel"], "left")
    return acc.select(
        "account_id",
        "reg_day",
        "channel",
        F.coalesce(F.col("channel"), F.lit(p.unknown_label)).alias("channel_label"),
        "business_type",
        F.coalesce(F.col("category"), F.lit(p.unknown_label)).alias("category"),
        *extra_cols,
    )


FUNNEL_ACCOUNT_COLUMNS = ("time_applied", "credits_status", "time_accepted", "first_limit")


def funnel(inp: LendingInputs, regs: DataFrame | None = None) -> DataFrame:
    """Cohort funnel: registered, applied, approved, borrowed and principal within day horizons.

    ``regs`` may pass registrations already carrying ``FUNNEL_ACCOUNT_COLUMNS``.
    """
    p = inp.p
    acc = regs if regs is not None else registrations(inp, ("time_applied", "credits_status", "time_accepted"))
    applied_day = inp.day("time_applied")
    accepted_day = inp.day("time_accepted")
    approved = F.col("credits_status") == "A"
    acc = acc.select(
        "account_id",
        *COHORT_KEYS,
        F.col("time_applied").isNotNull().cast("int").alias("a_applied"),
        *[
            F.coalesce(within_days(applied_day, "reg_day", n), F.lit(False)).cast("int").alias(f"a_applied_{n}")
            for n in p.funnel_applied_horizons
        ],
        F.coalesce(approved, F.lit(False)).cast("int").alias("a_approved"),
        *[
            F.coalesce(approved & within_days(accepted_day, "reg_day", n), F.lit(False)).cast("int").alias(
                f"a_approved_{n}"
            )
            for n in p.funnel_horizons
        ],
    )
    loans = inp.first_loans(["account_id", "principal", "time_payout"]).select(
        F.col("account_id").alias("_loan_account"),
        F.col("id").alias("_loan_id"),
        F.coalesce(F.col("principal"), F.lit(0).cast(T.DecimalType(18, 2))).alias("_principal"),
        inp.day("time_payout").alias("_pay_day"),
    )
    joined = acc.join(loans, acc["account_id"] == loans["_loan_account"], "left")
    account_keys = [c for c in acc.columns]
    in_h = {n: F.coalesce(within_days("_pay_day", "reg_day", n), F.lit(False)) for n in p.funnel_horizons}
    per_account = joined.groupBy(*account_keys).agg(
        F.max(F.col("_loan_id").isNotNull().cast("int")).alias("a_borrowed"),
        *[F.max(in_h[n].cast("int")).alias(f"a_borrowed_{n}") for n in p.funnel_horizons],
        F.coalesce(F.sum("_principal"), F.lit(0)).alias("a_principal"),
        *[
            F.coalesce(F.sum(F.when(in_h[n], F.col("_principal"))), F.lit(0)).alias(f"a_principal_{n}")
            for n in p.funnel_horizons
        ],
    )
    counts = ["applied", *[f"applied_{n}" for n in p.funnel_applied_horizons]]
    counts += ["approved", *[f"approved_{n}" for n in p.funnel_horizons]]
    counts += ["borrowed", *[f"borrowed_{n}" for n in p.funnel_horizons]]
    sums = ["principal", *[f"principal_{n}" for n in p.funnel_horizons]]
    return per_account.groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("registered"),
        *[F.sum(f"a_{c}").cast("long").alias(c) for c in counts],
        *[money(F.sum(f"a_{c}")).alias(c) for c in sums],
    )


def approvals_qualified(inp: LendingInputs, regs: DataFrame | None = None) -> DataFrame:
    """Per cohort: approvals with a known first limit that is not a small default limit."""
    p = inp.p
    acc = regs if regs is not None else registrations(inp, ("credits_status", "first_limit", "time_accepted"))
    limit = F.col("first_limit")
    qualified = (
        (F.col("credits_status") == "A")
        & limit.isNotNull()
        & ~limit.isin(*[F.lit(v).cast(T.DecimalType(18, 2)) for v in p.excluded_limits])
    )
    qualified = F.coalesce(qualified, F.lit(False))
    accepted_day = inp.day("time_accepted")
    return acc.groupBy(*COHORT_KEYS).agg(
        F.count_if(qualified).alias("qualified"),
        *[
            F.count_if(qualified & F.coalesce(within_days(accepted_day, "reg_day", n), F.lit(False))).alias(
                f"qualified_{n}"
            )
            for n in p.funnel_horizons
        ],
    )


def funnel_day_totals(funnel_rows: DataFrame) -> DataFrame:
    """The day's total applications and approvals repeated on each cohort row of the day."""
    w = Window.partitionBy("reg_day")
    return funnel_rows.select(
        *COHORT_KEYS,
        F.sum("applied").over(w).cast("long").alias("day_applied"),
        F.sum("approved").over(w).cast("long").alias("day_approved"),
    )


def activation_counts(inp: LendingInputs, recursive: bool = True) -> DataFrame:
    """Daily activations per category, channel and app from app activations and web sign-ups.

    Rows are counted, not distinct devices or phones; the partner channel
    and rows without a channel keep their group but count 0.
    """
    p = inp.p
    app = classified_app_activations(inp, recursive).select("day", "category", "channel", "app")
    web = latest_web_signups(inp, recursive).select("day", "category", "channel", "app")
    rows = app.unionByName(web)
    counted = F.when(F.col("channel").isNull() | (F.col("channel") == p.partner_channel), 0).otherwise(1)
    return rows.groupBy("day", "category", "channel", "app").agg(F.sum(counted).cast("long").alias("active_num"))


def parsed_spend(inp: LendingInputs) -> DataFrame:
    """Spend entries with ``cost`` read from their JSON ``info`` (NULL when unusable)."""
    spend = inp.table("channel_spend")
    cost_text = F.when(is_one_json_value(F.col("info")), F.get_json_object("info", "$.cost"))
    cost = cost_text.try_cast("decimal(38, 10)")
    return spend.select("entry_id", "spend_time", "channel_id", "app_id", "info", cost_text.alias("cost_text"),
                        cost.alias("cost"))


def spend_quarantine(inp: LendingInputs) -> DataFrame:
    """Spend entries whose ``info`` does not parse or carries no usable ``cost``."""
    return parsed_spend(inp).where(F.col("cost").isNull()).select(
        "entry_id", "spend_time", "channel_id", "app_id", "info", F.lit("unusable_cost").alias("reason")
    )


def daily_spend(inp: LendingInputs) -> DataFrame:
    """Spend per local day, resolved channel and app, summed exactly."""
    p = inp.p
    spend = parsed_spend(inp).where(F.col("cost").isNotNull() & ~F.col("channel_id").isin(*p.dropped_spend_ids))
    camp = inp.campaigns.select(F.col("id").cast("string").alias("_camp_key"), F.col("stat").alias("_stat"))
    spend = spend.join(camp, spend["channel_id"] == camp["_camp_key"], "left")
    channel = (
        F.when(F.col("channel_id") == p.renamed_spend_id, F.lit(p.partner_channel))
        .when(F.col("_camp_key").isNotNull(), F.col("_stat"))
        .otherwise(F.col("channel_id"))
    )
    rows = spend.select(inp.day("spend_time").alias("day"), channel.alias("channel"), "app_id", "cost")
    return rows.groupBy("day", "channel", "app_id").agg(money(F.sum("cost")).alias("cost"))


def cost_per_activation(inp: LendingInputs) -> DataFrame:
    """Spend beside activations per day, channel and app, and their ratio."""
    spend = daily_spend(inp).withColumnRenamed("app_id", "app")
    acts = activation_counts(inp).groupBy("day", "channel", "app").agg(F.sum("active_num").alias("active_num"))
    joined = full_join_coalesced(spend, acts, ["day", "channel", "app"])
    cost = F.coalesce(F.col("cost"), F.lit(0).cast(T.DecimalType(18, 2)))
    active = F.coalesce(F.col("active_num"), F.lit(0)).cast("long")
    ratio = F.when(active == 0, F.lit(None)).otherwise(round_half_up(cost / active, 4))
    return joined.select("day", "channel", "app", cost.alias("cost"), active.alias("active_num"),
                         ratio.alias("cost_per_activation"))


# Queries over a data folder -------------------------------------------------


def app_channel_classify(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Each qualifying app activation up to the run day with its local day, category and app."""
    return classified_app_activations(LendingInputs(spark, data_dir, params))


def web_last_touch(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per phone number, the newest eligible web sign-up with its campaign's channel and category."""
    return latest_web_signups(LendingInputs(spark, data_dir, params))


def channel_category_map(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """One first-level category per channel, with the partner and forced-channel overrides."""
    return channel_categories(LendingInputs(spark, data_dir, params))


def registration_attribution(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per loan account: registration day, attributed channel and label, business type and category."""
    return registrations(LendingInputs(spark, data_dir, params))


def cohort_funnel(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Registered, applied, approved, borrowed and principal per registration cohort within day horizons."""
    return funnel(LendingInputs(spark, data_dir, params))


def qualified_approvals(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Approvals with a known, non-default first limit per registration cohort, in total and by horizon."""
    return approvals_qualified(LendingInputs(spark, data_dir, params))


def daily_funnel_totals(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """The day's total applications and approvals, repeated on every cohort row of that day."""
    return funnel_day_totals(funnel(LendingInputs(spark, data_dir, params)))


def channel_spend_daily(
    spark: SparkSession,
    data_dir: str,
    params: LendingParams = DEFAULT_PARAMS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Daily spend per channel and app; unusable entries are written to a quarantine table."""
    inp = LendingInputs(spark, data_dir, params)
    replace_table(spend_quarantine(inp), quarantine_path or output_path(spark, "quarantine/channel_spend"))
    return daily_spend(inp)


def channel_activation_report(
    spark: SparkSession,
    data_dir: str,
    params: LendingParams = DEFAULT_PARAMS,
    table_root: str | None = None,
) -> DataFrame:
    """Write the run day's partition of the activation table and return it as read back."""
    inp = LendingInputs(spark, data_dir, params)
    root = table_root or output_path(spark, "channel_activation")
    path = overwrite_partition(activation_counts(inp, recursive=True), root, "dt", params.run_dt)
    return spark.read.parquet(path)


def channel_cost_per_activation(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Spend beside activations per day, channel and app, with cost per activation."""
    return cost_per_activation(LendingInputs(spark, data_dir, params))
