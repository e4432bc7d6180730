"""Loan-side economics of acquisition cohorts.

For each account's first loan: its fees, the risk score (backfilled from
rule hits), the expected loss rates from the banded loss table, revenue
net of expected loss, partner-funding income, funding cost, and their sums
per registration cohort. ``roi_report`` puts these beside the funnel,
spend and activations, full-joined to the overdue mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decimals import dec_lit, money, rate, round_half_up, safe_ratio
from ledgerline.functions.timefn import within_days
from ledgerline.operators.relational import band_lookup, full_join_coalesced, join_null_safe
from ledgerline.plans import acquisition as acq
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams, fee_total
from ledgerline.plans.overdue_mart import snapshot_of_cohorts
from ledgerline.sources.schemas import FEE_COLUMNS
from ledgerline.sources.sinks import output_path, replace_table


def zero_rate() -> F.Column:
    """A zero loss rate typed like the loss table's rates."""
    return F.lit(0).cast(T.DecimalType(18, 8))


ECON_COLUMNS = ["account_id", "score_set", "score", "rule_hits", "total_credits", "origin_terms",
                "funding_provider", "principal", *FEE_COLUMNS]


def loan_fees(inp: LendingInputs, loans: DataFrame | None = None) -> DataFrame:
    """First loans with the order's fee total and the totals of valid instalments 1 and 2."""
    if loans is None:
        loans = inp.first_loans(["account_id", "funding_provider", "origin_terms", "principal", *FEE_COLUMNS])
    loans = loans.select(
        F.col("id").alias("order_id"), "account_id", "funding_provider", "origin_terms", "principal",
        money(fee_total()).alias("all_fee"),
    )
    inst = inp.valid_instalments_where(F.col("instalment_no").isin(1, 2)).select(
        "order_id", "instalment_no", fee_total().alias("_fee")
    )
    per_order = inst.groupBy("order_id").agg(
        _numbered_sum(1).alias("fee_1"),
        _numbered_sum(2).alias("fee_2"),
    )
    out = loans.join(per_order, "order_id", "left")
    return out.select(
        "order_id", "account_id", "funding_provider", "origin_terms", "principal", "all_fee",
        money("fee_1").alias("fee_1"), money("fee_2").alias("fee_2"),
    )


def _numbered_sum(n: int) -> F.Column:
    """Sum of ``_fee`` over instalments numbered ``n``; NULL if one is NULL or none exists."""
    is_n = F.col("instalment_no") == n
    has_null = F.count_if(is_n & F.col("_fee").isNull()) > 0
    return F.when(has_null, F.lit(None)).otherwise(F.sum(F.when(is_n, F.col("_fee"))))


def backfilled_scores(inp: LendingInputs, orders: DataFrame | None = None) -> DataFrame:
    """Per order: rule set (default rule set when missing) and score backfilled from rule hits."""
    p = inp.p
    if orders is None:
        orders = inp.current_orders(["score_set", "score", "rule_hits", "total_credits", "origin_terms"])
    rule_set = F.coalesce(F.col("score_set"), F.lit(p.default_rule_set))
    hit_scores = F.filter(
        F.col("rule_hits"), lambda h: (h["rule_set_id"] == p.default_rule_set) & h["score"].isNotNull()
    )
    best_hit = F.array_max(F.transform(hit_scores, lambda h: h["score"]))
    score = F.when(F.col("score").isNotNull(), F.col("score")).when(rule_set == p.default_rule_set, best_hit)
    return orders.select(
        F.col("id").alias("order_id"), rule_set.alias("rule_set"), score.alias("score"),
        "total_credits", "origin_terms", *[c for c in orders.columns if c in ("account_id",)],
    )


def _era_rule_set(p: LendingParams, applied_day: F.Column, own: F.Column) -> F.Column:
    expr = None
    for before, rule_set in p.era_rule_sets:
        cond = applied_day < F.lit(before)
        expr = F.when(cond, F.lit(rule_set)) if expr is None else expr.when(cond, F.lit(rule_set))
    return expr.otherwise(own)


LOSS_INPUT_COLUMNS = ["account_id", "score_set", "score", "rule_hits", "total_credits", "origin_terms"]


def loss_rates_of_first_loans(inp: LendingInputs, loans: DataFrame | None = None) -> DataFrame:
    """Per first loan: risk, mob2 and mob3 from the loss table with era rule sets and fallbacks.

    Band match: same rule set, limit, original term and feed channel, and
    ``score_bin_min < score <= score_bin_max``. Each rate takes the primary
    band, else the band under the default rule set, else 0.
    """
    p = inp.p
    if loans is None:
        loans = inp.first_loans(LOSS_INPUT_COLUMNS)
    scored = backfilled_scores(inp, loans)
    accounts = inp.accounts.select(F.col("id").alias("_acc"), "act_id", "time_applied")
    camp = inp.campaigns.select(F.col("id").alias("_camp"), F.col("ads_type"))
    acc = accounts.join(camp, accounts["act_id"] == camp["_camp"], "left").select(
        "_acc", "time_applied",
        F.when(F.col("ads_type") == p.feed_ads_type, "feed").otherwise("non_feed").alias("feed_channel"),
    )
    rows = scored.join(acc, scored["account_id"] == acc["_acc"], "left")
    rows = rows.select(
        "order_id",
        _era_rule_set(p, inp.day("time_applied"), F.col("rule_set")).alias("rule_set"),
        F.lit(p.default_rule_set).alias("fallback_rule_set"),
        "score",
        F.col("total_credits").cast(T.DecimalType(18, 2)).alias("credits"),
        "origin_terms",
        # Unmatched accounts keep the non-feed channel, like accounts without a feed campaign.
        F.coalesce("feed_channel", F.lit("non_feed")).alias("feed_channel"),
    )
    bands = inp.loss_rates.select(
        "band_id", "rule_set_id", F.col("credits").cast(T.DecimalType(18, 2)).alias("credits"), "terms",
        "channel", "score_bin_min", "score_bin_max", "risk", "mob2", "mob3",
    )
    keys = ["credits", "terms", "channel"]
    primary = band_lookup(
        rows, bands, ["rule_set", "credits", "origin_terms", "feed_channel"], ["rule_set_id", *keys],
        "score", "score_bin_min", "score_bin_max", ["band_id", "risk", "mob2", "mob3"], "p_", "band_id",
    )
    both = band_lookup(
        primary, bands, ["fallback_rule_set", "credits", "origin_terms", "feed_channel"], ["rule_set_id", *keys],
        "score", "score_bin_min", "score_bin_max", ["risk", "mob2", "mob3"], "f_", "band_id",
    )
    return both.select(
        "order_id",
        "rule_set",
        F.col("p_band_id").alias("band_id"),
        *[rate(F.coalesce(f"p_{c}", f"f_{c}", zero_rate())).alias(c) for c in ("risk", "mob2", "mob3")],
    )


def _r4(c: F.Column) -> F.Column:
    return round_half_up(c, 4)


def share_kept(loss: str) -> F.Column:
    """One less a loss rate, declared no wider than needed: its product with an amount then keeps all digits."""
    return (1 - F.col(loss)).cast(T.DecimalType(12, 8))


def after_loss(loss: str, amount: F.Column) -> F.Column:
    """What is left of an amount after a loss rate, rounded half-up to 4 decimals."""
    return _r4(share_kept(loss) * amount)


def loan_measures(inp: LendingInputs, loans: DataFrame | None = None) -> DataFrame:
    """Every loan-side measure of each first loan, from one pass over the first loans.

    The loans, their loss rates and their instalment fees are each derived
    once and joined on the order id, so the order snapshot is read and
    deduplicated once however many measures a report needs.
    """
    p = inp.p
    if loans is None:
        loans = inp.first_loans(ECON_COLUMNS)
    rates = loss_rates_of_first_loans(inp, loans).select("order_id", "risk", "mob2", "mob3")
    fees = loan_fees(inp, loans).select("order_id", "all_fee", "fee_1", "fee_2")
    rows = loans.select(F.col("id").alias("order_id"), *ECON_COLUMNS).join(rates, "order_id", "left").join(
        fees, "order_id", "left"
    )
    own = F.coalesce(inp.own_funded(), F.lit(False))
    partner = F.col("funding_provider").isNotNull() & ~own
    keep = share_kept("risk")
    zero = F.lit(0).cast(T.DecimalType(18, 2))
    f1, f2, total = F.col("fee_1"), F.col("fee_2"), F.col("all_fee")
    income = share_kept("mob2") * f1 + share_kept("mob3") * f2 + keep * (total - f1 - f2)
    return rows.select(
        "order_id",
        "account_id",
        _r4(F.when(own, F.col("service_fee")).otherwise(zero)).alias("gross_service_fee"),
        _r4(F.when(own, keep * F.col("service_fee")).otherwise(zero)).alias("service_net"),
        _r4(F.when(own, keep * F.col("guarantee_fee")).otherwise(zero)).alias("guarantee_net"),
        _r4(keep * F.col("interest")).alias("interest_net"),
        _r4(F.col("risk") * F.col("principal")).alias("risk_cost"),
        partner.alias("partner_funded"),
        F.when(partner, _r4(income)).alias("income"),
        funding_cost_of(p).alias("cost"),
    )


def revenue(inp: LendingInputs) -> DataFrame:
    """Per first loan: gross and risk-adjusted own-funded fees, risk-adjusted interest, risk cost."""
    return loan_measures(inp).select(
        "order_id", "gross_service_fee", "service_net", "guarantee_net", "interest_net", "risk_cost"
    )


def partner_income(inp: LendingInputs) -> DataFrame:
    """Per partner-funded first loan: fee income expected after mob2, mob3 and lifetime loss."""
    return loan_measures(inp).where(F.col("partner_funded")).select("order_id", "income")


def _rate_by_term(rates: tuple) -> F.Column:
    expr = None
    for term, text in rates:
        cond = F.col("origin_terms") == term
        expr = F.when(cond, dec_lit(text)) if expr is None else expr.when(cond, dec_lit(text))
    return expr


def funding_cost_of(p: LendingParams) -> F.Column:
    """Principal times the funding rate of the loan's source and original term (0 otherwise)."""
    provider = F.col("funding_provider")
    zero = F.lit(0).cast(T.DecimalType(18, 5))
    rate_col = (
        F.when(provider.isNull(), zero)
        .when(provider == p.own_provider, F.coalesce(_rate_by_term(p.own_funding_rates), zero))
        .otherwise(F.coalesce(_rate_by_term(p.partner_funding_rates), zero))
    )
    principal = F.coalesce(F.col("principal"), F.lit(0).cast(T.DecimalType(18, 2)))
    return (principal * rate_col).cast(T.DecimalType(18, 5))


def funding_costs(inp: LendingInputs) -> DataFrame:
    """Per first loan: principal times the funding rate of its source and original term."""
    loans = inp.first_loans(["funding_provider", "origin_terms", "principal"])
    return loans.select(F.col("id").alias("order_id"), funding_cost_of(inp.p).alias("cost"))


def unit_economics(inp: LendingInputs, cohorts: DataFrame | None = None) -> DataFrame:
    """Per registration cohort: summed revenue, partner income, risk cost and funding cost."""
    if cohorts is None:
        cohorts = acq.registrations(inp)
    per_loan = loan_measures(inp)
    rows = cohorts.select("account_id", *acq.COHORT_KEYS).join(per_loan, "account_id", "left")
    z4 = F.lit(0).cast(T.DecimalType(18, 4))
    z5 = F.lit(0).cast(T.DecimalType(18, 5))
    sums4 = ["gross_service_fee", "service_net", "guarantee_net", "interest_net", "risk_cost"]
    return rows.groupBy(*acq.COHORT_KEYS).agg(
        *[F.coalesce(F.sum(c), z4).cast(T.DecimalType(18, 4)).alias(c) for c in sums4],
        F.coalesce(F.sum("income"), z4).cast(T.DecimalType(18, 4)).alias("partner_income"),
        F.coalesce(F.sum("cost"), z5).cast(T.DecimalType(18, 5)).alias("funding_cost"),
    )


def unpaid_at(days: int) -> F.Column:
    """Order unpaid principal at the overdue-log entry of exactly ``days`` days (first such entry)."""
    hits = F.filter(F.col("overdue_log"), lambda e: e["overdue_days"] == days)
    return F.try_element_at(F.transform(hits, lambda e: e["order_unpaid_principal"]), F.lit(1))


def loss_backtest(inp: LendingInputs) -> DataFrame:
    """Per loss-table band: booked first loans priced with it and their 31-day unpaid principal."""
    p = inp.p
    loans = inp.first_loans([*LOSS_INPUT_COLUMNS, "status", "principal"])
    booked = loans.where(F.col("status").isin(*p.booked_statuses))
    rates = loss_rates_of_first_loans(inp, booked).where(F.col("band_id").isNotNull())
    priced = booked.select(F.col("id").alias("order_id"), "principal").join(rates.select("order_id", "band_id"),
                                                                             "order_id")
    unpaid = (
        inp.valid_instalments_where(F.exists("overdue_log", lambda e: e["overdue_days"] == 31), unpaid_at(31).alias("_u"))
        .groupBy("order_id")
        .agg(F.sum("_u").alias("unpaid"))
    )
    per_band = (
        priced.join(unpaid, "order_id", "left")
        .groupBy("band_id")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.sum("principal").alias("principal"),
            F.sum("unpaid").alias("unpaid_31"),
        )
    )
    bands = inp.loss_rates.select("band_id", "rule_set_id", "credits", "terms", "channel", "risk")
    out = bands.join(per_band, "band_id", "left")
    principal = F.coalesce(F.col("principal"), F.lit(0)).cast(T.DecimalType(18, 2))
    unpaid_31 = F.coalesce(F.col("unpaid_31"), F.lit(0)).cast(T.DecimalType(18, 2))
    observed = F.when(principal == 0, F.lit(None)).otherwise(round_half_up(unpaid_31 / principal, 6))
    return out.select(
        "band_id", "rule_set_id", "credits", "terms", "channel",
        F.coalesce(F.col("n_loans"), F.lit(0)).cast("long").alias("n_loans"),
        principal.alias("principal"), unpaid_31.alias("unpaid_31"), observed.alias("observed"),
        F.col("risk").alias("table_risk"),
    )


def roi_report(inp: LendingInputs) -> DataFrame:
    """The parts of channel ROI per cohort: funnel, qualified approvals, day totals, revenue,
    risk, funding cost, the channel's spend and activations on the registration day, full-joined
    to the overdue mart. No ratio is taken; readers divide the parts they need.

    Registrations and first loans feed every part, so both are computed once
    and kept for the job (release them with ``inp.release()`` afterwards).
    """
    inp.pin_first_loans(
        [*LOSS_INPUT_COLUMNS, "funding_provider", "principal", "time_payout", "status", *FEE_COLUMNS]
    )
    regs = inp.keep(acq.registrations(inp, acq.FUNNEL_ACCOUNT_COLUMNS))
    keys = acq.COHORT_KEYS
    fun = acq.funnel(inp, regs)
    parts = join_null_safe(fun, acq.approvals_qualified(inp, regs), keys)
    parts = join_null_safe(parts, acq.funnel_day_totals(fun), keys)
    parts = join_null_safe(parts, unit_economics(inp, regs), keys)
    spend = acq.daily_spend(inp).select(
        F.col("day").alias("reg_day"), F.col("channel").alias("channel_label"),
        F.col("app_id").alias("business_type"), "cost",
    )
    acts = (
        acq.activation_counts(inp)
        .groupBy("day", "channel", "app")
        .agg(F.sum("active_num").alias("active_num"))
        .select(F.col("day").alias("reg_day"), F.col("channel").alias("channel_label"),
                F.col("app").alias("business_type"), "active_num")
    )
    day_channel = ["reg_day", "channel_label", "business_type"]
    parts = parts.join(spend, day_channel, "left").join(acts, day_channel, "left")
    parts = parts.withColumn("cost", money(F.coalesce("cost", F.lit(0)))).withColumn(
        "active_num", F.coalesce("active_num", F.lit(0)).cast("long")
    )
    report = full_join_coalesced(parts, snapshot_of_cohorts(inp), keys, null_safe=True)
    return report.withColumn("run_day", F.lit(inp.p.run_day))


def roi_ratios(inp: LendingInputs) -> DataFrame:
    """Per cohort: margin of its first loans against the channel's spend on the registration day.

    A loan's margin is what it brings after expected losses, less risk and
    funding cost. ``payback_days`` is the shortest horizon whose loans cover the
    spend.
    """
    p, keys = inp.p, acq.COHORT_KEYS
    inp.pin_first_loans([*ECON_COLUMNS, "time_payout"])
    regs = inp.keep(acq.registrations(inp, acq.FUNNEL_ACCOUNT_COLUMNS))
    borrowed = acq.funnel(inp, regs).select(*keys, "borrowed")

    def known(c: str) -> F.Column:
        return F.coalesce(c, F.lit(0).cast(T.DecimalType(18, 4)))

    own = F.col("_funded") & ~F.col("partner_funded")
    income = F.when(F.col("partner_funded"), known("income")).when(
        own, known("service_net") + known("guarantee_net") + known("interest_net")
    ).otherwise(0)
    paid = inp.first_loans(["funding_provider", "time_payout"]).select(
        F.col("id").alias("order_id"), F.col("funding_provider").isNotNull().alias("_funded"),
        inp.day("time_payout").alias("_pay_day"),
    )
    loans = loan_measures(inp).join(paid, "order_id").select(
        "account_id", "_pay_day",
        (income - known("risk_cost") - F.coalesce("cost", F.lit(0))).cast(T.DecimalType(18, 5)).alias("_margin"),
    )
    zero = F.lit(0).cast(T.DecimalType(18, 5))
    within = {n: F.coalesce(within_days("_pay_day", "reg_day", n), F.lit(False)) for n in p.funnel_horizons}
    margins = regs.select("account_id", *keys).join(loans, "account_id").groupBy(*keys).agg(
        F.sum("_margin").alias("margin"),
        *[F.sum(F.when(inside, F.col("_margin")).otherwise(zero)).alias(f"_margin_{n}") for n, inside in within.items()],
    )
    spend = acq.daily_spend(inp).select(
        F.col("day").alias("reg_day"), F.col("channel").alias("channel_label"),
        F.col("app_id").alias("business_type"), F.col("cost").alias("spend"),
    )
    rows = join_null_safe(borrowed, margins, keys).join(spend, ["reg_day", "channel_label", "business_type"], "left")
    rows = rows.select(
        *keys, "borrowed", money(F.coalesce("spend", F.lit(0))).alias("spend"),
        F.coalesce("margin", zero).cast(T.DecimalType(18, 5)).alias("margin"),
        *[F.coalesce(f"_margin_{n}", zero).alias(f"_margin_{n}") for n in p.funnel_horizons],
    )
    spent = F.col("spend") > 0
    # Without a loan in the horizon the margin is 0, which covers no spend.
    payback = F.coalesce(*[F.when(F.col(f"_margin_{n}") >= F.col("spend"), n) for n in sorted(p.funnel_horizons)])
    return rows.select(
        *keys, "borrowed", "spend", "margin",
        F.when(spent, round_half_up((F.col("margin") - F.col("spend")) / F.col("spend"), 4)).alias("roi"),
        safe_ratio("spend", "borrowed", 4).alias("cost_per_borrower"),
        F.when(spent, payback).alias("payback_days"),
    )


def lifetime_value(inp: LendingInputs) -> DataFrame:
    """Cumulative loans and fees per registration month, category and months since registration.

    Every group has a row for each month up to the run day's. Loans paid out
    before the registration month count from month 0.
    """
    p = inp.p

    def month(day: F.Column) -> F.Column:
        return F.year(day) * 12 + F.month(day)

    group = ["reg_month", "category"]
    regs = inp.keep(acq.registrations(inp).select(
        "account_id", F.date_format("reg_day", "yyyy-MM").alias("reg_month"), "category", month(F.col("reg_day")).alias("_reg")
    ))
    paid = inp.day("time_payout")
    fees = sum(F.coalesce(c, F.lit(0)) for c in FEE_COLUMNS)
    loans = inp.current_orders(["account_id", "status", "principal", "time_payout", *FEE_COLUMNS]).where(
        F.col("status").isin(*p.booked_statuses) & (paid <= F.lit(p.run_day))
    ).select("account_id", month(paid).alias("_paid"), "principal", fees.alias("fees"))
    per_account = (
        regs.join(loans, "account_id")
        .groupBy("account_id", *group, F.greatest(F.col("_paid") - F.col("_reg"), F.lit(0)).alias("month_no"))
        .agg(F.count("*").alias("loans"), F.sum("principal").alias("principal"), F.sum("fees").alias("fees"))
    )
    first = F.row_number().over(Window.partitionBy("account_id").orderBy("month_no")) == 1
    monthly = per_account.withColumn("_first", first).groupBy(*group, "month_no").agg(
        F.count_if("_first").alias("borrowers"), *[F.sum(c).alias(c) for c in ("loans", "principal", "fees")]
    )
    last = p.run_day.year * 12 + p.run_day.month
    grid = regs.groupBy(*group, "_reg").agg(F.count("*").alias("accounts")).select(
        *group, "accounts", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("_reg"))).alias("month_no")
    )
    so_far = Window.partitionBy(*group).orderBy("month_no")
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("borrowers", "loans", "principal", "fees")}
    return grid.join(monthly, [*group, "month_no"], "left").select(
        *group, "month_no", "accounts", total["borrowers"].cast("long").alias("borrowers"),
        total["loans"].cast("long").alias("loans"), money(total["principal"]).alias("principal"),
        money(total["fees"]).alias("fees"),
    ).withColumn("fees_per_account", safe_ratio("fees", "accounts", 4))


# Queries over a data folder -------------------------------------------------


def first_loan_fees(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per first loan: the order's nine fees and the fee totals of valid instalments 1 and 2."""
    return loan_fees(LendingInputs(spark, data_dir, params))


def score_backfill(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per order: rule set and score, backfilled from the trace's best default-rule-set hit."""
    return backfilled_scores(LendingInputs(spark, data_dir, params))


def loss_rate_lookup(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per first loan: risk, mob2 and mob3 from the banded loss table with era rule sets and fallbacks."""
    return loss_rates_of_first_loans(LendingInputs(spark, data_dir, params)).drop("band_id")


def risk_adjusted_revenue(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per first loan: gross and risk-adjusted own-funded fees, risk-adjusted interest and risk cost."""
    return revenue(LendingInputs(spark, data_dir, params))


def partner_funding_income(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per partner-funded first loan: fee income expected after the loss rates."""
    return partner_income(LendingInputs(spark, data_dir, params))


def funding_cost(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per first loan: principal times the funding rate of its source and original term."""
    return funding_costs(LendingInputs(spark, data_dir, params))


def cohort_unit_economics(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per registration cohort: summed revenue, partner income, risk cost and funding cost."""
    return unit_economics(LendingInputs(spark, data_dir, params))


def loss_table_backtest(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per loss band: booked first loans priced with it, their principal and 31-day unpaid principal."""
    return loss_backtest(LendingInputs(spark, data_dir, params))


def channel_roi_report(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, table_path: str | None = None
) -> DataFrame:
    """Build the ROI report, replace its table and return the table as written."""
    path = table_path or output_path(spark, "channel_roi_report")
    inp = LendingInputs(spark, data_dir, params)
    try:
        return replace_table(roi_report(inp), path)
    finally:
        inp.release()


def channel_roi_ratios(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Return on spend, cost per borrower and payback time per registration cohort and channel."""
    return roi_ratios(LendingInputs(spark, data_dir, params))


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, table_path: str | None = None
) -> DataFrame:
    """Replace the lifetime value table, repeat loans included, and return it as written."""
    path = table_path or output_path(spark, "cohort_lifetime_value")
    return replace_table(lifetime_value(LendingInputs(spark, data_dir, params)), path)
