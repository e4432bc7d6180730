"""Audit of configured loan-product fee schedules.

A product's ``detailed_fee_rate_conf`` is a JSON array with one object per
instalment period. It is parsed once with ``from_json`` into decimals
(quoted numbers read as numbers), flattened to one row per period, and
checked: the non-interest fee total at the first and last period against
rates observed in production, and each booked order's instalment fees
against the schedule of its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decimals import money, rate, round_half_up
from ledgerline.functions.jsontext import is_one_json_value
from ledgerline.operators.relational import top_k, top_rank_with_ties
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams
from ledgerline.sources.sinks import output_path, replace_table

RATE_T = T.DecimalType(18, 8)
# JSON keys of a schedule element and their output column names.
SCHEDULE_FIELDS = (
    ("principalPercent", "principal_percent"),
    ("serviceFeeRate", "service_fee_rate"),
    ("guaranteeFeeRate", "guarantee_fee_rate"),
    ("securityFeeRate", "security_fee_rate"),
    ("interestFeeRate", "interest_fee_rate"),
    ("insuranceFeeRate", "insurance_fee_rate"),
    ("debtManagementFeeRate", "debt_management_fee_rate"),
)
ELEMENT = T.StructType(
    [T.StructField("index", T.DecimalType(18, 0))] + [T.StructField(k, RATE_T) for k, _ in SCHEDULE_FIELDS]
)
# The non-interest parts of the per-period fee total.
FEE_PARTS = ("service_fee_rate", "guarantee_fee_rate", "security_fee_rate", "insurance_fee_rate",
             "debt_management_fee_rate")
# Instalment fee column and the schedule rate it is charged at.
FEE_TO_RATE = (
    ("service_fee", "service_fee_rate"),
    ("guarantee_fee", "guarantee_fee_rate"),
    ("security_fee", "security_fee_rate"),
    ("interest", "interest_fee_rate"),
    ("insurance_fee", "insurance_fee_rate"),
    ("debt_management_fee", "debt_management_fee_rate"),
)
OBSERVED_TERMS = (1, 3, 6, 12)


def parsed_products(products: DataFrame) -> DataFrame:
    """Products with their schedule parsed (``schedule`` is NULL when the text is not one JSON array).

    The text is parsed as the value of a field: on its own, the parser would
    take a single object for an array of one.
    """
    field = T.StructType([T.StructField("schedule", T.ArrayType(ELEMENT))])
    wrapped = F.concat(F.lit('{"schedule":'), "detailed_fee_rate_conf", F.lit("}"))
    schedule = F.from_json(wrapped, field, {"mode": "PERMISSIVE"})["schedule"]
    return products.withColumn("schedule", F.when(is_one_json_value(F.col("detailed_fee_rate_conf")), schedule))


def schedule_quarantine(products: DataFrame) -> DataFrame:
    """Products whose fee schedule text does not parse, with a reason."""
    return parsed_products(products).where(F.col("schedule").isNull()).select(
        "id", "provider_id", "provider_code", "detailed_fee_rate_conf", F.lit("unparsable_schedule").alias("reason")
    )


def flatten(products: DataFrame, enabled_only: bool = True) -> DataFrame:
    """One row per distinct schedule element with a period index."""
    if enabled_only:
        products = products.where(F.col("enabled") == "T")
    parsed = parsed_products(products).where(F.col("schedule").isNotNull())
    rows = parsed.select(F.col("id").alias("product_id"), "provider_id", F.inline("schedule"))
    rows = rows.where(F.col("index").isNotNull()).select(
        "product_id", "provider_id", F.col("index").cast("int").alias("period"),
        *[F.col(k).alias(name) for k, name in SCHEDULE_FIELDS],
    )
    return rows.distinct()


def period_fee(products: DataFrame, last: bool) -> DataFrame:
    """Per enabled product: the non-interest fee total at its last (or first) period."""
    sched = flatten(products)
    picked = top_rank_with_ties(sched, ["product_id"], "period", descending=last)
    total = None
    for part in FEE_PARTS:
        total = F.col(part) if total is None else total + F.col(part)
    info = products.select(F.col("id").alias("product_id"), "provider_code", "terms")
    return picked.join(info, "product_id").select(
        "product_id", "provider_code", "terms", "period", rate(total).alias("fee")
    )


def _matches(fee: F.Column, observed: str) -> F.Column:
    return F.coalesce(round_half_up(fee, 3, 18) == F.col(observed), F.lit(False))


def reconcile(products: DataFrame, last: bool) -> DataFrame:
    """First- or last-period fee totals checked against the observed production rates."""
    fees = period_fee(products, last)
    observed = products.select(F.col("id").alias("product_id"), *[f"observed_rate_{k}" for k in OBSERVED_TERMS])
    rows = fees.join(observed, "product_id")
    terms = OBSERVED_TERMS if last else (1,)
    return rows.select("product_id", "fee", *[_matches(F.col("fee"), f"observed_rate_{k}").alias(f"match_{k}")
                                              for k in terms])


def audit(products: DataFrame) -> DataFrame:
    """First- and last-period fee totals per enabled product and their checks."""
    last = period_fee(products, True).select(
        "product_id", "provider_code", "terms", F.col("period").alias("last_index"), F.col("fee").alias("last_fee")
    )
    first = period_fee(products, False).select(
        "product_id", F.col("period").alias("first_index"), F.col("fee").alias("first_fee")
    )
    observed = products.select(F.col("id").alias("product_id"), *[f"observed_rate_{k}" for k in OBSERVED_TERMS])
    rows = last.join(first, "product_id").join(observed, "product_id")
    return rows.select(
        "product_id", "provider_code", "terms", "last_index", "last_fee", "first_index", "first_fee",
        *[_matches(F.col("last_fee"), f"observed_rate_{k}").alias(f"match_{k}") for k in OBSERVED_TERMS],
        _matches(F.col("first_fee"), "observed_rate_1").alias("first_match"),
    )


def providers_configured(products: DataFrame, version: str) -> DataFrame:
    """Distinct provider codes with any product in one version of the product table."""
    return (
        products.where((F.col("dt") == version) & F.col("provider_code").isNotNull())
        .select("provider_code")
        .distinct()
    )


def conformance(inp: LendingInputs) -> DataFrame:
    """Per booked order: instalment fees that differ from the configured schedule."""
    p = inp.p
    sched = flatten(inp.fee_products, enabled_only=False)
    orders = inp.current_orders(["status", "product_id", "principal"]).where(
        F.col("status").isin(*p.booked_statuses)
    ).select(F.col("id").alias("order_id"), "product_id", F.col("principal").alias("order_principal"))
    inst = inp.valid_instalments.select("order_id", F.col("id").alias("instalment_id"), "instalment_no",
                                        *[fee for fee, _ in FEE_TO_RATE])
    rows = orders.join(inst, "order_id", "left")
    s = sched.select(
        F.col("product_id").alias("_sp"), F.col("period").alias("_period"), *[r for _, r in FEE_TO_RATE]
    )
    rows = rows.join(s, (rows["product_id"] == s["_sp"]) & (rows["instalment_no"] == s["_period"]), "left")
    compared = []
    mismatched = []
    for fee, r in FEE_TO_RATE:
        expected = money(round_half_up(F.col(r) * F.col("order_principal"), 2))
        both = F.col(fee).isNotNull() & expected.isNotNull()
        compared.append(both.cast("int"))
        mismatched.append((both & (F.col(fee) != expected)).cast("int"))
    per_order = rows.groupBy("order_id", "product_id").agg(
        F.countDistinct("instalment_id").alias("n_instalments"),
        F.coalesce(F.sum(sum(compared)), F.lit(0)).cast("long").alias("n_compared"),
        F.coalesce(F.sum(sum(mismatched)), F.lit(0)).cast("long").alias("n_mismatch"),
    )
    parsed = parsed_products(inp.fee_products).where(F.col("schedule").isNotNull())
    configured = parsed.select(F.col("id").alias("_cp")).distinct()
    out = per_order.join(configured, per_order["product_id"] == configured["_cp"], "left")
    return out.select(
        "order_id", "product_id", "n_instalments", "n_compared", "n_mismatch",
        F.col("_cp").isNull().alias("unconfigured"),
    )


# Queries over a data folder -------------------------------------------------


def _products(spark: SparkSession, data_dir: str, params: LendingParams) -> DataFrame:
    return LendingInputs(spark, data_dir, params).fee_products


def fee_schedule_flatten(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, root: str | None = None
) -> DataFrame:
    """Quarantine unparsable schedules, replace the flattened schedule table and return it."""
    products = _products(spark, data_dir, params)
    replace_table(schedule_quarantine(products), output_path(spark, "quarantine/fee_schedule", root))
    return replace_table(flatten(products), output_path(spark, "fee_schedule", root))


def last_period_fee(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per enabled product: the non-interest fee total at its numerically last period."""
    return period_fee(_products(spark, data_dir, params), last=True)


def first_period_fee(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per enabled product: the non-interest fee total at its first period."""
    return period_fee(_products(spark, data_dir, params), last=False)


def reconcile_last_fee(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Last-period fee totals against the observed rates for terms 1, 3, 6 and 12."""
    return reconcile(_products(spark, data_dir, params), last=True)


def reconcile_first_fee(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """First-period fee totals against the observed one-term rate."""
    return reconcile(_products(spark, data_dir, params), last=False)


def configured_providers(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct provider codes that have any configured product, enabled or not."""
    return providers_configured(_products(spark, data_dir, params), params.loss_version)


def fee_config_audit(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, root: str | None = None
) -> DataFrame:
    """Quarantine unparsable schedules, replace the flattened schedule table, return the audit."""
    products = _products(spark, data_dir, params)
    replace_table(schedule_quarantine(products), output_path(spark, "quarantine/fee_schedule", root))
    replace_table(flatten(products), output_path(spark, "fee_schedule", root))
    return audit(products)


def order_fee_conformance(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per booked order: compared and mismatching instalment fees against its product's schedule."""
    return conformance(LendingInputs(spark, data_dir, params))


def latest_fee_schedules(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, k: int = 100
) -> DataFrame:
    """The flattened schedules of the ``k`` newest enabled products (greatest ids): a spot check of new configurations."""
    products = _products(spark, data_dir, params)
    newest = top_k(products.where(F.col("enabled") == "T").select("id"), "id", k)
    return flatten(products).join(newest.withColumnRenamed("id", "product_id"), "product_id", "left_semi")
