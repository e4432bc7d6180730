"""When each partner instalment fee structure was in use.

A fee structure is the vector of nine instalment fees relative to the
order principal. The base rows are the valid instalments of booked,
partner-funded orders; the timelines give the first and last order time of
each structure per provider, product family or user type, term and
instalment number, and the exemplar reports pick a concrete order at the
structure's last use with that instalment's fee amounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decimals import round_half_up
from ledgerline.functions.timefn import ms_timestamp
from ledgerline.operators.relational import latest_per_key
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS, LendingInputs, LendingParams
from ledgerline.sources.schemas import FEE_COLUMNS
from ledgerline.sources.sinks import output_path, replace_table

RATE_COLUMNS = [f"{c}_rate" if c != "interest" else "interest_rate" for c in FEE_COLUMNS]
PAYOUT_FROM = date(2018, 1, 1)
# Providers whose code contains one of these letters fund with own or related money.
EXCLUDED_PROVIDER_LETTERS = ("Y", "R")
IRR_USER_TYPES = ("I", "X", "M")


def base_rows(inp: LendingInputs, payout_from: date = PAYOUT_FROM) -> DataFrame:
    """Distinct (order, instalment number, nine fees) of booked partner orders with exact rates.

    Orders without a valid instalment keep one row with NULL number and rates.
    """
    p = inp.p
    orders = inp.current_orders(["status", "time_payout", "funding_provider", "product_user_type", "terms",
                                 "principal", "time_created"])
    provider = F.col("funding_provider")
    partner = provider.isNotNull()
    for letter in EXCLUDED_PROVIDER_LETTERS:
        partner = partner & ~provider.contains(letter)
    orders = orders.where(
        F.col("status").isin(*p.booked_statuses) & (inp.day("time_payout") >= F.lit(payout_from)) & partner
    ).select(
        F.col("id").alias("order_id"), "funding_provider", "product_user_type", "terms",
        F.col("principal").alias("order_principal"), "time_created",
    )
    inst = inp.valid_instalments.select("order_id", "instalment_no", *FEE_COLUMNS)
    rows = orders.join(inst, "order_id", "left").distinct()
    rates = [
        F.try_divide(F.col(fee), F.col("order_principal")).alias(rate)
        for fee, rate in zip(FEE_COLUMNS, RATE_COLUMNS)
    ]
    return rows.select(
        "order_id", "funding_provider", "product_user_type", "terms", "order_principal", "time_created",
        "instalment_no", *FEE_COLUMNS, *rates,
    )


def rounded(rows: DataFrame, scale: int, overrides: dict | None = None, out_scale: int | None = None) -> DataFrame:
    """Round each exact rate half-up (``overrides`` gives other places per rate column)."""
    overrides = overrides or {}
    out_scale = out_scale or scale
    cols = []
    for rate in RATE_COLUMNS:
        r = round_half_up(rate, overrides.get(rate, scale)).cast(T.DecimalType(18, out_scale))
        cols.append(r.alias(rate))
    return rows.select(*[c for c in rows.columns if c not in RATE_COLUMNS], *cols)


def fee_rates(base: DataFrame) -> DataFrame:
    """Base rows with their nine rates rounded half-up to six places and the order time as a timestamp."""
    out = rounded(base, 6)
    return out.select(
        "order_id", "funding_provider", "product_user_type", "terms",
        ms_timestamp("time_created").alias("time_created"), "instalment_no", *RATE_COLUMNS,
    )


def family_of() -> F.Column:
    """IRR36 for user types I, X and M; APR36 for every other type, NULL included."""
    return F.when(F.col("product_user_type").isin(*IRR_USER_TYPES), "IRR36").otherwise("APR36")


def timeline(rows: DataFrame, group: str) -> DataFrame:
    """First and last order time per provider, ``group``, term, instalment and rate vector."""
    keys = ["funding_provider", group, "terms", "instalment_no", *RATE_COLUMNS]
    return rows.groupBy(*keys).agg(
        ms_timestamp(F.min("time_created")).alias("first_created"),
        ms_timestamp(F.max("time_created")).alias("last_created"),
    )


def family_timeline(base: DataFrame) -> DataFrame:
    """First and last use of each structure per provider and product family."""
    rows = rounded(base, 4, {"guarantee_service_fee_rate": 6}, out_scale=6).withColumn("family", family_of())
    return timeline(rows, "family")


def product_timeline(base: DataFrame) -> DataFrame:
    """First and last use of each structure per provider and raw user type."""
    return timeline(rounded(base, 4), "product_user_type")


def exemplars(base: DataFrame, irr: bool) -> DataFrame:
    """Per user-type structure: the highest-id order created at the structure's last use."""
    rows = rounded(base, 4).where(F.col("instalment_no").isNotNull())
    user_type = F.col("product_user_type")
    if irr:
        rows = rows.where(user_type.isin(*IRR_USER_TYPES))
    else:
        rows = rows.where(user_type.isNotNull() & ~user_type.isin(*IRR_USER_TYPES))
    keys = ["funding_provider", "product_user_type", "terms", "instalment_no", *RATE_COLUMNS]
    picked = latest_per_key(
        rows.select(*keys, "time_created", "order_id", "order_principal", *FEE_COLUMNS),
        keys,
        ["time_created", "order_id"],
    )
    return picked.select(
        *keys,
        ms_timestamp("time_created").alias("last_created"),
        "order_id",
        F.col("order_principal").alias("principal"),
        *FEE_COLUMNS,
    )


# Queries over a data folder -------------------------------------------------


def instalment_fee_rates(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per distinct valid instalment of booked partner orders: nine fee rates on the order principal."""
    return fee_rates(base_rows(LendingInputs(spark, data_dir, params)))


def fee_timeline_by_family(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """First and last order time per provider, family, term, instalment and rounded rate vector."""
    return family_timeline(base_rows(LendingInputs(spark, data_dir, params)))


def fee_timeline_by_product(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """First and last order time per provider, user type, term, instalment and rate vector."""
    return product_timeline(base_rows(LendingInputs(spark, data_dir, params)))


def fee_exemplar_irr(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """An example order at the last use of each IRR-type fee structure, with its fee amounts."""
    return exemplars(base_rows(LendingInputs(spark, data_dir, params)), irr=True)


def fee_exemplar_apr(spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS) -> DataFrame:
    """An example order at the last use of each other user type's fee structure, with its fee amounts."""
    return exemplars(base_rows(LendingInputs(spark, data_dir, params)), irr=False)


def fee_timeline_report(
    spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS, root: str | None = None
) -> DataFrame:
    """Replace the four timeline tables from one pass over the base rows; return the family timeline."""
    inp = LendingInputs(spark, data_dir, params)
    base = inp.keep(base_rows(inp))
    try:
        tables = {
            "fee_timeline_family": family_timeline(base),
            "fee_timeline_user_type": product_timeline(base),
            "fee_exemplar_irr": exemplars(base, irr=True),
            "fee_exemplar_apr": exemplars(base, irr=False),
        }
        written = {name: replace_table(df, output_path(spark, name, root)) for name, df in tables.items()}
    finally:
        inp.release()
    return written["fee_timeline_family"]
