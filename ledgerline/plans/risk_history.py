"""The book over time: what moved its value from one risk report to the next, and what past price moves would cost it."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.relational import asof_latest_time, latest_per_key
from ledgerline.plans.book import (
    DEFAULT_BOOK,
    BookParams,
    is_live,
    read_calendar,
    read_contracts,
    resolved_quotes,
    rollup_columns,
    with_ordinal,
)
from ledgerline.sources.tables import read_table

GREEKS = ("delta_cash", "gamma_cash", "vega", "rho", "theta")
PARTS = ("delta_part", "gamma_part", "vega_part", "rho_part", "theta_part")
# Days are looked up as day numbers, a year at a time.
YEAR = 366


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Resolved quotes with a positive price."""
    return quotes.where(F.col("price") > 0)


def with_market(rows: DataFrame, quotes: DataFrame, day: str) -> DataFrame:
    """Add ``market``, the ``price, sigma, r`` of each row's code on its day or the latest one before; NULL without any."""
    quotes = usable_quotes(quotes).select(
        "code", F.unix_date("day").cast("long").alias("_quoted"), F.struct("price", "sigma", "r").alias("market")
    )
    wanted = rows.select("code", day).distinct().withColumn("_at", F.unix_date(day).cast("long"))
    found = asof_latest_time(wanted, quotes, "code", "_at", "_quoted", "_quoted", YEAR)
    known = found.join(quotes, ["code", "_quoted"])
    return rows.join(known.select("code", day, "market"), ["code", day], "left")


def attribution(reports: DataFrame, contracts: DataFrame, quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each report's change in value since the contract's report before, split by cause.

    A contract's history is one row per report day, so it is walked with one
    window: markets and trading-day counts are attached before, and come along
    with the earlier report.
    """
    current = latest_per_key(
        reports.select("report_day", "contract_id", "revision", "report_id", "value", *GREEKS),
        ["report_day", "contract_id"],
        ["revision", "report_id"],
    )
    codes = contracts.groupBy("contract_id").agg(F.max("code").alias("code"))
    dated = with_ordinal(current.join(codes, "contract_id", "left"), calendar, "report_day", "trading_days")
    dated = with_market(dated, quotes, "report_day")
    before = F.lag(F.struct("report_day", "value", "trading_days", "market", *GREEKS)).over(
        Window.partitionBy("contract_id").orderBy("report_day")
    )
    both = dated.withColumn("before", before).where(F.col("before").isNotNull())

    def moved(field: str) -> F.Column:
        return F.col(f"market.{field}") - F.col(f"before.market.{field}")

    def part(greek: str, by: F.Column) -> F.Column:
        return F.coalesce(F.col(f"before.{greek}") * by, F.lit(0.0))

    m = moved("price") / F.col("before.market.price")
    days = (F.col("trading_days") - F.col("before.trading_days")).cast("double")
    split = both.select(
        "report_day",
        "contract_id",
        F.col("before.report_day").alias("prev_day"),
        (F.col("value") - F.col("before.value")).alias("change"),
        part("delta_cash", m).alias("delta_part"),
        part("gamma_cash", m * m / 2).alias("gamma_part"),
        part("vega", 100 * moved("sigma")).alias("vega_part"),
        part("rho", 100 * moved("r")).alias("rho_part"),
        part("theta", days).alias("theta_part"),
    )
    return split.withColumn("unexplained", F.col("change") - sum(F.col(c) for c in PARTS))


def historical_losses(contracts: DataFrame, quotes: DataFrame, p: BookParams) -> tuple[DataFrame, int]:
    """``counter_party, day, loss`` of the live book on each past day's price moves, and the number of days.

    The whole book has NULL for its counterparty. Contracts are first added up
    per counterparty and code, as their losses are sums over both.
    """
    live = contracts.where(is_live(p.as_of)).select("counter_party", "code", *rollup_columns())
    exposure = live.groupBy("counter_party", "code").agg(F.sum("delta_cash").alias("d"), F.sum("gamma_cash").alias("g"))
    prices = usable_quotes(quotes).where(F.col("day") <= F.lit(p.as_of)).select("code", "day", "price")
    last = F.lag("price").over(Window.partitionBy("code").orderBy("day"))
    moves = prices.select("code", "day", (F.col("price") / last - 1).alias("m")).where(F.col("m").isNotNull())
    days = [r.day for r in prices.select("day").distinct().orderBy("day").collect()][1:]
    loss = -(F.col("d") * F.col("m") + F.col("g") * F.col("m") * F.col("m") / 2)
    lost = exposure.join(moves, "code").select("counter_party", "day", loss.alias("loss"))
    # A day on which none of a counterparty's codes moved counts with a loss of 0.
    parties = exposure.select("counter_party").distinct()
    still = parties.select("counter_party", F.explode(F.lit(days)).alias("day"), F.lit(0.0).alias("loss"))
    per_party = lost.union(still).groupBy("counter_party", "day").agg(F.sum("loss").alias("loss"))
    whole = per_party.groupBy("day").agg(F.sum("loss").alias("loss"))
    whole = whole.select(F.lit(None).cast("string").alias("counter_party"), "day", "loss")
    return per_party.where(F.col("counter_party").isNotNull()).union(whole), len(days)


def value_at_risk(contracts: DataFrame, quotes: DataFrame, p: BookParams) -> DataFrame:
    """Losses that 95% and 99% of past days stay under, and the mean of those beyond, per counterparty and in total."""
    losses, n = historical_losses(contracts, quotes, p)
    rank = F.row_number().over(Window.partitionBy("counter_party").orderBy(F.desc("loss"), "day"))
    ranked = losses.withColumn("rank", rank)
    at = lambda k, c="loss": F.max(F.when(F.col("rank") == k, F.col(c)))
    figures = ranked.groupBy("counter_party").agg(
        at(ceil(n / 20)).alias("var_95"),
        at(ceil(n / 100)).alias("var_99"),
        F.avg(F.when(F.col("rank") <= ceil(n / 100), F.col("loss"))).alias("shortfall_99"),
        at(1).alias("worst_loss"),
        at(1, "day").alias("worst_day"),
    )
    live = contracts.where(is_live(p.as_of))
    counts = live.where(F.col("counter_party").isNotNull()).groupBy("counter_party").agg(F.count("*").alias("n_contracts"))
    counts = counts.union(live.agg(F.count("*")).select(F.lit(None).cast("string"), "*"))
    named = figures.withColumnRenamed("counter_party", "_party")
    return counts.join(named, F.col("counter_party").eqNullSafe(F.col("_party"))).select("counter_party", "n_contracts", *figures.columns[1:])


# ---------------------------------------------------------------- registered queries


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each contract's change in value between risk reports by price, volatility, rate and time."""
    return attribution(
        read_table(spark, data_dir, "risk_reports"),
        read_contracts(spark, data_dir),
        resolved_quotes(spark, data_dir),
        read_calendar(spark, data_dir),
    )


def book_historical_var(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """What the live book would have lost on each past trading day's price moves, as value at risk and shortfall."""
    return value_at_risk(read_contracts(spark, data_dir), resolved_quotes(spark, data_dir), params)
