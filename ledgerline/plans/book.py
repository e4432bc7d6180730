"""The equity-derivatives contract book: ingest, legs, schedules, risk roll-up and reports.

A contract is one wide row whose fields mean different things per product
type. The jobs here turn it into a long *legs* table (option, premium and
exercise-fee legs) under one rule per product type, evaluated as ``when``
expressions in a single scan, and derive the schedules the pricing jobs need
(settlement ratios, accrual fixings, remaining observations, year fractions).

The risk roll-up, reconciliation with the daily report and the exposure
reports read the per-leg marks stored on each contract row. They are sums
over a short array per contract, computed with array functions inside the
row, so they need no shuffle until the final group-by (which aggregates
partially before it shuffles, so a hot underlying or counterparty is
reduced map-side).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.relational import latest_per_key, when_chain
from ledgerline.sources.schemas import GREEK_FIELDS
from ledgerline.sources.sinks import csv_export, output_path, replace_table
from ledgerline.sources.tables import read_csv_table, read_table

# The 28 product keys of the book, each with the display label the daily
# report uses for it.
PRODUCT_LABELS = (
    ("european_call", "欧式看涨"),
    ("european_put", "欧式看跌"),
    ("american_call", "美式看涨"),
    ("american_put", "美式看跌"),
    ("digital_call", "欧式二元看涨"),
    ("digital_put", "欧式二元看跌"),
    ("one_touch_up", "美式二元看涨"),
    ("one_touch_down", "美式二元看跌"),
    ("call_spread", "看涨价差"),
    ("put_spread", "看跌价差"),
    ("knock_out_call", "单向鲨鱼鳍看涨"),
    ("knock_out_participating", "自动赎回看涨价差"),
    ("knock_out_put", "单向鲨鱼鳍看跌"),
    ("double_knock_out", "双向鲨鱼鳍"),
    ("participating_call", "参与式看涨"),
    ("ladder_call", "三层阶梯看涨"),
    ("terminal_barrier_call", "欧式单向鲨鱼鳍看涨"),
    ("terminal_barrier_put", "欧式单向鲨鱼鳍看跌"),
    ("risk_reversal", "区间保护"),
    ("range_digital", "二元凸式"),
    ("snowball", "雪球看涨自动敲出赎回"),
    ("step_snowball", "逐步调整雪球看涨自动敲出赎回"),
    ("note_snowball", "收益凭证雪球"),
    ("autocall_up", "看涨自动敲出赎回"),
    ("autocall_down", "看跌自动敲出赎回"),
    ("step_autocall", "逐步调整看涨自动敲出赎回"),
    ("airbag", "安全气囊"),
    ("range_accrual", "区间累积"),
)
PRODUCT_TYPES = tuple(k for k, _ in PRODUCT_LABELS)

AUTOCALL_TYPES = ("autocall_up", "autocall_down", "step_autocall")
SNOWBALL_TYPES = ("snowball", "step_snowball", "note_snowball")
# Callable types whose barrier moves from one observation to the next.
STEPPED_TYPES = ("step_snowball", "note_snowball", "step_autocall")
CALLABLE_TYPES = ("snowball", "step_snowball", "note_snowball", "autocall_up", "step_autocall")
MEASURES = ("premium", "exercise_fee", "value", *GREEK_FIELDS)


@dataclass(frozen=True)
class BookParams:
    as_of: date = date(2021, 3, 31)
    trading_days_per_year: int = 250
    calendar_days_per_year: int = 365
    # Unexpired part of the valuation day, in trading days.
    rest: float = 0.0
    # Absolute tolerance of the reconciliation with the daily report.
    tolerance: float = 0.01
    product_types: tuple = PRODUCT_TYPES


DEFAULT_BOOK = BookParams()


# ---------------------------------------------------------------- inputs


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract book with its declared schema."""
    return read_table(spark, data_dir, "contracts")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading calendar, broadcast once its size is checked (it is a fixed-size dimension)."""
    return read_table(spark, data_dir, "trading_calendar")


def resolved_quotes(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """One closing row per (code, day): the highest revision wins over the first print.

    Quotes come from the data folder's table, or from a CSV export when its path is given.
    """
    if csv_path:
        quotes = read_csv_table(spark, csv_path, "market_quotes")
    else:
        quotes = read_table(spark, data_dir, "market_quotes")
    return latest_per_key(quotes, ["code", "day"], ["revision"])


def quotes_as_of(quotes: DataFrame, as_of: date) -> DataFrame:
    """Per code, the resolved quote of the latest day on or before ``as_of``."""
    return latest_per_key(quotes.where(F.col("day") <= F.lit(as_of)), ["code"], ["day"])


def is_live(as_of: date) -> Column:
    """Live: not yet ended, or ending after the valuation day."""
    return F.col("actual_end_date").isNull() | (F.col("actual_end_date") > F.lit(as_of))


def is_settled(as_of: date) -> Column:
    """Settled: ended on or before the valuation day."""
    return F.col("actual_end_date") <= F.lit(as_of)


def known_type() -> Column:
    """The product type is one of the book's 28 keys (exact match)."""
    return F.col("option_type").isin(*PRODUCT_TYPES)


def premium_pay_date() -> Column:
    """Swaps pay their premium on the delivery date, everything else on the start date."""
    return F.when(F.lower(F.col("contract_type")).contains("swap"), F.col("deal_date")).otherwise(
        F.col("begin_date")
    )


# ---------------------------------------------------------------- ingest


def book_states(contracts: DataFrame, p: BookParams = DEFAULT_BOOK) -> DataFrame:
    """State (live or settled) and acceptance of every contract.

    Only a live contract of an unknown product type is rejected: a settled
    one has no option leg, so its type does not matter.
    """
    live = is_live(p.as_of)
    rejected = live & ~known_type()
    return contracts.select(
        "contract_id",
        "option_type",
        "code",
        F.when(live, F.lit("live")).otherwise(F.lit("settled")).alias("state"),
        (~rejected).alias("accepted"),
        F.when(rejected, F.lit("unknown_type")).alias("reason"),
    )


def select_book(contracts: DataFrame, types=PRODUCT_TYPES, fields=None) -> DataFrame:
    """The contracts of the given product types, narrowed to ``fields`` when given."""
    rows = contracts.where(F.col("option_type").isin(*types))
    return rows if fields is None else rows.select(*fields)


def accepted_book(contracts: DataFrame, p: BookParams = DEFAULT_BOOK) -> DataFrame:
    """The book without live contracts of an unknown product type."""
    return contracts.where(~(is_live(p.as_of) & ~known_type()))


def contract_book_ingest(
    spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK, root: str | None = None
) -> DataFrame:
    """Read the book with its declared schema, write accepted contracts and rejects, return the states."""
    contracts = read_contracts(spark, data_dir)
    states = book_states(contracts, params)
    rejects = contracts.join(states.where(~F.col("accepted")).select("contract_id", "reason"), "contract_id")
    replace_table(rejects, output_path(spark, "rejects/contracts", root))
    replace_table(accepted_book(contracts, params), output_path(spark, "contract_book", root))
    return states


# ---------------------------------------------------------------- cash legs


def premium_legs_of(contracts: DataFrame) -> DataFrame:
    """The premium cash leg of every contract: quantity 1, not signed by the position."""
    return contracts.select(
        "contract_id",
        F.lit(1.0).alias("quantity"),
        F.col("premium_amount").alias("amount"),
        premium_pay_date().alias("pay_date"),
    )


def settled_legs_of(contracts: DataFrame, as_of: date) -> DataFrame:
    """Premium and exercise-fee legs of settled contracts (they have no option leg)."""
    settled = contracts.where(is_settled(as_of))
    legs = F.array(
        F.struct(
            F.lit("premium").alias("category"),
            F.col("premium_amount").alias("amount"),
            premium_pay_date().alias("pay_date"),
        ),
        F.struct(
            F.lit("exercise_fee").alias("category"),
            F.col("exercise_fee").alias("amount"),
            F.col("deal_date").alias("pay_date"),
        ),
    )
    return settled.select("contract_id", F.inline(legs)).select(
        "contract_id", "category", F.lit(1.0).alias("quantity"), "amount", "pay_date"
    )


# ---------------------------------------------------------------- option legs


def _c(name: str) -> Column:
    return F.col(name)


def _scaled(ratio: str) -> Column:
    return F.col(ratio) * F.col("initial_s")


def _dbl_array(*cols: Column) -> Column:
    return F.array(*[c.cast("double") for c in cols])


def _rules() -> dict[str, dict[str, Column]]:
    """One rule per product type: the option leg's fields as expressions of the contract row.

    N is ``actual_not_amt`` and S0 ``initial_s``; the Kh, Kl strikes and Bh,
    Bl barriers are the high and low strike and touch ratios times S0. Every
    quantity is later signed by ``pos``.
    """
    n_over_s0 = _c("actual_not_amt") / _c("initial_s")
    n_times_p = _c("actual_not_amt") * _c("p_ratio")
    n = _c("actual_not_amt")
    kh, kl = _scaled("h_strike_ratio"), _scaled("l_strike_ratio")
    bh, bl = _scaled("h_touch_ratio"), _scaled("l_touch_ratio")
    rebate_s0 = _c("rebate") * _c("initial_s")
    snowball_premium_rate = _c("pre_pay_fee") * _c("pre_pay_fee_revenue") + F.try_divide(_c("premium"), _c("p_ratio")) * _c("pos")
    autocall_fee = F.try_divide(_c("premium") * _c("pos"), _c("p_ratio"))

    def snowball(step: Column | None) -> dict[str, Column]:
        rule = {
            "quantity": n_over_s0,
            "up_barrier": bh,
            "knock_in_barrier": bl,
            "strikes": _dbl_array(kh, kl),
            "coupon": _c("rebate"),
            "premium_rate": snowball_premium_rate,
            "sales_fee": _c("sales_fee"),
            "knocked_in": _c("knock_in_date").isNotNull(),
        }
        if step is not None:
            rule["barrier_step"] = step
        return rule

    def autocall(direction: str, barrier: Column, step: Column | None) -> dict[str, Column]:
        rule = {
            "quantity": n_over_s0,
            "barrier_direction": F.lit(direction),
            "up_barrier" if direction == "up" else "down_barrier": barrier,
            "payouts": _dbl_array(rebate_s0),
            "fee_rate": autocall_fee,
        }
        if step is not None:
            rule["barrier_step"] = step
        return rule

    return {
        "european_call": {
            "quantity": n_over_s0,
            "exercise": F.lit("european"),
            "right": F.lit("call"),
            "strikes": _dbl_array(kh),
        },
        "european_put": {
            "quantity": n_over_s0,
            "exercise": F.lit("european"),
            "right": F.lit("put"),
            "strikes": _dbl_array(kl),
        },
        "american_call": {
            "quantity": n_over_s0,
            "exercise": F.lit("american"),
            "right": F.lit("call"),
            "strikes": _dbl_array(kh),
        },
        "american_put": {
            "quantity": n_over_s0,
            "exercise": F.lit("american"),
            "right": F.lit("put"),
            "strikes": _dbl_array(kl),
        },
        "digital_call": {
            "quantity": n_times_p,
            "exercise": F.lit("european"),
            "right": F.lit("call"),
            "strikes": _dbl_array(kh),
            "payouts": _dbl_array(_c("rebate")),
        },
        "digital_put": {
            "quantity": n_times_p,
            "exercise": F.lit("european"),
            "right": F.lit("put"),
            "strikes": _dbl_array(kl),
            "payouts": _dbl_array(_c("rebate")),
        },
        "one_touch_up": {
            "quantity": n_times_p,
            "exercise": F.lit("american"),
            "barrier_direction": F.lit("up"),
            "up_barrier": bh,
            "payouts": _dbl_array(_c("rebate")),
        },
        "one_touch_down": {
            "quantity": n_times_p,
            "exercise": F.lit("american"),
            "barrier_direction": F.lit("down"),
            "down_barrier": bl,
            "payouts": _dbl_array(_c("rebate")),
        },
        "call_spread": {"quantity": n_over_s0, "right": F.lit("call"), "strikes": _dbl_array(kl, kh)},
        "put_spread": {"quantity": n_over_s0, "right": F.lit("put"), "strikes": _dbl_array(kl, kh)},
        "knock_out_call": {
            "quantity": n_over_s0,
            "right": F.lit("call"),
            "strikes": _dbl_array(kh),
            "barrier_direction": F.lit("up"),
            "up_barrier": bh,
            "payouts": _dbl_array(rebate_s0),
        },
        # The participating knock-out uses p_ratio where the participating call uses p_ratio1.
        "knock_out_participating": {
            "quantity": n_over_s0,
            "right": F.lit("call"),
            "strikes": _dbl_array(kl, kh),
            "barrier_direction": F.lit("up"),
            "up_barrier": bh,
            "payouts": _dbl_array(rebate_s0),
            "ratios": _dbl_array(_c("p_ratio"), _c("p_ratio2")),
        },
        "knock_out_put": {
            "quantity": n_over_s0,
            "right": F.lit("put"),
            "strikes": _dbl_array(kl),
            "barrier_direction": F.lit("down"),
            "down_barrier": bl,
            "payouts": _dbl_array(rebate_s0),
        },
        "double_knock_out": {
            "quantity": n_over_s0,
            "strikes": _dbl_array(kl, kh),
            "up_barrier": bh,
            "down_barrier": bl,
            "payouts": _dbl_array(rebate_s0, rebate_s0),
        },
        "participating_call": {
            "quantity": n_over_s0,
            "right": F.lit("call"),
            "strikes": _dbl_array(kl, kh),
            "ratios": _dbl_array(_c("p_ratio1"), _c("p_ratio2")),
        },
        "ladder_call": {
            "quantity": n,
            "right": F.lit("call"),
            "strikes": _dbl_array(kl, kh),
            "payouts": _dbl_array(_c("rebate"), _c("rebate2")),
        },
        "terminal_barrier_call": {
            "quantity": n_over_s0,
            "exercise": F.lit("european"),
            "right": F.lit("call"),
            "strikes": _dbl_array(kh),
            "barrier_direction": F.lit("up"),
            "up_barrier": bh,
            "payouts": _dbl_array(rebate_s0),
        },
        "terminal_barrier_put": {
            "quantity": n_over_s0,
            "exercise": F.lit("european"),
            "right": F.lit("put"),
            "strikes": _dbl_array(kl),
            "barrier_direction": F.lit("down"),
            "down_barrier": bl,
            "payouts": _dbl_array(rebate_s0),
        },
        "risk_reversal": {
            "quantity": n_over_s0,
            "strikes": _dbl_array(kl, kh, bl, bh),
            "ratios": _dbl_array(_c("p_ratio"), _c("p_ratio"), _c("p_ratio"), _c("p_ratio")),
        },
        "range_digital": {
            "quantity": n,
            "right": F.lit("put"),
            "strikes": _dbl_array(kl, kh),
            "payouts": _dbl_array(_c("rebate")),
        },
        "snowball": snowball(None),
        # The knock-out step of step and note snowballs is a ratio of the start level, not a price.
        "step_snowball": snowball(_c("rebate3")),
        "note_snowball": snowball(_c("rebate3")),
        "autocall_up": autocall("up", bh, None),
        "autocall_down": autocall("down", bl, None),
        "step_autocall": autocall("up", bh, _c("rebate3") * _c("initial_s")),
        # Airbag strikes are Kh, Bh, Kh with participation p_ratio1, p_ratio1, p_ratio2.
        "airbag": {
            "quantity": n_over_s0,
            "strikes": _dbl_array(kh, bh, kh),
            "ratios": _dbl_array(_c("p_ratio1"), _c("p_ratio1"), _c("p_ratio2")),
            "knock_in_barrier": bl,
            "knocked_in": _c("knock_in_date").isNotNull(),
        },
        "range_accrual": {
            "quantity": n_times_p,
            "range_low": kl,
            "range_high": kh,
            "payouts": _dbl_array(_c("rebate")),
        },
    }


OPTION_FIELDS = (
    ("exercise", T.StringType()),
    ("right", T.StringType()),
    ("barrier_direction", T.StringType()),
    ("strikes", T.ArrayType(T.DoubleType())),
    ("ratios", T.ArrayType(T.DoubleType())),
    ("payouts", T.ArrayType(T.DoubleType())),
    ("up_barrier", T.DoubleType()),
    ("down_barrier", T.DoubleType()),
    ("knock_in_barrier", T.DoubleType()),
    ("barrier_step", T.DoubleType()),
    ("coupon", T.DoubleType()),
    ("premium_rate", T.DoubleType()),
    ("fee_rate", T.DoubleType()),
    ("sales_fee", T.DoubleType()),
    ("knocked_in", T.BooleanType()),
    ("range_low", T.DoubleType()),
    ("range_high", T.DoubleType()),
)


def settlement_ratio_array() -> Column:
    """Per observation date: (days since the start + days from expiry to delivery) / maturity days."""
    return F.transform(
        F.col("ob_ser_date"),
        lambda d: F.try_divide(
            (F.datediff(d, F.col("begin_date")) + F.datediff(F.col("deal_date"), F.col("end_date"))).cast("double"),
            F.col("maturity").cast("double"),
        ),
    )


def option_legs_of(contracts: DataFrame, as_of: date) -> DataFrame:
    """One option leg per live contract of a known type, from the rule of its type.

    Each field is one ``when`` chain over the product types, so the whole
    rule table is evaluated in a single projection of the contract scan.
    """
    rules = _rules()
    live = contracts.where(is_live(as_of) & known_type())
    typ = F.col("option_type")
    fields = []
    for name, dtype in OPTION_FIELDS:
        branches = [(typ == F.lit(k), rule[name].cast(dtype)) for k, rule in rules.items() if name in rule]
        fields.append(when_chain(branches, F.lit(None).cast(dtype)).alias(name))
    quantity = when_chain([(typ == F.lit(k), rule["quantity"]) for k, rule in rules.items()]) * F.col("pos")
    dated = F.col("option_type").isin(*SNOWBALL_TYPES, *AUTOCALL_TYPES)
    labels = F.create_map(*[x for k, v in PRODUCT_LABELS for x in (F.lit(k), F.lit(v))])
    return live.select(
        "contract_id",
        "option_type",
        labels[F.col("option_type")].alias("label"),
        "code",
        quantity.cast("double").alias("quantity"),
        *fields,
        F.col("initial_s").alias("initial_spot"),
        "begin_date",
        F.col("end_date").alias("expiry"),
        F.col("deal_date").alias("delivery"),
        F.when(dated, F.array_sort(F.col("ob_ser_date"))).alias("observation_dates"),
        F.when(F.col("option_type").isin(*AUTOCALL_TYPES), settlement_ratio_array()).alias("settlement_ratios"),
        "knock_in_date",
    )


def legs_of(
    contracts: DataFrame, as_of: date, fixings: DataFrame | None = None
) -> DataFrame:
    """The long legs table of the accepted book: option, premium and exercise-fee legs.

    ``fixings`` (contract_id, day, price) attaches each range accrual's
    observation days and known closes as a ``day -> price`` map.
    """
    book = accepted_book(contracts, BookParams(as_of=as_of))
    options = option_legs_of(book, as_of).withColumn("category", F.lit("option"))
    if fixings is not None:
        per_contract = fixings.groupBy("contract_id").agg(
            F.map_from_entries(F.collect_list(F.struct("day", "price"))).alias("fixings")
        )
        options = options.join(per_contract, "contract_id", "left")
    premium = premium_legs_of(book).join(book.select("contract_id", "option_type", "code"), "contract_id")
    premium = premium.withColumn("category", F.lit("premium"))
    fees = settled_legs_of(book, as_of).where(F.col("category") == "exercise_fee")
    fees = fees.join(book.select("contract_id", "option_type", "code"), "contract_id")
    legs = options.unionByName(premium, allowMissingColumns=True).unionByName(fees, allowMissingColumns=True)
    leg_no = F.when(F.col("category") == "option", 1).when(F.col("category") == "premium", 2).otherwise(3)
    front = ["contract_id", "category", "option_type", "code", "quantity", "amount", "pay_date"]
    return legs.withColumn("leg_no", leg_no).select(*front, "leg_no", *[c for c in legs.columns if c not in front])


# ---------------------------------------------------------------- schedules


def settlement_ratio_rows(contracts: DataFrame) -> DataFrame:
    """One row per autocall observation date with its early-settlement ratio."""
    autocalls = contracts.where(F.col("option_type").isin(*AUTOCALL_TYPES))
    rows = autocalls.select(
        "contract_id",
        F.posexplode(F.arrays_zip(F.col("ob_ser_date").alias("obs_date"), settlement_ratio_array().alias("ratio"))),
    )
    return rows.select(
        "contract_id",
        (F.col("pos") + 1).cast("int").alias("obs_no"),
        F.col("col.obs_date").alias("obs_date"),
        F.col("col.ratio").alias("ratio"),
    )


def accrual_days(contracts: DataFrame, calendar: DataFrame, as_of: date) -> DataFrame:
    """Observation days of live range accruals: the start day, then every trading day to expiry.

    Each contract's days are generated with ``sequence`` and kept by an
    equi-join to the calendar, so no range join is needed.
    """
    ra = contracts.where(is_live(as_of) & (F.col("option_type") == "range_accrual"))
    later = ra.select(
        "contract_id",
        "code",
        F.explode(
            F.when(F.col("end_date") > F.col("begin_date"), F.sequence(F.date_add("begin_date", 1), F.col("end_date")))
        ).alias("day"),
    )
    trading = calendar.where(F.col("is_trading")).select("day")
    later = later.join(trading, "day")
    first = ra.select("contract_id", "code", F.col("begin_date").alias("day"))
    return first.unionByName(later)


def fixings_of(days: DataFrame, quotes: DataFrame, as_of: date) -> DataFrame:
    """Attach the resolved close to each day up to the valuation day (NULL after it or when missing)."""
    q = quotes.where(F.col("day") <= F.lit(as_of)).select("code", "day", "price")
    return days.join(q, ["code", "day"], "left").select("contract_id", "day", "price")


def with_ordinal(df: DataFrame, calendar: DataFrame, day_col: str, out: str) -> DataFrame:
    """Add the calendar's running trading-day count of ``day_col`` (NULL outside the calendar)."""
    cal = calendar.select(F.col("day").alias(f"_{out}_day"), F.col("ordinal").alias(out))
    return df.join(cal, df[day_col] == cal[f"_{out}_day"], "left").drop(f"_{out}_day")


def valuation_ordinal(calendar: DataFrame, as_of: date) -> int | None:
    """The calendar's trading-day count of the valuation day (one looked-up row), or None outside it."""
    row = calendar.where(F.col("day") == F.lit(as_of)).select("ordinal").first()
    return None if row is None else int(row["ordinal"])


def with_valuation_ordinal(df: DataFrame, calendar: DataFrame, as_of: date, out: str = "ord_a") -> DataFrame:
    """Add the valuation day's trading-day count as a constant column (no join)."""
    return df.withColumn(out, F.lit(valuation_ordinal(calendar, as_of)).cast("int"))


def signed_years(contracts: DataFrame, calendar: DataFrame, p: BookParams) -> DataFrame:
    """Trading-day years from the valuation day to expiry, negative when expiry is earlier."""
    live = contracts.where(is_live(p.as_of)).select("contract_id", "end_date")
    df = with_ordinal(with_valuation_ordinal(live, calendar, p.as_of), calendar, "end_date", "ord_end")
    base = (F.col("ord_end") - F.col("ord_a")).cast("double")
    rest = F.lit(float(p.rest))
    years = (base + rest) / F.lit(float(p.trading_days_per_year))
    return df.select("contract_id", years.alias("years"))


def _floor_zero(c: Column) -> Column:
    # ``greatest`` skips NULLs, so keep a NULL input NULL explicitly.
    return F.when(c.isNotNull(), F.greatest(F.lit(0.0), c))


def inclusive_years(contracts: DataFrame, calendar: DataFrame, p: BookParams) -> DataFrame:
    """Trading-day and calendar-day years to expiry counting both ends, floored at zero."""
    live = contracts.where(is_live(p.as_of)).select("contract_id", "end_date")
    df = with_ordinal(with_valuation_ordinal(live, calendar, p.as_of), calendar, "end_date", "ord_end")
    trading = (F.col("ord_end") - F.col("ord_a") + 1).cast("double") / F.lit(float(p.trading_days_per_year))
    cal = (F.datediff("end_date", F.lit(p.as_of)) + 1).cast("double") / F.lit(float(p.calendar_days_per_year))
    return df.select(
        "contract_id", _floor_zero(trading).alias("trading_years"), _floor_zero(cal).alias("calendar_years")
    )


def schedule_rows(
    contracts: DataFrame, calendar: DataFrame, quotes: DataFrame, p: BookParams, types=CALLABLE_TYPES
) -> DataFrame:
    """Remaining observations of live callable contracts, with time, accrual, discount and barrier.

    Dates after the valuation day are kept; a contract with none keeps its
    last date. Times are trading-day years from the valuation day. Snowballs
    are discounted over calendar days, autocalls over trading days
    (``pay_years``). The barrier of ``STEPPED_TYPES`` steps up by ``rebate3`` of
    the start level per observation, counted from the contract's first (down
    autocalls start from the low touch ratio). Each row also carries the
    settlement ratio of its date.
    """
    callable_ = contracts.where(is_live(p.as_of) & F.col("option_type").isin(*types) & (F.size("ob_ser_date") > 0))
    base = F.when(F.col("option_type") == "autocall_down", F.col("l_touch_ratio")).otherwise(F.col("h_touch_ratio"))
    obs = callable_.select(
        "contract_id",
        "option_type",
        "code",
        "begin_date",
        "end_date",
        "deal_date",
        "maturity",
        "initial_s",
        base.alias("_base"),
        F.when(F.col("option_type").isin(*STEPPED_TYPES), F.coalesce("rebate3", F.lit(0.0)))
        .otherwise(0.0)
        .alias("_step"),
        F.size("ob_ser_date").alias("_n"),
        F.posexplode(F.array_sort("ob_ser_date")).alias("k", "obs_date"),
    )
    after = F.col("obs_date") > F.lit(p.as_of)
    # A date is kept when it is after the valuation day, or when it is the last and no date is.
    last_after = F.max(F.when(after, F.col("k"))).over(Window.partitionBy("contract_id"))
    kept = obs.withColumn("_any_after", last_after.isNotNull()).where(
        after | (~F.col("_any_after") & (F.col("k") == F.col("_n") - 1))
    )
    kept = with_ordinal(with_valuation_ordinal(kept, calendar, p.as_of), calendar, "obs_date", "ord_obs")
    rates = quotes_as_of(quotes, p.as_of).select("code", F.col("r").alias("_r"))
    kept = kept.join(rates, "code", "left")
    t = (F.col("ord_obs") - F.col("ord_a")).cast("double") / F.lit(float(p.trading_days_per_year))
    prev_t = F.lag("t").over(Window.partitionBy("contract_id").orderBy("k"))
    ratio = F.try_divide(
        (F.datediff("obs_date", "begin_date") + F.datediff("deal_date", "end_date")).cast("double"),
        F.col("maturity").cast("double"),
    )
    calendar_years = F.datediff("obs_date", F.lit(p.as_of)).cast("double") / F.lit(float(p.calendar_days_per_year))
    pay_years = F.when(F.col("option_type").isin(*SNOWBALL_TYPES), calendar_years).otherwise(F.col("t"))
    return kept.withColumn("t", t).withColumn("pay_years", pay_years).select(
        "contract_id",
        "option_type",
        "code",
        F.col("k").cast("int").alias("k"),
        "obs_date",
        "t",
        (F.col("t") - F.coalesce(prev_t, F.lit(0.0))).alias("gap"),
        (F.datediff("obs_date", "begin_date").cast("double") / F.lit(float(p.calendar_days_per_year))).alias("accrual"),
        "pay_years",
        F.exp(-F.col("_r") * F.col("pay_years")).alias("discount"),
        (F.col("initial_s") * (F.col("_base") + F.col("k") * F.col("_step"))).alias("barrier"),
        ratio.alias("ratio"),
    )


def schedule_of(contracts: DataFrame, calendar: DataFrame, quotes: DataFrame, p: BookParams) -> DataFrame:
    """Remaining observations of live callable contracts (the contract-facing columns)."""
    rows = schedule_rows(contracts, calendar, quotes, p)
    return rows.select("contract_id", "k", "obs_date", "t", "gap", "accrual", "discount", "barrier")


# ---------------------------------------------------------------- risk roll-up


def _mark_sum(category: str, field: str) -> Column:
    """Sum of one field over the contract's leg marks of one category; NULL marks count 0."""
    marks = F.filter(F.col("leg_marks"), lambda m: m["category"] == F.lit(category))
    return F.aggregate(marks, F.lit(0.0), lambda acc, m: acc + F.coalesce(m[field], F.lit(0.0)))


def rollup_columns() -> list[Column]:
    """The twelve summed measures of the leg marks, as column expressions over one contract row."""
    cols = [_mark_sum("premium", "value").alias("premium"), _mark_sum("exercise_fee", "value").alias("exercise_fee")]
    cols += [_mark_sum("option", g).alias(g) for g in ("value", *GREEK_FIELDS)]
    return cols


def risk_rollup(contracts: DataFrame) -> DataFrame:
    """Twelve measures per contract summed from its leg marks, in the same scan (no shuffle)."""
    return contracts.select("contract_id", *rollup_columns())


def reconciliation(contracts: DataFrame, tolerance: float = DEFAULT_BOOK.tolerance) -> DataFrame:
    """Computed roll-up beside the reported figures, for contracts present on either side.

    Both sides live on the contract row, so the outer match is a projection:
    a contract with marks is on the computed side, one with a report on the
    reported side.
    """
    has_computed = F.size("leg_marks") > 0
    has_reported = F.col("reported").isNotNull()
    rows = contracts.where(has_computed | has_reported).select(
        "contract_id", "option_type", has_computed.alias("_c"), has_reported.alias("_r"), *rollup_columns(), "reported"
    )
    side = F.when(F.col("_c") & F.col("_r"), "both").when(F.col("_c"), "computed_only").otherwise("reported_only")
    pairs = []
    checks = []
    for m in MEASURES:
        comp = F.when(F.col("_c"), F.col(m))
        rep = F.col(f"reported.{m}")
        pairs += [comp.alias(f"computed_{m}"), rep.alias(f"reported_{m}")]
        checks.append((comp.isNull() & rep.isNull()) | (F.abs(comp - rep) <= F.lit(tolerance)))
    ok = F.col("_c") & F.col("_r")
    for c in checks:
        ok = ok & F.coalesce(c, F.lit(False))
    return rows.select("contract_id", "option_type", side.alias("side"), *pairs, ok.alias("ok"))


def _flag(c: Column, yes: str, no: str) -> Column:
    return F.when(c, F.lit(yes)).otherwise(F.lit(no))


def trade_report_of(contracts: DataFrame) -> DataFrame:
    """The 54-field trade report: scaled strikes and barriers, premiums, marks and flags.

    Fields the book does not carry (front premium, maximum payment,
    intrinsic value, status and scale fields) are typed NULLs.
    """
    s0 = F.col("initial_s")
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    return contracts.select(
        "id",
        "contract_id",
        "counter_party",
        "contract_type",
        "option_type",
        "code",
        "not_amt",
        "maturity",
        "begin_date",
        "end_date",
        "deal_date",
        "initial_s",
        (F.col("h_strike_ratio") * s0).alias("high_strike"),
        (F.col("l_strike_ratio") * s0).alias("low_strike"),
        (F.col("h_touch_ratio") * s0).alias("high_barrier"),
        (F.col("l_touch_ratio") * s0).alias("low_barrier"),
        F.col("rebate2").alias("floating_rate_1"),
        F.col("rebate3").alias("floating_rate_2"),
        F.col("rebate4").alias("floating_rate_3"),
        "rebate",
        (F.col("actual_not_amt") * F.col("total_premium")).alias("contract_premium_amount"),
        (F.col("actual_not_amt") * F.col("minimum_premium") * F.col("p_ratio")).alias("minimum_premium_amount"),
        null_d.alias("front_premium"),
        "actual_not_amt",
        _mark_sum("premium", "value").alias("actual_premium_amount"),
        _mark_sum("exercise_fee", "value").alias("exercise_fee"),
        null_d.alias("max_payment"),
        null_d.alias("intrinsic_value"),
        _mark_sum("option", "value").alias("market_value"),
        *[_mark_sum("option", g).alias(g) for g in GREEK_FIELDS],
        null_s.alias("premium_payment_time"),
        null_s.alias("contract_status"),
        null_d.alias("investment_scale"),
        null_s.alias("contract_state"),
        "p_ratio",
        "actual_end_date",
        F.array_join(F.transform("ob_ser_date", lambda d: F.date_format(d, "yyyy-MM-dd")), ",").alias(
            "observation_dates"
        ),
        null_d.alias("pre_pay_amount"),
        "pre_pay_fee_revenue",
        "pre_pay_fee_get",
        null_d.alias("new_investment_scale"),
        "sales_fee",
        _flag(F.col("pos") > 0, "sell", "buy").alias("direction"),
        _flag(F.col("off_set") > 0, "yes", "no").alias("off_set"),
        null_s.alias("is_stock"),
        _flag(F.col("cross_border") > 0, "yes", "no").alias("is_cross_border"),
    )


RECONCILE_HEADERS = ("Contract ID", "Side") + tuple(
    f"{side} {m.replace('_', ' ')}" for m in MEASURES for side in ("Computed", "Reported")
) + ("Within tolerance",)


# ---------------------------------------------------------------- cash flows and exposures


def cashflow_calendar(contracts: DataFrame, as_of: date) -> DataFrame:
    """Premium and exercise-fee cash flows per payment day and counterparty."""
    premium = premium_legs_of(contracts).select(
        "contract_id", "pay_date", F.col("amount").alias("_premium"), F.lit(None).cast("double").alias("_fee")
    )
    fees = settled_legs_of(contracts, as_of).where(F.col("category") == "exercise_fee")
    fees = fees.select("contract_id", "pay_date", F.lit(None).cast("double").alias("_premium"), F.col("amount").alias("_fee"))
    legs = premium.unionByName(fees).join(contracts.select("contract_id", "counter_party"), "contract_id")
    # One row per contract and day first, so the distinct count needs no second pass.
    per_contract = legs.groupBy("pay_date", "counter_party", "contract_id").agg(
        F.sum("_premium").alias("_premium"), F.sum("_fee").alias("_fee")
    )
    return per_contract.groupBy("pay_date", "counter_party").agg(
        F.coalesce(F.sum("_premium"), F.lit(0.0)).alias("premium"),
        F.coalesce(F.sum("_fee"), F.lit(0.0)).alias("exercise_fee"),
        F.count("*").alias("n_contracts"),
    )


def exposure_by_underlying(contracts: DataFrame, as_of: date) -> DataFrame:
    """Live contract count, signed notional, cash delta and vega per underlying."""
    live = contracts.where(is_live(as_of))
    return (
        live.select(
            "code",
            (F.col("actual_not_amt") * F.col("pos")).alias("_notional"),
            _mark_sum("option", "delta_cash").alias("_delta_cash"),
            _mark_sum("option", "vega").alias("_vega"),
        )
        .groupBy("code")
        .agg(
            F.count("*").alias("n_live"),
            F.sum("_notional").alias("signed_notional"),
            F.sum("_delta_cash").alias("delta_cash"),
            F.sum("_vega").alias("vega"),
        )
    )


def exposure_by_counterparty(contracts: DataFrame, as_of: date) -> DataFrame:
    """Live contract count, option value and premium amount per counterparty."""
    live = contracts.where(is_live(as_of))
    return (
        live.select("counter_party", _mark_sum("option", "value").alias("_value"), "premium_amount")
        .groupBy("counter_party")
        .agg(
            F.count("*").alias("n_live"),
            F.sum("_value").alias("value"),
            F.sum("premium_amount").alias("premium_amount"),
        )
    )


# ---------------------------------------------------------------- quotes


CLOSES = "code string, day date, price double, sigma double"


def volatility_report(closes: DataFrame, trading_days_per_year: int = DEFAULT_BOOK.trading_days_per_year) -> DataFrame:
    """Realised volatility of each underlying and month beside the one quoted on the month's last day.

    ``closes`` has one ``code, day, price, sigma`` row per day; days without a
    positive price are passed over. A return belongs to the month of its later day.
    """
    by_day = Window.partitionBy("code").orderBy("day")
    priced = closes.where("price > 0").select(
        "code", "day", "sigma", F.log(F.col("price") / F.lag("price").over(by_day)).alias("_return")
    )
    return (
        priced.groupBy("code", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(
            F.count("_return").alias("n_returns"),
            (F.stddev_samp("_return") * trading_days_per_year**0.5).alias("realised"),
            F.max_by("sigma", "day").alias("quoted"),
        )
        .withColumn("gap", F.col("realised") - F.col("quoted"))
    )


def volatility_check(spark: SparkSession, csv_path: str, root: str | None = None) -> DataFrame:
    """Read a CSV price history (with a header) and write the volatility report, sorted by underlying and month."""
    closes = spark.read.schema(CLOSES).option("header", True).csv(csv_path)
    path = output_path(spark, "volatility_check", root)
    return replace_table(volatility_report(closes).orderBy("code", "month"), path)


def quote_states(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolved quotes split into usable rows and quarantined rows (NULL price or non-positive volatility)."""
    resolved = resolved_quotes(spark, data_dir, csv_path)
    bad = F.col("price").isNull() | F.col("sigma").isNull() | (F.col("sigma") <= 0)
    reason = F.when(F.col("price").isNull(), "null_price").otherwise("non_positive_sigma")
    return resolved.where(~bad), resolved.where(bad).withColumn("reason", reason)


# ---------------------------------------------------------------- registered queries


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_contracts(spark, data_dir)


def premium_legs(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """The premium cash leg of every contract."""
    return premium_legs_of(_book(spark, data_dir))


def settled_legs(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Premium and exercise-fee legs of the settled contracts."""
    return settled_legs_of(_book(spark, data_dir), params.as_of)


def vanilla_option_legs(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Option legs of live European and American calls and puts."""
    legs = option_legs_of(_book(spark, data_dir), params.as_of)
    legs = legs.where(F.col("option_type").isin("european_call", "european_put", "american_call", "american_put"))
    return legs.select(
        "contract_id",
        "code",
        "quantity",
        "exercise",
        "right",
        F.col("strikes")[0].alias("strike"),
        "expiry",
        "delivery",
    )


def digital_option_legs(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Option legs of live European digitals and one-touch contracts."""
    legs = option_legs_of(_book(spark, data_dir), params.as_of)
    legs = legs.where(F.col("option_type").isin("digital_call", "digital_put", "one_touch_up", "one_touch_down"))
    touch = F.col("option_type").startswith("one_touch")
    up = F.col("option_type").isin("digital_call", "one_touch_up")
    level = F.when(touch & up, F.col("up_barrier")).when(touch, F.col("down_barrier")).otherwise(F.col("strikes")[0])
    return legs.select(
        "contract_id",
        "code",
        "quantity",
        F.when(touch, "one_touch").otherwise("digital").alias("kind"),
        F.when(up, "up").otherwise("down").alias("direction"),
        level.alias("level"),
        F.col("payouts")[0].alias("payout"),
        "expiry",
        "delivery",
    )


def spread_option_legs(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Option legs of live call and put spreads."""
    legs = option_legs_of(_book(spark, data_dir), params.as_of)
    legs = legs.where(F.col("option_type").isin("call_spread", "put_spread"))
    return legs.select(
        "contract_id",
        "code",
        "quantity",
        "right",
        F.col("strikes")[0].alias("strike_low"),
        F.col("strikes")[1].alias("strike_high"),
        "expiry",
        "delivery",
    )


def settlement_ratios(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Early-settlement ratio of each autocall observation date."""
    return settlement_ratio_rows(_book(spark, data_dir))


def accrual_fixings(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Observation days of live range accruals with the closes known by the valuation day."""
    days = accrual_days(_book(spark, data_dir), read_calendar(spark, data_dir), params.as_of)
    return fixings_of(days, resolved_quotes(spark, data_dir), params.as_of)


def contract_legs(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """The legs table of the accepted book: option, premium and exercise-fee legs."""
    contracts = _book(spark, data_dir)
    fixings = accrual_fixings(spark, data_dir, params)
    return legs_of(contracts, params.as_of, fixings)


def signed_year_fraction(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Per live contract: signed trading-day year fraction from the valuation day to expiry."""
    return signed_years(_book(spark, data_dir), read_calendar(spark, data_dir), params)


def inclusive_year_fraction(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Per live contract: inclusive trading-day and calendar-day year fractions to expiry."""
    return inclusive_years(_book(spark, data_dir), read_calendar(spark, data_dir), params)


def remaining_schedule(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Per live callable contract: future observations with time, gap, accrual, discount and barrier."""
    return schedule_of(_book(spark, data_dir), read_calendar(spark, data_dir), resolved_quotes(spark, data_dir), params)


def contract_risk_rollup(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Per contract: premium, exercise fee, value and nine Greeks summed from its leg marks."""
    return risk_rollup(_book(spark, data_dir))


def valuation_reconcile(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Computed roll-up beside the daily report's figures for contracts on either side, with a tolerance flag."""
    return reconciliation(_book(spark, data_dir), params.tolerance).drop("option_type")


def trade_report(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """The 54-field trade report of every contract."""
    return trade_report_of(_book(spark, data_dir))


def book_valuation_report(
    spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK, root: str | None = None
) -> DataFrame:
    """Load the book, reconcile the roll-up with the report, export both CSV files, return the reconciliation."""
    contracts = select_book(_book(spark, data_dir), params.product_types)
    rec = reconciliation(contracts, params.tolerance).drop("option_type")
    csv_export(rec, output_path(spark, "book_valuation/reconciliation_csv", root), RECONCILE_HEADERS)
    report = trade_report_of(contracts)
    csv_export(report, output_path(spark, "book_valuation/trade_report_csv", root), report.columns)
    return rec


def quote_ingest(
    spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK, root: str | None = None, csv_path: str | None = None
) -> DataFrame:
    """Resolve resent prints, quarantine unusable rows and return the clean quotes."""
    good, bad = quote_states(spark, data_dir, csv_path)
    replace_table(bad, output_path(spark, "quarantine/market_quotes", root))
    return good


def premium_cashflow_calendar(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Premium and exercise-fee cash flows of the book per payment day and counterparty."""
    return cashflow_calendar(_book(spark, data_dir), params.as_of)


def underlying_exposure(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Per underlying: live contracts, signed notional, cash delta and vega of option legs."""
    return exposure_by_underlying(_book(spark, data_dir), params.as_of)


def counterparty_exposure(spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK) -> DataFrame:
    """Per counterparty: live contracts, option value from leg marks and premium amount."""
    return exposure_by_counterparty(_book(spark, data_dir), params.as_of)


def barrier_events(contracts: DataFrame, quotes: DataFrame, as_of: date) -> DataFrame:
    """First knock-out and knock-in day of each snowball contract by closing prices, against what the book says.

    Knock-out counts on observation days, at a barrier that moves by ``rebate3``
    per observation for stepped types; knock-in counts on any day before it.
    """
    snow = contracts.where(F.col("option_type").isin(*SNOWBALL_TYPES))
    step = F.when(F.col("option_type") == "snowball", 0.0).otherwise(F.coalesce("rebate3", F.lit(0.0)))
    terms = snow.select(
        "contract_id", F.col("code").alias("_code"), "begin_date", "initial_s", "h_touch_ratio", "l_touch_ratio",
        step.alias("_step"), F.array_sort("ob_ser_date").alias("_observed"),
        F.least(F.lit(as_of), "end_date", "actual_end_date").alias("_until"),
    )
    closes = quotes.where(F.col("price").isNotNull()).select("code", "day", "price")
    in_term = (F.col("day") > F.col("begin_date")) & (F.col("day") <= F.col("_until"))
    days = terms.join(closes, (F.col("_code") == F.col("code")) & in_term)
    place = F.array_position("_observed", F.col("day"))
    out = (place > 0) & (F.col("price") >= F.col("initial_s") * (F.col("h_touch_ratio") + (place - 1) * F.col("_step")))
    low = F.col("price") <= F.col("initial_s") * F.col("l_touch_ratio")
    hits = days.groupBy("contract_id").agg(
        F.min(F.when(out, F.col("day"))).alias("knock_out_day"), F.min(F.when(low, F.col("day"))).alias("_low_day")
    )
    before = F.col("knock_out_day").isNull() | (F.col("_low_day") < F.col("knock_out_day"))
    knock_in = F.when(before, F.col("_low_day"))
    return snow.join(hits, "contract_id", "left").select(
        "contract_id", "code", "knock_out_day", knock_in.alias("knock_in_day"),
        (F.col("knock_out_day").isNotNull() & is_live(as_of)).alias("missed_knock_out"),
        (~knock_in.eqNullSafe(F.col("knock_in_date"))).alias("knock_in_differs"),
    )


def barrier_event_audit(
    spark: SparkSession, data_dir: str, params: BookParams = DEFAULT_BOOK, root: str | None = None
) -> DataFrame:
    """Replay closes against every snowball's barriers; contracts that the book has wrong go to an exceptions table."""
    events = barrier_events(read_contracts(spark, data_dir), resolved_quotes(spark, data_dir), params.as_of)
    wrong = events.where(F.col("missed_knock_out") | F.col("knock_in_differs"))
    replace_table(wrong, output_path(spark, "exceptions/barrier_events", root))
    return events
