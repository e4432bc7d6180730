"""Declared schemas of every input table.

Inputs are always read with these schemas instead of inferring them, so a
file with a drifted type fails loudly at scan time rather than producing a
silently different plan.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)

# The nine fee components carried by orders and instalments.
FEE_COLUMNS = (
    "interest",
    "service_fee",
    "broker_fee",
    "insurance_fee",
    "guarantee_fee",
    "guarantee_service_fee",
    "security_fee",
    "debt_management_fee",
    "funding_service_fee",
)


def _fields(*spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


def _fees():
    return [(name, MONEY) for name in FEE_COLUMNS]


RULE_HIT = _fields(("rule_set_id", T.StringType()), ("score", T.DoubleType()))

LOAN_ORDERS = _fields(
    ("id", T.LongType()),
    ("account_id", T.LongType()),
    ("user_id", T.LongType()),
    ("order_seq", T.IntegerType()),
    ("status", T.StringType()),
    ("funding_provider", T.StringType()),
    ("product_user_type", T.StringType()),
    ("product_id", T.LongType()),
    ("terms", T.IntegerType()),
    ("origin_terms", T.IntegerType()),
    ("principal", MONEY),
    *_fees(),
    ("total_credits", MONEY),
    ("trace_id", T.StringType()),
    ("score_set", T.StringType()),
    ("score", T.DoubleType()),
    ("rule_hits", T.ArrayType(RULE_HIT)),
    ("time_created", T.LongType()),
    ("time_payout", T.LongType()),
    ("time_updated", T.LongType()),
    ("dt", T.StringType()),
)

OVERDUE_ENTRY = _fields(("overdue_days", T.IntegerType()), ("order_unpaid_principal", MONEY))

INSTALMENTS = _fields(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("instalment_no", T.IntegerType()),
    ("status", T.StringType()),
    ("principal", MONEY),
    *_fees(),
    ("billing_date", T.LongType()),
    ("extension_times", T.IntegerType()),
    ("overdue_principal_1", MONEY),
    ("overdue_principal_3", MONEY),
    ("overdue_principal_7", MONEY),
    ("overdue_principal_16", MONEY),
    ("overdue_principal_31", MONEY),
    ("overdue_log", T.ArrayType(OVERDUE_ENTRY)),
    ("dt", T.StringType()),
)

LOAN_ACCOUNTS = _fields(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("app_id", T.IntegerType()),
    ("act_id", T.LongType()),
    ("channel_name", T.StringType()),
    ("time_created", T.LongType()),
    ("trace_id", T.StringType()),
    ("credits_status", T.StringType()),
    ("time_applied", T.LongType()),
    ("time_accepted", T.LongType()),
    ("first_limit", MONEY),
    ("risk_flow_id", T.StringType()),
    ("pop_status", T.StringType()),
    ("dt", T.StringType()),
)

TRACKING_LOG = _fields(
    ("log_id", T.LongType()),
    ("event_type", T.StringType()),
    ("ad_id", T.StringType()),
    ("mobile", T.StringType()),
    ("user_id", T.LongType()),
    ("loan_account_id", T.LongType()),
    ("channel", T.StringType()),
    ("sdk_type", T.StringType()),
    ("act_id", T.LongType()),
    ("project_id", T.IntegerType()),
    ("result", T.StringType()),
    ("candidate_id", T.LongType()),
    ("time_created", T.LongType()),
    ("time_first_access", T.LongType()),
    ("time_updated", T.LongType()),
    ("user_agent", T.StringType()),
    ("referrer", T.StringType()),
    ("dt", T.StringType()),
)

CAMPAIGNS = _fields(
    ("id", T.LongType()),
    ("stat", T.StringType()),
    ("ads_type", T.StringType()),
    ("dt", T.StringType()),
)

CHANNEL_SPEND = _fields(
    ("entry_id", T.LongType()),
    ("spend_time", T.LongType()),
    ("channel_id", T.StringType()),
    ("app_id", T.IntegerType()),
    ("info", T.StringType()),
    ("dt", T.StringType()),
)

OVERDUE_SNAPSHOTS = _fields(
    ("snapshot_id", T.LongType()),
    ("reg_day", T.DateType()),
    ("category", T.StringType()),
    ("channel_name", T.StringType()),
    ("app_id", T.IntegerType()),
    ("registered_num", T.LongType()),
    ("bill7_principal", MONEY),
    ("overdue7_principal", MONEY),
    ("dt", T.StringType()),
)

RISK_REPORTS = _fields(
    ("report_id", T.LongType()),
    ("report_day", T.DateType()),
    ("contract_id", T.StringType()),
    ("revision", T.IntegerType()),
    *[(name, T.DoubleType()) for name in (
        "premium", "exercise_fee", "value", "delta", "gamma", "theta", "vega", "rho", "delta_cash", "gamma_cash",
        "vanna", "vanna_cash",
    )],
)

FEE_PRODUCTS = _fields(
    ("id", T.LongType()),
    ("provider_id", T.LongType()),
    ("provider_code", T.StringType()),
    ("terms", T.IntegerType()),
    ("enabled", T.StringType()),
    ("detailed_fee_rate_conf", T.StringType()),
    ("observed_rate_1", RATE),
    ("observed_rate_3", RATE),
    ("observed_rate_6", RATE),
    ("observed_rate_12", RATE),
    ("dt", T.StringType()),
)

LOSS_RATES = _fields(
    ("band_id", T.LongType()),
    ("rule_set_id", T.StringType()),
    ("credits", T.IntegerType()),
    ("terms", T.IntegerType()),
    ("channel", T.StringType()),
    ("score_bin_min", T.DoubleType()),
    ("score_bin_max", T.DoubleType()),
    ("risk", RATE),
    ("mob2", RATE),
    ("mob3", RATE),
    ("dt", T.StringType()),
)

# The measures a risk system reports per leg and per contract.
GREEK_FIELDS = (
    "delta",
    "gamma",
    "theta",
    "vega",
    "rho",
    "delta_cash",
    "gamma_cash",
    "vanna",
    "vanna_cash",
)

LEG_MARK = _fields(
    ("leg_no", T.IntegerType()),
    ("category", T.StringType()),
    ("value", T.DoubleType()),
    *[(g, T.DoubleType()) for g in GREEK_FIELDS],
)

REPORTED = _fields(
    ("premium", T.DoubleType()),
    ("exercise_fee", T.DoubleType()),
    ("value", T.DoubleType()),
    *[(g, T.DoubleType()) for g in GREEK_FIELDS],
)

CONTRACT_DOUBLES = (
    "not_amt",
    "actual_not_amt",
    "initial_s",
    "h_strike_ratio",
    "l_strike_ratio",
    "h_touch_ratio",
    "l_touch_ratio",
    "rebate",
    "rebate2",
    "rebate3",
    "rebate4",
    "p_ratio",
    "p_ratio1",
    "p_ratio2",
    "premium",
    "premium_amount",
    "total_premium",
    "minimum_premium",
    "exercise_fee",
    "sales_fee",
    "pre_pay_fee",
    "pre_pay_fee_revenue",
    "pre_pay_fee_get",
)

CONTRACTS = _fields(
    ("contract_id", T.StringType()),
    ("id", T.StringType()),
    ("counter_party", T.StringType()),
    ("contract_type", T.StringType()),
    ("option_type", T.StringType()),
    ("code", T.StringType()),
    ("begin_date", T.DateType()),
    ("end_date", T.DateType()),
    ("deal_date", T.DateType()),
    ("actual_end_date", T.DateType()),
    ("knock_in_date", T.DateType()),
    ("ob_ser_date", T.ArrayType(T.DateType())),
    ("pos", T.IntegerType()),
    ("maturity", T.IntegerType()),
    ("off_set", T.IntegerType()),
    ("cross_border", T.IntegerType()),
    *[(c, T.DoubleType()) for c in CONTRACT_DOUBLES],
    ("leg_marks", T.ArrayType(LEG_MARK)),
    ("reported", REPORTED),
)

MARKET_QUOTES = _fields(
    ("code", T.StringType()),
    ("day", T.DateType()),
    ("price", T.DoubleType()),
    ("sigma", T.DoubleType()),
    ("r", T.DoubleType()),
    ("dividend", T.DoubleType()),
    ("revision", T.IntegerType()),
)

TRADING_CALENDAR = _fields(
    ("day", T.DateType()),
    ("is_trading", T.BooleanType()),
    ("ordinal", T.IntegerType()),
)

PRICE_PATHS = _fields(
    ("path_id", T.LongType()),
    ("shard", T.IntegerType()),
    ("code", T.StringType()),
    ("start_day", T.DateType()),
    ("prices", T.ArrayType(T.DoubleType())),
)

TABLES = {
    "loan_orders": LOAN_ORDERS,
    "instalments": INSTALMENTS,
    "loan_accounts": LOAN_ACCOUNTS,
    "tracking_log": TRACKING_LOG,
    "campaigns": CAMPAIGNS,
    "channel_spend": CHANNEL_SPEND,
    "overdue_snapshots": OVERDUE_SNAPSHOTS,
    "fee_products": FEE_PRODUCTS,
    "loss_rates": LOSS_RATES,
    "contracts": CONTRACTS,
    "risk_reports": RISK_REPORTS,
    "market_quotes": MARKET_QUOTES,
    "trading_calendar": TRADING_CALENDAR,
    "price_paths": PRICE_PATHS,
}
