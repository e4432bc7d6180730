"""Rows that are rare in the tables: same-day contracts, zero ratios, damaged JSON, long products. All made up."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import book, fee_audit, loan_economics
from ledgerline.plans.acquisition import parsed_spend


def test_same_day_range_accrual_and_zero_ratio_have_legs(spark, sf001):
    contracts = book.read_contracts(spark, sf001)
    live = contracts.where(book.is_live(date(2021, 3, 31)))
    same_day = live.where("option_type = 'range_accrual'").limit(1).withColumn("begin_date", F.col("end_date"))
    no_ratio = live.where("option_type = 'snowball'").limit(1).withColumn("p_ratio", F.lit(0).cast(contracts.schema["p_ratio"].dataType))
    rows = same_day.unionByName(no_ratio)
    days = book.accrual_days(rows, book.read_calendar(spark, sf001), date(2021, 3, 31))
    assert days.count() == 1
    fixings = days.select("contract_id", "day", F.lit(1.0).alias("price"))
    legs = book.legs_of(rows, date(2021, 3, 31), fixings)
    assert legs.where("category = 'option'").count() == 2


def test_damaged_schedules_do_not_parse(spark):
    texts = {1: '[{"index": 1}]', 2: '[{"index": 1}] and more', 3: '{"index": 1}', 4: "[]", 5: None, 6: "[{",
             7: '[{"index":1}], "a":1', 8: '[{"index":1}]} x', 9: '[{"index":1}],"end"] x'}
    rows = spark.createDataFrame(list(texts.items()), "id int, detailed_fee_rate_conf string")
    parsed = fee_audit.parsed_products(rows).where("schedule IS NOT NULL")
    assert sorted(r.id for r in parsed.collect()) == [1, 4]


def test_damaged_spend_entries_have_no_cost(spark):
    texts = ['{"cost": 12.5}', '{"cost": "7"}', '{"cost": 3} x', '{"cost": 3}, {"cost": 4}', "cost", None, '{"cost": 5}] x']
    rows = [(k, 0, "c", 1, t) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "entry_id int, spend_time long, channel_id string, app_id int, info string")

    class Inputs:
        def table(self, name):
            return table

    got = {r.entry_id: r.cost for r in parsed_spend(Inputs()).collect()}
    assert got == {0: Decimal("12.5"), 1: Decimal("7"), 2: None, 3: None, 4: None, 5: None, 6: None}


def test_income_keeps_all_digits(spark):
    row = spark.createDataFrame([(Decimal("67419.29"), Decimal("0.38564676"))], "fee decimal(18,2), risk decimal(18,8)")
    assert row.select(loan_economics.after_loss("risk", F.col("fee"))).first()[0] == Decimal("41419.2592")
