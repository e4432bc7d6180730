"""Worked examples on small rows built here (all values made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerline.plans import book, fee_audit, loan_economics, offers
from ledgerline.plans.lending_inputs import DEFAULT_PARAMS
from ledgerline.sources.schemas import FEE_PRODUCTS, TRADING_CALENDAR

START = date(2021, 1, 1)
PATH_CASES = [
    ([79.0, 100.0, 70.0, 70.0], "ko", 2, 1, 1.643162),
    ([95.0, 95.0, 95.0, 100.0], "ko", 4, 0, 3.284978),
    ([105.0, 95.0, 95.0, 95.0], "neither", None, 0, 19.983613),
    ([95.0, 80.0, 85.0, 90.0], "ki", None, 1, -9.991807),
    ([95.0, 95.0, 95.0, 70.0], "neither", None, 0, 19.983613),
]


def test_term_lock_classes(spark):
    sets = [{6}, {3, 6}, {3, 6, 12}, {3, 12}]
    rows = [(6, 3 in s, 6 in s, 12 in s) for s in sets] + [(1, False, False, False), (24, True, True, True), (9, True, True, True)]
    df = spark.createDataFrame(rows, "terms int, offered_3 boolean, offered_6 boolean, offered_12 boolean")
    got = [r.c for r in df.select(offers.lock_class().alias("c")).collect()]
    assert got == ["Absolute_locked", "No12", "Unlocked", None, "Term_1", "Term_24", None]


def test_funding_cost_examples(spark):
    df = spark.createDataFrame(
        [("ZB", 6, Decimal("10000.00")), ("ZB", 24, Decimal("10000.00")), ("Y", 3, Decimal("1000.00")), (None, 3, Decimal("1000.00"))],
        "funding_provider string, origin_terms int, principal decimal(18,2)",
    )
    got = [r.cost for r in df.select(loan_economics.funding_cost_of(DEFAULT_PARAMS).alias("cost")).collect()]
    assert got == [Decimal("359.00000"), Decimal("0.00000"), Decimal("23.50000"), Decimal("0.00000")]


def test_last_period_is_numerically_last(spark):
    schedule = [
        {"index": i, "principalPercent": 1, "serviceFeeRate": "0.01", "guaranteeFeeRate": 0.002, "securityFeeRate": 0,
         "interestFeeRate": 0.005, "insuranceFeeRate": 0, "debtManagementFeeRate": 0.001 * i}
        for i in range(1, 13)
    ]
    fields = {f.name: None for f in FEE_PRODUCTS.fields}
    fields.update(id=1, provider_id=7, provider_code="P7", terms=12, enabled="T", dt="20210331",
                  detailed_fee_rate_conf=json.dumps(list(reversed(schedule))))
    products = spark.createDataFrame([tuple(fields[f.name] for f in FEE_PRODUCTS.fields)], FEE_PRODUCTS)
    last = fee_audit.period_fee(products, last=True).first()
    first = fee_audit.period_fee(products, last=False).first()
    assert (last.period, last.fee) == (12, Decimal("0.02400000"))
    assert (first.period, first.fee) == (1, Decimal("0.01300000"))


def test_inclusive_year_fraction_examples(spark):
    a = book.DEFAULT_BOOK.as_of
    days = [a + timedelta(days=i) for i in range(-20, 5)]
    calendar = spark.createDataFrame([(d, True, i + 1) for i, d in enumerate(days)], TRADING_CALENDAR)
    from test_book import contract, frame

    contracts = frame(spark, contract(contract_id="same", end_date=a), contract(contract_id="before", end_date=a - timedelta(days=10)))
    got = {r.contract_id: r for r in book.inclusive_years(contracts, calendar, book.DEFAULT_BOOK).collect()}
    assert got["same"].calendar_years == pytest.approx(1 / 365)
    assert got["same"].trading_years == pytest.approx(1 / 250)
    assert got["before"].calendar_years == 0.0 and got["before"].trading_years == 0.0
