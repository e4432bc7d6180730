"""Contract-book rules on small hand-built contracts (made up for the tests)."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Row

from ledgerline.plans import book
from ledgerline.sources.schemas import CONTRACTS

A = date(2021, 3, 31)


def contract(**kw):
    base = {f.name: None for f in CONTRACTS.fields}
    base.update(
        contract_id="C1", id="K1", counter_party="CP", contract_type="OTC option", option_type="call_spread",
        code="X.IX", begin_date=date(2021, 1, 4), end_date=date(2021, 12, 31), deal_date=date(2022, 1, 4),
        ob_ser_date=[], pos=-1, maturity=365, off_set=0, cross_border=0, not_amt=1_000_000.0,
        actual_not_amt=1_000_000.0, initial_s=5000.0, h_strike_ratio=1.1, l_strike_ratio=1.0, leg_marks=[],
    )
    base.update(kw)
    return Row(**base)


def frame(spark, *rows):
    return spark.createDataFrame([tuple(r[f.name] for f in CONTRACTS.fields) for r in rows], CONTRACTS)


def test_spread_leg_example(spark):
    legs = book.option_legs_of(frame(spark, contract()), A).collect()
    assert len(legs) == 1
    leg = legs[0]
    assert leg.quantity == pytest.approx(-200.0)
    assert leg.strikes == pytest.approx([5000.0, 5500.0])
    assert leg.right == "call"


def test_settled_on_valuation_day_has_two_cash_legs_and_no_option(spark):
    df = frame(spark, contract(actual_end_date=A, premium_amount=10.0, exercise_fee=2.0, contract_type="Equity SWAP"))
    legs = {r.category: r for r in book.settled_legs_of(df, A).collect()}
    assert set(legs) == {"premium", "exercise_fee"}
    assert legs["premium"].pay_date == date(2022, 1, 4)  # swaps pay on the delivery date
    assert legs["exercise_fee"].amount == 2.0
    assert book.option_legs_of(df, A).count() == 0


def test_unknown_type_rejected_only_when_live(spark):
    df = frame(
        spark,
        contract(contract_id="L", option_type="Snowball"),
        contract(contract_id="S", option_type="Snowball", actual_end_date=date(2021, 3, 1)),
        contract(contract_id="K", option_type="snowball"),
    )
    states = {r.contract_id: r for r in book.book_states(df).collect()}
    assert (states["L"].accepted, states["L"].reason) == (False, "unknown_type")
    assert (states["S"].state, states["S"].accepted) == ("settled", True)
    assert states["K"].accepted


def test_every_product_rule_gives_one_signed_leg(spark):
    rows = [
        contract(contract_id=f"C{i}", option_type=t, pos=1, p_ratio=0.5, p_ratio1=0.4, p_ratio2=1.2, rebate=0.1,
                 rebate2=0.05, rebate3=0.01, h_touch_ratio=1.05, l_touch_ratio=0.8, premium=0.01, pre_pay_fee=0.0,
                 pre_pay_fee_revenue=1.0, sales_fee=0.0, ob_ser_date=[date(2021, 6, 30), date(2021, 9, 30)])
        for i, t in enumerate(book.PRODUCT_TYPES)
    ]
    df = frame(spark, *rows)
    legs = book.option_legs_of(df, A).collect()
    assert sorted(r.option_type for r in legs) == sorted(book.PRODUCT_TYPES)
    assert all(r.quantity is not None and r.quantity > 0 for r in legs)
    flipped = frame(spark, *[Row(**{**r.asDict(), "pos": -1}) for r in rows])
    q = {r.contract_id: r.quantity for r in legs}
    assert all(r.quantity == pytest.approx(-q[r.contract_id]) for r in book.option_legs_of(flipped, A).collect())


def test_rollup_counts_null_marks_as_zero_and_reconcile_sides(spark):
    marks = [
        Row(leg_no=1, category="option", value=5.0, delta=1.0, gamma=None, theta=None, vega=2.0, rho=None,
            delta_cash=None, gamma_cash=None, vanna=None, vanna_cash=None),
        Row(leg_no=2, category="premium", value=3.0, delta=None, gamma=None, theta=None, vega=None, rho=None,
            delta_cash=None, gamma_cash=None, vanna=None, vanna_cash=None),
    ]
    reported = Row(premium=3.0, exercise_fee=0.0, value=5.005, delta=1.0, gamma=0.0, theta=0.0, vega=2.0, rho=0.0,
                   delta_cash=0.0, gamma_cash=0.0, vanna=0.0, vanna_cash=0.0)
    df = frame(
        spark,
        contract(contract_id="B", leg_marks=marks, reported=reported),
        contract(contract_id="R", reported=reported),
        contract(contract_id="N"),
    )
    roll = {r.contract_id: r for r in book.risk_rollup(df).collect()}
    assert (roll["B"].value, roll["B"].gamma, roll["B"].premium) == (5.0, 0.0, 3.0)
    assert roll["N"].value == 0.0
    rec = {r.contract_id: r for r in book.reconciliation(df).collect()}
    assert set(rec) == {"B", "R"}
    assert (rec["B"].side, rec["B"].ok) == ("both", True)
    assert (rec["R"].side, rec["R"].ok, rec["R"].computed_value) == ("reported_only", False, None)


def test_settlement_ratio_and_maturity_zero(spark):
    df = frame(
        spark,
        contract(contract_id="A1", option_type="autocall_up", ob_ser_date=[date(2021, 4, 4)], maturity=365),
        contract(contract_id="A0", option_type="autocall_up", ob_ser_date=[date(2021, 4, 4)], maturity=0),
    )
    rows = {r.contract_id: r for r in book.settlement_ratio_rows(df).collect()}
    assert rows["A1"].ratio == pytest.approx((90 + 4) / 365)
    assert rows["A0"].ratio is None


def test_quotes_read_from_csv_with_declared_types(spark, tmp_path):
    # A made-up two-line quote export; the second line has an unreadable price.
    path = tmp_path / "quotes.csv"
    path.write_text("code,day,price,sigma,r,dividend,revision\nX.IX,2021-03-31,10.5,0.2,0.03,0.0,0\nX.IX,2021-03-30,bad,0.2,0.03,0.0,1\n")
    from ledgerline.sources.tables import read_csv_table

    rows = sorted(read_csv_table(spark, str(path), "market_quotes").collect(), key=lambda r: r.day)
    assert rows[1].price == 10.5 and rows[1].day == date(2021, 3, 31)
    assert rows[0].price is None
