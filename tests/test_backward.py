"""Backward induction of callable notes against simulation, and the schedule it prices against hand-worked numbers."""

from __future__ import annotations

import math
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from ledgerline.plans import book
MONTHS = [round(k * 250 / 12) for k in range(1, 13)]


def simulate(market, note, paths=200_000, seed=5):
    """Mean payment of a note over daily price paths, its standard error, and the chances of a call and a knock-in."""
    rng = np.random.default_rng(seed)
    x, pay = np.full(paths, math.log(market.spot)), np.zeros(paths)
    alive, hurt = np.ones(paths, bool), np.full(paths, note.knocked_in)
    for day in range(1, note.days[-1] + 1):
        x += market.drift / 250 + market.sigma / math.sqrt(250) * rng.standard_normal(paths)
        price = np.exp(x)
        hurt |= price <= note.knock_in
        for k in [k for k, d in enumerate(note.days) if d == day]:
            hit = alive & (price >= note.barriers[k] if note.up else price <= note.barriers[k])
            pay[hit], alive = note.called[k], alive & ~hit
    fall = note.loss_discount * np.clip(note.strike - np.exp(x), 0, note.loss_cap)
    pay[alive] = np.where(hurt, note.hurt - fall, note.unhurt)[alive]
    return pay.mean(), pay.std() / math.sqrt(paths), 1 - alive.mean(), (alive & hurt).mean()


def terms(option_type, **changed):
    """A made-up pricing row: two observations, 91 and 182 calendar days away."""
    row = dict(
        option_type=option_type, par=100.0, coupon=0.1, premium_rate=0.02, ki_level=1e-3, strike=100.0, loss_cap=50.0,
        knocked_in=False, rebate_amount=10.0, fee_amount=1.0, up=True, times=[60 / 250, 120 / 250],
        pay_times=[91 / 365, 182 / 365], accruals=[0.5, 0.75], barriers=[1e6, 1e6], ratios=[0.5, 0.9],
        spot=100.0, sigma=0.2, r=0.05, q=0.0,
    )
    return SimpleNamespace(**{**row, **changed})


def test_schedule_by_hand(spark):
    """Two made-up contracts on one code: 31 March 2021 is a Wednesday, the next observation a Friday nine days on."""
    as_of, near, far = date(2021, 3, 31), date(2021, 4, 9), date(2021, 7, 9)
    row = lambda kind: (kind, kind, "X", date(2021, 1, 1), far, far, 189, 100.0, 1.03, 0.7, 0.01, [far, near], None)
    contracts = spark.createDataFrame(
        [row("snowball"), row("step_snowball"), row("autocall_up"), row("step_autocall")],
        "contract_id string, option_type string, code string, begin_date date, end_date date, deal_date date, maturity int,"
        "initial_s double, h_touch_ratio double, l_touch_ratio double, rebate3 double, ob_ser_date array<date>,"
        "actual_end_date date",
    )
    calendar = spark.createDataFrame([(as_of, 500), (near, 506), (far, 570)], "day date, ordinal int")
    quotes = spark.createDataFrame([("X", as_of, 100.0, 0.2, 0.1, 0.0, 0)], "code string, day date, price double, "
                                   "sigma double, r double, dividend double, revision int")
    rows = book.schedule_of(contracts, calendar, quotes, book.BookParams(as_of=as_of)).orderBy("contract_id", "k")
    got = {(r.contract_id, r.k): (r.discount, r.barrier) for r in rows.collect()}
    assert got["snowball", 0] == pytest.approx((0.99753729, 103.0))  # exp(-0.1 * 9 / 365)
    assert got["snowball", 1] == pytest.approx((0.97297464, 103.0))  # exp(-0.1 * 100 / 365)
    assert got["step_snowball", 1] == pytest.approx((0.97297464, 104.0))
    assert got["autocall_up", 0] == pytest.approx((0.99760288, 103.0))  # exp(-0.1 * 6 / 250)
    assert got["autocall_up", 1] == pytest.approx((0.97238837, 103.0))  # exp(-0.1 * 70 / 250)
    assert got["step_autocall", 1] == pytest.approx((0.97238837, 104.0))
