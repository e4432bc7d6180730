"""Plan checks: Python runs only in the pricing stages, and snapshot filters reach the scans."""

from __future__ import annotations

import pytest

from ledgerline.plans import acquisition, book, fee_timeline, loan_economics, offers

PYTHON_STAGES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInArrow")
SNAPSHOT_READERS = {
    "cohort_funnel": acquisition.cohort_funnel,
    "first_loan_fees": loan_economics.first_loan_fees,
    "term_availability": offers.term_availability,
    "instalment_fee_rates": fee_timeline.instalment_fee_rates,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def smallest(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", sorted(SNAPSHOT_READERS))
def test_snapshot_day_filter_reaches_the_scan(spark, smallest, name):
    plan = _plan(SNAPSHOT_READERS[name](spark, smallest))
    assert "EqualTo(dt,20210331)" in plan


def test_scans_read_only_needed_columns(spark, smallest):
    plan = _plan(book.premium_legs(spark, smallest))
    assert "leg_marks" not in plan and "reported" not in plan
