"""Reports without checking SQL: composition, round trips and consistency with their parts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import acquisition, book, loan_economics
from ledgerline.sources.schemas import TABLES


def test_legs_table_is_options_plus_premiums_plus_settled_fees(spark, sf001):
    legs = book.contract_legs(spark, sf001)
    contracts = book.read_contracts(spark, sf001)
    accepted = book.accepted_book(contracts)
    counts = {r.category: r["count"] for r in legs.groupBy("category").count().collect()}
    assert counts["option"] == book.option_legs_of(contracts, book.DEFAULT_BOOK.as_of).count()
    assert counts["premium"] == accepted.count()
    assert counts.get("exercise_fee", 0) == accepted.where(book.is_settled(book.DEFAULT_BOOK.as_of)).count()
    ra = legs.where("option_type = 'range_accrual' AND category = 'option'").collect()
    fixings = book.accrual_fixings(spark, sf001).groupBy("contract_id").count().collect()
    assert {r.contract_id: len(r.fixings) for r in ra} == {r.contract_id: r["count"] for r in fixings}


def test_book_report_csv_round_trip(spark, sf001, tmp_path):
    rec = book.book_valuation_report(spark, sf001, root=str(tmp_path))
    back = spark.read.option("header", True).csv(str(tmp_path / "book_valuation" / "reconciliation_csv"))
    assert back.columns == list(book.RECONCILE_HEADERS)
    assert back.count() == rec.count()
    want = sorted((r.contract_id, r.side) for r in rec.collect())
    assert sorted((r["Contract ID"], r["Side"]) for r in back.collect()) == want
    report = spark.read.option("header", True).csv(str(tmp_path / "book_valuation" / "trade_report_csv"))
    assert len(report.columns) == 54
    assert report.count() == book.select_book(book.read_contracts(spark, sf001)).count()


def test_trade_report_scales_ratios_by_the_start_level(spark, sf001):
    for r in book.trade_report(spark, sf001).join(book.read_contracts(spark, sf001).select(
        "contract_id", "h_strike_ratio", "pos", "cross_border"), "contract_id"
    ).collect():
        if r.h_strike_ratio is not None:
            assert r.high_strike == pytest.approx(r.h_strike_ratio * r.initial_s)
        assert r.direction == ("sell" if r.pos > 0 else "buy")
        assert r.is_cross_border == ("yes" if r.cross_border > 0 else "no")


def test_roi_report_agrees_with_its_parts(spark, sf001, tmp_path):
    roi = loan_economics.channel_roi_report(spark, sf001, table_path=str(tmp_path / "roi"))
    keys = acquisition.COHORT_KEYS
    funnel = acquisition.cohort_funnel(spark, sf001)
    econ = loan_economics.cohort_unit_economics(spark, sf001)
    def rows(df, cols):
        return sorted((tuple(r) for r in df.select(*keys, *cols).collect()), key=repr)
    assert rows(roi.where(F.col("registered").isNotNull()), funnel.columns[4:]) == rows(funnel, funnel.columns[4:])
    assert rows(roi.where(F.col("registered").isNotNull()), econ.columns[4:]) == rows(econ, econ.columns[4:])
    assert roi.select(*keys).distinct().count() == roi.count()
    mart = spark.read.parquet(f"{sf001}/overdue_snapshots.parquet").where("dt = '20210331'")
    measures = ["registered_num", "bill7_principal", "overdue7_principal"]
    assert tuple(roi.agg(F.sum("snapshot_registered"), *map(F.sum, measures[1:])).first()) == tuple(
        mart.agg(*map(F.sum, measures)).first()
    )


def test_declared_schemas_cover_every_input_column(spark, sf001):
    for name, schema in TABLES.items():
        actual = spark.read.parquet(f"{sf001}/{name}.parquet").columns
        assert set(actual) == set(schema.fieldNames()), name


def test_latest_fee_schedules_keeps_the_k_newest_products(spark, sf001):
    from ledgerline.plans import fee_audit

    got = {r.product_id for r in fee_audit.latest_fee_schedules(spark, sf001, k=3).select("product_id").collect()}
    products = spark.read.parquet(f"{sf001}/fee_products.parquet").where("enabled = 'T'")
    newest = {r.id for r in products.orderBy(F.col("id").desc()).limit(3).collect()}
    assert got <= newest and len(got) >= 1
