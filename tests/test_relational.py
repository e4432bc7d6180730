"""Relational building blocks on small made-up rows, including ties, NULL keys and band edges."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.relational import (
    any_flags,
    asof_latest_time,
    band_lookup,
    full_join_coalesced,
    latest_per_key,
    top_rank_with_ties,
)
from ledgerline.sources.sinks import replace_table
from ledgerline.sources.versions import read_current


def test_asof_matches_inclusive_latest_time_and_keeps_ties(spark):
    left = spark.createDataFrame([(1, 100), (1, 250), (1, 50), (2, 10)], "acc int, ts long")
    right = spark.createDataFrame([(1, 100, "a"), (1, 100, "b"), (1, 200, "c"), (2, 11, "d")], "acc int, ts long, v string")
    for span in (7, 60, 1000):
        # Short spans force matches that lie in an earlier one.
        got = {(r.acc, r.ts): r.match_ts for r in asof_latest_time(left, right, "acc", "ts", "ts", span=span).collect()}
        assert got == {(1, 100): 100, (1, 250): 200, (1, 50): None, (2, 10): None}
    matched = asof_latest_time(left, right, "acc", "ts", "ts")
    tied = matched.join(right.withColumnRenamed("ts", "match_ts"), ["acc", "match_ts"]).where("ts = 100")
    assert sorted(r.v for r in tied.collect()) == ["a", "b"]


def test_latest_per_key_is_deterministic_on_ties(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 5, "y"), (1, 4, "z"), (2, 1, None)], "id int, t int, v string")
    got = {r.id: (r.t, r.v) for r in latest_per_key(df, ["id"], ["t"]).collect()}
    assert got == {1: (5, "y"), 2: (1, None)}


def test_rank_one_keeps_all_ties(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 3, "b"), (1, 2, "c")], "k int, p int, v string")
    assert sorted(r.v for r in top_rank_with_ties(df, ["k"], "p").collect()) == ["a", "b"]


def test_band_lookup_is_open_below_and_closed_above(spark):
    rows = [(1, "A", 10.0), (2, "A", 20.0), (3, "A", 20.5), (4, "B", 15.0), (5, None, 15.0), (6, "A", None), (2, "A", 25.0)]
    left = spark.createDataFrame(rows, "oid int, k string, x double")
    # Two bands overlap: the one of the lesser number counts, though its rate is NULL.
    found = [(7, "A", 10.0, 20.0, 0.5), (8, "A", 24.0, 30.0, 0.8), (3, "A", 24.0, 26.0, None), (9, None, 0.0, 99.0, 0.1)]
    bands = spark.createDataFrame(found, "band int, k string, lo double, hi double, risk double")
    matched = band_lookup(left, bands, ["k"], ["k"], "x", "lo", "hi", ["band", "risk"], "b_", "band").collect()
    got = {(r.oid, r.x): (r.b_band, r.b_risk) for r in matched}
    nothing = {(oid, x): (None, None) for oid, _, x in rows}
    assert len(matched) == len(rows) and got == {**nothing, (2, 20.0): (7, 0.5), (2, 25.0): (3, None)}


def test_full_join_never_matches_null_keys(spark):
    a = spark.createDataFrame([(1, "x", 1), (None, "y", 2)], "d int, c string, m int")
    b = spark.createDataFrame([(1, "x", 5), (None, "y", 6)], "d int, c string, n int")
    rows = {(r.d, r.m, r.n) for r in full_join_coalesced(a, b, ["d", "c"]).collect()}
    assert rows == {(1, 1, 5), (None, 2, None), (None, None, 6)}


def test_flags(spark):
    df = spark.createDataFrame([(1, 3), (1, 6), (2, None)], "o int, t int")
    got = {r.o: (r.f_3, r.f_12) for r in any_flags(df, ["o"], "t", [3, 12], "f_").collect()}
    assert got == {1: (True, False), 2: (False, False)}


def test_asof_on_one_hot_key_spread_over_partitions(spark):
    # One key holds every row; right times are the even numbers, left times every number.
    right = spark.range(0, 2000, 2).selectExpr("1 AS k", "id AS ts")
    left = spark.range(0, 2000).selectExpr("1 AS k", "id AS ts")
    got = asof_latest_time(left, right, "k", "ts", "ts", span=100)
    bad = got.where("match_ts IS NULL OR match_ts <> ts - ts % 2").count()
    assert bad == 0 and got.count() == 2000


def test_asof_does_not_depend_on_exchange_reuse(spark):
    left = spark.range(300_000).selectExpr("id % 5 AS k", "(id * 7919) % 1000003 AS ts")
    right = spark.range(30_000).selectExpr("id % 5 AS k", "(id * 104729) % 1000003 AS ts").distinct()
    both = left.selectExpr("k", "ts", "1 AS side").union(right.selectExpr("k", "ts", "0 AS side"))
    upto = Window.partitionBy("k").orderBy("ts", "side").rowsBetween(Window.unboundedPreceding, 0)
    plain = both.withColumn("match_ts", F.max(F.when(F.col("side") == 0, F.col("ts"))).over(upto)).where("side = 1")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = asof_latest_time(left, right, "k", "ts", "ts", span=5000)
        facts = [F.count("*"), F.count("match_ts"), F.sum("match_ts")]
        assert got.agg(*facts).first() == plain.agg(*facts).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_asof_keeps_every_left_row(spark):
    rows = [(1, 5, "a"), (1, 5, "a"), (None, 5, "b"), (1, None, "c"), (None, None, None), (2, 900, "d"), (3, 1, "e")]
    left = spark.createDataFrame(rows, "k int, ts long, v string")
    right = spark.createDataFrame([(1, 4), (1, 4), (None, 1), (2, 3), (2, None)], "k int, t long")
    got = asof_latest_time(left, right, "k", "ts", "t", span=10)
    assert got.columns == ["k", "ts", "v", "match_ts"]
    want = [(*r, {"a": 4, "d": 3}.get(r[2])) for r in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_replacing_a_table_keeps_the_old_one_until_the_new_one_is_whole(spark, tmp_path):
    path = f"{tmp_path}/report"
    assert replace_table(spark.range(3), path).count() == 3
    # Made to fail at its last row, when other tasks have written theirs.
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, path)
    assert sorted(r.id for r in read_current(spark, path).collect()) == [0, 1, 2]
    # A report may be built from its own last version.
    replace_table(read_current(spark, path).select((F.col("id") + 10).alias("id")), path)
    assert sorted(r.id for r in read_current(spark, path).collect()) == [10, 11, 12]
    with pytest.raises(ValueError):
        read_current(spark, f"{tmp_path}/nothing")
