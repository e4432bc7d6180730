"""Scalar helpers against Python's own arithmetic on seeded random values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions.decimals import round_half_up
from ledgerline.functions.timefn import local_day

UTC8 = timezone(timedelta(hours=8))


def test_round_half_up_matches_decimal_quantize(spark):
    rng = random.Random(17)
    values = [Decimal(rng.randint(-10**9, 10**9)) / Decimal(10**6) for _ in range(3000)]
    values += [Decimal("0.285"), Decimal("-0.285"), Decimal("1.0005"), Decimal("2.5"), Decimal("0")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,6)")
    got = df.select("v", round_half_up("v", 2).alias("r2"), round_half_up("v", 4).alias("r4")).collect()
    for r in got:
        assert r.r2 == r.v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.r4 == r.v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def test_local_day_matches_utc8_calendar(spark):
    rng = random.Random(5)
    stamps = [rng.randint(1_500_000_000_000, 1_700_000_000_000) for _ in range(3000)]
    # Instants right at local midnight and one millisecond before it.
    midnight = int(datetime(2021, 3, 31, tzinfo=UTC8).timestamp() * 1000)
    stamps += [midnight, midnight - 1]
    df = spark.createDataFrame([(s,) for s in stamps], "t bigint")
    for r in df.select("t", local_day(F.col("t")).alias("d")).collect():
        assert r.d == datetime.fromtimestamp(r.t / 1000, UTC8).date()
