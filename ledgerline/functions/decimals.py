"""Exact money and rate arithmetic.

Money is ``decimal(18,2)`` and rates ``decimal(18,8)``; sums, products and
quotients stay decimal end to end and are rounded half-up only at the end.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int, precision: int = 18) -> Column:
    """Round a decimal half-up to ``scale`` places and fix its type."""
    return F.round(_col(c), scale).cast(T.DecimalType(precision, scale))


def null_sum(cols: Iterable) -> Column:
    """Sum of columns that is NULL as soon as one part is NULL."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def money(c) -> Column:
    """Cast to the money type, decimal(18,2)."""
    return _col(c).cast(T.DecimalType(18, 2))


def rate(c) -> Column:
    """Cast to the rate type, decimal(18,8)."""
    return _col(c).cast(T.DecimalType(18, 8))


def dec_lit(text: str) -> Column:
    """A decimal literal with exactly the digits written."""
    return F.expr(f"{text}BD")


def strict_sum(c) -> Column:
    """Aggregate sum that is NULL when any input row is NULL (or no rows)."""
    v = _col(c)
    return F.when(F.count_if(v.isNull()) > 0, F.lit(None)).otherwise(F.sum(v))


def safe_ratio(num, den, scale: int, precision: int = 18) -> Column:
    """``num / den`` rounded half-up; NULL when the denominator is 0 or NULL."""
    d = _col(den)
    return F.when(d == 0, F.lit(None)).otherwise(round_half_up(_col(num) / d, scale, precision))
