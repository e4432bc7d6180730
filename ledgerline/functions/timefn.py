"""Time helpers over epoch-millisecond columns.

Business days are local days at a fixed UTC offset (UTC+8 by default).
They are computed with integer arithmetic, so the result does not depend on
the session time zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
LOCAL_OFFSET_HOURS = 8
EPOCH = date(1970, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ms, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of an epoch-millisecond instant."""
    shifted = _col(ms) + F.lit(offset_hours * 3_600_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MS)).cast("int"))


def local_midnight_ms(day: date, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """Epoch milliseconds of local midnight starting ``day``."""
    return (day - EPOCH).days * DAY_MS - offset_hours * 3_600_000


def ms_timestamp(ms) -> Column:
    """Epoch milliseconds as a timestamp (an instant)."""
    return F.timestamp_millis(_col(ms))


def dt_text(day: date) -> str:
    """A day as ``yyyyMMdd`` snapshot-partition text."""
    return day.strftime("%Y%m%d")


def dt_to_date(dt) -> Column:
    """``yyyyMMdd`` partition text as a date (NULL when malformed)."""
    return F.to_date(_col(dt), "yyyyMMdd")


def within_days(day_col, start_col, n_days: int) -> Column:
    """True when ``day_col`` lies in ``[start, start + n_days - 1]``."""
    d, s = _col(day_col), _col(start_col)
    return (d >= s) & (d <= F.date_add(s, n_days - 1))
