"""Column expressions shared by the operators.

All of them stay inside Spark's code generation; none needs Python at run
time.  Day boundaries are UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
UTC = dt.timezone.utc


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assign_arm(bucket: str | Column, arms: Sequence[tuple[str, int, int]]) -> Column:
    """Arm label of a frontend bucket: the first inclusive range holding it, else NULL."""
    b = col(bucket)
    expr = None
    for label, lo, hi in arms:
        cond = b.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def epoch_ms(day: dt.date) -> int:
    """Epoch milliseconds of the UTC midnight that starts ``day``."""
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp() * 1000)


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def ms_in_days(ts_ms: str | Column, start: dt.date, end: dt.date) -> Column:
    """Epoch-millisecond timestamps whose UTC day lies in ``[start, end]``.

    Written as raw bounds on the long column so the Parquet scan can use
    them, which it cannot through a conversion to dates.
    """
    c = col(ts_ms)
    return (c >= F.lit(epoch_ms(start))) & (c < F.lit(epoch_ms(end + dt.timedelta(days=1))))


def ts_in_days(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """Timestamps whose UTC day lies in ``[start, end]``, as pushable instant bounds."""
    c = col(ts)
    return (c >= F.lit(utc_midnight(start))) & (c < F.lit(utc_midnight(end + dt.timedelta(days=1))))


def utc_day_of_ms(ts_ms: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(ts_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_ts(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MS_PER_DAY * 1000)).cast("int")
    )


def ts_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp (truncating sub-millisecond digits)."""
    return F.unix_millis(col(ts))


def segment_filter(country: str | Column, segments: Iterable[str] | None) -> Column:
    """Rows whose upper-cased country is one of ``segments`` (no trimming).

    ``None`` keeps every non-NULL country.
    """
    c = col(country)
    if segments is None:
        return c.isNotNull()
    return F.upper(c).isin(sorted(set(segments)))


def days_after(day: str | Column, n: int) -> Column:
    return F.date_add(col(day), n)


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, 0 where it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
