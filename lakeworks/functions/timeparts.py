"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(n: Column, d: int) -> Column:
    """Exact integer floor division of a long column by a positive constant.

    The numerator is made an exact multiple of ``d`` first, so the quotient is
    exact for magnitudes below 2**53 (about 285 years of microseconds).
    """
    return ((n - F.pmod(n, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, at microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def round_half_even_div(n: Column, d: int) -> Column:
    """``n / d`` rounded to a whole number, ties to even, for non-negative longs."""
    q = floor_div(n, d)
    r = F.pmod(n, F.lit(d))
    twice = r * 2
    bump = F.when(twice > d, F.lit(1)).when(twice == d, F.pmod(q, F.lit(2))).otherwise(F.lit(0))
    return q + bump
