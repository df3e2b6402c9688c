"""Strict and lenient parsing of text columns; failures give null, never a job error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DIGITS = r"^[0-9]+$"
# Trimmed from both ends of a value.
WHITE_SPACE = " \t\n\r\f\v"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_long(c: Column | str, trim: bool = True) -> Column:
    """Text of decimal digits as BIGINT; anything else (or overflow) is null."""
    text = F.trim(_col(c), F.lit(WHITE_SPACE)) if trim else _col(c)
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def decimal_number(c: Column | str, trim: bool = True, precision: str = "decimal(38,12)") -> Column:
    """A plain decimal number (optional sign, optional fraction) as DECIMAL; else null.

    Exponents, 'NaN', 'n/a' and empty text are rejected. Summing the decimals
    and converting to double afterwards keeps totals independent of row order.
    """
    text = F.trim(_col(c), F.lit(WHITE_SPACE)) if trim else _col(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(precision))


def strict_date(c: Column | str, trim: bool = False, pattern: str = "yyyy-MM-dd") -> Column:
    """A real calendar date written exactly as ``yyyy-MM-dd``; anything else is null."""
    text = F.trim(_col(c), F.lit(WHITE_SPACE)) if trim else _col(c)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, pattern))
