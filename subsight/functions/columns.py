"""Scalar column helpers: calendar days, NaN handling, rounding, lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bill paid after more than this many days is late; 14.0 is on time.
LATE_PAYMENT_THRESHOLD_DAYS = 14.0

# A decimal number with optional surrounding white space, sign and exponent.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: str | Column) -> Column:
    """Calendar date of a timestamp (time of day dropped); dates pass through.

    A range filter on this expression still reaches the Parquet scan as a
    timestamp range, so window filters prune row groups.
    """
    return F.to_date(col_of(c))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, null included, are unchanged."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_late(days_to_pay: str | Column, threshold: float = LATE_PAYMENT_THRESHOLD_DAYS) -> Column:
    """True when a payment delay is a number above the threshold.

    NaN never counts (Spark orders NaN above every number, so it is turned
    into null first); null gives null, which filters and counts treat as false.
    """
    return nan_to_null(days_to_pay) > F.lit(threshold)


def round_half_away(c: str | Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves away from zero.

    Scales by a power of ten first, as most SQL engines do, so the result is
    the same whichever engine re-computes it.
    """
    x = col_of(c)
    scale = float(10**decimals)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent_of(count_name: str, total_name: str, decimals: int = 2) -> Column:
    """100 x count / total rounded half away from zero, in exact integer arithmetic.

    Null when total is 0. Both arguments name non-negative integral columns.
    """
    unit = 10**decimals
    return F.expr(
        f"CASE WHEN `{total_name}` > 0 THEN "
        f"CAST((CAST(`{count_name}` AS BIGINT) * {200 * unit} + `{total_name}`) "
        f"div (2 * CAST(`{total_name}` AS BIGINT)) AS DOUBLE) / {unit} END"
    )


def parse_decimal_text(c: str | Column) -> Column:
    """Strict, lenient-to-failure parse of text to DOUBLE.

    Accepts surrounding white space, a sign and an exponent. Blank or empty
    text, 'n/a', '-', comma decimals, letters, 'NaN', infinities and anything
    else give null instead of failing the row.
    """
    text = col_of(c)
    value = F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
