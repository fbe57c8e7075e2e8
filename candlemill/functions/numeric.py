"""Null-safe arithmetic shared by the indicators and summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    nanvl,
    regexp_extract,
    rint,
    rpad,
    stddev_samp,
    trim,
    try_divide,
    when,
)

TRADING_DAYS_PER_YEAR = 252

# Prices within this tolerance are treated as equal; averaging equal prices can add rounding error.
PRICE_TOLERANCE = 1e-7

_NUMBER = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
_LONG_DIGITS = 19


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even in double precision. Adding zero normalizes -0.0 to 0.0."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def percent(fraction: Column, decimals: int = 4) -> Column:
    """Convert a fraction to a rounded percentage."""
    return round_half_even(fraction * 100, decimals)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def truncate_to_long(value: Column) -> Column:
    """Truncate a number or numeric string toward zero to an exact long, or null if invalid."""
    text = trim(value.cast("string"))
    sign, integer, fraction, exponent = (
        regexp_extract(text, _NUMBER, n) for n in (1, 2, 3, 4)
    )
    # Truncate the digit string, as casting through decimal or double would round first.
    digits = ltrim(concat(integer, fraction), lit("0"))
    shift = coalesce(exponent.try_cast("double"), lit(0.0)) - length(fraction)
    int_len = least(greatest(length(digits) + shift, lit(0.0)), lit(_LONG_DIGITS + 1.0))
    truncated = concat(sign, lit("0"), rpad(digits, int_len.cast("int"), lit("0")))
    return coalesce(
        value.try_cast("long"), when(text.rlike(_NUMBER), truncated).try_cast("long")
    )


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for null, NaN and infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def exceeds(price: Column, threshold: Column) -> Column:
    """Check whether a price exceeds a threshold by more than ``PRICE_TOLERANCE``."""
    return price - threshold > PRICE_TOLERANCE


def change(value: Column | str, base: Column | str) -> Column:
    """Return the relative change from ``base`` to ``value``; null if the base is zero or null."""
    return try_divide(value, base) - 1


def annualize(daily_value: Column) -> Column:
    """Scale a daily standard deviation or Sharpe ratio to a trading year."""
    return daily_value * math.sqrt(TRADING_DAYS_PER_YEAR)


def deviation(value: Column | str) -> Column:
    """Aggregate the sample standard deviation; exactly 0 if constant, even across partitions."""
    return stddev_samp(value) * flag(F.min(value) < F.max(value))


def sharpe_ratio(mean: Column, stddev: Column) -> Column:
    """Return the annualized Sharpe ratio, or 0 if ``stddev`` is zero or either input is null."""
    return coalesce(annualize(try_divide(mean, stddev)), lit(0.0))
