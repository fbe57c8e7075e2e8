"""Row-level expressions for price bars: derived measures and validation rules."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from candlemill.functions.columns import matching_condition_names
from candlemill.functions.dates import parse_date
from candlemill.functions.numeric import flag, is_finite, nan_to_null
from candlemill.schemas import MEASURE_COLUMNS, PRICE_COLUMNS


def dollar_volume() -> Column:
    """Return the close price multiplied by the volume."""
    return col("close") * col("volume")


def typical_price() -> Column:
    """Return the mean of high, low and close."""
    return (col("high") + col("low") + col("close")) / 3


def is_missing(column: str) -> Column:
    """Check whether a price or volume value is null or NaN."""
    return nan_to_null(column).isNull()


def count_missing_values() -> Column:
    """Count the missing values across the four price columns and the volume."""
    return sum(flag(is_missing(column)) for column in MEASURE_COLUMNS)


def has_finite(*columns: str) -> Column:
    """Check whether all the given columns are non-null and finite."""
    return reduce(and_, map(is_finite, columns))


def has_usable_close() -> Column:
    """Check whether the close is finite and positive."""
    return is_finite("close") & (col("close") > 0)


def has_invalid_prices() -> Column:
    """Check for low > high, an open or close outside [low, high], or a non-positive close.

    Missing prices do not fail this check; they are counted as missing instead.
    """
    open_, high, low, close = map(nan_to_null, PRICE_COLUMNS)
    invalid = (
        (greatest(open_, low, close) > high)
        | (least(open_, close) < low)
        | (close <= 0)
    )
    return coalesce(invalid, lit(False))


def has_invalid_volume() -> Column:
    """Check whether the volume is zero or negative."""
    return coalesce(col("volume") <= 0, lit(False))


def _delivery_rules() -> dict[str, Column]:
    return {
        "no_ticker": col("ticker").isNull() | (col("ticker") == ""),
        "bad_date": parse_date("date").isNull(),
        "null_values": ~has_finite(*PRICE_COLUMNS) | col("volume").isNull(),
        "price_integrity": has_invalid_prices(),
        "volume_positive": has_invalid_volume(),
    }


def rejection_reasons() -> Column:
    """Return the names of all validation rules that a raw delivery fails."""
    return matching_condition_names(_delivery_rules())


def is_valid_delivery() -> Column:
    """Check whether a raw delivery passes every rule. Never null, so it is safe to negate."""
    return reduce(and_, (~violation for violation in _delivery_rules().values()))
