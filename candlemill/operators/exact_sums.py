"""Exact sums of doubles that support retracting a term without losing precision.

In floating point, adding a large incorrect value and subtracting it later permanently loses the
small terms, while decimals have a fixed range. This module represents a double as an integer number
of ``units`` of ``2 ** scale``, and a sum as one exact integer for each of its few distinct scales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, signum, when

from candlemill.functions.numeric import is_finite

UNITS = "decimal(38, 0)"

# A double has a 53-bit significand, so with exponents bucketed in steps of 8 its units fit a long.
_PRECISION, _SCALE_STEP = 53, 8
_SMALLEST_SCALE, _INFINITE_SCALE = -1074, 2048


def as_terms(df: DataFrame) -> DataFrame:
    """Convert ``value`` and ``sign`` to ``scale`` and ``units``, dropping null and zero values."""
    value = col("value")
    exponent = floor(log2(F.abs(value)) / _SCALE_STEP) * _SCALE_STEP
    scale = when(
        is_finite(value), greatest(exponent - _PRECISION, lit(_SMALLEST_SCALE))
    )
    units = when(is_finite(value), value / F.pow(2.0, "scale")).otherwise(signum(value))
    return (
        df.filter(value != 0)
        .withColumn("scale", scale.otherwise(_INFINITE_SCALE).cast("int"))
        .withColumn("units", (units.cast("long") * col("sign")).cast(UNITS))
        .drop("value", "sign")
    )


def net(terms: DataFrame) -> DataFrame:
    """Sum ``units`` grouped by all other columns, dropping groups that net to zero."""
    summed = terms.groupBy(*terms.drop("units").columns).agg(
        F.sum("units").alias("units")
    )
    return summed.filter(col("units") != 0)


def term_value() -> Column:
    """Convert a term to the nearest double."""
    return col("units").cast("double") * F.pow(2.0, "scale")
