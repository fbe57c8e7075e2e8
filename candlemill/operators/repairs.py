"""Repairs for known data feed errors. Missing values are never imputed."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lpad,
    regexp_extract,
    struct,
    translate,
    when,
)

from candlemill.functions.bars import has_finite, is_valid_delivery
from candlemill.functions.columns import matching_condition_names
from candlemill.functions.dates import parse_date
from candlemill.operators.joins import join_aggregate, join_lookup
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS

# A close between these multiples of the stored close is assumed to be in cents.
CENTS_RANGE = (50, 200)

# Alternate date patterns, mapped to their year, month and day capture groups.
_DATE_FORMATS = {
    r"^(\d{4})-(\d\d?)-(\d\d?)\z": (1, 2, 3),
    r"^(\d\d)/(\d\d)/(\d{4})\z": (3, 1, 2),
    r"^(\d{4})(\d\d)(\d\d)\z": (1, 2, 3),
    r"^(\d{4})-(\d\d)-(\d\d) 00:00:00\z": (1, 2, 3),
}


def repair_deliveries(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate and repair deliveries, adding ``original``, ``repairs`` and ``is_sound``.

    Repairs are applied in this order:

    1. ``ticker``: trim and uppercase an unknown ticker if the result exists in the history.
    2. ``date``: convert alternate date formats to ISO format.
    3. ``swap``: swap the high and low if the high is below the low.
    4. ``cents``: divide prices by 100 if the stored close indicates they are in cents.
    """
    original = struct(*BAR_KEY, *PRICE_COLUMNS).alias("original")
    df = _repair_ticker(deliveries.distinct().select("*", original), history)

    fallback_date = when(
        parse_date("date").isNull(), _parse_alternate_date(col("date"))
    )
    is_swapped = has_finite("high", "low") & (col("high") < col("low"))
    df = df.withColumns(
        {
            "date": coalesce(fallback_date.cast("string"), "date"),
            "is_swapped": is_swapped,
            "high": when(is_swapped, col("low")).otherwise(col("high")),
            "low": when(is_swapped, col("high")).otherwise(col("low")),
        }
    )
    repairs = {
        "ticker": col("ticker") != col("original.ticker"),
        "date": col("date") != col("original.date"),
        "swap": col("is_swapped"),
        "cents": col("in_cents"),
    }
    return _repair_cents(df, history).select(
        *deliveries.columns,
        "original",
        matching_condition_names(repairs).alias("repairs"),
        is_valid_delivery().alias("is_sound"),
    )


def _repair_ticker(df: DataFrame, history: DataFrame) -> DataFrame:
    known_tickers = history.select("ticker").distinct()
    trimmed = btrim("ticker", lit(" \N{NO-BREAK SPACE}"))
    corrections = (
        df.select(
            "ticker",
            translate(trimmed, ascii_lowercase, ascii_uppercase).alias("meant"),
        )
        .filter(col("meant") != col("ticker"))
        .distinct()
        .join(known_tickers, "ticker", "left_anti")
        .join(known_tickers.toDF("meant"), "meant", "left_semi")
    )
    corrected = join_aggregate(df, corrections, ["ticker"], "bar_id", "left")
    return corrected.withColumn("ticker", coalesce("meant", "ticker"))


def _parse_alternate_date(text: Column) -> Column:
    def parse_format(pattern: str, groups: tuple[int, ...]) -> Column:
        year, month, day = (regexp_extract(text, pattern, group) for group in groups)
        return parse_date(concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0")))

    return coalesce(
        *(parse_format(*date_format) for date_format in _DATE_FORMATS.items())
    )


def _repair_cents(df: DataFrame, history: DataFrame) -> DataFrame:
    closes = history.select(
        "ticker", col("date").cast("string"), col("close").alias("stored")
    )
    lower_bound, upper_bound = (col("stored") * multiple for multiple in CENTS_RANGE)
    in_cents = (col("close") > lower_bound) & (col("close") < upper_bound)
    prices = {
        name: when(in_cents, col(name) / 100).otherwise(col(name))
        for name in PRICE_COLUMNS
    }
    joined = join_lookup(df, closes, BAR_KEY, "bar_id", "left")
    return joined.withColumns({"in_cents": in_cents} | prices)
