"""Splits, dividends and symbol changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    last,
    lit,
    max_by,
    product,
    try_divide,
    when,
)

from candlemill.execution import spread
from candlemill.functions.numeric import is_finite
from candlemill.operators.graphs import resolve_chains
from candlemill.operators.ranking import latest_per_key, top_per_key
from candlemill.operators.series import DAILY, Series
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS


def _price_events(actions: DataFrame) -> DataFrame:
    """Return the latest ``split_ratio`` and ``dividend`` for each ticker and ex-date."""

    def get_latest_amount(kind: str, amount_column: str) -> Column:
        return max_by(amount_column, when(col("kind") == kind, col("action_id")))

    return (
        actions.filter(col("kind").isin("split", "dividend"))
        .dropna(subset=["ticker", "ex_date"])
        .groupBy("ticker", col("ex_date").alias("date"))
        .agg(
            get_latest_amount("split", "split_ratio").alias("split_ratio"),
            get_latest_amount("dividend", "cash_amount").alias("dividend"),
        )
    )


def add_adjusted_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``price_factor``, plus prices and volume back-adjusted for later splits and dividends.

    Invalid amounts, such as a dividend above the price, are ignored. Events are unioned and sorted
    with the bars, which avoids an O(bars * events) join.
    """
    # Sort each event before its ex-date bar, which already trades at the new price.
    timeline = Series(("ticker",), ("date", "is_bar"))
    unioned = bars.withColumn("is_bar", lit(True)).unionByName(
        _price_events(actions).withColumn("is_bar", lit(False)),
        allowMissingColumns=True,
    )
    last_close = last("close", ignorenulls=True).over(timeline.so_far)
    with_prices = spread(unioned, "ticker").withColumn("price", last_close)

    ratio = col("split_ratio")
    dividend = col("dividend")
    price = col("price")
    split_factor = when(is_finite(ratio) & (ratio > 0), 1 / ratio).otherwise(1.0)
    dividend_factor = when(
        (dividend > 0) & (dividend < price), 1 - dividend / price
    ).otherwise(1.0)
    with_factors = with_prices.withColumns(
        {
            "price_factor": product(split_factor * dividend_factor).over(
                timeline.from_here
            ),
            "split_factor": product(split_factor).over(timeline.from_here),
        }
    )
    return with_factors.filter("is_bar").select(
        *bars.columns,
        "price_factor",
        *(
            (col(name) * col("price_factor")).alias(f"adj_{name}")
            for name in PRICE_COLUMNS
        ),
        try_divide("volume", "split_factor").alias("adj_volume"),
    )


def adjusted_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return bars with the raw prices and volume replaced by adjusted values."""
    return add_adjusted_prices(bars, actions).select(
        *BAR_KEY, *(col(f"adj_{name}").alias(name) for name in MEASURE_COLUMNS)
    )


def find_unexplained_jumps(
    bars: DataFrame, actions: DataFrame, factor: float = 1.4
) -> DataFrame:
    """Find bars that gap up or down from the prior close by ``factor`` or more after adjustment.

    Such a gap suggests an unannounced split, or an announced split that did not happen.
    ``implied_ratio`` is the additional split, in new shares per old share, that would explain it.
    """
    ratio = col("implied_ratio")
    return (
        add_adjusted_prices(bars, actions)
        .select(
            *BAR_KEY,
            DAILY.previous("close").alias("previous_close"),
            "open",
            try_divide(DAILY.previous("adj_close"), "adj_open").alias("implied_ratio"),
        )
        .filter((ratio >= factor) | (ratio <= 1 / factor))
    )


def resolve_current_symbols(actions: DataFrame) -> DataFrame:
    """Map each renamed ticker to its current symbol, with the rename chain length as ``hops``."""
    renames = actions.filter(
        (col("kind") == "rename")
        & (col("new_ticker") != col("ticker"))
        & col("ex_date").isNotNull()
    ).select(
        col("ticker").alias("node"),
        col("new_ticker").alias("target"),
        "ex_date",
        "action_id",
    )
    return resolve_chains(
        latest_per_key(renames, ("node",), ("ex_date", "action_id"))
    ).select(
        col("node").alias("ticker"),
        col("chain_end").alias("current_ticker"),
        col("hops").cast("int").alias("hops"),
        col("hops").isNull().alias("loops"),
    )


def build_company_histories(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return adjusted bars keyed by current symbol, so history is continuous across renames.

    If a company has bars under two symbols on the same date, the newer symbol's bar is kept.
    """
    symbols = resolve_current_symbols(actions)

    def remap_tickers(df: DataFrame) -> DataFrame:
        symbol_columns = {
            "symbol": col("ticker"),
            "ticker": coalesce("current_ticker", "ticker"),
        }
        return df.join(symbols, "ticker", "left").withColumns(symbol_columns)

    recency_order = [asc_nulls_first("hops"), asc("symbol")]
    return adjusted_bars(
        top_per_key(remap_tickers(bars), BAR_KEY, recency_order, 1),
        remap_tickers(actions),
    )
