"""Market-wide aggregations: breadth, top movers, sector indices and turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    grouping,
    grouping_id,
    inline,
    lit,
    product,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from candlemill.functions.bars import dollar_volume
from candlemill.operators.indicators import add_returns, mask_warmup, moving_average
from candlemill.operators.listings import join_listing_as_of
from candlemill.operators.ranking import top_per_key
from candlemill.operators.rolling import RollingStats, add_rolling
from candlemill.operators.series import CALENDAR, DAILY, Series
from candlemill.operators.summaries import ALL
from candlemill.schemas import UNKNOWN


def compute_market_breadth(bars: DataFrame, record_bars: int = 50) -> DataFrame:
    """Count advancers, decliners, tickers above their 20-bar SMA, and new highs and lows per date.

    A new high or low is a close strictly above or below all ``record_bars`` previous closes.
    """
    close = col("close")
    previous_close = col("previous_close")

    def build_price_levels(stats: RollingStats) -> dict[str, Column]:
        return moving_average(stats, 20) | {
            "ceiling": mask_warmup(
                record_bars + 1, stats.highest("previous_close", record_bars)
            ),
            "floor": mask_warmup(
                record_bars + 1, stats.lowest("previous_close", record_bars)
            ),
        }

    advancers = count_if(close > previous_close)
    decliners = count_if(close < previous_close)
    return (
        add_rolling(add_returns(bars), build_price_levels)
        .groupBy("date")
        .agg(
            F.count("*").alias("ticker_count"),
            advancers.alias("advancers"),
            decliners.alias("decliners"),
            count_if(close == previous_close).alias("unchanged"),
            F.sum(advancers - decliners)
            .over(CALENDAR.so_far)
            .alias("advance_decline_line"),
            F.sum("above_sma20").alias("above_sma20"),
            count_if(close > col("ceiling")).alias("new_highs"),
            count_if(close < col("floor")).alias("new_lows"),
        )
    )


def top_movers(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return each day's top ``gainers``, ``losers`` and ``most_traded`` tickers."""
    daily_return = col("daily_return")
    direction = when(daily_return > 0, "gainers").when(daily_return < 0, "losers")
    entries = array(
        struct(direction.alias("board"), F.abs(daily_return).alias("score")),
        struct(lit("most_traded").alias("board"), col("dollar_volume").alias("score")),
    )
    candidates = (
        add_returns(bars)
        .withColumn("dollar_volume", dollar_volume())
        .select("date", "ticker", "daily_return", "dollar_volume", inline(entries))
        .dropna(subset="board")
    )
    top_df = top_per_key(
        candidates, ("date", "board"), [desc("score"), asc("ticker")], count
    )
    return top_df.select(
        "date", "board", "place", "ticker", "daily_return", "dollar_volume"
    )


def compute_sector_indices(bars: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute daily sector indices, equal-weighted and weighted by the previous bar's turnover."""
    constituents = add_returns(
        bars.withColumn("weight", DAILY.previous(dollar_volume()))
    ).dropna(subset=["sector", "previous_close"])
    weighted_sum = F.sum(col("daily_return") * col("weight"))
    sector_returns = constituents.groupBy("sector", "date").agg(
        F.count("*").alias("member_count"),
        avg("daily_return").alias("equal_return"),
        try_divide(weighted_sum, F.sum("weight")).alias("weighted_return"),
    )
    cumulative_window = Series(("sector",), ("date",)).so_far
    return sector_returns.withColumns(
        {
            f"{weighting}_level": base_level
            * product(1 + col(f"{weighting}_return")).over(cumulative_window)
            for weighting in ("equal", "weighted")
        }
    )


def monthly_turnover(
    bars: DataFrame, companies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly turnover by each ticker's exchange and sector as of the trading day."""
    daily_turnover = bars.select(
        "ticker", "date", dollar_volume().alias("dollar_volume")
    )
    return (
        join_listing_as_of(daily_turnover, companies, changes)
        .groupBy(trunc("date", "month").alias("month_start"), "exchange", "sector")
        .agg(
            F.count("*").alias("bar_count"),
            count_distinct("ticker").alias("ticker_count"),
            F.sum("dollar_volume").alias("dollar_volume"),
        )
    )


def turnover_subtotals(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate turnover and mean return over a cube of sector, exchange and year.

    ``total_level`` is a bitmask of the rolled-up dimensions, with sector as the highest bit.
    Bars are pre-aggregated by ticker and year because the cube expands each input row into eight.
    """
    ticker_years = (
        add_returns(bars)
        .groupBy("ticker", year("date").alias("trade_year"))
        .agg(
            F.count("*").alias("bars"),
            count_if(col("bar_no") == 1).alias("first_bars"),
            F.sum(dollar_volume()).alias("turnover"),
            F.sum("daily_return").alias("return_sum"),
        )
        .join(companies, "ticker", "left")
        .fillna(UNKNOWN, ["sector", "exchange"])
    )
    # Each ticker has one row per year and one first bar, so both branches count distinct tickers.
    ticker_count = when(grouping("trade_year") == 1, F.sum("first_bars")).otherwise(
        F.count("*")
    )
    return_count = F.sum("bars") - F.sum("first_bars")
    cube_df = ticker_years.cube("sector", "exchange", "trade_year").agg(
        F.sum("bars").alias("bar_count"),
        ticker_count.alias("ticker_count"),
        F.sum("turnover").alias("dollar_volume"),
        try_divide(F.sum("return_sum"), return_count).alias("avg_return"),
        grouping_id().cast("int").alias("total_level"),
    )
    labelled_df = cube_df.fillna({"sector": ALL, "exchange": ALL, "trade_year": 0})
    return labelled_df.select("total_level", *cube_df.columns[:-1])
