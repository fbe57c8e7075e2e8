"""Suggest sectors for unlabeled tickers based on the returns of labeled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, count, covar_samp, desc, try_divide

from candlemill.functions.numeric import deviation
from candlemill.operators.indicators import get_bars_with_returns
from candlemill.operators.joins import join_aggregate
from candlemill.operators.ranking import top_per_key
from candlemill.schemas import UNKNOWN


def suggest_sectors(
    bars: DataFrame, sectors: DataFrame, min_days: int = 20
) -> DataFrame:
    """Match each unlabeled ticker to the sector whose mean daily return it correlates with most."""
    labels = sectors.filter(col("sector") != UNKNOWN)
    closes = bars.select("ticker", "date", "close")
    unlabeled = closes.join(labels, "ticker", "left_anti")
    sector_returns = (
        get_bars_with_returns(closes)
        .join(labels, "ticker")
        .groupBy("sector", "date")
        .agg(avg("daily_return").alias("sector_return"))
    )
    stddev_product = deviation("daily_return") * deviation("sector_return")
    correlation = try_divide(
        covar_samp("daily_return", "sector_return"), stddev_product
    )
    candidates = (
        join_aggregate(
            get_bars_with_returns(unlabeled), sector_returns, ["date"], "ticker"
        )
        .groupBy("ticker", col("sector").alias("predicted_sector"))
        .agg(correlation.alias("correlation"), count("*").alias("common_days"))
        .filter(col("common_days") >= min_days)
        .dropna(subset="correlation")
    )
    sort_order = [desc("correlation"), asc("predicted_sector")]
    best_matches = top_per_key(candidates, ["ticker"], sort_order, 1)
    return (
        unlabeled.select("ticker")
        .distinct()
        .join(best_matches.drop("place"), "ticker", "left")
    )
