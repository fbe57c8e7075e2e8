"""Daily drawdowns and drawdown episodes. Input bars must include ``daily_return``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, max_by, struct, try_divide, when

from candlemill.functions.numeric import change
from candlemill.operators.series import DAILY, Series


def add_drawdown(
    bars: DataFrame, series: Series = DAILY, conventional: bool = False
) -> DataFrame:
    """Add ``growth`` since the first close, its running ``peak``, ``peak_close`` and ``drawdown``.

    All four are null on the first bar. Unless ``conventional`` is set, that bar is also excluded
    from the running peak, so a decline from it does not count as a drawdown.
    """
    close_after_first = when(col("daily_return").isNotNull(), col("close"))
    running_max = F.max("close" if conventional else close_after_first).over(
        series.so_far
    )
    with_peaks = bars.withColumns(
        {
            "_first_close": first("close").over(series.so_far),
            "peak_close": when(close_after_first.isNotNull(), running_max),
        }
    )
    return with_peaks.withColumns(
        {
            "growth": try_divide(close_after_first, "_first_close"),
            "peak": try_divide("peak_close", "_first_close"),
            "drawdown": try_divide(col("close") - col("peak_close"), "peak_close"),
        }
    ).drop("_first_close")


def find_drawdown_episodes(bars: DataFrame) -> DataFrame:
    """Return one row per contiguous drawdown period; ``recovery_date`` is null if it is ongoing."""
    peak_date = F.max(when(col("drawdown") == 0, col("date"))).over(DAILY.so_far)
    drawdown_bars = (
        add_drawdown(bars)
        .withColumns({"peak_date": peak_date, "next_date": DAILY.following("date")})
        .filter(col("drawdown") < 0)
    )
    trough = F.min(struct("close", "date"))
    return drawdown_bars.groupBy("ticker", "peak_date", "peak_close").agg(
        trough["date"].alias("trough_date"),
        trough["close"].alias("trough_close"),
        (change(trough["close"], "peak_close") * 100).alias("depth_pct"),
        count("*").alias("bars_under_water"),
        max_by("next_date", "date").alias("recovery_date"),
    )
