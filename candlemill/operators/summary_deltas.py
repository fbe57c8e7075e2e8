"""Incremental maintenance of the return and sector summaries using signed deltas.

Each bar contributes terms to the sums for its ticker and sector. A change retracts the old terms of
the surrounding bars and adds their new terms. The sums are exact, so unchanged terms cancel out.

A term has a ``measure`` and the ``scope`` and ``name`` of its summary row. Each ticker's bars are
also counted per ``part``: by sector, to detect membership changes, and by month, to locate the
stored bars around a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    isnan,
    least,
    lit,
    map_from_arrays,
    nanvl,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from candlemill.functions.bars import dollar_volume
from candlemill.functions.numeric import flag, percent, round_half_even, sharpe_ratio
from candlemill.operators.exact_sums import as_terms, net, term_value
from candlemill.operators.indicators import add_returns, volatility
from candlemill.operators.rolling import add_rolling
from candlemill.operators.series import Series
from candlemill.schemas import BAR_KEY

TICKER, SECTOR = "ticker", "sector"
DELETED = "deleted"
TERM = ("measure", "part", "scale", "units")
BAR_COLUMNS = (*BAR_KEY, "close", "volume", "sector")

# Volatility lookback in bars, and therefore also the number of later bars that a close affects.
REACH = 20

_SCOPES = {
    "bars": [TICKER, SECTOR],
    "returns": [TICKER, SECTOR],
    "return_sum": [TICKER, SECTOR],
    "return_squares": [TICKER],
    "up_days": [TICKER],
    "down_days": [TICKER],
    "sector_bars": [TICKER],
    "month_bars": [TICKER],
    "volatilities": [SECTOR],
    "volatility_sum": [SECTOR],
    "dollar_volume": [SECTOR],
}
# A variance this small relative to the mean square is rounding error: the returns are constant.
_NOISE = 1e-14


def signed_terms(bars: DataFrame) -> DataFrame:
    """Compute the net terms of bars with a ``sign`` column, windowing by ticker and sign."""
    series = Series(("ticker", "sign"), ("date",))
    with_metrics = add_rolling(add_returns(bars, series), volatility, series=series)
    daily_return = col("daily_return")
    one = lit(1)
    parts = {"sector_bars": col("sector"), "month_bars": trunc("date", "month")}
    values = dict.fromkeys(["bars", *parts], one) | {
        "returns": flag(daily_return.isNotNull()),
        "return_sum": daily_return,
        "return_squares": daily_return * daily_return,
        "up_days": flag(daily_return > 0),
        "down_days": flag(daily_return < 0),
        "volatilities": flag(~isnan("vol_20d") & col("vol_20d").isNotNull()),
        "volatility_sum": nanvl("vol_20d", lit(0.0)),
        "dollar_volume": dollar_volume(),
    }
    entries = (
        struct(
            lit(measure).alias("measure"),
            parts.get(measure, lit(None)).cast("string").alias("part"),
            value.cast("double").alias("value"),
        )
        for measure, value in values.items()
    )
    terms = net(
        as_terms(
            with_metrics.select("ticker", "sector", "sign", inline(array(*entries)))
        )
    )
    scopes = map_from_arrays(lit(list(_SCOPES)), lit(list(_SCOPES.values())))
    name = when(col("scope") == TICKER, col("ticker")).otherwise(col("sector"))
    scoped_terms = terms.withColumn("scope", explode(scopes[col("measure")]))
    return net(
        scoped_terms.select("scope", name.alias("name"), *TERM).dropna(subset="name")
    )


def exclude_deletes(changes: DataFrame) -> DataFrame:
    """Return only the upserts. Deletes carry just a key and ``action`` set to :data:`DELETED`."""
    return changes.filter(col("action") != DELETED)


def change_terms(neighbours: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the deltas to the sums from inserted, updated and deleted bars.

    ``neighbours`` must include all stored bars within :data:`REACH` bars of a change. Bars with an
    incomplete lookback, or that follow a gap in the input, have the same error before and after the
    change, so their terms cancel out.
    """
    before = neighbours.select(*BAR_COLUMNS)
    upserts = exclude_deletes(changes).select(*BAR_COLUMNS)
    after = before.join(changes, list(BAR_KEY), "left_anti").unionByName(upserts)
    signed_bars = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    return signed_terms(signed_bars)


def membership_terms(ticker_sums: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return a ``tickers`` term for each sector that gains or loses tickers through ``deltas``."""
    join_keys = ["name", "part"]
    count_deltas = _get_bar_counts(deltas, "sector_bars").withColumnRenamed(
        "bars", "added"
    )
    joined = count_deltas.join(
        _get_bar_counts(ticker_sums, "sector_bars"), join_keys, "left"
    ).fillna(0, "bars")
    membership_changes = joined.select(
        lit(SECTOR).alias("scope"),
        col("part").alias("name"),
        lit("tickers").alias("measure"),
        lit(None).cast("string").alias("part"),
        lit(1.0).alias("value"),
        (flag(col("bars") + col("added") > 0) - flag(col("bars") > 0)).alias("sign"),
    )
    return net(as_terms(membership_changes))


def neighbouring_months(ticker_sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each ticker and month that may have stored bars within :data:`REACH` of a change."""
    stored_months = _get_bar_counts(ticker_sums, "month_bars").select(
        col("name").alias("ticker"), col("part").cast("date").alias("month"), "bars"
    )
    changed_months = changes.groupBy(
        "ticker", trunc("date", "month").alias("month")
    ).count()
    monthly = Series(("ticker",), ("month",))
    end = col("end")
    is_changed = col("count").isNotNull()
    start = end - col("bars")
    bars_since_change = start - F.max(when(is_changed, end)).over(monthly.so_far)
    bars_until_change = F.min(when(is_changed, start)).over(monthly.from_here) - end
    return (
        stored_months.join(changed_months, ["ticker", "month"], "full")
        .fillna(0, "bars")
        .withColumn("end", F.sum("bars").over(monthly.so_far))
        .withColumn("bars_between", least(bars_since_change, bars_until_change))
        .filter((col("bars_between") < REACH) & (col("bars") > 0))
        .select("ticker", "month")
    )


def explode_sums(summary: DataFrame) -> DataFrame:
    """Explode a summary's ``sums`` array into one row per term."""
    return summary.select("name", inline("sums"))


def return_summary(terms: DataFrame) -> DataFrame:
    """Aggregate terms into return measures per ticker, keeping the underlying ``sums``."""
    count = _sum_measure("returns")
    total = _sum_measure("return_sum")
    sum_squares = _sum_measure("return_squares")
    mean = try_divide(total, count)
    sum_sq_dev = sum_squares - total * mean
    variance = when(sum_sq_dev > sum_squares * _NOISE, sum_sq_dev).otherwise(0.0) / (
        count - 1
    )
    stddev = when(count > 1, sqrt(variance))
    return _aggregate_terms(
        terms,
        avg_daily_return=round_half_even(mean, 6),
        return_std=round_half_even(stddev, 6),
        sharpe_ratio=round_half_even(sharpe_ratio(mean, stddev), 4),
        up_days=_sum_measure("up_days").cast("long"),
        down_days=_sum_measure("down_days").cast("long"),
        win_rate=percent(try_divide(_sum_measure("up_days"), count), 2),
    )


def sector_summary(terms: DataFrame) -> DataFrame:
    """Aggregate terms into measures and ``sums`` per sector, omitting sectors without bars."""
    return _aggregate_terms(
        terms,
        ticker_count=_sum_measure("tickers").cast("long"),
        avg_return=percent(
            try_divide(_sum_measure("return_sum"), _sum_measure("returns"))
        ),
        avg_volatility=percent(
            try_divide(_sum_measure("volatility_sum"), _sum_measure("volatilities"))
        ),
        total_dollar_volume=round_half_even(_sum_measure("dollar_volume"), 0),
    )


def _get_bar_counts(terms: DataFrame, measure: str) -> DataFrame:
    count_terms = terms.filter((col("measure") == measure) & col("part").isNotNull())
    return count_terms.select("name", "part", term_value().cast("long").alias("bars"))


def _sum_measure(measure: str) -> Column:
    return F.sum(when(col("measure") == measure, term_value()).otherwise(0.0))


def _aggregate_terms(terms: DataFrame, **measures: Column) -> DataFrame:
    return (
        net(terms.select("name", *TERM))
        .groupBy("name")
        .agg(
            _sum_measure("bars").cast("long").alias("bar_count"),
            *(value.alias(name) for name, value in measures.items()),
            sort_array(collect_list(struct(*TERM))).alias("sums"),
        )
    )
