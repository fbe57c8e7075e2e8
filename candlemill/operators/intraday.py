"""Intraday indicators computed from live feed slices.

The number of slices per ticker is unbounded, and the index fund accounts for a fixed share of all
slices, so every ordered calculation here first splits long series into ranges to mitigate skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    log,
    map_filter,
    map_from_entries,
    map_values,
    max_by,
    min_by,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from candlemill.functions.bars import has_finite, has_usable_close, typical_price
from candlemill.functions.dates import SECONDS_PER_DAY, utc_date
from candlemill.functions.numeric import annualize, change, exceeds
from candlemill.operators.indicators import (
    ANOMALY_BARS,
    FAST_SPAN,
    SLOW_SPAN,
    add_returns,
    anomalies,
    bollinger_bands,
    ema_decay,
    exponential_averages,
)
from candlemill.operators.joins import as_of_join, join_by_date
from candlemill.operators.long_series import RANGE, split_long_series
from candlemill.operators.rolling import add_rolling
from candlemill.operators.series import Series
from candlemill.operators.smoothing import DecayingSum
from candlemill.schemas import BAR_KEY, LONG, OHLCV, PRICE_COLUMNS, TIMESTAMP, schema

LIVE = Series(("ticker",), ("bar_time", "slice_id"))
LIVE_DAYS = Series(BAR_KEY, LIVE.order)
SLICE_KEY = ("slice_id", "ticker", "bar_time")

# Trading session bounds as offsets from midnight UTC, and the interval between price samples (marks).
SESSION_OPEN = timedelta(hours=13, minutes=30)
SESSION_CLOSE = timedelta(hours=20)
MARK_STEP = timedelta(minutes=5)

# Maximum ingestion delay for a slice to be included in its daily bar.
DAILY_BAR_DELAY = timedelta(hours=4)

# A partial bar is an aggregate of slices that can be merged with other partial bars in any order.
_SLICE_POSITION = schema(bar_time=TIMESTAMP, slice_id=LONG)
PARTIAL_BAR_SCHEMA = schema(
    *OHLCV, slice_count=LONG, opened=_SLICE_POSITION, closed=_SLICE_POSITION
)


def has_ticker_and_time() -> Column:
    """Return whether a slice has a non-null ticker and bar time."""
    return col("ticker").isNotNull() & col("bar_time").isNotNull()


def is_priced() -> Column:
    """Return whether a slice has a ticker, a bar time and a usable close."""
    return has_ticker_and_time() & has_usable_close()


def is_traded() -> Column:
    """Return whether a slice is priced and has positive volume. Never null."""
    return is_priced() & coalesce(col("volume") > 0, lit(False))


def is_complete() -> Column:
    """Return whether a slice is traded and has finite OHLC prices. Never null."""
    return is_traded() & has_finite(*PRICE_COLUMNS)


def arrived_within(max_delay: timedelta) -> Column:
    """Return whether a slice was ingested at most ``max_delay`` after it ended."""
    return col("ingested_at") <= col("bar_time") + max_delay


def to_partial_bars(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each slice to a partial bar with ``keys`` and :data:`PARTIAL_BAR_SCHEMA` columns."""
    sort_key = struct(*LIVE.order)
    partial_bars = slices.withColumns(
        {"slice_count": lit(1), "opened": sort_key, "closed": sort_key}
    )
    return partial_bars.select(*keys, *PARTIAL_BAR_SCHEMA.names)


def merge_partial_bars(partial_bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial bars into one :data:`PARTIAL_BAR_SCHEMA` row per key."""
    return partial_bars.groupBy(*keys).agg(
        min_by("open", "opened").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "closed").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("slice_count").alias("slice_count"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def aggregate_daily_bars(
    slices: DataFrame, max_delay: timedelta = DAILY_BAR_DELAY
) -> DataFrame:
    """Aggregate deduplicated, complete, on-time slices into one bar per ticker and UTC day."""
    valid_slices = slices.filter(is_complete() & arrived_within(max_delay))
    partial_bars = to_partial_bars(
        valid_slices.withColumn("date", utc_date("bar_time")), BAR_KEY
    )
    return merge_partial_bars(partial_bars.distinct(), BAR_KEY).drop("opened", "closed")


def compute_slice_macd(slices: DataFrame) -> DataFrame:
    """Compute EMAs and MACD for each slice, treating each ticker as one series across days."""
    closes = slices.filter(is_priced()).select(*SLICE_KEY, "close")
    split = split_long_series(closes, LIVE)
    ranged_df = split.assign(closes.distinct())
    lagged_df = split.with_columns(
        ranged_df, previous_close=split.previous(col("close"))
    )
    price_change = coalesce(col("close") - col("previous_close"), lit(0.0))
    sums_df = split.with_decaying_sums(
        lagged_df,
        fast_moves=DecayingSum(price_change, ema_decay(FAST_SPAN)),
        slow_moves=DecayingSum(price_change, ema_decay(SLOW_SPAN)),
    )
    ema_columns = exponential_averages()
    return sums_df.withColumns(ema_columns).select(*SLICE_KEY, *ema_columns)


def find_slice_anomalies(slices: DataFrame) -> DataFrame:
    """Return slices whose return or volume is an outlier relative to the last 30 slices.

    ``slices`` must be deduplicated and contain only traded slices.
    """
    split = split_long_series(slices, LIVE)
    returns = add_returns(
        split.with_lead_in(split.assign(slices), ANOMALY_BARS), split.ranges
    )
    return (
        add_rolling(returns, anomalies, series=split.ranges)
        .filter(~col("is_lead_in") & (col("is_any_anomaly") == 1))
        .select(*slices.columns, "return_zscore", "volume_zscore")
    )


def compute_running_daily_stats(slices: DataFrame) -> DataFrame:
    """Compute each slice's intraday cumulative volume, VWAP and drawdown from the running high."""
    trades = slices.filter(is_traded() & has_finite("high", "low")).select(
        *SLICE_KEY,
        "close",
        "volume",
        (typical_price() * col("volume")).alias("value"),
        utc_date("bar_time").alias("date"),
    )
    split = split_long_series(trades, LIVE_DAYS)
    running_stats = split.with_columns(
        split.assign(trades.distinct()),
        day_volume=split.running_sum(col("volume")),
        day_value=split.running_sum(col("value")),
        day_high=split.running_max(col("close")),
    )
    return running_stats.select(
        *SLICE_KEY,
        "day_volume",
        (col("day_value") / col("day_volume")).alias("day_vwap"),
        change("close", "day_high").alias("day_drawdown"),
    )


def count_band_breaches(slices: DataFrame, bars: DataFrame) -> DataFrame:
    """Count slices closing outside the previous daily bar's Bollinger Bands, per ticker and day."""
    priced_slices = slices.filter(is_priced()).select(*SLICE_KEY, "close")
    dated_slices = priced_slices.withColumn("date", utc_date("bar_time"))
    # Look up bands once per range within a day, so a hot ticker's slices stay spread across tasks.
    split = split_long_series(dated_slices, LIVE_DAYS)
    closes = split.assign(dated_slices).fillna({RANGE: 0})
    lookup_keys = closes.select(*split.ranges.keys).distinct()
    daily_bands = add_rolling(add_returns(bars), bollinger_bands).select(
        *BAR_KEY, "bb_upper", "bb_lower"
    )
    range_bands = (
        as_of_join(lookup_keys, daily_bands, strictly_before=True)
        .withColumn("band_date", col("as_of.date"))
        .select(*lookup_keys.columns, "band_date", "as_of.bb_upper", "as_of.bb_lower")
        .dropna(subset="bb_upper")
    )
    is_above = exceeds(col("close"), col("bb_upper"))
    is_below = exceeds(col("bb_lower"), col("close"))
    return (
        closes.distinct()
        .join(range_bands, lookup_keys.columns)
        .groupBy(*BAR_KEY, "band_date", "bb_upper", "bb_lower")
        .agg(
            count("*").alias("slice_count"),
            count_if(is_above).alias("above_count"),
            count_if(is_below).alias("below_count"),
            F.min(when(is_above | is_below, col("bar_time"))).alias("first_breach_at"),
        )
    )


def compute_mark_returns(slices: DataFrame, step: timedelta = MARK_STEP) -> DataFrame:
    """Compute ``log_return`` per ticker and day at each sample point (``mark``) that has a slice.

    ``marks_after`` counts the day's remaining marks. Marks without a row have a return of 0. Slices
    are pre-aggregated to one per mark before the shuffle, so hot tickers do not cause skew.
    """
    microsecond = timedelta(microseconds=1)
    time_of_day = pmod(unix_micros("bar_time"), lit(SECONDS_PER_DAY * 10**6))
    mark = ceil((time_of_day - SESSION_OPEN // microsecond) / (step // microsecond))
    last_mark = (SESSION_CLOSE - SESSION_OPEN) // step
    previous_price = Series(BAR_KEY, ("mark",)).previous("price")
    return (
        slices.filter(is_priced() & (mark <= last_mark))
        .groupBy(
            "ticker",
            utc_date("bar_time").alias("date"),
            greatest(mark, lit(0)).alias("mark"),
        )
        .agg(max_by("close", struct(*LIVE.order)).alias("price"))
        .withColumn("log_return", log(col("price") / previous_price))
        .withColumn("marks_after", last_mark - col("mark"))
    )


def compute_realized_risk(
    slices: DataFrame, benchmark: str, step: timedelta = MARK_STEP
) -> DataFrame:
    """Compute annualised volatility and benchmark beta per ticker and day from sampled returns."""
    log_return = col("log_return")
    market_return = col("market")[col("mark")]
    benchmark_df = (
        compute_mark_returns(slices.filter(col("ticker") == benchmark), step)
        .groupBy("date")
        .agg(map_from_entries(collect_list(struct("mark", log_return))).alias("market"))
    )
    # A ticker has a return at every mark after its first, so sum the benchmark's squared returns
    # for those marks on the ticker's first row.
    later_returns = map_filter(
        "market", lambda mark, ret: (mark > col("mark")) & ret.isNotNull()
    )
    sum_squares = aggregate(
        map_values(later_returns), lit(0.0), lambda acc, x: acc + x * x
    )
    market_sum_squares = F.max(when(log_return.isNull(), sum_squares))

    def sum_or_zero(term: Column) -> Column:
        return coalesce(F.sum(term), lit(0.0))

    return (
        join_by_date(compute_mark_returns(slices, step), benchmark_df, how="left")
        .groupBy(*BAR_KEY)
        .agg(
            F.max("marks_after").alias("return_count"),
            annualize(sqrt(sum_or_zero(log_return * log_return))).alias("realized_vol"),
            try_divide(
                sum_or_zero(log_return * market_return), market_sum_squares
            ).alias("realized_beta"),
        )
        .filter(col("return_count") > 0)
    )
