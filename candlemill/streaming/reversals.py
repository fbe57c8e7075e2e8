"""Trailing-stop alerts for the days on which a ticker's trend reverses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from candlemill.execution import cached
from candlemill.schemas import BAR_KEY, BOOLEAN, DATE, DOUBLE, STRING, schema
from candlemill.sources.tables import DEFAULT_BUCKETS, StoredTable
from candlemill.streaming.jobs import StreamingJob, foreach_batch

_REVERSAL = schema(
    date=DATE, direction=STRING, close=DOUBLE, pivot_date=DATE, pivot_close=DOUBLE
)
_TREND_STATE = schema(
    ticker=STRING,
    last_date=DATE,
    is_rising=BOOLEAN,
    pivot=schema(date=DATE, close=DOUBLE),
)
REVERSALS = schema(*schema(ticker=STRING), *_REVERSAL)


class TrendReversals(StreamingJob):
    """Appends a row whenever a close retraces by ``retracement`` from the trend's peak or trough.

    Each ticker starts in an uptrend. A reversal sets the pivot for the next one, which window
    functions cannot express, so each batch is folded per ticker, starting from its state in
    ``trends``. Batches must contain validated daily bars and arrive in date order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        retracement: float = 0.1,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, root)
        self.retracement = retracement
        self.reversals = StoredTable(spark, f"{root}/reversals", REVERSALS)
        self.trends = self.per_ticker_table("trends", _TREND_STATE, buckets)

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        return foreach_batch(bars.select(*BAR_KEY, "close"), self.process)

    def result(self) -> DataFrame:
        return self.reversals.read()

    def process(self, bars: DataFrame, label: str) -> None:
        """Process one micro-batch. ``trends`` is written last, so retries are safe."""
        if self.trends.label() == label:
            return
        sorted_bars = sort_array(collect_list(struct("date", "close"))).alias("bars")
        first_bar = col("bars")[0]
        error_msg = format_string(
            "A bar of %s is not later than those already seen.", "ticker"
        )
        pivot = when(first_bar.date <= col("last_date"), raise_error(error_msg))
        initial_state = struct(
            coalesce("is_rising", lit(True)).alias("is_rising"),
            pivot.otherwise(coalesce("pivot", first_bar)).alias("pivot"),
            array().cast(ArrayType(_REVERSAL)).alias("turns"),
        )
        new_state = (
            bars.groupBy("ticker")
            .agg(sorted_bars)
            .join(self.trends.read_buckets_of(bars), "ticker", "left")
            .withColumn("trend", aggregate("bars", initial_state, self._step))
            .select("ticker", array_max("bars.date").alias("last_date"), "trend.*")
        )
        with cached(new_state):
            append = partial(
                self.reversals.append, new_state.select("ticker", inline("turns"))
            )
            self.write_once(label, {self.reversals: append})
            self.trends.upsert(new_state, ["ticker"], label)

    def _step(self, trend: Column, bar: Column) -> Column:
        is_rising = trend.is_rising
        extreme = trend.pivot.close
        is_reversal = when(
            is_rising, bar.close <= extreme * (1 - self.retracement)
        ).otherwise(bar.close >= extreme * (1 + self.retracement))
        is_new_extreme = when(is_rising, bar.close > extreme).otherwise(
            bar.close < extreme
        )
        direction = when(is_rising, "down").otherwise("up")
        reversal = struct(
            bar.date, direction, bar.close, trend.pivot.date, extreme
        ).cast(_REVERSAL)
        new_trend = struct(
            (~is_rising).alias("is_rising"),
            bar.alias("pivot"),
            concat(trend.turns, array(reversal)).alias("turns"),
        )
        return (
            when(is_reversal, new_trend)
            .when(is_new_extreme, trend.withField("pivot", bar))
            .otherwise(trend)
        )
