"""Incremental indicators for new daily bars, computed from bounded per-ticker state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter

from candlemill.execution import cached
from candlemill.operators.indicators import (
    MOMENTUM_STATE,
    add_momentum,
    add_returns,
    moving_average,
)
from candlemill.operators.ranking import latest_per_key
from candlemill.operators.rolling import add_rolling
from candlemill.operators.series import DAILY
from candlemill.schemas import BAR_KEY, DATE, DOUBLE, STRING, schema
from candlemill.sources.tables import StoredTable
from candlemill.streaming.jobs import StreamingJob, foreach_batch
from candlemill.streaming.state import TickerStateStore

LIVE_INDICATORS = schema(
    ticker=STRING,
    date=DATE,
    **dict.fromkeys(
        ("daily_return", "sma_20", "ema_12", "ema_26", "macd", "rsi_14"), DOUBLE
    ),
)
_STATE_SCHEMA = schema(
    ticker=STRING, date=DATE, **dict.fromkeys(("close", *MOMENTUM_STATE), DOUBLE)
)
_LOOKBACK_BARS = 20


class LiveIndicators(StreamingJob):
    """Writes the return, 20-bar SMA, MACD and RSI of each validated bar to an append-only table.

    ``memory`` holds each ticker's last 20 closes and their running sums, which seed the batch
    indicators. Batches must arrive in date order. A duplicate or out-of-order bar fails the query,
    since it would invalidate rows already appended. Use ``FeatureStore`` for such feeds.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.indicators = StoredTable(spark, f"{root}/indicators", LIVE_INDICATORS)
        self.memory = TickerStateStore(spark, f"{root}/memory", _STATE_SCHEMA)

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        return foreach_batch(bars.select(*BAR_KEY, "close"), self.process)

    def result(self) -> DataFrame:
        return self.indicators.read()

    def process(self, bars: DataFrame, label: str) -> None:
        """Process one micro-batch. ``memory`` is written last, so retries are safe."""
        if self.memory.label() == label:
            return
        state = self.memory.read(bars)
        series = bars.withColumn("is_new", lit(True)).unionByName(
            state.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        is_duplicate = DAILY.previous("date") == col("date")
        is_late = col("is_new") & ~DAILY.following("is_new")
        error_msg = format_string(
            "A bar of %s is not later than those appended.", "ticker"
        )
        close = when(is_duplicate | is_late, raise_error(error_msg)).otherwise(
            col("close")
        )
        with_momentum = add_momentum(add_returns(series.withColumn("close", close)))
        columns = dict.fromkeys(
            [*LIVE_INDICATORS.names, *_STATE_SCHEMA.names, "is_new"]
        )

        with cached(
            add_rolling(with_momentum, moving_average).select(*columns)
        ) as indicators:
            append = partial(self.indicators.append, indicators.filter("is_new"))
            self.write_once(label, {self.indicators: append})
            new_state = latest_per_key(
                indicators, DAILY.keys, DAILY.order, _LOOKBACK_BARS
            )
            self.memory.put(new_state, label)
