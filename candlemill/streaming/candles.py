"""Finalized intraday candles for consumers that cannot handle corrections."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from candlemill.execution import cached
from candlemill.operators.intraday import (
    PARTIAL_BAR_SCHEMA,
    to_partial_bars,
    is_complete,
    merge_partial_bars,
)
from candlemill.schemas import INTRADAY_BARS, LONG, OHLCV, STRING, TIMESTAMP, schema
from candlemill.sources.ledger import IngestionLedger
from candlemill.sources.tables import StoredTable
from candlemill.streaming.jobs import StreamingJob, foreach_batch, latest

_CANDLE_KEY = schema(ticker=STRING, candle_start=TIMESTAMP)
CANDLES = schema(*_CANDLE_KEY, *OHLCV, slice_count=LONG)


class ClosedCandles(StreamingJob):
    """Appends one candle per ticker and ``minutes`` window, ``grace_minutes`` after it ends.

    Time advances with ``ingested_at``, and batches should arrive in that order. No slice is
    dropped: each ends up in a closed candle, :meth:`open_candles` or :meth:`rejected`.
    """

    def __init__(
        self, spark: SparkSession, root: str, minutes: int = 30, grace_minutes: int = 10
    ) -> None:
        super().__init__(spark, root)
        self.width = timedelta(minutes=minutes)
        self.grace = timedelta(minutes=grace_minutes)
        ledger_schema = schema(*INTRADAY_BARS, reason=STRING)
        self.slices = IngestionLedger(
            spark, f"{root}/slices", ledger_schema, "slice_id"
        )
        self.candles = StoredTable(spark, f"{root}/candles", CANDLES)
        # Open candles, plus a null-ticker watermark row. All candles starting before it are closed.
        self.pending = StoredTable(
            spark, f"{root}/pending", schema(*_CANDLE_KEY, *PARTIAL_BAR_SCHEMA)
        )

    def writer(self, slices: DataFrame) -> DataStreamWriter:
        return foreach_batch(slices, self.process)

    def result(self) -> DataFrame:
        return self.candles.read()

    def open_candles(self) -> DataFrame:
        """Return the candles that are not yet finalized."""
        return self.pending.read().dropna(subset="ticker").select(*CANDLES.names)

    def rejected(self) -> DataFrame:
        """Return rejected slices with their ``reason``: ``invalid``, ``future`` or ``too_late``."""
        return self.slices.table.read().dropna(subset="reason")

    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch. ``pending`` is written last, so retries are safe."""
        if self.pending.label() == label:
            return
        pending = self.pending.read()
        prev_watermark = latest(
            pending.filter(col("ticker").isNull()), col("candle_start")
        )
        start = self._start_of(col("bar_time"))
        min_open_start = self._start_of(col("ingested_at") - self.grace)
        reason = (
            when(~is_complete(), "invalid")
            .when(col("bar_time") > col("ingested_at"), "future")
            .when(start < greatest(min_open_start, prev_watermark), "too_late")
        )
        ingest = partial(self.slices.admit, batch.withColumn("reason", reason))
        self.write_once(label, {self.slices.table: ingest})
        accepted = self.slices.table.last_written().filter(col("reason").isNull())
        partials = to_partial_bars(
            accepted.withColumn("candle_start", start), _CANDLE_KEY.names
        )
        watermark = greatest(prev_watermark, latest(batch, min_open_start))
        self._close(pending.unionByName(partials), watermark, label)

    def flush(self) -> None:
        """Close open candles. Call after the feed has closed and the query has stopped cleanly."""
        pending = self.pending.read()
        start = col("candle_start")
        end = when(col("ticker").isNull(), start).otherwise(start + self.width)
        self._close(pending, latest(pending, end), f"flush_{self.pending.version()}")

    def _start_of(self, timestamp: Column) -> Column:
        seconds = int(self.width.total_seconds())
        return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)

    def _close(self, partials: DataFrame, watermark: Column, label: str) -> None:
        is_closed = col("candle_start") < watermark
        watermark_row = self.spark.range(1, numPartitions=1).select(
            watermark.alias("candle_start")
        )
        with cached(
            merge_partial_bars(partials.dropna(subset="ticker"), _CANDLE_KEY.names)
        ) as candles:
            append = partial(self.candles.append, candles.filter(is_closed))
            self.write_once(label, {self.candles: append})
            pending = candles.filter(~is_closed).unionByName(
                watermark_row, allowMissingColumns=True
            )
            self.pending.replace(pending, label)
