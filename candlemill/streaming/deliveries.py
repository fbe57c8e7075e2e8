"""Streaming jobs for raw daily-bar deliveries. Rows may arrive in any order."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    first,
    greatest,
    inline,
    lit,
    size,
    struct,
    trunc,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from candlemill.execution import cached
from candlemill.functions.bars import (
    has_invalid_prices,
    has_invalid_volume,
    count_missing_values,
)
from candlemill.functions.dates import parse_date, utc_date
from candlemill.operators.deliveries import (
    DELIVERY_ORDER,
    feed_name,
    get_valid_deliveries,
    get_invalid_deliveries,
    deduplicate_deliveries,
)
from candlemill.operators.extract import filter_by_universe, tag_sector
from candlemill.operators.indicators import (
    MOMENTUM_STATE,
    add_momentum,
    add_returns,
    moving_average,
)
from candlemill.operators.joins import join_lookup
from candlemill.operators.rolling import add_rolling
from candlemill.operators.series import DAILY
from candlemill.schemas import (
    BAR_KEY,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MEASURE_COLUMNS,
    QUARANTINE,
    RAW_BARS,
    STRING,
    TIMESTAMP,
    TYPED_DELIVERIES,
    select_fields,
    schema,
)
from candlemill.sources.ledger import IngestionLedger
from candlemill.sources.scratch import materialized
from candlemill.sources.tables import StoredTable, create_id_bucketed_table
from candlemill.streaming.jobs import StreamingJob, foreach_batch
from candlemill.streaming.state import TickerStateStore

TREND_SIGNALS = schema(
    ticker=STRING,
    bar_count=LONG,
    latest_date=DATE,
    latest_close=DOUBLE,
    sma_20=DOUBLE,
    macd=DOUBLE,
    macd_signal=STRING,
)
HOURLY_QUALITY = schema(
    hour_start=TIMESTAMP,
    source=STRING,
    row_count=LONG,
    null_cells=LONG,
    price_violations=LONG,
    volume_violations=LONG,
    latest_date=DATE,
    passed=BOOLEAN,
)
DELIVERY_COUNTS = schema(extract_id=LONG, ingested_at=TIMESTAMP, count=LONG)
EXTRACT_STATUS = schema(
    extract_id=LONG,
    started_at=TIMESTAMP,
    on_time_bars=LONG,
    late_bars=LONG,
    first_ingested_at=TIMESTAMP,
    status=STRING,
)

_RECENT_BARS = 20
_RECENT_BAR = schema(date=DATE, **dict.fromkeys(("close", *MOMENTUM_STATE), DOUBLE))


class BarIngest(StreamingJob):
    """Appends each delivery once, to ``landing`` (typed and sector-tagged) or ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str, sectors: DataFrame) -> None:
        super().__init__(spark, root)
        self.sectors = sectors
        self.landing = IngestionLedger(
            spark, f"{root}/landing", TYPED_DELIVERIES, "bar_id"
        )
        self.quarantine = IngestionLedger(
            spark, f"{root}/quarantine", QUARANTINE, "bar_id"
        )

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return foreach_batch(deliveries, self.process)

    def result(self) -> DataFrame:
        return self.landing.table.read()

    def process(self, batch: DataFrame, label: str) -> None:
        """Ingest one micro-batch, quarantining invalid deliveries."""
        tagged = tag_sector(
            get_valid_deliveries(batch), self.sectors, spread_by="bar_id"
        )
        self.write_once(
            label,
            {
                self.landing.table: partial(self.landing.admit, tagged),
                self.quarantine.table: partial(
                    self.quarantine.admit, get_invalid_deliveries(batch)
                ),
            },
        )


class SignalRefresh(StreamingJob):
    """Maintains each bar's top-ranked delivery in ``bars`` and each ticker's trend in ``signals``.

    A batch reads the stored rows for its tickers and appends the changed rows. Each signal stores
    its last 20 closes and their running sums, so new days are computed incrementally. A ticker's
    full history is read only for a late bar or a corrected close, which affects all later averages.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        bars_schema = schema(*TYPED_DELIVERIES, moves_close=BOOLEAN)
        self.bars = TickerStateStore(spark, f"{root}/bars", bars_schema, BAR_KEY)
        signals_schema = schema(*TREND_SIGNALS, recent=ArrayType(_RECENT_BAR))
        self.signals = TickerStateStore(spark, f"{root}/signals", signals_schema)

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return foreach_batch(get_valid_deliveries(deliveries), self.process)

    def result(self) -> DataFrame:
        return self.signals.read().drop("recent")

    def process(self, batch: DataFrame, label: str) -> None:
        """Upsert one micro-batch of valid deliveries, then refresh the affected signals."""
        if self.bars.label() != label:
            self.bars.put(self._new_winners(batch), label)
        if self.signals.label() != label:
            changes = (
                self.bars.last_put().filter("moves_close").select(*BAR_KEY, "close")
            )
            min_dates = changes.groupBy("ticker").agg(
                F.min("date").alias("first_moved")
            )
            with cached(
                min_dates.join(self.signals.read(changes), "ticker", "left")
            ) as tickers:
                self.signals.put(
                    _compute_trend_signals(self._closes(tickers, changes)), label
                )

    def _new_winners(self, batch: DataFrame) -> DataFrame:
        rank = struct(*DELIVERY_ORDER)
        existing = col("held")
        stored = self.bars.read(batch).select(
            *BAR_KEY, struct(rank.alias("rank"), "close").alias("held")
        )
        return (
            deduplicate_deliveries(batch)
            .join(stored, list(BAR_KEY), "left")
            .filter(existing.isNull() | (rank > existing["rank"]))
            .withColumn("moves_close", ~existing["close"].eqNullSafe(col("close")))
        )

    def _closes(self, tickers: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the closes needed for a refresh. ``skipped`` counts the earlier bars omitted."""
        needs_recompute = coalesce(col("first_moved") <= col("latest_date"), lit(False))
        incremental = tickers.filter(~needs_recompute)
        skipped = (col("bar_count") - size("recent")).alias("skipped")
        history = self.bars.read(tickers.filter(needs_recompute)).select(
            *changes.columns
        )
        return incremental.select("ticker", skipped, inline("recent")).unionByName(
            filter_by_universe(changes, incremental).unionByName(history),
            allowMissingColumns=True,
        )


def _compute_trend_signals(closes: DataFrame) -> DataFrame:
    with_offsets = closes.withColumn(
        "skipped", zeroifnull(first("skipped").over(DAILY.so_far))
    )
    trends = add_rolling(add_momentum(add_returns(with_offsets)), moving_average)
    signal = struct(
        (col("skipped") + col("bar_no")).alias("bar_count"),
        *(col(name).alias(f"latest_{name}") for name in ("date", "close")),
        *("sma_20", "macd", "macd_signal"),
    )
    recent_bars = collect_list(struct(*_RECENT_BAR.names))
    return (
        trends.withColumn("is_recent", DAILY.following("date", _RECENT_BARS).isNull())
        .filter("is_recent")
        .groupBy("ticker")
        .agg(F.max(signal).alias("latest"), recent_bars.alias("recent"))
        .select("ticker", "latest.*", "recent")
    )


class QualityMonitor(StreamingJob):
    """Maintains row-level data quality violation counts per feed and ingestion hour in ``counts``.

    Late rows must be counted, so there is no watermark. The state is one row per feed and hour.
    """

    READS = select_fields(RAW_BARS, "date", *MEASURE_COLUMNS, "source", "ingested_at")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        month = trunc(utc_date("hour_start"), "month")
        self.counts = StoredTable(spark, f"{root}/counts", HOURLY_QUALITY, month)

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        violations = {
            "null_cells": F.sum(count_missing_values()),
            "price_violations": count_if(has_invalid_prices()),
            "volume_violations": count_if(has_invalid_volume()),
        }
        hourly = deliveries.groupBy(window("ingested_at", "1 hour"), feed_name()).agg(
            F.count("*").alias("row_count"),
            *(count.alias(name) for name, count in violations.items()),
            F.max(parse_date("date")).alias("latest_date"),
        )
        metrics = hourly.withColumns(
            {"hour_start": col("window.start"), "passed": greatest(*violations) == 0}
        )
        return foreach_batch(metrics, self.process).outputMode("update")

    def result(self) -> DataFrame:
        return self.counts.read()

    def process(self, changed_hours: DataFrame, label: str) -> None:
        """Upsert the hourly totals changed by one micro-batch."""
        with cached(changed_hours):
            upsert = partial(
                self.counts.upsert, changed_hours, ("hour_start", "source")
            )
            self.write_once(label, {self.counts: upsert})


class ExtractDeadlineMonitor(StreamingJob):
    """Tracks in ``status`` whether each started extract's deliveries are on time, late or missing.

    A stream-stream join would need unbounded state, since either side can arrive arbitrarily late.
    Deliveries are instead aggregated into ``tallies`` by extract and ingestion time.
    """

    READS = select_fields(RAW_BARS, "bar_id", "extract_id", "ingested_at")

    def __init__(
        self, spark: SparkSession, root: str, sla: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, root)
        self.allowance = sla
        self.deliveries = IngestionLedger(
            spark, f"{root}/deliveries", self.READS, "bar_id"
        )
        self.tallies = create_id_bucketed_table(
            spark, f"{root}/tallies", DELIVERY_COUNTS, "extract_id"
        )
        self.status = create_id_bucketed_table(
            spark, f"{root}/status", EXTRACT_STATUS, "extract_id"
        )

    def writer(self, runs: DataFrame, deliveries: DataFrame) -> DataStreamWriter:
        events = runs.select("extract_id", "started_at").unionByName(
            deliveries.select(*self.READS.names), allowMissingColumns=True
        )
        return foreach_batch(events, self.process)

    def result(self) -> DataFrame:
        return self.status.read()

    def process(self, events: DataFrame, label: str) -> None:
        """Count one micro-batch's new deliveries, then update the status of affected extracts."""
        ingest = partial(self.deliveries.admit, events.dropna(subset="bar_id"))
        self.write_once(label, {self.deliveries.table: ingest})
        new_deliveries = self.deliveries.table.last_written()
        counts = new_deliveries.groupBy("extract_id", "ingested_at").count()
        self.write_once(label, {self.tallies: partial(self.tallies.append, counts)})
        self.write_once(label, {self.status: partial(self._update_status, events)})

    def _update_status(self, events: DataFrame, label: str) -> None:
        batch_extracts = events.groupBy("extract_id").agg(
            F.max("started_at").alias("announced")
        )
        runs = (
            batch_extracts.join(
                self.status.read_buckets_of(events), "extract_id", "left"
            )
            .select(
                "extract_id", coalesce("started_at", "announced").alias("started_at")
            )
            .dropna(subset="started_at")
        )
        with materialized(runs) as stored_runs, cached(
            self._statuses(stored_runs)
        ) as statuses:
            self.status.upsert(statuses, ["extract_id"], label)

    def _statuses(self, runs: DataFrame) -> DataFrame:
        is_late = col("ingested_at") > col("started_at") + self.allowance
        late_bars = F.sum(when(is_late, col("count")).otherwise(0))
        status = when(F.count("count") == 0, "missing").when(late_bars > 0, "late")
        return (
            join_lookup(
                self.tallies.read_buckets_of(runs), runs, ["extract_id"], "ingested_at"
            )
            .unionByName(runs, allowMissingColumns=True)
            .groupBy("extract_id", "started_at")
            .agg(
                F.sum(when(~is_late, col("count")).otherwise(0)).alias("on_time_bars"),
                late_bars.alias("late_bars"),
                F.min("ingested_at").alias("first_ingested_at"),
                status.otherwise("on_time").alias("status"),
            )
        )
