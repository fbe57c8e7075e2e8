"""Staleness alerts for tickers, triggered by event-time timeouts in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    lit,
    nullif,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.functions.dates import (
    SECONDS_PER_DAY,
    parse_date,
    utc_date,
    utc_midnight,
)
from candlemill.schemas import (
    BAR_KEY,
    DATE,
    LONG,
    RAW_BARS,
    STRING,
    TIMESTAMP,
    select_fields,
    schema,
)
from candlemill.sources.tables import StoredTable
from candlemill.streaming.jobs import StreamingJob, foreach_batch

EVENTS = schema(
    ticker=STRING,
    kind=STRING,
    stale_from=TIMESTAMP,
    latest_date=DATE,
    recovered_at=TIMESTAMP,
)
STALE = "stale"
RECOVERED = "recovered"
SUSPECTED = "suspected"
CLEARED = "cleared"

# (event kind, start of the stale period, latest bar's expiry or the recovery time)
Event = tuple[str, int, int]
_TIMED_EVENTS = schema(ticker=STRING, kind=STRING, stale_from=LONG, moment=LONG)


class StaleAlerts(StreamingJob):
    """Appends to ``events`` when a ticker's latest bar expires and when the ticker recovers.

    A bar expires once its date, at midnight UTC, is more than ``max_age_days`` behind stream
    time: the maximum ``ingested_at`` of any row, valid or not. Batches must arrive in stream-time
    order. Each ticker has a timeout at its bar's expiry, so ``stale`` fires even if that ticker
    receives no more rows.

    A ticker whose first bars arrive already expired is stale from their arrival. Until stream time
    advances, a fresher bar with the same ``ingested_at`` may still arrive, so the ticker is only
    ``suspected``. It later becomes ``stale`` or is ``cleared``, so no alert is ever retracted.

    The state holds three values per ticker. Tasks reduce their rows to the first arrival of each
    date before the shuffle, so the job tolerates any amount of ticker skew.
    """

    READS = select_fields(RAW_BARS, *BAR_KEY, "ingested_at")

    def __init__(self, spark: SparkSession, root: str, max_age_days: int = 7) -> None:
        super().__init__(spark, root)
        self.max_age_micros = max_age_days * SECONDS_PER_DAY * 10**6
        self.events = StoredTable(spark, f"{root}/events", EVENTS)

    def writer(self, raw_bars: DataFrame) -> DataStreamWriter:
        bar_date = parse_date("date")
        expiries_df = raw_bars.select(
            when(bar_date.isNotNull(), nullif("ticker", lit(""))).alias("ticker"),
            (unix_micros(utc_midnight(bar_date)) + self.max_age_micros).alias("expiry"),
            unix_micros("ingested_at").alias("time"),
        )
        # Watermarks are in milliseconds. Rounding up with a 1 ms delay stays just behind the clock.
        events = (
            expiries_df.mapInArrow(
                _filter_expiry_updates,
                "ticker string, expiry long, time long, clock long",
            )
            .withColumn("event_time", timestamp_millis(expr("(clock + 999) div 1000")))
            .withWatermark("event_time", "1 millisecond")
            .groupBy("ticker")
            .applyInPandasWithState(
                _update_ticker_state,
                _TIMED_EVENTS,
                "expiry long, stale_from long, is_suspected boolean",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return foreach_batch(events, self.process)

    def process(self, events: DataFrame, label: str) -> None:
        """Append a micro-batch's events. A replayed batch is only evaluated, to commit state."""
        if self.events.label() == label:
            events.write.format("noop").mode("append").save()
            return
        kind = col("kind")
        event_micros = col("moment")
        latest_date = utc_date(timestamp_micros(event_micros - self.max_age_micros))
        columns = {
            "stale_from": timestamp_micros("stale_from"),
            "latest_date": when(kind.isin(STALE, SUSPECTED), latest_date),
            "recovered_at": when(kind == RECOVERED, timestamp_micros(event_micros)),
        }
        self.events.append(events.withColumns(columns), label)

    def result(self) -> DataFrame:
        """Return all stale periods up to stream time; ``recovered_at`` is null for open periods."""
        kind = col("kind")
        periods = (
            self.events.read()
            .groupBy("ticker", "stale_from")
            .agg(
                F.max("latest_date").alias("latest_date"),
                F.max("recovered_at").alias("recovered_at"),
                (bool_or(kind == STALE) | bool_and(kind != CLEARED)).alias("holds"),
            )
        )
        return periods.where("holds").drop("holds")


@dataclass
class _StalenessState:
    """Per-ticker staleness state. Timestamps are in epoch microseconds."""

    expiry: int
    stale_from: int | None = None
    is_suspected: bool = False

    @property
    def due(self) -> int | None:
        """The timestamp after which an alert fires, or None if the ticker is already stale."""
        if self.is_suspected:
            return self.stale_from
        return self.expiry if self.stale_from is None else None

    def reach(self, time: int) -> Iterator[Event]:
        if self.due is not None and time > self.due:
            self.stale_from, self.is_suspected = self.due, False
            yield STALE, self.stale_from, self.expiry

    def deliver(self, time: int, expiry: int) -> Iterator[Event]:
        yield from self.reach(time)
        self.expiry = max(self.expiry, expiry)
        if self.stale_from is not None and time <= self.expiry:
            yield CLEARED if self.is_suspected else RECOVERED, self.stale_from, time
            self.stale_from, self.is_suspected = None, False


def _filter_expiry_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that advance a ticker's expiry within a batch, with that batch's ``clock``.

    Invalid rows have a null ticker and are reduced to one row, which still advances the clock.
    """
    for batch in filter(len, batches):
        pdf = batch.set_column(1, "expiry", batch["expiry"].fill_null(0)).to_pandas()
        pdf = pdf.sort_values(["time", "expiry"], ascending=[True, False])
        pdf["expiry"] = pdf.groupby("ticker", dropna=False)["expiry"].cummax()
        pdf.loc[pdf["ticker"].isna(), "expiry"] = 0
        update_indices = pdf.drop_duplicates(["ticker", "expiry"]).index
        clock = pa.repeat(pc.max(batch["time"]), len(update_indices))
        yield batch.take(update_indices.to_numpy()).append_column("clock", clock)


def _update_ticker_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (ticker,) = key
    first_seen: dict[int, int] = {}
    clock = state.getCurrentWatermarkMs() * 1000 + 1
    for pdf in frames:
        if ticker is not None and not state.hasTimedOut:
            clock = max(clock, int(pdf["clock"].max()))
            for expiry, time in zip(pdf["expiry"].tolist(), pdf["time"].tolist()):
                first_seen[int(expiry)] = min(time, first_seen.get(expiry, time))
    if not (first_seen or state.exists):
        return

    # Keep only the latest bar for each ingestion timestamp.
    updates = sorted(
        {time: expiry for expiry, time in sorted(first_seen.items())}.items()
    )
    if state.exists:
        staleness = _StalenessState(*state.get)
    else:
        time, expiry = updates[0]
        staleness = (
            _StalenessState(expiry, time, True)
            if time > expiry
            else _StalenessState(expiry)
        )
    events = [event for update in updates for event in staleness.deliver(*update)]
    events += staleness.reach(clock)
    if staleness.is_suspected:
        events.append((SUSPECTED, staleness.stale_from, staleness.expiry))

    state.update(astuple(staleness))
    if staleness.due is not None:
        state.setTimeoutTimestamp((staleness.due - 1) // 1000)
    if events:
        yield pd.DataFrame(
            [(ticker, *event) for event in events], columns=_TIMED_EVENTS.names
        )
