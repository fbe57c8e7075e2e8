"""Incremental aggregations over the live feed of intraday slices.

Lateness is determined from each slice's event and ingestion times rather than a watermark. Arrival
order therefore never causes a slice to be dropped, and updated totals are written immediately.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, when, window
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.bars import dollar_volume
from candlemill.functions.dates import utc_date
from candlemill.functions.numeric import flag
from candlemill.operators.extract import tag_sector
from candlemill.operators.intraday import (
    PARTIAL_BAR_SCHEMA,
    DAILY_BAR_DELAY,
    SLICE_KEY,
    arrived_within,
    to_partial_bars,
    is_complete,
    has_ticker_and_time,
    is_traded,
    merge_partial_bars,
)
from candlemill.operators.series import Series
from candlemill.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    INTRADAY_BARS,
    LONG,
    STRING,
    TIMESTAMP,
    UNKNOWN,
    select_fields,
    schema,
)
from candlemill.sources.ledger import IngestionLedger
from candlemill.sources.tables import StoredTable
from candlemill.sources.write_log import Partition
from candlemill.streaming.jobs import StreamingJob, foreach_batch

SECTOR_WINDOWS = schema(
    window_start=TIMESTAMP,
    sector=STRING,
    slice_count=LONG,
    total_volume=LONG,
    dollar_volume=DOUBLE,
)
FEED_SESSIONS = schema(
    ticker=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    slice_count=LONG,
    total_volume=LONG,
)
_PARTIAL_BARS = schema(*schema(ticker=STRING, date=DATE), *PARTIAL_BAR_SCHEMA)


class SliceRollup(StreamingJob):
    """Records each slice once in ``accepted`` or ``rejected`` and aggregates the accepted slices.

    A batch reads and rewrites only the affected date partitions of ``totals``.
    """

    READS = INTRADAY_BARS

    def __init__(
        self, spark: SparkSession, root: str, totals: StoredTable, max_delay: timedelta
    ) -> None:
        super().__init__(spark, root)
        self.totals, self.max_delay = totals, max_delay
        rejected_schema = schema(*self.READS, reason=STRING)
        self.accepted = IngestionLedger(
            spark, f"{root}/accepted", self.READS, "slice_id"
        )
        self.rejected = IngestionLedger(
            spark, f"{root}/rejected", rejected_schema, "slice_id"
        )

    @abstractmethod
    def is_valid(self) -> Column:
        """Return a non-null predicate for whether a slice has the values the aggregation needs."""

    @abstractmethod
    def parts(self, slices: DataFrame) -> DataFrame:
        """Convert slices to partial aggregates with the schema of ``totals``."""

    @abstractmethod
    def fold(self, partials: DataFrame) -> DataFrame:
        """Merge stored totals and new partial aggregates."""

    def touched_days(self, partials: DataFrame) -> list[Partition]:
        """Return the partitions of ``totals`` that ``partials`` can affect."""
        return self.totals.partitions_of(partials)

    def writer(self, slices: DataFrame) -> DataStreamWriter:
        is_too_late = ~arrived_within(self.max_delay)
        reason = when(~self.is_valid(), "invalid").when(is_too_late, "too_late")
        with_reason = slices.select(*self.READS.names, reason.alias("reason"))
        return foreach_batch(with_reason, self.process)

    def result(self) -> DataFrame:
        return self.totals.read()

    def process(self, batch: DataFrame, label: str) -> None:
        """Ingest one micro-batch and merge its accepted slices into ``totals``."""
        is_rejected = col("reason").isNotNull()
        self.write_once(
            label,
            {
                self.accepted.table: partial(
                    self.accepted.admit, batch.filter(~is_rejected)
                ),
                self.rejected.table: partial(
                    self.rejected.admit, batch.filter(is_rejected)
                ),
            },
        )
        self.write_once(label, {self.totals: self._fold_in})

    def _fold_in(self, label: str) -> None:
        partials = self.parts(self.accepted.table.last_written())
        partitions = self.touched_days(partials)
        totals = self.fold(self.totals.read(partitions).unionByName(partials))
        self.totals.replace_partitions(totals, partitions, label)


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


class LiveDailyBars(SliceRollup):
    """Builds one bar per ticker and UTC day."""

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = DAILY_BAR_DELAY
    ) -> None:
        bars = StoredTable(spark, f"{root}/daily_bars", _PARTIAL_BARS, col("date"))
        super().__init__(spark, root, bars, max_delay)

    def is_valid(self) -> Column:
        return is_complete()

    def parts(self, slices: DataFrame) -> DataFrame:
        return to_partial_bars(slices.withColumn("date", utc_date("bar_time")), BAR_KEY)

    def fold(self, partials: DataFrame) -> DataFrame:
        return merge_partial_bars(partials, BAR_KEY)

    def result(self) -> DataFrame:
        return self.totals.read().drop("opened", "closed")


class SectorTurnover(SliceRollup):
    """Sums volume and turnover per sector over 30-minute windows that slide every 10 minutes."""

    READS = select_fields(INTRADAY_BARS, *SLICE_KEY, "close", "volume", "ingested_at")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sectors: DataFrame,
        max_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        windows = StoredTable(
            spark, f"{root}/windows", SECTOR_WINDOWS, utc_date("window_start")
        )
        super().__init__(spark, root, windows, max_delay)
        self.sectors = sectors

    def is_valid(self) -> Column:
        return is_traded()

    def parts(self, slices: DataFrame) -> DataFrame:
        # Pre-aggregate so that a hot ticker does not skew the join or the sliding-window expansion.
        slide_start = window("bar_time", "10 minutes").start.alias("step")
        pre_aggregated = slices.groupBy("ticker", slide_start).agg(
            count("*").alias("slice_count"),
            F.sum("volume").alias("total_volume"),
            F.sum(dollar_volume()).alias("dollar_volume"),
        )
        return (
            tag_sector(pre_aggregated, self.sectors)
            .fillna({"sector": UNKNOWN})
            .withColumn(
                "window_start", window("step", "30 minutes", "10 minutes").start
            )
            .select(*SECTOR_WINDOWS.names)
        )

    def fold(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start", "sector").agg(
            *_sums("slice_count", "total_volume", "dollar_volume")
        )


class FeedSessions(SliceRollup):
    """Sessionizes each ticker's feed, splitting on inactivity gaps longer than ``max_gap``."""

    READS = select_fields(INTRADAY_BARS, *SLICE_KEY, "volume", "ingested_at")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap: timedelta = timedelta(minutes=15),
        max_delay: timedelta = timedelta(hours=4),
    ) -> None:
        sessions = StoredTable(
            spark, f"{root}/sessions", FEED_SESSIONS, utc_date("session_end")
        )
        super().__init__(spark, root, sessions, max_delay)
        self.max_silence = max_gap

    def is_valid(self) -> Column:
        return has_ticker_and_time()

    def parts(self, slices: DataFrame) -> DataFrame:
        # Slices in a tumbling window of this length always share a session. After pre-aggregation,
        # even a hot ticker sends only a few dozen rows a day to the ordered window in ``fold``.
        gap_window = window("bar_time", f"{self.max_silence.total_seconds()} seconds")
        return (
            slices.groupBy("ticker", gap_window)
            .agg(
                F.min("bar_time").alias("session_start"),
                F.max("bar_time").alias("session_end"),
                count("*").alias("slice_count"),
                F.sum(greatest("volume", lit(0))).alias("total_volume"),
            )
            .select(*FEED_SESSIONS.names)
        )

    def touched_days(self, partials: DataFrame) -> list[Partition]:
        """Return the partitions of ``totals`` that ``partials`` can affect.

        A late slice can merge sessions that end on the previous day or on any later day.
        """
        days, min_date = partials.select(
            collect_set(self.totals.period),
            utc_date(F.min("session_start") - self.max_silence),
        ).first()
        later_partitions = (
            p for p in self.totals.partitions() if days and p.period >= min_date
        )
        return sorted({*map(Partition, days), *later_partitions})

    def fold(self, partials: DataFrame) -> DataFrame:
        series = Series(("ticker",), ("session_start", "session_end"))
        prev_end = F.max("session_end").over(series.earlier)
        return (
            partials.withColumn(
                "is_new", flag(col("session_start") > prev_end + self.max_silence)
            )
            .withColumn("session_no", F.sum("is_new").over(series.ordered))
            .groupBy("ticker", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *_sums("slice_count", "total_volume"),
            )
        )
