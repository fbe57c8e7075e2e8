"""Price and volume anomaly alerts on the live feed."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from candlemill.execution import cached
from candlemill.operators.extract import filter_by_universe
from candlemill.operators.indicators import ANOMALY_BARS
from candlemill.operators.intraday import (
    LIVE,
    SLICE_KEY,
    arrived_within,
    is_traded,
    find_slice_anomalies,
)
from candlemill.operators.joins import join_lookup
from candlemill.operators.ranking import latest_per_key
from candlemill.schemas import BOOLEAN, DOUBLE, INTRADAY_BARS, select_fields, schema
from candlemill.sources.tables import StoredTable, create_empty_df
from candlemill.streaming.jobs import StreamingJob, foreach_batch, latest
from candlemill.streaming.state import TickerStateStore

ALERTS = schema(
    *select_fields(INTRADAY_BARS, *SLICE_KEY),
    return_zscore=DOUBLE,
    volume_zscore=DOUBLE,
)


class AnomalyAlerts(StreamingJob):
    """Scores each slice against its ticker's previous 30 and appends anomalies to ``alerts``.

    Alerts are never revised. Batches must arrive in ``ingested_at`` order. A slice is buffered in
    ``waiting`` until ingestion time is more than ``max_delay`` past its event time, after which no
    earlier slice can be accepted. ``context`` holds each ticker's last 30 scored slices, and a
    batch only accesses the state of its own tickers. Slices that sort at or before the end of
    their ticker's context, such as late duplicates, are written to ``stragglers``.

    State is stored in tables because per-key streaming state would route all slices of a hot
    ticker through a single task.
    """

    READS = select_fields(INTRADAY_BARS, *SLICE_KEY, "close", "volume", "ingested_at")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, root)
        self.max_delay = max_delay
        self.alerts = StoredTable(spark, f"{root}/alerts", ALERTS)
        self.stragglers = StoredTable(spark, f"{root}/stragglers", self.READS)
        self.waiting = StoredTable(
            spark, f"{root}/waiting", schema(*self.READS, is_scored=BOOLEAN)
        )
        self.context = TickerStateStore(spark, f"{root}/context", self.READS)

    def writer(self, slices: DataFrame) -> DataStreamWriter:
        trades = slices.filter(is_traded() & arrived_within(self.max_delay))
        return foreach_batch(trades.select(*self.READS.names), self.process)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def flush(self) -> None:
        """Score buffered slices. Call after the feed has closed and the query has stopped cleanly.

        Slices timestamped after the latest ingestion time stay buffered. Adding them to the context
        early could cause new slices to be rejected as late when the feed reopens.
        """
        label = f"flush_{self.waiting.version()}"
        self.process(create_empty_df(self.spark, self.READS), label, is_flush=True)

    def process(self, trades: DataFrame, label: str, is_flush: bool = False) -> None:
        """Process one micro-batch. ``waiting`` is written last, so retries are safe."""
        if self.waiting.label() == label:
            return
        buffered = self.waiting.read().unionByName(
            trades.withColumn("is_scored", lit(False))
        )
        ingest_time = latest(buffered, col("ingested_at"))
        bar_time = col("bar_time")
        is_final = (
            bar_time <= ingest_time
            if is_flush
            else bar_time < ingest_time - self.max_delay
        )

        with (
            cached(self.context.read(buffered)) as context,
            cached(self._placed(buffered, context)) as slices,
        ):
            valid = slices.filter(~col("is_behind")).drop("is_behind")
            if self.context.label() != label:
                self._report(
                    slices,
                    valid if is_flush else valid.filter(is_final),
                    context,
                    label,
                )
                self.context.put(
                    _get_latest_slices(context, valid.filter(is_final)), label
                )
            is_scored = col("is_scored") | lit(is_flush)
            self.waiting.replace(
                valid.filter(~is_final).withColumn("is_scored", is_scored), label
            )

    def _placed(self, slices: DataFrame, context: DataFrame) -> DataFrame:
        """Deduplicate slices and flag those at or before their context's end as ``is_behind``."""
        sort_key = struct(*LIVE.order)
        max_keys = context.groupBy("ticker").agg(F.max(sort_key).alias("end"))
        deduped = slices.groupBy(*self.READS.names).agg(
            F.max("is_scored").alias("is_scored")
        )
        is_behind = coalesce(sort_key <= col("end"), lit(False)).alias("is_behind")
        joined = join_lookup(deduped, max_keys, ["ticker"], "slice_id", "left")
        return joined.select(*deduped.columns, is_behind)

    def _report(
        self, slices: DataFrame, ready: DataFrame, context: DataFrame, label: str
    ) -> None:
        series = context.withColumn("is_scored", lit(True)).unionByName(ready)
        alerts = find_slice_anomalies(series).filter(~col("is_scored"))
        writes = {self.alerts: partial(self.alerts.append, alerts)}
        if not (late_slices := slices.filter("is_behind")).isEmpty():
            writes[self.stragglers] = partial(self.stragglers.append, late_slices)
        self.write_once(label, writes)


def _get_latest_slices(context: DataFrame, scored: DataFrame) -> DataFrame:
    combined = filter_by_universe(context, scored).unionByName(scored.drop("is_scored"))
    return latest_per_key(combined, LIVE.keys, LIVE.order, ANOMALY_BARS)
