"""Remove a feed's data from the stored history, as if it had never been ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from candlemill.operators.joins import is_broadcastable
from candlemill.operators.point_in_time import get_bars_as_of
from candlemill.plans.feature_store import FeatureStore
from candlemill.plans.summary_store import SummaryStore
from candlemill.schemas import BAR_KEY, DAILY_BARS, DATE, STRING, schema
from candlemill.sources.scratch import materialize, materialized
from candlemill.sources.tables import StoredTable

WITHDRAWALS = schema(withdrawn_source=STRING, ticker=STRING, date=DATE, action=STRING)


class FeedWithdrawal:
    """Withdraws feeds from the ``FeatureStore`` under ``root``.

    ``sources`` tracks withdrawn feeds so that later withdrawals cannot use them as a fallback.
    ``log`` records the ``replaced`` or ``deleted`` keys, without prices. Bars and features are
    updated last and in a single commit, so an interrupted withdrawal is safe to retry. Any
    ``summaries`` of the same bars are corrected before that commit by retracting the feed's terms.

    The feed's data remains in superseded files until a retention job removes the store's
    ``table.expired_paths()``.
    """

    def __init__(
        self, spark: SparkSession, root: str, summaries: SummaryStore | None = None
    ) -> None:
        self.spark, self.summaries = spark, summaries
        self.features = FeatureStore(spark, root)
        self.sources = StoredTable(
            spark, f"{root}/withdrawn_sources", schema(source=STRING)
        )
        self.log = StoredTable(spark, f"{root}/withdrawals", WITHDRAWALS)

    def withdraw(
        self, source: str, history: DataFrame, deliveries: DataFrame, run_no: int
    ) -> None:
        """Replace each bar from ``source`` with the best fallback from other feeds, or delete it.

        Fallbacks come from the initial ``history`` load and the raw ``deliveries``. Features are
        recomputed from each ticker's earliest affected bar onwards and tagged with ``run_no``.
        Bars with a null source are never withdrawn.
        """
        withdrawn_sources = {name for (name,) in self.sources.read().collect()}
        if source not in withdrawn_sources:
            self.sources.append(
                self.spark.sql("SELECT :source AS source", {"source": source})
            )
        keys = self.features.read().filter(col("source") == source).select(*BAR_KEY)
        if keys.isEmpty():
            return
        is_allowed = col("source").isNull() | ~col("source").isin(
            source, *withdrawn_sources
        )
        candidates = history.filter(is_allowed), deliveries.filter(is_allowed)
        with (
            materialized(keys.select("ticker").distinct()) as tickers,
            materialized(
                keys.join(_get_fallback_bars(tickers, *candidates), [*BAR_KEY], "left")
            ) as changes,
        ):
            is_deleted = col("close").isNull()
            action = when(is_deleted, "deleted").otherwise("replaced")
            log_entries = changes.withColumns(
                {"withdrawn_source": lit(source), "action": action}
            )
            self.log.upsert(log_entries, ["withdrawn_source", *BAR_KEY])
            replacements = changes.filter(~is_deleted).select(*DAILY_BARS.names)
            deletes = changes.filter(is_deleted)
            if self.summaries:
                self.summaries.revise(replacements, deletes)
            self.features.update(replacements, run_no, deletes)

    def outcome(self, source: str) -> DataFrame:
        """Return current bars and those deleted by withdrawing ``source``, with each ``action``."""
        log_entries = (
            self.log.read()
            .filter(col("withdrawn_source") == source)
            .drop("withdrawn_source")
        )
        tickers = materialize(log_entries.select("ticker").distinct())
        affected, unaffected = _split_by_tickers(self.features.read(), tickers)
        joined = affected.join(log_entries, list(BAR_KEY), "full")
        return joined.unionByName(unaffected, allowMissingColumns=True).fillna(
            "kept", "action"
        )


def _get_fallback_bars(
    tickers: DataFrame, history: DataFrame, deliveries: DataFrame
) -> DataFrame:
    return get_bars_as_of(
        _split_by_tickers(history, tickers)[0],
        _split_by_tickers(deliveries, tickers)[0],
    )


def _split_by_tickers(df: DataFrame, tickers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``tickers`` and rows that do not.

    Uses broadcast joins to avoid a shuffle. If ``tickers`` is too large to broadcast, every row is
    treated as a possible match.
    """
    if not is_broadcastable(tickers):
        return df, df.limit(0)
    lookup = broadcast(tickers)
    return df.join(lookup, "ticker", "left_semi"), df.join(
        lookup, "ticker", "left_anti"
    )
