"""Incrementally maintained return and sector summary tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import ArrayType, DecimalType

from candlemill.execution import cached, run_concurrently
from candlemill.functions.dates import Lookback, date_literal
from candlemill.operators import summary_deltas as deltas
from candlemill.operators.deliveries import get_invalid_deliveries
from candlemill.operators.extract import filter_by_lookback
from candlemill.plans.bar_history import STORED_BARS, BarHistory
from candlemill.schemas import (
    ANALYTICS_RETURNS,
    ANALYTICS_SECTOR,
    BAR_KEY,
    INT,
    LONG,
    STRING,
    select_fields,
    schema,
)
from candlemill.sources.scratch import materialized
from candlemill.sources.tables import StoredTable

_TERM_SCHEMA = schema(measure=STRING, part=STRING, scale=INT, units=DecimalType(38, 0))
_DELTAS_SCHEMA = schema(*schema(scope=STRING, name=STRING), *_TERM_SCHEMA)
_RETURNS_SCHEMA = schema(
    *schema(name=STRING, bar_count=LONG),
    *select_fields(ANALYTICS_RETURNS, "avg_daily_return", "return_std", "sharpe_ratio"),
    *select_fields(ANALYTICS_RETURNS, "up_days", "down_days", "win_rate"),
    sums=ArrayType(_TERM_SCHEMA),
)
_SECTORS_SCHEMA = schema(
    *schema(name=STRING, bar_count=LONG),
    *select_fields(ANALYTICS_SECTOR, "ticker_count", "avg_return", "avg_volatility"),
    *select_fields(ANALYTICS_SECTOR, "total_dollar_volume"),
    sums=ArrayType(_TERM_SCHEMA),
)


class SummaryStore:
    """A bar history under ``root`` with per-ticker ``returns`` and ``sectors`` summary tables.

    A merge reads only the months within 20 bars of a change. It writes the changed bars and their
    signed deltas to a write-ahead journal, then applies them to the three tables, labelling each
    with the journal entry. The next merge completes an interrupted one, and no delta is applied
    twice.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.history = BarHistory(spark, root)
        self.returns = StoredTable(
            spark, f"{root}/returns", _RETURNS_SCHEMA, bucket_key="name"
        )
        self.sectors = StoredTable(spark, f"{root}/sectors", _SECTORS_SCHEMA)
        self.changes = StoredTable(spark, f"{root}/journal/changes", STORED_BARS)
        self.deltas = StoredTable(spark, f"{root}/journal/deltas", _DELTAS_SCHEMA)

    def load(self, bars: DataFrame, buckets: int | None = None) -> None:
        """Run a full refresh of the history and summaries from validated ``bars``."""
        self.finish()
        label = self.deltas.label() or ""
        buckets = self.history.load(bars, buckets, label)
        signed_bars = bars.select(*deltas.BAR_COLUMNS).withColumn("sign", lit(1))
        with cached(deltas.signed_terms(signed_bars)) as terms:
            membership_terms = deltas.membership_terms(terms.limit(0), terms)
            returns = deltas.return_summary(terms.filter(col("scope") == deltas.TICKER))
            sectors = deltas.sector_summary(
                terms.filter(col("scope") == deltas.SECTOR).unionByName(
                    membership_terms
                )
            )
            run_concurrently(
                self.spark,
                partial(self.returns.replace, returns, label, buckets),
                partial(self.sectors.replace, sectors, label),
            )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge deliveries as ``BarHistory`` does, and update the summaries incrementally."""
        self.finish()
        run_concurrently(
            self.spark,
            partial(self._journal, self.history.changes(deliveries)),
            partial(self.history.quarantine.admit, get_invalid_deliveries(deliveries)),
        )
        self.finish()

    def revise(self, bars: DataFrame, deleted_keys: DataFrame) -> None:
        """Upsert validated ``bars`` as ``revised``, regardless of age, and remove ``deleted_keys``.

        A key in both inputs is upserted, and deleting an unknown key is a no-op. The bar after a
        deleted bar has its return recomputed from the preceding one. The operation is idempotent.
        """
        self.finish()
        keys_to_delete = (
            deleted_keys.select(*BAR_KEY).dropna().subtract(bars.select(*BAR_KEY))
        )
        self._journal(
            bars.withColumn("action", lit("revised")).unionByName(
                keys_to_delete.withColumn("action", lit(deltas.DELETED)),
                allowMissingColumns=True,
            )
        )
        self.finish()

    def roll(self, new_bars: DataFrame, lookback: Lookback) -> None:
        """Advance to ``lookback``: add validated ``new_bars`` within it and retract expired bars.

        The summaries then match a full run over that window alone, with each ticker's warm-up
        period restarted. Only the months at either end are read, regardless of window length.
        """
        self.finish()
        bars = self.history.bars
        first_day = lookback.first_day
        candidates = bars.read(
            [part for part in bars.partitions() if part.period < first_day]
        )
        expired = candidates.filter(col("date") < date_literal(first_day))
        self.revise(filter_by_lookback(new_bars, lookback), expired)

    def finish(self) -> None:
        """Replay the latest journal entry on any table that has not applied it yet."""
        label = self.deltas.label()
        bars = self.history.bars
        changes = self.changes.read()
        steps = {
            bars: partial(
                bars.upsert, deltas.exclude_deletes(changes), BAR_KEY, replaced=changes
            ),
            self.returns: partial(
                self._apply, self.returns, deltas.TICKER, deltas.return_summary
            ),
            self.sectors: partial(
                self._apply, self.sectors, deltas.SECTOR, deltas.sector_summary
            ),
        }
        pending = (
            step for table, step in steps.items() if label not in (None, table.label())
        )
        run_concurrently(self.spark, *(partial(step, label) for step in pending))

    def read(self) -> DataFrame:
        """Return the union of both summaries; columns specific to the other ``scope`` are null."""
        returns, sectors = (
            table.read().select(lit(scope).alias("scope"), "*").drop("sums")
            for scope, table in (
                (deltas.TICKER, self.returns),
                (deltas.SECTOR, self.sectors),
            )
        )
        return returns.unionByName(sectors, allowMissingColumns=True)

    def _journal(self, changes: DataFrame) -> None:
        self.changes.replace(changes)
        changes = self.changes.read()
        if changes.isEmpty():
            return
        sums = self._sums(self.returns, changes.select(col("ticker").alias("name")))
        with (
            materialized(deltas.neighbouring_months(sums, changes)) as months,
            cached(deltas.change_terms(self._bars_in(months), changes)) as terms,
        ):
            membership_terms = deltas.membership_terms(sums, terms)
            self.deltas.replace(
                terms.unionByName(membership_terms), f"entry_{self.changes.version()}"
            )

    def _bars_in(self, months: DataFrame) -> DataFrame:
        table = self.history.bars
        bars = table.read(
            table.partitions_of(months.withColumnRenamed("month", "date"))
        )
        bars_with_month = bars.withColumn("month", trunc("date", "month"))
        return bars_with_month.join(months, ["ticker", "month"], "left_semi")

    @staticmethod
    def _sums(table: StoredTable, names: DataFrame) -> DataFrame:
        keys = names.select("name").distinct()
        return deltas.explode_sums(
            table.read_buckets_of(names).join(keys, "name", "left_semi")
        )

    def _apply(
        self,
        table: StoredTable,
        scope: str,
        summarize: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> None:
        terms = self.deltas.read().filter(col("scope") == scope).drop("scope")
        updates = summarize(self._sums(table, terms).unionByName(terms))
        table.upsert(updates, ["name"], label, replaced=terms.select("name").distinct())
