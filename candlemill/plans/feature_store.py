"""Feature table updated incrementally from new and late-arriving bars, without a full recompute."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from candlemill.execution import run_concurrently, estimate_task_count
from candlemill.operators.features import add_series_features
from candlemill.operators.indicators import MOMENTUM_STATE
from candlemill.operators.joins import is_broadcastable
from candlemill.operators.ranking import latest_per_key
from candlemill.operators.series import Series
from candlemill.schemas import (
    BAR_KEY,
    DAILY_BARS,
    DATE,
    DOUBLE,
    FEATURES,
    INT,
    STRING,
    schema,
)
from candlemill.sources.bar_tables import BarTable
from candlemill.sources.scratch import materialized
from candlemill.sources.tables import WRITE_TASK_COLUMN, StoredTable

STORED_FEATURES = schema(
    *DAILY_BARS, *FEATURES, **dict.fromkeys(MOMENTUM_STATE, DOUBLE), computed_in_run=INT
)
_SPANS = schema(ticker=STRING, first_date=DATE, last_date=DATE)

# The longest trailing feature window, and the number of full months that normally cover it.
_CONTEXT_BARS = 50
_CONTEXT_MONTHS = 3

_IN_LANE = Series(("ticker", WRITE_TASK_COLUMN), ("date",))


class FeatureStore:
    """Stores bars with all 30 features under ``root``, partitioned by period and ticker bucket.

    Each row also stores the running sums for its exponential averages and RSI, so an update can
    start 50 bars before a ticker's earliest new bar and still match a full recompute. ``spans``
    tracks each ticker's first and last date for partition pruning when reading those bars. Unless
    ``buckets`` is given, the initial load derives it from the ticker count.

    Bars are shuffled into buckets before the feature columns widen them. The same task then
    computes and writes the features.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        self.buckets = buckets
        self.spans = StoredTable(spark, f"{root}/spans", _SPANS, bucket_key="ticker")
        self._table = BarTable(spark, f"{root}/features", STORED_FEATURES)

    @property
    def table(self) -> StoredTable:
        """The underlying table of bars, features and running sums."""
        return self._table.stored

    def read(self) -> DataFrame:
        """Read the stored bars and features, excluding the running sums."""
        return self.table.read().drop(*MOMENTUM_STATE)

    def update(
        self, bars: DataFrame, run_no: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``bars``, remove the ``deleted`` keys, and recompute all later rows.

        Recomputed rows get ``computed_in_run = run_no``. Other rows are unchanged, and unaffected
        partitions are not rewritten. The date ranges in ``spans`` are extended first, so after a
        crash they can at worst make the next update read more than necessary.
        """
        keys = bars.select(*BAR_KEY)
        if deleted is not None:
            keys = keys.unionByName(deleted.select(*BAR_KEY))
        arrivals = keys.groupBy("ticker").agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date")
        )
        if not (self.table.partitions() and self.spans.partitions()):
            default_buckets = self._table.lay_out_for(bars)
            buckets = self.buckets or default_buckets
            table = self.table.without_shuffle()
            run_concurrently(
                bars.sparkSession,
                partial(self.spans.replace, arrivals, buckets=buckets),
                lambda: table.replace(
                    self._computed(bars, run_no, buckets), buckets=buckets
                ),
            )
            return
        with materialized(self._plan(arrivals)) as plan, ExitStack() as stack:

            def materialize_inputs() -> DataFrame:
                return stack.enter_context(materialized(self._inputs(bars, keys, plan)))

            extend_spans = partial(self.spans.merge, arrivals, _merge_date_ranges)
            inputs, _ = run_concurrently(
                bars.sparkSession, materialize_inputs, extend_spans
            )
            changed = self._computed(inputs, run_no).filter(_is_affected())
            self._rewrite(
                changed,
                inputs.filter(_is_affected()).select(*BAR_KEY).union(keys),
                plan,
            )

    def _rewrite(self, changed: DataFrame, keys: DataFrame, plan: DataFrame) -> None:
        """Replace rows on or after ``restart`` with ``changed`` in the partitions of ``keys``.

        Unchanged rows are copied without a shuffle, unless there are so few that writing one file
        per partition matters more, or the plan is too large to broadcast.
        """
        partitions = self.table.partitions_of(keys)
        stored = self.table.read(partitions)
        joined = stored.join(_broadcast_if_small(plan), "ticker", "left")
        unchanged = joined.filter(~_is_affected().eqNullSafe(True))
        skip_shuffle = is_broadcastable(plan) and estimate_task_count(stored)
        table = self.table.without_shuffle() if skip_shuffle else self.table
        cols = STORED_FEATURES.names
        table.replace_partitions(
            unchanged.select(*cols).union(changed.select(*cols)), partitions
        )

    def _computed(
        self, bars: DataFrame, run_no: int, buckets: int | None = None
    ) -> DataFrame:
        bucketed = self.table.in_lanes(bars, estimate_task_count(bars) or 1, buckets)
        return add_series_features(bucketed, _IN_LANE).withColumn(
            "computed_in_run", lit(run_no)
        )

    def _plan(self, arrivals: DataFrame) -> DataFrame:
        """Return each ticker's ``restart`` date and the range to read, including warm-up bars."""
        restarts = arrivals.select("ticker", col("first_date").alias("restart"))
        warmup_start = add_months(
            trunc(least("restart", "last_date"), "month"), -_CONTEXT_MONTHS
        )
        estimate = restarts.join(
            self.spans.read_buckets_of(arrivals), "ticker", "left"
        ).withColumn("read_from", greatest("first_date", warmup_start))
        warmup_counts = (
            self._history(estimate).filter(~_is_affected()).groupBy("ticker").count()
        )
        read_from = when(col("count") >= _CONTEXT_BARS, col("read_from"))
        return estimate.join(warmup_counts, "ticker", "left").select(
            "ticker",
            "restart",
            coalesce(read_from, "first_date").alias("read_from"),
            "last_date",
        )

    def _history(self, plan: DataFrame) -> DataFrame:
        months = sequence(
            trunc("read_from", "month"), "last_date", expr("INTERVAL 1 MONTH")
        )
        partitions = self.table.partitions_of(plan.withColumn("date", explode(months)))
        stored = self.table.read(partitions).join(_broadcast_if_small(plan), "ticker")
        in_range = stored.filter(col("date") >= col("read_from"))
        return in_range.select(*DAILY_BARS.names, *MOMENTUM_STATE, "restart")

    def _inputs(self, bars: DataFrame, keys: DataFrame, plan: DataFrame) -> DataFrame:
        """Union the new bars, stored bars after the changed ``keys``, and earlier warm-up bars."""
        history = self._history(plan)
        warmup_bars = latest_per_key(
            history.filter(~_is_affected()), ["ticker"], ["date"], _CONTEXT_BARS
        )
        # Avoid an anti join: Spark would run it before the filter and shuffle every stored bar.
        change_flags = keys.withColumn("is_changed", lit(True))
        flagged = history.filter(_is_affected()).join(
            change_flags, list(BAR_KEY), "left"
        )
        stale = flagged.filter("is_changed IS NULL").drop("is_changed")
        common_cols = [name for name in bars.columns if name in history.columns]
        new_bars = bars.select(*common_cols).join(
            _broadcast_if_small(plan).select("ticker", "restart"), "ticker"
        )
        # A stale bar may now be its ticker's first, so it must not reuse its old running sums.
        affected = stale.drop(*MOMENTUM_STATE).unionByName(
            new_bars, allowMissingColumns=True
        )
        return warmup_bars.unionByName(affected, allowMissingColumns=True)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if is_broadcastable(df) else df


def _is_affected() -> Column:
    return col("date") >= col("restart")


def _merge_date_ranges(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    grouped = stored.unionByName(arrivals).groupBy("ticker")
    return grouped.agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
