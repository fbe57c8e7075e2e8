"""Precomputed aggregates for querying any holding period without scanning its bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    trunc,
    when,
)

from candlemill.execution import cached, round_up_task_count
from candlemill.functions.dates import date_literal
from candlemill.operators import period_tree, trailing_stops
from candlemill.operators.period_tree import MONTH_LEVEL, NODE_KEY, NODES, TOP_LEVEL
from candlemill.schemas import BAR_KEY
from candlemill.sources.bar_tables import choose_bucket_count
from candlemill.sources.scratch import materialized, make_iteration_materializer
from candlemill.sources.tables import StoredTable

# Standard fact sheet trailing periods that span whole months.
TRAILING_MONTHS = {"1m": 1, "3m": 3, "6m": 6, "1y": 12, "5y": 60}
DEFAULT_STOP = 0.1
PERIODS_PER_TASK = 100_000


class HoldingPeriods:
    """Stores a segment tree for each ticker at ``path``, partitioned by ticker bucket.

    Sub-month levels hold 90% of the nodes and are also partitioned by year. A query reads only the
    years in which it covers a partial month, and an update rewrites only the years it changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        year = when(col("level") < MONTH_LEVEL, trunc(period_tree.first_day(), "year"))
        period = coalesce(year, date_literal(date.min))
        self.nodes = StoredTable(
            spark,
            path,
            NODES,
            period,
            bucket_key="ticker",
            order=("level", "ticker", "slot"),
        )

    def build(self, bars: DataFrame, buckets: int | None = None) -> None:
        """Rebuild from validated ``bars``. By default, ``buckets`` is sized by ticker count."""
        buckets = buckets or choose_bucket_count(
            bars.select(approx_count_distinct("ticker")).first()[0]
        )
        self.nodes.replace(
            period_tree.with_ancestors(period_tree.build_leaf_nodes(bars)),
            buckets=buckets,
        )

    def update(self, changes: DataFrame) -> None:
        """Upsert bars, one per ticker and date. A null ``close`` deletes the bar.

        Only their ancestor nodes are recomputed, using the stored siblings, and the result matches
        a full rebuild. The update is a single atomic, idempotent write.
        """
        with (
            cached(changes.select(*BAR_KEY, "close")) as changed,
            materialized(
                period_tree.get_stale_nodes_and_siblings(changed)
            ) as node_keys,
        ):
            sibling_keys = node_keys.filter(~col("is_stale"))
            siblings = self._partitions_with(node_keys).join(
                sibling_keys, list(NODE_KEY), "left_semi"
            )
            rebuilt = period_tree.with_ancestors(
                siblings.unionByName(period_tree.build_leaf_nodes(changed))
            )
            self.nodes.upsert(rebuilt, NODE_KEY, replaced=node_keys)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``bar_count``, ``total_return_pct`` and ``max_drawdown_pct`` per distinct request.

        A request has ``ticker``, ``first_date``, ``last_date`` and any pass-through columns. Dates
        are inclusive and need not match a bar; a null date leaves that end unbounded. A period
        without bars, such as one for an unknown ticker, has a ``bar_count`` of 0.
        """
        nodes = self._partitions_with(period_tree.boundary_nodes(requests))
        return period_tree.query_periods(period_tree.covering_nodes(requests), nodes)

    def month_table(self, periods_per_task: int = PERIODS_PER_TASK) -> DataFrame:
        """Compute metrics for every range of months per ticker, including single months.

        Only the nodes are shuffled. Each ticker's periods are generated and evaluated in one task,
        with enough tasks to average at most ``periods_per_task`` periods each.
        """
        stored = self._whole_months()
        num_tasks = round_up_task_count(
            stored, period_tree.count_month_periods(stored) / periods_per_task
        )
        nodes = stored.repartition(num_tasks, "ticker")
        covering_nodes = period_tree.covering_nodes(period_tree.month_periods(nodes))
        metrics = period_tree.query_periods(covering_nodes, nodes, num_tasks)
        renamed = metrics.withColumnsRenamed(
            {"first_date": "from_month", "last_date": "to_month"}
        )
        return renamed.withColumn("to_month", trunc("to_month", "month"))

    def trailing_table(self, last_date: date) -> DataFrame:
        """Compute each ticker's metrics for standard trailing periods ending on ``last_date``."""
        end = date_literal(last_date)
        starts = {"1w": end - 6, "ytd": trunc(end, "year"), "all": lit(None)} | {
            name: add_months(end, -months) + 1
            for name, months in TRAILING_MONTHS.items()
        }
        periods = explode(map_from_arrays(lit(list(starts)), array(*starts.values())))
        tickers = self._whole_months().filter(col("level") == TOP_LEVEL)
        return self.answer(
            tickers.select(
                "ticker", periods.alias("period", "first_date"), end.alias("last_date")
            )
        )

    def stop_exits(self, requests: DataFrame, fall: float = DEFAULT_STOP) -> DataFrame:
        """Evaluate each distinct request (see :meth:`answer`) as a position with a trailing stop.

        ``exit_date`` is the first date whose close is at least the fraction ``fall`` below the
        period's running peak, or null if the stop never triggers. ``bar_count``, ``entry_close``,
        ``peak_close``, ``last_close`` and ``total_return_pct`` are computed through the exit date,
        or through the period's last bar if there is no exit.
        """
        if not 0 < fall < 1:
            raise ValueError("fall must lie between 0 and 1")
        materialize = make_iteration_materializer()
        probes = trailing_stops.first_probes(requests)
        nodes = self._partitions_with(period_tree.boundary_nodes(requests))
        searches = materialize(trailing_stops.narrow(probes, nodes, fall))
        while parts := self.nodes.partitions_of(
            probes := trailing_stops.next_probes(searches)
        ):
            narrowed = trailing_stops.narrow(probes, self.nodes.read(parts), fall)
            searches = materialize(
                searches.filter(trailing_stops.is_settled()).unionByName(narrowed)
            )
        return trailing_stops.exits(searches)

    def _partitions_with(self, keys: DataFrame) -> DataFrame:
        return self.nodes.read(self.nodes.partitions_of(keys))

    def _whole_months(self) -> DataFrame:
        undated_partitions = [
            part for part in self.nodes.partitions() if part.period == date.min
        ]
        return self.nodes.read(undated_partitions)
