"""The star schema: a fact table, the ticker dimension and three summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from candlemill.execution import (
    cached,
    run_concurrently,
    shuffle_partitions,
    estimate_task_count,
)
from candlemill.functions.dates import timestamp_literal, format_run_timestamp
from candlemill.operators.listings import build_ticker_dimension
from candlemill.operators.summaries import (
    top_sharpe_ratios,
    list_signals,
    summarize_returns,
    summarize_sectors,
    summarize_signals,
)
from candlemill.schemas import BAR_KEY, TICKER_META, WAREHOUSE
from candlemill.sources.catalog import BucketedParquet, create_database, publish
from candlemill.sources.tables import StoredTable, create_empty_df

TABLES = tuple(WAREHOUSE)
FACT = "fact_daily_prices"

# Staged columns required by each table, used for column pruning.
_MADE_FROM = {
    FACT: tuple(WAREHOUSE[FACT].names),
    "dim_tickers": ("ticker",),
    "analytics_returns": (*BAR_KEY, "close", "volume", "daily_return"),
    "analytics_sector": (
        "ticker",
        "sector",
        "close",
        "volume",
        "daily_return",
        "vol_20d",
    ),
    "analytics_signals": (
        *BAR_KEY,
        "close",
        "rsi_14",
        "rsi_signal",
        "macd",
        "bb_pct_rank",
        "is_any_anomaly",
    ),
}

TICKER_REPORT = """
SELECT ticker, d.company_name, d.sector, f.fact_rows, f.latest_date, r.sharpe_ratio,
       s.overall_signal, c.avg_return AS sector_avg_return, r.loaded_at
FROM (
    SELECT ticker, count(*) AS fact_rows, max(date) AS latest_date
    FROM IDENTIFIER(:fact_daily_prices) GROUP BY ticker
) f
JOIN IDENTIFIER(:dim_tickers) d USING (ticker)
JOIN IDENTIFIER(:analytics_returns) r USING (ticker)
JOIN IDENTIFIER(:analytics_signals) s USING (ticker)
LEFT JOIN IDENTIFIER(:analytics_sector) c ON c.sector = d.sector
"""


class Warehouse:
    """Manages the five star schema tables under ``root``.

    ``companies`` is the lookup table for the ticker dimension; without it every ticker is unlisted.
    A load overwrites each table atomically and labels it with the run timestamp, so the labels
    record the progress of an interrupted run.

    If ``database`` is set, every load ends by publishing the five tables there; until then, SQL
    queries see the previous load. The fact table is then bucketed by ticker and sorted, so
    per-ticker queries avoid a shuffle. ``buckets`` defaults to the number of tasks that compute the
    load's features: the shuffle partition count for small inputs, growing with the number of bars
    for larger ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        companies: DataFrame | None = None,
        conventional: bool = False,
        database: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.database = database
        self.buckets = buckets
        self.tables = {
            name: StoredTable(spark, f"{root}/{name}", schema)
            for name, schema in WAREHOUSE.items()
        }
        companies = (
            create_empty_df(spark, TICKER_META) if companies is None else companies
        )
        if database:
            bucketed_format = BucketedParquet(
                buckets=buckets or shuffle_partitions(companies)
            )
            self.tables[FACT] = replace(self.tables[FACT], file_format=bucketed_format)
        self._contents = {
            "fact_daily_prices": lambda staged: staged,
            "dim_tickers": partial(build_ticker_dimension, companies=companies),
            "analytics_returns": partial(summarize_returns, conventional=conventional),
            "analytics_sector": summarize_sectors,
            "analytics_signals": partial(summarize_signals, conventional=conventional),
        }

    def create_if_absent(self, tables: Sequence[str] = TABLES) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        run_concurrently(
            self.spark, *(self.tables[name].create_if_absent for name in tables)
        )

    def load_table(self, name: str, staged: DataFrame, run_time: datetime) -> None:
        """Create or replace one table from staged bars, filling missing fact columns with nulls."""
        df = self._contents[name](staged).withColumn(
            "loaded_at", timestamp_literal(run_time)
        )
        missing_columns = [
            column for column in WAREHOUSE[name].names if column not in df.columns
        ]
        output_df = df.select(
            "*", *(lit(None).alias(column) for column in missing_columns)
        )
        table = self.tables[name]
        if (
            name == FACT
            and self.database
            and not self.buckets
            and (num_tasks := estimate_task_count(staged))
        ):
            table = replace(table, file_format=BucketedParquet(buckets=num_tasks))
        table.replace(output_df, format_run_timestamp(run_time))

    def load(
        self, staged: DataFrame, run_time: datetime, tables: Sequence[str] = TABLES
    ) -> None:
        """Overwrite ``tables`` from staged bars, computing the features only once.

        Unused columns are pruned, so they are not computed, shuffled or cached.
        """
        self.create_if_absent(tables)
        if not staged.is_cached:
            required = {column for name in tables for column in _MADE_FROM[name]}
            staged = staged.drop(
                *(name for name in staged.columns if name.lower() not in required)
            )
        loads = [partial(self.load_table, name, staged, run_time) for name in tables]
        with cached(staged) if len(loads) > 1 else nullcontext():
            run_concurrently(self.spark, *loads)
        if self.database:
            self.register(self.database)

    def pending(self, run_time: datetime) -> list[str]:
        """Return the names of tables whose current version is not from the run at ``run_time``."""
        run_label = format_run_timestamp(run_time)
        return [
            name for name, table in self.tables.items() if table.label() != run_label
        ]

    def resume(self, staged: DataFrame, run_time: datetime) -> None:
        """Resume an interrupted load, skipping the tables it already wrote."""
        self.load(staged, run_time, self.pending(run_time))

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table by name."""
        return self.tables[name].read()

    def register(self, database: str) -> None:
        """Register the current table versions in the catalog ``database`` for SQL and BI tools."""
        self.create_if_absent()
        create_database(self.spark, database, f"{self.root}/catalog")
        steps = (
            partial(publish, self.tables[name], f"{database}.{name}") for name in TABLES
        )
        run_concurrently(self.spark, *steps)

    def pin_fact(self) -> DataFrame:
        """Register and return a bucketed snapshot of the fact table, unaffected by later loads.

        The snapshot is registered in ``<database>_loads`` with the table version as a name suffix.
        No files are copied, so it is readable only until a retention job removes that version.
        """
        if not self.database:
            raise ValueError("Only a warehouse with a database has names to pin")
        self.create_if_absent([FACT])
        fact = self.tables[FACT]
        database = f"{self.database}_loads"
        name = f"{database}.{FACT}_{fact.version()}"
        create_database(self.spark, database, f"{self.root}/catalog_loads")
        publish(fact, name)
        return self.spark.table(name)

    def status(self) -> DataFrame:
        """Return each table's row count and its earliest and latest load timestamps."""

        def get_table_status(name: str) -> DataFrame:
            return self.read(name).select(
                lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min("loaded_at").alias("oldest_loaded_at"),
                F.max("loaded_at").alias("newest_loaded_at"),
            )

        return reduce(DataFrame.unionByName, map(get_table_status, TABLES))

    def row_counts(self) -> DataFrame:
        """Return each table's row count."""
        return self.status().select("table_name", "row_count")

    def top_sharpe(self, count: int = 5) -> DataFrame:
        """Return the top ``count`` tickers by Sharpe ratio."""
        return top_sharpe_ratios(self.read("analytics_returns"), count)

    def signal_board(self) -> DataFrame:
        """Return each ticker's close and signals, sorted by ticker."""
        return list_signals(self.read("analytics_signals"))

    def ticker_overview(self) -> DataFrame:
        """Join the fact, dimension, returns and signals tables into key metrics per ticker."""
        facts_by_ticker = self.read("fact_daily_prices").groupBy("ticker")
        dfs = [
            facts_by_ticker.agg(
                F.count("*").alias("fact_rows"), F.max("date").alias("latest_date")
            ),
            *map(self.read, ("dim_tickers", "analytics_returns", "analytics_signals")),
        ]
        return reduce(lambda left, right: left.join(right, "ticker"), dfs).select(
            "ticker",
            "company_name",
            "fact_rows",
            "latest_date",
            "latest_close",
            "total_return_pct",
            "sharpe_ratio",
            "overall_signal",
        )


def build_ticker_report(spark: SparkSession, database: str) -> DataFrame:
    """Join all five tables, resolved by catalog name, into one row per ticker."""
    return spark.sql(TICKER_REPORT, {name: f"{database}.{name}" for name in TABLES})
