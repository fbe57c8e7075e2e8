"""Queries that run the daily job, load the warehouse tables and build reports."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from candlemill.execution import estimate_task_count
from candlemill.functions.dates import DEFAULT_LOOKBACK_DAYS, Lookback
from candlemill.operators.changes import row_changes
from candlemill.operators.extract import extract_bars, filter_by_lookback
from candlemill.operators.features import add_features, stage
from candlemill.operators.indicators import add_returns, volatility
from candlemill.operators.point_in_time import get_bars_as_of
from candlemill.operators.quality import DEFAULT_LIMITS, QualityGateError
from candlemill.operators.rolling import add_rolling
from candlemill.operators.summaries import (
    top_sharpe_ratios,
    list_signals,
    summarize_periods,
    summarize_returns,
    summarize_signals,
)
from candlemill.operators.universes import explode_universe_members
from candlemill.plans.daily_job import DailyJob
from candlemill.plans.raw_layer import publish_raw_layer
from candlemill.plans.warehouse import FACT, TABLES, Warehouse, build_ticker_report
from candlemill.queries.defaults import (
    DAILY_LOOKBACK,
    DAILY_RUN,
    EARLIER_HISTORY_RUN,
    HISTORY_RUN,
    RAW_LAYER_RUN,
)
from candlemill.schemas import BAR_KEY
from candlemill.sources.catalog import generate_database_name
from candlemill.sources.clustering import ClusteredBars
from candlemill.sources.datasets import read_dataset, read_datasets
from candlemill.sources.scratch import materialize, generate_scratch_path
from candlemill.sources.snapshots import get_snapshot, write_audit_copies
from candlemill.sources.tables import StoredTable, store

log = logging.getLogger(__name__)


def end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DAILY_RUN,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Run the daily job; return a row per configured ticker, or none if the quality gate fails."""
    bars, universes, sectors, companies = read_datasets(
        spark, data_dir, "daily_bars", "universes", "ticker_sectors", "ticker_meta"
    )
    root = output or generate_scratch_path(spark, "end_to_end")
    job = DailyJob(
        spark,
        root,
        companies,
        database=database or generate_database_name("end_to_end"),
    )
    try:
        job.run(
            bars, explode_universe_members(universes), run_time, lookback_days, sectors
        ).log()
    except QualityGateError as error:
        log.error("%s", error)
        return job.warehouse.ticker_overview().drop("latest_date").limit(0)
    return job.warehouse.ticker_overview().drop("latest_date")


def raw_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RAW_LAYER_RUN,
) -> DataFrame:
    """Rebuild the warehouse from raw extracts that pass the quality gate; summarize each ticker."""
    inputs = read_datasets(spark, data_dir, "extract_runs", "raw_bars", "ticker_meta")
    root = output or generate_scratch_path(spark, "raw_to_warehouse")
    warehouse = publish_raw_layer(
        *inputs, root, run_time, database=generate_database_name("raw_layer")
    )
    return warehouse.ticker_overview().drop("overall_signal")


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RAW_LAYER_RUN,
) -> DataFrame:
    """Process the raw layer as one extract against a loaded warehouse; report the gate result."""
    history, extract = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    root = output or generate_scratch_path(spark, "quality_gate")
    job = DailyJob(spark, root, database=generate_database_name("quality_gate"))
    job.warehouse.load_table(
        "fact_daily_prices", stage(history, HISTORY_RUN), HISTORY_RUN
    )
    try:
        failed_checks, staged_rows = [], job.process(extract, run_time).staged_rows
    except QualityGateError as error:
        log.error("%s", error)
        failed_checks, staged_rows = error.failed_checks, 0
    audit_rows = (
        get_snapshot(spark, job.raw_folder, run_time, extract.schema).read().count()
    )
    return job.warehouse.read("fact_daily_prices").select(
        lit(not failed_checks).alias("passed"),
        lit(failed_checks).cast("array<string>").alias("failed_checks"),
        lit(audit_rows).cast("long").alias("audit_rows"),
        lit(staged_rows).cast("long").alias("staged_rows"),
        count("*").alias("fact_rows"),
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the full history, overwrite it with the lookback window, and return table row counts."""
    bars, companies = read_datasets(spark, data_dir, "daily_bars", "ticker_meta")
    warehouse = Warehouse(
        spark,
        output or generate_scratch_path(spark, "warehouse_full_refresh"),
        companies,
    )
    warehouse.load(stage(bars, DAILY_RUN), DAILY_RUN)
    warehouse.load(
        stage(filter_by_lookback(bars, DAILY_LOOKBACK), HISTORY_RUN), HISTORY_RUN
    )
    return warehouse.row_counts()


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a reload interrupted after two tables, resume it, and return each table's status."""
    bars, companies = read_datasets(spark, data_dir, "daily_bars", "ticker_meta")
    root = output or generate_scratch_path(spark, "resume_stopped_run")
    earlier_staged = stage(
        bars.filter(col("date") < EARLIER_HISTORY_RUN.date()), EARLIER_HISTORY_RUN
    )
    Warehouse(spark, root, companies).load(earlier_staged, EARLIER_HISTORY_RUN)
    Warehouse(spark, root, companies).load(
        stage(bars, HISTORY_RUN), HISTORY_RUN, TABLES[:2]
    )
    restarted_warehouse = Warehouse(spark, root, companies)
    restarted_warehouse.resume(stage(bars, HISTORY_RUN), HISTORY_RUN)
    return restarted_warehouse.status()


def extract_universe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DAILY_RUN,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Extract configured tickers' recent bars with sector and ingestion time; save audit copies."""
    bars, universes, sectors = read_datasets(
        spark, data_dir, "daily_bars", "universes", "ticker_sectors"
    )
    members = explode_universe_members(universes)
    extract = materialize(extract_bars(bars, members, run_time, lookback_days, sectors))
    write_audit_copies(
        extract, output or generate_scratch_path(spark, "extract_universe"), run_time
    )
    counts = extract.select(count("*"), count_distinct("ticker")).first()
    log.info("Extracted %d rows of %d tickers", *counts)
    return extract


def _load_table(
    name: str, bars: DataFrame, output: str | None, companies: DataFrame | None = None
) -> DataFrame:
    spark = bars.sparkSession
    warehouse = Warehouse(
        spark, output or generate_scratch_path(spark, name), companies
    )
    warehouse.load_table(name, bars, HISTORY_RUN)
    return warehouse.read(name)


def fact_daily_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the fact table: every bar with its 27 stored features."""
    staged = stage(read_dataset(spark, data_dir, "daily_bars"), HISTORY_RUN)
    warehouse = Warehouse(
        spark, output or generate_scratch_path(spark, "fact_daily_prices")
    )
    warehouse.load(staged, HISTORY_RUN, ["fact_daily_prices"])
    return warehouse.read("fact_daily_prices")


def dim_tickers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ticker dimension: name, sector and exchange of every ticker that has bars."""
    bars, companies = read_datasets(spark, data_dir, "daily_bars", "ticker_meta")
    return _load_table("dim_tickers", bars, output, companies)


def analytics_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load return, risk, win rate and dollar volume metrics per ticker."""
    returns = add_returns(read_dataset(spark, data_dir, "daily_bars"))
    return _load_table("analytics_returns", returns, output)


def analytics_sector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each sector's ticker count, mean return, mean volatility and total dollar volume."""
    returns = add_returns(read_dataset(spark, data_dir, "daily_bars"))
    return _load_table("analytics_sector", add_rolling(returns, volatility), output)


def analytics_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each ticker's latest indicators, their signal labels and the overall signal."""
    features = add_features(read_dataset(spark, data_dir, "daily_bars"))
    return _load_table("analytics_signals", features, output)


def top_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five Sharpe ratios among tickers that meet the quality gate's row minimum."""
    returns = summarize_returns(
        add_returns(read_dataset(spark, data_dir, "daily_bars"))
    )
    return top_sharpe_ratios(
        returns.filter(col("bar_count") >= DEFAULT_LIMITS.min_rows)
    )


def signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and signals, sorted by ticker."""
    features = add_features(read_dataset(spark, data_dir, "daily_bars"))
    # A global sort samples its input first; the rebalance shuffle avoids computing features twice.
    return list_signals(summarize_signals(features).hint("rebalance"))


def publish_sql_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the five catalog tables twice, saving a cross-table SQL report after each load."""
    bars, companies = read_datasets(spark, data_dir, "daily_bars", "ticker_meta")
    root = output or generate_scratch_path(spark, "sql_warehouse")
    warehouse = Warehouse(
        spark, root, companies, database=database or generate_database_name("market")
    )

    def load_and_report(
        name: str, run_bars: DataFrame, run_time: datetime
    ) -> DataFrame:
        warehouse.load(stage(run_bars, run_time), run_time)
        report = build_ticker_report(spark, warehouse.database).select(
            lit(name).alias("run_name"), "*"
        )
        return store(report, f"{root}/reports/{name}")

    first_report = load_and_report(
        "A", bars.filter(col("date") < EARLIER_HISTORY_RUN.date()), EARLIER_HISTORY_RUN
    )
    return first_report.unionByName(load_and_report("B", bars, HISTORY_RUN))


def _load_and_pin_fact(
    warehouse: Warehouse, bars: DataFrame, run_time: datetime
) -> DataFrame:
    warehouse.load_table(FACT, stage(bars, run_time, tasks=warehouse.buckets), run_time)
    return warehouse.pin_fact().drop("loaded_at")


def quarterly_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the fact table bucketed by ticker and summarize quarterly returns without a shuffle."""
    root = output or generate_scratch_path(spark, "quarterly_returns")
    warehouse = Warehouse(
        spark, root, database=generate_database_name("quarterly_returns")
    )
    fact = _load_and_pin_fact(
        warehouse, read_dataset(spark, data_dir, "daily_bars"), HISTORY_RUN
    )
    return summarize_periods(fact, "quarter")


def fact_load_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the fact table with raw deliveries merged in; save and return the changed rows."""
    bars, deliveries = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    root = output or generate_scratch_path(spark, "fact_load_changes")
    merged = get_bars_as_of(bars, deliveries)
    database = generate_database_name("fact_load_changes")
    # Use the larger load's bucket count for both loads so they can be compared without a shuffle.
    warehouse = Warehouse(
        spark, root, database=database, buckets=estimate_task_count(merged)
    )
    before = _load_and_pin_fact(warehouse, bars, HISTORY_RUN)
    after = _load_and_pin_fact(warehouse, merged, RAW_LAYER_RUN)
    return store(row_changes(before, after, BAR_KEY), f"{root}/fact_changes").select(
        *BAR_KEY,
        "change",
        "changed_columns",
        col("before.close").alias("old_close"),
        col("after.close").alias("new_close"),
    )


def recluster_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the fact table, Z-order it by ticker and date, and return each row with its block ID."""
    staged = stage(read_dataset(spark, data_dir, "daily_bars"), HISTORY_RUN)
    warehouse = Warehouse(
        spark, output or generate_scratch_path(spark, "reclustered_fact")
    )
    warehouse.load_table(FACT, staged, HISTORY_RUN)
    fact = ClusteredBars(warehouse.tables[FACT])
    fact.recluster()
    return fact.with_block_ids().select(
        *BAR_KEY, "close", "volume", "daily_return", "block_id"
    )


def pruned_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DAILY_RUN,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Write the history as a clustered table and extract the universes' bars with block pruning."""
    bars, universes, sectors = read_datasets(
        spark, data_dir, "daily_bars", "universes", "ticker_sectors"
    )
    root = output or generate_scratch_path(spark, "clustered_history")
    history = ClusteredBars(StoredTable(spark, f"{root}/bars", bars.schema))
    history.load(bars)
    members = explode_universe_members(universes)
    lookback = Lookback.before(run_time, lookback_days)
    pruned_bars = history.read(members, lookback.first_day, lookback.run_date)
    return extract_bars(pruned_bars, members, run_time, lookback_days, sectors)
