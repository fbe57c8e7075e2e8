"""Data quality checks and audits for the raw layer and stored price history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.audits import audit_lookups, reconcile_live_bars
from candlemill.operators.corporate_actions import find_unexplained_jumps
from candlemill.operators.deliveries import (
    find_conflicting_closes,
    profile_nulls,
    find_duplicate_keys,
    find_restatements,
)
from candlemill.operators.history import find_stale_closes, find_gaps
from candlemill.operators.hotspots import MIN_FAULTS, MIN_LIFT, find_delivery_hotspots
from candlemill.operators.quality import (
    explode_check_results,
    quality_summary,
    find_unhealthy_tickers,
)
from candlemill.operators.spelling import suggest_matches
from candlemill.operators.universes import explode_universe_members
from candlemill.plans.raw_layer import (
    quarantine_deliveries,
    repair_raw_layer,
    validate_and_route_extracts,
)
from candlemill.plans.run_records import RunRecords
from candlemill.queries.defaults import RAW_LAYER_RUN
from candlemill.schemas import BAR_KEY
from candlemill.sources.datasets import (
    dataset_path,
    read_bars,
    read_dataset,
    read_datasets,
)
from candlemill.sources.scratch import generate_scratch_path


def quality_report(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RAW_LAYER_RUN,
    stage: str = "raw",
) -> DataFrame:
    """Run the seven checks on the whole raw layer and return each with the overall status."""
    raw_bars = read_bars(spark, dataset_path(data_dir, "raw_bars"))
    return explode_check_results(quality_summary(raw_bars, run_time, stage))


def gate_each_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each extract, write its rows as accepted or rejected, and return the results."""
    inputs = read_datasets(spark, data_dir, "extract_runs", "raw_bars")
    output_dir = output or generate_scratch_path(spark, "gated_extracts")
    return validate_and_route_extracts(*inputs, output_dir).drop("failed_checks")


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw bars into valid and quarantined rows; return the latter with all failed rules."""
    raw_bars = read_dataset(spark, data_dir, "raw_bars")
    result = quarantine_deliveries(
        raw_bars, output or generate_scratch_path(spark, "quarantine")
    )
    return result.rejected.select("bar_id", "extract_id", *BAR_KEY, "reasons")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each price and volume column by source."""
    return profile_nulls(read_dataset(spark, data_dir, "raw_bars"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, date) keys and flag those with conflicting values."""
    return find_duplicate_keys(read_dataset(spark, data_dir, "raw_bars"))


def ticker_health(
    spark: SparkSession, data_dir: str, run_time: datetime = RAW_LAYER_RUN
) -> DataFrame:
    """Find tickers with too few rows or stale data."""
    return find_unhealthy_tickers(read_dataset(spark, data_dir, "raw_bars"), run_time)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days missing from each ticker's history."""
    return find_gaps(read_dataset(spark, data_dir, "daily_bars"))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that differ across sources, with each source's deviation from the median."""
    return find_conflicting_closes(read_dataset(spark, data_dir, "raw_bars"))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar's close and volume by source, with its validity period."""
    return find_restatements(read_dataset(spark, data_dir, "raw_bars"))


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more equal closes, which pass validation but distort all indicators."""
    return find_stale_closes(read_dataset(spark, data_dir, "daily_bars"))


def unexplained_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find split-sized overnight price jumps not explained by announced corporate actions."""
    inputs = read_datasets(spark, data_dir, "daily_bars", "corporate_actions")
    return find_unexplained_jumps(*inputs)


def run_diagnostics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record check results, low-row-count tickers and invalid keys for passed and failed runs."""
    run_records = RunRecords(
        spark, output or generate_scratch_path(spark, "run_records")
    )
    run_records.record(*read_datasets(spark, data_dir, "extract_runs", "raw_bars"))
    return run_records.findings.read()


def repair_raw_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair tickers, dates, swapped high/low values and prices quoted in cents.

    Return the repaired rows with the repairs applied and whether each row is now valid.
    """
    inputs = read_datasets(spark, data_dir, "raw_bars", "daily_bars")
    return repair_raw_layer(
        *inputs, output or generate_scratch_path(spark, "repairs")
    ).drop("original")


def live_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bars aggregated from the live feed against batch-loaded bars."""
    inputs = read_datasets(spark, data_dir, "intraday_bars", "daily_bars", "raw_bars")
    return reconcile_live_bars(*inputs)


def lookup_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with missing lookup entries, no bars or conflicting sectors."""
    dataset_names = ("daily_bars", "ticker_sectors", "ticker_meta", "universes")
    return audit_lookups(*read_datasets(spark, data_dir, *dataset_names))


def fault_hotspots(
    spark: SparkSession,
    data_dir: str,
    min_faults: int = MIN_FAULTS,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Find source, extract, date and sector combinations with elevated failure rates per rule."""
    return find_delivery_hotspots(
        read_dataset(spark, data_dir, "raw_bars"), min_faults, min_lift
    )


def suggest_ticker_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matches by edit distance for each ticker missing from a lookup table."""
    *bar_dfs, universes_df = read_datasets(
        spark, data_dir, "raw_bars", "daily_bars", "universes"
    )
    lookup_names = ("ticker_sectors", "ticker_meta")
    lookups = {name: read_dataset(spark, data_dir, name) for name in lookup_names}
    return suggest_matches([*bar_dfs, explode_universe_members(universes_df)], lookups)
