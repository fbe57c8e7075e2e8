"""Ingestion queries: feed file loading, audit snapshots and feed unions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.operators.deliveries import compute_extract_coverage, get_latest_bars
from candlemill.operators.estimates import estimate_feed_coverage, sketch_feed_days
from candlemill.operators.extract import stack_feeds
from candlemill.plans.raw_layer import load_feed_files
from candlemill.queries.defaults import RAW_LAYER_RUN
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, TYPED_DELIVERIES
from candlemill.sources.datasets import read_dataset, read_datasets
from candlemill.sources.feed_files import check_columns
from candlemill.sources.scratch import generate_scratch_path
from candlemill.sources.snapshots import export_extracts, write_audit_copies
from candlemill.sources.tables import store


def read_csv_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV feed files as typed records, quarantining files that fail type casting."""
    files = read_dataset(spark, data_dir, "feed_files")
    return load_feed_files(
        files, output or generate_scratch_path(spark, "csv_feeds"), ["csv"]
    ).accepted


def read_json_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load JSON feed files as typed records, quarantining files with parse or type errors."""
    files = read_dataset(spark, data_dir, "feed_files")
    return load_feed_files(
        files, output or generate_scratch_path(spark, "json_feeds"), ["json"]
    ).accepted


def schema_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each feed file."""
    return check_columns(read_dataset(spark, data_dir, "feed_files"))


def raw_audit_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RAW_LAYER_RUN,
) -> DataFrame:
    """Write lossless CSV and JSON snapshots of the raw layer, and read both back."""
    deliveries = read_dataset(spark, data_dir, "raw_bars")
    snapshots = write_audit_copies(
        deliveries, output or generate_scratch_path(spark, "audit_copies"), run_time
    )
    snapshot_dfs = (
        snapshot.read().select(lit(file_format).alias("snapshot_format"), "*")
        for file_format, snapshot in snapshots.items()
    )
    return reduce(DataFrame.unionByName, snapshot_dfs)


def export_json_arrays(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RAW_LAYER_RUN,
) -> DataFrame:
    """Export one JSON array file per extract in a single atomic publish, and read them back."""
    deliveries = read_dataset(spark, data_dir, "raw_bars")
    output_dir = output or generate_scratch_path(spark, "exports")
    records = export_extracts(deliveries, output_dir, run_time).records()
    return records.select("extract_id", *records.drop("extract_id").columns)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history and new deliveries as typed records, each tagged with its feed."""
    feeds = {
        name: read_dataset(spark, data_dir, name) for name in ("daily_bars", "raw_bars")
    }
    return stack_feeds(feeds).select("feed", *TYPED_DELIVERIES.names)


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, tickers, missing bars and unexpected rows for each extract."""
    inputs = read_datasets(spark, data_dir, "extract_runs", "universes", "raw_bars")
    return compute_extract_coverage(*inputs)


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each ticker's latest delivered bar, preserving nulls."""
    bars = get_latest_bars(read_dataset(spark, data_dir, "raw_bars").drop("extract_id"))
    return bars.select(
        *BAR_KEY, "bar_id", *MEASURE_COLUMNS, "sector", "source", "ingested_at"
    )


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct tickers and bars per feed by day, week and month from daily sketches."""
    sketches = sketch_feed_days(read_dataset(spark, data_dir, "raw_bars"))
    return estimate_feed_coverage(
        store(sketches, output or generate_scratch_path(spark, "feed_sketches"))
    )
