"""The daily job: extract, audit, validate, add features, stage, load the warehouse and report."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from candlemill.execution import cached, run_concurrently
from candlemill.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    format_run_timestamp,
)
from candlemill.operators.diagnostics import find_invalid_key_rows, diagnose_extract
from candlemill.operators.extract import (
    Universe,
    extract_bars,
    extract_invalid_key_bars,
)
from candlemill.operators.features import cast_types, stage
from candlemill.operators.quality import (
    DEFAULT_LIMITS,
    QualityGateError,
    QualityLimits,
    quality_summary,
)
from candlemill.plans.warehouse import Warehouse
from candlemill.schemas import BAR_KEY
from candlemill.sources.snapshots import (
    StagingCounts,
    write_audit_copies,
    write_staging_copy,
)
from candlemill.sources.tables import store

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "market"


@dataclass(frozen=True)
class RunReport:
    """Results of a completed run. The DataFrames are backed by its stored reports."""

    quality: Row
    staged_rows: int
    anomalous_bars: int
    row_counts: DataFrame
    top_sharpe: DataFrame
    signal_board: DataFrame

    def log(self, board_rows: int = 50) -> None:
        """Log the reports, truncating the signal board because it grows with the ticker count."""
        if not log.isEnabledFor(logging.INFO):
            return
        for check in self.quality.checks:
            log.info("%s: %s", check.check_name, check.message)
        for report in (
            self.row_counts,
            self.top_sharpe,
            self.signal_board.limit(board_rows),
        ):
            log.info("\n%s", report.toPandas().to_string(index=False))


class DailyJob:
    """Daily ETL job writing to raw/ (audit), staging/, warehouse/ and reports/ under ``root``.

    Every step takes the run time as an argument, so reruns produce the same tables. After a
    successful run, they can be queried with SQL in ``database``. If ``json_arrays`` is set, the
    JSON audit copy is written as at most that many JSON array files instead of JSON Lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        companies: DataFrame | None = None,
        limits: QualityLimits = DEFAULT_LIMITS,
        conventional: bool = False,
        database: str = DEFAULT_DATABASE,
        json_arrays: int = 0,
    ) -> None:
        self.spark = spark
        self.raw_folder = f"{root}/raw"
        self.staging_folder = f"{root}/staging"
        self.reports_folder = f"{root}/reports"
        self.warehouse = Warehouse(
            spark, f"{root}/warehouse", companies, conventional, database
        )
        self.limits = limits
        self.conventional = conventional
        self.json_arrays = json_arrays

    def run(
        self,
        source: DataFrame,
        universe: Universe,
        run_time: datetime,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
        sectors: DataFrame | None = None,
    ) -> RunReport:
        """Extract the universe's recent bars from ``source`` and :meth:`process` them."""
        if not set(BAR_KEY) <= set(source.columns):
            # Extraction needs the key columns; let the quality gate report which are missing.
            return self.process(source, run_time)
        bad_key_bars = extract_invalid_key_bars(
            source, universe, Lookback.before(run_time, lookback_days)
        )
        with cached(
            extract_bars(source, universe, run_time, lookback_days, sectors)
        ) as extract:
            return self.process(extract, run_time, find_invalid_key_rows(bad_key_bars))

    def process(
        self, extract: DataFrame, run_time: datetime, bad_keys: DataFrame | None = None
    ) -> RunReport:
        """Write audit copies of an extract, validate it, and publish it only if it passes.

        The run's ``findings`` and ``bad_keys`` (derived from the extract by default) are stored
        with the audit copies. Failed validation then raises ``QualityGateError`` before anything
        else is written.
        """
        folder = f"{self.raw_folder}/{format_run_timestamp(run_time)}"
        if bad_keys is None and set(BAR_KEY) <= set(extract.columns):
            bad_keys = find_invalid_key_rows(extract)
        # Only the feature query plan is built here. If both fail, the quality gate error is raised.
        quality, _, staged = run_concurrently(
            self.spark,
            partial(self._check, extract, run_time, bad_keys, folder),
            partial(
                write_audit_copies, extract, self.raw_folder, run_time, self.json_arrays
            ),
            lambda: stage(cast_types(extract), run_time, self.conventional),
        )
        log.info(
            "%d rows of %d tickers passed the gate",
            quality.row_count,
            quality.ticker_count,
        )
        counts = self._publish_staged(staged, run_time)
        return RunReport(quality, *counts, *self._store_reports(run_time))

    def publish(self, bars: DataFrame, run_time: datetime) -> StagingCounts:
        """Add features to validated, typed bars, write a staging copy and load the warehouse."""
        return self._publish_staged(stage(bars, run_time, self.conventional), run_time)

    def _publish_staged(self, staged: DataFrame, run_time: datetime) -> StagingCounts:
        with ExitStack() as stack:
            run_concurrently(
                self.spark,
                partial(stack.enter_context, cached(staged)),
                self.warehouse.create_if_absent,
            )
            counts, _ = run_concurrently(
                self.spark,
                partial(write_staging_copy, staged, self.staging_folder, run_time),
                partial(self.warehouse.load, staged, run_time),
            )
        return counts

    def _check(
        self,
        extract: DataFrame,
        run_time: datetime,
        bad_keys: DataFrame | None,
        folder: str,
    ) -> Row:
        quality, stored_keys = run_concurrently(
            self.spark,
            quality_summary(extract, run_time, "raw", self.limits).first,
            lambda: None if bad_keys is None else store(bad_keys, f"{folder}/bad_keys"),
        )
        store(
            diagnose_extract(extract, quality, stored_keys, self.limits),
            f"{folder}/findings",
        )
        if not quality.passed:
            raise QualityGateError(quality, folder)
        return quality

    def _store_reports(self, run_time: datetime) -> list[DataFrame]:
        folder = f"{self.reports_folder}/{format_run_timestamp(run_time)}"
        return run_concurrently(
            self.spark,
            partial(store, self.warehouse.row_counts(), f"{folder}/row_counts"),
            partial(store, self.warehouse.top_sharpe(), f"{folder}/top_sharpe"),
            partial(store, self.warehouse.signal_board(), f"{folder}/signal_board"),
        )
