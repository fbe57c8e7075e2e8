"""Raw layer jobs: ingest feed files, validate records and publish the valid ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from candlemill.execution import cached, run_concurrently
from candlemill.functions.dates import DEFAULT_LOOKBACK_DAYS, Lookback, parse_date
from candlemill.functions.numeric import nan_to_null
from candlemill.operators.deliveries import (
    get_valid_deliveries,
    get_invalid_deliveries,
    deduplicate_deliveries,
)
from candlemill.operators.extract import filter_by_lookback
from candlemill.operators.features import cast_types
from candlemill.operators.quality import gate_extracts, filter_deliveries_by_verdict
from candlemill.operators.repairs import repair_deliveries
from candlemill.plans.daily_job import DEFAULT_DATABASE, DailyJob
from candlemill.plans.warehouse import Warehouse
from candlemill.schemas import PRICE_COLUMNS, REQUIRED_COLUMNS
from candlemill.sources.feed_files import (
    filter_accepted_records,
    parse_csv_files,
    parse_json_files,
    rejected_files,
)
from candlemill.sources.tables import store

_PARSERS = {"csv": parse_csv_files, "json": parse_json_files}


class ValidationSplit(NamedTuple):
    """The accepted and rejected rows written by a validation job."""

    accepted: DataFrame
    rejected: DataFrame


def load_feed_files(
    files: DataFrame, root: str, formats: Sequence[str] = tuple(_PARSERS)
) -> ValidationSplit:
    """Write and return the typed ``feed_records`` from valid files and the ``rejected_files``."""
    parsed = reduce(DataFrame.unionByName, (_PARSERS[name](files) for name in formats))
    with cached(parsed):
        rejected = store(rejected_files(files, parsed), f"{root}/rejected_files")
        return ValidationSplit(
            store(filter_accepted_records(parsed, rejected), f"{root}/feed_records"),
            rejected,
        )


def quarantine_deliveries(deliveries: DataFrame, root: str) -> ValidationSplit:
    """Write and return deduplicated deliveries, split into ``sound_bars`` and ``quarantine``."""
    valid, quarantined = run_concurrently(
        deliveries.sparkSession,
        partial(
            store, get_valid_deliveries(deliveries).distinct(), f"{root}/sound_bars"
        ),
        partial(
            store, get_invalid_deliveries(deliveries).distinct(), f"{root}/quarantine"
        ),
    )
    return ValidationSplit(valid, quarantined)


def repair_raw_layer(deliveries: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Repair deliveries, write each to ``clean`` or ``quarantine``, and return ``repair_log``."""
    log_columns = [
        "bar_id",
        "extract_id",
        *REQUIRED_COLUMNS,
        "repairs",
        "released",
        "original",
    ]
    log_exprs = {"date": parse_date("date"), "released": col("is_sound")}
    log_exprs |= {name: nan_to_null(name) for name in PRICE_COLUMNS}
    with cached(repair_deliveries(deliveries, history)) as repaired:
        rows = repaired.select(*deliveries.columns)
        changes = (
            repaired.filter(size("repairs") > 0)
            .withColumns(log_exprs)
            .select(*log_columns)
        )
        return run_concurrently(
            deliveries.sparkSession,
            partial(store, changes, f"{root}/repair_log"),
            partial(store, get_valid_deliveries(rows), f"{root}/clean"),
            partial(store, get_invalid_deliveries(rows), f"{root}/quarantine"),
        )[0]


def validate_and_route_extracts(
    runs: DataFrame, deliveries: DataFrame, root: str
) -> DataFrame:
    """Route each extract's rows to ``accepted`` or ``rejected``; return the validation results."""
    results = store(gate_extracts(runs, deliveries), f"{root}/verdicts")
    run_concurrently(
        deliveries.sparkSession,
        partial(
            store,
            filter_deliveries_by_verdict(deliveries, results, passed=True),
            f"{root}/accepted",
        ),
        partial(
            store,
            filter_deliveries_by_verdict(deliveries, results, passed=False),
            f"{root}/rejected",
        ),
    )
    return results


def publish_raw_layer(
    runs: DataFrame,
    deliveries: DataFrame,
    companies: DataFrame,
    root: str,
    run_time: datetime,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    database: str = DEFAULT_DATABASE,
) -> Warehouse:
    """Rebuild the warehouse from extracts that pass validation, storing all validation results.

    Extracts overlap because each fetches its full lookback, so bars are deduplicated by keeping
    the latest delivery.
    """
    results = store(gate_extracts(runs, deliveries), f"{root}/verdicts")
    accepted = cast_types(
        filter_deliveries_by_verdict(deliveries, results, passed=True)
    )
    recent = filter_by_lookback(accepted, Lookback.before(run_time, lookback_days))
    job = DailyJob(deliveries.sparkSession, root, companies, database=database)
    job.publish(deduplicate_deliveries(recent).drop("bar_id", "extract_id"), run_time)
    return job.warehouse
