"""Audit trail for all extract runs, including failed ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import run_concurrently
from candlemill.operators.diagnostics import (
    FINDINGS,
    find_invalid_key_rows,
    diagnose_runs,
)
from candlemill.operators.joins import join_lookup
from candlemill.operators.quality import DEFAULT_LIMITS, QualityLimits
from candlemill.schemas import LONG, RAW_BARS, STRING, schema
from candlemill.sources.tables import create_id_bucketed_table


class RunRecords:
    """Stores each run's ``audit`` rows, ``findings`` and ``bad_keys`` under ``root``.

    Failed quality checks are recorded rather than raised, so a failed run does not prevent other
    runs from being recorded.
    """

    def __init__(
        self, spark: SparkSession, root: str, limits: QualityLimits = DEFAULT_LIMITS
    ) -> None:
        make_table = partial(create_id_bucketed_table, spark, id_column="extract_id")
        self.spark, self.limits = spark, limits
        self.audit = make_table(f"{root}/audit", RAW_BARS)
        self.bad_keys = make_table(f"{root}/bad_keys", schema(*RAW_BARS, reason=STRING))
        self.findings = make_table(
            f"{root}/findings", schema(*schema(extract_id=LONG), *FINDINGS)
        )

    def record(self, runs: DataFrame, deliveries: DataFrame) -> None:
        """Upsert the records for ``runs`` from their deliveries, leaving other runs unchanged."""
        rows = join_lookup(
            deliveries, runs.select("extract_id"), ["extract_id"], "bar_id"
        )
        updates_by_table = {
            self.audit: rows,
            self.bad_keys: find_invalid_key_rows(rows),
            self.findings: diagnose_runs(runs, rows, self.limits),
        }
        writes = (
            partial(table.upsert, updates, ["extract_id"], replaced=runs)
            for table, updates in updates_by_table.items()
        )
        run_concurrently(self.spark, *writes)
