"""Data quality findings for a run's extract, each with a ``kind``, ``subject`` and ``amount``.

``amount`` is the violation count for a ``check`` and the row count for a ``short_ticker`` or
``bad_key``. Rows with a bad key cannot be loaded into any table and are reported as
``null_ticker``, or otherwise as ``bad_date``. Bad keys do not fail the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from candlemill.operators.features import parse_bar_date
from candlemill.operators.joins import join_aggregate
from candlemill.operators.quality import (
    DEFAULT_LIMITS,
    QualityLimits,
    violations_by_check,
    count_run_violations,
)
from candlemill.schemas import BOOLEAN, LONG, STRING, schema

FINDINGS = schema(kind=STRING, subject=STRING, amount=LONG, run_passed=BOOLEAN)


def find_invalid_key_rows(bars: DataFrame) -> DataFrame:
    """Return the rows with a null ticker or an invalid date, unchanged, with a ``reason``."""
    has_null_ticker = col("ticker").isNull()
    has_invalid_date = parse_bar_date(bars).isNull()
    reason = when(has_null_ticker, "null_ticker").otherwise("bad_date")
    return bars.filter(has_null_ticker | has_invalid_date).withColumn("reason", reason)


def diagnose_extract(
    extract: DataFrame,
    report: Row,
    invalid_key_rows: DataFrame | None,
    limits: QualityLimits,
) -> DataFrame:
    """Build the findings for one run, given its ``quality_summary`` row."""
    checks = [("check", check.check_name, check.violations) for check in report.checks]
    check_array = array(
        *(struct(*map(lit, check)).cast(FINDINGS[:3]) for check in checks)
    )
    findings = extract.sparkSession.range(1, numPartitions=1).select(
        inline(check_array)
    )
    if "ticker" in extract.columns:
        findings = findings.unionByName(
            _find_short_history_tickers(extract, (), limits)
        )
    if invalid_key_rows is not None:
        findings = findings.unionByName(
            _count_findings(invalid_key_rows, (), "bad_key", "reason")
        )
    return findings.withColumn("run_passed", lit(report.passed))


def diagnose_runs(
    runs: DataFrame, deliveries: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Build the findings for every run by ``extract_id``, evaluated as of the run's start time."""
    keys = ["extract_id"]
    violations = violations_by_check(col("started_at"), limits)
    run_results = count_run_violations(runs, deliveries, limits).select(
        *keys,
        (greatest(*violations.values()) == 0).alias("run_passed"),
        *(count.cast("long").alias(name) for name, count in violations.items()),
    )
    checks = run_results.unpivot(
        [*keys, "run_passed"], list(violations), "subject", "amount"
    )
    details = _find_short_history_tickers(deliveries, keys, limits).unionByName(
        _count_findings(find_invalid_key_rows(deliveries), keys, "bad_key", "reason")
    )
    with_status = join_aggregate(
        details, run_results.select(*keys, "run_passed"), keys, "subject"
    )
    findings = with_status.unionByName(checks.withColumn("kind", lit("check")))
    return findings.select(*keys, *FINDINGS.names)


def _count_findings(
    df: DataFrame, keys: Sequence[str], kind: str, subject: str
) -> DataFrame:
    finding_keys = [
        lit(kind).alias("kind"),
        col(subject).cast("string").alias("subject"),
    ]
    return df.groupBy(*keys, *finding_keys).agg(F.count("*").alias("amount"))


def _find_short_history_tickers(
    bars: DataFrame, keys: Sequence[str], limits: QualityLimits
) -> DataFrame:
    per_ticker = _count_findings(
        bars.dropna(subset="ticker"), keys, "short_ticker", "ticker"
    )
    return per_ticker.filter(col("amount") < limits.min_rows)
