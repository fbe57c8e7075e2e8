"""The seven data quality checks an extract must pass before it is loaded into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    unix_date,
    when,
)

from candlemill.functions.bars import has_invalid_prices, has_invalid_volume, is_missing
from candlemill.functions.columns import matching_condition_names
from candlemill.functions.dates import timestamp_literal, utc_midnight
from candlemill.functions.numeric import flag
from candlemill.operators.features import parse_bar_date
from candlemill.operators.joins import join_lookup
from candlemill.schemas import (
    BAR_KEY,
    BARS,
    DOUBLE,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the minimum rows per ticker and the maximum age of the latest bar."""

    min_rows: int = 20
    max_age: timedelta = timedelta(days=7)

    def is_fresh(self, latest_date: Column, checked_at: Column) -> Column:
        """Return whether the date, at midnight UTC, is at most ``max_age`` old. False if null."""
        return coalesce(
            utc_midnight(latest_date) >= checked_at - self.max_age, lit(False)
        )


DEFAULT_LIMITS = QualityLimits()

_RUN_COUNTS = [
    "row_count",
    "null_cells",
    "price_violations",
    "volume_violations",
    "short_tickers",
    "duplicate_rows",
]


class QualityGateError(RuntimeError):
    """An extract failed the quality gate. ``report`` holds its :func:`quality_summary` row."""

    def __init__(self, report: Row, findings_folder: str | None = None) -> None:
        self.report = report
        self.failed_checks = [
            check.check_name for check in report.checks if not check.passed
        ]
        lines = [f"The {report.stage} stage failed {', '.join(self.failed_checks)}."]
        for name, passed, _, message in report.checks:
            lines.append(f"  {'pass' if passed else 'FAIL'} {name}: {message}")
        if findings_folder:
            lines.append(
                f"Every short ticker and bad key is recorded under {findings_folder}."
            )
        super().__init__("\n".join(lines))


class _Check(NamedTuple):
    needs: Sequence[str]
    violations: Column
    message: Column


def _aggregate_per_ticker(
    bars: DataFrame, group_cols: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``counts``, rows, distinct raw and valid dates, and the latest date per ticker.

    Dates are packed into 64-bit bitmaps before the shuffle. This gives exact distinct counts and
    reduces a ticker's lookback to two or three rows. Each unparseable date string forms its own
    group.
    """
    counts = {"row_count": F.count("*"), **counts}
    word_index = shiftright(unix_date("day"), 6)
    invalid_date = when(col("day").isNull(), col("date"))
    bit_mask = expr("shiftleft(1L, coalesce(unix_date(day) & 63, 0))")
    return (
        bars.withColumn("day", parse_bar_date(bars))
        .groupBy(*group_cols, "ticker", word_index.alias("word"), invalid_date)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            bit_count(bit_or(bit_mask)).alias("dates"),
            F.max("day").alias("latest_date"),
        )
        .groupBy(*group_cols, "ticker")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.sum("dates").alias("date_count"),
            F.sum(col("dates") * flag(col("word").isNotNull())).alias("day_count"),
            F.max("latest_date").alias("latest_date"),
        )
    )


def count_violations(
    bars: DataFrame,
    group_cols: Sequence[str] = (),
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the metrics for all checks in a single scan, grouped by ``group_cols``.

    Each step partially aggregates before the shuffle, so a hot key or extract causes no skew.
    """
    violation_counts = {
        **{f"null_{name}": count_if(is_missing(name)) for name in MEASURE_COLUMNS},
        "price_violations": count_if(has_invalid_prices()),
        "volume_violations": count_if(has_invalid_volume()),
    }
    duplicate_count = col("row_count") - col("date_count")
    per_ticker = _aggregate_per_ticker(bars, group_cols, violation_counts).withColumn(
        "duplicate_rows", duplicate_count
    )
    sum_cols = ("row_count", "duplicate_rows", *violation_counts)
    short_ticker = when(col("row_count") < limits.min_rows, col("ticker"))
    per_group = per_ticker.groupBy(*group_cols).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_cols),
        F.count("ticker").alias("ticker_count"),
        F.count(short_ticker).alias("short_tickers"),
        F.max("latest_date").alias("latest_date"),
    )
    return per_group.withColumn(
        "null_cells", sum(col(f"null_{name}") for name in MEASURE_COLUMNS)
    )


def _build_checks(
    missing_cols: Sequence[str], checked_at: Column, limits: QualityLimits
) -> dict[str, _Check]:
    """Build the checks in report order, as expressions over :func:`count_violations` output."""

    def build_count_check(
        required_cols: Sequence[str], column: str, description: str
    ) -> _Check:
        return _Check(
            required_cols, col(column), format_string(f"%d {description}", column)
        )

    is_fresh = limits.is_fresh(col("latest_date"), checked_at)
    per_column_format = ", ".join(f"{name} %d" for name in MEASURE_COLUMNS)
    return {
        "schema_completeness": _Check(
            (),
            lit(len(missing_cols)),
            lit(f"absent columns: {', '.join(missing_cols) or 'none'}"),
        ),
        "null_values": _Check(
            MEASURE_COLUMNS,
            col("null_cells"),
            format_string(
                f"%d empty cells ({per_column_format})",
                "null_cells",
                *(f"null_{n}" for n in MEASURE_COLUMNS),
            ),
        ),
        "price_integrity": build_count_check(
            PRICE_COLUMNS, "price_violations", "bars with impossible prices"
        ),
        "volume_positive": build_count_check(
            ["volume"], "volume_violations", "bars with no positive volume"
        ),
        "minimum_row_count": build_count_check(
            ["ticker"], "short_tickers", f"tickers with under {limits.min_rows} rows"
        ),
        "data_freshness": _Check(
            ["date"],
            flag(~is_fresh),
            format_string(
                "newest bar: %s (%s)",
                coalesce(col("latest_date").cast("string"), lit("none")),
                when(is_fresh, "fresh").otherwise("stale"),
            ),
        ),
        "no_duplicates": build_count_check(
            BAR_KEY, "duplicate_rows", "surplus rows for a ticker and date"
        ),
    }


def quality_summary(
    bars: DataFrame,
    checked_at: datetime,
    stage: str = "raw",
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one row with the overall status, the extract size and an array of the seven results.

    A check whose required column is missing fails with null ``violations``. Non-numeric strings in
    price or volume columns count as nulls.
    """
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in bars.columns]

    def coerce_column(name: str) -> Column:
        value = (
            lit(None).cast(BARS[name].dataType) if name in missing_cols else col(name)
        )
        return (value.try_cast(DOUBLE) if name in MEASURE_COLUMNS else value).alias(
            name
        )

    def build_result(name: str, check: _Check) -> Column:
        missing_inputs = ", ".join(
            column for column in check.needs if column in missing_cols
        )
        if missing_inputs:
            check = _Check((), lit(None), lit(f"cannot run without: {missing_inputs}"))
        violations = check.violations.cast("long")
        return struct(
            lit(name).alias("check_name"),
            violations.eqNullSafe(0).alias("passed"),
            violations.alias("violations"),
            check.message.alias("message"),
        )

    checks = _build_checks(missing_cols, timestamp_literal(checked_at), limits)
    metrics = count_violations(
        bars.select(*map(coerce_column, REQUIRED_COLUMNS)), limits=limits
    )
    results = metrics.withColumn(
        "checks", array(*(build_result(*check) for check in checks.items()))
    )
    passed_count = size(array_remove("checks.passed", False)).cast("long")
    return results.select(
        lit(stage).alias("stage"),
        timestamp_literal(checked_at).alias("checked_at"),
        (passed_count == len(checks)).alias("passed"),
        lit(len(checks)).cast("long").alias("total_checks"),
        passed_count.alias("passed_checks"),
        (len(checks) - passed_count).alias("failed_checks"),
        "row_count",
        "ticker_count",
        "checks",
    )


def explode_check_results(summary: DataFrame) -> DataFrame:
    """Explode a quality summary into one row per check, numbered from 1, with the overall status."""
    return summary.select("*", posexplode("checks").alias("position", "check")).select(
        (col("position") + 1).alias("check_no"),
        "check.*",
        "stage",
        "passed_checks",
        "failed_checks",
        col("passed").alias("report_passed"),
    )


def enforce_quality(
    bars: DataFrame,
    checked_at: datetime,
    stage: str = "raw",
    limits: QualityLimits = DEFAULT_LIMITS,
) -> Row:
    """Run all checks and return the summary, or raise :class:`QualityGateError` if any fails."""
    report = quality_summary(bars, checked_at, stage, limits).first()
    if not report.passed:
        raise QualityGateError(report)
    return report


def count_run_violations(
    runs: DataFrame, deliveries: DataFrame, limits: QualityLimits
) -> DataFrame:
    """Join each run to :func:`count_violations` of its deliveries. Counts are 0 if it has none."""
    metrics = count_violations(deliveries, ["extract_id"], limits)
    return runs.join(metrics, "extract_id", "left").fillna(0, _RUN_COUNTS)


def violations_by_check(checked_at: Column, limits: QualityLimits) -> dict[str, Column]:
    """Map check names to violation counts, as expressions over :func:`count_run_violations`."""
    return {
        name: check.violations
        for name, check in _build_checks((), checked_at, limits).items()
    }


def gate_extracts(
    runs: DataFrame, deliveries: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate the quality gate for each extract independently, as of its start time.

    An empty extract fails the freshness check.
    """
    started_at = col("started_at")
    violations = violations_by_check(started_at, limits)
    failed_checks = matching_condition_names(
        {name: count > 0 for name, count in violations.items()}
    )
    return count_run_violations(runs, deliveries, limits).select(
        "extract_id",
        *_RUN_COUNTS,
        "latest_date",
        limits.is_fresh(col("latest_date"), started_at).alias("is_fresh"),
        (size(failed_checks) == 0).alias("passed"),
        failed_checks.alias("failed_checks"),
    )


def filter_deliveries_by_verdict(
    deliveries: DataFrame, verdicts: DataFrame, passed: bool
) -> DataFrame:
    """Return all rows of the extracts whose quality gate result equals ``passed``."""
    extract_ids = verdicts.filter(col("passed") == passed).select("extract_id")
    return join_lookup(deliveries, extract_ids, ["extract_id"], "bar_id").select(
        *deliveries.columns
    )


def find_unhealthy_tickers(
    bars: DataFrame, checked_at: datetime, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the tickers with too few rows or stale data.

    The quality gate only counts the former and does not check freshness per ticker.
    """
    per_ticker = _aggregate_per_ticker(bars.dropna(subset="ticker"), (), {}).drop(
        "date_count"
    )
    flagged = per_ticker.withColumns(
        {
            "is_short": col("row_count") < limits.min_rows,
            "is_stale": ~limits.is_fresh(
                col("latest_date"), timestamp_literal(checked_at)
            ),
        }
    )
    return flagged.filter(col("is_short") | col("is_stale"))
