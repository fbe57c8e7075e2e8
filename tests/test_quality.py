from math import nan

import pytest

from candlemill.operators.quality import (
    QualityGateError,
    explode_check_results,
    enforce_quality,
    quality_summary,
)
from tests.support import NOON, at, create_df, history, records

VALID_BARS = history("AAA", range(100, 120)) + history("BBB", range(50, 80))
FIRST = VALID_BARS[0]
SECOND = VALID_BARS[1]
REST = VALID_BARS[2:]


def get_failed_checks(bars, checked_at=NOON):
    results = records(explode_check_results(quality_summary(bars, checked_at)))
    assert len(results) == 7
    return {
        row["check_name"]: row["violations"] for row in results if not row["passed"]
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (VALID_BARS, {}),
        ([FIRST | {"open": None, "close": nan}, SECOND, *REST], {"null_values": 2}),
        ([FIRST | {"high": 99.0, "low": 101.0}, SECOND, *REST], {"price_integrity": 1}),
        (
            [FIRST | {"volume": 0}, SECOND | {"volume": -5}, *REST],
            {"volume_positive": 2},
        ),
        ([SECOND, *REST], {"minimum_row_count": 1}),
        ([FIRST, FIRST, *VALID_BARS], {"no_duplicates": 2}),
        ([FIRST | {"low": -1.0}, FIRST | {"ticker": None}, SECOND, *REST], {}),
        ([], {"data_freshness": 1}),
    ],
)
def test_each_violation_fails_only_its_own_check(spark, rows, expected):
    assert get_failed_checks(create_df(spark, rows)) == expected


def test_freshness_check_fails_seven_days_after_midnight_of_latest_date(spark):
    assert (
        get_failed_checks(create_df(spark, VALID_BARS), at(days=6, minutes=-720)) == {}
    )
    assert get_failed_checks(
        create_df(spark, VALID_BARS), at(days=6, minutes=-719)
    ) == {"data_freshness": 1}


def test_checks_on_missing_column_fail_with_null_violation_count(spark):
    bars = create_df(spark, VALID_BARS).withColumnRenamed("volume", "Volume")
    assert get_failed_checks(bars) == dict(
        schema_completeness=1, null_values=None, volume_positive=None
    )


def test_quality_gate_error_lists_all_failed_checks(spark):
    with pytest.raises(
        QualityGateError, match="landing.*volume_positive, no_duplicates"
    ) as exc_info:
        enforce_quality(
            create_df(spark, [FIRST | {"volume": 0}, *VALID_BARS]), NOON, "landing"
        )
    assert (exc_info.value.report.passed_checks, exc_info.value.report.row_count) == (
        5,
        51,
    )
