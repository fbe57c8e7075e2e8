from datetime import date, datetime, timedelta, timezone
from math import copysign, inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from candlemill.functions.dates import (
    Lookback,
    parse_date,
    format_run_timestamp,
    weekdays_between,
)
from candlemill.functions.numeric import (
    clip,
    is_finite,
    round_half_even,
    truncate_to_long,
)
from candlemill.functions.signals import band_label, rsi_label
from candlemill.schemas import DATE, DOUBLE, INT, STRING, schema
from tests.support import column, create_df


def apply(spark, column_fn, values, value_type=DOUBLE):
    rows = [{"n": n, "x": value} for n, value in enumerate(values)]
    input_df = create_df(spark, rows, schema(n=INT, x=value_type))
    return column(input_df.withColumn("y", column_fn(col("x"))), "y", "n")


def test_rounding_is_half_to_even_without_negative_zero(spark):
    results = apply(
        spark, lambda x: round_half_even(x, 2), [0.125, 0.375, None, -0.001]
    )
    assert results == [0.12, 0.38, None, 0.0]
    assert copysign(1, results[-1]) == 1


def test_clip_and_is_finite_handle_nulls(spark):
    assert apply(spark, lambda x: clip(x, 0.0, 1.0), [None, -2, 0.5, 3]) == [
        None,
        0,
        0.5,
        1,
    ]
    assert apply(spark, is_finite, [None, nan, inf, -inf, -1.0]) == [False] * 4 + [True]


def test_truncate_to_long_rounds_toward_zero_with_64_bit_precision(spark):
    texts = ["12.9", "-12.9", "1e3", str(2**63 - 1), str(2**63), "many"]
    assert apply(spark, truncate_to_long, texts, STRING) == [
        12,
        -12,
        1000,
        2**63 - 1,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_yyyy_mm_dd(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-6-03",
        "2025-06-03 ",
        "2025-06-03\n",
        "20250603",
    ]
    invalid_dates += ["0000-01-01", ""]
    parsed = apply(spark, parse_date, ["2024-02-29", None, *invalid_dates], STRING)
    assert parsed == [date(2024, 2, 29), None, *[None] * len(invalid_dates)]


def test_weekdays_between_matches_numpy_busday_count(spark):
    end = date(1970, 1, 4)
    starts = [end - timedelta(days) for days in range(30)]
    counts = apply(spark, lambda x: weekdays_between(x, lit(end)), starts, DATE)
    assert counts == np.busday_count(starts, end).tolist()


@pytest.mark.parametrize(
    "run_date", [date(2025, 6, 13), date(2025, 6, 15), date(2025, 6, 16)]
)
def test_lookback_covers_weekdays_strictly_before_run_date(spark, run_date):
    days = [run_date - timedelta(offset) for offset in range(-3, 20)]
    covered = apply(spark, Lookback(run_date, 7).covers, days, DATE)
    expected = [day for day in days if day < run_date and day.weekday() < 5][:7]
    assert [day for day, is_covered in zip(days, covered) if is_covered] == expected


def test_lookback_covers_all_history_when_large_and_nothing_when_negative(spark):
    run_date = date(2025, 6, 13)
    days = [date(1900, 1, 1), date(2025, 6, 12)]
    assert apply(spark, Lookback(run_date, 2**31 - 1).covers, days, DATE) == [
        True,
        True,
    ]
    assert apply(spark, Lookback(run_date, -4).covers, days, DATE) == [False, False]


def test_run_timestamp_is_formatted_in_utc():
    utc_plus_2 = timezone(timedelta(hours=2))
    assert (
        format_run_timestamp(datetime(2025, 7, 1, 14, tzinfo=utc_plus_2))
        == "20250701_120000"
    )
    assert format_run_timestamp(datetime(2025, 7, 1, 12)) == "20250701_120000"


def test_rsi_label_upper_bounds_are_inclusive(spark):
    expected = {
        None: None,
        0: None,
        0.01: "oversold",
        30: "oversold",
        30.01: "weak",
        45: "weak",
        55: "neutral",
        70: "strong",
        70.01: "overbought",
        100: "overbought",
    }
    assert apply(spark, rsi_label, expected) == list(expected.values())
    assert apply(spark, lambda x: rsi_label(x, conventional=True), [0]) == ["oversold"]


def test_close_at_lower_band_is_neutral_unless_conventional(spark):
    labels = apply(spark, band_label, [None, 0, 0.2, 0.8, 0.0001, 0.1999, 0.8001, 1])
    assert labels == ["neutral"] * 4 + ["oversold"] * 2 + ["overbought"] * 2
    assert apply(spark, lambda x: band_label(x, conventional=True), [0]) == ["oversold"]
