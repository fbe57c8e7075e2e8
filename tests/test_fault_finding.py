"""Test fault hotspots, robust outlier scores and fuzzy matching against brute-force results."""

import random
from functools import cache
from itertools import product
from string import ascii_uppercase

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.operators.hotspots import find_delivery_hotspots
from candlemill.operators.indicators import add_returns
from candlemill.operators.robust_scores import add_robust_scores
from candlemill.operators.spelling import find_fuzzy_matches, suggest_matches
from candlemill.schemas import RAW_BARS
from tests.support import (
    column,
    make_delivery,
    create_df,
    history,
    get_physical_plan,
    random_walk,
    records,
)


def test_injected_source_and_date_hotspot_ranks_first_by_lift(spark):
    rng = random.Random(1)
    combinations = product(["north", "south", "east"], range(10, 20), range(40))
    rows = [
        make_delivery(
            n,
            source=source,
            date=f"2025-06-{day}",
            extract_id=rng.randrange(4),
            sector=rng.choice(["Tools", None]),
            volume=int((source, day) != ("south", 13) and rng.random() > 0.01),
        )
        for n, (source, day, _) in enumerate(combinations)
    ]
    hotspots = find_delivery_hotspots(create_df(spark, rows * 2, RAW_BARS)).collect()
    top_hotspot = max(hotspots, key=lambda row: (row.lift, row.fault_rows))
    assert top_hotspot[:-1] == (
        "volume_positive",
        4 + 1,
        "south",
        0,
        "2025-06-13",
        "*",
        40,
        40,
    )
    assert top_hotspot.lift == pytest.approx(
        len(rows) / sum(not row["volume"] for row in rows)
    )


@pytest.mark.parametrize(
    ("min_faults", "min_lift", "sources"),
    [(11, 1.1, ["*"]), (12, 1.1, []), (11, 1.1000001, []), (1, 0.9, ["*", "Unknown"])],
)
def test_thresholds_are_exact_and_redundant_dimensions_are_rolled_up(
    spark, min_faults, min_lift, sources
):
    rows = [make_delivery(n, source="*", volume=int(n >= 11)) for n in range(30)]
    rows += [
        make_delivery(~n, source=[None, "Unknown"][n % 2], volume=int(n >= 9))
        for n in range(30)
    ]
    hotspots_df = find_delivery_hotspots(
        create_df(spark, rows, RAW_BARS), min_faults, min_lift
    )
    segments = sorted(hotspots_df.select("source", "total_level").collect())
    assert segments == [(source, 4 + 2 + 1) for source in sources]


def test_flags_spike_masked_by_earlier_outlier(spark):
    volumes = [1000 + n % 5 for n in range(50)]
    volumes[35], volumes[38] = 90_000, 9_000
    scored_df = add_robust_scores(
        add_returns(create_df(spark, history("A", [5] * 50, volumes=volumes)))
    )
    flagged_df = scored_df.filter("is_anomaly = 1").orderBy("date")
    assert flagged_df.select(
        "volume", "is_any_anomaly", "is_hidden", "return_score"
    ).collect() == [
        (90_000, 1, 0, None),
        (9_000, 0, 1, None),
    ]
    assert get_physical_plan(scored_df).count("Exchange") == 1


@pytest.mark.parametrize("length", [7, 30])
def test_robust_scores_match_rolling_median_and_mad(spark, length):
    volumes = np.random.default_rng(1).integers(1, 9, 200)
    bars_df = add_returns(
        create_df(spark, history("A", random_walk(200, 1), volumes=volumes))
    )
    windows = sliding_window_view(volumes, length)
    median = np.median(windows, axis=1)
    mad = np.median(abs(windows - median[:, None]), axis=1)
    expected = (windows[:, -1] - median) / (1.4826 * np.where(mad, mad, np.nan))
    actual = np.array(
        column(add_robust_scores(bars_df, length), "volume_score", "date"), float
    )
    np.testing.assert_allclose(
        actual, [np.nan] * (length - 1) + list(expected.round(3))
    )


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (
        one[0].encode().upper() != other[0].encode().upper()
    )
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def test_suggestions_match_brute_force_comparison(spark):
    rng = random.Random(1)

    def generate_tickers(count):
        prefixes = rng.choices(
            ["", "", "", ascii_uppercase[:22], ascii_uppercase[1:22]], k=count
        )
        return {
            prefix + "".join(rng.choices("AaBC éÉ😀", k=rng.randint(0, 6)))
            for prefix in prefixes
        }

    input_tickers = generate_tickers(300)
    lookups = {"many": generate_tickers(80), "few": {"", "ABC"}, "none": set()}
    expected = []
    for name, lookup_tickers in lookups.items():
        for ticker in input_tickers - lookup_tickers - {""}:
            min_distance = min(
                [2, *(edit_distance(ticker, entry) for entry in lookup_tickers)]
            )
            nearest = [
                entry
                for entry in lookup_tickers
                if edit_distance(ticker, entry) == min_distance
            ]
            expected += [
                (name, ticker, entry, min_distance, len(nearest)) for entry in nearest
            ]
    assert {row[3] for row in expected} == {0, 1, 2}

    def create_ticker_df(tickers):
        return create_df(spark, [{"ticker": ticker} for ticker in tickers])

    lookup_dfs = {
        name: create_ticker_df(lookup_tickers)
        for name, lookup_tickers in lookups.items()
    }
    suggestions_df = suggest_matches(
        [
            create_ticker_df(input_tickers),
            create_ticker_df([None, "Z" * 100_000, *input_tickers]),
        ],
        lookup_dfs,
    )
    assert sorted(tuple(row.values()) for row in records(suggestions_df)) == sorted(
        expected
    )


def test_fuzzy_matching_uses_equi_join(spark):
    df = spark.createDataFrame([("lookup", "ABC")], "lookup string, ticker string")
    plan = get_physical_plan(find_fuzzy_matches(df, df, 2))
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "variant" in plan
