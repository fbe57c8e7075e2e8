"""Test that period tree range queries match a full scan while reading few nodes."""

import random
from datetime import date, timedelta
from math import log2

import numpy as np
import pytest

from candlemill.operators import trailing_stops
from candlemill.operators.period_tree import (
    covering_nodes,
    build_leaf_nodes,
    with_ancestors,
)
from candlemill.plans.holding_periods import HoldingPeriods
from tests.support import (
    LAST_DAY,
    inject_commit_failure,
    create_df,
    history,
    random_walk,
    count_scanned_rows,
    override_spark_conf,
)

REQUEST_SCHEMA = "ticker string, first_date date, last_date date"
BARS = [
    *history("LONG", random_walk(900, 1, step=0.05).round(0) + 1),
    *history("RARE", random_walk(900, 2))[::37],
    *history("FALL", [9, 3, 4, 2], date(1970, 1, 2)),
    *history("ONE", [5]),
]


def get_bars_in_range(ticker, start, end):
    start, end = start or date.min, end or date.max
    return [
        bar for bar in BARS if bar["ticker"] == ticker and start <= bar["date"] <= end
    ]


def reference_holding_metrics(*request):
    closes = [bar["close"] for bar in get_bars_in_range(*request)]
    if len(closes) < 2:
        return len(closes), None, None
    min_peak_ratio = (closes[1:] / np.maximum.accumulate(closes[1:])).min()
    return len(closes), 100 * (closes[-1] / closes[0] - 1), 100 * (min_peak_ratio - 1)


def reference_trailing_stop(request, stop_fraction):
    exit_date, closes = None, []
    for bar in get_bars_in_range(*request):
        closes.append(bar["close"])
        if closes[-1] / max(closes) <= 1 - stop_fraction:
            exit_date = bar["date"]
            break
    if not closes:
        return None, 0, None, None, None, None
    return_pct = 100 * (closes[-1] / closes[0] - 1)
    return exit_date, len(closes), closes[0], max(closes), closes[-1], return_pct


def generate_edge_case_requests():
    bounds = [None, date(1970, 1, 1), LAST_DAY, date.max]
    tickers = ["LONG", "FALL", "ONE", "NOWHERE", None]
    return [
        (ticker, start, end) for ticker in tickers for start in bounds for end in bounds
    ]


def generate_random_requests():
    rng = random.Random(1)
    for _ in range(1500):
        start = LAST_DAY - timedelta(rng.randrange(-5, 1300))
        days = int(2 ** rng.uniform(-1, 10.5))
        yield rng.choice(["LONG", "RARE"]), start, start + timedelta(days)


@pytest.fixture(scope="module")
def periods(spark, tmp_path_factory):
    periods = HoldingPeriods(spark, str(tmp_path_factory.mktemp("periods")))
    periods.build(create_df(spark, BARS))
    return periods


def test_range_queries_match_full_scan(spark, periods):
    requests = [*generate_random_requests(), *generate_edge_case_requests()]
    results = periods.answer(
        spark.createDataFrame(requests * 2, REQUEST_SCHEMA)
    ).collect()
    assert len(results) == len(set(requests))
    assert {row[:3]: row[3:] for row in results} == {
        request: reference_holding_metrics(*request) for request in requests
    }


def test_covering_node_count_is_logarithmic(spark):
    nodes_df = covering_nodes(
        spark.createDataFrame(generate_random_requests(), REQUEST_SCHEMA)
    )
    counts_df = nodes_df.groupBy("ticker", "first_date", "last_date").count()
    for _, start, end, node_count in counts_df.collect():
        assert node_count <= 2 * log2((end - start).days + 4)


def test_tree_size_is_linear_and_month_aligned_query_scans_few_rows(spark, periods):
    assert periods.nodes.read().count() < 3 * len(BARS)
    year_request_df = spark.createDataFrame(
        [("LONG", date(2024, 1, 1), date(2024, 12, 31))], REQUEST_SCHEMA
    )
    assert (
        count_scanned_rows(periods.answer(year_request_df), "periods") < len(BARS) / 3
    )


def test_query_prunes_day_level_partitions_to_years_with_partial_months(spark, periods):
    request = "LONG", date(2022, 3, 2), date(2025, 2, 27)
    result_df = periods.answer(spark.createDataFrame([request], REQUEST_SCHEMA))
    years = {path.partition("part=")[2][:4] for path in result_df.inputFiles()}
    assert (years, result_df.first()[3:]) == (
        {"0001", "2022", "2025"},
        reference_holding_metrics(*request),
    )


def test_update_is_idempotent_and_matches_rebuild_after_commit_failure(spark, tmp_path):
    sparse_bars = get_bars_in_range("RARE", None, None)
    removed_ticker_bars = get_bars_in_range("ONE", None, None)
    restated = [BARS[400] | {"close": 1e6}, BARS[401] | {"close": 0.5}]
    late_arrivals = [
        sparse_bars[3] | {"date": sparse_bars[3]["date"] + timedelta(1)},
        *history("NEW", [3, 2, 4]),
    ]
    february_bars = get_bars_in_range("LONG", date(2023, 2, 1), date(2023, 2, 28))
    tombstones = [
        bar | {"close": None}
        for bar in [
            sparse_bars[0],
            *removed_ticker_bars,
            *february_bars,
            *history("NEVER", [1]),
        ]
    ]
    changes = [*restated, *late_arrivals, *tombstones]
    merged = {(bar["ticker"], bar["date"]): bar for bar in [*BARS, *changes]}.values()

    periods = HoldingPeriods(spark, str(tmp_path))
    periods.build(create_df(spark, BARS), buckets=3)
    unaffected_partitions = [
        part for part in periods.nodes.partitions() if part.period.year in (1970, 2024)
    ]
    original_folders = periods.nodes.folders(unaffected_partitions)
    with inject_commit_failure("/_commits/"):
        periods.update(create_df(spark, changes))
    assert periods.nodes.version() == 1
    rebuilt = sorted(
        with_ancestors(build_leaf_nodes(create_df(spark, merged))).collect()
    )
    for _ in range(2):
        periods.update(create_df(spark, changes))
        assert sorted(periods.nodes.read().collect()) == rebuilt
    assert periods.nodes.folders(unaffected_partitions) == original_folders != []


@pytest.mark.parametrize(("fall", "broadcast_limit"), [(0.1, "10m"), (0.5, "-1")])
def test_trailing_stops_match_full_scan(spark, periods, fall, broadcast_limit):
    requests = [*generate_random_requests(), *generate_edge_case_requests()]
    with override_spark_conf(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        exits = periods.stop_exits(
            spark.createDataFrame(requests * 2, REQUEST_SCHEMA), fall
        ).collect()
    assert len(exits) == len(set(requests))
    assert 50 < sum(row.exit_date is not None for row in exits) < len(exits) - 50
    assert {row[:3]: row[3:] for row in exits} == {
        request: reference_trailing_stop(request, fall) for request in requests
    }


def test_trailing_stop_search_over_ten_years_uses_few_probes(
    spark, tmp_path, monkeypatch
):
    bars = history("UP", [*range(100, 2700), 5, 9000])
    periods = HoldingPeriods(spark, str(tmp_path))
    periods.build(create_df(spark, bars))
    probe_counts = []
    original_narrow = trailing_stops.narrow

    def narrow_spy(probes, nodes, fall):
        probe_counts.append(probes.count())
        return original_narrow(probes, nodes, fall)

    monkeypatch.setattr(trailing_stops, "narrow", narrow_spy)
    exits_df = periods.stop_exits(
        spark.createDataFrame([("UP", bars[0]["date"], None)], REQUEST_SCHEMA)
    )
    assert exits_df.first()[3:8] == (bars[-2]["date"], 2601, 100, 2699, 5)
    assert sum(probe_counts) < 70


@pytest.mark.parametrize("fall", [0, 1])
def test_rejects_out_of_range_stop_fraction(spark, periods, fall):
    with pytest.raises(ValueError, match="between 0 and 1"):
        periods.stop_exits(spark.createDataFrame([], REQUEST_SCHEMA), fall)
