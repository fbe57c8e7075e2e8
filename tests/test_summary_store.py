"""Incremental summaries match a full recompute and read only the bars near each change."""

from datetime import timedelta
from fractions import Fraction
from math import inf

import pytest
from pyspark.sql.functions import col

from candlemill.functions.dates import Lookback
from candlemill.operators import summary_deltas
from candlemill.operators.exact_sums import as_terms, net
from candlemill.operators.features import add_features
from candlemill.operators.summaries import summarize_returns, summarize_sectors
from candlemill.plans.summary_store import SummaryStore
from candlemill.schemas import RAW_BARS
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    inject_commit_failure,
    create_df,
    history,
    random_walk,
    records,
)


def delivered(spark, bars, minutes=1):
    overrides = {"low": 0.0, "high": 1e30, "ingested_at": at(minutes)}
    rows = [
        bar | overrides | {"bar_id": n, "date": str(bar["date"])}
        for n, bar in enumerate(bars)
    ]
    return create_df(spark, rows, RAW_BARS)


def assert_matches_full_recompute(store):
    features_df = add_features(store.history.bars.read())
    for table, expected_df in (
        (
            store.returns,
            summarize_returns(features_df).withColumnRenamed("ticker", "name"),
        ),
        (
            store.sectors,
            summarize_sectors(features_df).withColumnRenamed("sector", "name"),
        ),
    ):
        common_columns = [
            name for name in table.schema.names if name in expected_df.columns
        ]
        assert_same_rows(
            table.read().select(*common_columns), expected_df.select(*common_columns)
        )


@pytest.fixture
def read(monkeypatch):
    """Record the number of stored bars used to compute each ticker's latest deltas."""
    counts = {}
    change_terms = summary_deltas.change_terms

    def change_terms_spy(neighbours, changes):
        counts.update(neighbours.groupBy("ticker").count().collect())
        return change_terms(neighbours, changes)

    monkeypatch.setattr(summary_deltas, "change_terms", change_terms_spy)
    return counts


def test_sums_are_exact_across_full_double_range(spark):
    finite_values = [0.1, -3e-9, 5e-324, 255.99999999999997, 256.0, 1.7e308, 0.0]
    rows = [
        *((value, 1) for value in [*finite_values, 1e300, inf, None]),
        (1e300, -1),
        (inf, -1),
    ]
    terms = net(
        as_terms(spark.createDataFrame(rows, "value double, sign int"))
    ).collect()
    total = sum(int(units) * Fraction(2) ** scale for scale, units in terms)
    assert total == sum(map(Fraction, finite_values))


def test_merging_late_new_and_restated_bars_reads_only_neighbouring_bars(
    spark, tmp_path, read
):
    dense = history("LONG", random_walk(1500, 1))
    sparse = history("RARE", random_walk(900, 2))[::15]
    singleton = history("LONE", [5], sector="Mining")
    unchanged = history("QUIET", random_walk(1500, 3))
    late = [dense.pop(700), dense.pop(0), dense.pop(), sparse.pop(30)]
    restated = [
        dense[300] | {"close": 7.0, "sector": None},
        singleton[0] | {"sector": "Tools"},
    ]
    new = history("NEW", [1.1] * 3, sector="Food") + history("TWICE", [1, 2, 4, 8])
    store = SummaryStore(spark, str(tmp_path))
    store.load(create_df(spark, [*dense, *sparse, *singleton, *unchanged]), buckets=4)
    store.merge(delivered(spark, [*late, *restated, *new]))
    assert_matches_full_recompute(store)
    assert set(collect_by_key(store.sectors.read(), "name")) == {"Tools", "Food"}
    assert "QUIET" not in read and read["LONG"] < 280 and 40 <= read["RARE"] < 46

    tables = store.returns, store.sectors, store.history.bars
    versions = [table.version() for table in tables]
    store.merge(delivered(spark, [*late, *restated, *new]))
    assert [table.version() for table in tables] == versions


def test_correcting_outliers_restores_sums_when_both_merges_are_interrupted(
    spark, tmp_path
):
    bars = history("AAA", random_walk(80, 1)) + history("FLAT", [0.1] * 80)
    store = SummaryStore(spark, str(tmp_path))
    store.load(create_df(spark, bars))

    def collect_sums():
        summary_dfs = store.returns.read(), store.sectors.read()
        return [records(df.select("name", "sums"), "name") for df in summary_dfs]

    original_sums = collect_sums()
    original_bars = [bars[40], bars[120]]
    outliers = [
        bar | {"close": 1e25, "volume": 2**62, "sector": "Typo"}
        for bar in original_bars
    ]
    with inject_commit_failure("/sectors/"):
        store.merge(delivered(spark, outliers))
    assert collect_sums()[0] != original_sums[0]
    with inject_commit_failure("/bars/"):
        SummaryStore(spark, str(tmp_path)).merge(
            delivered(spark, original_bars, minutes=2)
        )
    SummaryStore(spark, str(tmp_path)).finish()
    assert collect_sums() == original_sums
    assert store.history.bars.read().filter(col("close") > 1e9).isEmpty()


def test_deletes_recompute_across_gaps_and_remove_empty_tickers_and_sectors(
    spark, tmp_path
):
    dense = history("LONG", random_walk(300, 1))
    sparse = history("RARE", random_walk(600, 2))[::10]
    delisted = history("GONE", random_walk(30, 3), sector="Mining")
    deleted = [
        dense[0],
        *dense[100:170],
        dense[190],
        dense[-1],
        *sparse[5:50:2],
        *delisted,
    ]
    unknown = history("NEVER", [1])
    restated = dense[250] | {"close": 7.0, "ingested_at": at(-5)}
    store = SummaryStore(spark, str(tmp_path))
    store.load(create_df(spark, [*dense, *sparse, *delisted]))
    revision = create_df(spark, [restated]), create_df(
        spark, [*deleted, *delisted, *unknown, restated, {}]
    )
    with inject_commit_failure("/returns/"):
        store.revise(*revision)
    store.revise(*revision)
    remaining = [bar for bar in [*dense, *sparse] if bar not in [*deleted, dense[250]]]
    assert_same_rows(
        store.history.bars.read().drop("action"),
        create_df(spark, [*remaining, restated]),
    )
    assert_matches_full_recompute(store)
    assert set(collect_by_key(store.read(), "name")) == {"LONG", "RARE", "Tools"}


def test_rolling_a_long_lookback_reads_only_window_boundaries(spark, tmp_path, read):
    bars = history("LONG", random_walk(1005, 1))
    delisted = history("OLD", [1, 2, 3], last=bars[3]["date"], sector="Mining")
    store = SummaryStore(spark, str(tmp_path))
    store.load(create_df(spark, [*bars[:1000], *delisted]))
    store.roll(
        create_df(spark, bars[1000:]), Lookback(bars[-1]["date"] + timedelta(1), 1000)
    )
    assert_same_rows(
        store.history.bars.read().drop("action"), create_df(spark, bars[5:])
    )
    assert_matches_full_recompute(store)
    assert read["LONG"] < 120
