"""SQL tables expose each load atomically by name, and per-ticker queries need no shuffle."""

import pytest

from candlemill.operators.changes import apply_changes, row_changes
from candlemill.operators.features import stage
from candlemill.operators.summaries import (
    summarize_periods,
    summarize_returns,
    summarize_signals,
)
from candlemill.plans.warehouse import FACT, Warehouse, build_ticker_report
from candlemill.schemas import BAR_KEY
from candlemill.sources.clustering import ClusteredBars
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    column,
    inject_commit_failure,
    create_df,
    history,
    get_physical_plan,
    random_walk,
    records,
)

BARS = [bar for n in range(12) for bar in history(f"T{n:02d}", random_walk(40, n))]


@pytest.fixture(scope="module")
def staged(spark):
    return stage(create_df(spark, BARS), NOON)


@pytest.fixture(scope="module")
def warehouse(spark, staged, tmp_path_factory):
    root = f"{tmp_path_factory.mktemp('sql')}/it's [1]"
    warehouse = Warehouse(spark, root, database="bucketed", buckets=5)
    warehouse.load(staged, NOON)
    return warehouse


def test_summaries_from_bucketed_fact_table_avoid_shuffle(spark, warehouse):
    fact_df = spark.table(f"bucketed.{FACT}")
    assert len(fact_df.inputFiles()) <= 5
    for name, summarize in (
        ("returns", summarize_returns),
        ("signals", summarize_signals),
    ):
        stored_df = warehouse.read(f"analytics_{name}").drop("loaded_at")
        assert "Exchange" not in get_physical_plan(summarize(fact_df))
        assert_same_rows(summarize(fact_df).select(*stored_df.columns), stored_df)


@pytest.mark.usefixtures("warehouse")
def test_ticker_filter_prunes_to_one_bucket(spark):
    count_df = spark.sql(
        f"SELECT count(*) FROM bucketed.{FACT} WHERE ticker = 'T03' GROUP BY ticker"
    )
    assert "SelectedBucketsCount: 1 out of 5" in get_physical_plan(count_df)
    assert count_df.collect() == [(40,)]


def test_catalog_exposes_last_completed_load_across_layout_changes(
    spark, staged, tmp_path
):
    def get_report_column(name):
        return column(build_ticker_report(spark, "moving"), name, "ticker")

    first = Warehouse(spark, str(tmp_path), database="moving", buckets=2)
    first.load(staged.filter("ticker < 'T02'"), at(days=-1))
    second = Warehouse(spark, str(tmp_path), database="moving", buckets=3)
    with inject_commit_failure("/analytics_signals/"):
        second.load(staged, NOON)
    assert get_report_column("loaded_at") == [at(days=-1)] * 2
    second.resume(staged, NOON)
    assert (get_report_column("loaded_at"), get_report_column("fact_rows")) == (
        [NOON] * 12,
        [40] * 12,
    )
    ClusteredBars(second.tables[FACT]).recluster()
    second.register("moving")
    assert get_report_column("fact_rows") == [40] * 12


def test_register_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_tickers")
    with pytest.raises(ValueError, match="taken.dim_tickers exists"):
        Warehouse(spark, str(tmp_path)).register("taken")
    assert spark.table("taken.dim_tickers").count() == 3


def test_period_summary_of_pinned_fact_table_avoids_shuffle(spark, warehouse):
    monthly_df = summarize_periods(warehouse.pin_fact(), "month")
    assert "Exchange" not in get_physical_plan(monthly_df)
    assert_same_rows(monthly_df, summarize_periods(create_df(spark, BARS), "month"))
    with pytest.raises(ValueError, match="fortnight"):
        summarize_periods(create_df(spark, BARS), "fortnight")


def reference_changes(before_df, after_df):
    old, new = (
        {(r["ticker"], r["date"]): r for r in records(df)}
        for df in (before_df, after_df)
    )
    for key in sorted(old | new):
        if key not in old or key not in new:
            yield *key, "inserted" if key in new else "deleted", None
        elif changed := [
            name for name in before_df.columns if old[key][name] != new[key][name]
        ]:
            yield *key, "updated", changed


def test_diff_between_loads_shuffles_only_when_bucket_counts_differ(
    spark, staged, tmp_path
):
    def load_fact(df, buckets):
        warehouse = Warehouse(
            spark, str(tmp_path), database="compared", buckets=buckets
        )
        warehouse.load_table(FACT, df, NOON)
        return warehouse.pin_fact()

    restated = [BARS[75] | {"volume": 9}, BARS[115] | {"close": BARS[115]["high"]}]
    bars = [
        *BARS[41:75],
        *BARS[76:115],
        *BARS[116:],
        *restated,
        *history("NEW", [1, 2]),
    ]
    before_df = load_fact(staged, 3)
    after_df = load_fact(stage(create_df(spark, bars), NOON), 3)
    expected = list(reference_changes(before_df, after_df))
    assert {ticker for ticker, *_ in expected} == {"T00", "T01", "T02", "NEW"}
    for target_df, expect_shuffle in (
        (after_df, False),
        (load_fact(after_df, 4), True),
    ):
        changes_df = row_changes(before_df, target_df, BAR_KEY)
        assert ("Exchange" in get_physical_plan(changes_df)) == expect_shuffle
        assert sorted(row[:4] for row in changes_df.collect()) == expected
        assert_same_rows(apply_changes(before_df, changes_df, BAR_KEY), target_df)
    assert row_changes(after_df, after_df, BAR_KEY).isEmpty()
