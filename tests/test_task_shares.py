"""Task input is bounded by row count regardless of compression, and unused columns are pruned."""

import pytest
from pyspark.sql import functions as F

from candlemill.plans import feature_store, warehouse
from candlemill.queries import warehouse as queries
from candlemill.schemas import TICKER_META
from tests.support import create_df, history, random_walk, override_spark_conf

TICKERS, BARS, TASK_ROWS = 80, 45, 240
TASK_COUNT = TICKERS * BARS // TASK_ROWS


@pytest.fixture
def market(spark, tmp_path):
    """Yield a data directory with enough highly compressed bars to fill ``TASK_COUNT`` tasks."""
    rows = [
        bar for n in range(TICKERS) for bar in history(f"T{n}", random_walk(BARS, 1))
    ]
    create_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/daily_bars.parquet")
    create_df(spark, [], TICKER_META).write.parquet(f"{tmp_path}/ticker_meta.parquet")
    with override_spark_conf(spark, "spark.candlemill.taskInputRows", str(TASK_ROWS)):
        yield str(tmp_path)


def test_bucket_count_for_compressed_bars_is_based_on_row_count(spark, market):
    quarterly_df = queries.quarterly_returns(spark, market)
    assert TASK_COUNT <= quarterly_df.rdd.getNumPartitions() <= 2 * TASK_COUNT
    assert quarterly_df.select(F.sum("bar_count")).first() == (TICKERS * BARS,)


def test_fact_table_from_compressed_bars_has_bounded_rows_per_task(spark, market):
    file_counts_df = (
        queries.fact_daily_prices(spark, market).groupBy("_metadata.file_name").count()
    )
    row_counts = [count for _, count in file_counts_df.collect()]
    assert sum(row_counts) == TICKERS * BARS and max(row_counts) <= 3 * TASK_ROWS


def collect_shuffle_metrics(df):
    """Execute ``df`` and return the column names and row count of each shuffle."""
    with override_spark_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return [
        (
            list(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def test_update_does_not_shuffle_bars_of_unaffected_tickers(spark, market, monkeypatch):
    bars_df = spark.read.parquet(f"{market}/daily_bars.parquet")
    store = feature_store.FeatureStore(spark, f"{market}/store")
    store.update(bars_df, run_no=1)
    shuffled_row_counts = []
    materialized = feature_store.materialized

    def materialized_spy(df):
        shuffled_row_counts.extend(
            count
            for columns, count in collect_shuffle_metrics(df)
            if "close" in columns
        )
        return materialized(df)

    monkeypatch.setattr(feature_store, "materialized", materialized_spy)
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        store.update(bars_df.filter("ticker = 'T1' AND date = '2025-05-20'"), run_no=2)
    assert (
        0 < sum(shuffled_row_counts) <= BARS + 1
        and store.read().count() == TICKERS * BARS
    )


@pytest.fixture
def caches(monkeypatch):
    """Record the columns and partition count of each DataFrame the warehouse caches."""
    calls, cached = [], warehouse.cached

    def cached_spy(df):
        calls.append((set(df.columns), df.select("*").rdd.getNumPartitions()))
        return cached(df)

    monkeypatch.setattr(warehouse, "cached", cached_spy)
    return calls


def test_load_prunes_unused_columns(spark, market, caches):
    assert queries.publish_sql_warehouse(spark, market).count() == 2 * TICKERS
    unused = {
        "source",
        "ingested_at",
        "log_return",
        "typical_price",
        "bb_mid",
        "transformed_at",
    }
    assert [columns & unused for columns, _ in caches] == [set(), set()]


def test_resumed_load_caches_required_columns_in_small_partitions(
    spark, market, caches
):
    status_df = queries.resume_stopped_run(spark, market)
    assert status_df.select(F.max("row_count")).first() == (TICKERS * BARS,)
    assert ["sma_50" in columns for columns, _ in caches] == [True, True, False]
    assert min(num_partitions for _, num_partitions in caches) >= TASK_COUNT


def test_full_refresh_caches_compressed_bars_in_small_partitions(spark, market, caches):
    counts = dict(queries.warehouse_full_refresh(spark, market).collect())
    assert (
        counts[warehouse.FACT] == TICKERS * BARS
        and counts["analytics_signals"] == TICKERS
    )
    assert [num_partitions >= TASK_COUNT for _, num_partitions in caches] == [
        True,
        True,
    ]
