"""Larger inputs increase the task count rather than the task size, and wide rows are not shuffled."""

import csv
import gzip
import re

import pytest
from pyspark.sql.functions import expr, regexp_extract, spark_partition_id

from candlemill.execution import TASK_INPUT_SETTING, cached, source_bytes
from candlemill.models import forecasts
from candlemill.operators import hotspots, joins
from candlemill.operators.corporate_actions import adjusted_bars
from candlemill.operators.features import add_features, stage
from candlemill.operators.period_tree import month_periods
from candlemill.operators.point_in_time import replay_signals
from candlemill.operators.summaries import summarize_periods
from candlemill.plans.feature_store import FeatureStore
from candlemill.plans.holding_periods import HoldingPeriods
from candlemill.plans.warehouse import FACT, TABLES, Warehouse, build_ticker_report
from candlemill.plans.withdrawal import FeedWithdrawal
from candlemill.queries.warehouse import fact_load_changes
from candlemill.schemas import CORPORATE_ACTIONS, DAILY_BARS, RAW_BARS
from candlemill.sources.catalog import generate_database_name
from candlemill.sources.clustering import ClusteredBars, BlockLayout
from candlemill.sources.formats import FileFormat
from candlemill.sources.snapshots import (
    get_snapshot,
    write_audit_copies,
    write_staging_copy,
)
from candlemill.sources.tables import StoredTable
from candlemill.streaming.state import TickerStateStore
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    make_delivery,
    create_df,
    history,
    get_physical_plan,
    random_walk,
    override_spark_conf,
)

TASK_COUNT = 12


def round_trip_parquet(df, path):
    df.coalesce(1).write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def get_shuffle_partition_counts(df):
    """Return the partition count of each shuffle in the physical plan of ``df``."""
    matches = re.findall(
        r"- Exchange \w+\(.*, (\d+)\)", get_physical_plan(df.select("*"))
    )
    return list(map(int, matches))


def get_shuffled_columns(df):
    with override_spark_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    return {name for node in exchanges for name in node.schema().fieldNames()}


@pytest.fixture(scope="module")
def bars(spark, tmp_path_factory):
    rows = [bar for n in range(40) for bar in history(f"T{n}", random_walk(90, n))]
    return round_trip_parquet(
        create_df(spark, rows), tmp_path_factory.mktemp("market") / "daily_bars.parquet"
    )


@pytest.fixture
def small_tasks(spark, bars):
    """Size tasks so ``bars`` needs ``TASK_COUNT``, more than the session's shuffle partitions."""
    with override_spark_conf(
        spark, TASK_INPUT_SETTING, str(source_bytes(bars) // TASK_COUNT)
    ):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames with feature columns that are written to stored tables."""
    captured_dfs = []
    original_writer = FileFormat.writer

    def writer_spy(file_format, df):
        captured_dfs.extend([df] * ("sma_20" in df.columns))
        return original_writer(file_format, df)

    monkeypatch.setattr(FileFormat, "writer", writer_spy)
    return captured_dfs


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), database=generate_database_name("large"))


def test_month_table_computes_periods_without_extra_shuffles(spark, bars, tmp_path):
    periods = HoldingPeriods(spark, str(tmp_path))
    periods.build(bars)
    table = periods.month_table(periods_per_task=50)
    assert (
        len(get_shuffle_partition_counts(table)) == 2
        and min(get_shuffle_partition_counts(table)) >= table.count() / 50 > 8
    )
    joined = periods.answer(month_periods(periods.nodes.read()))
    assert_same_rows(
        table.drop("to_month"), joined.toDF(*table.columns).drop("to_month")
    )


def test_initial_feature_load_shuffles_only_bars(
    spark, bars, small_tasks, written, tmp_path
):
    store = FeatureStore(spark, str(tmp_path), buckets=3)
    store.update(bars, run_no=1)
    (written_df,) = written
    assert "sma_20" not in get_shuffled_columns(written_df)
    assert (
        len(get_shuffle_partition_counts(written_df)) == 1
        and get_shuffle_partition_counts(written_df)[0] >= TASK_COUNT
    )
    for partition in store.table.partitions()[:3]:
        assert store.table.partitions_of(store.table.read([partition])) == [partition]
    features = store.read().drop("computed_in_run")
    assert_same_rows(features, add_features(bars).select(*features.columns))


@pytest.mark.parametrize("tickers_fit", [True, False])
def test_withdrawal_shuffles_features_only_if_tickers_exceed_broadcast_limit(
    spark, bars, small_tasks, written, tmp_path, monkeypatch, tickers_fit
):
    is_south = "ticker < 'T2' AND day(date) = 5"
    mixed_bars = bars.withColumn("source", expr(f"if({is_south}, 'south', 'north')"))
    job = FeedWithdrawal(spark, str(tmp_path))
    job.features.update(mixed_bars, run_no=1)
    if not tickers_fit:
        monkeypatch.setattr(joins, "_MOST_BROADCAST_BYTES", 0)
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        job.withdraw("south", mixed_bars, create_df(spark, [], RAW_BARS), run_no=2)
        assert ("sma_20" not in get_shuffled_columns(written[-1])) == tickers_fit
    features = job.features.read().drop("computed_in_run")
    remaining_bars = mixed_bars.filter("source = 'north'")
    assert_same_rows(features, add_features(remaining_bars).select(*features.columns))
    action_counts = dict(job.outcome("south").groupBy("action").count().collect())
    assert action_counts == {
        "kept": remaining_bars.count(),
        "deleted": bars.filter(is_south).count(),
    }


def test_features_use_one_shuffle_sized_to_input(bars, small_tasks):
    (task_count,) = get_shuffle_partition_counts(add_features(bars))
    assert TASK_COUNT <= task_count <= 2 * TASK_COUNT
    assert get_shuffle_partition_counts(add_features(bars.union(bars))) == [
        2 * task_count
    ]
    assert_same_rows(add_features(bars), add_features(bars, tasks=1))


def test_compared_loads_use_same_bucket_count(
    spark, bars, small_tasks, written, tmp_path
):
    round_trip_parquet(bars, tmp_path / "daily_bars.parquet")
    restated = make_delivery(1, ticker="T1", ingested_at=at(1))
    round_trip_parquet(
        create_df(spark, [restated], RAW_BARS), tmp_path / "raw_bars.parquet"
    )
    changes = fact_load_changes(spark, str(tmp_path))
    assert changes.select("ticker", "change").collect() == [("T1", "updated")]
    before, after = (get_shuffle_partition_counts(df)[0] for df in written)
    assert before == after >= TASK_COUNT
    assert not any("sma_20" in get_shuffled_columns(df) for df in written)


def test_fact_table_has_one_bucket_per_feature_task(
    bars, small_tasks, written, warehouse
):
    warehouse.load_table(FACT, stage(bars, NOON), NOON)
    (task_count,) = get_shuffle_partition_counts(*written)
    assert task_count >= TASK_COUNT and len(warehouse.read(FACT).inputFiles()) > 8
    assert warehouse.read(FACT).count() == bars.count()


def test_quarterly_summary_uses_bucketing_to_avoid_shuffle(
    bars, small_tasks, warehouse
):
    warehouse.load_table(FACT, stage(bars, NOON), NOON)
    quarters = summarize_periods(warehouse.pin_fact(), "quarter")
    assert (
        not get_shuffle_partition_counts(quarters)
        and quarters.rdd.getNumPartitions() >= TASK_COUNT
    )
    assert quarters.count() == 2 * 40


def test_sort_size_stays_bounded_with_large_blocks(spark, bars, tmp_path):
    clustered_bars = ClusteredBars(StoredTable(spark, f"{tmp_path}/bars", bars.schema))
    clustered_bars.load(
        bars, layout=BlockLayout(block_rows=200, min_blocks=1, file_rows=500)
    )
    file_row_counts = (
        clustered_bars.blocks().groupBy("file_name").sum("row_count").collect()
    )
    assert max(row_count for _, row_count in file_row_counts) < 750
    assert_same_rows(clustered_bars.read(), bars)


def test_large_staging_copy_is_gzipped_and_sorted(spark, bars, small_tasks, tmp_path):
    staged = stage(bars, NOON)
    assert write_staging_copy(staged, str(tmp_path), NOON).rows == bars.count()
    files = list(tmp_path.rglob("*.csv.gz"))
    assert files and not list(tmp_path.rglob("*.csv"))
    for file in files:
        header, *lines = csv.reader(
            gzip.decompress(file.read_bytes()).decode().splitlines()
        )
        assert header == staged.columns and lines == sorted(lines)
    assert_same_rows(
        get_snapshot(spark, str(tmp_path), NOON, staged.schema).read(), staged
    )


def test_adjusted_bars_and_features_share_one_shuffle_sized_to_input(
    spark, bars, small_tasks
):
    split = {"action_id": 1, "ticker": "T1", "kind": "split", "split_ratio": 2.0}
    actions = create_df(spark, [split | {"ex_date": NOON.date()}], CORPORATE_ACTIONS)
    bar_partitions, _action_partitions = get_shuffle_partition_counts(
        add_features(adjusted_bars(bars, actions))
    )
    assert bar_partitions >= TASK_COUNT


def test_unbucketed_fact_table_keeps_write_parallelism(
    spark, bars, small_tasks, tmp_path
):
    unbucketed = Warehouse(spark, str(tmp_path))
    unbucketed.load(stage(bars, NOON), NOON, [FACT])
    assert (
        len(unbucketed.read(FACT).inputFiles()) > 8
        and unbucketed.read(FACT).count() == bars.count()
    )


def test_hotspots_are_exact_with_many_tasks_and_saturated_bitmap(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_delivery(
            n << 12, extract_id=n % 20, source=f"feed{n % 3}", volume=int(n % 20 != 7)
        )
        for n in range(300)
    ]
    deliveries = round_trip_parquet(
        create_df(spark, rows + rows[:50], RAW_BARS), tmp_path / "raw"
    )
    expected = hotspots.find_delivery_hotspots(deliveries).toArrow()
    partition_counts = []
    original_materialized = hotspots.materialized

    def materialized_spy(cells):
        partition_counts.extend(get_shuffle_partition_counts(cells))
        return original_materialized(cells)

    monkeypatch.setattr(hotspots, "materialized", materialized_spy)
    monkeypatch.setattr(hotspots, "_BITMAP_WORDS", 1)
    with override_spark_conf(
        spark, TASK_INPUT_SETTING, str(source_bytes(deliveries) // TASK_COUNT)
    ):
        assert_same_rows(hotspots.find_delivery_hotspots(deliveries), expected)
    assert sorted(expected["row_count"].to_pylist()) == [5, 5, 5, 15]
    assert len(partition_counts) == 1 and partition_counts[0] >= TASK_COUNT


def test_late_bars_rewrite_features_without_shuffling_them(
    spark, bars, small_tasks, written, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    is_late = expr("date = '2025-05-20'")
    store.update(bars.filter(~is_late), run_no=1)
    store.update(bars.filter(is_late), run_no=2)
    assert not any("sma_20" in get_shuffled_columns(df) for df in written)
    expected_run_no = expr("if(date < '2025-05-20', 1, 2)")
    expected = add_features(bars).withColumn("computed_in_run", expected_run_no)
    assert_same_rows(store.read(), expected.select(*store.read().columns))


def test_cached_feature_partitions_match_fact_table_buckets(
    spark, bars, small_tasks, warehouse
):
    with cached(stage(bars, NOON)) as staged:
        warehouse.load(staged, NOON)
        ticker_partitions = (
            staged.select("ticker", spark_partition_id()).distinct().collect()
        )
    bucket = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    assert dict(
        warehouse.read(FACT).select("ticker", bucket).distinct().collect()
    ) == dict(ticker_partitions)
    assert build_ticker_report(spark, warehouse.database).count() == 40


def test_resumed_load_reads_features_in_small_partitions(
    spark, bars, small_tasks, tmp_path
):
    unbucketed = Warehouse(spark, str(tmp_path))
    unbucketed.load(
        stage(bars, NOON), NOON, [name for name in TABLES if name != FACT][:2]
    )
    unbucketed.resume(stage(bars, NOON), NOON)
    assert len(unbucketed.read(FACT).inputFiles()) > 8 and not unbucketed.pending(NOON)


def test_caching_does_not_coalesce_feature_partitions(bars, small_tasks):
    with cached(stage(bars, NOON)) as staged:
        assert staged.select("*").rdd.getNumPartitions() >= TASK_COUNT


def test_replay_task_count_scales_with_run_count(spark, bars, small_tasks):
    def get_task_count(run_count):
        run_times = [at(days=-n) for n in range(run_count)]
        return get_shuffle_partition_counts(
            replay_signals(bars, create_df(spark, [], RAW_BARS), run_times)
        )[0]

    assert get_task_count(32) == 2 * get_task_count(16) >= 2 * TASK_COUNT


def test_large_batch_filters_state_with_single_range_predicate(spark, tmp_path):
    all_bars = create_df(
        spark, [bar for n in range(600) for bar in history(f"T{n:03d}", [n])]
    )
    store = TickerStateStore(spark, str(tmp_path), DAILY_BARS)
    batch = all_bars.filter("close % 2 = 0")
    store.put(all_bars, "first")
    batch_state = store.read(batch)
    assert set(re.findall(r">= (T\d+)", get_physical_plan(batch_state))) == {"T000"}
    assert_same_rows(batch_state, batch)


def test_large_audit_copies_are_gzipped_and_lossless(spark, tmp_path):
    # Synthetic edge-case strings.
    sectors = [None, "", " a,b ", 'say "hi"', "two\nlines", "\r\n", "Łódź"]
    raw_bars = create_df(
        spark,
        [make_delivery(n, sector=sector) for n, sector in enumerate(sectors)] * 2,
        RAW_BARS,
    )
    deliveries = round_trip_parquet(raw_bars, tmp_path / "raw")
    with override_spark_conf(
        spark, TASK_INPUT_SETTING, str(source_bytes(deliveries) // 2)
    ):
        copies = write_audit_copies(deliveries, f"{tmp_path}/audit", NOON)
    for format_name, copy in copies.items():
        assert all(
            file.endswith(f".{format_name}.gz") for file in copy.read().inputFiles()
        )
        assert_same_rows(copy.read(), raw_bars)


def test_labels_and_features_share_one_shuffle_sized_to_input(
    bars, small_tasks, tmp_path, monkeypatch
):
    partition_counts = []
    original_materialize = forecasts.materialize

    def materialize_spy(examples):
        partition_counts.extend(get_shuffle_partition_counts(examples))
        return original_materialize(examples)

    monkeypatch.setattr(forecasts, "materialize", materialize_spy)
    assert forecasts.forecast_direction(
        bars, at(days=-20).date(), str(tmp_path)
    ).count()
    assert len(partition_counts) == 1 and partition_counts[0] >= TASK_COUNT
