"""Incremental merges and reruns produce the same tables as a single full load."""

from datetime import date

from pyspark.sql.functions import col

from candlemill.operators.features import add_features
from candlemill.plans.backfill import ReturnsBackfill
from candlemill.plans.bar_history import BarHistory
from candlemill.plans.company_lookup import CompanyLookup
from candlemill.plans.feature_store import FeatureStore
from candlemill.plans.run_records import RunRecords
from candlemill.schemas import EXTRACT_RUNS, RAW_BARS, TICKER_CHANGES, TICKER_META
from candlemill.sources.datasets import read_dataset
from candlemill.sources.tables import StoredTable
from candlemill.sources.write_log import Partition
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_delivery,
    create_df,
    history,
    random_walk,
)


def test_merge_is_idempotent_and_updates_only_from_strictly_later_deliveries(
    spark, tmp_path
):
    bar_history = BarHistory(spark, str(tmp_path))
    bar_history.load(
        create_df(spark, history("AAA", [5, 6]) + history("AAA", [4], date(2020, 1, 2)))
    )
    untouched_files = bar_history.bars.read([Partition(date(2020, 1, 1))]).inputFiles()
    deliveries = [
        make_delivery(1, date="2025-06-11", close=50.0),
        make_delivery(2, close=60.0, ingested_at=at(1)),
        make_delivery(3, close=61.0, ingested_at=at(1)),
        make_delivery(4, close=62.0, ingested_at=at(2), volume=0),
        make_delivery(5, date="2025-06-13", close=70.0, ingested_at=at(-1)),
    ]
    for _ in range(2):
        bar_history.merge(create_df(spark, deliveries * 2, RAW_BARS))
        bars = bar_history.bars.read().orderBy("date").select("close", "action")
        assert bars.collect() == [
            (4, "kept"),
            (5, "kept"),
            (61, "updated"),
            (70, "inserted"),
        ]
        assert column(bar_history.quarantine.table.read(), "reasons") == [
            ["volume_positive"]
        ]
    assert (
        bar_history.bars.read([Partition(date(2020, 1, 1))]).inputFiles()
        == untouched_files
        != []
    )


def test_history_is_partitioned_by_year_with_last_twelve_months_by_month(
    spark, data_root, tmp_path
):
    bars = read_dataset(spark, str(data_root / "sf0.1"), "daily_bars")
    BarHistory(spark, str(tmp_path)).load(bars)
    table = BarHistory(spark, str(tmp_path)).bars
    periods = sorted({partition.period for partition in table.partitions()})
    assert periods[-14:-11] == [date(2023, 1, 1), date(2024, 1, 1), date(2024, 7, 1)]
    assert len(table.read().inputFiles()) < 100


def test_features_match_full_recompute_after_late_corrected_and_new_bars(
    spark, tmp_path
):
    late, corrected, early, unchanged = (
        history(ticker, random_walk(400, seed), volumes=random_walk(400, seed + 9) * 10)
        for seed, ticker in enumerate(["LATE", "CORRECTED", "EARLY", "QUIET"])
    )
    rising = history("RISING", [9, *range(8, 300)])
    first_batch = [
        *late[:200],
        *late[201:],
        *corrected,
        *early[1:],
        *unchanged,
        *rising[:-1],
    ]
    correction = corrected[-3] | {"close": corrected[-3]["close"] + 0.5}
    second_batch = [
        late[200],
        correction,
        early[0],
        rising[-1],
        *history("NEW", range(1, 25)),
    ]
    merged_bars = {
        (bar["ticker"], bar["date"]): bar for bar in first_batch + second_batch
    }.values()

    store = FeatureStore(spark, str(tmp_path))
    store.update(create_df(spark, first_batch), run_no=1)
    for _ in range(2):
        store.update(create_df(spark, second_batch), run_no=2)
    features = store.read().drop("computed_in_run")
    assert_same_rows(
        features, add_features(create_df(spark, merged_bars)).select(*features.columns)
    )
    recomputed = store.read().filter("computed_in_run = 2").groupBy("ticker").count()
    assert dict(recomputed.collect()) == dict(
        LATE=200, CORRECTED=3, EARLY=400, RISING=1, NEW=24
    )


def test_late_bar_reads_and_rewrites_only_recent_partitions_of_its_bucket(
    spark, tmp_path, monkeypatch
):
    bars = [bar for n in range(12) for bar in history(f"T{n}", random_walk(250, n))]
    late_bar = bars.pop(-15)
    store = FeatureStore(spark, str(tmp_path), buckets=4)
    store.update(create_df(spark, bars), run_no=1)
    paths_before = {
        partition: store.table.folders([partition])
        for partition in store.table.partitions()
    }
    partitions_read = set()
    original_folders = StoredTable.folders

    def folders_spy(table, partitions=None):
        partitions_read.update(
            paths_before
            if partitions is None
            else partitions if table is store.table else ()
        )
        return original_folders(table, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "folders", folders_spy)
        store.update(create_df(spark, [late_bar]), run_no=2)
    ((_, bucket),) = store.table.partitions_of(create_df(spark, [late_bar]))
    month_partitions = [
        Partition(date(2025, month, 1), bucket) for month in range(2, 7)
    ]
    rewritten = [
        partition
        for partition in paths_before
        if store.table.folders([partition]) != paths_before[partition]
    ]
    assert (sorted(partitions_read), rewritten) == (
        month_partitions,
        month_partitions[-2:],
    )
    features = store.read().drop("computed_in_run")
    assert_same_rows(
        features,
        add_features(create_df(spark, [*bars, late_bar])).select(*features.columns),
    )


def test_lookback_extends_for_rarely_traded_ticker(spark, tmp_path):
    bars = history("RARE", random_walk(600, 1))[::10]
    store = FeatureStore(spark, str(tmp_path))
    store.update(create_df(spark, bars[:-1]), run_no=1)
    store.update(create_df(spark, bars[-1:]), run_no=2)
    features = store.read().drop("computed_in_run")
    assert_same_rows(
        features, add_features(create_df(spark, bars)).select(*features.columns)
    )


def test_rerecording_run_replaces_only_its_own_records(spark, tmp_path):
    runs = create_df(
        spark, [{"extract_id": n, "started_at": at()} for n in (1, 2)], EXTRACT_RUNS
    )
    null_ticker_rows = [
        make_delivery(n, extract_id=n, ticker=None, date="soon") for n in (1, 2, 3)
    ]
    records = RunRecords(spark, str(tmp_path))
    records.record(runs, create_df(spark, null_ticker_rows, RAW_BARS))
    records.record(
        runs.filter("extract_id = 1"), create_df(spark, [make_delivery(4)], RAW_BARS)
    )
    assert column(records.audit.read(), "bar_id") == [2, 4]
    assert records.bad_keys.read().select("bar_id", "reason").collect() == [
        (2, "null_ticker")
    ]
    assert sorted(records.findings.read().filter("amount > 0").collect()) == [
        (1, "check", "minimum_row_count", 1, False),
        (1, "short_ticker", "AAA", 1, False),
        (2, "bad_key", "null_ticker", 1, False),
        (2, "check", "data_freshness", 1, False),
    ]


def test_stale_change_does_not_restore_deleted_ticker(spark, tmp_path):
    def create_change_df(change_id, minutes, is_deleted):
        change = {
            "change_id": change_id,
            "changed_at": at(minutes),
            "is_deleted": is_deleted,
        }
        return create_df(spark, [change | {"ticker": "AAA"}], TICKER_CHANGES)

    lookup = CompanyLookup(spark, str(tmp_path))
    lookup.load(create_df(spark, [{"ticker": "AAA"}, {"ticker": "BBB"}], TICKER_META))
    lookup.merge(create_change_df(1, minutes=10, is_deleted=True))
    lookup.merge(create_change_df(2, minutes=5, is_deleted=False))
    assert column(lookup.read(), "ticker") == ["BBB"]
    lookup.merge(create_change_df(3, minutes=10, is_deleted=False))
    assert column(lookup.read(), "change_id", "ticker") == [3, None]


def test_backfill_rerun_overwrites_only_requested_month(spark, tmp_path):
    bars = create_df(
        spark, history("AAA", random_walk(150, 1)) + history("BBB", random_walk(150, 2))
    )
    backfill = ReturnsBackfill(spark, str(tmp_path))
    backfill.run_all(bars)
    before = backfill.table.read()
    june = date(2025, 6, 1)
    backfill.rerun(bars.filter("ticker = 'AAA'"), [june])
    expected = before.filter((col("run_date") != june) | (col("ticker") == "AAA"))
    assert expected.count() == before.count() - 1
    assert_same_rows(backfill.table.read(), expected)
