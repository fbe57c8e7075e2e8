"""Streaming jobs handle out-of-order data, duplicate rows and mid-batch failures."""

import random
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.queries import live_sql
from candlemill.schemas import DAILY_BARS, DATASETS, INTRADAY_BARS, RAW_BARS
from candlemill.sources import filesystem
from candlemill.sources.datasets import read_dataset
from candlemill.streaming.alerts import AnomalyAlerts
from candlemill.streaming.candles import ClosedCandles
from candlemill.streaming.deliveries import (
    BarIngest,
    ExtractDeadlineMonitor,
    QualityMonitor,
    SignalRefresh,
)
from candlemill.streaming.indicators import LiveIndicators
from candlemill.streaming.reversals import TrendReversals
from candlemill.streaming.rollups import FeedSessions, LiveDailyBars, SectorTurnover
from candlemill.streaming.staleness import StaleAlerts
from candlemill.streaming.state import TickerStateStore
from tests.awkward_data import generate_edge_case_market, write_datasets
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    column,
    make_delivery,
    create_df,
    history,
    make_live_slice,
    random_walk,
    records,
    count_scanned_rows,
    run_sql,
)

MARKET = generate_edge_case_market()
RUNS = ["extract_runs"]
DELIVERIES = ["raw_bars"]
SLICES = ["intraday_bars"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("market"), MARKET)


class StreamInputFolder:
    """A streaming file source; each ``drop`` call writes one new Parquet file."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def drop(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            create_arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )


def run(job, *sources):
    job.start(*(source.stream for source in sources)).awaitTermination()
    return job


def split_shuffled_with_duplicates(rows):
    """Split rows into two halves, preserving any out-of-order rows and duplicates."""
    midpoint = len(rows) // 2
    return rows[:midpoint], rows[midpoint:]


def make_sorted_splitter(sort_key):
    return lambda rows: split_shuffled_with_duplicates(
        sorted(rows, key=lambda row: row[sort_key])
    )


@pytest.mark.parametrize(
    ("job_type", "datasets", "halves", "failing_table", "statement"),
    [
        (
            BarIngest,
            DELIVERIES,
            split_shuffled_with_duplicates,
            "landing",
            "INGEST_BARS",
        ),
        (
            SignalRefresh,
            DELIVERIES,
            split_shuffled_with_duplicates,
            "signals",
            "SIGNAL_REFRESH",
        ),
        (
            QualityMonitor,
            DELIVERIES,
            split_shuffled_with_duplicates,
            "counts",
            "QUALITY_MONITOR",
        ),
        (
            ExtractDeadlineMonitor,
            RUNS + DELIVERIES,
            split_shuffled_with_duplicates,
            "status",
            "EXTRACT_DEADLINES",
        ),
        (
            LiveDailyBars,
            SLICES,
            split_shuffled_with_duplicates,
            "accepted",
            "DAILY_BARS",
        ),
        (
            SectorTurnover,
            SLICES,
            split_shuffled_with_duplicates,
            "windows",
            "SECTOR_TURNOVER",
        ),
        (
            FeedSessions,
            SLICES,
            split_shuffled_with_duplicates,
            "rejected",
            "FEED_SESSIONS",
        ),
        (
            LiveIndicators,
            ["daily_bars"],
            make_sorted_splitter("date"),
            "memory",
            "INDICATORS",
        ),
        (
            AnomalyAlerts,
            SLICES,
            make_sorted_splitter("ingested_at"),
            "context",
            "ANOMALY_ALERTS",
        ),
        (
            AnomalyAlerts,
            SLICES,
            make_sorted_splitter("ingested_at"),
            "waiting",
            "ANOMALY_ALERTS",
        ),
        (
            ClosedCandles,
            SLICES,
            make_sorted_splitter("ingested_at"),
            "pending",
            "CLOSED_CANDLES",
        ),
        (
            TrendReversals,
            ["daily_bars"],
            make_sorted_splitter("date"),
            "trends",
            "TREND_REVERSALS",
        ),
        (
            StaleAlerts,
            DELIVERIES,
            make_sorted_splitter("ingested_at"),
            "events",
            "STALE_ALERTS",
        ),
    ],
)
def test_output_is_exactly_once_after_crash_between_writes(
    spark,
    data_dir,
    tmp_path,
    monkeypatch,
    job_type,
    datasets,
    halves,
    failing_table,
    statement,
):
    create_job = partial(job_type, spark, str(tmp_path / "job"))
    if job_type in (BarIngest, SectorTurnover):
        create_job = partial(
            create_job, read_dataset(spark, data_dir, "ticker_sectors")
        )
    sources = [
        StreamInputFolder(spark, tmp_path / name, DATASETS[name]) for name in datasets
    ]
    publish_text = filesystem.publish_text

    def publish_or_fail(session, path, text):
        if f"/job/{failing_table}/" in path:
            raise OSError("storage went away")
        publish_text(session, path, text)

    def write_batch(batch_index):
        for source, name in zip(sources, datasets):
            source.drop(halves(MARKET[name])[batch_index])

    write_batch(0)
    run(create_job(), *sources)
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(filesystem, "publish_text", publish_or_fail)
        run(create_job(), *sources)
    sources[0].drop([])
    job = run(create_job(), *sources)
    if job_type in (AnomalyAlerts, ClosedCandles):
        job.flush()
        job.flush()
    assert_same_rows(
        job.result(), run_sql(data_dir, getattr(live_sql, f"STREAM_{statement}"))
    )


def test_late_slice_merges_sessions_across_midnight(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", INTRADAY_BARS)
    job = FeedSessions(spark, str(tmp_path))
    source.drop(
        [make_live_slice(1, 710), make_live_slice(2, 740), make_live_slice(3, 755.01)]
    )
    assert run(job, source).result().count() == 3
    source.drop([make_live_slice(4, 725), make_live_slice(1, 710)])
    sessions = [
        list(row.values())[1:4]
        for row in records(run(job, source).result(), "session_end")
    ]
    assert sessions == [[at(710), at(740), 3], [at(755.01), at(755.01), 1]]


def test_new_checkpoint_does_not_skip_or_duplicate_slices(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", INTRADAY_BARS)
    job = LiveDailyBars(spark, str(tmp_path))
    source.drop(
        [
            make_live_slice(1, 0),
            make_live_slice(2, 0, delay=241),
            make_live_slice(3, 0, volume=0),
        ]
        * 2
    )
    run(job, source)
    source.drop([make_live_slice(4, 5, delay=240)])
    new_writer = job.writer(source.stream).option(
        "checkpointLocation", str(tmp_path / "another")
    )
    new_writer.trigger(availableNow=True).start().awaitTermination()
    assert column(job.result(), "slice_count") == [2]
    assert column(job.rejected.table.read(), "reason", "slice_id") == [
        "too_late",
        "invalid",
    ]


def test_alert_is_emitted_only_after_watermark_passes(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", INTRADAY_BARS)
    job = AnomalyAlerts(spark, str(tmp_path))
    spike = make_live_slice(99, 40, volume=9000)
    source.drop([*(make_live_slice(n, n) for n in range(28)), spike])
    assert run(job, source).result().isEmpty()
    source.drop(
        [
            make_live_slice(50, 39, delay=9),
            make_live_slice(51, 60),
            spike,
            make_live_slice(0, 0),
        ]
    )
    assert column(run(job, source).result(), "slice_id") == [99]
    assert column(job.stragglers.read(), "slice_id") == [0]


def test_future_dated_slice_does_not_suppress_alerts_after_flush(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", INTRADAY_BARS)
    baseline_slices = [
        make_live_slice(n, n % 40, ticker="AB"[n // 40]) for n in range(80)
    ]
    minutes_per_year = 365 * 1440
    future_slice = make_live_slice(
        90, minutes_per_year, delay=40 - minutes_per_year, ticker="A", volume=9000
    )
    source.drop([*baseline_slices, future_slice])
    run(AnomalyAlerts(spark, str(tmp_path)), source).flush()
    source.drop(
        [
            future_slice,
            *(
                make_live_slice(91 + n, 1440, ticker="AB"[n], volume=9000)
                for n in (0, 1)
            ),
        ]
    )
    job = run(AnomalyAlerts(spark, str(tmp_path)), source)
    job.flush()
    assert (column(job.result(), "slice_id"), job.stragglers.read().count()) == (
        [90, 91, 92],
        0,
    )


def test_every_slice_is_aggregated_into_a_candle_or_rejected(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", INTRADAY_BARS)
    job = ClosedCandles(spark, str(tmp_path))

    def collect_candles(df):
        return [
            (row["close"], row["slice_count"]) for row in records(df, "candle_start")
        ]

    initial_slices = [
        make_live_slice(1, 0, delay=39.9, close=9.5),
        make_live_slice(2, 0),
        make_live_slice(3, 30),
    ]
    source.drop(
        [
            *initial_slices,
            make_live_slice(4, 5, volume=0),
            make_live_slice(5, 999, delay=-990),
        ]
    )
    assert collect_candles(run(job, source).result()) == []
    source.drop([*initial_slices, make_live_slice(6, 29, delay=11)])
    assert (
        collect_candles(run(job, source).result()),
        collect_candles(job.open_candles()),
    ) == ([(10, 2)], [(10, 1)])
    job.flush()
    source.drop([make_live_slice(7, 31), make_live_slice(8, 60, close=11.0)])
    assert collect_candles(run(job, source).result()) == [(10, 2), (10, 1)]
    assert collect_candles(job.open_candles()) == [(11, 1)]
    reasons = dict(job.rejected().select("slice_id", "reason").collect())
    assert reasons == {4: "invalid", 5: "future", 6: "too_late", 7: "too_late"}


def test_trend_reverses_at_exact_retracement_from_earliest_extreme_close(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "inbox", DAILY_BARS)
    job = TrendReversals(spark, str(tmp_path), retracement=0.25)
    bars = history("AAA", [80, 100, 100, 76, 75, 64, 79, 80])
    other_bars = [
        bar for n in range(20) for bar in history(f"T{n}", [1], bars[0]["date"])
    ]
    source.drop([*bars[:4], *other_bars])
    initial_folders = set(run(job, source).trends.folders())
    source.drop(bars[4:])
    assert sorted(run(job, source).result().drop("ticker").collect()) == [
        (bars[4]["date"], "down", 75, bars[1]["date"], 100),
        (bars[7]["date"], "up", 80, bars[5]["date"], 64),
    ]
    assert len(initial_folders - set(job.trends.folders())) == 1 < len(initial_folders)


def test_append_only_indicators_fail_on_out_of_order_bar(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", DAILY_BARS)
    job = LiveIndicators(spark, str(tmp_path))
    bars = history("AAA", [1, 2, 3])
    source.drop(bars[1:])
    run(job, source)
    source.drop(bars[:1])
    with pytest.raises(StreamingQueryException, match="A bar of AAA is not later"):
        run(job, source)
    assert job.result().count() == 2


def test_inactive_ticker_alerts_once_and_state_stays_bounded(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", RAW_BARS)
    expiry = at(days=6, minutes=-720)
    microsecond = timedelta.resolution
    seen_events = []

    def process_batch(*deliveries):
        source.drop(
            make_delivery(0, ticker=name, date=day, ingested_at=t)
            for name, day, t in deliveries
        )
        events = records(run(StaleAlerts(spark, str(tmp_path)), source).events.read())
        for event in seen_events:
            events.remove(event)
        seen_events.extend(events)
        return sorted((event["ticker"], event["kind"]) for event in events)

    assert process_batch(*(("A", "2025-06-12", at(n)) for n in range(500))) == []
    outdated = [("B", "2025-01-02", expiry), ("C", "2025-01-02", expiry)]
    assert process_batch(*outdated) == [("B", "suspected"), ("C", "suspected")]
    at_expiry = [("B", "2025-06-18", expiry), ("C", "2025-01-03", expiry)]
    assert process_batch(*at_expiry, (None, "soon", expiry + microsecond)) == [
        ("A", "stale"),
        ("B", "cleared"),
        ("C", "stale"),
    ]
    after_expiry = [("A", "2025-06-12", at(days=7)), ("A", "2025-06-20", at(days=8))]
    assert process_batch(*after_expiry, ("C", "2025-02-03", at(days=8))) == [
        ("A", "recovered")
    ]
    periods = records(StaleAlerts(spark, str(tmp_path)).result(), "ticker")
    assert [tuple(row.values()) for row in periods] == [
        ("A", expiry, date(2025, 6, 12), at(days=8)),
        ("C", expiry, date(2025, 1, 3), None),
    ]
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 3


def test_stale_periods_are_independent_of_batch_boundaries_within_midnight_ties(
    spark, tmp_path
):
    rng = random.Random(1)
    times = sorted(
        at(days=rng.randrange(40), minutes=rng.choice([-720, 0])) for _ in range(400)
    )
    days = [str(time.date() - timedelta(rng.randrange(5, 10))) for time in times]
    rows = [
        make_delivery(
            n, ticker=f"T{rng.randrange(n // 8 + 1)}", date=days[n], ingested_at=time
        )
        for n, time in enumerate(times)
    ]
    source = StreamInputFolder(spark, tmp_path / "inbox", RAW_BARS)
    for offset in range(0, len(rows), 134):
        source.drop(rows[offset : offset + 134])
        job = run(StaleAlerts(spark, str(tmp_path / "job")), source)
    data_dir = write_datasets(tmp_path, {"raw_bars": rows})
    assert_same_rows(job.result(), run_sql(data_dir, live_sql.STREAM_STALE_ALERTS))


def _bars(ticker):
    return history(ticker, random_walk(41, int(ticker)))


def _make_deliveries(ticker):
    return [bar | {"bar_id": 0, "date": str(bar["date"])} for bar in _bars(ticker)]


def _slices(ticker):
    first_id = int(ticker) * 100
    minutes = [*range(40), 100 + int(ticker)]
    return [
        make_live_slice(first_id + n, minute, ticker=ticker)
        for n, minute in enumerate(minutes)
    ]


@pytest.mark.parametrize(
    ("job_type", "columns", "rows_of", "state_name"),
    [
        (LiveIndicators, DAILY_BARS, _bars, "memory"),
        (SignalRefresh, RAW_BARS, _make_deliveries, "bars"),
        (AnomalyAlerts, INTRADAY_BARS, _slices, "context"),
    ],
)
def test_batch_with_30_of_1000_tickers_reads_and_writes_under_10_percent_of_state(
    spark, tmp_path, monkeypatch, job_type, columns, rows_of, state_name
):
    source = StreamInputFolder(spark, tmp_path / "inbox", columns)
    job = job_type(spark, str(tmp_path))
    ticker_rows = [rows_of(f"{n:04d}") for n in range(1000)]
    state = getattr(job, state_name)
    source.drop(row for rows in ticker_rows for row in rows[:-1])
    if hasattr(run(job, source), "flush"):
        job.flush()
    state_row_count = state.table.read().count()
    initial_folders = state.table.folders()
    scanned_row_counts, original_read = [], state.read

    def read_spy(tickers):
        if ticker_keys := records(tickers.select("ticker")):
            scanned_row_counts.append(
                count_scanned_rows(
                    original_read(create_df(spark, ticker_keys)), f"/{state_name}/"
                )
            )
        return original_read(tickers)

    monkeypatch.setattr(state, "read", read_spy)
    source.drop(rows[-1] for rows in random.Random(1).sample(ticker_rows, 30))
    run(job, source)
    assert 0 < sum(scanned_row_counts) < state_row_count / 10
    assert (
        state.table.folders()[:-1] == initial_folders
        and 0 < state.last_put().count() < state_row_count / 10
    )


def test_incremental_signals_match_full_recompute_after_restated_close(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox", RAW_BARS)
    job = SignalRefresh(spark, f"{tmp_path}/job")
    unchanged = _make_deliveries("1")
    restated = _make_deliveries("2")
    redelivered = [row | {"bar_id": 1} for row in unchanged[:30]]
    correction = restated[2] | {"bar_id": 1, "close": restated[2]["close"] + 0.5}
    batches = [
        unchanged[:25] + restated[:25],
        [*redelivered, correction],
        unchanged[30:] + restated[25:],
    ]
    for rows in batches:
        source.drop(rows)
        run(job, source)
    data_dir = write_datasets(tmp_path, {"raw_bars": sum(batches, [])})
    assert_same_rows(job.result(), run_sql(data_dir, live_sql.STREAM_SIGNAL_REFRESH))


def test_superseded_state_is_compacted(spark, tmp_path):
    state = TickerStateStore(spark, str(tmp_path), DAILY_BARS)
    for n in range(12):
        state.put(
            create_df(
                spark, history("BUSY", [n, n]) + history("IDLE", [-1] * (n == 0))
            ),
            f"b{n}",
        )
    assert (column(state.read(), "close"), state.label()) == ([-1, 11, 11], "b11")
    assert (
        column(state.last_put(), "close") == [11, 11]
        and state.table.read().count() < 12
    )
