"""Tests against hand-calculated results, each covering a tie or a boundary value."""

from datetime import date
from functools import partial
from math import log, nan, sqrt

from pytest import approx

from candlemill.functions.dates import Lookback
from candlemill.operators import backtests, market
from candlemill.operators.audits import audit_lookups, reconcile_live_bars
from candlemill.operators.corporate_actions import (
    add_adjusted_prices,
    find_unexplained_jumps,
)
from candlemill.operators.history import (
    benchmark_exposure,
    fill_market_days,
    find_stale_closes,
    monthly_liquidity,
)
from candlemill.operators.indicators import add_returns, range_measures
from candlemill.operators.intraday import compute_realized_risk
from candlemill.operators.listings import build_listing_history
from candlemill.operators.monitoring import monthly_drift, slice_delays
from candlemill.operators.point_in_time import get_bars_as_of, replay_signals
from candlemill.operators.return_vectors import build_return_vectors
from candlemill.operators.rolling import add_rolling
from candlemill.operators.universes import build_leaderboards, portfolio_risk
from candlemill.plans.raw_layer import repair_raw_layer
from candlemill.queries.maintenance import shareholder_returns
from candlemill.queries.warehouse import raw_to_warehouse
from candlemill.schemas import DATASETS
from candlemill.sources.tables import read_table
from tests.awkward_data import write_datasets
from tests.support import (
    LAST_DAY,
    NOON,
    at,
    column,
    compound_returns,
    make_delivery,
    create_df,
    history,
    make_live_slice,
    records,
    weekdays,
)


def table(spark, name, rows):
    return create_df(spark, rows, DATASETS[name])


def create_bars_from_closes(spark, **closes):
    return create_df(
        spark,
        [bar for ticker, prices in closes.items() for bar in history(ticker, prices)],
    )


def assert_rows(df, columns, expected):
    """Sort by the space-separated columns and compare their values to the expected rows."""
    actual = [
        tuple(row.values())
        for row in records(df.select(*columns.split()), *columns.split())
    ]
    assert actual == [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in expected
    ]


def action(action_id, ticker, ex_date, kind, **fields):
    return dict(
        action_id=action_id, ticker=ticker, ex_date=ex_date, kind=kind, **fields
    )


def change(change_id, changed_at, is_deleted=False, **fields):
    return dict(
        change_id=change_id,
        ticker="A",
        changed_at=changed_at,
        is_deleted=is_deleted,
        **fields,
    )


def test_stale_run_requires_five_equal_closes(spark):
    days = weekdays(15)
    stale_df = find_stale_closes(
        create_bars_from_closes(spark, A=[1] * 5 + [2] * 4 + [1] * 6)
    )
    assert_rows(
        stale_df,
        "frozen_from moved_on bar_count",
        [(days[0], days[5], 5), (days[9], None, 6)],
    )


def test_flags_jumps_at_or_above_threshold_without_matching_split(spark):
    bars_df = create_bars_from_closes(
        spark, EDGE=[14, 10], BELOW=[13.9, 10], SPLIT=[20, 10], CANCELLED=[20, 20]
    )
    splits = [
        action(1, ticker, LAST_DAY, "split", split_ratio=2.0)
        for ticker in ("SPLIT", "CANCELLED")
    ]
    jumps_df = find_unexplained_jumps(
        bars_df, table(spark, "corporate_actions", splits)
    )
    assert_rows(jumps_df, "ticker implied_ratio", [("CANCELLED", 0.5), ("EDGE", 1.4)])


def test_price_adjustment_applies_latest_correction_to_bars_before_ex_date(spark):
    days = weekdays(3)
    actions = [
        action(1, "A", days[2], "split", split_ratio=3.0),
        action(2, "A", days[2], "split", split_ratio=2.0),
        action(3, "A", days[1], "dividend", cash_amount=10.0),
        action(4, "A", days[2], "dividend", cash_amount=90.0),
    ]
    adjusted_df = add_adjusted_prices(
        create_bars_from_closes(spark, A=[100, 90, 45]),
        table(spark, "corporate_actions", actions),
    )
    expected = [(0.45, 45.0, 2000.0), (0.5, 45.0, 2000.0), (1.0, 45.0, 1000.0)]
    assert_rows(adjusted_df, "price_factor adj_close adj_volume", expected)


def test_shareholder_returns_account_for_ticker_rename_and_split(spark, tmp_path):
    days = weekdays(4)
    bars = history("OLD", [100, 120, 999], days[2]) + history("NEW", [45, 75])
    actions = [
        action(1, "OLD", days[2], "rename", new_ticker="NEW"),
        action(2, "NEW", days[2], "split", split_ratio=2.0),
    ]
    data_dir = write_datasets(
        tmp_path, {"daily_bars": bars, "corporate_actions": actions}
    )
    columns = "ticker bar_count total_return_pct max_drawdown_pct"
    assert_rows(
        shareholder_returns(spark, data_dir), columns, [("NEW", 4, 50.0, -25.0)]
    )


def test_beta_of_leveraged_inverse_and_flat_series(spark):
    index_returns = [0.1, -0.1, 0.05]
    bars_df = create_bars_from_closes(
        spark,
        INDEX=compound_returns(index_returns),
        DOUBLE=compound_returns([2 * ret + 0.01 for ret in index_returns]),
        MIRROR=compound_returns([-ret for ret in index_returns]),
        FLAT=[5] * 4,
        SHORT=[1, 2, 4],
    )
    expected = [
        ("DOUBLE", 2.0, 0.01, 1.0),
        ("FLAT", 0.0, 0.0, None),
        ("MIRROR", -1.0, 0.0, -1.0),
    ]
    assert_rows(
        benchmark_exposure(bars_df, "INDEX", 3),
        "ticker beta alpha correlation",
        expected,
    )


def test_backtest_trades_signal_on_next_bar_and_ignores_zero_macd(spark):
    backtest_df = backtests.backtest_signal(
        create_bars_from_closes(spark, A=[10, 10, 12, 15, 15], B=[4, 3, 2], C=[1])
    )
    columns = "ticker held_days entries winning_days strategy_growth hold_growth"
    assert_rows(
        backtest_df, columns, [("A", 2, 1, 1, 1.25, 1.5), ("B", 0, 0, 0, 1.0, 0.5)]
    )


def test_rsi_forward_returns_start_at_bar_15_and_exclude_zero_from_wins(spark):
    returns_df = backtests.returns_after_rsi(
        create_bars_from_closes(spark, A=[11, 10, *[20] * 14, 22], B=range(1, 18))
    )
    columns = "rsi_signal horizon sample_count mean_return median_return win_share"
    assert_rows(returns_df, columns, [("overbought", 1, 2, 0.05, 0.05, 0.5)])


def test_crossovers_ignore_equal_averages_and_initial_direction(spark):
    days = weekdays(3)
    crossovers_df = backtests.find_crossovers(
        create_bars_from_closes(spark, A=[10] * 31 + [11, 8, 11, 12])
    )
    expected = [(days[0], "down", None), (days[2], "up", 2)]
    assert_rows(crossovers_df, "date direction bars_since_previous", expected)


def test_sweep_holds_position_only_after_fast_average_exceeds_slow(spark):
    sweep_df = backtests.sweep_crossovers(
        create_bars_from_closes(spark, A=[1, 2, 4, 4, 8], B=[3, 2, 9], C=[1, 2]),
        [1],
        [2],
    )
    columns = "ticker_count held_days mean_growth median_growth worst_growth"
    assert_rows(sweep_df, columns, [(2, 2, 1.5, 1.5, 1.0)])


def test_event_study_requires_thirty_returns_and_measures_excess_over_market(spark):
    bars_df = create_bars_from_closes(
        spark,
        A=[10] * 30 + [13, 13],
        EARLY=[10] * 29 + [13, 13],
        B=[10] * 31 + [10.001],
    )
    study_df = backtests.study_anomalies(
        bars_df.filter("ticker <> 'B' OR close = 10"), 1, 2
    )
    expected = [
        (-1, "up", 1, 0.0, None),
        (0, "up", 1, 0.1, None),
        (1, "up", 1, 0.0, None),
    ]
    assert_rows(
        study_df, "bar_offset direction event_count mean_excess excess_std", expected
    )


def test_momentum_ranking_breaks_ties_by_ticker_and_requires_five_tickers_per_day(
    spark,
):
    closes = dict(A=[2, 1, 2], B=[1, 1, 3], C=[1, 1, 5], D=[1, 2, 2])
    bars_ending_early = [
        bar for n in (3, 4) for bar in history(f"E{n}", [1, n], weekdays(2)[0])
    ]
    ranked_df = backtests.rank_by_momentum(
        create_bars_from_closes(spark, **closes).union(
            create_df(spark, bars_ending_early)
        ),
        1,
    )
    expected = [
        (1, 2, 0.0, 1.5),
        (2, 1, 0.0, 4.0),
        (3, 1, 1.0, 0.0),
        (4, 1, 2.0, None),
        (5, 1, 3.0, None),
    ]
    assert_rows(
        ranked_df, "quintile ticker_count max_momentum mean_next_return", expected
    )


def test_new_high_must_exceed_previous_high(spark):
    breadth_df = market.compute_market_breadth(
        create_bars_from_closes(spark, A=[2, 1, 2, 3], B=[5, 5, 4, 4]), record_bars=2
    )
    counts = [
        (0, 0, 0, 0, 0, 0),
        (0, 1, 1, -1, 0, 0),
        (1, 1, 0, -1, 0, 1),
        (1, 0, 1, 0, 1, 0),
    ]
    columns = (
        "date advancers decliners unchanged advance_decline_line new_highs new_lows"
    )
    assert_rows(
        breadth_df, columns, [(day, *row) for day, row in zip(weekdays(4), counts)]
    )


def test_top_movers_break_ties_by_ticker_and_omit_unchanged_from_gainers_and_losers(
    spark,
):
    movers_df = market.top_movers(
        create_bars_from_closes(spark, B=[1, 2], A=[2, 4], C=[9, 9]), count=2
    )
    expected = [
        ("gainers", 1, "A"),
        ("gainers", 2, "B"),
        ("most_traded", 1, "C"),
        ("most_traded", 2, "A"),
    ]
    assert_rows(
        movers_df.filter(movers_df.date == LAST_DAY), "board place ticker", expected
    )


def test_sector_index_is_weighted_by_previous_turnover(spark):
    indices_df = market.compute_sector_indices(
        create_bars_from_closes(spark, A=[10, 20, 20], B=[30, 30, 15])
    )
    assert_rows(
        indices_df, "equal_level weighted_level", [(112.5, 87.5), (150.0, 125.0)]
    )


def test_listing_version_applies_only_if_valid_at_start_of_day(spark):
    changes = [
        change(1, at(days=-2.5), exchange="Loses the tie"),
        change(2, at(days=-2.5), exchange="Y"),
        change(3, at(0.001, days=-1.5), is_deleted=True),
    ]
    companies_df = table(spark, "ticker_meta", [{"ticker": "A", "exchange": "X"}])
    changes = table(spark, "ticker_changes", changes)
    turnover_df = market.monthly_turnover(
        create_bars_from_closes(spark, A=[1, 2, 4]), companies_df, changes
    )
    assert_rows(
        turnover_df,
        "exchange sector dollar_volume",
        [("X", "Unknown", 1e3), ("Y", "Unknown", 6e3)],
    )
    expected = [
        (1, "X", None, at(days=-2.5), False),
        (2, "Y", at(days=-2.5), at(0.001, -1.5), False),
    ]
    columns = "version_no exchange valid_from valid_to is_current"
    assert_rows(build_listing_history(companies_df, changes), columns, expected)


def test_grand_total_counts_distinct_tickers_across_years(spark):
    bars_df = create_df(spark, history("A", [1, 2, 3], date(2025, 1, 2)))
    cube_df = market.turnover_subtotals(
        bars_df, table(spark, "ticker_meta", [])
    ).filter("total_level > 5")
    expected = [(0, 3, 1, 6e3, 0.75), (2024, 1, 1, 1e3, None), (2025, 2, 1, 5e3, 0.75)]
    assert_rows(
        cube_df, "trade_year bar_count ticker_count dollar_volume avg_return", expected
    )


def test_leaderboard_requires_twenty_bars_within_universe_lookback(spark):
    universes = [
        {"universe_id": n, "lookback_days": n, "tickers": ["B", "A", "A"]}
        for n in (19, 20, 21)
    ]
    bars_df = create_bars_from_closes(
        spark, A=[5] * 21, B=[4] + [5] * 20, UNLISTED=range(1, 22)
    )
    leaderboards_df = build_leaderboards(
        table(spark, "universes", universes), bars_df, NOON.date(), count=1
    )
    expected = [(20, "A", 20, 0.0, 0.0), (21, "B", 21, round(sqrt(252 / 20), 4), 25.0)]
    assert_rows(
        leaderboards_df,
        "universe_id ticker bar_count sharpe_ratio total_return_pct",
        expected,
    )


def test_portfolio_tail_risk_uses_worst_five_percent_of_days_rounded_up(spark):
    closes = {
        f"T{n}": compound_returns([-0.2, -0.1] + [0] * (n - 2)) for n in (19, 20, 21)
    }
    universes_df = table(
        spark,
        "universes",
        [{"universe_id": n, "tickers": [f"T{n}"]} for n in (19, 20, 21)],
    )
    risk_df = portfolio_risk(
        universes_df,
        build_return_vectors(
            create_bars_from_closes(spark, **closes), Lookback.before(NOON)
        ),
    )
    expected = [(20, -0.28, -0.2, -0.2), (21, -0.28, -0.1, -0.15)]
    assert_rows(risk_df, "day_count total_return var_95 shortfall_95", expected)


def test_warehouse_loads_latest_valid_delivery(spark, tmp_path):
    def make_extract(extract_id, bar_count, close):
        indexed_days = enumerate(weekdays(bar_count), start=100 * extract_id)
        return [
            make_delivery(n, extract_id=extract_id, date=str(day), close=close)
            for n, day in indexed_days
        ]

    runs = [{"extract_id": extract_id, "started_at": NOON} for extract_id in (1, 2, 3)]
    deliveries = (
        make_extract(1, 21, 10.0)
        + make_extract(2, 20, 12.0)
        + make_extract(3, 19, 50.0)
    )
    data_dir = write_datasets(tmp_path, {"extract_runs": runs, "raw_bars": deliveries})
    columns = "company_name fact_rows latest_close total_return_pct"
    assert_rows(raw_to_warehouse(spark, data_dir), columns, [("AAA", 21, 12.0, 20.0)])


def test_as_of_query_includes_bars_ingested_at_cutoff(spark):
    deliveries = [
        make_delivery(1, date="2025-06-11", close=11.0),
        *(make_delivery(n, close=10.0 + n, ingested_at=at(1)) for n in (2, 3)),
        make_delivery(4, close=14.0, ingested_at=at(1.001)),
        make_delivery(5, close=15.0, ingested_at=at(1), volume=0),
    ]
    bars_df = get_bars_as_of(
        create_bars_from_closes(spark, AAA=[5, 6]),
        table(spark, "raw_bars", deliveries),
        at(1),
    )
    assert_rows(bars_df, "close bar_id", [(5.0, None), (13.0, 3)])


def test_restatement_revises_only_earlier_runs(spark):
    late_ingestion = {"ingested_at": at(days=3)}
    deliveries = [
        make_delivery(1, close=10.001, **late_ingestion),
        make_delivery(2, date="2025-03-03", close=5.0, **late_ingestion),
    ]
    bars_df = create_bars_from_closes(
        spark, AAA=[10] * 18 + [10.002, 10], SHORT=[1] * 19
    )
    bars_df = bars_df.withColumn(
        "close", bars_df.close - (bars_df.date == LAST_DAY).cast("int") / 2
    )
    replay_df = replay_signals(
        bars_df, table(spark, "raw_bars", deliveries), [at(days=3), NOON]
    )
    columns = "bar_count latest_close late_bars restated_bars known_signal final_signal is_revised"
    expected = [
        (20, 9.5, 1, 1, "bearish", "bearish", False),
        (21, 10.001, 0, 0, *["bearish"] * 2, False),
    ]
    assert_rows(replay_df, columns, expected)
    smaller_restatement_df = table(
        spark, "raw_bars", [deliveries[0] | {"close": 10.0}, deliveries[1]]
    )
    assert_rows(
        replay_signals(bars_df, smaller_restatement_df, [NOON]),
        columns,
        [(20, 9.5, 1, 1, "bearish", "bullish", True)],
    )


def test_repairs_apply_in_order_and_each_delivery_is_written_once(spark, tmp_path):
    prices_in_cents = dict(open=1000.0, high=900.0, low=1100.0, close=1000.0)
    deliveries = [
        make_delivery(
            1, ticker=" aaa\N{NO-BREAK SPACE}", date="06/12/2025", **prices_in_cents
        ),
        make_delivery(2, date="2025-6-12", high=999.0, close=500.0),
        make_delivery(3, date="20250612", close=nan),
        make_delivery(4, date="2025-2-30", ticker="zzz"),
        make_delivery(5),
    ]
    raw_df = table(spark, "raw_bars", deliveries * 2)
    repairs_df = repair_raw_layer(
        raw_df, create_bars_from_closes(spark, AAA=[10]), str(tmp_path)
    )
    expected = [
        (1, LAST_DAY, 11.0, 10.0, ["ticker", "date", "swap", "cents"], True, 900.0),
        (2, LAST_DAY, 999.0, 500.0, ["date"], True, 999.0),
        (3, LAST_DAY, 99.0, None, ["date"], False, 99.0),
    ]
    repairs_df = repairs_df.withColumn("was", repairs_df.original.high)
    assert_rows(repairs_df, "bar_id date high close repairs released was", expected)
    output_dfs = [
        read_table(spark, f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    ]
    assert [column(df, "bar_id") for df in output_dfs] == [[1, 2, 5], [3, 4]]


def test_live_reconciliation_tolerates_price_difference_up_to_one_percent(spark):
    def make_previous_day_slice(slice_id, ticker, **overrides):
        return make_live_slice(slice_id, -1440, ticker=ticker, **overrides)

    slices = [
        make_previous_day_slice(1, "A", high=11.1),
        make_previous_day_slice(2, "B", high=11.101),
        make_previous_day_slice(3, "C"),
        make_previous_day_slice(4, "D", delay=241),
    ]
    stored_df = create_bars_from_closes(spark, A=[9, 10], B=[10], D=[10])
    empty_raw_df = table(spark, "raw_bars", [])
    reconciled_df = reconcile_live_bars(
        table(spark, "intraday_bars", slices * 2), stored_df, empty_raw_df
    )
    expected = [
        ("A", 1, -900, "prices_agree"),
        ("B", 1, -900, "price_break"),
        ("C", 1, None, "live_only"),
        ("D", 0, None, "delivered_only"),
    ]
    assert_rows(reconciled_df, "ticker slice_count volume_diff status", expected)


def test_sector_conflict_ignores_unknown_but_flags_spelling_mismatch(spark):
    sectors = [
        {"ticker": ticker, "sector": sector}
        for ticker, sector in dict(A="Unknown", B="tools").items()
    ]
    companies = [{"ticker": "A", "sector": "Tools"}, {"ticker": "C"}]
    issues_df = audit_lookups(
        create_bars_from_closes(spark, A=[1], B=[1]),
        table(spark, "ticker_sectors", sectors),
        table(spark, "ticker_meta", companies),
        table(spark, "universes", [{"universe_id": 1, "tickers": ["C", "C", None]}]),
    )
    expected = [
        ("B", 0, ["no_meta_row", "sector_conflict"]),
        ("C", 1, ["no_bars", "null_sector"]),
    ]
    assert_rows(issues_df, "ticker universe_count issues", expected)


def test_panel_forward_fills_market_days_between_bars_and_skips_holidays(spark):
    days = weekdays(5)
    a_bars = history("A", [10, 0, 0, 15], days[3])
    b_bars = history("B", [1] * 5)
    panel_df = fill_market_days(
        create_df(spark, [a_bars[0], a_bars[3], *b_bars[:1], *b_bars[2:]])
    )
    expected = [
        (days[0], 11.0, 1000, 0, None),
        (days[2], 10.0, 0, 1, 0.0),
        (days[3], 16.0, 1000, 0, 0.5),
    ]
    assert_rows(
        panel_df.filter("ticker = 'A'"),
        "date high volume stale_days daily_return",
        expected,
    )


def test_realized_risk_includes_slice_at_sample_time_and_aligns_beta_to_ticker_start(
    spark,
):
    prices = [
        *(("INDEX", minutes, close) for minutes, close in ((0, 1), (95, 3), (480, 6))),
        *(
            ("A", minutes, close)
            for minutes, close in ((470, 1), (480, 9), (480, 4), (480.01, 50))
        ),
        ("LAST", 475.01, 1),
    ]
    slices = [
        make_live_slice(n, minutes, ticker=ticker, close=float(close))
        for n, (ticker, minutes, close) in enumerate(prices)
    ]
    index_vol = sqrt(252 * (log(3) ** 2 + log(2) ** 2))
    assert_rows(
        compute_realized_risk(table(spark, "intraday_bars", slices), "INDEX"),
        "ticker return_count realized_vol realized_beta",
        [("A", 2, sqrt(252) * log(4), 2.0), ("INDEX", 78, index_vol, 1.0)],
    )


def test_true_range_includes_price_gap_and_zero_low_gives_null_volatility(spark):
    bars_df = add_rolling(
        add_returns(create_bars_from_closes(spark, A=[1, 3, 3])),
        partial(range_measures, length=2),
    )
    measures = [(2.0, None, None), (3.0, 2.5, None), (2.0, 2.5, sqrt(252 * log(2) / 4))]
    expected = [(day, *row) for day, row in zip(weekdays(3), measures)]
    assert_rows(bars_df, "date true_range atr_2 parkinson_vol_2d", expected)


def test_positive_implied_spread_requires_negative_return_autocovariance(spark):
    liquidity_df = monthly_liquidity(
        create_bars_from_closes(spark, A=[1, 2, 1, 2], FLAT=[5] * 4, SHORT=[1, 1, 2])
    )
    expected = [
        ("A", 0.0, 500.0, 2 * sqrt(1.125)),
        ("FLAT", 1.0, 0.0, 0.0),
        ("SHORT", 0.5, 250.0, None),
    ]
    assert_rows(
        liquidity_df, "ticker unchanged_share price_impact implied_spread", expected
    )


def test_each_slice_has_one_delay_category_and_limit_counts_as_on_time(spark):
    slices = [
        make_live_slice(n, 0, delay) for n, delay in enumerate([-1, 0, 10, 240, 250])
    ]
    null_time_slice = make_live_slice(9, 0, bar_time=None)
    delays_df = slice_delays(
        table(spark, "intraday_bars", [*slices, *slices, null_time_slice])
    )
    assert delays_df.collect() == [("feed", NOON.date(), 1, 1, 2, 1, 1, 7_500, 15_000)]


def test_drift_skips_empty_months_and_assigns_boundary_value_to_upper_bin(spark):
    values_by_month = {1: [0.0], 2: [None], 3: [0.5], 4: [9.0]}
    rows = [
        (date(2025, month, 9), value)
        for month in values_by_month
        for value in values_by_month[month]
    ]
    drift_df = monthly_drift(
        spark.createDataFrame(rows, "date date, x double"), {"x": (0, 1)}, bins=2
    )
    expected = [(None, None), (date(2025, 1, 1), log(3)), (date(2025, 3, 1), 0.0)]
    assert_rows(drift_df, "compared_with stability_index", expected)
