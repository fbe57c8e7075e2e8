"""A small synthetic market dataset covering edge cases and data quality issues."""

import random
from datetime import date, timedelta
from math import inf, nan

import pyarrow.parquet as pq

from candlemill.schemas import DATASETS, MEASURE_COLUMNS, PRICE_COLUMNS
from tests.support import (
    NOON,
    create_arrow_table,
    at,
    history,
    make_live_slice,
    random_walk,
)

FUND = "OMNIDX"
# The last two tickers sort differently in code-point order and UTF-16 order.
TICKERS = [FUND, "AAA", "aaa", " AAA", "BBB", 'B,"B', "", "*", "Ａ", "\U0001d400"]
SECTORS = ["Tools", "Télécom", "Food, Drink", "Unknown", "*", None]


def write_datasets(output_dir, tables):
    for name, schema in DATASETS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_market(seed=7):
    rng = random.Random(seed)
    runs, raw_bars = _generate_extracts(rng)
    tables = {
        "daily_bars": _generate_daily_bars(rng),
        "raw_bars": _add_duplicates(rng, raw_bars),
        "extract_runs": runs,
        "intraday_bars": _add_duplicates(rng, _slices(rng)),
        "universes": _generate_universes(),
        "ticker_sectors": [
            {"ticker": t, "sector": s} for t, s in zip(TICKERS[1:], SECTORS)
        ],
        "ticker_meta": [_listing(rng, ticker) for ticker in [*TICKERS[:6], "GONE"]],
        "ticker_changes": _add_duplicates(rng, _generate_listing_changes(rng)),
        "corporate_actions": _add_duplicates(rng, _generate_corporate_actions(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows[len(rows) // 2 :], len(rows) // 10) + [rows[-1]] * 30


def _inject_faults(rng, row, faults, rate):
    return row | dict(fault for fault in faults if rng.random() < rate)


def _list_invalid_values():
    prices = [
        (name, value) for name in PRICE_COLUMNS for value in (nan, inf, -inf, 0.0, -1.0)
    ]
    return [
        *prices,
        *((name, None) for name in MEASURE_COLUMNS),
        ("volume", 0),
        ("volume", -5),
    ]


def _generate_daily_bars(rng):
    end_date = date(2025, 6, 13)
    market = random_walk(130, seed=0)
    bars = history("FLAT", [0.1] * 110, end_date) + history(
        "RISING", range(50, 160), end_date
    )
    bars += history("ONE", [5], end_date) + history("TWO", [5, 4], end_date)
    bars += history("OLD", random_walk(40, seed=1), date(1969, 12, 31))
    for seed, ticker in enumerate(TICKERS, start=2):
        closes = market * random_walk(130, seed, step=seed * 0.003) / 100
        volumes = [
            rng.choice([1, 1, 1, 1, 1, 9]) * rng.randrange(2**33, 2**34) for _ in closes
        ]
        for bar in history(ticker, closes, end_date, volumes):
            metadata = {"sector": rng.choice(SECTORS), "ingested_at": at(days=-20)}
            late_arrival = (
                {"ingested_at": NOON}
                if rng.random() < 0.01 or bar["date"] == end_date
                else {}
            )
            if rng.random() < 0.93:
                bars.append(bar | metadata | late_arrival)
    return [*bars, history("AAA", [77])[0] | {"date": date(2025, 5, 10)}]


def _generate_extracts(rng):
    bad_dates = (
        None,
        "",
        "2025-02-30",
        "2025-6-2",
        "2025-06-02 ",
        "2025-06-02\n",
        "2025-06-28",
    )
    faults = [
        *_list_invalid_values(),
        *(("date", day) for day in bad_dates),
        ("ticker", None),
    ]
    runs, raw_bars = [], []
    for extract_id in range(1, 16):
        started_at = at(days=5 + extract_id // 2 * 2)
        runs.append(
            dict(
                extract_id=extract_id, universe_id=extract_id % 9, started_at=started_at
            )
        )
        source = rng.choice(["north", "south", "east", "Unknown", None])
        for ticker in [FUND, *rng.sample(TICKERS[1:], 2)]:
            closes = [rng.choice([20, 20, 20, 21, 22]) for _ in range(22)]
            for bar in history(
                ticker, closes, started_at.date() - timedelta(days=1), source=source
            ):
                delay = timedelta(minutes=rng.choice([-1, 30, 24 + extract_id]))
                row = bar | {
                    "bar_id": len(raw_bars),
                    "extract_id": extract_id,
                    "date": str(bar["date"]),
                    "ingested_at": started_at + delay,
                }
                raw_bars.append(
                    _inject_faults(rng, row, faults, 0.01 if extract_id > 8 else 0)
                )
    for _ in range(200):
        restated = {
            "ticker": FUND,
            "date": "2025-06-02",
            "source": None,
            "extract_id": 14,
        }
        values = {"bar_id": len(raw_bars), "volume": rng.choice([1, 1, 1, 2, None])}
        raw_bars.append(raw_bars[0] | restated | values)
    raw_bars.append(
        raw_bars[-1] | {"bar_id": 2**62 + 1, "ticker": "RARE", "date": "soon"}
    )
    return [*runs[:-1], {"extract_id": 99, "started_at": NOON}], raw_bars


def _slices(rng):
    faults = [*_list_invalid_values(), ("ticker", None), ("bar_time", None)]
    slices = []
    for slice_id in range(900):
        row = make_live_slice(
            slice_id,
            minutes=rng.randrange(60, 260) * 5,
            delay=rng.choice([0, 1, 1, 1, 3, 9, 10, 10, 11, 240, 241, -600]),
            ticker=rng.choice([FUND, FUND, FUND, "AAA", "", "ONE", "NEW"]),
            close=rng.uniform(90, 130) * rng.choice([1] * 30 + [10]),
            volume=rng.randrange(1, 100) * rng.choice([1] * 30 + [50]),
        )
        slices.append(_inject_faults(rng, row, faults, 0.004))
    return slices


def _generate_universes():
    universe_specs = [
        (None, [FUND, "AAA", "AAA", None, "NOWHERE"]),
        (30, TICKERS),
        (0, [FUND]),
        (-3, ["BBB"]),
        (25, None),
        (25, []),
        (400, ["FLAT", "RISING", FUND, "BBB"]),
    ]
    return [
        {"universe_id": universe_id, "lookback_days": lookback_days, "tickers": tickers}
        for universe_id, (lookback_days, tickers) in enumerate(universe_specs, start=1)
    ]


def _listing(rng, ticker):
    return {
        "ticker": ticker,
        "company_name": rng.choice(["Acme", "Acme", None]),
        "sector": rng.choice(SECTORS[-2:]),
        "exchange": rng.choice(["East", "East", None]),
    }


def _generate_listing_changes(rng):
    return [
        _listing(rng, rng.choice([FUND, FUND, FUND, "AAA", "*", "NEW"]))
        | {
            "change_id": change_id,
            "changed_at": at(minutes=-720 * rng.randrange(200)),
            "is_deleted": rng.random() < 0.25,
        }
        for change_id in range(150)
    ]


def _generate_corporate_actions(rng):
    amounts = [None, nan, inf, 0.0, -1.0, 0.5, 0.5, 2.0, 2.0, 1e3]
    ex_dates = [None, *(date(2024, 12, 1) + timedelta(33 * n) for n in range(8))]
    actions = [
        {
            "ticker": rng.choice([*TICKERS[:4], "ONE", None]),
            "ex_date": rng.choice(ex_dates),
            "kind": rng.choice(["split", "dividend", "dividend", "Split", None]),
            "split_ratio": rng.choice(amounts),
            "cash_amount": rng.choice(amounts),
        }
        for _ in range(120)
    ]
    rename_chain = [(f"C{step}", f"C{step + 1}") for step in range(21)]
    edge_cases = [
        ("M", "C9"),
        ("X", "Y"),
        ("Y", "X"),
        ("W", "X"),
        ("S", "S"),
        ("N", None),
        ("M", "C3"),
    ]
    for old_ticker, new_ticker in [
        *rename_chain,
        *edge_cases,
        ("OLD", "AAA"),
        ("TWO", "BBB"),
    ]:
        rename = {"kind": "rename", "ticker": old_ticker, "new_ticker": new_ticker}
        actions.append(rename | {"ex_date": date(2025, 1, 2)})
    return [
        action | {"action_id": action_id} for action_id, action in enumerate(actions)
    ]
