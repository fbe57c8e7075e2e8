"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.maintenance`."""

from candlemill.queries.shared_sql import (
    DELIVERIES_CTE,
    FEATURES_CTE,
    IN_LOOKBACK,
    RETURNS_CTE,
    ROLLING_CTE,
    SHARPE,
    TOTAL_RETURN_PCT,
    build_returns_cte,
    round_half_even,
    spread,
    to_utc,
)

_VALUE_COLUMNS = f"open, high, low, close, volume, sector, source, {to_utc('ingested_at')} AS ingested_at"

UPSERT_DAILY_BARS = f"""
WITH {DELIVERIES_CTE},
stored AS (SELECT ticker, date, {_VALUE_COLUMNS} FROM daily_bars),
winners AS (
    SELECT ticker, day AS date, {_VALUE_COLUMNS} FROM deliveries WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY ingested_at DESC, bar_id DESC) = 1
),
merged AS (
    SELECT w.*, if(s.ticker IS NULL, 'inserted', 'updated') AS action
    FROM winners w LEFT JOIN stored s ON s.ticker = w.ticker AND s.date = w.date
    WHERE s.ticker IS NULL OR w.ingested_at > s.ingested_at
)
SELECT * FROM merged
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN merged USING (ticker, date)
"""

TRAILING_RETURNS = f"""
WITH bars AS ({UPSERT_DAILY_BARS}),
periods (period, first_date) AS (
    VALUES ('1w', DATE '2025-06-25'), ('1m', DATE '2025-06-02'), ('3m', DATE '2025-04-02'),
           ('6m', DATE '2025-01-02'), ('ytd', DATE '2025-01-01'), ('1y', DATE '2024-07-02'),
           ('5y', DATE '2020-07-02'), ('all', NULL)
),
requests AS (SELECT DISTINCT ticker, periods.*, DATE '2025-07-01' AS last_date FROM bars, periods),
held AS (
    SELECT r.*, close, row_number() OVER (PARTITION BY r.ticker, period ORDER BY date) AS n
    FROM requests r
    LEFT JOIN bars b ON b.ticker = r.ticker
        AND date BETWEEN coalesce(first_date, DATE '0001-01-01') AND last_date
),
peaks AS (
    SELECT *, max(close) FILTER (n > 1) OVER (PARTITION BY ticker, period ORDER BY n) AS peak
    FROM held
)
SELECT ticker, period, first_date, last_date, count(close) AS bar_count,
       if(bar_count > 1, 100 * (arg_max(close, n) / arg_min(close, n) - 1), NULL)
           AS total_return_pct,
       100 * (min(close / peak) - 1) AS max_drawdown_pct
FROM peaks GROUP BY ticker, period, first_date, last_date
"""

INCREMENTAL_FEATURES = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, date, close, daily_return, sma_20, ema_12, ema_26,
       max(if({to_utc("ingested_at")} < '2025-06-07', 1, 2)) OVER (PARTITION BY ticker ORDER BY n)
           AS computed_in_run
FROM features
"""

DIM_TICKERS_MERGE = f"""
SELECT ticker, company_name, sector, exchange, change_id, {to_utc("changed_at")} AS changed_at
FROM ticker_changes
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_deleted
UNION ALL
SELECT *, NULL, NULL FROM ticker_meta ANTI JOIN ticker_changes USING (ticker)
"""

DIM_TICKERS_HISTORY = f"""
WITH states AS (
    SELECT ticker, {to_utc("changed_at")} AS valid_from,
           if(is_deleted, NULL, [company_name, sector, exchange]) AS listing
    FROM ticker_changes
    QUALIFY row_number() OVER (PARTITION BY ticker, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT ticker, NULL, [company_name, sector, exchange] FROM ticker_meta
),
periods AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (
        FROM states QUALIFY listing IS DISTINCT FROM
            lag(listing) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
    )
)
SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST))::INT AS version_no,
       listing[1] AS company_name, listing[2] AS sector, listing[3] AS exchange,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE listing IS NOT NULL
"""

RETURNS_BACKFILL = f"""
WITH runs AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)
    )::DATE AS run_date
    FROM daily_bars
),
run_days AS (
    FROM (SELECT run_date, run_date - unnest(range(1, 140))::INT AS date FROM runs)
    WHERE isodow(date) <= 5
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY date DESC) <= 90
), {build_returns_cte("daily_bars JOIN run_days USING (date)", "run_date, ticker")}
SELECT run_date, ticker, count(*) AS bar_count, {round_half_even(SHARPE, 4)} AS sharpe_ratio,
       {round_half_even(f"100 * sqrt(252) * {spread('r')}", 4)} AS annualized_vol,
       {TOTAL_RETURN_PCT} AS total_return_pct,
       {round_half_even("100 * min((close - peak) / peak)", 4)} AS max_drawdown_pct
FROM (
    SELECT *, max(close) FILTER (n > 1) OVER (PARTITION BY run_date, ticker ORDER BY n) AS peak
    FROM returns
)
GROUP BY run_date, ticker HAVING count(*) >= 20
"""


def _adjusted_prices_sql(bars: str, actions: str) -> str:
    return f"""
WITH actions AS (
    FROM {actions} WHERE kind IN ('split', 'dividend') AND ex_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC) = 1
),
factors AS (
    SELECT a.ticker, ex_date, kind,
           CASE WHEN kind = 'split' AND isfinite(split_ratio) AND split_ratio > 0
                THEN 1 / split_ratio
                WHEN kind = 'dividend' AND cash_amount > 0 AND cash_amount < close
                THEN 1 - cash_amount / close
                ELSE 1 END AS factor
    FROM actions a ASOF LEFT JOIN {bars} b ON a.ticker = b.ticker AND a.ex_date > b.date
)
SELECT b.ticker, date, coalesce(product(factor), 1) AS price_factor,
       open * price_factor AS adj_open, high * price_factor AS adj_high,
       low * price_factor AS adj_low, close * price_factor AS adj_close,
       volume / coalesce(product(factor) FILTER (kind = 'split'), 1) AS adj_volume
FROM {bars} b LEFT JOIN factors f ON f.ticker = b.ticker AND f.ex_date > b.date
GROUP BY b.ticker, date, open, high, low, close, volume
"""


ADJUSTED_PRICES = _adjusted_prices_sql("daily_bars", "corporate_actions")

SYMBOL_LINEAGE = """
WITH RECURSIVE successors AS (
    SELECT ticker, last(new_ticker ORDER BY ex_date, action_id) AS successor FROM corporate_actions
    WHERE kind = 'rename' AND ex_date IS NOT NULL AND new_ticker <> ticker GROUP BY ticker
),
walks AS (
    SELECT ticker, successor AS symbol, [ticker] AS visited FROM successors
    UNION ALL
    SELECT w.ticker, successor, list_append(visited, symbol)
    FROM walks w JOIN successors s ON s.ticker = symbol WHERE NOT list_contains(visited, symbol)
)
SELECT ticker, symbol AS current_ticker, len(visited)::INT AS hops, symbol IS NULL AS loops
FROM successors
LEFT JOIN (FROM walks WHERE symbol NOT IN (SELECT ticker FROM successors)) USING (ticker)
"""

SHAREHOLDER_RETURNS = f"""
WITH symbols AS ({SYMBOL_LINEAGE}),
company_bars AS (
    SELECT b.* REPLACE (coalesce(current_ticker, b.ticker) AS ticker)
    FROM daily_bars b LEFT JOIN symbols s ON s.ticker = b.ticker
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(current_ticker, b.ticker), date ORDER BY hops NULLS FIRST, b.ticker
    ) = 1
),
company_actions AS (
    SELECT a.* REPLACE (coalesce(current_ticker, a.ticker) AS ticker)
    FROM corporate_actions a LEFT JOIN symbols s ON s.ticker = a.ticker
),
adjusted AS (
    SELECT ticker, date, adj_close AS close FROM ({_adjusted_prices_sql("company_bars", "company_actions")})
), {build_returns_cte("adjusted")}
SELECT ticker, count(*) AS bar_count,
       if(count(r) > 0, {TOTAL_RETURN_PCT}, NULL) AS total_return_pct,
       {round_half_even(SHARPE, 4)} AS sharpe_ratio,
       {round_half_even("100 * min((close - peak) / peak) FILTER (n > 1)", 4)} AS max_drawdown_pct
FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY n) AS peak FROM returns)
GROUP BY ticker
"""

_VERSIONS_CTE = f"""{DELIVERIES_CTE},
versions AS (
    SELECT ticker, date, {_VALUE_COLUMNS}, NULL::BIGINT AS bar_id FROM daily_bars
    UNION ALL
    SELECT ticker, day, {_VALUE_COLUMNS}, bar_id FROM deliveries WHERE is_sound
)"""
_NEWEST_FIRST = "ingested_at DESC, bar_id DESC NULLS FIRST"

BARS_AS_KNOWN = f"""
WITH {_VERSIONS_CTE}
FROM versions WHERE ingested_at <= '2025-06-20 12:00'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {_NEWEST_FIRST}) = 1
"""

POINT_IN_TIME_SIGNALS = f"""
WITH RECURSIVE {_VERSIONS_CTE},
windows AS (
    SELECT concat_ws('/', run, is_known, v.ticker) AS ticker, v.ticker AS symbol, is_known,
           run::DATE AS run_date, date, open, high, low, close, volume
    FROM versions v, (VALUES (true), (false)) AS sides(is_known),
         range(TIMESTAMP '2025-06-02 12:00', TIMESTAMP '2025-07-02', INTERVAL 1 DAY) AS runs(run)
    WHERE isodow(run) <= 5 AND isodow(date) <= 5 AND run::DATE - date BETWEEN 1 AND 126
      AND (ingested_at <= run OR NOT is_known)
    QUALIFY row_number() OVER (
        PARTITION BY run, is_known, v.ticker, date ORDER BY {_NEWEST_FIRST}
    ) = 1
),
{build_returns_cte("windows")}, {FEATURES_CTE}
SELECT run_date, symbol AS ticker, count(k.close) AS bar_count, max(k.date) AS latest_date,
       arg_max(k.close, k.date) AS latest_close,
       arg_max(k.overall_signal, k.date) AS known_signal,
       arg_max(f.overall_signal, f.date) AS final_signal,
       count(*) - count(k.close) AS late_bars,
       count(*) FILTER (k.close <> f.close) AS restated_bars,
       known_signal <> final_signal AS is_revised
FROM (FROM features WHERE NOT is_known) f
LEFT JOIN (FROM features WHERE is_known) k USING (run_date, symbol, date)
GROUP BY run_date, symbol HAVING bar_count >= 20
"""


def _upsert_sql(target_filter: str, source_filter: str) -> str:
    """Build an ``UPSERT_DAILY_BARS`` subquery with a filter applied to each input table."""
    return f"""(
WITH daily_bars AS (FROM main.daily_bars WHERE {target_filter}),
     raw_bars AS (FROM main.raw_bars WHERE {source_filter})
FROM ({UPSERT_DAILY_BARS})
)"""


def _summaries_sql(bars: str) -> str:
    return f"""
WITH {build_returns_cte(bars)}, {ROLLING_CTE}
SELECT 'ticker' AS scope, ticker AS name, count(*) AS bar_count,
       {round_half_even("avg(r)", 6)} AS avg_daily_return, {round_half_even(spread("r"), 6)} AS return_std,
       {round_half_even(SHARPE, 4)} AS sharpe_ratio, count(*) FILTER (r > 0) AS up_days,
       count(*) FILTER (r < 0) AS down_days,
       {round_half_even("up_days / nullif(count(r), 0) * 100", 2)} AS win_rate
FROM returns GROUP BY ticker
UNION ALL BY NAME
SELECT 'sector' AS scope, sector AS name, count(*) AS bar_count,
       count(DISTINCT ticker) AS ticker_count, {round_half_even("100 * avg(r)", 4)} AS avg_return,
       {round_half_even("100 * avg(vol_20d)", 4)} AS avg_volatility,
       {round_half_even("fsum(dollar_volume)", 0)} AS total_dollar_volume
FROM rolled WHERE sector IS NOT NULL GROUP BY sector
"""


_IS_FIRST_LOAD = f"{to_utc('ingested_at')} < '2025-06-20 12:00:00'"

INCREMENTAL_SUMMARIES = f"""
SELECT 1 AS load_no, * FROM ({_summaries_sql(_upsert_sql("true", _IS_FIRST_LOAD))})
UNION ALL
SELECT 2, * FROM ({_summaries_sql(_upsert_sql("true", "true"))})
"""

ROLLING_LOOKBACK_SUMMARIES = _summaries_sql(f"(FROM daily_bars WHERE {IN_LOOKBACK})")

_IS_NOT_WITHDRAWN = "source IS DISTINCT FROM 'feed_cedar'"

WITHDRAW_FEED = f"""
WITH {build_returns_cte(_upsert_sql(_IS_NOT_WITHDRAWN, _IS_NOT_WITHDRAWN))}, {ROLLING_CTE}
SELECT ticker, date,
       CASE WHEN b.{_IS_NOT_WITHDRAWN} THEN 'kept' WHEN a.n IS NULL THEN 'deleted' ELSE 'replaced' END
           AS action,
       a.close, a.volume, a.source, a.ingested_at, a.daily_return, a.sma_20
FROM ({UPSERT_DAILY_BARS}) b LEFT JOIN rolled a USING (ticker, date)
"""

WITHDRAWAL_SUMMARIES = f"""
SELECT false AS is_withdrawn, * FROM ({_summaries_sql(_upsert_sql("true", "true"))})
UNION ALL
SELECT true, * FROM ({_summaries_sql(_upsert_sql(_IS_NOT_WITHDRAWN, _IS_NOT_WITHDRAWN))})
"""
