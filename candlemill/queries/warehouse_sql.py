"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.warehouse`."""

from candlemill.queries.quality_sql import QUALITY_REPORT
from candlemill.queries.shared_sql import (
    DELIVERIES_CTE,
    FEATURES_CTE,
    HISTORY_RUN,
    IN_LOOKBACK,
    RETURNS_CTE,
    ROLLING_CTE,
    SHARPE,
    TOTAL_RETURN_PCT,
    GATE_RESULTS_CTE,
    build_returns_cte,
    round_half_even,
    spread,
)
from candlemill.schemas import FACT_FEATURES

_COMPANY_NAME = "if(m.ticker IS NULL, b.ticker, m.company_name)"


def _table_row_counts_sql(bars: str) -> str:
    return f"""
UNPIVOT (
    SELECT count(*) AS fact_daily_prices, count(DISTINCT ticker) AS dim_tickers,
           count(DISTINCT ticker) AS analytics_returns, count(DISTINCT sector) AS analytics_sector,
           count(DISTINCT ticker) AS analytics_signals
    FROM {bars}
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
"""


EXTRACT_UNIVERSE = f"""
SELECT b.ticker, date, open, high, low, close, volume,
       if(s.ticker IS NULL, 'Unknown', s.sector) AS sector, source,
       TIMESTAMP '2025-06-13 12:00:00' AS ingested_at
FROM daily_bars b LEFT JOIN ticker_sectors s ON s.ticker = b.ticker
WHERE {IN_LOOKBACK} AND b.ticker IN (SELECT unnest(tickers) FROM universes)
"""

END_TO_END = f"""
WITH RECURSIVE {build_returns_cte(f"({EXTRACT_UNIVERSE})")}, {FEATURES_CTE}
SELECT b.ticker, {_COMPANY_NAME} AS company_name, count(*) AS fact_rows,
       {round_half_even("arg_max(close, date)", 4)} AS latest_close, {TOTAL_RETURN_PCT} AS total_return_pct,
       {round_half_even(SHARPE, 4)} AS sharpe_ratio, arg_max(overall_signal, date) AS overall_signal
FROM features b LEFT JOIN ticker_meta m ON m.ticker = b.ticker
GROUP BY 1, 2
QUALIFY min(count(*)) OVER () >= 20 AND max(max(date)) OVER () > '2025-06-06'
"""

RAW_TO_WAREHOUSE = f"""
WITH {GATE_RESULTS_CTE},
winners AS (
    SELECT ticker, day AS date, last(close ORDER BY ingested_at, bar_id) AS close
    FROM deliveries JOIN verdicts USING (extract_id)
    WHERE passed AND ticker IS NOT NULL AND day BETWEEN '2025-02-25' AND '2025-06-30'
      AND isodow(day) <= 5
    GROUP BY ticker, day
), {build_returns_cte("winners")}
SELECT b.ticker, {_COMPANY_NAME} AS company_name, count(*) AS fact_rows, max(date) AS latest_date,
       {round_half_even("arg_max(close, date)", 4)} AS latest_close, {TOTAL_RETURN_PCT} AS total_return_pct,
       {round_half_even(SHARPE, 4)} AS sharpe_ratio
FROM returns b LEFT JOIN ticker_meta m ON m.ticker = b.ticker
GROUP BY 1, 2
"""

QUALITY_GATE = f"""
WITH {DELIVERIES_CTE},
gate AS (
    SELECT bool_and(passed) AS passed,
           coalesce(list(check_name ORDER BY check_no) FILTER (NOT passed), []) AS failed_checks
    FROM ({QUALITY_REPORT})
),
keyed AS (SELECT count(*) FROM deliveries WHERE ticker IS NOT NULL AND day IS NOT NULL)
SELECT passed, failed_checks, (SELECT count(*) FROM raw_bars) AS audit_rows,
       if(passed, (FROM keyed), 0) AS staged_rows,
       if(passed, (FROM keyed), (SELECT count(*) FROM daily_bars)) AS fact_rows
FROM gate
"""

WAREHOUSE_FULL_REFRESH = (
    f"SELECT * FROM ({_table_row_counts_sql(f'daily_bars WHERE {IN_LOOKBACK}')})"
)

RESUME_STOPPED_RUN = f"""
SELECT *, if(row_count > 0, {HISTORY_RUN}, NULL) AS oldest_loaded_at,
       oldest_loaded_at AS newest_loaded_at
FROM ({_table_row_counts_sql("daily_bars")})
"""

FACT_DAILY_PRICES = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, date, open, high, low, close, volume, {", ".join(FACT_FEATURES)},
       '1.0.0' AS job_version, {HISTORY_RUN} AS loaded_at
FROM features
"""

DIM_TICKERS = f"""
SELECT DISTINCT b.ticker, {_COMPANY_NAME} AS company_name,
       if(m.ticker IS NULL, 'Unknown', m.sector) AS sector,
       if(m.ticker IS NULL, 'Unknown', m.exchange) AS exchange, {HISTORY_RUN} AS loaded_at
FROM daily_bars b LEFT JOIN ticker_meta m ON m.ticker = b.ticker
"""

ANALYTICS_RETURNS = f"""
WITH {RETURNS_CTE}
SELECT ticker, {round_half_even("avg(r)", 6)} AS avg_daily_return, {round_half_even(spread("r"), 6)} AS return_std,
       {round_half_even(SHARPE, 4)} AS sharpe_ratio,
       if(count(r) > 0, {TOTAL_RETURN_PCT}, NULL) AS total_return_pct,
       {round_half_even("100 * min(close / peak - 1)", 4)} AS max_drawdown_pct,
       {round_half_even(f"100 * sqrt(252) * {spread('r')}", 4)} AS annualized_vol,
       count(*) FILTER (r > 0) AS up_days, count(*) FILTER (r < 0) AS down_days,
       {round_half_even("up_days / nullif(count(r), 0) * 100", 2)} AS win_rate,
       {round_half_even("avg(close * volume) FILTER (n > 1)", 0)} AS avg_dollar_volume,
       {HISTORY_RUN} AS loaded_at
FROM (
    SELECT *, max(close) FILTER (n > 1) OVER (PARTITION BY ticker ORDER BY n) AS peak FROM returns
)
GROUP BY ticker
"""

ANALYTICS_SECTOR = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT sector, count(DISTINCT ticker) AS ticker_count, {round_half_even("100 * avg(r)", 4)} AS avg_return,
       {round_half_even("100 * avg(vol_20d)", 4)} AS avg_volatility,
       {round_half_even("fsum(dollar_volume)", 0)} AS total_dollar_volume, {HISTORY_RUN} AS loaded_at
FROM rolled WHERE sector IS NOT NULL GROUP BY sector
"""

ANALYTICS_SIGNALS = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, {round_half_even("close", 4)} AS latest_close, nullif(rsi_14, 0) AS latest_rsi,
       coalesce(rsi_signal, 'nan') AS rsi_signal, {round_half_even("nullif(macd, 0)", 4)} AS latest_macd,
       macd_signal, nullif(bb_pct_rank, 0) AS bb_pct_rank, bb_signal,
       (sum(is_any_anomaly) OVER (PARTITION BY ticker))::BIGINT AS anomaly_days, overall_signal,
       {HISTORY_RUN} AS loaded_at
FROM features QUALIFY n = max(n) OVER (PARTITION BY ticker)
"""

TOP_SHARPE = f"""
SELECT (row_number() OVER (ORDER BY sharpe_ratio DESC, ticker))::INT AS place, ticker, sharpe_ratio,
       total_return_pct, win_rate, annualized_vol
FROM ({ANALYTICS_RETURNS})
WHERE ticker IN (SELECT ticker FROM daily_bars GROUP BY ticker HAVING count(*) >= 20)
QUALIFY place <= 5
"""

SIGNAL_BOARD = f"""
SELECT ticker, latest_close, rsi_signal, macd_signal, overall_signal
FROM ({ANALYTICS_SIGNALS}) ORDER BY ticker
"""

PRUNED_EXTRACT = EXTRACT_UNIVERSE


def _ticker_report_sql(run_name: str, run_time: str, load_predicate: str) -> str:
    return f"""
WITH daily_bars AS (FROM all_bars WHERE {load_predicate})
SELECT '{run_name}' AS run_name, ticker, company_name, d.sector, fact_rows, latest_date,
       sharpe_ratio, overall_signal, avg_return AS sector_avg_return, {run_time} AS loaded_at
FROM (SELECT ticker, count(*) AS fact_rows, max(date) AS latest_date FROM daily_bars GROUP BY 1)
JOIN ({DIM_TICKERS}) d USING (ticker)
JOIN ({ANALYTICS_RETURNS}) USING (ticker)
JOIN ({ANALYTICS_SIGNALS}) USING (ticker)
LEFT JOIN ({ANALYTICS_SECTOR}) s ON s.sector = d.sector
"""


PUBLISH_SQL_WAREHOUSE = f"""
WITH all_bars AS (FROM daily_bars)
FROM ({_ticker_report_sql("A", "TIMESTAMP '2025-06-02 12:00:00'", "date < '2025-06-02'")})
UNION ALL
FROM ({_ticker_report_sql("B", HISTORY_RUN, "true")})
"""

QUARTERLY_RETURNS = f"""
WITH daily_bars AS (
    SELECT * REPLACE (
        struct_pack(symbol := ticker, period := date_trunc('quarter', date)::DATE) AS ticker
    )
    FROM main.daily_bars
)
SELECT ticker.symbol AS ticker, ticker.period AS period, * EXCLUDE (ticker, loaded_at)
FROM ({ANALYTICS_RETURNS})
JOIN (SELECT ticker, count(*) AS bar_count FROM daily_bars GROUP BY ticker) USING (ticker)
"""
