"""DuckDB reference queries for :mod:`candlemill.queries.features`."""

from candlemill import schemas
from candlemill.queries.shared_sql import (
    FEATURES_CTE,
    HISTORY_RUN,
    RETURNS_CTE,
    ROLLING_CTE,
    last,
    round_half_even,
    to_utc,
)

FEATURE_TABLE = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, date, open, high, low, close, volume, sector, source,
       {to_utc("ingested_at")} AS ingested_at, {", ".join(schemas.FEATURES.names)},
       '1.0.0' AS job_version, {HISTORY_RUN} AS transformed_at
FROM features
"""

PRICE_FEATURES = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT ticker, date, daily_return, log_return, gap_open, daily_range, daily_range_pct,
       dollar_volume, typical_price, is_up_day
FROM rolled
"""

MOVING_AVERAGES = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT ticker, date, sma_10, sma_20, sma_50, vol_20d, above_sma20, above_sma50 FROM rolled
"""

EMA_MACD = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, date, ema_12, ema_26, macd, macd_signal FROM features
"""

RSI = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, date, rsi_14, rsi_signal FROM features
"""

VWAP_AND_BANDS = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT ticker, date, vwap_20d, bb_mid, bb_upper, bb_lower, bb_width, bb_pct_rank FROM rolled
"""

ANOMALY_FLAGS = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT ticker, date, return_zscore, volume_zscore, is_price_anomaly, is_volume_anomaly,
       is_any_anomaly
FROM rolled
"""

ANOMALY_COUNTS = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT if(grouping(b.ticker) = 1, 'all', 'ticker') AS scope, coalesce(b.ticker, '*') AS ticker,
       count(*) AS bar_count, count(*) FILTER (is_price_anomaly = 1) AS price_anomalies,
       count(*) FILTER (is_volume_anomaly = 1) AS volume_anomalies,
       count(*) FILTER (is_any_anomaly = 1) AS anomaly_days
FROM rolled b GROUP BY ROLLUP (b.ticker)
"""

DRAWDOWN_SERIES = f"""
WITH {RETURNS_CTE}
SELECT ticker, date, growth, max(growth) OVER w AS peak, growth / max(growth) OVER w - 1 AS drawdown
FROM (SELECT *, close / first(close) OVER (PARTITION BY ticker ORDER BY n) AS growth FROM returns)
WHERE n > 1 WINDOW w AS (PARTITION BY ticker ORDER BY n)
"""

DRAWDOWN_EPISODES = f"""
WITH {RETURNS_CTE},
under_water AS (
    FROM returns WHERE n > 1 QUALIFY close < max(close) OVER (PARTITION BY ticker ORDER BY n)
),
episodes AS (
    SELECT ticker, min(n) AS first_n, max(n) AS last_n, min(close) AS trough_close,
           first(date ORDER BY close, date) AS trough_date
    FROM (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM under_water)
    GROUP BY ticker, run
)
SELECT e.ticker, peak.date AS peak_date, peak.close AS peak_close, trough_date, trough_close,
       100 * (trough_close / peak.close - 1) AS depth_pct, last_n - first_n + 1 AS bars_under_water,
       recovery.date AS recovery_date
FROM episodes e
JOIN returns peak ON peak.ticker = e.ticker AND peak.n = first_n - 1
LEFT JOIN returns recovery ON recovery.ticker = e.ticker AND recovery.n = last_n + 1
"""

RANGE_VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT ticker, date, greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range,
       CASE WHEN n >= 14 THEN avg(true_range) OVER {last(14)} END AS atr_14,
       CASE WHEN n >= 14 AND min(low) OVER {last(14)} > 0 THEN
           sqrt(252 * avg(if(low > 0, ln(high / low) ^ 2, 0)) OVER {last(14)} / (4 * ln(2)))
       END AS parkinson_vol_14d
FROM returns
"""

FEATURE_DRIFT = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE},
binned AS (
    SELECT feature, date_trunc('month', date)::DATE AS month_start,
           least(greatest(floor((x - lowest) * 10 / width), 0), 9) AS found
    FROM features, LATERAL (VALUES
        ('daily_return', daily_return, -5e-2, 1e-1), ('vol_20d', vol_20d, 0, 1),
        ('rsi_14', rsi_14, 0, 100), ('bb_pct_rank', bb_pct_rank, 0, 1),
        ('volume_zscore', volume_zscore, -2.5, 5)
    ) AS inputs(feature, x, lowest, width)
    WHERE x IS NOT NULL
),
shares AS (
    SELECT feature, month_start, count(*) AS value_count,
           (count(*) FILTER (found = bin) + 5e-1) / (count(*) + 5) AS share,
           lag(share) OVER w AS earlier, lag(month_start) OVER w AS compared_with
    FROM binned, range(10) AS bins(bin) GROUP BY feature, month_start, bin
    WINDOW w AS (PARTITION BY feature, bin ORDER BY month_start)
)
SELECT feature, month_start, value_count, compared_with,
       sum((share - earlier) * ln(share / earlier)) AS stability_index
FROM shares GROUP BY ALL
"""

HOLDING_PERIOD_DRAWDOWNS = """
WITH bars AS (SELECT ticker, date, close, date_trunc('month', date)::DATE AS month FROM daily_bars),
held AS (
    SELECT b.*, s.month AS from_month, row_number() OVER w AS n, first(close) OVER w AS bought
    FROM (SELECT DISTINCT ticker, month FROM bars) s
    JOIN bars b ON b.ticker = s.ticker AND b.month >= s.month
    WINDOW w AS (PARTITION BY b.ticker, s.month ORDER BY date)
),
peaks AS (
    SELECT *, max(close) FILTER (n > 1) OVER (PARTITION BY ticker, from_month ORDER BY n) AS peak
    FROM held
)
SELECT ticker, from_month, month AS to_month, max(n) AS bar_count,
       if(max(n) > 1, 100 * (arg_max(close / bought, n) - 1), NULL) AS total_return_pct,
       100 * (min(min(close / peak)) OVER (PARTITION BY ticker, from_month ORDER BY month) - 1)
           AS max_drawdown_pct
FROM peaks GROUP BY ticker, from_month, month
"""


def _robust_score_sql(value: str, window: str) -> str:
    median = f"list_median({window})"
    mad = f"list_median([abs(x - {median}) FOR x IN {window}])"
    score = round_half_even(f"({value} - {median}) / (1.4826 * {mad})", 3)
    return f"CASE WHEN list_count({window}) = 30 AND {mad} >= 1e-12 THEN {score} END"


ROBUST_ANOMALIES = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT ticker, date, {_robust_score_sql("r", "moves")} AS return_score,
       {_robust_score_sql("volume", "volumes")} AS volume_score,
       coalesce(abs(return_score) > 2.5 OR abs(volume_score) > 2.5, false)::INT AS is_anomaly,
       is_anomaly * (1 - is_any_anomaly) AS is_hidden
FROM (
    SELECT *, list(r) OVER {last(30)} AS moves, list(volume::DOUBLE) OVER {last(30)} AS volumes
    FROM rolled
)
"""
