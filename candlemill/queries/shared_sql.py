"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries prioritize readability over performance and use different techniques from the Spark
code: full window frames, recursive CTEs and self-joins. Timestamps are returned as naive UTC.
"""

from __future__ import annotations


def round_half_even(expr: str, decimals: int) -> str:
    """Return SQL that rounds a double using half-to-even rounding."""
    return f"(round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals} + 0)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to naive UTC."""
    return f"({timestamp} AT TIME ZONE 'UTC')"


def last(window_size: int) -> str:
    """Return a window specification over each ticker's trailing ``window_size`` bars."""
    return f"(PARTITION BY ticker ORDER BY n ROWS {window_size - 1} PRECEDING)"


def spread(expr: str, over: str = "") -> str:
    """Return SQL for the sample standard deviation, which is exactly 0 for constant values."""
    over = f" OVER {over}" if over else ""
    return f"(stddev_samp({expr}){over} * (min({expr}){over} < max({expr}){over})::INT)"


def zscore(expr: str) -> str:
    """Return SQL for the rolling 30-bar z-score per ticker, rounded to three decimals."""
    score = (
        f"({expr} - avg({expr}) OVER {last(30)}) / nullif({spread(expr, last(30))}, 0)"
    )
    return f"CASE WHEN count({expr}) OVER {last(30)} = 30 THEN {round_half_even(score, 3)} END"


def build_returns_cte(
    bars: str, partition_by: str = "ticker", order: str = "date"
) -> str:
    """Build the ``returns`` CTE, adding row number ``n``, ``previous`` close and return ``r``."""
    return f"""
returns AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, lag(close) OVER w AS previous,
           close / lag(close) OVER w - 1 AS r
    FROM {bars} WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order})
)"""


SHARPE = f"coalesce(avg(r) / nullif({spread('r')}, 0) * sqrt(252), 0)"
TOTAL_RETURN_PCT = round_half_even(
    "(arg_max(close, date) / arg_min(close, date) - 1) * 100", 4
)
HISTORY_RUN = "TIMESTAMP '2025-06-16 12:00:00'"
IN_LOOKBACK = "date BETWEEN '2025-02-07' AND '2025-06-12' AND isodow(date) <= 5"

RETURNS_CTE = build_returns_cte("daily_bars")
RECENT_RETURNS_CTE = build_returns_cte(f"(FROM daily_bars WHERE {IN_LOOKBACK})")

MEMBERS_CTE = """
members AS (
    SELECT DISTINCT universe_id, coalesce(lookback_days, 90) AS lookback, ticker
    FROM universes, unnest(tickers) AS listed(ticker) WHERE ticker IS NOT NULL
)"""

EMA_CTE = """
smoothed AS (
    SELECT ticker, n, close AS ema_12, close AS ema_26, 0::DOUBLE AS gains, 0::DOUBLE AS losses
    FROM returns WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n, ema_12 + (close - ema_12) * 2 / 13, ema_26 + (close - ema_26) * 2 / 27,
           gains * 13 / 14 + greatest(close - previous, 0),
           losses * 13 / 14 + greatest(previous - close, 0)
    FROM smoothed s JOIN returns b ON b.ticker = s.ticker AND b.n = s.n + 1
)"""

_VWAP = f"sum((high + low + close) / 3 * volume) OVER {last(20)} / sum(volume) OVER {last(20)}"
_BAND_POSITION = "least(greatest((close - bb_lower) / (bb_upper - bb_lower), 0), 1)"

ROLLING_CTE = f"""
rolled AS (
    SELECT *, sma_20 AS bb_mid, sma_20 + 2 * sd AS bb_upper, sma_20 - 2 * sd AS bb_lower,
           (bb_upper - bb_lower) / sma_20 AS bb_width,
           CASE WHEN bb_upper > bb_lower THEN {round_half_even(_BAND_POSITION, 4)} END AS bb_pct_rank,
           coalesce(close - sma_20 > 1e-7, false)::INT AS above_sma20,
           coalesce(close - sma_50 > 1e-7, false)::INT AS above_sma50,
           coalesce(abs(return_zscore) > 2.5, false)::INT AS is_price_anomaly,
           coalesce(abs(volume_zscore) > 2.5, false)::INT AS is_volume_anomaly,
           greatest(is_price_anomaly, is_volume_anomaly) AS is_any_anomaly
    FROM (
        SELECT *, r AS daily_return, coalesce(ln(close / previous), 0) AS log_return,
               high - low AS daily_range, (high - low) / close AS daily_range_pct,
               close * volume AS dollar_volume, open - previous AS gap_open,
               (close > open)::INT AS is_up_day, (high + low + close) / 3 AS typical_price,
               CASE WHEN n >= 10 THEN avg(close) OVER {last(10)} END AS sma_10,
               CASE WHEN n >= 20 THEN avg(close) OVER {last(20)} END AS sma_20,
               CASE WHEN n >= 30 THEN avg(close) OVER {last(50)} END AS sma_50,
               CASE WHEN n >= 21 THEN {spread("r", last(20))} * sqrt(252) END AS vol_20d,
               CASE WHEN n >= 20 THEN {round_half_even(_VWAP, 4)} END AS vwap_20d,
               {spread("close", last(20))} AS sd,
               {zscore("r")} AS return_zscore, {zscore("volume")} AS volume_zscore
        FROM returns
    )
)"""

FEATURES_CTE = f"""{EMA_CTE}, {ROLLING_CTE},
features AS (
    SELECT *, ema_12 - ema_26 AS macd, if(macd > 0, 'bullish', 'bearish') AS macd_signal,
           CASE WHEN n < 15 THEN NULL WHEN losses = 0 THEN 0
                ELSE {round_half_even("100 - 100 / (1 + gains / losses)", 2)} END AS rsi_14,
           CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 > 55 THEN 'strong'
                WHEN rsi_14 > 45 THEN 'neutral' WHEN rsi_14 > 30 THEN 'weak'
                WHEN rsi_14 > 0 THEN 'oversold' END AS rsi_signal,
           CASE WHEN bb_pct_rank > 0.8 THEN 'overbought'
                WHEN bb_pct_rank > 0 AND bb_pct_rank < 0.2 THEN 'oversold'
                ELSE 'neutral' END AS bb_signal,
           if(coalesce(rsi_signal IN ('neutral', 'strong'), false)::INT + (macd > 0)::INT
              + (bb_signal = 'neutral')::INT >= 2, 'bullish', 'bearish') AS overall_signal
    FROM rolled JOIN smoothed USING (ticker, n)
)"""

DELIVERIES_CTE = r"""
deliveries AS (
    SELECT *,
           (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
               + (volume IS NULL)::INT AS empty_cells,
           coalesce(high < low OR open < low OR open > high OR close < low OR close > high
                    OR close <= 0, false) AS bad_prices,
           coalesce(volume <= 0, false) AS bad_volume,
           coalesce(ticker <> '' AND day IS NOT NULL AND isfinite(high) AND isfinite(low)
                    AND open BETWEEN low AND high AND close BETWEEN low AND high
                    AND close > 0 AND volume > 0, false) AS is_sound
    FROM (
        SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
                          if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close),
               if(regexp_full_match(date, '\d{4}-\d{2}-\d{2}'), try_cast(date AS DATE), NULL) AS day
        FROM raw_bars
    )
)"""

GATE_RESULTS_CTE = f"""{DELIVERIES_CTE},
verdicts AS (
    SELECT extract_id, count(bar_id) AS row_count,
           coalesce(sum(empty_cells), 0)::BIGINT AS null_cells,
           count(*) FILTER (bad_prices) AS price_violations,
           count(*) FILTER (bad_volume) AS volume_violations,
           count(DISTINCT ticker) FILTER (ticker_rows < 20) AS short_tickers,
           count(*) FILTER (copy_no > 1) AS duplicate_rows,
           max(day) AS latest_date,
           coalesce(max(day) >= {to_utc("started_at")} - INTERVAL 7 DAYS, false) AS is_fresh,
           is_fresh AND null_cells + price_violations + volume_violations + short_tickers
               + duplicate_rows = 0 AS passed
    FROM extract_runs LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY extract_id, ticker) AS ticker_rows,
               row_number() OVER (PARTITION BY extract_id, ticker, date) AS copy_no
        FROM deliveries
    ) USING (extract_id)
    GROUP BY extract_id, started_at
)"""
