"""DuckDB SQL batch equivalents of the queries in :mod:`candlemill.queries.live`."""

from candlemill.queries.shared_sql import (
    DELIVERIES_CTE,
    FEATURES_CTE,
    RETURNS_CTE,
    ROLLING_CTE,
    EMA_CTE,
    build_returns_cte,
    to_utc,
    zscore,
)

_SLICES = f"""
slices AS (
    SELECT DISTINCT slice_id, ticker, {to_utc("bar_time")} AS bar_time, open, high, low, close, volume,
           {to_utc("i.bar_time")}::DATE AS date, {to_utc("ingested_at")} AS ingested,
           (epoch_us(ingested_at) - epoch_us(i.bar_time)) / 60e6 AS minutes_late,
           isfinite(close) AND close > 0 AS is_priced
    FROM intraday_bars i WHERE ticker IS NOT NULL AND i.bar_time IS NOT NULL
)"""
_PROMPT_TRADES = "(FROM slices WHERE is_priced AND volume > 0 AND minutes_late <= 10)"

INTRADAY_MACD = f"""
WITH RECURSIVE {_SLICES}, {build_returns_cte("(FROM slices WHERE is_priced)", order="bar_time, slice_id")},
{EMA_CTE}
SELECT slice_id, ticker, bar_time, ema_12, ema_26, ema_12 - ema_26 AS macd
FROM returns JOIN smoothed USING (ticker, n)
"""

INTRADAY_RUNNING_VWAP = f"""
WITH {_SLICES}
SELECT slice_id, ticker, bar_time, (sum(volume) OVER w)::BIGINT AS day_volume,
       sum((high + low + close) / 3 * volume) OVER w / sum(volume) OVER w AS day_vwap,
       close / max(close) OVER w - 1 AS day_drawdown
FROM slices WHERE is_priced AND isfinite(high) AND isfinite(low) AND volume > 0
WINDOW w AS (PARTITION BY ticker, date ORDER BY bar_time, slice_id)
"""

INTRADAY_BAND_BREACHES = f"""
WITH {_SLICES}, {RETURNS_CTE}, {ROLLING_CTE}
SELECT s.ticker, s.date, b.date AS band_date, bb_upper, bb_lower, count(*) AS slice_count,
       count(*) FILTER (s.close - bb_upper > 1e-7) AS above_count,
       count(*) FILTER (bb_lower - s.close > 1e-7) AS below_count,
       min(bar_time) FILTER (greatest(s.close - bb_upper, bb_lower - s.close) > 1e-7)
           AS first_breach_at
FROM slices s ASOF JOIN rolled b ON s.ticker = b.ticker AND s.date > b.date
WHERE is_priced AND n >= 20 GROUP BY ALL
"""

STREAM_INGEST_BARS = f"""
WITH {DELIVERIES_CTE}
SELECT DISTINCT bar_id, extract_id, d.ticker, day AS date, open, high, low, close, volume,
       if(s.ticker IS NULL, 'Unknown', s.sector) AS sector, source,
       {to_utc("ingested_at")} AS ingested_at
FROM deliveries d LEFT JOIN ticker_sectors s ON s.ticker = d.ticker WHERE is_sound
"""

STREAM_SIGNAL_REFRESH = f"""
WITH RECURSIVE {DELIVERIES_CTE},
winners AS (
    SELECT * REPLACE (day AS date) FROM deliveries WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY ingested_at DESC, bar_id DESC) = 1
), {build_returns_cte("winners")}, {FEATURES_CTE}
SELECT ticker, n AS bar_count, date AS latest_date, close AS latest_close, sma_20, macd, macd_signal
FROM features QUALIFY n = max(n) OVER (PARTITION BY ticker)
"""

STREAM_QUALITY_MONITOR = f"""
WITH {DELIVERIES_CTE}
SELECT date_trunc('hour', {to_utc("ingested_at")}) AS hour_start,
       coalesce(source, 'Unknown') AS source, count(*) AS row_count,
       sum(empty_cells)::BIGINT AS null_cells,
       count(*) FILTER (bad_prices) AS price_violations,
       count(*) FILTER (bad_volume) AS volume_violations, max(day) AS latest_date,
       null_cells + price_violations + volume_violations = 0 AS passed
FROM deliveries GROUP BY 1, 2
"""

STREAM_EXTRACT_DEADLINES = f"""
SELECT extract_id, {to_utc("run.started_at")} AS started_at,
       count(DISTINCT bar_id) FILTER (ingested_at <= run.started_at + INTERVAL 30 MINUTES)
           AS on_time_bars,
       count(DISTINCT bar_id) - on_time_bars AS late_bars,
       min({to_utc("ingested_at")}) AS first_ingested_at,
       CASE WHEN late_bars > 0 THEN 'late' WHEN on_time_bars > 0 THEN 'on_time' ELSE 'missing' END
           AS status
FROM extract_runs run LEFT JOIN raw_bars USING (extract_id) GROUP BY extract_id, run.started_at
"""

STREAM_INDICATORS = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE}
SELECT ticker, date, daily_return, sma_20, ema_12, ema_26, macd, rsi_14 FROM features
"""

STREAM_DAILY_BARS = f"""
WITH {_SLICES}
SELECT ticker, date, first(open ORDER BY bar_time, slice_id) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY bar_time, slice_id) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS slice_count
FROM slices
WHERE is_priced AND isfinite(open) AND isfinite(high) AND isfinite(low) AND volume > 0
  AND minutes_late <= 240
GROUP BY ticker, date
"""

STREAM_ANOMALY_ALERTS = f"""
WITH {_SLICES}, {build_returns_cte(_PROMPT_TRADES, order="bar_time, slice_id")}
SELECT slice_id, ticker, bar_time, {zscore("r")} AS return_zscore,
       {zscore("volume")} AS volume_zscore
FROM returns QUALIFY abs(return_zscore) > 2.5 OR abs(volume_zscore) > 2.5
"""

STREAM_SECTOR_TURNOVER = f"""
WITH {_SLICES}
SELECT time_bucket(INTERVAL 10 MINUTES, bar_time) - to_minutes(back) AS window_start,
       coalesce(sector, 'Unknown') AS sector, count(*) AS slice_count,
       sum(volume)::BIGINT AS total_volume, fsum(close * volume) AS dollar_volume
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM {_PROMPT_TRADES})
LEFT JOIN ticker_sectors USING (ticker)
GROUP BY 1, 2
"""

STREAM_FEED_SESSIONS = f"""
WITH {_SLICES},
marked AS (
    SELECT *, bar_time > lag(bar_time) OVER (PARTITION BY ticker ORDER BY bar_time)
                         + INTERVAL 15 MINUTES AS is_new
    FROM slices WHERE minutes_late <= 240
)
SELECT ticker, min(bar_time) AS session_start, max(bar_time) AS session_end,
       count(*) AS slice_count,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY ticker ORDER BY bar_time) AS session_no
    FROM marked
)
GROUP BY ticker, session_no
"""

STREAM_CLOSED_CANDLES = f"""
WITH {_SLICES}
SELECT ticker, time_bucket(INTERVAL 30 MINUTES, bar_time) AS candle_start,
       first(open ORDER BY bar_time, slice_id) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_time, slice_id) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS slice_count
FROM slices
WHERE is_priced AND isfinite(open) AND isfinite(high) AND isfinite(low) AND volume > 0
  AND minutes_late >= 0 AND ingested < candle_start + INTERVAL 40 MINUTES
GROUP BY ticker, candle_start
"""

STREAM_TREND_REVERSALS = f"""
WITH RECURSIVE {RETURNS_CTE},
trends AS (
    SELECT ticker, n, date, close, false AS turned, true AS rising, {{d: date, c: close}} AS best,
           {{d: date, c: close}} AS best_before
    FROM returns WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n, b.date, b.close,
           if(rising, b.close <= best.c * 0.9e0, b.close >= best.c * 1.1e0) AS turns,
           rising <> turns,
           if(turns OR if(rising, b.close > best.c, b.close < best.c),
              {{d: b.date, c: b.close}}, best),
           best
    FROM trends t JOIN returns b ON b.ticker = t.ticker AND b.n = t.n + 1
)
SELECT ticker, date, if(rising, 'up', 'down') AS direction, close, best_before.d AS pivot_date,
       best_before.c AS pivot_close
FROM trends WHERE turned
"""

INTRADAY_REALIZED_RISK = f"""
WITH {_SLICES},
prices AS (
    SELECT ticker, date, minute, last(close ORDER BY bar_time, slice_id) AS price
    FROM slices, range(810, 1201, 5) AS marks(minute)
    WHERE is_priced AND bar_time <= date + to_minutes(minute)
    GROUP BY ALL
),
steps AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY ticker, date ORDER BY minute)) AS r
    FROM prices QUALIFY r IS NOT NULL
)
SELECT s.ticker, date, count(*) AS return_count, sqrt(252 * sum(s.r * s.r)) AS realized_vol,
       sum(s.r * m.r) / nullif(sum(m.r * m.r), 0) AS realized_beta
FROM steps s LEFT JOIN (FROM steps WHERE ticker = 'OMNIDX') m USING (date, minute)
GROUP BY ALL
"""

FEED_LATENCY = f"""
SELECT coalesce(source, 'Unknown') AS source, {to_utc("ingested_at")}::DATE AS date,
       count(*) - count(delay) AS undated_slices, count(*) FILTER (delay < 0) AS early_slices,
       count(*) FILTER (delay BETWEEN 0 AND 600) AS prompt_slices,
       count(*) FILTER (delay > 600 AND delay <= 14400) AS late_slices,
       count(*) FILTER (delay > 14400) AS expired_slices,
       avg(delay) FILTER (delay >= 0) AS mean_delay_seconds,
       max(delay) FILTER (delay >= 0) AS max_delay_seconds
FROM (
    SELECT DISTINCT *, (epoch_us(ingested_at) - epoch_us(bar_time)) / 1e6 AS delay
    FROM intraday_bars
)
GROUP BY ALL
"""

STREAM_STALE_ALERTS = f"""
WITH {DELIVERIES_CTE},
instants AS (
    SELECT ticker, {to_utc("ingested_at")} AS time, max(day) + INTERVAL 7 DAYS AS expiry
    FROM deliveries WHERE ticker <> '' AND day IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT ticker, time, max(expiry) OVER w AS expiry, lead(time) OVER w AS next_time
    FROM instants WINDOW w AS (PARTITION BY ticker ORDER BY time)
),
periods AS (
    SELECT *, count(*) FILTER (time <= expiry) OVER (PARTITION BY ticker ORDER BY time) AS period
    FROM spans
)
SELECT ticker, min(greatest(time, expiry)) AS stale_from, min(expiry)::DATE - 7 AS latest_date,
       last(next_time ORDER BY time) AS recovered_at
FROM periods
WHERE expiry < coalesce(next_time, (SELECT max({to_utc("ingested_at")}) FROM raw_bars))
GROUP BY ticker, period
"""
