"""DuckDB SQL equivalents of :mod:`candlemill.queries.research`, where expressible in SQL."""

from candlemill.queries.shared_sql import FEATURES_CTE, RETURNS_CTE, ROLLING_CTE

SIGNAL_BACKTEST = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE},
positions AS (
    SELECT *, lag(overall_signal, 1, '') OVER w = 'bullish' AS held,
           lag(overall_signal, 2, '') OVER w = 'bullish' AS held_before
    FROM features WINDOW w AS (PARTITION BY ticker ORDER BY n)
)
SELECT ticker, count(*) FILTER (held) AS held_days,
       count(*) FILTER (held AND NOT held_before) AS entries,
       count(*) FILTER (held AND r > 0) AS winning_days,
       product(if(held, 1 + r, 1)) AS strategy_growth,
       arg_max(close, n) / arg_min(close, n) AS hold_growth
FROM positions GROUP BY ticker HAVING count(*) >= 2
"""

RSI_FORWARD_RETURNS = f"""
WITH RECURSIVE {RETURNS_CTE}, {FEATURES_CTE},
outcomes AS (
    SELECT rsi_signal, horizon, later.close / b.close - 1 AS outcome
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM features WHERE rsi_signal IS NOT NULL) b
    JOIN returns later ON later.ticker = b.ticker AND later.n = b.n + horizon
)
SELECT rsi_signal, horizon, count(*) AS sample_count, avg(outcome) AS mean_return,
       median(outcome) AS median_return, avg((outcome > 0)::INT) AS win_share
FROM outcomes GROUP BY ALL
"""

SMA_CROSSOVERS = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE},
crossings AS (
    SELECT *, if(sma_20 > sma_50, 'up', 'down') AS direction
    FROM rolled WHERE abs(sma_20 - sma_50) > 1e-7
    QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY n)
)
SELECT ticker, date, direction, close, sma_20, sma_50,
       n - lag(n) OVER (PARTITION BY ticker ORDER BY n) AS bars_since_previous
FROM crossings
"""

TRAILING_STOP_EXITS = f"""
WITH held AS (
    SELECT e.ticker, e.date AS entry_date, b.date, row_number() OVER w AS bar_count,
           e.close AS entry_close, max(b.close) OVER w AS peak_close, b.close AS last_close
    FROM ({SMA_CROSSOVERS}) e JOIN daily_bars b ON b.ticker = e.ticker AND b.date >= e.date
    WHERE direction = 'up'
    WINDOW w AS (PARTITION BY e.ticker, e.date ORDER BY b.date)
),
marked AS (SELECT *, if(last_close / peak_close <= 0.9, date, NULL) AS exit_date FROM held)
SELECT ticker, entry_date, exit_date, bar_count, entry_close, peak_close, last_close,
       100 * (last_close / entry_close - 1) AS total_return_pct
FROM marked
QUALIFY row_number() OVER (PARTITION BY ticker, entry_date ORDER BY exit_date, date DESC) = 1
"""

CROSSOVER_SWEEP = f"""
WITH {RETURNS_CTE},
positions AS (
    SELECT *, avg(close) OVER (w ROWS BETWEEN fast_bars PRECEDING AND 1 PRECEDING)
              - avg(close) OVER (w ROWS BETWEEN slow_bars PRECEDING AND 1 PRECEDING) > 1e-7 AS held
    FROM (
        SELECT *, unnest([30, 50, 100]) AS slow_bars
        FROM (SELECT *, unnest([5, 10, 20]) AS fast_bars FROM returns)
    )
    WINDOW w AS (PARTITION BY fast_bars, slow_bars, ticker ORDER BY n)
),
outcomes AS (
    SELECT fast_bars, slow_bars, count(*) FILTER (held) AS days,
           product(if(held, close / previous, 1)) AS growth
    FROM positions WHERE n > 100 GROUP BY fast_bars, slow_bars, ticker
)
SELECT fast_bars, slow_bars, count(*) AS ticker_count, sum(days)::BIGINT AS held_days,
       avg(growth) AS mean_growth, median(growth) AS median_growth, min(growth) AS worst_growth
FROM outcomes GROUP BY ALL
"""

ANOMALY_EVENT_STUDY = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE},
excesses AS (
    SELECT ticker, n, r - avg(r) OVER (PARTITION BY date) AS excess FROM returns WHERE n > 1
)
SELECT if(return_zscore > 0, 'up', 'down') AS direction, (near.n - event.n)::INT AS bar_offset,
       count(*) AS event_count, avg(excess) AS mean_excess, stddev_samp(excess) AS excess_std
FROM rolled event JOIN excesses near USING (ticker)
WHERE abs(return_zscore) > 2.5 AND near.n - event.n BETWEEN -5 AND 10
GROUP BY ALL
"""

MOMENTUM_QUINTILES = """
WITH scores AS (
    SELECT ticker, date, close / lag(close, 20) OVER w - 1 AS momentum,
           lead(close) OVER w / close - 1 AS next_return
    FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY momentum, ticker) - 1 AS number,
           count(*) OVER (PARTITION BY date) AS n
    FROM scores WHERE momentum IS NOT NULL
)
SELECT date, (5 * number // n + 1)::INT AS quintile, count(*) AS ticker_count,
       min(momentum) AS min_momentum, max(momentum) AS max_momentum,
       avg(next_return) AS mean_next_return
FROM ranks WHERE n >= 5 GROUP BY ALL
"""
