"""DuckDB SQL equivalents of the queries in :mod:`candlemill.queries.market`, where expressible."""

from candlemill.queries.shared_sql import RETURNS_CTE, ROLLING_CTE, last, spread, to_utc

MARKET_BREADTH = f"""
WITH {RETURNS_CTE}, {ROLLING_CTE}
SELECT date, count(*) AS ticker_count, count(*) FILTER (close > previous) AS advancers,
       count(*) FILTER (close < previous) AS decliners,
       count(*) FILTER (close = previous) AS unchanged,
       (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line,
       sum(above_sma20)::BIGINT AS above_sma20,
       count(*) FILTER (n > 50 AND close > highest) AS new_highs,
       count(*) FILTER (n > 50 AND close < lowest) AS new_lows
FROM (
    SELECT *, max(close) OVER w AS highest, min(close) OVER w AS lowest FROM rolled
    WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
GROUP BY date
"""

DAILY_TOP_MOVERS = f"""
WITH {RETURNS_CTE},
entries AS (
    SELECT *, 'gainers' AS board, -r AS rank_key FROM returns WHERE r > 0
    UNION ALL SELECT *, 'losers', r FROM returns WHERE r < 0
    UNION ALL SELECT *, 'most_traded', -close * volume FROM returns
)
SELECT date, board,
       (row_number() OVER (PARTITION BY date, board ORDER BY rank_key, ticker))::INT AS place,
       ticker, r AS daily_return, close * volume AS dollar_volume
FROM entries QUALIFY place <= 5
"""

SECTOR_INDEX = f"""
WITH {RETURNS_CTE}
SELECT sector, date, count(*) AS member_count, avg(r) AS equal_return,
       sum(r * weight) / sum(weight) AS weighted_return,
       100 * product(1 + equal_return) OVER w AS equal_level,
       100 * product(1 + weighted_return) OVER w AS weighted_level
FROM (SELECT *, lag(close * volume) OVER (PARTITION BY ticker ORDER BY n) AS weight FROM returns)
WHERE n > 1 AND sector IS NOT NULL
GROUP BY sector, date WINDOW w AS (PARTITION BY sector ORDER BY date)
"""

TURNOVER_BY_LISTING = f"""
WITH listed AS (
    SELECT b.ticker, date, close * volume AS turnover,
           CASE WHEN c.ticker IS NULL THEN [m.exchange, m.sector]
                WHEN NOT is_deleted THEN [c.exchange, c.sector] END AS listing
    FROM daily_bars b
    LEFT JOIN ticker_meta m ON m.ticker = b.ticker
    LEFT JOIN ticker_changes c ON c.ticker = b.ticker AND {to_utc("changed_at")} <= date
    QUALIFY row_number() OVER (
        PARTITION BY b.ticker, date ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT date_trunc('month', date)::DATE AS month_start, coalesce(listing[1], 'Unknown') AS exchange,
       coalesce(listing[2], 'Unknown') AS sector, count(*) AS bar_count,
       count(DISTINCT ticker) AS ticker_count, fsum(turnover) AS dollar_volume
FROM listed GROUP BY ALL
"""

TURNOVER_CUBE = f"""
WITH {RETURNS_CTE},
facts AS (
    SELECT ticker, coalesce(m.sector, 'Unknown') AS s, coalesce(exchange, 'Unknown') AS e,
           year(date)::INT AS y, close * volume AS turnover, r
    FROM returns LEFT JOIN ticker_meta m USING (ticker)
)
SELECT grouping(s, e, y)::INT AS total_level, coalesce(s, '*') AS sector,
       coalesce(e, '*') AS exchange, coalesce(y, 0) AS trade_year, count(*) AS bar_count,
       count(DISTINCT ticker) AS ticker_count, fsum(turnover) AS dollar_volume, avg(r) AS avg_return
FROM facts GROUP BY CUBE (s, e, y) HAVING count(*) > 0
"""

RESAMPLE_BARS = """
WITH periods AS (
    SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
           arg_min(open, date) AS open, max(b.high) AS high, min(b.low) AS low,
           arg_max(b.close, date) AS close, sum(b.volume)::BIGINT AS volume, count(*) AS bar_count,
           sum((b.high + b.low + b.close) / 3 * b.volume) / sum(b.volume) AS vwap
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM daily_bars) b GROUP BY 1, 2, 3
)
SELECT *, close / lag(close) OVER (PARTITION BY ticker, grain ORDER BY period_start) - 1
              AS period_return
FROM periods
"""

ROLLING_BETA = f"""
WITH {RETURNS_CTE},
moments AS (
    SELECT ticker, date, avg(r) OVER {last(60)} AS own_mean, avg(m) OVER {last(60)} AS market_mean,
           {spread("r", last(60))} AS own, nullif({spread("m", last(60))}, 0) AS market,
           covar_samp(r, m) OVER {last(60)} AS covariance
    FROM returns JOIN (SELECT date, r AS m FROM returns WHERE ticker = 'OMNIDX') USING (date)
    WHERE ticker <> 'OMNIDX' AND r IS NOT NULL AND m IS NOT NULL
    QUALIFY count(*) OVER {last(60)} = 60
)
SELECT ticker, date, if(own = 0, 0, covariance) / market ** 2 AS beta,
       own_mean - beta * market_mean AS alpha, covariance / nullif(own, 0) / market AS correlation
FROM moments
"""

CLIPPED_SECTOR_VOLATILITY = f"""
WITH RECURSIVE {RETURNS_CTE},
clipping AS (
    SELECT sector, count(*) AS return_count, 0 AS repeats, list(r) AS kept
    FROM returns WHERE sector IS NOT NULL AND close <> previous GROUP BY sector
    UNION ALL
    SELECT sector, return_count, repeats + 1, [r FOR r IN kept IF abs(r - mean) <= reach] AS rest
    FROM (SELECT *, list_avg(kept) AS mean, 2.5 * list_stddev_samp(kept) AS reach FROM clipping)
    WHERE len(rest) < len(kept) AND list_min(kept) < list_max(kept)
)
SELECT sector, return_count, len(kept) AS kept_count, repeats AS rounds,
       list_avg(kept) AS mean_return, sqrt(252) * list_stddev_samp(kept) AS annualized_vol
FROM clipping QUALIFY repeats = max(repeats) OVER (PARTITION BY sector)
"""

FILLED_PRICE_PANEL = """
WITH bars AS (FROM daily_bars WHERE isodow(date) <= 5),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM bars)),
grid AS (
    SELECT ticker, date, n
    FROM (SELECT ticker, min(date) AS listed, max(date) AS delisted FROM bars GROUP BY ticker)
    JOIN days ON date BETWEEN listed AND delisted
)
SELECT g.ticker, g.date, if(g.n = b.n, open, close) AS open, if(g.n = b.n, high, close) AS high,
       if(g.n = b.n, low, close) AS low, close, if(g.n = b.n, volume, 0) AS volume,
       g.n > b.n AS is_filled, b.date AS price_date, (g.n - b.n)::INT AS stale_days,
       close / lag(close) OVER (PARTITION BY g.ticker ORDER BY g.n) - 1 AS daily_return
FROM grid g ASOF JOIN (FROM bars JOIN days USING (date)) b ON g.ticker = b.ticker AND g.n >= b.n
"""

LIQUIDITY_PROFILE = f"""
WITH {RETURNS_CTE}
SELECT a.ticker, date_trunc('month', a.date)::DATE AS month_start, count(*) AS return_count,
       avg(a.close * a.volume) AS avg_dollar_volume, avg((a.r = 0)::INT) AS unchanged_share,
       1e6 * avg(abs(a.r) / a.close / a.volume) AS price_impact,
       sqrt(2 * (abs(covar_samp(a.r, b.r)) - covar_samp(a.r, b.r))) AS implied_spread
FROM returns a JOIN returns b ON a.ticker = b.ticker AND a.n = b.n + 1
GROUP BY ALL
"""
