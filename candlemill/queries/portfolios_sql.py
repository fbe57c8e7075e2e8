"""DuckDB SQL equivalents of :mod:`candlemill.queries.portfolios`, where expressible in SQL."""

from candlemill.queries.shared_sql import (
    IN_LOOKBACK,
    MEMBERS_CTE,
    RECENT_RETURNS_CTE,
    SHARPE,
    TOTAL_RETURN_PCT,
    build_returns_cte,
    round_half_even,
    spread,
)

_MEMBER_BARS = """(
    FROM members JOIN daily_bars USING (ticker) JOIN weekdays USING (date) WHERE age <= lookback
)"""

UNIVERSE_LEADERBOARDS = f"""
WITH {MEMBERS_CTE},
weekdays AS (
    SELECT date, row_number() OVER (ORDER BY date DESC) AS age
    FROM (
        SELECT unnest(range(min(date), DATE '2025-06-13', INTERVAL 1 DAY))::DATE AS date
        FROM daily_bars
    )
    WHERE isodow(date) <= 5
), {build_returns_cte(_MEMBER_BARS, "universe_id, ticker")},
figures AS (
    SELECT universe_id, ticker, count(*) AS bar_count, {round_half_even(SHARPE, 4)} AS sharpe_ratio,
           {TOTAL_RETURN_PCT} AS total_return_pct
    FROM returns GROUP BY universe_id, ticker HAVING count(*) >= 20
)
SELECT universe_id,
       (row_number() OVER (PARTITION BY universe_id ORDER BY sharpe_ratio DESC, ticker))::INT
           AS place,
       ticker, bar_count, sharpe_ratio, total_return_pct
FROM figures QUALIFY place <= 5
"""

UNIVERSE_RISK = f"""
WITH {MEMBERS_CTE}, {RECENT_RETURNS_CTE},
days AS (SELECT universe_id, avg(r) AS r FROM members JOIN returns USING (ticker)
         WHERE n > 1 GROUP BY universe_id, date)
SELECT universe_id, count(*) AS day_count, product(1 + r) - 1 AS total_return,
       sqrt(252) * {spread("r")} AS annualized_vol,
       list(r ORDER BY r)[(count(*) + 19) // 20] AS var_95,
       list_avg(list(r ORDER BY r)[:(count(*) + 19) // 20]) AS shortfall_95
FROM days GROUP BY universe_id HAVING count(*) >= 20
"""

UNIVERSE_CORRELATIONS = f"""
WITH {MEMBERS_CTE}, {RECENT_RETURNS_CTE},
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS universe_count
    FROM members a JOIN members b USING (universe_id) WHERE a.ticker < b.ticker GROUP BY ALL
)
SELECT ticker_a, ticker_b, count(*) AS common_days, universe_count,
       if({spread("a.r")} * {spread("b.r")} > 0, covar_samp(a.r, b.r), 0) AS covariance,
       if({spread("a.r")} * {spread("b.r")} > 0, corr(a.r, b.r), NULL) AS correlation
FROM pairs
JOIN returns a ON a.ticker = ticker_a AND a.n > 1
JOIN returns b ON b.ticker = ticker_b AND b.n > 1 AND b.date = a.date
GROUP BY ticker_a, ticker_b, universe_count HAVING count(*) >= 20
"""

COMOVEMENT_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS near, unnest([ticker_b, ticker_a]) AS far
    FROM ({UNIVERSE_CORRELATIONS}) WHERE correlation >= 0.8
),
reach AS (
    SELECT ticker, ticker AS other FROM daily_bars WHERE {IN_LOOKBACK}
    UNION
    SELECT ticker, far FROM reach JOIN links ON near = other
)
SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size FROM reach GROUP BY ticker
"""
