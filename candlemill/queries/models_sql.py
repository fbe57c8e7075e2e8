"""DuckDB SQL equivalents of :mod:`candlemill.queries.models`, where expressible in SQL."""

from candlemill.queries.shared_sql import RETURNS_CTE, spread

INFER_MISSING_SECTORS = f"""
WITH {RETURNS_CTE},
labelled AS (SELECT ticker, sector AS label FROM ticker_sectors WHERE sector <> 'Unknown'),
profiles AS (
    SELECT label, date, avg(r) AS mean FROM returns JOIN labelled USING (ticker)
    WHERE n > 1 GROUP BY ALL
),
best AS (
    SELECT ticker, label AS predicted_sector, corr(r, mean) AS correlation, count(*) AS common_days
    FROM returns JOIN profiles USING (date) WHERE n > 1
    GROUP BY ticker, label HAVING count(*) >= 20 AND {spread("r")} * {spread("mean")} > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, label) = 1
)
SELECT *
FROM (SELECT DISTINCT ticker FROM daily_bars ANTI JOIN labelled USING (ticker))
LEFT JOIN best USING (ticker)
"""
