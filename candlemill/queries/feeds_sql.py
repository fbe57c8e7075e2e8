"""DuckDB reference queries for :mod:`candlemill.queries.feeds`, where expressible in SQL."""

from candlemill.queries.shared_sql import DELIVERIES_CTE, MEMBERS_CTE, to_utc
from candlemill.schemas import PRICE_COLUMNS

_VALUE_COLUMNS = f"open, high, low, close, volume, sector, source, {to_utc('ingested_at')} AS ingested_at"

RAW_AUDIT_SNAPSHOTS = f"""
SELECT unnest(['csv', 'json']) AS snapshot_format, bar_id, extract_id, ticker, date, {_VALUE_COLUMNS}
FROM raw_bars
"""

UNION_FEEDS = f"""
WITH {DELIVERIES_CTE}
SELECT 'raw_bars' AS feed, bar_id, extract_id, ticker, day AS date, {_VALUE_COLUMNS} FROM deliveries
UNION ALL
SELECT 'daily_bars', NULL, NULL, ticker, date, {_VALUE_COLUMNS} FROM daily_bars
"""

EXTRACT_SUMMARY = f"""
WITH {MEMBERS_CTE},
expected AS (
    SELECT extract_id, ticker, strftime(day, '%Y-%m-%d') AS date
    FROM (
        SELECT extract_id, ticker, lookback,
               {to_utc("started_at")}::DATE - unnest(range(1, 2 * lookback + 7))::INT AS day
        FROM extract_runs JOIN members USING (universe_id)
    )
    WHERE isodow(day) <= 5
    QUALIFY row_number() OVER (PARTITION BY extract_id, ticker ORDER BY day DESC) <= lookback
),
missing AS (FROM expected ANTI JOIN raw_bars USING (extract_id, ticker, date)),
stray AS (FROM raw_bars ANTI JOIN expected USING (extract_id, ticker, date))
SELECT extract_id,
       (SELECT count(*) FROM raw_bars WHERE extract_id = run.extract_id) AS row_count,
       (SELECT count(DISTINCT ticker) FROM raw_bars WHERE extract_id = run.extract_id)
           AS ticker_count,
       (SELECT count(*) FROM expected WHERE extract_id = run.extract_id) AS expected_bars,
       (SELECT count(*) FROM missing WHERE extract_id = run.extract_id) AS missing_bars,
       (SELECT count(*) FROM stray WHERE extract_id = run.extract_id) AS stray_rows
FROM extract_runs run
"""

LATEST_BAR = f"""
WITH {DELIVERIES_CTE}
SELECT ticker, day AS date, bar_id, {_VALUE_COLUMNS}
FROM deliveries WHERE ticker IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY day DESC, ingested_at DESC, bar_id DESC) = 1
"""

EXPORT_JSON_ARRAYS = f"""
SELECT extract_id, (row_number() OVER (PARTITION BY extract_id ORDER BY bar_id))::INT AS record_no,
       'extract_' || extract_id || '.json' AS file_name, bar_id, ticker, date,
       {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PRICE_COLUMNS)},
       volume, sector, source, {to_utc("ingested_at")} AS ingested_at
FROM raw_bars
"""
