"""DuckDB SQL equivalents of :mod:`candlemill.queries.quality`."""

from candlemill.queries.live_sql import STREAM_DAILY_BARS
from candlemill.queries.maintenance_sql import ADJUSTED_PRICES, UPSERT_DAILY_BARS
from candlemill.queries.shared_sql import (
    DELIVERIES_CTE,
    MEMBERS_CTE,
    GATE_RESULTS_CTE,
    to_utc,
)

QUALITY_REPORT = f"""
WITH {DELIVERIES_CTE},
totals AS (
    SELECT coalesce(sum(empty_cells), 0)::BIGINT AS cells,
           format('open {{}}, high {{}}, low {{}}, close {{}}, volume {{}}', count(*) - count(open),
                  count(*) - count(high), count(*) - count(low), count(*) - count(close),
                  count(*) - count(volume)) AS cells_by_column,
           count(*) FILTER (bad_prices) AS prices, count(*) FILTER (bad_volume) AS volumes,
           count(DISTINCT ticker) FILTER (ticker_rows < 20) AS short,
           coalesce(max(day) > '2025-06-24', false) AS is_fresh,
           coalesce(max(day)::TEXT, 'none') AS newest,
           count(*) - count(DISTINCT [ticker, date]) AS surplus
    FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS ticker_rows FROM deliveries)
)
SELECT check_no, check_name, violations = 0 AS passed, violations, message, 'raw' AS stage,
       count(*) FILTER (violations = 0) OVER () AS passed_checks,
       count(*) FILTER (violations > 0) OVER () AS failed_checks,
       bool_and(violations = 0) OVER () AS report_passed
FROM totals, LATERAL (VALUES
    (1, 'schema_completeness', 0, 'absent columns: none'),
    (2, 'null_values', cells, format('{{}} empty cells ({{}})', cells, cells_by_column)),
    (3, 'price_integrity', prices, prices || ' bars with impossible prices'),
    (4, 'volume_positive', volumes, volumes || ' bars with no positive volume'),
    (5, 'minimum_row_count', short, short || ' tickers with under 20 rows'),
    (6, 'data_freshness', (NOT is_fresh)::INT,
        format('newest bar: {{}} ({{}})', newest, if(is_fresh, 'fresh', 'stale'))),
    (7, 'no_duplicates', surplus, surplus || ' surplus rows for a ticker and date')
) AS checks(check_no, check_name, violations, message)
"""

GATE_EACH_EXTRACT = f"WITH {GATE_RESULTS_CTE} SELECT * FROM verdicts"

QUARANTINE_BAD_BARS = f"""
WITH {DELIVERIES_CTE}
SELECT DISTINCT bar_id, extract_id, ticker, date,
       if(coalesce(ticker, '') = '', ['no_ticker'], [])
       || if(day IS NULL, ['bad_date'], [])
       || if(empty_cells > 0 OR isinf(open) OR isinf(high) OR isinf(low) OR isinf(close),
             ['null_values'], [])
       || if(bad_prices, ['price_integrity'], [])
       || if(bad_volume, ['volume_positive'], []) AS reasons
FROM deliveries WHERE NOT is_sound
"""

NULL_PROFILE = f"""
WITH {DELIVERIES_CTE},
cells AS (
    SELECT coalesce(source, 'Unknown') AS source, extract_id,
           unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
           unnest([open, high, low, close, volume]) AS cell
    FROM deliveries
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(cell) AS null_cells,
       null_cells / row_count AS null_share,
       count(DISTINCT extract_id) FILTER (cell IS NULL) AS extracts_affected
FROM cells GROUP BY source, column_name
"""

DUPLICATE_KEYS = f"""
WITH {DELIVERIES_CTE}
SELECT ticker, date, count(*) AS row_count, count(*) - 1 AS surplus_rows,
       count(DISTINCT bar_id) AS delivery_count, count(DISTINCT extract_id) AS extract_count,
       count(DISTINCT (open, high, low, close, volume)) AS version_count,
       version_count > 1 AS has_conflict
FROM deliveries WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date HAVING count(*) > 1
"""

TICKER_HEALTH = f"""
WITH {DELIVERIES_CTE}
SELECT ticker, count(*) AS row_count, count(DISTINCT day) AS day_count, max(day) AS latest_date,
       count(*) < 20 AS is_short, coalesce(max(day) <= '2025-06-24', true) AS is_stale
FROM deliveries WHERE ticker IS NOT NULL GROUP BY ticker HAVING is_short OR is_stale
"""

MISSING_BAR_GAPS = """
WITH steps AS (
    SELECT ticker, date, close, lag(date) OVER w AS date_before, lag(close) OVER w AS close_before
    FROM daily_bars WHERE isodow(date) <= 5 WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days, close_before,
       close AS close_after
FROM steps JOIN (SELECT DISTINCT date AS day FROM steps) ON day > date_before AND day < date
GROUP BY ticker, date, close_before, close
"""

SOURCE_DISAGREEMENT = f"""
WITH {DELIVERIES_CTE},
votes AS (
    SELECT ticker, day AS date, source, last(close ORDER BY ingested_at, bar_id) AS close
    FROM deliveries
    WHERE ticker IS NOT NULL AND source IS NOT NULL AND day IS NOT NULL
      AND isfinite(close) AND close > 0
    GROUP BY ticker, day, source
)
SELECT *, count(*) OVER bar AS source_count, median(close) OVER bar AS median_close,
       close / median(close) OVER bar - 1 AS deviation
FROM votes WINDOW bar AS (PARTITION BY ticker, date)
QUALIFY count(DISTINCT close) OVER bar > 1
"""

RESTATEMENT_HISTORY = f"""
WITH {DELIVERIES_CTE},
statements AS (
    SELECT *, lag((close, volume)) OVER w IS DISTINCT FROM (close, volume) AS is_new
    FROM (SELECT DISTINCT bar_id, ticker, day, source, close, volume, ingested_at FROM deliveries)
    WHERE ticker IS NOT NULL AND day IS NOT NULL AND close IS NOT NULL
    WINDOW w AS (PARTITION BY ticker, day, source ORDER BY ingested_at, bar_id)
),
versions AS (
    SELECT *, (count(*) FILTER (is_new) OVER w)::INT AS version_no
    FROM statements WINDOW w AS (PARTITION BY ticker, day, source ORDER BY ingested_at, bar_id)
)
SELECT first(bar_id ORDER BY ingested_at, bar_id) AS first_bar_id, ticker, day AS date, source,
       version_no, close, volume, count(*) AS delivery_count,
       min({to_utc("ingested_at")}) AS known_from,
       lead(known_from) OVER (PARTITION BY ticker, day, source ORDER BY version_no) AS known_to
FROM versions GROUP BY ticker, day, source, version_no, close, volume
"""

FROZEN_PRICES = """
WITH runs AS (
    SELECT *, lead(date) OVER w AS next_date,
           row_number() OVER w - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM daily_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(date) AS frozen_from, last(next_date ORDER BY date) AS moved_on,
       count(*) AS bar_count, close
FROM runs GROUP BY ticker, close, run HAVING count(*) >= 5
"""

UNEXPLAINED_JUMPS = f"""
SELECT ticker, date, lag(close) OVER w AS previous_close, open,
       lag(adj_close) OVER w / nullif(adj_open, 0) AS implied_ratio
FROM daily_bars JOIN ({ADJUSTED_PRICES}) USING (ticker, date)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY implied_ratio >= 1.4 OR implied_ratio <= 1 / 1.4
"""

RUN_DIAGNOSTICS = f"""
WITH {GATE_RESULTS_CTE},
findings AS (
    SELECT extract_id, 'check' AS kind, subject, amount::BIGINT AS amount
    FROM verdicts, LATERAL (VALUES
        ('schema_completeness', 0), ('null_values', null_cells),
        ('price_integrity', price_violations), ('volume_positive', volume_violations),
        ('minimum_row_count', short_tickers), ('data_freshness', (NOT is_fresh)::INT),
        ('no_duplicates', duplicate_rows)
    ) AS checks(subject, amount)
    UNION ALL
    SELECT extract_id, 'short_ticker', ticker, count(*) FROM deliveries
    WHERE ticker IS NOT NULL GROUP BY ALL HAVING count(*) < 20
    UNION ALL
    SELECT extract_id, 'bad_key', if(ticker IS NULL, 'null_ticker', 'bad_date'), count(*)
    FROM deliveries WHERE ticker IS NULL OR day IS NULL GROUP BY ALL
)
SELECT findings.*, passed AS run_passed FROM findings JOIN verdicts USING (extract_id)
"""

REPAIR_RAW_BARS = r"""
WITH read AS (
    SELECT *, translate(trim(ticker, ' ' || chr(160)), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant,
           coalesce(ticker NOT IN (SELECT ticker FROM daily_bars)
                    AND meant IN (SELECT ticker FROM daily_bars), false) AS is_renamed,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?|\d{4}-\d\d-\d\d 00:00:00')
                    THEN try_cast(date AS DATE)
                WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}|\d{8}')
                    THEN try_strptime(date, ['%m/%d/%Y', '%Y%m%d'])::DATE END AS day,
           coalesce(isfinite(high) AND isfinite(low) AND high < low, false) AS is_swapped
    FROM (SELECT DISTINCT * FROM raw_bars)
),
scaled AS (
    SELECT r.*, if(r.close > 50 * d.close AND r.close < 200 * d.close, 100, 1) AS unit
    FROM read r
    LEFT JOIN daily_bars d ON d.ticker = if(is_renamed, meant, r.ticker) AND d.date = day
),
repaired AS (
    SELECT bar_id, extract_id, if(is_renamed, meant, ticker) AS ticker, day AS date,
           nullif(open / unit, 'nan') AS open,
           nullif(if(is_swapped, s.low, s.high) / unit, 'nan') AS high,
           nullif(if(is_swapped, s.high, s.low) / unit, 'nan') AS low,
           nullif(close / unit, 'nan') AS close, volume,
           if(is_renamed, ['ticker'], []) || if(day::TEXT <> s.date, ['date'], [])
           || if(is_swapped, ['swap'], []) || if(unit = 100, ['cents'], []) AS repairs
    FROM scaled s
)
SELECT *, coalesce(ticker <> '' AND date IS NOT NULL AND isfinite(high) AND isfinite(low)
                   AND open BETWEEN low AND high AND close BETWEEN low AND high
                   AND close > 0 AND volume > 0, false) AS released
FROM repaired WHERE len(repairs) > 0
"""

LIVE_BAR_RECONCILIATION = f"""
WITH live AS ({STREAM_DAILY_BARS}), delivered AS ({UPSERT_DAILY_BARS})
SELECT ticker, date, l.close AS live_close, d.close AS delivered_close,
       coalesce(slice_count, 0) AS slice_count, l.open - d.open AS open_diff,
       l.high - d.high AS high_diff, l.low - d.low AS low_diff, l.close - d.close AS close_diff,
       l.volume - d.volume AS volume_diff,
       CASE WHEN d.close IS NULL THEN 'live_only' WHEN l.close IS NULL THEN 'delivered_only'
            WHEN greatest(abs(open_diff), abs(high_diff), abs(low_diff), abs(close_diff))
                 - d.close / 100 > 1e-7 THEN 'price_break'
            ELSE 'prices_agree' END AS status
FROM live l FULL JOIN (FROM delivered WHERE date IN (SELECT date FROM live)) d USING (ticker, date)
"""

LOOKUP_INTEGRITY = f"""
WITH {MEMBERS_CTE},
tickers AS (
    SELECT ticker FROM daily_bars UNION SELECT ticker FROM ticker_sectors
    UNION SELECT ticker FROM ticker_meta UNION SELECT ticker FROM members
),
described AS (
    SELECT t.ticker, (SELECT count(*) FROM daily_bars WHERE ticker = t.ticker) AS bar_count,
           (SELECT count(*) FROM members WHERE ticker = t.ticker) AS universe_count,
           (SELECT sector FROM daily_bars WHERE ticker = t.ticker ORDER BY date DESC LIMIT 1)
               AS bar_sector,
           s.sector AS lookup_sector, m.sector AS meta_sector,
           s.ticker IS NOT NULL AS in_lookup, m.ticker IS NOT NULL AS in_meta
    FROM tickers t LEFT JOIN ticker_sectors s ON s.ticker = t.ticker
    LEFT JOIN ticker_meta m ON m.ticker = t.ticker
)
SELECT * EXCLUDE (in_lookup, in_meta),
       if(bar_count = 0, ['no_bars'], [])
       || if(bar_count > 0 AND NOT in_lookup, ['no_sector_row'], [])
       || if(bar_count > 0 AND NOT in_meta, ['no_meta_row'], [])
       || if(in_lookup AND lookup_sector IS NULL OR in_meta AND meta_sector IS NULL,
             ['null_sector'], [])
       || if(list_unique([bar_sector, lookup_sector, meta_sector, 'Unknown']) > 2,
             ['sector_conflict'], []) AS issues
FROM described WHERE len(issues) > 0
"""

_ATTRIBUTES = ("source", "extract_id", "date", "sector")
_MATCHES_NON_NULL_ATTRIBUTES = " AND ".join(
    f"coalesce(w.{name} = s.{name}, true)" for name in _ATTRIBUTES
)

FAULT_HOTSPOTS = f"""
WITH judged AS (
    SELECT DISTINCT bar_id, coalesce(source, 'Unknown') AS source, b.extract_id,
           coalesce(b.date, 'Unknown') AS date, coalesce(sector, 'Unknown') AS sector, reasons
    FROM raw_bars b LEFT JOIN ({QUARANTINE_BAD_BARS}) USING (bar_id)
),
segments AS MATERIALIZED (
    SELECT reason, grouping(source, extract_id, date, sector)::INT AS total_level, source,
           extract_id, date, sector, count(*) AS row_count,
           count(*) FILTER (list_contains(reasons, reason)) AS fault_rows
    FROM judged, (SELECT DISTINCT unnest(reasons) AS reason FROM judged)
    GROUP BY reason, CUBE (source, extract_id, date, sector) HAVING fault_rows >= 3
)
SELECT reason, s.total_level, coalesce(s.source, '*') AS source,
       coalesce(s.extract_id, 0) AS extract_id, coalesce(s.date, '*') AS date,
       coalesce(s.sector, '*') AS sector, s.row_count, s.fault_rows,
       (s.fault_rows / s.row_count) / (a.fault_rows / a.row_count) AS lift
FROM segments s JOIN (FROM segments WHERE total_level = 15) a USING (reason)
WHERE s.fault_rows * a.row_count >= 2 * a.fault_rows * s.row_count AND NOT EXISTS (
    FROM segments w
    WHERE w.reason = s.reason AND w.row_count = s.row_count AND w.total_level > s.total_level
      AND w.total_level & s.total_level = s.total_level AND {_MATCHES_NON_NULL_ATTRIBUTES}
)
"""

# DuckDB's levenshtein() counts bytes, so first map each distinct character in a pair to one byte.
_REMAP_CHARS_TEMPLATE = (
    "array_to_string([chr(list_position(list_distinct(a || b), c)) FOR c IN {}], '')"
)
_UPPERCASE_CHARS_TEMPLATE = (
    "[if(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN regexp_extract_all({}, '(?s).')]"
)

SUGGEST_TICKER_MATCHES = f"""
WITH used AS (
    SELECT ticker FROM raw_bars UNION SELECT ticker FROM daily_bars
    UNION SELECT unnest(tickers) FROM universes
),
entries AS (
    SELECT 'ticker_sectors' AS lookup, ticker AS suggestion FROM ticker_sectors
    UNION ALL SELECT 'ticker_meta', ticker FROM ticker_meta
),
pairs AS (
    SELECT *, {_UPPERCASE_CHARS_TEMPLATE.format("ticker")} AS a, {_UPPERCASE_CHARS_TEMPLATE.format("suggestion")} AS b
    FROM entries, used WHERE ticker <> ''
    QUALIFY NOT bool_or(ticker = suggestion) OVER (PARTITION BY lookup, ticker)
),
nearest AS (
    SELECT lookup, ticker, suggestion,
           levenshtein({_REMAP_CHARS_TEMPLATE.format("a")}, coalesce({_REMAP_CHARS_TEMPLATE.format("b")}, ''))::INT
               AS distance
    FROM pairs QUALIFY distance = least(min(distance) OVER (PARTITION BY lookup, ticker), 2)
)
SELECT *, count(*) OVER (PARTITION BY lookup, ticker) AS candidate_count FROM nearest
"""
