"""Default run timestamps and settings for the named queries."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from candlemill.functions.dates import Lookback

# Run timestamp and weekday lookback window for the daily job.
DAILY_RUN = datetime(2025, 6, 13, 12, tzinfo=timezone.utc)
DAILY_LOOKBACK = Lookback(DAILY_RUN.date())

# Run timestamps for two full loads of the stored history.
EARLIER_HISTORY_RUN = datetime(2025, 6, 2, 12, tzinfo=timezone.utc)
HISTORY_RUN = datetime(2025, 6, 16, 12, tzinfo=timezone.utc)

# Run timestamp for processing the raw layer.
RAW_LAYER_RUN = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)

# Timestamp for point-in-time queries on the bar table, and the weekday runs to replay.
AS_OF_TIME = datetime(2025, 6, 20, 12, tzinfo=timezone.utc)
REPLAYED_RUNS = tuple(
    run
    for days in range(30)
    if (run := EARLIER_HISTORY_RUN + timedelta(days)).weekday() < 5
)

# Bars ingested at or after this time are loaded in the feature table's second run.
FEATURE_UPDATE_FROM = datetime(2025, 6, 7, tzinfo=timezone.utc)

# Deliveries ingested at or after this time are merged in the summary tables' second load.
SECOND_LOAD_FROM = datetime(2025, 6, 20, 12, tzinfo=timezone.utc)

WITHDRAWN_FEED = "feed_cedar"

# Train/test split: train on data before this date and test on data from this date onwards.
MODEL_CUTOFF = date(2025, 4, 1)

INDEX_FUND = "OMNIDX"
