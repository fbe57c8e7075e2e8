"""Validate, deduplicate and audit raw deliveries, which may have duplicate keys and bad values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    median,
    struct,
    when,
)

from candlemill.functions.bars import (
    has_usable_close,
    is_missing,
    is_valid_delivery,
    rejection_reasons,
)
from candlemill.functions.dates import (
    is_weekday,
    parse_date,
    utc_date,
    weekdays_between,
)
from candlemill.functions.numeric import change, nan_to_null
from candlemill.operators.features import cast_types
from candlemill.operators.long_series import collapse_runs, split_long_series
from candlemill.operators.ranking import latest_per_key
from candlemill.operators.series import Series
from candlemill.operators.universes import universe_lookback, universe_tickers
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS, UNKNOWN

# Sort order for deduplication: the last delivery of each bar is kept.
DELIVERY_ORDER = ("ingested_at", "bar_id")


def feed_name() -> Column:
    """Return a delivery's ``source``, defaulting to ``UNKNOWN`` when null."""
    return coalesce("source", lit(UNKNOWN)).alias("source")


def get_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with ``date`` cast to a date type."""
    return deliveries.filter(is_valid_delivery()).withColumn(
        "date", col("date").try_cast("date")
    )


def get_invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their rejection ``reasons``."""
    return deliveries.filter(~is_valid_delivery()).withColumn(
        "reasons", rejection_reasons()
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery for each ticker and date."""
    return latest_per_key(deliveries, BAR_KEY, DELIVERY_ORDER)


def get_delivery_upserts(
    valid_deliveries: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Return deduplicated deliveries that add or supersede a stored bar, labelled by ``action``."""
    stored_timestamps = stored_bars.select(
        *BAR_KEY, col("ingested_at").alias("stored_at")
    )
    stored_at = col("stored_at")
    return (
        deduplicate_deliveries(valid_deliveries)
        .join(stored_timestamps, list(BAR_KEY), "left")
        .filter(stored_at.isNull() | (col("ingested_at") > stored_at))
        .withColumn("action", when(stored_at.isNull(), "inserted").otherwise("updated"))
    )


def get_latest_bars(deliveries: DataFrame) -> DataFrame:
    """Return the full row last delivered for each ticker's latest date, without price checks."""
    return latest_per_key(
        cast_types(deliveries), ("ticker",), ("date", *DELIVERY_ORDER)
    )


def profile_nulls(deliveries: DataFrame) -> DataFrame:
    """Count missing values and affected extracts for each feed and price or volume column."""
    per_extract = deliveries.groupBy(feed_name(), "extract_id").agg(
        count("*").alias("rows"),
        *(count_if(is_missing(name)).alias(name) for name in MEASURE_COLUMNS),
    )
    return (
        per_extract.unpivot(
            ["source", "rows"], list(MEASURE_COLUMNS), "column_name", "cells"
        )
        .groupBy("source", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("cells").alias("null_cells"),
            (F.sum("cells") / F.sum("rows")).alias("null_share"),
            count_if(col("cells") > 0).alias("extracts_affected"),
        )
    )


def find_duplicate_keys(deliveries: DataFrame) -> DataFrame:
    """Find (ticker, date) keys delivered more than once and flag those with conflicting values."""
    version = struct(
        *(nan_to_null(name).alias(name) for name in PRICE_COLUMNS), "volume"
    )
    return (
        deliveries.dropna(subset=list(BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("row_count"),
            (count("*") - 1).alias("surplus_rows"),
            count_distinct("bar_id").alias("delivery_count"),
            count_distinct("extract_id").alias("extract_count"),
            count_distinct(version).alias("version_count"),
        )
        .filter(col("row_count") > 1)
        .withColumn("has_conflict", col("version_count") > 1)
    )


def find_restatements(deliveries: DataFrame) -> DataFrame:
    """Return each version of a bar's close and volume per feed, with its validity interval."""
    series = Series((*BAR_KEY, "source"), DELIVERY_ORDER)
    records = (
        cast_types(deliveries)
        .dropna(subset="close")
        .select(*series.keys, *series.order, "close", "volume")
    )
    split_series = split_long_series(records, series)
    return collapse_runs(records.distinct(), split_series, ["close", "volume"]).select(
        col("bar_id").alias("first_bar_id"),
        *series.keys,
        col("run_no").alias("version_no"),
        "close",
        "volume",
        col("run_length").alias("delivery_count"),
        col("ingested_at").alias("known_from"),
        col("next_run.ingested_at").alias("known_to"),
    )


def find_conflicting_closes(deliveries: DataFrame) -> DataFrame:
    """Compare each feed's latest close with the cross-feed median for bars where feeds disagree."""
    usable = cast_types(deliveries.filter(has_usable_close())).dropna(subset="source")
    latest_closes = latest_per_key(
        usable.select(*BAR_KEY, "source", "close", *DELIVERY_ORDER),
        (*BAR_KEY, "source"),
        DELIVERY_ORDER,
    )
    # After deduplication, each window partition has one row per feed regardless of redeliveries.
    bar_window = Window.partitionBy(*BAR_KEY)
    has_conflict = F.min("close").over(bar_window) < F.max("close").over(bar_window)
    return (
        latest_closes.withColumn("is_disputed", has_conflict)
        .filter("is_disputed")
        .select(
            *BAR_KEY,
            "source",
            "close",
            count("*").over(bar_window).alias("source_count"),
            median("close").over(bar_window).alias("median_close"),
        )
        .withColumn("deviation", change("close", "median_close"))
    )


def compute_extract_coverage(
    runs: DataFrame, universes: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compare each extract's deliveries with the tickers and weekdays requested by its universe.

    Expected bars are counted rather than enumerated, so the cost does not grow with the lookback.
    """
    requests = runs.join(universes, "universe_id", "left").select(
        "extract_id",
        utc_date("started_at").alias("run_date"),
        universe_lookback().cast("long").alias("lookback"),
        universe_tickers().alias("tickers"),
    )
    requested_tickers = requests.withColumn("ticker", explode("tickers")).drop(
        "tickers"
    )

    day = col("day")
    is_expected = is_weekday(day) & weekdays_between(day, "run_date").between(
        1, col("lookback")
    )
    delivered = (
        deliveries.groupBy("extract_id", *BAR_KEY)
        .count()
        .withColumn("day", parse_date("date"))
        .join(requested_tickers, ["extract_id", "ticker"], "left")
        .groupBy("extract_id")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
            count_if(is_expected).alias("wanted_bars"),
            F.sum(when(is_expected, col("count"))).alias("wanted_rows"),
        )
    )
    expected = requests.select(
        "extract_id", (array_size("tickers") * col("lookback")).alias("expected_bars")
    )
    return (
        expected.join(delivered, "extract_id", "left")
        .fillna(0)
        .select(
            "extract_id",
            "row_count",
            "ticker_count",
            "expected_bars",
            (col("expected_bars") - col("wanted_bars")).alias("missing_bars"),
            (col("row_count") - col("wanted_rows")).alias("stray_rows"),
        )
    )
