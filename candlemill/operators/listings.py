"""The ticker dimension, its change log and its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from candlemill.functions.dates import utc_date
from candlemill.operators.joins import as_of_join
from candlemill.operators.long_series import collapse_runs, split_long_series
from candlemill.operators.ranking import latest_per_key
from candlemill.operators.series import Series
from candlemill.schemas import BAR_KEY, LISTING_COLUMNS, TICKER_CHANGES, UNKNOWN

# Sort order for a ticker's changes; the latest takes precedence. Nulls sort first.
CHANGE_ORDER = ("changed_at", "change_id")


def build_ticker_dimension(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Build a dimension with one row per ticker in ``bars``.

    Unlisted tickers use their symbol as the company name and have an unknown sector and exchange.
    """
    listings = companies.select("ticker", struct(*LISTING_COLUMNS).alias("listing"))
    default_listing = struct(
        col("ticker").alias("company_name"),
        lit(UNKNOWN).alias("sector"),
        lit(UNKNOWN).alias("exchange"),
    )
    return (
        bars.select("ticker")
        .distinct()
        .join(listings, "ticker", "left")
        .withColumn("listing", coalesce("listing", default_listing))
        .select("ticker", "listing.*")
    )


def build_initial_changes(companies: DataFrame) -> DataFrame:
    """Convert the company lookup to change records whose null id and timestamp sort first."""
    return companies.withColumn("is_deleted", lit(False)).to(TICKER_CHANGES)


def build_listing_history(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's name, sector and exchange while listed.

    ``valid_from`` is null for the initial version from ``companies``; ``valid_to`` is exclusive.
    """
    change_log = build_initial_changes(companies).unionByName(changes)
    deduped_log = latest_per_key(change_log, ("ticker", "changed_at"), ("change_id",))
    split = split_long_series(changes, Series(("ticker",), ("changed_at",)))
    versions = collapse_runs(
        deduped_log, split, ["is_deleted", *LISTING_COLUMNS], keep=~col("is_deleted")
    )
    return versions.select(
        "ticker",
        col("run_no").alias("version_no"),
        *LISTING_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("next_run.changed_at").alias("valid_to"),
        col("next_run").isNull().alias("is_current"),
    )


def join_listing_as_of(
    bars: DataFrame, companies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Set each bar's ``exchange`` and ``sector`` to their values as of the start of its UTC day."""
    effective_date = date_add(
        utc_date(timestamp_micros(unix_micros("changed_at") - 1)), 1
    )
    change_log = (
        build_initial_changes(companies)
        .unionByName(changes)
        .withColumn("date", effective_date)
    )
    # Keep one state per ticker and day, so even a hot ticker's rows are bounded by the date count.
    states = latest_per_key(change_log.drop("company_name"), BAR_KEY, CHANGE_ORDER)
    is_listed = ~col("as_of.is_deleted")
    listing_columns = {
        name: coalesce(when(is_listed, col("as_of")[name]), lit(UNKNOWN))
        for name in ("exchange", "sector")
    }
    return (
        as_of_join(bars, states.drop(*CHANGE_ORDER))
        .withColumns(listing_columns)
        .drop("as_of")
    )
