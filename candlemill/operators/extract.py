"""The extract stage: select a universe's recent bars, tag them with sectors, and union feeds.

Lookup tables grow with the number of tickers, so no join here forces a broadcast. Spark broadcasts
them below its size threshold; above it, Spark shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from candlemill.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    timestamp_literal,
)
from candlemill.operators.features import parse_bar_date, cast_bar_measure
from candlemill.operators.joins import join_lookup
from candlemill.schemas import MEASURE_COLUMNS, UNKNOWN

Universe = DataFrame | Collection[str]


def filter_by_universe(bars: DataFrame, universe: Universe) -> DataFrame:
    """Filter bars by a ticker list or a DataFrame's ``ticker`` column, without duplicating rows."""
    if isinstance(universe, DataFrame):
        return bars.join(universe.select("ticker").distinct(), "ticker", "left_semi")
    return bars.filter(col("ticker").isin(list(universe)))


def filter_by_lookback(bars: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the bars dated within the lookback window."""
    return bars.filter(lookback.covers(parse_bar_date(bars)))


def tag_sector(
    bars: DataFrame, sectors: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Set ``sector`` to the lookup value, even if null. Unmatched tickers get ``UNKNOWN``.

    If rows per ticker are not bounded by the calendar, pass a ``spread_by`` column to avoid skew.
    """
    lookup = sectors.select("ticker", struct("sector").alias("_listing"))
    sector = when(col("_listing").isNull(), UNKNOWN).otherwise(col("_listing.sector"))
    if spread_by:
        joined = join_lookup(bars, lookup, ["ticker"], spread_by, "left")
    else:
        joined = bars.join(lookup, "ticker", "left")
    tagged = joined.withColumn("sector", sector)
    return tagged.select(*dict.fromkeys([*bars.columns, "sector"]))


def extract_bars(
    source: DataFrame,
    universe: Universe,
    run_time: datetime,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    sectors: DataFrame | None = None,
) -> DataFrame:
    """Extract the universe's bars for the weekdays before the run, stamped with the run time.

    Without a ``sectors`` lookup, bars keep their existing sector, if any.
    """
    recent = filter_by_lookback(source, Lookback.before(run_time, lookback_days))
    bars = filter_by_universe(recent, universe)
    if sectors is not None:
        bars = tag_sector(bars, sectors)
    elif "sector" not in bars.columns:
        bars = bars.withColumn("sector", lit(UNKNOWN))
    return bars.withColumn("ingested_at", timestamp_literal(run_time))


def extract_invalid_key_bars(
    source: DataFrame, universe: Universe, lookback: Lookback
) -> DataFrame:
    """Return rows that may belong in the extract but lack a ticker or a valid date."""
    bar_date = parse_bar_date(source)
    missing_date = filter_by_universe(source.filter(bar_date.isNull()), universe)
    missing_ticker = source.filter(
        col("ticker").isNull() & (bar_date.isNull() | lookback.covers(bar_date))
    )
    return missing_ticker.unionByName(missing_date)


def stack_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Cast all feeds to common types and union them by name, recording the source in ``feed``."""

    def normalize_feed(name: str, bars: DataFrame) -> DataFrame:
        measures = {
            column: cast_bar_measure(bars, column) for column in MEASURE_COLUMNS
        }
        return bars.withColumns({"date": parse_bar_date(bars)} | measures).select(
            lit(name).alias("feed"), "*"
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, (normalize_feed(name, bars) for name, bars in feeds.items())
    )
