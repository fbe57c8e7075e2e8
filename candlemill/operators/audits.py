"""Cross-dataset reconciliation: live bars against delivered bars, and lookups against bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    size,
    struct,
    when,
)

from candlemill.functions.columns import matching_condition_names
from candlemill.functions.numeric import exceeds
from candlemill.operators.intraday import aggregate_daily_bars
from candlemill.operators.point_in_time import get_bars_as_of
from candlemill.operators.universes import universe_tickers
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS, UNKNOWN
from candlemill.sources.scratch import materialize


def reconcile_live_bars(
    slices: DataFrame,
    history: DataFrame,
    deliveries: DataFrame,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return live-minus-delivered differences and a ``status`` per bar on the live feed's dates.

    A price break means that some price differs by more than ``tolerance`` times the delivered
    close. The number of dates is bounded by the calendar, so they are collected and pushed down
    as a filter on ``history`` and ``deliveries``.
    """
    live_bars = materialize(aggregate_daily_bars(slices))
    dates = [
        day
        for (day,) in live_bars.select(col("date").cast("string")).distinct().collect()
    ]
    delivered_bars = get_bars_as_of(
        history.filter(col("date").isin([lit(day).cast("date") for day in dates])),
        deliveries.filter(col("date").isin(dates)),
    )
    joined = live_bars.select(
        *BAR_KEY, "slice_count", struct(*MEASURE_COLUMNS).alias("live")
    ).join(
        delivered_bars.select(*BAR_KEY, struct(*MEASURE_COLUMNS).alias("delivered")),
        list(BAR_KEY),
        "full",
    )
    live = col("live")
    delivered = col("delivered")
    differences = {name: live[name] - delivered[name] for name in MEASURE_COLUMNS}
    max_price_diff = greatest(*(F.abs(differences[name]) for name in PRICE_COLUMNS))
    return joined.select(
        *BAR_KEY,
        live.close.alias("live_close"),
        delivered.close.alias("delivered_close"),
        coalesce("slice_count", lit(0)).alias("slice_count"),
        *(difference.alias(f"{name}_diff") for name, difference in differences.items()),
        when(delivered.isNull(), "live_only")
        .when(live.isNull(), "delivered_only")
        .when(exceeds(max_price_diff, tolerance * delivered.close), "price_break")
        .otherwise("prices_agree")
        .alias("status"),
    )


def audit_lookups(
    bars: DataFrame, sectors: DataFrame, companies: DataFrame, universes: DataFrame
) -> DataFrame:
    """Return tickers that are inconsistent across bars, lookups and universes, with ``issues``.

    Names are matched exactly, as in the daily job.
    """
    bar_stats = bars.groupBy("ticker").agg(
        count("*").alias("bar_count"), max_by("sector", "date").alias("bar_sector")
    )
    members = universes.select(explode(universe_tickers()).alias("ticker"))
    universe_counts = members.groupBy("ticker").agg(count("*").alias("universe_count"))
    tickers = (
        bar_stats.join(universe_counts, "ticker", "full")
        .join(
            sectors.select("ticker", struct("sector").alias("lookup")), "ticker", "full"
        )
        .join(
            companies.select("ticker", struct("sector").alias("meta")), "ticker", "full"
        )
        .withColumns(
            {"lookup_sector": col("lookup.sector"), "meta_sector": col("meta.sector")}
        )
        .fillna(0, ["bar_count", "universe_count"])
    )
    sector_columns = ["bar_sector", "lookup_sector", "meta_sector"]
    distinct_sectors = array_distinct(
        array_remove(array_compact(array(*sector_columns)), UNKNOWN)
    )
    has_bars = col("bar_count") > 0
    lookup = col("lookup")
    meta = col("meta")
    null_lookup_sector, null_meta_sector = (
        row.isNotNull() & row.sector.isNull() for row in (lookup, meta)
    )
    issues = {
        "no_bars": ~has_bars,
        "no_sector_row": has_bars & lookup.isNull(),
        "no_meta_row": has_bars & meta.isNull(),
        "null_sector": null_lookup_sector | null_meta_sector,
        "sector_conflict": size(distinct_sectors) > 1,
    }
    return tickers.select(
        "ticker",
        "bar_count",
        "universe_count",
        *sector_columns,
        matching_condition_names(issues).alias("issues"),
    ).filter(size("issues") > 0)
