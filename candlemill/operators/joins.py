"""Joins that handle data skew from hot keys or dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, lit, pmod, struct, xxhash64

from candlemill.execution import shuffle_partitions, size_in_bytes
from candlemill.operators.series import DAILY, Series
from candlemill.sources.scratch import materialize

# A million tickers with a few dates each take about half of this limit in Parquet.
_MOST_BROADCAST_BYTES = 16 << 20


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether a materialized lookup is small enough to broadcast.

    The limit is intended for joins where broadcasting avoids shuffling wide rows.
    """
    return size_in_bytes(lookup_df) <= _MOST_BROADCAST_BYTES


def join_by_date(
    df: DataFrame, daily_df: DataFrame, on: str = "date", how: str = "inner"
) -> DataFrame:
    """Broadcast join a table with one row per calendar day.

    The size of ``daily_df`` depends only on the number of dates, so it is safe to broadcast. ``df``
    keeps its partitioning, and skewed dates do not affect the join.
    """
    return df.join(broadcast(daily_df), on, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup with few rows per key, salting the join key to spread rows across tasks.

    Use this for skew that Spark's built-in handling cannot detect, such as narrow rows joined to
    wide values. Lookup rows are replicated only for salts present in ``df``, so cold keys stay cheap.
    """
    salt = pmod(xxhash64(spread_by), lit(shuffle_partitions(df)))
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup to a DataFrame whose join keys may be skewed.

    The lookup is broadcast if its size is within the session's threshold, and salted otherwise.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if size_in_bytes(lookup_df) <= threshold:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)


def join_aggregate(
    df: DataFrame,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Materialize an aggregate so its size is known, then join it with :func:`join_lookup`."""
    return join_lookup(df, materialize(aggregate_df), keys, spread_by, how)


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    series: Series = DAILY,
    strictly_before: bool = False,
) -> DataFrame:
    """Add an ``as_of`` struct with the latest ``states`` record in the same series as of each row.

    ``as_of`` is null if there is no match. Both sides are unioned and sorted once, which avoids
    joining every row to every earlier state. ``states`` must be unique on the key and order columns.
    """
    union_df = df.unionByName(
        states.select(
            *series.keys, *series.order, struct(*states.columns).alias("state")
        ),
        allowMissingColumns=True,
    )
    is_state = col("state").isNotNull()
    ordered_window = series.whole.orderBy(
        *series.order, is_state if strictly_before else ~is_state
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined_df = union_df.withColumn(
        "as_of", last("state", ignorenulls=True).over(cumulative_window)
    )
    return joined_df.filter(~is_state).drop("state")
