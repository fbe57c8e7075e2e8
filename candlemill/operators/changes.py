"""Change data capture (CDC) between table snapshots, to update replicas without a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, struct, when

from candlemill.functions.columns import matching_condition_names


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with ``change`` as ``inserted``, ``deleted`` or ``updated``.

    Both snapshots must have the same columns and unique, non-null ``keys``. The ``before`` and
    ``after`` structs hold the non-key columns, and updates list their ``changed_columns``.
    Comparisons are exact and null-safe.

    Uses a union and group-by instead of a join to avoid a shuffle. A join would need both
    snapshots bucketed by all keys, whereas a group-by only needs matching buckets on any one key.
    """
    value_columns = before.drop(*keys).columns
    # Alias the keys: Spark only recognises the matching buckets without the table qualifier.
    aliased_keys = [col(key).alias(f"key_{key}") for key in keys]
    unioned = before.select(
        *aliased_keys, struct(*value_columns).alias("before")
    ).unionByName(
        after.select(*aliased_keys, struct(*value_columns).alias("after")),
        allowMissingColumns=True,
    )
    paired = unioned.groupBy(*(col(f"key_{key}").alias(key) for key in keys)).agg(
        *(first(side, ignorenulls=True).alias(side) for side in ("before", "after"))
    )
    old, new = col("before"), col("after")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_columns}
    )
    return paired.filter(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("change"),
        when(change_type == "updated", changed_columns).alias("changed_columns"),
        old,
        new,
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of :func:`row_changes` to the earlier snapshot to produce the later one."""
    upserts = changes.filter(col("after").isNotNull()).select(*keys, "after.*")
    return (
        snapshot.join(changes, list(keys), "left_anti")
        .unionByName(upserts)
        .select(*snapshot.columns)
    )
