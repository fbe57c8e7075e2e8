"""Assign global row numbers or dense ranks at any scale, using one range-partitioned sort.

Each partition is numbered from 0 and materialized, so task retries cannot change its numbering.
Partition offsets are then computed from a few summary rows each, and only those are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from candlemill.llm.corpus import Materializer
from candlemill.operators.series import Series
from candlemill.schemas import LONG, schema

# monotonically_increasing_id() puts the row number in the low bits and the partition ID above them.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], materialize: Materializer
) -> DataFrame:
    """Add each row's zero-based ``position`` in ``order_by`` order. Ties are broken arbitrarily."""
    sorted_df = (
        _with_source_partition(df)
        .repartitionByRange(*order_by, "origin")
        .sortWithinPartitions(*order_by)
    )
    numbered = materialize(
        sorted_df.drop("origin").withColumn("row_no", monotonically_increasing_id())
    )
    with_partition_id = numbered.withColumn("range", shiftright("row_no", _ROW_BITS))
    preceding_count = zeroifnull(F.sum("count").over(Series((), ("range",)).earlier))
    offsets = (
        with_partition_id.groupBy("range")
        .count()
        .select("range", preceding_count.alias("offset"))
    )
    position = col("offset") + col("row_no") % (1 << _ROW_BITS)
    joined = with_partition_id.join(broadcast(offsets), "range")
    return joined.select(*df.columns, position.alias("position"))


def with_value_ids(
    df: DataFrame, materialize: Materializer, lead: Column | None = None
) -> DataFrame:
    """Replace each non-null binary ``value`` with its dense rank, in the ID column ``name``.

    Values are sorted by a short leading key, ``lead`` (their hash by default), and then by their
    bytes. This key keeps range sampling and comparisons cheap, and affects only the order: two
    values get the same ID if and only if their bytes are equal, and IDs do not depend on the
    partitioning. Pass the value itself as ``lead`` to get IDs in byte order. Rows with a hot value
    are spread across adjacent partitions.
    """
    other_columns = df.drop("value").columns
    keyed = df.withColumn("lead", xxhash64("value") if lead is None else lead)
    partitioned = (
        _with_source_partition(keyed)
        .repartitionByRange("lead", "origin")
        .drop("origin")
    )
    ranked_schema = schema(
        **{field.name: field.dataType for field in partitioned.schema}, rank=LONG
    )
    ranked = partitioned.sortWithinPartitions("lead", "value").mapInArrow(
        _rank_sorted_partition, ranked_schema
    )
    ranked = materialize(ranked.withColumn("range", spark_partition_id()))

    is_boundary = col("value").isNotNull()
    rank_lookup = broadcast(_merge_partition_ranks(ranked.filter(is_boundary)))
    value_id = coalesce(
        try_element_at("edge_names", "rank"), col("offset") + col("rank")
    )
    return (
        ranked.filter(~is_boundary)
        .join(rank_lookup, "range")
        .select(*other_columns, value_id.alias("name"))
    )


def _with_source_partition(df: DataFrame) -> DataFrame:
    """Add the source partition ID, a tiebreaker that lets range partitioning split equal keys."""
    return df.withColumn("origin", spark_partition_id())


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's rows with a local dense ``rank``, followed by its boundary rows.

    ``value`` and ``lead`` are null except in the boundary rows, which hold the distinct values of
    the first and last ``lead``. Only those values can also occur in another partition.
    """
    boundaries, last_rank = None, -1
    for batch in batches:
        values = batch["value"]
        is_new = np.empty(len(values), bool)
        is_new[0] = boundaries is None or values[0] != boundaries["value"][-1]
        is_new[1:] = pc.not_equal(values[1:], values[:-1])
        ranks = last_rank + np.cumsum(is_new)
        ranked = batch.append_column("rank", ranks)
        last_rank = ranks[-1]

        distinct = ranked.filter(is_new)
        boundaries = (
            distinct
            if boundaries is None
            else pa.concat_batches([boundaries, distinct])
        )
        boundaries = boundaries.filter(
            pc.is_in(
                boundaries["lead"], boundaries["lead"].take([0, len(boundaries) - 1])
            )
        )
        null_columns = {
            name: pa.nulls(len(batch), batch[name].type) for name in ("value", "lead")
        }
        yield _with_columns(ranked, null_columns)
    if boundaries is not None:
        yield _with_columns(boundaries, {})


def _with_columns(
    batch: pa.RecordBatch, replaced: dict[str, pa.Array]
) -> pa.RecordBatch:
    """Return the batch with the given columns replaced and every field nullable."""
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | replaced)


def _merge_partition_ranks(boundaries: DataFrame) -> DataFrame:
    """Map each partition's local ranks to global IDs.

    ``edge_names`` maps boundary ranks to IDs. All other ranks are converted by adding ``offset``.
    """
    partition_series = Series(("range",), ("rank",))
    skipped_ranks = zeroifnull(col("rank") - partition_series.previous("rank") - 1)
    boundary_rank = dense_rank().over(Window.orderBy("lead", "value")) - 1
    value_id = boundary_rank + F.sum("skipped").over(Window.orderBy("lead"))
    offset = F.min("name").over(Window.partitionBy("lead")) - col("rank")
    return (
        boundaries.repartition(1)
        .withColumn("skipped", skipped_ranks)
        .withColumn("name", value_id)
        .withColumn("offset", when(col("skipped") > 0, offset))
        .groupBy("range")
        .agg(
            map_from_entries(collect_list(struct("rank", "name"))).alias("edge_names"),
            F.max("offset").alias("offset"),
        )
    )
