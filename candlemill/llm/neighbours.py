"""Longest common prefixes (LCP) of sorted byte strings: adjacent pairs and range minimum queries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from candlemill.llm.corpus import Materializer, expand_counts, slice_batch
from candlemill.schemas import LONG, schema

_COMPARISON_COLUMNS = ("common", "own", "gap")
_RUN_COLUMNS = ("equal_before", "alike_before")
_NEIGHBOUR_COLUMNS = (*_COMPARISON_COLUMNS, *_RUN_COLUMNS, "ties_next")
_BLOCK_BITS = 6


def with_neighbour_stats(
    df: DataFrame,
    tiebreak_col: str,
    materialize: Materializer,
    lead: int,
    width: int = 0,
) -> DataFrame:
    """Sort by the binary ``value`` column and replace it with statistics on neighbouring rows.

    All other input columns must be longs. Adds the zero-based ``position``, the length in bytes of
    the prefix shared with the previous value (``common``), and the number of preceding values that
    are equal (``equal_before``) or share the first ``lead`` bytes (``alike_before``). ``may_tie``
    flags every duplicated value, with a few false positives. If values encode arrays of
    ``width``-byte integers and the previous value shares the first ``lead`` bytes, ``own`` is the
    first element that differs from it and ``gap`` is the difference.
    """
    passthrough_cols = df.drop("value").columns
    sort_cols = ("value", tiebreak_col)
    scan_schema = schema(
        **dict.fromkeys([*passthrough_cols, "row", *_NEIGHBOUR_COLUMNS], LONG)
    ).add("edge", "binary")
    # Sorted values compress far better. The partition ID stops the optimizer removing this sort.
    presorted = df.sortWithinPartitions("value").withColumn(
        "task", spark_partition_id()
    )
    partitioned = (
        presorted.repartitionByRange(*sort_cols, "task")
        .drop("task")
        .sortWithinPartitions(*sort_cols)
    )
    scanned = partitioned.mapInArrow(
        partial(_scan_sorted_partition, lead=lead, width=width), scan_schema
    )
    scanned = materialize(scanned.withColumn("range", spark_partition_id()))

    boundary_rows = scanned.filter("edge IS NOT NULL").toArrow()
    boundary_stats = broadcast(
        df.sparkSession.createDataFrame(
            _resolve_partition_boundaries(boundary_rows, lead, width)
        )
    )
    comparison_exprs = (
        f"if(row = 0, seam_{name}, {name}) AS {name}" for name in _COMPARISON_COLUMNS
    )
    run_exprs = (
        f"{name} + if({name} = row, seam_{name}, 0) AS {name}" for name in _RUN_COLUMNS
    )
    return (
        scanned.filter("edge IS NULL")
        .join(boundary_stats, "range")
        .selectExpr(
            *passthrough_cols,
            "offset + row AS position",
            *comparison_exprs,
            *run_exprs,
            "ties_next",
        )
        .withColumn("may_tie", expr("equal_before + ties_next > 0"))
        .drop("ties_next")
    )


def range_minima(ranges: DataFrame, values: DataFrame, num_slots: int) -> DataFrame:
    """Replace each range's ``low`` and exclusive ``high`` with its minimum value, ``least``.

    Rows of ``ranges`` must be distinct. ``values`` maps each ``slot`` below ``num_slots`` to a
    ``value``. Ranges containing no values are dropped. Queries use a segment tree, reading only the
    blocks at the two endpoints of the range on each level.
    """
    passthrough_cols = ranges.drop("low", "high").columns
    levels = [values.select("slot", "value")]
    parent = shiftright("slot", _BLOCK_BITS)
    while num_slots >> _BLOCK_BITS * len(levels) > 1:
        levels.append(
            levels[-1].groupBy(parent.alias("slot")).agg(F.min("value").alias("value"))
        )
    numbered_levels = (
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )
    blocks = (
        reduce(DataFrame.unionByName, numbered_levels)
        .groupBy("level", parent.alias("block"))
        .agg(collect_list(struct("slot", "value")).alias("nodes"))
    )

    def get_level_bounds(level: int) -> Column:
        bits = _BLOCK_BITS * level
        low = -shiftright(-col("low"), bits)
        high = shiftright("high", bits)
        return struct(lit(level).alias("level"), low.alias("low"), high.alias("high"))

    endpoint_blocks = (
        shiftright(endpoint, _BLOCK_BITS) for endpoint in (col("low"), col("high") - 1)
    )
    nodes_in_range = F.filter(
        "nodes", lambda node: node["slot"].between(col("low"), col("high") - 1)
    )
    return (
        ranges.select(
            *passthrough_cols, inline(array(*map(get_level_bounds, range(len(levels)))))
        )
        .filter("low < high")
        .withColumn("block", explode(array_distinct(array(*endpoint_blocks))))
        .join(blocks.hint("merge"), ["level", "block"])
        .groupBy(*passthrough_cols)
        .agg(F.min(array_min(nodes_in_range["value"])).alias("least"))
        .dropna(subset="least")
    )


def _compare_adjacent(values: pa.Array, lead: int, width: int) -> dict[str, np.ndarray]:
    """Compare each value after the first with its predecessor. Run columns flag a continued run."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    is_equal = pc.equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    lcp = np.minimum(lengths[1:], lengths[:-1])
    pair_idx, byte_idx = expand_counts(np.where(is_equal, 0, lcp))
    is_mismatch = (
        data[offsets[pair_idx] + byte_idx] != data[offsets[pair_idx + 1] + byte_idx]
    )
    np.minimum.at(lcp, pair_idx[is_mismatch], byte_idx[is_mismatch])

    current, previous = np.zeros((2, len(lcp)), np.int64)
    diverging = np.flatnonzero((lcp >= lead) & ~is_equal)
    for byte in range(width):
        byte_idx = lcp[diverging] // width * width + byte
        previous[diverging] = (
            previous[diverging] << 8 | data[offsets[diverging] + byte_idx]
        )
        current[diverging] = (
            current[diverging] << 8 | data[offsets[diverging + 1] + byte_idx]
        )
    return dict(
        zip(
            (*_COMPARISON_COLUMNS, *_RUN_COLUMNS),
            (lcp, current, current - previous, is_equal, lcp >= lead),
        )
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], lead: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's rows with ``value`` replaced by neighbour statistics.

    The first and last rows are emitted again at the end, with their value in ``edge``.
    """
    first_row = last_row = None
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
        values = chunk["value"]
        previous_value = values[:1] if last_row is None else last_row["edge"]
        stats = _compare_adjacent(
            pa.concat_arrays([previous_value, values]), lead, width
        )
        stats["ties_next"] = np.append(stats["equal_before"][1:], True).astype(np.int64)
        stats["row"] = np.ones(len(values), bool)
        indices = np.arange(len(values))
        for name in ("row", *_RUN_COLUMNS):
            run_offset = 0 if last_row is None else last_row[name][0].as_py() + 1
            stats[name] = indices - np.maximum.accumulate(
                np.where(stats[name], -run_offset, indices)
            )
        output = chunk.drop_columns("value")
        for name in ("row", *_NEIGHBOUR_COLUMNS):
            output = output.append_column(name, pa.array(stats[name]))
        with_edge = output.append_column("edge", values)
        first_row = with_edge.take([0]) if first_row is None else first_row
        last_row = with_edge.take([len(values) - 1])
        yield output.append_column("edge", pa.nulls(len(values), values.type))
    if last_row is not None:
        yield from (first_row, last_row)


def _resolve_partition_boundaries(
    boundary_rows: pa.Table, lead: int, width: int
) -> pa.Table:
    """Return each partition's global ``offset`` and cross-partition statistics for its first row."""
    boundary_rows = boundary_rows.sort_by(
        [("range", "ascending"), ("row", "ascending")]
    )
    last_rows = boundary_rows.drop_columns("edge").to_pylist()[1::2]
    boundary_stats = np.zeros(
        len(last_rows),
        [(name, np.int64) for name in (*_COMPARISON_COLUMNS, *_RUN_COLUMNS)],
    )
    for i, last_row in enumerate(last_rows[:-1], 1):
        stats = _compare_adjacent(
            boundary_rows["edge"].slice(2 * i - 1, 2).combine_chunks(), lead, width
        )
        for name in _RUN_COLUMNS:
            run_offset = (
                boundary_stats[name][i - 1] if last_row[name] == last_row["row"] else 0
            )
            stats[name] = stats[name] * (run_offset + last_row[name] + 1)
        boundary_stats[i] = tuple(stats[name][0] for name in boundary_stats.dtype.names)
    row_counts = boundary_rows["row"].to_numpy()[1::2] + 1
    return pa.table(
        {
            "range": boundary_rows["range"].to_numpy()[1::2],
            "offset": np.cumsum(row_counts) - row_counts,
        }
        | {
            f"seam_{name}": boundary_stats[name].copy()
            for name in boundary_stats.dtype.names
        }
    )
