"""Sort keys and predicates that enable data skipping with Parquet min/max statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    from_json,
    get,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    to_json,
    transform,
)

from candlemill.functions.columns import any_of, evaluate_once, search_sorted

# Maximum number of range predicates pushed down to a scan, regardless of the key count.
MAX_RANGES = 128

_SAMPLES_PER_CELL = 32
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

Ranges = Sequence[tuple[Any, Any]]


def quantile_bucket(df: DataFrame, column: str, buckets: int, row_count: int) -> Column:
    """Return each value's zero-based index among ``buckets`` equal-frequency buckets.

    Boundaries come from a sample of the ``row_count`` rows whose size depends only on ``buckets``.
    """
    fraction = min(buckets * _SAMPLES_PER_CELL / max(row_count, 1), 1.0)
    sample = df.select(column).sample(fraction, seed=1)
    sorted_sample = sample.select(sort_array(collect_list(column)).alias("drawn"))
    indices = sequence(lit(1), lit(buckets - 1))
    bounds = transform(
        indices, lambda n: get("drawn", (n / buckets * size("drawn")).cast("int"))
    )
    (bounds_json,) = sorted_sample.select(
        to_json(array_compact(bounds), _JSON_OPTIONS)
    ).first()
    literal = from_json(
        lit(bounds_json), sorted_sample.schema["drawn"].dataType, _JSON_OPTIONS
    )
    return search_sorted(col(column), literal, buckets - 1)


def z_order(first: Column, second: Column, bits: int) -> Column:
    """Compute a Z-order key by interleaving the low ``bits`` bits of two bucket indices.

    Any higher bits of ``first`` become the most significant bits. Rows that are close in this
    order are close in both columns.
    """

    def interleave(buckets: Column) -> Column:
        shifted_bits = (
            shiftleft(getbit(buckets[dim], lit(bit)).cast("long"), 2 * bit + 1 - dim)
            for bit in range(bits)
            for dim in (0, 1)
        )
        return sum(
            shifted_bits, shiftleft(shiftright(buckets[0].cast("long"), bits), 2 * bits)
        )

    return evaluate_once(array(first, second), interleave)


def compute_covering_ranges(
    keys: DataFrame, column: str, bucket: Column | None = None
) -> Ranges:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover all non-null ``keys``.

    Up to that limit, each distinct key gets its own range. Above it, there is one range per
    ``bucket``, which defaults to quantile buckets of the keys.
    """
    distinct_keys = keys.select(column).dropna().distinct()
    key_rows = distinct_keys.take(MAX_RANGES + 1)
    if len(key_rows) <= MAX_RANGES:
        return [(key, key) for (key,) in key_rows]
    if bucket is None:
        bucket = quantile_bucket(
            distinct_keys, column, MAX_RANGES, distinct_keys.count()
        )
    bounds = distinct_keys.groupBy(bucket).agg(F.min(column), F.max(column))
    return [(lower, upper) for _, lower, upper in bounds.collect()]


def overlaps_any_range(
    ranges: Ranges, min_column: str, max_column: str | None = None
) -> Column:
    """Test whether a value, or the interval ``[min_column, max_column]``, overlaps any range.

    Parquet evaluates each comparison separately, whereas a long ``IN`` list would be pushed down
    as only its minimum and maximum.
    """
    low = col(min_column)
    high = col(max_column or min_column)
    return any_of([(high >= start) & (low <= end) for start, end in ranges])
