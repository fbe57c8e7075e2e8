"""Find fault hotspots by mining frequent itemsets over delivery attributes.

A segment fixes some attributes and treats the rest as wildcards. Faults are rare, so frequent
segments are mined from the invalid rows alone, and valid rows are counted only for those segments.
Replacing an attribute with a wildcard never lowers the fault count, so every parent segment that a
hotspot is compared with is also frequent and has already been counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from candlemill.execution import spread
from candlemill.functions.bars import rejection_reasons
from candlemill.operators.joins import join_lookup
from candlemill.schemas import UNKNOWN
from candlemill.sources.scratch import materialize, materialized

MIN_FAULTS, MIN_LIFT = 3, 2.0

# Maps each delivery attribute to the placeholder a segment uses as its wildcard.
DELIVERY_ATTRIBUTES = {"source": "*", "extract_id": 0, "date": "*", "sector": "*"}

Attributes = Mapping[str, str | int]

# Deliveries are counted in ID-range buckets to avoid skew when many share the same attributes.
_STRETCH_BITS = 16
# Maximum number of 64-bit words in the bitmap of frequent segments, regardless of segment count.
_BITMAP_WORDS = 1 << 20


def find_delivery_hotspots(
    deliveries: DataFrame, min_faults: int = MIN_FAULTS, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Run :func:`find_hotspots` on the rejection reasons of deduplicated deliveries."""
    with_reasons = deliveries.select(
        "bar_id", *DELIVERY_ATTRIBUTES, rejection_reasons().alias("reasons")
    )
    bucketed = with_reasons.fillna(UNKNOWN).withColumn(
        "stretch", shiftright("bar_id", _STRETCH_BITS)
    )
    deduplicated = spread(bucketed, *DELIVERY_ATTRIBUTES, "stretch").distinct()
    return find_hotspots(
        deduplicated, DELIVERY_ATTRIBUTES, min_faults, min_lift, ["stretch"]
    )


def find_hotspots(
    df: DataFrame,
    attributes: Attributes,
    min_faults: int,
    min_lift: float,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Find the segments in which each value of ``reasons`` is overrepresented.

    ``total_level`` is a bitmask of the wildcard attributes, with the first as the highest bit.
    ``lift`` is the reason's rate within the segment divided by its overall rate; it is compared
    with ``min_lift`` using integer arithmetic. A segment is dropped as redundant if it matches the
    same rows as one of its parents. Attributes must not be null.

    Input already partitioned by the attributes and the ``spread_by`` columns is not reshuffled.
    """
    key = ["total_level", *attributes]
    grand_total_level = (1 << len(attributes)) - 1
    all_levels = sequence(lit(0), lit(grand_total_level))
    with materialized(df.groupBy(*attributes, *spread_by, "reasons").count()) as cells:
        fault_cells = cells.withColumn("reason", explode("reasons"))
        grouped = _explode_segments(fault_cells, attributes, all_levels).groupBy(
            "reason", *key
        )
        fault_counts = grouped.agg(F.sum("count").alias("fault_rows"))
        frequent = materialize(fault_counts.filter(col("fault_rows") >= min_faults))
        candidates = _prefilter_by_bitmap(
            _explode_segments(cells, attributes, all_levels), frequent, key
        )
        totals = candidates.groupBy(*key).agg(F.sum("count").alias("row_count"))
        segment_sizes = materialize(totals.join(frequent.select(*key).distinct(), key))

    is_grand_total = col("total_level") == grand_total_level
    grand_totals = frequent.filter(is_grand_total).join(
        segment_sizes.filter(is_grand_total), key
    )
    # One row per rule, so it is safe to broadcast.
    base_rates = grand_totals.select(
        "reason",
        col("fault_rows").alias("all_faults"),
        col("row_count").alias("all_rows"),
    )
    observed = col("fault_rows").cast("decimal(19)") * col("all_rows")
    expected = col("row_count").cast("decimal(19)") * col("all_faults")
    threshold = Fraction(str(min_lift))
    lift = (col("fault_rows") / col("row_count")) / (
        col("all_faults") / col("all_rows")
    )
    return (
        frequent.join(_drop_redundant_segments(segment_sizes, attributes), key)
        .join(broadcast(base_rates), "reason")
        .filter(observed * threshold.denominator >= expected * threshold.numerator)
        .select("reason", *key, "row_count", "fault_rows", lift.alias("lift"))
    )


def _explode_segments(
    df: DataFrame, attributes: Attributes, levels: Column
) -> DataFrame:
    """Explode each row by ``levels``, replacing each level's masked attributes with wildcards."""
    wildcard_flags = (
        getbit("total_level", lit(bit)) == 1 for bit in reversed(range(len(attributes)))
    )
    segment_columns = {
        name: when(is_wildcard, placeholder).otherwise(col(name))
        for is_wildcard, (name, placeholder) in zip(wildcard_flags, attributes.items())
    }
    return df.withColumn("total_level", explode(levels)).withColumns(segment_columns)


def _prefilter_by_bitmap(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in ``lookup``, using a broadcast bitmap to avoid shuffling ``df``.

    Hash collisions can cause a few false positives, but there are no false negatives.
    """
    key_hash = xxhash64(*key)
    position = {
        "_word": pmod(shiftright(key_hash, 6), _BITMAP_WORDS),
        "_bit": pmod(key_hash, 64),
    }
    bits = bit_or(expr("shiftleft(1L, int(_bit))")).alias("_bits")
    bitmap = lookup.withColumns(position).groupBy("_word").agg(bits)
    joined = df.withColumns(position).join(broadcast(bitmap), "_word")
    return joined.filter("getbit(_bits, int(_bit)) = 1").select(*df.columns)


def _drop_redundant_segments(
    segment_sizes: DataFrame, attributes: Attributes
) -> DataFrame:
    """Keep segments with fewer rows than every parent (the same segment with one more wildcard)."""
    level = col("total_level")
    key = ["total_level", *attributes]
    parent_levels = array(
        *(level.bitwiseOR(1 << bit) for bit in range(len(attributes)))
    )
    segments = segment_sizes.withColumn("own", struct("*")).drop("row_count")
    parents = _explode_segments(
        segments, attributes, array_remove(parent_levels, level)
    )
    parent_sizes = join_lookup(parents, segment_sizes, key, "own")
    min_parent_sizes = parent_sizes.groupBy("own").agg(
        F.min("row_count").alias("least_wider")
    )
    return min_parent_sizes.filter(col("own.row_count") < col("least_wider")).select(
        "own.*"
    )
