"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    get,
    lit,
    transform,
    when,
)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return transform(array(value), func)[0]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to support hundreds of them."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def search_sorted(value: Column, sorted_values: Column, size: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of length ``size``, using binary search."""
    steps = array(*(lit(1 << bit) for bit in reversed(range(size.bit_length()))))

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            can_advance = get(sorted_values, count + step - 1) <= target
            return when(can_advance, count + step).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return evaluate_once(value, binary_search)
