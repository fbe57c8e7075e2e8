"""Efficient rolling sums, standard deviations and covariances for long windows.

Spark re-aggregates a sliding frame from scratch for every row, whereas ``lag`` is cheap. Each
window is therefore merged from sub-windows: a 30-row window combines the 10-row results at lags 0,
10 and 20, which are built from single rows in the same way. All windows over the same expression
share their partial aggregates. Second moments are shifted by a nearby value before merging, so they
are as accurate as a two-pass calculation, and exactly 0 when all values are equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sort_array, sqrt

from candlemill.operators.series import DAILY, Series

_MAX_PARTS = 10


def _part_length(length: int) -> int:
    """Return the length of a window's equal-sized sub-windows, or 1 for a short window."""
    max_size = 1 if length <= _MAX_PARTS else max(_MAX_PARTS, length // _MAX_PARTS)
    return max(size for size in range(1, max_size + 1) if length % size == 0)


def _merge_depth(length: int) -> int:
    """Return the number of merge levels needed to build a window from single rows."""
    return 0 if length == 1 else 1 + _merge_depth(_part_length(length))


class RollingStats:
    """Builder for statistics over the last ``length`` rows, for use inside :func:`add_rolling`.

    Inputs are column names or SQL expressions. Sums and moments treat nulls and rows before the
    start of a series as 0, so callers must mask the warm-up rows.

    The hundreds of intermediate columns are stored as SQL strings, since building each as a
    ``Column`` takes a dozen JVM calls.
    """

    def __init__(self, series: Series) -> None:
        self._ordered = series.ordered_sql
        self._names: dict[str | tuple, str] = {}
        self._lags: dict[int, dict[str, str]] = defaultdict(dict)
        self._formulas: dict[int, dict[str, str]] = defaultdict(dict)

    def total(self, expr: str, length: int) -> Column:
        """Return the rolling sum."""
        return col(self._sum(expr, length))

    def mean(self, expr: str, length: int) -> Column:
        """Return the rolling mean."""
        return self.total(expr, length) / length

    def covariance(self, x: str, y: str, length: int) -> Column:
        """Return the rolling sample covariance."""
        return col(self._moment(x, y, length)) / (length - 1)

    def deviation(self, expr: str, length: int) -> Column:
        """Return the rolling sample standard deviation."""
        return sqrt(self.covariance(expr, expr, length))

    def highest(self, expr: str, length: int) -> Column:
        """Return the rolling maximum."""
        return col(self._extreme("greatest", expr, length))

    def lowest(self, expr: str, length: int) -> Column:
        """Return the rolling minimum."""
        return col(self._extreme("least", expr, length))

    def in_order(self, expr: str, length: int) -> Column:
        """Return the window's values as an ascending array of doubles, for order statistics."""
        return sort_array(self._values(expr, length))

    def add_columns(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Compute all registered statistics and add the ``columns`` derived from them."""
        for depth in sorted(self._formulas):
            for projection in filter(None, (self._lags[depth], self._formulas[depth])):
                df = df.selectExpr(
                    "*", *(f"{sql} AS {name}" for name, sql in projection.items())
                )
        return df.withColumns(dict(columns)).drop(*self._names.values())

    def _sum(self, expr: str, length: int) -> str:
        if length == 1:
            return self._define(f"coalesce(double({expr}), 0D)", length)
        return self._define(
            " + ".join(self._parts(partial(self._sum, expr), length)), length
        )

    def _values(self, expr: str, length: int) -> str:
        if _part_length(length) == 1:
            elements = self._parts(partial(self._sum, expr), length)
            return self._define(f"array({', '.join(elements)})", length)
        zeros = f"array_repeat(0D, {_part_length(length)})"
        parts = self._parts(partial(self._values, expr), length, before_start=zeros)
        return self._define(f"concat({', '.join(parts)})", length)

    def _extreme(self, sql_function: str, expr: str, length: int) -> str:
        if length == 1:
            return self._define(expr, length)
        parts = self._parts(
            partial(self._extreme, sql_function, expr), length, before_start="NULL"
        )
        return self._define(f"{sql_function}({', '.join(parts)})", length)

    def _moment(self, x: str, y: str, length: int) -> str:
        """Register the co-moment as the sum of its between- and within-sub-window components."""

        def shifted_sums(expr: str) -> list[str]:
            current, *lagged = self._parts(partial(self._sum, expr), length)
            return [f"({part} - {current})" for part in lagged]

        dx = shifted_sums(x)
        dy = shifted_sums(y)
        size = _part_length(length)
        products = " + ".join(f"{a} * {b}" for a, b in zip(dx, dy))
        mean_correction = f"({' + '.join(dx)}) * ({' + '.join(dy)}) * {size / length}D"
        within = self._parts(partial(self._moment, x, y), length) if size > 1 else []
        between = f"({products} - {mean_correction}) * {1 / size}D"
        return self._define(" + ".join([between, *within]), length)

    def _parts(
        self, statistic: Callable[[int], str], length: int, before_start: str = "0D"
    ) -> list[str]:
        """Return the column name of each sub-window's partial aggregate, most recent first."""
        size = _part_length(length)
        parts = [statistic(size)]
        for offset in range(size, length, size):
            name = self._name((parts[0], offset))
            lags = self._lags[_merge_depth(length)]
            lags.setdefault(
                name, f"lag({parts[0]}, {offset}, {before_start}) {self._ordered}"
            )
            parts.append(name)
        return parts

    def _define(self, formula: str, length: int) -> str:
        name = self._name(formula)
        self._formulas[_merge_depth(length)][name] = formula
        return name

    def _name(self, key: str | tuple) -> str:
        return self._names.setdefault(key, f"_rolling_{len(self._names)}")


Indicator = Callable[[RollingStats], Mapping[str, Column]]


def add_rolling(
    df: DataFrame, *indicators: Indicator, series: Series = DAILY
) -> DataFrame:
    """Add the columns of all ``indicators``, sharing window passes over each series."""
    stats = RollingStats(series)
    columns = {
        name: column
        for indicator in indicators
        for name, column in indicator(stats).items()
    }
    return stats.add_columns(df, columns)
