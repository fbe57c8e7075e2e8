"""Window specifications for ordered series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import desc, lag, lead, row_number


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, with row-based frames.

    A single task processes each series, so its length must be bounded. A daily series is bounded
    by the calendar; split any other with :mod:`candlemill.operators.long_series` first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def whole(self) -> WindowSpec:
        """Unordered window over the entire partition."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """Ordered window for functions that take no frame."""
        return self.whole.orderBy(*self.order)

    @property
    def ordered_sql(self) -> str:
        """:attr:`ordered` as the ``OVER`` clause of a SQL expression."""
        keys, order = (
            ", ".join(map("`{}`".format, names)) for names in (self.keys, self.order)
        )
        partition_clause = f"PARTITION BY {keys} " if keys else ""
        return f"OVER ({partition_clause}ORDER BY {order})"

    @property
    def so_far(self) -> WindowSpec:
        """Cumulative window up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """Window over all preceding rows, excluding the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def from_here(self) -> WindowSpec:
        """Window over the current and all following rows, reversed to keep the cost linear."""
        descending = self.whole.orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def last(self, length: int) -> WindowSpec:
        """Return a trailing window of up to ``length`` rows, including the current row."""
        return self.ordered.rowsBetween(1 - length, Window.currentRow)

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.ordered)

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of ``column`` at ``offset`` rows before the current row."""
        return lag(column, offset).over(self.ordered)

    def following(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of ``column`` at ``offset`` rows after the current row."""
        return lead(column, offset).over(self.ordered)


DAILY = Series(("ticker",), ("date",))

# For market-wide aggregates that have one row per date, regardless of the number of tickers.
CALENDAR = Series((), ("date",))
