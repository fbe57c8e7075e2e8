"""Date and timestamp helpers. All use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    inline,
    least,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

DEFAULT_LOOKBACK_DAYS = 90
SECONDS_PER_DAY = 86_400

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
# 1970-01-01 was a Thursday.
_EPOCH_WEEKDAY = 3


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def timestamp_literal(moment: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return lit(to_utc(moment))


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def format_run_timestamp(run_time: datetime) -> str:
    """The name a run goes by in storage, such as 20250701_120000."""
    return to_utc(run_time).strftime("%Y%m%d_%H%M%S")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def explode_periods(column: str, grains: Sequence[str]) -> Column:
    """Explode a row into one row per ``grain``, with its date truncated to ``period_start``.

    A grain is ``day``, ``week`` (starting on Monday), ``month``, ``quarter`` or ``year``.
    """

    def build_period(grain: str) -> Column:
        start = col(column) if grain == "day" else trunc(column, grain)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    return inline(array(*map(build_period, grains)))


def is_weekday(day: Column | str) -> Column:
    """Check whether a date falls on Monday to Friday. Holidays are not excluded."""
    return weekday(day) < 5


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays from ``start`` (inclusive) to ``end`` (exclusive)."""

    def weekdays_since_epoch(day: Column | str) -> Column:
        monday_offset = unix_date(day).cast("long") + _EPOCH_WEEKDAY
        return floor(monday_offset / 7) * 5 + least(pmod(monday_offset, lit(7)), lit(5))

    return weekdays_since_epoch(end) - weekdays_since_epoch(start)


@dataclass(frozen=True)
class Lookback:
    """A window of the last ``weekdays`` Monday-to-Friday dates strictly before ``run_date``."""

    run_date: date
    weekdays: int = DEFAULT_LOOKBACK_DAYS

    @classmethod
    def before(
        cls, run_time: datetime, weekdays: int = DEFAULT_LOOKBACK_DAYS
    ) -> Lookback:
        """Create the lookback window that precedes the UTC date of ``run_time``."""
        return cls(to_utc(run_time).date(), weekdays)

    @property
    def first_day(self) -> date:
        """The start date of the lookback window."""
        day = np.busday_offset(self.run_date, -max(self.weekdays, 0), roll="forward")
        return max(day, np.datetime64(date.min)).item()

    def covers(self, day: Column) -> Column:
        """Check whether a date is in the window. Literal bounds allow predicate pushdown."""
        return (
            (day >= date_literal(self.first_day))
            & (day < self.run_date)
            & is_weekday(day)
        )

    def position(self, day: Column) -> Column:
        """Return the zero-based index of a date within the window."""
        return weekdays_between(date_literal(self.first_day), day).cast("int")
