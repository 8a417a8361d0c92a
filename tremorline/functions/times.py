"""Helpers for epoch times and UTC `timestamp_ntz` values.

Nothing here depends on the session time zone. Spark's `timestamp_millis`,
`timestamp_diff` and `date_format` do, which shifts times near a daylight saving transition.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    current_timestamp,
    date_from_unix_date,
    instr,
    lit,
    rpad,
    timestamp_add,
    unix_micros,
    when,
)

from tremorline.functions.numbers import to_column, floor_divide

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_US = 1000 * DAY_MS

# Lookback in days that each run requests from the feed and restates in the stage table.
RELOAD_DAYS = 15


def midnight_millis(day: date) -> int:
    """Return 00:00 UTC on `day` in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


# Times outside the years 1900 to 2099 are either in the wrong unit or invalid.
FIRST_PLAUSIBLE_DAY = date(1900, 1, 1)
LAST_PLAUSIBLE_DAY = date(2099, 12, 31)


def is_plausible_time(millis: Column | str) -> Column:
    """Check whether epoch milliseconds fall in the years 1900 to 2099; nulls propagate."""
    min_millis = midnight_millis(FIRST_PLAUSIBLE_DAY)
    return to_column(millis).between(
        min_millis, midnight_millis(LAST_PLAUSIBLE_DAY) + DAY_MS - 1
    )


def midnight(day: date) -> Column:
    """Return 00:00 UTC on `day` as a timestamp literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_add("MICROSECOND", micros, midnight(date(1970, 1, 1)))


def from_epoch_millis(millis: Column | str) -> Column:
    return timestamp_add("MILLISECOND", millis, midnight(date(1970, 1, 1)))


def to_epoch_micros(timestamp: Column | str) -> Column:
    elapsed = to_column(timestamp) - midnight(date(1970, 1, 1))
    return call_function("div", elapsed, lit(timedelta(microseconds=1)))


def to_epoch_millis(timestamp: Column | str) -> Column:
    return floor_divide(to_epoch_micros(timestamp), 1000)


def epoch_day(millis: Column | str) -> Column:
    """Return the days since 1970-01-01. Unlike a date, this is defined for every 64-bit epoch time."""
    return floor_divide(millis, DAY_MS)


def date_of_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds in the plausible range to a UTC date."""
    return date_from_unix_date(epoch_day(millis).cast("int"))


def from_instant(instant: Column | str) -> Column:
    """Convert a time-zone-aware Spark timestamp to a UTC `timestamp_ntz`."""
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    return from_instant(current_timestamp())


def timestamp_text(timestamp: Column | str) -> Column:
    """Format as YYYY-MM-DD HH:MM:SS, with six fractional digits unless the fraction is zero."""
    text = to_column(timestamp).cast("string")
    return when(text.contains("."), rpad(text, instr(text, ".") + 6, "0")).otherwise(
        text
    )


@dataclass(frozen=True)
class ReloadWindow:
    """The event-time window that one daily run restates.

    It starts at midnight `days` days before the run date and ends at the midnight after the
    run date. The end is inclusive at second precision, so it covers the next day's first second.
    """

    run_date: date
    days: int = RELOAD_DAYS

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"a window cannot span {self.days} days")

    @property
    def first_date(self) -> date:
        return self.run_date - timedelta(days=self.days)

    @property
    def dates(self) -> list[date]:
        """All dates the window overlaps. Only the first second of the last date is covered."""
        return [
            self.first_date + timedelta(days=offset) for offset in range(self.days + 2)
        ]

    @property
    def start_millis(self) -> int:
        return midnight_millis(self.first_date)

    @property
    def end_millis(self) -> int:
        """The exclusive end of the window in epoch milliseconds."""
        return midnight_millis(self.run_date) + DAY_MS + 1000

    def holds_millis(self, millis: Column | str) -> Column:
        """Check whether `millis` is in the window, comparing raw values to allow Parquet predicate pushdown."""
        return (to_column(millis) >= self.start_millis) & (
            to_column(millis) < self.end_millis
        )

    def holds(self, timestamp: Column | str) -> Column:
        """Check whether a timestamp is in the window; false for null."""
        start = from_epoch_millis(lit(self.start_millis))
        end = from_epoch_millis(lit(self.end_millis))
        return coalesce(
            (to_column(timestamp) >= start) & (to_column(timestamp) < end), lit(False)
        )
