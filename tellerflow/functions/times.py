"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
RUN_WIDTH = timedelta(minutes=5)


def parse_instant(value: str | datetime) -> datetime:
    """Convert an ISO-8601 string or datetime to a UTC datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: str | datetime) -> Column:
    """Build a timestamp literal from an ISO-8601 string or datetime."""
    return F.timestamp_micros(F.lit(to_micros(parse_instant(value) - EPOCH)))


def load_timestamp(fixed_time: str | datetime | None) -> Column:
    """Return the load timestamp: ``fixed_time`` if given (for reproducible runs), otherwise the current time."""
    return (
        F.current_timestamp() if fixed_time is None else timestamp_literal(fixed_time)
    )


@dataclass(frozen=True)
class TimeWindow:
    """The half-open time interval ``[start, end)``. Adjacent windows never overlap."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> TimeWindow:
        window = cls(parse_instant(start), parse_instant(end))
        if window.end < window.start:
            raise ValueError(f"window ends at {end}, before its start at {start}")
        return window

    @classmethod
    def last_closed(
        cls, now: str | datetime, width: timedelta = RUN_WIDTH
    ) -> TimeWindow:
        """Return the latest tumbling window that has closed by ``now``. Scheduled runs load this window."""
        end = EPOCH + (parse_instant(now) - EPOCH) // width * width
        return cls(end - width, end)

    @property
    def label(self) -> str:
        """A folder name that identifies the window."""
        return f"{self.start:%Y%m%dT%H%M%S%f}-{self.end:%Y%m%dT%H%M%S%f}"

    def holds(self, column: str) -> Column:
        """Match timestamps within the window. Compares the bare column to allow Parquet predicate pushdown."""
        return (F.col(column) >= timestamp_literal(self.start)) & (
            F.col(column) < timestamp_literal(self.end)
        )


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity so that pre-1970 timestamps are handled correctly."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def window_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def window_start(timestamp: Column | str, width: timedelta = RUN_WIDTH) -> Column:
    """Return the inclusive start of the tumbling window containing ``timestamp``."""
    return F.timestamp_micros(window_index(timestamp, width) * to_micros(width))


def window_end(timestamp: Column | str, width: timedelta = RUN_WIDTH) -> Column:
    """Return the exclusive end of the tumbling window containing ``timestamp``."""
    return F.timestamp_micros((window_index(timestamp, width) + 1) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(window_index(timestamp, HOUR), F.lit(24)).cast("smallint")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, '1' (Monday) to '7' (Sunday), as a string to match the calendar dimension."""
    return (F.weekday(date) + 1).cast("string")


def year_month(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the year and month in ``time_zone`` as a YYYYMM integer."""
    date = utc_date(
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )
    return F.year(date) * 100 + F.month(date)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 UTC string truncated to seconds, such as 2026-01-05T08:30:00Z."""
    utc_string = to_utc_ntz(window_start(timestamp, timedelta(seconds=1))).cast(
        "string"
    )
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))
