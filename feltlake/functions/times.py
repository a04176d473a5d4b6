"""Calendar arithmetic that gives the same answer in every session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime | None = None) -> datetime:
    """``moment`` with a zone (UTC if it has none), or the present if it is not given."""
    if moment is None:
        return datetime.now(UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Exact integer division towards minus infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(instant: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(
        floor_divide(F.unix_seconds(instant), _SECONDS_PER_DAY)
    )


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one instant to another, rounded down."""
    return floor_divide(
        F.unix_micros(later) - F.unix_micros(earlier), _MICROS_PER_SECOND
    )


def truncate_to_month(clock_time: str) -> Column:
    """The first day of the month of a game-clock time."""
    return F.trunc(F.col(clock_time).cast("date"), "month")


def floor_to_minutes(clock_time: str, minutes: int) -> Column:
    """Cut a game-clock time to a multiple of ``minutes``, which must divide an hour."""
    minute = F.minute(clock_time)
    return F.make_timestamp_ntz(
        F.year(clock_time),
        F.month(clock_time),
        F.day(clock_time),
        F.hour(clock_time),
        minute - minute % minutes,
        F.lit(0),
    )
