"""UTC time arithmetic on epoch microseconds.

Spark's TIMESTAMP is an instant, but subtraction, ``date_trunc`` and ``to_date``
follow the session's wall clock, so an hour across a daylight-saving change can
come out as two.  Every helper here works on epoch microseconds instead, which
makes buckets, days and durations independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Default bucket origin: Monday 2000-01-03 00:00 UTC, so 7-day buckets start on Mondays.
MONDAY_ORIGIN = _dt.datetime(2000, 1, 3, tzinfo=_dt.timezone.utc)

_UNITS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND,
    "hours": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "days": MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY, "weeks": 7 * MICROS_PER_DAY,
}


def duration_micros(width: str | int | float | _dt.timedelta) -> int:
    """Parse a fixed duration ('5 minutes', '1 hour', timedelta or seconds) to microseconds."""
    if isinstance(width, _dt.timedelta):
        return (width.days * 86_400 + width.seconds) * MICROS_PER_SECOND + width.microseconds
    if isinstance(width, (int, float)):
        return int(round(width * MICROS_PER_SECOND))
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([A-Za-z]+)\s*", width)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a fixed duration: {width!r}")
    return int(round(float(m.group(1)) * _UNITS[m.group(2).lower()]))


def instant_micros(value: _dt.datetime | str) -> int:
    """Epoch microseconds of an instant; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_instant(value: _dt.datetime | str) -> _dt.datetime:
    """An aware UTC datetime for ``value``; naive values are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def micros(c: Column | str) -> Column:
    """Epoch microseconds of a TIMESTAMP column."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def from_micros(us: Column) -> Column:
    """TIMESTAMP from epoch microseconds."""
    return F.timestamp_micros(us)


def floor_div(us: Column, width: int) -> Column:
    """Floor of ``us / width`` as a long, correct for negative values."""
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def time_bucket(c: Column | str, width: str | int = "5 minutes",
                origin: _dt.datetime | str = MONDAY_ORIGIN) -> Column:
    """Start of the half-open bucket ``[origin + k*width, origin + (k+1)*width)`` holding ``c``."""
    w = duration_micros(width) if not isinstance(width, int) else width
    o = instant_micros(origin)
    us = micros(c)
    return from_micros(us - F.pmod(us - F.lit(o), F.lit(w)))


def utc_day(c: Column | str) -> Column:
    """UTC calendar day (DATE) of a TIMESTAMP column."""
    return F.date_from_unix_date(floor_div(micros(c), MICROS_PER_DAY).cast("int"))


def day_start(d: Column | str) -> Column:
    """00:00 UTC of a DATE column, as TIMESTAMP."""
    dc = F.col(d) if isinstance(d, str) else d
    return from_micros(F.unix_date(dc).cast("long") * F.lit(MICROS_PER_DAY))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed seconds from ``start`` to ``end`` (microsecond precision)."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def time_shift(c: Column | str, duration: str | int | float | _dt.timedelta) -> Column:
    """Add a fixed duration (negative to subtract) to a TIMESTAMP, in true elapsed time."""
    if isinstance(duration, str) and duration.strip().startswith("-"):
        shift = -duration_micros(duration.strip()[1:])
    else:
        shift = duration_micros(duration)
    return from_micros(micros(c) + F.lit(shift))
