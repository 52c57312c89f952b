"""Event-time column helpers.

All helpers work on instants and cut time in UTC without relying on the
session time zone, so reports give the same days and hours on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alarmlens.schema import EVENT_TIME_PATTERN

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Zoned text ``yyyy-MM-dd HH:mm:ss z`` (UTC, EET, ...) to an instant.

    An all-digit value is read as epoch milliseconds. Anything else that does
    not parse, or a number too large for a time, gives null.
    """
    t = _col(text)
    millis = F.when(
        t.rlike(r"^-?[0-9]+$"),
        F.timestamp_micros(F.try_multiply(t.try_cast("bigint"), F.lit(1000).cast("bigint"))),
    )
    return F.coalesce(millis, parse_time_text(t))


def parse_time_text(text: Column | str) -> Column:
    """Zoned text ``yyyy-MM-dd HH:mm:ss z`` to an instant; null for anything else."""
    return F.try_to_timestamp(_col(text), F.lit(EVENT_TIME_PATTERN))


def format_event_time(ts: Column | str) -> Column:
    """Instant to ``yyyy-MM-dd HH:mm:ss UTC`` text, independent of session zone."""
    t = _col(ts)
    secs = F.unix_seconds(t)
    day = F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    hms = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
    return F.when(
        t.isNotNull(), F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hms, F.lit(" UTC"))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (_SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def window_start(ts: Column | str, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_seconds`` holding ``ts``."""
    size_us = size_seconds * 1_000_000
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """``ts`` plus a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(seconds * 1_000_000))


def duration_seconds(size: str | int) -> int:
    """Seconds in a duration such as ``"10 minutes"``, ``"1 hour"`` or ``600``."""
    if isinstance(size, int):
        return size
    amount, unit = size.strip().split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * factor
