"""Epoch seconds, wall-clock parts and the 06:00-to-06:00 business day.

All arithmetic goes through ``TIMESTAMP_NTZ`` wall-clock values, so results
never depend on the session time zone, and subtracting the start hour is done
on the wall clock, which keeps daylight-saving days right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.numbers import parse_long
from adlytics.functions.text import ColumnOrName, _col

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC: the
# range of instants a timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(c: ColumnOrName) -> Column:
    """Parse an epoch-seconds field leniently; null outside years 1 to 9999.

    A time given in milliseconds lands far beyond year 9999 and so is null.
    """
    seconds = parse_long(c)
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """The instant that many seconds after the epoch, or null out of range."""
    s = _col(seconds)
    return F.timestamp_seconds(F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), s))


def wall_clock(seconds: ColumnOrName, tz: str = "UTC") -> Column:
    """The wall-clock ``TIMESTAMP_NTZ`` in zone ``tz`` of an epoch-seconds value."""
    s = _col(seconds)
    utc = F.timestamp_add("SECOND", F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), s), _epoch_ntz())
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def date_and_time_parts(seconds: ColumnOrName, tz: str = "UTC") -> tuple[Column, Column]:
    """Calendar date ``yyyy-MM-dd`` and time of day ``HH:mm:ss`` in zone ``tz``."""
    # As text, because date_format would move the time into the session's zone and back.
    local = wall_clock(seconds, tz).cast("string")
    return F.substring(local, 1, 10), F.substring(local, 12, 8)


def business_day(seconds: ColumnOrName, tz: str = "UTC", start_hour: int = 6) -> Column:
    """The business day of an epoch-seconds value.

    A business day starts at ``start_hour`` o'clock local time: from that hour
    on, an event belongs to its calendar date, before it to the day before.
    The hours are taken off the wall clock, not the instant. Pass seconds
    from ``epoch_seconds``, which are null outside years 1 to 9999.
    """
    s = _col(seconds)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        # Pure integer arithmetic on the UTC fast path; the value is
        # referenced once, and a day number beyond the int range is null.
        shifted = s - F.lit(start_hour * 3600)
        return F.date_from_unix_date(F.floor(shifted / 86400).try_cast("int"))
    local = wall_clock(s, tz)
    return F.to_date(F.timestamp_add("HOUR", F.lit(-start_hour), local))


def month_key(date_label: ColumnOrName) -> Column:
    """Month label of a day label: its first seven characters (2019_01_23 gives 2019_01)."""
    return F.substring(_col(date_label), 1, 7)
