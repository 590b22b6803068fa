"""Decoding of banner-view messages: tab-separated text in the record value.

Field 0 is the event time in epoch seconds, field 4 the banner id and field 6
the user id; other fields are ignored. The same expressions serve the batch
and streaming plans, so stored rows and batch re-decoding always agree.
"""

from __future__ import annotations

from pyspark.sql import Column

from adlytics.functions.numbers import parse_int, parse_long
from adlytics.functions.text import ColumnOrName, field_at, split_fields
from adlytics.functions.time import business_day, epoch_seconds

TIME_FIELD = 0
BANNER_FIELD = 4
USER_FIELD = 6
MIN_FIELDS = 7


def decode_message(value: ColumnOrName = "value", tz: str = "UTC", start_hour: int = 6) -> dict[str, Column]:
    """Columns ``time`` (epoch seconds), ``bannerId``, ``guid`` and ``day`` of a message.

    Malformed, missing or out-of-range fields become null; nothing throws, so
    one bad record never stops a stream.
    """
    fields = split_fields(value)
    seconds = epoch_seconds(field_at(fields, TIME_FIELD))
    return {
        "time": seconds,
        "bannerId": parse_int(field_at(fields, BANNER_FIELD)),
        "guid": parse_long(field_at(fields, USER_FIELD)),
        "day": business_day(seconds, tz=tz, start_hour=start_hour),
    }
