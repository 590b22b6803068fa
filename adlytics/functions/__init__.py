"""Column expressions: decoding, lenient parsing and calendar arithmetic.

Every function maps Columns to a Column built from Spark's own expressions,
so it stays inside whole-stage code generation and is shared by batch and
streaming plans.
"""

from adlytics.functions.numbers import parse_int, parse_long
from adlytics.functions.text import decode_text, field_at, split_fields
from adlytics.functions.time import (
    business_day,
    date_and_time_parts,
    epoch_seconds,
    epoch_to_timestamp,
    month_key,
    wall_clock,
)
from adlytics.functions.messages import decode_message

__all__ = [
    "business_day",
    "date_and_time_parts",
    "decode_message",
    "decode_text",
    "epoch_seconds",
    "epoch_to_timestamp",
    "field_at",
    "month_key",
    "parse_int",
    "parse_long",
    "split_fields",
    "wall_clock",
]
