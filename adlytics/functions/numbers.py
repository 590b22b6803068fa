"""Lenient integer parsing for hand-typed or machine-mangled log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics.functions.text import ColumnOrName, _col

# An optional minus sign and digits, optionally followed by a dot and a
# fraction that is dropped; white space around the number is ignored.
NUMBER_PATTERN = r"^\s*(-?[0-9]+)(?:\.[0-9]+)?\s*$"


def _integer_text(c: ColumnOrName) -> Column:
    """The integral digits of a number field; an empty string when it is not one."""
    return F.regexp_extract(_col(c).cast("string"), NUMBER_PATTERN, 1)


def parse_int(c: ColumnOrName) -> Column:
    """Parse a 32-bit integer; malformed or out-of-range values become null.

    The field is referenced once, so the expression stays small wherever
    Catalyst copies it (for example into a pushed-down filter).
    """
    return _integer_text(c).try_cast("int")


def parse_long(c: ColumnOrName) -> Column:
    """Parse a 64-bit integer; malformed or out-of-range values become null."""
    return _integer_text(c).try_cast("bigint")
