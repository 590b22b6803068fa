"""Text columns stored as bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: ColumnOrName) -> Column:
    """Read UTF-8 bytes as text without trimming or normalising.

    A plain cast never fails: bytes that are not valid UTF-8 surface as
    replacement characters when the text is used. ``F.decode`` would throw.
    """
    return _col(c).cast("string")


def split_fields(c: ColumnOrName, sep: str = "\t") -> Column:
    """Split text (or UTF-8 bytes) at every separator; no quoting, no trimming.

    n separators give n + 1 fields, an empty input one empty field, and null
    gives null.
    """
    col = _col(c)
    return F.split(col.cast("string"), sep, -1)


def field_at(fields: ColumnOrName, index: int) -> Column:
    """Zero-based element of an array of fields; null past the last one."""
    return F.get(_col(fields), index)
