"""Row filters. Each predicate is on a bare column, so Parquet scans receive
it as a pushed filter and partition columns get pruned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.text import decode_text


def filter_views(impressions: DataFrame) -> DataFrame:
    """Keep view impressions: ``click_or_view`` false; true and null are dropped.

    The comparison with the text ``'false'`` works for a boolean and a string
    flag alike.
    """
    return impressions.where(F.col("click_or_view") == F.lit("false"))


def filter_valid_location(pageviews: DataFrame) -> DataFrame:
    """Keep page views at a real location code (above 1); 0, 1, negatives and null are unknown."""
    return pageviews.where(F.col("locid") > 1)


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose column, read as UTF-8 text, matches ``pattern`` anywhere.

    Java regular expressions: case-sensitive, unanchored, ``.`` is any character.
    """
    return df.where(decode_text(column).rlike(pattern))


def parse_date(value: str | dt.date) -> dt.date:
    """A ``yyyy-MM-dd`` date; anything malformed is rejected before work starts."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"expected a date, got a datetime: {value!r}")
    if isinstance(value, dt.date):
        return value
    try:
        if len(value) != 10:
            raise ValueError
        return dt.date.fromisoformat(value)
    except (TypeError, ValueError):
        raise ValueError(f"malformed date {value!r}; expected yyyy-MM-dd") from None


def filter_day_range(df: DataFrame, start: str | dt.date, end: str | dt.date, column: str = "day") -> DataFrame:
    """Keep rows with ``start <= day < end``; null days fall in no range.

    ``start >= end`` gives no rows. Typed date literals let Spark prune
    ``day=`` partitions and push the bounds to Parquet or JDBC.
    """
    lo, hi = parse_date(start), parse_date(end)
    if lo >= hi:
        return df.where(F.lit(False))
    c = F.col(column)
    return df.where((c >= F.lit(lo)) & (c < F.lit(hi)))
