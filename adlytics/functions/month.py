"""Month labels on tables keyed by day label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlytics.functions.time import month_key


def with_month(df: DataFrame, date_col: str = "date", month_col: str = "month") -> DataFrame:
    """Add ``month``, the first seven characters of the day label."""
    return df.withColumn(month_col, month_key(date_col))
