"""Projections: keep, drop, rename and derive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Keep ``keep`` in that order, renaming per ``rename``; every other column is dropped."""
    rename = rename or {}
    return df.select([F.col(c).alias(rename.get(c, c)) for c in keep])


def derive_column(df: DataFrame, name: str, value: Column | str | int | float | bool) -> DataFrame:
    """Add a column holding a constant or a computed expression."""
    return df.withColumn(name, value if isinstance(value, Column) else F.lit(value))
