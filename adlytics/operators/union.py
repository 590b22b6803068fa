"""Concatenation of separately loaded tables; duplicates are kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def union_by_name(
    tables: list[DataFrame], schema: T.StructType | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """All rows of ``tables``, columns matched by name whatever their order.

    No tables gives an empty table of ``schema``. With ``schema``, the result
    has exactly its columns, in its order and types.
    """
    if not tables:
        if schema is None or spark is None:
            raise ValueError("an empty union needs a schema and a session")
        return spark.createDataFrame([], schema)
    out = reduce(lambda a, b: a.unionByName(b), tables)
    if schema is not None:
        out = out.select([out[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of tables with the same columns in the same order, by position."""
    return reduce(lambda a, b: a.union(b), others, first)
