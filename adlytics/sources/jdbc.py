"""Sketch tables in a relational database, read through Spark's JDBC source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators.filters import filter_day_range


def jdbc_properties(user: str | None, password: str | None, driver: str | None = None, **extra: str) -> dict[str, str]:
    props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v is not None}
    props.update(extra)
    return props


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    start: str | dt.date,
    end: str | dt.date,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of a sketch table with ``start <= day < end``.

    The day bounds are typed dates, which Spark pushes into the database's
    WHERE clause. With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel queries instead of one.
    """
    props = jdbc_properties(user, password, driver)
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return filter_day_range(df, start, end)
