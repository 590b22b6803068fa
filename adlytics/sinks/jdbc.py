"""Appending sketch rows to a relational database table through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adlytics.sources.jdbc import jdbc_properties


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    batch_size: int = 1000,
) -> None:
    """Append rows to ``table``, creating it when missing; earlier rows are never touched.

    Appends are at-least-once under retries; sketch tables tolerate that,
    because merging a sketch twice changes nothing.
    """
    props = jdbc_properties(user, password, driver, batchsize=str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
