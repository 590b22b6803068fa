"""How many tasks to deal rows out to, so that each one's memory is bounded at any table size.

Adaptive execution merges shuffle partitions until each holds some megabytes
of compressed data, which sorts, windows and hash tables unpack to many times
that size. A number of partitions that is given is left as it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS = 500_000


def task_count(*tables: DataFrame) -> int:
    """How many tasks of about ``TASK_ROWS`` rows the tables need together; at least one for each core.

    Counts the tables' rows, which for Parquet files reads their footers only.
    """
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
