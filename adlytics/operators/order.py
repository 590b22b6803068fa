"""Ordering, top-k and ranks over whole reports.

Sorts break ties on the group keys (ascending, nulls first) so that results
and cuts are deterministic. A small k uses Spark's top-k operator, which
keeps k rows per task and never sorts the whole table. Ranks over a whole
table come from a range-partitioned sort, so no step ever pulls all rows into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.session import shared_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def order_columns(measure: str | None, keys: list[str], descending: bool = True) -> list[Column]:
    """Measure descending (or ascending), then keys ascending with nulls first."""
    cols = []
    if measure is not None:
        cols.append(F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_first())
    cols.extend(F.col(k).asc_nulls_first() for k in keys)
    return cols


def sort_desc(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """The whole report ordered by ``measure`` descending, ties by ``keys``."""
    return df.orderBy(*order_columns(measure, keys))


def with_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank``, the 1-based position of each row in ``order``, without a global window.

    The rows are range-partitioned and sorted on ``order`` and checkpointed
    once to the shared work folder, which fixes their partitioning (a range
    partitioner samples differently on every evaluation). Each row's number
    within its partition comes from ``monotonically_increasing_id``; a table
    of per-partition row counts, one row per partition and so bounded by the
    partition count, is broadcast to turn it into a global position. Rows come
    out in rank order. ``order`` must make rows unique for ranks to be
    reproducible.
    """
    shared_work_dir(df.sparkSession)
    # Without an explicit count, adaptive execution may merge small ranges;
    # the checkpoint then fixes whatever partitioning it chose.
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ordered = (
        by_range
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ordered = ordered.withColumn("_part", F.shiftright("_rid", _ROW_BITS)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos") + F.lit(1))
    return ranked.drop("_rid", "_part", "_pos", "_offset")


def top_k(df: DataFrame, measure: str, keys: list[str], k: int | None = -1, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, ties by ``keys``; ``-1`` or None keeps all.

    With ``rank_col``, each kept row also gets its 1-based position. For a cut
    too large for one task, filter on the rank that ``with_rank`` gives.
    """
    order = order_columns(measure, keys)
    if k is None or k < 0:
        return with_rank(df, order, rank_col) if rank_col else df.orderBy(*order)
    cut = df.orderBy(*order).limit(k)
    if rank_col is None:
        return cut
    # At most k rows, already gathered by the top-k operator.
    return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint")).orderBy(rank_col)
