"""Mergeable distinct-count sketches (HyperLogLog, Apache DataSketches format).

A sketch per group is a few kilobytes whatever the group's size, merges by
union, and union is idempotent, so sketch tables tolerate replayed batches
and can be rolled up over any range of days. ``approx_count_distinct``
cannot replace them: it yields no sketch to store and merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: about 0.8% standard error, 16 KB per sketch at most.
LG_CONFIG_K = 14


def settled(sketch: Column) -> Column:
    """The sketch merged with itself.

    A merged sketch is estimated another way than one that was never merged.
    Merging each once makes estimates depend on the set of users alone, not on
    repeated rows, batches or partitions.
    """
    return F.hll_union(sketch, sketch)


def hll_count(value: str = "guid", lg_k: int = LG_CONFIG_K) -> Column:
    """Aggregate: the estimated number of distinct non-null values."""
    return F.hll_sketch_estimate(settled(F.hll_sketch_agg(F.col(value).cast("bigint"), lg_k)))


def hll_build(df: DataFrame, keys: list[str], value: str = "guid", out: str = "guid_hll", lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One sketch of the non-null ``value`` per group of ``keys``.

    Values are sketched as 64-bit integers, so ids read as text and as
    numbers land in the same registers.
    """
    return df.groupBy(*keys).agg(settled(F.hll_sketch_agg(F.col(value).cast("bigint"), lg_k)).alias(out))


def hll_merge(sketches: DataFrame, keys: list[str], sketch: str = "guid_hll") -> DataFrame:
    """The union of each group's sketches, one row per group of ``keys``."""
    return sketches.groupBy(*keys).agg(settled(F.hll_union_agg(sketch)).alias(sketch))


def hll_estimate(sketches: DataFrame, keys: list[str], sketch: str = "guid_hll", out: str = "count") -> DataFrame:
    """Each sketch's distinct-count estimate, as a whole number."""
    return sketches.select(*keys, F.hll_sketch_estimate(settled(F.col(sketch))).alias(out))


def hll_merged_estimate(sketches: DataFrame, keys: list[str], sketch: str = "guid_hll", out: str = "count") -> DataFrame:
    """Union each group's sketches and estimate, in one aggregation."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(settled(F.hll_union_agg(sketch))).alias(out))
