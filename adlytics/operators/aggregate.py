"""Grouped counts, totals and shares.

Counts, sums and distinct counts all run as partial aggregation before the
shuffle, so a hot key (one banner or one domain holding a third of all rows)
is reduced inside each task and reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.text import decode_text
from adlytics.operators.order import order_columns, top_k


def count_by(
    df: DataFrame,
    keys: list[str],
    counted: str,
    measure: str,
    k: int | None = -1,
    distinct: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Count non-null ``counted`` values per group of ``keys`` as ``measure``.

    Null keys form their own groups and a group of only nulls counts 0.
    With ``distinct``, each value counts once per group. The result is
    ordered by the measure descending, then the keys ascending with nulls
    first; ``k >= 0`` keeps only the first k rows.
    """
    agg = F.count_distinct(counted) if distinct else F.count(counted)
    out = df.groupBy(*keys).agg(agg.alias(measure))
    if not ordered and (k is None or k < 0):
        return out
    return top_k(out, measure, keys, k)


def count_guid_by(df: DataFrame, keys: list[str], k: int | None = -1, distinct: bool = False) -> DataFrame:
    """Page views (or distinct users) carrying a user id per group, as ``numGUID``."""
    return count_by(df, keys, "guid", "numGUID", k=k, distinct=distinct)


def count_banner_by(df: DataFrame, keys: list[str], k: int | None = -1) -> DataFrame:
    """Rows carrying a banner id per group, as ``numBannerId``."""
    return count_by(df, keys, "bannerId", "numBannerId", k=k)


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_matching(df: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """One row per pattern: how many rows have ``column`` (as UTF-8) matching it.

    All patterns are counted in a single pass over the table; null never matches.
    """
    text = decode_text(column)
    counts = df.agg(*[F.count_if(text.rlike(p)).alias(f"_m{i}") for i, p in enumerate(patterns)])
    rows = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"_m{i}").alias("matches")) for i, p in enumerate(patterns)])
    return counts.select(F.inline(rows))


def percent(part: Column, total: Column) -> Column:
    """``100 * part / total`` as an unrounded double; null when total is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))


def percent_of_total(df: DataFrame, key: str, count_col: str = "views", rate_col: str = "rate") -> DataFrame:
    """Rows per value of ``key`` and their percentage of all rows.

    The grand total is a scalar subquery summing the aggregated groups, so
    it is computed with partial sums across all tasks and never gathers the
    groups into one.
    """
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = grouped.select(F.sum(count_col)).scalar()
    return grouped.select(key, count_col, percent(F.col(count_col), total).alias(rate_col))


def with_group_total(report: DataFrame, key: str, measure: str, out: str) -> DataFrame:
    """Add the sum of ``measure`` over all rows of the same ``key``; nulls are one key.

    The totals are joined rather than taken over a window, so the rows of one
    key need not all go to one task.
    """
    totals = report.groupBy(F.col(key).alias("_key")).agg(F.sum(measure).alias(out))
    return report.join(totals, report[key].eqNullSafe(totals["_key"])).drop("_key")


def reaggregate(report: DataFrame, keys: list[str], measure: str, rows_col: str = "days") -> DataFrame:
    """Roll a report up to coarser ``keys``: its row count and the sum of ``measure``."""
    out = report.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_col), F.sum(measure).cast("bigint").alias(measure))
    return out.orderBy(*order_columns(measure, keys))
