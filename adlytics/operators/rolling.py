"""Exact distinct counts over trailing windows of days, without exploding rows.

For each (key, user), the sorted distinct days d1 < d2 < ... each make the
user count on days [d, d + width - 1]. Where two such intervals overlap, only
the part not yet covered is new, so each user-day contributes one interval
[max(d, previous + width), d + width - 1]. Each interval becomes a +1 and a -1
event; summing events per (key, day) and a running sum over days gives the
exact number of distinct users per trailing window.

One shuffle on (key, user) gathers each user's distinct days, which the calendar
bounds; the events made from them are added up to one row per (key, day) before
they are shuffled, and the running sum goes over one key's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def user_days(df: DataFrame, key: str, user: str = "guid", day: str = "day") -> DataFrame:
    """Per (key, user), the distinct non-null days in order, as ``_days``."""
    return df.where(F.col(day).isNotNull()).groupBy(key, user).agg(F.sort_array(F.collect_set(day)).alias("_days"))


def rolling_distinct(
    df: DataFrame, key: str, user: str = "guid", day: str = "day", width: int = 7, out: str = "users"
) -> DataFrame:
    """Distinct non-null ``user`` per (``day``, ``key``) over the ``width`` days ending that day.

    One row per (day, key) present in ``df`` (rows with a null day are
    ignored; a null key is its own group).
    """
    days = user_days(df, key, user, day)

    def events(at: Column, i: Column) -> Column:
        before = F.get("_days", i - 1)
        start = F.when(before.isNull(), at).otherwise(F.greatest(at, F.date_add(before, width)))
        event = lambda when, delta, present: F.struct(when.alias(day), F.lit(delta).alias("_delta"), F.lit(present).alias("_present"))
        here = event(at, 0, True)
        return F.when(F.col(user).isNull(), F.array(here)).otherwise(F.array(here, event(start, 1, False), event(F.date_add(at, width), -1, False)))

    per_day = days.select(key, F.inline(F.flatten(F.transform("_days", events)))).groupBy(key, day).agg(
        F.sum("_delta").alias("_delta"), F.max("_present").alias("_present")
    )
    running = F.sum("_delta").over(
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.select(day, key, running.cast("bigint").alias(out), "_present").where("_present").drop("_present")
