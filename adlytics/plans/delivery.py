"""How banners are delivered: how soon users see them again, and on which days delivery was unusual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.operators.filters import filter_day_range, filter_views
from adlytics.plans.reach import validate_range
from adlytics.session import fresh_path
from adlytics.sources.parquet import read_table

# Quantile sketches of this size err by 0.4 points of rank, merged ones too.
KLL_K = 800


def repeat_interval_sketches(impressions: DataFrame, k: int = KLL_K) -> DataFrame:
    """Seconds between a user's successive views of a banner, summarised per ``day`` of the later view and ``bannerId``.

    Returns the number of ``intervals`` and a KLL sketch of their lengths.
    Views at the same instant count as one; views without a user or banner
    are left out.
    """
    seen = filter_views(impressions).where(F.col("guid").isNotNull() & F.col("bannerId").isNotNull()).select("bannerId", "guid", "time").distinct()
    before = F.lag("time").over(Window.partitionBy("bannerId", "guid").orderBy("time"))
    micros = F.unix_micros("time") - F.unix_micros(before)
    # A day in UTC, whatever the session's zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    steps = seen.select(day.alias("day"), "bannerId", (micros / 1e6).alias("_seconds")).where(F.col("_seconds").isNotNull())
    return steps.groupBy("day", "bannerId").agg(F.count(F.lit(1)).alias("intervals"), F.kll_sketch_agg_double("_seconds", k).alias("lengths"))


def repeat_intervals(sketches: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Number, median and 90th percentile of each banner's repeat intervals over days ``[start, end)``.

    ``sketches`` come from ``repeat_interval_sketches`` and serve any range.
    """
    in_range = filter_day_range(sketches, *validate_range(start, end))
    merged = in_range.groupBy("bannerId").agg(F.sum("intervals").alias("intervals"), F.kll_merge_agg_double("lengths").alias("_all"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("_all", F.lit(rank).cast("double"))
    return merged.select("bannerId", "intervals", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def unusual_delivery(impressions: DataFrame, factor: float = 3.0) -> DataFrame:
    """Days on which a banner had far more or fewer views than its weekly pattern suggests.

    ``expected`` is the median of the banner's views on all days of that
    weekday, ``spread`` the median distance of its days from what was
    expected. Medians keep a few odd days from hiding themselves. A day is
    reported if it is further from ``expected`` than ``factor`` times the
    largest of ``spread``, the square root of ``expected``, and 1.

    The days judged are all real dates among the labels of the table, with 0
    views where a banner had none. Only the calendar reaches the driver.
    """
    day = F.try_to_date("date", "yyyy_MM_dd")
    real = F.when(F.col("date").rlike(r"^\d{4}_\d{2}_\d{2}$"), day).isNotNull()
    days = sorted(r[0] for r in impressions.where(real).select("date").distinct().collect())
    counts = filter_views(impressions).where(F.col("bannerId").isNotNull()).groupBy("bannerId", "date").agg(F.count(F.lit(1)).alias("views"))
    path = fresh_path(impressions.sparkSession, "banner-days")
    counts.write.parquet(path)
    counts = impressions.sparkSession.read.schema(counts.schema).parquet(path)
    calendar = F.array(*[F.lit(d) for d in days]).cast("array<string>")
    grid = counts.select("bannerId").distinct().select("bannerId", F.explode(calendar).alias("date"))
    grid = grid.join(counts, ["bannerId", "date"], "left").select("bannerId", "date", F.coalesce("views", F.lit(0)).alias("views"), F.weekday(day).alias("_weekday"))
    usual = grid.withColumn("expected", F.median("views").over(Window.partitionBy("bannerId", "_weekday")))
    usual = usual.withColumn("_off", F.abs(F.col("views") - F.col("expected"))).withColumn("spread", F.median("_off").over(Window.partitionBy("bannerId")))
    limit = factor * F.greatest(F.col("spread"), F.sqrt("expected"), F.lit(1.0))
    return usual.where(F.col("_off") > limit).select("bannerId", "date", "views", "expected", "spread")


def repeat_intervals_at(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Summarise ``impressions`` below ``root`` in the shared work folder and report from there."""
    path = fresh_path(spark, "repeat-intervals")
    repeat_interval_sketches(read_table(spark, root, "impressions")).write.partitionBy("day").parquet(path)
    return repeat_intervals(spark.read.schema("bannerId int, intervals bigint, lengths binary, day date").parquet(path), start, end)


def unusual_delivery_at(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    return unusual_delivery(read_table(spark, root, "impressions"), factor)


# What the reports return, in DuckDB SQL over the tables of the same names.

REPEAT_INTERVALS_SQL = """
WITH seen AS (
  SELECT DISTINCT bannerId, guid, time FROM impressions WHERE click_or_view = false AND guid IS NOT NULL AND bannerId IS NOT NULL
), steps AS (
  SELECT bannerId, time, epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY bannerId, guid ORDER BY time)) AS micros FROM seen
)
SELECT bannerId, list_sort(list(micros / 1e6)) AS seconds FROM steps
WHERE micros IS NOT NULL AND time >= '{start} 00:00:00+00' AND time < '{end} 00:00:00+00' GROUP BY bannerId
"""

UNUSUAL_DELIVERY_SQL = """
WITH days AS (
  SELECT DISTINCT date, dayofweek(try_strptime(date, '%Y_%m_%d')) AS weekday FROM impressions
  WHERE regexp_full_match(date, '\\d{{4}}_\\d{{2}}_\\d{{2}}') AND try_strptime(date, '%Y_%m_%d') IS NOT NULL
), counts AS (
  SELECT bannerId, date, count(*) AS views FROM impressions WHERE click_or_view = false AND bannerId IS NOT NULL GROUP BY bannerId, date
), grid AS (
  SELECT b.bannerId, d.date, weekday, coalesce(views, 0) AS views
  FROM (SELECT DISTINCT bannerId FROM counts) AS b CROSS JOIN days AS d LEFT JOIN counts AS c ON c.bannerId = b.bannerId AND c.date = d.date
), usual AS (
  SELECT *, CAST(median(views) OVER (PARTITION BY bannerId, weekday) AS DOUBLE) AS expected FROM grid
), spreads AS (
  SELECT *, median(abs(views - expected)) OVER (PARTITION BY bannerId) AS spread FROM usual
)
SELECT bannerId, date, views, expected, spread FROM spreads
WHERE abs(views - expected) > {factor} * greatest(spread, sqrt(expected), 1)
"""
