"""Distinct-user reach of banners over ranges of business days.

Exact counts use Spark's distinct aggregation: a partial aggregation and a
shuffle on (banner, user), then a second on the banner, so a banner holding a
third of all rows is spread over all tasks by its users. Estimates use
mergeable sketches, built per (day, banner) and unioned over any range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions.messages import decode_message
from adlytics.operators.filters import filter_day_range, parse_date
from adlytics.operators.order import order_columns, top_k
from adlytics.operators.rolling import rolling_distinct, user_days
from adlytics.operators.sketches import LG_CONFIG_K, hll_build, hll_count, hll_estimate, hll_merge, hll_merged_estimate, settled
from adlytics.operators.union import union_all
from adlytics.sources.parquet import read_table

Day = str | dt.date


def banner_reach_exact(events: DataFrame, start: Day, end: Day) -> DataFrame:
    """Distinct users per banner over business days ``[start, end)``, exactly."""
    in_range = filter_day_range(events, start, end)
    out = in_range.groupBy("bannerId").agg(F.count_distinct("guid").alias("count"))
    return out.orderBy(*order_columns("count", ["bannerId"]))


def banner_reach_hll(events: DataFrame, start: Day, end: Day, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Distinct users per banner over ``[start, end)``, estimated with one sketch per banner.

    Sketches are built partially in every task and merged after the shuffle,
    so each banner moves a few kilobytes per task instead of its user ids.
    """
    in_range = filter_day_range(events, start, end)
    out = in_range.groupBy("bannerId").agg(
        hll_count("guid", lg_k).alias("count")
    )
    return out.orderBy(*order_columns("count", ["bannerId"]))


def daily_reach_exact(events: DataFrame, start: Day, end: Day) -> DataFrame:
    """Distinct users per business day and banner over ``[start, end)``, exactly."""
    in_range = filter_day_range(events, start, end)
    out = in_range.groupBy("day", "bannerId").agg(F.count_distinct("guid").alias("users"))
    return out.orderBy(*order_columns("users", ["day", "bannerId"]))


def reach_accuracy(events: DataFrame, start: Day, end: Day, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Exact and sketched reach per banner side by side, with the relative error.

    (banner, user) pairs are deduplicated first, so the exact count is a plain
    count and sketches are built per banner, not per pair.
    """
    pairs = filter_day_range(events, start, end).select("bannerId", "guid").distinct()
    out = pairs.groupBy("bannerId").agg(
        F.count("guid").alias("exact"),
        hll_count("guid", lg_k).alias("estimate"),
    )
    rel = F.try_divide(F.abs(F.col("estimate") - F.col("exact")).cast("double"), F.col("exact").cast("double"))
    return out.withColumn("rel_error", rel).orderBy(*order_columns("exact", ["bannerId"]))


def top_banners_by_reach(events: DataFrame, start: Day, end: Day, k: int = 10) -> DataFrame:
    """The k banners reaching the most distinct users over ``[start, end)``, with their rank."""
    in_range = filter_day_range(events, start, end).where(F.col("bannerId").isNotNull())
    reach = in_range.groupBy("bannerId").agg(F.count_distinct("guid").alias("users"))
    return top_k(reach, "users", ["bannerId"], k, rank_col="rank")


def rolling_reach(events: DataFrame, width: int = 7) -> DataFrame:
    """Per banner and business day, exact distinct users over the ``width`` days ending that day."""
    out = rolling_distinct(events, "bannerId", "guid", "day", width, "users")
    return out.orderBy(*order_columns("users", ["day", "bannerId"]))


def decoded_events(messages: DataFrame, tz: str = "UTC", start_hour: int = 6) -> DataFrame:
    """Message records decoded to (bannerId, guid, day) rows, one per record."""
    cols = decode_message("value", tz=tz, start_hour=start_hour)
    return messages.select(cols["bannerId"].alias("bannerId"), cols["guid"].alias("guid"), cols["day"].alias("day"))


def events_with_messages(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored events and newly decoded messages as one event set, duplicates kept."""
    return union_all(events.select("bannerId", "guid", "day"), decoded_events(messages))


def reach_store_and_stream(events: DataFrame, messages: DataFrame, start: Day, end: Day) -> DataFrame:
    """Distinct users per banner over ``[start, end)`` across stored events and new messages.

    The range filter is applied to each source before the union, so the stored
    side prunes its day partitions.
    """
    stored = filter_day_range(events.select("bannerId", "guid", "day"), start, end)
    fresh = filter_day_range(decoded_events(messages), start, end)
    out = union_all(stored, fresh).groupBy("bannerId").agg(F.count_distinct("guid").alias("users"))
    return out.orderBy(*order_columns("users", ["bannerId"]))


def daily_new_users(events: DataFrame) -> DataFrame:
    """Per banner and business day, the users seen for the first time on that day.

    One row per (day, bannerId) present (null day ignored, null banner its
    own group); a day whose users were all seen before gives 0. Each user's
    first day comes from one aggregation on (banner, user), which spreads a
    hot banner over all tasks; summed over days, the counts give the
    banner's distinct users.
    """
    dated = events.where(F.col("day").isNotNull())
    firsts = (
        dated.where(F.col("guid").isNotNull())
        .groupBy("bannerId", "guid")
        .agg(F.min("day").alias("day"))
        .select("day", "bannerId", F.lit(1).alias("_new"))
    )
    present = dated.select("day", "bannerId").distinct().select("day", "bannerId", F.lit(0).alias("_new"))
    out = firsts.unionByName(present).groupBy("day", "bannerId").agg(F.sum("_new").cast("bigint").alias("new_users"))
    return out.orderBy(F.col("day").asc_nulls_first(), F.col("bannerId").asc_nulls_first())


def reach_by_source(events: DataFrame, messages: DataFrame, start: Day, end: Day) -> DataFrame:
    """Per banner over ``[start, end)``: users only in stored events, only in new messages, in both.

    ``users`` is the distinct users over both sources. One aggregation on
    (banner, user) marks where each user was seen; a second counts per banner.
    """
    stored = filter_day_range(events, start, end).select("bannerId", "guid", F.lit(True).alias("_s"), F.lit(False).alias("_m"))
    fresh = filter_day_range(decoded_events(messages), start, end).select(
        "bannerId", "guid", F.lit(False).alias("_s"), F.lit(True).alias("_m")
    )
    seen = stored.unionByName(fresh).groupBy("bannerId", "guid").agg(F.max("_s").alias("_s"), F.max("_m").alias("_m"))
    user = F.col("guid").isNotNull()
    out = seen.groupBy("bannerId").agg(
        F.count_if(user & F.col("_s") & ~F.col("_m")).alias("store_only"),
        F.count_if(user & F.col("_m") & ~F.col("_s")).alias("stream_only"),
        F.count_if(user & F.col("_s") & F.col("_m")).alias("both"),
        F.count("guid").alias("users"),
    )
    return out.orderBy(*order_columns("users", ["bannerId"]))


def retention(events: DataFrame, within: int = 7) -> DataFrame:
    """Per banner and business day, its users and how many come back within ``within`` days.

    A user returns when the same banner reaches them again on a later day at
    most ``within`` days on. Each user's next day comes from that user's
    distinct days of the banner (bounded by the calendar), so a hot banner is
    spread over tasks by its users. One row per (day, bannerId)
    present; null day ignored, null banner its own group.
    """
    back = lambda day, i: F.struct(day.alias("day"), (F.date_diff(F.get("_days", i + 1), day) <= within).alias("_next"))
    seen = user_days(events, "bannerId").select("bannerId", "guid", F.inline(F.transform("_days", back)))
    flagged = seen.withColumn("_back", F.col("guid").isNotNull() & F.col("_next"))
    out = flagged.groupBy("day", "bannerId").agg(
        F.count("guid").alias("users"), F.count_if(F.col("_back")).alias("returning")
    )
    return out.orderBy(F.col("day").asc_nulls_first(), F.col("bannerId").asc_nulls_first())


def frequency(events: DataFrame, start: Day, end: Day) -> DataFrame:
    """Per banner over ``[start, end)``, users by how many distinct days it reached them.

    Columns ``one_day``, ``two_days`` and ``three_plus_days`` add up to
    ``users``, the banner's distinct users. Days per (banner, user) are
    counted in one aggregation keyed on the pair, so a hot banner is spread
    over tasks by its users.
    """
    in_range = filter_day_range(events, start, end)
    per_user = user_days(in_range, "bannerId").withColumn("_days", F.size("_days"))
    user = F.col("guid").isNotNull()
    out = per_user.groupBy("bannerId").agg(
        F.count_if(user & (F.col("_days") == 1)).alias("one_day"),
        F.count_if(user & (F.col("_days") == 2)).alias("two_days"),
        F.count_if(user & (F.col("_days") >= 3)).alias("three_plus_days"),
        F.count("guid").alias("users"),
    )
    return out.orderBy(*order_columns("users", ["bannerId"]))


# Sketch tables: (day, bannerId, guid_hll), any number of rows per key.


def daily_sketches(events: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One sketch of the users per (business day, banner)."""
    return hll_build(events, ["day", "bannerId"], lg_k=lg_k)


def banner_sketches(sketches: DataFrame) -> DataFrame:
    """Each banner's sketches unioned over all its days."""
    return hll_merge(sketches, ["bannerId"])


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """Each stored sketch's estimate, keyed as stored."""
    return hll_estimate(sketches, ["day", "bannerId"])


def daily_reach_from_sketches(sketches: DataFrame, start: Day, end: Day) -> DataFrame:
    """Estimated users per business day and banner in ``[start, end)`` from a sketch table.

    A key's rows are unioned, never added, so replayed rows change nothing and
    days are never summed.
    """
    kept = filter_day_range(sketches, start, end)
    out = hll_merged_estimate(kept, ["day", "bannerId"])
    return out.orderBy(*order_columns("count", ["day", "bannerId"]))


def reach_from_sketches(sketches: DataFrame, start: Day, end: Day, banners: list[int] | None = None) -> DataFrame:
    """Estimated users per banner over the whole range ``[start, end)``, merging across days.

    With ``banners``, only those banners (a null banner is then excluded).
    """
    kept = filter_day_range(sketches, start, end)
    if banners:
        kept = kept.where(F.col("bannerId").isin(list(banners)))
    out = hll_merged_estimate(kept, ["bannerId"])
    return out.orderBy(*order_columns("count", ["bannerId"]))


def campaign_reach(sketches: DataFrame, start: Day, end: Day, banners: list[int]) -> DataFrame:
    """Users of a campaign's banners together: per business day, and from ``start`` through that day.

    Each day is first merged into one sketch, so the running union sees no
    more rows than the range has days.
    """
    chosen = filter_day_range(sketches, start, end).where(F.col("bannerId").isin(list(banners)))
    daily = hll_merge(chosen, ["day"])
    so_far = F.hll_union_agg("guid_hll").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily.withColumn("_so_far", so_far)
    return out.select("day", F.hll_sketch_estimate("guid_hll").alias("users"), F.hll_sketch_estimate(settled("_so_far")).alias("reach")).orderBy("day")


def compact_sketches(sketches: DataFrame) -> DataFrame:
    """One unioned sketch per (day, banner), the same answers in far fewer rows."""
    return hll_merge(sketches, ["day", "bannerId"])


def validate_range(start: Day, end: Day) -> tuple[dt.date, dt.date]:
    """Parse both bounds, rejecting malformed dates before any work starts."""
    return parse_date(start), parse_date(end)


# Reports over a data root.


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "banner_events")


def banner_reach_exact_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return banner_reach_exact(_events(spark, root), start, end)


def banner_reach_hll_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return banner_reach_hll(_events(spark, root), start, end)


def daily_reach_exact_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return daily_reach_exact(_events(spark, root), start, end)


def reach_accuracy_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return reach_accuracy(_events(spark, root), start, end)


def top_banners_by_reach_at(spark: SparkSession, root: str, start: Day, end: Day, k: int = 10) -> DataFrame:
    return top_banners_by_reach(_events(spark, root), start, end, k)


def rolling_reach_at(spark: SparkSession, root: str, width: int = 7) -> DataFrame:
    return rolling_reach(_events(spark, root), width)


def filter_day_range_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return filter_day_range(_events(spark, root), start, end)


def events_with_messages_at(spark: SparkSession, root: str) -> DataFrame:
    return events_with_messages(_events(spark, root), read_table(spark, root, "messages"))


def reach_store_and_stream_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return reach_store_and_stream(_events(spark, root), read_table(spark, root, "messages"), start, end)


def daily_new_users_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_new_users(_events(spark, root))


def reach_by_source_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return reach_by_source(_events(spark, root), read_table(spark, root, "messages"), start, end)


def retention_at(spark: SparkSession, root: str, within: int = 7) -> DataFrame:
    return retention(_events(spark, root), within)


def frequency_at(spark: SparkSession, root: str, start: Day, end: Day) -> DataFrame:
    return frequency(_events(spark, root), start, end)


def daily_sketches_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_sketches(_events(spark, root))


def banner_sketches_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_sketches(daily_sketches(_events(spark, root)))


def sketch_estimates_at(spark: SparkSession, root: str) -> DataFrame:
    return sketch_estimates(daily_sketches(_events(spark, root)))


# What each report returns, stated in DuckDB SQL over a table named
# ``banner_events`` (and ``messages`` for the combined reach); ``{start}``
# and ``{end}`` are yyyy-MM-dd bounds. Sketch estimates are compared with
# the exact counts within their error bound.

_IN_RANGE = "(SELECT * FROM banner_events WHERE day >= DATE '{start}' AND day < DATE '{end}')"

BANNER_REACH_EXACT_SQL = f"""
SELECT bannerId, count(DISTINCT guid) AS count FROM {_IN_RANGE}
GROUP BY bannerId ORDER BY count DESC, bannerId ASC NULLS FIRST
"""

DAILY_REACH_EXACT_SQL = f"""
SELECT day, bannerId, count(DISTINCT guid) AS users FROM {_IN_RANGE}
GROUP BY day, bannerId ORDER BY users DESC, day ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

TOP_BANNERS_BY_REACH_SQL = f"""
SELECT bannerId, users, row_number() OVER (ORDER BY users DESC, bannerId ASC) AS rank FROM (
  SELECT bannerId, count(DISTINCT guid) AS users FROM {_IN_RANGE} WHERE bannerId IS NOT NULL GROUP BY bannerId
) ORDER BY rank LIMIT {{k}}
"""

ROLLING_REACH_SQL = """
SELECT k.day, k.bannerId, count(DISTINCT e.guid) AS users
FROM (SELECT DISTINCT day, bannerId FROM banner_events WHERE day IS NOT NULL) AS k
LEFT JOIN banner_events AS e
  ON e.bannerId IS NOT DISTINCT FROM k.bannerId AND e.day BETWEEN k.day - {width_less_one} AND k.day
GROUP BY k.day, k.bannerId
ORDER BY users DESC, k.day ASC, k.bannerId ASC NULLS FIRST
"""

FILTER_DAY_RANGE_SQL = f"SELECT bannerId, guid, day FROM {_IN_RANGE}"

DAILY_SKETCH_ESTIMATES_SQL = """
SELECT day, bannerId, count(DISTINCT guid) AS count FROM banner_events GROUP BY day, bannerId
"""

BANNER_REACH_FROM_LIST_SQL = f"""
SELECT bannerId, count(DISTINCT guid) AS count FROM {_IN_RANGE}
WHERE bannerId IN ({{banners}}) GROUP BY bannerId ORDER BY count DESC, bannerId ASC NULLS FIRST
"""

BANNER_REACH_JOB_SQL = f"""
SELECT bannerId, count(DISTINCT guid) AS exact_users, count(DISTINCT guid) AS hll_users FROM {_IN_RANGE}
GROUP BY bannerId ORDER BY exact_users DESC, bannerId ASC NULLS FIRST
"""

CAMPAIGN_REACH_SQL = """
, seen AS (
  SELECT day, guid FROM (SELECT bannerId, guid, day FROM banner_events UNION ALL SELECT bannerId, guid, day FROM dated)
  WHERE day >= DATE '{start}' AND day < DATE '{end}' AND bannerId IN ({banners})
)
SELECT d.day, count(DISTINCT s.guid) FILTER (WHERE s.day = d.day) AS users, count(DISTINCT s.guid) AS reach
FROM (SELECT DISTINCT day FROM seen) AS d JOIN seen AS s ON s.day <= d.day GROUP BY d.day ORDER BY d.day
"""

DAILY_NEW_USERS_SQL = """
WITH firsts AS (
  SELECT bannerId, guid, min(day) AS day FROM banner_events
  WHERE guid IS NOT NULL AND day IS NOT NULL GROUP BY bannerId, guid
), keys AS (
  SELECT DISTINCT day, bannerId FROM banner_events WHERE day IS NOT NULL
)
SELECT k.day, k.bannerId, count(f.guid) AS new_users
FROM keys AS k LEFT JOIN firsts AS f ON f.day = k.day AND f.bannerId IS NOT DISTINCT FROM k.bannerId
GROUP BY k.day, k.bannerId ORDER BY k.day, k.bannerId NULLS FIRST
"""

RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT bannerId, guid, day FROM banner_events WHERE day IS NOT NULL
), flagged AS (
  SELECT bannerId, guid, day,
         lead(day) OVER (PARTITION BY bannerId, guid ORDER BY day) - day <= {within} AS back
  FROM seen
)
SELECT day, bannerId, count(guid) AS users, count(*) FILTER (WHERE guid IS NOT NULL AND back) AS returning
FROM flagged GROUP BY day, bannerId ORDER BY day, bannerId NULLS FIRST
"""

FREQUENCY_SQL = f"""
SELECT bannerId,
       count(guid) FILTER (WHERE days = 1) AS one_day,
       count(guid) FILTER (WHERE days = 2) AS two_days,
       count(guid) FILTER (WHERE days >= 3) AS three_plus_days,
       count(guid) AS users
FROM (SELECT bannerId, guid, count(DISTINCT day) AS days FROM {_IN_RANGE} GROUP BY bannerId, guid)
GROUP BY bannerId ORDER BY users DESC, bannerId ASC NULLS FIRST
"""
