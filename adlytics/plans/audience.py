"""Where visits and audiences come from: traffic sources, visits, and reach by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions.text import decode_text
from adlytics.operators.aggregate import percent, with_group_total
from adlytics.operators.filters import filter_valid_location, filter_views
from adlytics.operators.order import order_columns
from adlytics.operators.tasks import task_count
from adlytics.plans.pageviews import FACEBOOK_PATTERN, GOOGLE_PATTERN
from adlytics.session import fresh_path
from adlytics.sources.parquet import read_table

# A scheme, then the host or app id up to the path, query or fragment.
SOURCE_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
DAY_MICROS = 86_400_000_000


def referring_source(refer: str = "refer") -> Column:
    """The host or app that a referrer names, in lower case; null when it names none or is not UTF-8."""
    text = decode_text(refer)
    return F.when(F.is_valid_utf8(text) & text.rlike(SOURCE_PATTERN), F.lower(F.regexp_extract(text, SOURCE_PATTERN, 1)))


def site_traffic_sources(pageviews: DataFrame) -> DataFrame:
    """Page views per site and referring source, and each source's percentage of its site's views."""
    grouped = pageviews.groupBy("domain", referring_source().alias("source")).agg(F.count(F.lit(1)).alias("views"))
    out = with_group_total(grouped, "domain", "views", "_all")
    rated = out.select("domain", "source", "views", percent(F.col("views"), F.col("_all")).alias("rate"))
    return rated.orderBy(*order_columns("views", ["domain", "source"]))


def user_visits(pageviews: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's page views grouped into visits, which end with a pause longer than ``pause_minutes``.

    ``google`` and ``facebook`` tell whether a view at the visit's first
    instant was referred from there. Views without a user id are left out.

    Visits are first built within each user's calendar day, so a very active
    user is spread over tasks; what is then joined across midnight is at most
    a few dozen visits for each of the user's days. The tasks grow in number
    with the table, not in size.
    """
    tasks = task_count(pageviews)
    micros, pause = F.unix_micros("time"), pause_minutes * 60_000_000
    text = decode_text("refer")
    views = pageviews.where(F.col("guid").isNotNull()).select(
        "guid", "time", "domain", F.floor(micros / DAY_MICROS).alias("_day"),
        F.coalesce(text.rlike(GOOGLE_PATTERN), F.lit(False)).alias("_google"),
        F.coalesce(text.rlike(FACEBOOK_PATTERN), F.lit(False)).alias("_facebook"),
    ).repartition(tasks, "guid", "_day")
    in_day = Window.partitionBy("guid", "_day").orderBy("time")
    gap = micros - F.unix_micros(F.lag("time").over(in_day))
    numbered = views.withColumn("_new", (gap > pause).cast("int")).withColumn("_part", F.coalesce(F.sum("_new").over(in_day), F.lit(0)))
    # Of equal times the larger flag wins; the smallest time is the part's start.
    first = lambda flag: F.min(F.struct("time", ~F.col(flag)))["col2"]
    parts = numbered.groupBy("guid", "_day", "_part").agg(
        F.min("time").alias("_start"), F.max("time").alias("_end"), F.count(F.lit(1)).alias("_views"),
        F.collect_set("domain").alias("_domains"), first("_google").alias("_not_google"), first("_facebook").alias("_not_facebook"),
    ).repartition(tasks, "guid")
    by_user = Window.partitionBy("guid").orderBy("_start")
    gap = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(by_user))
    joined = parts.withColumn("_new", (gap > pause).cast("int")).withColumn("_visit", F.coalesce(F.sum("_new").over(by_user), F.lit(0)))
    at_start = lambda flag: ~F.min_by(flag, "_start")
    return joined.groupBy("guid", "_visit").agg(
        F.min("_start").alias("visit_start"), F.max("_end").alias("visit_end"), F.sum("_views").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_domains")))).cast("bigint").alias("domains"),
        at_start("_not_google").alias("google"), at_start("_not_facebook").alias("facebook"),
    ).drop("_visit")


def last_before(moments: DataFrame, seen: DataFrame, slot_seconds: int = 3600, tasks: int | None = None) -> DataFrame:
    """Each ``(guid, time)`` moment with the user's latest ``bannerId`` strictly before it, and when it was seen.

    Several banners at that latest time give the smallest. Both are null if
    there is none. Time is cut into slots: within a slot a user's rows are
    gone through in order, and only the last banner of each slot is carried
    on to later ones. So a very active user is spread over tasks. Without a
    number of ``tasks``, the rows of both tables are counted for it.
    """
    tasks = tasks or task_count(moments, seen)
    slot = F.floor(F.unix_seconds("time") / slot_seconds).alias("_slot")
    # At equal times, moments come before banners.
    rows = moments.select("guid", "time", slot, F.lit(None).cast("int").alias("bannerId"), F.lit(0).alias("_kind"))
    rows = rows.unionByName(seen.select("guid", "time", slot, "bannerId", F.lit(1).alias("_kind"))).repartition(tasks, "guid", "_slot")
    rows = rows.groupBy("guid", "_slot", "time", "_kind").agg(F.min("bannerId").alias("bannerId"))
    one = F.when(F.col("_kind") == 1, F.struct("time", "bannerId"))
    in_slot = Window.partitionBy("guid", "_slot").orderBy("time", "_kind")
    near = rows.withColumn("_near", F.last(one, ignorenulls=True).over(in_slot)).where("_kind = 0")
    ends = rows.groupBy("guid", "_slot").agg(F.max(one).alias("_last")).repartition(tasks, "guid")
    earlier = Window.partitionBy("guid").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("guid", "_slot", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = near.join(carried, ["guid", "_slot"]).withColumn("_found", F.coalesce("_near", "_carried"))
    return found.select("guid", "time", F.col("_found.bannerId").alias("bannerId"), F.col("_found.time").alias("seen_at"))


def visit_attribution(pageviews: DataFrame, impressions: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """The banner that each user saw last before each visit, as ``guid, visit_start, bannerId, seen_at``.

    Visits are those of ``user_visits``. Only views of a banner by a known user
    count, however long ago and on whatever site.
    """
    visits = user_visits(pageviews, pause_minutes).select("guid", F.col("visit_start").alias("time"))
    seen = filter_views(impressions).where(F.col("guid").isNotNull() & F.col("bannerId").isNotNull())
    # There are no more visits than page views.
    found = last_before(visits, seen.select("guid", "time", "bannerId"), tasks=task_count(pageviews, impressions))
    return found.withColumnRenamed("time", "visit_start")


def visit_attribution_job(pageviews: DataFrame, impressions: DataFrame, visits_path: str, report_path: str, pause_minutes: int = 30) -> DataFrame:
    """Write each visit's last banner, and the number of visits per last banner; return the visits."""
    visit_attribution(pageviews, impressions, pause_minutes).write.mode("overwrite").parquet(visits_path)
    visits = pageviews.sparkSession.read.parquet(visits_path)
    visits.groupBy("bannerId").agg(F.count(F.lit(1)).alias("visits")).write.mode("overwrite").parquet(report_path)
    return visits


def user_locations(pageviews: DataFrame) -> DataFrame:
    """Each user's most frequent real location code, the smallest of equally frequent ones."""
    seen = filter_valid_location(pageviews).where(F.col("guid").isNotNull()).groupBy("guid", "locid").agg(F.count(F.lit(1)).alias("_n"))
    return seen.groupBy("guid").agg(F.max_by("locid", F.struct("_n", -F.col("locid"))).alias("locid"))


def banner_reach_by_location(impressions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Distinct users who viewed each banner, by the users' locations; null where a user has none."""
    pairs = filter_views(impressions).where(F.col("guid").isNotNull()).select("bannerId", "guid").distinct()
    out = pairs.join(user_locations(pageviews), "guid", "left").groupBy("bannerId", "locid").agg(F.count(F.lit(1)).alias("users"))
    return out.orderBy(*order_columns("users", ["bannerId", "locid"]))


# Reports over a data root.


def site_traffic_sources_at(spark: SparkSession, root: str) -> DataFrame:
    return site_traffic_sources(read_table(spark, root, "pageviews"))


def user_visits_at(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    return user_visits(read_table(spark, root, "pageviews"), pause_minutes)


def visit_attribution_job_at(spark: SparkSession, root: str) -> DataFrame:
    """Attribute the visits in ``pageviews`` below ``root``; both tables go to the shared work folder."""
    folder = fresh_path(spark, "visit-attribution")
    return visit_attribution_job(read_table(spark, root, "pageviews"), read_table(spark, root, "impressions"), f"{folder}/visits", f"{folder}/banners")


def banner_reach_by_location_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_reach_by_location(read_table(spark, root, "impressions"), read_table(spark, root, "pageviews"))


# What each report returns, in DuckDB SQL over the tables of the same names.

SITE_TRAFFIC_SOURCES_SQL = r"""
WITH named AS (
  SELECT domain, CASE WHEN regexp_matches(try(decode(refer)), '^[A-Za-z][A-Za-z0-9+.\-]*://')
    THEN lower(regexp_extract(try(decode(refer)), '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)) END AS source
  FROM pageviews
)
SELECT domain, source, count(*) AS views, 100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY domain) AS rate
FROM named GROUP BY domain, source ORDER BY views DESC, domain NULLS FIRST, source NULLS FIRST
"""

USER_VISITS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(CAST(refer AS VARCHAR), '') AS r,
         CASE WHEN time - lag(time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM pageviews WHERE guid IS NOT NULL WINDOW w AS (PARTITION BY guid ORDER BY time)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY guid ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM marked
), started AS (
  SELECT *, min(time) OVER (PARTITION BY guid, visit) AS first_time FROM numbered
)
SELECT guid, min(time) AS visit_start, max(time) AS visit_end, count(*) AS views, count(DISTINCT domain) AS domains,
       bool_or(time = first_time AND regexp_matches(r, '{GOOGLE_PATTERN}')) AS google,
       bool_or(time = first_time AND regexp_matches(r, '{FACEBOOK_PATTERN}')) AS facebook
FROM started GROUP BY guid, visit
"""

BANNER_REACH_BY_LOCATION_SQL = """
WITH located AS (
  SELECT guid, locid FROM pageviews WHERE locid > 1 AND guid IS NOT NULL GROUP BY guid, locid
  QUALIFY row_number() OVER (PARTITION BY guid ORDER BY count(*) DESC, locid) = 1
)
SELECT bannerId, locid, count(DISTINCT i.guid) AS users
FROM impressions AS i LEFT JOIN located AS l ON i.guid = l.guid
WHERE click_or_view = false AND i.guid IS NOT NULL
GROUP BY bannerId, locid ORDER BY users DESC, bannerId NULLS FIRST, locid NULLS FIRST
"""

VISIT_ATTRIBUTION_SQL = f"""
WITH visits AS ({USER_VISITS_SQL}), seen AS (
  SELECT guid, time, min(bannerId) AS bannerId FROM impressions
  WHERE click_or_view = false AND guid IS NOT NULL AND bannerId IS NOT NULL GROUP BY guid, time
)
SELECT v.guid, v.visit_start, s.bannerId, s.time AS seen_at
FROM visits AS v ASOF LEFT JOIN seen AS s ON v.guid = s.guid AND v.visit_start > s.time
"""
