"""Planning campaigns: which audiences overlap, and which banners together reach most people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.filters import filter_day_range
from adlytics.plans.reach import validate_range
from adlytics.session import fresh_path
from adlytics.sources.parquet import read_table

# Sketches keep 2**15 users' hashes: a typical error of 0.6%, at most 256 KB each.
LG_ENTRIES = 15


def audience_sketches(events: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """One theta sketch of distinct users per ``day`` and ``bannerId``.

    Unlike HLL sketches, these can be intersected and subtracted. Rows
    without a day or banner are left out.
    """
    known = events.where(F.col("day").isNotNull() & F.col("bannerId").isNotNull())
    return known.groupBy("day", "bannerId").agg(F.theta_sketch_agg("guid", lg_entries).alias("audience"))


def campaign_overlap(sketches: DataFrame, start: str | dt.date, end: str | dt.date, banners: list[int], lg_entries: int = LG_ENTRIES) -> DataFrame:
    """For each banner outside a campaign: its ``users``, those ``shared`` with the campaign, and those it would have ``added``.

    ``sketches`` come from ``audience_sketches``; they serve any range of days
    and any campaign. The campaign's own audience is a single sketch of
    bounded size, which goes into the plan as a value.
    """
    in_range = filter_day_range(sketches, *validate_range(start, end))
    chosen = F.col("bannerId").isin(list(banners))
    campaign = in_range.where(chosen).agg(F.theta_union_agg("audience", lg_entries)).first()[0]
    others = in_range.where(~chosen).groupBy("bannerId").agg(F.theta_union_agg("audience", lg_entries).alias("_own"))
    users = F.theta_sketch_estimate("_own")
    if campaign is None:
        return others.select("bannerId", users.alias("users"), F.lit(0).cast("bigint").alias("shared"), users.alias("added"))
    whole = F.lit(campaign)
    shared, added = F.theta_intersection("_own", whole), F.theta_difference("_own", whole)
    return others.select("bannerId", users.alias("users"), F.theta_sketch_estimate(shared).alias("shared"), F.theta_sketch_estimate(added).alias("added"))


def best_banner_set(events: DataFrame, start: str | dt.date, end: str | dt.date, k: int) -> DataFrame:
    """``k`` banners that together reach many different users, picked greedily.

    Each pick is the banner with the most distinct users whom no earlier pick
    reaches, the smallest id of equally good ones. This reaches at least 63%
    of the users that the best possible set of ``k`` banners does. Picking
    ends early when no banner would add a user.

    Users who saw the same banners are counted together first. A pick then
    needs one pass over these sets of banners, without any join, and returns
    one row to the driver. Returns ``rank, bannerId, added, reach``.
    """
    in_range = filter_day_range(events, *validate_range(start, end))
    seen = in_range.where(F.col("bannerId").isNotNull() & F.col("guid").isNotNull()).select("guid", "bannerId").distinct()
    # A user's set is no longer than the list of banners.
    sets = seen.groupBy("guid").agg(F.sort_array(F.collect_set("bannerId")).alias("banners"))
    path = fresh_path(events.sparkSession, "banner-sets")
    sets.groupBy("banners").agg(F.count(F.lit(1)).alias("users")).write.parquet(path)
    left = events.sparkSession.read.schema("banners array<int>, users bigint").parquet(path)
    picks, reach = [], 0
    while len(picks) < k:
        added = left.select(F.explode("banners").alias("bannerId"), "users").groupBy("bannerId").agg(F.sum("users").alias("added"))
        best = added.orderBy(F.desc("added"), "bannerId").first()
        if best is None:
            break
        reach += best.added
        picks.append((len(picks) + 1, best.bannerId, best.added, reach))
        left = left.where(~F.array_contains("banners", best.bannerId))
    return events.sparkSession.createDataFrame(picks, "rank bigint, bannerId int, added bigint, reach bigint").orderBy("rank")


def campaign_overlap_at(spark: SparkSession, root: str, start: str, end: str, banners: list[int]) -> DataFrame:
    """Write the sketches of ``banner_events`` below ``root`` to the shared work folder and report from them."""
    path = fresh_path(spark, "audience-sketches")
    audience_sketches(read_table(spark, root, "banner_events")).write.partitionBy("day").parquet(path)
    return campaign_overlap(spark.read.schema("bannerId int, audience binary, day date").parquet(path), start, end, banners)


def best_banner_set_at(spark: SparkSession, root: str, start: str, end: str, k: int) -> DataFrame:
    return best_banner_set(read_table(spark, root, "banner_events"), start, end, k)


# The exact overlap, which the estimates match within the sketches' error, in DuckDB SQL.
CAMPAIGN_OVERLAP_SQL = """
WITH seen AS (
  SELECT bannerId, guid, bannerId IN ({banners}) AS chosen FROM banner_events WHERE day >= DATE '{start}' AND day < DATE '{end}' AND bannerId IS NOT NULL
)
SELECT bannerId, count(DISTINCT guid) AS users,
       count(DISTINCT guid) FILTER (guid IN (SELECT guid FROM seen WHERE chosen AND guid IS NOT NULL)) AS shared,
       count(DISTINCT guid) FILTER (guid NOT IN (SELECT guid FROM seen WHERE chosen AND guid IS NOT NULL)) AS added
FROM seen WHERE NOT chosen GROUP BY bannerId
"""
