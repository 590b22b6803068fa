"""Banner impression reports: views per day, month and domain, and distinct users.

Impressions are filtered to views first; that predicate, like the column
selection, reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.month import with_month
from adlytics.functions.text import decode_text
from adlytics.operators.aggregate import count_banner_by, count_by, percent, reaggregate, with_group_total
from adlytics.operators.filters import filter_views
from adlytics.operators.order import order_columns, top_k, with_rank
from adlytics.operators.project import derive_column, project_columns
from adlytics.operators.sketches import hll_build, hll_count, hll_merged_estimate
from adlytics.operators.tasks import task_count
from adlytics.sources.parquet import read_table

REPORT_COLUMNS = ["bannerId", "guid", "domain", "date"]


def views(impressions: DataFrame) -> DataFrame:
    """View impressions with the columns the reports use."""
    return filter_views(impressions).select(*REPORT_COLUMNS)


def banner_daily_views(impressions: DataFrame, ordered: bool = True) -> DataFrame:
    """Views carrying a user id per day label and banner (``numGUID``; repeats count)."""
    return count_by(views(impressions), ["date", "bannerId"], "guid", "numGUID", ordered=ordered)


def banner_monthly_views(impressions: DataFrame) -> DataFrame:
    """Views carrying a user id per month and banner; the sum of the daily report."""
    return count_by(with_month(views(impressions)), ["month", "bannerId"], "guid", "numGUID")


def banner_monthly_active_days(impressions: DataFrame) -> DataFrame:
    """Per month and banner, the number of day labels with any view (``numGUID``).

    The count of the daily report's rows per month, whether or not they
    carry a user id; ``banner_monthly_views`` sums their views instead.
    """
    return monthly_from_daily(banner_daily_views(impressions, ordered=False))[0]


# The keys of each level of the summary beneath the overall one.
SUMMARY_LEVELS = {
    "day": ["date"],
    "site": ["domain"],
    "banner": ["bannerId"],
    "day_banner": ["date", "bannerId"],
    "site_banner": ["domain", "bannerId"],
}


def impression_summary(impressions: DataFrame) -> DataFrame:
    """Views and distinct users overall and at each of ``SUMMARY_LEVELS``, as one table.

    ``level`` names the level; columns that a level does not group by are
    null, and so is the group of null values in the data, which only
    ``level`` tells apart. The level ``all`` has one row even without input.

    A user's repeated views are added up first, so fewer rows are copied for
    the levels. Each task copies a bounded number of rows, however large the table.
    """
    keys = ["date", "bannerId", "domain"]
    dealt = views(impressions).repartition(task_count(impressions), *keys, "guid")
    seen = dealt.groupBy(*keys, "guid").agg(F.count(F.lit(1)).alias("_n"))
    measures = [F.coalesce(F.sum("_n"), F.lit(0)).alias("views"), F.count_distinct("guid").alias("users")]
    # The grouping id has a bit for each key, set where the level leaves it out.
    left_out = {name: sum(4 >> i for i, key in enumerate(keys) if key not in level) for name, level in SUMMARY_LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("_id") == number, name) for name, number in left_out.items()])
    levels = seen.groupingSets(list(SUMMARY_LEVELS.values()), *keys).agg(F.grouping_id().alias("_id"), *measures)
    levels = levels.select(level.alias("level"), *keys, "views", "users")
    overall = seen.agg(*measures).select(F.lit("all").alias("level"), *[F.lit(None).cast(seen.schema[key].dataType).alias(key) for key in keys], "views", "users")
    return overall.unionByName(levels)


def monthly_from_daily(daily: DataFrame, ordered: bool = True) -> tuple[DataFrame, DataFrame]:
    """Both monthly reports from a daily report in one aggregation.

    Returns (active days per month and banner, views per month and banner).
    The daily report is one row per day and banner, so this step is small
    whatever the raw volume.
    """
    monthly = with_month(daily).groupBy("month", "bannerId").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("numGUID").cast("bigint").alias("_views")
    )
    keys = ["month", "bannerId"]
    active = monthly.select(*keys, F.col("_days").alias("numGUID"))
    total = monthly.select(*keys, F.col("_views").alias("numGUID"))
    if ordered:
        active = active.orderBy(*order_columns("numGUID", keys))
        total = total.orderBy(*order_columns("numGUID", keys))
    return active, total


def banners_by_domain(impressions: DataFrame, ordered: bool = True) -> DataFrame:
    """Views carrying a banner id per domain (stored bytes); bannerId is not a key."""
    return count_by(views(impressions), ["domain"], "bannerId", "numBannerId", ordered=ordered)


def banner_daily_distinct_users(impressions: DataFrame) -> DataFrame:
    """Distinct users per day label and banner among views."""
    return count_by(views(impressions), ["date", "bannerId"], "guid", "users", distinct=True)


def banner_monthly_distinct_users(impressions: DataFrame) -> DataFrame:
    """Distinct users per month and banner among views, exactly."""
    return count_by(with_month(views(impressions)), ["month", "bannerId"], "guid", "users", distinct=True)


def banner_monthly_reach_hll(impressions: DataFrame) -> DataFrame:
    """Distinct users per month and banner, from per-day sketches merged per month.

    The per-day sketches are what a daily pipeline would store; the monthly
    step only unions a few kilobytes per day and banner.
    """
    daily = hll_build(views(impressions), ["date", "bannerId"])
    monthly = hll_merged_estimate(with_month(daily), ["month", "bannerId"], out="users")
    return monthly.orderBy(*order_columns("users", ["month", "bannerId"]))


def domain_banner_distribution(impressions: DataFrame) -> DataFrame:
    """Views per domain and banner, and each banner's share of its domain's views.

    Views are counted first, so a domain holding a third of them contributes
    one row per banner to its total.
    """
    grouped = views(impressions).groupBy("domain", "bannerId").agg(F.count(F.lit(1)).alias("views"))
    totalled = with_group_total(grouped, "domain", "views", "_all")
    return totalled.select("domain", "bannerId", "views", (F.col("views") / F.col("_all")).alias("share")).orderBy(*order_columns("views", ["domain", "bannerId"]))


def banner_click_rate(impressions: DataFrame) -> DataFrame:
    """Views, clicks and clicks per 100 views of each day label and banner; the rate is null without views."""
    known = impressions.where(F.col("click_or_view").isNotNull())
    out = known.groupBy("date", "bannerId").agg(F.count_if(~F.col("click_or_view")).alias("views"), F.count_if("click_or_view").alias("clicks"))
    rated = out.withColumn("click_rate", percent(F.col("clicks"), F.col("views")))
    return rated.orderBy(*order_columns("clicks", ["date", "bannerId"]))


def domain_distinct_banners(impressions: DataFrame) -> DataFrame:
    """Number of different banners each domain showed as views."""
    return count_by(views(impressions), ["domain"], "bannerId", "banners", distinct=True)


def domain_daily_reach(impressions: DataFrame) -> DataFrame:
    """Per day label and domain, distinct users who viewed any banner there: exact and by sketch.

    One pass: the exact count shuffles on (date, domain, user) pairs, and the
    sketch estimate is built beside it from the same pairs, so a domain
    holding a third of all views is spread over tasks by its users.
    """
    pairs = views(impressions).select("date", "domain", "guid").distinct()
    out = pairs.groupBy("date", "domain").agg(
        F.count("guid").alias("users"),
        hll_count("guid").alias("users_hll"),
    )
    return out.orderBy(*order_columns("users", ["date", "domain"]))


def domain_text(impressions: DataFrame) -> DataFrame:
    """Each distinct stored domain value beside its UTF-8 text."""
    return impressions.select("domain").distinct().select("domain", decode_text("domain").alias("domain_text"))


def month_labels(impressions: DataFrame) -> DataFrame:
    """Each distinct day label beside its month label."""
    return with_month(impressions.select("date").distinct())


def labelled(impressions: DataFrame, label: str) -> DataFrame:
    """Impressions with a constant ``source`` label and their ``month``."""
    return with_month(derive_column(impressions, "source", label))


def daily_report_columns(impressions: DataFrame) -> DataFrame:
    """Impressions reduced to the daily report's columns, ``guid`` renamed ``user_id``."""
    return project_columns(impressions, ["date", "bannerId", "guid"], rename={"guid": "user_id"})


def banner_totals(impressions: DataFrame) -> DataFrame:
    """The daily report rolled up per banner: its day count and total views."""
    return reaggregate(banner_daily_views(impressions, ordered=False), ["bannerId"], "numGUID")


def daily_views_top(impressions: DataFrame, k: int = -1) -> DataFrame:
    """The daily report's first k rows with their rank (-1 keeps all)."""
    return top_k(banner_daily_views(impressions, ordered=False), "numGUID", ["date", "bannerId"], k, rank_col="rank")


def banners_by_domain_ranked(impressions: DataFrame) -> DataFrame:
    """The whole per-domain report with each row's rank."""
    return with_rank(banners_by_domain(impressions, ordered=False), order_columns("numBannerId", ["domain"]))


# Reports over a data root.


def _impressions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "impressions")


def views_at(spark: SparkSession, root: str) -> DataFrame:
    return views(_impressions(spark, root))


def impression_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return impression_summary(read_table(spark, root, "impressions"))


def banner_daily_views_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_daily_views(_impressions(spark, root))


def banner_monthly_views_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_monthly_views(_impressions(spark, root))


def banner_monthly_active_days_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_monthly_active_days(_impressions(spark, root))


def banners_by_domain_at(spark: SparkSession, root: str) -> DataFrame:
    return banners_by_domain(_impressions(spark, root))


def banner_daily_distinct_users_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_daily_distinct_users(_impressions(spark, root))


def banner_monthly_distinct_users_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_monthly_distinct_users(_impressions(spark, root))


def banner_monthly_reach_hll_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_monthly_reach_hll(_impressions(spark, root))


def domain_banner_distribution_at(spark: SparkSession, root: str) -> DataFrame:
    return domain_banner_distribution(_impressions(spark, root))


def banner_click_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_click_rate(_impressions(spark, root))


def domain_distinct_banners_at(spark: SparkSession, root: str) -> DataFrame:
    return domain_distinct_banners(_impressions(spark, root))


def domain_daily_reach_at(spark: SparkSession, root: str) -> DataFrame:
    return domain_daily_reach(_impressions(spark, root))


def domain_text_at(spark: SparkSession, root: str) -> DataFrame:
    return domain_text(_impressions(spark, root))


def month_labels_at(spark: SparkSession, root: str) -> DataFrame:
    return month_labels(_impressions(spark, root))


def labelled_at(spark: SparkSession, root: str, label: str = "batch_a") -> DataFrame:
    return labelled(_impressions(spark, root), label)


def daily_report_columns_at(spark: SparkSession, root: str) -> DataFrame:
    return daily_report_columns(_impressions(spark, root))


def banner_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return banner_totals(_impressions(spark, root))


def daily_views_top_at(spark: SparkSession, root: str, k: int = -1) -> DataFrame:
    return daily_views_top(_impressions(spark, root), k)


def banners_by_domain_ranked_at(spark: SparkSession, root: str) -> DataFrame:
    return banners_by_domain_ranked(_impressions(spark, root))


def count_banner_by_at(spark: SparkSession, root: str, keys: tuple[str, ...] = ("date",), k: int = -1) -> DataFrame:
    return count_banner_by(views(_impressions(spark, root)), list(keys), k=k)


# What each report returns, stated in DuckDB SQL over a table named
# ``impressions``; the tests compare the Spark plans with these.

_VIEWS = "(SELECT bannerId, guid, domain, date FROM impressions WHERE click_or_view = false)"

FILTER_VIEWS_SQL = f"SELECT * FROM {_VIEWS}"

BANNER_DAILY_VIEWS_SQL = f"""
SELECT date, bannerId, count(guid) AS numGUID FROM {_VIEWS}
GROUP BY date, bannerId
ORDER BY numGUID DESC, date ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

BANNER_MONTHLY_VIEWS_SQL = f"""
SELECT substr(date, 1, 7) AS month, bannerId, count(guid) AS numGUID FROM {_VIEWS}
GROUP BY month, bannerId
ORDER BY numGUID DESC, month ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

BANNER_MONTHLY_ACTIVE_DAYS_SQL = f"""
SELECT substr(date, 1, 7) AS month, bannerId, count(DISTINCT date) AS numGUID FROM {_VIEWS}
GROUP BY month, bannerId
ORDER BY numGUID DESC, month ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

BANNERS_BY_DOMAIN_SQL = f"""
SELECT domain, count(bannerId) AS numBannerId FROM {_VIEWS}
GROUP BY domain ORDER BY numBannerId DESC, domain ASC NULLS FIRST
"""

BANNER_DAILY_DISTINCT_USERS_SQL = f"""
SELECT date, bannerId, count(DISTINCT guid) AS users FROM {_VIEWS}
GROUP BY date, bannerId
ORDER BY users DESC, date ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

BANNER_MONTHLY_DISTINCT_USERS_SQL = f"""
SELECT substr(date, 1, 7) AS month, bannerId, count(DISTINCT guid) AS users FROM {_VIEWS}
GROUP BY month, bannerId
ORDER BY users DESC, month ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

DOMAIN_BANNER_DISTRIBUTION_SQL = f"""
SELECT domain, bannerId, count(*) AS views,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY domain) AS share
FROM {_VIEWS}
GROUP BY domain, bannerId
ORDER BY views DESC, domain ASC NULLS FIRST, bannerId ASC NULLS FIRST
"""

BANNER_CLICK_RATE_SQL = """
SELECT date, bannerId, count(*) FILTER (WHERE NOT click_or_view) AS views, count(*) FILTER (WHERE click_or_view) AS clicks,
       100.0::DOUBLE * count(*) FILTER (WHERE click_or_view) / nullif(count(*) FILTER (WHERE NOT click_or_view), 0) AS click_rate
FROM impressions WHERE click_or_view IS NOT NULL
GROUP BY date, bannerId ORDER BY clicks DESC, date NULLS FIRST, bannerId NULLS FIRST
"""

DOMAIN_DISTINCT_BANNERS_SQL = f"""
SELECT domain, count(DISTINCT bannerId) AS banners FROM {_VIEWS}
GROUP BY domain ORDER BY banners DESC, domain ASC NULLS FIRST
"""

MONTH_LABELS_SQL = "SELECT DISTINCT date, substr(date, 1, 7) AS month FROM impressions"

LABELLED_SQL = "SELECT *, '{label}' AS source, substr(date, 1, 7) AS month FROM impressions"

DAILY_REPORT_COLUMNS_SQL = "SELECT date, bannerId, guid AS user_id FROM impressions"

COUNT_BANNER_BY_DATE_SQL = f"""
SELECT date, count(bannerId) AS numBannerId FROM {_VIEWS}
GROUP BY date ORDER BY numBannerId DESC, date ASC NULLS FIRST
"""

BANNER_TOTALS_SQL = f"""
SELECT bannerId, count(*) AS days, CAST(sum(numGUID) AS BIGINT) AS numGUID
FROM ({BANNER_DAILY_VIEWS_SQL}) AS daily
GROUP BY bannerId ORDER BY numGUID DESC, bannerId ASC NULLS FIRST
"""

DAILY_VIEWS_TOP_SQL = f"""
SELECT date, bannerId, numGUID, rank FROM (
  SELECT *, row_number() OVER (ORDER BY numGUID DESC, date ASC NULLS FIRST, bannerId ASC NULLS FIRST) AS rank
  FROM ({BANNER_DAILY_VIEWS_SQL}) AS daily
) WHERE {{k}} < 0 OR rank <= {{k}} ORDER BY rank
"""

BANNERS_BY_DOMAIN_RANKED_SQL = f"""
SELECT domain, numBannerId,
       row_number() OVER (ORDER BY numBannerId DESC, domain ASC NULLS FIRST) AS rank
FROM ({BANNERS_BY_DOMAIN_SQL}) AS report ORDER BY rank
"""

IMPRESSION_REPORT_COUNTS_SQL = f"""
SELECT 'banner_daily_views' AS report, count(*) AS row_count FROM (SELECT DISTINCT date, bannerId FROM {_VIEWS})
UNION ALL SELECT 'banner_monthly_active_days', count(*) FROM (SELECT DISTINCT substr(date, 1, 7), bannerId FROM {_VIEWS})
UNION ALL SELECT 'banner_monthly_views', count(*) FROM (SELECT DISTINCT substr(date, 1, 7), bannerId FROM {_VIEWS})
UNION ALL SELECT 'banners_by_domain', count(*) FROM (SELECT DISTINCT domain FROM {_VIEWS})
"""

ALL_IMPRESSIONS_SQL = "SELECT bannerId, guid, domain, click_or_view, time, date FROM impressions"

FEBRUARY_DAILY_VIEWS_SQL = f"SELECT * FROM ({BANNER_DAILY_VIEWS_SQL}) WHERE starts_with(date, '2019_02')"

DOMAIN_DAILY_REACH_SQL = f"""
SELECT date, domain, count(DISTINCT guid) AS users, count(DISTINCT guid) AS users_hll FROM {_VIEWS}
GROUP BY date, domain ORDER BY users DESC, date ASC NULLS FIRST, domain ASC NULLS FIRST
"""

IMPRESSION_SUMMARY_SQL = """
SELECT CASE GROUPING(date, bannerId, domain) WHEN 7 THEN 'all' WHEN 3 THEN 'day' WHEN 6 THEN 'site' WHEN 5 THEN 'banner' WHEN 1 THEN 'day_banner' ELSE 'site_banner' END AS level,
       date, bannerId, domain, count(*) AS views, count(DISTINCT guid) AS users
FROM impressions WHERE click_or_view = false
GROUP BY GROUPING SETS ((), (date), (domain), (bannerId), (date, bannerId), (domain, bannerId))
"""
