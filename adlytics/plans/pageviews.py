"""Page-view reports: top domains and locations, referrer shares, distinct users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.text import decode_text
from adlytics.operators.aggregate import count_by, count_guid_by, count_matching, count_rows, percent, percent_of_total
from adlytics.operators.filters import filter_regex, filter_valid_location
from adlytics.operators.order import order_columns
from adlytics.sources.parquet import read_table

# Referrer patterns of the two tracked sources (Java regular expressions,
# case-sensitive and unanchored, so each dot matches any character).
GOOGLE_PATTERN = "google.com|com.google"
FACEBOOK_PATTERN = "facebook.com|com.facebook"
REFERRER_SOURCES = {"google": GOOGLE_PATTERN, "facebook": FACEBOOK_PATTERN}

TOP = 5


def top_domains(pageviews: DataFrame, k: int = TOP, distinct: bool = False) -> DataFrame:
    """The k domains (stored bytes) with the most page views carrying a user id.

    With ``distinct``, users are counted once per domain instead.
    """
    return count_guid_by(pageviews, ["domain"], k=k, distinct=distinct)


def top_locations(pageviews: DataFrame, k: int = TOP, distinct: bool = False) -> DataFrame:
    """The k location codes above 1 with the most page views carrying a user id."""
    return count_guid_by(filter_valid_location(pageviews), ["locid"], k=k, distinct=distinct)


def referrer_share(pageviews: DataFrame, sources: dict[str, str] | None = None) -> DataFrame:
    """Percentage of all page views whose referrer matches each source's pattern.

    One pass computes the total and every source's matches; null referrers
    stay in the denominator and one row may count for several sources. An
    empty table gives null rates.
    """
    sources = sources or REFERRER_SOURCES
    refer = decode_text("refer")
    counts = pageviews.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(refer.rlike(p)).alias(f"_{name}") for name, p in sources.items()],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("source"), percent(F.col(f"_{name}"), F.col("_total")).alias("rate")) for name in sources]
    )
    return counts.select(F.inline(rows))


def referrer_share_daily(pageviews: DataFrame, sources: dict[str, str] | None = None) -> DataFrame:
    """Per calendar day in UTC, its page views and the percentage referred by each source."""
    sources = sources or REFERRER_SOURCES
    refer = decode_text("refer")
    # Counted from the epoch, so the session's time zone plays no part.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("time") / 86400).cast("int"))
    counts = pageviews.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("views"), *[F.count_if(refer.rlike(p)).alias(f"_{name}") for name, p in sources.items()]
    )
    rates = [percent(F.col(f"_{name}"), F.col("views")).alias(f"{name}_rate") for name in sources]
    return counts.select("day", "views", *rates).orderBy("day")


def referrer_share_daily_at(spark: SparkSession, root: str) -> DataFrame:
    return referrer_share_daily(read_table(spark, root, "pageviews"))


def referrer_share_by_domain(pageviews: DataFrame, sources: dict[str, str] | None = None) -> DataFrame:
    """Per domain, its page views and the percentage referred by each source."""
    sources = sources or REFERRER_SOURCES
    refer = decode_text("refer")
    grouped = pageviews.groupBy("domain").agg(
        F.count(F.lit(1)).alias("views"),
        *[F.count_if(refer.rlike(p)).alias(f"_{name}") for name, p in sources.items()],
    )
    return grouped.select(
        "domain", "views", *[percent(F.col(f"_{name}"), F.col("views")).alias(f"{name}_rate") for name in sources]
    ).orderBy(*order_columns("views", ["domain"]))


def distinct_users_by_domain(pageviews: DataFrame) -> DataFrame:
    """Exact distinct users per domain over all page views."""
    return count_by(pageviews, ["domain"], "guid", "users", distinct=True)


def location_share(pageviews: DataFrame) -> DataFrame:
    """Page views per location code (null included) and their percentage of all views."""
    return percent_of_total(pageviews, "locid", "views", "rate")


# Reports over a data root.


def _pageviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pageviews")


def top_domains_at(spark: SparkSession, root: str, k: int = TOP) -> DataFrame:
    return top_domains(_pageviews(spark, root), k)


def top_domains_distinct_at(spark: SparkSession, root: str, k: int = TOP) -> DataFrame:
    return top_domains(_pageviews(spark, root), k, distinct=True)


def top_locations_at(spark: SparkSession, root: str, k: int = TOP) -> DataFrame:
    return top_locations(_pageviews(spark, root), k)


def top_locations_distinct_at(spark: SparkSession, root: str, k: int = TOP) -> DataFrame:
    return top_locations(_pageviews(spark, root), k, distinct=True)


def referrer_share_at(spark: SparkSession, root: str) -> DataFrame:
    return referrer_share(_pageviews(spark, root))


def referrer_share_by_domain_at(spark: SparkSession, root: str) -> DataFrame:
    return referrer_share_by_domain(_pageviews(spark, root))


def distinct_users_by_domain_at(spark: SparkSession, root: str) -> DataFrame:
    return distinct_users_by_domain(_pageviews(spark, root))


def location_share_at(spark: SparkSession, root: str) -> DataFrame:
    return location_share(_pageviews(spark, root))


def count_guid_by_at(spark: SparkSession, root: str, keys: tuple[str, ...] = ("domain", "locid"), k: int = -1, distinct: bool = False) -> DataFrame:
    return count_guid_by(_pageviews(spark, root), list(keys), k=k, distinct=distinct)


def count_rows_at(spark: SparkSession, root: str) -> DataFrame:
    return count_rows(_pageviews(spark, root))


def count_matching_at(spark: SparkSession, root: str, column: str = "refer", patterns: tuple[str, ...] = (GOOGLE_PATTERN, FACEBOOK_PATTERN)) -> DataFrame:
    return count_matching(_pageviews(spark, root), column, list(patterns))


def filter_regex_at(spark: SparkSession, root: str, column: str = "refer", pattern: str = FACEBOOK_PATTERN) -> DataFrame:
    return filter_regex(_pageviews(spark, root), column, pattern)


def filter_valid_location_at(spark: SparkSession, root: str) -> DataFrame:
    return filter_valid_location(_pageviews(spark, root))


# What each report returns, stated in DuckDB SQL over a table named
# ``pageviews``; the tests compare the Spark plans with these. ``_REFER``
# reads the referrer as text, keeping undecodable bytes as escapes, which
# leaves matches of these ASCII patterns unchanged.

_REFER = "coalesce(try(decode(refer)), CAST(refer AS VARCHAR))"

TOP_DOMAINS_SQL = """
SELECT domain, count(guid) AS numGUID FROM pageviews
GROUP BY domain ORDER BY numGUID DESC, domain ASC NULLS FIRST LIMIT 5
"""

TOP_DOMAINS_DISTINCT_SQL = """
SELECT domain, count(DISTINCT guid) AS numGUID FROM pageviews
GROUP BY domain ORDER BY numGUID DESC, domain ASC NULLS FIRST LIMIT 5
"""

TOP_LOCATIONS_SQL = """
SELECT locid, count(guid) AS numGUID FROM pageviews WHERE locid > 1
GROUP BY locid ORDER BY numGUID DESC, locid ASC LIMIT 5
"""

TOP_LOCATIONS_DISTINCT_SQL = """
SELECT locid, count(DISTINCT guid) AS numGUID FROM pageviews WHERE locid > 1
GROUP BY locid ORDER BY numGUID DESC, locid ASC LIMIT 5
"""

REFERRER_SHARE_SQL = f"""
SELECT 'google' AS source,
       CAST(count(*) FILTER (WHERE regexp_matches({_REFER}, 'google.com|com.google')) AS DOUBLE) * 100 / count(*) AS rate
FROM pageviews
UNION ALL
SELECT 'facebook',
       CAST(count(*) FILTER (WHERE regexp_matches({_REFER}, 'facebook.com|com.facebook')) AS DOUBLE) * 100 / count(*)
FROM pageviews
"""

REFERRER_SHARE_DAILY_SQL = f"""
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views,
       CAST(count(*) FILTER (WHERE regexp_matches({_REFER}, 'google.com|com.google')) AS DOUBLE) * 100 / count(*) AS google_rate,
       CAST(count(*) FILTER (WHERE regexp_matches({_REFER}, 'facebook.com|com.facebook')) AS DOUBLE) * 100 / count(*) AS facebook_rate
FROM pageviews GROUP BY day ORDER BY day
"""

REFERRER_SHARE_BY_DOMAIN_SQL = f"""
SELECT domain, count(*) AS views,
       CAST(count(*) FILTER (WHERE regexp_matches({_REFER}, 'google.com|com.google')) AS DOUBLE) * 100 / count(*) AS google_rate,
       CAST(count(*) FILTER (WHERE regexp_matches({_REFER}, 'facebook.com|com.facebook')) AS DOUBLE) * 100 / count(*) AS facebook_rate
FROM pageviews GROUP BY domain ORDER BY views DESC, domain ASC NULLS FIRST
"""

DISTINCT_USERS_BY_DOMAIN_SQL = """
SELECT domain, count(DISTINCT guid) AS users FROM pageviews
GROUP BY domain ORDER BY users DESC, domain ASC NULLS FIRST
"""

LOCATION_SHARE_SQL = """
SELECT locid, count(*) AS views, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS rate
FROM pageviews GROUP BY locid
"""

COUNT_GUID_BY_DOMAIN_LOCATION_SQL = """
SELECT domain, locid, count(guid) AS numGUID FROM pageviews
GROUP BY domain, locid ORDER BY numGUID DESC, domain ASC NULLS FIRST, locid ASC NULLS FIRST
"""

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM pageviews"

COUNT_MATCHING_SQL = f"""
SELECT 'google.com|com.google' AS pattern, count(*) FILTER (WHERE regexp_matches({_REFER}, 'google.com|com.google')) AS matches FROM pageviews
UNION ALL
SELECT 'facebook.com|com.facebook', count(*) FILTER (WHERE regexp_matches({_REFER}, 'facebook.com|com.facebook')) FROM pageviews
"""

FILTER_FACEBOOK_SQL = f"SELECT * FROM pageviews WHERE regexp_matches({_REFER}, 'facebook.com|com.facebook')"

FILTER_VALID_LOCATION_SQL = "SELECT * FROM pageviews WHERE locid > 1"

ALL_PAGEVIEWS_SQL = "SELECT * FROM pageviews"

PAGEVIEW_REPORT_COUNTS_SQL = """
SELECT 'top_domains' AS report, least(5, count(*)) AS row_count FROM (SELECT DISTINCT domain FROM pageviews)
UNION ALL SELECT 'top_locations', least(5, count(*)) FROM (SELECT DISTINCT locid FROM pageviews WHERE locid > 1)
UNION ALL SELECT 'referrer_share', 2
"""

TOP_DOMAINS_TEXT_SQL = f"""
SELECT coalesce(try(decode(domain)), CAST(domain AS VARCHAR)) AS domain, numGUID FROM ({TOP_DOMAINS_SQL})
ORDER BY numGUID DESC, domain ASC NULLS FIRST
"""
