"""Jobs that keep the stored data sound: clean impressions, audit offsets, rebuild days of the event store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.operators.filters import filter_day_range
from adlytics.plans.reach import decoded_events
from adlytics.session import fresh_path
from adlytics.sinks.parquet import write_event_store
from adlytics.sources.parquet import read_table

RECORD = ["topic", "partition", "offset"]
# Offsets that one task looks through in order.
OFFSET_BLOCK = 1_000_000


def clean_domain(domain: str = "domain") -> Column:
    """The host name as lower-case text without outer white space; null when it is not UTF-8 or empty."""
    text = F.col(domain).cast("string")
    return F.nullif(F.when(F.is_valid_utf8(text), F.lower(F.btrim(text, F.lit(" \t\r\n")))), F.lit(""))


def clean_impressions(impressions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable impressions, each once and with its site in one spelling; rejected rows unchanged, with a reason)."""
    reason = (
        F.when(F.col("click_or_view").isNull(), "no_action")
        .when(F.col("bannerId").isNull(), "no_banner")
        .when(clean_domain().isNull(), "bad_domain")
    )
    usable = impressions.where(reason.isNull()).withColumn("domain", clean_domain()).distinct()
    return usable, impressions.withColumn("reason", reason).where(F.col("reason").isNotNull())


def impression_cleaning_job(impressions: DataFrame, clean_path: str, rejected_path: str) -> DataFrame:
    """Write both results of ``clean_impressions``, replacing what the folders held; return the clean table."""
    usable, rejected = clean_impressions(impressions)
    rejected.write.mode("overwrite").parquet(rejected_path)
    usable.write.mode("overwrite").parquet(clean_path)
    return impressions.sparkSession.read.parquet(clean_path)


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The first and last offset of each unbroken run of missing offsets, per topic and partition.

    Offsets are looked through in blocks, so a busy partition is spread over
    tasks; gaps between blocks come from the blocks' first and last offsets.
    """
    keys = ["topic", "partition"]
    seen = messages.select(*keys, "offset", F.floor(F.col("offset") / block).alias("_block")).distinct()
    gap = lambda last, following: (F.col(following) - F.col(last) > 1, (F.col(last) + 1).alias("first_missing"), (F.col(following) - 1).alias("last_missing"))
    within = seen.withColumn("_next", F.lead("offset").over(Window.partitionBy(*keys, "_block").orderBy("offset")))
    ends = seen.groupBy(*keys, "_block").agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    between = ends.withColumn("_next", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block")))
    found = []
    for table, last in ((within, "offset"), (between, "_last")):
        wide, *bounds = gap(last, "_next")
        found.append(table.where(wide).select(*keys, *bounds))
    return found[0].unionAll(found[1])


def message_offset_audit(messages: DataFrame, gaps_path: str) -> DataFrame:
    """Lost and replayed records per topic and partition; the gaps are written to ``gaps_path`` for refetching."""
    keys = ["topic", "partition"]
    offset_gaps(messages).write.mode("overwrite").parquet(gaps_path)
    gaps = messages.sparkSession.read.parquet(gaps_path).groupBy(*keys).agg(F.count(F.lit(1)).alias("gaps"))
    seen = messages.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_n") - 1).alias("replayed"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return seen.join(gaps, keys, "left").select(
        *keys, "first_offset", "last_offset", "records", "replayed", missing.alias("missing"), F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps")
    )


def rebuild_store_days(messages: DataFrame, store_path: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Replace business days ``[start, end)`` of the event store by what the messages hold; return the store.

    Replayed records count once. Days without messages, and all other days,
    stay as they are. Spark swaps a day's folder only when all new rows are
    written, so a failed run leaves the old rows.
    """
    rows = filter_day_range(decoded_events(messages.dropDuplicates(RECORD)), start, end)
    write_event_store(rows, store_path, replace_days=True)
    return messages.sparkSession.read.schema(schemas.BANNER_EVENTS).parquet(store_path)


def reconcile_store(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Per business day that messages hold, how far the event store departs from them.

    Replayed records count once. Rows are compared by banner and user, nulls
    being equal, and by how often they occur: ``missing`` are occurrences that
    only the messages have, ``surplus`` those that only the store has. Days
    with either should be rebuilt. Returns ``day, expected, stored, missing,
    surplus``, ordered by day.
    """
    keys = ["day", "bannerId", "guid"]
    side = lambda rows, expected: rows.select(*keys, F.lit(expected).alias("_expected"), F.lit(1 - expected).alias("_stored"))
    both = side(decoded_events(messages.dropDuplicates(RECORD)), 1).unionByName(side(store, 0)).where(F.col("day").isNotNull())
    counts = both.groupBy(*keys).agg(F.sum("_expected").alias("_e"), F.sum("_stored").alias("_s"))
    beyond = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    days = counts.groupBy("day").agg(F.sum("_e").alias("expected"), F.sum("_s").alias("stored"), beyond("_e", "_s").alias("missing"), beyond("_s", "_e").alias("surplus"))
    return days.where(F.col("expected") > 0).orderBy("day")


def impression_cleaning_job_at(spark: SparkSession, root: str) -> DataFrame:
    """Clean the ``impressions`` below ``root`` into the shared work folder."""
    return impression_cleaning_job(read_table(spark, root, "impressions"), fresh_path(spark, "clean-impressions"), fresh_path(spark, "rejected-impressions"))


def message_offset_audit_at(spark: SparkSession, root: str) -> DataFrame:
    """Audit the ``messages`` below ``root``; the gaps go to the shared work folder."""
    return message_offset_audit(read_table(spark, root, "messages"), fresh_path(spark, "offset-gaps"))


# What the jobs return, in DuckDB SQL over the tables of the same names.

CLEAN_IMPRESSIONS_SQL = r"""
SELECT DISTINCT bannerId, guid, lower(trim(try(decode(domain)), E' \t\r\n')) AS domain, click_or_view, time, date
FROM impressions
WHERE click_or_view IS NOT NULL AND bannerId IS NOT NULL AND trim(try(decode(domain)), E' \t\r\n') <> ''
"""

MESSAGE_OFFSET_AUDIT_SQL = """
WITH seen AS (
  SELECT topic, "partition", "offset", count(*) AS n,
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - "offset" AS step
  FROM messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(n - 1) AS BIGINT) AS replayed, max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE step > 1) AS gaps
FROM seen GROUP BY topic, "partition"
"""

REBUILT_STORE_SQL = """
, fresh AS (
  SELECT DISTINCT topic, "partition", "offset", bannerId, guid, day FROM dated WHERE day >= DATE '{start}' AND day < DATE '{end}'
)
SELECT bannerId, guid, day FROM fresh
UNION ALL SELECT bannerId, guid, day FROM banner_events WHERE day IS NULL OR day NOT IN (SELECT day FROM fresh)
"""

# Compares the messages with the table ``store``.
RECONCILED_STORE_SQL = """
, fresh AS (
  SELECT day, bannerId, guid, count(*) AS e FROM (SELECT DISTINCT topic, "partition", "offset", day, bannerId, guid FROM dated) WHERE day IS NOT NULL GROUP BY ALL
), kept AS (
  SELECT day, bannerId, guid, count(*) AS s FROM ({store}) WHERE day IN (SELECT day FROM fresh) GROUP BY ALL
), compared AS (
  SELECT coalesce(f.day, k.day) AS day, coalesce(e, 0) AS e, coalesce(s, 0) AS s FROM fresh AS f FULL JOIN kept AS k
  ON f.day = k.day AND f.bannerId IS NOT DISTINCT FROM k.bannerId AND f.guid IS NOT DISTINCT FROM k.guid
)
SELECT day, CAST(sum(e) AS BIGINT) AS expected, CAST(sum(s) AS BIGINT) AS stored,
       CAST(sum(greatest(e - s, 0)) AS BIGINT) AS missing, CAST(sum(greatest(s - e, 0)) AS BIGINT) AS surplus
FROM compared GROUP BY day ORDER BY day
"""
