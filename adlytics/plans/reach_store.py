"""A store of who saw which banner on which day, for exact reach over any days.

Users get dense numbers as they first appear. A day's users of a banner are
then bits, kept in bitmaps of 64 users each, so that a banner with few users
takes little room. Distinct users over any range of days are the bits set in
the union of the days' bitmaps, so a question is answered without reading the
events again, and exactly, unlike with sketches.

The store is a folder with two tables that are only ever appended to:
``users`` (guid, number) and ``days`` (day, bannerId, bucket, bits). Setting a
bit twice changes nothing, so rows may be added again after a failed run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.order import with_rank
from adlytics.plans.messages import DECODED_MESSAGES_CTE
from adlytics.plans.reach import decoded_events, validate_range
from adlytics.session import fresh_path
from adlytics.sources.parquet import read_table

USERS = "guid bigint, number bigint"
DAYS = "bannerId int, bucket bigint, bits bigint, day date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def add_to_reach_store(events: DataFrame, store_path: str) -> None:
    """Add ``(day, bannerId, guid)`` events of any days, known or new, to the store.

    Only users not seen before are numbered, and only bitmaps for the given
    events are written. Events without a day are left out; those without a
    user only record that their banner was shown. One job at a time may add.
    """
    spark, root = events.sparkSession, store_path.rstrip("/")
    seen = events.where(F.col("day").isNotNull()).select("day", "bannerId", "guid").distinct()
    path = fresh_path(spark, "seen-by")
    seen.write.parquet(path)
    seen = spark.read.schema(seen.schema).parquet(path)

    users = _read(spark, f"{root}/users", USERS)
    last = users.agg(F.max("number")).first()[0] or 0
    new = seen.select("guid").where(F.col("guid").isNotNull()).distinct().join(users, "guid", "left_anti")
    numbered = with_rank(new, [F.col("guid")], "_rank").select("guid", (F.col("_rank") + last).alias("number"))
    numbered.write.mode("append").parquet(f"{root}/users")

    users = _read(spark, f"{root}/users", USERS)
    known = seen.where(F.col("guid").isNotNull()).join(users, "guid").select("day", "bannerId", F.shiftright("number", 6).alias("bucket"), F.expr("shiftleft(1L, cast(number & 63 AS int))").alias("_bit"))
    bits = known.groupBy("day", "bannerId", "bucket").agg(F.bit_or("_bit").alias("bits"))
    shown = seen.where(F.col("guid").isNull()).select("day", "bannerId", F.lit(None).cast("bigint").alias("bucket"), F.lit(None).cast("bigint").alias("bits"))
    bits.unionByName(shown).write.mode("append").partitionBy("day").parquet(f"{root}/days")


def reach_from_store(spark: SparkSession, store_path: str, ranges: list[tuple[str | dt.date, str | dt.date]]) -> DataFrame:
    """Exact distinct users per banner for each half-open range of days, from the store alone.

    Returns ``range_start, range_end, bannerId, users`` for every banner with
    any event in range; a null banner is its own group. Only day partitions
    within the ranges are read. Equal ranges are answered once.
    """
    valid = sorted({(lo, hi) for lo, hi in (validate_range(*r) for r in ranges) if lo < hi})
    days = _read(spark, f"{store_path.rstrip('/')}/days", DAYS)
    if not valid:
        return spark.createDataFrame([], "range_start date, range_end date, bannerId int, users bigint")
    day = F.col("day")
    days = days.where((day >= F.lit(min(lo for lo, _ in valid))) & (day < F.lit(max(hi for _, hi in valid))))
    bounds = F.array(*[F.struct(F.lit(lo).alias("range_start"), F.lit(hi).alias("range_end")) for lo, hi in valid])
    within = F.filter(bounds, lambda r: (day >= r["range_start"]) & (day < r["range_end"]))
    keys = ["range_start", "range_end", "bannerId"]
    merged = days.select("bannerId", "bucket", "bits", F.inline(within)).groupBy(*keys, "bucket").agg(F.bit_or("bits").alias("bits"))
    # Events without a user have no bucket; their union is empty.
    return merged.groupBy(*keys).agg(F.sum(F.when(F.col("bucket").isNotNull(), F.bit_count("bits")).otherwise(0)).alias("users"))


def compact_reach_store(spark: SparkSession, store_path: str, new_path: str) -> None:
    """Copy the store into the new folder ``new_path`` with one bitmap per day, banner and bucket."""
    old, new = store_path.rstrip("/"), new_path.rstrip("/")
    _read(spark, f"{old}/users", USERS).write.mode("errorifexists").parquet(f"{new}/users")
    days = _read(spark, f"{old}/days", DAYS).groupBy("day", "bannerId", "bucket").agg(F.bit_or("bits").alias("bits"))
    days.write.mode("errorifexists").partitionBy("day").parquet(f"{new}/days")


def exact_reach_store_at(spark: SparkSession, root: str, ranges: list[tuple[str, str]]) -> DataFrame:
    """Fill a new store from ``banner_events`` below ``root``, add its ``messages``, and answer ``ranges``."""
    store = fresh_path(spark, "reach-store")
    add_to_reach_store(read_table(spark, root, "banner_events"), store)
    add_to_reach_store(decoded_events(read_table(spark, root, "messages")), store)
    return reach_from_store(spark, store, ranges)


# Reach over the ranges given as SQL rows ``(DATE, DATE), ...``, in DuckDB SQL.
EXACT_REACH_SQL = DECODED_MESSAGES_CTE + """
, seen AS (SELECT day, bannerId, guid FROM dated UNION ALL SELECT day, bannerId, guid FROM banner_events)
SELECT range_start, range_end, bannerId, count(DISTINCT guid) AS users
FROM seen JOIN (VALUES {ranges}) AS r(range_start, range_end) ON day >= range_start AND day < range_end
GROUP BY range_start, range_end, bannerId
"""
