"""Message-topic records: field access, lenient decoding, validation and lateness.

These are the building blocks of the streaming ingest, exposed as batch
reports over stored records so that decoding can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.messages import BANNER_FIELD, MIN_FIELDS, TIME_FIELD, USER_FIELD, decode_message
from adlytics.functions.numbers import parse_int, parse_long
from adlytics.functions.text import field_at, split_fields
from adlytics.functions.time import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, date_and_time_parts, epoch_seconds, epoch_to_timestamp
from adlytics.plans.reach import decoded_events
from adlytics.session import fresh_path
from adlytics.sources.parquet import read_table

RECORD_ID = ["partition", "offset"]


def message_fields(messages: DataFrame) -> DataFrame:
    """Each record's value split into its tab-separated fields."""
    return messages.select(*RECORD_ID, split_fields("value").alias("fields"))


def message_raw_fields(messages: DataFrame) -> DataFrame:
    """The time, banner and user fields of each record as untouched text."""
    fields = split_fields("value")
    return messages.select(
        *RECORD_ID,
        field_at(fields, TIME_FIELD).alias("f0"),
        field_at(fields, BANNER_FIELD).alias("f4"),
        field_at(fields, USER_FIELD).alias("f6"),
    )


def message_ids(messages: DataFrame) -> DataFrame:
    """The banner and user fields parsed leniently; bad values become null."""
    fields = split_fields("value")
    return messages.select(
        *RECORD_ID,
        parse_int(field_at(fields, BANNER_FIELD)).alias("bannerId"),
        parse_long(field_at(fields, USER_FIELD)).alias("guid"),
    )


def message_times(messages: DataFrame) -> DataFrame:
    """The event time of each record as an instant; null when unreadable or out of range."""
    seconds = epoch_seconds(field_at(split_fields("value"), TIME_FIELD))
    return messages.select(*RECORD_ID, epoch_to_timestamp(seconds).alias("time"))


def message_clock(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """The event time's calendar date and time of day in zone ``tz``."""
    seconds = epoch_seconds(field_at(split_fields("value"), TIME_FIELD))
    date, clock = date_and_time_parts(seconds, tz)
    return messages.select(*RECORD_ID, date.alias("date"), clock.alias("clock"))


def message_days(messages: DataFrame, tz: str = "UTC", start_hour: int = 6) -> DataFrame:
    """The business day of each record."""
    return messages.select(*RECORD_ID, decode_message("value", tz, start_hour)["day"].alias("day"))


def decode_messages(messages: DataFrame, tz: str = "UTC", start_hour: int = 6) -> DataFrame:
    """Each record as the (day, bannerId, guid) row the streaming ingest stores."""
    return decoded_events(messages, tz, start_hour).select("day", "bannerId", "guid")


def late_arrivals(messages: DataFrame, start_hour: int = 6) -> DataFrame:
    """Per business day (UTC), its records and those that arrived after the day ended.

    A day ends at ``start_hour`` o'clock of the next calendar day.
    """
    day = decode_message("value", "UTC", start_hour)["day"]
    dated = messages.select(day.alias("day"), "timestamp").where(F.col("day").isNotNull())
    day_end = F.timestamp_seconds((F.unix_date("day").cast("bigint") + 1) * 86400 + start_hour * 3600)
    out = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("timestamp") >= day_end).alias("late_records"),
    )
    return out.orderBy("day")


# Checks in order; the first failing one names the reason.
REASONS = ("empty", "short", "bad_time", "bad_banner", "bad_guid")


def validation_reason() -> F.Column:
    """Why a record's ``value`` cannot be decoded, or null when it can."""
    value = F.col("value").cast("string")
    fields = split_fields("value")
    seconds = parse_long(field_at(fields, TIME_FIELD))
    return (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(F.size(fields) < MIN_FIELDS, F.lit("short"))
        .when(seconds.isNull() | ~seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.lit("bad_time"))
        .when(parse_int(field_at(fields, BANNER_FIELD)).isNull(), F.lit("bad_banner"))
        .when(parse_long(field_at(fields, USER_FIELD)).isNull(), F.lit("bad_guid"))
    )


def split_valid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable records unchanged, quarantined records with their reason).

    The quarantine holds one row per record id (topic, partition, offset), so
    replays are reported once.
    """
    checked = messages.withColumn("_reason", validation_reason())
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    bad = (
        checked.where(F.col("_reason").isNotNull())
        .select("topic", "partition", "offset", F.col("_reason").alias("reason"))
        .dropDuplicates(["topic", "partition", "offset"])
    )
    return valid, bad


def quarantine_messages(messages: DataFrame, quarantine_path: str | None = None, valid_path: str | None = None) -> DataFrame:
    """The quarantined records; with a path, they are also written there, replacing it.

    With ``valid_path``, the readable records are passed on unchanged to that
    folder, for the jobs that come after.
    """
    valid, bad = split_valid(messages)
    if valid_path is not None:
        valid.write.mode("overwrite").parquet(valid_path)
    if quarantine_path is not None:
        bad.write.mode("overwrite").parquet(quarantine_path)
        return messages.sparkSession.read.parquet(quarantine_path)
    return bad


# Reports over a data root.


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def message_fields_at(spark: SparkSession, root: str) -> DataFrame:
    return message_fields(_messages(spark, root))


def message_raw_fields_at(spark: SparkSession, root: str) -> DataFrame:
    return message_raw_fields(_messages(spark, root))


def message_ids_at(spark: SparkSession, root: str) -> DataFrame:
    return message_ids(_messages(spark, root))


def message_times_at(spark: SparkSession, root: str) -> DataFrame:
    return message_times(_messages(spark, root))


def message_clock_at(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return message_clock(_messages(spark, root), tz)


def message_days_at(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return message_days(_messages(spark, root), tz)


def decode_messages_at(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(_messages(spark, root))


def late_arrivals_at(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_messages(spark, root))


def quarantine_messages_at(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write readable records and the quarantine below the shared work folder, and return the quarantine."""
    return quarantine_messages(_messages(spark, root), quarantine_path or fresh_path(spark, "quarantine"), fresh_path(spark, "valid-messages"))


# What each report returns, stated in DuckDB SQL over a table named
# ``messages``; the tests compare the Spark plans with these. Undecodable
# values are read with byte escapes and their tabs restored, which leaves
# the numeric fields 0, 4 and 6 unchanged.

_VALUE = "coalesce(try(decode(value)), replace(CAST(value AS VARCHAR), '\\x09', chr(9)))"
_NUMBER = "nullif(regexp_extract({f}, '^\\s*(-?[0-9]+)(?:\\.[0-9]+)?\\s*$', 1), '')"

DECODED_MESSAGES_CTE = f"""
WITH split AS (
  SELECT *, string_split({_VALUE}, chr(9)) AS fields FROM messages
), parsed AS (
  SELECT *, fields[1] AS f0, fields[5] AS f4, fields[7] AS f6,
         try_cast({_NUMBER.format(f="fields[1]")} AS BIGINT) AS raw_secs,
         try_cast({_NUMBER.format(f="fields[5]")} AS INTEGER) AS bannerId,
         try_cast({_NUMBER.format(f="fields[7]")} AS BIGINT) AS guid
  FROM split
), decoded AS (
  SELECT *, CASE WHEN raw_secs BETWEEN -62135596800 AND 253402300799 THEN raw_secs END AS secs FROM parsed
), dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((secs - 21600) / 86400) AS INTEGER) AS day FROM decoded
)
"""

DECODE_MESSAGES_SQL = DECODED_MESSAGES_CTE + "SELECT day, bannerId, guid FROM dated"

FIELDS_SQL = DECODED_MESSAGES_CTE + 'SELECT "partition", "offset", f0, f4, f6 FROM dated'

IDS_SQL = DECODED_MESSAGES_CTE + 'SELECT "partition", "offset", bannerId, guid FROM dated'

TIMES_SQL = DECODED_MESSAGES_CTE + 'SELECT "partition", "offset", to_timestamp(secs) AS time FROM dated'

CLOCK_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", strftime(make_timestamp(secs * 1000000), '%Y-%m-%d') AS date,
       strftime(make_timestamp(secs * 1000000), '%H:%M:%S') AS clock FROM dated
"""

DAYS_SQL = DECODED_MESSAGES_CTE + 'SELECT "partition", "offset", day FROM dated'

LATE_ARRIVALS_SQL = DECODED_MESSAGES_CTE + """
SELECT day, count(*) AS records,
       count(*) FILTER (WHERE epoch("timestamp") >= (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400 + 21600) AS late_records
FROM dated WHERE day IS NOT NULL GROUP BY day ORDER BY day
"""

QUARANTINE_SQL = DECODED_MESSAGES_CTE + """
SELECT DISTINCT topic, "partition", "offset",
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
       WHEN len(fields) < 7 THEN 'short'
       WHEN secs IS NULL THEN 'bad_time'
       WHEN bannerId IS NULL THEN 'bad_banner'
       ELSE 'bad_guid' END AS reason
FROM dated
WHERE value IS NULL OR octet_length(value) = 0 OR len(fields) < 7 OR secs IS NULL OR bannerId IS NULL OR guid IS NULL
"""

EVENTS_WITH_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT bannerId, guid, day FROM banner_events UNION ALL SELECT bannerId, guid, day FROM dated
"""

REACH_STORE_AND_STREAM_SQL = DECODED_MESSAGES_CTE + """
SELECT bannerId, count(DISTINCT guid) AS users FROM (
  SELECT bannerId, guid, day FROM banner_events UNION ALL SELECT bannerId, guid, day FROM dated
) WHERE day >= DATE '{start}' AND day < DATE '{end}'
GROUP BY bannerId ORDER BY users DESC, bannerId ASC NULLS FIRST
"""

REACH_BY_SOURCE_SQL = DECODED_MESSAGES_CTE + """
, seen AS (
  SELECT bannerId, guid, bool_or(src = 's') AS s, bool_or(src = 'm') AS m FROM (
    SELECT bannerId, guid, 's' AS src FROM banner_events WHERE day >= DATE '{start}' AND day < DATE '{end}'
    UNION ALL
    SELECT bannerId, guid, 'm' FROM dated WHERE day >= DATE '{start}' AND day < DATE '{end}'
  ) GROUP BY bannerId, guid
)
SELECT bannerId,
       count(guid) FILTER (WHERE s AND NOT m) AS store_only,
       count(guid) FILTER (WHERE m AND NOT s) AS stream_only,
       count(guid) FILTER (WHERE s AND m) AS both,
       count(guid) AS users
FROM seen GROUP BY bannerId ORDER BY users DESC, bannerId ASC NULLS FIRST
"""
