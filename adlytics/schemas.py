"""Declared schemas of the datasets the library reads and writes.

Reading with a declared schema keeps types stable when files disagree and
lets Spark skip footer-based inference on very wide globs.
"""

from pyspark.sql import types as T

IMPRESSIONS = T.StructType(
    [
        T.StructField("bannerId", T.IntegerType()),
        T.StructField("guid", T.LongType()),
        T.StructField("domain", T.BinaryType()),
        T.StructField("click_or_view", T.BooleanType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("date", T.StringType()),
    ]
)

# Impressions as the upstream producer stores them: one folder per day label,
# the label living only in the folder name.
IMPRESSIONS_IN_DAY_FOLDER = T.StructType([f for f in IMPRESSIONS.fields if f.name != "date"])

PAGEVIEWS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("guid", T.LongType()),
        T.StructField("domain", T.BinaryType()),
        T.StructField("path", T.StringType()),
        T.StructField("refer", T.BinaryType()),
        T.StructField("locid", T.IntegerType()),
    ]
)

# A message topic record, with the columns a Kafka source delivers.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BANNER_EVENTS = T.StructType(
    [
        T.StructField("bannerId", T.IntegerType()),
        T.StructField("guid", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

BANNER_SKETCHES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("bannerId", T.IntegerType()),
        T.StructField("guid_hll", T.BinaryType()),
    ]
)

BY_NAME = {
    "impressions": IMPRESSIONS,
    "pageviews": PAGEVIEWS,
    "messages": MESSAGES,
    "banner_events": BANNER_EVENTS,
    "banner_sketches": BANNER_SKETCHES,
}
