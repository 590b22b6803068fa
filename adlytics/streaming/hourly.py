"""Views per hour and banner, kept up to date from a message stream.

A replayed record must count once, however late it comes again, and no state
may grow with the number of records. So the table keeps, beside the counts,
which offsets it has seen, as ranges: a topic partition that arrives in order
takes one row a batch, whatever its length. Offsets are cut into blocks, so a
busy partition is spread over tasks, and a record is only looked up among the
ranges of its own block.

Each batch adds its counts and ranges in folders of its own, named by the
streaming query and the batch's number. A batch that is retried after a
failure replaces its folders and leaves out its own earlier ranges, so it
counts the same. Even a new query that starts from the first offset again
adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics.functions.messages import decode_message
from adlytics.plans.messages import DECODED_MESSAGES_CTE
from adlytics.session import fresh_path
from adlytics.sources.streams import file_messages_at
from adlytics.streaming.ingest import DEFAULT_TRIGGER, trigger

VIEWS = "hour timestamp, bannerId int, views bigint"
RANGES = "topic string, partition int, block bigint, first bigint, last bigint"
# Offsets that one task looks through in order.
OFFSET_BLOCK = 100_000


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of batch folders with their names as columns ``query`` and ``number``; empty before the first batch."""
    schema = f"{schema}, query string, number bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def offset_ranges(offsets: DataFrame) -> DataFrame:
    """Unbroken runs of ``offset`` per topic, partition and block, each as its first and last offset."""
    block = ["topic", "partition", "block"]
    place = F.row_number().over(Window.partitionBy(*block).orderBy("offset"))
    runs = offsets.select(*block, "offset", (F.col("offset") - place).alias("_run"))
    return runs.groupBy(*block, "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("_run")


def unseen(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the ranges of its block."""
    block = ["topic", "partition", "block"]
    known = ranges.groupBy(*block).agg(F.collect_list(F.struct("first", "last")).alias("_known"))
    seen = F.exists("_known", lambda r: (F.col("offset") >= r["first"]) & (F.col("offset") <= r["last"]))
    return records.join(known, block, "left").where(F.col("_known").isNull() | ~seen).drop("_known")


def hourly_batch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that adds one micro-batch to the table."""
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "manual"
        own = (F.col("query") == query) & (F.col("number") >= batch_id)
        seconds = decode_message()["time"]
        hour = F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
        block = F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")
        records = batch.select("topic", "partition", "offset", block, hour.alias("hour"), decode_message()["bannerId"].alias("bannerId"))
        records = records.where(F.col("hour").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
        fresh = unseen(records, _read(spark, f"{root}/seen", RANGES).where(~own)).persist()
        folder = f"query={query}/number={batch_id}"
        try:
            offset_ranges(fresh).write.mode("overwrite").parquet(f"{root}/seen/{folder}")
            views = fresh.groupBy("hour", "bannerId").agg(F.count(F.lit(1)).alias("views"))
            views.write.mode("overwrite").parquet(f"{root}/views/{folder}")
        finally:
            fresh.unpersist()

    return write


def start_hourly_views(messages: DataFrame, table_path: str, checkpoint_path: str, processing_time: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Add the views of every micro-batch to the table at ``table_path``.

    Records without a readable time are left out. A late record counts in its
    own hour. One query at a time may write to a table.
    """
    writer = messages.writeStream.foreachBatch(hourly_batch_writer(table_path)).option("checkpointLocation", checkpoint_path)
    return trigger(writer, processing_time, available_now).start()


def hourly_views(spark: SparkSession, table_path: str) -> DataFrame:
    """Views per ``hour`` (its start, UTC) and ``bannerId`` so far; a null banner forms its own group."""
    added = _read(spark, f"{table_path.rstrip('/')}/views", VIEWS)
    return added.groupBy("hour", "bannerId").agg(F.sum("views").alias("views"))


def compact_hourly_views(spark: SparkSession, table_path: str, new_path: str) -> DataFrame:
    """Copy the table into the new folder ``new_path`` with one row per hour and banner and all ranges joined.

    Stop the query first, then let it go on with ``new_path`` and its old
    checkpoint. The old folder stays as it is.
    """
    old, new, folder = table_path.rstrip("/"), new_path.rstrip("/"), "query=compacted/number=0"
    ranges = _read(spark, f"{old}/seen", RANGES)
    block = ["topic", "partition", "block"]
    in_order = Window.partitionBy(*block).orderBy("first")
    gap = F.col("first") > F.lag("last").over(in_order) + 1
    runs = ranges.withColumn("_new", gap.cast("int")).withColumn("_run", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))
    joined = runs.groupBy(*block, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")
    joined.write.mode("errorifexists").parquet(f"{new}/seen/{folder}")
    hourly_views(spark, old).write.mode("errorifexists").parquet(f"{new}/views/{folder}")
    return hourly_views(spark, new)


def hourly_views_at(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``<root>/messages.parquet`` into a new table under the shared work folder until caught up."""
    base = fresh_path(spark, "hourly-views")
    source = file_messages_at(spark, f"{root.rstrip('/')}/messages.parquet")
    start_hourly_views(source, f"{base}/table", f"{base}/checkpoint", available_now=True).awaitTermination()
    return hourly_views(spark, f"{base}/table")


# What the table holds once all messages are processed, in DuckDB SQL.
HOURLY_VIEWS_SQL = DECODED_MESSAGES_CTE + """
, records AS (
  SELECT DISTINCT topic, "partition", "offset", bannerId, to_timestamp(CAST(floor(secs / 3600) AS BIGINT) * 3600) AS hour FROM dated WHERE secs IS NOT NULL
)
SELECT hour, bannerId, count(*) AS views FROM records GROUP BY hour, bannerId
"""
