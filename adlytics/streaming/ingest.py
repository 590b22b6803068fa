"""Streaming ingestion of banner messages.

Two sinks, each with its own checkpoint so a restart resumes where it
stopped:

* the event store: decoded (bannerId, guid, day) rows appended to Parquet
  partitioned by ``day``; the file sink's commit log makes each micro-batch
  land exactly once;
* the sketch table: per micro-batch, one sketch per (day, bannerId) appended
  to a Parquet table (each batch in its own folder, rewritten whole on a
  retry) or to a JDBC table (at-least-once, which sketch union absorbs).

No watermark is used: a late record goes to its own event day and is never
dropped, and readers merge sketches over days at query time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics import schemas
from adlytics.operators.sketches import LG_CONFIG_K, hll_build
from adlytics.plans.messages import validation_reason
from adlytics.plans.reach import decoded_events
from adlytics.session import fresh_path
from adlytics.sinks.jdbc import append_jdbc
from adlytics.sources.parquet import read_sketch_table
from adlytics.sources.streams import file_messages, file_messages_at

DEFAULT_TRIGGER = "1 hour"


def trigger(writer, processing_time: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or DEFAULT_TRIGGER)


def start_event_ingest(
    messages: DataFrame,
    store_path: str,
    checkpoint_path: str,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    tz: str = "UTC",
    start_hour: int = 6,
    writer_tasks: int | None = None,
) -> StreamingQuery:
    """Append decoded messages to a ``day``-partitioned Parquet store.

    Every record gives one row, unreadable ones included (their fields are
    null; a null day is stored in its own partition). By default rows are not
    shuffled: each input partition writes the few days its records fall on,
    so a micro-batch writes about one file per input partition and day, and
    no single task ever receives a whole day. ``writer_tasks`` spreads the
    decoded rows round-robin over that many writers instead, bounding the
    files per day of a batch while decoding stays parallel. ``available_now``
    processes what is there and stops, for backfills.
    """
    rows = decoded_events(messages, tz, start_hour)
    if writer_tasks is not None:
        rows = rows.repartition(writer_tasks)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("path", store_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return trigger(writer, processing_time, available_now).start()


def sketch_batch_writer(table_path: str | None = None, jdbc: dict | None = None, lg_k: int = LG_CONFIG_K) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that sketches one micro-batch and appends it.

    With ``table_path``, each batch is written to a folder named by the
    streaming query's id and the batch's number, and replaced whole if it is
    retried. The table gets each batch exactly once, from any number of queries. With ``jdbc`` (url, table, user, password, driver), rows are
    appended to a database table.
    """
    if (table_path is None) == (jdbc is None):
        raise ValueError("give exactly one of table_path and jdbc")

    def write(batch: DataFrame, batch_id: int) -> None:
        sketches = hll_build(batch, ["day", "bannerId"], lg_k=lg_k).select("day", "bannerId", "guid_hll")
        if table_path is not None:
            query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "manual"
            sketches.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={query}-{batch_id}")
        else:
            append_jdbc(sketches, **jdbc)

    return write


def start_sketch_ingest(
    messages: DataFrame,
    checkpoint_path: str,
    table_path: str | None = None,
    jdbc: dict | None = None,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    tz: str = "UTC",
    start_hour: int = 6,
) -> StreamingQuery:
    """Append one sketch per (day, bannerId) of every micro-batch to the sketch table."""
    rows = decoded_events(messages, tz, start_hour)
    writer = (
        rows.writeStream.foreachBatch(sketch_batch_writer(table_path, jdbc))
        .option("checkpointLocation", checkpoint_path)
    )
    return trigger(writer, processing_time, available_now).start()


def start_quarantine(
    messages: DataFrame,
    quarantine_path: str,
    checkpoint_path: str,
    processing_time: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Append records whose time, banner or user field cannot be read to a Parquet quarantine.

    Each row keeps the record id (topic, partition, offset), its arrival time,
    the raw value and the reason. Replayed records may be appended again;
    ``read_quarantine`` reports each record id once.
    """
    bad = (
        messages.withColumn("reason", validation_reason())
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "value", "reason")
    )
    writer = (
        bad.writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return trigger(writer, processing_time, available_now).start()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantined records, one row per record id."""
    rows = spark.read.parquet(quarantine_path)
    return rows.dropDuplicates(["topic", "partition", "offset"]).select("topic", "partition", "offset", "reason")


def read_event_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The event store as a batch table (read at the root, honouring the sink's log)."""
    return spark.read.schema(schemas.BANNER_EVENTS).parquet(store_path)


def backfill_event_store(
    spark: SparkSession,
    messages_folder: str,
    store_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Run the event ingest over archived message files until caught up; return the store.

    The same streaming query as live ingestion, with an available-now trigger:
    rerunning it with the same checkpoint adds nothing.
    """
    source = file_messages(spark, messages_folder, max_files_per_trigger, file_glob)
    query = start_event_ingest(source, store_path, checkpoint_path, available_now=True)
    query.awaitTermination()
    return read_event_store(spark, store_path).select("day", "bannerId", "guid")


def backfill_sketch_table(
    spark: SparkSession,
    messages_folder: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Run the sketch ingest over archived message files until caught up; return the table."""
    source = file_messages(spark, messages_folder, max_files_per_trigger, file_glob)
    query = start_sketch_ingest(source, checkpoint_path, table_path=table_path, available_now=True)
    query.awaitTermination()
    return read_sketch_table(spark, table_path)


def backfill_event_store_at(spark: SparkSession, root: str) -> DataFrame:
    """Ingest ``<root>/messages.parquet`` (a file or a folder) into a new store under the shared work folder."""
    base = fresh_path(spark, "event-store")
    source = file_messages_at(spark, f"{root.rstrip('/')}/messages.parquet")
    query = start_event_ingest(source, f"{base}/store", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_event_store(spark, f"{base}/store").select("day", "bannerId", "guid")


def backfill_sketch_table_at(spark: SparkSession, root: str) -> DataFrame:
    """Sketch ``<root>/messages.parquet`` (a file or a folder) into a new sketch table under the shared work folder."""
    base = fresh_path(spark, "sketch-table")
    source = file_messages_at(spark, f"{root.rstrip('/')}/messages.parquet")
    query = start_sketch_ingest(source, f"{base}/checkpoint", table_path=f"{base}/table", available_now=True)
    query.awaitTermination()
    return read_sketch_table(spark, f"{base}/table")
