"""Message streams: a Kafka topic, or Parquet files of records for replays and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics import schemas


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    fail_on_data_loss: bool = True,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the records of one Kafka topic.

    A query stops if records expired before it read them, unless
    ``fail_on_data_loss`` is false. Without ``starting_offsets`` a new query
    starts at the latest offset. Needs the Spark Kafka connector on
    the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if starting_offsets is not None:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def file_messages(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """A stream of message records stored as Parquet files in ``folder``.

    The schema is declared, as a file stream requires; new files are picked
    up as they land, however old they are: archived files keep their dates.
    ``file_glob`` keeps only files whose names match it.
    """
    reader = spark.readStream.schema(schemas.MESSAGES).option("maxFileAge", "36500d")
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def file_messages_at(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the message records at ``path``: a folder of Parquet files, or one file.

    A file stream reads folders, so a single file is streamed from its folder
    with a name filter. The batch reader's file listing tells the two apart.
    """
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    files = spark.read.schema(schemas.MESSAGES).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return file_messages(spark, path.rsplit("/", 1)[0] or "/", max_files_per_trigger, file_glob=name)
    return file_messages(spark, path, max_files_per_trigger)
