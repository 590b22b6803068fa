"""Parquet readers.

Every reader declares its schema: types stay fixed when files disagree, and
Spark reads only the columns and row groups a plan needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics import schemas
from adlytics.functions.text import decode_text
from adlytics.operators.filters import filter_day_range
from adlytics.operators.order import order_columns


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Dataset ``name`` stored as ``<root>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


DATASETS = ("impressions", "pageviews", "messages", "banner_events")


def register_tables(spark: SparkSession, root: str, names: tuple[str, ...] = DATASETS, prefix: str = "") -> list[str]:
    """Expose the datasets under ``root`` as temporary views for ``spark.sql``.

    Each view reads ``<root>/<name>.parquet`` with its declared schema, so
    SQL over it gets the same pushdown and pruning as the DataFrame reports.
    Returns the view names.
    """
    views = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, root, name).createOrReplaceTempView(view)
        views.append(view)
    return views


def scan_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = schemas.PAGEVIEWS) -> DataFrame:
    """Every row of the Parquet files named by ``paths`` (paths or globs) as one table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)




def scan_dated_folders(
    spark: SparkSession,
    parent: str,
    schema: T.StructType = schemas.IMPRESSIONS_IN_DAY_FOLDER,
    label: str = "date",
    folder_glob: str = "*",
) -> DataFrame:
    """All day folders under ``parent`` as one table, the day label taken from the folder name.

    One glob scan replaces a per-day union: files are listed in parallel and
    columns are matched by name, so folders may order their columns
    differently. ``label`` holds the last ten characters of each file's
    folder. ``folder_glob`` narrows the folders read (for example ``*2019_01_*``);
    bookkeeping files such as ``_SUCCESS`` are skipped.
    A parent without folders gives an empty table with the declared columns.
    """
    out_schema = T.StructType(list(schema.fields) + [T.StructField(label, T.StringType())])
    path = f"{parent.rstrip('/')}/{folder_glob}"
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], out_schema)
        raise
    return df.withColumn(label, folder_label(F.col("_metadata.file_path")))


def folder_label(file_path: Column, length: int = 10) -> Column:
    """The last ``length`` characters of the folder holding a file (plain string functions, no regex)."""
    folder = F.substring_index(F.substring_index(file_path, "/", -2), "/", 1)
    return F.right(folder, F.lit(length))


def scan_day_range(
    spark: SparkSession,
    root: str,
    start: str | dt.date,
    end: str | dt.date,
    schema: T.StructType = schemas.BANNER_EVENTS,
) -> DataFrame:
    """Rows of a ``day``-partitioned store with ``start <= day < end``.

    The root is read (never day folders directly), so a streaming sink's
    commit log is honoured, and the typed day bounds prune partitions: only
    folders in range are listed and read.
    """
    df = spark.read.schema(schema).parquet(root)
    return filter_day_range(df, start, end)


def read_report(spark: SparkSession, path: str, measure: str, keys: list[str], text_columns: tuple[str, ...] = ("domain",)) -> DataFrame:
    """A saved report, byte columns shown as text, in the report's order.

    Files keep no order, so the rows are sorted again on the stored values
    (bytes, not decoded text, so two byte strings that decode alike stay apart).
    """
    df = spark.read.parquet(path)
    ordered = df.orderBy(*order_columns(measure, keys))
    return ordered.select([decode_text(c).alias(c) if c in text_columns else F.col(c) for c in df.columns])


def read_sketch_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The Parquet sketch table as (day, bannerId, guid_hll) rows, from compacted files and later batches alike."""
    return spark.read.option("recursiveFileLookup", "true").parquet(table_path).select("day", "bannerId", "guid_hll")
