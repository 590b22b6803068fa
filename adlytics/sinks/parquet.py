"""Parquet writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with the report, creating it if missing.

    Reports are aggregates, far smaller than their inputs. Spark's overwrite
    mode removes the folder's old files when the write job starts, so readers
    should not read a report while it is being rewritten.
    """
    df.write.mode("overwrite").parquet(path)


def write_day_folders(df: DataFrame, parent: str, label: str = "date", mode: str = "overwrite") -> None:
    """Write one folder per day label under ``parent``, each name ending in the label.

    The layout upstream log producers use; the label itself is kept only in
    the folder name. A rebalance on the label sends each day to few tasks, so
    folders get a few large files rather than one small file per task, while
    adaptive execution splits a day too large for one task.
    """
    (
        df.hint("rebalance", label)
        .write.mode(mode)
        .partitionBy(label)
        .parquet(parent)
    )


def write_event_store(df: DataFrame, root: str, mode: str = "append", replace_days: bool = False) -> None:
    """Write rows to a ``day``-partitioned store, as the streaming ingest lays it out.

    A store that a stream writes is refused: readers of such a store only see
    the files in the stream's own log, so these rows would be lost to them.
    With ``replace_days``, the days that ``df`` holds are replaced whole and all
    others kept.
    """
    log = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_spark_metadata")
    if log.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{root} is written by a stream; send these rows through the stream or use another store")
    writer = df.hint("rebalance", "day").write.mode("overwrite" if replace_days else mode)
    if replace_days:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(root)
