"""Helpers shared by the operators: stored intermediate tables and even chunks of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then depend on files that every executor sees, not on the
    local disks of executors that may be lost. The files stay until the owner
    of ``spark.checkpoint.dir`` clears it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_at(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just ``doc_id`` and ``text``, null text as empty, so that other columns can't clash."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def chunk_count(docs: DataFrame, chunk_bytes: int) -> int:
    """How many chunks of ``chunk_bytes`` the texts fill."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(size / chunk_bytes))


def in_chunks(docs: DataFrame, count: int) -> DataFrame:
    """Deal ``(doc_id, text)`` rows into ``count`` chunks of about equal size, as column ``chunk``.

    The chunk comes from a hash of the id, so a long run of similar documents
    spreads out, and with a ``chunk_count`` every chunk fits in one task at any corpus size.
    """
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("chunk")
    return docs.select(chunk, "doc_id", "text").repartition(count, "chunk")


# A filter of one bit a cell, so 16 MB at most.
FILTER_CELLS = 1 << 27


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``(doc_id, text)`` rows whose id may be among ``ids`` (one column ``doc_id``), before a join with them.

    A bitmap of hashed ids, of bounded size, goes to every task and drops most
    other rows, so that a join does not shuffle the texts of the whole corpus.
    Some other rows pass; no row of ``ids`` is lost.
    """
    cells = min(FILTER_CELLS, 1 << max(16, (16 * ids.count()).bit_length()))
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(cells))
    words = ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits")).toArrow()
    bitmap = np.zeros(cells // 64, dtype=np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("cell").to_numpy()
            found = (sent.value[at >> 6] >> (at & 63)) & 1 == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(found))

    return docs.select("doc_id", "text", cell.alias("cell")).mapInArrow(run, "doc_id bigint, text string")


# At most so many keys can each hold more than one in so many rows.
HOT_KEYS = 1000


def join_hot(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``classes``, which has each ``key`` once and in ``n`` how many rows have it.

    Keys that more than one in ``HOT_KEYS`` rows have are at most ``HOT_KEYS``
    in number. They are sent to all tasks, so that their rows stay spread out.
    """
    total = classes.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * HOT_KEYS > total
    sent = F.broadcast(classes.where(hot))
    others = rows.join(sent.select(key), key, "left_anti").join(classes.where(~hot), key)
    return rows.join(sent, key).unionByName(others).drop("n")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``column`` as tables of whole groups, with the groups' bounds."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        key = table.column(column).to_numpy()
        bounds = np.flatnonzero(key[1:] != key[:-1]) + 1
        if len(bounds):
            yield table.slice(0, bounds[-1]).combine_chunks(), np.concatenate(([0], bounds))
            rest = table.slice(bounds[-1])
        else:
            rest = table
    if rest is not None:
        yield rest.combine_chunks(), np.array([0, len(rest)])
