"""Removal of word passages that an earlier document already holds.

Every run of 13 words is counted twice. First each batch of documents adds up
a count-min sketch, and the merged sketches give every run a count that is
never too low. Only runs that they estimate to occur repeatedly are then
grouped exactly, so few rows are shuffled and no repeat is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.tables import chunk_count, documents_at, in_chunks
from adlytics.llm.words import Words, hash_runs, hash_words, text_buffer

DEPTH = 2
# The merged sketch goes to every task: one bit a cell, so 64 MB at most in two rows.
MOST_CELLS = 1 << 28
BLOCK_CELLS = 1 << 20
CHUNK_BYTES = 4 << 20


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and text number of every run of ``length`` words within one text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    hashes = hash_runs(words.hashes, length)
    starts = np.flatnonzero(np.arange(len(hashes)) + length <= words.bounds[1:][text[: len(hashes)]])
    return starts, hashes[starts], text[starts]


def _cells(hashes: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each hash in each row of the sketch."""
    return [((hashes >> np.uint64(32 * row)) & np.uint64(cells - 1)).astype(np.uint32) for row in range(DEPTH)]


def _gaps(positions: np.ndarray) -> bytes:
    """Sorted distinct positions as one byte for each gap; 255 means 255 further and no position yet."""
    gaps = np.diff(positions, prepend=0)
    far = gaps // 255
    out = np.full(len(gaps) + int(far.sum()), 255, dtype=np.uint8)
    out[np.cumsum(far + 1) - 1] = gaps % 255
    return out.tobytes()


def _marked(data: bytes, size: int) -> np.ndarray:
    """The positions of ``_gaps`` as packed bits."""
    gaps = np.frombuffer(data, dtype=np.uint8)
    flags = np.zeros(size, dtype=bool)
    flags[np.cumsum(gaps, dtype=np.int64)[gaps < 255]] = True
    return np.packbits(flags)


def _merged_sketch(docs: DataFrame, length: int, cells: int) -> np.ndarray:
    """Per row of the sketch one bit a cell: whether two or more runs were counted there.

    Counts stop at two, which is all that the estimate has to tell apart.
    """
    size = min(cells, BLOCK_CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Cells are gathered from small slices, as hashes and places of words take far more memory.
            slices = [_cells(_runs(hash_words(batch.column("text").slice(at, 1000), lower=False), length)[1], cells) for at in range(0, len(batch), 1000)]
            blocks, once, twice = [], [], []
            for row in range(DEPTH):
                cell = np.sort(np.concatenate([x[row] for x in slices])) if slices else np.zeros(0, dtype=np.uint32)
                bounds = np.searchsorted(cell, np.arange(0, cells + 1, size))
                for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if lo < hi:
                        part = cell[lo:hi].astype(np.int64) - k * size
                        again = part[1:][part[1:] == part[:-1]]
                        blocks.append(row * (cells // size) + k)
                        once.append(_gaps(np.unique(part)))
                        twice.append(_gaps(np.unique(again)))
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())], ["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = once = twice = None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([pa.compress(twice.tobytes(), codec="zstd", asbytes=True)], pa.binary())], ["block", "twice"])

        for batch in batches:
            for k, a, b in zip(*(batch.column(x).to_pylist() for x in ("block", "once", "twice")), strict=True):
                if k != block:
                    if block is not None:
                        yield done()
                    block, once, twice = k, np.zeros(size // 8, dtype=np.uint8), np.zeros(size // 8, dtype=np.uint8)
                new = _marked(a, size)
                twice |= _marked(b, size) | (once & new)
                once |= new
        if block is not None:
            yield done()

    parts = docs.select("text").mapInArrow(count, "block int, once binary, twice binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, twice binary")
    out = np.zeros((DEPTH * cells // size, size // 8), dtype=np.uint8)
    for block, twice in merged.toLocalIterator():
        out[block] = np.frombuffer(pa.decompress(bytes(twice), size // 8, codec="zstd", asbytes=True), dtype=np.uint8)
    return out.reshape(DEPTH, cells // 8)


def _maybe_repeated(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether the sketch estimates two or more for each hash."""
    found = np.ones(len(hashes), dtype=bool)
    for row, cell in zip(sketch, _cells(hashes, sketch.shape[1] * 8), strict=True):
        found &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return found


def _first_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes and the smallest owner of each."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return hashes[first], owners[first]


def _kept_texts(texts: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.Array:
    """The words of each text that are not gone, joined by single spaces."""
    raw, offsets = text_buffer(texts)
    raw = raw.copy()
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    kept = np.flatnonzero(~gone)
    starts, ends, text = words.starts[kept], words.ends[kept].copy(), text[kept]
    more = np.zeros(len(kept), dtype=bool)
    more[:-1] = text[1:] == text[:-1]
    raw[ends[more]] = 32
    ends[more] += 1
    edge = np.zeros(len(raw) + 1, dtype=np.int8)
    edge[starts] += 1
    np.subtract.at(edge, ends, 1)
    keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
    sizes = np.concatenate(([0], np.cumsum(keep)))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(sizes.tobytes()), pa.py_buffer(raw[keep].tobytes()))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 13) -> DataFrame:
    """Drop each word that lies in a run of ``words`` words which also starts in a document with a smaller id.

    Runs are judged on the texts as they come, not on what is left of them.
    Null text counts as empty; texts shorter than a run are kept whole. Ids
    must be unique and not null. Returns per document ``doc_id, n_words,
    n_removed`` and ``text``, the words that stay joined by single spaces.
    """
    docs = documents_at(docs, id_col, text_col)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = min(MOST_CELLS, 1 << max(16, math.ceil(math.log2(size / 3 + 1))))
    sketch = docs.sparkSession.sparkContext.broadcast(_merged_sketch(docs, words, cells))
    chunks = in_chunks(docs, chunk_count(docs, CHUNK_BYTES))

    def candidates(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes, text = _runs(hash_words(table.column("text"), lower=False), words)
        maybe = _maybe_repeated(hashes, sketch.value)
        found, first = _first_owner(hashes[maybe], table.column("doc_id").to_numpy()[text[maybe]])
        return pa.table({"chunk": np.full(len(found), key[0].as_py(), dtype=np.int64), "run": found.view(np.int64), "first": first})

    def clean(table: pa.Table, earlier: pa.Table) -> pa.Table:
        found = hash_words(table.column("text"), lower=False)
        starts, hashes, text = _runs(found, words)
        ids = table.column("doc_id").to_numpy()
        maybe = _maybe_repeated(hashes, sketch.value)
        starts, hashes, owner = starts[maybe], hashes[maybe], ids[text[maybe]]
        known, first = _first_owner(
            np.concatenate((hashes, earlier.column("run").to_numpy().view(np.uint64))), np.concatenate((owner, earlier.column("first").to_numpy()))
        )
        starts = starts[first[np.searchsorted(known, hashes)] < owner] if len(hashes) else starts
        edge = np.zeros(len(found.hashes) + 1, dtype=np.int64)
        edge[starts] += 1
        edge[starts + words] -= 1
        gone = np.cumsum(edge[:-1]) > 0
        removed = np.concatenate(([0], np.cumsum(gone)))[found.bounds]
        return pa.table({"doc_id": ids, "n_words": np.diff(found.bounds), "n_removed": np.diff(removed), "text": _kept_texts(table.column("text"), found, gone)})

    runs = chunks.groupBy("chunk").applyInArrow(candidates, "chunk bigint, run bigint, first bigint")
    # A run has one row for each chunk at most, however many documents hold it.
    least = F.min("first").over(Window.partitionBy("run"))
    earlier = runs.withColumn("least", least).where("least < first").select("chunk", "run", F.col("least").alias("first"))
    return chunks.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(clean, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def without_repeats_at(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the ``documents`` table below ``root``: words, removed words and a digest of the text that stays."""
    cleaned = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
