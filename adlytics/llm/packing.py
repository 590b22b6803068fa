"""Packing documents into training sequences by shortest-pack-first over a histogram of lengths.

Texts become token ids, cut into pieces no longer than a sequence. Only the
number of pieces of each length goes to the driver. There lengths are placed
longest first, each into the pack with the most room, which yields patterns of
lengths and how often to use them. Pieces then find their place in a pattern
by their rank among all pieces of the same length.

Documents in a given order are packed stretch by stretch instead, each with its
own histogram, so that the sequences follow that order.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.tables import stored
from adlytics.llm.words import SPACES

END_ID = 1
RANK_ROWS = 5000
CACHED_WORDS = 600_000
# Stretches whose sequences are numbered together.
STRETCH_GROUP = 10_000


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces of a length histogram into packs of ``size``.

    Returns ``(length, first_rank, count, first_pack, offset)`` rows: the
    pieces of this length with ranks from ``first_rank`` on go, one each, into
    the packs from ``first_pack`` on, at ``offset``. Equal packs are handled as
    one pattern with a count, so the work depends on the number of distinct
    lengths, not on the number of pieces.
    """
    placed, packs = [], 0
    open_packs: list[tuple[int, int, int]] = []  # (-room, first pack, count)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        after = []
        while left and open_packs and -open_packs[0][0] >= length:
            room, first, count = heapq.heappop(open_packs)
            used = min(left, count)
            placed.append((length, rank, used, first, size + room))
            if -room > length:
                after.append((room + length, first, used))
            if used < count:
                after.append((room, first + used, count - used))
            rank, left = rank + used, left - used
            if not left or not open_packs or -open_packs[0][0] < length:
                for pack in after:
                    heapq.heappush(open_packs, pack)
                after = []
        for pack in after:
            heapq.heappush(open_packs, pack)
        if left:
            placed.append((length, rank, left, packs, 0))
            if length < size:
                heapq.heappush(open_packs, (length - size, packs, left))
            packs += left
    return placed


_TO_SPACE = bytes(32 if b in SPACES else b for b in range(256))
_CLOSING_MARKS = re.compile(rb"(?<=[a-z])([!-/:-@\[-`{-~]+)(?= )")


def _units(text: bytes) -> list[bytes]:
    """Words in lower case, with the marks that close them apart: the tokenizer encodes these on their own.

    Texts that may hold the tokenizer's special tokens are only split at white space.
    """
    text = text.translate(_TO_SPACE)
    if b"<|" in text:
        return text.split(b" ")
    return _CLOSING_MARKS.sub(rb" \1", text.lower()).split(b" ")


def _encoded(tokenizer: Any, units: list[bytes]) -> list[bytes]:
    """The ids of each unit, from encoding them all as one text and cutting it where they begin."""
    texts = [x.decode("utf-8", "replace") for x in units]
    found = tokenizer.encode(" ".join(texts), add_special_tokens=False)
    begins = np.cumsum([0] + [len(x) + 1 for x in texts])
    cuts = 4 * np.searchsorted(np.fromiter((a for a, _ in found.offsets), dtype=np.int64, count=len(found.ids)), begins)
    ids = np.array(found.ids, dtype="<u4").tobytes()
    return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, id_col: str = "doc_id", text_col: str = "text", stretch_col: str | None = None) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``size``.

    The tokenizer must lower-case texts and treat letters, marks and words between
    white space independently, so each distinct one is encoded once per task.
    Null text counts as empty: one piece with just the end id. Returns ``doc_id, start, length, doc_tokens``
    and ``ids``, little-endian unsigned 32-bit integers, and the whole number in ``stretch_col``, if given, as ``stretch``.
    """
    along = [] if stretch_col is None else ["stretch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer = Tokenizer.from_str(file.read())
        known: dict[bytes, bytes] = {}
        end = np.array([END_ID], dtype="<u4").tobytes()
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [_units(x.as_py()) for x in batch.column("raw")]
                new = [x for x in set().union(*texts) if x not in known]
                if len(known) + len(new) > CACHED_WORDS:
                    known.clear()
                    new = list(set().union(*texts))
                for k in range(0, len(new), 200):
                    known.update(zip(new[k : k + 200], _encoded(tokenizer, new[k : k + 200]), strict=True))
                ids, starts, lengths, totals, data, rows = [], [], [], [], [], []
                for row, (doc_id, words) in enumerate(zip(batch.column("doc_id").to_pylist(), texts, strict=True)):
                    tokens = b"".join([*map(known.__getitem__, words), end])
                    for start in range(0, len(tokens), 4 * size):
                        piece = tokens[start : start + 4 * size]
                        ids.append(doc_id)
                        starts.append(start // 4)
                        lengths.append(len(piece) // 4)
                        totals.append(len(tokens) // 4)
                        data.append(piece)
                        rows.append(row)
                columns = [pa.array(x, pa.int64()) for x in (ids, starts, lengths, totals)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data, pa.binary()), *(batch.column(x).take(pa.array(rows, pa.int64())) for x in along)], ["doc_id", "start", "length", "doc_tokens", "ids", *along])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("raw")
    raw = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text, *(F.col(stretch_col).cast("bigint").alias(x) for x in along))
    return raw.mapInArrow(run, ", ".join(["doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary", *(f"{x} bigint" for x in along)]))


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``doc_id, start, length``.

    No sequence is longer than ``size``. Pieces are ranked within their length
    in two steps, over parts of a few thousand, so that a very common length
    is no burden on one task. Other columns are kept.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length").count()
    histogram = {r["length"]: r["count"] for r in counts.toLocalIterator()}
    if not histogram:
        return pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    parts = max(1, sum(histogram.values()) // RANK_ROWS)
    ranked = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranked.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = earlier.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    ranked = ranked.withColumn("own", own).join(earlier, ["length", "part"]).withColumn("rank", F.col("before") + F.col("own") - 1)
    # A few rows for each distinct length, of which there are ``size`` at most.
    rows = [(length, rank, rank + count, pack - rank, offset) for length, rank, count, pack, offset in shortest_pack_first(histogram, size)]
    places = spark.createDataFrame(rows, "length bigint, low bigint, high bigint, shift bigint, offset bigint")
    inside = (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    kept = [ranked[c] for c in pieces.columns]
    return ranked.join(F.broadcast(places), inside).select(*kept, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def packed_in_order(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces so that sequences follow the column ``stretch``.

    ``pieces`` has the columns of ``token_pieces``. Each stretch is packed by
    itself in one task, so it should hold a few hundred sequences: enough to fill
    them well. Within a stretch the sequences come in random order, not by length.
    """

    def place(table: pa.Table) -> pa.Table:
        length = table.column("length").to_numpy()
        by_length = np.lexsort((table.column("start").to_numpy(), table.column("doc_id").to_numpy(), length))
        lengths, first, counts = np.unique(length[by_length], return_index=True, return_counts=True)
        begins = dict(zip(lengths.tolist(), first.tolist(), strict=True))
        pack, offset = np.zeros(len(table), dtype=np.int64), np.zeros(len(table), dtype=np.int64)
        for n, rank, count, first_pack, at in shortest_pack_first(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), size):
            rows = by_length[begins[n] + rank : begins[n] + rank + count]
            pack[rows], offset[rows] = first_pack + np.arange(count), at
        order = np.random.default_rng(0).permutation(pack.max() + 1)
        return table.append_column("pack", pa.array(order[pack])).append_column("offset", pa.array(offset))

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, stretch bigint, pack bigint, offset bigint"
    placed = stored(pieces.select("doc_id", "start", "length", "doc_tokens", "ids", "stretch").groupBy("stretch").applyInArrow(place, schema), "packs")
    # Sequences are counted within groups of stretches, then over the groups, so no task sees all stretches.
    packs = placed.groupBy("stretch").agg((F.max("pack") + 1).alias("packs")).withColumn("group", F.floor(F.col("stretch") / STRETCH_GROUP))
    before = lambda window: F.coalesce(F.sum("packs").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = packs.groupBy("group").agg(F.sum("packs").alias("packs")).select("group", before(Window.partitionBy().orderBy("group")).alias("earlier"))
    first = packs.select("group", "stretch", before(Window.partitionBy("group").orderBy("stretch")).alias("first")).join(groups, "group")
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", (F.col("earlier") + F.col("first") + F.col("pack")).alias("sequence_id"), "offset"]
    return placed.join(first, "stretch").select(*columns)


def packed_documents_at(spark: SparkSession, root: str, tokenizer_dir: str | None = None, size: int = 2048) -> DataFrame:
    """Where each piece of the ``documents`` table below ``root`` lies in sequences of ``size`` tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{root}/documents.parquet"), path, size)
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"]
    return packed(stored(pieces.select(*columns), "pieces"), size)
