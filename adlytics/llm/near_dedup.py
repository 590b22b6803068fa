"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is reduced to 128 minima. Bands of four
minima put similar documents into common buckets. There only the low four bits
of each minimum, packed into 64 bytes, are compared: the share of equal ones,
corrected for chance, estimates the similarity and joins documents into
neighbourhoods with a wide margin below the threshold. Within a neighbourhood
the full shingle sets decide, so the estimate never makes or breaks a link.

A bucket or neighbourhood of any size is dealt into parts. At first all parts
meet only the first one, which joins most copies at a cost that grows with their
number, not with its square. Then only what is still apart from the largest set
of joined rows meets all others, so no link is lost. Tasks pass on a spanning
set of links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.components import connected_components
from adlytics.llm.tables import documents_at, stored, whole_groups, with_ids
from adlytics.llm.words import hash_words, mix, shingle_set

HASHES = 128
ROWS = 4
BITS = 4
# At a similarity of 0.85, 32 bands of 4 miss a pair once in 10**10, and the estimate errs by 0.033.
MARGIN = 0.2
BLOCK = 256

_rng = np.random.default_rng(20240501)
_FLIP = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_TIMES = (_rng.integers(0, 1 << 32, HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_BAND_TIMES = _rng.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_LOW = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    small = shingles.astype(np.uint32)
    for at in range(0, len(small), 2048):
        np.minimum(least, ((small[at : at + 2048, None] ^ _FLIP) * _TIMES).min(axis=0), out=least)
    return least


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The low four bits of each minimum, sixteen to a 64-bit word."""
    low = (least & np.uint32(15)).astype(np.uint8)
    return (low[..., 0::2] | (low[..., 1::2] << 4)).view(np.uint64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket key for each band of minima."""
    bands = least.reshape(-1, ROWS).astype(np.uint64)
    return mix((bands * _BAND_TIMES).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from packed low bits, corrected for values that are equal by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    unequal = np.bitwise_count(differ & _LOW).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def spanning_links(near: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the first one of its component under the symmetric matrix ``near``."""
    left = np.ones(len(ids), dtype=bool)
    a, b = [], []
    for i in range(len(ids)):
        if not left[i]:
            continue
        reached = np.zeros(len(ids), dtype=bool)
        reached[i] = True
        new = reached
        while new.any():
            new = near[new].any(axis=0) & ~reached
            reached = reached | new
        left &= ~reached
        reached[i] = False
        b.append(ids[reached])
        a.append(np.full(len(b[-1]), ids[i]))
    return np.concatenate(a), np.concatenate(b)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Copy rows so that the ``first`` parts of each group meet one another and all other parts in a ``block``.

    ``own`` is the row's part, from 0 to less than ``parts``. A block holds two parts.
    """
    all_others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).when(F.col("own") >= F.col("first"), F.sequence(F.lit(0), F.col("first") - 1)).otherwise(all_others)
    rows = rows.withColumn("other", F.explode(others))
    block = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    return rows.select(block, *(c for c in rows.columns if c not in ("group", "parts", "first", "own", "other")))


def _still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Groups of which not all parts have met and not all rows are joined, dealt anew.

    Rows outside the group's largest component in ``found`` make up the first parts.
    """
    rows = members.join(found, "id", "left").select("group", "id", F.coalesce("component", "id").alias("component"))
    counts = rows.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "component")).alias("largest")
    groups = counts.groupBy("group").agg(largest, F.sum("n").alias("n")).select("group", "largest.component", F.col("largest.n").alias("joined"), "n").where("n > joined")
    groups = groups.select("group", F.col("component").alias("main"), F.ceil((F.col("n") - F.col("joined")) / BLOCK).cast("int").alias("first"), F.ceil(F.col("joined") / BLOCK).cast("int").alias("rest"))
    place = F.xxhash64("id")
    own = F.when(F.col("component") != F.col("main"), F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, "rest")).cast("int")
    return rows.join(groups, "group").select("group", "id", (F.col("first") + F.col("rest")).alias("parts"), "first", own.alias("own"))


def _joined(members: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of ``(group, id)`` rows that are linked within their groups, as ``(id, component)``.

    ``links`` compares the rows that meet after ``_in_blocks``, and gives ``a, b``.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(sizes, "group").select("group", "id", parts.alias("parts"), F.lit(1).alias("first"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("own"))
    dealt = stored(dealt, "parts")
    found = stored(connected_components(links(dealt)), "joined")
    apart = stored(_still_apart(dealt.where("parts > 2").select("group", "id"), found), "apart")
    if apart.isEmpty():
        return found
    return connected_components(links(apart).unionByName(found.select(F.col("component").alias("a"), F.col("id").alias("b"))))


def _links(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    empty = np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([*x, empty]), pa.int64()) for x in (a, b)], ["a", "b"])


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the number of shingles, a 128-bit fingerprint of their set, packed low bits and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = hash_words(batch.column("text"), lower=True)
                sets = [shingle_set(found.of(i), words) for i in range(len(batch))]
                least = np.array([minima(s) for s in sets])
                rows = [pa.array([f(s) for s in sets], pa.int64()) for f in (len, lambda s: int(mix(s).sum().view(np.int64)), lambda s: int(np.bitwise_xor.reduce(s, initial=np.uint64(0)).view(np.int64)))]
                low = pa.array([packed_low_bits(x).tobytes() for x in least], pa.binary())
                bands = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * (HASHES // ROWS), np.concatenate([band_keys(x) for x in least]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows, low, bands], ["doc_id", "n_shingles", "set_sum", "set_xor", "low_bits", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, low_bits binary, bands array<bigint>")


def _look_similar(dealt: DataFrame, distinct: DataFrame, least_estimate: float) -> DataFrame:
    """Links between sets that meet and look similar by their low bits."""
    rows = _in_blocks(dealt.join(distinct.select("id", "low_bits"), "id"))
    rows = rows.repartition("block").sortWithinPartitions("block", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "block"):
            ids = table.column("id").to_numpy()
            bits = np.frombuffer(b"".join(table.column("low_bits").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            pairs = pairs[estimated_similarity(bits[pairs], bits[pairs + 1]) >= least_estimate]
            a, b = [ids[pairs]], [ids[pairs + 1]]
            for lo, hi in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2], strict=True):
                x = bits[lo:hi]
                near = np.array([estimated_similarity(x, one) for one in x]) >= least_estimate
                links = spanning_links(near, ids[lo:hi])
                a.append(links[0])
                b.append(links[1])
            yield _links(a, b)

    return rows.mapInArrow(run, "a bigint, b bigint")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    if len(sets) < 8:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in sets] for x in sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    order = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], order[column[keep]]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        lo, hi = np.searchsorted(column, (at, at + 8192))
        part = np.zeros((len(sets), 8192), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        total += part @ part.T
    shared = total.astype(np.int64)
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _are_similar(dealt: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents that meet and whose full shingle sets are similar enough."""
    texts = with_ids(docs, dealt.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
    rows = _in_blocks(dealt.join(texts, "id"))
    rows = rows.repartition("block").sortWithinPartitions("block", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups((whole.slice(at, 1000) for whole in batches for at in range(0, len(whole), 1000)), "block"):
            ids = table.column("id").to_numpy()
            found = hash_words(table.column("text"), lower=True)
            a, b = [], []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [shingle_set(found.of(i), words) for i in range(lo, hi)]
                shared = _shared_counts(sets)
                sizes = np.array([len(s) for s in sets])
                links = spanning_links(100 * shared >= percent * (sizes[:, None] + sizes - shared), ids[lo:hi])
                a.append(links[0])
                b.append(links[1])
            yield _links(a, b)

    return rows.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    A-Z are lower-cased; a document's set holds its distinct runs of ``words``
    words, or its whole word sequence if that is shorter. Two documents are
    linked if they share at least ``percent`` percent (80 or more) of the
    shingles that either has. Documents without words, null text included,
    have an empty set and no links. Ids must be unique and not null. Returns
    one row per document: ``doc_id, n_shingles, component_id`` (the smallest
    id reachable over links) and ``kept`` (true for that document itself).
    """
    docs = documents_at(docs, id_col, text_col)
    signed = stored(_signatures(docs, words), "signatures")
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    distinct = stored(signed.withColumnRenamed("doc_id", "id").join(classes.select("id"), "id"), "distinct-sets")
    buckets = stored(distinct.select("id", F.explode("bands").alias("group")), "buckets")
    near = _joined(buckets, lambda dealt: _look_similar(dealt, distinct, percent / 100 - MARGIN))
    groups = _joined(near.withColumnRenamed("component", "group"), lambda dealt: _are_similar(dealt, docs, words, percent))
    classes = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    found = signed.select("doc_id", *same).join(classes, same, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of the ``documents`` table below ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
