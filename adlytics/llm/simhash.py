"""Near-duplicate documents by SimHash, found by ball hashing that meets in the middle.

A document's fingerprint has the bits that most hashes of its word shingles
have. Two fingerprints that differ in few bits have a value halfway between
them. So each emits all values within half the radius; whoever meets at one
value is near, and no two fingerprints need be compared that don't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.components import connected_components
from adlytics.llm.tables import documents_at, join_hot, stored

SEED = 42
SLICE = 1 << 20
SPACE = re.compile(rb"\s")


def _word_slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded part of it at a time."""
    at = 0
    while at < len(text):
        # Up to the next white space, so that no word is cut.
        space = SPACE.search(text, at + SLICE)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, repeats included; 0 without words.

    A-Z are lower-cased; a text of fewer words is one shingle. A bit is 1 if
    more than half of the shingles' XXH64 values have it.
    """
    ones, total, rest = np.zeros(64, dtype=np.int64), 0, []
    for part in _word_slices(text.encode("utf-8", "surrogatepass").lower()):
        part = rest + part
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles), dtype=np.uint64)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        rest = part[max(0, len(part) - words + 1) :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(rest), SEED) if rest else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of each ``(doc_id, text)`` row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), words) for x in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values at most ``radius`` bits apart.

    Everyone emits the values within half the radius, rounded up. Those who
    meet at a value are linked to the smallest one that is within half the
    radius rounded down: these are near, and whoever is near meets like this.
    A value is met by no more fingerprints than lie in a ball around it, so
    no group is large, however many fingerprints there are.
    """
    far, close = (radius + 1) // 2, radius // 2
    flips = [(n, sum(1 << bit for bit in bits)) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [(n, mask - (1 << 64) if mask >> 63 else mask) for n, mask in flips]
    masks = F.array(*[F.struct(F.lit(n).alias("flips"), F.lit(mask).cast("bigint").alias("mask")) for n, mask in signed])
    ball = prints.select("fingerprint", F.inline(masks)).select("fingerprint", "flips", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    centre = F.min(F.when(F.col("flips") <= close, F.col("fingerprint"))).over(Window.partitionBy("value"))
    met = ball.select(centre.alias("a"), F.col("fingerprint").alias("b")).where("a != b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most ``radius`` bits.

    Null text counts as empty; texts without words have fingerprint 0 and are
    linked like any other. Ids must be unique and not null. Returns one row
    per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links.
    """
    prints = stored(fingerprints(documents_at(docs, id_col, text_col), words), "simhashes")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-simhashes")
    groups = connected_components(near_fingerprints(classes, radius)).withColumnRenamed("id", "fingerprint")
    joined = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    found = join_hot(prints, joined.join(least, "component").select("fingerprint", "n", "component_id"), "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """SimHash near duplicates of the ``documents`` table below ``root``."""
    return simhash_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
