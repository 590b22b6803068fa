"""Exact deduplication by composable polynomial fingerprints.

A text without its white space is hashed as a polynomial modulo a prime. The
hash of two joined parts follows from the hashes of the parts and the length
of the second, so a long text is hashed in equal chunks at once and the chunk
hashes are combined. Texts with equal fingerprints and lengths are then
compared with one another as streams of small pieces, so a chance collision
never merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tables import documents_at, stored, with_ids
from adlytics.llm.words import SPACES

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 2_027_808_484)

# Values up to 256 times residues below 2**31, summed over 2**13 bytes, stay exact in a double.
CHUNK = 1 << 13
COMPARE_BYTES = 1 << 20
GROUP_BYTES = 8 << 20


def combine(left: int, right: int, right_length: int, base: int, prime: int = PRIME) -> int:
    """The fingerprint of two joined parts from those of the parts."""
    return (left * pow(base, right_length, prime) + right) % prime


class Fingerprint:
    """Fingerprints of byte strings under fixed bases and one prime below 2**31."""

    def __init__(self, prime: int = PRIME, bases: tuple[int, ...] = BASES) -> None:
        self.prime, self.bases = prime, bases
        powers = np.ones((CHUNK, len(bases)), dtype=np.float64)
        for k, base in enumerate(bases):
            value = 1
            for i in range(CHUNK - 1, -1, -1):
                powers[i, k] = value
                value = value * base % prime
        self.powers = powers

    def of(self, data: bytes) -> int:
        values = np.frombuffer(data, dtype=np.uint8)
        head = len(values) % CHUNK
        parts = [(values[:head].astype(np.float64) + 1) @ self.powers[CHUNK - head :]] if head else []
        for at in range(head, len(values), CHUNK * 64):
            block = values[at : at + CHUNK * 64].reshape(-1, CHUNK).astype(np.float64) + 1
            parts.extend(block @ self.powers)
        joined = 0
        for k, base in enumerate(self.bases):
            total = 0
            for part in parts:
                total = combine(total, int(part[k]) % self.prime, CHUNK, base, self.prime)
            joined = joined * self.prime + total
        return joined


def _pieces(text: str, size: int) -> Iterator[bytes]:
    """The text without white space, in pieces of exactly ``size`` bytes but for the last."""
    rest = b""
    for at in range(0, len(text), size):
        rest += text[at : at + size].encode("utf-8", "surrogatepass").translate(None, SPACES)
        while len(rest) >= size:
            yield rest[:size]
            rest = rest[size:]
    yield rest


def same_text(a: str, b: str, size: int = COMPARE_BYTES) -> bool:
    """Whether two texts are equal but for white space, compared piece by piece."""
    return all(x == y for x, y in zip(_pieces(a, size), _pieces(b, size), strict=False))


def fingerprints(docs: DataFrame, prime: int = PRIME, bases: tuple[int, ...] = BASES) -> DataFrame:
    """Per document of ``(doc_id, text)``: code points, length without white space, fingerprint and SHA-256 of that text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprint(prime, bases)
        for batch in batches:
            sizes, prints, digests = [], [], []
            for text in batch.column("raw"):
                data = text.as_py().translate(None, SPACES)
                sizes.append(len(data))
                prints.append(make.of(data))
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("points"), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "points", "size", "fingerprint", "text_sha256"],
            )

    raw = docs.select("doc_id", F.length("text").cast("bigint").alias("points"), F.col("text").cast("binary").alias("raw"))
    return raw.mapInArrow(run, "doc_id bigint, points bigint, size bigint, fingerprint bigint, text_sha256 string")


def _unequal(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Ids of documents whose text differs from the first one with the same fingerprint and length.

    A group's texts are dealt into parts of about ``GROUP_BYTES``, each with
    its own copy of the first text, so no task holds more than one part.
    """
    key = ["size", "fingerprint"]
    groups = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1 and size > 0")
    parts = F.ceil(F.col("n") * F.col("size") / F.lit(GROUP_BYTES)).cast("bigint")
    groups = groups.withColumn("parts", F.least(parts, F.col("n")))
    others = prints.join(groups, key).where("doc_id != first")
    others = others.select("doc_id", "first", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), F.lit(False).alias("is_first"))
    firsts = groups.select(F.col("first").alias("doc_id"), "first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_first"))
    wanted = stored(others.unionByName(firsts), "compared")
    rows = with_ids(docs, wanted.select("doc_id")).join(wanted, "doc_id")
    rows = rows.repartition("first", "part").sortWithinPartitions("first", "part", F.col("is_first").desc())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        against = None
        for batch in batches:
            bad = []
            for doc_id, is_first, text in zip(batch.column("doc_id"), batch.column("is_first"), batch.column("text"), strict=True):
                if is_first.as_py():
                    against = text.as_py()
                elif not same_text(against, text.as_py()):
                    bad.append(doc_id.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(bad, pa.int64())], ["doc_id"])

    return rows.select("doc_id", "is_first", "text").mapInArrow(compare, "doc_id bigint")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prime: int = PRIME, bases: tuple[int, ...] = BASES) -> DataFrame:
    """Group documents whose texts are equal but for white space, and choose the one that stays.

    Of equal texts, the one with the most code points in its original text
    stays, then the one with the smallest id. Null text counts as empty, and
    empty texts equal one another. Ids must be unique and not null. Returns
    one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.
    A smaller ``prime`` makes collisions likelier, never the result wrong.
    """
    docs = documents_at(docs, id_col, text_col)
    prints = stored(fingerprints(docs, prime, bases), "fingerprints")
    unequal = _unequal(docs, prints).select("doc_id", F.lit(True).alias("apart"))
    # Texts that only share a fingerprint with the first one are told apart by their own digest.
    own = F.when(F.col("apart"), F.col("text_sha256")).otherwise(F.lit("")).alias("own")
    keyed = stored(prints.join(unequal, "doc_id", "left").select(*prints.columns, own), "equal-texts")
    key = ["size", "fingerprint", "own"]
    longest = keyed.groupBy(*key).agg(F.max("points").alias("points"), F.count(F.lit(1)).alias("group_size"))
    first = keyed.groupBy(*key, "points").agg(F.min("doc_id").alias("keep_id"))
    groups = longest.join(first, [*key, "points"]).drop("points")
    return keyed.join(groups, key).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table below ``root``."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
