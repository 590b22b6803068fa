"""Document quality by regularised quadratic discriminant analysis.

Statistics of each whole text, transformed towards normal distributions, are
modelled by one normal density per class. Class covariances are shrunk towards
the pooled one and its diagonal, their Cholesky factors are computed once, and
a document's score comes from the difference of its Mahalanobis log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tables import documents_at, stored
from adlytics.llm.words import hash_runs, hash_words, text_buffer

FEATURES = (
    "bytes", "words", "word_length", "word_length_spread", "upper", "digits", "symbols", "stops", "other_marks",
    "beyond_ascii", "lines", "distinct_words", "commonest_word", "distinct_runs", "short_words", "byte_entropy",
)
POOLED_SHARE = 0.1
DIAGONAL_SHARE = 0.05
ACCEPT = 0.7

_SYMBOLS = list(b"#$%&*|<>{}[]\\^~=_+@")
_STOPS = list(b".,;:!?")
_OTHER = list(b"\"'()-/`")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null counts as empty."""
    raw, offsets = text_buffer(texts)
    words = hash_words(texts, lower=True)
    lengths = (words.ends - words.starts).astype(np.float64)
    out = np.zeros((len(texts), len(FEATURES)))
    share = lambda n, of: np.log((n + 0.5) / (of + 1.0))
    for i in range(len(texts)):
        size, hashes = int(offsets[i + 1] - offsets[i]), words.of(i)
        n = len(hashes)
        count = np.bincount(raw[offsets[i] : offsets[i + 1]], minlength=256)
        own = lengths[words.bounds[i] : words.bounds[i + 1]]
        _, times = np.unique(hashes, return_counts=True)
        pairs = hash_runs(hashes, 3)
        p = count[count > 0] / max(size, 1)
        out[i] = (
            np.log1p(size), np.log1p(n), np.log1p(own.mean() if n else 0), np.log1p(own.std() if n else 0),
            share(count[65:91].sum(), size), share(count[48:58].sum(), size), share(count[_SYMBOLS].sum(), size),
            share(count[_STOPS].sum(), size), share(count[_OTHER].sum(), size), share(count[128:].sum(), size), share(count[10], n),
            share(len(times), n), share(times.max(initial=0), n), share(len(np.unique(pairs)), len(pairs)), share((own <= 3).sum(), n),
            -(p * np.log(p)).sum(),
        )
    return out


@dataclass
class Discriminant:
    """Two normal densities, each with its mean, the inverse of its Cholesky factor and its log constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = []
        for mean, factor, constant in zip(self.means, self.factors, self.constants, strict=True):
            logs.append(constant - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(count: np.ndarray, total: np.ndarray, square: np.ndarray) -> Discriminant:
    """Fit from each class's number of rows, sum of rows and sum of their outer products.

    A class without rows takes the other's mean and covariance, so scores are
    then the same for all.
    """
    size = total.shape[1]
    seen = np.maximum(count, 1)[:, None]
    means = total / seen
    scatter = square - total[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / max(count.sum(), 1) + np.eye(size) * 1e-3
    factors, constants = [], []
    for k in (0, 1):
        if not count[k]:
            means[k] = means[1 - k]
        own = scatter[k] / max(count[k], 1) if count[k] > size else pooled
        mixed = (1 - POOLED_SHARE) * own + POOLED_SHARE * pooled
        mixed = (1 - DIAGONAL_SHARE) * mixed + DIAGONAL_SHARE * np.diag(np.diag(mixed)) + np.eye(size) * 1e-4
        factor = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log((count[k] + 1) / (count.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``values`` of ``text_statistics`` for each ``(doc_id, text)`` row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                values = pa.array(text_statistics(batch.column("text")).ravel())
                rows = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * len(FEATURES), values)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "values"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, values array<double>")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(-1, len(FEATURES))


def train_quality(found: DataFrame, labels: DataFrame, label_col: str = "quality") -> Discriminant:
    """Learn from the ``statistics`` rows that ``labels`` marks 0 or 1; other labels are left out.

    Tasks pass on sums and products of statistics, never rows.
    """
    marked = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    size = len(FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, label = _rows(batch), batch.column("label").to_numpy()
            for k in (0, 1):
                y = x[label == k]
                sums[k] += np.concatenate(([len(y)], y.sum(axis=0), (y.T @ y).ravel()))
        place = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "value"])

    rows = found.join(marked, "doc_id").select("values", "label").mapInArrow(run, "place int, value double")
    sums = np.zeros(2 * (1 + size + size * size))
    for place, value in rows.groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    sums = sums.reshape(2, -1)
    return fit_discriminant(sums[:, 0], sums[:, 1 : 1 + size], sums[:, 1 + size :].reshape(2, size, size))


def score_quality(found: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` of each ``statistics`` row; the score rises with quality from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(_rows(batch)))], ["doc_id", "score"])

    return found.select("doc_id", "values").mapInArrow(run, "doc_id bigint, score double")


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text, learnt from the labelled documents that are not held out.

    Null text counts as empty and gets a score as well. Returns ``doc_id,
    held_out, score`` and ``predicted``, which is 1 from a score of 0.7 on.
    """
    found = stored(statistics(documents_at(docs, id_col, text_col)), "statistics")
    scored = score_quality(found, train_quality(found.where(~is_held_out()), labels.where(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def document_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the ``documents`` table below ``root``, learnt from its ``labels`` table."""
    return document_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
