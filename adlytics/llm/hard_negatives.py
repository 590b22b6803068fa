"""Hard negatives for training embeddings, scored with Kronecker-packed products.

A hard negative has another label than the anchor, but scores nearly as high
as the anchor's true matches. Every anchor is scored against every row, in
blocks. Several candidates are scored by one multiplication: their components
are shifted to be non-negative and placed side by side, in fields of one wide
number that are broad enough for a whole inner product. The sum of anchor
components times wide numbers then holds one exact score in each field.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.tables import stored
from adlytics.llm.top_k_search import scaled_vectors, vector_bounds

# A double holds whole numbers of so many bits exactly, and multiplies matrices fast.
DOUBLE_BITS = 53
# Fields of a number of any size, for components so large that a double has no room for one score.
WIDE_FIELDS = 64

BLOCK_BYTES = 16 << 20
SLICE = 128


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all integer ``anchors`` with all integer ``rows``."""
    bias_a, bias_r = int(np.abs(anchors).max(initial=0)), int(np.abs(rows).max(initial=0))
    width = max(1, (4 * bias_a * bias_r * rows.shape[1]).bit_length())
    kind, fields = (np.float64, DOUBLE_BITS // width) if width <= DOUBLE_BITS else (object, WIDE_FIELDS)
    groups = -(-len(rows) // fields)
    wide = np.zeros((groups, rows.shape[1]), dtype=kind)
    for k in range(fields):
        part = rows[k * groups : (k + 1) * groups]
        wide[: len(part)] += (part.astype(kind) + bias_r) * (1 << (width * k))
    product = (anchors.astype(kind) + bias_a) @ wide.T
    product = product.astype(np.int64) if kind is np.float64 else product
    scores = [(product >> (width * k)) & ((1 << width) - 1) for k in range(fields)]
    scores = np.concatenate(scores, axis=1)[:, : len(rows)].astype(np.int64 if width < 64 else object)
    # What the shifts have added to each score.
    exact = scores - bias_r * (anchors.astype(scores.dtype) + bias_a).sum(axis=1)[:, None] - bias_a * rows.astype(scores.dtype).sum(axis=1)
    return exact.astype(np.int64)


def _best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores where ``among`` holds, the first of equal ones first."""
    places = np.flatnonzero(among)
    found = scores[places]
    if len(found) > k:
        high = found >= np.partition(found, len(found) - k)[len(found) - k]
        places, found = places[high], found[high]
    return places[np.argsort(-found, kind="stable")][:k]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _rows_scored(anchors: pa.Table, table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor: its place, the block's ids in order, its scores, and which rows have its label."""
    if not len(anchors) or not len(table):
        return
    table = table.sort_by("id")
    ids, labels, vectors = table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector"))
    own, all_anchors = anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
    for at in range(0, len(anchors), SLICE):
        for i, scores in enumerate(packed_scores(all_anchors[at : at + SLICE], vectors), at):
            yield i, ids, scores, labels == own[i]


def _table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values(), strict=True)], names=list(schema))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its best matches.

    ``is_anchor`` is a condition on column ``id``. Components x become
    ``floor(scale * x)``, and a row's score is its integer inner product with
    the anchor. An anchor's positives are its ``positives`` best other rows of
    the same label. Negatives of a positive are rows of other labels that
    score between ``low`` and ``high`` percent of the positive's score, the
    best ``negatives`` of them; a negative positive score has none. Ties go to
    the smaller id, and where there are fewer rows, all are returned.

    Labels are integers, ids unique. Rows with a null label or a vector that
    is null or holds null or non-finite components take no part; all others
    must have vectors of one length. Returns ``anchor_id, positive_id, rank``
    (from 1), ``negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows = scaled_vectors(vectors, id_col, vector_col, scale, F.col(label_col).cast("bigint").alias("label"))
    rows = stored(rows.where("label is not null"), "labelled-vectors")
    count, length, _ = vector_bounds(rows)
    anchors = rows.where(is_anchor)
    most = max(1, BLOCK_BYTES // (8 * max(1, length)))
    anchor_blocks = max(1, math.ceil(anchors.count() / most))
    row_blocks = max(spark.sparkContext.defaultParallelism, math.ceil(count / most))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = rows.select("*", own(row_blocks).alias("r"), all_of(anchor_blocks).alias("a"))

    def scored(left: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        # New names for the columns, which both sides have from the same table.
        left = left.select(*[F.col(c).alias(c) for c in left.columns], own(anchor_blocks).alias("a")).select("*", all_of(row_blocks).alias("r"))
        return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(run, schema)

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def matches(left: pa.Table, table: pa.Table) -> pa.Table:
        found, names = [], left.column("id").to_pylist()
        for i, ids, scores, same in _rows_scored(left, table):
            best = _best(scores, same & (ids != names[i]), positives)
            found += [(names[i], int(ids[k]), int(scores[k])) for k in best]
        return _table({"id": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.int64()}, found)

    matched = first(scored(anchors, matches, "id bigint, positive_id bigint, positive_score bigint"), ["id"], "positive_score", "positive_id", positives)
    # Positives of equal score have the same negatives.
    limits = matched.groupBy("id").agg(F.collect_set("positive_score").alias("limits"))
    matched = stored(matched.select("id", "positive_id", "positive_score"), "positives")

    def others(left: pa.Table, table: pa.Table) -> pa.Table:
        found, names, limits = [], left.column("id").to_pylist(), left.column("limits").to_pylist()
        for i, ids, scores, same in _rows_scored(left, table):
            for limit in limits[i]:
                best = _best(scores, ~same & (scores <= high * limit // 100) & (scores >= -(-low * limit // 100)), negatives)
                found += [(names[i], limit, int(ids[k]), int(scores[k])) for k in best]
        return _table({"id": pa.int64(), "positive_score": pa.int64(), "negative_id": pa.int64(), "negative_score": pa.int64()}, found)

    found = scored(anchors.join(limits, "id"), others, "id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    found = first(found, ["id", "positive_score"], "negative_score", "negative_id", negatives)
    out = matched.join(found, ["id", "positive_score"])
    return out.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
