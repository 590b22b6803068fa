"""Exact top-k search by distributed histogram selection.

Every candidate is scored against every query, in blocks. A histogram of each
query's scores over all candidates tells which bin holds its k-th best score;
that bin is split again until it is one score wide. Then only candidates at or
above that score are kept, and ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.tables import stored

BINS = 256
QUERY_BLOCK = 512
VECTOR_BLOCK = 4096


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, *others: Column) -> DataFrame:
    """``(id, vector)`` and ``others`` with each component x as ``floor(scale * x)``; rows with a null or non-finite one are left out."""
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)
    return rows.where(whole).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def vector_bounds(rows: DataFrame) -> tuple[int, int, int]:
    """Number, length and greatest absolute component of ``vector`` values, which must all have one length."""
    most = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    count, least, length, most = rows.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector")), most).first()
    if least != length:
        raise ValueError(f"vectors have different lengths, from {least} to {length}")
    return count, length or 0, int(most or 0)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), -1)


def _scores(queries: pa.Table, table: pa.Table) -> np.ndarray:
    """Integer inner products; a double holds them exactly unless they could pass 2**53."""
    a, b = _matrix(queries.column("vector")), _matrix(table.column("vector"))
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    out = (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b.T
    out[queries.column("id").to_numpy()[:, None] == table.column("id").to_numpy()] = np.iinfo(np.int64).min
    return out


def _histogram(step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that counts each query's scores by bins of ``step`` from its present ``low``."""

    def run(queries: pa.Table, table: pa.Table) -> pa.Table:
        if not len(queries) or not len(table):
            return pa.table({"id": pa.array([], pa.int64()), "bin": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        scores = _scores(queries, table)
        bins = (scores - queries.column("low").to_numpy()[:, None]) // step
        bins[(scores == np.iinfo(np.int64).min) | (bins < 0) | (bins >= BINS)] = BINS
        n = np.bincount((bins + np.arange(len(queries))[:, None] * (BINS + 1)).ravel(), minlength=len(queries) * (BINS + 1)).reshape(-1, BINS + 1)[:, :BINS]
        row, col = np.nonzero(n)
        return pa.table({"id": queries.column("id").to_numpy()[row], "bin": col.astype(np.int32), "n": n[row, col].astype(np.int64)})

    return run


def top_k_search(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` best other vectors by integer inner product for every row where ``is_query`` holds.

    ``is_query`` is a condition on column ``id``. Components are scaled and
    rounded down to integers. Vectors that are null, or hold a null or
    non-finite component, take no part; all others must have one length, else
    a ``ValueError`` says so, and ids must be unique. Queries with fewer than ``k`` others get them all.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    rows = stored(scaled_vectors(vectors, id_col, vector_col, scale), "vectors")
    chosen = rows.where(is_query)
    count, length, most = vector_bounds(rows)
    n_queries = chosen.count()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], schema)
    # Each pair of a block of queries and a block of vectors is one group.
    query_blocks, vector_blocks = math.ceil(n_queries / QUERY_BLOCK), math.ceil(count / VECTOR_BLOCK)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = rows.select("id", "vector", own(vector_blocks).alias("v"), all_of(query_blocks).alias("q"))

    def scored(queries: DataFrame, run, out: str) -> DataFrame:
        left = queries.select("*", own(query_blocks).alias("q")).select("*", all_of(vector_blocks).alias("v"))
        return left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(run, out)

    bound = most**2 * length + 1
    # A power of the number of bins, so that each bin splits evenly.
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    # low: the bin's least score; above: how many scores lie beyond the bin.
    state = chosen.select("id", "vector", F.lit(-bound).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("above"))
    while True:
        step = width
        counts = scored(state, _histogram(step), "id bigint, bin int, n bigint").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("id").orderBy(F.col("bin").desc())
        reached = counts.join(state.select("id", "above"), "id").withColumn("upto", F.col("above") + F.sum("n").over(from_top))
        # The first bin from the top by which k scores are reached; the lowest one if there are fewer.
        bins = reached.groupBy("id").agg(F.coalesce(F.max(F.when(F.col("upto") >= k, F.col("bin"))), F.min("bin")).alias("bin"))
        beyond = reached.join(bins, ["id", "bin"]).select("id", "bin", (F.col("upto") - F.col("n")).alias("beyond"))
        state = state.join(beyond, "id").select("id", "vector", (F.col("low") + F.col("bin") * F.lit(step)).alias("low"), F.col("beyond").alias("above"))
        state = stored(state, "thresholds")
        if step == 1:
            break
        width = step // BINS

    def best(queries: pa.Table, table: pa.Table) -> pa.Table:
        query, vec, score = [], [], []
        ids = np.sort(table.column("id").to_numpy()) if len(table) else np.zeros(0, dtype=np.int64)
        if len(queries) and len(table):
            table = table.take(np.argsort(table.column("id").to_numpy(), kind="stable"))
            for one, low, row in zip(queries.column("id").to_numpy(), queries.column("low").to_numpy(), _scores(queries, table), strict=True):
                at = np.flatnonzero((row >= low) & (row > np.iinfo(np.int64).min))
                at = at[np.argsort(-row[at], kind="stable")][:k]
                query.append(np.full(len(at), one))
                vec.append(ids[at])
                score.append(row[at])
        parts = [np.concatenate([*x, np.zeros(0, dtype=np.int64)]).astype(np.int64) for x in (query, vec, score)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    found = scored(state, best, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector of ``embeddings`` whose id is divisible by ``every``, the ``k`` best others."""
    return top_k_search(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("id") % every == 0, k)
