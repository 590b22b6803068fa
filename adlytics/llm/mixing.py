"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks of equal size. In an ideal mix all sources
run at once, each at a speed that follows its exact weight, and when one runs
out the others share its part by their weights. Block i of a source may not run
before the slot in which the ideal mix begins it, and must run by the slot in
which the ideal mix ends it. Of the blocks that may run, the one with the earliest
deadline goes next. At every point each source is then less than one block
away from its part of the ideal mix, whatever the number of blocks or sources.

Only the sources' sizes and weights go to the driver, which works out the order
of the blocks, one step for each.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 16
PART_ROWS = 5000
# Times this close to a whole slot count as whole, against rounding errors.
CLOSE = 1e-6


def block_order(weights: list[float | None], blocks: list[int]) -> np.ndarray:
    """The source, by its place in the lists, whose next block runs in each slot.

    Null, negative and zero weights count as the smallest positive one. Every
    source has a block at least.
    """
    usable = [w if w is not None and 0 < w < math.inf else 0.0 for w in weights]
    least = min((w for w in usable if w), default=1.0)
    weights = [w or least for w in usable]
    # A source of weight w has run w * v blocks at the ideal mix's time v, until it runs out.
    ends = sorted((n / w, n, w) for w, n in zip(weights, blocks, strict=True))
    times = [end for end, _, _ in ends]
    gone = [0, *np.cumsum([n for _, n, _ in ends]).tolist()]
    speed = [*np.cumsum([w for _, _, w in reversed(ends)])[::-1].tolist(), 0.0]

    def slots_at(source: int, done: int) -> float:
        """How many blocks the ideal mix has run when it has run ``done`` of this source."""
        v = done / weights[source]
        k = bisect_left(times, v)
        return gone[k] + v * speed[k]

    order = np.empty(sum(blocks), dtype=np.int32)
    done = [0] * len(blocks)
    waiting, ready = [(0, s) for s in range(len(blocks))], []
    for slot in range(len(order)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil(slots_at(s, done[s] + 1) - CLOSE), s))
        _, s = heapq.heappop(ready)
        order[slot] = s
        done[s] += 1
        if done[s] < blocks[s]:
            heapq.heappush(waiting, (math.floor(slots_at(s, done[s]) + CLOSE), s))
    return order


def _slots(spark: SparkSession, sizes: dict[str | None, int], weights: dict[str | None, float | None], block_chars: int) -> DataFrame:
    """The slot of each source's blocks: ``s, b, slot``."""
    names = list(sizes)
    blocks = [-(-sizes[s] // block_chars) for s in names]
    order = block_order([weights[s] for s in names], blocks)
    slot = np.argsort(order, kind="stable")
    source = order[slot]
    block = np.arange(len(order)) - np.concatenate(([0], np.cumsum(blocks)))[source]
    return spark.createDataFrame(pa.table({"s": pa.array(names, pa.string()).take(pa.array(source)), "b": block, "slot": slot}))


def mixed(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its place in a mix where each source has its target share.

    ``weights`` has one row ``(source, weight)`` per source; null is a source of
    its own, and documents of a source without a weight are refused. A source's
    documents come in the order of a hash of their ids, and each lies in the
    block where its text begins. When a source runs out, the others go on in
    proportion to their weights, so every document appears once. Returns
    ``doc_id, source, slot, start``: sorting by ``slot, start, doc_id`` gives
    the mix. Null text counts as one character, like empty text. Ids must be
    unique and not null.
    """
    size = F.greatest(F.coalesce(F.length(text_col), F.lit(0)), F.lit(1)).cast("bigint")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy("source").collect()
    targets = {r[0]: r[1] for r in weights.select(F.col("source").cast("string"), F.col("weight").cast("double")).collect()}
    if missing := [r["source"] for r in totals if r["source"] not in targets]:
        raise ValueError(f"no weight for {len(missing)} sources, such as {missing[0]}")
    slots = _slots(docs.sparkSession, {r["source"]: r["size"] for r in totals}, targets, block_chars)
    parts = max(1, sum(r["n"] for r in totals) // PART_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    so_far = lambda *keys: F.coalesce(F.sum("size").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), so_far("source", "part").alias("before"))
    rows = rows.withColumn("own", so_far("source", "part", "doc_id"))
    rows = rows.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    rows = rows.select("doc_id", "source", (F.col("before") + F.col("own")).alias("start"))
    rows = rows.withColumn("block", F.floor(F.col("start") / block_chars))
    found = rows.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    return found.select("doc_id", "source", "slot", "start")


def tempered_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", power: float = 0.5) -> DataFrame:
    """Target weights that grow as a power of each source's size, so that small sources are heard more."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double"))
    return docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def mixed_sources_at(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table below ``root`` mixed by source, with weights by the square root of their sizes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixed(docs, tempered_weights(docs))
