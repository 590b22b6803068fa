"""Hard negatives against brute force, on made-up vectors with odd ones among them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlytics.llm.hard_negatives import hard_negatives, packed_scores
from adlytics.llm.top_k_search import top_k_search


@pytest.mark.parametrize("most", [0, 1, 5, 300, 40_000, 2**26, 2**28])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    anchors, rows = rng.integers(-most, most + 1, (4, 33)), rng.integers(-most, most + 1, (101, 33))
    assert (packed_scores(anchors, rows) == anchors @ rows.T).all()


def _expected(rows: list[tuple[int, list[float], int]], every: int) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor, (v, label) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other == label) for i, (w, other) in whole.items() if i != anchor)
        for p, positive, _ in [x for x in scores if x[2]][:5]:
            near = [(n, i) for n, i, same in scores if not same and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found |= {(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(near, 1)}
    return found


def test_hard_negatives(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) + 1).round(2).tolist(), i % 3) for i in range(80)]
    rows += [(i, [0.5] * 6, i % 4) for i in range(80, 120)] + [(120, [-0.5] * 6, 7), (130, [-0.4] * 6, 7), (140, [0.1] * 6, 8)]
    odd = [(200, None, 1), (201, [None] * 6, 1), (202, [math.nan] * 6, 1), (203, [math.inf] * 6, 1), (210, [0.5] * 6, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<double>, label int, id string").repartition(3)
    expected = _expected(rows, 10)
    assert len(expected) > 200
    assert {tuple(r) for r in hard_negatives(table, F.col("id") % 10 == 0).collect()} == expected
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0], 1), (2, [], 1)], "vec_id bigint, embedding array<double>, label int")
    for run in (lambda: hard_negatives(table, F.col("id") == 0), lambda: top_k_search(table, F.col("id") == 0, 1)):
        with pytest.raises(ValueError, match="different lengths, from 0 to 2"):
            run()
