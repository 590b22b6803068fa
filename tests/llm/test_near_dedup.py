"""Near duplicates in groups of more documents than fit in one comparison."""

import random

import pytest
from pyspark.sql import functions as F

from adlytics.llm import near_dedup


def _components(sets: dict[int, set], percent: int) -> dict[int, int]:
    top = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and top[a] != top[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((top[a], top[b]))
                top = {i: low if t == high else t for i, t in top.items()}
    return top


def test_large_groups_equal_brute_force(spark, monkeypatch):
    # Made-up copies that drift apart from one text, so that many are linked only through others.
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rng = random.Random(5)
    text = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = {}
    for i in range(240):
        words = list(text)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"new{i}"
        texts[i * 37 % 1009] = " ".join(words)
        if i % 12 == 0:
            text[rng.randrange(len(text))] = f"drift{i}"
    split = {i: x.split() for i, x in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in split.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    expected = _components(sets, 85)
    assert 1 < len(set(expected.values())) < len(texts)
    assert found == expected


@pytest.mark.parametrize("size", [10_000, 100_000])
def test_copied_rows_grow_in_proportion(spark, size):
    members = spark.range(size).select(F.lit(1).alias("group"), "id")
    copied = []

    def links(dealt):
        copied.append(near_dedup._in_blocks(dealt).count())
        # All but fifty rows hang on one.
        return dealt.where("id >= 50").select(F.lit(0).cast("bigint").alias("a"), F.col("id").alias("b"))

    near_dedup._joined(members, links)
    assert len(copied) == 2
    assert sum(copied) < 5 * size
