"""SimHash groups against brute force, on made-up texts with odd ones among them."""

import random

import pytest
import xxhash

from adlytics.llm import simhash
from adlytics.llm.simhash import fingerprint, near_fingerprints, simhash_duplicates


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int], radius: int) -> dict[int, int]:
    top = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius and top[a] != top[b]:
                low, high = sorted((top[a], top[b]))
                top = {i: low if t == high else t for i, t in top.items()}
    return top


def test_simhash_duplicates(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "one two", "one\vtwo three", "x" * 3000, *base, base[0], base[0].upper()]
    for i in range(60):
        changed = base[i % 12].split()
        for _ in range(rng.randint(1, 4)):
            changed[rng.randrange(400)] = "changed"
        texts.append("\n".join(changed))
    rows = [(i * 7 % 1009, x, i, "x") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int, component string").repartition(3)
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    top = _components(prints, 2)
    assert 15 < len(set(top.values())) < len(rows) - 20
    assert {tuple(r) for r in simhash_duplicates(docs).collect()} == {(i, f"{x:016x}", top[i]) for i, x in prints.items()}
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_slices(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(3000))
    whole = fingerprint(text)
    monkeypatch.setattr(simhash, "SLICE", 100)
    assert fingerprint(text) == whole == _fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_join_what_is_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(5)}
    for _ in range(5):
        values |= {x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in rng.sample(sorted(values), 5)}
    values = sorted(values)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = near_fingerprints(spark.createDataFrame([(signed(x),) for x in values], "fingerprint bigint"), radius).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= radius for r in links)
    top = {signed(x): i for i, x in enumerate(values)}
    for r in links:
        low, high = sorted((top[r.a], top[r.b]))
        top = {k: low if t == high else t for k, t in top.items()}
    assert top == {signed(values[i]): t for i, t in _components(dict(enumerate(values)), radius).items()}
