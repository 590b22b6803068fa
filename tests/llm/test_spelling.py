"""Spelling variants against brute force, on made-up words with odd ones among them."""

import random
from collections import Counter

from adlytics.llm.spelling import keys_with_one_left_out, letter_runs, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words: list[str], min_length: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= 2}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}
    found = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        found.add((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return found


def test_spelling_variants(spark):
    rng = random.Random(4)
    words = []
    for length in (3, 5, 7, 8, 12, 30, 31, 32, 33, 34, 200):
        for _ in range(3):
            word = "".join(rng.choices("abyÿ", k=length))
            words += [word] * 60
            for _ in range(12):
                at, letter = rng.randrange(length), rng.choice("abyÿ")
                other = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
                words += [other] * rng.choice([1, 2, 2, 6, 30])
    words += ["a" * n for n in range(3, 40) for _ in range(n % 4 * 5)] + ["A"] * 3
    rows = [(w, 1, "x") for w in words] + [(None, 1, "x"), ("", 1, "x")]
    table = spark.createDataFrame(rows, "word string, n int, near string").repartition(3)
    assert {tuple(r) for r in spelling_variants(table, 4, 2, 5).collect()} == _expected(words, 4, 5)
    assert spelling_variants(table.limit(0)).count() == 0


def test_keys_leave_out_one_letter():
    word = "spelling"
    keys = keys_with_one_left_out(word)
    assert keys == [keys_with_one_left_out(x)[0] for x in [word, *(word[:i] + word[i + 1 :] for i in range(len(word)))]]


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été, RIVER-bank's x2y ÀB\nŁódź", "w"), (2, None, "w"), (3, "", "w")], "doc_id bigint, text string, word string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == sorted(["Été", "river", "bank", "s", "x", "y", "Àb", "ód"])
    assert sorted(r.word for r in letter_runs(docs, 4).collect()) == ["bank", "river"]
