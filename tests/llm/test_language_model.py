"""The recurrent network's gradients and probabilities, the outline of its classes, and held-out scores, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adlytics.llm import gru
from adlytics.llm.language_model import BANDS, COMMON, outline, profiles, score_documents
from adlytics.llm.words import hash_words

END = 0


def _texts(codes):
    return np.array([c for x in codes for c in (*x, END)], dtype=np.uint8), np.cumsum([0, *(len(x) + 1 for x in codes)])


def test_probabilities_of_all_codes_sum_to_one():
    codes = 3 * gru.MEMBERS
    weights = gru.start_weights(codes, np.full(codes, 1 / codes))
    # All texts of one code after the same given one: the first word's probabilities, without the end's.
    first = np.arange(codes, dtype=np.uint8)
    assert np.exp(gru.log_likelihood(weights, first, np.arange(codes + 1), END)).sum() == pytest.approx(1, abs=1e-5)
    second = np.stack([np.full(codes, 7, dtype=np.uint8), first], axis=1).ravel()
    pairs = gru.log_likelihood(weights, second, np.arange(codes + 1) * 2, END)
    assert np.exp(pairs - gru.log_likelihood(weights, first[7:8], np.array([0, 1]), END)).sum() == pytest.approx(1, abs=1e-5)


def test_training_follows_the_gradient(monkeypatch):
    """One update with Adam moves each weight against the sign of its gradient, here measured by small differences."""
    classes = 2 * gru.MEMBERS
    rng = np.random.default_rng(3)
    data, bounds = _texts([rng.integers(1, classes, 9).tolist() for _ in range(4)])
    weights = gru.start_weights(classes, np.full(classes, 1 / classes))
    loss = lambda w: -gru.log_likelihood([x.astype(np.float64) for x in w], data, bounds, END).sum() / len(data)
    monkeypatch.setattr(gru, "RATE", 1e-3)
    moved = gru.train(weights, data, bounds, END)
    assert loss(moved) < loss(weights)
    agree = total = 0
    for k, w in enumerate(weights):
        for place in rng.integers(0, w.size, 25):
            change = np.zeros(w.size)
            change[place] = 1e-2
            nudged = lambda sign: [x + sign * change.reshape(x.shape) if i == k else x for i, x in enumerate(weights)]
            slope = (loss(nudged(1)) - loss(nudged(-1))) / 2e-2
            if abs(slope) > 2e-4:
                total += 1
                agree += np.sign(moved[k].ravel()[place] - w.ravel()[place]) == -np.sign(slope)
    assert total > 40 and agree == total


@pytest.fixture(scope="module")
def docs(spark):
    """Two made-up languages; in each, a word depends on the one before it."""
    rng = random.Random(5)
    texts = []
    for i in range(600):
        name, at, words = "ab"[i % 2], rng.randrange(400), []
        for _ in range(rng.randint(30, 200)):
            words.append(f"{name}{at}")
            at = (at * 7 + rng.choice([1, 1, 1, 2])) % 400
            words += [f"the{name}"] * (at % 2)
        texts.append((i, " ".join(words)))
    return spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id bigint, text string").repartition(4).cache()


def test_outline_covers_all_documents(docs):
    found = outline(docs.na.fill(""))
    texts = [r.text or "" for r in docs.collect()]
    words = [w for x in texts for w in x.split()]
    top = sorted(set(words), key=lambda w: -words.count(w))[:2]
    assert len(found.common) == COMMON and len(found.bands) == BANDS - 1 and sorted(found.bands) == found.bands.tolist()
    assert np.isin(hash_words(pa.array(top), lower=True).hashes, found.common).all()
    hashed = hash_words(pa.array(texts[:400]), lower=True)
    kind = (profiles(hashed.hashes, hashed.bounds) @ found.centres.T).argmax(axis=1)
    language = np.array([x[:1] == "a" or x[:4] == "thea" for x in texts[:400]])
    assert not set(kind[language]) & set(kind[~language])


def test_held_out_texts_score_above_their_counts(docs):
    held = [r for r in score_documents(docs).collect() if r.held_out]
    tokens = sum(r.n_tokens for r in held)
    assert len(held) > 50 and sum(r.score for r in held) / tokens > sum(r.base_score for r in held) / tokens + 0.05
