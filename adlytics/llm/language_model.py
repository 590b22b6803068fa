"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored: the network predicts the class of the next
word, and the word's share of its class comes from counts over all training
documents. Very common words are classes of their own. Others are classed by
the kind of document they mostly occur in and by how often they occur. Words
seen once, and unseen ones, share one class. The common words, the kinds and
the bounds between frequencies are found in the whole training text, so that
the classes stay as telling when the corpus grows.

Word counts are looked up per chunk of documents, so the vocabulary may be of
any size. Texts are then stored as one byte a word. Each round of training
starts all tasks from the same weights, lets each learn from its own part of
the documents, and averages what they have learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import gru
from adlytics.llm.tables import chunk_count, documents_at, in_chunks, stored, whole_groups
from adlytics.llm.words import hash_words

CHUNK_BYTES = 4 << 20
ROUNDS = 3
COMMON = 150
KINDS = 6
BANDS = 4
# Codes: 0 the end, 1 words seen once or never, then common words, then kinds by bands.
END, RARE, FIRST_COMMON = 0, 1, 2
FIRST_BAND = FIRST_COMMON + COMMON
CLASSES = FIRST_BAND + KINDS * BANDS

# A document's profile has a value for each group of words with equal top bits of their hashes.
PROFILE_BITS = 7
PROFILE = 1 << PROFILE_BITS
KIND_PASSES = 5


@dataclass
class Outline:
    """What the classes are made from: common words' sorted hashes, least counts of the upper bands, centres of the kinds."""

    common: np.ndarray
    bands: np.ndarray
    centres: np.ndarray


def profiles(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which groups of words each document uses, as unit vectors; documents without words have zeros."""
    doc, group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), (hashes >> np.uint64(64 - PROFILE_BITS)).astype(np.int64)
    roots = np.sqrt(np.bincount(doc * PROFILE + group, minlength=(len(bounds) - 1) * PROFILE).reshape(-1, PROFILE))
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


def _surveyed(docs: DataFrame) -> DataFrame:
    """Rows of two sorts: how often each word occurs in a batch of texts, and each text's profile and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hash_words(batch.column("text"), lower=True)
            words, n = np.unique(found.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.nulls(len(words), pa.binary())], ["word", "n", "profile"])
            # A byte for each value is exact enough for the kinds.
            rows = np.round(profiles(found.hashes, found.bounds) * 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(rows), pa.int64()), pa.array(np.diff(found.bounds)), pa.array([x.tobytes() for x in rows], pa.binary())], ["word", "n", "profile"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint, profile binary")


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("profile").to_pylist()), dtype=np.uint8).reshape(-1, PROFILE) / 255


def _kinds(rows: DataFrame) -> np.ndarray:
    """Centres of ``KINDS`` kinds of documents, by k-means in passes that return a row a task or a sum a value.

    The first centre is the mean. Each further one is the document that is
    least like all centres so far, where long documents tell more than short ones.
    """

    def sums(centres: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centres), PROFILE))
            for batch in batches:
                vectors = _vectors(batch)
                nearest = (vectors @ centres.T).argmax(axis=1)
                for k in range(len(centres)):
                    total[k] += vectors[nearest == k].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = rows.select("profile").mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(centres.size)
        total[found.column("place").to_numpy()] = found.column("value").to_numpy()
        total = total.reshape(centres.shape)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        # A centre without documents stays where it is.
        return np.where(size > 0, total / np.maximum(size, 1e-9), centres)

    def farthest(centres: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = (0.0, None)
            for batch in batches:
                apart = (1 - (_vectors(batch) @ centres.T).max(axis=1)) * np.log1p(batch.column("n").to_numpy())
                at = int(apart.argmax())
                best = max(best, (float(apart[at]), batch.column("profile")[at].as_py()), key=lambda x: x[0])
            yield pa.RecordBatch.from_arrays([pa.array([best[0]]), pa.array([best[1]], pa.binary())], ["apart", "profile"])

        found = rows.select("n", "profile").mapInArrow(run, "apart double, profile binary").where("profile is not null")
        row = found.orderBy(F.desc("apart"), "profile").first()
        vector = np.frombuffer(row.profile, dtype=np.uint8) / 255 if row else centres[0]
        return vector / max(np.linalg.norm(vector), 1e-9)

    centres = sums(np.full((1, PROFILE), PROFILE**-0.5))
    while len(centres) < KINDS:
        centres = np.vstack([centres, farthest(centres)])
    for _ in range(KIND_PASSES):
        centres = sums(centres)
    return centres


def outline(docs: DataFrame) -> Outline:
    """The outline of the classes, from all words of all ``docs``."""
    rows = stored(_surveyed(docs), "survey")
    totals = stored(rows.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word-totals")
    common = [r.word for r in totals.orderBy(F.desc("n"), "word").limit(COMMON).collect()]
    common = np.sort(np.array(common, dtype=np.int64).view(np.uint64)) if common else np.zeros(1, dtype=np.uint64)
    # How much text the other words make up, by steps of an eighth of a doubling in how often they occur.
    others = totals.where(~F.col("word").isin(common.view(np.int64).tolist()) & (F.col("n") > 1))
    steps = others.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.sum("n").alias("n")).orderBy("step").collect()
    share = np.cumsum([r.n for r in steps]) / max(1, sum(r.n for r in steps))
    # Each band holds about an equal part of that text.
    bands = [2 ** ((steps[int(np.searchsorted(share, k / BANDS))].step + 1) / 8) if steps else 2.0 for k in range(1, BANDS)]
    return Outline(common, np.array(bands), _kinds(rows.where("profile is not null and n > 0")))


def encoded(docs: DataFrame, made_from: Outline) -> DataFrame:
    """Documents as class codes, with what their words' counts add to the scores.

    ``docs`` has ``doc_id, text``. Documents for training are those of
    ``is_training``. The first row of each chunk also tells how many words the
    chunk answers for, in all and of those seen once and twice.
    """
    count_chunks = chunk_count(docs, CHUNK_BYTES)
    chunks = in_chunks(docs, count_chunks)
    common, bands, centres = made_from.common, made_from.bands, made_from.centres
    train = lambda ids: np.array([_crc(i) % 7 != 2 for i in ids.tolist()], dtype=bool)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        found = hash_words(table.column("text"), lower=True)
        kind = (profiles(found.hashes, found.bounds) @ centres.T).argmax(axis=1)
        sizes = np.diff(found.bounds)
        use = np.repeat(train(table.column("doc_id").to_numpy()), sizes)
        words, at = np.unique(found.hashes, return_inverse=True)
        by_kind = np.bincount(at[use] * KINDS + np.repeat(kind, sizes)[use], minlength=len(words) * KINDS).reshape(-1, KINDS)
        return pa.table({"chunk": np.full(len(words), key[0].as_py(), dtype=np.int64), "word": words.view(np.int64), "votes": by_kind.sum(axis=1) * KINDS + by_kind.argmax(axis=1)})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "word"):
            votes, group = table.column("votes").to_numpy(), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            times, kind = votes // KINDS, votes % KINDS
            by_kind = np.bincount(group * KINDS + kind, weights=times, minlength=(len(bounds) - 1) * KINDS).reshape(-1, KINDS)
            total = by_kind.sum(axis=1).astype(np.int64)
            owner = np.zeros(len(table), dtype=np.int64)
            owner[bounds[:-1]] = 1
            known = total[group] > 0
            answer = (total[group] * KINDS + by_kind.argmax(axis=1)[group]) * 2 + owner
            yield pa.RecordBatch.from_arrays([table.column("chunk").combine_chunks().filter(pa.array(known)), table.column("word").combine_chunks().filter(pa.array(known)), pa.array(answer[known])], ["chunk", "word", "answer"])

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = hash_words(table.column("text"), lower=True)
        order = np.argsort(answers.column("word").to_numpy().view(np.uint64))
        words, answer = answers.column("word").to_numpy().view(np.uint64)[order], answers.column("answer").to_numpy()[order]
        total, kind, owned = answer // 2 // KINDS, answer // 2 % KINDS, answer % 2 == 1
        code = FIRST_BAND + kind * BANDS + np.searchsorted(bands, total, side="right")
        at = np.minimum(np.searchsorted(common, words), len(common) - 1)
        code = np.where(common[at] == words, FIRST_COMMON + at, code)
        code[total < 2] = RARE
        # One more entry, for words that no training document has.
        words, total, code = np.append(words, np.uint64(0)), np.append(total, 0), np.append(code, RARE)
        at = np.searchsorted(words[:-1], found.hashes)
        at[words[at] != found.hashes] = len(words) - 1
        times, codes = total[at], code[at].astype(np.uint8)
        sums = lambda x: np.diff(np.concatenate(([0.0], np.cumsum(x)))[found.bounds])
        out = {"doc_id": table.column("doc_id"), "n_words": np.diff(found.bounds), "n_known": sums(times > 0).astype(np.int64), "n_once": sums(times == 1).astype(np.int64)}
        out |= {"log_next": sums(np.log10(times + 1.0)), "log_times": sums(np.where(codes >= FIRST_BAND, np.log10(np.maximum(times, 1)), 0.0))}
        first = np.arange(len(table)) == 0
        out |= {name: np.where(first, int(n), 0) for name, n in (("words", owned.sum()), ("once", (owned & (total[:-1] == 1)).sum()), ("twice", (owned & (total[:-1] == 2)).sum()))}
        return pa.table(out | {"codes": pa.array([codes[a:b].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)], pa.binary())})

    asked = chunks.groupBy("chunk").applyInArrow(count, "chunk bigint, word bigint, votes bigint")
    answers = asked.repartition(count_chunks, "word").sortWithinPartitions("word").mapInArrow(add_up, "chunk bigint, word bigint, answer bigint")
    schema = "doc_id bigint, n_words bigint, n_known bigint, n_once bigint, log_next double, log_times double, words bigint, once bigint, twice bigint, codes binary"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(encode, schema)


def _crc(doc_id: int) -> int:
    import zlib

    return zlib.crc32(str(doc_id).encode())


def _joined(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All documents' codes in a row, each with an end, and the documents' bounds."""
    parts = [x + bytes([END]) for x in codes.to_pylist()]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int64)


def _class_counts(texts: DataFrame) -> np.ndarray:
    """How many training words each class has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            n += np.bincount(_joined(batch.column("codes"))[0], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(n)], ["code", "n"])

    out = np.zeros(CLASSES)
    for code, n in texts.select("codes").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).collect():
        out[code] = n
    return out


def _train_round(texts: DataFrame, weights: list[np.ndarray]) -> list[np.ndarray]:
    """Train every task's documents from the same weights and average the results by the number of words."""
    shapes = [w.shape for w in weights]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = weights, 0
        for batch in batches:
            codes, bounds = _joined(batch.column("codes"))
            now, seen = gru.train(now, codes, bounds, END), seen + len(codes)
        if seen:
            flat = np.concatenate([w.ravel() for w in now]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["place", "value", "seen"])

    rows = texts.select("codes").mapInArrow(run, "place bigint, value double, seen bigint")
    found = rows.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow()
    if not len(found):
        return weights
    flat = np.zeros(len(found), dtype=np.float32)
    flat[found.column("place").to_numpy()] = found.column("value").to_numpy()
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return [part.reshape(shape) for part, shape in zip(np.split(flat, cuts), shapes, strict=True)]


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts, with a count-based one to compare with.

    A-Z are lower-cased; a text is its words and an end, which counts as a
    token; null text is just the end. The model learns from documents whose
    ``crc32`` of the id's text leaves another remainder than 2 by 7; the others
    are held out. Words that no training document has count as one unknown
    word. Ids must be unique and not null. Returns ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` adds
    one to each word's count.
    """
    docs = documents_at(docs, id_col, text_col)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    texts = stored(encoded(docs, outline(docs.where(~held_out))).withColumn("held_out", held_out), "encoded-texts")
    learnt = texts.where(~F.col("held_out"))
    n_docs, n_words = learnt.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    words, once, twice = (x or 0 for x in texts.agg(F.sum("words"), F.sum("once"), F.sum("twice")).first())
    tokens, distinct = n_docs + n_words, words + (n_docs > 0)
    counts = _class_counts(learnt)
    weights = gru.start_weights(CLASSES, counts / max(tokens, 1))
    for k in range(ROUNDS):
        weights = _train_round(learnt.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k), weights)
    # Shares within a class: counts by the class's total, and for rare words by how many were seen once and twice.
    class_logs = np.where(np.arange(CLASSES) >= FIRST_BAND, np.log10(np.maximum(counts, 1)), 0.0)
    unseen = (once + 1) / (once + 2 * twice + 2)
    seen_once = (1 - unseen) / max(once, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bounds = _joined(batch.column("codes"))
            within = np.concatenate(([0.0], np.cumsum(class_logs[codes])))[bounds]
            score = gru.log_likelihood(weights, codes, bounds, END) / np.log(10) - np.diff(within) + batch.column("log_times").to_numpy()
            n_once, n_unseen = batch.column("n_once").to_numpy(), batch.column("n_words").to_numpy() - batch.column("n_known").to_numpy()
            score += n_once * np.log10(seen_once) + n_unseen * np.log10(unseen)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "held_out", "n_words", "n_known", "log_next")), pa.array(score)], ["doc_id", "held_out", "n_words", "n_known", "log_next", "score"])

    scored = texts.select("doc_id", "held_out", "n_words", "n_known", "n_once", "log_next", "log_times", "codes")
    scored = scored.mapInArrow(run, "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, log_next double, score double")
    n_tokens = F.col("n_words") + 1
    base = F.col("log_next") + F.lit(float(np.log10(n_docs + 1))) - n_tokens * F.lit(float(np.log10(tokens + distinct + 1)))
    return scored.select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (F.col("n_known") + F.lit(int(n_docs > 0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score",
    )


def document_likelihoods_at(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of the ``documents`` table below ``root``."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))
