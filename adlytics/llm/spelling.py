"""Spelling variants of the words of a corpus, found by walking a trie that is a table.

All words form a trie whose edges are rows: a node, the next letter, and the
node behind it. Each word enters the trie halfway down its own path. Level by
level the states ``(word, position, node, edits)`` are joined with the edges
of their nodes: a state goes on along its own letters or spends its one edit
on replacing or leaving out a letter. States that reach the end of another
word after one edit make the two words neighbours.

An edit in a word's first half is found the same way with all words reversed.
So every pair shares at least half a word, and the crowded nodes near the
root are never visited. Where a single word is left below an edge, the edge
carries it, and the walk ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.tables import documents_at, stored
from adlytics.session import fresh_path

LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Ends every word in the trie; it is less than any letter.
END = " "

# Words longer than this are compared by keys instead, so that the trie has no more levels.
TRIE_LENGTH = 32

# A prime below 2**61 and a base for hashes of long words.
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A1C3E5
INVERSE = pow(BASE, -1, PRIME)


def letter_runs(docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every unbroken run of at least ``min_length`` letters as ``(doc_id, word)``, A-Z in lower case.

    Letters are A-Z, a-z and the code points U+00C0 to U+00FF. Repeats are
    kept. Null and empty texts have no runs.
    """
    docs = documents_at(docs, id_col, text_col)
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{max(1, min_length)},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word"))


def _letter(at: Column) -> Column:
    """The letter of ``word`` at a position from 0."""
    return F.substr("word", at + 1, F.lit(1))


def _entries(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, ended, with the depth at which it enters the trie."""
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(
        F.struct(F.lit(False).alias("reversed"), F.concat("word", F.lit(END)).alias("word"), half.alias("start")),
        F.struct(F.lit(True).alias("reversed"), F.concat(F.reverse("word"), F.lit(END)).alias("word"), (F.length("word") - half).alias("start")),
    )
    return words.select(F.inline(ways))


def _node(depth: Column) -> Column:
    return F.xxhash64("reversed", F.substr("word", F.lit(1), depth))


def _edges(entries: DataFrame) -> DataFrame:
    """Edges of all nodes that two or more words pass, as ``(depth, node, letter, child, other)``.

    ``other`` is the word below an edge if there is just one, else null.
    """
    steps = entries.select("reversed", "word", F.explode(F.sequence("start", F.length("word") - 1)).alias("depth"))
    steps = steps.select("depth", _node(F.col("depth")).alias("node"), _letter(F.col("depth")).alias("letter"), _node(F.col("depth") + 1).alias("child"), "word")
    # Dealt by node alone, which serves the next two steps.
    edges = steps.repartition("node").groupBy("depth", "node", "letter").agg(F.min("child").alias("child"), F.count(F.lit(1)).alias("n"), F.min("word").alias("other"))
    edges = edges.withColumn("passing", F.sum("n").over(Window.partitionBy("node", "depth"))).where("passing > 1")
    return edges.select("depth", "node", "letter", "child", F.when(F.col("n") == 1, F.col("other")).alias("other"))


def _moved(met: DataFrame) -> DataFrame:
    """The states after one step of each state along each of its node's edges, of which many lead nowhere."""
    own, following = _letter(F.col("position")), _letter(F.col("position") + 1)
    label = F.coalesce(F.substr("other", F.col("depth") + 1), F.col("letter"))
    steps = met.select("*", own.alias("own"), following.alias("following"), label.alias("label"), (F.col("edits") == 0).alias("fresh"))
    # Only edges whose letter some move can use.
    own, letter, fresh = F.col("own"), F.col("letter"), F.col("fresh")
    steps = steps.where((letter == own) | (fresh & (own != END) & ((letter > own) | (letter == F.col("following")))))
    at, size = F.col("position"), F.length("label")
    fits = lambda start, length, text: F.substr("word", start + 1, length) == text
    along = F.when(letter == own, F.when(fresh, F.when(F.col("other").isNull(), at + 1)).when(fits(at, size, F.col("label")), at + size))
    # Replaced by a greater letter only: the other word finds the lesser one.
    replaced = F.when(fresh & (letter > own) & fits(at + 1, size - 1, F.substr("label", F.lit(2))), at + size)
    # Left out; of equal letters in a row only the last.
    left_out = F.when(fresh & (own != F.col("following")) & (letter == F.col("following")) & fits(at + 1, size, F.col("label")), at + 1 + size)
    kept = ["reversed", "word", "child", "other"]
    steps = steps.select(*kept, along.alias("along"), replaced.alias("replaced"), left_out.alias("left_out"), "edits")
    steps = steps.where("along is not null or replaced is not null or left_out is not null")
    state = lambda position, edits: F.struct(F.col(position).alias("position"), edits.alias("edits"))
    moves = F.array(state("along", F.col("edits")), state("replaced", F.lit(1)), state("left_out", F.lit(1)))
    return steps.select(*kept, F.inline(moves)).where("position is not null")


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words of at most ``TRIE_LENGTH`` letters that differ by one edit, each once or more, as ``(a, b)``."""
    spark = words.sparkSession
    entries = stored(_entries(words.where(F.length("word") <= TRIE_LENGTH)), "entries")
    path = fresh_path(spark, "trie-edges")
    edges = _edges(entries)
    edges.write.partitionBy("depth").parquet(path)
    edges = spark.read.schema(edges.schema).parquet(path)
    first, last = edges.agg(F.min("depth"), F.max("depth")).first()
    found, frontier = [], None
    for depth in range(first or 0, (last or 0) + 1 if first is not None else 0):
        entering = entries.where(F.col("start") == depth)
        states = entering.select("reversed", "word", F.lit(depth).alias("position"), _node(F.lit(depth)).alias("node"), F.lit(0).alias("edits"))
        states = states if frontier is None else states.unionByName(frontier)
        met = states.join(edges.where(F.col("depth") == depth), "node")
        moved = stored(_moved(met).select("reversed", "word", "position", F.col("child").alias("node"), "edits", "other"), "frontier")
        frontier = moved.where(F.col("other").isNull()).drop("other")
        found.append(moved.where(F.col("other").isNotNull()))
    if not found:
        return spark.createDataFrame([], "a string, b string")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    plain = lambda name: F.when(F.col("reversed"), F.reverse(F.rtrim(name))).otherwise(F.rtrim(name))
    return pairs.select(plain("word").alias("a"), plain("other").alias("b"))


def keys_with_one_left_out(word: str) -> list[int]:
    """A hash of the whole word, then one of the word without each of its letters, in time linear in its length."""
    behind, power = [0], 1
    for letter in reversed(word):
        behind.append((behind[-1] + ord(letter) * power) % PRIME)
        power = power * BASE % PRIME
    # Letters before the one left out stand one place lower than in the whole word.
    keys, before, power = [behind.pop()], 0, power * INVERSE % PRIME
    for letter in word:
        keys.append((before + behind.pop()) % PRIME)
        power = power * INVERSE % PRIME
        before = (before + ord(letter) * power) % PRIME
    return keys


def _key_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words of at least ``TRIE_LENGTH`` letters that may differ by one edit, as ``(a, b)``.

    Equal keys with the same place left out are a replaced letter; a key that
    equals another word's whole is a letter left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column("word").to_pylist():
                keys = keys_with_one_left_out(word)
                for at in range(0, len(keys), 1000):
                    part = keys[at : at + 1000]
                    yield pa.RecordBatch.from_arrays([pa.array([word] * len(part)), pa.array(range(at, at + len(part)), pa.int32()), pa.array(part, pa.int64())], ["word", "place", "key"])

    keys = stored(words.where(F.length("word") >= TRIE_LENGTH).select("word").mapInArrow(run, "word string, place int, key bigint"), "long-words")
    without = keys.where("place > 0").withColumnRenamed("word", "a")
    replaced = without.join(keys.withColumnRenamed("word", "b"), ["place", "key"]).where("a < b")
    left_out = without.join(keys.where("place = 0").select(F.col("word").alias("b"), "key"), "key")
    return replaced.select("a", "b").unionByName(left_out.select("a", "b"))


def one_edit_apart(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` values that differ by exactly one inserted, deleted or replaced code point.

    Returns both ``(word, near)`` and ``(near, word)``, each once.
    """
    pairs = _trie_neighbours(words).unionByName(_key_neighbours(words)).where(F.levenshtein("a", "b", 1) == 1)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return pairs.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms, as ``(word, root)``; each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words grouped with the far more frequent spelling next to them.

    ``words`` has one row per occurrence in column ``word``, a run of letters;
    null, short and rare words are left out, further columns don't matter.
    A word's form is the most frequent word one edit away, the smallest in
    code-point order of equally frequent ones, if it occurs at least ``ratio``
    times as often. Following forms to the last one gives the root.

    Returns one row per distinct word of at least ``min_length`` letters and
    ``min_count`` occurrences: ``word, n, n_near`` (words one edit away),
    ``form, form_n`` (null without a form) and ``root`` (the word itself
    without one). No words give an empty table.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "word-counts")
    near = one_edit_apart(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    likely = -F.col("top.less") >= ratio * F.col("n")
    joined = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(likely, F.col("top.near")).alias("form"), F.when(likely, -F.col("top.less")).alias("form_n"),
    )
    joined = stored(joined, "spellings")
    roots = _roots(joined.where(F.col("form").isNotNull()))
    return joined.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
