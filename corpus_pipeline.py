"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``docs``; mixing adds ``mix_slot``, each document's place in
the mix, which packing follows. Further columns of any name are carried along, and
tables without rows give tables without rows. ``doc_id`` is unique and not
null; null text counts as empty in every stage. ``root`` holds the ``documents`` and ``labels``
tables; the tokenizer comes from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.exact_dedup import exact_duplicates
from adlytics.llm.mixing import mixed, tempered_weights
from adlytics.llm.near_dedup import near_duplicates
from adlytics.llm.packing import packed_in_order, token_pieces
from adlytics.llm.quality import document_quality
from adlytics.llm.tables import stored

SEQUENCE = 2048
# Texts that share this percentage of their word shingles are near copies.
NEAR_PERCENT = 80
# Slots of the mix, of 64K characters each, that are packed together: some hundred sequences.
STRETCH_SLOTS = 32


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids. Ids grow with the corpus, so they are never broadcast."""
    return docs.join(ids.select("doc_id").hint("merge"), "doc_id", "left_semi")


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Empty and null texts are scored like others. Without labels of both kinds
    to learn from, the classifier gives all documents one score.
    """
    found = document_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _only(docs, found.where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for white space.

    The longest original text stays, of equally long ones that with the
    smallest id. Empty and null texts are one group.
    """
    return _only(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without words are linked with nothing and all stay.
    """
    return _only(docs, near_duplicates(docs, percent=NEAR_PERCENT).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Order all documents so that every source has its target share throughout.

    Documents without a source are a source of their own. A column that is
    already called ``mix_slot`` is replaced.
    """
    docs = docs.drop("mix_slot")
    start = "start"
    while start in {c.lower() for c in docs.columns}:
        start = f"_{start}"
    places = mixed(docs, tempered_weights(docs)).select("doc_id", F.col("slot").alias("mix_slot"), F.col("start").alias(start))
    placed = docs.join(stored(places, "mix").hint("merge"), "doc_id")
    return placed.orderBy("mix_slot", start, "doc_id").select(*docs.columns, "mix_slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, with their places in training sequences that follow the mix.

    An empty or null text is packed as its end alone.
    """
    docs = docs.withColumn("stretch", F.floor(F.col("mix_slot") / STRETCH_SLOTS))
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), SEQUENCE, stretch_col="stretch")
    return packed_in_order(pieces, SEQUENCE)


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
