"""Scanning texts for credentials, with a random forest that removes false findings.

Any long run of letters, digits and the marks of base64 is a candidate, and so
is whatever is assigned to the name of a credential, however short. A random
forest, trained on labelled findings, judges it by its length, by how often it
changes between kinds of characters, by how much of it reads like words, by
signs of a path, and by the words beside it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.findings import DIGEST_NAMES, STOCK_WORDS, made_up_findings
from adlytics.llm.tables import documents_at, stored

SHORTEST = 16
SPACE = r"[ \t\n\x0B\f\r]+"
CREDENTIAL_NAMES = ("token", "key", "apikey", "api_key", "secret", "password", "passwd", "pwd", "credential", "auth", "bearer")
# A name of its own, or the last part of a longer one, as in db_password and accessToken.
NAME = rf"(?:(?<![A-Za-z])(?i:{'|'.join(CREDENTIAL_NAMES)})|(?<=[a-z0-9])(?:{'|'.join(x.capitalize() for x in CREDENTIAL_NAMES)}))"
ASSIGNED = rf"(?<={NAME}[\"'`\]]{{0,2}} ?[=:]{{1,2}}>? ?)"
# In quotes all up to the closing one, else all up to the next name=value pair or a closing mark at the end.
VALUE = r"(?:(?<=\")[^\"\s]+|(?<=')[^'\s]+|(?<=`)[^`\s]+|(?![\"'`=:>\s])(?:(?![&;,][\w.\-]+=|[\"'`)}\],;.]*$)\S)+)"
# Equals signs only end a run, so that a name and its value are not taken for one.
RUN = rf"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z0-9+/_=\-]{{{SHORTEST}}})[A-Za-z0-9+/_\-]{{{SHORTEST - 2},}}+={{0,2}}+(?![=\w])"
FOUND = rf"(?:{ASSIGNED}|{ASSIGNED[:-1]}[\"'`])){VALUE}|{RUN}"
FEATURES = ("size", "changes", "kinds", "digit_share", "vowel_share", "wordlike", "slashes", "in_path", "named", "of_digest", "assigned", "quoted", "next_is_word")
DICTIONARY_WORDS = 5000
# The forest learns from this many labelled findings of each label at most.
TRAINING_ROWS = 20_000


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, place, candidate`` and the words beside it, for each long run or assigned value in ``(doc_id, text)`` rows.

    A value ends at white space. ``place`` is the number of the word that holds it, from 0.
    """
    words = docs.select("doc_id", F.split("text", SPACE).alias("w")).where(F.size("w") > 0)
    at = lambda i: F.coalesce(F.try_element_at("w", i.cast("int")), F.lit(""))
    assigns = lambda i: at(i).contains("=") | at(i).contains(":") | F.when(i > 1, at(F.greatest(i - 1, F.lit(1)))).otherwise("").rlike("[=:]>?$")
    places = F.filter(F.sequence(F.lit(1), F.size("w")), lambda i: (F.length(F.element_at("w", i)) >= SHORTEST) | assigns(i))
    beside = lambda i: F.struct(
        (i - 1).alias("place"), F.element_at("w", i).alias("word"),
        F.when(i > 2, at(F.greatest(i - 2, F.lit(1)))).otherwise("").alias("second"), F.when(i > 1, at(F.greatest(i - 1, F.lit(1)))).otherwise("").alias("before"), at(i + 1).alias("after"),
    )
    rows = words.select("doc_id", F.explode(F.transform(places, beside)).alias("x")).select("doc_id", "x.*")
    # A word may hold several runs, as in key=value pairs joined by other marks.
    name = F.regexp_extract(F.concat_ws(" ", "second", "before", F.lit("")), rf"{NAME}[\"'`\]]{{0,2}} ?(?:[=:]{{1,2}}>?)? $", 0)
    runs = F.posexplode(F.regexp_extract_all(F.concat(name, "word"), F.lit(FOUND), F.lit(0))).alias("nth", "candidate")
    return rows.select("*", runs)


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> DataFrame:
    """The corpus's most frequent words of four letters or more, in column ``word``."""
    word = F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")
    counts = docs.select(word).where(F.length("word").between(4, 12)).groupBy("word").count()
    # In a small corpus, parts of the credentials themselves would else be among the first.
    return counts.where("count > 2").orderBy(F.desc("count"), "word").limit(words).select("word")


def common_pieces(words: DataFrame) -> DataFrame:
    """The three-letter pieces of the given words and of those that identifiers are made of; 17,576 at most."""
    stock = words.sparkSession.createDataFrame([(x,) for x in STOCK_WORDS], "word string")
    return words.unionByName(stock).select(F.explode(_pieces(F.col("word"))).alias("piece")).distinct()


def _pieces(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - 2, F.lit(1))), lambda i: F.substring(word, i, F.lit(3)))


def with_features(found: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the forest's features to candidates."""
    known = pieces.agg(F.map_from_entries(F.collect_list(F.struct("piece", F.lit(True)))).alias("known"))
    found = found.join(F.broadcast(known))
    size = F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    own = F.filter(_pieces(F.lower("candidate")), lambda x: x.rlike("^[a-z]{3}$"))
    wordlike = F.size(F.filter(own, lambda x: F.coalesce(F.try_element_at("known", x), F.lit(False)))) / F.greatest(size - 2, F.lit(1))
    name = F.concat_ws(" ", "second", "before", F.expr("substring_index(word, candidate, 1)"))
    flag = lambda x: F.coalesce(x, F.lit(False)).cast("double")
    return found.select(
        "*",
        size.cast("double").alias("size"),
        (F.length(kinds) / size).alias("changes"),
        F.size(F.array_distinct(F.split(kinds, ""))).cast("double").alias("kinds"),
        (F.length(F.regexp_replace("candidate", "[^0-9]", "")) / size).alias("digit_share"),
        (F.length(F.regexp_replace("candidate", "[^aeiouAEIOU]", "")) / size).alias("vowel_share"),
        wordlike.alias("wordlike"),
        F.length(F.regexp_replace("word", "[^/]", "")).cast("double").alias("slashes"),
        flag(F.col("word").rlike(r"^(https?:|/|\.|[\w-]+@)|\.[a-z]{2,4}$")).alias("in_path"),
        flag(name.rlike(NAME + "(?![A-Za-z])")).alias("named"),
        flag(name.rlike(rf"\b(?i:{'|'.join(DIGEST_NAMES)}|hash|sha256|uuid|id)\W*$")).alias("of_digest"),
        flag(name.rlike(r"[=:]\W*$")).alias("assigned"),
        flag(F.col("word").rlike("[\"'`]")).alias("quoted"),
        flag(F.col("after").rlike(r"^\p{L}+[.,]?$")).alias("next_is_word"),
    ).drop("known")


def labelled_findings(words: DataFrame, pieces: DataFrame, leave_out: tuple[str, ...] = (), rows: int = TRAINING_ROWS) -> DataFrame:
    """Made-up findings as candidates with features, ``kind`` and ``label``, from the corpus's common ``words``."""
    made = stored(made_up_findings(words, rows, leave_out), "made-up-findings")
    found = with_features(candidates(made), pieces).join(made.select("doc_id", "kind", "value", "label"), "doc_id")
    return found.where(F.contains("value", "candidate") | F.contains("candidate", "value")).drop("value")


def train_forest(labelled: DataFrame, trees: int = 20, seed: int = 7) -> PipelineModel | None:
    """A forest from rows with the features and ``label`` 0 or 1; None unless both labels occur.

    Of each label, ``TRAINING_ROWS`` rows are used at most, chosen by a hash.
    """
    parts = [labelled.where(F.col("label") == k).orderBy(F.xxhash64("doc_id", "place", "nth")).limit(TRAINING_ROWS).select("label", *FEATURES) for k in (0, 1)]
    rows = stored(parts[0].unionByName(parts[1]), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Credentials in all texts: ``doc_id, place, nth, secret, probability``.

    ``labelled`` holds earlier findings in the shape of ``with_features`` with a
    column ``label``. Without it, the forest learns from ``labelled_findings``.
    Null text holds nothing; without findings of both labels to learn from
    there are no results.
    """
    docs = documents_at(docs, id_col, text_col)
    words = stored(common_words(docs), "common-words")
    pieces = stored(common_pieces(words), "pieces")
    found = stored(with_features(candidates(docs), pieces), "candidates")
    model = train_forest(labelled if labelled is not None else labelled_findings(words, pieces))
    columns = ["doc_id", "place", "nth", F.col("candidate").alias("secret")]
    if model is None:
        return found.select(*columns, F.lit(0.0).alias("probability")).where(F.lit(False))
    chance = vector_to_array("probability")[1].alias("probability")
    return model.transform(found).select(*columns, chance).where(F.col("probability") >= least)


def secrets_at(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in the ``documents`` table below ``root``."""
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
