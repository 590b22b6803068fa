"""The secret scan on kinds of findings that it has not learnt from. All credentials here are made up."""

import random
import string

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from adlytics.llm import secret_scan as scan
from adlytics.llm.findings import kinds

HELD_OUT = (("bare token", "placeholder"), ("mixed key", "long name"), ("prefixed key", "key of data"), ("bearer token", "long word"))


@pytest.fixture(scope="module")
def words(spark):
    rng = random.Random(1)
    return spark.createDataFrame([("".join(rng.choices("aeinrst", k=rng.randint(4, 9))),) for _ in range(500)], "word string").distinct().cache()


@pytest.mark.parametrize("left_out", HELD_OUT, ids="-".join)
def test_kinds_that_were_not_learnt(spark, words, left_out):
    pieces = scan.common_pieces(words).cache()
    model = scan.train_forest(scan.labelled_findings(words, pieces, left_out, rows=4000))
    new = scan.labelled_findings(words, pieces, tuple(k for k in kinds() if k not in left_out), rows=900)
    right = (vector_to_array("probability")[1] >= 0.5) == (F.col("label") == 1)
    found = {r.kind: r.right for r in model.transform(new).groupBy("kind").agg(F.avg(right.cast("int")).alias("right")).collect()}
    assert found.keys() == set(left_out) and min(found.values()) >= 0.8


def test_findings_in_texts(spark):
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    mixed = string.ascii_letters + string.digits
    cases = {
        "random key": (1, lambda: f"api_key = {draw(mixed, 32)}"),
        "cloud key": (1, lambda: f"AKIA{draw(string.ascii_uppercase + string.digits, 16)}"),
        "token": (1, lambda: f'token = "{draw("0123456789abcdef", 40)}"'),
        "placeholder": (0, lambda: "password = changeme123"),
        "data key": (0, lambda: f"cache key: user_profile_{rng.randrange(99)}_v2"),
        "commit": (0, lambda: f"commit {draw('0123456789abcdef', 40)}"),
        "plain": (0, lambda: "the incomprehensibilities of 12345678901234567890"),
    }
    names = [name for name in cases for _ in range(40)]
    docs = spark.createDataFrame([(i, f"the long river {cases[name][1]()} and more hills") for i, name in enumerate(names)], "doc_id bigint, text string")
    reported = {r.doc_id for r in scan.find_secrets(docs).collect()}
    share = {name: sum(i in reported for i, x in enumerate(names) if x == name) / 40 for name in cases}
    assert all(share[name] >= 0.9 if label else share[name] <= 0.1 for name, (label, _) in cases.items())
