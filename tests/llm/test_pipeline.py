"""The corpus pipeline's stages, on made-up texts."""

import random
from collections import defaultdict

import pytest

from corpus_pipeline import SEQUENCE, STAGES, drop_exact_copies, drop_near_copies, keep_quality, mix_sources, pack_sequences, run


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    """One changed word of 100 touches 5 of 96 shingles, so two changes give 86 shared of 106 (0.81) and three 81 of 111 (0.73)."""
    words = [f"w{i}" for i in range(100)]
    changed = lambda places: " ".join("changed" if i in places else x for i, x in enumerate(words))
    other = lambda name: changed(()).replace("w", name)
    rows = [(1, changed(())), (2, changed((20, 60))), (3, other("v")), (4, changed((20, 50, 80)).replace("w", "v"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [1, 3, 4]


def test_sequences_follow_the_mix(spark, scratch):
    """Two sources of equal size, one of long and one of short texts, have equal parts of every quarter of the sequences."""
    text = lambda i, n: " ".join(f"river{(i + k) % 90}" for k in range(n))
    rows = [(i, "long", text(i, 5000)) for i in range(100)] + [(i, "short", text(i, 50 + i % 100)) for i in range(100, 5100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(4)
    mix_sources(spark, docs, "").write.parquet(f"{scratch}/mix")
    found = pack_sequences(spark, spark.read.parquet(f"{scratch}/mix"), "").select("doc_id", "start", "length", "sequence_id", "offset").collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= SEQUENCE
    assert {r.doc_id for r in found} == {i for i, _, _ in rows}
    assert sum(r.length for r in found) > 0.97 * SEQUENCE * len(sequences)
    for quarter in range(4):
        part = [r for r in found if r.sequence_id * 4 // len(sequences) == quarter]
        assert 0.4 < sum(r.length for r in part if r.doc_id < 100) / sum(r.length for r in part) < 0.6


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up documents, half of them junk, with labels; the columns have names that stages use as well."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(4)
    good, junk = ["rain", "on", "the", "hill.", "stone", "walks,", "river", "and"], ["$$$", "###a", "9|9", "!!", "%%"]
    rows = [(i, " ".join(rng.choices(good if i % 2 else junk, k=rng.randint(20, 90)))) for i in range(300)]
    rows += [(400 + i, rows[i][1].replace(" ", "\n")) for i in (1, 3)] + [(500, None), (501, ""), (502, " ")]
    names = "doc_id bigint, text string, source string, start int, mix_slot string, slot int, n int, component_id string, stretch int, chunk int, score string"
    table = [(i, x, None if i % 7 == 0 else f"s{i % 3}", 1, "x", 1, 1, "x", 1, 1, "x") for i, x in rows]
    spark.createDataFrame(table, names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, None) for i in range(300)] + [(9999, None, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_on_odd_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everything = ids(docs)
    good = {i for i in range(300) if i % 2} | {401, 403}
    kept = keep_quality(spark, docs, root)
    assert kept.columns == docs.columns and len((ids(kept) ^ good) - {500, 501, 502}) <= 5
    # Copies are as long as the first ones, so these stay, and so does the longest text of white space.
    assert ids(drop_exact_copies(spark, docs, root)) == everything - {401, 403, 500, 501}
    assert {500, 501, 502} <= ids(drop_near_copies(spark, docs, root)) <= everything - {401, 403}
    mix = mix_sources(spark, docs, root)
    assert set(mix.columns) == set(docs.columns) and ids(mix) == everything
    assert ids(pack_sequences(spark, mix, root)) == everything


def test_stages_on_no_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.count() == 0
    assert pack_sequences(spark, docs, root).count() == 0


def test_run(spark, root):
    packed = run(spark, root).select("doc_id", "sequence_id", "offset", "length").collect()
    found = {r.doc_id for r in packed} - {500, 501, 502}
    assert len(found) > 120 and sum(i % 2 for i in found) >= len(found) - 3 and not found & {401, 403}
