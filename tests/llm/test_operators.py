"""Each operator against a brute-force version or an exact round trip, on made-up rows with odd ones among them."""

import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlytics.llm.exact_dedup import BASES, PRIME, Fingerprint, combine, exact_duplicates
from adlytics.llm.language_model import score_documents
from adlytics.llm.mixing import block_order, mixed
from adlytics.llm.near_dedup import near_duplicates
from adlytics.llm.packing import packed, shortest_pack_first, token_pieces
from adlytics.llm.quality import document_quality
from adlytics.llm.repeated_text import without_repeats
from adlytics.llm.secret_scan import find_secrets
from adlytics.llm.top_k_search import top_k_search
from adlytics.llm.warc import parse_record, read_records, write_archives

SCHEMA = "doc_id bigint, text string, source string, chunk int, id string, component string"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, nulls, empty, very short and long texts."""
    rng = random.Random(3)
    words = ["the", "of", "rain", "hill", "Über", "stone", "river", "night,", "old.", "été", "walks", "sea"] + [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=25))
    near = []
    for _ in range(30):
        w = base[0].split() + base[1].split()
        w[rng.randrange(len(w))] = "changed"
        near.append(" ".join(w))
    odd = [None, "", " \n\t", "one", "one two", "One  TWO", "a b", "x" * 5000, " ".join(rng.choices(words, k=9000))]
    return base + near + [f"{x} {passage} {y}" for x, y in zip(base[2:9], base[9:16], strict=True)] + base[:5] + [base[3].replace(" ", "\n ")] + odd


@pytest.fixture(scope="module")
def texts():
    return {i * 7 % 1009: x for i, x in enumerate(_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, None if i % 11 == 0 else f"s{i % 3}", 1, "x", None) for i, x in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_combine():
    data = random.Random(1).randbytes(100_000)
    make = Fingerprint(PRIME, BASES[:1])
    for cut in (0, 1, 8192, 50_001, len(data)):
        assert combine(make.of(data[:cut]), make.of(data[cut:]), len(data) - cut, BASES[0]) == make.of(data)


@pytest.mark.parametrize("prime", [PRIME, 3])
def test_exact_duplicates(docs, texts, empty, prime):
    groups = defaultdict(list)
    for i, x in texts.items():
        groups["".join((x or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r"))))].append((-len(x or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_duplicates(docs, prime=prime).collect()} == expected
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    sets = {}
    for i, x in texts.items():
        w = (x or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    top = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((top[a], top[b]))
                top = {i: low if t == high else t for i, t in top.items()}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, len(s), top[i], top[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_without_repeats(docs, texts, empty):
    words = {i: (texts[i] or "").encode().split() for i in sorted(texts)}
    first, expected = {}, set()
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected.add((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    assert {tuple(r) for r in without_repeats(docs).collect()} == expected
    assert without_repeats(empty).count() == 0


def test_packing(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packed(token_pieces(docs, path, 64), 64).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, x in texts.items():
        ids = np.frombuffer(b"".join(p for _, p in sorted(by_doc[i])), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(x or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packed(token_pieces(empty, path, 64), 64).count() == 0
    counts = {5: 7, 3: 9, 2: 30, 8: 4}
    assert Counter({k: n for k, n in counts.items()}) == sum((Counter({length: n}) for length, _, n, _, _ in shortest_pack_first(counts, 8)), Counter())


@pytest.mark.parametrize("weights", [[1 / 3] + [2 / 57] * 19, [5.0, 1.0, 0.3, 1e-4], [1.0 + i % 7 for i in range(1500)]])
def test_every_source_stays_within_a_block_of_its_exact_share(weights):
    n = 20_000
    shares = np.array(weights) / sum(weights)
    # Sources as large as their shares, and one block more, so that none runs out in the first n slots.
    order = block_order(weights, [math.ceil(n * x) + 1 for x in shares])
    done = np.zeros(len(weights))
    for t, source in enumerate(order[:n], 1):
        done[source] += 1
        if t % 7 == 0 or len(weights) < 100:
            assert np.abs(done - t * shares).max() < 1 + 1e-5
    assert np.bincount(order).tolist() == [math.ceil(n * x) + 1 for x in shares]


def test_sources_that_run_out_leave_their_part_to_the_others():
    order = block_order([2.0, 1.0, 1.0, None], [10, 100, 100, 3])
    assert np.bincount(order).tolist() == [10, 100, 100, 3]
    late = np.cumsum(order[40:] == 1) - np.arange(1, len(order) - 39) / 2
    assert np.abs(late).max() <= 2


def test_mix_holds_every_document_once(spark, docs, texts, empty):
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 1.0), ("s2", 0.3), (None, None)], "source string, weight double")
    rows = mixed(docs, weights, block_chars=500).where("slot >= 0").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sources = defaultdict(set)
    for r in rows:
        sources[r.slot].add(r.source)
    assert all(len(x) == 1 for x in sources.values())
    assert mixed(empty, weights).count() == 0
    with pytest.raises(ValueError, match="no weight"):
        mixed(docs, weights.where("source = 's0'"))


def test_archive_round_trip(spark, scratch, empty):
    big = "é" * 700
    html = {1: None, 2: "", 3: big, 4: big, 5: big, 6: "small", 7: "small", 8: "\r\n\r\nWARC/1.1\r\n" * 100}
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.test/{i}\r\nX: y", h, 0) for i, h in html.items()], "page_id bigint, url string, html string, size int")
    index = write_archives(pages, f"{scratch}/a")
    row = index.where("page_id = 8").first()
    with open(f"{scratch}/a/{row.file}", "rb") as file:
        file.seek(row.offset)
        assert parse_record(gzip.decompress(file.read(row.length)))["payload"] == html[8].encode()
    for r in read_records(index, f"{scratch}/a").collect():
        data = (html[r.page_id] or "").encode()
        refers = 5 if r.page_id in (3, 4) else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha1(data).hexdigest(), refers)
        assert (r.payload is None) == (r.record_type == "revisit") == (refers is not None)
    assert read_records(write_archives(pages.limit(0), f"{scratch}/b"), f"{scratch}/b").count() == 0


def test_top_k(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=6).round(2).tolist() for i in range(60)} | {i: [0.5] * 6 for i in range(60, 90)}
    rows = [*vectors.items(), (100, None), (101, [None] * 6), (102, [math.nan] * 6), (103, [math.inf] * 6)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, low int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 90, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in top_k_search(table, F.col("id") % 10 == 0, 5).collect()} == expected
    assert {tuple(r)[:3] for r in top_k_search(table.where("vec_id in (0, 1)"), F.col("id") == 0, 5).collect()} == {(0, 1, 1)}
    assert top_k_search(table.limit(0), F.col("id") == 0, 5).count() == 0


def test_quality_on_held_out_rows(spark, empty):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["rain", "on", "the", "hill.", "stone"] if i % 2 else ["$$$", "###a", "9|9", "!!"], k=rng.randint(5, 60)))) for i in range(400)] + [(400, None)]
    docs, labels = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(i, i % 2, 1) for i in range(400)] + [(9999, None, None)], "doc_id bigint, quality int, text int")
    found = document_quality(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 401 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)
    assert document_quality(docs, labels.limit(0)).count() == 401 and document_quality(empty, labels).count() == 0


def test_language_model_counts(docs, texts, empty):
    words = {i: [*(x or "").encode().lower().split(), None] for i, x in texts.items()}
    count = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = sum(count.values())
    for r in score_documents(docs).collect():
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws))
        assert math.isfinite(r.score) and r.score <= 0
    assert score_documents(empty).count() == 0


def test_secrets(spark, empty):
    """The credentials here are random digits made up for the test."""
    rng = random.Random(8)
    secrets = {i: f"{rng.getrandbits(160):040x}" for i in range(0, 60, 2)}
    rows = [(i, f'the long river token = "{secrets[i]}" and more' if i in secrets else f"the incomprehensibilities of 12345678901234567890 river {i}") for i in range(60)] + [(60, None), (61, "")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.secret) for r in found} == set(secrets.items())
    assert find_secrets(empty).count() == 0


def test_secrets_assigned_to_names(spark):
    """The credentials here are random characters made up for the test."""
    rng = random.Random(9)
    forms = ["API_KEY={}", "aws_secret_access_key={}", "password: {}", 'db_password = "{}"', "accessToken='{}',", "user=river&pwd={}&page=2"]
    secrets = {i: "".join(rng.choices("abcdefghkmXYZ", k=4)) + rng.choice("!#%") + "".join(rng.choices("23456789", k=3)) + "q" for i in range(0, 120, 2)}
    rows = [(i, f"the river {forms[i // 2 % 6].format(secrets[i])} and more" if i in secrets else f"the incomprehensibilities of 12345678901234567890 river: {i}") for i in range(120)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.secret) for r in found} == set(secrets.items())
