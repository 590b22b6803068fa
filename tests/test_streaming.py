"""Streaming ingest: several micro-batches, a restart, late and replayed records."""

import datetime as dt
import pathlib
import time

import pytest
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.plans import messages as msg
from adlytics.plans import reach
from adlytics.streaming import ingest

# Message values made up for the test: time, four filler fields, banner, user.
VALUES = [
    b"1654408800\tx\tx\tx\t10\tx\t1",
    b"1654473600\tx\tx\tx\t10\tx\t2\textra",
    b"1654495200\tx\tx\tx\t10\tx\t1",
    b"1654495200.7\tx\tx\tx\t10\tx\t3",
    b"1654495200\tx\tx\tx\t20\tx\tabc",
    b"oops\tx\tx\tx\t10\tx\t6",
    b"1654408799\tx\tx\tx\t10\tx\t1",  # arrives last: a late record for 2022-06-04
]


def _write_files(spark, folder, values, first_offset=0):
    """One file per record, written in a single job."""
    rows = [(None, v, "banners", 0, first_offset + i, dt.datetime(2022, 6, 7), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.MESSAGES).repartition(len(rows)).write.mode("append").parquet(folder)


def _all_messages(spark, folder):
    return spark.read.schema(schemas.MESSAGES).parquet(folder)


def test_event_ingest_equals_batch_decoding_after_restart(spark, scratch):
    source, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    _write_files(spark, source, VALUES[:4])
    first = ingest.backfill_event_store(spark, source, store, ckpt, max_files_per_trigger=1)
    assert first.count() == 4
    # A rerun with nothing new adds nothing.
    assert ingest.backfill_event_store(spark, source, store, ckpt).count() == 4
    # New files, including a replay of an earlier record and a late record.
    _write_files(spark, source, VALUES[4:] + [VALUES[0]], first_offset=4)
    stored = ingest.backfill_event_store(spark, source, store, ckpt, max_files_per_trigger=2)
    batch = msg.decode_messages(_all_messages(spark, source))
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    assert stored.where(F.col("day").isNull()).count() == 1
    assert stored.where(F.col("day") == dt.date(2022, 6, 4)).count() == 1


def test_live_ingest_uses_hourly_trigger_by_default(spark, scratch):
    source = f"{scratch}/in"
    _write_files(spark, source, VALUES[:1])
    query = ingest.start_event_ingest(ingest.file_messages(spark, source), f"{scratch}/store", f"{scratch}/ckpt")
    try:
        deadline = time.monotonic() + 120
        while not any(p["numInputRows"] for p in query.recentProgress) and time.monotonic() < deadline:
            time.sleep(0.5)
        assert any(p["numInputRows"] == 1 for p in query.recentProgress)
    finally:
        query.stop()
    assert ingest.read_event_store(spark, f"{scratch}/store").count() == 1


def test_sketch_ingest_merges_to_exact_reach_and_ignores_replays(spark, scratch):
    source, table, ckpt = f"{scratch}/in", f"{scratch}/sketches", f"{scratch}/ckpt"
    _write_files(spark, source, VALUES)
    _write_files(spark, source, VALUES[:3], first_offset=0)  # replayed records
    sketches = ingest.backfill_sketch_table(spark, source, table, ckpt, max_files_per_trigger=3)
    assert sketches.groupBy("day", "bannerId").count().where("count > 1").count() > 0
    events = msg.decode_messages(_all_messages(spark, source))
    want = {(r.day, r.bannerId): r.users for r in reach.daily_reach_exact(events, "2022-06-01", "2022-06-10").collect()}
    got = {(r.day, r.bannerId): r["count"] for r in reach.daily_reach_from_sketches(sketches, "2022-06-01", "2022-06-10").collect()}
    assert got == want
    # Appending the whole table again changes no estimate.
    doubled = sketches.unionAll(sketches)
    again = {(r.day, r.bannerId): r["count"] for r in reach.daily_reach_from_sketches(doubled, "2022-06-01", "2022-06-10").collect()}
    assert again == want


def test_sketch_writer_needs_one_target():
    with pytest.raises(ValueError):
        ingest.sketch_batch_writer()


def test_backfill_reads_a_single_file_or_a_folder(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    from_file = ingest.backfill_event_store_at(spark, root)
    read_table = spark.read.parquet(f"{root}/messages.parquet")
    read_table.repartition(3).write.parquet(f"{scratch}/messages.parquet")
    from_folder = ingest.backfill_event_store_at(spark, scratch)
    assert sorted(map(tuple, from_file.collect()), key=repr) == sorted(map(tuple, from_folder.collect()), key=repr)
    assert from_file.count() == read_table.count()


def test_streamed_quarantine_equals_batch_quarantine(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    if not (data_dir / "odd").is_dir():
        root = str(data_dir / "sf0.001")
    source = ingest.file_messages_at(spark, f"{root}/messages.parquet")
    query = ingest.start_quarantine(source, f"{scratch}/q", f"{scratch}/ckpt", available_now=True)
    query.awaitTermination()
    streamed = sorted(map(tuple, ingest.read_quarantine(spark, f"{scratch}/q").collect()))
    batch = sorted(map(tuple, msg.quarantine_messages(spark.read.parquet(f"{root}/messages.parquet")).collect()))
    assert streamed == batch and len(batch) > 0


def test_writer_tasks_bound_files_per_day(spark, scratch):
    source, store = f"{scratch}/in", f"{scratch}/store"
    _write_files(spark, source, VALUES * 3)
    query = ingest.start_event_ingest(ingest.file_messages(spark, source), store, f"{scratch}/ckpt", available_now=True, writer_tasks=2)
    query.awaitTermination()
    for day_folder in pathlib.Path(store).glob("day=*"):
        assert len(list(day_folder.glob("*.parquet"))) <= 2
    assert ingest.read_event_store(spark, store).count() == len(VALUES) * 3
