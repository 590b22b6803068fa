"""The live table of hourly views: restarts, retries, replays and late records."""

import datetime as dt
import random
from collections import Counter

from adlytics import schemas
from adlytics.sources.streams import file_messages
from adlytics.streaming.hourly import HOURLY_VIEWS_SQL, compact_hourly_views, hourly_batch_writer, hourly_views, hourly_views_at, start_hourly_views
from tests.oracle import duck, rows, same_rows

NOON = 1654344000


def _messages(spark, records):
    """Made-up records ``(partition, offset, epoch seconds, banner)``."""
    rows = [(None, bytearray(f"{t}\ta\tb\tc\t{b}\td\t1".encode()), "t", p, o, dt.datetime(2022, 6, 5), 0) for p, o, t, b in records]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def _views(table):
    return {(int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) if r.hour.tzinfo is None else int(r.hour.timestamp()), r.bannerId): r.views for r in table.collect()}


def test_equals_sql(spark, data_dir):
    root = data_dir / "sf0.01"
    same_rows(rows(hourly_views_at(spark, str(root)).collect()), rows(duck(root).sql(HOURLY_VIEWS_SQL).fetchall()))


def test_restarts_replays_and_late_records(spark, scratch):
    rng = random.Random(1)
    records = [(p, o, NOON + 60 * o - 7200 * (o % 9 == 0), p + o % 3) for p in (0, 1) for o in range(99_950, 100_080)]
    expected = Counter((t // 3600 * 3600, b) for _, _, t, b in records)
    table, source = f"{scratch}/table", f"{scratch}/in"

    def run(checkpoint):
        start_hourly_views(file_messages(spark, source, max_files_per_trigger=1), table, f"{scratch}/{checkpoint}", available_now=True).awaitTermination()

    late = records[::7]
    first = [r for r in records if r not in late]
    for part in (first[:90], first[80:] + first[:20]):
        _messages(spark, part).coalesce(1).write.mode("append").parquet(source)
        run("a")
    # Late offsets fill the gaps, among replays of what came long before.
    _messages(spark, rng.sample(records, 60) + late + late).coalesce(1).write.mode("append").parquet(source)
    run("a")
    assert _views(spark.createDataFrame(hourly_views(spark, table).collect())) == expected
    run("a")
    run("from-the-start")
    assert _views(hourly_views(spark, table)) == expected
    assert _views(compact_hourly_views(spark, table, f"{scratch}/compact")) == expected
    # Both partitions are complete, so one range is left for each of their two blocks.
    assert spark.read.parquet(f"{scratch}/compact/seen").count() == 4


def test_a_retried_batch_counts_once(spark, scratch):
    write = hourly_batch_writer(f"{scratch}/table")
    for batch, offsets in ((0, range(5)), (1, range(3, 9)), (1, range(3, 9))):
        write(_messages(spark, [(0, o, NOON, 7) for o in offsets]), batch)
    assert _views(hourly_views(spark, f"{scratch}/table")) == {(NOON, 7): 9}


def test_unreadable_times_are_left_out(spark, scratch):
    hourly_batch_writer(f"{scratch}/table")(_messages(spark, [(0, 1, "soon", 7), (0, 2, "", 7), (0, 3, -NOON * 100_000, 7), (0, 4, -1, "x")]), 0)
    assert _views(hourly_views(spark, f"{scratch}/table")) == {(-3600, None): 1}
