"""Ingested rows survive restarts, old files and several queries; estimates don't depend on repeats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.functions.time import date_and_time_parts
from adlytics.operators.sketches import hll_build, hll_merged_estimate
from adlytics.plans.jobs import compact_sketch_table
from adlytics.plans.pageviews import referrer_share_daily
from adlytics.sinks.parquet import write_event_store
from adlytics.streaming.ingest import backfill_event_store, backfill_sketch_table, read_sketch_table


def _message(spark, folder, user, age_days=0):
    """One made-up record in its own file, dated ``age_days`` ago."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    now = dt.datetime(2022, 6, 5, 12)
    row = (None, bytearray(f"1654430000\ta\tb\tc\t7\td\t{user}".encode()), "t", 0, user, now, 0)
    spark.createDataFrame([row], schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        when = os.stat(f"{folder}/{name}").st_mtime - age_days * 86400
        os.utime(f"{folder}/{name}", (when, when))


def test_restart_reads_files_with_old_dates(spark, scratch):
    _message(spark, f"{scratch}/in", 1)
    backfill_event_store(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/check")
    _message(spark, f"{scratch}/in", 2, age_days=10)
    store = backfill_event_store(spark, f"{scratch}/in", f"{scratch}/store", f"{scratch}/check")
    assert sorted(r.guid for r in store.collect()) == [1, 2]
    with pytest.raises(ValueError):
        write_event_store(store, f"{scratch}/store")


def test_two_queries_and_a_compaction_share_a_sketch_table(spark, scratch):
    for k in (1, 2):
        _message(spark, f"{scratch}/in{k}", k)
        table = backfill_sketch_table(spark, f"{scratch}/in{k}", f"{scratch}/table", f"{scratch}/check{k}")
    assert table.count() == 2
    compact_sketch_table(spark, table, f"{scratch}/compacted")
    _message(spark, f"{scratch}/in3", 3)
    backfill_sketch_table(spark, f"{scratch}/in3", f"{scratch}/compacted", f"{scratch}/check3")
    merged = hll_merged_estimate(read_sketch_table(spark, f"{scratch}/compacted"), ["bannerId"]).collect()
    assert [tuple(r) for r in merged] == [(7, 3)]


def test_repeats_leave_large_estimates_alone(spark):
    views = spark.range(200_000).select((F.col("id") % 4).cast("int").alias("bannerId"), F.xxhash64("id").alias("guid"))
    once = hll_build(views, ["bannerId"])
    halves = [hll_build(views.where(F.pmod("guid", F.lit(2)) == k), ["bannerId"]) for k in (0, 1)]
    expected = sorted(map(tuple, hll_merged_estimate(once, ["bannerId"]).collect()))
    assert all(abs(n - 50_000) < 1_500 for _, n in expected)
    for table in (once.unionAll(once), hll_build(views.unionAll(views), ["bannerId"]), halves[0].unionAll(halves[1]).unionAll(halves[0])):
        assert sorted(map(tuple, hll_merged_estimate(table, ["bannerId"]).collect())) == expected


def test_clock_change_of_the_session_zone_plays_no_part(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([(1647138600,)], "s bigint").select(*date_and_time_parts("s")).first()
        views = spark.createDataFrame([(1647138600, "http://google.com/"), (1647129599, None)], "s bigint, refer string")
        daily = referrer_share_daily(views.select(F.timestamp_seconds("s").alias("time"), F.col("refer").cast("binary").alias("refer"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2022-03-13", "02:30:00")
    assert [tuple(r) for r in daily] == [(dt.date(2022, 3, 12), 1, 0.0, 0.0), (dt.date(2022, 3, 13), 1, 100.0, 0.0)]
