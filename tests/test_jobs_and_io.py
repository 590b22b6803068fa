"""Readers, writers and batch jobs, through real writes in fresh folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.operators.union import union_all, union_by_name
from adlytics.plans import impressions as imp
from adlytics.plans import jobs, reach
from adlytics.plans import pageviews as pv
from adlytics.sinks.parquet import write_day_folders, write_event_store, write_report
from adlytics.sources.parquet import read_report, read_table, register_tables, scan_dated_folders, scan_day_range, scan_parquet
from tests.oracle import duck, rows, same_rows

START, END = dt.date(2022, 5, 28), dt.date(2022, 6, 4)


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_dated_folders_round_trip_with_varying_column_order(spark, root, scratch):
    df = read_table(spark, root, "impressions")
    names = [f.name for f in schemas.IMPRESSIONS_IN_DAY_FOLDER.fields]
    for i, label in enumerate(["2019_01_01", "2019_01_02", "2019_02_03"]):
        order = names[i:] + names[:i]
        df.where(F.col("date") == label).select(*order).write.parquet(f"{scratch}/logs_{label}")
    got = scan_dated_folders(spark, scratch)
    want = df.where(F.col("date").isin("2019_01_01", "2019_01_02", "2019_02_03"))
    same_rows(rows(got.collect()), rows(want.collect()))
    assert scan_dated_folders(spark, f"{scratch}/none").schema == schemas.IMPRESSIONS


def test_partitioned_day_folders_are_read_whole(spark, root, scratch):
    df = read_table(spark, root, "impressions")
    write_day_folders(df, scratch)
    same_rows(rows(scan_dated_folders(spark, scratch).collect()), rows(df.collect()))


def test_scan_parquet_reads_only_the_glob(spark, root, scratch):
    df = read_table(spark, root, "pageviews")
    df.repartition(3).write.parquet(f"{scratch}/a/x")
    df.limit(7).write.parquet(f"{scratch}/b/x")
    read_table(spark, root, "impressions").write.parquet(f"{scratch}/c")
    got = scan_parquet(spark, f"{scratch}/*/x/*.parquet")
    assert got.count() == df.count() + 7


def test_day_range_prunes_partitions(spark, root, scratch):
    events = read_table(spark, root, "banner_events")
    write_event_store(events, scratch)
    got = scan_day_range(spark, scratch, START, END)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2022-05-28" in plan
    same_rows(rows(got.collect()), rows(reach.filter_day_range(events, START, END).collect()))
    assert scan_day_range(spark, scratch, END, START).count() == 0
    assert scan_day_range(spark, scratch, "2030-01-01", "2030-01-02").count() == 0
    assert spark.read.parquet(scratch).where("day IS NULL").count() == events.where("day IS NULL").count()


def test_overwrite_replaces_folder(spark, root, scratch):
    daily = imp.banner_daily_views_at(spark, root)
    write_report(daily, f"{scratch}/r")
    write_report(daily.where(F.col("date").startswith("2019_02")), f"{scratch}/r")
    same_rows(rows(spark.read.parquet(f"{scratch}/r").collect()), rows(daily.where(F.col("date").startswith("2019_02")).collect()))


def test_read_report_restores_order_and_text(spark, root, scratch):
    write_report(imp.banners_by_domain_at(spark, root).repartition(4), f"{scratch}/r")
    got = read_report(spark, f"{scratch}/r", "numBannerId", ["domain"]).collect()
    assert [r.numBannerId for r in got] == sorted((r.numBannerId for r in got), reverse=True)
    assert all(r.domain is None or isinstance(r.domain, str) for r in got)


def test_unions_keep_duplicates(spark, root):
    df = read_table(spark, root, "impressions")
    parts = [df.where(F.col("date") < "2019_01_15"), df.where(F.col("date") >= "2019_01_15").select(*reversed(df.columns))]
    same_rows(rows(union_by_name(parts, schemas.IMPRESSIONS).collect()), rows(df.collect()))
    assert union_by_name([], schemas.IMPRESSIONS, spark).count() == 0
    events = read_table(spark, root, "banner_events")
    assert union_all(events, events).count() == 2 * events.count()


def test_pageview_job_reruns_replace_reports(spark, root, scratch, data_dir):
    first = {r.report: r.row_count for r in jobs.pageview_reports_job(spark, f"{root}/pageviews.parquet", scratch).collect()}
    again = {r.report: r.row_count for r in jobs.pageview_reports_job(spark, f"{root}/pageviews.parquet", scratch).collect()}
    assert first == again == {"top_domains": 5, "top_locations": 5, "referrer_share": 2}


def test_impression_job_reads_day_folders(spark, root, scratch):
    write_day_folders(read_table(spark, root, "impressions"), f"{scratch}/in")
    got = {r.report: r.row_count for r in jobs.impression_reports_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    from adlytics.plans.impressions import IMPRESSION_REPORT_COUNTS_SQL

    want = dict(duck(root).sql(IMPRESSION_REPORT_COUNTS_SQL).fetchall())
    assert got == want
    monthly = spark.read.parquet(f"{scratch}/out/banner_monthly_views")
    same_rows(rows(monthly.collect()), rows(imp.banner_monthly_views_at(spark, root).collect()))


def test_reach_job_validates_dates_and_matches_exact(spark, root, scratch):
    with pytest.raises(ValueError):
        jobs.banner_reach_job(spark, scratch, "2022-05-28", "June 4")
    with pytest.raises(SystemExit):
        jobs.main(["reach", "--store", scratch, "--start", "2022/05/28", "--end", "2022-06-04"])
    write_event_store(read_table(spark, root, "banner_events"), f"{scratch}/store")
    sketches = reach.daily_sketches_at(spark, root)
    out, daily = jobs.banner_reach_job(spark, f"{scratch}/store", START, END, sketches)
    exact = {r.bannerId: r["count"] for r in reach.banner_reach_exact_at(spark, root, START, END).collect()}
    got = out.collect()
    assert {r.bannerId: r.exact_users for r in got} == exact
    assert all(abs(r.hll_users - r.exact_users) <= max(2, 0.03 * r.exact_users) for r in got)
    assert daily.count() == reach.daily_reach_exact_at(spark, root, START, END).count()


def test_compaction_keeps_every_answer(spark, root, scratch):
    events = read_table(spark, root, "banner_events")
    halves = [events.where(F.xxhash64(*events.columns) % 2 == i) for i in (0, 1)]
    table = reach.daily_sketches(halves[0]).unionAll(reach.daily_sketches(halves[1])).unionAll(reach.daily_sketches(halves[0]))
    compacted = jobs.compact_sketch_table(spark, table, f"{scratch}/compacted")
    assert compacted.count() == compacted.select("day", "bannerId").distinct().count()
    assert compacted.count() == table.select("day", "bannerId").distinct().count()
    before = {(r.day, r.bannerId): r["count"] for r in reach.daily_reach_from_sketches(table, START, END).collect()}
    after = {(r.day, r.bannerId): r["count"] for r in reach.daily_reach_from_sketches(compacted, START, END).collect()}
    assert before == after
    same_rows(rows(reach.reach_from_sketches(table, START, END).collect()), rows(reach.reach_from_sketches(compacted, START, END).collect()))
    with pytest.raises(Exception):
        jobs.compact_sketch_table(spark, table, f"{scratch}/compacted")


def test_compaction_switches_catalog_table_after_write(spark, root, scratch):
    table = reach.daily_sketches_at(spark, root)
    jobs.compact_sketch_table(spark, table.unionAll(table), f"{scratch}/v1", table_name="sketches_compaction_test")
    first = spark.table("sketches_compaction_test").count()
    jobs.compact_sketch_table(spark, spark.table("sketches_compaction_test"), f"{scratch}/v2", table_name="sketches_compaction_test")
    assert spark.table("sketches_compaction_test").count() == first == table.count()
    spark.sql("DROP TABLE sketches_compaction_test")


def test_reach_command_line_writes_reports(spark, root, scratch):
    write_event_store(read_table(spark, root, "banner_events"), f"{scratch}/store")
    reach.daily_sketches_at(spark, root).write.parquet(f"{scratch}/sketches")
    code = jobs.main(
        ["reach", "--store", f"{scratch}/store", "--start", "2022-05-28", "--end", "2022-06-04", "--sketches", f"{scratch}/sketches", "--output", f"{scratch}/out"]
    )
    assert code == 0
    written = spark.read.parquet(f"{scratch}/out/banner_reach")
    exact = {r.bannerId: r["count"] for r in reach.banner_reach_exact_at(spark, root, START, END).collect()}
    assert {r.bannerId: r.exact_users for r in written.collect()} == exact
    assert spark.read.parquet(f"{scratch}/out/banner_daily_reach").count() == reach.daily_reach_exact_at(spark, root, START, END).count()


def test_report_commands_write_their_folders(spark, root, scratch):
    assert jobs.main(["pageviews", "--input", f"{root}/pageviews.parquet", "--output", f"{scratch}/pv"]) == 0
    assert spark.read.parquet(f"{scratch}/pv/referrer_share").count() == 2
    write_day_folders(read_table(spark, root, "impressions"), f"{scratch}/days")
    assert jobs.main(["impressions", "--input", f"{scratch}/days", "--output", f"{scratch}/imp"]) == 0
    same_rows(
        rows(spark.read.parquet(f"{scratch}/imp/banners_by_domain").collect()),
        rows(imp.banners_by_domain_at(spark, root).collect()),
    )


def test_registered_views_answer_sql(spark, root):
    views = register_tables(spark, root, prefix="t_")
    assert views == ["t_impressions", "t_pageviews", "t_messages", "t_banner_events"]
    got = spark.sql("SELECT count(*) AS n FROM t_pageviews WHERE locid > 1").collect()[0].n
    assert got == pv.filter_valid_location_at(spark, root).count()
    for view in views:
        spark.catalog.dropTempView(view)
