"""Batch jobs: report folders from raw logs, the reach job and sketch-table compaction."""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.order import order_columns
from adlytics.operators.sketches import hll_count
from adlytics.plans import impressions as imp
from adlytics.plans import pageviews as pv
from adlytics.plans.reach import campaign_reach, compact_sketches, daily_reach_from_sketches, reach_from_sketches, validate_range
from adlytics.plans.refresh import refresh_reports
from adlytics.session import build_session, fresh_path
from adlytics.sinks.parquet import write_report
from adlytics.sources.parquet import read_sketch_table, scan_dated_folders, scan_day_range, scan_parquet
from adlytics.sources.streams import kafka_messages
from adlytics.streaming.ingest import DEFAULT_TRIGGER, start_event_ingest, start_quarantine, start_sketch_ingest
from adlytics.streaming.hourly import start_hourly_views


def _row_counts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """One row per written folder: its name and the rows it holds, read back."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def pageview_reports_job(spark: SparkSession, pageviews_path: str, output_root: str) -> DataFrame:
    """Write the top-domain, top-location and referrer-share reports under ``output_root``.

    Each folder is replaced whole, so reruns never append copies. Each report
    reads only its own columns of the Parquet input. Files keep no row order,
    so rows are written as computed (the top-k cut needs no full sort) and
    ``read_report`` restores the order. Returns the row count of each folder.
    """
    views = scan_parquet(spark, pageviews_path)
    root = output_root.rstrip("/")
    folders = {
        "top_domains": f"{root}/top_domains",
        "top_locations": f"{root}/top_locations",
        "referrer_share": f"{root}/referrer_share",
    }
    write_report(pv.top_domains(views), folders["top_domains"])
    write_report(pv.top_locations(views), folders["top_locations"])
    write_report(pv.referrer_share(views), folders["referrer_share"])
    return _row_counts(spark, folders)


def impression_reports_job(spark: SparkSession, day_folders_parent: str, output_root: str) -> DataFrame:
    """Write the daily, monthly and per-domain banner reports from impression day folders.

    The raw folders are scanned twice, each time for its own columns: once
    for the daily report and once for the per-domain report. Both monthly
    reports are derived from the written daily report, which is one row per
    day and banner, so the raw data is never re-read for them. Files keep no
    row order, so reports are written unsorted; ``read_report`` restores it.
    """
    impressions = scan_dated_folders(spark, day_folders_parent)
    root = output_root.rstrip("/")
    folders = {
        "banner_daily_views": f"{root}/banner_daily_views",
        "banner_monthly_active_days": f"{root}/banner_monthly_active_days",
        "banner_monthly_views": f"{root}/banner_monthly_views",
        "banners_by_domain": f"{root}/banners_by_domain",
    }
    write_report(imp.banner_daily_views(impressions, ordered=False), folders["banner_daily_views"])
    daily = spark.read.parquet(folders["banner_daily_views"])
    active, monthly = imp.monthly_from_daily(daily, ordered=False)
    write_report(active, folders["banner_monthly_active_days"])
    write_report(monthly, folders["banner_monthly_views"])
    write_report(imp.banners_by_domain(impressions, ordered=False), folders["banners_by_domain"])
    return _row_counts(spark, folders)


def banner_reach_job(
    spark: SparkSession,
    store_path: str,
    start: str | dt.date,
    end: str | dt.date,
    sketch_table: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Exact and sketched reach per banner over ``[start, end)`` from the day-partitioned store.

    Dates are validated before any work. Only day partitions in range are
    read. Returns (bannerId, exact_users, hll_users) per banner, ordered by
    exact_users, and, given a sketch table, the per-day sketch reach.
    """
    lo, hi = validate_range(start, end)
    events = scan_day_range(spark, store_path, lo, hi)
    pairs = events.select("bannerId", "guid").distinct()
    reach = pairs.groupBy("bannerId").agg(
        F.count("guid").alias("exact_users"),
        hll_count("guid").alias("hll_users"),
    )
    reach = reach.orderBy(*order_columns("exact_users", ["bannerId"]))
    daily = daily_reach_from_sketches(sketch_table, lo, hi) if sketch_table is not None else None
    return reach, daily


def campaign_reach_job(
    spark: SparkSession, messages: DataFrame, table_path: str, checkpoint_path: str, start: str | dt.date, end: str | dt.date, banners: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Add newly streamed messages to a sketch table, then report a campaign's reach from it.

    A rerun with the same checkpoint goes on where the last one stopped.
    Returns the campaign's users per day and so far, and each banner's users
    over the whole range.
    """
    lo, hi = validate_range(start, end)
    start_sketch_ingest(messages, checkpoint_path, table_path=table_path, available_now=True).awaitTermination()
    sketches = read_sketch_table(spark, table_path)
    return campaign_reach(sketches, lo, hi, banners), reach_from_sketches(sketches, lo, hi, banners)


def compact_sketch_table(spark: SparkSession, sketches: DataFrame, output_path: str, table_name: str | None = None) -> DataFrame:
    """Rewrite a sketch table as one unioned sketch per (day, bannerId).

    The compacted rows go to a new folder, which must not exist; only after
    that write has fully committed is ``table_name`` (a catalog table, if
    given) switched to it, so readers see the old table or the new one, never
    a partial write. Every reach answer is unchanged, since union is exact
    and idempotent. A failed run leaves the old table in use and an
    uncommitted folder behind; run again with a new ``output_path``.
    Ingestion may go on into the new folder: the table also shows the batches
    that arrive there later. Returns the new table.
    """
    compact_sketches(sketches).write.mode("errorifexists").parquet(output_path)
    if table_name is not None:
        quoted = output_path.replace("'", "\\'")
        if spark.catalog.tableExists(table_name):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(table_name)
        else:
            spark.catalog.createTable(table_name, path=output_path, source="parquet", recursiveFileLookup="true")
    return read_sketch_table(spark, output_path)


# Entry points over a data root; outputs go under the shared work folder.


def pageview_reports_job_at(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    return pageview_reports_job(spark, f"{root.rstrip('/')}/pageviews.parquet", output_root or fresh_path(spark, "pageview-reports"))


def print_report(df: DataFrame) -> None:
    """Print every row, tab-separated, with the column names first."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


INGESTS = {
    "events": lambda messages, out, checkpoint, every: start_event_ingest(messages, out, checkpoint, every),
    "sketches": lambda messages, out, checkpoint, every: start_sketch_ingest(messages, checkpoint, table_path=out, processing_time=every),
    "quarantine": lambda messages, out, checkpoint, every: start_quarantine(messages, out, checkpoint, every),
    "hourly": lambda messages, out, checkpoint, every: start_hourly_views(messages, out, checkpoint, every),
}


def main(argv: list[str] | None = None) -> int:
    """Run the job that the first argument names; ``--help`` lists them."""
    parser = argparse.ArgumentParser(prog="adlytics")
    sub = parser.add_subparsers(dest="job", required=True)
    reach = sub.add_parser("reach", help="distinct users per banner over [start, end)")
    reach.add_argument("--store", required=True, help="day-partitioned event store")
    reach.add_argument("--start", required=True, help="first day, yyyy-MM-dd")
    reach.add_argument("--end", required=True, help="day after the last, yyyy-MM-dd")
    reach.add_argument("--sketches", help="Parquet sketch table for the per-day report")
    reach.add_argument("--banners", type=int, nargs="+", help="with --sketches: also each of these banners' users over the whole range")
    reach.add_argument("--output", help="folder for the reports; printed when absent")
    pages = sub.add_parser("pageviews", help="page-view reports")
    pages.add_argument("--input", required=True, help="Parquet path or glob")
    pages.add_argument("--output", required=True)
    banners = sub.add_parser("impressions", help="banner impression reports")
    banners.add_argument("--input", required=True, help="parent of the day folders")
    banners.add_argument("--output", required=True)
    refresh = sub.add_parser("refresh", help="banner reports, redone only for changed day folders")
    refresh.add_argument("--input", required=True, help="parent of the day folders")
    refresh.add_argument("--output", required=True, help="folder of the refreshed reports")
    stream = sub.add_parser("ingest", help="stream banner messages from Kafka until stopped")
    stream.add_argument("target", choices=INGESTS, help="what to store: decoded events, sketches, unreadable records or hourly views")
    stream.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    stream.add_argument("--topic", required=True)
    stream.add_argument("--output", required=True, help="folder of the table to append to")
    stream.add_argument("--checkpoint", required=True, help="folder that a restart resumes from")
    stream.add_argument("--every", default=DEFAULT_TRIGGER, help="time between batches")
    args = parser.parse_args(argv)

    if args.job == "reach":
        if args.banners and not args.sketches:
            parser.error("--banners needs --sketches")
        try:
            validate_range(args.start, args.end)
        except ValueError as err:
            parser.error(str(err))
    spark = build_session()
    if args.job == "reach":
        sketches = read_sketch_table(spark, args.sketches) if args.sketches else None
        reach_df, daily = banner_reach_job(spark, args.store, args.start, args.end, sketches)
        reports = {"banner_reach": reach_df}
        if sketches is not None:
            reports["banner_daily_reach"] = daily
            if args.banners:
                reports["chosen_banner_reach"] = reach_from_sketches(sketches, args.start, args.end, args.banners)
        for name, report in reports.items():
            if args.output:
                write_report(report, f"{args.output.rstrip('/')}/{name}")
            else:
                print_report(report)
    elif args.job == "ingest":
        messages = kafka_messages(spark, args.servers, args.topic)
        INGESTS[args.target](messages, args.output, args.checkpoint, args.every).awaitTermination()
    elif args.job == "refresh":
        print("refreshed:", *refresh_reports(spark, args.input, args.output))
    elif args.job == "pageviews":
        pageview_reports_job(spark, args.input, args.output).show()
    else:
        impression_reports_job(spark, args.input, args.output).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
