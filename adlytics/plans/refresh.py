"""Banner reports that are brought up to date after day folders were added, corrected or removed.

The job remembers the state of each day folder: its files' names, sizes and
times. A run compares these with what is there now, recomputes the reports of
the days that differ, and adds up their months anew from the daily report.

Nothing is overwritten. Each run writes its results into folders of its own,
and then one small list that says which run holds the current result of each
day and month. Readers go by the latest list. So they see the old reports until
the new ones are complete, and after a failed run the next one starts over.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.plans.impressions import banner_daily_views, monthly_from_daily
from adlytics.sources.parquet import folder_label, scan_dated_folders

# The list of results: ``state`` is that of a day's folder, null for months.
RESULTS = "number bigint, report string, label string, state string, run string"
REPORTS = {
    "daily": "date string, bannerId int, numGUID bigint, run string",
    "monthly": "month string, bannerId int, numGUID bigint, run string",
}


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def folder_states(spark: SparkSession, parent: str) -> dict[str, str]:
    """A checksum of the files' names, sizes and times for each day folder below ``parent``, by day label.

    Only the files' listing is read. The result has one entry a day.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(parent)
    file = F.concat_ws("/", F.substring_index("path", "/", -1), F.col("length").cast("string"), F.unix_micros("modificationTime").cast("string"))
    states = files.groupBy(folder_label(F.col("path")).alias("label")).agg(F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list(file))), 256).alias("state"))
    return {r.label: r.state for r in states.collect()}


def _latest(spark: SparkSession, reports_path: str) -> tuple[int, dict[tuple[str, str], tuple[str | None, str]]]:
    """The number of the latest list, and in it the folder state and run of each report and label."""
    lists = _read(spark, f"{reports_path}/results", RESULTS)
    number = lists.agg(F.max("number")).first()[0]
    if number is None:
        return 0, {}
    return number, {(r.report, r.label): (r.state, r.run) for r in lists.where(F.col("number") == number).where("label is not null").collect()}


def read_refreshed(spark: SparkSession, reports_path: str, report: str) -> DataFrame:
    """The current ``daily`` or ``monthly`` report."""
    root, key = reports_path.rstrip("/"), "date" if report == "daily" else "month"
    runs: dict[str, list[str]] = {}
    for (name, label), (_, run) in _latest(spark, root)[1].items():
        if name == report:
            runs.setdefault(run, []).append(label)
    rows = _read(spark, f"{root}/{report}", REPORTS[report])
    current = F.lit(False)
    for run, labels in runs.items():
        current = current | ((F.col("run") == run) & F.col(key).isin(labels))
    return rows.where(current).drop("run")


def refresh_reports(spark: SparkSession, day_folders_parent: str, reports_path: str) -> list[str]:
    """Bring both reports up to date with the day folders; return the labels of the days that had changed.

    The reports are ``banner_daily_views`` and its sums by month. A run without
    changes writes nothing. One job at a time may refresh a folder of reports.
    """
    root = reports_path.rstrip("/")
    number, known = _latest(spark, root)
    now = folder_states(spark, day_folders_parent)
    before = {label: state for (report, label), (state, _) in known.items() if report == "daily"}
    changed = sorted(label for label in now.keys() | before.keys() if now.get(label) != before.get(label))
    if not changed:
        return []
    run, present = uuid.uuid4().hex, [label for label in changed if label in now]
    if present:
        # Only the folders concerned are listed and read.
        days = scan_dated_folders(spark, day_folders_parent, folder_glob=f"*{{{','.join(present)}}}")
        banner_daily_views(days, ordered=False).write.parquet(f"{root}/daily/run={run}")
    results = {(report, label): x for (report, label), x in known.items() if not (report == "daily" and label in changed)}
    results |= {("daily", label): (now[label], run) for label in present}

    months = {label[:7] for label in changed}
    daily = _read(spark, f"{root}/daily", REPORTS["daily"])
    current = F.lit(False)
    for (report, label), (_, holder) in results.items():
        if report == "daily" and label[:7] in months:
            current = current | ((F.col("date") == label) & (F.col("run") == holder))
    monthly_from_daily(daily.where(current).drop("run"), ordered=False)[1].write.parquet(f"{root}/monthly/run={run}")
    left = {label[:7] for report, label in results if report == "daily"}
    results = {(report, label): x for (report, label), x in results.items() if not (report == "monthly" and label in months)}
    results |= {("monthly", month): (None, run) for month in months & left}

    # A list without results still has one row, which tells that all folders are gone.
    rows = [(number + 1, report, label, state, holder) for (report, label), (state, holder) in results.items()] or [(number + 1, None, None, None, None)]
    spark.createDataFrame(rows, RESULTS).coalesce(1).write.mode("append").parquet(f"{root}/results")
    return changed
