"""Reports brought up to date always equal those of a full run, on made-up day folders."""

import pytest
from pyspark.sql import functions as F

from adlytics.plans import refresh
from adlytics.plans.impressions import banner_daily_views, banner_monthly_views
from adlytics.sources.parquet import scan_dated_folders
from tests.oracle import rows, same_rows


def _write(spark, parent, label, users, mode="overwrite"):
    table = spark.range(users).selectExpr("cast(id % 3 AS int) AS bannerId", "nullif(id, 2) AS guid", "cast('a.test' AS binary) AS domain", "id % 5 = 4 AS click_or_view", "timestamp'2019-01-01' AS time")
    table.coalesce(1).write.mode(mode).parquet(f"{parent}/log_{label}")


def _remove(spark, path):
    """Removes a folder that the test has written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _check(spark, parent, reports):
    full = scan_dated_folders(spark, parent)
    same_rows(rows(refresh.read_refreshed(spark, reports, "daily").collect()), rows(banner_daily_views(full).collect()))
    same_rows(rows(refresh.read_refreshed(spark, reports, "monthly").collect()), rows(banner_monthly_views(full).collect()))


def test_only_changed_days_are_redone(spark, scratch, monkeypatch):
    parent, reports = f"{scratch}/days", f"{scratch}/reports"
    for label, users in (("2019_01_30", 10), ("2019_01_31", 20), ("2019_02_01", 30)):
        _write(spark, parent, label, users)
    refreshed = lambda: refresh.refresh_reports(spark, parent, reports)
    assert refreshed() == ["2019_01_30", "2019_01_31", "2019_02_01"]
    _check(spark, parent, reports)
    assert refreshed() == []

    _write(spark, parent, "2019_01_31", 25)
    _write(spark, parent, "2019_02_02", 5)
    # A run that fails before its end leaves the old reports, and the next one starts over.
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "monthly_from_daily", lambda *a, **k: 1 / 0)
        old = rows(refresh.read_refreshed(spark, reports, "daily").collect())
        with pytest.raises(ZeroDivisionError):
            refreshed()
    same_rows(rows(refresh.read_refreshed(spark, reports, "daily").collect()), old)
    assert refreshed() == ["2019_01_31", "2019_02_02"]
    _check(spark, parent, reports)

    for label in ("2019_02_01", "2019_02_02"):
        _remove(spark, f"{parent}/log_{label}")
    _write(spark, parent, "2019_01_30", 4, mode="append")
    assert refreshed() == ["2019_01_30", "2019_02_01", "2019_02_02"]
    _check(spark, parent, reports)
    # The untouched day is still the one that the second complete run wrote.
    held = spark.read.parquet(f"{reports}/daily").where("date = '2019_01_31'").select(F.count_distinct("run")).first()[0]
    assert held == 3

    for label in ("2019_01_30", "2019_01_31"):
        _remove(spark, f"{parent}/log_{label}")
    assert refreshed() == ["2019_01_30", "2019_01_31"]
    assert refresh.read_refreshed(spark, reports, "daily").count() == refresh.read_refreshed(spark, reports, "monthly").count() == 0
    assert refreshed() == []
