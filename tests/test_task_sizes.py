"""Tables that grow are dealt to more tasks, not to larger ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.operators import tasks
from adlytics.plans import audience, impressions, reach_store

NOON = dt.datetime(2019, 1, 7, 12)


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)


def _tasks(df):
    """How many tasks hold rows of the result."""
    return df.groupBy(F.spark_partition_id()).count().count()


def _impressions(spark, n):
    return spark.createDataFrame([(g % 7, g, b"a.example", False, NOON, "2019_01_07") for g in range(n)], "bannerId int, guid bigint, domain binary, click_or_view boolean, time timestamp, date string")


def test_attribution_has_a_task_for_each_so_many_rows(spark, small_tasks):
    views = spark.range(3000).select(
        F.col("id").alias("guid"), F.lit(NOON + dt.timedelta(hours=1)).alias("time"), F.lit(b"a.example").alias("domain"), F.lit(b"").alias("refer")
    )
    assert _tasks(audience.user_visits(views)) == 30
    found = audience.visit_attribution(views, _impressions(spark, 2000))
    assert _tasks(found) == 50
    assert found.where("bannerId = guid % 7").count() == 2000


def test_summary_copies_rows_in_a_task_for_each_so_many(spark, small_tasks):
    plan = impressions.impression_summary(_impressions(spark, 3000))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt and all(", 30)" in line for line in dealt)


def test_stored_users_of_small_banners_take_little_room(spark, scratch):
    events = spark.range(20_000).selectExpr("cast(id % 5000 AS int) AS bannerId", "id * 7 AS guid", "date'2022-06-01' AS day")
    reach_store.add_to_reach_store(events, f"{scratch}/store")
    held = spark.read.parquet(f"{scratch}/store/days").agg(F.sum(F.octet_length(F.col("bits").cast("string")))).first()[0]
    assert held <= 20 * 20_000
    got = reach_store.reach_from_store(spark, f"{scratch}/store", [("2022-06-01", "2022-06-02")])
    assert got.where("users = 4").count() == 5000
