"""Distributed ranks and top-k, sketch accuracy, and the shape of physical plans."""

import pytest
from pyspark.sql import functions as F

from adlytics.operators.order import order_columns, top_k, with_rank
from adlytics.plans import impressions as imp
from adlytics.plans import pageviews as pv
from adlytics.plans import reach
from adlytics.sources.parquet import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_is_gapless_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("m"), F.col("id").alias("k"))
    ranked = with_rank(df, order_columns("m", ["k"]), num_partitions=13).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    expected = sorted(((r.m, r.k) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r.m, r.k) for r in ranked] == expected


def test_cut_with_ranks(spark):
    df = spark.range(0, 300).select((F.col("id") % 7).alias("m"), F.col("id").alias("k"))
    cut = top_k(df, "m", ["k"], 50, rank_col="rank").collect()
    assert len(cut) == 50 and [r["rank"] for r in cut] == list(range(1, 51))
    assert all(r.m == 6 for r in cut[:42]) and cut[42].m == 5 and cut[42].k == 5


def test_top_k_zero_and_all(spark):
    df = spark.range(0, 20).select(F.col("id").alias("m"), F.col("id").alias("k"))
    assert top_k(df, "m", ["k"], 0).count() == 0
    assert top_k(df, "m", ["k"], -1).count() == 20
    assert top_k(df, "m", ["k"], None).count() == 20


def test_sketch_error_on_large_groups(spark):
    # 20 banners of exactly 50,000 users each: large enough that the sketches estimate.
    events = spark.range(0, 1_000_000).select(
        (F.col("id") % 20).cast("int").alias("bannerId"), F.col("id").alias("guid"), F.lit("2022-06-01").cast("date").alias("day")
    )
    got = reach.banner_reach_hll(events, "2022-06-01", "2022-06-02").collect()
    errors = [abs(r["count"] - 50_000) / 50_000 for r in got]
    assert len(got) == 20 and max(errors) < 0.03


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    root = str(data_dir / "sf0.001")
    plan = _plan(imp.banner_daily_views_at(spark, root))
    assert "Not(EqualTo(click_or_view,true))" in plan.split("PushedFilters:")[1]
    assert "ReadSchema: struct<bannerId:int,guid:bigint,click_or_view:boolean,date:string>" in plan
    plan = _plan(pv.top_locations_at(spark, root))
    assert "GreaterThan(locid,1)" in plan and "TakeOrderedAndProject" in plan
    plan = _plan(reach.banner_reach_exact_at(spark, root, "2022-05-28", "2022-06-04"))
    assert "GreaterThanOrEqual(day,2022-05-28)" in plan and "LessThan(day,2022-06-04)" in plan


def test_referrer_share_scans_once(spark, data_dir):
    plan = _plan(pv.referrer_share_at(spark, str(data_dir / "sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<refer:binary>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, r: imp.banner_monthly_reach_hll_at(s, r),
        lambda s, r: reach.rolling_reach_at(s, r),
        lambda s, r: reach.events_with_messages_at(s, r),
        lambda s, r: imp.domain_banner_distribution_at(s, r),
        lambda s, r: imp.domain_daily_reach_at(s, r),
        lambda s, r: reach.retention_at(s, r),
    ],
)
def test_no_python_evaluation(spark, data_dir, build):
    plan = _plan(build(spark, str(data_dir / "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_exact_reach_partially_aggregates_before_shuffle(spark, data_dir):
    events = read_table(spark, str(data_dir / "sf0.001"), "banner_events")
    plan = _plan(reach.banner_reach_exact(events, "2022-05-28", "2022-06-04"))
    assert plan.index("partial_count") > 0 and "hashpartitioning(bannerId" in plan
