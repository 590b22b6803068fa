"""Attributed visits, repeat intervals, unusual delivery and the summary of all levels."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest

from adlytics import schemas
from adlytics.plans import audience, delivery, impressions
from tests.oracle import duck, rows, same_rows

NOON = dt.datetime(2019, 1, 7, 12)


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        pytest.skip(f"no folder {request.param}")
    return folder


def test_reports_equal_sql(spark, root):
    con = duck(root)
    for got, sql in (
        (audience.visit_attribution_job_at(spark, str(root)), audience.VISIT_ATTRIBUTION_SQL),
        (delivery.unusual_delivery_at(spark, str(root)), delivery.UNUSUAL_DELIVERY_SQL.format(factor=3)),
        (impressions.impression_summary_at(spark, str(root)), impressions.IMPRESSION_SUMMARY_SQL),
    ):
        same_rows(rows(got.collect()), rows(con.sql(sql).fetchall()))


def test_quantiles_are_within_two_points_of_rank(spark, root):
    span = {"start": "2019-01-10", "end": "2019-01-24"}
    want = dict(duck(root).sql(delivery.REPEAT_INTERVALS_SQL.format(**span)).fetchall())
    got = delivery.repeat_intervals_at(spark, str(root), **span).collect()
    assert {r.bannerId: r.intervals for r in got} == {b: len(x) for b, x in want.items()}
    for r in got:
        lengths = want[r.bannerId]
        for value, rank in ((r.p50, 0.5), (r.p90, 0.9)):
            assert bisect_left(lengths, value) <= (rank + 0.02) * len(lengths) and bisect_right(lengths, value) >= (rank - 0.02) * len(lengths)


def test_last_banner_before_a_moment(spark):
    rng = random.Random(3)
    at = lambda: NOON + dt.timedelta(minutes=rng.randrange(0, 4000, 5))
    seen = [(rng.randrange(4), at(), rng.randrange(6)) for _ in range(150)]
    moments = [(rng.randrange(5), at()) for _ in range(150)]
    expected = []
    for guid, time in set(moments):
        before = [(t, -b) for g, t, b in seen if g == guid and t < time]
        t, b = max(before, default=(None, None))
        expected.append((guid, time, None if b is None else -b, t))
    tables = spark.createDataFrame(moments, "guid bigint, time timestamp"), spark.createDataFrame(seen + seen, "guid bigint, time timestamp, bannerId int")
    for slot in (1, 3600, 10**9):
        same_rows(rows(audience.last_before(*tables, slot).collect()), expected)


def test_planted_drops_are_found_and_quiet_banners_left_alone(spark):
    """Made-up banners of 100 views a day, fewer at weekends; one of them is not shown on one Wednesday."""
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(35)]
    dropped = dt.date(2019, 1, 16)
    shown = [(b, d, 30 if d.weekday() > 4 else 95 + (d.day * 7 + b) % 11) for b in (1, 2) for d in days if (b, d) != (2, dropped)]
    table = spark.createDataFrame([(b, f"{d:%Y_%m_%d}", n) for b, d, n in shown] + [(3, "someday", 5)], "bannerId int, date string, n int")
    table = table.selectExpr("bannerId", "date", "false AS click_or_view", "1L AS guid", "explode(sequence(1, n)) AS i")
    assert [(r.bannerId, r.date, r.views) for r in delivery.unusual_delivery(table).collect()] == [(2, "2019_01_16", 0)]


def test_reports_on_no_rows(spark):
    empty = spark.createDataFrame([], schemas.IMPRESSIONS)
    assert [tuple(r) for r in impressions.impression_summary(empty).collect()] == [("all", None, None, None, 0, 0)]
    assert delivery.unusual_delivery(empty).count() == 0
    assert delivery.repeat_intervals(delivery.repeat_interval_sketches(empty), "2019-01-01", "2019-01-02").count() == 0
