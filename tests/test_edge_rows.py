"""Hand-written rows that separate the readings of each report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.operators.aggregate import count_guid_by
from adlytics.plans import impressions as imp
from adlytics.plans import messages as msg
from adlytics.plans import pageviews as pv
from adlytics.plans import reach

# Page views made up for the test: domain, user, location, referrer.
PAGEVIEWS = [
    ("a.example", 1, 4, "https://www.google.com/search"),
    ("a.example", 1, 4, "android-app://com.google.android.gm"),
    ("a.example", 2, 1, "https://m.facebook.com/"),
    ("b.example", 3, 2, "https://google.com/url?q=facebook.com"),
    ("b.example", 4, 0, "https://google-com.example/"),
    ("c.example", 5, None, "https://GOOGLE.COM/"),
    ("c.example", 6, 4, None),
    ("d.example", None, 5, "https://other.example/"),
]


@pytest.fixture(params=["binary", "string"])
def pageviews(spark, request):
    df = spark.createDataFrame(PAGEVIEWS, "domain string, guid bigint, locid int, refer string")
    if request.param == "binary":
        df = df.withColumn("domain", F.col("domain").cast("binary")).withColumn("refer", F.col("refer").cast("binary"))
    return df


def _text(v):
    return bytes(v).decode() if isinstance(v, (bytes, bytearray)) else v


def test_top_domains_counts_views_not_users(pageviews):
    got = [(_text(r[0]), r[1]) for r in pv.top_domains(pageviews, k=10).collect()]
    assert got == [("a.example", 3), ("b.example", 2), ("c.example", 2), ("d.example", 0)]
    cut = [(_text(r[0]), r[1]) for r in pv.top_domains(pageviews, k=2).collect()]
    assert cut == [("a.example", 3), ("b.example", 2)]


def test_distinct_reading_counts_users(pageviews):
    got = {_text(r[0]): r[1] for r in pv.top_domains(pageviews, k=10, distinct=True).collect()}
    assert got == {"a.example": 2, "b.example": 2, "c.example": 2, "d.example": 0}


def test_top_locations_skip_unknown_codes(pageviews):
    assert [tuple(r) for r in pv.top_locations(pageviews).collect()] == [(4, 3), (2, 1), (5, 0)]


def test_referrer_share_loose_patterns(pageviews):
    got = {r.source: r.rate for r in pv.referrer_share(pageviews).collect()}
    assert got == {"google": 50.0, "facebook": 25.0}


def test_referrer_share_empty_table_gives_null(spark):
    empty = spark.createDataFrame([], schemas.PAGEVIEWS)
    assert {r.source: r.rate for r in pv.referrer_share(empty).collect()} == {"google": None, "facebook": None}


def test_count_guid_by_two_keys(pageviews):
    got = {(_text(r[0]), r[1]): r[2] for r in count_guid_by(pageviews, ["domain", "locid"]).collect()}
    assert got[("a.example", 4)] == 2 and got[("c.example", None)] == 1 and got[("d.example", 5)] == 0


# Impressions made up for the test: day label, banner, user, domain, click flag.
IMPRESSIONS = [
    ("2019_01_30", 10, 1, "a.example", False),
    ("2019_01_30", 10, 1, "a.example", False),
    ("2019_01_30", 10, 2, "b.example", False),
    ("2019_01_30", 10, 9, "a.example", True),
    ("2019_01_31", 10, 3, "a.example", False),
    ("2019_01_31", 20, None, "b.example", False),
    ("2019_01_31", 20, 4, "b.example", None),
    ("2019_02_01", 10, 1, "a.example", False),
    ("2019_02_01", None, 5, "c.example", False),
]


@pytest.fixture()
def impressions(spark):
    df = spark.createDataFrame(IMPRESSIONS, "date string, bannerId int, guid bigint, domain string, click_or_view boolean")
    return df.withColumn("domain", F.col("domain").cast("binary"))


def test_daily_views(impressions):
    got = {(r[0], r[1]): r[2] for r in imp.banner_daily_views(impressions).collect()}
    assert got == {("2019_01_30", 10): 3, ("2019_01_31", 10): 1, ("2019_02_01", 10): 1, ("2019_02_01", None): 1, ("2019_01_31", 20): 0}


def test_monthly_reports_separate_days_views_and_users(impressions):
    days = {(r[0], r[1]): r[2] for r in imp.banner_monthly_active_days(impressions).collect()}
    assert days == {("2019_01", 10): 2, ("2019_01", 20): 1, ("2019_02", 10): 1, ("2019_02", None): 1}
    views = {(r[0], r[1]): r[2] for r in imp.banner_monthly_views(impressions).collect()}
    assert views == {("2019_01", 10): 4, ("2019_02", 10): 1, ("2019_02", None): 1, ("2019_01", 20): 0}
    users = {(r[0], r[1]): r[2] for r in imp.banner_monthly_distinct_users(impressions).collect()}
    assert users[("2019_01", 10)] == 3


def test_banners_by_domain(impressions):
    got = {bytes(r[0]).decode(): r[1] for r in imp.banners_by_domain(impressions).collect()}
    assert got == {"a.example": 4, "b.example": 2, "c.example": 0}


def test_domain_share_sums_to_one(impressions):
    rows = imp.domain_banner_distribution(impressions).collect()
    per_domain = {}
    for r in rows:
        per_domain[bytes(r.domain)] = per_domain.get(bytes(r.domain), 0) + r.share
    assert all(abs(v - 1) < 1e-12 for v in per_domain.values())


# Message values made up for the test: time, four filler fields, banner, user.
MESSAGES = [
    (b"1654408799\tx\tx\tx\t10\tx\t1", 10, 1, dt.date(2022, 6, 4)),
    (b"1654408800\tx\tx\tx\t10\tx\t1", 10, 1, dt.date(2022, 6, 5)),
    (b"1654473600\tx\tx\tx\t10\tx\t2\textra", 10, 2, dt.date(2022, 6, 5)),
    (b"1654495200\tx\tx\tx\t10\tx\t1", 10, 1, dt.date(2022, 6, 6)),
    (b"1654495200.7\tx\tx\tx\t10\tx\t3", 10, 3, dt.date(2022, 6, 6)),
    (b"1654495200\tx\tx\tx\t20\tx\tabc", 20, None, dt.date(2022, 6, 6)),
    (b"1654581600\tx\tx\tx\t10\tx\t4", 10, 4, dt.date(2022, 6, 7)),
    (b"1654581600\tx\tx\tx\t3000000000\tx\t5", None, 5, dt.date(2022, 6, 7)),
    (b"1654581600\tx", None, None, dt.date(2022, 6, 7)),
    (b"oops\tx\tx\tx\t10\tx\t6", 10, 6, None),
    (b" -12 \tx\tx\tx\t 7 \tx\t-1", 7, -1, dt.date(1969, 12, 31)),
    (b"1654495200000\tx\tx\tx\t10\tx\t1234567890123456789012", 10, None, None),
    (None, None, None, None),
    (b"", None, None, None),
]


@pytest.fixture()
def messages(spark):
    rows = [(None, v, "t", 0, i, dt.datetime(2022, 6, 10), 0) for i, (v, *_rest) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_decoding_is_lenient(messages):
    got = [tuple(r) for r in msg.decode_messages(messages).collect()]
    assert got == [(d, b, g) for _v, b, g, d in MESSAGES]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Asia/Ho_Chi_Minh"])
def test_decoding_ignores_session_zone(spark, messages, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        assert [r.day for r in msg.decode_messages(messages).collect()] == [d for *_x, d in MESSAGES]
        clock = msg.message_clock(messages).collect()
        assert (clock[0].date, clock[0].clock) == ("2022-06-05", "05:59:59")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_business_day_on_wall_clock_across_daylight_saving(spark):
    # 2022-03-13 in New York: clocks jump from 02:00 to 03:00. 06:30 local is
    # 10:30 UTC; the day starts at 06:00 local, so 05:59 local is the day before.
    rows = [(None, f"{t}\tx\tx\tx\t1\tx\t1".encode(), "t", 0, i, dt.datetime(2022, 3, 14), 0) for i, t in enumerate([1647167400, 1647165540])]
    df = msg.message_days(spark.createDataFrame(rows, schemas.MESSAGES), tz="America/New_York")
    assert [r.day for r in df.orderBy("offset").collect()] == [dt.date(2022, 3, 13), dt.date(2022, 3, 12)]


def test_quarantine_reasons(messages):
    got = {r.offset: r.reason for r in msg.quarantine_messages(messages).collect()}
    assert got == {5: "bad_guid", 7: "bad_banner", 8: "short", 9: "bad_time", 11: "bad_time", 12: "empty", 13: "empty"}


def test_reach_over_range_is_not_a_sum_of_days(spark, messages):
    events = reach.decoded_events(messages)
    exact = {r.bannerId: r["count"] for r in reach.banner_reach_exact(events, "2022-06-05", "2022-06-07").collect()}
    assert exact == {10: 3, 20: 0}
    hll = {r.bannerId: r["count"] for r in reach.banner_reach_hll(events, "2022-06-05", "2022-06-07").collect()}
    assert hll == exact
    daily = {(r.day, r.bannerId): r["count"] for r in reach.daily_reach_from_sketches(reach.daily_sketches(events), "2022-06-05", "2022-06-07").collect()}
    assert daily == {(dt.date(2022, 6, 5), 10): 2, (dt.date(2022, 6, 6), 10): 2, (dt.date(2022, 6, 6), 20): 0}


def test_empty_or_bad_range(spark, messages):
    events = reach.decoded_events(messages)
    assert reach.banner_reach_exact(events, "2022-06-07", "2022-06-05").count() == 0
    with pytest.raises(ValueError):
        reach.banner_reach_exact(events, "2022-6-5", "2022-06-07")


def test_rolling_reach_counts_each_user_once(spark):
    d = dt.date(2022, 6, 1)
    # Banner events made up for the test: banner, user, business day.
    rows = [(1, 1, d), (1, 1, d + dt.timedelta(days=3)), (1, 2, d + dt.timedelta(days=6)), (1, None, d + dt.timedelta(days=9)), (None, 3, d)]
    events = spark.createDataFrame(rows, schemas.BANNER_EVENTS)
    got = {(r.day, r.bannerId): r.users for r in reach.rolling_reach(events).collect()}
    assert got == {(d, 1): 1, (d + dt.timedelta(days=3), 1): 1, (d + dt.timedelta(days=6), 1): 2, (d + dt.timedelta(days=9), 1): 2, (d, None): 1}
