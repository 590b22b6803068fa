"""Laws between reports, and queries without SQL checked against brute-force Python."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.functions.numbers import parse_int, parse_long
from adlytics.plans import impressions as imp
from adlytics.plans import messages as msg
from adlytics.plans import reach
from adlytics.sources.parquet import read_table

START, END = dt.date(2022, 5, 28), dt.date(2022, 6, 4)


def _root(data_dir):
    return str(data_dir / "sf0.001")


def test_monthly_views_are_the_sum_of_daily_views(spark, data_dir):
    root = _root(data_dir)
    daily = imp.banner_daily_views_at(spark, root).withColumn("month", F.substring("date", 1, 7))
    summed = {(r.month, r.bannerId): r.total for r in daily.groupBy("month", "bannerId").agg(F.sum("numGUID").alias("total")).collect()}
    monthly = {(r.month, r.bannerId): r.numGUID for r in imp.banner_monthly_views_at(spark, root).collect()}
    assert monthly == summed


def test_range_reach_between_largest_and_summed_daily_reach(spark, data_dir):
    root = _root(data_dir)
    daily = reach.daily_reach_exact_at(spark, root, START, END)
    bounds = {r.bannerId: (r.hi, r.total) for r in daily.groupBy("bannerId").agg(F.max("users").alias("hi"), F.sum("users").alias("total")).collect()}
    for r in reach.banner_reach_exact_at(spark, root, START, END).collect():
        hi, total = bounds[r.bannerId]
        assert hi <= r["count"] <= total


def test_rolling_reach_between_own_day_and_week_sum(spark, data_dir):
    root = _root(data_dir)
    events = read_table(spark, root, "banner_events")
    own = {(r.day, r.bannerId): r.users for r in events.where("day IS NOT NULL").groupBy("day", "bannerId").agg(F.count_distinct("guid").alias("users")).collect()}
    for r in reach.rolling_reach_at(spark, root).collect():
        week = sum(own.get((r.day - dt.timedelta(days=i), r.bannerId), 0) for i in range(7))
        assert own[(r.day, r.bannerId)] <= r.users <= week


def test_reach_accuracy_columns(spark, data_dir):
    root = _root(data_dir)
    exact = {r.bannerId: r["count"] for r in reach.banner_reach_exact_at(spark, root, START, END).collect()}
    for r in reach.reach_accuracy_at(spark, root, START, END).collect():
        assert r.exact == exact[r.bannerId]
        assert abs(r.estimate - r.exact) <= max(2, 0.03 * r.exact)
        assert r.rel_error is None if r.exact == 0 else abs(r.rel_error - abs(r.estimate - r.exact) / r.exact) < 1e-12


def test_sketch_merge_laws(spark, data_dir):
    root = _root(data_dir)
    events = read_table(spark, root, "banner_events")
    daily = reach.daily_sketches(events)
    once = {r.bannerId: r["count"] for r in reach.reach_from_sketches(daily.where("day IS NOT NULL"), "1970-01-01", "9999-01-01").collect()}
    twice = {r.bannerId: r["count"] for r in reach.reach_from_sketches(daily.unionAll(daily.orderBy(F.rand(7))).where("day IS NOT NULL"), "1970-01-01", "9999-01-01").collect()}
    assert once == twice
    exact = {r.bannerId: r.n for r in events.groupBy("bannerId").agg(F.count_distinct("guid").alias("n")).collect()}
    union = reach.banner_sketches(daily).select("bannerId", F.hll_sketch_estimate("guid_hll").alias("n")).collect()
    assert all(abs(r.n - exact[r.bannerId]) <= max(2, 0.03 * exact[r.bannerId]) for r in union)


def test_split_fields_and_decode_text_match_python(spark, data_dir):
    root = _root(data_dir)
    got = msg.message_fields_at(spark, root).collect()
    raw = {(r.partition, r.offset): r.value for r in read_table(spark, root, "messages").collect()}
    for r in got:
        value = raw[(r.partition, r.offset)]
        if value is None:
            assert r.fields is None
            continue
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            assert len(r.fields) == bytes(value).count(b"\t") + 1
            continue
        assert r.fields == text.split("\t")
    for r in imp.domain_text_at(spark, root).collect():
        if r.domain is None:
            assert r.domain_text is None
            continue
        try:
            assert r.domain_text == bytes(r.domain).decode("utf-8")
        except UnicodeDecodeError:
            assert r.domain_text is not None and "�" in r.domain_text


NUMBER = re.compile(r"^\s*(-?[0-9]+)(?:\.[0-9]+)?\s*$")


def _python_parse(text, bits):
    m = NUMBER.match(text) if text is not None else None
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


number_text = st.one_of(
    st.integers(min_value=-(10**22), max_value=10**22).map(str),
    st.builds(lambda a, b, s: f"{s}{a}.{b}{s}", st.integers(-(10**12), 10**12), st.integers(0, 999), st.sampled_from(["", " ", "  "])),
    st.text(alphabet="0123456789-+. eE\n", max_size=12),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=60))
def test_lenient_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_int("t").alias("i"), parse_long("t").alias("l")).collect()
    assert [(r.i, r.l) for r in got] == [(_python_parse(t, 32), _python_parse(t, 64)) for t in texts]


def test_store_and_stream_reach_counts_shared_users_once(spark):
    d = dt.date(2022, 6, 2)
    # Stored events made up for the test: banner, user, business day.
    stored = spark.createDataFrame([(1, 10, d), (1, 11, d), (2, None, d)], schemas.BANNER_EVENTS)
    # Message values made up for the test: time, four filler fields, banner, user.
    values = [b"1654164000\tx\tx\tx\t1\tx\t10", b"1654164000\tx\tx\tx\t1\tx\t12"]
    messages = spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2022, 6, 2), 0) for i, v in enumerate(values)], schemas.MESSAGES)
    got = {r.bannerId: r.users for r in reach.reach_store_and_stream(stored, messages, "2022-06-01", "2022-06-08").collect()}
    assert got == {1: 3, 2: 0}
    split = {r.bannerId: (r.store_only, r.stream_only, r.both) for r in reach.reach_by_source(stored, messages, "2022-06-01", "2022-06-08").collect()}
    assert split == {1: (1, 1, 1), 2: (0, 0, 0)}


ZONES = ["UTC", "America/New_York", "Europe/Berlin", "Asia/Ho_Chi_Minh", "Australia/Lord_Howe"]


def _python_business_day(seconds, zone, start_hour=6):
    local = dt.datetime.fromtimestamp(seconds, ZoneInfo(zone)).replace(tzinfo=None)
    return (local - dt.timedelta(hours=start_hour)).date()


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800), min_size=1, max_size=40), st.sampled_from(ZONES))
def test_business_day_matches_python_wall_clock(spark, seconds, zone):
    # Message values made up for the test: time, four filler fields, banner, user.
    rows = [(None, f"{s}\tx\tx\tx\t1\tx\t1".encode(), "t", 0, i, dt.datetime(2022, 1, 1), 0) for i, s in enumerate(seconds)]
    messages = spark.createDataFrame(rows, schemas.MESSAGES)
    got = msg.message_days(messages, tz=zone).orderBy("offset").collect()
    assert [r.day for r in got] == [_python_business_day(s, zone) for s in seconds]
    clock = msg.message_clock(messages, tz=zone).orderBy("offset").collect()
    local = [dt.datetime.fromtimestamp(s, ZoneInfo(zone)) for s in seconds]
    assert [(r.date, r.clock) for r in clock] == [(t.strftime("%Y-%m-%d"), t.strftime("%H:%M:%S")) for t in local]


event_rows = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([10, 11, 12, 13, None]), st.integers(0, 20)),
    min_size=1,
    max_size=50,
)


@settings(max_examples=5, deadline=None)
@given(event_rows)
def test_rolling_and_retention_match_brute_force(spark, rows):
    base = dt.date(2022, 6, 1)
    # Banner events made up for the test: banner, user, day offset (repeats allowed).
    events = spark.createDataFrame([(b, g, base + dt.timedelta(days=d)) for b, g, d in rows], schemas.BANNER_EVENTS)
    keys = {(base + dt.timedelta(days=d), b) for b, _g, d in rows}
    want_rolling = {
        (day, b): len({g for b2, g, d in rows if b2 == b and g is not None and 0 <= (day - base).days - d <= 6})
        for day, b in keys
    }
    got = {(r.day, r.bannerId): r.users for r in reach.rolling_reach(events).collect()}
    assert got == want_rolling
    want_retention = {}
    for day, b in keys:
        users = {g for b2, g, d in rows if b2 == b and g is not None and base + dt.timedelta(days=d) == day}
        back = {
            g
            for g in users
            if any(b2 == b and g2 == g and 0 < d - (day - base).days <= 7 for b2, g2, d in rows)
        }
        want_retention[(day, b)] = (len(users), len(back))
    got = {(r.day, r.bannerId): (r.users, r.returning) for r in reach.retention(events).collect()}
    assert got == want_retention


@settings(max_examples=5, deadline=None)
@given(event_rows)
def test_new_users_and_frequency_match_brute_force(spark, rows):
    base = dt.date(2022, 6, 1)
    # Banner events made up for the test: banner, user, day offset (repeats allowed).
    events = spark.createDataFrame([(b, g, base + dt.timedelta(days=d)) for b, g, d in rows], schemas.BANNER_EVENTS)
    keys = {(d, b) for b, _g, d in rows}
    first = {}
    for b, g, d in rows:
        if g is not None:
            first[(b, g)] = min(d, first.get((b, g), d))
    want_new = {(base + dt.timedelta(days=d), b): sum(1 for (b2, _g), d2 in first.items() if b2 == b and d2 == d) for d, b in keys}
    got_new = {(r.day, r.bannerId): r.new_users for r in reach.daily_new_users(events).collect()}
    assert got_new == want_new
    days = {}
    for b, g, d in rows:
        days.setdefault(b, {})
        if g is not None:
            days[b].setdefault(g, set()).add(d)
    want_freq = {
        b: (
            sum(1 for s in per.values() if len(s) == 1),
            sum(1 for s in per.values() if len(s) == 2),
            sum(1 for s in per.values() if len(s) >= 3),
            len(per),
        )
        for b, per in days.items()
    }
    got_freq = {
        r.bannerId: (r.one_day, r.two_days, r.three_plus_days, r.users)
        for r in reach.frequency(events, base, base + dt.timedelta(days=21)).collect()
    }
    assert got_freq == want_freq
