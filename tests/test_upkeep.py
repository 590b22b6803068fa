"""Jobs over stored data: rebuilt days, offset gaps, cleaned rows, visits over midnight, campaigns and the command line."""

import datetime as dt

import pytest

from adlytics import schemas
from adlytics.plans import audience, jobs, upkeep
from adlytics.plans.messages import DECODED_MESSAGES_CTE
from adlytics.plans.reach import CAMPAIGN_REACH_SQL, campaign_reach, daily_sketches, events_with_messages_at
from adlytics.sinks.parquet import write_event_store
from adlytics.sources.parquet import read_table
from tests.oracle import duck, rows, same_rows

DAY = dt.date(2022, 6, 4)


def _messages(spark, offsets):
    """Made-up records of one banner at noon of ``DAY``; the user is the offset."""
    rows = [(None, bytearray(f"1654344000\ta\tb\tc\t7\td\t{o}".encode()), "t", 0, o, dt.datetime(2022, 6, 5), 0) for o in offsets]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_rebuilt_days_replace_only_themselves(spark, scratch):
    other = [(7, 1, DAY - dt.timedelta(days=1)), (7, 1, DAY + dt.timedelta(days=1)), (7, 1, None)]
    write_event_store(spark.createDataFrame([(7, 99, DAY), *other], schemas.BANNER_EVENTS), f"{scratch}/store")
    want = sorted([*other, (7, 1, DAY), (7, 2, DAY)], key=repr)
    for _ in range(2):
        store = upkeep.rebuild_store_days(_messages(spark, [1, 2, 2]), f"{scratch}/store", DAY, DAY + dt.timedelta(days=2))
        assert sorted(map(tuple, store.collect()), key=repr) == want
    same = upkeep.rebuild_store_days(_messages(spark, [5]), f"{scratch}/store", DAY, DAY)
    assert sorted(map(tuple, same.collect()), key=repr) == want


@pytest.mark.parametrize("block", [2, 5, 1000])
def test_gaps_within_and_between_blocks(spark, block):
    gaps = upkeep.offset_gaps(_messages(spark, [3, 4, 4, 7, 19, 20, 22]), block).collect()
    assert sorted((r.first_missing, r.last_missing) for r in gaps) == [(5, 6), (8, 18), (21, 21)]


def test_cleaning_twice_changes_nothing(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "impressions.parquet"))
    clean, rejected = upkeep.clean_impressions(raw)
    again, none = upkeep.clean_impressions(clean)
    assert none.count() == 0 and again.exceptAll(clean).count() == 0 and again.count() == clean.count()
    assert rejected.count() + raw.where(upkeep.clean_domain().isNotNull() & raw.bannerId.isNotNull() & raw.click_or_view.isNotNull()).count() == raw.count()


def test_visits_go_on_over_midnight(spark):
    at = lambda h, m, day=1: dt.datetime(2019, 1, day, h, m)
    rows = [(at(23, 0), b"a", b"http://google.com/"), (at(23, 50), b"a", None), (at(0, 20, 2), b"b", b"http://google.com/"), (at(0, 51, 2), None, b"http://facebook.com/")]
    views = spark.createDataFrame([(t, 1, bytearray(d) if d else None, "/", bytearray(r) if r else None, 2) for t, d, r in rows], schemas.PAGEVIEWS)
    got = sorted(map(tuple, audience.user_visits(views).collect()))
    assert got == [
        (1, at(23, 0), at(23, 0), 1, 1, True, False),
        (1, at(23, 50), at(0, 20, 2), 2, 2, False, False),
        (1, at(0, 51, 2), at(0, 51, 2), 1, 0, False, True),
    ]


def test_campaign_counts_each_user_once(spark):
    rows = [(1, 10, DAY), (2, 10, DAY), (2, 11, DAY), (3, 12, DAY), (1, 10, DAY + dt.timedelta(days=1)), (1, 13, DAY + dt.timedelta(days=1))]
    sketches = daily_sketches(spark.createDataFrame(rows, schemas.BANNER_EVENTS))
    got = campaign_reach(sketches.unionAll(sketches), DAY, DAY + dt.timedelta(days=9), [1, 2]).collect()
    assert [tuple(r) for r in got] == [(DAY, 2, 2), (DAY + dt.timedelta(days=1), 2, 3)]


def test_store_and_campaign_equal_sql(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    con = duck(root)
    write_event_store(read_table(spark, root, "banner_events"), f"{scratch}/store")
    store = upkeep.rebuild_store_days(read_table(spark, root, "messages"), f"{scratch}/store", "2022-06-04", "2022-06-06")
    sql = DECODED_MESSAGES_CTE + upkeep.REBUILT_STORE_SQL.format(start="2022-06-04", end="2022-06-06")
    same_rows(rows(store.collect()), rows(con.sql(sql).fetchall()))
    sketches = daily_sketches(events_with_messages_at(spark, root))
    got = rows(campaign_reach(sketches, "2022-06-01", "2022-06-08", [100011, 100048]).collect())
    sql = DECODED_MESSAGES_CTE + CAMPAIGN_REACH_SQL.format(start="2022-06-01", end="2022-06-08", banners="100011, 100048")
    want = rows(con.sql(sql).fetchall())
    assert [r[0] for r in got] == [r[0] for r in want] and want
    assert all(abs(a - b) <= max(2, 0.03 * b) for g, w in zip(got, want, strict=True) for a, b in zip(g[1:], w[1:], strict=True))


def test_ingest_command_starts_the_named_stream(monkeypatch, spark):
    calls = []

    class Query:
        def awaitTermination(self):
            calls.append("waited")

    monkeypatch.setattr(jobs, "build_session", lambda: spark)
    monkeypatch.setattr(jobs, "kafka_messages", lambda session, servers, topic: (servers, topic))
    monkeypatch.setattr(jobs, "start_event_ingest", lambda *args: calls.append(args) or Query())
    jobs.main(["ingest", "events", "--servers", "b:9092", "--topic", "t", "--output", "/out", "--checkpoint", "/check"])
    assert calls == [(("b:9092", "t"), "/out", "/check", "1 hour"), "waited"]


def test_reconciled_store(spark, scratch):
    """Made-up records; the store lacks one, has one twice and one that no record gave."""
    messages = _messages(spark, [1, 2, 2, 3])
    store = [(7, 2, DAY), (7, 3, DAY), (7, 3, DAY), (None, 3, DAY), (7, 1, DAY + dt.timedelta(days=1)), (7, 1, None)]
    write_event_store(spark.createDataFrame(store, schemas.BANNER_EVENTS), f"{scratch}/store")
    read = lambda: spark.read.schema(schemas.BANNER_EVENTS).parquet(f"{scratch}/store")
    assert [tuple(r) for r in upkeep.reconcile_store(messages, read()).collect()] == [(DAY, 3, 4, 1, 2)]
    upkeep.rebuild_store_days(messages, f"{scratch}/store", DAY, DAY + dt.timedelta(days=1))
    assert [tuple(r) for r in upkeep.reconcile_store(messages, read()).collect()] == [(DAY, 3, 3, 0, 0)]
    assert upkeep.reconcile_store(messages.limit(0), read()).count() == 0
