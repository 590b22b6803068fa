"""The exact reach store, audience overlap and the best set of banners."""

import datetime as dt
import random
from itertools import combinations

import pytest

from adlytics import schemas
from adlytics.plans import campaigns, reach_store
from adlytics.plans.reach import banner_reach_exact
from adlytics.sources.parquet import read_table
from tests.oracle import duck, rows, same_rows

RANGES = [("2022-05-22", "2022-06-14"), ("2022-06-01", "2022-06-08"), ("2022-06-04", "2022-06-05"), ("2022-06-05", "2022-06-05")]
DAY = dt.date(2022, 6, 1)


def _events(spark, seen):
    """Made-up events ``(banner, user, days after DAY)``."""
    return spark.createDataFrame([(b, g, None if d is None else DAY + dt.timedelta(days=d)) for b, g, d in seen], schemas.BANNER_EVENTS)


def test_store_equals_sql(spark, data_dir):
    root = data_dir / "sf0.01"
    ranges = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in RANGES)
    same_rows(rows(reach_store.exact_reach_store_at(spark, str(root), RANGES).collect()), rows(duck(root).sql(reach_store.EXACT_REACH_SQL.format(ranges=ranges)).fetchall()))


def test_store_ignores_order_and_repeats(spark, scratch):
    rng = random.Random(2)
    # User numbers pass a bitmap's 32,768 bits.
    many = [(1, g, g % 3) for g in range(-20_000, 20_000)]
    seen = many + [(rng.randrange(5), rng.randrange(50), rng.randrange(6)) for _ in range(500)] + [(9, None, 1), (None, 5, 2), (None, None, 2), (8, 1, None)]
    events = _events(spark, seen)
    days = [events.where(f"day = date'{DAY + dt.timedelta(days=d)}'") for d in range(6)]
    for part in (days[4], events.where("guid % 2 = 0"), *days[:3], events, days[0]):
        reach_store.add_to_reach_store(part, f"{scratch}/store")
    reach_store.compact_reach_store(spark, f"{scratch}/store", f"{scratch}/compact")
    for lo, hi in ((0, 6), (1, 3), (2, 2)):
        start, end = DAY + dt.timedelta(days=lo), DAY + dt.timedelta(days=hi)
        want = rows(banner_reach_exact(events, start, end).collect())
        for store in ("store", "compact"):
            same_rows(rows(reach_store.reach_from_store(spark, f"{scratch}/{store}", [(start, end)]).select("bannerId", "users").collect()), want)


def test_empty_store(spark, scratch):
    assert reach_store.reach_from_store(spark, f"{scratch}/none", RANGES).count() == 0
    with pytest.raises(ValueError):
        reach_store.reach_from_store(spark, f"{scratch}/none", [("2022-6-1", "2022-06-02")])


def test_overlap_is_within_the_sketch_error(spark, data_dir):
    root = data_dir / "sf0.01"
    arguments = {"start": "2022-05-28", "end": "2022-06-04"}
    for banners in ([100048, 100085, 3000005, 999], [999]):
        got = {r[0]: r[1:] for r in campaigns.campaign_overlap_at(spark, str(root), **arguments, banners=banners).collect()}
        want = {r[0]: r[1:] for r in duck(root).sql(campaigns.CAMPAIGN_OVERLAP_SQL.format(banners=", ".join(map(str, banners)), **arguments)).fetchall()}
        assert got.keys() == want.keys()
        assert all(abs(x - y) <= 2 for b in want for x, y in zip(got[b], want[b], strict=True))


def test_overlap_of_large_audiences(spark):
    """Three made-up banners of 300,000 users each, so that sketches must estimate."""
    ids = spark.range(900_000)
    events = ids.selectExpr("cast(id div 300000 as int) AS bannerId", "(id div 300000) * 100000 + id % 300000 AS guid", "date'2022-06-01' AS day")
    got = {r[0]: r[1:] for r in campaigns.campaign_overlap(campaigns.audience_sketches(events), "2022-06-01", "2022-06-02", [0]).collect()}
    for banner, want in ((1, (300_000, 200_000, 100_000)), (2, (300_000, 100_000, 200_000))):
        assert all(abs(x - y) <= 0.03 * (300_000 + want[2]) for x, y in zip(got[banner], want, strict=True))


def _greedy(users, k):
    picks, reached = [], set()
    while len(picks) < k:
        banner = min(users, key=lambda b: (-len(users[b] - reached), b), default=None)
        if banner is None or not users[banner] - reached:
            break
        added = len(users[banner] - reached)
        reached |= users[banner]
        picks.append((len(picks) + 1, banner, added, len(reached)))
    return picks


@pytest.mark.parametrize("seed", range(3))
def test_best_banner_set(spark, seed):
    rng = random.Random(seed)
    seen = [(rng.randrange(8), rng.randrange(40), rng.randrange(3)) for _ in range(70)] + [(None, 1, 0), (1, None, 0), (1, 99, None)]
    users = {}
    for b, g, d in seen:
        if None not in (b, g, d) and d < 2:
            users.setdefault(b, set()).add(g)
    end = DAY + dt.timedelta(days=2)
    for k in (3, 20):
        got = [tuple(r) for r in campaigns.best_banner_set(_events(spark, seen + seen), DAY, end, k).collect()]
        assert got == _greedy(users, k)
    best = max(len(set().union(*(users[b] for b in chosen))) for chosen in combinations(users, 3))
    assert _greedy(users, 3)[-1][3] >= 0.63 * best
    assert campaigns.best_banner_set(_events(spark, seen), end, DAY, 3).count() == 0


def test_first_pick_is_the_top_banner(spark, data_dir):
    root = str(data_dir / "sf0.01")
    first = campaigns.best_banner_set_at(spark, root, "2022-05-28", "2022-06-04", 2).first()
    top = banner_reach_exact(read_table(spark, root, "banner_events").where("bannerId is not null"), "2022-05-28", "2022-06-04").first()
    assert (first.bannerId, first.reach) == (top["bannerId"], top["count"])
