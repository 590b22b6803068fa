"""Every report over the stored tables equals its DuckDB statement."""

import datetime as dt
from functools import partial

import pytest

from adlytics.plans import audience, upkeep
from adlytics.plans import impressions as imp
from adlytics.plans import messages as msg
from adlytics.plans import pageviews as pv
from adlytics.plans import reach
from tests.oracle import duck, ordered_by, rows, same_rows, within_sketch_error

START, END = dt.date(2022, 5, 28), dt.date(2022, 6, 4)
RANGE = {"start": "2022-05-28", "end": "2022-06-04"}

EXACT = [
    ("filter_views", imp.views_at, imp.FILTER_VIEWS_SQL),
    ("banner_daily_views", imp.banner_daily_views_at, imp.BANNER_DAILY_VIEWS_SQL),
    ("banner_monthly_active_days", imp.banner_monthly_active_days_at, imp.BANNER_MONTHLY_ACTIVE_DAYS_SQL),
    ("banner_monthly_views", imp.banner_monthly_views_at, imp.BANNER_MONTHLY_VIEWS_SQL),
    ("banners_by_domain", imp.banners_by_domain_at, imp.BANNERS_BY_DOMAIN_SQL),
    ("banner_daily_distinct_users", imp.banner_daily_distinct_users_at, imp.BANNER_DAILY_DISTINCT_USERS_SQL),
    ("banner_monthly_distinct_users", imp.banner_monthly_distinct_users_at, imp.BANNER_MONTHLY_DISTINCT_USERS_SQL),
    ("domain_banner_distribution", imp.domain_banner_distribution_at, imp.DOMAIN_BANNER_DISTRIBUTION_SQL),
    ("banner_click_rate", imp.banner_click_rate_at, imp.BANNER_CLICK_RATE_SQL),
    ("banner_reach_by_location", audience.banner_reach_by_location_at, audience.BANNER_REACH_BY_LOCATION_SQL),
    ("site_traffic_sources", audience.site_traffic_sources_at, audience.SITE_TRAFFIC_SOURCES_SQL),
    ("user_visits", audience.user_visits_at, audience.USER_VISITS_SQL),
    ("impression_cleaning_job", upkeep.impression_cleaning_job_at, upkeep.CLEAN_IMPRESSIONS_SQL),
    ("message_offset_audit", upkeep.message_offset_audit_at, upkeep.MESSAGE_OFFSET_AUDIT_SQL),
    ("domain_distinct_banners", imp.domain_distinct_banners_at, imp.DOMAIN_DISTINCT_BANNERS_SQL),
    ("month_labels", imp.month_labels_at, imp.MONTH_LABELS_SQL),
    ("labelled", partial(imp.labelled_at, label="batch_a"), imp.LABELLED_SQL.format(label="batch_a")),
    ("daily_report_columns", imp.daily_report_columns_at, imp.DAILY_REPORT_COLUMNS_SQL),
    ("count_banner_by_date", imp.count_banner_by_at, imp.COUNT_BANNER_BY_DATE_SQL),
    ("banner_totals", imp.banner_totals_at, imp.BANNER_TOTALS_SQL),
    ("daily_views_top_10", partial(imp.daily_views_top_at, k=10), imp.DAILY_VIEWS_TOP_SQL.format(k=10)),
    ("daily_views_top_all", partial(imp.daily_views_top_at, k=-1), imp.DAILY_VIEWS_TOP_SQL.format(k=-1)),
    ("daily_views_top_0", partial(imp.daily_views_top_at, k=0), imp.DAILY_VIEWS_TOP_SQL.format(k=0)),
    ("banners_by_domain_ranked", imp.banners_by_domain_ranked_at, imp.BANNERS_BY_DOMAIN_RANKED_SQL),
    ("top_domains", pv.top_domains_at, pv.TOP_DOMAINS_SQL),
    ("top_domains_distinct", pv.top_domains_distinct_at, pv.TOP_DOMAINS_DISTINCT_SQL),
    ("top_locations", pv.top_locations_at, pv.TOP_LOCATIONS_SQL),
    ("top_locations_distinct", pv.top_locations_distinct_at, pv.TOP_LOCATIONS_DISTINCT_SQL),
    ("referrer_share", pv.referrer_share_at, pv.REFERRER_SHARE_SQL),
    ("referrer_share_by_domain", pv.referrer_share_by_domain_at, pv.REFERRER_SHARE_BY_DOMAIN_SQL),
    ("distinct_users_by_domain", pv.distinct_users_by_domain_at, pv.DISTINCT_USERS_BY_DOMAIN_SQL),
    ("location_share", pv.location_share_at, pv.LOCATION_SHARE_SQL),
    ("count_guid_by", pv.count_guid_by_at, pv.COUNT_GUID_BY_DOMAIN_LOCATION_SQL),
    ("count_rows", pv.count_rows_at, pv.COUNT_ROWS_SQL),
    ("count_matching", pv.count_matching_at, pv.COUNT_MATCHING_SQL),
    ("filter_regex", pv.filter_regex_at, pv.FILTER_FACEBOOK_SQL),
    ("filter_valid_location", pv.filter_valid_location_at, pv.FILTER_VALID_LOCATION_SQL),
    ("decode_messages", msg.decode_messages_at, msg.DECODE_MESSAGES_SQL),
    ("message_raw_fields", msg.message_raw_fields_at, msg.FIELDS_SQL),
    ("message_ids", msg.message_ids_at, msg.IDS_SQL),
    ("message_times", msg.message_times_at, msg.TIMES_SQL),
    ("message_clock", msg.message_clock_at, msg.CLOCK_SQL),
    ("message_days", msg.message_days_at, msg.DAYS_SQL),
    ("late_arrivals", msg.late_arrivals_at, msg.LATE_ARRIVALS_SQL),
    ("events_with_messages", reach.events_with_messages_at, msg.EVENTS_WITH_MESSAGES_SQL),
    (
        "reach_store_and_stream",
        partial(reach.reach_store_and_stream_at, start="2022-06-01", end="2022-06-08"),
        msg.REACH_STORE_AND_STREAM_SQL.format(start="2022-06-01", end="2022-06-08"),
    ),
    ("banner_reach_exact", partial(reach.banner_reach_exact_at, start=START, end=END), reach.BANNER_REACH_EXACT_SQL.format(**RANGE)),
    ("daily_reach_exact", partial(reach.daily_reach_exact_at, start=START, end=END), reach.DAILY_REACH_EXACT_SQL.format(**RANGE)),
    (
        "top_banners_by_reach",
        partial(reach.top_banners_by_reach_at, start=START, end=END, k=10),
        reach.TOP_BANNERS_BY_REACH_SQL.format(k=10, **RANGE),
    ),
    ("rolling_reach_7d", reach.rolling_reach_at, reach.ROLLING_REACH_SQL.format(width_less_one=6)),
    ("filter_day_range", partial(reach.filter_day_range_at, start=START, end=END), reach.FILTER_DAY_RANGE_SQL.format(**RANGE)),
    ("daily_new_users", reach.daily_new_users_at, reach.DAILY_NEW_USERS_SQL),
    ("retention_7d", reach.retention_at, reach.RETENTION_SQL.format(within=7)),
    ("frequency", partial(reach.frequency_at, start=START, end=END), reach.FREQUENCY_SQL.format(**RANGE)),
    (
        "reach_by_source",
        partial(reach.reach_by_source_at, start="2022-06-01", end="2022-06-08"),
        msg.REACH_BY_SOURCE_SQL.format(start="2022-06-01", end="2022-06-08"),
    ),
]

SKETCHED = [
    ("banner_monthly_reach_hll", imp.banner_monthly_reach_hll_at, imp.BANNER_MONTHLY_DISTINCT_USERS_SQL),
    ("banner_reach_hll", partial(reach.banner_reach_hll_at, start=START, end=END), reach.BANNER_REACH_EXACT_SQL.format(**RANGE)),
    ("sketch_estimates", reach.sketch_estimates_at, reach.DAILY_SKETCH_ESTIMATES_SQL),
    ("domain_daily_reach", imp.domain_daily_reach_at, imp.DOMAIN_DAILY_REACH_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    root = data_dir / request.param
    if not root.is_dir():
        root = data_dir.parent / request.param
    if not root.is_dir():
        pytest.skip(f"no {request.param} dataset")
    return root, duck(root)


@pytest.mark.parametrize("name,query,sql", EXACT, ids=[e[0] for e in EXACT])
def test_report_equals_sql(spark, dataset, name, query, sql):
    root, con = dataset
    got = rows(query(spark, str(root)).collect())
    want = rows(con.sql(sql).fetchall())
    same_rows(got, want)
    if "ORDER BY" in sql.rpartition(")")[2]:
        assert got == want


@pytest.mark.parametrize("name,query,sql", SKETCHED, ids=[e[0] for e in SKETCHED])
def test_sketch_report_within_error(spark, dataset, name, query, sql):
    root, con = dataset
    got = rows(query(spark, str(root)).collect())
    want = rows(con.sql(sql).fetchall())
    within_sketch_error(got, want)


def test_reports_come_ordered(spark, dataset):
    root, _ = dataset
    daily = rows(imp.banner_daily_views_at(spark, str(root)).collect())
    ordered_by(daily, lambda r: (-r[2], r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
    ranked = rows(imp.daily_views_top_at(spark, str(root), k=-1).collect())
    assert [r[3] for r in ranked] == list(range(1, len(ranked) + 1))


def test_quarantine_equals_sql(spark, dataset, scratch):
    root, con = dataset
    got = rows(msg.quarantine_messages_at(spark, str(root), f"{scratch}/quarantine").collect())
    same_rows(got, rows(con.sql(msg.QUARANTINE_SQL).fetchall()))
    valid, _ = msg.split_valid(spark.read.parquet(f"{root}/messages.parquet"))
    readable = con.sql(
        msg.DECODED_MESSAGES_CTE
        + "SELECT count(*) FROM dated WHERE octet_length(value) > 0 AND len(fields) >= 7"
        + " AND secs IS NOT NULL AND bannerId IS NOT NULL AND guid IS NOT NULL"
    ).fetchall()[0][0]
    assert valid.count() == readable


def test_new_users_sum_to_distinct_users(spark, dataset):
    root, con = dataset
    new = reach.daily_new_users_at(spark, str(root)).groupBy("bannerId").sum("new_users").collect()
    want = dict(con.sql("SELECT bannerId, count(DISTINCT guid) FROM banner_events WHERE day IS NOT NULL GROUP BY bannerId").fetchall())
    assert {r[0]: r[1] for r in new} == want


def test_reach_by_source_parts_add_up(spark, dataset):
    root, _ = dataset
    got = reach.reach_by_source_at(spark, str(root), "2022-06-01", "2022-06-08").collect()
    total = {r.bannerId: r.users for r in reach.reach_store_and_stream_at(spark, str(root), "2022-06-01", "2022-06-08").collect()}
    assert all(r.store_only + r.stream_only + r.both == r.users == total[r.bannerId] for r in got)
