"""Reports, event jobs and display labels against their reference SQL (sf0.01)."""

import pytest
from pyspark.sql import functions as F

from hirelake.operators import analytics, display, events
from tests.compare import assert_same, duck_rows

CASES = [
    (analytics.company_post_stats, analytics.COMPANY_POST_STATS_SQL),
    (analytics.region_salary_summary, analytics.REGION_SALARY_SUMMARY_SQL),
    (analytics.stack_demand_weekly, analytics.STACK_DEMAND_WEEKLY_SQL),
    (analytics.stack_cooccurrence, analytics.STACK_PAIRS_WITH_LIFT_SQL),
    (analytics.cross_site_duplicates, analytics.CROSS_SITE_DUPLICATES_SQL),
    (analytics.posting_key_conflicts, analytics.POSTING_KEY_CONFLICTS_SQL),
    (analytics.content_flatten, analytics.DISPLAY_TEXT_SQL),
    (analytics.company_hiring_trend, analytics.COMPANY_HIRING_TREND_SQL),
    (events.post_views_by_client, events.VIEWS_BY_CLIENT_SQL),
    (events.event_dedupe, events.EVENT_COPIES_SQL),
    (events.likes_current, events.LAST_LIKE_EVENT_PER_PAIR_SQL),
    (events.likes_flush, events.LIKES_AFTER_EVENTS_SQL),
    (events.likes_after_unlike, events.LIKES_AFTER_REMOVALS_SQL),
    (events.user_liked_ids, events.FIRST_EVENT_MEMBER_LIKED_IDS_SQL),
    (events.view_counts, events.DISTINCT_VIEWS_PER_POST_SQL),
    (events.view_sessions, events.VIEW_SESSIONS_30_MINUTES_SQL),
    (events.daily_post_activity, events.DAILY_ACTIVITY_SQL),
    (events.late_event_audit, events.LATE_EVENTS_SQL),
    (display.listing_display, display.LISTING_LABELS_SQL),
    (display.company_display, display.COMPANY_LABELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, duck, query, sql):
    assert_same(query(spark, sf001), duck, sql)


def test_approx_daily_viewers_within_tolerance(spark, sf001, duck):
    got = {(r[0], r[1]): r[2] for r in events.approx_daily_viewers(spark, sf001).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_rows(duck, events.EXACT_DAILY_VIEWERS_SQL,
                                                  ["jobpost_id", "day", "viewers"])}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        if exact <= 10:
            assert got[k] == exact
        else:
            assert abs(got[k] - exact) <= 0.05 * exact


def test_salary_labels(spark):
    df = spark.createDataFrame([(None,), (0,), (35_000_000,), (100_000_000,), (125_000_000,), (99_999_999,)],
                               "salary int")
    got = [r[0] for r in df.select(display.salary_label(F.col("salary"))).collect()]
    assert got == [None, None, "3천만원", "1억원", "1.3억원", "9천만원"]


def test_views_by_client_on_odd_rows(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 3, 1, 23, 59, 59)
    rows = [(1, 7, None, t0, "web"), (1, 7, None, t0, "web"),          # exact copy
            (2, 7, 5, t0, "ios"), (3, 7, 5, t0 + dt.timedelta(seconds=2), "android"),
            (4, 7, None, t0, "bot"), (5, 7, 6, t0 + dt.timedelta(seconds=1), "bot")]
    df = spark.createDataFrame(rows, "event_id bigint, jobpost_id bigint, user_id bigint, "
                                     "ts timestamp_ntz, client string")
    got = sorted(tuple(r) for r in events.post_views_by_client_frames(df).collect())
    assert got == [(7, dt.date(2024, 3, 1), 1, 1, 0, 1, 2, 1, 1),
                   (7, dt.date(2024, 3, 2), 0, 0, 1, 1, 1, 0, 1)]
