"""Coverage reports on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from trendlake.operators import coverage

COLUMNS = "video_id string, region string, trending_date date, source_format string, view_count long, title string, channel_title string"
DAY = lambda n: dt.date(2026, 3, n)


def test_monthly_top_videos_ranks_by_days_then_views(spark):
    rows = [("b", " US", DAY(1), "csv", 5, None, "c"), ("b", "us", DAY(1), "api", 9, "t", None), ("b", "us", DAY(2), "csv", 1, None, None),
            ("a", "us", DAY(3), "csv", None, None, None), ("c", "us", DAY(3), "csv", 7, None, None), ("d", " ", DAY(3), "csv", 7, None, None),
            (None, "us", DAY(3), "csv", 7, None, None)]
    got = coverage.monthly_top_videos(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.region, r.rank_no, r.video_id, r.days_seen, r.views, r.title, r.channel_title) for r in got} == {
        ("us", 1, "b", 2, 9, "t", "c"), ("us", 2, "c", 1, 7, None, None), ("us", 3, "a", 1, None, None, None),
        (None, 1, "d", 1, 7, None, None)}


def test_missing_days_at_both_ends_and_for_absent_sources(spark):
    rows = [("a", "us", DAY(1), "csv", 1, None, None), ("a", "US ", DAY(4), "csv", 1, None, None), ("a", "us", DAY(2), "api", 1, None, None)]
    got = coverage.missing_trending_days(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {(r.source_format, r.first_day.day, r.last_day.day, r.missing_days) for r in got} == {
        ("csv", 2, 3, 2), ("api", 1, 1, 1), ("api", 3, 4, 2), ("json", 1, 4, 4)}
