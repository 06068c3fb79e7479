"""Reports over a few made-up rows, with results worked out by hand: NULL keys, ties, case and white space."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tests.fixtures import clean_rows, source_rows
from tests.helpers import assert_same_rows
from trendlake.jobs import JOBS
from trendlake.schemas import CATEGORY_REF_SCHEMA, RAW_API_SCHEMA, RAW_CSV_SCHEMA, RAW_JSON_SCHEMA

MARCH = [None] + [dt.date(2026, 3, d) for d in range(1, 6)]


def _seen(video_id, channel, category, views, region, day):
    return {"video_id": video_id, "title": "T", "channel_title": channel, "category_id": category, "view_count": views,
            "region": region, "trending_date": MARCH[day]}


# Made-up sightings for the tests.
SILVER = {
    "silver_csv": [_seen("v1", "Chan", 1, 100, "us", 1), _seen("v1", "Chan", 1, 300, "us", 1),
                   _seen("v1", "chan ", 1, 200, "us", 2), _seen(None, "Chan", None, 50, None, 1)],
    "silver_json": [_seen("v1", "CHAN", 1, 10, "US", 1), _seen("v2", "Other", 7, 300, "gb", 0)],
    "silver_api": [_seen("v2", "Other", 7, 300, "gb", 0), _seen("v3", None, 1, None, "", 5)],
}
CATEGORIES = [(1, "Film", "us", True), (1, "Film ", "gb", False), (1, "Movies", "de", True)]
# Made-up landed rows: deliberately bad numbers, dates and times, and one second 60.
LANDED_CSV = [
    {"region": " US", "trending_date": "2026-03-01", "category_id": "10", "views": "5", "likes": None, "dislikes": "0",
     "comment_count": "1", "publish_time": "2026-01-01T10:00:60.000Z", "landed_at": dt.datetime(2026, 3, 3)},
    {"region": "us", "trending_date": "2026-03-01", "category_id": " ", "views": "-3", "likes": "", "dislikes": "0",
     "comment_count": " 2 ", "publish_time": "2026-01-01T10:00:59.000Z", "landed_at": dt.datetime(2026, 3, 4, 1, 30)},
    {"region": "us", "trending_date": "n/a", "category_id": "x", "views": "N/A", "likes": "9223372036854775808",
     "dislikes": "0", "comment_count": "3", "publish_time": "", "landed_at": dt.datetime(2026, 5, 1)},
]
# Made-up JSON lines: a good one, an empty one, two objects on one line, and a list.
LANDED_JSON = [("f1", i, " US", None, body) for i, body in enumerate(
    ['{"video_id":"a"}', "", '{"video_id":"a"}{"video_id":"b"}', "[1]"], 1)] + [("f2", 1, "gb", None, "{}")]
LANDED_API = [{"response_id": 1, "region": "GB", "fetched_at": dt.datetime(2026, 3, 1, 10),
               "stored_at": dt.datetime(2026, 3, 1, 11), "items": []}]

EXPECTED = {
    "cross_source_videos": [("v1", 2, "csv,json", 4), ("v2", 2, "api,json", 2)],
    "repeated_ids_by_day": [("v1", "us", 3, 2, 1, 1), ("v2", "gb", 2, 1, 1, 2)],
    "region_case_variants": [("us", "US,us", 4, 1)],
    "channel_name_variants": [("chan", 3, 5, 1)],
    "unmatched_category_ids": [(7, 2, 1)],
    "category_names_by_views": [(1, "Film", 5, 610, 2, 1), (7, None, 2, 600, 1, 2), (None, None, 1, 50, 0, 3)],
    "channel_rollup_normalised": [("chan", "us", 2, 3, 1, 600, 300), ("chan", None, 1, 1, 0, 50, 50),
                                  ("chan", "US", 1, 1, 1, 10, 10), ("other", "gb", 1, 2, 1, 600, 300),
                                  (None, "", 0, 1, 1, None, None)],
    "video_trending_spans": [("v1", "us", MARCH[1], MARCH[2], 2, 3, 300, 1), ("v1", "US", MARCH[1], MARCH[1], 1, 1, 10, 1),
                             ("v2", "gb", None, None, 0, 2, 300, 2), ("v3", "", MARCH[5], MARCH[5], 1, 1, None, 1)],
    "regions_by_top_channel": [("gb", "Other", 600, 1, 1), ("us", "Chan", 400, 1, 2), (None, "Chan", 50, 0, 3),
                               ("US", "CHAN", 10, 1, 4), ("", None, None, 1, 5)],
    "late_landed_rows": [("csv", "us", 3, 1, 73), ("api", "gb", 1, 0, None)],
    "csv_unparseable_values": [("category_id", 1, 1, 3), ("views", 0, 2, 3), ("likes", 2, 1, 3), ("dislikes", 0, 0, 3),
                               ("comment_count", 0, 0, 3), ("publish_time", 1, 1, 3), ("trending_date", 0, 1, 3)],
    "json_quarantine_summary": [("f1", "us", 4, 1, 1, 1, 3)],
}


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module")
def made_root(spark, scratch):
    root = f"{scratch}/made-{uuid.uuid4().hex}"
    tables = {name: source_rows(spark, rows) for name, rows in SILVER.items()}
    tables["category_ref"] = spark.createDataFrame(CATEGORIES, CATEGORY_REF_SCHEMA)
    tables["raw_trending_csv"] = _rows(spark, RAW_CSV_SCHEMA, LANDED_CSV)
    tables["raw_trending_json"] = spark.createDataFrame(LANDED_JSON, RAW_JSON_SCHEMA)
    tables["raw_api_responses"] = _rows(spark, RAW_API_SCHEMA, LANDED_API)
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_gives_the_hand_made_result(spark, made_root, name):
    assert_same_rows(JOBS[name](spark, made_root).collect(), EXPECTED[name], name)


@pytest.mark.parametrize("name", ["trending_analytics", "channel_analytics", "category_analytics"])
def test_stored_gold_keeps_empty_and_missing_regions_apart(spark, made_root, name):
    regions = {r.region for r in JOBS[name](spark, made_root).select("region").collect()}
    assert regions == {"us", "US", "gb", "", None}


def test_publication_twice_leaves_one_set_of_names(spark, made_root):
    first = JOBS["catalog_publication"](spark, made_root).collect()
    assert_same_rows(JOBS["catalog_publication"](spark, made_root).collect(), first)
    assert {r.object_name: (r.row_count, r.total_views) for r in first} == {
        "trending_silver_unified": (8, 1260), "trending_analytics": (5, 1260), "channel_analytics": (6, 1260),
        "category_analytics": (5, 1260)}
    names = [t.name for t in spark.catalog.listTables("trendlake") if not t.isTemporary]
    assert sorted(names) == sorted(r.object_name for r in first)


def test_dashboard_ranks_stored_gold(spark, made_root):
    feed = JOBS["gold_dashboard_feed"](spark, made_root)
    assert not any("silver_" in file for file in feed.inputFiles())
    top = feed.where("table_name = 'channel_analytics' AND metric = 'peak_views'").orderBy("rank_no").collect()
    assert [(r.rank_no, r.item, r.region, r.value) for r in top] == [
        (1, "Chan", "us", 300.0), (2, "Other", "gb", 300.0), (3, "chan ", "us", 200.0), (4, "Chan", None, 50.0),
        (5, "CHAN", "US", 10.0), (6, None, "", None)]


@pytest.mark.parametrize("lost, status", [("like_count", "FAILED"), ("title", "ERROR")])
def test_lost_column_is_reported_and_stops_gold(spark, scratch, lost, status):
    root = f"{scratch}/lost-{uuid.uuid4().hex}"
    for name in SILVER:
        source_rows(spark, clean_rows(20)).drop(lost).write.parquet(f"{root}/{name}.parquet")
    assert JOBS["check_schema"](spark, root).collect() == [(lost, False)]
    verdict = JOBS["quality_gate_summary"](spark, root).first()
    assert verdict.status == status
    assert verdict.failed_checks == ("schema" if status == "FAILED" else None)
    assert not any(r.rebuilt for r in JOBS["gated_gold_refresh"](spark, root).collect())
