"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendlake.schemas import SILVER_SOURCE_SCHEMA, UNIFIED_SILVER_SCHEMA

# Ten made-up rows of unified Silver for the tests, with repeats, NULL keys, a
# negative and two extreme view counts, and a row with a NULL region.
EDGE_ROWS = [
    ("v1", "A", "c1", 10, 100, 10, 1, "us", "csv"),
    ("v1", "A", "c1", 10, 300, 30, 3, "us", "csv"),
    ("v1", "A", "c1", 10, 200, None, None, "us", "api"),
    ("v2", "B", "c1", 20, None, 5, 0, "us", "json"),
    ("v3", None, "c2", 20, -5, 0, 0, "us", "json"),
    (None, "D", "c2", None, 50, 1, 1, "us", "csv"),
    (None, "E", None, 10, 70, 2, 2, "us", "csv"),
    ("v1", "A", "c1", 10, 50000000000, 7, 7, "in", "api"),
    ("v4", "F", "c3", 24, 50000000001, 8, 8, "in", "api"),
    ("v5", "G", "c3", 24, None, None, None, None, "csv"),
]


def edge_silver(spark: SparkSession) -> DataFrame:
    rows = [(v, t, c, cat, views, likes, comments, None, None, region, src, None)
            for v, t, c, cat, views, likes, comments, region, src in EDGE_ROWS]
    return spark.createDataFrame(rows, UNIFIED_SILVER_SCHEMA)


def silver_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Unified Silver rows from dicts; missing fields are NULL."""
    names = UNIFIED_SILVER_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], UNIFIED_SILVER_SCHEMA)


def source_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows of one Silver source table (no ``source_format``)."""
    names = SILVER_SOURCE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SILVER_SOURCE_SCHEMA)


def clean_rows(n: int, sources=("csv", "json", "api")) -> list[dict]:
    """``n`` made-up rows that pass the default gate: no NULL keys, no negative views."""
    day = dt.date(2026, 3, 1)
    return [
        {"video_id": f"vid{i % 7:08d}xx", "title": f"Title {i}", "channel_title": f"Channel {i % 3}",
         "category_id": 10 + i % 4, "view_count": 1000 + i, "like_count": 10 + i, "comment_count": i,
         "published_at": dt.datetime(2026, 2, 1, 12, 0, 0), "duration": "PT4M13S",
         "region": ["us", "gb", "jp"][i % 3], "source_format": sources[i % len(sources)],
         "trending_date": day + dt.timedelta(days=i % 5)}
        for i in range(n)
    ]
