"""Declared schemas for every table the pipeline reads or writes.

Every read passes one of these explicitly, so no job depends on schema
inference and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven canonical Silver columns, in the order the quality gate expects them.
SILVER_COLUMNS = (
    "video_id",
    "title",
    "channel_title",
    "category_id",
    "view_count",
    "like_count",
    "comment_count",
    "published_at",
    "duration",
    "region",
    "source_format",
)

# The seven columns of the narrow unified view.
NARROW_SILVER_COLUMNS = (
    "video_id",
    "title",
    "channel_title",
    "category_id",
    "view_count",
    "region",
    "source_format",
)

# Canonical columns plus the trending day of the sighting.
DATED_SILVER_COLUMNS = SILVER_COLUMNS + ("trending_date",)

# Source tags of the three Silver sources, keyed by their table names.
SILVER_SOURCES = {"silver_csv": "csv", "silver_json": "json", "silver_api": "api"}

SILVER_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("duration", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("trending_date", T.DateType()),
    ]
)

UNIFIED_SILVER_SCHEMA = T.StructType(
    [f for f in SILVER_SOURCE_SCHEMA.fields if f.name != "trending_date"]
    + [T.StructField("source_format", T.StringType()), T.StructField("trending_date", T.DateType())]
)

CATEGORY_REF_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("assignable", T.BooleanType()),
    ]
)

# Landed historical CSV rows: every field as text, plus what landing adds.
RAW_CSV_TEXT_FIELDS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "comments_disabled",
    "video_error_or_removed",
    "description",
)

RAW_CSV_FILE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RAW_CSV_TEXT_FIELDS])

RAW_CSV_SCHEMA = T.StructType(
    RAW_CSV_FILE_SCHEMA.fields
    + [
        T.StructField("region", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

RAW_JSON_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

API_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("title", T.StringType()),
                    T.StructField("channel_title", T.StringType()),
                    T.StructField("category_id", T.StringType()),
                    T.StructField("published_at", T.StringType()),
                    T.StructField("duration", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "counts",
            T.StructType(
                [
                    T.StructField("views", T.StringType()),
                    T.StructField("likes", T.StringType()),
                    T.StructField("comments", T.StringType()),
                ]
            ),
        ),
    ]
)

RAW_API_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("stored_at", T.TimestampNTZType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("items", T.ArrayType(API_ITEM_SCHEMA)),
    ]
)

# Shape of one stored API document as the fetcher writes it to storage; the
# fetch time ('yyyy-MM-ddTHH:mm:ss[.fraction]Z') and page token may be absent.
API_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("page_token", T.StringType()),
        T.StructField("items", T.ArrayType(API_ITEM_SCHEMA)),
    ]
)

# Fields of a landed JSON record, and the type each becomes in Silver.
JSON_TEXT_FIELDS = ("video_id", "title", "channel_title", "duration")
JSON_INT_FIELDS = ("category_id",)
JSON_BIGINT_FIELDS = ("view_count", "like_count", "comment_count")
JSON_TIME_FIELDS = ("published_at", "trending_date")

# The declared shape of a landed JSON body. Each field stays a VARIANT, so the
# value keeps its JSON kind (string, integer, null) for the typing rules;
# fields matched by exact name, others ignored.
JSON_BODY_SCHEMA = T.StructType(
    [T.StructField(n, T.VariantType())
     for n in JSON_TEXT_FIELDS + JSON_INT_FIELDS + JSON_BIGINT_FIELDS + JSON_TIME_FIELDS]
)

# Table names in a table root, with their schemas.
TABLE_SCHEMAS = {
    "silver_csv": SILVER_SOURCE_SCHEMA,
    "silver_json": SILVER_SOURCE_SCHEMA,
    "silver_api": SILVER_SOURCE_SCHEMA,
    "category_ref": CATEGORY_REF_SCHEMA,
    "raw_trending_csv": RAW_CSV_SCHEMA,
    "raw_trending_json": RAW_JSON_SCHEMA,
    "raw_api_responses": RAW_API_SCHEMA,
}
