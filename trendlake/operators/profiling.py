"""Profiling of unified Silver: counts, coverage, NULLs, ranges and repeats.

Each function is one aggregation; Spark combines partial results on the map
side, so a hot key costs one row per task at the shuffle. Orders are total,
with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.parsing import region_key, strip_ws
from trendlake.functions.stats import percent_of, round_half_up

# Views above this count are implausible for a single video.
EXTREME_VIEWS = 50_000_000_000


def _rows() -> F.Column:
    return F.count(F.lit(1))


def _asc(*cols: str) -> list[F.Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def silver_total_rows(df: DataFrame) -> DataFrame:
    """One row: all rows, repeats included."""
    return df.agg(_rows().alias("total_rows"))


def silver_unique_videos(df: DataFrame) -> DataFrame:
    """One row: distinct non-NULL video ids, compared exactly."""
    return df.agg(F.count_distinct("video_id").alias("unique_videos"))


def silver_overview(df: DataFrame) -> DataFrame:
    """Rows and distinct videos, regions and sources, compared exactly."""
    return df.agg(
        _rows().alias("total_rows"),
        F.count_distinct("video_id").alias("unique_videos"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("source_format").alias("source_types"),
    )


def rows_by_source(df: DataFrame) -> DataFrame:
    """Rows per source, by source."""
    return df.groupBy("source_format").agg(_rows().alias("row_count")).orderBy(*_asc("source_format"))


def rows_by_source_region(df: DataFrame) -> DataFrame:
    """Rows per (source, region), NULL region its own group."""
    return (df.groupBy("source_format", "region").agg(_rows().alias("row_count"))
            .orderBy(*_asc("source_format", "region")))


def unique_videos_by_source_region(df: DataFrame) -> DataFrame:
    """Distinct videos per (source, region)."""
    return (df.groupBy("source_format", "region").agg(F.count_distinct("video_id").alias("unique_videos"))
            .orderBy(*_asc("source_format", "region")))


def source_region_profile(df: DataFrame) -> DataFrame:
    """Rows and distinct videos per (source, region), to verify the union."""
    return (df.groupBy("source_format", "region")
            .agg(_rows().alias("row_count"), F.count_distinct("video_id").alias("unique_videos"))
            .orderBy(*_asc("source_format", "region")))


def repeated_rows_summary(df: DataFrame) -> DataFrame:
    """Rows beyond the first sighting of each video; every NULL id counts as a repeat."""
    return (df.groupBy("source_format", "region")
            .agg(_rows().alias("total_rows"), F.count_distinct("video_id").alias("unique_videos"))
            .withColumn("repeated_rows", F.col("total_rows") - F.col("unique_videos"))
            .orderBy(*_asc("source_format", "region")))


def repeated_video_ids(df: DataFrame) -> DataFrame:
    """(video, region, source) groups seen more than once, most frequent first; NULLs group."""
    return (df.groupBy("video_id", "region", "source_format").agg(_rows().alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .orderBy(F.col("occurrences").desc(), *_asc("video_id", "region", "source_format")))


def _count_where(df: DataFrame, cond: F.Column, name: str) -> DataFrame:
    # A filter before the count reaches the Parquet scan, which then skips
    # every row group whose statistics rule the condition out.
    return df.where(cond).agg(_rows().alias(name))


def null_video_ids(df: DataFrame) -> DataFrame:
    """One row: rows with no video id."""
    return _count_where(df, F.col("video_id").isNull(), "null_video_ids")


def null_titles(df: DataFrame) -> DataFrame:
    """One row: rows with no title; empty titles are values."""
    return _count_where(df, F.col("title").isNull(), "null_titles")


def null_regions(df: DataFrame) -> DataFrame:
    """One row: rows with no region."""
    return _count_where(df, F.col("region").isNull(), "null_regions")


def null_summary(df: DataFrame) -> DataFrame:
    """One pass: rows and NULL ids, titles and regions; the NULL counts are NULL on empty input."""
    def nulls(c: str) -> F.Column:
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")

    return df.agg(
        _rows().alias("total_rows"),
        nulls("video_id").alias("null_video_ids"),
        nulls("title").alias("null_titles"),
        nulls("region").alias("null_regions"),
    )


def negative_view_rows(df: DataFrame) -> DataFrame:
    """One row: rows with a negative view count."""
    return _count_where(df, F.col("view_count") < 0, "negative_view_count_rows")


def extreme_view_rows(df: DataFrame, limit: int = EXTREME_VIEWS) -> DataFrame:
    """Rows whose views are strictly above ``limit``."""
    return _count_where(df, F.col("view_count") > F.lit(limit), "extreme_view_count_rows")


def source_coverage_counts(df: DataFrame) -> DataFrame:
    """Rows per source, largest first."""
    return (df.groupBy("source_format").agg(_rows().alias("row_count"))
            .orderBy(F.col("row_count").desc(), *_asc("source_format")))


def region_coverage(df: DataFrame) -> DataFrame:
    """Rows per region value as stored, NULL last."""
    return df.groupBy("region").agg(_rows().alias("row_count")).orderBy(*_asc("region"))


def null_percentage_by_source(df: DataFrame, columns=("video_id", "title", "region"),
                              max_percent: float = 5.0) -> DataFrame:
    """NULL rates per source and column, to find which source breaks the NULL check."""
    counts = df.groupBy("source_format").agg(
        _rows().alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    stacked = counts.select(
        "source_format", "row_count",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                           for c in columns])),
    )
    return stacked.select(
        "source_format", "column_name", "row_count", "null_count",
        round_half_up(F.col("null_count"), F.col("row_count")).alias("null_percentage"),
        F.coalesce(percent_of(F.col("null_count"), F.col("row_count")) <= max_percent, F.lit(False)).alias("passed"),
    )


def cross_source_videos(df: DataFrame) -> DataFrame:
    """Videos seen in two or more sources, with the sorted source list and their rows."""
    return (df.where(F.col("video_id").isNotNull())
            .groupBy("video_id")
            .agg(F.collect_set("source_format").alias("_s"), _rows().alias("row_count"))
            .where(F.size("_s") >= 2)
            .select("video_id", F.size("_s").cast("bigint").alias("sources"),
                    F.array_join(F.array_sort("_s"), ",").alias("source_list"), "row_count"))


def repeated_ids_by_day(df: DataFrame) -> DataFrame:
    """Per repeated (video, region): same-day repeats versus sightings on other days."""
    g = (df.where(F.col("video_id").isNotNull())
         .groupBy("video_id", "region")
         .agg(_rows().alias("row_count"),
              (F.count_distinct("trending_date")
               + F.max(F.col("trending_date").isNull().cast("int"))).alias("distinct_days"),
              F.count_distinct("source_format").alias("sources"))
         .where(F.col("row_count") > 1))
    return g.select("video_id", "region", "row_count", F.col("distinct_days").cast("bigint").alias("distinct_days"),
                    (F.col("row_count") - F.col("distinct_days")).cast("bigint").alias("same_day_repeats"),
                    "sources")


def region_case_variants(df: DataFrame) -> DataFrame:
    """Regions stored in more than one spelling (case or white space)."""
    g = (df.where(F.col("region").isNotNull())
         .withColumn("region_norm", region_key("region"))
         .groupBy("region_norm")
         .agg(F.collect_set("region").alias("_s"), _rows().alias("row_count"),
              F.count_if(F.col("region") != F.col("region_norm")).alias("variant_rows"))
         .where(F.size("_s") >= 2))
    spellings = F.array_join(F.array_sort("_s"), ",").alias("spellings")
    return g.select("region_norm", spellings, "row_count", "variant_rows")


def channel_name_variants(df: DataFrame) -> DataFrame:
    """Channels whose stored names differ only by case or surrounding white space."""
    return (df.where(F.col("channel_title").isNotNull())
            .withColumn("channel_norm", F.lower(strip_ws("channel_title")))
            .groupBy("channel_norm")
            .agg(F.count_distinct("channel_title").alias("spellings"), _rows().alias("row_count"),
                 F.count_distinct("video_id").alias("unique_videos"))
            .where(F.col("spellings") >= 2))


def channel_rollup_normalised(df: DataFrame) -> DataFrame:
    """Channel summary per region with spelling variants merged.

    The key is the channel name trimmed and lower-cased, so 'Zor', 'zor' and
    'Zor ' count as one channel; ``spellings`` tells how many stored names
    were merged. NULL channels form their own group.
    """
    return (df.withColumn("channel_norm", F.lower(strip_ws("channel_title")))
            .groupBy("channel_norm", "region")
            .agg(F.count_distinct("channel_title").alias("spellings"),
                 _rows().alias("total_rows"),
                 F.count_distinct("video_id").alias("total_videos"),
                 F.sum("view_count").alias("total_views"),
                 F.max("view_count").alias("peak_views")))


def video_trending_spans(df: DataFrame) -> DataFrame:
    """How long videos trend: per (video, region), the first and last trending day,
    the distinct days in between that it was seen, its sightings, peak views and
    sources. Rows without a video id are left out; NULL days do not count as days."""
    return (df.where(F.col("video_id").isNotNull())
            .groupBy("video_id", "region")
            .agg(F.min("trending_date").alias("first_trending_date"),
                 F.max("trending_date").alias("last_trending_date"),
                 F.count_distinct("trending_date").alias("trending_days"),
                 _rows().alias("sightings"),
                 F.max("view_count").alias("peak_views"),
                 F.count_distinct("source_format").alias("sources")))


def silver_profile_cube(df: DataFrame) -> DataFrame:
    """Rows and exact distinct videos at every level of source, region and month, from one scan.

    A key that is summed over is NULL and has its ``all_`` flag set, which
    tells a subtotal from a group whose key is NULL. Rows are first folded by
    video, so that each level counts videos over few rows.
    """
    keys = {"source_format": "all_sources", "region": "all_regions", "month": "all_months"}
    folded = df.groupBy("source_format", "region", F.trunc("trending_date", "month").alias("month"), "video_id").agg(F.count(F.lit(1)).alias("n"))
    return folded.cube(*keys).agg(
        *((F.grouping(key) == 1).alias(flag) for key, flag in keys.items()), F.sum("n").cast("bigint").alias("total_rows"),
        F.count_distinct("video_id").alias("unique_videos")).select(*keys.values(), *keys, "total_rows", "unique_videos")
