"""Small daily summaries that merge into answers over any range of trending days.

Each summary holds a sketch per trending day and group. Once stored, sketches
of any days are merged to answer a question, and Silver isn't read again. Rows
without a day belong to no range and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.parsing import region_key

# 2^14 hashes for each set of videos: a relative standard error of 0.8%.
VIDEO_SET_LG_K = 14
# Items that a sightings sketch tracks: its error stays below 0.03% of all sightings.
TRACKED_VIDEOS = 10_000
# Size of a views sketch: a rank error of about 0.4% with 99% confidence.
VIEWS_K = 800


def between(days: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Daily rows from ``first_day`` to ``last_day``, both included; None leaves a side open."""
    if first_day is not None:
        days = days.where(F.col("trending_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        days = days.where(F.col("trending_date") <= F.lit(last_day).cast("date"))
    return days


def _sightings(df: DataFrame) -> DataFrame:
    """Day, plain region and video of the rows that have all three."""
    return df.select("trending_date", region_key("region").alias("region"), "video_id").where(
        "trending_date IS NOT NULL AND region <> '' AND video_id IS NOT NULL")


def daily_video_sets(df: DataFrame) -> DataFrame:
    """Per trending day and region, a sketch of the set of videos. Such sets can be joined, cut and subtracted."""
    return _sightings(df).groupBy("trending_date", "region").agg(F.theta_sketch_agg("video_id", VIDEO_SET_LG_K).alias("videos"))


def region_video_overlap(days: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Videos that each pair of regions shares, and those seen in one of them only, over a range of days.

    ``days`` is stored output of :func:`daily_video_sets`. The sets are merged
    by region first. Pairs are then made from one list of regions, which is as
    short as the list of countries.
    """
    sets = between(days, first_day, last_day).groupBy("region").agg(F.theta_union_agg("videos", VIDEO_SET_LG_K).alias("videos"))
    listed = sets.agg(F.array_sort(F.collect_list(F.struct("region", "videos"))).alias("sets"))
    firsts = listed.select("sets", F.posexplode("sets").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("sets", F.col("place") + 2, F.size("sets"))).alias("b"))
    estimate = lambda videos: F.theta_sketch_estimate(videos).cast("bigint")
    a, b = F.col("a.videos"), F.col("b.videos")
    return pairs.select(
        F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"),
        estimate(a).alias("approx_videos_a"), estimate(b).alias("approx_videos_b"),
        estimate(F.theta_intersection(a, b)).alias("approx_shared_videos"),
        estimate(F.theta_difference(a, b)).alias("approx_only_a"), estimate(F.theta_difference(b, a)).alias("approx_only_b"))


def daily_sightings(df: DataFrame) -> DataFrame:
    """Per trending day and region, all sightings and a sketch of bounded size that tracks the most sighted videos."""
    return _sightings(df).groupBy("trending_date", "region").agg(
        F.count(F.lit(1)).alias("region_rows"), F.expr(f"approx_top_k_accumulate(video_id, {TRACKED_VIDEOS})").alias("sighted"))


def most_sighted_videos(days: DataFrame, first_day=None, last_day=None, count: int = 20) -> DataFrame:
    """The ``count`` most sighted videos of each region over a range of days, from stored :func:`daily_sightings`."""
    merged = between(days, first_day, last_day).groupBy("region").agg(
        F.sum("region_rows").cast("bigint").alias("region_rows"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sighted, {TRACKED_VIDEOS}), {count})").alias("top"))
    listed = merged.select("region", "region_rows", F.inline("top").alias("video_id", "approx_rows"))
    best = Window.partitionBy("region").orderBy(F.desc("approx_rows"), "video_id")
    return listed.select("region", F.row_number().over(best).cast("bigint").alias("rank_no"), "video_id", "approx_rows", "region_rows")


def daily_channel_views(df: DataFrame) -> DataFrame:
    """Per trending day, region and channel, rows with a view count and a sketch of how the counts are spread."""
    return df.where("trending_date IS NOT NULL AND view_count IS NOT NULL").groupBy("trending_date", "region", "channel_title").agg(
        F.count(F.lit(1)).alias("view_rows"), F.kll_sketch_agg_bigint("view_count", VIEWS_K).alias("views"))


def typical_channel_views(days: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Median and 95th percentile of views per region and channel over a range of days.

    ``days`` is stored output of :func:`daily_channel_views`. Regions and
    channels are compared as stored, NULL being a value.
    """
    merged = between(days, first_day, last_day).groupBy("region", "channel_title").agg(
        F.sum("view_rows").cast("bigint").alias("view_rows"), F.kll_merge_agg_bigint("views", VIEWS_K).alias("views"))
    at = lambda rank: F.kll_sketch_get_quantile_bigint("views", F.lit(rank))
    return merged.select("region", "channel_title", "view_rows", at(0.5).alias("approx_median_views"), at(0.95).alias("approx_p95_views"))
