"""Rankings over Gold: global orderings, top-k reports and per-region top-n.

Every order is total: NULLs go last and group keys break ties, so results are
the same on every run. Top-k reports keep their limit because the limit is the
report; Spark plans ``orderBy().limit(k)`` as a per-task top-k
(``TakeOrderedAndProject``), so only k rows per task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str | Sequence[str], keys: Sequence[str]) -> list[Column]:
    metrics = [metric] if isinstance(metric, str) else list(metric)
    return [F.col(m).desc_nulls_last() for m in metrics] + [F.col(k).asc_nulls_last() for k in keys]


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank_no") -> DataFrame:
    """Every row with its 1-based position in ``order``.

    For a Gold table whose size is bounded by its keys (regions, categories):
    the numbering runs in one task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k. Only k rows reach the numbering."""
    return rank_all(df.orderBy(*order).limit(k), order, rank_col)


def rank_gold(gold: DataFrame, metric: str | Sequence[str], keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Rank Gold rows by any measure, largest first, keys ascending as tie-breakers."""
    order = _order(metric, keys)
    return rank_all(gold, order) if n is None else top_k(gold, order, n)


def top_n_per_region(gold: DataFrame, metric: str, key: str, n: int, rank_col: str = "rank_in_region") -> DataFrame:
    """The best ``n`` rows inside each region value, NULL region included.

    Spark runs the window limit before the shuffle as well as after it
    (``WindowGroupLimit``), so even a region that holds most groups sends at
    most ``n`` rows per task to the final ranking.
    """
    w = Window.partitionBy("region").orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last())
    return gold.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def regions_by_views(trending: DataFrame) -> DataFrame:
    """All regional rows, by total views, then region."""
    return rank_gold(trending, "total_views", ["region"])


def regions_by_avg_views(trending: DataFrame) -> DataFrame:
    """Regions by average views per observation."""
    return rank_gold(trending, "avg_views_per_row", ["region"]).select(
        "region", "avg_views_per_row", "total_rows", "rank_no"
    )


def top_channels(channels: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` channel-region rows with most views; regions are not merged."""
    return rank_gold(channels, "total_views", ["channel_title", "region"], n)


def channels_by_peak_views(channels: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` channel-region rows with the highest single view count."""
    return rank_gold(channels, "peak_views", ["channel_title", "region"], n).select(
        "channel_title", "region", "peak_views", "total_views", "rank_no"
    )


def channels_by_video_count(channels: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` channel-region rows with most distinct videos, then most rows."""
    return rank_gold(channels, ["total_videos", "total_rows"], ["channel_title", "region"], n).select(
        "channel_title", "region", "total_videos", "total_rows", "rank_no"
    )


def categories_by_views(categories: DataFrame) -> DataFrame:
    """All category-region rows, by total views."""
    return rank_gold(categories, "total_views", ["category_id", "region"])


def categories_by_video_count(categories: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` category-region rows with most distinct videos, then most rows."""
    return rank_gold(categories, ["unique_videos", "video_count"], ["category_id", "region"], n).select(
        "category_id", "region", "unique_videos", "video_count", "rank_no"
    )


def categories_by_avg_views(categories: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` category-region rows with the highest average views."""
    return rank_gold(categories, "avg_views_per_row", ["category_id", "region"], n).select(
        "category_id", "region", "avg_views_per_row", "video_count", "rank_no"
    )


def channels_by_region(channels: DataFrame, n: int = 100) -> DataFrame:
    """Channels sorted by region, then views, cut by one global limit of ``n`` rows.

    The limit is global, not per region, so later regions may be missing; use
    :func:`top_n_per_region` for a per-region list.
    """
    order = [F.col("region").asc_nulls_last(), F.col("total_views").desc_nulls_last(),
             F.col("channel_title").asc_nulls_last()]
    return top_k(channels, order, n).select("region", "channel_title", "total_views", "total_videos", "rank_no")


def categories_by_region(categories: DataFrame, n: int = 100) -> DataFrame:
    """Categories sorted by region, then views, cut by one global limit of ``n`` rows."""
    order = [F.col("region").asc_nulls_last(), F.col("total_views").desc_nulls_last(),
             F.col("category_id").asc_nulls_last()]
    return top_k(categories, order, n).select("region", "category_id", "total_views", "unique_videos", "rank_no")


def top_channels_per_region(channels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` channels with most views inside each region."""
    return top_n_per_region(channels, "total_views", "channel_title", n).select(
        "region", "rank_in_region", "channel_title", "total_views", "total_videos"
    )


def top_categories_per_region(categories: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` categories with most views inside each region."""
    return top_n_per_region(categories, "total_views", "category_id", n).select(
        "region", "rank_in_region", "category_id", "total_views", "unique_videos"
    )


def regions_by_video_count(trending: DataFrame) -> DataFrame:
    """How many videos are represented in each region: regions by distinct videos."""
    return rank_gold(trending, ["unique_videos", "total_rows"], ["region"]).select(
        "region", "unique_videos", "total_rows", "rank_no"
    )


def regions_by_channel_count(trending: DataFrame) -> DataFrame:
    """How many channels contribute to each region: regions by distinct channels."""
    return rank_gold(trending, ["unique_channels", "total_rows"], ["region"]).select(
        "region", "unique_channels", "total_rows", "rank_no"
    )


def regions_by_top_channel(channels: DataFrame) -> DataFrame:
    """Which regions contain the strongest channels: each region's top channel by views,
    the regions then ranked by that channel's views."""
    best = top_n_per_region(channels, "total_views", "channel_title", 1).select(
        "region", F.col("channel_title").alias("top_channel"), F.col("total_views").alias("top_channel_views"),
        F.col("total_videos").alias("top_channel_videos"),
    )
    return rank_gold(best, "top_channel_views", ["region"])
