"""What sources cover and where they disagree, and the videos that trend longest each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.parsing import strip_ws

SOURCES = ("csv", "json", "api")


def _with_plain_region(df: DataFrame) -> DataFrame:
    """``region`` trimmed and lower-cased, NULL when nothing is left."""
    return df.withColumn("region", F.nullif(F.lower(strip_ws(F.col("region"))), F.lit("")))


def missing_trending_days(df: DataFrame) -> DataFrame:
    """Runs of days on which a source has no row for a region, one row per run.

    The period spans all trending days of the data. The day before it and the
    day after it count as present, so that a run at either end shows as a gap
    between two present days. A region found in one source is expected of all.
    """
    days = (_with_plain_region(df).where("region is not null and trending_date is not null")
            .select("source_format", "region", F.col("trending_date").alias("day")).distinct())
    whole = Window.partitionBy()
    ends = (days.groupBy("region").agg(F.min("day").alias("low"), F.max("day").alias("high"))
            .select("region", F.date_sub(F.min("low").over(whole), 1).alias("before"),
                    F.date_add(F.max("high").over(whole), 1).alias("after"))
            .select("region", F.explode(F.array("before", "after")).alias("day"))
            .select(F.explode(F.array(*map(F.lit, SOURCES))).alias("source_format"), "region", "day"))
    following = F.lead("day").over(Window.partitionBy("source_format", "region").orderBy("day"))
    return (days.unionByName(ends).withColumn("following", following)
            .select("source_format", "region", F.date_add("day", 1).alias("first_day"), F.date_sub("following", 1).alias("last_day"),
                    (F.datediff("following", "day") - 1).cast("bigint").alias("missing_days"))
            .where("missing_days > 0"))


def source_agreement(df: DataFrame) -> DataFrame:
    """How the view counts of two sources compare over the sightings that both have.

    A sighting is a video, region and day; its views in a source are the
    largest count there. One row per region and pair of sources.
    """
    rows = _with_plain_region(df).where(
        "video_id is not null and trending_date is not null and view_count is not null and region is not null")
    views = lambda tag: F.max(F.when(F.col("source_format") == tag, F.col("view_count")))
    seen = rows.groupBy("video_id", "region", "trending_date").agg(*(views(tag).alias(tag) for tag in SOURCES))
    pair = lambda a, b: F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), F.col(a).alias("a"), F.col(b).alias("b"))
    gaps = (seen.select("region", F.explode(F.array(pair("api", "csv"), pair("api", "json"), pair("csv", "json"))).alias("p"))
            .select("region", "p.*").where("a is not null and b is not null")
            .groupBy("region", "source_a", "source_b", (F.col("a") - F.col("b")).alias("gap")).agg(F.count("*").alias("n")))
    total = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    return gaps.groupBy("region", "source_a", "source_b").agg(
        F.sum("n").alias("shared_sightings"), total(F.col("gap") == 0, "equal_views"), total(F.col("gap") > 0, "a_higher"),
        total(F.col("gap") < 0, "b_higher"), F.percentile(F.abs("gap"), F.lit(0.5), F.col("n")).alias("median_gap"),
        F.max(F.abs("gap")).alias("max_gap"))


def monthly_top_videos(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` videos with the most trending days in each month and region.

    Ties go to the higher view count, then to the smaller id. Rows without a
    region form a region of their own.
    """
    rows = _with_plain_region(df).where("video_id is not null and trending_date is not null")
    videos = (rows.groupBy(F.trunc("trending_date", "month").alias("month"), "region", "video_id", "trending_date")
              .agg(F.max("view_count").alias("views"), F.max("title").alias("title"), F.max("channel_title").alias("channel_title"))
              .groupBy("month", "region", "video_id")
              .agg(F.max("title").alias("title"), F.max("channel_title").alias("channel_title"),
                   F.count("*").alias("days_seen"), F.max("views").alias("views")))
    order = Window.partitionBy("month", "region").orderBy(F.desc("days_seen"), F.desc_nulls_last("views"), "video_id")
    return (videos.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= n)
            .select("month", "region", F.col("rank_no").cast("bigint").alias("rank_no"), "video_id", "title", "channel_title",
                    "days_seen", "views"))
