"""Videos over time: one clean row per day, how views rise, how long trending takes, and which tags are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.parsing import WHITE_SPACE, clean_text, empty_as_null, region_key, strip_ws
from trendlake.operators.enrich import enrich_categories
from trendlake.schemas import SILVER_SOURCES

DESCRIPTION = {"title": "string", "channel_title": "string", "category_id": "int", "published_at": "timestamp_ntz", "duration": "string"}
COUNTS = ("view_count", "like_count", "comment_count")
CLEAN_COLUMNS = ("video_id", "region", "trending_date", "title", "channel_title", "category_id", *COUNTS, "published_at", "duration",
                 "sources", "row_count")


def video_descriptions(df: DataFrame) -> DataFrame:
    """Per video, the value that most of its rows have in each column of :data:`DESCRIPTION`.

    Texts are trimmed; NULL and empty values don't count; ties go to the
    smallest value. Equal rows are counted first, so a video with very many
    rows is small before its values are compared.
    """
    texts = {c: clean_text(c) if kind == "string" else F.col(c) for c, kind in DESCRIPTION.items()}
    alike = df.where("video_id IS NOT NULL").groupBy("video_id", *(v.alias(c) for c, v in texts.items())).agg(F.count(F.lit(1)).alias("n"))
    value = lambda name: F.struct(F.lit(name).alias("name"), *(
        (F.col(name) if c == name else F.lit(None).cast(kind)).alias(c) for c, kind in DESCRIPTION.items()))
    votes = (alike.select("video_id", "n", F.inline(F.array(*map(value, DESCRIPTION))))
             .groupBy("video_id", "name", *DESCRIPTION).agg(F.sum("n").alias("n")))
    winner = lambda c: F.min(F.when((F.col("name") == c) & F.col(c).isNotNull(), F.struct(-F.col("n"), F.col(c))))
    return votes.groupBy("video_id").agg(*(winner(c)[c].alias(c) for c in DESCRIPTION))


def clean_silver(df: DataFrame) -> DataFrame:
    """Unified Silver merged to one row per video, region and trending day.

    Rows without one of these give none; regions are trimmed and lower-cased.
    Each count is the largest one of at least 0 among the merged rows.
    ``sources`` lists where they came from and ``row_count`` how many they
    were. What describes the video is what most of its rows say, whatever
    their region and day.
    """
    keyed = df.withColumn("region", region_key("region")).where("video_id IS NOT NULL AND trending_date IS NOT NULL AND region <> ''")
    seen = [F.when(F.max(F.col("source_format") == tag), F.lit(tag)) for tag in sorted(SILVER_SOURCES.values())]
    days = keyed.groupBy("video_id", "region", "trending_date").agg(
        *(F.max(F.when(F.col(c) >= 0, F.col(c))).alias(c) for c in COUNTS),
        F.concat_ws(",", *seen).alias("sources"), F.count(F.lit(1)).alias("row_count"))
    return days.join(video_descriptions(df), "video_id").select(*CLEAN_COLUMNS)


def rising_videos(clean: DataFrame) -> DataFrame:
    """Views that each video gained per day since its sighting before, ranked within region and trending day.

    ``clean`` comes from :func:`clean_silver`. Days without a view count are
    passed over, and a video's first sighting in a region gives no row.
    """
    before = Window.partitionBy("video_id", "region").orderBy("trending_date")
    steps = clean.where("view_count IS NOT NULL").select(
        "region", "trending_date", "video_id", "title", "channel_title", F.col("view_count").alias("views"),
        F.lag("trending_date").over(before).alias("previous_date"), F.lag("view_count").over(before).alias("previous_views"))
    gains = steps.where("previous_date IS NOT NULL").withColumn("views_gained", F.col("views") - F.col("previous_views")).withColumn(
        "gain_per_day", F.col("views_gained") / F.date_diff("trending_date", "previous_date"))
    best = Window.partitionBy("region", "trending_date").orderBy(F.desc("gain_per_day"), "video_id")
    return gains.select("region", "trending_date", F.row_number().over(best).cast("bigint").alias("rank_no"), "video_id", "title",
                        "channel_title", "views", "previous_date", "previous_views", "views_gained", "gain_per_day")


def days_to_trend(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Days from publication to a video's first trending day, per region and category.

    ``clean`` comes from :func:`clean_silver`, ``lookup`` from
    :func:`trendlake.operators.enrich.category_reference_load`. Each video
    counts once per region; videos without a publication time are left out.
    """
    first = clean.where("published_at IS NOT NULL").groupBy("region", "video_id", "category_id", "published_at").agg(
        F.min("trending_date").alias("day"))
    delay = F.date_diff("day", F.to_date("published_at")).cast("bigint")
    found = first.withColumn("delay", delay).groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("videos"), F.median("delay").alias("median_days"), F.min("delay").alias("min_days"),
        F.max("delay").alias("max_days"))
    return enrich_categories(found, lookup).select("region", "category_id", "category_name", "videos", "median_days", "min_days", "max_days")


def trending_tags(raw_csv: DataFrame) -> DataFrame:
    """Distinct videos and channels per region and tag of landed CSV rows.

    Tags are cut at ``|``, freed of quotes and white space, and lower-cased.
    Rows without a video id, and the marker ``[none]``, give no tag.
    """
    pieces = F.explode(F.split("tags", r"\|"))
    rows = raw_csv.where((strip_ws("video_id") != "") & (strip_ws("tags") != "[none]")).select(
        empty_as_null(region_key("region")).alias("region"), strip_ws("video_id").alias("video"),
        F.lower(clean_text("channel_title")).alias("channel"), pieces.alias("tag"))
    tagged = rows.withColumn("tag", F.lower(F.btrim("tag", F.lit(WHITE_SPACE + '"')))).where("tag <> ''").distinct()
    return tagged.groupBy("region", "tag").agg(F.count_distinct("video").alias("videos"), F.count_distinct("channel").alias("channels"))
