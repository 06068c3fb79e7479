"""Gold aggregates: regional, channel and category summaries of unified Silver.

No filter and no deduplication: every sighting adds its counts again, negative
views count, and NULL keys form their own groups. Silver is first folded
to one row per (region, channel, category, video), pre-aggregated on the map
side, so a video that holds a large share of all rows reaches the shuffle as one
row per task; the Gold tables are exact roll-ups of that base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLD_TABLES = ("trending_analytics", "channel_analytics", "category_analytics")


def gold_base(df: DataFrame) -> DataFrame:
    """Silver folded to one row per (region, channel, category, video).

    All three Gold tables are exact roll-ups of this base: row counts and sums
    add up, maxima combine, and every distinct count of a Gold table counts
    base keys. A video sighted on many days collapses to one row per key, so
    the distinct counts that follow run over far fewer rows than Silver. When
    several Gold tables in one plan need the same base columns, Spark reuses
    the base shuffle; the gated refresh checkpoints the base once instead.
    """
    return df.groupBy("region", "channel_title", "category_id", "video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("view_count").alias("views"),
        F.count("view_count").alias("views_n"),
        F.max("view_count").alias("views_max"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
    )


def merged_base(parts: DataFrame) -> DataFrame:
    """The :func:`gold_base` of all data, from the bases of its parts."""
    return parts.groupBy("region", "channel_title", "category_id", "video_id").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("rows", "views", "views_n")), F.max("views_max").alias("views_max"),
        *(F.sum(c).alias(c) for c in ("likes", "comments")))


def _rollup() -> dict[str, F.Column]:
    # Mean of non-NULL views: exact sum over the count of non-NULL values.
    return {
        "rows": F.sum("rows").cast("bigint"),
        "total_views": F.sum("views"),
        "total_likes": F.sum("likes"),
        "total_comments": F.sum("comments"),
        "avg_views_per_row": F.try_divide(F.sum("views").cast("double"), F.sum("views_n").cast("double")),
        "max_views": F.max("views_max"),
    }


def trending_from_base(base: DataFrame) -> DataFrame:
    """Regional Gold rows from :func:`gold_base`."""
    m = _rollup()
    return base.groupBy("region").agg(
        m["rows"].alias("total_rows"),
        F.count_distinct("video_id").alias("unique_videos"),
        m["total_views"].alias("total_views"),
        m["total_likes"].alias("total_likes"),
        m["total_comments"].alias("total_comments"),
        m["avg_views_per_row"].alias("avg_views_per_row"),
        m["max_views"].alias("max_views"),
        F.count_distinct("channel_title").alias("unique_channels"),
        F.count_distinct("category_id").alias("unique_categories"),
    ).select(
        "total_rows", "unique_videos", "total_views", "total_likes", "total_comments",
        "avg_views_per_row", "max_views", "unique_channels", "unique_categories", "region",
    )


def channel_from_base(base: DataFrame) -> DataFrame:
    """Channel-region Gold rows from :func:`gold_base`."""
    m = _rollup()
    return base.groupBy("channel_title", "region").agg(
        F.count_distinct("video_id").alias("total_videos"),
        m["rows"].alias("total_rows"),
        m["total_views"].alias("total_views"),
        m["total_likes"].alias("total_likes"),
        m["total_comments"].alias("total_comments"),
        m["avg_views_per_row"].alias("avg_views_per_row"),
        m["max_views"].alias("peak_views"),
        F.count_distinct("category_id").alias("categories"),
    ).select(
        "channel_title", "total_videos", "total_rows", "total_views", "total_likes",
        "total_comments", "avg_views_per_row", "peak_views", "categories", "region",
    )


def category_from_base(base: DataFrame) -> DataFrame:
    """Category-region Gold rows from :func:`gold_base`."""
    m = _rollup()
    return base.groupBy("category_id", "region").agg(
        m["rows"].alias("video_count"),
        F.count_distinct("video_id").alias("unique_videos"),
        m["total_views"].alias("total_views"),
        m["total_likes"].alias("total_likes"),
        m["total_comments"].alias("total_comments"),
        m["avg_views_per_row"].alias("avg_views_per_row"),
        F.count_distinct("channel_title").alias("unique_channels"),
    ).select(
        "category_id", "video_count", "unique_videos", "total_views", "total_likes",
        "total_comments", "avg_views_per_row", "unique_channels", "region",
    )


def trending_analytics(df: DataFrame) -> DataFrame:
    """One row per region: rows, distinct videos, channels and categories, and totals."""
    return trending_from_base(gold_base(df))


def channel_analytics(df: DataFrame) -> DataFrame:
    """One row per (channel, region); one channel's regions stay separate rows."""
    return channel_from_base(gold_base(df))


def category_analytics(df: DataFrame) -> DataFrame:
    """One row per (category, region); ``video_count`` counts rows, not distinct videos."""
    return category_from_base(gold_base(df))


def all_gold(df: DataFrame) -> dict[str, DataFrame]:
    """The three Gold tables over one shared base."""
    base = gold_base(df)
    return {
        "trending_analytics": trending_from_base(base),
        "channel_analytics": channel_from_base(base),
        "category_analytics": category_from_base(base),
    }


GOLD_BUILDERS = {
    "trending_analytics": trending_analytics,
    "channel_analytics": channel_analytics,
    "category_analytics": category_analytics,
}

# Group keys of each Gold table.
GOLD_KEYS = {
    "trending_analytics": ("region",),
    "channel_analytics": ("channel_title", "region"),
    "category_analytics": ("category_id", "region"),
}

# Row-count column of each Gold table.
GOLD_ROW_MEASURE = {
    "trending_analytics": "total_rows",
    "channel_analytics": "total_rows",
    "category_analytics": "video_count",
}


def daily_region_summary(df: DataFrame) -> DataFrame:
    """Per (trending day, region): rows, distinct videos, total and largest views."""
    return df.groupBy("trending_date", "region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("video_id").alias("unique_videos"),
        F.sum("view_count").alias("total_views"),
        F.max("view_count").alias("max_views"),
    )


# Size of the HyperLogLog sketches behind the approximate summaries: 2^14
# buckets, a relative standard error of about 0.8%, which keeps every group
# well inside a 5% error bound (six standard errors). The sketches stay in a
# compact sparse form, exact in practice, while a group is small, and grow to
# at most 16 KB only for groups with many distinct values, so millions of small
# (channel, region) groups stay cheap.
SKETCH_LG_K = 14


def _sketch(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_agg(col, lg_k)


def _estimate(sketch: F.Column) -> F.Column:
    return F.hll_sketch_estimate(sketch).cast("bigint")


def approx_trending_analytics(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Regional summary with sketch-based distinct counts: one pass, no distinct shuffle."""
    return df.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("view_count").alias("total_views"),
        _estimate(_sketch("video_id", lg_k)).alias("approx_unique_videos"),
        _estimate(_sketch("channel_title", lg_k)).alias("approx_unique_channels"),
    )


def approx_channel_analytics(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Channel-region summary with a sketch-based distinct video count."""
    return df.groupBy("channel_title", "region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("view_count").alias("total_views"),
        _estimate(_sketch("video_id", lg_k)).alias("approx_total_videos"),
    )


def daily_video_sketches(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per (trending day, region): rows and a mergeable sketch of the distinct videos.

    Stored once per day, the sketches answer distinct-video questions over
    any range of days without reading Silver again (:func:`unique_videos_between`).
    """
    return df.groupBy("trending_date", "region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        _sketch("video_id", lg_k).alias("video_sketch"),
    )


def approx_daily_unique_videos(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct videos per (trending day, region), estimated from the daily sketches."""
    return daily_video_sketches(df, lg_k).select(
        "trending_date", "region", "total_rows", _estimate(F.col("video_sketch")).alias("approx_unique_videos"),
    )


def approx_monthly_unique_videos(sketches: DataFrame) -> DataFrame:
    """Distinct videos per (trending month, region), merged from daily sketches.

    Months are the first day of each month; undated rows form their own
    group. Only the small daily sketches are read, never Silver.
    """
    return sketches.groupBy(F.trunc("trending_date", "month").alias("trending_month"), "region").agg(
        F.sum("total_rows").cast("bigint").alias("total_rows"),
        _estimate(F.hll_union_agg("video_sketch", True)).alias("approx_unique_videos"),
    )


def unique_videos_between(sketches: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Per region, days with rows, all rows and distinct videos over a range of days, merged from daily sketches.

    ``sketches`` is the output of :func:`daily_video_sketches` (or a stored
    copy of it); days are inclusive, ``None`` leaves a side open, and undated
    rows belong to no range.
    """
    days = sketches
    if first_day is not None:
        days = days.where(F.col("trending_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        days = days.where(F.col("trending_date") <= F.lit(last_day).cast("date"))
    return days.groupBy("region").agg(
        F.count("trending_date").alias("days"),
        F.sum("total_rows").cast("bigint").alias("total_rows"),
        _estimate(F.hll_union_agg("video_sketch", True)).alias("approx_unique_videos"),
    )


def gold_row_counts(golds: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` per Gold table; an empty table gives 0."""
    frames = [g.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, g in golds.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gold_consistency(silver: DataFrame, golds: dict[str, DataFrame]) -> DataFrame:
    """Per Gold table: do its row and view totals add up to unified Silver's?

    Silver's totals are computed once and fanned out to one row per table name;
    the per-table totals are unioned beside them and folded by ``table_name``,
    so the comparison needs no join.
    """
    names = list(golds)
    null = F.lit(None).cast("bigint")
    silver_side = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"), F.sum("view_count").alias("silver_views")
    ).select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"),
        "silver_rows", "silver_views",
        null.alias("gold_rows"), null.alias("gold_views"), F.lit(False).alias("is_gold"),
    )
    frames = [silver_side]
    for name, g in golds.items():
        frames.append(
            g.agg(
                F.sum(GOLD_ROW_MEASURE[name]).cast("bigint").alias("gold_rows"),
                F.sum("total_views").alias("gold_views"),
            ).select(
                F.lit(name).alias("table_name"), null.alias("silver_rows"), null.alias("silver_views"),
                "gold_rows", "gold_views", F.lit(True).alias("is_gold"),
            )
        )
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    folded = stacked.groupBy("table_name").agg(
        F.max("silver_rows").alias("silver_rows"),
        F.coalesce(F.max("gold_rows"), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.max("silver_views").alias("silver_views"),
        F.max(F.when(F.col("is_gold"), F.col("gold_views"))).alias("gold_views"),
    )
    return folded.select(
        "table_name", "silver_rows", "gold_rows", "silver_views", "gold_views",
        (F.col("silver_rows") == F.col("gold_rows")).alias("rows_match"),
        F.col("silver_views").eqNullSafe(F.col("gold_views")).alias("views_match"),
    )


def build_changes(before: DataFrame, after: DataFrame, keys: tuple[str, ...], tolerance: float = 1e-9) -> DataFrame:
    """One row that compares two builds of a Gold table with group keys ``keys``.

    ``first_row_count`` and ``second_row_count`` are the rows of each build.
    ``changed_rows`` counts keys that only one build has, or whose measures
    differ. NULL equals NULL, and fractions may differ by ``tolerance`` of the
    larger one. Both builds are stacked and folded by key, so NULL keys meet
    and no join is needed.
    """
    measures = [f for f in before.schema.fields if f.name not in keys]
    stacked = before.withColumn("_build", F.lit(1)).unionByName(after.withColumn("_build", F.lit(2)))
    held = lambda build, column: F.max(F.when(F.col("_build") == build, F.col(column)))
    folded = stacked.groupBy(*keys).agg(
        *(F.count_if(F.col("_build") == n).alias(f"_rows_{n}") for n in (1, 2)),
        *(held(n, f.name).alias(f"{f.name}_{n}") for f in measures for n in (1, 2)))
    same = F.col("_rows_1") == F.col("_rows_2")
    for f in measures:
        first, second = F.col(f"{f.name}_1"), F.col(f"{f.name}_2")
        equal = first.eqNullSafe(second)
        if f.dataType.typeName() == "double":
            near = F.abs(first - second) <= F.greatest(F.abs(first), F.abs(second)) * tolerance
            equal = equal | F.coalesce(near, F.lit(False))
        same = same & equal
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    return folded.agg(total("_rows_1").alias("first_row_count"), total("_rows_2").alias("second_row_count"),
                      F.count_if(~same).alias("changed_rows"))


def stale_regions(silver: DataFrame, golds: dict[str, DataFrame]) -> DataFrame:
    """Per Gold table and region of ``silver``: does the stored table still match?

    ``status`` is ``missing`` when the table lacks the region, ``stale`` when
    its rows or views differ from Silver's, else ``fresh``. Both sides are
    folded by region and stacked, so the comparison needs no join.
    """
    null = F.lit(None).cast("bigint")
    stacked = silver.groupBy("region").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.sum("view_count").alias("silver_views")
    ).select(F.explode(F.array(*[F.lit(n) for n in golds])).alias("table_name"), "region", "silver_rows", "silver_views",
             null.alias("gold_rows"), null.alias("gold_views"))
    for name, stored in golds.items():
        stacked = stacked.unionByName(stored.groupBy("region").agg(
            F.sum(GOLD_ROW_MEASURE[name]).cast("bigint").alias("gold_rows"), F.sum("total_views").alias("gold_views")
        ).select(F.lit(name).alias("table_name"), "region", null.alias("silver_rows"), null.alias("silver_views"),
                 "gold_rows", "gold_views"))
    measures = ("silver_rows", "gold_rows", "silver_views", "gold_views")
    matched = stacked.groupBy("table_name", "region").agg(*[F.max(m).alias(m) for m in measures]).where("silver_rows IS NOT NULL")
    same = (F.col("silver_rows") == F.col("gold_rows")) & F.col("silver_views").eqNullSafe(F.col("gold_views"))
    return matched.withColumn("status", F.when(F.col("gold_rows").isNull(), "missing").when(same, "fresh").otherwise("stale")
                              ).withColumn("gold_rows", F.coalesce("gold_rows", F.lit(0).cast("bigint")))
