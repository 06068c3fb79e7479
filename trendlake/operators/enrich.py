"""Category reference: the per-id lookup and its joins onto Silver.

The category reference is small by nature (one row per category id), but a broadcast
is only planned after its size is checked, with a shuffle join beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.parsing import strip_ws

# Largest lookup, in rows, that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting a small dimension is cheap and bounds what every task receives;
    past the bound Spark plans an ordinary shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def category_reference_load(ref: DataFrame) -> DataFrame:
    """One lookup row per category id.

    ``category_name``: names trimmed of surrounding white space; the name on most
    rows wins, ties to the smallest in code-point order (case counts).
    ``regions``: distinct regions listing the id. ``assignable``: any row true.
    """
    named = ref.withColumn("_name", strip_ws("category_name"))
    votes = named.groupBy("category_id", "_name").agg(F.count(F.lit(1)).alias("_n"))
    best = votes.groupBy("category_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("_name").alias("_name"))).alias("_best")
    )
    facts = ref.groupBy("category_id").agg(
        F.count_distinct("region").alias("regions"), F.bool_or("assignable").alias("assignable")
    )
    return best.join(facts, "category_id").select(
        "category_id", F.col("_best._name").alias("category_name"), "regions", "assignable"
    )


def enrich_categories(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every row of ``df`` once, plus ``category_name`` (NULL for a NULL or unknown id)."""
    names = lookup.select("category_id", "category_name")
    return df.join(sized_broadcast(names), "category_id", "left").select(*df.columns, "category_name")


def unmatched_category_ids(df: DataFrame, ref: DataFrame) -> DataFrame:
    """Category ids used in ``df`` that no reference row lists, with their rows and videos.

    Silver is aggregated per id first, so the anti-join sees one row per id.
    """
    used = (df.where(F.col("category_id").isNotNull()).groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("video_id").alias("unique_videos")))
    known = ref.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    return used.join(sized_broadcast(known), "category_id", "left_anti")


def category_names_by_views(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per category id of ``df`` (NULL included): name, rows, views and videos, ranked by views."""
    per_id = df.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("total_rows"), F.sum("view_count").alias("total_views"),
        F.count_distinct("video_id").alias("unique_videos"),
    )
    named = per_id.join(sized_broadcast(lookup.select("category_id", "category_name")), "category_id", "left")
    order = Window.orderBy(F.col("total_views").desc_nulls_last(), F.col("category_id").asc_nulls_last())
    return named.select("category_id", "category_name", "total_rows", "total_views", "unique_videos",
                        F.row_number().over(order).cast("bigint").alias("rank_no"))
