"""Silver and Gold under fixed catalog names, and the jobs that read them there.

Each publication writes Gold into a new folder and points the tables at it, so
the names always show the latest build and no earlier file is touched. The
older folders stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold, rankings, summaries
from trendlake.plans.reports import UNIFIED_VIEW
from trendlake.plans.workspace import DATABASE, run_dir, use_database
from trendlake.schemas import DATED_SILVER_COLUMNS, SILVER_SOURCE_SCHEMA, SILVER_SOURCES
from trendlake.sinks.parquet import read_gold, write_gold, write_partitioned
from trendlake.sources.silver import unified_silver
from trendlake.sources.tables import table_path

#: The measures that each Gold table is ranked by, and how many rows a ranking keeps (None: all).
FEED = {
    "trending_analytics": (("total_views", "unique_videos", "unique_channels", "avg_views_per_row"), None, None),
    "channel_analytics": (("total_views", "peak_views", "total_videos"), "channel_title", 20),
    "category_analytics": (("total_views", "unique_videos", "avg_views_per_row"), "category_id", None),
}


def publish_gold(silver: DataFrame, database: str, location: str) -> dict[str, DataFrame]:
    """Build the three Gold tables from ``silver`` under their fixed names; returns what the tables hold."""
    return {name: write_gold(rows, f"{database}.{name}", f"{location}/{name}")
            for name, rows in gold.all_gold(silver).items()}


def stored_gold(spark: SparkSession, database: str = DATABASE) -> dict[str, DataFrame]:
    """The published Gold tables by name."""
    return {name: read_gold(spark, f"{database}.{name}") for name in gold.GOLD_TABLES}


def publish_silver_view(spark: SparkSession, root: str, database: str = DATABASE) -> str:
    """Create or replace the permanent view of unified Silver over a table root; returns its name.

    The view names the files and stores no rows, so every session of the
    catalog sees what the three sources hold when it asks.
    """
    types = {f.name: f.dataType.simpleString() for f in SILVER_SOURCE_SCHEMA.fields}
    branches = []
    for table, tag in SILVER_SOURCES.items():
        columns = ", ".join(f"'{tag}' AS source_format" if c == "source_format" else f"CAST({c} AS {types[c]}) AS {c}"
                            for c in DATED_SILVER_COLUMNS)
        path = table_path(root, table).replace("`", "``")
        branches.append(f"SELECT {columns} FROM parquet.`{path}`")
    name = f"{database}.{UNIFIED_VIEW}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(branches)}")
    return name


def catalog_publication(spark: SparkSession, root: str) -> DataFrame:
    """Publish unified Silver and Gold of a table root, then read all four by name from another session.

    One row per object: its name, whether it is a view or a table, its rows and its total views.
    """
    database = use_database(spark)
    view = publish_silver_view(spark, root, database)
    publish_gold(unified_silver(spark, root), database, run_dir(spark, "catalog_publication"))
    reader = spark.newSession()
    objects = [(UNIFIED_VIEW, "view", reader.table(view), "view_count")]
    objects += [(name, "table", rows, "total_views") for name, rows in stored_gold(reader, database).items()]
    found = [(name, kind, *rows.agg(F.count(F.lit(1)), F.sum(views)).first()) for name, kind, rows, views in objects]
    return spark.createDataFrame(found, "object_name string, kind string, row_count bigint, total_views bigint")


def dashboard_feed(golds: dict[str, DataFrame]) -> DataFrame:
    """Every ranking of the Gold tables as one feed.

    One row per ranked row: ``table_name``, ``metric``, ``rank_no``, ``item``
    (channel or category; NULL for regions), ``region`` and ``value``. Regions
    and categories are listed in full, channels down to rank 20.
    """
    ranked = []
    for name, (metrics, item, limit) in FEED.items():
        keys = [item, "region"] if item else ["region"]
        label = F.col(item).cast("string") if item else F.lit(None).cast("string")
        ranked += [rankings.rank_gold(golds[name], metric, keys, limit).select(
            F.lit(name).alias("table_name"), F.lit(metric).alias("metric"), "rank_no", label.alias("item"), "region",
            F.col(metric).cast("double").alias("value")) for metric in metrics]
    feed = ranked[0]
    for more in ranked[1:]:
        feed = feed.unionByName(more)
    return feed


def gold_dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish Gold of a table root once and rank the stored tables for dashboards."""
    return dashboard_feed(publish_gold(unified_silver(spark, root), use_database(spark),
                                       run_dir(spark, "gold_dashboard_feed")))


def store_daily_sketches(silver: DataFrame, path: str) -> DataFrame:
    """Write one mergeable sketch of the videos of each trending day and region to ``path``; returns what it holds."""
    write_partitioned(gold.daily_video_sketches(silver), path)
    return silver.sparkSession.read.parquet(path)


def unique_videos_between(spark: SparkSession, root: str, first_day: str = "2026-04-01",
                          last_day: str = "2026-06-30") -> DataFrame:
    """Distinct videos per region over a range of trending days, answered from stored daily sketches.

    The sketches cover all days, so :func:`trendlake.operators.gold.unique_videos_between`
    answers any other range from the same files without reading Silver again.
    """
    sketches = store_daily_sketches(unified_silver(spark, root), f"{run_dir(spark, 'unique_videos_between')}/daily_sketches")
    return gold.unique_videos_between(sketches, first_day, last_day)


def _stored(spark: SparkSession, days: DataFrame, job: str) -> DataFrame:
    """Daily summaries written under a fresh run folder, read back."""
    path = f"{run_dir(spark, job)}/days"
    write_partitioned(days, path)
    return spark.read.parquet(path)


def region_video_overlap(spark: SparkSession, root: str, first_day: str = "2026-04-01", last_day: str = "2026-06-30") -> DataFrame:
    """Videos that any two regions share over a range of trending days, from stored daily sets."""
    days = summaries.daily_video_sets(unified_silver(spark, root))
    return summaries.region_video_overlap(_stored(spark, days, "region_video_overlap"), first_day, last_day)


def most_sighted_videos_between(spark: SparkSession, root: str, first_day: str = "2026-04-01", last_day: str = "2026-06-30") -> DataFrame:
    """The 20 most sighted videos of each region over a range of trending days, from stored daily summaries."""
    days = summaries.daily_sightings(unified_silver(spark, root))
    return summaries.most_sighted_videos(_stored(spark, days, "most_sighted_videos_between"), first_day, last_day)


def typical_channel_views(spark: SparkSession, root: str, first_day: str = "2026-04-01", last_day: str = "2026-06-30") -> DataFrame:
    """Median and 95th percentile of views per region and channel over a range of trending days, from stored daily summaries."""
    days = summaries.daily_channel_views(unified_silver(spark, root))
    return summaries.typical_channel_views(_stored(spark, days, "typical_channel_views"), first_day, last_day)
