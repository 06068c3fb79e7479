"""Read-only jobs over a table root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the Silver sources (``silver_csv``, ``silver_json``,
``silver_api``), the category reference and the landed raw tables, one
``<name>.parquet`` dataset each. Nothing here writes; results stay lazy until
the caller acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import cleaning, coverage, enrich, gold, profiling, quality, rankings, standardize, videos
from trendlake.sources.silver import narrow_unified_silver as _narrow
from trendlake.sources.silver import publish_view, stored_silver
from trendlake.sources.silver import unified_silver as _unified
from trendlake.sources.tables import read_table


def _u(spark: SparkSession, root: str) -> DataFrame:
    return _unified(spark, root)


# --- unified Silver and its views -------------------------------------------

# Stable names under which the unified views are published.
UNIFIED_VIEW = "trending_silver_unified"
NARROW_VIEW = "trending_silver_unified_narrow"


def unified_silver(spark: SparkSession, root: str) -> DataFrame:
    """Every Silver observation of the three sources, tagged by source, published as
    the view ``trending_silver_unified`` (replacing an older definition; no data stored)."""
    return publish_view(_u(spark, root), UNIFIED_VIEW)


def narrow_unified_silver(spark: SparkSession, root: str) -> DataFrame:
    """The seven-column unified view, published as ``trending_silver_unified_narrow``."""
    return publish_view(_narrow(spark, root), NARROW_VIEW)


def silver_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct videos, regions and sources of unified Silver."""
    return profiling.silver_overview(_u(spark, root))


def source_region_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct videos per source and region."""
    return profiling.source_region_profile(_u(spark, root))


def silver_total_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of unified Silver, repeats included."""
    return profiling.silver_total_rows(_u(spark, root))


def silver_unique_videos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL video ids of unified Silver, compared exactly."""
    return profiling.silver_unique_videos(_u(spark, root))


def rows_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source, to see how the union is fed."""
    return profiling.rows_by_source(_u(spark, root))


def rows_by_source_region(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and region, NULL region its own group."""
    return profiling.rows_by_source_region(_u(spark, root))


def unique_videos_by_source_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos per source and region."""
    return profiling.unique_videos_by_source_region(_u(spark, root))


def repeated_rows_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and region beyond the first sighting of each video."""
    return profiling.repeated_rows_summary(_u(spark, root))


def repeated_video_ids(spark: SparkSession, root: str) -> DataFrame:
    """(video, region, source) groups seen more than once, most frequent first."""
    return profiling.repeated_video_ids(_u(spark, root))


def null_video_ids(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no video id."""
    return profiling.null_video_ids(_u(spark, root))


def null_titles(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no title (empty titles are values)."""
    return profiling.null_titles(_u(spark, root))


def null_regions(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no region."""
    return profiling.null_regions(_u(spark, root))


def null_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL ids, titles and regions in one pass."""
    return profiling.null_summary(_u(spark, root))


def negative_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a negative view count."""
    return profiling.negative_view_rows(_u(spark, root))


def extreme_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose view count is above 50 billion."""
    return profiling.extreme_view_rows(_u(spark, root))


def source_coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source, largest first."""
    return profiling.source_coverage_counts(_u(spark, root))


def region_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows per region value, spelled as stored."""
    return profiling.region_coverage(_u(spark, root))


def null_percentage_by_source(spark: SparkSession, root: str) -> DataFrame:
    """NULL rates of id, title and region per source, to find which source breaks the gate."""
    return profiling.null_percentage_by_source(_u(spark, root))


def cross_source_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos seen in two or more sources."""
    return profiling.cross_source_videos(_u(spark, root))


def repeated_ids_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Repeated videos per region: same-day repeats versus sightings on other days."""
    return profiling.repeated_ids_by_day(_u(spark, root))


def video_trending_spans(spark: SparkSession, root: str) -> DataFrame:
    """How long each video trends in each region: first and last day, days seen, peak views."""
    return profiling.video_trending_spans(_u(spark, root))


def region_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Regions stored in several spellings."""
    return profiling.region_case_variants(_u(spark, root))


def channel_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Channels whose names differ only by case or surrounding white space."""
    return profiling.channel_name_variants(_u(spark, root))


def channel_rollup_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary per region with spelling variants merged."""
    return profiling.channel_rollup_normalised(_u(spark, root))


# --- cleaning ---------------------------------------------------------------

def drop_rows_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows that have a video id, a region and a view count."""
    return cleaning.drop_rows_missing_keys(_u(spark, root))


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unified Silver without exact repeated rows."""
    return cleaning.dedupe_exact_rows(_u(spark, root))


def latest_observation_per_video(spark: SparkSession, root: str) -> DataFrame:
    """The most recent sighting of each video in each region."""
    return cleaning.latest_observation_per_video(_u(spark, root))


# --- category reference -----------------------------------------------------

def category_reference_load(spark: SparkSession, root: str) -> DataFrame:
    """The category reference as one lookup row per id."""
    return enrich.category_reference_load(read_table(spark, root, "category_ref"))


def enriched_silver(spark: SparkSession, root: str) -> DataFrame:
    """Every unified Silver row with its category name."""
    lookup = enrich.category_reference_load(read_table(spark, root, "category_ref"))
    return enrich.enrich_categories(_u(spark, root), lookup)


def unmatched_category_ids(spark: SparkSession, root: str) -> DataFrame:
    """Category ids used in Silver that the category reference lacks."""
    return enrich.unmatched_category_ids(_u(spark, root), read_table(spark, root, "category_ref"))


def category_names_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Named categories across regions, ranked by views."""
    lookup = enrich.category_reference_load(read_table(spark, root, "category_ref"))
    return enrich.category_names_by_views(_u(spark, root), lookup)


# --- quality ----------------------------------------------------------------

def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row-count check against a minimum of 10."""
    return quality.check_row_count(_u(spark, root))


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Expected Silver columns missing from unified Silver; reads no data."""
    return quality.check_schema(stored_silver(spark, root))


def check_null_percentage(spark: SparkSession, root: str) -> DataFrame:
    """NULL-rate check of id, title and region against 5 percent."""
    return quality.check_null_percentage(_u(spark, root))


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a negative view count, and whether there are none."""
    return quality.check_value_ranges(_u(spark, root))


def check_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether csv, json and api all feed unified Silver."""
    return quality.check_source_coverage(_u(spark, root))


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Whether every video id (NULL counting as one) is on one row only."""
    return quality.check_unique_key(_u(spark, root))


def quality_gate_details(spark: SparkSession, root: str) -> DataFrame:
    """The five checks of the gate, one row each, from one scan."""
    return quality.quality_gate_details(stored_silver(spark, root))


def quality_gate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Evaluates the gate once, emits its notice, and returns the one-row verdict."""
    return quality.run_quality_gate(stored_silver(spark, root), table="unified_silver").to_frame(spark)


def strict_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Evaluates the strict gate once, emits its notice, and returns the one-row verdict."""
    return quality.run_strict_quality_gate(_u(spark, root))


# --- Gold, computed without writing -------------------------------------------

def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Groups per Gold table; the three tables share one base aggregation."""
    return gold.gold_row_counts(gold.all_gold(_u(spark, root)))


def gold_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each Gold table's rows and views add up to Silver's."""
    u = _u(spark, root)
    return gold.gold_consistency(u, gold.all_gold(u))


def daily_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct videos and views per trending day and region."""
    return gold.daily_region_summary(_u(spark, root))


def approx_trending_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Regional summary with sketch-based distinct counts."""
    return gold.approx_trending_analytics(_u(spark, root))


def approx_channel_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Channel-region summary with a sketch-based distinct video count."""
    return gold.approx_channel_analytics(_u(spark, root))


def approx_monthly_unique_videos(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct videos per trending month and region, merged from daily sketches."""
    return gold.approx_monthly_unique_videos(gold.daily_video_sketches(_u(spark, root)))


def approx_daily_unique_videos(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct videos per trending day and region."""
    return gold.approx_daily_unique_videos(_u(spark, root))


# --- rankings ---------------------------------------------------------------

def regions_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Which region has the most views."""
    return rankings.regions_by_views(gold.trending_analytics(_u(spark, root)))


def regions_by_avg_views(spark: SparkSession, root: str) -> DataFrame:
    """Which region has the highest average views per sighting."""
    return rankings.regions_by_avg_views(gold.trending_analytics(_u(spark, root)))


def regions_by_video_count(spark: SparkSession, root: str) -> DataFrame:
    """How many videos are represented in each region."""
    return rankings.regions_by_video_count(gold.trending_analytics(_u(spark, root)))


def regions_by_channel_count(spark: SparkSession, root: str) -> DataFrame:
    """How many channels contribute to each region."""
    return rankings.regions_by_channel_count(gold.trending_analytics(_u(spark, root)))


def regions_by_top_channel(spark: SparkSession, root: str) -> DataFrame:
    """Which regions contain the strongest channels."""
    return rankings.regions_by_top_channel(gold.channel_analytics(_u(spark, root)))


def top_channels(spark: SparkSession, root: str) -> DataFrame:
    """The 20 channel-region rows with the most views."""
    return rankings.top_channels(gold.channel_analytics(_u(spark, root)))


def channels_by_peak_views(spark: SparkSession, root: str) -> DataFrame:
    """The 20 channel-region rows with the highest single view count."""
    return rankings.channels_by_peak_views(gold.channel_analytics(_u(spark, root)))


def channels_by_video_count(spark: SparkSession, root: str) -> DataFrame:
    """The 20 channel-region rows with the most distinct videos."""
    return rankings.channels_by_video_count(gold.channel_analytics(_u(spark, root)))


def channels_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Channels by region and views, cut by one global limit of 100 rows."""
    return rankings.channels_by_region(gold.channel_analytics(_u(spark, root)))


def top_channels_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels with the most views inside each region."""
    return rankings.top_channels_per_region(gold.channel_analytics(_u(spark, root)))


def categories_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Every category-region row, ranked by views."""
    return rankings.categories_by_views(gold.category_analytics(_u(spark, root)))


def categories_by_video_count(spark: SparkSession, root: str) -> DataFrame:
    """The 20 category-region rows with the most distinct videos."""
    return rankings.categories_by_video_count(gold.category_analytics(_u(spark, root)))


def categories_by_avg_views(spark: SparkSession, root: str) -> DataFrame:
    """The 20 category-region rows with the highest average views."""
    return rankings.categories_by_avg_views(gold.category_analytics(_u(spark, root)))


def categories_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Categories by region and views, cut by one global limit of 100 rows."""
    return rankings.categories_by_region(gold.category_analytics(_u(spark, root)))


def top_categories_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the most views inside each region."""
    return rankings.top_categories_per_region(gold.category_analytics(_u(spark, root)))


# --- landed raw data ----------------------------------------------------------

def json_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines that are not one JSON object, for the quarantine."""
    raw = standardize.with_json_object(read_table(spark, root, "raw_trending_json"))
    return standardize.malformed_json_lines(raw)


def json_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON files with bad lines, by failure kind."""
    return standardize.json_quarantine_summary(read_table(spark, root, "raw_trending_json"))


def csv_unparseable_values(spark: SparkSession, root: str) -> DataFrame:
    """Per typed CSV field: empty and unparseable values."""
    return standardize.csv_unparseable_values(read_table(spark, root, "raw_trending_csv"))


def api_empty_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored API pages that list no videos, with how often each was stored."""
    return standardize.api_empty_responses(read_table(spark, root, "raw_api_responses"))


def late_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals in landed CSV rows and API pages, per source and region."""
    return standardize.late_landed_rows(read_table(spark, root, "raw_trending_csv"),
                                        read_table(spark, root, "raw_api_responses"))


def missing_trending_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a source has nothing for a region, as runs."""
    return coverage.missing_trending_days(_u(spark, root))


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How the view counts of two sources compare, per region."""
    return coverage.source_agreement(_u(spark, root))


def monthly_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """The ten videos with the most trending days in each month and region."""
    return coverage.monthly_top_videos(_u(spark, root))


def silver_profile_cube(spark: SparkSession, root: str) -> DataFrame:
    """Rows and exact distinct videos at every level of source, region and month."""
    return profiling.silver_profile_cube(_u(spark, root))


def rising_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos ranked by the views gained per day, within each region and trending day."""
    return videos.rising_videos(videos.clean_silver(_u(spark, root)))


def days_to_trend(spark: SparkSession, root: str) -> DataFrame:
    """Days from publication to the first trending day, per region and category."""
    return videos.days_to_trend(videos.clean_silver(_u(spark, root)),
                                enrich.category_reference_load(read_table(spark, root, "category_ref")))


def trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos and channels per tag and region of landed CSV rows."""
    return videos.trending_tags(read_table(spark, root, "raw_trending_csv"))
