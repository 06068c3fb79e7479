"""Every batch job by name, each a function of ``(spark, root)``.

Streaming jobs are not listed: they watch landing folders rather than read a
table root (see :mod:`trendlake.streaming`).
"""

from __future__ import annotations

from trendlake.plans import builds, published, reports

JOBS = {
    "csv_bronze_to_silver": builds.csv_bronze_to_silver,
    "json_bronze_to_silver": builds.json_bronze_to_silver,
    "api_bronze_to_silver": builds.api_bronze_to_silver,
    "category_reference_load": reports.category_reference_load,
    "json_malformed_lines": reports.json_malformed_lines,
    "csv_unparseable_values": reports.csv_unparseable_values,
    "api_empty_responses": reports.api_empty_responses,
    "silver_dated_write": builds.silver_dated_write,
    "unified_silver": reports.unified_silver,
    "narrow_unified_silver": reports.narrow_unified_silver,
    "silver_overview": reports.silver_overview,
    "source_region_profile": reports.source_region_profile,
    "enriched_silver": reports.enriched_silver,
    "drop_rows_missing_keys": reports.drop_rows_missing_keys,
    "dedupe_exact_rows": reports.dedupe_exact_rows,
    "latest_observation_per_video": reports.latest_observation_per_video,
    "cross_source_videos": reports.cross_source_videos,
    "end_to_end_refresh": builds.end_to_end_refresh,
    "quality_gate_details": reports.quality_gate_details,
    "quality_gate_summary": reports.quality_gate_summary,
    "check_row_count": reports.check_row_count,
    "check_schema": reports.check_schema,
    "check_null_percentage": reports.check_null_percentage,
    "check_value_ranges": reports.check_value_ranges,
    "check_source_coverage": reports.check_source_coverage,
    "check_unique_key": reports.check_unique_key,
    "strict_quality_gate": reports.strict_quality_gate,
    "null_percentage_by_source": reports.null_percentage_by_source,
    "trending_analytics": builds.trending_analytics,
    "channel_analytics": builds.channel_analytics,
    "category_analytics": builds.category_analytics,
    "gated_gold_refresh": builds.gated_gold_refresh,
    "catalog_publication": published.catalog_publication,
    "gold_dashboard_feed": published.gold_dashboard_feed,
    "gold_refresh_idempotence": builds.gold_refresh_idempotence,
    "gold_row_counts": reports.gold_row_counts,
    "regions_by_views": reports.regions_by_views,
    "top_channels": reports.top_channels,
    "regions_by_video_count": reports.regions_by_video_count,
    "regions_by_channel_count": reports.regions_by_channel_count,
    "regions_by_top_channel": reports.regions_by_top_channel,
    "categories_by_views": reports.categories_by_views,
    "channels_by_region": reports.channels_by_region,
    "categories_by_region": reports.categories_by_region,
    "regions_by_avg_views": reports.regions_by_avg_views,
    "channels_by_peak_views": reports.channels_by_peak_views,
    "channels_by_video_count": reports.channels_by_video_count,
    "categories_by_video_count": reports.categories_by_video_count,
    "categories_by_avg_views": reports.categories_by_avg_views,
    "top_channels_per_region": reports.top_channels_per_region,
    "top_categories_per_region": reports.top_categories_per_region,
    "category_names_by_views": reports.category_names_by_views,
    "unmatched_category_ids": reports.unmatched_category_ids,
    "daily_region_summary": reports.daily_region_summary,
    "silver_total_rows": reports.silver_total_rows,
    "silver_unique_videos": reports.silver_unique_videos,
    "rows_by_source": reports.rows_by_source,
    "rows_by_source_region": reports.rows_by_source_region,
    "unique_videos_by_source_region": reports.unique_videos_by_source_region,
    "repeated_rows_summary": reports.repeated_rows_summary,
    "repeated_video_ids": reports.repeated_video_ids,
    "null_video_ids": reports.null_video_ids,
    "null_titles": reports.null_titles,
    "null_regions": reports.null_regions,
    "null_summary": reports.null_summary,
    "negative_view_rows": reports.negative_view_rows,
    "extreme_view_rows": reports.extreme_view_rows,
    "source_coverage_counts": reports.source_coverage_counts,
    "region_coverage": reports.region_coverage,
    "repeated_ids_by_day": reports.repeated_ids_by_day,
    "video_trending_spans": reports.video_trending_spans,
    "missing_trending_days": reports.missing_trending_days,
    "source_agreement": reports.source_agreement,
    "monthly_top_videos": reports.monthly_top_videos,
    "region_case_variants": reports.region_case_variants,
    "channel_name_variants": reports.channel_name_variants,
    "channel_rollup_normalised": reports.channel_rollup_normalised,
    "json_quarantine_summary": reports.json_quarantine_summary,
    "gold_consistency_check": reports.gold_consistency_check,
    "late_landed_rows": reports.late_landed_rows,
    "approx_trending_analytics": reports.approx_trending_analytics,
    "approx_channel_analytics": reports.approx_channel_analytics,
    "approx_daily_unique_videos": reports.approx_daily_unique_videos,
    "approx_monthly_unique_videos": reports.approx_monthly_unique_videos,
    "clean_silver": builds.clean_silver,
    "latest_sightings_by_bucket": builds.latest_sightings_by_bucket,
    "silver_profile_cube": reports.silver_profile_cube,
    "rising_videos": reports.rising_videos,
    "days_to_trend": reports.days_to_trend,
    "trending_tags": reports.trending_tags,
    "unique_videos_between": published.unique_videos_between,
    "region_video_overlap": published.region_video_overlap,
    "most_sighted_videos_between": published.most_sighted_videos_between,
    "typical_channel_views": published.typical_channel_views,
}
