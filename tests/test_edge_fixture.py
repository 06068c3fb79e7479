"""Gold and profiling results on the ten-row edge fixture, checked value by value."""

from __future__ import annotations

import pytest

from tests.fixtures import edge_silver
from trendlake.operators import gold, profiling, rankings


@pytest.fixture(scope="module")
def edge(spark):
    return edge_silver(spark)


def test_trending_analytics_in_view_order(edge):
    rows = rankings.regions_by_views(gold.trending_analytics(edge)).collect()
    got = [(r.region, r.total_rows, r.unique_videos, r.total_views, r.total_likes, r.total_comments,
            None if r.avg_views_per_row is None else round(r.avg_views_per_row, 4), r.max_views,
            r.unique_channels, r.unique_categories, r.rank_no) for r in rows]
    assert got == [
        ("in", 2, 2, 100000000001, 15, 15, 50000000000.5, 50000000001, 2, 2, 1),
        ("us", 7, 3, 715, 48, 7, 119.1667, 300, 2, 2, 2),
        (None, 1, 1, None, None, None, None, None, 1, 1, 3),
    ]


def test_gold_row_counts(edge):
    counts = {r.table_name: r.row_count for r in gold.gold_row_counts(gold.all_gold(edge)).collect()}
    assert counts == {"trending_analytics": 3, "channel_analytics": 6, "category_analytics": 6}


def test_repeated_rows_count_null_ids(edge):
    rows = {(r.source_format, r.region): r for r in profiling.repeated_rows_summary(edge).collect()}
    r = rows[("csv", "us")]
    assert (r.total_rows, r.unique_videos, r.repeated_rows) == (4, 1, 3)


def test_repeated_video_ids_group_nulls(edge):
    rows = [tuple(r) for r in profiling.repeated_video_ids(edge).collect()]
    assert rows == [("v1", "us", "csv", 2), (None, "us", "csv", 2)]


def test_null_and_range_profiles(edge):
    assert tuple(profiling.null_summary(edge).first()) == (10, 2, 1, 1)
    assert profiling.negative_view_rows(edge).first()[0] == 1
    assert profiling.extreme_view_rows(edge).first()[0] == 1


def test_null_summary_is_null_on_empty_input(edge):
    empty = edge.where("1 = 0")
    assert tuple(profiling.null_summary(empty).first()) == (0, None, None, None)


def test_gold_measures_roll_up_to_silver(edge):
    golds = gold.all_gold(edge)
    rows = {r.table_name: r for r in gold.gold_consistency(edge, golds).collect()}
    assert all(r.rows_match and r.views_match for r in rows.values())
    assert rows["category_analytics"].gold_rows == 10


def test_categories_count_rows_not_videos(edge):
    rows = {(r.category_id, r.region): r for r in gold.category_analytics(edge).collect()}
    assert rows[(10, "us")].video_count == 4
    assert rows[(10, "us")].unique_videos == 1


def test_global_limit_can_drop_later_regions(edge):
    rows = rankings.channels_by_region(gold.channel_analytics(edge), n=2).collect()
    assert [(r.region, r.channel_title) for r in rows] == [("in", "c3"), ("in", "c1")]
    assert [r.rank_no for r in rows] == [1, 2]


def test_top_n_per_region_keeps_null_region(edge):
    rows = rankings.top_channels_per_region(gold.channel_analytics(edge), n=1).collect()
    assert sorted((r.region or "", r.channel_title) for r in rows) == [("", "c3"), ("in", "c3"), ("us", "c1")]


def test_union_keeps_every_source_row(spark, root_mid):
    from trendlake.sources import read_table, unified_silver

    u = unified_silver(spark, root_mid)
    per_source = {r.source_format: r.row_count for r in profiling.rows_by_source(u).collect()}
    assert per_source == {"csv": read_table(spark, root_mid, "silver_csv").count(),
                          "json": read_table(spark, root_mid, "silver_json").count(),
                          "api": read_table(spark, root_mid, "silver_api").count()}


def test_gold_sums_match_silver_on_real_tables(spark, root_mid):
    from trendlake.sources import unified_silver

    u = unified_silver(spark, root_mid)
    rows = gold.gold_consistency(u, gold.all_gold(u)).collect()
    assert len(rows) == 3 and all(r.rows_match and r.views_match for r in rows)


def test_rank_gold_on_any_measure(edge):
    channels = gold.channel_analytics(edge)
    rows = rankings.rank_gold(channels, "peak_views", ["channel_title", "region"], 2).collect()
    assert [(r.channel_title, r.region, r.rank_no) for r in rows] == [("c3", "in", 1), ("c1", "in", 2)]
    every = rankings.rank_gold(channels, ["total_videos", "total_rows"], ["channel_title", "region"]).collect()
    assert [r.rank_no for r in every] == list(range(1, 7))
    assert (every[0].channel_title, every[0].region) == ("c1", "us")


def test_handle_nulls_drop_and_fill(edge):
    from trendlake.operators import cleaning

    out = cleaning.handle_nulls(edge, drop=["region"], fill={"view_count": 0, "title": ""})
    assert out.count() == 9
    assert out.where("view_count IS NULL OR title IS NULL").count() == 0


def test_scan_by_table_name_and_global_view(spark, edge):
    from trendlake.sources import publish_view, scan_parquet

    view = publish_view(edge, "edge_unified_global", global_view=True)
    assert view.count() == 10
    publish_view(edge, "edge_unified")
    assert scan_parquet(spark, "edge_unified").count() == 10
