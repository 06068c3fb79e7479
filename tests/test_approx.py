"""Approximate distinct counts stay within 5% (or 3) of the exact count in every group."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.operators import gold
from trendlake.sources import unified_silver


def within(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 3)


def test_bounds_hold_for_every_group(spark, root_mid):
    u = unified_silver(spark, root_mid)
    cases = [
        (gold.approx_trending_analytics(u), ["region"], {"approx_unique_videos": "video_id",
                                                          "approx_unique_channels": "channel_title"}),
        (gold.approx_channel_analytics(u), ["channel_title", "region"], {"approx_total_videos": "video_id"}),
        (gold.approx_daily_unique_videos(u), ["trending_date", "region"], {"approx_unique_videos": "video_id"}),
    ]
    for approx, keys, measures in cases:
        exact = u.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"exact_{m}") for m, c in measures.items()],
                                     F.count(F.lit(1)).alias("exact_rows"))
        joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys]).collect()
        assert len(joined) == approx.count() == exact.count()
        for r in joined:
            assert r.total_rows == r.exact_rows
            for m in measures:
                assert within(r[m], r[f"exact_{m}"]), (keys, r)


def test_daily_sketches_merge_over_a_range(spark, root_mid):
    u = unified_silver(spark, root_mid)
    sketches = gold.daily_video_sketches(u)
    got = {r.region: r for r in gold.unique_videos_between(sketches, "2026-03-01", "2026-05-31").collect()}
    in_range = u.where((F.col("trending_date") >= "2026-03-01") & (F.col("trending_date") <= "2026-05-31"))
    exact = {r.region: r for r in in_range.groupBy("region").agg(F.count_distinct("video_id").alias("e"),
                                                                 F.count(F.lit(1)).alias("n"),
                                                                 F.count_distinct("trending_date").alias("d")).collect()}
    assert set(got) == set(exact)
    for region, r in got.items():
        assert (r.days, r.total_rows) == (exact[region].d, exact[region].n)
        assert within(r.approx_unique_videos, exact[region].e), region


def test_monthly_rollup_of_daily_sketches(spark, root_mid):
    u = unified_silver(spark, root_mid)
    got = gold.approx_monthly_unique_videos(gold.daily_video_sketches(u))
    exact = (u.groupBy(F.trunc("trending_date", "month").alias("trending_month"), "region")
             .agg(F.count_distinct("video_id").alias("e"), F.count(F.lit(1)).alias("n")))
    joined = got.join(exact, [got.trending_month.eqNullSafe(exact.trending_month), got.region.eqNullSafe(exact.region)])
    rows = joined.collect()
    assert len(rows) == got.count() == exact.count()
    assert all(r.total_rows == r.n and within(r.approx_unique_videos, r.e) for r in rows)
