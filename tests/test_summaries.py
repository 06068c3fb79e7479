"""Answers from daily summaries stay within their error bounds of exact results, on real and on odd rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.conftest import data_dir
from trendlake.plans import published
from trendlake.sources import unified_silver

FIRST, LAST = dt.date(2026, 4, 1), dt.date(2026, 6, 30)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="module")
def rows(spark, root):
    chosen = unified_silver(spark, root).where(f"trending_date BETWEEN '{FIRST}' AND '{LAST}'")
    return chosen.select("region", "channel_title", "video_id", "view_count").collect()


def sightings(rows):
    found = defaultdict(Counter)
    for r in rows:
        if r.video_id is not None and (r.region or "").strip():
            found[r.region.strip().lower()][r.video_id] += 1
    return found


def test_overlap_of_regions(spark, root, rows):
    seen = {region: set(videos) for region, videos in sightings(rows).items()}
    found = {(r.region_a, r.region_b): r for r in published.region_video_overlap(spark, root).collect()}
    assert set(found) == set(combinations(sorted(seen), 2))
    for (a, b), r in found.items():
        limit = max(0.05 * len(seen[a] | seen[b]), 3)
        exact = (seen[a], seen[b], seen[a] & seen[b], seen[a] - seen[b], seen[b] - seen[a])
        assert all(abs(estimate - len(videos)) <= limit for estimate, videos in zip(tuple(r)[2:], exact))


def test_most_sighted_videos(spark, root, rows):
    exact, found = sightings(rows), defaultdict(list)
    for r in published.most_sighted_videos_between(spark, root).orderBy("region", "rank_no").collect():
        found[r.region].append(r)
    assert set(found) == set(exact)
    for region, listed in found.items():
        counts, total = exact[region], sum(exact[region].values())
        assert [r.rank_no for r in listed] == list(range(1, min(20, len(counts)) + 1)) and len({r.video_id for r in listed}) == len(listed)
        assert all(r.region_rows == total and abs(r.approx_rows - counts[r.video_id]) <= 0.001 * total for r in listed)
        left_out = max((n for video, n in counts.items() if video not in {r.video_id for r in listed}), default=0)
        assert left_out - min(counts[r.video_id] for r in listed) <= 0.002 * total


def test_typical_views(spark, root, rows):
    views = defaultdict(list)
    for r in rows:
        if r.view_count is not None:
            views[r.region, r.channel_title].append(r.view_count)
    found = {(r.region, r.channel_title): r for r in published.typical_channel_views(spark, root).collect()}
    assert set(found) == set(views)
    for key, r in found.items():
        counts = views[key]
        assert r.view_rows == len(counts) and r.approx_median_views <= r.approx_p95_views
        for share, value in ((0.5, r.approx_median_views), (0.95, r.approx_p95_views)):
            assert value in counts
            assert sum(v < value for v in counts) <= (share + 0.02) * len(counts) and sum(v <= value for v in counts) >= (share - 0.02) * len(counts)
