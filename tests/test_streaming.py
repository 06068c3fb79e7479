"""Streams over files landed in waves: restarts neither lose nor repeat rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from trendlake.plans.builds import read_silver_output
from trendlake.schemas import SILVER_SOURCES
from trendlake.sources import read_table, unified_silver
from trendlake.streaming import monitors


def _land_in_waves(df, order_col, landing, waves=3):
    """Write ``df`` into ``waves`` folders by ``order_col``; returns the folders in order."""
    bounds = df.approxQuantile(order_col, [i / waves for i in range(1, waves)], 0.0) if waves > 1 else []
    col = F.col(order_col)
    folders = []
    lo = None
    for i, hi in enumerate(bounds + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col > lo)
        if hi is not None:
            cond = cond & (col <= hi)
        folders.append((f"{landing}/wave_{i:03d}", df.where(cond)))
        lo = hi
    return folders


def _run_in_waves(df, order_col, landing, start_query):
    for path, part in _land_in_waves(df, order_col, landing):
        part.write.parquet(path)
        q = start_query()
        for one in q if isinstance(q, list) else [q]:
            one.awaitTermination()
            assert one.exception() is None


def test_region_totals_survive_restarts(spark, scratch, root_small):
    out = f"{scratch}/stream-totals-{uuid.uuid4().hex}"
    landing = {name: f"{out}/landing/{name}/*" for name in SILVER_SOURCES}
    waves = {name: _land_in_waves(read_table(spark, root_small, name).withColumn("_o", F.hash("video_id", "view_count", "trending_date")),
                                  "_o", f"{out}/landing/{name}") for name in SILVER_SOURCES}
    for i in range(3):
        for name in SILVER_SOURCES:
            path, part = waves[name][i]
            part.drop("_o").write.parquet(path)
        q = monitors.stream_region_totals(spark, landing, f"{out}/totals", f"{out}/chk", available_now=True)
        q.awaitTermination()
    got = spark.read.parquet(f"{out}/totals").select("region", "total_rows", "total_views", "total_likes", "max_views")
    want = monitors.region_totals(unified_silver(spark, root_small))
    assert_same_rows(got.collect(), want.collect(), "region totals")


def test_quality_monitor_alerts_on_null_rates(spark, scratch):
    from tests.fixtures import clean_rows, source_rows

    out = f"{scratch}/stream-monitor-{uuid.uuid4().hex}"
    rows = clean_rows(20)
    for r in rows[:3]:
        r["title"] = None
    for name in SILVER_SOURCES:
        source_rows(spark, rows).write.parquet(f"{out}/landing/{name}/wave_000")
    alerts = []
    q = monitors.stream_quality_monitor(spark, {n: f"{out}/landing/{n}/*" for n in SILVER_SOURCES},
                                        f"{out}/counts", f"{out}/chk", notify=lambda s, b: alerts.append(s),
                                        available_now=True)
    q.awaitTermination()
    counts = {r.source_format: r for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts["csv"].row_count == 20 and counts["csv"].null_titles == 3
    assert len(alerts) == 3
