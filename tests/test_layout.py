"""Silver in buckets of videos, and gate measures taken while Silver is written."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendlake.operators import cleaning, gold, quality
from trendlake.plans import builds
from trendlake.plans.workspace import fresh_database
from trendlake.sinks.parquet import write_silver
from trendlake.sources.silver import unified_silver
from trendlake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_over_video_buckets_do_not_shuffle(spark, scratch, root_small):
    silver = unified_silver(spark, root_small)
    out = f"{scratch}/by_video"
    stored = builds.silver_by_video(silver, f"{fresh_database(spark, 'by_video', f'{out}/db')}.silver", f"{out}/silver", 8)
    assert stored.exceptAll(silver).isEmpty() and silver.exceptAll(stored).isEmpty()
    for job in (cleaning.latest_observation_per_video, gold.gold_base):
        assert "Exchange" in plan_of(job(silver)) and "Exchange" not in plan_of(job(stored))
    base = gold.gold_base(stored)
    assert base.exceptAll(gold.gold_base(silver)).isEmpty() and base.count() == gold.gold_base(silver).count()


def test_measures_taken_while_writing_equal_a_scan(spark, scratch, root_small):
    silver = unified_silver(spark, root_small)
    for name, rows in {"all": silver, "none": silver.where(F.lit(False))}.items():
        found = write_silver(rows, f"{scratch}/measured/{name}", measures=quality.gate_measures())
        assert found == quality.gate_metrics(rows).first().asDict()


def test_refresh_judges_silver_as_a_scan_would(spark, scratch, root_small):
    out, notices = f"{scratch}/measured_refresh", []
    raw = {n: read_table(spark, root_small, n) for n in ("raw_trending_csv", "raw_trending_json", "raw_api_responses")}
    raw["raw_api_responses"] = raw["raw_api_responses"].limit(0)
    builds.refresh_from_raw(raw, out, fresh_database(spark, "measured", f"{out}/db"), notify=lambda *n: notices.append(n))
    stored = {t: builds.read_silver_output(spark, f"{out}/silver/silver_{t}") for t in ("csv", "json", "api")}
    scanned = quality.run_quality_gate(builds.unify_sources(stored), notify=lambda *n: notices.append(n))
    assert scanned.failed_checks == "source_coverage" and notices[0] == notices[1]
