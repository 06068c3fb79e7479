"""Refreshes over new landings only: after every passed run, Gold equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from trendlake.operators import gold, quality
from trendlake.plans import incremental
from trendlake.sources import read_table

CUTS = (dt.datetime(2026, 4, 1), dt.datetime(2026, 9, 1), None)
#: A gate that lets the dirty test tables pass, and one that no table passes.
LENIENT = quality.GateConfig(max_null_percent=100.0)
NEVER = quality.GateConfig(min_rows=10**12)


def check_gold(spark, location, run_no):
    silver = incremental.silver_of_runs(spark, location, 0, run_no)
    for table, build in gold.GOLD_BUILDERS.items():
        stored, rebuilt = incremental.gold_after_run(spark, location, table, run_no), build(silver)
        assert_same_rows(stored.select(*rebuilt.columns).collect(), rebuilt.collect(), table)


def test_gold_equals_a_full_rebuild_after_each_run(spark, scratch, root_small):
    raw = {name: read_table(spark, root_small, name) for name in incremental.ARRIVAL}
    # A region that only the last run brings, made up for the test.
    raw["raw_trending_csv"] = raw["raw_trending_csv"].withColumn(
        "region", F.when(F.col("landed_at") >= F.lit(CUTS[1]).cast("timestamp_ntz"), F.lit(" ")).otherwise(F.col("region")))
    location = f"{scratch}/incremental/{uuid.uuid4().hex}"
    configs = (LENIENT, NEVER, LENIENT)
    for until, config in zip(CUTS, configs):
        run_no = incremental.refresh_new_landings(raw, location, until, config)
        if config is LENIENT:
            check_gold(spark, location, run_no)
    silver = incremental.silver_of_runs(spark, location, 0, 3)
    assert silver.where("source_format = 'csv'").count() == raw["raw_trending_csv"].count()
    report = {(r.run_no, r.region): r for r in incremental.run_report(spark, location).collect()}
    assert {r.gate_status for r in report.values() if r.run_no == 2} == {"FAILED"} and not any(r.updated for k, r in report.items() if k[0] == 2)
    assert all(report[2, region].total_rows == r.total_rows for (run, region), r in report.items() if run == 1)
    assert (2, "") not in report and report[3, ""].updated and report[3, ""].new_rows > 0
    assert sum(r.new_rows for r in report.values()) == silver.count()


def test_only_touched_regions_are_written_and_a_failed_run_starts_again(spark, scratch, root_small):
    raw = {name: read_table(spark, root_small, name) for name in incremental.ARRIVAL}
    location = f"{scratch}/incremental/{uuid.uuid4().hex}"
    first = {name: df.where(F.lower("region") != "jp") for name, df in raw.items()}
    incremental.refresh_new_landings(first, location, config=LENIENT)
    # What lands later lies in one region only.
    later = {name: df.where(F.lower("region") == "jp").withColumn(incremental.ARRIVAL[name], F.lit(dt.datetime(2028, 1, 1)).cast("timestamp_ntz"))
             for name, df in raw.items()}

    def broken_alert(subject, body):
        raise RuntimeError("made-up failure of the alert")

    with pytest.raises(RuntimeError, match="made-up failure"):
        incremental.refresh_new_landings(later, location, config=LENIENT, notify=broken_alert)
    assert [r.run_no for r in incremental.finished_runs(spark, location)] == [1]
    assert incremental.refresh_new_landings(later, location, config=LENIENT) == 2
    check_gold(spark, location, 2)
    written = spark.read.parquet(f"{location}/gold/channel_analytics").where("run = 2").select("region").distinct().collect()
    assert [r.region for r in written] == ["jp"]
    assert incremental.refresh_new_landings(later, location, config=LENIENT) == 3
    assert not any(r.updated or r.new_rows for r in incremental.run_report(spark, location).where("run_no = 3").collect())
