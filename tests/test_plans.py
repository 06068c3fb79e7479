"""Physical plans: no Python in any job, filters reach the scan, the gate scans once."""

from __future__ import annotations

import pytest

from trendlake.jobs import JOBS

READ_ONLY = [n for n, f in JOBS.items() if f.__module__.endswith(".reports")]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_python_in_plans(spark, root_small, name):
    text = plan(JOBS[name](spark, root_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, (name, marker)


def test_filters_and_columns_reach_the_scan(spark, root_small):
    text = plan(JOBS["negative_view_rows"](spark, root_small))
    assert "PushedFilters: [IsNotNull(view_count), LessThan(view_count,0)]" in text
    assert "ReadSchema: struct<view_count:bigint>" in text


def test_gate_scans_each_source_once(spark, root_small):
    from trendlake.operators.quality import quality_gate_summary
    from trendlake.sources import unified_silver

    text = plan(quality_gate_summary(unified_silver(spark, root_small)))
    assert text.count("FileScan parquet") == 3


def test_gold_row_counts_read_only_key_columns(spark, root_small):
    text = plan(JOBS["gold_row_counts"](spark, root_small))
    schemas = [line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line]
    assert schemas and all(s.count(":") <= 2 for s in schemas)


def test_top_k_is_planned_per_task(spark, root_small):
    text = plan(JOBS["top_channels"](spark, root_small))
    assert "TakeOrderedAndProject" in text


def test_per_region_limit_runs_before_the_shuffle(spark, root_small):
    df = JOBS["top_channels_per_region"](spark, root_small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
