"""Round trips of the writers: Gold tables, dated Silver, partition discovery."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_silver, silver_rows, clean_rows
from tests.helpers import assert_same_rows
from trendlake.operators import gold, standardize
from trendlake.plans import builds
from trendlake.plans.workspace import fresh_database
from trendlake.sinks import recover_partitions, register_partitioned_table, write_gold, write_silver
from trendlake.schemas import UNIFIED_SILVER_SCHEMA
from trendlake.sources import read_table


def _fresh(scratch):
    return f"{scratch}/sinks/{uuid.uuid4().hex}"


def test_gold_write_round_trip_and_refresh_drops_stale_regions(spark, scratch):
    path = _fresh(scratch)
    edge = edge_silver(spark)
    back = write_gold(gold.trending_analytics(edge), "edge_trending", path)
    assert back.columns[-1] == "region"
    assert sorted(r.region or "" for r in back.collect()) == ["", "in", "us"]
    only_us = edge.where(F.col("region") == "us")
    back = write_gold(gold.trending_analytics(only_us), "edge_trending", path)
    assert [r.region for r in back.collect()] == ["us"]
    assert [r.region for r in spark.read.parquet(path).collect()] == ["us"]


def test_gold_keeps_every_region_value_and_skips_other_folders(spark, scratch):
    rows = [dict(row, region=region) for row, region in zip(clean_rows(4), ("", None, "us", "us "))]
    back = write_gold(gold.trending_analytics(silver_rows(spark, rows)), "region_values", _fresh(scratch))
    assert {r.region for r in back.collect()} == {"", None, "us", "us "}
    assert [r.total_rows for r in back.where("region = ''").collect()] == [1]
    plan = back.where("region = 'us'")._jdf.queryExecution().executedPlan().toString()
    assert "(region#" in plan.split("PartitionFilters: [")[1].split("]")[0] and " = us" in plan


def test_stale_regions_are_found_in_stored_gold(spark, scratch):
    old = [dict(row, region=region) for row, region in zip(clean_rows(3), ("us", "gb", ""))]
    new = [dict(row, region=region) for row, region in zip(clean_rows(2), ("us", None))]
    stored = {"trending_analytics": write_gold(gold.trending_analytics(silver_rows(spark, old)), "old_gold", _fresh(scratch))}
    found = gold.stale_regions(silver_rows(spark, old + new), stored).collect()
    assert {r.region: (r.silver_rows, r.gold_rows, r.status) for r in found} == {
        "us": (2, 1, "stale"), "gb": (1, 1, "fresh"), "": (1, 1, "fresh"), None: (1, 0, "missing")}


def test_gold_files_are_snappy_parquet_by_region(spark, scratch):
    import glob

    path = _fresh(scratch)
    write_gold(gold.channel_analytics(edge_silver(spark)), "edge_channels", path)
    folders = sorted(p.rsplit("/", 1)[-1] for p in glob.glob(f"{path}/region=*"))
    assert folders == ["region=__HIVE_DEFAULT_PARTITION__", "region=in", "region=us"]
    assert all(f.endswith(".snappy.parquet") for f in glob.glob(f"{path}/region=*/*.parquet"))


def test_dated_write_keeps_text_partitions_and_null_dates(spark, scratch):
    import datetime as dt

    rows = clean_rows(12)
    rows[0]["trending_date"] = None
    rows[1]["trending_date"] = dt.date(2026, 1, 5)
    df = silver_rows(spark, rows)
    out = builds.dated_silver_write(df, f"dated_{uuid.uuid4().hex[:8]}", _fresh(scratch))
    got = {(r.year, r.month, r.day): r.row_count for r in out.collect()}
    assert got[(None, None, None)] == 1
    assert got[("2026", "01", "05")] == 1
    assert sum(got.values()) == 12
    assert dict(out.dtypes)["month"] == "string"


def test_registered_table_needs_partition_recovery(spark, scratch):
    path = _fresh(scratch)
    write_silver(silver_rows(spark, clean_rows(6)), path)
    name = f"reg_{uuid.uuid4().hex[:8]}"
    schema = builds.SILVER_WRITE_SCHEMA
    register_partitioned_table(spark, name, path, schema, ("year", "month", "day"))
    assert spark.table(name).count() == 0
    recover_partitions(spark, name)
    assert spark.table(name).count() == 6


def test_silver_write_rerun_replaces_everything(spark, scratch):
    path = _fresh(scratch)
    write_silver(silver_rows(spark, clean_rows(10)), path)
    write_silver(silver_rows(spark, clean_rows(3)), path)
    assert builds.read_silver_output(spark, path).count() == 3
    assert builds.read_silver_output(spark, path).columns == UNIFIED_SILVER_SCHEMA.fieldNames()


def test_gated_refresh_writes_nothing_on_failure(spark, scratch):
    from trendlake.plans.workspace import fresh_database

    loc = _fresh(scratch)
    db = fresh_database(spark, "gate_fail", f"{loc}/catalog")
    out = {r.table_name: r for r in builds.gated_gold(edge_silver(spark), db, f"{loc}/gold").collect()}
    assert all(not r.rebuilt and r.row_count == 0 and r.gate_status == "FAILED" for r in out.values())
    assert [t for t in spark.catalog.listTables(db) if not t.isTemporary] == []


def test_gated_refresh_rebuilds_on_pass(spark, scratch):
    from trendlake.plans.workspace import fresh_database

    loc = _fresh(scratch)
    db = fresh_database(spark, "gate_pass", f"{loc}/catalog")
    df = silver_rows(spark, clean_rows(40))
    out = {r.table_name: r for r in builds.gated_gold(df, db, f"{loc}/gold").collect()}
    assert all(r.rebuilt and r.gate_status == "PASSED" for r in out.values())
    assert out["trending_analytics"].row_count == 3
    assert spark.table(f"{db}.channel_analytics").count() == out["channel_analytics"].row_count


def test_unified_view_is_published_and_replaced(spark, root_small):
    from trendlake.plans import reports

    first = reports.unified_silver(spark, root_small)
    assert spark.catalog.tableExists(reports.UNIFIED_VIEW)
    again = reports.unified_silver(spark, root_small)
    assert again.count() == first.count() == spark.table(reports.UNIFIED_VIEW).count()


def test_refresh_from_raw_runs_end_to_end_and_resumes(spark, scratch, root_small):
    from trendlake.plans.workspace import fresh_database
    from trendlake.sources import read_table

    loc = _fresh(scratch)
    raw = {n: read_table(spark, root_small, n)
           for n in ("raw_trending_csv", "raw_trending_json", "raw_api_responses", "category_ref")}
    first = {r.step: r for r in builds.refresh_from_raw(raw, loc, fresh_database(spark, "e2e", f"{loc}/c1"), run_id="monday").collect()}
    assert first["silver_csv"].row_count == raw["raw_trending_csv"].count()
    assert first["category_lookup"].row_count == raw["category_ref"].select("category_id").distinct().count()
    assert {r.status for s, r in first.items() if s.endswith("_analytics")} <= {"REBUILT", "SKIPPED_FAILED"}
    import glob
    import os

    marker = f"{loc}/silver/silver_csv/_SUCCESS"
    stamp = os.path.getmtime(marker)
    again = {r.step: r for r in builds.refresh_from_raw(raw, loc, fresh_database(spark, "e2e", f"{loc}/c2"),
                                                        run_id="monday").collect()}
    assert again["silver_csv"].status == "RESUMED"
    assert os.path.getmtime(marker) == stamp
    assert {s: r.row_count for s, r in again.items()} == {s: r.row_count for s, r in first.items()}
    assert glob.glob(f"{loc}/silver/json_quarantine/*.parquet")

    # More rows land: a rerun at the same place takes them in.
    raw["raw_trending_csv"] = raw["raw_trending_csv"].unionByName(raw["raw_trending_csv"].limit(7))
    later = {r.step: r for r in builds.refresh_from_raw(raw, loc, fresh_database(spark, "e2e", f"{loc}/c3")).collect()}
    assert later["silver_csv"].row_count == first["silver_csv"].row_count + 7
    assert later["silver_csv"].status == "WRITTEN"


def test_day_range_reads_only_its_folders(spark, scratch):
    import datetime as dt

    rows = clean_rows(10)
    rows[0]["trending_date"] = None
    path = _fresh(scratch)
    write_silver(silver_rows(spark, rows), path)
    df = builds.read_silver_output(spark, path, "2026-03-02", "2026-03-03")
    got = sorted({r.trending_date for r in df.collect()})
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rerun_replaces_even_under_dynamic_overwrite(spark, scratch):
    path = _fresh(scratch)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_silver(silver_rows(spark, clean_rows(10)), path)
        write_silver(silver_rows(spark, clean_rows(1)), path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert builds.read_silver_output(spark, path).count() == 1


def test_empty_inputs_write_and_read_back_empty(spark, scratch):
    from trendlake.plans.workspace import fresh_database

    empty = silver_rows(spark, [])
    path = _fresh(scratch)
    write_silver(empty, path)
    assert builds.read_silver_output(spark, path).count() == 0
    back = write_gold(gold.trending_analytics(empty), f"{fresh_database(spark, 'empty', f'{path}-c')}.t", f"{path}-g")
    assert back.count() == 0
    counts = {r.table_name: r.row_count for r in gold.gold_row_counts(gold.all_gold(empty)).collect()}
    assert counts == {"trending_analytics": 0, "channel_analytics": 0, "category_analytics": 0}


def test_changed_gold_rows_are_counted(spark):
    schema = "region string, total_views bigint, avg_views_per_row double"
    before = spark.createDataFrame([(None, 5, 1.0), ("us", None, None), ("in", 7, 3.0), ("fr", 1, 1.0)], schema)
    after = spark.createDataFrame([(None, 5, 1.0 + 1e-12), ("us", None, None), ("in", 7, 3.1), ("", 1, 1.0)], schema)
    assert gold.build_changes(before, after, ("region",)).first() == (4, 4, 3)
    assert gold.build_changes(before, before.limit(0), ("region",)).first() == (4, 0, 4)
    assert gold.build_changes(before.limit(0), before.limit(0), ("region",)).first() == (0, 0, 0)


def test_second_refresh_changes_nothing(spark, root_small):
    rows = builds.gold_refresh_idempotence(spark, root_small).collect()
    assert [r.table_name for r in rows] == list(gold.GOLD_TABLES)
    for r in rows:
        assert r.gate_status == "PASSED" and r.first_row_count == r.second_row_count > 0
        assert r.changed_rows == 0 and r.changed is False


def test_resuming_a_run_never_takes_silver_of_another(spark, scratch, root_small):
    """Run 1 finds half of the data, run 2 finds all and fails on its JSON lines, then run 2 is resumed."""
    raw = {n: read_table(spark, root_small, n) for n in ("raw_trending_csv", "raw_trending_json", "raw_api_responses")}
    loc = f"{scratch}/two_runs"
    half = {n: df.where(F.xxhash64(*[c for c in df.columns if c != "items"]) % 2 == 0) for n, df in raw.items()}
    builds.refresh_from_raw(half, loc, fresh_database(spark, "two", f"{loc}/c1"), run_id="first")
    broken = {**raw, "raw_trending_json": raw["raw_trending_json"].withColumn("body", F.raise_error("made-up failure").cast("string"))}
    with pytest.raises(Exception, match="made-up failure"):
        builds.refresh_from_raw(broken, loc, fresh_database(spark, "two", f"{loc}/c2"), run_id="second")
    steps = {r.step: r for r in builds.refresh_from_raw(raw, loc, fresh_database(spark, "two", f"{loc}/c3"), run_id="second").collect()}
    assert [steps[f"silver_{tag}"].status for tag in ("csv", "json", "api")] == ["RESUMED", "WRITTEN", "RESUMED"]
    valid = standardize.json_lines_to_silver(standardize.with_json_object(raw["raw_trending_json"])).count()
    assert steps["silver_json"].row_count == valid and steps["silver_csv"].row_count == raw["raw_trending_csv"].count()


def test_reloaded_days_equal_a_full_build_and_others_stay(spark, scratch, root_small):
    raw = {n: read_table(spark, root_small, n) for n in ("raw_trending_csv", "raw_trending_json", "raw_api_responses")}
    loc = _fresh(scratch)
    full = builds.csv_to_silver(raw["raw_trending_csv"], f"{loc}/full")
    half = raw["raw_trending_csv"].where(F.dayofmonth("landed_at") < 15)
    in_range = F.coalesce(F.col("trending_date").between("2026-03-05", "2026-05-10"), F.lit(False))
    others = builds.csv_to_silver(half, f"{loc}/silver_csv").where(~in_range).collect()
    for _ in range(2):
        builds.reload_days(raw, loc, "2026-03-05", "2026-05-10")
        after = builds.read_silver_output(spark, f"{loc}/silver_csv")
        assert_same_rows(after.where(in_range).collect(), full.where(in_range).collect())
        assert_same_rows(after.where(~in_range).collect(), others)
