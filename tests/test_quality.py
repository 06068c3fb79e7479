"""Gate outcomes at their boundaries, on small made-up Silver rows."""

from __future__ import annotations

import pytest

from tests.fixtures import clean_rows, edge_silver, silver_rows
from trendlake.operators import quality


def summary(df):
    return quality.quality_gate_summary(df).first()


def details(df):
    return {r.check_name: r.passed for r in quality.quality_gate_details(df).collect()}


def test_clean_rows_pass_all_five(spark):
    s = summary(silver_rows(spark, clean_rows(30)))
    assert (s.status, s.quality_passed, s.checks_passed, s.checks_total, s.failed_checks, s.error) == (
        "PASSED", True, 5, 5, "", None)


def test_edge_fixture_fails_null_and_range(spark):
    s = summary(edge_silver(spark))
    assert (s.status, s.checks_passed, s.failed_checks) == ("FAILED", 3, "null_percentage,value_range")


def test_narrow_columns_fail_schema_only(spark):
    narrow = silver_rows(spark, clean_rows(30)).select(
        "video_id", "title", "channel_title", "category_id", "view_count", "region", "source_format")
    assert details(narrow) == {"row_count": True, "schema": False, "null_percentage": True,
                               "value_range": True, "source_coverage": True}
    assert quality.check_schema(narrow).first().missing_columns == "comment_count,duration,like_count,published_at"


def test_missing_source_fails_coverage(spark):
    df = silver_rows(spark, clean_rows(30, sources=("csv", "json")))
    s = summary(df)
    assert (s.status, s.checks_passed, s.failed_checks) == ("FAILED", 4, "source_coverage")
    assert tuple(quality.check_source_coverage(df).first()) == ("csv,json", "api", False)


def test_missing_checked_column_is_an_error_not_a_crash(spark):
    df = silver_rows(spark, clean_rows(30)).drop("title")
    s = summary(df)
    assert (s.status, s.quality_passed, s.checks_passed, s.checks_total) == ("ERROR", False, None, None)
    assert "title" in s.error
    details = {r.check_name: r for r in quality.quality_gate_details(df).collect()}
    assert {name: r.passed for name, r in details.items()} == {
        "row_count": True, "schema": False, "null_percentage": False, "value_range": True, "source_coverage": True}
    assert "title" in details["null_percentage"].message
    notices = []
    verdict = quality.run_quality_gate(df, notify=lambda subject, body: notices.append((subject, body)))
    assert verdict.status == "ERROR" and "ERROR" in notices[0][0]


def test_empty_input_passes_only_schema_and_range(spark):
    s = summary(silver_rows(spark, []))
    assert (s.status, s.checks_passed, s.failed_checks) == ("FAILED", 2, "row_count,null_percentage,source_coverage")
    rows = quality.check_null_percentage(silver_rows(spark, [])).collect()
    assert all(r.null_percentage is None and r.passed is False for r in rows)


@pytest.mark.parametrize("n,passed", [(9, False), (10, True)])
def test_row_count_boundary(spark, n, passed):
    assert quality.check_row_count(silver_rows(spark, clean_rows(n))).first().passed is passed


@pytest.mark.parametrize("nulls,passed", [(5, True), (6, False)])
def test_null_title_boundary(spark, nulls, passed):
    rows = clean_rows(100)
    for r in rows[:nulls]:
        r["title"] = None
    assert details(silver_rows(spark, rows))["null_percentage"] is passed


def test_rate_just_over_limit_is_reported_rounded_but_fails(spark):
    rows = clean_rows(25000)
    for r in rows[:1251]:
        r["title"] = None
    got = {r.column_name: r for r in quality.check_null_percentage(silver_rows(spark, rows)).collect()}
    assert got["title"].null_percentage == 5.0 and got["title"].passed is False


def test_empty_titles_are_not_null(spark):
    rows = clean_rows(20)
    for r in rows:
        r["title"] = ""
    got = {r.column_name: r.null_count for r in quality.check_null_percentage(silver_rows(spark, rows)).collect()}
    assert got["title"] == 0


def test_source_names_ignore_case_and_allow_extras(spark):
    rows = clean_rows(40, sources=("CSV", "Json", "api", "other"))
    assert quality.check_source_coverage(silver_rows(spark, rows)).first().passed is True


def test_value_range_counts_only_negatives(spark):
    rows = clean_rows(12)
    rows[0]["view_count"], rows[1]["view_count"], rows[2]["view_count"] = 0, None, -1
    assert tuple(quality.check_value_ranges(silver_rows(spark, rows)).first()) == (1, False)


def test_strict_gate_fails_on_repeats_only_for_clean_rows(spark):
    row = quality.strict_quality_gate(silver_rows(spark, clean_rows(30))).first()
    assert (row.status, row.errors, row.row_count) == ("FAILED", "Duplicate video_id found", None)


def test_strict_gate_passes_unique_rows_and_fails_empty(spark):
    rows = clean_rows(5)
    for i, r in enumerate(rows):
        r["video_id"] = f"unique{i}"
    assert tuple(quality.strict_quality_gate(silver_rows(spark, rows)).first()) == ("PASSED", "", 5)
    assert tuple(quality.strict_quality_gate(silver_rows(spark, [])).first()) == ("FAILED", "Row count is zero", None)


def test_unique_key_counts_null_as_a_value(spark):
    rows = clean_rows(3)
    rows[0]["video_id"] = rows[1]["video_id"] = None
    rows[2]["video_id"] = "solo"
    assert tuple(quality.check_unique_key(silver_rows(spark, rows)).first()) == (1, 2, False)


def test_gate_notice_carries_status_and_failures(spark):
    notices = []
    verdict = quality.run_quality_gate(edge_silver(spark), notify=lambda s, b: notices.append((s, b)))
    assert verdict.status == "FAILED"
    assert "FAILED" in notices[0][0] and "null_percentage,value_range" in notices[0][1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_details_match_a_pandas_recount(spark, folder):
    import os

    import pandas as pd

    from tests.conftest import data_dir
    from trendlake.sources import unified_silver

    root = os.path.join(data_dir(), folder)
    frames = []
    for name, tag in (("silver_csv", "csv"), ("silver_json", "json"), ("silver_api", "api")):
        pdf = pd.read_parquet(f"{root}/{name}.parquet")
        pdf["source_format"] = tag
        frames.append(pdf)
    u = pd.concat(frames, ignore_index=True)
    rows = len(u)
    want = {
        "row_count": rows >= 10,
        "schema": True,
        "null_percentage": rows > 0 and all(u[c].isna().sum() / rows * 100 <= 5 for c in ("video_id", "title", "region")),
        "value_range": int((u["view_count"] < 0).sum()) == 0,
        "source_coverage": {"csv", "json", "api"} <= set(u["source_format"].dropna().str.lower()),
    }
    assert details(unified_silver(spark, root)) == want


def test_source_schemas_see_what_the_union_pads(spark):
    from trendlake.sources import conform_source

    full = silver_rows(spark, clean_rows(3)).drop("source_format")
    narrow = full.select("video_id", "title", "channel_title", "category_id", "view_count", "region")
    assert quality.check_schema(conform_source(narrow, "csv")).first().passed is True
    rows = {r.source_format: r for r in quality.check_source_schemas({"csv": narrow, "api": full}).collect()}
    assert rows["csv"].missing_columns == "comment_count,duration,like_count,published_at" and not rows["csv"].passed
    assert rows["api"].passed


def test_verdict_matches_the_lazy_frames(spark):
    df = edge_silver(spark)
    verdict = quality.run_quality_gate(df, notify=lambda s, b: None)
    assert tuple(verdict.to_frame(spark).first()) == tuple(quality.quality_gate_summary(df).first())
    assert sorted(map(tuple, verdict.details_frame(spark).collect())) == sorted(
        map(tuple, quality.quality_gate_details(df).collect()))
