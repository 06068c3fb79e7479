"""Cleaning and lookup operators against brute-force versions on the odd tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from trendlake.operators import cleaning, enrich
from trendlake.schemas import DATED_SILVER_COLUMNS
from trendlake.sources import read_table, unified_silver


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def odd_u(spark, odd_root):
    return unified_silver(spark, odd_root)


def _rank_key(row):
    # Latest day, then most views, then api > json > csv; NULLs rank lowest.
    day, views = row["trending_date"], row["view_count"]
    pref = {"api": 3, "json": 2, "csv": 1}.get(row["source_format"], 0)
    return (day is not None, day.toordinal() if day else 0, views is not None, views or 0, pref)


def test_latest_observation_matches_brute_force(odd_u):
    best = {}
    for r in (r.asDict() for r in odd_u.collect()):
        if r["video_id"] is None:
            continue
        k = (r["video_id"], r["region"])
        if k not in best or _rank_key(r) > _rank_key(best[k]):
            best[k] = r
    got = {(r.video_id, r.region): r.asDict() for r in cleaning.latest_observation_per_video(odd_u).collect()}
    assert set(got) == set(best)
    for k, want in best.items():
        assert _rank_key(got[k]) == _rank_key(want), k


def test_latest_observation_keeps_columns_of_one_real_row(odd_u):
    all_rows = {tuple(r) for r in odd_u.select(*DATED_SILVER_COLUMNS).collect()}
    for r in cleaning.latest_observation_per_video(odd_u).collect():
        assert tuple(r) in all_rows


def test_dedupe_is_exact_and_complete(odd_u):
    rows = [tuple(r) for r in odd_u.collect()]
    deduped = [tuple(r) for r in cleaning.dedupe_exact_rows(odd_u).collect()]
    assert len(deduped) == len(set(deduped)) == len(set(rows))
    assert set(deduped) == set(rows)


def test_drop_rows_missing_keys_keeps_empty_strings(spark):
    from tests.fixtures import silver_rows

    df = silver_rows(spark, [{"video_id": "", "region": "", "view_count": 0},
                             {"video_id": "a", "region": None, "view_count": 1},
                             {"video_id": "b", "region": "us", "view_count": None}])
    assert [r.video_id for r in cleaning.drop_rows_missing_keys(df).collect()] == [""]


def test_handle_nulls_changes_nothing_by_default(odd_u):
    assert cleaning.handle_nulls(odd_u).count() == odd_u.count()


def test_category_lookup_majority_name(spark, odd_root):
    ref = read_table(spark, odd_root, "category_ref")
    pdf = ref.toPandas()
    pdf["name"] = pdf["category_name"].str.strip()
    want = {}
    for cid, grp in pdf.groupby("category_id"):
        counts = grp["name"].value_counts()
        top = counts.max()
        want[cid] = (sorted(n for n, c in counts.items() if c == top)[0], grp["region"].nunique(),
                     bool(grp["assignable"].any()))
    got = {r.category_id: (r.category_name, r.regions, r.assignable)
           for r in enrich.category_reference_load(ref).collect()}
    assert got == want


def test_enrich_keeps_every_row(spark, odd_root, odd_u):
    lookup = enrich.category_reference_load(read_table(spark, odd_root, "category_ref"))
    out = enrich.enrich_categories(odd_u, lookup)
    assert out.count() == odd_u.count()
    assert out.where("category_id IS NULL AND category_name IS NOT NULL").count() == 0


def test_sized_broadcast_falls_back_past_the_bound(spark):
    small = spark.range(5)
    assert "broadcast" in enrich.sized_broadcast(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert enrich.sized_broadcast(small, 2) is small


def test_keyed_deduplicate_keeps_preferred_row(spark):
    from tests.fixtures import silver_rows

    df = silver_rows(spark, [{"video_id": "a", "region": "us", "view_count": 5, "title": "low"},
                             {"video_id": "a", "region": "us", "view_count": 9, "title": "high"},
                             {"video_id": "a", "region": "us", "view_count": None, "title": "none"},
                             {"video_id": "b", "region": "us", "view_count": None, "title": "only"}])
    out = {r.video_id: r.title for r in cleaning.deduplicate(df, ["video_id", "region"], ["view_count"]).collect()}
    assert out == {"a": "high", "b": "only"}
    assert cleaning.deduplicate(df.union(df)).count() == 4


def test_generic_standardize(spark):
    from trendlake.operators.standardize import standardize

    raw = spark.createDataFrame([(" 12 ", " US ", "2026-02-30", "  x "), ("N/A", "jp", "2026-03-01", "")],
                                "n string, r string, d string, t string")
    rows = standardize(raw, {"count": ("n", "bigint"), "region": ("r", "region"), "day": ("d", "date"),
                             "text": ("t", "text"), "missing": (None, "text")}).collect()
    import datetime as dt
    assert [tuple(r) for r in rows] == [(12, "us", None, "x", None), (None, "jp", dt.date(2026, 3, 1), None, None)]
