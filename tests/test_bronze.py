"""Landed files written by Spark read back through the Bronze readers into the same Silver rows."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from trendlake.operators import standardize
from trendlake.schemas import RAW_CSV_TEXT_FIELDS
from trendlake.sources import read_table
from trendlake.sources.bronze import (numbered_lines, read_bronze_api, read_bronze_csv, read_bronze_json,
                                      read_category_reference)

SILVER_WITHOUT_REGION = ["video_id", "title", "channel_title", "category_id", "view_count", "like_count",
                         "comment_count", "published_at", "duration", "source_format", "trending_date"]


def _fresh(scratch, name):
    return f"{scratch}/bronze/{name}-{uuid.uuid4().hex}"


def test_csv_files_round_trip(spark, scratch, root_small):
    raw = read_table(spark, root_small, "raw_trending_csv")
    path = _fresh(scratch, "csv")
    (raw.select(*RAW_CSV_TEXT_FIELDS, "region").write.partitionBy("region")
     .option("header", True).option("escape", '"').option("quoteAll", True).csv(path))
    landed = read_bronze_csv(spark, path)
    assert landed.count() == raw.count()
    want = standardize.csv_rows_to_silver(raw)
    got = standardize.csv_rows_to_silver(landed)
    assert sorted(map(tuple, got.select(*SILVER_WITHOUT_REGION, "region").collect()), key=repr) == sorted(
        map(tuple, want.select(*SILVER_WITHOUT_REGION, "region").collect()), key=repr)
    assert landed.where(F.col("source_file").isNull() | F.col("landed_at").isNull()).count() == 0


def test_csv_quotes_commas_and_line_breaks(spark, scratch):
    path = _fresh(scratch, "csv-odd")
    os.makedirs(f"{path}/region=US")
    header = ",".join(RAW_CSV_TEXT_FIELDS)
    # Made-up rows for the test: a quoted title with a comma, a doubled quote and a line break,
    # non-Latin text, and a count that is not a number.
    body = (
        'abcdefghijk,2026-05-12,"Hello, ""world""\nsecond line",Chan,24,2026-05-01T10:00:00.000Z,[none],'
        '12,3,0,4,False,False,"desc, with\nbreaks"\n'
        "xyzxyzxyzxy,2026-05-13,東京の夜,Канал,10,2026-05-02T10:00:00.000Z,\"a\"|\"b\",N/A,1,0,0,False,False,plain\n"
    )
    with open(f"{path}/region=US/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + body)
    rows = standardize.csv_rows_to_silver(read_bronze_csv(spark, path)).orderBy("video_id").collect()
    assert [r.title for r in rows] == ['Hello, "world"\nsecond line', "東京の夜"]
    assert [r.view_count for r in rows] == [12, None]
    assert [r.region for r in rows] == ["us", "us"]


def test_json_lines_files_keep_line_numbers_and_bad_lines(spark, scratch):
    path = _fresh(scratch, "json")
    os.makedirs(f"{path}/region=jp")
    # Made-up landed lines for the test: valid, truncated, empty, and escaped non-ASCII.
    lines = [json.dumps({"video_id": "a1", "view_count": 5, "trending_date": "2026-01-02"}),
             '{"video_id": "a2", "view_co',
             "",
             json.dumps({"video_id": "a3", "title": "été", "view_count": "7"}, ensure_ascii=True)]
    with open(f"{path}/region=jp/w00.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_bronze_json(spark, path)
    assert [(r.line_no, r.region) for r in raw.orderBy("line_no").collect()] == [(1, "jp"), (2, "jp"), (3, "jp"), (4, "jp")]
    parsed = standardize.with_json_object(raw)
    good = standardize.json_lines_to_silver(parsed).orderBy("video_id").collect()
    assert [(r.video_id, r.view_count, r.title) for r in good] == [("a1", 5, None), ("a3", 7, "été")]
    assert sorted(r.line_no for r in standardize.malformed_json_lines(parsed).collect()) == [2, 3]


def test_api_documents_flatten_to_items(spark, scratch):
    path = _fresh(scratch, "api")
    os.makedirs(path)
    # Made-up stored API pages for the test: one with an item lacking id and counts, one empty.
    docs = [
        {"region": " US", "fetched_at": "2026-04-02T10:00:00Z", "page_token": "p1", "items": [
            {"id": "v1", "info": {"title": " T ", "channel_title": "C", "category_id": "24",
                                  "published_at": "2026-01-01T00:00:00Z", "duration": "PT1M"},
             "counts": {"views": "10", "comments": "1"}},
            {"id": None, "info": {"title": None}, "counts": {"views": ""}}]},
        {"region": "de", "items": []},
    ]
    for i, d in enumerate(docs):
        with open(f"{path}/page{i}.json", "w") as fh:
            json.dump(d, fh, indent=2)
    pages = read_bronze_api(spark, path)
    rows = standardize.api_pages_to_silver(pages).orderBy(F.col("video_id").asc_nulls_last()).collect()
    assert [(r.video_id, r.title, r.view_count, r.like_count, r.region) for r in rows] == [
        ("v1", "T", 10, None, "us"), (None, None, None, None, "us")]
    assert standardize.api_empty_responses(pages).count() == 1
    import datetime as dt
    assert {r.trending_date for r in rows} == {dt.date(2026, 4, 2)}


def test_category_reference_files(spark, scratch):
    path = _fresh(scratch, "cat")
    os.makedirs(path)
    with open(f"{path}/cats.jsonl", "w") as fh:
        for rec in ({"category_id": 1, "category_name": "Film", "region": "us", "assignable": True},
                    {"category_id": 1, "category_name": "Film ", "region": "gb", "assignable": False}):
            fh.write(json.dumps(rec) + "\n")
    from trendlake.operators.enrich import category_reference_load

    rows = category_reference_load(read_category_reference(spark, path)).collect()
    assert [tuple(r) for r in rows] == [(1, "Film", 2, True)]


def test_landing_time_is_utc_whatever_the_session_zone(spark, scratch):
    path = _fresh(scratch, "tz")
    os.makedirs(f"{path}/region=us")
    with open(f"{path}/region=us/a.jsonl", "w") as fh:
        fh.write('{"video_id": "x"}\n')
    utc = read_bronze_json(spark, path).first().landed_at
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = read_bronze_json(spark, path).first().landed_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_csv_file_with_reordered_columns_is_an_error(spark, scratch):
    import pytest

    path = _fresh(scratch, "csvorder")
    os.makedirs(f"{path}/region=us")
    names = list(RAW_CSV_TEXT_FIELDS)
    # A made-up file whose first two columns changed places.
    names[:2] = names[1::-1]
    with open(f"{path}/region=us/a.csv", "w") as fh:
        fh.write(",".join(names) + "\n" + ",".join("x" for _ in names) + "\n")
    with pytest.raises(Exception, match="header"):
        read_bronze_csv(spark, path).collect()


def test_every_json_line_keeps_its_number(spark):
    """Empty lines count, also at the end; a final line break starts no line. Files made up for the test."""
    files = {"a": '{"n":1}\n\n', "b": '{"n":1}\r\n{"n":2}\r\n', "c": "x", "d": "", "e": "\n", "f": "x\r\n\r\n"}
    frame = spark.createDataFrame([(n, "jp", None, v) for n, v in files.items()],
                                  "source_file string, region string, landed_at timestamp_ntz, value string")
    found = {}
    for r in numbered_lines(frame).orderBy("source_file", "line_no").collect():
        found.setdefault(r.source_file, []).append(r.body)
        assert r.line_no == len(found[r.source_file])
    assert found == {"a": ['{"n":1}', ""], "b": ['{"n":1}', '{"n":2}'], "c": ["x"], "e": [""], "f": ["x", ""]}
