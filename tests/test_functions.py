"""Column expressions on made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import (
    clean_text,
    digits_as,
    integral_from,
    iso_date,
    parse_object,
    percent_of,
    region_key,
    round_half_up,
    text_from,
    utc_millis_timestamp,
    utc_timestamp,
)
from trendlake.functions.json_fields import value_kind, value_text


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_trims_unicode_space_keeps_case(spark):
    got = one_col(spark, ["  Ab c ", "　東京 ", "", "   ", None, "\tx\n"], clean_text)
    assert got == ["Ab c", "東京", None, None, None, "x"]


def test_digits_rules(spark):
    vals = ["42", " 0042 ", "-5", "+5", "1,000", "N/A", "unknown", "", None, "9223372036854775807",
            "9223372036854775808", "٣"]
    assert one_col(spark, vals, lambda c: digits_as(c, "bigint")) == [
        42, 42, None, None, None, None, None, None, None, 9223372036854775807, None, None]
    assert one_col(spark, ["2147483647", "2147483648"], lambda c: digits_as(c, "int")) == [2147483647, None]


def test_iso_date_rejects_bad_calendar_days(spark):
    got = one_col(spark, ["2026-02-28", " 2026-12-31 ", "2026-02-30", "n/a", "", "2026-1-5", None], iso_date)
    assert got == [dt.date(2026, 2, 28), dt.date(2026, 12, 31), None, None, None, None, None]


def test_csv_publish_time_is_utc_wall_clock(spark):
    got = one_col(spark, ["2026-04-29T23:02:36.000Z", "2026-04-29T23:02:36.123Z", "2026-04-29T23:02:36Z",
                          "2026-02-30T00:00:00.000Z", "", None], utc_millis_timestamp)
    assert got == [dt.datetime(2026, 4, 29, 23, 2, 36), dt.datetime(2026, 4, 29, 23, 2, 36, 123000),
                   None, None, None, None]


def test_iso_timestamp_with_optional_fraction(spark):
    got = one_col(spark, ["2026-01-03T21:57:17Z", "2026-01-03T21:57:17.5Z", "2026-01-03T21:57:17.1234567Z",
                          "2026-01-03 21:57:17", "2026-01-03T21:57:17"], utc_timestamp)
    assert got == [dt.datetime(2026, 1, 3, 21, 57, 17), dt.datetime(2026, 1, 3, 21, 57, 17, 500000),
                   dt.datetime(2026, 1, 3, 21, 57, 17, 123456), None, None]


def test_region_key(spark):
    assert one_col(spark, [" US ", "jp", None], region_key) == ["us", "jp", None]


def test_json_fields_keep_their_kind(spark):
    bodies = [
        '{"v": 5, "t": "  hi ", "c": 7}',
        '{"v": "12", "t": 3, "c": "99999999999"}',
        '{"v": -3, "t": null, "c": 1.5}',
        '{"v": "-3", "t": "", "c": "7a"}',
        '{"v": 99999999999999999999, "t": "\\u00e9t\\u00e9"}',
        '{"t": "été"}',
        '{"v": 12.0, "t": "a", "c": 1e2, "t": "b"}',
    ]
    schema = T.StructType([T.StructField(n, T.VariantType()) for n in ("v", "t", "c")])
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_object("body", schema).alias("o"))
    field = lambda rule, name, *kind: rule(value_kind(F.col(f"o.{name}")), value_text(F.col(f"o.{name}")), *kind).alias(name)
    rows = df.select(field(integral_from, "v", "bigint"), field(text_from, "t"), field(integral_from, "c", "int")).collect()
    assert [tuple(r) for r in rows] == [
        (5, "hi", 7), (12, None, None), (-3, None, None), (None, None, None), (None, "été", None), (None, "été", None),
        (None, "b", None)]


def test_parse_object_rejects_non_objects(spark):
    bodies = ['{"a": 1}', '{"a": 1', "", "[1, 2]", '"s"', '{"a": 1} x', " {\"a\": 2} ", None]
    got = one_col(spark, bodies, lambda c: parse_object(c).isNotNull())
    assert got == [True, False, False, False, False, False, True, False]


def test_percent_uses_unrounded_double(spark):
    df = spark.createDataFrame([(7, 100), (1251, 25000), (0, 0)], "n long, d long")
    rows = df.select(percent_of(F.col("n"), F.col("d")).alias("p"),
                     round_half_up(F.col("n"), F.col("d")).alias("r")).collect()
    assert rows[0].p > 7.0 and rows[0].r == 7.0
    assert rows[1].p > 5.0 and rows[1].r == 5.0
    assert rows[2].p is None and rows[2].r is None


def test_round_half_up_on_exact_ties(spark):
    df = spark.createDataFrame([(107, 4000), (1, 8), (5, 200000)], "n long, d long")
    assert [r[0] for r in df.select(round_half_up(F.col("n"), F.col("d"))).collect()] == [2.68, 12.5, 0.0]


def test_json_fields_match_by_exact_name(spark):
    from trendlake.operators import standardize

    # Made-up landed lines for the test.
    raw = spark.createDataFrame(
        [("f", 1, " JP ", None, '{"Title": "x", "VIEW_COUNT": 3, "etag": "e1"}'),
         ("f", 2, "jp", None, '{"title": "y", "Title": "x", "view_count": 3, "extra": {"a": 1}}')],
        "source_file string, line_no long, region string, landed_at timestamp_ntz, body string")
    rows = standardize.json_lines_to_silver(standardize.with_json_object(raw)).collect()
    assert [(r.title, r.view_count, r.region) for r in rows] == [(None, None, "jp"), ("y", 3, "jp")]


def test_only_exactly_one_json_object_is_parsed(spark):
    """Bodies made up for the test."""
    from pyspark.sql import functions as F

    from trendlake.functions.json_fields import parse_object

    bodies = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, '{}': True, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False,
              '{"a":1,"a":2}': True, '{"x":{"a":1,"a":2}}': True, '{"a":1}],"w":[{"b":2}': False, '{"a":1}],"list":[{"b":2}': False,
              "{'a':1}": False, '{"a":NaN}': False, '{"a":1,}': False, 'null': False, '5': False,
              '{"a":1} junk}': False, '{"a":1}] [{}': False, '[{"a":1}]': False, '': False, '{"a":': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", parse_object("body").isNotNull().alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies


def test_second_sixty_is_no_time(spark):
    from trendlake.functions.parsing import utc_millis_timestamp

    rows = spark.createDataFrame([("2026-01-02T10:00:59.000Z",), ("2026-01-02T10:00:60.000Z",)], "t string")
    assert [r[0] is None for r in rows.select(utc_millis_timestamp("t")).collect()] == [False, True]
