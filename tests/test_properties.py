"""Parsing and rounding rules against plain-Python versions, on generated values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlake.functions import clean_text, digits_as, iso_date, percent_of, round_half_up
from trendlake.functions.parsing import WHITE_SPACE

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Text built from digits, signs, letters, separators and every white-space character.
text = st.text(alphabet=st.sampled_from("0123456789-+.,aZé東 " + WHITE_SPACE), max_size=24)
texts = st.lists(st.one_of(st.none(), text), min_size=1, max_size=60)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def py_clean(v):
    if v is None:
        return None
    t = v.strip(WHITE_SPACE)
    return t or None


def py_digits(v, bits):
    t = py_clean(v)
    if t is None or not re.fullmatch(r"[0-9]+", t):
        return None
    n = int(t)
    return n if n < 2 ** (bits - 1) else None


def py_date(v):
    t = py_clean(v)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


@SETTINGS
@given(values=texts)
def test_clean_text(spark, values):
    assert run(spark, values, clean_text) == [py_clean(v) for v in values]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), text, st.integers(0, 2 ** 70).map(str)), min_size=1, max_size=60))
def test_digits(spark, values):
    assert run(spark, values, lambda c: digits_as(c, "bigint")) == [py_digits(v, 64) for v in values]
    assert run(spark, values, lambda c: digits_as(c, "int")) == [py_digits(v, 32) for v in values]


dates = st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), text, dates), min_size=1, max_size=60))
def test_iso_date(spark, values):
    assert run(spark, values, iso_date) == [py_date(v) for v in values]


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 12)), min_size=1, max_size=60))
def test_rounding_and_rates(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(round_half_up(F.col("n"), F.col("d")).alias("r"), percent_of(F.col("n"), F.col("d")).alias("p")).collect()
    for (n, d), row in zip(pairs, rows):
        exact = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == float(exact)
        assert row.p == n / d * 100
