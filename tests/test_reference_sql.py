"""Every job that has reference SQL returns exactly what the SQL states, on real tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, duckdb_for
from tests.helpers import assert_same_rows
from trendlake.jobs import JOBS
from trendlake.plans.reference_sql import reference_sql

SQL = reference_sql()
COMPARED = sorted(n for n in SQL if n in JOBS)


@pytest.fixture(scope="module")
def duck(root_mid):
    return duckdb_for(root_mid)


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duckdb_for(odd_root)


@pytest.mark.parametrize("name", COMPARED)
def test_job_matches_reference_sql(spark, root_mid, duck, name):
    result = JOBS[name](spark, root_mid)
    expected = duck.sql(SQL[name])
    assert result.columns == list(expected.columns), name
    assert_same_rows(result.collect(), expected.fetchall(), name)


@pytest.mark.parametrize("name", COMPARED)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, name):
    result = JOBS[name](spark, odd_root)
    expected = duck_odd.sql(SQL[name])
    assert_same_rows(result.collect(), expected.fetchall(), name)
