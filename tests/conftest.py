"""Shared fixtures: one local Spark session, table roots of the test data, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from trendlake.session import RECOMMENDED_CONF

TABLES = ("silver_csv", "silver_json", "silver_api", "category_ref",
          "raw_trending_csv", "raw_trending_json", "raw_api_responses")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="trendlake-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder.master("local[4]").appName("trendlake-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def root_mid() -> str:
    return os.path.join(data_dir(), "sf0.01")


def duckdb_for(root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
