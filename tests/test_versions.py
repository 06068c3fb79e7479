"""Readers always see one complete version, whatever happens to a refresh."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from trendlake.operators import gold, quality
from trendlake.plans import versions
from trendlake.plans.incremental import ARRIVAL
from trendlake.sources import read_table
from trendlake.sources.silver import unify_sources

LENIENT = quality.GateConfig(max_null_percent=100.0)


def test_a_broken_refresh_changes_nothing_and_goes_on_later(spark, scratch, root_small):
    raw = {name: read_table(spark, root_small, name) for name in ARRIVAL}
    location = f"{scratch}/versions/{uuid.uuid4().hex}"
    assert versions.published_versions(spark, location) == [] and versions.return_to_previous(spark, location) is None
    part = {name: df.where(F.lower("region") == "us") for name, df in raw.items()}
    assert versions.refresh_version(part, location, 1, LENIENT) == "PASSED"
    assert versions.return_to_previous(spark, location) is None

    broken = {**raw, "raw_trending_json": raw["raw_trending_json"].withColumn("body", F.raise_error("made-up failure").cast("string"))}
    with pytest.raises(Exception, match="made-up failure"):
        versions.refresh_version(broken, location, 2, LENIENT)
    assert versions.published_versions(spark, location) == [1]

    # The finished tables are kept: their raw data could not be read again.
    gone = {name: df.withColumn("region", F.raise_error("read again").cast("string")) for name, df in raw.items()}
    resumed = {**gone, "raw_trending_json": raw["raw_trending_json"]}
    assert versions.refresh_version(resumed, location, 2, LENIENT) == "PASSED"
    assert versions.published_versions(spark, location) == [1, 2]
    stored = {t: versions.read_table(spark, location, 2, t) for t in versions.TABLES}
    assert stored["trending_silver_csv"].count() == raw["raw_trending_csv"].count()
    silver = unify_sources({tag: stored[t] for t, tag in versions.SILVER_TABLES.items()})
    for table, build in gold.GOLD_BUILDERS.items():
        assert_same_rows(stored[table].collect(), build(silver).collect(), table)

    assert versions.refresh_version(part, location, 3, quality.GateConfig(min_rows=10**12)) == "FAILED"
    assert versions.published_versions(spark, location) == [1, 2]
    assert versions.return_to_previous(spark, location) == 1 and versions.return_to_previous(spark, location) is None
    assert versions.published_versions(spark, location) == [1, 2, 1]
