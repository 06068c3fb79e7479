"""Refreshes that readers see as a whole or not at all.

Each refresh writes its Silver and Gold tables into the folder of its own
version. Once all are complete and the gate has passed, one row in
``publications`` makes the version current. A refresh that breaks off leaves
readers where they were. Started again with the same version, it keeps the
tables that it had finished. Older versions stay readable until their owner
removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import gold, quality, standardize
from trendlake.plans.builds import is_written, read_silver_output, run_concurrently
from trendlake.sinks.parquet import write_partitioned, write_silver
from trendlake.sources.silver import unify_sources

SILVER_TABLES = {"trending_silver_csv": "csv", "trending_silver_json": "json", "trending_silver_api": "api"}
TABLES = (*SILVER_TABLES, *gold.GOLD_TABLES)
PUBLICATIONS = "number bigint, version bigint"


def published_versions(spark: SparkSession, location: str) -> list[int]:
    """Every version that was made current, in order; the last one is what readers see."""
    try:
        return [r["version"] for r in sorted(spark.read.schema(PUBLICATIONS).parquet(f"{location}/publications").collect())]
    except AnalysisException:  # nothing has been published there yet
        return []


def publish(spark: SparkSession, location: str, version: int) -> None:
    """Make all tables of ``version`` current, by one small file."""
    number = len(published_versions(spark, location)) + 1
    spark.createDataFrame([(number, version)], PUBLICATIONS).coalesce(1).write.mode("append").parquet(f"{location}/publications")


def return_to_previous(spark: SparkSession, location: str) -> int | None:
    """Make the version current that readers had before the present one first appeared; returns it.

    None, and no change, if there was none.
    """
    versions = published_versions(spark, location)
    first = versions.index(versions[-1]) if versions else 0
    if not first:
        return None
    publish(spark, location, versions[first - 1])
    return versions[first - 1]


def read_table(spark: SparkSession, location: str, version: int, table: str) -> DataFrame:
    """One of :data:`TABLES` as a version holds it."""
    path = f"{location}/versions/{version}/{table}"
    return read_silver_output(spark, path) if table in SILVER_TABLES else spark.read.parquet(path)


def refresh_version(raw: Mapping[str, DataFrame], location: str, version: int, config: quality.GateConfig = quality.GateConfig(),
                    notify: quality.Notifier = quality.log_notice) -> str:
    """Build ``version`` from the landed tables ``raw`` and publish it if the gate passes; returns the verdict."""
    spark = next(iter(raw.values())).sparkSession
    at = lambda table: f"{location}/versions/{version}/{table}"

    def unfinished(steps: Mapping[str, Callable[[str], None]]) -> dict[str, Callable[[], None]]:
        return {t: (lambda path=at(t), step=step: step(path)) for t, step in steps.items() if not is_written(spark, at(t))}

    def write_json(path: str) -> None:
        # The quarantine first: a finished Silver table then implies both.
        lines = standardize.with_json_object(raw["raw_trending_json"])
        write_partitioned(standardize.malformed_json_lines(lines), at("json_quarantine"))
        write_silver(standardize.json_lines_to_silver(lines), path)

    run_concurrently(unfinished({
        "trending_silver_csv": lambda path: write_silver(standardize.csv_rows_to_silver(raw["raw_trending_csv"]), path),
        "trending_silver_json": write_json,
        "trending_silver_api": lambda path: write_silver(standardize.api_pages_to_silver(raw["raw_api_responses"]), path)}))
    silver = unify_sources({tag: read_table(spark, location, version, table) for table, tag in SILVER_TABLES.items()})
    verdict = quality.run_quality_gate(silver, config, notify)
    if verdict.status == "PASSED":
        run_concurrently(unfinished({"gold_base": lambda path: write_partitioned(gold.gold_base(silver), path)}))
        base = spark.read.parquet(at("gold_base"))
        rollups = {"trending_analytics": gold.trending_from_base, "channel_analytics": gold.channel_from_base,
                   "category_analytics": gold.category_from_base}
        run_concurrently(unfinished({t: (lambda path, build=build: write_partitioned(build(base), path)) for t, build in rollups.items()}))
        publish(spark, location, version)
    return verdict.status
