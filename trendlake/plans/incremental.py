"""A refresh that handles only what has landed since the last one.

Everything lives under one location, in a folder for each run:

- ``silver/silver_<source>/run=N/year=/month=/day=``: the Silver rows that run N
  converted, late ones in the folder of their trending day
- ``measures/gate/run=N`` and ``measures/regions/run=N``: what the quality gate
  needs to know of these rows, and how many there are in each region
- ``gold/<table>/run=N``: the Gold rows of the regions that run N touched, and
  ``gold/base``, the fold of Silver that they were rolled up from
- ``runs``: one row for each finished run

A region's Gold is what the last finished run that touched it wrote. The row in
``runs`` is written last, so readers see all of a run or nothing of it, and a
run that failed is simply started again: it replaces its own folders. Older
folders stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators import gold, quality, standardize
from trendlake.operators.enrich import sized_broadcast
from trendlake.plans.builds import SILVER_WRITE_SCHEMA, run_concurrently
from trendlake.sinks.parquet import write_partitioned, write_silver
from trendlake.sources.silver import unify_sources
from trendlake.sources.tables import scan_parquet

#: When a row of each landed table arrived.
ARRIVAL = {"raw_trending_csv": "landed_at", "raw_trending_json": "landed_at", "raw_api_responses": "stored_at"}
RUNS = "run_no bigint, landed_before timestamp_ntz, gate_status string, gold_run bigint"
STAGED_SCHEMA = T.StructType([*SILVER_WRITE_SCHEMA.fields, T.StructField("run", T.LongType())])


def finished_runs(spark: SparkSession, location: str) -> list[Row]:
    """The finished runs in order: until when their rows landed, the gate's verdict, and the last run that Gold holds."""
    try:
        return sorted(spark.read.schema(RUNS).parquet(f"{location}/runs").collect())
    except AnalysisException:  # nothing has finished there yet
        return []


def silver_of_runs(spark: SparkSession, location: str, after: int, last: int) -> DataFrame:
    """Unified Silver that the runs after ``after``, up to ``last``, have added."""
    return unify_sources({tag: scan_parquet(spark, f"{location}/silver/silver_{tag}", STAGED_SCHEMA).where(F.col("run").between(after + 1, last))
                          for tag in ("csv", "json", "api")})


def _same_region(left: DataFrame, right: DataFrame, *more, how: str = "inner") -> DataFrame:
    """Rows of ``left`` whose region is in ``right``, NULL being a region."""
    condition = F.col("region").eqNullSafe(F.col("_region"))
    for extra in more:
        condition = condition & extra
    return left.join(sized_broadcast(right), condition, how)


def gold_after_run(spark: SparkSession, location: str, table: str, run_no: int) -> DataFrame:
    """Gold ``table`` (or ``base``) as readers saw it after run ``run_no``."""
    regions = spark.read.parquet(f"{location}/gold/trending_analytics").where(F.col("run") <= run_no)
    latest = regions.groupBy(F.col("region").alias("_region")).agg(F.max("run").alias("_run"))
    stored = spark.read.parquet(f"{location}/gold/{table}").where(F.col("run") <= run_no)
    return _same_region(stored, latest, F.col("run") == F.col("_run")).drop("run", "_run", "_region")


def _update_gold(silver: DataFrame, location: str, run_no: int, held: int) -> None:
    """Fold new Silver rows into the base of their regions, and roll these regions up again."""
    spark = silver.sparkSession
    new = f"{location}/gold/new_base/run={run_no}"
    write_partitioned(gold.gold_base(silver), new)
    parts = spark.read.parquet(new)
    if held:
        touched = parts.select(F.col("region").alias("_region")).distinct()
        parts = parts.unionByName(_same_region(gold_after_run(spark, location, "base", held), touched, how="left_semi"))
    write_partitioned(gold.merged_base(parts), f"{location}/gold/base/run={run_no}")
    base = spark.read.parquet(f"{location}/gold/base/run={run_no}")
    tables = {"trending_analytics": gold.trending_from_base, "channel_analytics": gold.channel_from_base,
              "category_analytics": gold.category_from_base}
    run_concurrently({name: (lambda n=name, build=build: write_partitioned(build(base), f"{location}/gold/{n}/run={run_no}"))
                      for name, build in tables.items()})


def refresh_new_landings(raw: Mapping[str, DataFrame], location: str, until: dt.datetime | None = None,
                         config: quality.GateConfig = quality.GateConfig(),
                         notify: quality.Notifier = quality.log_notice) -> int:
    """Take in the rows that landed since the last finished run and before ``until``; returns the run's number.

    Only these rows are converted. The gate judges all Silver so far by adding
    up what was measured in each run. When it passes, Gold takes in all rows
    that it lacks, those of runs that failed the gate included, and only the
    regions of such rows are written. Without ``until``, all rows that are there now are taken.
    """
    spark = next(iter(raw.values())).sparkSession
    runs = finished_runs(spark, location)
    run_no, held = len(runs) + 1, runs[-1]["gold_run"] if runs else 0
    if until is None:
        ends = [raw[name].agg(F.max(column)).first()[0] for name, column in ARRIVAL.items()]
        until = max([e for e in ends if e is not None], default=dt.datetime(1970, 1, 1)) + dt.timedelta(microseconds=1)
    since = runs[-1]["landed_before"] if runs else None

    def landed(name: str) -> DataFrame:
        arrival = F.col(ARRIVAL[name])
        rows = raw[name].where(arrival < F.lit(until).cast("timestamp_ntz"))
        return rows if since is None else rows.where(arrival >= F.lit(since).cast("timestamp_ntz"))

    lines = standardize.with_json_object(landed("raw_trending_json"))
    at = lambda name: f"{location}/silver/{name}/run={run_no}"
    run_concurrently({
        "csv": lambda: write_silver(standardize.csv_rows_to_silver(landed("raw_trending_csv")), at("silver_csv")),
        "json": lambda: write_silver(standardize.json_lines_to_silver(lines), at("silver_json")),
        "quarantine": lambda: write_partitioned(standardize.malformed_json_lines(lines), at("json_quarantine")),
        "api": lambda: write_silver(standardize.api_pages_to_silver(landed("raw_api_responses")), at("silver_api"))})

    new = silver_of_runs(spark, location, run_no - 1, run_no)
    measures = {"gate": quality.gate_metrics(new, config), "regions": new.groupBy("region").agg(F.count(F.lit(1)).alias("new_rows"))}
    run_concurrently({name: (lambda n=name, rows=rows: write_partitioned(rows, f"{location}/measures/{n}/run={run_no}"))
                      for name, rows in measures.items()})
    so_far = spark.read.parquet(f"{location}/measures/gate").where(F.col("run") <= run_no).drop("run")
    verdict = quality.run_quality_gate(new, config, notify, metrics=quality.combined_metrics(so_far))
    if verdict.status == "PASSED":
        _update_gold(silver_of_runs(spark, location, held, run_no), location, run_no, held)
        held = run_no
    spark.createDataFrame([(run_no, until, verdict.status, held)], RUNS).coalesce(1).write.mode("append").parquet(f"{location}/runs")
    return run_no


def run_report(spark: SparkSession, location: str) -> DataFrame:
    """What each finished run did to each region of Silver, and the Gold that readers had after it.

    One row per ``run_no`` and ``region`` seen so far: ``new_rows``, ``updated``
    (the region's Gold was written), the regional totals (NULL while Gold lacks
    the region), ``channel_rows``, ``category_rows`` and ``gate_status``.
    """
    runs, reports, held = finished_runs(spark, location), [], 0
    counts = spark.read.parquet(f"{location}/measures/regions")
    totals = ("total_rows", "unique_videos", "total_views")
    measures = ("new_rows", "lacking", "channel_rows", "category_rows", *totals)
    for run in runs:
        run_no = run["run_no"]
        parts = [counts.where(F.col("run") <= run_no).select("region", F.when(F.col("run") == run_no, F.col("new_rows")).alias("new_rows"),
                                                             F.when(F.col("run") > held, F.col("new_rows")).alias("lacking"))]
        if run["gold_run"]:
            stored = {t: gold_after_run(spark, location, t, run["gold_run"]) for t in gold.GOLD_TABLES}
            parts += [stored["trending_analytics"].select("region", *totals),
                      stored["channel_analytics"].groupBy("region").agg(F.count(F.lit(1)).alias("channel_rows")),
                      stored["category_analytics"].groupBy("region").agg(F.count(F.lit(1)).alias("category_rows"))]
        stacked = parts[0]
        for part in parts[1:]:
            stacked = stacked.unionByName(part, allowMissingColumns=True)
        for name in measures:
            if name not in stacked.columns:
                stacked = stacked.withColumn(name, F.lit(None).cast("bigint"))
        found = stacked.groupBy("region").agg(*(F.sum(m).cast("bigint").alias(m) for m in measures))
        zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        passed = run["gate_status"] == "PASSED"
        reports.append(found.select(
            F.lit(run_no).cast("bigint").alias("run_no"), "region", zero("new_rows"),
            (F.lit(passed) & (F.coalesce("lacking", F.lit(0)) > 0)).alias("updated"), *totals, zero("channel_rows"), zero("category_rows"),
            F.lit(run["gate_status"]).alias("gate_status")))
        held = run["gold_run"]
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report
