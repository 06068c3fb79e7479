"""Jobs that write: Bronze to Silver, dated Silver, Gold, the gated refresh and
the end-to-end refresh.

Each job comes in two forms: one taking DataFrames and explicit output
locations, and a ``(spark, root)`` form that reads a table root and writes under
a fresh run folder of the session's shared folder (see
:mod:`trendlake.plans.workspace`). A sink's job returns what it reads back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators import cleaning, enrich, gold, quality, standardize, videos
from trendlake.plans.workspace import fresh_database, run_dir, use_database
from trendlake.schemas import DATED_SILVER_COLUMNS, UNIFIED_SILVER_SCHEMA
from trendlake.sinks.parquet import (
    DATE_PARTS,
    read_gold,
    recover_partitions,
    register_partitioned_table,
    write_buckets,
    write_days,
    write_gold,
    write_partitioned,
    write_silver,
)
from trendlake.sources import bronze
from trendlake.sources.silver import conform_source, stored_silver, unified_silver, unify_sources
from trendlake.sources.tables import read_table, scan_parquet

SILVER_WRITE_SCHEMA = T.StructType(
    [f for f in UNIFIED_SILVER_SCHEMA.fields] + [T.StructField(p, T.StringType()) for p in DATE_PARTS]
)


def read_silver_output(spark: SparkSession, path: str, first_day: str | None = None,
                       last_day: str | None = None) -> DataFrame:
    """Silver rows written by :func:`write_silver`, in canonical column order.

    ``first_day`` / ``last_day`` ('yyyy-MM-dd', inclusive) keep one range of
    trending days. The range is stated on the year / month / day folders, so
    Spark lists and reads only the folders inside it; rows without a date
    live in the NULL folder and are left out by any range.
    """
    df = scan_parquet(spark, path, SILVER_WRITE_SCHEMA)
    if first_day is not None or last_day is not None:
        day = F.concat_ws("-", "year", "month", "day")
        if first_day is not None:
            df = df.where(day >= first_day)
        if last_day is not None:
            df = df.where(day <= last_day)
    return df.select(*DATED_SILVER_COLUMNS)


def run_concurrently(steps: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from parallel threads and wait for all of them.

    Spark schedules the jobs side by side, so small writes do not wait for
    one another; on a busy cluster they simply share the executors. The first
    failure is raised after every job has finished.
    """
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        wait(futures.values())
    return {name: f.result() for name, f in futures.items()}


# --- Bronze to Silver ---------------------------------------------------------

def csv_to_silver(raw: DataFrame, silver_path: str) -> DataFrame:
    """Standardise landed CSV rows and replace the Silver csv dataset at ``silver_path``."""
    write_silver(standardize.csv_rows_to_silver(raw), silver_path)
    return read_silver_output(raw.sparkSession, silver_path)


def json_to_silver(raw: DataFrame, silver_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed JSON lines: valid ones replace Silver json at ``silver_path``, the rest
    replace the quarantine at ``quarantine_path``. The two writes run side by side."""
    parsed = standardize.with_json_object(raw)
    run_concurrently({
        "silver": lambda: write_silver(standardize.json_lines_to_silver(parsed), silver_path),
        "quarantine": lambda: write_partitioned(standardize.malformed_json_lines(parsed), quarantine_path),
    })
    return read_silver_output(raw.sparkSession, silver_path)


def api_to_silver(pages: DataFrame, silver_path: str) -> DataFrame:
    """Flatten stored API pages and replace the Silver api dataset at ``silver_path``."""
    write_silver(standardize.api_pages_to_silver(pages), silver_path)
    return read_silver_output(pages.sparkSession, silver_path)


def csv_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV rows of a table root to Silver csv, written by day under a fresh run folder."""
    out = run_dir(spark, "csv_bronze_to_silver")
    return csv_to_silver(read_table(spark, root, "raw_trending_csv"), f"{out}/silver_csv")


def json_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines of a table root to Silver json plus the quarantine."""
    out = run_dir(spark, "json_bronze_to_silver")
    return json_to_silver(read_table(spark, root, "raw_trending_json"), f"{out}/silver_json",
                          f"{out}/json_quarantine")


def api_bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Stored API pages of a table root to Silver api, one row per listed item."""
    out = run_dir(spark, "api_bronze_to_silver")
    return api_to_silver(read_table(spark, root, "raw_api_responses"), f"{out}/silver_api")


def landed_files_to_silver(spark: SparkSession, landing: str, location: str) -> DataFrame:
    """Landed files to typed Silver rows of all sources, with category names.

    ``landing`` holds ``csv``, ``json`` and ``api`` with their ``region=xx`` folders
    (API documents one per line), and ``category_ref``. Silver and the
    quarantine of malformed JSON lines are written below ``location``; the
    landed files are only read.
    """
    sources = {
        "csv": csv_to_silver(bronze.read_bronze_csv(spark, f"{landing}/csv"), f"{location}/silver_csv"),
        "json": json_to_silver(bronze.read_bronze_json(spark, f"{landing}/json"), f"{location}/silver_json", f"{location}/json_quarantine"),
        "api": api_to_silver(bronze.read_bronze_api(spark, f"{landing}/api", one_per_line=True), f"{location}/silver_api")}
    names = enrich.category_reference_load(bronze.read_category_reference(spark, f"{landing}/category_ref"))
    return enrich.enrich_categories(unify_sources(sources), names)


# --- dated Silver -------------------------------------------------------------

def dated_silver_write(silver: DataFrame, name: str, path: str) -> DataFrame:
    """Write Silver partitioned by year / month / day of ``trending_date`` (text values),
    register it as table ``name`` over ``path``, discover its partitions, and return
    the rows stored per partition, read back from the table."""
    spark = silver.sparkSession
    write_silver(silver, path)
    register_partitioned_table(spark, name, path, SILVER_WRITE_SCHEMA, DATE_PARTS)
    recover_partitions(spark, name)
    return spark.table(name).groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("row_count"))


def silver_dated_write(spark: SparkSession, root: str) -> DataFrame:
    """Unified Silver of a table root written by day, registered, and counted per partition."""
    out = run_dir(spark, "silver_dated_write")
    db = fresh_database(spark, "silver", f"{out}/catalog")
    return dated_silver_write(unified_silver(spark, root), f"{db}.trending_silver_dated", f"{out}/silver_dated")


def clean_silver(spark: SparkSession, root: str) -> DataFrame:
    """One row per video, region and trending day, written by day under a fresh run folder; unified Silver stays as it is."""
    path = f"{run_dir(spark, 'clean_silver')}/silver_clean"
    rows = videos.clean_silver(unified_silver(spark, root))
    write_silver(rows, path)
    return scan_parquet(spark, path, T.StructType([*rows.schema.fields, *(T.StructField(p, T.StringType()) for p in DATE_PARTS)])).drop(*DATE_PARTS)


def reload_days(raw: Mapping[str, DataFrame], location: str, first_day: str, last_day: str) -> None:
    """Replace the trending days from ``first_day`` to ``last_day`` ('yyyy-MM-dd') in the Silver tables at ``location``.

    All landed rows of these days are taken, whenever they landed. Only the
    folders of the days are written, so other days and rows without a day
    stay as stored. Landed data only grows, so a day never becomes empty.
    """
    rows = {"silver_csv": standardize.csv_rows_to_silver(raw["raw_trending_csv"]),
            "silver_json": standardize.json_lines_to_silver(standardize.with_json_object(raw["raw_trending_json"])),
            "silver_api": standardize.api_pages_to_silver(raw["raw_api_responses"])}
    run_concurrently({name: (lambda name=name, df=df: write_days(df.where(F.col("trending_date").between(first_day, last_day)),
                                                                 f"{location}/{name}")) for name, df in rows.items()})


# --- Gold ---------------------------------------------------------------------

def build_gold_table(silver: DataFrame, table: str, database: str, location: str) -> DataFrame:
    """Build one Gold table from Silver, replace it at ``location`` and return its scan."""
    built = gold.GOLD_BUILDERS[table](silver)
    return write_gold(built, f"{database}.{table}", f"{location}/{table}")


def _gold_job(spark: SparkSession, root: str, table: str) -> DataFrame:
    return build_gold_table(unified_silver(spark, root), table, use_database(spark), run_dir(spark, table))


def trending_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Regional Gold table built from a table root, written, registered and read back."""
    return _gold_job(spark, root, "trending_analytics")


def channel_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Channel-region Gold table built from a table root, written, registered and read back."""
    return _gold_job(spark, root, "channel_analytics")


def category_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Category-region Gold table built from a table root, written, registered and read back."""
    return _gold_job(spark, root, "category_analytics")


def _table_rows(spark: SparkSession, name: str) -> int:
    return spark.table(name).count() if spark.catalog.tableExists(name) else 0


def gated_gold(silver: DataFrame, database: str, location: str,
               config: quality.GateConfig = quality.GateConfig(),
               notify: quality.Notifier = quality.log_notice, metrics: DataFrame | None = None) -> DataFrame:
    """Run the quality gate, then rebuild all three Gold tables only on PASSED.

    On FAILED or ERROR nothing is written and Gold stays as it was. The Silver
    base aggregation is kept on the executors until all three tables have
    rolled up from it, so Silver is scanned once for the gate and once for
    Gold; what a lost executor held is computed again. With ``metrics``,
    measured before, the gate needs no scan. Returns one row per table: rebuilt
    or not, rows held after the run, and the gate's verdict.
    """
    spark = silver.sparkSession
    verdict = quality.run_quality_gate(silver, config, notify, metrics=metrics)
    rebuilt = verdict.status == "PASSED"
    if rebuilt:
        base = gold.gold_base(silver).persist(StorageLevel.DISK_ONLY)
        base.count()
        builders = {
            "trending_analytics": gold.trending_from_base,
            "channel_analytics": gold.channel_from_base,
            "category_analytics": gold.category_from_base,
        }
        try:
            run_concurrently({table: (lambda t=table, b=build: write_gold(b(base), f"{database}.{t}", f"{location}/{t}"))
                              for table, build in builders.items()})
        finally:
            base.unpersist()
    rows = [(t, rebuilt, _table_rows(spark, f"{database}.{t}"), verdict.status) for t in gold.GOLD_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rebuilt", T.BooleanType()),
                           T.StructField("row_count", T.LongType()), T.StructField("gate_status", T.StringType())])
    return spark.createDataFrame(rows, schema)


VIDEO_KEYS = ("video_id", "region")
VIDEO_BUCKETS = 64


def silver_by_video(silver: DataFrame, name: str, path: str, buckets: int = VIDEO_BUCKETS) -> DataFrame:
    """Silver stored in buckets of videos within regions, for jobs that fold sightings again and again.

    The latest sighting of each video and the Gold base both group by these
    keys, so over this table neither shuffles. Choose ``buckets`` so that one
    holds some hundred megabytes.
    """
    return write_buckets(silver, name, path, VIDEO_KEYS, buckets)


def latest_sightings_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The latest sighting of each video in each region, from Silver stored in buckets of videos."""
    out = run_dir(spark, "silver_by_video")
    db = fresh_database(spark, "silver", f"{out}/catalog")
    stored = silver_by_video(unified_silver(spark, root), f"{db}.silver_by_video", f"{out}/silver_by_video")
    return cleaning.latest_observation_per_video(stored)


def gated_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The gated Gold refresh over a table root, starting from no Gold tables."""
    out = run_dir(spark, "gated_gold_refresh")
    db = fresh_database(spark, "gold", f"{out}/catalog")
    return gated_gold(stored_silver(spark, root), db, f"{out}/gold")


# --- raw to Gold --------------------------------------------------------------

def is_written(spark: SparkSession, path: str) -> bool:
    """True when a finished Spark write left its ``_SUCCESS`` marker at ``path``.

    Opening the marker as a text dataset only lists it; a missing path fails
    at once.
    """
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def refresh_from_raw(raw: Mapping[str, DataFrame], location: str, database: str,
                     config: quality.GateConfig = quality.GateConfig(),
                     notify: quality.Notifier = quality.log_notice, run_id: str | None = None) -> DataFrame:
    """Raw landed data to Silver, the quality gate, then Gold when the gate passes.

    ``raw`` holds ``raw_trending_csv``, ``raw_trending_json`` and
    ``raw_api_responses``, and optionally ``category_ref``, which becomes the
    category lookup (one row per id) beside Silver. Every step replaces its
    output in full and takes in whatever has landed since. To go on with an
    interrupted run over the same raw data, give its ``run_id`` again: a Silver
    step that this very run has finished is reused and reported as ``RESUMED``.
    What other runs left in ``location`` is always written anew. The gate's
    measures are taken while Silver is written and kept with each finished
    step, so Silver is not read for the gate.
    Returns one row per step with its rows and status.
    """
    spark = next(iter(raw.values())).sparkSession
    paths = {"csv": f"{location}/silver/silver_csv", "json": f"{location}/silver/silver_json",
             "api": f"{location}/silver/silver_api"}
    lookup_path = f"{location}/silver/category_lookup"
    steps = []
    empty = spark.createDataFrame([], UNIFIED_SILVER_SCHEMA)
    measured = not quality.missing_columns(empty, config.read_columns())

    def silver_step(tag: str, rows: DataFrame) -> DataFrame:
        """Write one source and return what the gate needs to know of it."""
        found = write_silver(conform_source(rows, tag), paths[tag], measures=quality.gate_measures(config) if measured else ())
        if not found:
            return spark.range(0)
        schema = quality.gate_metrics(empty, config).schema
        return spark.createDataFrame([tuple(found[name] for name in schema.names)], schema).coalesce(1)

    def csv_step():
        return silver_step("csv", standardize.csv_rows_to_silver(raw["raw_trending_csv"]))

    def json_step():
        # The quarantine first: a committed Silver json then implies both are done.
        parsed = standardize.with_json_object(raw["raw_trending_json"])
        write_partitioned(standardize.malformed_json_lines(parsed), f"{location}/silver/json_quarantine")
        return silver_step("json", standardize.json_lines_to_silver(parsed))

    def api_step():
        return silver_step("api", standardize.api_pages_to_silver(raw["raw_api_responses"]))

    def lookup_step():
        write_partitioned(enrich.category_reference_load(raw["category_ref"]), lookup_path)
        return spark.range(0)

    steps_of = {"csv": (csv_step, paths["csv"]), "json": (json_step, paths["json"]), "api": (api_step, paths["api"])}
    if "category_ref" in raw:
        steps_of["lookup"] = (lookup_step, lookup_path)
    run_id = run_id or uuid.uuid4().hex

    def finish(step: Callable[[], DataFrame], path: str) -> None:
        # The mark lies inside the step's output, so whoever writes that anew removes it too.
        step().write.parquet(f"{path}/_finished_by_{run_id}")

    pending = {tag: (lambda s=step, p=path: finish(s, p)) for tag, (step, path) in steps_of.items()
               if not is_written(spark, f"{path}/_finished_by_{run_id}")}
    run_concurrently(pending)
    sources = {tag: read_silver_output(spark, p).drop("source_format") for tag, p in paths.items()}
    for tag, df in sources.items():
        steps.append((f"silver_{tag}", df.count(), "WRITTEN" if tag in pending else "RESUMED"))
    if "category_ref" in raw:
        steps.append(("category_lookup", spark.read.parquet(lookup_path).count(),
                      "WRITTEN" if "lookup" in pending else "RESUMED"))
    silver = unify_sources(sources)
    metrics = None
    if measured:
        marks = [spark.read.parquet(f"{p}/_finished_by_{run_id}") for p in paths.values()]
        metrics = quality.combined_metrics(reduce(DataFrame.unionByName, marks))
    outcome = gated_gold(silver, database, f"{location}/gold", config, notify, metrics).collect()
    for r in outcome:
        steps.append((r["table_name"], r["row_count"], "REBUILT" if r["rebuilt"] else f"SKIPPED_{r['gate_status']}"))
    schema = T.StructType([T.StructField("step", T.StringType()), T.StructField("row_count", T.LongType()),
                           T.StructField("status", T.StringType())])
    return spark.createDataFrame(steps, schema)


def end_to_end_refresh(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Raw landed tables of a table root to Silver, the gate, and Gold when it passes.

    A run that was given a ``run_id`` goes on from its finished steps when it is started again with the same one.
    """
    out = run_dir(spark, "end_to_end_refresh", run_id)
    db = fresh_database(spark, "gold", f"{out}/catalog")
    raw = {n: read_table(spark, root, n)
           for n in ("raw_trending_csv", "raw_trending_json", "raw_api_responses", "category_ref")}
    return refresh_from_raw(raw, out, db, run_id=run_id)


def gold_refresh_idempotence(spark: SparkSession, root: str) -> DataFrame:
    """Refresh twice over the same raw data and report, per Gold table, whether the second run changed a row.

    The second run takes the Silver data that the first one wrote, then runs
    the gate and replaces the Gold tables again. The first run's tables are
    copied before that, so that all columns of both can be compared. A table
    that the gate kept from being built has no rows in either run.
    """
    out = run_dir(spark, "gold_refresh_idempotence")
    db = fresh_database(spark, "gold", f"{out}/catalog")
    raw = {n: read_table(spark, root, n) for n in ("raw_trending_csv", "raw_trending_json", "raw_api_responses")}

    def refresh() -> tuple[str, dict[str, DataFrame]]:
        status = {r["step"]: r["status"] for r in refresh_from_raw(raw, out, db, run_id="both").collect()}
        verdict = status[gold.GOLD_TABLES[0]].removeprefix("SKIPPED_").replace("REBUILT", "PASSED")
        return verdict, {t: read_gold(spark, f"{db}.{t}") for t in gold.GOLD_TABLES
                         if spark.catalog.tableExists(f"{db}.{t}")}

    _, built = refresh()
    run_concurrently({t: (lambda t=t, rows=rows: write_partitioned(rows, f"{out}/first_run/{t}"))
                      for t, rows in built.items()})
    first = {t: spark.read.parquet(f"{out}/first_run/{t}") for t in built}
    verdict, second = refresh()
    found = []
    for t in gold.GOLD_TABLES:
        counts = (0, 0, 0)
        if t in second:
            counts = gold.build_changes(first.get(t, second[t].limit(0)), second[t], gold.GOLD_KEYS[t]).first()
        found.append((t, verdict, *counts, counts[2] > 0))
    return spark.createDataFrame(found, "table_name string, gate_status string, first_row_count bigint, "
                                        "second_row_count bigint, changed_rows bigint, changed boolean")
