"""Data-quality checks and the five-check gate over unified Silver.

All measures of the gate come from **one** aggregation, so the gate scans the
data once however many checks it runs; every check is then a column
expression over that single row. A failing check never stops the others.
The schema check reads only ``df.columns`` on the driver and no data row.
"""

from __future__ import annotations

import logging
from functools import reduce
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.stats import percent_of, round_half_up
from trendlake.schemas import SILVER_COLUMNS

log = logging.getLogger("trendlake.quality")

CHECK_NAMES = ("row_count", "schema", "null_percentage", "value_range", "source_coverage")


@dataclass(frozen=True)
class GateConfig:
    """Thresholds and expectations of the quality gate."""

    min_rows: int = 10
    max_null_percent: float = 5.0
    null_columns: Sequence[str] = ("video_id", "title", "region")
    range_column: str = "view_count"
    range_minimum: int = 0
    expected_columns: Sequence[str] = SILVER_COLUMNS
    expected_sources: Sequence[str] = ("csv", "json", "api")
    source_column: str = "source_format"

    def read_columns(self) -> list[str]:
        """Columns the data checks read; a missing one makes the verdict ERROR."""
        return list(dict.fromkeys([*self.null_columns, self.range_column, self.source_column]))


DETAIL_SCHEMA = T.StructType(
    [T.StructField("check_name", T.StringType()), T.StructField("passed", T.BooleanType()),
     T.StructField("message", T.StringType())]
)

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("status", T.StringType()), T.StructField("quality_passed", T.BooleanType()),
     T.StructField("checks_passed", T.LongType()), T.StructField("checks_total", T.LongType()),
     T.StructField("failed_checks", T.StringType()), T.StructField("error", T.StringType())]
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _sorted_csv(values: Sequence[str]) -> str:
    return ",".join(sorted(values))


def missing_columns(df: DataFrame, expected: Sequence[str] = SILVER_COLUMNS) -> list[str]:
    """Expected names absent from ``df``, exact case, sorted; extra columns are ignored."""
    present = set(df.columns)
    return sorted(c for c in set(expected) if c not in present)


# ---------------------------------------------------------------------------
# Single checks, each a small DataFrame.
# ---------------------------------------------------------------------------

def check_row_count(df: DataFrame, minimum: int = 10) -> DataFrame:
    """Passes when the data has at least ``minimum`` rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(minimum).cast("bigint").alias("threshold"),
        (F.col("row_count") >= minimum).alias("passed"),
    )


def check_schema(df: DataFrame, expected: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Passes when no expected column is missing; reads the schema only."""
    missing = _sorted_csv(missing_columns(df, expected))
    return _spark(df).range(1).select(
        F.lit(missing).alias("missing_columns"), F.lit(missing == "").alias("passed")
    )


def check_source_schemas(sources: dict[str, DataFrame], expected: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """:func:`check_schema` for each source before the union, by source tag.

    The union pads a column a source lacks with NULLs, so a check on unified
    Silver alone cannot see that a source never had it; ``source_format`` is
    not expected of a source, the union adds it.
    """
    wanted = [c for c in expected if c != "source_format"]
    rows = [(tag, _sorted_csv(missing_columns(df, wanted))) for tag, df in sources.items()]
    spark = _spark(next(iter(sources.values())))
    schema = T.StructType([T.StructField("source_format", T.StringType()),
                           T.StructField("missing_columns", T.StringType())])
    return spark.createDataFrame(rows, schema).withColumn("passed", F.col("missing_columns") == "")


def check_null_percentage(df: DataFrame, columns: Sequence[str] = ("video_id", "title", "region"),
                          max_percent: float = 5.0) -> DataFrame:
    """Per column: NULL count, rounded NULL percentage, and whether the unrounded rate is within the limit.

    On empty input the percentages are NULL and every column fails.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])),
    )
    return stacked.select(
        "column_name", "null_count",
        round_half_up(F.col("null_count"), F.col("_rows")).alias("null_percentage"),
        F.coalesce(percent_of(F.col("null_count"), F.col("_rows")) <= max_percent, F.lit(False)).alias("passed"),
    )


def check_value_ranges(df: DataFrame, column: str = "view_count", minimum: int = 0) -> DataFrame:
    """Counts rows below ``minimum``; NULL and the minimum itself are valid."""
    return df.where(F.col(column) < minimum).agg(F.count(F.lit(1)).alias(f"invalid_{column}")).select(
        f"invalid_{column}", (F.col(f"invalid_{column}") == 0).alias("passed")
    )


def _found_sources(column: str) -> Column:
    return F.array_sort(F.collect_set(F.lower(F.col(column))))


def _missing_sources(found: Column, expected: Sequence[str]) -> Column:
    return F.array_sort(F.array_except(F.array(*[F.lit(s) for s in sorted(expected)]), found))


def check_source_coverage(df: DataFrame, expected: Sequence[str] = ("csv", "json", "api"),
                          column: str = "source_format") -> DataFrame:
    """Passes when every expected source occurs, ignoring case; extra sources pass."""
    found = df.agg(_found_sources(column).alias("_found"))
    return found.select(
        F.array_join("_found", ",").alias("sources_found"),
        F.array_join(_missing_sources(F.col("_found"), expected), ",").alias("missing_sources"),
    ).withColumn("passed", F.col("missing_sources") == "")


def key_repeats(df: DataFrame, key: str = "video_id") -> DataFrame:
    """Per key value (NULL one value): its rows. Pre-aggregated on the map side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def check_unique_key(df: DataFrame, key: str = "video_id") -> DataFrame:
    """Fails when any key value (NULL counting as a value) is on more than one row."""
    return key_repeats(df, key).agg(
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).withColumn("passed", F.col("repeated_keys") == 0)


# ---------------------------------------------------------------------------
# The five-check gate.
# ---------------------------------------------------------------------------

def gate_measures(config: GateConfig = GateConfig()) -> list[Column]:
    """Every measure the gate needs, as named aggregates over Silver rows."""
    return [
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in config.null_columns],
        F.count_if(F.col(config.range_column) < config.range_minimum).alias("invalid_range"),
        _found_sources(config.source_column).alias("sources_found"),
    ]


def gate_metrics(df: DataFrame, config: GateConfig = GateConfig()) -> DataFrame:
    """The :func:`gate_measures` of the data, from one aggregation."""
    return df.agg(*gate_measures(config))


def combined_metrics(parts: DataFrame) -> DataFrame:
    """The measures of all data, from the :func:`gate_metrics` rows of its parts."""
    sources = F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources_found"))))
    return parts.agg(*(sources.alias(c) if c == "sources_found" else F.sum(c).alias(c) for c in parts.columns))


def _check_array(missing_cols: list[str], config: GateConfig) -> Column:
    """The five checks as an array of (check_name, passed, message), over the columns of :func:`gate_metrics`."""
    rows = F.col("rows")
    row_ok = rows >= config.min_rows
    null_ok = [F.coalesce(percent_of(F.col(f"nulls_{c}"), rows) <= config.max_null_percent, F.lit(False))
               for c in config.null_columns]
    nulls_ok = F.when(rows == 0, F.lit(False)).otherwise(reduce(lambda a, b: a & b, null_ok))
    range_ok = F.col("invalid_range") == 0
    missing_src = _missing_sources(F.col("sources_found"), config.expected_sources)
    source_ok = F.size(missing_src) == 0
    schema_ok = F.lit(not missing_cols)

    def entry(name: str, ok: Column, message: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), ok.alias("passed"), message.alias("message"))

    rates = F.concat_ws(", ", *[F.format_string(f"{c} %s%%", round_half_up(F.col(f"nulls_{c}"), rows).cast("string"))
                               for c in config.null_columns])
    return F.array(
        entry("row_count", row_ok, F.format_string(f"%d rows against a minimum of {config.min_rows}", rows)),
        entry("schema", schema_ok,
              F.lit("every expected column is present" if not missing_cols
                    else "columns missing: " + _sorted_csv(missing_cols))),
        entry("null_percentage", nulls_ok,
              F.when(rows == 0, F.lit("no rows, so NULL rates cannot be computed"))
              .when(nulls_ok, F.concat(F.lit(f"NULL rates within {config.max_null_percent}%: "), rates))
              .otherwise(F.concat(F.lit(f"NULL rate above {config.max_null_percent}% in at least one column: "),
                                  rates))),
        entry("value_range", range_ok,
              F.when(range_ok, F.lit(f"no {config.range_column} below {config.range_minimum}"))
              .otherwise(F.format_string(f"%d rows with {config.range_column} below {config.range_minimum}",
                                         F.col("invalid_range")))),
        entry("source_coverage", source_ok,
              F.when(source_ok, F.concat(F.lit("all expected sources present: "), F.array_join("sources_found", ",")))
              .otherwise(F.concat(F.lit("sources missing: "), F.array_join(missing_src, ",")))),
    )


def _error_message(df: DataFrame, config: GateConfig) -> str | None:
    absent = [c for c in config.read_columns() if c not in set(df.columns)]
    return ("checked columns missing: " + ",".join(absent)) if absent else None


def quality_gate_details(df: DataFrame, config: GateConfig = GateConfig()) -> DataFrame:
    """One row per check: ``check_name``, ``passed``, ``message``.

    A check whose column is missing fails and says so; the others still run.
    """
    readers = {"null_percentage": config.null_columns, "value_range": [config.range_column], "source_coverage": [config.source_column]}
    absent = {check: missing_columns(df, columns) for check, columns in readers.items()}
    padded = df.select("*", *(F.lit(None).cast("string").alias(c) for c in missing_columns(df, config.read_columns())))
    details = gate_metrics(padded, config).select(F.inline(_check_array(missing_columns(df, config.expected_columns), config)))
    passed, message = F.col("passed"), F.col("message")
    for check, columns in absent.items():
        if columns:
            here = F.col("check_name") == check
            passed = F.when(here, False).otherwise(passed)
            message = F.when(here, "checked columns missing: " + _sorted_csv(columns)).otherwise(message)
    return details.select("check_name", passed.alias("passed"), message.alias("message"))


def quality_gate_summary(df: DataFrame, config: GateConfig = GateConfig()) -> DataFrame:
    """One row: ``status`` PASSED / FAILED / ERROR, pass counts and the failed checks in order."""
    err = _error_message(df, config)
    if err is not None:
        return _spark(df).createDataFrame([("ERROR", False, None, None, None, err)], SUMMARY_SCHEMA)
    metrics = gate_metrics(df, config)
    checks = _check_array(missing_columns(df, config.expected_columns), config)
    failed = F.transform(F.filter(checks, lambda c: ~c["passed"]), lambda c: c["check_name"])
    passed_n = F.size(F.filter(checks, lambda c: c["passed"])).cast("bigint")
    return metrics.select(
        F.when(F.size(failed) == 0, "PASSED").otherwise("FAILED").alias("status"),
        (F.size(failed) == 0).alias("quality_passed"),
        passed_n.alias("checks_passed"),
        F.lit(len(CHECK_NAMES)).cast("bigint").alias("checks_total"),
        F.array_join(failed, ",").alias("failed_checks"),
        F.lit(None).cast("string").alias("error"),
    )


def quality_gate(df: DataFrame, config: GateConfig = GateConfig()) -> tuple[DataFrame, DataFrame]:
    """The five checks in order (row count, schema, NULL rates, value range, source
    coverage) as ``(details, summary)``; a failed check never stops the others.

    Both frames read the same single aggregation; cache ``df`` or call
    :func:`run_quality_gate` to evaluate the gate once and get its verdict.
    """
    return quality_gate_details(df, config), quality_gate_summary(df, config)


Notifier = Callable[[str, str], None]


def log_notice(subject: str, message: str) -> None:
    """Default notifier: write the notice to the ``trendlake.quality`` log."""
    log.warning("%s: %s", subject, message)


@dataclass
class GateVerdict:
    """Outcome of one gate run, materialised once on the driver (five small rows)."""

    status: str
    quality_passed: bool
    checks_passed: int | None
    checks_total: int | None
    failed_checks: str | None
    error: str | None
    table: str | None = None
    details: tuple = ()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The verdict as the one-row summary."""
        return spark.createDataFrame(
            [(self.status, self.quality_passed, self.checks_passed, self.checks_total, self.failed_checks, self.error)],
            SUMMARY_SCHEMA,
        )

    def details_frame(self, spark: SparkSession) -> DataFrame:
        """The checks behind the verdict: ``check_name``, ``passed``, ``message``; none on ERROR."""
        return spark.createDataFrame(list(self.details), DETAIL_SCHEMA)


def _evaluate(df: DataFrame, config: GateConfig, table: str | None, metrics: DataFrame | None) -> GateVerdict:
    err = _error_message(df, config)
    if err is not None:
        return GateVerdict("ERROR", False, None, None, None, err, table)
    checks = _check_array(missing_columns(df, config.expected_columns), config)
    metrics = gate_metrics(df, config) if metrics is None else metrics
    row = metrics.select(checks.alias("checks")).first()
    details = tuple((c["check_name"], c["passed"], c["message"]) for c in row["checks"])
    failed = [name for name, ok, _ in details if not ok]
    status = "FAILED" if failed else "PASSED"
    return GateVerdict(status, not failed, len(details) - len(failed), len(CHECK_NAMES), ",".join(failed), None,
                       table, details)


def run_quality_gate(df: DataFrame, config: GateConfig = GateConfig(), notify: Notifier = log_notice,
                     table: str | None = None, metrics: DataFrame | None = None) -> GateVerdict:
    """Evaluate the gate in one scan, emit a pass / fail / error notice, and return the
    verdict with every check's outcome.

    With ``metrics``, measured before, only the columns of ``df`` are looked at.

    Any failure while evaluating gives an ERROR verdict instead of an exception.
    """
    try:
        verdict = _evaluate(df, config, table, metrics)
    except Exception as exc:  # any evaluation failure becomes an ERROR verdict
        verdict = GateVerdict("ERROR", False, None, None, None, f"{type(exc).__name__}: {exc}", table)
    subject = f"Silver quality gate {verdict.status}" + (f" for {table}" if table else "")
    if verdict.status == "PASSED":
        body = f"{verdict.checks_passed} of {verdict.checks_total} checks passed"
    elif verdict.status == "FAILED":
        reasons = "; ".join(f"{name}: {message}" for name, ok, message in verdict.details if not ok)
        body = (f"{verdict.checks_passed} of {verdict.checks_total} checks passed; failed: {verdict.failed_checks}"
                f" ({reasons})")
    else:
        body = f"gate could not run: {verdict.error}"
    notify(subject, body)
    return verdict


# ---------------------------------------------------------------------------
# The stricter four-rule gate.
# ---------------------------------------------------------------------------

STRICT_MESSAGES = (
    "Row count is zero",
    "Null video_id found",
    "Duplicate video_id found",
    "Negative view_count found",
)


def strict_quality_gate(df: DataFrame, key: str = "video_id", column: str = "view_count") -> DataFrame:
    """Non-empty, no NULL key, no repeated key (NULL counts as a value), no negative views.

    One scan and one shuffle: rows are first grouped by key (pre-aggregated on
    the map side), then every rule is read off the per-key counts.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(column) < 0).alias("_neg"))
    rules = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("negatives"),
    )
    failed = F.filter(
        F.array(
            F.when(F.col("rows") == 0, F.lit(STRICT_MESSAGES[0])),
            F.when(F.col("null_keys") > 0, F.lit(STRICT_MESSAGES[1])),
            F.when(F.col("repeated_keys") > 0, F.lit(STRICT_MESSAGES[2])),
            F.when(F.col("negatives") > 0, F.lit(STRICT_MESSAGES[3])),
        ),
        lambda m: m.isNotNull(),
    )
    errors = F.array_join(failed, "\n")
    return rules.select(
        F.when(F.size(failed) == 0, "PASSED").otherwise("FAILED").alias("status"),
        errors.alias("errors"),
        F.when(F.size(failed) == 0, F.col("rows")).alias("row_count"),
    )


def run_strict_quality_gate(df: DataFrame, notify: Notifier = log_notice) -> DataFrame:
    """Evaluate the strict gate once, emit its notice, and return the one-row verdict."""
    row = strict_quality_gate(df).first()
    notify(f"Strict quality gate {row['status']}",
           "all rules passed" if row["status"] == "PASSED" else row["errors"].replace("\n", "; "))
    schema = T.StructType([T.StructField("status", T.StringType()), T.StructField("errors", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return df.sparkSession.createDataFrame([(row["status"], row["errors"], row["row_count"])], schema)
