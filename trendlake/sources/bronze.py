"""Readers for landed (Bronze) files as a landing job writes them.

Each reader takes an explicit schema and adds what landing knows about a
row: its region folder, its source file and when the file landed, taken from
the file metadata Spark exposes per row. Region folders follow ``region=xx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.parsing import utc_timestamp
from trendlake.schemas import API_DOCUMENT_SCHEMA, CATEGORY_REF_SCHEMA, RAW_CSV_FILE_SCHEMA


def with_file_facts(df: DataFrame, file_col: str = "source_file", time_col: str = "landed_at") -> DataFrame:
    """Adds each row's source file and when that file landed (UTC wall clock, no zone)."""
    # The modification time is an instant; landing times are kept as UTC wall
    # clock without zone, whatever the session's time zone.
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.withColumns({
        file_col: F.col("_metadata.file_path"),
        time_col: F.convert_timezone(F.lit(session_tz), F.lit("UTC"), modified),
    })


def read_bronze_csv(spark: SparkSession, root: str, schema: StructType = RAW_CSV_FILE_SCHEMA) -> DataFrame:
    """Historical CSV files under ``root/region=xx/``, every field as text.

    Quoted fields may hold commas, quotes (doubled) and line breaks, so files are
    parsed whole (``multiLine``): one task per file, never split. A file whose
    header names other columns, or the same ones in another order, is an error.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", False).option("multiLine", True).option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE")
          .option("basePath", root)
          .csv(root))
    return with_file_facts(df)


def numbered_lines(files: DataFrame) -> DataFrame:
    """Whole files (``value``, with ``source_file``, ``region``, ``landed_at``) as one row
    per line: ``source_file``, ``line_no`` (1-based), ``region``, ``landed_at``, ``body``.
    A final line break ends the last line, which may be empty; an empty file has no lines."""
    lines = files.where("value <> ''").select(
        "source_file", "region", "landed_at",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("pos", "body"))
    return lines.select("source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "region",
                        "landed_at", "body")


def read_bronze_json(spark: SparkSession, root: str, with_line_numbers: bool = True) -> DataFrame:
    """Landed JSON-lines files under ``root/region=xx/`` as unparsed lines.

    Returns ``source_file``, ``line_no`` (1-based in its file), ``region``,
    ``landed_at`` and ``body``; parsing is left to the Silver job, so a bad line
    is kept for the quarantine instead of being lost. Line numbers need each file
    read in one piece (landing files are pages of bounded size); without them
    files are split freely and ``line_no`` is NULL.
    """
    if with_line_numbers:
        return numbered_lines(with_file_facts(spark.read.option("basePath", root).text(root, wholetext=True)))
    lines = with_file_facts(spark.read.option("basePath", root).text(root))
    return lines.select("source_file", F.lit(None).cast("bigint").alias("line_no"), "region", "landed_at",
                        F.col("value").alias("body"))


def api_pages(docs: DataFrame) -> DataFrame:
    """Stored API documents (with file facts) in the shape of landed API pages.

    ``stored_at`` is when the file landed; ``fetched_at`` comes from the
    document, or is the storing time when the document has none;
    ``response_id`` is a stable hash of the file path, so a page keeps its id
    across reruns.
    """
    facts = with_file_facts(docs, "source_file", "stored_at")
    return facts.select(
        F.xxhash64("source_file").alias("response_id"), "region",
        F.coalesce(utc_timestamp("fetched_at"), F.col("stored_at")).alias("fetched_at"),
        "stored_at", "page_token", "items", "source_file",
    )


def read_bronze_api(spark: SparkSession, root: str, schema: StructType = API_DOCUMENT_SCHEMA, one_per_line: bool = False) -> DataFrame:
    """Stored API responses as one row per page (see :func:`api_pages`).

    Each file holds one JSON document, or with ``one_per_line`` a document on each line.
    """
    return api_pages(spark.read.schema(schema).option("multiLine", not one_per_line).json(root))


def read_category_reference(spark: SparkSession, root: str, schema: StructType = CATEGORY_REF_SCHEMA) -> DataFrame:
    """The per-region category reference from JSON-lines files, one row per listing."""
    return spark.read.schema(schema).json(root)

