"""Scans of Parquet tables, by catalog name or by location.

A *table root* is a folder holding one ``<name>.parquet`` dataset per table;
any file system Spark can read works (object stores included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlake.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a table root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset by catalog table name or by path, partition folders included.

    A path is anything containing '/' or ':'; otherwise ``source`` is a table name.
    With a schema the read does no inference, and partition columns it names
    keep the declared types.
    """
    if "/" not in source and ":" not in source:
        return spark.table(source)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a known table from a table root with its declared schema."""
    return scan_parquet(spark, table_path(root, name), TABLE_SCHEMAS[name])
