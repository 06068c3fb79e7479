"""Unified Silver: the three Silver sources as one bag of tagged observations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.schemas import DATED_SILVER_COLUMNS, NARROW_SILVER_COLUMNS, SILVER_SOURCE_SCHEMA, SILVER_SOURCES
from trendlake.sources.tables import read_table, scan_parquet, table_path

_TYPES = {f.name: f.dataType for f in SILVER_SOURCE_SCHEMA.fields}


def conform_source(src: DataFrame, tag: str, columns: Iterable[str] = DATED_SILVER_COLUMNS) -> DataFrame:
    """Project one source onto the shared columns, adding a constant ``source_format``.

    Columns the source lacks are added as typed NULLs, so every branch of a
    union has the same schema and the union never coerces types. The tag stays
    a literal, which lets Spark drop whole branches when a query filters on it.
    """
    present = set(src.columns)
    out = []
    for name in columns:
        if name == "source_format":
            out.append(F.lit(tag).alias("source_format"))
        elif name in present:
            out.append(F.col(name).cast(_TYPES[name]).alias(name) if name in _TYPES else F.col(name))
        else:
            out.append(F.lit(None).cast(_TYPES[name]).alias(name))
    return src.select(*out)


def unify_sources(sources: Mapping[str, DataFrame], columns: Iterable[str] = DATED_SILVER_COLUMNS) -> DataFrame:
    """Bag union of conformed sources, keyed by their source tag; every row is kept."""
    cols = tuple(columns)
    frames = [conform_source(df, tag, cols) for tag, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def silver_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three Silver source tables of a table root, keyed by source tag."""
    return {tag: read_table(spark, root, name) for name, tag in SILVER_SOURCES.items()}


def unified_silver(spark: SparkSession, root: str, columns: Iterable[str] = DATED_SILVER_COLUMNS) -> DataFrame:
    """Unified Silver over a table root: eleven canonical columns, then ``trending_date``."""
    return unify_sources(silver_sources(spark, root), columns)


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """Unified Silver with only the columns that all three sources store.

    :func:`unified_silver` fills a lost column with NULLs, which hides the
    loss. Schema checks and the quality gate read this form instead. Names are
    compared in exact case, and only file schemas are read to find them.
    """
    stored = [set(scan_parquet(spark, table_path(root, name)).columns) for name in SILVER_SOURCES]
    return unified_silver(spark, root, [c for c in DATED_SILVER_COLUMNS
                                        if c == "source_format" or all(c in names for names in stored)])


def narrow_unified_silver(spark: SparkSession, root: str) -> DataFrame:
    """The seven-column unified view: id, title, channel, category, views, region, source."""
    return unified_silver(spark, root, NARROW_SILVER_COLUMNS)


def publish_view(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Create or replace a view over ``df``; no data is stored. Returns the view's scan."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return df.sparkSession.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
