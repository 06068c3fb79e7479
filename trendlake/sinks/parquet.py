"""Writers: partitioned Parquet datasets, registered tables and partition discovery.

Every write replaces its target in full (static overwrite, whatever the
session's default), so a rerun leaves no stale partition behind. Before a partitioned write the rows are rebalanced
on the partition columns: Spark's adaptive execution then splits a partition
that holds a large share of the rows into several files and merges small
ones, instead of writing one file per partition value per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DATE_PARTS = ("year", "month", "day")


def with_date_parts(df: DataFrame, date_col: str = "trending_date") -> DataFrame:
    """Adds ``year``, ``month``, ``day`` text (``yyyy``, ``MM``, ``dd``) of ``date_col``; NULL dates give NULLs."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    })


def _rebalanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = (), mode: str = "overwrite",
                      compression: str = "snappy", measures: Sequence[Column] = ()) -> dict[str, object]:
    """Write ``df`` as Parquet at ``path``, partitioned by ``partition_cols``.

    ``measures`` are named aggregates that Spark works out while it writes, so
    the data need not be read again for them. They are returned by name. They
    are taken in the writing tasks, behind the rebalancing shuffle, where a
    task that runs again counts once.
    """
    rows, seen = _rebalanced(df, partition_cols), Observation()
    (rows.observe(seen, *measures) if measures else rows).write.mode(mode).option(
        "compression", compression).option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)
    return seen.get if measures else {}


def write_silver(df: DataFrame, path: str, date_col: str | None = "trending_date", mode: str = "overwrite",
                 measures: Sequence[Column] = ()) -> dict[str, object]:
    """Write Silver rows as Parquet; by year / month / day of ``date_col`` when given.

    Returns the ``measures`` taken on the way, as :func:`write_partitioned` does.
    """
    if date_col is None:
        return write_partitioned(df, path, (), mode, measures=measures)
    return write_partitioned(with_date_parts(df, date_col), path, DATE_PARTS, mode, measures=measures)


def write_buckets(df: DataFrame, name: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Write ``df`` as table ``name`` in ``buckets`` by the hash of ``keys``, and return the table.

    Jobs that group by these keys, or by more columns besides, then read each
    bucket where it lies and need no shuffle. A bucket that holds a hot key is
    written by several tasks, as several files, but read by one task; a job
    that such a bucket slows down can set ``spark.sql.sources.bucketing.enabled``
    to false and shuffles as usual.
    """
    (df.hint("rebalance", buckets, *keys).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, *keys).saveAsTable(name))
    return df.sparkSession.table(name)


def write_days(df: DataFrame, path: str, date_col: str = "trending_date") -> None:
    """Replace in the Silver dataset at ``path`` the days that ``df`` has rows of, and no other day."""
    (_rebalanced(with_date_parts(df, date_col), DATE_PARTS).write.mode("overwrite")
     .option("compression", "snappy").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DATE_PARTS).parquet(path))


def _blank_marker(partition_col: str) -> str:
    return f"blank_{partition_col}"


def write_gold(gold: DataFrame, name: str, path: str, partition_col: str = "region") -> DataFrame:
    """Materialise ``gold`` as Snappy Parquet at ``path``, partitioned by ``partition_col``,
    registered as table ``name``. An existing table is dropped and rebuilt in full.

    Partition folders cannot tell an empty text from NULL. The column
    ``blank_<partition_col>`` holds the empty text of such rows, and
    :func:`read_gold`, whose result is returned, puts it back.
    """
    spark = gold.sparkSession
    blank = F.when(F.col(partition_col) == "", F.lit("")).alias(_blank_marker(partition_col))
    (_rebalanced(gold.select(blank, "*"), [partition_col]).write.mode("overwrite")
     .format("parquet").option("compression", "snappy").option("path", path)
     .option("partitionOverwriteMode", "static")
     .partitionBy(partition_col)
     .saveAsTable(name))
    return read_gold(spark, name, partition_col)


def read_gold(spark: SparkSession, name: str, partition_col: str = "region") -> DataFrame:
    """Rows of Gold table ``name`` with their exact ``partition_col``, empty text and NULL apart.

    Named partitions and the unnamed one are read as two branches, so a filter
    on ``partition_col`` still skips the folders that it rules out.
    """
    stored, marker = spark.table(name), _blank_marker(partition_col)
    columns = [c for c in stored.columns if c != marker]
    unnamed = stored.where(F.col(partition_col).isNull()).select(
        *(F.col(marker).alias(c) if c == partition_col else F.col(c) for c in columns))
    return stored.where(F.col(partition_col).isNotNull()).select(*columns).unionByName(unnamed)


def refresh_gold(gold: DataFrame, name: str, path: str, partition_col: str = "region") -> DataFrame:
    """Rebuild Gold table ``name`` from scratch; same as :func:`write_gold`, which always replaces."""
    return write_gold(gold, name, path, partition_col)


def _ddl_type(dt) -> str:
    return dt.simpleString()


def register_partitioned_table(spark: SparkSession, name: str, path: str, schema: StructType,
                               partition_cols: Sequence[str]) -> None:
    """Expose existing Parquet at ``path`` as table ``name`` with declared types.

    Partition columns keep their declared types (text stays text, so ``01``
    stays ``01``). The table shows no partitions until they are recovered.
    """
    cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Make partition folders present on storage visible to table ``name``."""
    spark.catalog.recoverPartitions(name)
