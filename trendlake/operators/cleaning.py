"""Opt-in cleaning of unified Silver: NULL handling, exact deduplication and
keeping the latest sighting per video and region.

Unified Silver keeps every observation by design; these operators are for
consumers that want a cleaner view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.schemas import DATED_SILVER_COLUMNS


def handle_nulls(df: DataFrame, drop: Sequence[str] = (), fill: Mapping[str, object] | None = None) -> DataFrame:
    """Drop rows with a NULL in any ``drop`` column, then fill NULLs from ``fill``.

    With no arguments nothing changes. Empty strings are values, not NULLs.
    """
    out = df
    if drop:
        out = out.na.drop(how="any", subset=list(drop))
    if fill:
        out = out.na.fill(dict(fill))
    return out


def drop_rows_missing_keys(df: DataFrame, keys: Sequence[str] = ("video_id", "region", "view_count")) -> DataFrame:
    """Rows whose ``keys`` are all non-NULL, repeats kept, values unchanged."""
    return handle_nulls(df, drop=keys)


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL.

    Exact copies collapse on the map side before the shuffle, so a row
    repeated many times costs one row per task.
    """
    return df.dropDuplicates()


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, prefer: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate records.

    With no ``keys``, exact copies collapse (:func:`dedupe_exact_rows`). With
    ``keys``, one row per key value survives: the one with the largest
    ``prefer`` columns, compared in order with NULLs lowest; rows that still tie
    are interchangeable. The choice is a ``max`` over a struct led by the
    ``prefer`` columns, so a key with millions of rows is reduced on the map
    side instead of being gathered into one task.
    """
    if not keys:
        return dedupe_exact_rows(df)
    rest = [c for c in df.columns if c not in keys]
    lead = [F.col(c).alias(f"_pref{i}") for i, c in enumerate(prefer)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*lead, *[F.col(c) for c in rest])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


# Preference among sources when two sightings tie on day and views.
SOURCE_PREFERENCE = {"api": 3, "json": 2, "csv": 1}


def latest_observation_per_video(df: DataFrame, columns: Sequence[str] = DATED_SILVER_COLUMNS) -> DataFrame:
    """The most recent sighting of each video in each region.

    Latest ``trending_date`` wins, then the largest ``view_count``, then the
    source in the order api, json, csv (NULLs lowest). Written as a ``max`` over
    a struct whose leading fields are the ordering, so Spark keeps one candidate
    per key and task before the shuffle: a video seen millions of times sends one
    row per task, never its whole group.
    """
    pref = F.lit(0)
    for source, rank in sorted(SOURCE_PREFERENCE.items(), key=lambda kv: kv[1]):
        pref = F.when(F.col("source_format") == source, F.lit(rank)).otherwise(pref)
    rest = [c for c in columns if c not in ("video_id", "region")]
    best = F.max(F.struct(F.col("trending_date").alias("_d"), F.col("view_count").alias("_v"), pref.alias("_p"),
                          *[F.col(c) for c in rest]))
    picked = df.where(F.col("video_id").isNotNull()).groupBy("video_id", "region").agg(best.alias("_best"))
    return picked.select(*[F.col(c) if c in ("video_id", "region") else F.col(f"_best.{c}").alias(c) for c in columns])
