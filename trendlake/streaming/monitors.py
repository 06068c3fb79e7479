"""Running aggregates over Silver as its files arrive.

State lives in the checkpoint's state store, so a restarted query continues
its totals instead of recounting. Each micro-batch publishes the complete,
current result by replacing a small Parquet table; the keys (regions,
sources) form a small, bounded set, so the complete result stays small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.functions.stats import percent_of
from trendlake.operators.profiling import EXTREME_VIEWS
from trendlake.operators.quality import Notifier, log_notice
from trendlake.schemas import SILVER_SOURCE_SCHEMA, SILVER_SOURCES
from trendlake.sources.silver import unify_sources
from trendlake.streaming.ingest import MAX_FILES_PER_TRIGGER, read_landing


def silver_stream(spark: SparkSession, landing: Mapping[str, str],
                  max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Unified Silver as one stream: ``landing`` maps Silver table names to landing folders."""
    return unify_sources({SILVER_SOURCES[name]: read_landing(spark, path, SILVER_SOURCE_SCHEMA, max_files_per_trigger)
                          for name, path in landing.items()})


def region_totals(silver: DataFrame) -> DataFrame:
    """Per region value (NULL a group): rows, total views and likes, largest views."""
    return silver.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.max("view_count").alias("max_views"),
    )


def quality_counts(silver: DataFrame) -> DataFrame:
    """Per source: rows, NULL ids, titles and regions, negative and extreme views."""
    return silver.groupBy("source_format").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("video_id").isNull()).alias("null_video_ids"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("region").isNull()).alias("null_regions"),
        F.count_if(F.col("view_count") < 0).alias("negative_views"),
        F.count_if(F.col("view_count") > F.lit(EXTREME_VIEWS)).alias("extreme_views"),
    )


def _publish(table_path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(table_path)
    return publish


def _start(result: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_region_totals(spark: SparkSession, landing: Mapping[str, str], totals_path: str, checkpoint: str,
                         available_now: bool = False, processing_time: str | None = None,
                         max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Keep regional totals current as Silver files land; each batch replaces ``totals_path``."""
    result = region_totals(silver_stream(spark, landing, max_files_per_trigger))
    return _start(result, _publish(totals_path), checkpoint, available_now, processing_time)


# NULL rate, in percent, above which the monitor raises an alert.
ALERT_NULL_PERCENT = 5.0


def null_rate_alerts(counts: DataFrame, max_percent: float = ALERT_NULL_PERCENT) -> DataFrame:
    """Sources whose NULL rate of id, title or region is above ``max_percent``."""
    rates = {c: percent_of(F.col(f"null_{c}s"), F.col("row_count")) for c in ("video_id", "title", "region")}
    over = F.filter(F.array(*[F.when(r > max_percent, F.lit(c)) for c, r in rates.items()]), lambda x: x.isNotNull())
    flagged = counts.select("source_format", "row_count", F.array_join(over, ",").alias("columns"))
    return flagged.where(F.col("columns") != "")


def stream_quality_monitor(spark: SparkSession, landing: Mapping[str, str], counts_path: str, checkpoint: str,
                           notify: Notifier = log_notice, max_percent: float = ALERT_NULL_PERCENT,
                           available_now: bool = False, processing_time: str | None = None,
                           max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Continuous quality counts per source; alerts when a NULL rate passes ``max_percent``.

    The per-source result has one row per source, so the alert check collects
    at most a handful of rows per batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.persist()  # both the table and the alerts read it; the state advances once
        try:
            counts.repartition(1).write.mode("overwrite").parquet(counts_path)
            for row in null_rate_alerts(counts, max_percent).collect():
                notify(f"Silver stream quality alert for {row['source_format']}",
                       f"NULL rate above {max_percent}% in {row['columns']} after {row['row_count']} rows")
        finally:
            counts.unpersist()

    result = quality_counts(silver_stream(spark, landing, max_files_per_trigger))
    return _start(result, handle, checkpoint, available_now, processing_time)
