"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and writes its
result as Parquet, which the next stage reads, so no stage computes an earlier
one again. A run that was given a name goes on from its last finished stage
when it is started again with the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from trendlake.plans.builds import is_written
from trendlake.plans.workspace import run_dir
from trendlake.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality score accepts."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    scored = quality_model.score_documents(docs, model, "_quality")
    return scored.where(scored["_quality"] >= quality_model.KEEP_SCORE).select(*docs.columns)


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line rules accept, without the lines that fail."""
    return quality_rules.clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until each source has its share."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their tokens and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_clean_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """Apply every stage to the ``documents`` of a table root and return the packed pieces."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus_pipeline", run_id)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        if not is_written(spark, path):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
