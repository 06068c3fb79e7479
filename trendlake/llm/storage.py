"""Intermediate results on the shared folder, and helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlake.plans.workspace import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and go on from there.

    The folder is the one ``spark.checkpoint.dir`` names, which every executor
    can read, so a lost executor costs no recomputation. Spark removes the
    files with the frame when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def share_model(spark: SparkSession, model):
    """Broadcast a numpy model, and let Python workers use one thread for each task.

    Spark already runs a task on every core; more threads for each matrix
    product would only compete with them.
    """
    spark.sparkContext.environment.setdefault("OMP_NUM_THREADS", "1")
    return spark.sparkContext.broadcast(model)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def count_words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
