"""The operators applied to the tables of a table root, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlake.llm import (exact_copies, fingerprints, language, main_content, masked_lm, mixing, near_duplicates, packing,
                           phrases, quality_model, quality_rules, vector_codes, web_archive)
from trendlake.llm.storage import fold_of
from trendlake.plans.workspace import run_dir
from trendlake.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the keep-or-reject verdict of every document, judged line by line."""
    return quality_rules.judge_documents(_table(spark, root, "documents").select("doc_id", "text")).drop("clean_text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC files and read back, with the digest of what was read.

    A revisit's payload is that of the page it refers to, so its size and
    digest are the ones its record states.
    """
    path = run_dir(spark, "web_archive")
    web_archive.write_archive(_table(spark, root, "pages"), path)
    held = F.col("record_type") == "response"
    return web_archive.read_archive(spark, path).select(
        "page_id", F.when(held, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, web_archive.payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    plan = mixing.plan_copies(_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other boilerplate."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    found = main_content.extract_main_text(pages, weights=main_content.fit_page_model(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score of every document; one id in five is held out from learning."""
    docs, folds = _table(spark, root, "documents"), 5
    model = quality_model.fit_quality_model(docs, _table(spark, root, "labels"), fold_of(F.col("doc_id"), folds) != 0)
    return quality_model.score_documents(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == 0).alias("held_out"), "score",
        (F.col("score") >= quality_model.KEEP_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; one id in four is held out from learning."""
    docs, folds = _table(spark, root, "documents"), 4
    model = language.fit_language_model(docs, fold_of(F.col("doc_id"), folds) != 2)
    return language.identify_languages(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id"), folds) == 2).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends with a part of the next document."""
    rows = fingerprints.with_next_text(_table(spark, root, "documents"))
    rows = rows.withColumn("edited", fingerprints.edited_text(F.col("text"), F.col("next_text"))).select(
        "*", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    made = fingerprints.fingerprint_columns(rows, ["text", "edited", "next_text"], {
        "near_edited": ("text", "edited"), "near_next": ("text", "next_text")}, ["doc_id", "n_chars", "edited_sha256"])
    return made.select("doc_id", "n_chars", "edited_sha256", F.col("text_fingerprint").alias("fingerprint"),
                       F.col("edited_fingerprint"), "near_edited", "near_next")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, on shingles of four words."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=4)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well a masked language model of the whole corpus predicts the words of each document."""
    docs = _table(spark, root, "documents")
    return masked_lm.score_documents(docs, masked_lm.fit_masked_model(docs))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_copies.copy_groups(_table(spark, root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of the embeddings, with the error that each code leaves."""
    return vector_codes.encode_vectors(_table(spark, root, "embeddings"))


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return phrases.collocations(_table(spark, root, "documents"))
