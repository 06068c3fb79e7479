"""Language identification with a string kernel.

Two texts are alike when they share many character n-grams of one to three
bytes, each counted once: the blended-spectrum presence kernel, scaled by both
texts' n-gram counts. A few landmark texts per language span the Nyström
approximation, and one-versus-rest kernel ridge regression scores every
language. Both steps are linear in a text's n-gram presence, so their weights
are folded into one matrix, and texts are scored by a matrix product for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.llm.storage import share_model
from trendlake.llm.text_bytes import TextBlock, text_blocks

PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 24
FEATURES = 8_192
HASH_GROUPS = 256
RIDGE = 0.1
SHARPNESS = 8.0
UNDETERMINED = "und"
_ROWS = 128

#: Letters in lower case; digits, signs and white space become a space.
_LETTER = np.full(256, 0x20, dtype=np.uint8)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    """Language names, and the folded weight of each n-gram for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """Probability of each language, one row per text."""
        raw = presence @ self.weights / np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1)) + self.bias
        spread = np.exp(SHARPNESS * (raw - raw.max(1, keepdims=True)))
        return spread / spread.sum(1, keepdims=True)


def _normalised(block: TextBlock) -> np.ndarray:
    data = _LETTER[block.data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 0x20
    return data


def ngram_presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """For up to 128 texts at a time, which hashed n-grams each holds (float 0 or 1)."""
    for block in text_blocks(texts):
        data = _normalised(block).astype(np.int32)
        for first in range(0, block.last - block.first, _ROWS):
            offsets = block.offsets[first:first + _ROWS + 1]
            part = data[offsets[0]:offsets[-1]]
            row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32) * FEATURES, np.diff(offsets))
            seen = np.zeros((len(offsets) - 1) * FEATURES, dtype=np.float32)
            code = part
            seen[row + code] = 1
            for width in (2, 3):
                code = code[:-1] * 257 + part[width - 1:]
                same = row[:len(code)] == row[width - 1:]
                seen[(row[:len(code)] + 256 + (code * np.int32(40503) >> 7) % (FEATURES - 256))[same]] = 1
            yield seen.reshape(-1, FEATURES)


def train(texts: pa.Array, languages: np.ndarray) -> LanguageModel:
    """Kernel ridge regression over Nyström features; the first texts of each language are landmarks."""
    names = sorted(set(languages.tolist()))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((FEATURES, 1), np.float32), np.zeros(1, np.float32))
    presence = np.vstack(list(ngram_presence(texts)))
    norms = np.sqrt(np.maximum(presence.sum(1), 1))
    landmarks = np.concatenate([np.flatnonzero(languages == n)[:LANDMARKS_PER_LANGUAGE] for n in names])
    basis = presence[landmarks] / norms[landmarks, None]
    values, axes = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = axes[:, kept] / np.sqrt(values[kept])
    features = presence @ basis.T / norms[:, None] @ whiten
    wanted = np.where(languages[:, None] == np.array(names, dtype=object)[None, :], 1.0, -1.0)
    share = 1 / np.array([np.sum(languages == n) for n in languages])
    centre, goal = np.average(features, axis=0, weights=share), np.average(wanted, axis=0, weights=share)
    moved = (features - centre) * share[:, None]
    solved = np.linalg.solve(moved.T @ (features - centre) + RIDGE / len(features) * np.eye(features.shape[1]),
                             moved.T @ (wanted - goal))
    return LanguageModel(names, (basis.T @ (whiten @ solved)).astype(np.float32), (goal - centre @ solved).astype(np.float32))


def fit_language_model(docs: DataFrame, usable: Column | None = None, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each ``lang`` value, chosen by a hash of their id.

    Documents without text or ``lang`` are skipped; ``usable`` is a further
    condition on ``doc_id``. Ids are ranked within groups by their hash, then
    the first of all groups, so that no task ranks a whole language. Only the
    chosen texts reach the driver.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    order = [F.xxhash64("doc_id"), "doc_id"]
    first = lambda rows, *keys: rows.withColumn("turn", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order))).where(F.col("turn") <= per_language)
    spread = (known.where(usable) if usable is not None else known).select(
        "doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_GROUPS)).alias("group"))
    chosen = first(first(spread, "lang", "group"), "lang").drop("group")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
              .sort_by([("lang", "ascending"), ("turn", "ascending")]).combine_chunks())
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return train(texts, np.array(sample["lang"].to_pylist(), dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = share_model(docs.sparkSession, model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            scores = [shared.value.scores(x) for x in ngram_presence(batch.column("text"))]
            best = np.vstack(scores) if scores else np.zeros((0, len(names)))
            yield pa.record_batch([batch.column("doc_id"), batch.column("lettered"),
                                   pa.array(names[best.argmax(1)], pa.string()), pa.array(best.max(1), pa.float64())],
                                  names=["doc_id", "lettered", "lang", "sure"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.col("doc_id").cast("long"), lettered.alias("lettered"), "text").mapInArrow(
        identify, "doc_id long, lettered boolean, lang string, sure double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("sure")).otherwise(0.0).alias("score"))
