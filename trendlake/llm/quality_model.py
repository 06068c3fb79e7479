"""A document quality score learned from labelled documents.

Words get vectors by random indexing: each word ending has a sparse random
index vector, and an ending's word vector adds up the index vectors of its
neighbours. Endings, unlike whole words, also cover words never seen before.
A document is the mean and spread of its word vectors. A two-layer network
scores it, and a temperature fitted on documents set aside from training
makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trendlake.llm.storage import share_model
from trendlake.llm.text_bytes import TextBlock, find_words, text_blocks

TRAINING_DOCUMENTS = 6_000
ENDINGS = 2_048
DIMENSIONS = 32
HIDDEN = 24
KEEP_SCORE = 0.3


@dataclass
class QualityModel:
    """Word vectors with their squares, feature scaling, the two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        layer = np.maximum((features - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0)
        return layer @ self.out + self.out_bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _endings(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word's last three bytes, and the document of each word."""
    words = find_words(block)
    last = words.ends - 1
    code = np.zeros(len(last), dtype=np.int64)
    for back in range(3):
        code = code * 257 + np.where(last - back >= words.starts, block.data[np.maximum(last - back, 0)], 256)
    bucket = (code * 2654435761 >> 12) % ENDINGS
    return bucket, np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def learn_vectors(texts: pa.Array) -> np.ndarray:
    """Word vectors by random indexing, from which endings stand side by side."""
    together = np.zeros(ENDINGS * ENDINGS, dtype=np.float32)
    for block in text_blocks(texts):
        bucket, doc = _endings(block)
        pairs = (bucket[:-1] * ENDINGS + bucket[1:])[doc[:-1] == doc[1:]]
        np.add.at(together, pairs, 1)
    together = together.reshape(ENDINGS, ENDINGS)
    together = np.log1p(together + together.T)
    index = np.random.default_rng(5).choice([-1.0, 0.0, 1.0], (ENDINGS, DIMENSIONS), p=[0.125, 0.75, 0.125]).astype(np.float32)
    unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)
    vectors = unit(index) + unit(together @ index)
    return np.hstack([vectors, vectors ** 2]).astype(np.float32)


def document_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each document's word vectors, and how often they stand still; zeros without words."""
    pooled, still = [], []
    for block in text_blocks(texts):
        bucket, doc = _endings(block)
        size = block.last - block.first
        held = (bucket[1:] == bucket[:-1]) & (doc[1:] == doc[:-1])
        still.append(np.bincount(doc[1:][held], minlength=size) / np.maximum(np.bincount(doc, minlength=size), 1))
        for first in range(0, block.last - block.first, 256):
            size = min(256, block.last - block.first - first)
            begin, end = np.searchsorted(doc, [first, first + size])
            counts = np.bincount((doc[begin:end] - first) * ENDINGS + bucket[begin:end], minlength=size * ENDINGS)
            counts = counts.reshape(size, ENDINGS).astype(np.float32)
            pooled.append(counts @ vectors / np.maximum(counts.sum(1, keepdims=True), 1))
    means = np.vstack(pooled) if pooled else np.zeros((0, 2 * DIMENSIONS), np.float32)
    first, second = means[:, :DIMENSIONS], means[:, DIMENSIONS:]
    return np.hstack([first, np.sqrt(np.maximum(second - first ** 2, 0)), np.concatenate([*still, np.zeros(0)])[:, None]])


def train(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit word vectors, network and temperature; every fifth document only sets the temperature.

    Without both labels there is nothing to tell apart, and every score is
    the share of label 1 (one half without any labels).
    """
    vectors = learn_vectors(texts)
    features, labels = document_features(texts, vectors), labels.astype(np.float32)
    width, rng = features.shape[1], np.random.default_rng(11)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        return QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1),
                            float(np.log(share / (1 - share))), 1.0)
    aside = np.arange(len(labels)) % 5 == 4
    x, y = features[~aside], labels[~aside]
    centre, scale = x.mean(0), x.std(0) + 1e-3
    params = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    scaled = (x - centre) / scale
    for step in range(1, 401):
        layer = np.maximum(scaled @ params[0] + params[1], 0)
        error = (1 / (1 + np.exp(-np.clip(layer @ params[2] + params[3], -30, 30))) - y) / len(y)
        back = np.outer(error, params[2]) * (layer > 0)
        slopes = [scaled.T @ back + 1e-4 * params[0], back.sum(0), layer.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]
        for p, slope, m in zip(params, slopes, moments):
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.999 * m[1] + 0.001 * slope ** 2
            p -= 0.02 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, centre, scale, params[0], params[1], params[2], float(params[3][0]), 1.0)
    logits, truth = model.logits(features[aside]), labels[aside]
    loss = lambda t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t)
    model.temperature = float(min(np.geomspace(0.5, 8, 30), key=loss)) if len(truth) else 1.0
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                      training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from at most ``training_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL rows are
    skipped). ``usable`` is a condition on ``doc_id`` that training documents
    must meet. Only the chosen texts reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null")
    chosen = (known.where(usable) if usable is not None else known).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("quality", "ascending")]).combine_chunks()
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return train(texts, sample["quality"].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each is of good quality, in ``column``.

    NULL text is scored as empty text. Other columns pass through unchanged;
    one that already has the name ``column`` is replaced.
    """
    shared = share_model(docs.sparkSession, model)
    rest = docs.drop(column)
    schema = StructType([*rest.schema.fields, StructField(column, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores(document_features(batch.column("text"), shared.value.vectors))
            yield pa.record_batch([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, column])

    return rest.mapInArrow(score, schema)
