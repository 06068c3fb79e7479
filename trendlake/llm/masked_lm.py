"""Masked pseudo-likelihood of documents under a small bidirectional network.

Every word of a document is hidden in turn and predicted from the two words on
either side. The sum of these conditional log-probabilities scores the
document: fluent text scores high for its length, noise scores low.

The network predicts classes of words: the most frequent words of the corpus
have a class each, and all others share classes by their ending. A word's
probability is that of its class times its own share of the class, which comes
from the counts of all words of the corpus. These counts grow with the corpus, so
they stay a table that Spark joins. The network trains where the data
lies: each task starts from the same weights and learns from all of its own
words, and the tasks' weights are averaged after each round.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from trendlake.llm.storage import cut_lineage, share_model
from trendlake.llm.text_bytes import TextBlock, Words, find_words, lower_ascii, mix, text_blocks, word_hashes

CLASSES = 256
ENDINGS = 128
FREQUENT = CLASSES - ENDINGS - 1
WIDTH = 24
AROUND = (-2, -1, 1, 2)
ROUNDS = 1
_BATCH = 1024
_COUNTED_BYTES = 8 << 20


def ending_classes(data: np.ndarray, words: Words) -> np.ndarray:
    """The class that each word shares with others of its ending."""
    last = words.ends - 1
    before = np.where(last > words.starts, data[np.maximum(last - 1, 0)], 0) if len(last) else last
    return 1 + FREQUENT + (before.astype(np.int64) * 31 + data[last]) % ENDINGS


@dataclass
class MaskedNetwork:
    """Hashes of the frequent words in order with their classes, and the network's weights.

    Class 0 stands for the text's edge. ``context`` has an embedding table for
    each place around the hidden word.
    """

    frequent: np.ndarray
    frequent_class: np.ndarray
    context: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.context, self.out, self.bias]

    def classes(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class and the hash of each word, and where each document's words begin."""
        data = lower_ascii(block.data)
        words = find_words(block)
        hashes = word_hashes(data, words)
        found = ending_classes(data, words)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == hashes, self.frequent_class[at], found)
        return found, hashes, words.bounds

    def neighbours(self, classes: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Classes around the words ``at``, one column per place; 0 beyond the document."""
        doc = np.searchsorted(bounds, at, side="right") - 1
        columns = []
        for step in AROUND:
            other = at + step
            inside = (other >= bounds[doc]) & (other < bounds[doc + 1])
            columns.append(np.where(inside, classes[np.clip(other, 0, len(classes) - 1)], 0))
        return np.stack(columns, axis=1)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.context[k][around[:, k]] for k in range(len(AROUND))))

    def chances(self, layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each class's chance for each row of ``layer``, not yet divided by the row's total, and the totals."""
        found = layer @ self.out.T
        found += self.bias
        np.exp(np.clip(found, -40, 40, out=found), out=found)
        return found, found @ np.ones(CLASSES, np.float32)


@dataclass
class MaskedModel:
    """The network and each word's share of its class (Witten-Bell smoothing).

    ``unknown`` is the log-probability within each class of a word that the
    corpus does not have, and 0 for a class of one word. ``vocabulary`` has
    every ``word`` of the corpus and, in ``gain``, how far its own lies above that.
    """

    network: MaskedNetwork
    vocabulary: DataFrame
    unknown: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash of the lower-cased word), its ``ending`` class and ``uses`` over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), _COUNTED_BYTES):
                block.data = lower_ascii(block.data)
                words = find_words(block)
                found, first, uses = np.unique(word_hashes(block.data, words), return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(ending_classes(block.data, words)[first]),
                                       pa.array(uses)], names=["word", "ending", "uses"])

    return (docs.select("text").mapInArrow(count, "word long, ending long, uses long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("uses").alias("uses")))


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each of ``values`` to its row of ``table``; two numbers go as one complex number, which halves the additions."""
    half = table.shape[1] // 2
    places = rows[:, None] * half + np.arange(half)
    np.add.at(table.view(np.complex64).reshape(-1), places.reshape(-1), values.view(np.complex64).reshape(-1))


def _learn(model: MaskedNetwork, classes: np.ndarray, bounds: np.ndarray, squares: list[np.ndarray]) -> None:
    """One pass over all words in small batches, with a step size for each weight."""
    for first in range(0, len(classes), _BATCH):
        some = np.arange(first, min(first + _BATCH, len(classes)))
        around, goal = model.neighbours(classes, bounds, some), classes[some]
        layer = model.hidden(around)
        # Rows stay unscaled; their totals divide the much narrower factors instead.
        chance, total = model.chances(layer)
        chance[np.arange(len(some)), goal] -= total
        share = 1 / (total * len(some))
        back = (chance @ model.out) * share[:, None] * (1 - layer ** 2)
        context = np.zeros_like(model.context)
        for k in range(len(AROUND)):
            _add_rows(context[k], around[:, k], back)
        for weight, slope, square in zip(model.weights(), (context, chance.T @ (layer * share[:, None]), share @ chance), squares):
            square += slope ** 2
            weight -= 0.05 * slope / (np.sqrt(square) + 1e-6)


def fit_masked_model(docs: DataFrame, rounds: int = ROUNDS) -> MaskedModel:
    """Count all words, then train on every word of the corpus in each round.

    The driver receives the frequent words and sums of weights, never text.
    Weight sums are first added up in a number of tasks that is the square root of the
    number of partitions.
    """
    vocabulary = cut_lineage(count_words(docs))
    top = vocabulary.orderBy(F.desc("uses"), "word").limit(FREQUENT).toArrow()
    uses, kinds = np.zeros(CLASSES), np.ones(CLASSES)
    for row in vocabulary.groupBy("ending").agg(F.sum("uses").alias("uses"), F.count("*").alias("kinds")).collect():
        uses[row["ending"]] += row["uses"]
        kinds[row["ending"]] += row["kinds"]
    np.subtract.at(uses, top["ending"].to_numpy(), top["uses"].to_numpy())
    np.subtract.at(kinds, top["ending"].to_numpy(), 1)
    # New words take as many uses as a class has kinds of words, spread over as many words as the corpus has.
    spread = kinds / kinds[FREQUENT + 1:].sum()
    unknown = np.where(np.arange(CLASSES) > FREQUENT, np.log(spread / (uses + kinds)), 0.0)
    each = F.element_at(F.array(*map(F.lit, spread.tolist())), (F.col("ending") + 1).cast("int"))
    gains = vocabulary.select("word", F.log1p(F.col("uses") / each).alias("gain"))
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    rng = np.random.default_rng(3)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    model = MaskedNetwork(words[order], order + 1, normal(len(AROUND), CLASSES, WIDTH), normal(CLASSES, WIDTH),
                          np.zeros(CLASSES, np.float32))
    schema = "words double, weights binary"
    pack = lambda words, weights: pa.record_batch(
        [pa.array([float(words)]), pa.array([weights.astype(np.float64).tobytes()], pa.binary())], names=["words", "weights"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = 0.0, 0.0
        for batch in batches:
            for count, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, total = words + count, total + np.frombuffer(weights)
        if words:
            yield pack(words, total)

    for _ in range(rounds):
        start = share_model(docs.sparkSession, model)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = MaskedNetwork(start.value.frequent, start.value.frequent_class, *(w.copy() for w in start.value.weights()))
            squares, seen = [np.zeros_like(w) for w in own.weights()], 0
            for batch in batches:
                for block in text_blocks(batch.column("text")):
                    classes, _, bounds = own.classes(block)
                    _learn(own, classes, bounds, squares)
                    seen += len(classes)
            if seen:
                yield pack(seen, seen * np.concatenate([w.ravel() for w in own.weights()]))

        parts = docs.select("text").mapInArrow(train, schema)
        tasks = max(1, int(docs.rdd.getNumPartitions() ** 0.5))
        sums = parts.repartition(tasks).mapInArrow(add_up, schema).collect()
        if not sums:
            break
        mean = sum(np.frombuffer(r["weights"]) for r in sums) / sum(r["words"] for r in sums)
        ends = np.cumsum([w.size for w in model.weights()])[:-1]
        model = MaskedNetwork(model.frequent, model.frequent_class, *(
            part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(mean, ends), model.weights())))
    return MaskedModel(model, gains, unknown)


def class_log_probabilities(model: MaskedNetwork, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class given the word's neighbours."""
    scores = np.empty(len(classes))
    for first in range(0, len(classes), _BATCH):
        at = np.arange(first, min(first + _BATCH, len(classes)))
        chance, total = model.chances(model.hidden(model.neighbours(classes, bounds, at)))
        scores[at] = np.log(chance[np.arange(len(at)), classes[at]] / total)
    return scores


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each document's values."""
    running = np.concatenate([[0.0], np.cumsum(values)])
    return running[bounds[1:]] - running[bounds[:-1]]


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum) and ``perplexity`` for every row of ``docs``.

    A text without words, NULL included, has log-likelihood 0 and no perplexity.

    Documents are scored in blocks. A block asks the vocabulary once for each
    of its distinct words, so common words do not pile up in one task. Its
    documents travel with the words as a row of their own, at place -1, and
    add up the answers when all are back.
    """
    shared = share_model(docs.sparkSession, (model.network, model.unknown))
    schema = "block long, place int, word long, documents binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, unknown = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch.column("text"), _COUNTED_BYTES):
                classes, hashes, bounds = network.classes(block)
                scores = class_log_probabilities(network, classes, bounds) + unknown[classes]
                sharing = np.flatnonzero(classes > FREQUENT)
                words, which = np.unique(hashes[sharing], return_inverse=True)
                documents = pickle.dumps((
                    batch.column("doc_id")[block.first:block.last].to_pylist(), np.diff(bounds), _sums(scores, bounds),
                    np.searchsorted(sharing, bounds), which.astype(np.uint32)), protocol=5)
                spread = mix(np.array([number], np.uint64))
                yield pa.record_batch([
                    pa.array(np.full(len(words) + 1, number)), pa.array(np.arange(-1, len(words), dtype=np.int32)),
                    pa.array(np.concatenate([spread, words]).view(np.int64)),
                    pa.array([documents] + [None] * len(words), pa.binary())], names=["block", "place", "word", "documents"])
                number += 1

    def add_up(block: pa.Table) -> pa.Table:
        place, gain = block["place"].to_numpy(), block["gain"].to_numpy()
        ids, n_words, sums, bounds, which = pickle.loads(block["documents"].drop_null()[0].as_py())
        found = np.zeros(len(place))
        found[place] = gain
        return pa.table([pa.array(ids, pa.int64()), pa.array(n_words), pa.array(sums + _sums(found[which], bounds))],
                        names=["doc_id", "n_words", "log_likelihood"])

    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, schema)
    scored = (asked.join(model.vocabulary, "word", "left")
              .select("block", "place", F.coalesce("gain", F.lit(0.0)).alias("gain"), "documents")
              .groupBy("block").applyInArrow(add_up, "doc_id long, n_words long, log_likelihood double"))
    return scored.withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_words")))
