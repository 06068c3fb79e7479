"""Document fingerprints: threshold-scaled sketches of a text's shingles.

A shingle is a run of twelve bytes. Its 32-bit hash is kept when it lies below
a fixed fraction of the range, whatever the text's length. Sketches of parts
therefore merge into the sketch of the whole, and a short text's containment
in a very long one can be estimated as well as the likeness of equals.

A text with no hash below that limit keeps its smallest one, so only empty text
has an empty sketch. Such a hash is above the limit; a merged sketch drops it
when it has others.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, StringType

from trendlake.llm.text_bytes import mix, text_blocks

SHINGLE_BYTES = 12
KEPT_ONE_IN = 8
RANGES = 512


def sketches(texts: pa.Array, kept_one_in: int = KEPT_ONE_IN) -> list[np.ndarray]:
    """The sorted, distinct kept hashes of each text; a text under twelve bytes is one shingle."""
    out: list[np.ndarray] = []
    limit = np.uint32(2**32 // kept_one_in)
    for block in text_blocks(texts):
        size = len(block.data)
        padded = np.concatenate([block.data, np.zeros(SHINGLE_BYTES, np.uint8)]).astype(np.uint64)
        pair = padded[:-1] | padded[1:] << np.uint64(8)
        four = pair[:-2] | pair[2:] << np.uint64(16)
        eight = four[:size] | four[4:size + 4] << np.uint64(32)
        hashes = (mix(eight * np.uint64(0x9E3779B97F4A7C15) + four[8:size + 8]) >> np.uint64(32)).astype(np.uint32)
        low = np.flatnonzero(hashes < limit)
        bounds = np.searchsorted(low, block.offsets[:-1]), np.searchsorted(
            low, np.maximum(block.offsets[1:] - SHINGLE_BYTES + 1, block.offsets[:-1]))
        for row, (begin, end) in enumerate(zip(*bounds)):
            first, last = block.offsets[row], block.offsets[row + 1]
            if 0 < last - first < SHINGLE_BYTES:
                whole = np.frombuffer(block.data[first:last].tobytes().ljust(16, b"\0"), "<u8")
                value = (mix(whole[:1] * np.uint64(31) + whole[1:]) >> np.uint64(32)).astype(np.uint32) % limit
                out.append(value)
            else:
                kept = np.unique(hashes[low[begin:end]])
                out.append(kept if len(kept) or first == last else hashes[first:last - SHINGLE_BYTES + 1].min(keepdims=True))
    return out


def as_text(sketch: np.ndarray) -> str:
    """A sketch as base64 of its little-endian 32-bit hashes."""
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of common shingles among all shingles of two texts; 1 for two empty texts."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    union = len(left) + len(right) - both
    return both / union if union else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second one holds; 1 for an empty text."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def with_next_text(docs: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the document with the next smaller id.

    The smallest id is followed by the largest. Ids are cut into ranges at
    existing ids; the document at the top of a range also goes to the range
    above it, where it follows the smallest. Each range is then ordered by
    itself, so that no task sorts the whole table. NULL text is empty, a row
    without an id comes after all others, and rows that repeat an id are
    ordered by text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, steps)), F.lit(10 * ranges)).alias("at"),
                    F.max("doc_id").alias("top"), F.count_if(F.col("doc_id").isNull()).alias("unnamed")).first()
    tops = sorted({*(cuts["at"] or []), *([cuts["top"]] if cuts["top"] is not None else [])})
    if not tops:
        tops = [0]
    bounds = F.array(*(F.lit(t).cast("long") for t in tops))
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))))
    place = lambda number, guest: F.struct(number.cast("int").alias("range"), F.lit(guest).alias("guest"))
    heads = F.array_contains(bounds, F.col("doc_id"))
    last = F.col("doc_id").eqNullSafe(F.lit(tops[-1])) if cuts["top"] is not None else F.lit(True)
    placed = rows.withColumn("own", own).withColumn("places", F.when(F.coalesce(heads, F.lit(False)) | last, F.array(
        place(F.col("own"), 0), place(F.when(last, 0).otherwise(F.col("own") + 1), 1))).otherwise(F.array(place(F.col("own"), 0))))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return (placed.select("doc_id", "text", F.explode("places").alias("place")).select("doc_id", "text", "place.*")
            .withColumn("next_text", F.lead("text").over(order)).where("guest = 0")
            .select("doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text")))


def fingerprint_columns(df: DataFrame, columns: list[str], pairs: dict[str, tuple[str, str]], keep: list[str]) -> DataFrame:
    """Fingerprints of several text columns, and the likeness of some of them to each other.

    Returns the columns ``keep``, a string ``<column>_fingerprint`` for each of
    ``columns``, and a double for each of ``pairs``.
    """
    schema = df.select(*keep).schema
    for name in columns:
        schema = schema.add(f"{name}_fingerprint", StringType())
    for name in pairs:
        schema = schema.add(name, DoubleType())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: sketches(batch.column(name)) for name in columns}
            near = [pa.array([likeness(a, b) for a, b in zip(made[x], made[y])], pa.float64()) for x, y in pairs.values()]
            yield pa.record_batch([*(batch.column(n) for n in keep), *(pa.array(map(as_text, made[n]), pa.string()) for n in columns),
                                   *near], names=schema.names)

    return df.select(*dict.fromkeys([*keep, *columns])).mapInArrow(sketch, schema)


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last third replaced by as many first characters of ``following``, or all of it."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substr(text, F.lit(1), F.length(text) - third), F.substr(following, F.lit(1), third))
