"""Numpy views of the text in an Arrow batch: word positions, word hashes and word shingles.

Everything works on the UTF-8 bytes of many documents at once. White space is
space, tab, line feed, vertical tab, form feed and carriage return; every
other character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = np.random.default_rng(20260101)
_BYTE_CODES = _SEEDS.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[_SPACE] = 0
_PLACES = _SEEDS.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


@dataclass
class TextBlock:
    """Consecutive documents: ``rows`` first and last + 1, their joined bytes, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Word spans in a block; words ``bounds[i]:bounds[i + 1]`` belong to its document ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a text column into blocks of about ``block_bytes``; a longer document is a block of its own.

    NULL counts as empty text. Small blocks keep the numpy temporaries small
    however many rows a batch has.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z, other bytes unchanged."""
    return _LOWER[data]


def find_words(block: TextBlock) -> Words:
    """Every maximal run of characters other than white space, never across two documents."""
    data, offsets = block.data, block.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    space = _SPACE[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[0] = True
    edge[1:] = space
    edge[offsets[:-1]] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[offsets[1:]] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint64)
    begin = int(words.starts[0])
    spans = np.diff(np.append(words.starts, len(data)))
    place = np.arange(begin, len(data)) - np.repeat(words.starts, spans)
    codes = _BYTE_CODES[data[begin:]] * _PLACES[place & 4095]
    sums = np.add.reduceat(codes, words.starts - begin)
    return mix(sums + (words.ends - words.starts).astype(np.uint64))


def word_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, repeats included, and where each document's begin.

    A document with fewer words has one shingle, its whole sequence; one
    without words has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    total = int(out_bounds[-1])
    if not total:
        return np.zeros(0, dtype=np.uint64), out_bounds
    at = np.arange(total) + np.repeat(bounds[:-1] - out_bounds[:-1], made)
    short = counts < width
    end = np.repeat(bounds[1:], made) if short.any() else None
    out = np.zeros(total, dtype=np.uint64)
    for k in range(width):
        word = hashes[np.minimum(at + k, len(hashes) - 1)]
        if end is not None:
            word = np.where(at + k < end, word, np.uint64(0))
        out = out * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(out), out_bounds
