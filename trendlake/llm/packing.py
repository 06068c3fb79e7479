"""Tokenise documents and pack them into fixed-length sequences with little padding.

A document's tokens are cut into full sequences and one remainder. Remainders
are packed by minimum bin slack: the longest one opens a sequence, and a
bitset dynamic programme over the remaining lengths finds the multiset that
fills it closest to capacity. The same multiset is used as often as the
counts allow. Each task packs its own rows, so nothing is shuffled and a lost
task is redone alone.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
BUNDLE_DOCUMENTS = 8192
REMEMBERED_WORDS = 1_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = ("<|endoftext|>", 50256)
#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class _WordTokens(dict):
    """Tokens of `` word``, made when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        tokens = self.encode(" " + word)
        if len(word) < 24:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


def token_encoder(ranks: bytes):
    """A function from text to its token ids as little-endian unsigned 32-bit integers.

    The vocabulary never merges across a single space that follows and
    precedes other characters, so such texts are encoded word by word with a
    memory of frequent words. Texts with longer white space are encoded whole.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                                 special_tokens=dict([END_OF_TEXT]))
    little = sys.byteorder == "little" and array("I").itemsize == 4
    plain, special = encoding.encode_ordinary, END_OF_TEXT[0]

    def encode_whole(text: str) -> bytes:
        ids = encoding.encode(text, allowed_special="all") if special in text else plain(text)
        return array("I", ids).tobytes() if little else np.array(ids, dtype="<u4").tobytes()

    words, wide_space = _WordTokens(encode_whole), re.compile(r" (?:\s|$)")

    def encode(text: str) -> bytes:
        if wide_space.search(text):
            return encode_whole(text)
        first, *rest = text.split(" ")
        return encode_whole(first) + b"".join(map(words.__getitem__, rest))

    return encode


def best_fill(counts: Counter[int], capacity: int) -> tuple[int, Counter[int]]:
    """The largest total up to ``capacity`` that the counted lengths can make, and how many of each.

    Bit ``t`` of ``reach`` says that total ``t`` can be made. Each length is
    added in groups of 1, 2, 4, ... copies; walking the groups backwards gives
    the counts.
    """
    reach, full, groups = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left:
            group = min(group, left)
            groups.append((length, group, reach))
            reach |= (reach << length * group) & full
            left, group = left - group, group * 2
        if reach >> capacity & 1:
            break
    total = at = reach.bit_length() - 1
    chosen: Counter[int] = Counter()
    for length, group, before in reversed(groups):
        if not before >> at & 1:
            at -= length * group
            chosen[length] += group
    return total, chosen


def fill_sequences(counts: Counter[int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Multisets of lengths, each with how many sequences use it, until every length is used up."""
    counts = Counter(counts)
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        _, chosen = best_fill(+counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] += 1
        times = min(counts[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            counts[length] -= n * times
        counts = +counts
        yield dict(chosen), times


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token sequences of at most ``capacity`` that hold every document's tokens once.

    Each document ends with token 0; NULL text is empty and has that token
    alone. Returns a row per piece: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and ``token_ids`` (little-endian unsigned
    32-bit). Rows that repeat an id are packed as separate documents.
    ``tokenizer_dir`` holds the vocabulary and defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    width = 4 * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks.value)
        ending = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        rests: dict[int, list[tuple]] = defaultdict(list)
        held = 0

        def table() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = list(zip(*rows)) if rows else [()] * 7
            batch = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
            rows.clear()
            return batch

        def close_bundle() -> None:
            nonlocal sequence
            for chosen, times in fill_sequences(Counter({n: len(x) for n, x in rests.items()}), capacity):
                for _ in range(times):
                    offset = 0
                    for length, n in chosen.items():
                        for _ in range(n):
                            doc_id, start, total, ids = rests[length].pop()
                            rows.append((doc_id, start, length, total, sequence, offset, ids))
                            offset += length
                    sequence += 1
            rests.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + ending
                total = len(ids) // 4
                for at in range(0, len(ids) - width + 1, width):
                    rows.append((doc_id, at // 4, capacity, total, sequence, 0, ids[at:at + width]))
                    sequence += 1
                if rest := total % capacity:
                    rests[rest].append((doc_id, total - rest, total, ids[-4 * rest:]))
                    held += 1
                if held >= BUNDLE_DOCUMENTS:
                    close_bundle()
                    held = 0
                if len(rows) >= 2048:
                    yield table()
        close_bundle()
        yield table()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
