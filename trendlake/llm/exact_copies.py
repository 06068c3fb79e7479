"""Exact copies of documents, found in Patricia tries.

Two texts are equal when they match byte for byte once ASCII white space is
deleted. Every task first folds the copies among its own rows. What is left is
dealt to partitions by length and content hash, so equal texts meet, and each
partition inserts the full byte strings into a compressed radix trie. A
terminal node holds the row that owns its text and how many rows have it.

A trie that outgrows its memory gives up its heaviest subtree. The texts of
that subtree, and those that would still have entered it, go through the next
pass, in a partition of their own.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from trendlake.llm.storage import cut_lineage

SPACE = b" \t\n\x0b\x0c\r"
FOLD_BYTES = 32 << 20
TRIE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20

CLAIMS = pa.schema([("part", pa.int64()), ("text", pa.large_binary()), ("doc_id", pa.int64()), ("chars", pa.int64()), ("rows", pa.int64())])
OWNERS = pa.schema([*CLAIMS, ("digest", pa.string())])
CLAIM_TYPES = "part long, text binary, doc_id long, chars long, rows long"


def owner_order(claim: tuple) -> tuple:
    """Sort key of a claim ``(doc_id, chars, rows)``: most characters first, then the smallest id, no id last."""
    return -claim[1], claim[0] is None, claim[0] or 0


class Node:
    """An edge's bytes, the branches below it by their first byte, and the claim on the text that ends here."""

    __slots__ = ("label", "branches", "claim")

    def __init__(self, label: bytes, claim: tuple | None = None):
        self.label, self.branches, self.claim = label, {}, claim

    def held(self) -> tuple[int, int]:
        """Bytes of all edges from here down, and how many texts end there."""
        size, texts, stack = 0, 0, [self]
        while stack:
            node = stack.pop()
            size, texts = size + len(node.label), texts + (node.claim is not None)
            stack.extend(n for n in node.branches.values() if n is not None)
        return size, texts

    def texts(self, before: bytes = b"") -> Iterator[tuple[bytes, tuple]]:
        """Every text that ends here or below, with its claim."""
        stack = [(self, before)]
        while stack:
            node, path = stack.pop()
            path += node.label
            if node.claim is not None:
                yield path, node.claim
            stack.extend((n, path) for n in node.branches.values() if n is not None)


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``label`` also stand in ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        half = (low + high + 1) // 2
        if label[low:half] == text[at + low:at + half]:
            low = half
        else:
            high = half - 1
    return low


class Trie:
    """A Patricia trie of byte strings. A branch of None has been given up; its texts belong elsewhere."""

    def __init__(self):
        self.root, self.bytes, self.size = Node(b""), 0, 0

    def insert(self, text: bytes, claim: tuple) -> int | None:
        """Add a claim on ``text``; where its branch was given up, only return the length of the path to it."""
        node, at = self.root, 0
        while at < len(text):
            first = text[at]
            if first not in node.branches:
                node.branches[first] = Node(text[at:], claim)
                self.bytes, self.size = self.bytes + len(text) - at, self.size + 1
                return None
            child = node.branches[first]
            if child is None:
                return at + 1
            if not text.startswith(child.label, at):
                same = shared_length(child.label, text, at)
                fork = Node(child.label[:same])
                child.label = child.label[same:]
                fork.branches[child.label[0]] = child
                node.branches[first] = child = fork
            node, at = child, at + len(child.label)
        if node.claim is None:
            node.claim, self.size = claim, self.size + 1
        else:
            node.claim = (*min(node.claim, claim, key=owner_order)[:2], node.claim[2] + claim[2])
        return None

    def give_up_heaviest(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove a subtree with a large share of the bytes, but never the last text; yields its texts, claims and path length."""
        node, path = self.root, b""
        while True:
            held = {first: child.held() for first, child in node.branches.items() if child is not None}
            first = max(held, key=held.get)
            size, texts = held[first]
            child = node.branches[first]
            if texts < self.size and (size < 0.75 * self.bytes or texts == 1):
                break
            node, path = child, path + child.label
        node.branches[first] = None
        self.bytes, self.size = self.bytes - size, self.size - texts
        for text, claim in child.texts(path):
            yield text, claim, len(path) + 1


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1] or b"") + 64
        if size > BATCH_BYTES:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _fold_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One claim for each distinct text among the next ``FOLD_BYTES`` of texts."""
    def claims():
        trie = Trie()
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for text, doc_id, chars in zip(texts, batch.column("doc_id").to_pylist(), pc.utf8_length(texts).to_pylist()):
                trie.insert(text.as_buffer().to_pybytes().translate(None, SPACE), (doc_id, chars, 1))
                if trie.bytes > FOLD_BYTES:
                    yield from trie.root.texts()
                    trie = Trie()
        yield from trie.root.texts()
    return _batches(((len(text) << 32 | zlib.crc32(text), text, *claim) for text, claim in claims()), CLAIMS)


def _own_texts(trie_bytes: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The owner of each text without the text; the texts of given-up subtrees without a digest."""
        def rows():
            trie = Trie()
            elsewhere = lambda text, claim, path: (zlib.crc32(text[:path]), text, *claim, None)
            for batch in batches:
                for _, text, *claim in zip(*(batch.column(n).to_pylist() for n in CLAIMS.names)):
                    path = trie.insert(text, tuple(claim))
                    if path is not None:
                        yield elsewhere(text, claim, path)
                    while trie.bytes > trie_bytes and trie.size > 1:
                        for given_up in trie.give_up_heaviest():
                            yield elsewhere(*given_up)
            for text, claim in trie.root.texts():
                yield None, None, *claim, hashlib.sha256(text).hexdigest()
        return _batches(rows(), OWNERS)
    return settle


def text_owners(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 without white space), ``keep_id``, ``chars``, ``group_size``."""
    claims = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_fold_rows, CLAIM_TYPES)
    settled = None
    while claims is not None:
        seen = cut_lineage(claims.repartition("part").mapInArrow(_own_texts(trie_bytes), f"{CLAIM_TYPES}, digest string"))
        owners = seen.where("digest IS NOT NULL").select("digest", F.col("doc_id").alias("keep_id"), "chars", F.col("rows").alias("group_size"))
        settled = owners if settled is None else settled.unionByName(owners)
        left = seen.where("digest IS NULL").drop("digest")
        claims = None if left.isEmpty() else left
    return settled


HOT_GROUPS = 1000


def copy_groups(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the row with
    the most characters, white space included, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256``. NULL counts as empty text,
    which is a text like others, and a row without an id comes last among rows
    of as many characters. Rows that repeat the kept id with an equal text
    count as the same document, so all of them say ``kept``.

    A group with over a thousandth of all rows is looked up through a
    broadcast, since there can't be more than a thousand of them. All others
    are small enough to meet in one task.
    """
    bare = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(bare.cast("binary"), 256).alias("text_sha256"))
    owners = text_owners(docs, trie_bytes).select("digest", "keep_id", "group_size")
    total = owners.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") > total / HOT_GROUPS
    hot = owners.where(large).toDF("text_sha256", "hot_keep_id", "hot_size")
    spread = F.concat("text_sha256", F.lit("-"), F.xxhash64("doc_id").cast("string"))
    rows = rows.join(F.broadcast(hot), "text_sha256", "left").withColumn(
        "digest", F.when(F.col("hot_size").isNull(), F.col("text_sha256")).otherwise(spread))
    found = rows.join(owners.where(~large), "digest", "left")
    keep_id = F.when(F.col("hot_size").isNull(), F.col("keep_id")).otherwise(F.col("hot_keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("hot_size", "group_size").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
