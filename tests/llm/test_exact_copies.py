"""Exact copies against a plain dictionary of texts; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from trendlake.llm import exact_copies

DOCS = "doc_id long, text string, keep_id string, digest string"


def plain_groups(rows):
    groups = {}
    for doc_id, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), doc_id is None, doc_id))
    return sorted((str(doc_id), str(min(g)[2]), len(g), doc_id == min(g)[2], hashlib.sha256(bare.encode()).hexdigest())
                  for bare, g in groups.items() for _, _, doc_id in g)


def many_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(["a", "ab", "abc ", "é", "\n"], k=rng.randint(0, 9))) for _ in range(count)]


@pytest.mark.parametrize("trie_bytes", [exact_copies.TRIE_BYTES, 200, 1])
def test_groups_equal_a_dictionary_of_texts(spark, trie_bytes):
    """Small tries give up subtrees again and again, and still find every copy."""
    texts = [None, "", " \n", "x", " x", "x ", "X", "x ", "long " * 30_000, "long" * 30_000, "long " * 30_000 + "end", *many_texts(1, 60)]
    if trie_bytes > 1:
        texts += many_texts(2, 400) + ["the same text"] * 300
    rows = list(enumerate(texts)) + [(None, "x"), (None, "no other text is like this one")]
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], DOCS).repartition(3)
    found = exact_copies.copy_groups(docs, trie_bytes).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in found) == plain_groups(rows)


def test_no_documents(spark):
    found = exact_copies.copy_groups(spark.createDataFrame([], DOCS))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and found.collect() == []


def test_trie_returns_what_was_inserted():
    trie, expected = exact_copies.Trie(), {}
    for doc_id, text in enumerate(many_texts(3, 500)):
        data = text.encode()
        assert trie.insert(data, (doc_id, len(text), 1)) is None
        expected.setdefault(data, []).append(doc_id)
    assert {text: (claim[0], claim[2]) for text, claim in trie.root.texts()} == {t: (ids[0], len(ids)) for t, ids in expected.items()}
    assert (trie.bytes, trie.size) == trie.root.held()


def test_trie_gives_up_all_but_one_text():
    trie, texts = exact_copies.Trie(), {t.encode() for t in many_texts(4, 200)} | {b"", b"p" * 9000, b"p" * 9000 + b"q", b"p" * 9000 + b"rs"}
    for text in texts:
        trie.insert(text, (1, 1, 1))
    gone = set()
    while trie.size > 1:
        before = trie.size
        given_up = list(trie.give_up_heaviest())
        gone |= {text for text, _, _ in given_up}
        assert trie.size == before - len(given_up) < before and all(trie.insert(t, c) == path for t, c, path in given_up)
    assert gone | {text for text, _ in trie.root.texts()} == texts and len(gone) == len(texts) - 1
