"""The corpus jobs over a small table root that the tests write, held against plain Python."""

from __future__ import annotations

import hashlib
import re
import unicodedata
import zlib
from collections import Counter

import pytest

from tests.llm.test_corpus_operators import DOCS, ODD, prose
from trendlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A table root with odd documents and with texts in two made-up languages, and one without any rows."""
    texts = ODD + [prose(i, 20 + i, "es" if i % 2 else "en") for i in range(10, 150)]
    rows = [(i, t, "es" if i % 2 else "en", None if i % 7 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    root, empty = (str(tmp_path_factory.mktemp(name)) for name in ("corpus", "no_rows"))
    for path, kept in ((root, rows), (empty, [])):
        spark.createDataFrame(kept, DOCS).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame([(r[0], r[0] % 2, 0) for r in kept], LABELS).write.parquet(f"{path}/labels.parquet")
    return root, empty, {r[0]: r for r in rows}


def test_line_quality_applies_the_base_rules(spark, corpus):
    root, _, docs = corpus
    found = {r.doc_id: r for r in queries.line_quality(spark, root).collect()}
    assert found.keys() == docs.keys()
    for i, row in found.items():
        all_words = words(docs[i][1])
        windows = [tuple(all_words[k:k + 3]) for k in range(len(all_words) - 2)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(all_words), len(repeated))
        assert row.base_failed == (len(all_words) < 50 or 100 * len(repeated) > 50 * len(all_words))
        assert not (row.base_failed and row.kept)


def test_languages_of_documents_set_aside(spark, corpus):
    root, _, docs = corpus
    found = queries.document_languages(spark, root).collect()
    assert {r.doc_id for r in found} == docs.keys() and all(0 <= r.score <= 1 for r in found)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        lettered = any(unicodedata.category(c).startswith("L") for c in docs[r.doc_id][1] or "")
        assert (r.lang_pred == "und") == (not lettered)
    prose_rows = [r for r in found if r.held_out and r.doc_id >= len(ODD)]
    assert sum(r.lang_pred == docs[r.doc_id][2] for r in prose_rows) >= 0.9 * len(prose_rows)


def test_quality_scores_cover_every_document(spark, corpus):
    root, _, docs = corpus
    found = queries.quality_scores(spark, root).collect()
    assert {r.doc_id for r in found} == docs.keys()
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_source_mix_states_sizes_targets_and_words_taken(spark, corpus):
    root, _, docs = corpus
    found = {r.doc_id: r for r in queries.source_mix(spark, root).collect()}
    sizes = {i: len(words(d[1])) for i, d in docs.items()}
    assert {i: r["size"] for i, r in found.items()} == sizes
    for source in {d[3] for d in docs.values()}:
        members = [i for i, d in docs.items() if d[3] == source]
        assert {found[i].source_size for i in members} == {sum(sizes[i] for i in members)}
        taken, target = sum(found[i].taken for i in members), found[members[0]].target
        assert abs(taken - target) <= max(sizes[i] for i in members)
    assert all(r.taken <= 2 * r["size"] for r in found.values())
    assert found == {r.doc_id: r for r in queries.source_mix(spark, root).collect()}


def test_fingerprints_of_texts_and_their_edits(spark, corpus):
    root, _, docs = corpus
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, root).collect()}
    order = sorted(docs, reverse=True)
    prints = {}
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = docs[i][1] or "", docs[after][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1


@pytest.mark.parametrize("job", ["line_quality", "document_languages", "quality_scores", "source_mix",
                                 "document_fingerprints", "document_groups", "document_copies", "corpus_collocations"])
def test_a_table_without_rows_gives_no_rows(spark, corpus, job):
    assert getattr(queries, job)(spark, corpus[1]).count() == 0
