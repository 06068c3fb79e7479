"""Vector codes against plain Lloyd's rounds over all vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from trendlake.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, components int"


def plain_codes(rows):
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 4096).astype(np.int64)
    parts = np.split(whole, 8, axis=1)
    books = [part[:16].copy() for part in parts]
    gaps = lambda part, book: ((part[:, None] - book[None]) ** 2).sum(2)
    for _ in range(6):
        for part, book in zip(parts, books):
            nearest = gaps(part, book).argmin(1)
            for entry in set(nearest):
                mine = part[nearest == entry]
                book[entry] = mine.sum(0) // len(mine)
    far = [gaps(part, book) for part, book in zip(parts, books)]
    errors = [int(e) for e in sum(f.min(1) for f in far)]
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    codes = ["".join(f"{f[i].argmin():02x}" for f in far) for i in range(len(rows))]
    return [(r[0], code, error, by_label[r[2]], digest) for r, code, error in zip(rows, codes, errors)]


def check(spark, rows):
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTORS).repartition(3)
    assert sorted(tuple(r) for r in vector_codes.encode_vectors(frame).collect()) == plain_codes(rows)


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (7, 16))
    rows = [(i, [float(x) for x in centres[i % 7] + rng.normal(0, 0.02, 16)], [None, 1, 2][i % 3]) for i in range(900)]
    rows += [(1000 + i, [0.25] * 16, 1) for i in range(300)]  # a third of all vectors may be equal
    rows += [(2000, None, 1), (2001, [None] + [0.5] * 15, 1), (2002, [math.nan] * 16, None), (2003, [math.inf] * 16, 2)]
    check(spark, rows)


def test_fewer_vectors_than_entries_and_ties(spark):
    check(spark, [(i, [float(i % 2)] * 8, None) for i in range(5)])


def test_no_usable_vectors(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1, "", 1)], VECTORS)).collect() == []
    assert vector_codes.encode_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_vectors_that_cannot_be_cut_are_an_error(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "", 1)], VECTORS))


def test_tree_assigns_whole_nodes_and_agrees_with_every_distance():
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.integers(-900, 900, (10, 8))[rng.integers(0, 10, 3000)] + rng.integers(-40, 40, (3000, 8)), np.zeros((500, 8), int)])
    tree, entries = vector_codes.build_tree(points), points[:16]
    first, last, entry = vector_codes.assign(tree, entries)
    spread = np.full(len(points), -1)
    for a, b, e in zip(first, last, entry):
        assert (spread[a:b] == -1).all()
        spread[a:b] = e
    nearest = ((tree.points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
    assert (spread == nearest).all() and (points[tree.rows] == tree.points).all()
    assert (last - first).max() >= 200
