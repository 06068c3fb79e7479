"""Short codes for vectors: product quantisation by Lloyd's rounds over cover trees.

Vectors become integers, are cut into equal parts, and each part is replaced by
the nearest entry of its codebook. Blocks of vectors build one cover tree for
each part, once. A node stands for a ball of parts around its centre. With the
parts in tree order, running sums give the sum of any node's members by one
subtraction, so a round assigns a whole node at once where the triangle
inequality shows that all members share their nearest entry. Only other nodes
are opened, and only parts in open leaves are compared one by one.

All sums and distances are integers, so results don't depend on how rows are
dealt to tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendlake.llm.storage import cut_lineage, share_model
from trendlake.operators.enrich import sized_broadcast

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LEAF_MEMBERS = 16
MAX_LEVELS = 12
#: Components up to this size keep squared distances exact in 64 bits.
LARGEST = 2.0**16


@dataclass
class Level:
    """Nodes of one depth: the node above each, its centre, its radius, and its members' span in tree order."""

    above: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass
class CoverTree:
    """Points in tree order, the row that each came from, and the levels from the root down."""

    points: np.ndarray
    rows: np.ndarray
    levels: list[Level]


def _square(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    gap = left.astype(np.int64) - right
    return np.einsum("...i,...i->...", gap, gap)


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree of integer ``points``, built level by level for all open nodes at once.

    In each node the first member without a centre becomes a centre and takes
    every other one within half the node's radius, until none is left. Centres
    below one node thus lie further apart than that. Nodes with few members,
    or with equal ones, are leaves.
    """
    rows = np.arange(len(points))
    radius = np.sqrt(_square(points, points[:1]).max(keepdims=True))
    levels = [Level(np.zeros(1, np.int64), points[:1], radius, np.zeros(1, np.int64), np.array([len(points)]))]
    while len(levels) < MAX_LEVELS:
        top = levels[-1]
        parents = np.flatnonzero((top.last - top.first > LEAF_MEMBERS) & (top.radii > 0))
        if not len(parents):
            break
        at, node = _members(top.first[parents], top.last[parents])
        node, members = parents[node], points[rows[at]]
        near_enough = (top.radii[node] / 2) ** 2
        centre, todo = np.zeros(len(at), np.int64), np.arange(len(at))
        while len(todo):
            heads = np.flatnonzero(np.diff(node[todo], prepend=-1))
            pivot = todo[np.repeat(heads, np.diff(np.append(heads, len(todo))))]
            near = _square(members[todo], members[pivot]) <= near_enough[todo]
            centre[todo[near]] = pivot[near]
            todo = todo[~near]
        # Centres are numbered by where they stand, so this order keeps each node's members together.
        moved = np.argsort(centre, kind="stable")
        rows[at] = rows[at[moved]]
        starts = np.flatnonzero(np.diff(centre[moved], prepend=-1))
        radii = np.sqrt(np.maximum.reduceat(_square(members, members[centre])[moved], starts))
        sizes = np.diff(np.append(starts, len(at)))
        levels.append(Level(node[moved[starts]], members[centre[moved[starts]]], radii, at[starts], at[starts] + sizes))
    return CoverTree(points[rows], rows, levels)


def _members(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position in the spans ``first`` to ``last``, and the number of its span."""
    sizes = last - first
    span = np.repeat(np.arange(len(first)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[span], span


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of points that share their nearest entry: first, last and the entry's index, ties to the lowest.

    A whole node gets its centre's entry if the next nearest one is more than
    two radii further away. A leaf that stays open is compared point by point.
    """
    spans, active = [], np.zeros(1, np.int64)
    for depth, level in enumerate(tree.levels):
        far = np.sqrt(_square(level.centres[active][:, None], entries[None]))
        nearest = far.argmin(1)
        ranked = np.sort(far, 1)
        spare = ranked[:, 1] * (1 - 1e-9) - ranked[:, 0] if len(entries) > 1 else np.full(len(active), np.inf)
        sure = spare > 2 * level.radii[active]
        spans.append((level.first[active[sure]], level.last[active[sure]], nearest[sure]))
        is_open = np.zeros(len(level.first), bool)
        is_open[active[~sure]] = True
        below = tree.levels[depth + 1] if depth + 1 < len(tree.levels) else None
        active = np.flatnonzero(is_open[below.above]) if below else np.zeros(0, np.int64)
        if below:
            is_open[below.above[active]] = False
        at, _ = _members(level.first[is_open], level.last[is_open])
        spans.append((at, at + 1, _square(tree.points[at][:, None], entries[None]).argmin(1)))
        if not len(active):
            break
    return tuple(np.concatenate(column) for column in zip(*spans))


def _plant_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one row: its ids, its labels and its cover trees."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        whole = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int32)
        trees = [build_tree(part) for part in np.split(whole, PARTS, axis=1)]
        offsets = pa.array([0, batch.num_rows], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, batch.column(i)) for i in (0, 1)]
        yield pa.record_batch([*lists, pa.array([pickle.dumps(trees)], pa.binary())], names=["vec_ids", "labels", "trees"])


def _sum_parts(shared):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members and component sums of each codebook entry, over this task's vectors."""
        totals = None
        for batch in batches:
            for trees in batch.column("trees"):
                for part, (tree, entries) in enumerate(zip(pickle.loads(trees.as_py()), shared.value)):
                    first, last, entry = assign(tree, entries)
                    running = np.zeros((len(tree.points) + 1, tree.points.shape[1] + 1), np.int64)
                    np.cumsum(tree.points, 0, out=running[1:, 1:])
                    running[:, 0] = np.arange(len(running))
                    totals = np.zeros((PARTS, ENTRIES, running.shape[1]), np.int64) if totals is None else totals
                    np.add.at(totals[part], entry, running[last] - running[first])
        if totals is not None:
            part, entry, place = (i.ravel() for i in np.indices(totals.shape))
            yield pa.record_batch([pa.array(x) for x in (part, entry, place, totals.ravel())], names=["part", "entry", "place", "total"])
    return sums


def _write_codes(shared):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch.column("vec_ids")[row].values, batch.column("labels")[row].values
                chosen, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, (tree, entries) in enumerate(zip(pickle.loads(batch.column("trees")[row].as_py()), shared.value)):
                    first, last, entry = assign(tree, entries)
                    at, span = _members(first, last)
                    chosen[tree.rows[at], part] = entry[span]
                    error[tree.rows[at]] += _square(tree.points[at], entries[entry[span]])
                yield pa.record_batch([ids, labels, pa.array([c.tobytes().hex() for c in chosen]), pa.array(error)],
                                      names=["vec_id", "label", "code", "error"])
    return codes


def encode_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The code of each vector and how far it lies from what the code stands for.

    A vector is left out if it is NULL, holds a NULL, NaN or infinite
    component, or has another length than the kept vector with the smallest
    id. That length must be a multiple of eight, and components must lie
    within ±65,536; anything else is an error. Rows without ``vec_id`` come last when
    the first codebooks are chosen, and rows that repeat an id are ordered by
    their components. Returns ``vec_id``, ``code`` (two hex digits for each
    part), ``error`` (squared distance), ``label_error`` (its sum over the
    vectors with the same ``label``, NULL being one) and ``codebooks_sha256``.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.select("vec_id", "label", F.col(vector).alias("parts")).where(F.forall("parts", finite))
    width, largest = kept.agg(F.coalesce(F.min_by(F.size("parts"), "vec_id"), F.min(F.size("parts"))),
                              F.max(F.array_max(F.transform("parts", F.abs)))).first()
    width = PARTS if width is None else width
    if not width or width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    if largest is not None and largest > LARGEST:
        raise ValueError(f"components must lie within ±{LARGEST:.0f}")
    kept = kept.where(F.size("parts") == width)
    heads = kept.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(ENTRIES).collect()
    first = np.floor(np.array([h["parts"] for h in heads], np.float64).reshape(-1, width) * SCALE)
    codebooks = [part.astype(np.int64) for part in np.split(first, PARTS, axis=1)]

    vec_type, label_type = (kept.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    trees = cut_lineage(kept.mapInArrow(_plant_trees, f"vec_ids array<{vec_type}>, labels array<{label_type}>, trees binary"))
    for _ in range(ROUNDS if heads else 0):
        sums = trees.select("trees").mapInArrow(_sum_parts(share_model(spark, codebooks)), "part long, entry long, place long, total long")
        found = sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        totals = {(r["part"], r["entry"], r["place"]): int(r["total"]) for r in found}
        for part, entries in enumerate(codebooks):
            for entry in range(len(entries)):
                if count := totals[part, entry, 0]:
                    entries[entry] = [totals[part, entry, place] // count for place in range(1, entries.shape[1] + 1)]

    schema = f"vec_id {vec_type}, label {label_type}, code string, error long"
    codes = cut_lineage(trees.mapInArrow(_write_codes(share_model(spark, codebooks)), schema))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel())
    return codes.join(sized_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
