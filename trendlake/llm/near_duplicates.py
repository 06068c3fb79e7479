"""Near-duplicate documents: b-bit MinHash candidates, exact confirmation, connected groups.

1. Documents with the same set of word shingles collapse to the one with the smallest id.
2. Each remaining set gets MinHash minima. Runs of minima form bands, and sets
   that agree in a band share a bucket. Four bits of every minimum are packed
   into a signature whose matching bits estimate similarity.
3. In each bucket all sets are compared with one pivot, the member that shares
   most buckets: for copies of one text that is the text itself. This takes a
   number of comparisons in proportion to the bucket, not to its square.
4. Links are confirmed on full sets, and linked sets form groups.
5. Sets left outside their bucket's group may still have a partner other than
   the pivot. Shingles that no other set has bound how similar a set can be to
   anything. The few sets that the bound leaves open are compared with all
   mates that share one of their rarest shingles, which finds every partner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlake.llm.storage import cut_lineage
from trendlake.llm.text_bytes import find_words, lower_ascii, mix, text_blocks, word_hashes, word_shingles

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS = 24
ROWS_PER_BAND = 4
MINIMA = BANDS * ROWS_PER_BAND
#: How far an estimate may lie below the limit before the pair is dropped: six standard errors.
ESTIMATE_MARGIN = 0.25

_RANDOM = np.random.default_rng(2026)
_FACTORS = _RANDOM.integers(0, 2**62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)
_NIBBLES = 0x1111111111111111


def _shingled(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in text_blocks(texts):
        block.data = lower_ascii(block.data)
        words = find_words(block)
        yield word_shingles(word_hashes(block.data, words), words.bounds, width)


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, minima = [], [], []
            for hashes, bounds in _shingled(batch.column("text"), width):
                least = np.zeros((len(bounds) - 1, MINIMA), dtype=np.uint64)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    for k in range(MINIMA):
                        least[filled, k] = np.minimum.reduceat(hashes * _FACTORS[k] + _SHIFTS[k], bounds[filled])
                minima.append(least)
                for begin, end in zip(bounds[:-1], bounds[1:]):
                    distinct = np.unique(hashes[begin:end])
                    sizes.append(len(distinct))
                    keys.append(int(mix(distinct).sum(dtype=np.uint64)) ^ len(distinct))
                    keys.append(int(mix(distinct ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
            least = np.vstack(minima) if minima else np.zeros((0, MINIMA), dtype=np.uint64)
            bands = np.zeros((len(least), BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(ROWS_PER_BAND):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS_PER_BAND])
            bits = (mix(least) & np.uint64(15)).reshape(len(least), -1, 16)
            packed = np.bitwise_or.reduce(bits << np.arange(0, 64, 4, dtype=np.uint64), axis=2)
            lists = lambda a: pa.ListArray.from_arrays(
                pa.array(np.arange(0, a.size + 1, a.shape[1]), pa.int32()), pa.array(a.ravel().view(np.int64)))
            pairs = np.array(keys, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(pairs[:, 0]),
                                   pa.array(pairs[:, 1]), lists(bands), lists(packed)],
                                  names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "signature"])
    return sign


def _sets(width: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(hashes[begin:end]).view(np.int64) for hashes, bounds in _shingled(batch.column("text"), width)
                    for begin, end in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(pa.int64()))], names=["doc_id", "shingles"])
    return shingle


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity from two packed signatures: equal four-bit pieces, less those equal by chance."""
    def differing(a: Column, b: Column) -> Column:
        x = a.bitwiseXOR(b)
        for step in (1, 2):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(_NIBBLES))).cast("int")

    words = MINIMA // 16
    equal = 1 - reduce(lambda a, b: a + b, (differing(left[i], right[i]) for i in range(words))) / float(MINIMA)
    return (equal - 1 / 16) / (1 - 1 / 16)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``links`` (``a``, ``b``): columns ``id``, ``component_id``.

    Alternates two star contractions until nothing changes: larger neighbours
    are moved to the smallest neighbour, then smaller ones are. Rounds grow
    with the logarithm of the longest chain.
    """
    def checksum(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    seen = checksum(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()
        edges = cut_lineage(small)
        now = checksum(edges)
        if now == seen:
            break
        seen = now
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``similar_percent`` of their union or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (whether the row is that document), one row per
    row of ``docs``. A-Z count as lower case. A text with fewer words than a
    shingle is one shingle; a text without words is linked with nothing, and
    so is a row without an id, whose ``component_id`` is NULL. Rows that
    repeat an id share its group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = cut_lineage(texts.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, signature array<long>"))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = usable.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    distinct = (usable.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                .dropDuplicates(["doc_id"]))
    in_bands = distinct.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    crowded = in_bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(in_bands.join(crowded, "bucket"))

    known = members.groupBy("id").agg(F.sum("members").alias("mates"))
    pivots = (members.join(known, "id").groupBy("bucket")
              .agg(F.max(F.struct("mates", (-F.col("id")).alias("minus_id"))).alias("best"))
              .select("bucket", (-F.col("best.minus_id")).alias("pivot")))
    met = members.join(pivots, "bucket").where("id != pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()

    sets = cut_lineage(texts.join(known.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                       .dropDuplicates(["doc_id"]).mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"))
    signatures = distinct.select("doc_id", "signature")
    side = lambda df, name: df.toDF(name, f"{df.columns[1]}_{name}")

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = (pairs.join(side(signatures, "a"), "a").join(side(signatures, "b"), "b")
                  .where(estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= similar_percent / 100 - ESTIMATE_MARGIN)
                  .select("a", "b"))
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return (likely.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
                .select("a", "b", common.alias("common"), (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
                .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * similar_percent).select("a", "b"))

    links = cut_lineage(confirmed(met))
    groups = connected_groups(links)
    more = cut_lineage(confirmed(_open_pairs(members, pivots, groups, sets, similar_percent)))
    if not more.isEmpty():
        groups = connected_groups(groups.toDF("a", "b").unionByName(more))

    first_of = firsts.join(groups, F.col("first_id") == F.col("id"), "left").select(
        "key_a", "key_b", F.coalesce("component_id", "first_id").alias("component_id"))
    named = usable.select("doc_id", "n_shingles", "key_a", "key_b").join(first_of, ["key_a", "key_b"]).select(
        "doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _open_pairs(members: DataFrame, pivots: DataFrame, groups: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """Bucket mates in different groups that could still be similar enough.

    ``shared`` counts a set's shingles that some other set of these buckets
    has too. Two sets have at most the smaller ``shared`` in common, which
    bounds their similarity.
    """
    grouped = members.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    placed = grouped.join(mixed.select("bucket"), "bucket").select("bucket", "id", "n", "group")
    ids = placed.select(F.col("id").alias("doc_id")).distinct()
    single = (sets.join(ids, "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("shingle"))
              .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("id")).where("holders = 1")
              .groupBy("id").agg(F.count("*").alias("own")))
    able = (placed.join(single, "id", "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0)))
            .where(F.col("shared") * 100 >= F.col("n") * similar_percent).drop("own"))
    reach = F.floor(F.col("shared") * ((100 + similar_percent) / similar_percent) - F.col("n") + 1e-6)
    able = cut_lineage(able.withColumn("largest_mate", reach))
    smallest = able.groupBy("bucket").agg(F.min("n").alias("smallest"))
    centre = pivots.join(groups, F.col("pivot") == F.col("id"), "left").select(
        "bucket", F.coalesce("component_id", "pivot").alias("centre"))
    outside = cut_lineage(able.join(smallest, "bucket").where("largest_mate >= smallest").join(centre, "bucket")
                          .where("group != centre").select("bucket", "id"))
    mates = able.join(outside.select("bucket").distinct(), "bucket", "left_semi").select("id", "n", "group").distinct()
    return _pairs_by_rare_shingles(mates, outside.select("id").distinct(), sets, similar_percent)


def _pairs_by_rare_shingles(mates: DataFrame, asked: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """Pairs of an ``asked`` set and one of ``mates`` in another group that share an early, rare shingle.

    With each set's shingles ordered from rare to common, the first common
    one of a similar pair comes early in both: all shingles before it are
    missing in the other set. Its places so bound what the two can have in common.
    """
    listed = sets.join(mates, F.col("doc_id") == F.col("id")).select("id", "n", "group", F.explode("shingles").alias("shingle"))
    holders = listed.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    missing = listed.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1")
    own = missing.groupBy("id").agg(F.count("*").alias("own"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("holders", "shingle")) - 1
    early = (listed.join(holders, "shingle").withColumn("place", place).join(own, "id", "left")
             .withColumn("most", F.col("n") - F.coalesce("own", F.lit(0)) - F.col("place"))
             .where(F.col("most") * 100 >= F.col("n") * similar_percent).select("id", "n", "group", "shingle", "most"))
    early = cut_lineage(early)
    left = early.join(asked, "id", "left_semi").toDF("x", "x_n", "x_group", "shingle", "x_most")
    enough = F.least("most", "x_most") * (100 + similar_percent) >= (F.col("n") + F.col("x_n")) * similar_percent
    return (early.join(left, "shingle").where((F.col("group") != F.col("x_group")) & enough)
            .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct())


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Documents without words, and rows without an id, are kept. Of rows that
    repeat both the id and the text of a kept document, one stays.
    """
    ids = cut_lineage(near_duplicate_groups(docs, **options).where("doc_id is not null and n_shingles > 0")
                      .groupBy("doc_id").agg(F.bool_or("kept").alias("stays"), F.count("*").alias("times"))
                      .where("not stays or times > 1"))
    columns = [F.col(f"`{n}`") for n in docs.columns]
    repeated = docs.join(ids.where("stays").select("doc_id"), "doc_id", "left_semi").select(*columns)
    return (docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*columns)
            .unionByName(repeated.dropDuplicates(["doc_id", "text"])))
