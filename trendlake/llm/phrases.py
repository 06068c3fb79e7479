"""Collocations: phrases whose words stand together far more often than chance would have it.

Phrases are found by Toivonen's method. A sample of the text proposes the
phrases that look frequent. One pass over all text then counts these phrases
and their negative border: phrases that were not proposed but whose shorter
parts all were. A frequent phrase on the border means that longer ones may
have been missed. The next pass counts what the first one left out. It goes on
from every phrase that it meets for the first time, whatever its length, so
that no frequent phrase is left to find after it.

Most phrases on the border are rare, so the first pass adds up their hashes
only. That can make a phrase look too frequent, never too rare. The next pass
counts the words themselves of all phrases that may be frequent.

Sets of phrases are shared as bitmaps of bounded size. Two phrases may fall on
one bit; then a phrase too many is counted, never one too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from trendlake.llm.storage import cut_lineage, share_model
from trendlake.llm.text_bytes import Words, lower_ascii, mix, word_hashes
from trendlake.operators.enrich import sized_broadcast

LONGEST = 5
LEAST_USES = 100
KEPT_PHRASES = 2000
#: One piece of text in so many is sampled, and so many uses there propose a phrase.
SAMPLE_ONE_IN = 8
SAMPLE_USES = 4
#: Bits for each proposed phrase, and the most bits that a bitmap has (64 MB).
BITS_PER_PHRASE = 16
MOST_BITS = 1 << 29
BLOCK_BYTES = 4 << 20
RANK_GROUPS = 64

_GAP, _END = np.zeros(256, bool), np.zeros(256, bool)
_GAP[[0x20, 0x09]] = True
_END[list(b".,;:!?\n\x0b\x0c\r")] = True


class Block:
    """The words of many texts: their numbers in a dictionary, their hashes, and the piece and language of each."""

    def __init__(self, texts: list[bytes], langs: np.ndarray, sample_one_in: int):
        data = lower_ascii(np.frombuffer(b"\n".join(texts), np.uint8))
        ends = _END[data]
        inside = ~(ends | _GAP[data])
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, stops = edges[::2], edges[1::2]
        piece = np.cumsum(ends, dtype=np.int64)[starts] if len(starts) else np.zeros(0, np.int64)
        if sample_one_in > 1:
            drawn = mix(piece.astype(np.uint64) + np.uint64(len(data))) % np.uint64(sample_one_in) == 0
            starts, stops, piece = starts[drawn], stops[drawn], piece[drawn]
            marks = np.zeros(len(data) + 1, np.int8)
            marks[starts] += 1
            marks[stops] -= 1
            inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.piece, self.lang = piece, langs[np.searchsorted(text_ends, starts, side="right")]
        offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.words, self.word = words.dictionary, words.indices.to_numpy().astype(np.int64)
        spans = np.frombuffer(self.words.buffers()[1], np.int64)[:len(self.words) + 1] if len(self.words) else np.zeros(1, np.int64)
        letters = np.frombuffer(self.words.buffers()[2], np.uint8)[:spans[-1]] if len(self.words) else np.zeros(0, np.uint8)
        self.hashes = word_hashes(letters, Words(spans[:-1], spans[1:], np.array([0, len(spans) - 1])))


def _is_set(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_levels(block: Block, lang_hashes: np.ndarray, proposed: np.ndarray | None, frequent: np.ndarray | None,
                  longest: int) -> Iterator[tuple]:
    """For each length: which positions start a phrase to count, which of those phrases to report, and every phrase's hash.

    The first pass knows only ``proposed``: a phrase counts if both of its parts
    one word shorter were counted and are proposed. Without a bitmap, every
    phrase counts. The next pass also knows which of these phrases turned out
    ``frequent`` and reports them anew. All other phrases are new to it, and
    count if each part is frequent or new itself.
    """
    size = len(block.word)
    hashes = block.hashes[block.word]
    codes, known = mix(hashes + lang_hashes[block.lang]), np.ones(size, bool)
    counted = known
    for length in range(1, longest + 1):
        usable = counted if frequent is None else counted & (~known | _is_set(frequent, codes))
        yield counted, usable, codes
        fit, last = np.zeros(size, bool), max(size - length, 0)
        fit[:last] = block.piece[length:] == block.piece[:last]
        longer = lambda parts: fit & parts & np.append(parts[1:], [False] * min(size, 1))
        known = longer(known if proposed is None else known & _is_set(proposed, codes))
        counted = known if frequent is None else known | longer(usable)
        following = np.zeros(size, np.uint64)
        following[:last] = hashes[length:]
        codes = mix(codes * np.uint64(0x9E3779B97F4A7C15) + following)


def _count_phrases(proposed, frequent, longest: int, sample_one_in: int = 1):
    """Uses of each phrase to report (see :func:`phrase_levels`), in blocks of text.

    With ``frequent``, phrases come with their words, and all words of a
    language as uses of the empty phrase; otherwise as hashes.
    """
    def count_block(texts: list[bytes], names: list[str]) -> Iterator[pa.RecordBatch]:
        langs, lang_names = pd.factorize(np.array(names, object))
        block = Block(texts, langs, sample_one_in)
        lang_hashes = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in lang_names], np.uint64)
        bitmaps = (None if b is None else b.value for b in (proposed, frequent))
        if frequent:
            words = np.bincount(block.lang, minlength=len(lang_names))
            yield pa.record_batch([pa.array(lang_names, pa.string()), pa.array([""] * len(words)), pa.array(np.zeros(len(words), np.int32)),
                                   pa.array(words)], names=["lang", "phrase", "words", "uses"])
        group = block.lang
        for length, (counted, reported, codes) in enumerate(phrase_levels(block, lang_hashes, *bitmaps, longest), 1):
            following = np.zeros(len(group), np.int64)
            following[:max(len(group) - length + 1, 0)] = block.word[length - 1:]
            at = np.flatnonzero(counted)
            # Groups are numbered anew for each length, so the product stays small and equal numbers mean equal words.
            numbers, _ = pd.factorize(group[at] * (len(block.words) + 1) + following[at])
            group = np.zeros(len(group), np.int64)
            group[at] = numbers
            at, numbers = at[reported[at]], numbers[reported[at]]
            if not len(at):
                continue
            uses = np.bincount(numbers)
            head = np.zeros(len(uses), np.int64)
            head[numbers] = at
            head, uses = head[uses > 0], uses[uses > 0]
            if not frequent:
                yield pa.record_batch([pa.array(codes[head].view(np.int64)), pa.array(uses)], names=["code", "uses"])
                continue
            parts = [block.words.take(pa.array(block.word[head + k])) for k in range(length)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if length > 1 else parts[0]
            yield pa.record_batch([pa.array(np.asarray(lang_names, object)[block.lang[head]], pa.string()),
                                   phrase.cast(pa.large_string()).cast(pa.string()), pa.array(np.full(len(head), length, np.int32)),
                                   pa.array(uses)], names=["lang", "phrase", "words", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, size = [], [], 0
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                texts.append(text.as_buffer().to_pybytes())
                langs.append(lang)
                size += len(texts[-1])
                if size > BLOCK_BYTES:
                    yield from count_block(texts, langs)
                    texts, langs, size = [], [], 0
        if texts:
            yield from count_block(texts, langs)
    return count


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap with one bit set for each phrase's ``code``."""
    bits = min(max(1 << (BITS_PER_PHRASE * phrases.count()).bit_length(), 32768), MOST_BITS)
    place = F.col("code").bitwiseAND(F.lit(bits - 1)) + 1
    filled = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((bits // 32768, 4096), np.uint8)
    for row in filled.toLocalIterator():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def frequent_phrases(docs: DataFrame, least_uses: int = LEAST_USES, sample_one_in: int = SAMPLE_ONE_IN,
                     sample_uses: int = SAMPLE_USES) -> DataFrame:
    """Every phrase of one to five words used at least ``least_uses`` times in its language, with its exact ``uses``.

    Columns ``lang``, ``phrase``, ``words`` and ``uses``. The empty phrase
    stands for all words of a language. The sample's size and threshold only
    decide in which pass a phrase is counted, never the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))

    def common(count, least: int):
        """A bitmap of the phrases whose hashes are used often enough."""
        hashed = texts.mapInArrow(count, "code long, uses long").groupBy("code").agg(F.sum("uses").alias("uses"))
        return share_model(spark, _bitmap(cut_lineage(hashed.where(F.col("uses") >= least).select("code"))))

    proposed = common(_count_phrases(None, None, LONGEST - 1, sample_one_in), sample_uses)
    frequent = common(_count_phrases(proposed, None, LONGEST), least_uses)
    counted = texts.mapInArrow(_count_phrases(proposed, frequent, LONGEST), "lang string, phrase string, words int, uses long")
    return cut_lineage(counted.groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.sum("uses").alias("uses")).where(
        (F.col("uses") >= least_uses) | (F.col("words") == 0)))


def collocations(docs: DataFrame, kept: int = KEPT_PHRASES, least_uses: int = LEAST_USES, **sample) -> DataFrame:
    """The strongest collocations of each language, ranked.

    A candidate has two to five words. Cut in two, with ``l`` and ``r`` uses of
    the parts, it scores ``1000 * a * n / (l * r)``, rounded down, for ``a`` uses
    among the ``n`` words of its language. The weakest cut counts, and the
    first of equal ones. A phrase that is always part of the same longer
    phrase is left out. NULL text is empty and NULL ``lang`` is ``und``.
    """
    known = frequent_phrases(docs, least_uses, **sample)
    phrases = known.where("words > 0")
    # A longer phrase as frequent as one inside it has a neighbour one word longer that is as frequent too.
    words = F.split("phrase", " ")
    piece = lambda first, size: F.array_join(F.slice(words, first, size), " ")
    inner = F.explode(F.array(piece(F.lit(1), F.col("words") - 1), piece(F.lit(2), F.col("words") - 1)))
    within = phrases.where("words > 2").select("lang", inner.alias("phrase"), F.lit(None).cast("int").alias("words"),
                                              F.lit(None).cast("long").alias("uses"), F.col("uses").alias("longer_uses"))
    candidates = phrases.where("words > 1").withColumn("longer_uses", F.lit(0).cast("long")).unionByName(within).groupBy("lang", "phrase").agg(
        *(F.max(c).alias(c) for c in ("words", "uses", "longer_uses"))).where("longer_uses < uses")

    cuts = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("cut"), F.lit("l").alias("side"), piece(F.lit(1), k).alias("part")),
        F.struct(k.alias("cut"), F.lit("r").alias("side"), piece(k + 1, F.col("words") - k).alias("part"))))))
    parts = candidates.select("lang", "phrase", "uses", cuts.alias("cut")).select("lang", "phrase", "uses", "cut.*")
    part_uses = phrases.where(F.col("words") < LONGEST).select("lang", F.col("phrase").alias("part"), F.col("uses").alias("part_uses"))
    used = lambda k, side: F.max(F.when((F.col("cut") == k) & (F.col("side") == side), F.col("part_uses")))
    sides = parts.join(part_uses, ["lang", "part"]).groupBy("lang", "phrase").agg(
        F.max("uses").alias("a"), F.array(*(F.struct(F.lit(k).alias("k"), used(k, "l").alias("l"), used(k, "r").alias("r"))
                                            for k in range(1, LONGEST))).alias("cuts"))
    totals = known.where("words = 0").select("lang", F.col("uses").alias("n"))
    score = "CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0)) DIV (CAST(c.l AS DECIMAL(16,0)) * CAST(c.r AS DECIMAL(16,0)))"
    weakest = F.expr(f"array_min(transform(filter(cuts, c -> c.l IS NOT NULL), c -> struct({score} AS score, c.k AS k, c.l AS l, c.r AS r)))")
    scored = sides.join(sized_broadcast(totals), "lang").select("lang", "phrase", "a", "n", weakest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    heads = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*best))).where(F.col("rank") <= kept)
    ranked = heads.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= kept).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
