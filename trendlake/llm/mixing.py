"""Mix sources to target weights by systematic sampling.

Each source gets a share of the mix by its weight, but no more than a fixed
multiple of its own size. Every document of a source expects the same number
of copies, target over size. The running sum of these expectations over the
source's documents, shifted by one random offset, emits a copy at each whole
number that it crosses. Documents run from large to small, so the words taken
stay within one large document of the target.

Ranks are made without sorting a source in one task. Documents fall into
small groups by size class and a hash, the groups' counts are summed in
order, and only the rank inside a group needs a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trendlake.llm.storage import count_words, cut_lineage

WEIGHTS = (5, 2, 1)
SHARE_PERCENT = 150
LARGEST_REPEAT = 2
SPREAD = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                   largest_repeat: int = LARGEST_REPEAT) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code-point order, NULL last, take the weights in turn. A target above
    ``largest_repeat`` times its source is cut to that, and the excess goes to
    the other sources by weight until none is above. The table has one row per
    source, so ordering it in one task is cheap.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int")).cast("double"))
    most = F.col("source_size") * float(largest_repeat)
    by_need = Window.orderBy((most / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * (share_percent / 100.0)
              - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return (weighed.withColumn("level", level)
            .withColumn("capped", F.col("level") * F.col("weight") > most)
            .withColumn("shared", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("capped") | F.col("shared").isNull(), most)
                    .otherwise(F.least(most, F.col("shared") * F.col("weight"))).alias("target")))


def plan_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                largest_repeat: int = LARGEST_REPEAT, seed: int = 17) -> DataFrame:
    """Copies that the mix takes of each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``, one row per row of ``docs``. NULL text has size
    0, and a source without words has target 0 and no copies. Rows that repeat
    an id are separate documents. Same input and seed, same copies. Texts are
    read once, to count their words.
    """
    sized = cut_lineage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return _with_copies(sized, weights, share_percent, largest_repeat, seed)


def _with_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_percent: int = SHARE_PERCENT,
                 largest_repeat: int = LARGEST_REPEAT, seed: int = 17) -> DataFrame:
    """The plan of :func:`plan_copies` for rows of ``doc_id``, ``source`` and ``size``; further columns are kept."""
    grouped = sized.withColumns({
        "origin": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "size_class": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "spread": F.pmod(F.xxhash64("doc_id", "size"), F.lit(SPREAD)).cast("int"),
    })
    keys = ["origin", "size_class", "spread"]
    earlier = (Window.partitionBy("origin").orderBy(F.desc("size_class"), "spread")
               .rowsBetween(Window.unboundedPreceding, -1))
    counted = cut_lineage(grouped.groupBy(*keys, "source").agg(F.count("*").alias("members"), F.sum("size").alias("words")))
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share_percent, largest_repeat)
    groups = counted.select(*keys, F.coalesce(F.sum("members").over(earlier), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy(*keys).orderBy(F.desc("size"), "doc_id")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1_000_003)) / 1_000_003.0
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    reached = lambda rank: F.floor(F.col("each") * rank + F.col("offset"))
    named = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"),
                           "source_size", "target", each.alias("each"), offset.alias("offset"))
    return (grouped.withColumn("rank", F.row_number().over(inside))
            .join(groups, keys).join(F.broadcast(named), "origin")
            .withColumn("rank", F.col("rank") + F.col("ahead"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (reached(F.col("rank")) - reached(F.col("rank") - 1)).cast("long").alias("copies"), *sized.columns[3:]))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`plan_copies` says, all columns kept.

    Rows carry their own number of copies, so ids may be missing or repeated.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    return (_with_copies(sized, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
