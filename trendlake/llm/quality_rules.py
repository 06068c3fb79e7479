"""Line-first cleaning with Spark's own expressions only.

Every line is judged: navigation bars, menus with one entry on each line,
boilerplate phrases, symbol noise and shouting. Failing lines are removed, and
a document that loses too many of its words with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendlake.llm.storage import WORD

SYMBOLS = r"[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]"
#: Phrases of page furniture; a short line with one of them is not content.
BOILERPLATE = ("all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|accept cookies"
               "|enable javascript|sign up for our newsletter|subscribe to our|click here|read more|share this"
               "|skip to content|log ?in to (continue|comment)|lorem ipsum")

#: A word with a capital and no small letter.
SHOUTED = r"(?<![^\x20\x09-\x0D])[^\p{Ll}\x20\x09-\x0D]*\p{Lu}[^\p{Ll}\x20\x09-\x0D]*+(?![^\x20\x09-\x0D])"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_kept_words",
            "clean_text")

#: A menu entry: a few words without the punctuation that ends a sentence or a clause.
ENTRY_WORDS = 3
SENTENCE_END = r"[\p{Po}\p{Pf}\p{Pe}\"'][\x20\x09-\x0D]*\z"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LONGEST_FURNITURE = 25
MOST_MARKED_PERCENT = 20
MOST_SHOUTED_PERCENT = 60
LEAST_KEPT_PERCENT = 50


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words inside a 3-word window that the text holds twice or more.

    Windows are hashed. Only a text with an equal pair sorts them with their
    positions, and the words that the repeated windows cover are then counted
    once each.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, j, k: F.get(s, j)["h"].eqNullSafe(F.get(s, k)["h"])
        repeated = _let(placed, lambda s: F.transform(
            F.filter(s, lambda x, j: ((j > 0) & same(s, j, j - 1)) | same(s, j, j + 1)), lambda x: x["i"]))
        return _let(F.sort_array(repeated), lambda at: F.aggregate(
            F.transform(at, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes))
                .otherwise(0)).cast("long")


def judge_line(line: Column) -> Column:
    """A line with its word count and whether it reads as content.

    A line fails when separators such as ``|`` stand between many of its
    words, when too many words carry symbols, when it shouts, or when it is
    short page furniture.
    """
    counted = F.struct(line.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"),
                       F.regexp_count(line, F.lit(SYMBOLS + "+")).alias("marked"),
                       F.regexp_count(line, F.lit(SHOUTED)).alias("shouted"))
    return _let(counted, lambda c: F.struct(
        c["line"].alias("line"), c["words"].alias("words"),
        (~((c["marked"] * 100 > c["words"] * MOST_MARKED_PERCENT)
           | ((c["words"] >= 5) & (c["shouted"] * 100 > c["words"] * MOST_SHOUTED_PERCENT))
           | ((c["words"] <= LONGEST_FURNITURE) & c["line"].rlike(f"(?i){BOILERPLATE}")))).alias("passes"),
        (c["words"].between(1, ENTRY_WORDS) & ~c["line"].rlike(SENTENCE_END)).alias("entry")))


def without_menus(lines: Column) -> Column:
    """Judged lines, of which three or more menu entries in a row fail."""
    def in_menu(judged: Column, i: Column) -> Column:
        entry = lambda step: (i + step >= 0) & F.coalesce(F.get(judged, i + step)["entry"], F.lit(False))
        return entry(0) & ((entry(-1) & (entry(-2) | entry(1))) | (entry(1) & entry(2)))

    return _let(lines, lambda judged: F.when(~F.exists(judged, lambda x: x["entry"]), judged).otherwise(F.transform(
        judged, lambda x, i: F.struct(x["line"].alias("line"), x["words"].alias("words"), (x["passes"] & ~in_menu(judged, i)).alias("passes"),
                                      x["entry"].alias("entry")))))


def _judged(docs: DataFrame, least_kept_percent: int) -> DataFrame:
    """The measures of each text beside ``row``, which holds all other columns, so that no name can clash."""
    rest = [F.col(f"`{n}`") for n in docs.columns if n != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(F.struct(*rest).alias("row") if rest else F.lit(None).alias("row"), text.alias("_text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                        without_menus(F.transform(F.split(text, "\n"), judge_line)).alias("_all_lines"))
    parts = parts.withColumn("_lines", F.filter("_all_lines", lambda x: x["words"] > 0))
    lines, passing = F.col("_lines")["line"], F.filter("_all_lines", lambda x: x["passes"])
    measured = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.aggregate(passing["words"], F.lit(0), lambda total, n: total + n).cast("long").alias("n_kept_words"),
        F.array_join(passing["line"], "\n").alias("clean_text"))
    # A generator of one row keeps later filters from computing the measures a second time.
    made = parts.select("row", F.inline(F.array(measured)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    kept = ~failed & (F.col("n_kept_words") * 100 >= F.col("n_words") * least_kept_percent)
    return made.withColumns({"base_failed": failed, "kept": kept})


def judge_documents(docs: DataFrame, least_kept_percent: int = LEAST_KEPT_PERCENT) -> DataFrame:
    """``docs`` without ``text``, with line and document measures, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``n_kept_words`` and
    ``clean_text`` (the passing lines, and blank ones as they stand); columns of ``docs`` with these names
    are replaced. NULL text counts as empty, which has no words and fails.
    Nothing is shuffled.
    """
    rest = [n for n in docs.columns if n != "text" and n not in MEASURES]
    return _judged(docs, least_kept_percent).select(*(F.col("row")[n].alias(n) for n in rest), *MEASURES)


def clean_documents(docs: DataFrame, least_kept_percent: int = LEAST_KEPT_PERCENT) -> DataFrame:
    """The accepted rows of ``docs`` with their passing lines as ``text``, and ``n_chars`` to match if there is one.

    All other columns and their order stay as they are, whatever their names, and nothing is shuffled.
    """
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return _judged(docs, least_kept_percent).where("kept").select(
        *(changed[n].alias(n) if n in changed else F.col("row")[n].alias(n) for n in docs.columns))
