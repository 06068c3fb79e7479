"""Collocations against a plain count of every phrase; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from trendlake.llm import phrases

DOCS = "text string, lang string, phrase string, uses int"


def plain_collocations(rows, least, kept):
    uses, totals, out = {}, Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        counts = uses.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, counts in uses.items():
        frequent = {p: a for p, a in counts.items() if a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inside:
                score, _, left, right = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:kept], 1)]
    return sorted(out)


def corpus():
    rng = random.Random(4)
    words = ["the", "The", "of", "Écu", "écu", "state", "art", "a b", "new york city", "x-ray", "one"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(1, 40))) + rng.choice([".", "\n", " ! ", "", " "]), rng.choice(["en", "de", None, ""]))
            for _ in range(300)]
    # A word used often in one text only, and phrases that a sample is likely to miss.
    return rows + [(None, "en"), ("", None), (" \t ", "fr"), ("rare " * 60, "en"), ("odd pair here, " * 12, "de"), ("loud " * 20_000, "es")]


@pytest.mark.parametrize("sample", [{}, {"sample_one_in": 50, "sample_uses": 30}])
def test_collocations_equal_a_plain_count(spark, sample):
    """A poor sample proposes little, so the second pass must find the rest."""
    rows = corpus()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(3)
    found = phrases.collocations(docs, kept=40, least_uses=10, **sample).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 10, 40)


def test_no_documents(spark):
    found = phrases.collocations(spark.createDataFrame([], DOCS))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.collect() == []
