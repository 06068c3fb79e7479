"""The minimum cut against every labelling, and what it adds to learned costs; all pages are made up for the test."""

from __future__ import annotations

import random
import time
from itertools import product

from trendlake.llm import main_content


def price(costs, ties, kept):
    return (sum(max(c, 0.0) if not k else max(-c, 0.0) for c, k in zip(costs, kept))
            + sum(t for (a, b), t in ties.items() if kept[a] != kept[b]))


def random_nodes(seed: int, count: int):
    rng = random.Random(seed)
    costs = [rng.uniform(-3, 3) for _ in range(count)]
    ties = {(i, i + 1): rng.choice([0.5, 1.5]) for i in range(count - 1)}
    ties |= {(i, min(i + rng.randint(2, 6), count - 1)): 0.5 for i in range(0, count - 2, 2)}
    return costs, ties


def test_cut_costs_no_more_than_any_labelling():
    for seed in range(60):
        costs, ties = random_nodes(seed, 10)
        best = min(price(costs, ties, kept) for kept in product([True, False], repeat=len(costs)))
        assert abs(price(costs, ties, main_content.minimum_cut(costs, ties)) - best) < 1e-6


def test_long_pages_are_cut_quickly():
    costs, ties = random_nodes(1, 40_000)
    began = time.process_time()
    main_content.minimum_cut(costs, ties)
    assert time.process_time() - began < 3


def sentence(rng):
    return " ".join(rng.choices(["river", "stone", "of", "a", "quiet", "town"], k=rng.randint(9, 30))) + "."


def test_learned_costs_and_ties_decide_without_telling_names(spark):
    rng = random.Random(2)
    told = "<nav><ul>{}</ul></nav><article>{}</article><footer>All rights</footer>"
    links = lambda: "".join(f'<li><a href="/{i}">part {i}</a></li>' for i in range(rng.randint(3, 8)))
    pages = [(told.format(links(), "".join(f"<p>{sentence(rng)}</p>" for _ in range(rng.randint(1, 6)))),) for _ in range(80)]
    weights = main_content.fit_page_model(spark.createDataFrame([*pages, (None,), ("",)], "html string"))

    story = [sentence(rng), sentence(rng), "Oh no", sentence(rng), sentence(rng)]
    page = f"<div><ul>{links()}</ul></div><div>{''.join(f'<div>{s}</div>' for s in story)}</div><div><ul>{links()}</ul></div>"
    assert main_content.main_text(page, weights) == " ".join(story)
    costs = {run.blocks[0]: main_content.run_cost(run, weights) for run in main_content.page_runs(page)}
    assert costs["Oh no"] < 0 < costs[story[0]]


def test_no_pages_to_learn_from(spark):
    weights = main_content.fit_page_model(spark.createDataFrame([], "html string"))
    assert main_content.main_text("<article><p>One line.</p></article>", weights) == "One line."
