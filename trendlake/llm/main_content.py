"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read into runs of text blocks that share a container element. Each
run is a node. What its elements and class names say, and what a classifier
makes of its text, gives the cost of calling it content or boilerplate, which
become the capacities to the two terminals. Neighbouring runs, and runs close
in the element tree, are tied by smoothness edges. The minimum cut is the
labelling with the least total cost.

The classifier learns from the pages themselves: runs whose markup is clear
teach it how long, how linked and how punctuated text of either kind is. That
decides, together with the ties, where markup says nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|iframe|object|textarea|select|title|math|canvas|audio|video"
#: Elements that hold blocks.
CONTAINERS = frozenset("article main section nav header footer aside form div ul ol dl table blockquote figure "
                       "fieldset dialog details menu body center".split())
#: Elements inside a line of text; any other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: How strongly an element speaks for content (positive) or boilerplate.
ELEMENT_EVIDENCE = {"article": 8.0, "main": 6.0, "nav": -10.0, "footer": -10.0, "header": -6.0, "aside": -10.0,
                    "form": -10.0, "menu": -10.0, "dialog": -10.0, "button": -10.0}
#: Words in class names, ids and roles that speak for boilerplate or for content.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar side widget footer header masthead topbar cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe signup login search share sharing social related recommended comment comments "
    "reply replies respond disqus copyright legal pagination pager toolbar skip complementary contentinfo".split())
CONTENT_NAMES = frozenset("article content main post story entry body text".split())
#: Names that say what an article is. "comment-body" has none of them, "post with-sidebar" has one.
ARTICLE_NAMES = frozenset("article main post story entry".split())

#: The rest of a tag up to its ">". A quote opens a value only directly after "=".
_ATTRIBUTES = r"(?:[^>=]+|=(?:\s*(?:\"[^\"]*\"|'[^']*'))?)*+"
#: Of the silent elements only svg and math can close themselves.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?=({SILENT})[\s/>])(?:(?:svg|math)(?=[\s/]){_ATTRIBUTES}(?<=/)>|{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z))"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)


@dataclass
class Container:
    """An open element with its nearest evidence and its place in the element tree."""

    tag: str
    evidence: float
    path: tuple[int, ...]


@dataclass
class Run:
    """Consecutive blocks directly inside one container."""

    container: Container
    blocks: list[str] = field(default_factory=list)
    linked: int = 0


def _evidence(tag: str, attributes: str, above: float) -> float:
    """Evidence of an element: its own if it has any, else that of the element around it.

    An article inside clear boilerplate is part of it, such as a reader comment
    or a teaser, and so is one whose names speak for boilerplate only.
    """
    own = ELEMENT_EVIDENCE.get(tag, 0.0)
    if tag == "header" and above > 0 or tag == "article" and above <= -8:
        own = 0.0
    if attributes:
        if _HIDDEN.search(attributes):
            return -10.0
        names = {w for groups in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(groups).lower())}
        if tag == "article" and names & BOILERPLATE_NAMES and not names & ARTICLE_NAMES:
            own = 0.0
        if own <= 0 and names & BOILERPLATE_NAMES and tag not in ("body", "html"):
            own = min(own, -4.0 if names & CONTENT_NAMES else -8.0)
        elif not own and names & CONTENT_NAMES and above >= 0:
            own = 4.0
    return own or above


def page_runs(page: str) -> list[Run]:
    """The page's text blocks in order, grouped by container; markup, scripts and styles are left out."""
    root = Container("", 0.0, ())
    stack, runs, text, children, links, linked = [root], [], [], 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split()) if text else ""
        if block:
            if not runs or runs[-1].container is not stack[-1]:
                runs.append(Run(stack[-1]))
            runs[-1].blocks.append(block)
            runs[-1].linked += linked
        text.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            part = page[at:token.start()]
            text.append(part)
            linked += len(part) if links else 0
        at = token.end()
        if not token[3]:
            if token[1]:
                close_block() if token[1].lower() not in INLINE else None
            continue
        tag, closing, attributes = token[3].lower(), bool(token[2]), token[4]
        if tag == "a":
            links = 0 if closing else 1
        if closing:
            if tag not in INLINE:
                close_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close_block()
                    del stack[depth:]
                    break
                if stack[depth].tag in CONTAINERS and tag not in CONTAINERS:
                    break
            continue
        if tag not in INLINE:
            close_block()
            if tag in ("p", "li") and stack[-1].tag == tag:
                stack.pop()
        evidence = _evidence(tag, attributes, stack[-1].evidence)
        if tag not in VOID and (tag in CONTAINERS or evidence != stack[-1].evidence):
            close_block()
            children += 1
            stack.append(Container(tag, evidence, (*stack[-1].path, children)))
    if at < len(page):
        text.append(page[at:])
    close_block()
    return runs


#: How many classes each feature of a run's text has.
FEATURES = {"words a block": 6, "share of sentences": 4, "share of linked text": 5, "blocks": 3}
#: Markup at least this clear labels a run for the classifier.
CLEAR_EVIDENCE = 6.0
#: The most that the text of a run can say for or against it: less than the ties of a run amid others of one kind.
TEXT_LIMIT = 1.5


def text_features(run: Run) -> tuple[int, ...]:
    """The class of a run's text in each of :data:`FEATURES`."""
    blocks = len(run.blocks)
    words = sum(b.count(" ") + 1 for b in run.blocks) / blocks
    sentences = sum(b[-1] in ".!?…\"”»。！？" for b in run.blocks) / blocks
    linked = run.linked / sum(map(len, run.blocks))
    return (min(int(words).bit_length() - 1, 5), 0 if not sentences else 3 if sentences == 1 else 1 + (sentences > 0.5),
            0 if not linked else min(int(linked * 4), 3) + 1, min(blocks.bit_length() - 1, 2))


def fit_text_weights(counts: dict[tuple[tuple[int, ...], bool], int]) -> list[np.ndarray]:
    """Logistic regression on counted runs: for each feature, how much each class speaks for content.

    Both kinds weigh the same in total, so zero means undecided. Without runs
    of both kinds, every weight is zero.
    """
    sizes, totals = list(FEATURES.values()), Counter()
    for (_, content), n in counts.items():
        totals[content] += n
    weights = np.zeros(sum(sizes) + 1)
    if len(totals) == 2:
        starts = np.cumsum([0, *sizes[:-1]])
        rows, labels, shares = np.zeros((len(counts), len(weights))), np.zeros(len(counts)), np.zeros(len(counts))
        for i, ((classes, content), n) in enumerate(counts.items()):
            rows[i, [*(starts + classes), -1]], labels[i], shares[i] = 1.0, content, 100.0 * n / totals[content]
        for _ in range(25):
            odds = 1 / (1 + np.exp(-rows @ weights))
            curve = (rows * (shares * odds * (1 - odds))[:, None]).T @ rows + np.eye(len(weights))
            weights += np.linalg.solve(curve, rows.T @ (shares * (labels - odds)) - weights)
    return np.split(weights, np.cumsum(sizes))


def fit_page_model(pages: DataFrame) -> list[np.ndarray]:
    """Learn :func:`fit_text_weights` from every run with clear markup in ``html``.

    Tasks send counts of feature classes, of which there are a few hundred.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for page in batch.column("html"):
                seen.update((text_features(run), run.container.evidence > 0) for run in page_runs(page.as_py() or "")
                            if abs(run.container.evidence) >= CLEAR_EVIDENCE)
        yield pa.record_batch([pa.array([list(classes) for classes, _ in seen], pa.list_(pa.int32())),
                               pa.array([content for _, content in seen], pa.bool_()), pa.array(seen.values(), pa.int64())],
                              names=["classes", "content", "n"])

    found = pages.select("html").mapInArrow(count, "classes array<int>, content boolean, n long")
    counts = found.groupBy("classes", "content").agg(F.sum("n").alias("n")).collect()
    return fit_text_weights({(tuple(r["classes"]), r["content"]): r["n"] for r in counts})


def run_cost(run: Run, weights: list[np.ndarray] | None = None) -> float:
    """Cost of calling a run boilerplate, less the cost of calling it content.

    Without learned ``weights``, long sentences speak for content and links against it.
    """
    if weights is not None:
        text = weights[-1][0] + sum(w[c] for w, c in zip(weights, text_features(run)))
        return run.container.evidence + float(np.clip(text, -TEXT_LIMIT, TEXT_LIMIT))
    joined = sum(map(len, run.blocks))
    words = sum(b.count(" ") + 1 for b in run.blocks)
    sentences = sum(b[-1] in ".!?…\"”»" for b in run.blocks)
    wording = min(words / len(run.blocks) / 10, 1.5) + sentences / len(run.blocks) - 3.0 * run.linked / joined - 0.75
    return run.container.evidence + wording


def minimum_cut(costs: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay on the content side of the minimum cut; a node that fits both sides is boilerplate.

    A positive cost is the node's capacity from the content terminal, a
    negative one its capacity to the boilerplate terminal; ties hold in both
    directions. A node whose cost outweighs all its ties is settled at once,
    and its ties become costs of its neighbours. Flow is only pushed through
    what is left, one connected part at a time.
    """
    costs, near = list(costs), [{} for _ in costs]
    for (a, b), tie in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + tie
    kept: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        node = waiting.popleft()
        held = sum(near[node].values())
        if kept[node] is None and (costs[node] > held or costs[node] <= -held):
            kept[node] = costs[node] > held
            for other, tie in near[node].items():
                costs[other] += tie if kept[node] else -tie
                del near[other][node]
                waiting.append(other)
            near[node] = {}
    for first in range(len(costs)):
        if kept[first] is None:
            part, found = [first], {first}
            for node in part:
                part += [other for other in near[node] if other not in found]
                found.update(near[node])
            content = _push_flow(part, costs, near)
            for node in part:
                kept[node] = node in content
    return kept


def _push_flow(part: list[int], costs: list[float], near: list[dict[int, float]]) -> set[int]:
    """The nodes of ``part`` that still have room from the content terminal once no more flow fits."""
    source, sink = -1, -2
    room = {node: {**near[node], sink: max(-costs[node], 0.0), source: 0.0} for node in part}
    room[source], room[sink] = {node: max(costs[node], 0.0) for node in part}, dict.fromkeys(part, 0.0)
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            node = queue.popleft()
            for other, left in room[node].items():
                if left > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink not in came:
            return set(came)
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str, weights: list[np.ndarray] | None = None) -> str:
    """The page's content blocks in order, joined by one space; empty if it has none.

    White space inside a block becomes one space and character references are
    decoded. Where markup says nothing, text is judged by the learned ``weights``.
    """
    runs = page_runs(page)
    if not runs:
        return ""
    ties: dict[tuple[int, int], float] = {}
    latest: dict[tuple[int, ...], int] = {}
    for i, run in enumerate(runs):
        if i:
            ties[i - 1, i] = 0.5
        for level in (run.container.path, run.container.path[:-1]):
            if level in latest:
                ties[latest[level], i] = ties.get((latest[level], i), 0.0) + (1.0 if level == run.container.path else 0.5)
            latest[level] = i
    content = minimum_cut([run_cost(r, weights) for r in runs], ties)
    return " ".join(block for run, kept in zip(runs, content) if kept for block in run.blocks)


def extract_main_text(pages: DataFrame, column: str = "text", weights: list[np.ndarray] | None = None) -> DataFrame:
    """``pages`` with the main text of its ``html`` in ``column`` instead of the html.

    ``weights`` come from :func:`fit_page_model`, for these pages or others like them.

    NULL html gives empty text. Other columns pass through; one that already
    has the name ``column`` is replaced.
    """
    rest = pages.drop(column)
    keep = [n for n in rest.columns if n != "html"]
    schema = rest.select(*keep).schema.add(column, StringType())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column("html")]
            yield pa.record_batch([*(batch.column(n) for n in keep), pa.array(texts, pa.string())], names=schema.names)

    return rest.mapInArrow(extract, schema)
