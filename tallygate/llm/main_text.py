"""Main text of web pages: blocks are labelled by a minimum cut between content and boilerplate."""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|([^<]+|<)", re.S)
REST = re.compile(r"<!--.*|()()()(.+)", re.S)  # what follows the last tag
HINTS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# A class list such as "hidden lg:block" hides a part on small screens only.
HIDDEN = re.compile(r"(?:^|\s)hidden(?![^\"'>]*:(?:block|flex|grid|inline|table))(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

# Elements without text of the page, elements that begin a new block, and those that hold other blocks.
SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "title", "head"}
BLOCKS = set("p div section article main nav header footer aside form ul ol li dl dt dd table tr td th h1 h2 h3 h4 h5 h6 "
             "blockquote pre figure figcaption address fieldset details summary body html hr".split())
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "col", "area", "base", "embed", "track"}
# Names of elements, classes and ids that tell what a part of the page is for.
ASIDE = set("nav footer aside form menu navbar navigation breadcrumb breadcrumbs sidebar widget ad ads advert advertisement "
            "sponsor sponsored promo banner cookie cookies consent gdpr notice alert newsletter subscribe signup login popup "
            "modal comment comments respond disqus replies share sharing social related recommended pagination pager masthead "
            "copyright toolbar search contentinfo complementary".split())
CONTENT = {"article", "main"}
# Class names that speak of a neighbour, not of the element itself.
BESIDE = re.compile(r"\b(?:with|has|without|no)[-_][\w-]+", re.I)

# Log-odds of content from text alone, before any page is seen: constant, length, share of link text, full sentence.
PRIOR = np.array([-1.5, 2.0, -5.0, 1.0])
NAMED = 6.0
SMOOTHNESS = 1.5


def blocks(html: str) -> list[tuple[str, np.ndarray, int, int]]:
    """The page's blocks in order: text, features, 1 / -1 / 0 for a part named content / boilerplate / neither, parent."""
    out: list = []
    stack = [("", 0, 0)]  # name, what it is part of, number
    text: list[str] = []
    state = {"links": 0, "number": 0, "in_link": 0}

    def close() -> None:
        words = " ".join("".join(text).split())
        if words:
            linked = min(1.0, state["links"] / len(words))
            ends = words[-1] in ".!?…。"
            out.append((words, np.array([1.0, math.log1p(len(words)) / 5, linked, float(ends)]), max(-1, stack[-1][1]), stack[-1][2]))
        text.clear()
        state["links"] = 0

    ends: dict[str, int] = {}

    def after(name: str, at: int) -> int:
        """The position behind the element that was just opened, if it is closed at all."""
        if name not in ends:
            ends[name] = max((tag.start() for tag in re.finditer(rf"</{re.escape(name)}\b", html, re.I)), default=-1)
        return _after(html, name, at) if at <= ends[name] or name in ("script", "style") else at

    at, last = 0, html.rfind(">")
    while found := MARKUP.match(html, at) if at <= last else REST.match(html, at):
        at = found.end()
        closing, name, attributes, plain = found.groups()
        if plain:
            piece = unescape(plain)
            text.append(piece)
            state["links"] += len(piece) * (state["in_link"] > 0)
            continue
        if not name:
            continue
        name = name.lower()
        if name == "a":
            state["in_link"] = 0 if closing else 1
        elif name == "br":
            text.append(" ")
        if name in SKIPPED or (not closing and name not in VOID and attributes and HIDDEN.search(attributes)):
            if not closing and not attributes.endswith("/"):
                at = after(name, at)
        elif name in BLOCKS:
            close()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                del stack[depth or len(stack) :]
            elif name not in VOID:
                if stack[-1][0] == "p" or stack[-1][0] == name == "li":
                    stack.pop()
                state["number"] += 1
                stack.append((name, _part(name, attributes, stack[-1][1]), state["number"] if name != "p" else stack[-1][2]))
    close()
    return out


def _after(html: str, name: str, at: int) -> int:
    """The position behind the element that was just opened; scripts and styles end at their first end tag."""
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}\b[^>]*>", re.I).finditer(html, at):
        depth += -1 if tag[1] else name not in SKIPPED
        if depth == 0:
            return tag.end()
    return len(html) if name in ("script", "style") else at


def _part(name: str, attributes: str, outer: int) -> int:
    """1 in an article, -2 in a part named as something else, -1 in a form, which may also wrap a whole page, else 0."""
    names = {name}
    for hint in HINTS.finditer(attributes or ""):
        hint_text = BESIDE.sub(" ", hint[1] or hint[2] or hint[3] or "")
        names.update(re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", hint_text).lower()))
    if outer == -2 or (names & ASIDE - {"form"} and name not in ("body", "html", *CONTENT)) or (name == "header" and outer == 0):
        return -2
    if names & CONTENT:
        return 1
    return -1 if name == "form" or "form" in names and name not in ("body", "html") else outer


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A node with gain g > 0 is tied to the source with capacity g, one with g < 0 to the sink with -g; ``edges`` tie
    two nodes both ways.  Flow is sent along shortest paths, level by level, until none is left.
    """
    n = len(gain)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)

    for i, g in enumerate(gain):
        tie(source, i, g, 0.0) if g > 0 else tie(i, sink, -g, 0.0)
    for a, b, c in edges:
        tie(a, b, c, c)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        turn = [0] * (n + 2)
        path: list[int] = []
        x = source
        while True:
            if x == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                x, path = source, []
            elif turn[x] < len(out[x]):
                e = out[x][turn[x]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[x] + 1:
                    path.append(e)
                    x = to[e]
                else:
                    turn[x] += 1
            elif path:
                x = to[path.pop() ^ 1]
                turn[x] += 1
            else:
                break


def main_text(html: str, weights: np.ndarray) -> str:
    """The text of the blocks on the content side of the cut, joined by one space."""
    found = blocks(html)
    gain = [float(x @ weights) + NAMED * part for _, x, part, _ in found]
    edges, last = [], {}
    for i, (_, _, part, parent) in enumerate(found):
        if i and found[i - 1][2] == part:
            edges.append((i - 1, i, SMOOTHNESS))
        if parent in last and last[parent] != i - 1:
            edges.append((last[parent], i, SMOOTHNESS / 2))
        last[parent] = i
    return " ".join(b[0] for b, kept in zip(found, minimum_cut(gain, edges)) if kept)


def fit_weights(pages: DataFrame, sample_pages: int) -> np.ndarray:
    """Logistic regression of the features on blocks whose part of the page is named by its markup.

    It sees at most ``sample_pages`` pages, those with the smallest hash of page_id, and keeps close to
    ``PRIOR`` where they say little.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(part > 0, *x.tolist()) for html in batch.column(0) for _, x, part, _ in blocks(html.as_py() or "") if part]
            total: dict = {}
            for row in rows:
                key = (row[0], *(round(v, 1) for v in row[1:]))
                total[key] = total.get(key, 0) + 1
            if total:
                columns = zip(*[(float(k[0]), *k[1:], float(n)) for k, n in total.items()])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], list("ycdefn"))

    sample = pages.where("html IS NOT NULL").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages).select("html")
    table = sample.mapInArrow(features, ", ".join(f"{c} double" for c in "ycdefn")).toPandas().to_numpy(float)
    y, x, n = table[:, 0], table[:, 1:5], table[:, 5]
    weights = PRIOR.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - 20 * (weights - PRIOR)
        weights = weights + np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 20 * np.eye(4), slope)
    return weights


def extract_main_text(pages: DataFrame, sample_pages: int = 400) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms, comments and other boilerplate.

    Each block of text gets a cost for either label from a classifier (its length, links and punctuation) and
    from names in the markup around it.  Neighbouring blocks, and blocks with the same parent element, are tied
    together, and the minimum cut separates content from boilerplate.  Character references are decoded, white
    space in a block becomes one space, and blocks are joined by one space in page order.

    A null or empty html, or a page without content, gives an empty text.  Returns page_id, url, text, n_chars.
    """
    weights = fit_weights(pages, sample_pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column(2)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
