"""Main text of web pages by minimum cut.

A page becomes a sequence of text blocks. A linear classifier over a block's own features
(the elements and class names around it, the share of link text, its length) gives the
cost of calling it content or boilerplate; these are the capacities to source and sink.
Edges between neighboring blocks, and between blocks of the same parent element, cost
something if their ends are labelled differently. The minimum cut is the labelling of
least total cost; the blocks on the source's side are the main text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from batchcraft.llm.corpus import read_corpus

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|<[a-zA-Z/!?][^>]*\Z""", re.S)
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
_UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notices?|alert|popup|modal|menu|nav\w*|breadcrumbs?|"
    r"sidebar|side|footer|header|masthead|comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"signup|login|search|widget|pagination|pager|copyright|complementary|contentinfo|navigation)(?:$|[\s_-])",
    re.I,
)

_NOT_TEXT = {"script", "style", "template", "textarea", "noscript", "svg", "iframe", "title", "select", "object"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br input".split()
)
_BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
_CONTENT = {"article", "main"}

# The classifier: weights of a block's features, positive for content.
BIAS = -0.5
IN_CONTENT, IN_BOILERPLATE, IN_HEADER = 3.0, -9.0, -5.0
LINK_SHARE, LENGTH, FULL_LENGTH = -4.0, 2.0, 200
# Cost of labelling two neighboring blocks, or two of the same parent, differently.
NEIGHBORS, SIBLINGS = 0.5, 1.0


@dataclass
class Block:
    text: str
    score: float
    parent: int


@dataclass
class _Element:
    name: str
    number: int
    weight: float
    in_content: bool


def _element(name: str, attributes: str, number: int, parent: _Element) -> _Element:
    weight, in_content = parent.weight, parent.in_content or name in _CONTENT
    if name in _CONTENT and not parent.in_content:
        weight += IN_CONTENT
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if "=" in attributes else ""
    if name in _BOILERPLATE or (names and name not in ("body", "html") and _UNWANTED.search(names)):
        weight = min(weight, 0) + IN_BOILERPLATE
    elif name == "header" and not in_content:
        weight += IN_HEADER
    if attributes and _HIDDEN.search(attributes):
        weight = min(weight, 0) + IN_BOILERPLATE
    return _Element(name, number, weight, in_content)


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, comments and markup are left out."""
    blocks: list[Block] = []
    open_elements = [_Element("", 0, BIAS, False)]
    parts: list[str] = []
    linked = links = number = at = 0

    def close_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            inner = next(e for e in reversed(open_elements) if e.name not in _INLINE)
            above = next((e for e in reversed(open_elements[: open_elements.index(inner)]) if e.name not in _INLINE), inner)
            score = inner.weight + LINK_SHARE * min(1, linked / len(text)) + LENGTH * min(1, len(text) / FULL_LENGTH)
            blocks.append(Block(text, score, above.number))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if links else 0

    while match := _MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            if name not in _INLINE:
                close_block()
            if any(e.name == name for e in open_elements):
                while open_elements.pop().name != name:
                    pass
            links = sum(e.name == "a" for e in open_elements)
            continue
        if name in _NOT_TEXT:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            add(" ")
        if name not in _INLINE:
            close_block()
            # A new block ends an open paragraph, and an item the one before it.
            if open_elements[-1].name in _INLINE or open_elements[-1].name in ("p", "li", name):
                ends = {"p"} | ({name} if name in ("li", "td", "th", "tr", "dt", "dd", "option") else set())
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i].name in ends:
                        del open_elements[i:]
                        break
                    if open_elements[i].name not in _INLINE:
                        break
        if name not in _EMPTY:
            number += 1
            open_elements.append(_element(name, match[3], number, open_elements[-1]))
            links += name == "a"
    add(page[at:])
    close_block()
    return blocks


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut.

    A positive score is the capacity from the source, a negative one that to the sink;
    `edges` (a, b, capacity) work both ways. Flow goes along shortest paths, found by
    breadth-first search, until the sink is out of reach.
    """
    left = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    while True:
        came: dict[int, int] = {i: -1 for i, x in enumerate(left) if x > 1e-9}
        queue, sink = deque(came), None
        while queue:
            node = queue.popleft()
            if left[node] < -1e-9:
                sink = node
                break
            for other, capacity in near[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink is None:
            return [i in came for i in range(len(scores))]
        path = [sink]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(-left[sink], left[path[-1]], *(near[a][b] for b, a in zip(path, path[1:], strict=False)))
        left[sink] += flow
        left[path[-1]] -= flow
        for b, a in zip(path, path[1:], strict=False):
            near[a][b] -= flow
            near[b][a] += flow


def main_text(page: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = page_blocks(page)
    edges, last_of = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBORS))
        if block.parent in last_of:
            edges.append((last_of[block.parent], i, SIBLINGS))
        last_of[block.parent] = i
    content = minimum_cut([b.score for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) with the main text of each page.

    Null or empty html, and pages without content, give an empty text. One row per input
    row; ids and URLs may be null or repeat.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) if page else "" for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(read_corpus(spark, tables_dir, "pages"))
