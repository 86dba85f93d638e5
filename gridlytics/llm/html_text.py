"""Main text of web pages by minimum-cut labelling.

A page becomes a sequence of text blocks. A classifier prices each block as content and as
boilerplate; these prices are its capacities to the two terminals. Neighbouring blocks are tied to
each other, and blocks under one DOM element to that element, so that labels change where the page
changes. The minimum cut, found by maximum flow, is the cheapest labelling.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Elements whose text is never shown as running text; everything up to their end tag is skipped.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "xmp", "noembed",
       "noframes", "object", "canvas", "select", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line of text and don't begin a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A start tag closes an open element of these kinds first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "section", "div", "blockquote"}

#: Elements nested deeper stand beside each other, as in browsers.
DEPTH = 512

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert",
                     "menu", "menubar", "toolbar"}
#: Words in the class or id of elements that seldom hold a part of the article.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "overlay", "sidebar", "menu", "nav", "navbar",
    "navigation", "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "comment", "comments", "disqus",
    "respond", "reply", "replies", "share", "sharing", "social", "related", "recommended", "newsletter", "subscribe",
    "signup", "login", "pagination", "pager", "widget", "toolbar", "copyright", "disclaimer", "skip",
}
CONTENT_NAMES = {"article", "content", "post", "entry", "story", "body", "main", "text"}
WHOLE_PAGE = {"html", "body", "main", "article"}

#: Price of a label that the markup rules out, of parting neighbours, and of parting a block from its element.
CERTAIN, NEIGHBOURS, SIBLINGS = 1000.0, 1.0, 0.5
#: Price of a boilerplate name around a block, and the part of its evidence that a block keeps under one
#: when the heart of the page is sought.
NAMED, KEPT = 12.0, 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)\]\]>|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
_ARTICLE_MARKUP = re.compile(r"<(?:article|main|h1)\b", re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Element:
    tag: str
    parent: int
    #: Above 0 for article markup, below for boilerplate; ``-CERTAIN`` for elements that can't hold the article.
    leaning: float
    #: Whether the class or id has a boilerplate name.
    named: bool = False


@dataclass
class Block:
    element: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _element(tag: str, attributes: str, parent: int, outer: Element) -> Element:
    ruled_out = Element(tag, parent, -CERTAIN)
    if outer.leaning <= -CERTAIN or tag in BOILERPLATE_TAGS or tag == "header" and outer.leaning <= 0:
        return ruled_out
    own, named = 3.0 if tag in CONTENT_TAGS else 0.0, False
    if attributes and not attributes.isspace():
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return ruled_out
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
                return ruled_out
            if name == "role" and value.lower() in BOILERPLATE_ROLES:
                return ruled_out
            if name in ("class", "id") and tag not in WHOLE_PAGE:
                words = {w.lower() for w in _NAME.findall(value)}
                named |= bool(words & BOILERPLATE_NAMES)
                own += 1.5 * bool(words & CONTENT_NAMES)
    return Element(tag, parent, max(outer.leaning, own), named)


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Elements of a page (each after its parent) and its text blocks in page order."""
    elements = [Element("", 0, 0.0)]
    stack = [0]
    blocks: list[Block] = []
    block: Block | None = None
    links = at = 0

    def text(raw: str) -> None:
        nonlocal block
        if not raw or block is None and raw.isspace():
            return
        if block is None:
            block = Block(stack[-1], any(elements[e].tag in ("h1", "h2", "h3", "h4") for e in stack[-3:]))
            blocks.append(block)
        block.parts.append(raw)
        block.linked += len(raw) * bool(links)

    # Nothing after the last ">" can be a tag, and without this bound every open "<" would be searched to the end.
    last_tag = page.rfind(">") + 1
    #: Elements that are not closed again from here on.
    open_ended: set[str] = set()
    articles = [m.start() for m in _ARTICLE_MARKUP.finditer(page)]
    body = 0

    def closing(tag: str) -> re.Match | None:
        """The next end tag of an element."""
        found = None if tag in open_ended else re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at, last_tag)
        if found is None:
            open_ended.add(tag)
        return found

    def wraps_page() -> bool:
        """Whether a form is the frame of a whole page, as some servers write it, and not a form to fill in."""
        end = found.start() if (found := closing("form")) else len(page)
        return 2 * (end - at) > len(page) - body and bisect_left(articles, at) < bisect_left(articles, end)

    while (m := _MARKUP.search(page, at, last_tag)) is not None:
        text(html.unescape(page[at : m.start()]))
        at = m.end()
        if m[0].startswith("<!--") and (at < m.start() + 7 or not m[0].endswith("-->")):
            at = len(page)
        if m["cdata"]:
            text(m["cdata"])
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "br":
            text(" ")
        if tag not in INLINE:
            block = None
        if m["end"]:
            if any(elements[e].tag == tag for e in stack):
                while elements[stack[-1]].tag != tag:
                    links -= elements[stack.pop()].tag == "a"
                links -= elements[stack.pop()].tag == "a"
        elif tag in RAW:
            if not m["attributes"].endswith("/") and (close := closing(tag)):
                at = close.end()
            elif tag in ("script", "style", "textarea", "title"):
                at = len(page)
        elif tag not in VOID:
            closed = CLOSES.get(tag, set()) | (set() if tag in INLINE else {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                name = elements[stack[depth]].tag
                if name in closed:
                    links -= sum(elements[e].tag == "a" for e in stack[depth:])
                    del stack[depth:]
                elif name in SCOPES:
                    break
            if tag == "a":
                links += 1
            if len(stack) > DEPTH:
                links -= elements[stack.pop()].tag == "a"
            body = at if tag == "body" else body
            elements.append(_element("div" if tag == "form" and wraps_page() else tag, m["attributes"], stack[-1], elements[stack[-1]]))
            elements[-1].tag = tag
            stack.append(len(elements) - 1)
    text(html.unescape(page[at:]))
    return elements, blocks


def price(block: Block, text: str, leaning: float) -> float:
    """Evidence that a block belongs to the article, as a log-odds score."""
    if leaning <= -CERTAIN:
        return -CERTAIN
    linked = block.linked / max(1, sum(map(len, block.parts)))
    score = leaning - 4.0 * linked + min(len(text), 400) / 100 - 0.6
    return score + 0.8 * (text[-1] in ".!?…:;\"'”»。") + 0.8 * block.heading


def name_prices(elements: list[Element], blocks: list[Block], scores: list[float]) -> list[float]:
    """What boilerplate names cost the blocks of each element.

    The heart of a page is the element whose own blocks look most like an article. Names of elements
    around it, such as ``has-sidebar``, tell how the page is laid out and cost nothing.
    """
    depth = [0] * len(elements)
    for i, element in enumerate(elements):
        depth[i] = depth[element.parent] + element.named
    evidence: dict[int, float] = {}
    for block, score in zip(blocks, scores):
        holder = block.element if elements[block.element].tag in SCOPES else elements[block.element].parent
        evidence[holder] = evidence.get(holder, 0.0) + max(score, 0.0) * KEPT ** depth[block.element]
    at = max(evidence, key=evidence.__getitem__, default=0)
    around = set()
    while at and (around or evidence[at] > 1):
        around.add(at)
        at = elements[at].parent
    prices = [0.0] * len(elements)
    for i, element in enumerate(elements):
        prices[i] = prices[element.parent] + NAMED * (element.named and i not in around)
    return prices


class Flow:
    """Maximum flow by blocking flows along shortest paths; node 0 is the source and 1 the sink."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def tie(self, a: int, b: int, forth: float, back: float) -> None:
        self.edges[a].append(len(self.to))
        self.edges[b].append(len(self.to) + 1)
        self.to += [b, a]
        self.room += [forth, back]

    def levels(self) -> list[int]:
        level = [-1] * len(self.edges)
        level[0], queue = 0, [0]
        for node in queue:
            for e in self.edges[node]:
                if self.room[e] > 1e-9 and level[self.to[e]] < 0:
                    level[self.to[e]] = level[node] + 1
                    queue.append(self.to[e])
        return level

    def source_side(self) -> list[bool]:
        """Saturate the graph; true for the nodes that the source still reaches."""
        while (level := self.levels())[1] >= 0:
            tried, path, node = [0] * len(self.edges), [], 0
            while True:
                if node == 1:
                    sent = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= sent
                        self.room[e ^ 1] += sent
                    full = next(i for i, e in enumerate(path) if self.room[e] <= 1e-9)
                    node = self.to[path[full] ^ 1]
                    del path[full:]
                    continue
                while tried[node] < len(self.edges[node]):
                    e = self.edges[node][tried[node]]
                    if self.room[e] > 1e-9 and level[self.to[e]] == level[node] + 1:
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    node = self.to[path.pop() ^ 1]
                    tried[node] += 1
                    continue
                path.append(e)
                node = self.to[e]
        return [x >= 0 for x in level]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one per line."""
    elements, blocks = parse(page or "")
    texts = [" ".join("".join(b.parts).split()) for b in blocks]
    kept = [(b, t) for b, t in zip(blocks, texts) if t]
    scores = [price(b, t, elements[b.element].leaning) for b, t in kept]
    if all(s <= -CERTAIN for s in scores):
        return ""
    names = name_prices(elements, [b for b, _ in kept], scores)
    scores = [s - names[b.element] for s, (b, _) in zip(scores, kept)]
    groups = {e: i for i, e in enumerate(sorted({elements[b.element].parent for b, _ in kept}))}
    flow = Flow(2 + len(kept) + len(groups))
    for i, (block, _) in enumerate(kept):
        node = 2 + i
        flow.tie(0, node, scores[i], 0.0) if scores[i] > 0 else flow.tie(node, 1, -scores[i], 0.0)
        flow.tie(node, 2 + len(kept) + groups[elements[block.element].parent], SIBLINGS, SIBLINGS)
        if i:
            flow.tie(node - 1, node, NEIGHBOURS, NEIGHBOURS)
    content = flow.source_side()
    return "\n".join(t for i, (_, t) in enumerate(kept) if content[2 + i])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html).

    Returns (page_id, url, text). A null or empty page, or one without an article, has an empty text.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    columns = pages.select("page_id", "url", "html")
    return columns.mapInArrow(run, StructType([*columns.schema.fields[:2], StructField("text", StringType())]))
