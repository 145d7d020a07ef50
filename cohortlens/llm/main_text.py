"""Main-text extraction from web pages by minimum cut.

A page becomes a list of text blocks. A linear classifier over tags, class
names, link share and length gives each block a cost for being called content
or boilerplate; these are the capacities to the two terminals of a graph.
Neighbouring blocks, and the next block under the same parent, are joined by
edges whose capacity falls with their distance in the DOM. The minimum cut,
found by maximum flow, is the labelling with the least total cost, so a short
paragraph inside an article stays and a long sentence inside a footer goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

from pyspark.sql import DataFrame

from cohortlens.llm.arrow import map_rows

# Comments, declarations, and tags whose quoted values hold no ">". Nothing here looks past the next ">" in vain.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\">]*\"|'[^'>]*')*+)>", re.S
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_TAG_STOP = re.compile(r">|=\s*([\"'])")
# A whole attribute, so that no search starts inside a value. An unclosed quote runs to the end of the tag.
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|\S*))?""")
_WORD = re.compile(r"[a-z]+")

# Elements whose content is never text of the page.
_SKIPPED = frozenset(
    "script style noscript template title textarea select option button svg math iframe object canvas audio video "
    "datalist head".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
# An opening tag ends an open element of these kinds (tags authors leave unclosed).
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "body": ("head",),
}
_CLOSES |= dict.fromkeys(
    "p h1 h2 h3 h4 h5 h6 div ul ol dl table pre blockquote article section nav aside header footer main form "
    "figure address fieldset details".split(), ("p",)
)

# Words of names in class, id and role that mark a region. A name counts only if it has no other words than
# these and those of layout, so "related-posts" marks a region and "related-work" does not.
_APART = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert comment comments disqus reply replies respond related recommended share sharing social "
    "subscribe subscription newsletter signup login popup modal overlay paywall".split()
)
_FRAME = frozenset(
    "nav navigation navbar menu menubar breadcrumb breadcrumbs footer sidebar widget pagination pager toolbar "
    "masthead topbar complementary contentinfo search toc".split()
)
_TEXT = frozenset("article content post entry story main body text maincontent articlebody postbody".split())
_LAYOUT = frozenset(
    "area bar block body bottom box card column container content feed form group header holder inner item items label left "
    "links list main module outer page panel policy post posts region right row section site slot thread title top unit "
    "wrap wrapper".split()
)
_COMMENTS = frozenset("comment comments disqus reply replies respond".split())
_KNOWN = _APART | _FRAME | _TEXT | _LAYOUT
_FRAME_TAGS = frozenset("nav footer aside menu dialog".split())
_REGION_TAGS = _FRAME_TAGS | {"article", "main", "header", "form"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_APART_SCORE, _FRAME_SCORE, _ARTICLE_SCORE, _TEXT_SCORE = -8.0, -6.0, 5.0, 3.0
#: A region marked by a form or an id alone is text after all if at least so many of its words, and half of them, are in long paragraphs.
_OVERRULING_WORDS, _LONG_PARAGRAPH = 40, 20


class _Region:
    """A part of the page with one score. A hint holds until long paragraphs overrule it."""

    __slots__ = ("own", "outer", "number", "hint", "words", "long_words")

    def __init__(self, own: float, outer: _Region | None, number: int, hint: bool = False):
        self.own, self.outer, self.number, self.hint = own, outer, number, hint
        self.words = self.long_words = 0

    def settle(self) -> None:
        """Fix the score once all text is known; outer regions settle first."""
        if self.hint and self.long_words >= max(_OVERRULING_WORDS, self.words / 2):
            self.own = self.outer.own


class _Element:
    """An open element: ``at`` is its place among them, ``block`` the nearest one that is not inline."""

    __slots__ = ("tag", "region", "apart", "at", "block", "number", "outer")

    def __init__(self, tag: str, region: _Region, apart: bool, parent: _Element | None, number: int):
        self.tag, self.region, self.apart, self.number = tag, region, apart, number
        self.at = parent.at + 1 if parent else 0
        self.outer = parent.number if parent else 0
        self.block = parent.block if parent and tag in _INLINE else self


def _marks(names: str) -> set[str]:
    """Words of the names that are made of known words only."""
    return {word for name in names.split() if (words := _WORD.findall(name)) and _KNOWN.issuperset(words) for word in words}


def _region(parent: _Element, tag: str, attributes: str, number: int) -> tuple[_Region, bool]:
    """The region that an element opens, or else its parent's, and whether all in it stays apart."""
    region = parent.region
    if parent.apart or not attributes and tag not in _REGION_TAGS:
        return region, parent.apart
    words: set[str] = set()
    ids: set[str] = set()
    hidden = False
    if attributes:
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name in ("class", "role"):
                words |= _marks(value)
            elif name == "id" and tag not in _INLINE and tag not in _HEADINGS and tag != "p":
                ids |= _marks(value)
            elif name == "style":
                hidden = hidden or "display:none" in value.replace(" ", "")
            elif name in ("hidden", "aria-hidden"):
                hidden = hidden or value in ("", "hidden", "true")
    if tag in ("body", "html"):
        words, ids = set(), set()
    if hidden or words & _APART or ids & _COMMENTS:
        return _Region(_APART_SCORE, region, number), True
    if tag in ("article", "main"):
        return _Region(_ARTICLE_SCORE, region, number), False
    if tag in _FRAME_TAGS or words & _FRAME:
        return _Region(_FRAME_SCORE, region, number), False
    if (tag == "header" or "header" in words) and region.own < _TEXT_SCORE:
        return _Region(_FRAME_SCORE, region, number), False
    if tag == "form" or ids & (_APART | _FRAME):
        return _Region(_FRAME_SCORE, region, number, hint=True), False
    if (words | ids) & _TEXT and (region.own >= 0 or region.hint):
        return _Region(max(region.own, _TEXT_SCORE), region, number), False
    return region, False


class _Block:
    __slots__ = ("text", "cost", "depth", "region", "parent", "linked", "held", "tag")

    def __init__(self, text: str, linked: int, held: dict[_Region, int], element: _Element):
        self.text, self.linked, self.held, self.tag = text, linked, held, element.tag
        self.depth, self.parent = element.at, element.outer
        self.region = max(held, key=held.get).number
        self.cost = 0.0


def _cost(text: str, linked: int, region: float, tag: str) -> float:
    """Classifier score of one block: above zero for content, below for boilerplate.

    ``region`` is the mean region score of the block's characters.
    """
    words = text.count(" ") + 1
    score = 0.5 + region + min(words, 40) * 0.05 - 4.0 * linked / max(1, len(text)) * (region < 4)
    if text[-1] in ".!?:;\"'”»…。！？":
        score += 0.5
    elif words < 4 and tag not in _HEADINGS:
        score -= 0.3
    if tag in _HEADINGS:
        score += 0.5
    return score


class _Tags:
    """Tags of a page from left to right, in time that grows with its length whatever its quotes."""

    def __init__(self, page: str):
        self.page, self.last = page, page.rfind(">")
        self.unclosed: set[str] = set()

    def next(self, position: int) -> tuple[int, int, str | None, str | None, str] | None:
        """Start, end, slash, name and attributes of the next tag, if there is one; comments have no name."""
        while True:
            start = self.page.find("<", position)
            if start < 0:
                return None
            if start > self.last and not self.page.startswith(("<!", "<?"), start):
                return None
            if found := _TAG.match(self.page, start):
                return start, found.end(), found[1], found[2], found[3] or ""
            if found := _TAG_NAME.match(self.page, start):
                end = self._end(found.end())
                return start, end, found[1], found[2], self.page[found.end() : end - 1]
            position = start + 1

    def _end(self, position: int) -> int:
        """Where a tag ends whose values hold ">"; a quote that is never closed counts for nothing."""
        first = self.page.find(">", position)
        while stop := _TAG_STOP.search(self.page, position):
            quote = stop[1]
            if quote is None:
                return stop.end()
            close = -1 if quote in self.unclosed else self.page.find(quote, stop.end())
            if close < 0:
                self.unclosed.add(quote)
                return max(first, self.page.find(">", stop.end())) + 1
            position = close + 1
        return first + 1


def blocks_of(page: str) -> list[_Block]:
    """The page's text blocks in order, with references decoded and white space folded."""
    blocks: list[_Block] = []
    top = _Region(0.0, None, 0)
    regions = [top]
    stack = [_Element("", top, False, None, 0)]
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    parts: list[str] = []
    held: dict[_Region, int] = {}  # characters of the block in each region
    linked = number = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(_Block(text, linked, dict(held), stack[-1].block))
                words = text.count(" ") + 1
                region = max(held, key=held.get)
                region.words += words
                if words >= _LONG_PARAGRAPH and linked < 0.3 * len(text):
                    region.long_words += words
            parts.clear()
            held.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if "&" in text:
            text = html.unescape(text)
        if size := len(text.strip()):
            region = stack[-1].region
            held[region] = held.get(region, 0) + size
            if opened["a"]:
                linked += size
        parts.append(text)

    def close(at: int) -> None:
        if stack[-1].block.at >= at:
            flush()
        while len(stack) > at:
            opened[stack.pop().tag] -= 1

    tags = _Tags(page)
    position = 0
    while True:
        found = tags.next(position)
        if found is None:
            take(page[position:])
            break
        start, end, slash, tag, attributes = found
        if start > position:
            take(page[position:start])
        position = end
        if tag is None:
            continue
        tag = tag.lower()
        if slash:
            if opened[tag]:
                at = len(stack) - 1
                while stack[at].tag != tag:
                    at -= 1
                close(at)
            continue
        if tag in _SKIPPED and tag != "head":
            ending = None if tag in endless else re.compile(rf"</{re.escape(tag)}\b[^>]*+>", re.I).search(page, position)
            if ending:
                position = ending.end()
            else:
                endless.add(tag)
                if tag in ("script", "style", "template", "svg", "noscript"):
                    break
            continue
        if tag in _VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                flush()
            continue
        if tag not in _INLINE:
            flush()
            for kind in _CLOSES.get(tag, ()):
                if (block := stack[-1].block).tag == kind:
                    close(block.at)
        if attributes.endswith("/") and tag in _INLINE:
            continue
        number += 1
        region, apart = _region(stack[-1], tag, attributes, number)
        if region is not stack[-1].region:
            regions.append(region)
        stack.append(_Element(tag, region, apart, stack[-1], number))
        opened[tag] += 1
    flush()
    for region in regions:
        region.settle()
    for block in blocks:
        mean = sum(region.own * n for region, n in block.held.items()) / sum(block.held.values())
        block.cost = _cost(block.text, block.linked, mean, block.tag)
    return blocks


def _edges(blocks: list[_Block]) -> list[dict[int, float]]:
    """Smoothness capacities between neighbours in the page and in the DOM."""
    near: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}

    def join(i: int, j: int, base: float) -> None:
        a, b = blocks[i], blocks[j]
        capacity = base / (1 + abs(a.depth - b.depth)) * (1.0 if a.region == b.region else 0.2)
        near[i][j] = near[i].get(j, 0.0) + capacity
        near[j][i] = near[j].get(i, 0.0) + capacity

    for i, block in enumerate(blocks):
        if i:
            join(i - 1, i, 1.0)
        if block.parent in last:
            join(last[block.parent], i, 1.0)
        last[block.parent] = i
    return near


def content_side(costs: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Labels of the minimum cut: True on the content side.

    ``costs`` above zero are capacities from the content terminal, below zero
    to the boilerplate terminal; ``near[i][j]`` is the capacity from i to j and
    is changed in place. Flow is pushed from each node with supply to the
    nearest node with demand. A search that finds no demand closes its nodes
    for good, so long pages cost little more than their length.
    """
    left = list(costs)
    content = [False] * len(costs)
    for source, supply in enumerate(costs):
        while left[source] > 1e-12 and supply > 0 and not content[source]:
            came = {source: source}
            queue = deque([source])
            sink = -1
            while queue and sink < 0:
                i = queue.popleft()
                for j, capacity in near[i].items():
                    if capacity > 1e-12 and j not in came and not content[j]:
                        came[j] = i
                        if left[j] < -1e-12:
                            sink = j
                            break
                        queue.append(j)
            if sink < 0:
                for i in came:
                    content[i] = True
                break
            flow, j = min(left[source], -left[sink]), sink
            while j != source:
                flow, j = min(flow, near[came[j]][j]), came[j]
            left[source] -= flow
            left[sink] += flow
            j = sink
            while j != source:
                i = came[j]
                near[i][j] -= flow
                near[j][i] += flow
                j = i
    return content


def main_text(page: str | None) -> str:
    """The page's main text: content blocks joined by one space; empty for null or blank pages."""
    if not page:
        return ""
    blocks = blocks_of(page)
    costs = [b.cost for b in blocks]
    if all(c > 0 for c in costs):
        return " ".join(b.text for b in blocks)
    keep = content_side(costs, _edges(blocks))
    return " ".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: its id and url as they are, ``text`` and ``n_chars`` (code points of text).

    Every row is kept, also with null ids and repeated rows. A null, empty or
    text-free page gives empty text. Other columns are left out, so their names
    can't clash. Pages are independent: no shuffle.
    """
    fields = pages.select(id_col, url_col).schema.fields

    def rows(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, page in incoming:
            text = main_text(page)
            yield page_id, url, text, len(text)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return map_rows(pages.select(id_col, url_col, html_col), rows, f"{kinds}, text string, n_chars bigint")
