"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its tag path from the root. For
every path the text length and the punctuation of its blocks are added up.
Articles have long blocks with much punctuation; menus, notices and lists of
links have neither. Both ratios are smoothed over the neighbouring paths of
the page and fused, and paths that reach a share of the page's best one are
content. Scripts, form fields and the like take no part. A path's ratio counts
for less inside menus, notices, adverts, comments and so on, by tag, role or
class, and for more inside an element that the page marks as its article. A
form or classed element that holds much of the page's text is only a wrapper.

The element around nearly all content is the article. Whatever else is in it
stays too, such as lists, tables, quotations and short paragraphs, but for
menus, adverts and so on, lists of links, and headings with nothing else.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from lakemart.llm.frames import map_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
# Elements that an opening tag ends if they are still open, up to the elements that hold them.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
        "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("article body div dl html main ol section table td th ul".split())
NO_TEXT = frozenset(
    "button head iframe noscript script select style svg template textarea".split())
NO_WRAPPER = frozenset("aside dialog footer nav".split())
BOILERPLATE = NO_WRAPPER | {"form"}
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"header|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
ARTICLE = frozenset(("article", "main"))
HEADING = re.compile(r"h[1-6]$")
CONTAINERS = ARTICLE | frozenset("body center dialog div form html section td".split())
LISTS = frozenset("dl ol table ul".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
LEAST_SHARE = 0.3
MARKED, DOUBTFUL = 3.0, 0.05  # Weights of a path's ratio.
WRAPPER_SHARE = 0.5  # Of the page's text outside links.
ARTICLE_SHARE = 0.9  # Of the text of all content paths.
LINKED_SHARE = 0.7  # Lists with more of their text in links are menus.


@dataclass
class Block:
    path: str
    text: str
    own: int  # Characters outside links.
    marked: bool  # Inside an element marked as an article.
    # Numbers of the elements around it that look like boilerplate, negative if they can't be
    # wrappers.
    doubtful: tuple[int, ...]
    containers: tuple[int, ...]  # Numbers of the elements around it that can hold an article.
    article: int  # Number of the innermost element around it marked as an article, or 0.
    list: int  # Number of the innermost list or table around it, or 0.
    links: int

    @property
    def heading(self) -> bool:
        return bool(HEADING.match(self.path.rpartition("/")[2].split(".")[0]))


class _Page(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # tag, path step, hidden, number, doubtful
        self._open: list[tuple[str, str, bool, int, int]] = []
        self._elements = 0
        self._hidden = 0
        self._parts: list[str] = []
        self._linked = self._links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            steps = [step for tag, step, *_ in self._open if tag in BLOCKS]
            self.blocks.append(Block(
                "/".join(steps), text, max(0, len(text) - self._linked),
                any(tag in ARTICLE for tag, *_ in self._open),
                tuple(doubtful for *_, doubtful in self._open if doubtful),
                self._around(CONTAINERS), max(self._around(ARTICLE), default=0),
                max(self._around(LISTS), default=0), self._links))
        self._parts, self._linked, self._links = [], 0, 0

    def _around(self, tags: frozenset[str]) -> tuple[int, ...]:
        return tuple(number for tag, _, _, number, _ in self._open if tag in tags)

    def _close(self, at: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self._open[at:]):
            self._end_block()
        self._hidden -= sum(hidden for _, _, hidden, *_ in self._open[at:])
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br" and not self._hidden:
                self._parts.append(" ")
            return
        ends = ENDS.get(tag, ("p",) if tag in BLOCKS else ())
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] in ends:
                self._close(at)
                break
            if self._open[at][0] in HOLDERS:
                break
        if tag in BLOCKS:
            self._end_block()
        values = dict(attrs)
        name = f"{values.get('class') or ''} {values.get('id') or ''}".strip()
        inside = any(t in ARTICLE for t, *_ in self._open)
        hidden = tag in NO_TEXT or "hidden" in values
        doubtful = (tag in BOILERPLATE or tag == "header" and not inside
                    or tag not in ("html", "body") and bool(name and HINTS.search(name))
                    or values.get("role") in ROLES)
        self._elements += 1
        self._links += tag == "a"
        self._open.append((tag, f"{tag}.{name}" if name else tag, hidden, self._elements,
                           doubtful * self._elements * (-1 if tag in NO_WRAPPER else 1)))
        self._hidden += hidden

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            if any(tag == "a" for tag, *_ in self._open):
                self._linked += len(data)

    def finish(self) -> list[Block]:
        self.close()
        self._end_block()
        return self.blocks


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 6 * b + c) / 8 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _doubts(blocks: list[Block]) -> list[int]:
    """The number of the innermost element around each block that looks like
    boilerplate and is no wrapper, or 0."""
    held: dict[int, int] = {}
    for block in blocks:
        for number in block.doubtful:
            held[number] = held.get(number, 0) + block.own
    most = WRAPPER_SHARE * sum(b.own for b in blocks)
    return [max((abs(n) for n in b.doubtful if n < 0 or held[n] < most), default=0) for b in blocks]


def _content_paths(blocks: list[Block], doubts: list[int]) -> list[bool]:
    """Whether the fused text and punctuation ratios of each block's path,
    weighted, reach ``LEAST_SHARE`` of the best. A heading counts as part of
    the text after it."""
    paths = [(b.path, (MARKED if b.marked else 1.0) * (DOUBTFUL if doubt else 1.0))
             for b, doubt in zip(blocks, doubts)]
    for k in range(len(blocks) - 2, -1, -1):
        if blocks[k].heading:
            paths[k] = paths[k + 1]
    totals: dict[tuple[str, float], list[int]] = {}
    for path, block in zip(paths, blocks):
        total = totals.setdefault(path, [0, 0, 0])
        total[0] += 1
        total[1] += block.own
        total[2] += len(PUNCTUATION.findall(block.text))
    lengths = _smooth([chars / count for count, chars, _ in totals.values()])
    marks = _smooth([(1 + found) / count for count, _, found in totals.values()])
    fused = [weight * (a * b) ** 0.5 for (_, weight), a, b in zip(totals, lengths, marks)]
    good = {path for path, value in zip(totals, fused) if value >= LEAST_SHARE * max(fused)}
    return [path in good for path in paths]


def _article(content: list[Block]) -> int:
    """The number of the innermost element that holds ``ARTICLE_SHARE`` of the
    text of ``content``, or of the marked article around that; 0 is the page."""
    held: dict[int, int] = {}
    for block in content:
        for number in block.containers:
            held[number] = held.get(number, 0) + block.own
    least = ARTICLE_SHARE * sum(b.own for b in content)
    inner = max((number for number, own in held.items() if own >= least), default=0)
    marked = {b.article for b in content if inner in b.containers and b.article}
    return min(inner, *marked) if marked else inner


def _link_lists(blocks: list[Block], article: int) -> list[bool]:
    """Whether each block belongs to a list of links, or is one itself. A
    table that holds the whole article is layout and no list."""
    held: dict[int, list[int]] = {}
    for block in blocks:
        total = held.setdefault(block.list, [0, 0])
        total[0] += block.own
        total[1] += len(block.text)
    shares = [held[b.list] if b.list > article else (b.own, len(b.text)) for b in blocks]
    return [own < (1 - LINKED_SHARE) * size and (b.list > article or b.links > 1)
            for b, (own, size) in zip(blocks, shares)]


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of content paths and all others of the article around them
    that aren't boilerplate."""
    doubts = _doubts(blocks)
    content = _content_paths(blocks, doubts)
    article = _article([b for b, good in zip(blocks, content) if good])
    inside = [not article or article in b.containers for b in blocks]
    kept = [good and (within or not linked) or within and doubt <= article and not linked
            for good, within, doubt, linked in zip(content, inside, doubts, _link_lists(blocks, article))]
    # Headings go if all that follows them in the article, up to the next one, does.
    followed = None
    for k in range(len(blocks) - 1, -1, -1):
        if blocks[k].heading:
            kept[k] = kept[k] and followed is not False
            followed = None
        elif inside[k]:
            followed = bool(followed) or kept[k]
    return [block for block, keep in zip(blocks, kept) if keep]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, an empty line apart."""
    page = _Page()
    page.feed(html or "")
    blocks = page.finish()
    return "\n\n".join(b.text for b in (content_blocks(blocks) if blocks else []))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id, url, html``).

    Returns ``page_id, url, text``. Null pages and pages without text give an
    empty text. Each row gives one row, and other columns are ignored.
    """
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        return {"page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": [main_text(h) for h in batch.column("html").to_pylist()]}

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", "html"),
                       f"page_id {kind}, url string, text string", convert)
