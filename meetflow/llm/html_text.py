"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered where links hold much
of its text. The density sum of an element adds up those of its children, which
points to the element that directly holds the article's blocks. The lowest
density on the path from the body to it is the threshold: of every element that
reaches it, the part with the highest density sum is content, too. So are the
headings and other blocks around these parts within the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(
    r"""<!--(?s:.*?)(?:-->|\Z)                                     # comment
      | <(/?)([a-zA-Z][^\s/>]*)                                      # tag; only a quote after = protects a >
        ((?:=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)|[^>])*+(?=>)|[^>]*+)>
      | <[!?/][^>]*(?:>|\Z)                                         # declaration
      | <[a-zA-Z](?s:.*)\Z                                          # tag that never ends
    """,
    re.VERBOSE,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements that never hold the article.
NO_TEXT = frozenset("head script style noscript template svg math button select textarea iframe object canvas audio video title".split())
# Elements beside the article, unless a page wraps it in one or leaves one open.
ASIDE = frozenset("nav header footer aside form dialog menu".split())
# Classes, ids and roles of such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar comment comments disqus respond related share sharing social "
    "widget contentinfo complementary search login signup site-header site-footer main-nav main-menu cookie-notice cookie-banner "
    "cookie-consent comments-area comment-list related-posts social-share share-buttons".split()
)
# Words that mark longer names as well, such as user-comments, but not has-sidebar.
ASIDE_WORDS = frozenset("comment comments cookie cookies consent disqus newsletter advert adverts advertisement sponsored sidebar breadcrumb breadcrumbs".split())
STATES = frozenset("has is no not with without".split())
# A start tag of the first kind ends an open element of the second.
BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES |= {name: {"p"} for name in BLOCKS}
SCOPES = frozenset("body table ul ol dl article section div main".split())


@dataclass(slots=True, eq=False)
class Element:
    name: str
    parent: Element | None = None
    named_aside: bool = False
    children: list[Element | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _names_aside(attributes: str) -> bool:
    """Whether a class, id or role among a tag's ``attributes`` is that of an element beside the article."""
    names = {w for found in NAMES.findall(attributes) for w in "".join(found).lower().split()}
    words = [set(re.split("[-_]+", name)) for name in names]
    return not names.isdisjoint(ASIDE_NAMES) or any(w & ASIDE_WORDS and not w & STATES for w in words)


def parse(page: str) -> Element:
    """The elements and texts of ``page`` that may be content, below a body.

    Unclosed elements end where their parent does or a sibling must start."""
    body = here = Element("body")
    at, raw = 0, ""
    aside: list[str] = []  # open elements within one that is left out

    def text(piece: str) -> None:
        if piece:
            here.children.append(html.unescape(piece))

    while True:
        if raw:
            end = re.compile(rf"</{raw}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            if raw not in NO_TEXT and not aside:
                here.children.append(page[at : end.start() if end else len(page)])
            at, raw = (end.end() if end else len(page)), ""
        tag = TAG.search(page, at)
        if not aside:
            text(page[at : tag.start() if tag else len(page)])
        if not tag:
            _drop_named(body)
            return body
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            raw = name
            continue
        if name == "body" and not closing:
            aside.clear()  # the head may be unclosed
        if aside:
            if name in VOID:
                continue
            if not closing:
                aside.append(name)
            elif name in aside:
                while aside.pop() != name:
                    pass
            continue
        if closing:
            place = here
            while place is not body and place.name != name:
                place = place.parent
            if place is not body:
                here = place.parent
            continue
        if ends := CLOSES.get(name):
            place = here
            while place is not body and place.name not in ends and place.name not in SCOPES:
                place = place.parent
            if place.name in ends:
                here = place.parent
        if name in VOID:
            here.children.append(Element(name, here))
            continue
        if name in NO_TEXT:
            aside.append(name)
            continue
        if name not in ("html", "body"):
            aside_here = name in ASIDE or bool(tag[3]) and name not in ("article", "main") and _names_aside(tag[3])
            element = Element(name, here, aside_here)
            here.children.append(element)
            here = element


def _in_order(top: Element) -> list[Element]:
    found, todo = [], [top]
    while todo:
        found.append(element := todo.pop())
        todo.extend(c for c in element.children if isinstance(c, Element))
    return found


def _drop_named(body: Element) -> None:
    """Leave out elements beside the article, unless they hold the longest article
    or, on a page without one, most of the text outside links. A header in the
    article stays if it holds a heading."""
    elements = _in_order(body)
    if not any(e.named_aside for e in elements):
        return
    chars: dict[int, int] = {}
    for e in reversed(elements):
        chars[id(e)] = 0 if e.name == "a" else sum(len("".join(c.split())) if isinstance(c, str) else chars[id(c)] for c in e.children)
    core = max((e for e in elements if e.name in ("article", "main")), key=lambda e: chars[id(e)], default=None)
    if core is None:
        core = next(e for e in reversed(elements) if 2 * chars[id(e)] > chars[id(body)] or e is body)
    held = {id(e) for e in _in_order(core) if e.name == "header" and any(c.name in HEADINGS for c in _in_order(e))} if core is not body else set()
    while core is not None:
        held.add(id(core))
        core = core.parent
    for e in elements:
        e.children = [c for c in e.children if isinstance(c, str) or not c.named_aside or id(c) in held]


def _blocks(element: Element) -> list[Element]:
    return [c for c in element.children if isinstance(c, Element) and c.name not in INLINE]


def measure(body: Element) -> list[Element]:
    """Set the densities of all elements; returns them, parents first.

    Tags that only mark up words of a block, other than links, don't count."""
    elements = _in_order(body)
    for e in reversed(elements):
        for c in e.children:
            if isinstance(c, str):
                e.chars += len("".join(c.split()))
            else:
                e.chars += c.chars
                e.tags += c.tags + (c.name not in INLINE or c.name == "a")
                e.link_chars += c.link_chars
                e.link_tags += c.link_tags + (c.name == "a")
        if e.name == "a":
            e.link_chars = e.chars
    of_body = body.link_chars / max(body.chars, 1)
    for e in reversed(elements):
        if e.chars:
            plain, links = max(e.chars - e.link_chars, 1), max(e.link_chars, 1)
            per_tag = e.chars / max(e.tags, 1)
            base = math.log(e.chars / plain * e.link_chars + of_body * e.chars + math.e)
            e.density = per_tag * math.log(1 + e.chars / links * max(e.tags, 1) / max(e.link_tags, 1)) / math.log(1 + base)
        e.density_sum = sum(c.density for c in _blocks(e)) or e.density
    return elements


def _mostly_links(element: Element) -> bool:
    return element.link_tags > 1 and 2 * element.link_chars > element.chars


def _is_heading(element: Element) -> bool:
    while element.name not in HEADINGS and len(blocks := _blocks(element)) == 1:
        element = blocks[0]
    return element.name in HEADINGS


def _parts(body: Element) -> dict[int, Element]:
    """The elements that their densities make content, and siblings like them, by id."""
    elements = [e for e in measure(body) if e is body or e.name not in INLINE]
    densest: dict[int, Element] = {}
    for e in reversed(elements):
        densest[id(e)] = max([e, *(densest[id(c)] for c in _blocks(e))], key=lambda x: x.density_sum)
    path, threshold = densest[id(body)], math.inf
    while path is not None:
        threshold, path = min(threshold, path.density), path.parent
    parts = {id(part): part for part in (densest[id(e)] for e in elements if e.density >= threshold)}
    # a section of shorter paragraphs is less dense than the article as a whole
    for parent, name in {(id(e.parent), e.name): (e.parent, e.name) for e in parts.values() if e.parent and _blocks(e)}.values():
        parts |= {id(c): c for c in _blocks(parent) if c.name == name and _blocks(c) and not _mostly_links(c)}
    return parts


def content(body: Element) -> set[int]:
    """Ids of the elements whose whole subtrees are content.

    Lists of links between the parts of an article are taken out of it."""
    parts = _parts(body)
    chosen, leading = set(parts), {id(body)}
    for e in parts.values():
        while id(e) not in leading:
            leading.add(id(e))
            e = e.parent
    around, inner = [], [body]
    while len(inner) == 1:
        around.append(inner[0])
        inner = [] if id(inner[0]) in parts else [c for c in inner[0].children if id(c) in leading]
    article = next((e for e in reversed(around) if e.name in ("article", "main")), around[-1])
    if article is not body:
        chosen.add(id(article))
        todo = [article]
        while todo:
            e = todo.pop()
            if id(e) not in parts:
                e.children = [c for c in e.children if isinstance(c, str) or id(c) in leading or c.name in INLINE or _is_heading(c) or not _mostly_links(c)]
                todo.extend(_blocks(e))
    # headings before the article, or before the elements that wrap it
    todo = [body]
    while todo:
        e, before = todo.pop(), []
        if id(e) in chosen:
            continue
        for c in _blocks(e):
            if id(c) in leading:
                chosen.update(before)
                todo.append(c)
            elif _mostly_links(c):
                before = []
            elif _is_heading(c):
                before.append(id(c))
    return chosen


def main_text(page: str | None) -> str:
    """The article of ``page``: its blocks in order, one per line.

    White space in a block becomes one space. Empty if there is no text."""
    body = parse(page or "")
    chosen = content(body)
    blocks: list[str] = []
    pieces: list[str] = []

    def flush() -> None:
        if line := " ".join("".join(pieces).split()):
            blocks.append(line)
        pieces.clear()

    # (element or text, whether it is content, whether it is the element's end)
    todo: list[tuple[Element | str, bool, bool]] = [(body, id(body) in chosen, False)]
    while todo:
        item, inside, ended = todo.pop()
        if isinstance(item, str):
            if inside:
                pieces.append(item)
            continue
        if item.name == "br":
            pieces.append(" ")
        elif item.name not in INLINE:
            flush()
        if not ended:
            inside = inside or id(item) in chosen
            todo.append((item, inside, True))
            todo.extend((c, inside, False) for c in reversed(item.children))
    flush()
    return "\n".join(blocks)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page; a null page has an empty text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    source = pages.select("page_id", "url", "html")
    kind = dict(source.dtypes)
    return source.mapInArrow(compute, f"page_id {kind['page_id']}, url {kind['url']}, text string")
