"""Main text of web pages, by composite text density.

Of every element the density is the number of its characters per tag, lowered
by the share of links.  The container whose children's densities have the
largest sum holds the main text: an article has many dense paragraphs, a menu
has links, a page as a whole has few children.  Scripts, menus, forms and what
is named as an advert, a notice or comments are left out before, unless its
text and links show that it holds the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.storage import in_parts

#: Elements that never hold main text.
LEFT_OUT = frozenset("""aside audio button canvas datalist dialog footer form head iframe input label menu nav
    noscript object script select style svg template textarea title video""".split())
#: Words in a class or id that name other parts of a page.
OTHER_PARTS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer footer header login masthead menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split())
#: Those that inside a longer name, as in "section-header" or "text-widget", often name main text.
DOUBTFUL = frozenset("alert banner header menu notice notices widget".split())
#: Those that inside a longer name may be the topic of an article's section, as in
#: "related-work" or "share-price-analysis".
TOPICS = frozenset("""disclaimer footer login masthead modal nav navigation newsletter pager pagination popup promo
    related share sharing sidebar social sponsor subscribe toolbar""".split())
#: A section so named has at least so many characters per tag; buttons have fewer.
SECTION_DENSITY = 20
COMMENTS = frozenset(("comment", "comments"))
#: Words that make a name tell what a page has, as in "has-sidebar" or "comments-open".
STATES = frozenset("closed disabled enabled has hide is no open show with without".split())
#: From this share of a page's text on, an element is taken for what holds the page's text.
MOST_TEXT = 0.8
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("#page html body main article section div td blockquote".split())
BLOCKS = CONTAINERS | LEFT_OUT | frozenset("""address caption center dd details dl dt fieldset figcaption figure h1 h2
    h3 h4 h5 h6 header hgroup hr legend li ol p pre summary table tbody tfoot th thead tr ul""".split()) - {
        "button", "input", "label", "select", "textarea"}
#: Elements that end where the next of their kind starts, up to their parent's.
ENDS_WITH_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"),
                  "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
NESTS = frozenset("#page body ul ol dl table select article section div main blockquote".split())


class _Element:
    __slots__ = ("tag", "parent", "content", "other", "named", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Element | None, other: bool, named: frozenset = frozenset()):
        self.tag, self.parent, self.other, self.named = tag, parent, other, named
        self.content: list[_Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_hidden(attributes: list) -> bool:
    return any(name == "hidden" or name == "style" and re.search(r"display:\s*none", value or "")
               for name, value in attributes)


def _other_parts_named(attributes: list, in_article: bool) -> frozenset:
    """The other parts that classes, id and role name; doubtful ones are a "?", and
    what may be a topic of an article is a "topic"."""
    found = set()
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            for whole in value.lower().split():
                words = {whole, *re.split(r"[^a-z]+", whole)}
                if words.isdisjoint(STATES):
                    found |= {w if w == whole else "?" if w in DOUBTFUL else "topic" if in_article and w in TOPICS else w
                              for w in words & OTHER_PARTS}
    return frozenset(found)


class _Page(HTMLParser):
    """The elements of a page in page order; unclosed ones end with their parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("#page", None, False)]
        self.open = [self.elements[0]]
        self.articles = 0          # open ones
        self.feed(html)
        self.close()

    def _end(self, tags: tuple, within: frozenset) -> None:
        """Close the nearest open element of these, unless one of ``within`` is nearer."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.articles -= sum(x.tag in ("article", "main") for x in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end(("p",), NESTS)
        if tag in ENDS_WITH_NEXT:
            self._end(ENDS_WITH_NEXT[tag], NESTS)
        parent = self.open[-1]
        element = _Element(tag, parent, tag in LEFT_OUT or _is_hidden(attrs), _other_parts_named(
            attrs, self.articles > 0))
        parent.content.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.articles += tag in ("article", "main")

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end((tag,), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open[-1].content.append(data)

    def unknown_decl(self, data: str) -> None:
        """Marked sections hold no text."""


def _judge_names(elements: list[_Element]) -> None:
    """Leave out elements named as other parts, but not what holds the page's text."""
    if not any(x.named for x in elements):
        return
    sizes = {id(x): [0, 0, 0, 1] for x in elements}       # characters, those in links, links, tags
    for element in reversed(elements):
        size = sizes[id(element)]
        size[0] += sum(len(x.strip()) for x in element.content if isinstance(x, str))
        if element.tag == "a":
            size[1:3] = size[0], 1
        if element.parent and not element.other:
            above = sizes[id(element.parent)]
            above[:] = (a + b for a, b in zip(above, size, strict=True))
    page = sizes[id(elements[0])][0]
    for element in elements:
        if element.named:
            chars, link_chars, links, tags = sizes[id(element)]
            is_list = links > 1 and link_chars * 2 >= chars
            if "topic" in element.named and not is_list:
                sparse = chars < SECTION_DENSITY * tags and element.tag not in HEADINGS
                element.named = element.named - {"topic"} | {"share" if sparse else "?"}
            holds_text = chars >= MOST_TEXT * page and element.named.isdisjoint(COMMENTS)
            element.other |= is_list or element.named != {"?"} and not holds_text


def _leave_out_other_parts(elements: list[_Element]) -> None:
    _judge_names(elements)
    holders = set()
    for element in elements:
        if element.tag in ("article", "main"):      # what holds an article isn't a menu, whatever its name
            above = element.parent
            while above and id(above) not in holders:
                holders.add(id(above))
                above = above.parent
    articles = set()
    for element in elements:
        above = element.parent
        if element.tag in ("article", "main") or above and id(above) in articles:
            articles.add(id(element))
        if id(element) in holders or element.tag in ("html", "body"):
            element.other = element.tag in LEFT_OUT
        elif element.tag == "header" and id(element) not in articles:
            element.other = True
        element.other |= bool(above and above.other)


def _measure(elements: list[_Element]) -> None:
    """Densities of all elements, children before parents."""
    for element in reversed(elements):
        if element.other:
            continue
        own = sum(len(x.strip()) for x in element.content if isinstance(x, str))
        element.chars += own
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if above := element.parent:
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    page = elements[0]
    linked = page.link_chars / max(page.chars, 1)
    for element in reversed(elements):
        if element.other or not element.chars:
            continue
        chars, tags = element.chars, max(element.tags, 1)
        links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
        weight = log(max(chars / links * tags / link_tags, 1))
        scale = log(log(chars / max(chars - element.link_chars, 1) * element.link_chars + linked * chars + e))
        element.density = chars / tags * weight / max(scale, 1)
        element.total += sum(len(x.strip()) for x in element.content if isinstance(x, str))
        if element.parent:
            element.parent.total += element.density


def _main_parts(elements: list[_Element]) -> list[_Element]:
    best = max((x for x in elements if x.tag in CONTAINERS and not x.other), key=lambda x: x.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for kind in ("article", "main"):
        if whole := [x for x in path if x.tag == kind]:
            return whole[:1]
    # Without such an element, neighbours on the way to the body belong to the
    # text if they are as dense as the sparsest element on that way.
    least = min(x.density for x in path)
    parts = {id(best)}
    for inner, outer in zip(path, path[1:], strict=False):
        parts |= {id(x) for x in outer.content
                  if isinstance(x, _Element) and x is not inner and not x.other and x.density >= least > 0}
    return [x for x in elements if id(x) in parts]


def _blocks(part: _Element) -> list[str]:
    """Texts of the blocks of an element, in page order."""
    blocks, text = [], []
    waiting: list = [part]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            text.append(item)
        elif item is None:
            blocks.append("".join(text))
            text = []
        elif not item.other:
            if item.tag == "br":
                text.append(" ")
            ends = [None] if item.tag in BLOCKS else []
            waiting += [*ends, *reversed(item.content), *ends]
    return [b for b in (" ".join(x.split()) for x in [*blocks, "".join(text)]) if b]


def main_text(html: str | None) -> str:
    """The main text of a whole page: blocks are separated by an empty line,
    white space inside a block is one space, character references are decoded."""
    if not html:
        return ""
    elements = _Page(html).elements
    _leave_out_other_parts(elements)
    _measure(elements)
    return "\n\n".join(block for part in _main_parts(elements) for block in _blocks(part))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every
    row of ``pages`` (``page_id``, ``url``, ``html``).  A missing page, or one
    without text, has an empty text.  Repeated rows are all returned."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
