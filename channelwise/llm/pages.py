"""Main text of web pages by composite text density.

Every element gets its characters per tag, lowered where many of them are link
text.  The subtrees whose children have the largest sums of densities hold the
article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelwise.llm import tables

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
SKIPPED = set(
    "script style noscript template head title nav footer aside button select textarea iframe object svg foreignobject canvas dialog menu".split()
)
#: Words in a class or id that mark page furniture and reader comments.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|pagination|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Class and id names of reader comments themselves, which can be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?(?:[_-](?:area|body|content|list|section|thread|wrapper))?|commentlist|disqus[_-]thread)(?:$|\s)", re.IGNORECASE)
#: Elements whose edges separate blocks of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = set("article aside blockquote body div dl figure footer form header main nav ol section table ul".split())
#: What may stand in the head; anything else ends it.
HEAD = set("base link meta noscript script style template title".split())
#: No tag inside these ends an element outside them, except their own kind's and a table's parts.
SCOPES = set("button caption foreignobject object table td template th".split())
_ITEM_STOPS = SCOPES | BLOCKS - {"address", "div", "p"}
_INLINE_STOPS = SCOPES | BLOCKS
_TABLE_STOPS = {"table", "template"}
_CELLS, _ROWS = {"caption", "td", "th"}, {"tbody", "tfoot", "thead", "tr"}
#: For an opening tag: the open elements that it ends, and those at which the search for them stops.
ENDS = {
    **dict.fromkeys(BLOCKS | {"dialog", "hr", "menu"}, ({"p", "svg"}, _INLINE_STOPS)),
    **dict.fromkeys(HEADINGS, ({"p", "svg", *HEADINGS}, _INLINE_STOPS)),
    "li": ({"li", "p"}, _ITEM_STOPS), "dt": ({"dt", "dd", "p"}, _ITEM_STOPS), "dd": ({"dt", "dd", "p"}, _ITEM_STOPS),
    "td": (_CELLS, _TABLE_STOPS), "th": (_CELLS, _TABLE_STOPS), "tr": (_CELLS | {"tr"}, _TABLE_STOPS),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (_CELLS | _ROWS, _TABLE_STOPS)),
    "a": ({"a"}, SCOPES | CONTAINERS), "button": ({"button"}, SCOPES | CONTAINERS), "body": ({"head"}, set()),
}
#: For an end tag: the elements that it cannot reach across; inline elements end inside their block.
END_STOPS = {
    **dict.fromkeys(BLOCKS | SKIPPED, SCOPES), "li": SCOPES | {"ol", "ul"}, "a": SCOPES | CONTAINERS,
    **dict.fromkeys(_CELLS | _ROWS | {"table"}, _TABLE_STOPS),
}


class Element:
    """A block, link or skipped element; ``parts`` holds its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "skipped", "furniture", "detailed", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False, furniture: bool = False, detailed: bool = False):
        self.tag, self.parent, self.parts = tag, parent, []
        #: Skipped elements stay in the tree without text, so that their ends are found like all others.
        self.skipped = skipped
        #: Marked as furniture, or a form; whether it is skipped depends on what it holds.
        self.furniture = furniture
        #: Inline elements inside have elements of their own, so that end tags find the right one.
        self.detailed = detailed
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def children(self) -> Iterator[Element]:
        return (x for x in self.parts if isinstance(x, Element) and not x.skipped)


class _Builder(HTMLParser):
    """Builds the tree of blocks and links; other inline markup only passes its text on.

    Elements end where HTML says so, also without an end tag: at a following
    sibling that cannot stand inside, and at the end of their parent.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]

    def handle_starttag(self, tag, attrs):
        if self.at.tag == "head" and tag not in HEAD:
            self.at = self.at.parent
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag == "br":
            self.at.parts.append(" ")
        if tag in VOID or tag == "html" or tag == "body" and self.at is not self.root:
            return
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        site_header = tag == "header" and not any(x.tag == "article" for x in lineage(self.at))
        skipped = tag != "body" and bool(tag in SKIPPED or site_header or marks and COMMENTS.search(marks))
        furniture = tag != "body" and bool(tag == "form" or marks and FURNITURE.search(marks))
        inline = tag not in BLOCKS and tag not in SKIPPED and tag != "a"
        if inline and not skipped and not furniture and not self.at.detailed:
            return
        self.at = Element(tag, self.at, skipped or self.at.skipped, furniture, inline or self.at.detailed)
        self.at.parent.parts.append(self.at)
        self.elements.append(self.at)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        stops = END_STOPS.get(tag, _INLINE_STOPS)
        same = HEADINGS if tag in HEADINGS else (tag,)
        for node in lineage(self.at):
            if node.tag in same:
                self.at = node.parent
                return
            if node.tag in stops:
                return

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self.at = self.at.parent
        if not self.at.skipped:
            self.at.parts.append(data)

    def _end_open(self, ended: set[str], stops: set[str]) -> None:
        """End the outermost open element of the kinds ``ended`` that lies before a stop."""
        found = None
        for node in lineage(self.at):
            if node.tag in ended:
                found = node
            elif node.tag in stops:
                break
        if found:
            self.at = found.parent


def without_furniture(elements: list[Element]) -> list[Element]:
    """The elements that are not skipped, after furniture is; ``elements`` is in page order, the root first.

    Wrappers of the article can be marked like furniture (``has-sidebar``), and
    forms can span the page.  What holds the article stays, and so does what
    holds most of the text outside links: of the article inside it, of the page
    where there is none.  An ``article`` is a teaser when it has less than a
    quarter of the page's text; an article outside furniture is compared only
    with text outside furniture.
    """
    elements = [e for e in elements if not e.skipped]
    if not any(e.furniture for e in elements):
        return elements
    plain, unmarked = dict.fromkeys(elements, 0), dict.fromkeys(elements, 0)
    for e in reversed(elements):
        own = 0 if e.tag == "a" else sum(len(x.strip()) for x in e.parts if isinstance(x, str))
        plain[e] += own
        unmarked[e] = 0 if e.furniture else unmarked[e] + own
        if e.parent and e.tag != "a":
            plain[e.parent] += plain[e]
            unmarked[e.parent] += unmarked[e]
    article = max((e for e in elements if e.tag == "article"), key=plain.get, default=None)
    if article:
        text = plain if any(e.furniture for e in lineage(article.parent)) else unmarked
        if 4 * plain[article] < text[elements[0]]:
            article = None
    around = set(lineage(article))
    inside = {article} if article else {elements[0]}
    most = plain[article or elements[0]] / 2
    for e in elements[1:]:
        if e.parent in inside:
            inside.add(e)
        e.skipped = e.parent.skipped or e.furniture and e not in around and not (e in inside and plain[e] > most)
    return [e for e in elements if not e.skipped]


def measure(elements: list[Element]) -> None:
    """Fill in counts and composite densities; ``elements`` is in page order, the root first."""
    for e in reversed(elements):
        e.chars += sum(len(" ".join(x.split())) for x in e.parts if isinstance(x, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, 1
        if e.parent:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags
    page_links = elements[0].link_chars / max(1, elements[0].chars)
    for e in elements:
        plain = max(1, e.chars - e.link_chars)
        base = math.log(e.chars / plain * e.link_chars + page_links * e.chars + math.e)
        ratio = e.chars / max(1, e.link_chars) * max(1, e.tags) / max(1, e.link_tags)
        e.density = e.chars / max(1, e.tags) * (math.log(ratio) / math.log(base + 1) if ratio > 1 else 0.0)


def main_parts(elements: list[Element]) -> set[Element]:
    """The elements that hold the main text, none inside another.

    The threshold is the lowest density on the way from the page's largest sum
    of child densities up to the root.  Below every element that meets it, the
    subtree with the largest sum is taken, so text in several sibling sections
    is taken whole.  Ties go to the element that comes first.  An element inside
    an ``article`` stands for the whole article; where the densest one does,
    only articles are taken.  Headings go with the part that follows them.
    """
    sums = {e: sum(c.density for c in e.children()) for e in elements}
    best = {e: e for e in elements}
    below: dict[Element, Element] = {}
    for e in reversed(elements):
        if e in below and sums[below[e]] > sums[e]:
            best[e] = below[e]
        if e.parent and (e.parent not in below or sums[best[e]] >= sums[below[e.parent]]):
            below[e.parent] = best[e]
    densest = best[elements[0]]
    threshold = min(e.density for e in lineage(densest))
    taken, reached = set(), {None}
    for e in elements:
        if e.parent in reached and e not in taken and e.density >= threshold:
            taken.add(best[e])
            if best[e] is not e:
                reached.add(e)
    articles = {e: [x for x in lineage(e) if x.tag == "article"] for e in taken}
    if articles[densest]:
        return {found[-1] for found in articles.values() if found}
    taken = {found[-1] if found else e for e, found in articles.items()}
    for parent in {e.parent for e in taken if e.parent}:
        headings: list[Element] = []
        for e in parent.children():
            if e in taken:
                taken.update(headings)
            headings = [*headings, e] if e.tag in HEADINGS and e not in taken else []
    return taken


def lineage(element: Element | None) -> Iterator[Element]:
    """The element and all that it lies in, from the inside out."""
    while element:
        yield element
        element = element.parent


def blocks(root: Element, taken: set[Element]) -> list[str]:
    """Texts of the blocks of the ``taken`` elements in page order, white space made single spaces.

    Text that stands loose between taken elements belongs to them, except around articles.
    """
    found, current = [], []
    around = {x for e in taken for x in lineage(e.parent)}
    loose = not all(e.tag == "article" for e in taken)
    stack: list = [(root, iter(root.parts), root in taken)]

    def close() -> None:
        text = " ".join("".join(current).split())
        current.clear()
        if text:
            found.append(text)

    while stack:
        element, parts, whole = stack[-1]
        x = next(parts, None)
        if x is None:
            stack.pop()
            if element.tag in BLOCKS:
                close()
        elif isinstance(x, str):
            if whole or loose:
                current.append(x)
        else:
            if x.tag in BLOCKS:
                close()
            if not x.skipped and (whole or x in taken or x in around):
                stack.append((x, iter(x.parts), whole or x in taken))
    close()
    return found


def main_text(html: str | None) -> str:
    """The article of a page, its blocks separated by an empty line; empty for NULL, empty and textless pages."""
    if not html:
        return ""
    page = _Builder()
    page.feed(html)
    page.close()
    elements = without_furniture(page.elements)
    measure(elements)
    return "\n\n".join(blocks(page.root, main_parts(elements)))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; other columns are not read."""
    rows = pages.select("page_id", "url", "html")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = pa.array((main_text(x.as_py()) for x in b.column(2)), pa.string())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), text], ["page_id", "url", "text"])

    kinds = dict(rows.dtypes)
    found = rows.mapInArrow(apply, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract(tables.read(spark, base, "pages"))
