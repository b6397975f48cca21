"""Main text of web pages: site templates and page furniture go, the article stays.

Pages of one host share menus, notices and boxes. Every element of a page is hashed
with all it holds, from the innermost elements up, and Spark counts on how many
different articles of the host each hash occurs. A second hash leaves out the words:
it finds menus and adverts whose wording changes from page to page. Those in a good share of them are the host's template and are deleted. What HTML
itself marks as furniture (navigation, footers, forms, scripts, elements named
after adverts or comments) goes as well, so that hosts with few pages are
cleaned too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import stored
from casewise.sources.tables import read_table

# An element is part of a host's template if it occurs with this many different articles
# and with a share of all the host's articles. Parts of a site have templates of their own,
# so a small share is enough; inside an article, where boxes hold its tables and lists, it is not.
TEMPLATE_ARTICLES = 5
TEMPLATE_SHARE = 0.01
TEMPLATE_SHARE_INSIDE = 0.1
# Boxes that recur by their build alone, whatever their words, must do so on this share of the articles,
# and hold less than this part of their page's text.
TEMPLATE_SHARE_BUILD = 0.5
LARGEST_BUILD_PART = 0.25

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Boxes that can hold template parts; single paragraphs and headings are never deleted for recurring.
BOXES = frozenset("aside dd details div dl fieldset figure footer form header nav ol section table ul".split())
# What these hold is never shown as text, so it does not tell one subtree from another either.
UNSEEN = frozenset("canvas head iframe noscript object script style svg template title".split())
FURNITURE = UNSEEN | frozenset("aside button dialog footer form menu nav select textarea".split())
# Words in class, id or role that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Words that go with them in an id such as "related-posts".
COMPANION_NAMES = frozenset("area bar block box buttons container form links list posts section wrapper".split())
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _name_words(named: str) -> set[str] | frozenset[str]:
    return {w.lower() for w in _NAME_WORD.findall(named)} if named else frozenset()


class Element:
    """An element with its children: elements and pieces of text."""

    __slots__ = ("tag", "names", "id_names", "children", "parent", "holds_article", "is_content", "digest", "build")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]], parent: Element | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.names = _name_words(" ".join(v for k, v in attributes if k in ("class", "role") and v))
        self.id_names = _name_words(" ".join(v for k, v in attributes if k == "id" and v))
        self.holds_article, self.is_content = False, tag in ("article", "main")
        self.digest = self.build = ""


class _Builder(HTMLParser):
    """Builds the tree; a new block ends an open paragraph, stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", [], None)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag not in VOID:
            self._end("p", BOXES | {"article", "main", "li", "td", "th", "blockquote"})
        if tag == "li":
            self._end("li", {"ul", "ol", "menu"})
        element = Element(tag, attributes, self.at)
        self.at.children.append(element)
        if tag in ("article", "main", "h1"):
            above = element.parent
            above.is_content |= tag == "h1"
            while above and not above.holds_article:
                above.holds_article, above = True, above.parent
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.at.children.append(Element(tag, attributes, self.at))

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end(tag, frozenset())

    def _end(self, tag: str, within: frozenset[str] | set[str]) -> None:
        """Close the nearest open ``tag`` unless an element of ``within`` lies between."""
        found = self.at
        while found.parent and found.tag != tag:
            if found.tag in within:
                return
            found = found.parent
        if found.parent:
            self.at = found.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def parse_page(html: str | None) -> Element:
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    _hash_subtrees(builder.root)
    return builder.root


def _hash(parts: list[str]) -> str:
    return xxhash.xxh64_hexdigest("\n".join(parts).encode("utf-8", "replace"))


def _hash_subtrees(root: Element) -> None:
    """Hash boxes and all they hold, each subtree once, from the leaves up: with its words, and by its build alone.

    Only boxes that can be furniture by their build keep that second hash: they lie outside the
    element that holds the page's heading or article, have no paragraph, and little of the text.
    """
    elements, boxed, framed = [root], set(), set()
    if root.holds_article and not root.is_content:
        framed.add(id(root))
    for element in elements:
        if id(element.parent) in boxed or element.tag in BOXES and not element.holds_article:
            boxed.add(id(element))
        if id(element.parent) in framed and not element.is_content:
            framed.add(id(element))
        elements += [c for c in element.children if isinstance(c, Element)]
    sizes: dict[int, int] = {}
    prose: set[int] = set()
    for element in reversed(elements):
        shown = [c for c in element.children if isinstance(c, str) or c.tag not in UNSEEN]
        sizes[id(element)] = sum(len(c) if isinstance(c, str) else sizes[id(c)] for c in shown)
        if id(element) not in boxed:
            continue
        parts = [element.tag]
        for child in shown:
            parts += child.split() if isinstance(child, str) else [f" {child.digest}"]  # no word starts with a space
        element.digest = _hash(parts)
        if id(element) in framed:
            inner = [c for c in shown if isinstance(c, Element)]
            if any(c.tag in PROSE or id(c) in prose for c in inner):
                prose.add(id(element))
            # Any number of equal list items is one build.
            build = dict.fromkeys(c.build for c in inner if c.tag not in INLINE)
            element.build = _hash([element.tag, *sorted(element.names), "", *sorted(element.id_names), "", *build])
    for element in elements:
        if id(element) in prose or sizes[id(element)] >= LARGEST_BUILD_PART * sizes[id(root)]:
            element.build = ""


def _is_furniture(element: Element, in_article: bool) -> bool:
    """Whether the element's tag or names mark it as page furniture.

    Ids inside an article are mostly made from its headings ("related-work"), so there
    an id counts only if all of it names furniture, and never on a section. Headings of
    an article always stay.
    """
    if element.tag in FURNITURE:
        return True
    if element.holds_article or element.tag in ("html", "body", "main"):
        return False
    if element.tag == "header" or "header" in element.names or "header" in element.id_names:
        return not in_article
    if not in_article:
        return not (FURNITURE_NAMES.isdisjoint(element.names) and FURNITURE_NAMES.isdisjoint(element.id_names))
    if element.tag in HEADINGS:
        return False
    if not FURNITURE_NAMES.isdisjoint(element.names):
        return True
    return (element.tag != "section" and not FURNITURE_NAMES.isdisjoint(element.id_names)
            and element.id_names <= FURNITURE_NAMES | COMPANION_NAMES)


def _walk(element: Element, into: list[str], deleted: set[int] | None = None, in_article: bool = False,
          clean: bool = True) -> None:
    """Append the element's text to ``into``; a space stands for every block border."""
    stack: list[tuple[Element | str, bool]] = [(element, in_article)]
    while stack:
        node, inside = stack.pop()
        if isinstance(node, str):
            into.append(node)
            continue
        if clean and (_is_furniture(node, inside) or deleted and node.tag in BOXES and not node.holds_article
                      and not deleted.isdisjoint(box_hashes(node, inside))):
            into.append(" ")
            continue
        inside = inside or node.tag in ("article", "main")
        border = [] if node.tag in INLINE else [(" ", inside)]
        stack += border
        stack += [(child, inside) for child in reversed(node.children)]
        stack += border


def _text(element: Element) -> str:
    parts: list[str] = []
    _walk(element, parts, clean=False)
    return " ".join("".join(parts).split())


def box_hashes(box: Element, in_article: bool) -> list[int]:
    """Hashes that can name a box as template. The last two bits tell their kind: 0 for a box with all
    it holds, 1 for one inside an article, 2 for the build of a box."""
    found = [int(box.digest, 16) - 2**63 & ~3 | in_article]
    if box.build:
        found.append(int(box.build, 16) - 2**63 & ~3 | 2)
    return found


def page_boxes(root: Element) -> tuple[set[int], int]:
    """Hashes of the page's boxes, and a hash that tells its article from others.

    The article is known by its title and longest paragraph, so that copies of a page count once.
    """
    boxes, blocks, title = set(), [""], ""
    stack = [(root, False)]
    while stack:
        node, inside = stack.pop()
        if node.tag in BOXES and not node.holds_article:
            boxes.update(box_hashes(node, inside))
        elif node.tag == "title":
            title = title or _text(node)
        elif node.tag == "p":
            blocks.append(_text(node))
        inside = inside or node.tag in ("article", "main")
        stack += [(c, inside) for c in node.children if isinstance(c, Element)]
    return boxes, xxhash.xxh64_intdigest(f"{title}\n{max(blocks, key=len)}".encode("utf-8", "replace")) - 2**63


def main_text(html: str | None, template: set[int] | None = None) -> str:
    """Text of a page's article, or of its whole body if it marks none, without furniture and template boxes."""
    root = parse_page(html)
    articles, stack = [], [root]
    while stack:
        node = stack.pop()
        if _is_furniture(node, False):
            continue
        if node.tag in ("article", "main"):
            articles.append(node)
        else:
            stack += [c for c in reversed(node.children) if isinstance(c, Element)]
    for sources in (articles, [root]):
        parts: list[str] = []
        for source in sources:
            _walk(source, parts, template)
        text = " ".join("".join(parts).split())
        if text:
            return text
    return ""


def site_templates(pages: DataFrame, html: str, url: str, key: str, least: int = TEMPLATE_ARTICLES) -> DataFrame:
    """Template boxes of each page: ``key`` and ``template``, an array of hashes; pages without any are left out.

    A box is template if at least ``least`` different articles of the host hold it, and the share of them all
    that the constants above ask for its kind.
    """
    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(page.as_py(), host.as_py(), box, article)
                    for page, host, text in zip(*batch.columns)
                    for found, article in [page_boxes(parse_page(text.as_py()))] for box in (None, *found)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())], ["key", "host", "box", "article"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    found = (pages.select(F.col(key).alias("key"), host.alias("host"), F.col(html).alias("html"))
             .mapInArrow(boxes, "key long, host string, box long, article long"))
    kind = F.col("box").bitwiseAND(F.lit(3))
    share = F.when(kind == 1, TEMPLATE_SHARE_INSIDE).when(kind == 2, TEMPLATE_SHARE_BUILD).otherwise(TEMPLATE_SHARE)
    # Each page also has a row without a box: these count the host's articles, those without boxes included.
    found = stored(found, "page-boxes")
    articles = (found.where("box is null").select("host", "article").distinct().groupBy("host")
                .agg(F.count("*").alias("articles")))
    recurring = (found.where("box is not null").select("host", "box", "article").distinct().groupBy("host", "box")
                 .count().where(F.col("count") >= least).join(stored(articles, "host-articles"), "host")
                 .where(F.col("count") >= F.col("articles") * share).select("host", "box"))
    return found.join(recurring, ["host", "box"]).groupBy("key").agg(F.collect_set("box").alias("template"))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """Main text of every page: ``key``, ``url`` and ``text``.

    Character references are decoded and white space becomes single spaces. A
    null or empty page has an empty text. Pages without a host in their address
    form one site. Rows that share a key share their template boxes.
    """
    templates = stored(site_templates(pages, html, url, key), "page-templates").withColumnRenamed("key", "of_key")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html")).join(
        templates, F.col("key") == F.col("of_key"), "left").select("key", "url", "html", "template")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py(), set(boxes.as_py() or ())) for page, boxes in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                             ["key", "url", "text"])

    return rows.mapInArrow(texts, "key long, url string, text string")


def run_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select(F.col("key").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
