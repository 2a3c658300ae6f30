"""Main text of web pages by wrapper induction.

Pages of one host share templates. Every page is parsed into a tree, and the
trees of a host are aligned: nodes correspond when the labels on their way from
the root are equal. A node whose text is the same on nearly all distinct pages
that have it belongs to the template, the others are slots. This is counted
over all pages of a host and again over those of each layout, as layouts may
fill the same node with different constant text.

A page's text is that of its article or main elements, or else of its body, in
page order and without the template: a notice that all articles of a host carry
is left out too. So are menus and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake.llm.staging import written
from roadlake.session import ship_package

#: A node's text is constant when this share of the distinct pages with the node agree on it.
CONSTANT_SHARE = 0.9
#: Fewest distinct pages that show a constant: of a host, and of one layout or within articles, where two may agree by chance.
LEAST_PAGES, LEAST_ALIKE_PAGES = 2, 3

#: A template that makes up most of a page must be on so many distinct pages, and have fewer characters than this.
FEW_PAGES, LONG_TEXT = 6, 400

#: Elements that never hold article text.
NOT_TEXT = frozenset("script style noscript template head iframe object svg canvas nav aside footer button select "
                     "textarea input dialog menu".split())
_NO_PAGE_PART = NOT_TEXT - {"nav", "aside", "footer", "menu", "dialog"}
#: Words in class, id or role that mark menus, adverts, notices, comments and similar parts.
NOT_ARTICLE = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter "
                        "notice popup promo related search share sharing sidebar social sponsored subscribe "
                        "toolbar widget masthead complementary contentinfo".split())
#: Words that go with those in compound names, such as side-nav-box, without changing what they say.
BESIDE = frozenset("area bar body bottom box block button buttons center col column container content entry fixed form "
                   "global group header holder icon inline inner item items left link links list main mobile outer page panel "
                   "post posts primary region right row secondary section side site slot small sticky sub text thread title top "
                   "unit user users wrap wrapper".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
                   "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr "
                   "ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
#: A start tag of the key closes an open element of these kinds, up to the nearest container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}} | {b: {"p"} for b in BLOCKS - {"li", "dt", "dd", "tr", "html", "body"}}
_CONTAINERS = frozenset("ul ol dl table select div article section main aside nav header footer body html blockquote "
                        "form".split())
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)"
                     r"((?:[^>\"'=]|=\s*\"[^\"]*\"|=\s*'[^']*'|[=\"'])*)>", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names such as no-sidebar tell how a page is laid out, not what an element is.
_LAYOUT_NAME = re.compile(r"\b(?:no|has|with|without)[-_][a-z0-9]+")


def _says_not_article(name: str) -> bool:
    """Whether a whole name marks a part beside the article: share-buttons does, market-share does not."""
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return not NOT_ARTICLE.isdisjoint(words) and words <= NOT_ARTICLE | BESIDE


@dataclass
class Element:
    """An element with its children: elements and pieces of text, in order."""

    tag: str
    names: str = ""
    children: list[Element | str] = field(default_factory=list)
    #: The names without the id.
    classes: str = ""
    #: Characters of possible article text below, and whether a top heading is among it.
    size: int = 0
    titled: bool = False

    @property
    def label(self) -> str:
        """What corresponding elements have in common; numbers in names and an article's names differ by page."""
        return self.tag if self.tag in ("article", "main", "body") else f"{self.tag} {re.sub('[0-9]+', '0', self.names)}".strip()

    def is_marked(self, inside: bool) -> bool:
        """Whether it is a form or its names say that it is no article text.

        Headings are not judged by name, nor sections of an article by their
        id: those name the subject.
        """
        if self.tag in _HEADINGS:
            return False
        names = self.classes if inside and self.tag == "section" else self.names
        return self.tag == "form" or any(map(_says_not_article, _LAYOUT_NAME.sub("", names).split()))

    def is_article_text(self, inside: bool, whole: Element) -> bool:
        """Whether it may hold article text of ``whole``, the element that is read.

        A header counts only inside an article. A marked element
        that holds most of the text is no part beside the text but a wrapper.
        """
        if self.tag in NOT_TEXT or self.tag == "header" and not inside:
            return False
        if self.tag in ("article", "main", "body", "html") or not self.is_marked(inside):
            return True
        return self.size >= (0.5 if self.titled else 0.9) * whole.size > 0


def parse(page: str) -> Element:
    """The element tree of a page; missing and stray end tags are tolerated."""
    root = Element("html")
    stack, at = [root], 0
    opened: list[tuple[Element, Element]] = []
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            stack[-1].children.append(page[at:found.start()])
            stack[-1].size += len(page[at:found.start()].strip())
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "html":
            continue
        closes = _CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                del stack[depth:]
                break
            if stack[depth].tag in _CONTAINERS:
                break
        node = Element(tag, titled=tag == "h1")
        if found[3]:
            named = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(found[3])]
            node.names = " ".join(sorted({name for _, name in named}))
            node.classes = " ".join(name for kind, name in named if kind != "id")
        stack[-1].children.append(node)
        opened.append((node, stack[-1]))
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            node.children.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in _VOID and not found[3].endswith("/"):
            stack.append(node)
    if at < len(page):
        stack[-1].children.append(page[at:])
        stack[-1].size += len(page[at:].strip())
    for node, parent in reversed(opened):
        if node.tag not in NOT_TEXT:
            parent.size += node.size
            parent.titled |= node.titled
    return root


#: Blocks that are parts of a text; what lies in them is not looked at apart.
_PARTS_OF_TEXT = frozenset("p li ul ol dl dt dd table pre blockquote h1 h2 h3 h4 h5 h6".split())


@dataclass(eq=False)
class Node:
    """A node for alignment, with its blocks of text.

    The headings and paragraphs of one element that have equal names are one
    node: a paragraph that recurs within a text is no template.
    """

    path: int
    inside: bool
    blocks: list[str] = field(default_factory=list)

    @property
    def digest(self) -> int:
        """A hash of path and text."""
        text = "\n".join([str(self.path), *self.blocks]).encode("utf-8", "replace")
        return int.from_bytes(blake2b(text, digest_size=8).digest(), "big", signed=True)


def _text_label(item: Element, inside: bool) -> str:
    """The label of a paragraph's or heading's node; an article's headings belong to its plain paragraphs."""
    if item.tag in _HEADINGS and (inside or item.tag != "h1") or item.label == "p":
        return ""
    return item.label


def blocks(root: Element, inside: bool = False) -> list[tuple[str, Node]]:
    """The article text below an element in page order: blocks, white space collapsed, each with its node."""
    found: list[tuple[str, Node]] = []
    line: list[str] = []
    start = Node(crc32(root.label.encode()), inside)
    current = start

    def flush() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append((text, current))
            current.blocks.append(text)
        line.clear()

    # Elements still to be visited, children first; None ends a block. Deep nesting needs no recursion.
    # With each goes its node, and the nodes of its container by label, or None within a part of a text.
    todo: list[tuple[Element | str | None, Node, dict[str, Node] | None]] = [(root, start, {"": start})]
    while todo:
        item, node, nodes = todo.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            if item and not item.isspace():
                current = node
            line.append(html.unescape(item))
        elif item.tag in ("br", "td", "th"):
            line.append(" ")
            if any(isinstance(c, Element) and c.tag in BLOCKS for c in item.children):
                # A cell that holds blocks lays out the page.
                flush()
                node = Node(crc32(item.label.encode(), node.path), node.inside)
                nodes = {"": node}
                todo.append((None, node, nodes))
            todo += [(child, node, nodes) for child in reversed(item.children)]
        elif item is root or item.is_article_text(node.inside, root):
            if item.tag in BLOCKS:
                flush()
                if item is not root and nodes is not None:
                    path = crc32(item.label.encode(), nodes[""].path)
                    if item.tag == "p" or item.tag in _HEADINGS:
                        node, nodes = nodes.setdefault(_text_label(item, node.inside), Node(path, node.inside)), None
                    else:
                        node = Node(path, node.inside or item.tag in ("article", "main"))
                        nodes = None if item.tag in _PARTS_OF_TEXT else {"": node}
                todo.append((None, node, nodes))
            todo += [(child, node, nodes) for child in reversed(item.children)]
    flush()
    return found


def page_blocks(tree: Element) -> list[tuple[str, Node]]:
    """The blocks of a page's article and main elements, or else of its whole body."""
    named = _named_content(tree)
    return [block for e in named or [tree] for block in blocks(e, bool(named))]


def main_text(page: str | None) -> str:
    """The article text of a page whose template is not known: its blocks in order, parted by an empty line."""
    return "\n\n".join(text for text, _ in page_blocks(parse(page or "")))


def layout(tree: Element) -> int:
    """A hash of a page's outline: the labels of its outer containers, down to the children of the body's children."""
    labels, level = set(), [(tree, "")]
    for _ in range(3):
        level = [(c, f"{above}/{c.label}") for e, above in level if e.tag not in ("article", "main") for c in e.children
                 if isinstance(c, Element) and c.tag in BLOCKS | {"body", "nav", "aside"} and c.tag not in _PARTS_OF_TEXT]
        labels.update(path for _, path in level)
    return 1 + crc32("\n".join(sorted(labels)).encode("utf-8", "replace"))


def _named_content(tree: Element) -> list[Element]:
    """The outermost article and main elements, or else the element named main.

    Elements around them may be marked or even be a menu left open. Where only
    some are in such elements (teasers, comments), those in the fewest count.
    """
    found: dict[str, list[tuple[tuple[int, int], Element]]] = {"article": [], "named": []}
    todo = [(tree, (0, 0))]
    while todo:
        node, (parts, marks) = todo.pop()
        if node.tag in _NO_PAGE_PART:
            continue
        around = (parts + (node.tag in NOT_TEXT), marks + node.is_marked(False))
        if node.tag in ("article", "main"):
            found["article"].append((around, node))
            continue
        if node.names == "main":
            found["named"].append((around, node))
        todo += [(c, around) for c in reversed(node.children) if isinstance(c, Element)]
    fewest = min((around for around, _ in found["article"]), default=None)
    return [node for around, node in found["article"] if around == fewest] or [node for _, node in found["named"][:1]]


def host(url: str) -> Column:
    """The host of a URL in lower case, empty when it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page its layout and its nodes: path and digest, and for each path once the digest 0."""
    for batch in batches:
        layouts, nodes, articles = [], [], []
        for page in batch["html"].to_pylist():
            tree = parse(page)
            own = {node for _, node in page_blocks(tree)}
            layouts.append(layout(tree))
            # Path 0 stands for the page itself.
            nodes.append([{"path": path, "digest": digest} for path, digest in
                          {(0, 0)} | {(n.path, 0) for n in own} | {(n.path, n.digest) for n in own}])
            articles.append(any(n.inside for n in own))
        yield pa.RecordBatch.from_arrays(
            [batch["host"], batch["page"], pa.array(layouts, pa.int64()),
             pa.array(nodes, pa.list_(pa.struct([("path", pa.int64()), ("digest", pa.int64())]))), pa.array(articles, pa.bool_())],
            ["host", "page", "layout", "nodes", "article"])


def induce_templates(pages: DataFrame) -> DataFrame:
    """The template of every layout of every host: host, layout, its distinct pages and the digests of its constant nodes.

    ``pages`` has host and html. Equal pages of a host count once.
    """
    seen = (pages.where("html is not null").select("host", F.xxhash64("html").alias("page"), "html")
            .mapInArrow(_described, "host string, page long, layout long, nodes array<struct<path: long, digest: long>>, article boolean")
            .dropDuplicates(["host", "page"]))
    # Layout 0 stands for all pages of the host.
    counts = (seen.select("host", F.explode(F.array(F.lit(0).cast("long"), "layout")).alias("layout"), "nodes", "article")
              .select("host", "layout", "article", F.inline("nodes")).groupBy("host", "layout", "path", "digest")
              .agg(F.count(F.lit(1)).alias("pages"), F.max("article").alias("article")).where("pages > 1 or path = 0"))
    counts = written(counts, "page-nodes")
    least = F.when((F.col("layout") == 0) & ~F.col("article"), LEAST_PAGES).otherwise(LEAST_ALIKE_PAGES)
    having = counts.where("digest = 0").select("host", "layout", "path", F.col("pages").alias("having"))
    constant = (counts.where("digest != 0").join(having, ["host", "layout", "path"])
                .where((F.col("pages") >= least) & (F.col("pages") >= CONSTANT_SHARE * F.col("having")))
                .groupBy("host", "layout").agg(F.collect_set("digest").alias("digests")))
    everywhere = constant.where("layout = 0").select("host", F.col("digests").alias("everywhere"))
    none = F.array().cast("array<bigint>")
    return (counts.where("path = 0 and layout != 0").groupBy("host", "layout").agg(F.sum("pages").alias("pages"))
            .join(constant, ["host", "layout"], "left").join(everywhere, "host", "left")
            .select("host", "layout", "pages", F.array_union(F.coalesce("digests", none), F.coalesce("everywhere", none)).alias("template"))
            .where(F.size("template") > 0))


def with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` (host, layout, ...) with the template of their host and layout and the pages alike, null where there is none.

    Templates of layouts with a thousandth of all pages or more, of which there
    are at most a thousand, go to every task, so that no task gets all pages of
    a large host.
    """
    total = templates.agg(F.sum("pages")).first()[0] or 0
    large = F.col("pages") * 1000 >= total
    frequent = F.broadcast(templates.where(large).select("of_host", "of_layout", F.col("template").alias("frequent"),
                                                          F.col("pages").alias("frequent_pages")))
    rare = templates.where(~large).select(F.col("of_host").alias("place"), F.col("of_layout").alias("rare_layout"), "pages", "template")
    found = pages.join(frequent, (F.col("host") == F.col("of_host")) & (F.col("layout") == F.col("of_layout")), "left")
    # Pages that have their template are dealt by their own id.
    place = F.when(F.col("frequent").isNull(), F.col("host")).otherwise(F.concat(F.lit("\n"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    return (found.withColumn("dealt_by", place)
            .join(rare, (F.col("dealt_by") == F.col("place")) & (F.col("layout") == F.col("rare_layout")), "left")
            .withColumn("template", F.coalesce("frequent", "template")).withColumn("alike", F.coalesce("frequent_pages", "pages")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Pages without a host in their URL
    count as one host. Rows that repeat a page get equal results. A page of
    nothing but template text keeps it.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", host("url").alias("host"))
    templates = induce_templates(rows).select(F.col("host").alias("of_host"), F.col("layout").alias("of_layout"), "pages", "template")
    templates = written(templates, "page-templates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, parts = [], []
            for page in batch["html"].to_pylist():
                tree = parse(page or "")
                layouts.append(layout(tree))
                runs = [(node, [text for text, _ in run]) for node, run in groupby(page_blocks(tree), lambda block: block[1])]
                parts.append([{"text": "\n\n".join(texts), "digest": node.digest} for node, texts in runs])
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["host"], pa.array(layouts, pa.int64()),
                 pa.array(parts, pa.list_(pa.struct([("text", pa.string()), ("digest", pa.int64())])))],
                ["page_id", "url", "host", "layout", "parts"])

    parsed = StructType.fromDDL("host string, layout long, parts array<struct<text: string, digest: long>>")
    schema = StructType([rows.schema["page_id"], rows.schema["url"], *parsed])
    joined = with_templates(rows.mapInArrow(read, schema), templates)
    slots = F.filter("parts", lambda part: ~F.coalesce(F.array_contains("template", part["digest"]), F.lit(False)))

    def size(parts: Column) -> Column:
        return F.length(F.array_join(parts["text"], ""))

    # Few pages that share most of their text, or any that share a long one, are copies of an article.
    shared = size(F.col("parts")) - size(slots)
    is_copy = (shared > size(slots)) & ((F.col("alike") < FEW_PAGES) | (shared >= LONG_TEXT) | (F.size(slots) == 0))
    kept = F.when(is_copy, F.col("parts")).otherwise(slots)
    return joined.select("page_id", "url", F.array_join(kept["text"], "\n\n").alias("text"))
