"""Main text of web pages by wrappers inferred per host.

A page is a stream of tags and texts.  Streams of one host are aligned one
after another: neighbours with the same tag fold into one repeated group, what
only some pages have becomes optional, and texts that differ become slots.  The
result is a regular expression without alternatives, the host's wrapper.  It
shows where the site keeps its articles and which texts are part of the layout.

Wrappers grow in each task first; only small wrappers, not pages, meet per host.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import read
from orderlens.session import store

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr link meta base source track embed param area col".split()
)
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
OUTSIDE = frozenset("nav footer aside form button menu dialog".split())
WHOLE_PAGE = frozenset("html body main article".split())
ARTICLE = re.compile(r"^(?:article|main|post|entry|story)(?:[-_]?(?:body|content|text))?$|^content(?:[-_]?body)?$|^articlebody$", re.I)
BESIDE = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscri\w+|signup|login"
    r"|comments?|repl(?:y|ies)|respond|disqus|discussion|sidebar|widgets?|menu|nav\w*|breadcrumbs?|footer|header|masthead"
    r"|shar(?:e|ing)|social|related|recommend\w*|pagination|pager|toolbar|copyright)"
)
BOILERPLATE = re.compile(rf"^(?:(?:site|page|top|bottom|left|right|main|user|reader|post|article)[-_])?{BESIDE}(?:$|[-_\d])", re.I)

ENOUGH_PAGES = 3
# What lies deeper counts as content of the element at this depth.
DEEPEST = 100
HOSTS_AT_ONCE = 2000


@dataclass
class Node:
    """An element, or a text (label ``#``): its text while all pages agree, None once it is a slot.

    ``pages`` counts the distinct pages that have the node.
    """

    label: str
    outside: bool = False
    text: str | None = None
    prose: int = 0
    repeated: bool = False
    optional: bool = False
    pages: int = 1
    children: list[Node] = field(default_factory=list)

    def pattern(self) -> str:
        """The wrapper as a regular expression over tags and texts."""
        if self.label == "#":
            inner = "#" if self.text is None else repr(self.text)
        else:
            inner = f"<{self.label}>{' '.join(c.pattern() for c in self.children)}</>"
        mark = "*" if self.repeated and self.optional else "+" if self.repeated else "?" if self.optional else ""
        return f"({inner}){mark}" if mark else inner

    def pack(self) -> list:
        flags = self.outside + 2 * self.repeated + 4 * self.optional
        return [self.label, flags, self.text, self.prose, self.pages, [c.pack() for c in self.children]]


def unpack(row: list) -> Node:
    label, flags, text, prose, pages, children = row
    return Node(label, bool(flags & 1), text, prose, bool(flags & 2), bool(flags & 4), pages, [unpack(c) for c in children])


def _element(tag: str, attributes: str, inside_article: bool) -> Node:
    names = [n for found in NAMES.findall(attributes) for n in "".join(found).split()] if attributes else []
    outside = tag in OUTSIDE or (tag == "header" and not inside_article)
    if tag not in WHOLE_PAGE and any(BOILERPLATE.match(n) for n in names):
        outside = True
    article = next((n for n in names if ARTICLE.match(n)), None)
    named = article or (names[0] if names else "")
    return Node(f"{tag}.{re.sub(r'[0-9]+', '', named)}" if named else tag, outside)


def parse(page: str | None) -> Node:
    """The tree of block elements of a page; each run of text between them is one text node."""
    root = Node("page")
    stack, parts = [root], []
    links = linked = at = 0
    page = page or ""

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            stack[-1].children.append(Node("#", text=text, prose=max(len(text) - linked, 0)))
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += links and token.start() - at
        at = token.end()
        if token[3] is None:
            continue
        closing, tag = token[2], token[3].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag in ("br", "img"):
                parts.append(" ")
            continue
        end_block()
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].label.split(".")[0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        top = stack[-1].label.split(".")[0]
        if top in CLOSES_ITSELF and (top == tag or top == "p"):
            stack.pop()
        if tag != "hr":
            node = _element(tag, token[4], tag == "header" and any(n.label.startswith("article") for n in stack))
            parent = stack[-1]
            if len(stack) > DEEPEST and (parent.outside or not node.outside):
                node.outside, node.children = parent.outside, parent.children
            else:
                parent.children.append(node)
            stack.append(node)
    if at < len(page):
        parts.append(page[at:])
    end_block()
    return root


def align(a: Node, b: Node, same_page: bool = False) -> Node:
    """The wrapper of everything that ``a`` and ``b`` match; they come from one page or have no page in common."""
    pages = a.pages if same_page else a.pages + b.pages
    out = Node(a.label, a.outside and b.outside, None, a.prose + b.prose, a.repeated or b.repeated, a.optional or b.optional, pages)
    if a.label == "#":
        out.text = a.text if a.text == b.text else None
        return out
    labels = [[c.label for c in n.children] for n in (a, b)]
    for kind, i, j, k, m in SequenceMatcher(None, *labels, autojunk=False).get_opcodes():
        if kind == "equal":
            out.children += [align(x, y, same_page) for x, y in zip(a.children[i:j], b.children[k:m])]
        else:
            for child in a.children[i:j] + b.children[k:m]:
                child.optional = True
                out.children.append(child)
    out.children = fold(out.children, same_page)
    return out


def fold(children: list[Node], same_page: bool) -> list[Node]:
    """Neighbours with the same label become one repeated group."""
    folded: list[Node] = []
    for child in children:
        if folded and folded[-1].label == child.label:
            folded[-1] = align(folded[-1], child, same_page)
            folded[-1].repeated = True
        else:
            folded.append(child)
    return folded


def skeleton(node: Node) -> Node:
    """The wrapper of one page: repeated groups folded, prose summed up, texts as short prints."""
    if node.label == "#":
        return Node("#", text=xxhash.xxh3_64_hexdigest(node.text), prose=node.prose)
    children = fold([skeleton(c) for c in node.children], same_page=True)
    return Node(node.label, node.outside, prose=sum(c.prose for c in children if not c.outside), children=children)


def rules(wrapper: Node) -> dict:
    """Where a host keeps its articles (a path of labels), and the texts of its layout by path.

    A text belongs to the layout if most pages of the host have it in the same place.
    """
    layout: dict[str, list[str]] = {}

    def constant(node: Node, path: str) -> None:
        for child in node.children:
            if child.label != "#":
                constant(child, f"{path}/{child.label}")
            elif child.text and not child.repeated and 2 * child.pages > wrapper.pages:
                layout.setdefault(path, []).append(child.text)

    if wrapper.pages >= ENOUGH_PAGES:
        constant(wrapper, "")
    return {"article": article_path(wrapper), "layout": layout}


def _is_article(label: str) -> bool:
    tag, _, name = label.partition(".")
    return tag in ("article", "main") or bool(ARTICLE.match(name))


def article_path(wrapper: Node) -> list[str]:
    """Labels from the root to the innermost element named as an article, or that holds most of the prose."""
    path, node = [], wrapper
    while True:
        inner = [c for c in node.children if c.label != "#" and not c.outside]
        most = max(inner, key=lambda c: (_is_article(c.label), c.prose), default=None)
        if most is None or most.prose == 0:
            return path
        named = _is_article(most.label) and 2 * most.prose >= node.prose
        if not named and (most.label.split(".")[0] in ("p", "ul", "ol", "table", "blockquote", "pre") or 10 * most.prose < 7 * node.prose):
            return path
        if not named and any(map(_is_article, path)):
            return path
        path.append(most.label)
        node = most


def main_text(page: Node, host_rules: dict | None) -> str:
    """The blocks of the article in page order, one line each."""
    own = host_rules or {"article": article_path(page), "layout": {}}

    def inside(node: Node, labels: list[str]) -> list[Node]:
        if not labels:
            return [node]
        return [found for c in node.children if c.label == labels[0] and not c.outside for found in inside(c, labels[1:])]

    found, prefix = inside(page, own["article"]), own["article"]
    if not found:  # another layout than the host's other pages have
        prefix = article_path(skeleton(page))
        found = inside(page, prefix)
    lines: list[str] = []

    def collect(node: Node, path: str) -> None:
        constant = own["layout"].get(path, ())
        for child in node.children:
            if child.label != "#":
                if not child.outside:
                    collect(child, f"{path}/{child.label}")
            elif not constant or xxhash.xxh3_64_hexdigest(child.text) not in constant:
                lines.append(child.text)

    for node in found:
        collect(node, "".join(f"/{label}" for label in prefix))
    return "\n".join(lines)


def _rows(wrappers: dict[str, Node]) -> pd.DataFrame:
    return pd.DataFrame([(host, json.dumps(w.pack())) for host, w in wrappers.items()], columns=["host", "wrapper"])


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, Node] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            wrapper = skeleton(parse(page))
            wrappers[host] = align(wrappers[host], wrapper) if host in wrappers else wrapper
        if len(wrappers) > HOSTS_AT_ONCE:
            yield _rows(wrappers)
            wrappers = {}
    yield _rows(wrappers)


def _host_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the wrappers of each host; rows come sorted by host."""
    host, known = None, None

    def row() -> pd.DataFrame:
        return pd.DataFrame({"host": [host], "rules": [json.dumps(rules(known))]})

    for batch in batches:
        for name, packed in zip(batch["host"], batch["wrapper"]):
            if known is not None and name != host:
                yield row()
                known = None
            wrapper = unpack(json.loads(packed))
            host, known = name, wrapper if known is None else align(known, wrapper)
    if known is not None:
        yield row()


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, rules) of every host in ``pages`` (needs ``url`` and ``html``); copies of a page count once."""
    different = pages.select(host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")).distinct()
    grown = different.mapInPandas(_page_wrappers, "host string, wrapper string")
    return grown.repartition("host").sortWithinPartitions("host", "wrapper").mapInPandas(_host_rules, "host string, rules string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the ``text`` of the article of every row of ``pages``.

    A NULL or empty page, or one without an article, has an empty text.  Pages
    with a NULL or odd ``url`` count as one host.  Repeated rows give repeated
    results and don't make a text part of the layout.
    """

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict] = {}
        for batch in batches:
            found = []
            for page, host_rules in zip(batch["html"], batch["rules"]):
                if host_rules not in known:
                    known = {} if len(known) > HOSTS_AT_ONCE else known
                    known[host_rules] = json.loads(host_rules)
                found.append(main_text(parse(page), known[host_rules]))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": found})

    wrappers = store(infer_wrappers(pages), "wrappers")
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(wrappers, "host")
    return hosted.select("page_id", "url", "html", "rules").mapInPandas(texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    return extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
