"""Main text of web pages by site style trees.

All pages of a host are laid over each other: elements with the same path of tags and names
become one node of the host's style tree (Yi, Liu and Li, "Eliminating Noisy Information in
Web Pages", 2003).  Entropy over the host's pages measures what a node is worth.  A text is
noise if most pages that have its node repeat it there.  A node of links is a menu if its
make-up hardly changes from page to page, whatever its words.  Pages with the same main content
count once, so an article that a site publishes often does not become noise.

What a page says about its parts settles the rest.  Adverts and reader comments differ from page
to page as articles do, so elements whose tag or whole name calls them so are removed.  Such a
name does not count for what the article lies in, for headings or for words inside a sentence,
and what is marked up as the article stays however often the site repeats it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import col, text_steps
from paddock.sources.store import save_run_table

#: Texts and menus whose importance in the style tree is lower are removed.
LEAST_IMPORTANCE = 0.2
#: Names that would leave a smaller share of a page without article or top heading are ignored.
LEAST_LEFT = 0.1
#: Pages that agree in this share of their text, links aside, are copies of one article.
MAIN_SHARE = 0.9

#: No part may run past the next ``<`` outside quotes, so that unclosed tags are read once only.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|noscript|template|textarea|iframe|svg|title|select)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)>"
    r"|[!?/][^<>]*+>)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the first kind ends an open element of the second.
_ENDS = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
} | {tag: {"p"} for tag in "article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main nav ol pre section table ul".split()}
_SCOPES = frozenset("ul ol dl table article section div aside nav footer header main body form".split())
#: Never text of a page, wherever they stand.
_CONTROLS = frozenset("head button datalist dialog menu".split())
_NOISE_TAGS = frozenset("nav footer aside form".split())
_NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion menu nav navbar navigation breadcrumb "
    "breadcrumbs pagination sidebar footer cookie cookies consent notice popup modal newsletter subscribe signup login "
    "search share sharing social comment comments disqus related recommended widget".split()
)
#: Words that may stand beside those above without giving a name another meaning.
_PLACE_WORDS = frozenset(
    "area articles banner bar block bottom box buttons container form global inner items left links list main outer "
    "page panel posts primary right row secondary section site slot stories top unit wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NEVER_BY_NAME = _HEADINGS | _INLINE | {"html", "body", "article", "main"}
#: The head of a site is noise, the head of an article is not.
_SITE_HEAD = frozenset("header masthead banner".split())


class Element(NamedTuple):
    """An element of a page; ``node`` is its place in the host's style tree."""

    tag: str
    parent: int
    node: int
    noise: bool
    article: bool
    heading: bool
    linked: bool
    silent: bool


class Block(NamedTuple):
    """A run of text that stands on a line of its own; ``linked`` if all of it is links."""

    element: int
    text: str
    linked: bool


def _hash(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts))) - (1 << 63)


@lru_cache(1 << 14)
def _names(attributes: str) -> tuple[str, bool, bool, bool]:
    """An element's names without numbers, and whether one means noise, a site's head or the main part."""
    names, noise, head, main = [], False, False, False
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
            names.append("-".join(words))
            noise = noise or not _NOISE_WORDS.isdisjoint(words) and _NOISE_WORDS.union(_PLACE_WORDS).issuperset(words)
            head = head or not _SITE_HEAD.isdisjoint(words) and (_SITE_HEAD | _PLACE_WORDS).issuperset(words)
            main = main or words == ["main"]
    return ".".join(names), noise, head, main


def read_page(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, outer ones first, and its blocks of text in page order."""
    elements = [Element("", 0, 0, False, False, False, False, False)]
    blocks: list[Block] = []
    stack = [0]
    opened: dict[str, int] = {}  # open elements per tag
    holder = [0]  # the innermost element around each open one, itself included, that is not inline
    words: list[str] = []
    linked = True
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append(Block(holder[-1], text, linked))
        words.clear()
        linked = True

    def add(text: str) -> None:
        nonlocal linked
        inside = elements[stack[-1]]
        if not inside.silent:
            words.append(text)
            linked = linked and (inside.linked or text.isspace())

    def close(place: int) -> None:
        for element in stack[place:]:
            opened[elements[element].tag] -= 1
        del stack[place:], holder[place:]

    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            add(html[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        if tag in _VOID:
            words.append(" ")
            if tag == "hr":
                flush()
            continue
        if tag not in _INLINE:
            flush()
        if markup[2]:
            if opened.get(tag):
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag))
            continue
        ended = _ENDS.get(tag, ())
        if any(opened.get(t) for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag in ended:
                    close(i)
                    break
                if elements[stack[i]].tag in _SCOPES:
                    break
        around = elements[stack[-1]]
        names, by_name, site_head, main = _names(markup[4]) if markup[4] else ("", False, False, False)
        article = around.article or tag in ("article", "main") or main
        by_name = by_name or site_head and not article
        noise = tag in _NOISE_TAGS or tag == "header" and not article
        noise = noise or by_name and not main and tag not in _NEVER_BY_NAME and not around.heading
        elements.append(
            Element(
                tag,
                stack[-1],
                around.node if tag in _INLINE else _hash(around.node, tag, names),
                noise,
                article,
                around.heading or tag in _HEADINGS,
                around.linked or tag == "a",
                around.silent or tag in _CONTROLS,
            )
        )
        stack.append(len(elements) - 1)
        holder.append(holder[-1] if tag in _INLINE else stack[-1])
        opened[tag] = opened.get(tag, 0) + 1
    add(html[at:])
    flush()
    return elements, blocks


def page_blocks(html: str) -> list[tuple[int, str, bool, bool]]:
    """``(node, text, in an article, all links)`` of every block that the page itself does not call noise."""
    elements, blocks = read_page(html)
    sizes = [0] * len(elements)
    for block in blocks:
        sizes[block.element] += len(block.text)
    for i in range(len(elements) - 1, 0, -1):
        sizes[elements[i].parent] += sizes[i]

    def removed(spared: set[int]) -> list[bool]:
        out = [False] * len(elements)
        for i, element in enumerate(elements[1:], 1):
            out[i] = out[element.parent] or element.noise and i not in spared
        return out

    # Some sites put the whole page into a form.
    spared = {i for i, e in enumerate(elements) if e.tag == "form" and 2 * sizes[i] > sizes[0]}
    out = removed(spared)
    marked = [i for i, e in enumerate(elements) if e.article and not elements[e.parent].article and sizes[i]]
    marked = marked or [i for i, e in enumerate(elements) if e.tag == "h1" and sizes[i]][:1]
    if marked and all(out[i] for i in marked):
        # The article lies in something named like noise: its name does not count.
        inner = max(marked, key=sizes.__getitem__)
        while inner:
            if elements[inner].tag not in ("nav", "footer", "aside", "header"):
                spared.add(inner)
            inner = elements[inner].parent
        out = removed(spared)
    elif not marked and sum(len(b.text) for b in blocks if not out[b.element]) < LEAST_LEFT * sizes[0]:
        out = [False] * len(elements)
    return [
        (elements[b.element].node, b.text, elements[b.element].article, b.linked) for b in blocks if not out[b.element]
    ]


def _main_content(texts: list[str]) -> int:
    """Names the longest texts that make up ``MAIN_SHARE`` of a page: copies of an article have them in common."""
    left = MAIN_SHARE * sum(map(len, texts))
    main = []
    for text in sorted(texts, key=lambda t: (-len(t), t)):
        if left <= 0:
            break
        main.append(text)
        left -= len(text)
    return _hash(*main)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each page outside marked-up articles, and the make-up of the nodes that hold them."""
    for batch in text_steps(batches, "html"):
        rows: set[tuple[str, int, int, int, bool, bool]] = set()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = page_blocks(html)
            page = _main_content([text for _, text, _, linked in blocks if not linked])
            held: dict[int, list[bool]] = {}
            for node, text, article, linked in blocks:
                if not article:
                    rows.add((host, page, node, _hash(node, text), False, linked))
                    held.setdefault(node, []).append(linked)
            for node, links in held.items():
                rows.add((host, page, node, len(links).bit_length(), True, all(links)))
        columns = list(zip(*rows)) or [[]] * 6
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["host", "page", "node", "value", "style", "linked"]
        )


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``(host, noise)``: the menus of each host's style tree and the texts that its nodes repeat.

    ``pages`` has ``host`` and ``html``.  Pages with the same main content count once.  A text in n of
    the m pages that have its node is worth ``1 - log(n) / log(m + 1)``; a node of links is worth the
    entropy of its make-up (the order of magnitude of its number of entries) over ``log(m + 1)``.
    At most ``m ** LEAST_IMPORTANCE`` texts a node and page are that common, so the lists stay short.
    """
    found = pages.mapInArrow(
        _nodes, "host string, page long, node long, value long, style boolean, linked boolean"
    ).distinct()
    held = found.groupBy("host", "node", "style", "value", "linked").agg(F.count("*").alias("n"))
    # Written once: menus and texts below start from it, and pages are costly to read.
    held = save_run_table(pages.sparkSession, held, "page-text")
    node = (
        held.filter("style")
        .groupBy("host", "node")
        .agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("same"), F.every("linked").alias("menu"))
        .filter("m > 1")
    )
    entropy = F.log("m") - F.col("same") / F.col("m")
    menus = node.filter(F.col("menu") & (F.col("m") > 3) & (entropy / F.log(F.col("m") + 1) < LEAST_IMPORTANCE))
    texts = held.filter("NOT style AND n > 1").join(node, ["host", "node"])
    texts = texts.filter(1 - F.log("n") / F.log(F.col("m") + 1) < LEAST_IMPORTANCE)
    noise = menus.select("host", F.col("node").alias("noise")).union(texts.select("host", "value"))
    return noise.groupBy("host").agg(F.collect_set("noise").alias("noise"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_steps(batches, "html"):
        texts = []
        for html, noise in zip(batch.column("html").to_pylist(), batch.column("noise").to_pylist()):
            low = frozenset(noise or ())
            kept = [
                text
                for node, text, article, linked in page_blocks(html)
                if article or not (low and (linked and node in low or _hash(node, text) in low))
            ]
            texts.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (a struct of all columns but ``html``) and ``text``, the main text, for every page.

    Blocks such as headings and paragraphs stand on a line each; white space inside one is a
    single space.  Null and empty pages have an empty text.  Pages whose url names no host are
    read by their own markup alone.  Repeated rows stay; an empty table gives an empty result.
    """
    others = [col(c).alias(c) for c in pages.columns if c != html]
    rows = pages.select(
        F.struct(*others).alias("row"),
        F.lower(F.regexp_extract(F.coalesce(col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.coalesce(col(html), F.lit("")).alias("html"),
    )
    # Written first: the join can then see how small it is and need not move the pages.
    noise = save_run_table(
        pages.sparkSession, unimportant_nodes(rows.filter("host != ''").select("host", "html")), "page-text"
    )
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    return rows.join(noise, "host", "left").select("row", "html", "noise").mapInArrow(_extract, schema)
