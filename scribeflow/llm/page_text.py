"""The main text of web pages: the article without the site around it.

A page becomes a stream of text blocks. What the markup names settles a block: it is
the article's (``article`` and the like), or the site's (menus, footers, sidebars,
adverts, forms, comments). For text that no markup names, the pages of its host are
compared. All their blocks outside articles form one token stream, whose suffixes are
sorted; suffixes that begin with the same ``LONG`` tokens are neighbours there and mark
a string that repeats. A block that such strings cover whole, on pages of different
content, belongs to the site and is removed; unique blocks stay.

Whether a string of ``LONG`` tokens repeats does not depend on what follows it, so the
suffixes are told apart by these tokens alone. That lets Spark group them over many
tasks, also for a host with a third of all pages.

Repetition alone can't tell: menus differ from page to page, and copied articles repeat.

Null pages and pages without text give an empty text. Every row gives one row, also
repeated ones; columns other than ``page_id``, ``url`` and ``html`` are not read.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scribeflow import storage

#: Tokens that a string needs to count as repeated; a shorter block counts as a whole.
LONG = 8
#: Pieces that a string repeated on very many pages is split into.
_SALTS = 16

ARTICLE, OPEN, SITE = range(3)
#: Places in a page while it is read, beyond the three above: the main part around or
#: without an article, an article's header (only headings count) and a form, which may hold the whole page.
_MAIN, _HEADER, _FORM = 3, 4, 5

_MARKUP = re.compile(r"<(?:!--(?:.*?-->|.*)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*))", re.DOTALL)
_ATTRIBUTE_END = re.compile("[>\"']")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_UNREAD = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "math", "xmp", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "head", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu",
    "nav", "ol", "option", "p", "pre", "search", "section", "select", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that a new one of the same kind ends, unless an element of the second set lies between.
_ENDED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
_SITE_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "search"}
_SITE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "alertdialog", "dialog", "menu", "menubar", "toolbar"}
#: Words of class names and ids that name a part of the site.
_SITE_WORDS = {
    "ad", "ads", "adbox", "adsense", "advert", "advertisement", "advertising", "adverts", "sponsor", "sponsored", "promo", "promotion",
    "banner", "masthead", "breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pagination", "pager", "toolbar", "topbar",
    "sidebar", "footer", "comment", "comments", "disqus", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert",
    "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login", "share", "sharing", "social", "related", "recommended", "widget",
}
_ARTICLE_WORDS = {"articlebody", "article-body", "article-content", "entry-content", "post-content", "post-body"}
_PART = re.compile("[a-z]+")


def _place(name: str, attributes: str, around: int) -> int:
    """Where in the page an element's text stands, given where the element does."""
    names = {t for m in _NAMES.finditer(attributes) for t in (m[1] or m[2] or m[3] or "").lower().split()} if "=" in attributes else set()
    comment = any(t.startswith("comment") or t.endswith(("comment", "comments")) for t in names)
    if around == SITE or comment and name not in ("html", "body", "main"):
        return SITE
    if name == "article" or "article" in names or names & _ARTICLE_WORDS:
        return ARTICLE
    if name == "main" or "main" in names and name not in _HEADINGS:
        return ARTICLE if around == ARTICLE else _MAIN
    if name in _SITE_ELEMENTS or names & _SITE_ROLES:
        return SITE
    if name in _HEADINGS and around == _HEADER:
        return ARTICLE
    words = {w for t in names if not t.startswith(("has-", "with-", "no-", "is-")) for w in _PART.findall(t)} if name not in ("html", "body") else set()
    if words & _SITE_WORDS:
        return SITE
    if name == "header" or "header" in words:
        return _HEADER if around in (ARTICLE, _MAIN, _HEADER) else SITE
    return _FORM if name == "form" else around


def text_blocks(html: str) -> list[tuple[str, int]]:
    """The text blocks of a page in order, each the article's, the site's or open."""
    blocks: list[tuple[str, int]] = []
    stack: list[tuple[str, int]] = [("", OPEN)]
    opened: dict[str, int] = {}
    pieces: list[str] = []
    at, size, quoted = 0, len(html), True

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            blocks.append((text, stack[-1][1]))

    def close(to: int) -> None:
        for name, _ in stack[to:]:
            opened[name] -= 1
        del stack[to:]

    while at < size:
        m = _MARKUP.search(html, at)
        if m is None or m.start() > at:
            pieces.append(entities.unescape(html[at : m.start() if m else size]))
        if m is None:
            break
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            continue
        begin = at
        # A tag ends at the first > outside quotes; if a quote never ends, quotes mean nothing from there on.
        while (stop := _ATTRIBUTE_END.search(html, at)) and stop[0] != ">":
            after = html.find(stop[0], stop.end()) if quoted and "=" in html[max(begin, stop.start() - 3) : stop.start()] else stop.start()
            quoted, at = quoted and after >= 0, (after if after >= 0 else stop.start()) + 1
        attributes = html[begin : stop.start()] if stop else html[begin:]
        at = stop.end() if stop else size
        if name == "br":
            pieces.append(" ")
        elif m[1]:
            if name in _BLOCKS:
                end_block()
            if opened.get(name):
                to = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name)
                if stack[to][1] != stack[to - 1][1]:
                    end_block()
                close(to)
        elif name in _UNREAD:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else size
        else:
            if name in _BLOCKS:
                end_block()
                ended, between = _ENDED_BY_NEXT.get(name, ({"p"}, set()))
                if any(opened.get(e) for e in ended):
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in ended:
                            close(i)
                            break
                        if stack[i][0] in between:
                            break
            around = stack[-1][1]
            place = _place(name, attributes, around)
            if name not in _VOID and not attributes.endswith("/") and (name in _BLOCKS or place != around):
                if place != around:
                    end_block()
                stack.append((name, place))
                opened[name] = opened.get(name, 0) + 1
    end_block()
    if any(place == ARTICLE for _, place in blocks):
        settled = {OPEN: SITE, _MAIN: OPEN}
    else:
        main = any(place == _MAIN for _, place in blocks)
        settled = {OPEN: SITE if main else OPEN, _MAIN: OPEN}
    return [(text, settled.get(place, SITE if place in (_HEADER, _FORM) else place)) for text, place in blocks]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each page's text blocks and their places, with a number for its row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [text_blocks(x) if x else [] for x in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(row, row + len(part)), pa.int64()),
                        part.column("page_id"),
                        part.column("url"),
                        pa.array([[t for t, _ in blocks] for blocks in found], pa.list_(pa.string())),
                        pa.array([[p for _, p in blocks] for blocks in found], pa.list_(pa.int8())),
                    ],
                    names=["row", "page_id", "url", "blocks", "places"],
                )
                row += len(part)

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return source.mapInArrow(run, "row long, page_id long, url string, blocks array<string>, places array<byte>")


def _strings(parsed: DataFrame) -> DataFrame:
    """The suffixes of the blocks outside articles, each as the fingerprint of its first ``LONG`` tokens.

    ``content`` tells pages of different content apart; ``strings`` is how many suffixes the block has.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]*)", 1))
    content = F.expr(f"xxhash64(filter(blocks, (b, i) -> places[i] < {SITE}))")
    block = F.posexplode(F.arrays_zip("blocks", "places")).alias("block", "b")
    blocks = parsed.select("row", host.alias("host"), content.alias("content"), block).where(F.col("b.places") != ARTICLE)
    words = blocks.select("row", "host", "content", "block", F.col("b.places").alias("place"), F.split("b.blocks", " ").alias("words"))
    strings = words.withColumn("strings", F.greatest(F.size("words") - LONG + 1, F.lit(1)))
    suffix = F.explode(F.transform(F.sequence(F.lit(1), "strings"), lambda i: F.xxhash64(F.slice("words", i, LONG))))
    return strings.select("row", "host", "content", "block", "place", "strings", suffix.alias("string"))


def site_blocks(parsed: DataFrame) -> DataFrame:
    """Open blocks that repeated strings of their host cover whole, as ``row`` and an array of places ``covered``."""
    strings = _strings(parsed)
    repeated = strings.groupBy("host", "string").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b")
    # A string may repeat on a third of all pages, so its pages are dealt to several tasks.
    salted = repeated.select("host", "string", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))).alias("salt"))
    asked = strings.where(F.col("place") == OPEN).withColumn("salt", F.col("row") % _SALTS)
    hits = asked.join(salted, ["host", "string", "salt"]).groupBy("row", "block").agg(F.count("*").alias("n"), F.first("strings").alias("strings"))
    return hits.where("n = strings").groupBy("row").agg(F.collect_list("block").alias("covered"))


def main_text(pages: DataFrame) -> DataFrame:
    """Each page's ``page_id`` and ``url`` with its main ``text``, one line a block, and that text's length ``n_chars``."""
    spark = pages.sparkSession
    path = storage.fresh_dir(spark, "page-blocks")
    parsed_pages(pages).write.parquet(path)
    parsed = spark.read.parquet(path)
    # Pages without open blocks need no answer from other pages and stay where they are.
    unsettled = F.array_contains("places", F.lit(OPEN).cast("byte"))
    settled = parsed.where(~unsettled).withColumn("covered", F.array().cast("array<int>"))
    asked = parsed.where(unsettled).join(site_blocks(parsed), "row", "left").withColumn("covered", F.coalesce("covered", F.array().cast("array<int>")))
    text = F.array_join(F.expr(f"filter(blocks, (b, i) -> places[i] < {SITE} and not array_contains(covered, i))"), "\n")
    found = settled.unionByName(asked).select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
