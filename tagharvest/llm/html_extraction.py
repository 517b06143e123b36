"""Main text of web pages by removing what a site repeats.

Every element subtree and every paragraph is hashed.  Spark counts the hashes per host, and what
recurs across many pages with different text is template and is deleted.  Elements whose tag or
class says that they are menus, notices and the like are removed on any page, so adverts that
change from page to page and sites with few pages come out clean as well.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagharvest.llm.staging import stage

# A subtree is template when this many different texts of a host, and this share of them, have it.
MIN_PAGES, MIN_SHARE = 3, 0.2
# So many different texts suffice on a large host, where a section's template has a small share.
ENOUGH_PAGES = 1000
# Articles can quote the same paragraph, so a lone one must recur on most pages.
MIN_PARAGRAPH_SHARE = 0.5
# Elements nested deeper count as part of the one around them, as in browsers.
MAX_DEPTH = 512

# Comments, declarations, elements whose content is not markup, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Never text of the article.  Without an end tag they end where the next block begins or ends.
HIDDEN = {"svg", "button", "select"}
MAIN_TAGS = {"article", "main"}
CHROME_TAGS = {"head", "nav", "aside", "footer", "form", "dialog", "menu"}
# A whole class, id or role: what the element is, with words for its kind or place around it.
CHROME_NAME = re.compile(
    r"(?:(?:site|page|post|entry|main|top|bottom|left|right|global|social|has|with)[-_])*"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|comments?|disqus|cookies?|consent|notice|newsletter|subscribe|"
    r"share|sharing|social|related|breadcrumbs?|menu|nav|navbar|navigation|contentinfo|complementary|footer|masthead|popup|modal|"
    r"pagination|toolbar)"
    r"(?:[-_]?(?:box|bar|block|area|section|widget|slot|unit|links?|list|items?|buttons?|icons?|container|wrapper|wrap|inner|"
    r"content|posts?|articles?|form|thread|open|left|right|top|bottom|\d+))*",
    re.I,
)
# Their class or id tells about the page or names a topic, not what the element is.
NEVER_NAMED = {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"} | MAIN_TAGS
CONTAINERS = {"body", "div", "section", "header", "ul", "ol", "dl", "table", "figure", "details"} | MAIN_TAGS | CHROME_TAGS
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "blockquote", "pre", "hr",
    "figcaption", "address", "summary", "html",
}
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "col", "area", "base", "embed", "track"}


_PRIME, _BASE = 2**61 - 1, 0x1F3D5B79A8C6E42


class _Hashes:
    """Hash of any run of the page's pieces, from a running polynomial over all of them."""

    def __init__(self):
        self.value = self.count = 0

    def add(self, piece: str) -> None:
        digest = int.from_bytes(hashlib.blake2b(piece.encode("utf-8", "replace"), digest_size=7).digest(), "little")
        self.value = (self.value * _BASE + digest + 1) % _PRIME
        self.count += 1

    def since(self, value: int, count: int) -> int:
        return (self.value - value * pow(_BASE, self.count - count, _PRIME)) % _PRIME


class _Element:
    """An open element; ``first`` and ``last`` are the blocks that it spans."""

    __slots__ = ("tag", "chrome", "named", "in_main", "parent", "first", "last", "size", "begin", "hash")

    def __init__(self, tag: str, chrome: bool, named: bool, in_main: bool, parent: _Element | None):
        self.tag, self.chrome, self.named, self.in_main, self.parent = tag, chrome, named, in_main, parent


def parse(page: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks in page order, and ``(hash, first, last)`` of the subtrees around blocks
    ``first`` to before ``last``.  Paragraphs have odd hashes, other subtrees even ones.

    Blocks in elements that are never content are left out.  If the page marks its article,
    blocks outside of it are left out too, and only subtrees within it are hashed.  An element
    around the article stays whatever its class says.
    """
    stack: list[_Element] = []
    closed: list[_Element] = []
    opened, too_deep = Counter(), Counter()
    blocks: list[tuple[str, bool, bool]] = []
    around_first: dict[str, _Element | None] = {}
    hashes = _Hashes()
    text: list[str] = []
    hidden: tuple[str, int] | None = None
    at = size = chrome_open = main_open = 0
    paragraph = False

    def end_block() -> None:
        nonlocal size
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined and not chrome_open:
            blocks.append((joined, main_open > 0, paragraph))
            size += len(joined)

    def close() -> None:
        nonlocal chrome_open, main_open
        element = stack.pop()
        opened[element.tag] -= 1
        chrome_open -= element.chrome
        main_open -= element.tag in MAIN_TAGS
        element.hash, element.last, element.size = hashes.since(*element.begin), len(blocks), size - element.size
        closed.append(element)

    for match in _MARKUP.finditer(page):
        between, at = page[at : match.start()], match.end()
        text.append(between)
        before = hashes.value, hashes.count
        if between:
            hashes.add(between)
            before = hashes.value, hashes.count
        tag, ending = (match[3] or "").lower(), bool(match[2])
        block = tag in BLOCKS or tag in CHROME_TAGS
        if hidden and (block or (ending and tag == hidden[0])):
            del text[hidden[1] :]
            hidden = None
        if tag in HIDDEN and not ending and not hidden and not (tag == "svg" and match[4].endswith("/")):
            hidden = tag, len(text)
        if tag == "br":
            text.append(" ")
        names = _NAMED.findall(match[4]) if block and match[4] and not ending and tag not in NEVER_NAMED else ()
        named = any(CHROME_NAME.fullmatch(name) for value in names for name in value.strip("\"'").split())
        if block:
            end_block()
            paragraph = tag == "p" and not ending
        if ending and tag == "p" and stack and stack[-1].tag == "p":
            close()
        elif ending and too_deep[tag]:
            too_deep[tag] -= 1
        elif ending and opened[tag]:
            while stack[-1].tag != tag:
                close()
            hashes.add(match[0])
            close()
            continue
        elif block and not ending:
            if stack and stack[-1].tag == "p":
                close()
            parent = stack[-1] if stack else None
            if tag in ("main", "article", "h1"):
                around_first.setdefault(tag, parent)
            if (tag in CONTAINERS or tag in CHROME_TAGS or named) and tag not in VOID:
                if len(stack) < MAX_DEPTH:
                    chrome = tag in CHROME_TAGS or (tag == "header" and not main_open)
                    element = _Element(tag, chrome, named, main_open > 0, parent)
                    element.first, element.size, element.begin = len(blocks), size, before
                    stack.append(element)
                    opened[tag] += 1
                    chrome_open += chrome
                    main_open += tag in MAIN_TAGS
                else:
                    too_deep[tag] += 1
        if tag:
            hashes.add(match[0])
    text.append(page[at:])
    if hidden:
        del text[hidden[1] :]
    hashes.add(page[at:])
    end_block()
    while stack:
        close()
    for tag, element in around_first.items():
        while element is not None:
            # a comment or a teaser can be an article too, but doesn't hold most of the text
            element.named = element.named and tag != "main" and 2 * element.size < size
            element = element.parent
    return _content(blocks, closed)


def _content(blocks: list[tuple[str, bool, bool]], elements: list[_Element]) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The blocks outside of named elements, and within the article if there is one, and the
    subtrees around them."""
    named = [0] * (len(blocks) + 1)
    for element in elements:
        if element.named:
            named[element.first] += 1
            named[element.last] -= 1
    outside = [not depth for depth in accumulate(named[:-1])]
    marked = any(in_main and out for (_, in_main, _), out in zip(blocks, outside, strict=True))
    kept = [out and (in_main or not marked) for (_, in_main, _), out in zip(blocks, outside, strict=True)]
    place = list(accumulate(kept, initial=0))
    subtrees = [
        (2 * e.hash, place[e.first], place[e.last])
        for e in elements
        if place[e.first] < place[e.last] and e.tag != "body" and (e.in_main or not marked)
    ]
    texts = []
    for (text, _, paragraph), keep in zip(blocks, kept, strict=True):
        if keep and paragraph:
            digest = int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "little")
            subtrees.append((2 * digest + 1, len(texts), len(texts) + 1))
        if keep:
            texts.append(text)
    return texts, subtrees


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [parse(page or "") for page in batch["html"]]
        subtrees = [[{"subtree": h, "first": a, "last": b} for h, a, b in subtrees] for _, subtrees in found]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "blocks": [blocks for blocks, _ in found], "subtrees": subtrees})


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages(page_id, url, html)``.

    The text is the article's blocks in page order with white space runs as one space, joined
    by blank lines.  A null or empty page, or one of template alone, has an empty text.  Pages
    without a host are compared with each other.  Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit(""))
    subtree = "array<struct<subtree long, first int, last int>>"
    parsed = pages.mapInPandas(_parsed, f"page_id long, url string, blocks array<string>, subtrees {subtree}")
    said = F.xxhash64("blocks")
    parsed = parsed.withColumns({"host": host, "said": said}).withColumn("key", F.xxhash64("page_id", "url", "said"))
    hashed = F.array_distinct(F.transform("subtrees", lambda s: s["subtree"]))
    # only the hashes are stored; the pages are parsed again for their text, which takes less disk
    hashed = stage(parsed.where(F.size("blocks") > 0).select("host", "key", "said", hashed.alias("hashed")), "page_hashes")
    # every page with text also has the subtree null, which counts the host's different texts
    subtrees = hashed.select("host", "key", "said", F.explode(F.array_append("hashed", F.lit(None))).alias("subtree"))
    # copies of one article count once, so that republishing it doesn't make it template
    counts = stage(
        subtrees.groupBy("host", "subtree").agg(F.count_distinct("said").alias("n")).where(F.col("n") >= MIN_PAGES), "subtree_counts"
    )
    in_host = counts.where("subtree is null").select("host", F.col("n").alias("texts"))
    paragraph = F.col("subtree") % 2 != 0
    common = (F.col("n") >= MIN_SHARE * F.col("texts")) | (F.col("n") >= ENOUGH_PAGES)
    common = F.when(paragraph, F.col("n") >= MIN_PARAGRAPH_SHARE * F.col("texts")).otherwise(common)
    template = counts.where("subtree is not null").join(in_host, "host").where(common).select("host", "subtree")
    found = subtrees.join(template, ["host", "subtree"]).groupBy("key").agg(F.collect_set("subtree").alias("template"))
    deleted = F.filter("subtrees", lambda s: F.array_contains("template", s["subtree"]))
    kept = F.filter("blocks", lambda b, i: ~F.exists("deleted", lambda s: (s["first"] <= i) & (i < s["last"])))
    return (
        parsed.join(found, "key", "left").withColumn("deleted", F.coalesce(deleted, F.array().cast(subtree)))
        .select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))
    )
