"""Main text of web pages by what their sites have in common.

Site style tree: the element trees of all pages of one host are merged, equal
chains of elements falling together.  A branch that looks and reads the same on
every page carries no information about any of them, so its importance is the
entropy, over the pages that have it, of the elements in it (presentation) and of
their texts (content), whichever is larger, relative to the most it could be.
Pages with the same text count once, so copies do not make an article look like
part of the site.  From an unimportant branch a page loses what other pages have
there too; what only it has stays.

Elements that say what they are by tag or class need no statistics: navigation,
adverts, comments and the like always go, and in a page that marks its article
nothing outside it stays.  Statistics decide on the rest, also within the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, text_of, written

#: Branches below this share of the largest possible entropy are removed.
LEAST_IMPORTANCE = 0.3
#: Pages with different texts that must have a branch, and what is removed from it.
LEAST_PAGES = 5

ARTICLE = {"article", "main"}
#: Elements without text of their own to read.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea",
          "select", "button", "form", "nav", "aside", "footer", "menu", "dialog"}
#: Words in a class or id that mark what is not the article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies",
         "consent", "notice", "notices", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
         "footer", "comment", "comments", "disqus", "share", "social", "newsletter", "subscribe", "related", "popup", "modal"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a following one of the same list ends.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
                  "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}

_ENDS = {name: next((s for s in SIBLINGS if name in s), set()) | ({"p"} if name in ENDS_PARAGRAPH else set())
         for name in ENDS_PARAGRAPH.union(*SIBLINGS)}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "textarea", "title", "noscript")}
_BLANK = re.compile(r"[\x20\x09-\x0D]+")


@lru_cache(1 << 12)
def _named(tag: str, values: tuple[str, ...]) -> tuple[int, bool]:
    """A number for elements with this tag, classes and ids (digits left out), and whether they are marked as boilerplate."""
    if not values:
        return xxhash.xxh64_intdigest(tag), tag in SILENT
    names = " ".join(value.strip("\"'") for value in values).lower()
    frame = tag in ARTICLE or tag in ("html", "body")
    return (xxhash.xxh64_intdigest(re.sub(r"\d+", "", ".".join([tag, *names.split()]))),
            tag in SILENT or not frame and not MARKS.isdisjoint(re.split(r"[^a-z]+", names)))


@dataclass(slots=True)
class _Element:
    number: int
    tag: str
    silent: bool
    article: bool
    #: The closest element around a text here that is not inline.
    block: int
    last_look: int = 0


@dataclass(slots=True)
class Page:
    """Elements in page order, each after its parent, and text blocks as (element, inside an article, text).

    Numbers stand for what an element's branch has: ``paths`` for the elements above it,
    ``looks`` for those in it (runs of equal ones as one) and ``texts`` for its texts, 0 if
    it has none.  They are hashes of whole numbers, the same in every task."""

    parents: list[int] = field(default_factory=list)
    paths: list[int] = field(default_factory=list)
    looks: list[int] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)
    blocks: list[tuple[int, bool, str]] = field(default_factory=list)

    def add(self, parent: int, name: int) -> int:
        self.parents.append(parent)
        self.paths.append(hash((self.paths[parent], name)) if self.paths else 0)
        self.looks.append(hash((name,)))
        self.texts.append(0)
        return len(self.paths) - 1

    def main_blocks(self) -> list[tuple[int, bool, str]]:
        """The blocks inside articles, or all where the page marks no article."""
        return [block for block in self.blocks if block[1]] or self.blocks


def read_page(html: str) -> Page:
    """The page without marked boilerplate.

    Unclosed elements end where their parent or a sibling of their kind does."""
    page = Page()
    open_, held = [_Element(page.add(0, 0), "", False, False, 0)], Counter()
    parts: list[str] = []
    place = open_[0]

    def end_block():
        nonlocal parts
        if not parts:
            return
        text = _BLANK.sub(" ", "".join(parts)).strip(" ")
        if text:
            page.blocks.append((place.block, place.article, text))
            page.texts[place.block] = hash((page.texts[place.block], xxhash.xxh64_intdigest(text)))
        parts = []

    def close(depth):
        while len(open_) > depth:
            element = open_.pop()
            held[element.tag] -= 1
            above, look, text = open_[-1], page.looks[element.number], page.texts[element.number]
            if look != above.last_look:
                page.looks[above.number] = hash((page.looks[above.number], look))
                above.last_look = look
            if text:
                page.texts[above.number] = hash((page.texts[above.number], text))

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        begin = found.start() if found else len(html)
        if begin > at and not open_[-1].silent:
            if not parts:
                place = open_[-1]
            parts.append(unescape(html[at:begin]))
        if not found:
            break
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            if name == "br":
                parts.append(" ")
            else:
                end_block()
        if found[1] or found[4]:
            if held[name]:
                close(next(depth for depth in _from_top(open_) if open_[depth].tag == name))
            continue
        ended = _ENDS.get(name, ())
        if any(held[tag] for tag in ended):
            for depth in _from_top(open_):
                if open_[depth].tag in ended:
                    close(depth)
                    break
                if open_[depth].tag not in INLINE and open_[depth].tag != "p":
                    break
        if name in VOID:
            continue
        key, marked = _named(name, tuple(m[1] for m in _NAMES.finditer(found[3] or found[6] or "")))
        parent = open_[-1]
        article = parent.article or name in ARTICLE
        silent = parent.silent or marked or name == "header" and not article
        number = page.add(parent.number, key)
        open_.append(_Element(number, name, silent, article, parent.block if name in INLINE else number))
        held[name] += 1
        if name in _RAW:
            end = _RAW[name].search(html, at)
            at = end.start() if end else len(html)
    end_block()
    close(1)
    return page


def _from_top(open_: list[_Element]) -> range:
    return range(len(open_) - 1, 0, -1)


def main_text(html: str, removed: set[int]) -> str:
    """The page's text without the removed branches, blocks joined by one blank.

    Where nothing would be left, the site repeats the whole page, and it stays."""
    page = read_page(html)
    gone = [False] * len(page.paths)
    for i in range(1, len(gone) if removed else 0):
        gone[i] = gone[page.parents[i]] or hash((page.paths[i], page.texts[i])) in removed
    blocks = page.main_blocks()
    return " ".join([text for element, _, text in blocks if not gone[element]] or [text for _, _, text in blocks])


def site_style(pages: DataFrame) -> DataFrame:
    """(host, removed): what unimportant branches have in common on each host, from (host, html)."""

    def run(batches):
        for batch in batches:
            rows = []
            for html in batch.column(1):
                page = read_page(html.as_py())
                judged = [i for i in range(1, len(page.paths)) if page.texts[i]]
                # The same text elsewhere in the page is something else.
                rows.append((xxhash.xxh64_intdigest("\n".join(text for _, _, text in page.main_blocks())) - (1 << 63),
                             [page.paths[i] for i in judged], [page.looks[i] for i in judged],
                             [hash((page.paths[i], page.texts[i])) for i in judged]))
            numbers, *lists = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(numbers, pa.int64()), *(pa.array(values, pa.list_(pa.int64())) for values in lists)],
                names=["host", "page", "path", "look", "text"])

    different = (pages.select("host", "html").mapInArrow(run, "host string, page long, path array<long>, look array<long>, text array<long>")
                 .groupBy("host", "page").agg(F.first(F.arrays_zip("path", "look", "text")).alias("branches")))
    branches = different.select("host", F.inline("branches"))
    features = branches.select("host", "path", F.explode(F.array(
        F.struct(F.lit("presentation").alias("feature"), F.col("look").alias("value")),
        F.struct(F.lit("content").alias("feature"), F.col("text").alias("value")))).alias("f")).select("host", "path", "f.*")
    counts = written(features.groupBy("host", "path", "feature", "value").agg(F.count("*").alias("pages")), "site-style")
    entropy = F.log("pages") - F.col("weighted") / F.col("pages")
    unimportant = (counts.groupBy("host", "path", "feature")
                   .agg(F.sum("pages").alias("pages"), F.sum(F.col("pages") * F.log("pages")).alias("weighted"))
                   .filter(F.col("pages") >= LEAST_PAGES)
                   .groupBy("host", "path").agg(F.max(entropy / F.log("pages")).alias("importance"))
                   .filter(F.col("importance") < LEAST_IMPORTANCE))
    shared = counts.filter((F.col("feature") == "content") & (F.col("pages") >= LEAST_PAGES))
    return (shared.join(unimportant, ["host", "path"]).groupBy("host").agg(F.collect_list("value").alias("removed")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: ``id_col``, ``url_col``, text and n_chars (code points).

    Null and empty pages give an empty text; pages without a host share no tree.
    """
    host = F.lower(F.regexp_extract(text_of(url_col), r"^[A-Za-z]+://([^/?#:]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), text_of(html_col).alias("html"))
    removed = written(site_style(rows.filter("host <> ''")), "site-branches")
    schema = pages.select(id_col, url_col).schema.add("text", "string").add("n_chars", "long")

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), set(branches.as_py() or ())) for html, branches in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=schema.names)

    return rows.join(removed, "host", "left").select("id", "url", "html", "removed").mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read(spark, folder, "pages"))
