"""Main text of web pages by scoring the page's tree.

Each run of text passes points for its length and commas to the elements that
hold it, the most to the nearest. An element's points are discounted by the
share of its text that lies in links. The best element, widened to the article
it stands in, is kept with those siblings that score alongside it; menus,
notices, adverts, forms, comments and the like are left out before scoring.
Names and forms can mislead: a layout's wrapper may be called "has-sidebar". So
an element that is left out for these alone stays if it holds most of the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|title|svg|math|object|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden|type)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""",
                        re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("nav header footer aside form button select dialog menu head audio video canvas datalist".split())
_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert menu menubar form".split())
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored sponsors promo promotion promotions banner banners "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay nav navbar navigation menu menus "
    "breadcrumb breadcrumbs sidebar aside footer header masthead comment comments reply replies disqus discussion respond "
    "share sharing social related recommended newsletter subscribe subscription signup login pagination pager toolbar "
    "widget widgets skip copyright legal".split())
# Reader comments may be longer than the article, so these names never mislead.
_COMMENT_NAMES = frozenset("comment comments reply replies disqus discussion respond".split())
_CLOSED_BY_SAME = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}
_ARTICLES = frozenset(("article", "main"))


class _Element:
    __slots__ = ("tag", "up", "left_out", "doubtful", "points", "length", "linked")

    def __init__(self, tag: str, up: _Element | None, left_out: bool, doubtful: bool = False):
        self.tag, self.up, self.left_out, self.doubtful = tag, up, left_out, doubtful
        self.points, self.length, self.linked = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0

    def line(self) -> Iterator[_Element]:
        x: _Element | None = self
        while x is not None:
            yield x
            x = x.up


def _is_doubtful(tag: str, attributes: str) -> bool:
    """Whether a block is a form, or has a name like those of asides, and nothing else speaks against it."""
    if tag in _INLINE or tag in _LEFT_OUT - {"form"} or tag in ("html", "body", *_ARTICLES):
        return False
    names: set[str] = set()
    others = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id"):
            names.update(re.split(r"[^a-z]+", "".join(values).lower()))
        else:
            others.append(f'{name}="{"".join(values)}"' if any(values) else name)
    if not _COMMENT_NAMES.isdisjoint(names) or _is_left_out("div", " ".join(others)):
        return False
    return tag == "form" or not _ASIDE_NAMES.isdisjoint(names)


def _is_left_out(tag: str, attributes: str) -> bool:
    if tag in _LEFT_OUT:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value in _ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
        if name in ("class", "id") and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def _blocks(page: str) -> list[tuple[_Element, str, int]]:
    """(holding element, text, characters in links) for each run of text between block tags, in page order."""
    here = _Element("", None, False)
    found: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    links, linked, at = 0, 0, 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not here.left_out:
            parts.append(piece)
            linked += len(piece) if links else 0

    def flush() -> None:
        nonlocal linked
        if parts and (line := " ".join(html.unescape("".join(parts)).split())):
            found.append((here, line, min(linked, len(line))))
        parts.clear()
        linked = 0

    for mark in _MARKUP.finditer(page):
        text(page[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE and (mark["close"] or not _is_left_out(tag, mark["attributes"])):
            if tag == "a":
                links = 0 if mark["close"] else 1
            if here.tag == tag and mark["close"]:
                here = here.up
            continue
        if tag == "br":
            text(" ")
            continue
        flush()
        if mark["close"]:
            if tag in (x.tag for x in here.line()):
                while here.tag != tag:
                    here = here.up
                here = here.up
            links = 0
        elif tag not in _VOID:
            if here.tag == "p" and tag not in _INLINE:
                here = here.up
            for x in here.line() if tag in _CLOSED_BY_SAME else ():
                if x.tag in _CLOSED_BY_SAME[tag]:
                    break
                if x.tag == tag:
                    here = x.up
                    break
            doubtful = _is_doubtful(tag, mark["attributes"])
            here = _Element(tag, here, here.left_out or not doubtful and _is_left_out(tag, mark["attributes"]), doubtful)
    text(page[at:])
    flush()
    return found


def _without_asides(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside doubtful elements, but for those that hold over half of the page's text outside links.

    On a page with articles, the text of these alone counts.
    """
    in_articles = [block for block in blocks if any(x.tag in _ARTICLES for x in block[0].line())]
    counted = in_articles or blocks
    held: dict[_Element, int] = {}
    for holder, line, linked in counted:
        for x in holder.line():
            held[x] = held.get(x, 0) + len(line) - linked
    half = sum(len(line) - linked for _, line, linked in counted) / 2
    return [block for block in blocks if not any(x.doubtful and held.get(x, 0) <= half for x in block[0].line())]


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by spaces; empty if there is none."""
    blocks = _without_asides(_blocks(page or ""))
    elements: dict[int, _Element] = {}
    for holder, line, linked in blocks:
        points = 1 + line.count(",") + min(len(line) / 100, 20)
        for far, x in enumerate(holder.line()):
            elements[id(x)] = x
            x.points += points / (1, 1, 2)[far] if far < 3 else points / (3 * far)
            x.length += len(line)
            x.linked += linked
    if not elements:
        return ""
    best = max((x for x in elements.values() if x.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li") or x.up is None),
               key=_Element.score)
    best = next((x for x in best.line() if x.tag in _ARTICLES), best)
    kept = {id(best)}
    if best.up is not None and best.tag != "body":
        enough = 0.2 * best.score()
        kept |= {i for i, x in elements.items() if x.up is best.up and x.score() >= enough and x.linked < 0.3 * x.length}
    return " ".join(line for holder, line, _ in blocks if any(id(x) in kept for x in holder.line()))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages`` (page_id, url, html).

    Null, empty and text-free pages give an empty text. Rows are independent,
    repeated ones too; further columns are ignored.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x) for x in column.to_pylist()], pa.string())

    return pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    found = extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
