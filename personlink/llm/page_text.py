"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's streaming parser turns a page into lines, one per block
element. A line's ratio is its text length per tag; ratios are smoothed with a
Gaussian along the page and split into two clusters, text and clutter. The
element around the text lines is the content region, and its lines are kept
whole, short ones too. An article element counts only if it holds most of that text.

Menus, forms and elements with telling names are left out first, but names can
mislead: a wrapper that says ``has-sidebar``, a form around the page or a menu
that never ends may hold the article. An element that does is read like any other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.llm.shared import read_table, ship_package

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = set("article main section div td blockquote body".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is not part of the page's prose, whatever they hold.
UNREAD = set("head title script style noscript template iframe svg canvas object button select textarea".split())
#: Elements that seldom hold article text.
CLUTTER = set("nav footer aside form dialog menu".split())
#: Characters in one piece of text that make it prose rather than a label.
PROSE = 40
#: Words in class, id and role attributes that mark clutter.
CLUTTER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
CLOSED_BY_BLOCK = {"p", "li", "dt", "dd"}
WIDTH = 1.0


@dataclass
class Line:
    path: tuple[tuple[str, int], ...]
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0
    text: str = ""


class LineParser(HTMLParser):
    """Turns a page into lines without its clutter, and measures what it leaves out.

    ``read`` names elements that are read although they look like clutter, by the number of their start tag.
    """

    def __init__(self, read: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.read, self.number = read, 0
        self.path: list[tuple[str, int]] = []
        self.lines = [Line(())]
        self.links = self.shown = 0
        self.clutter, self.depth, self.inside = "", 0, Counter()
        self.left_out: dict[int, int] = {}
        self.wrappers: set[int] = set()  # elements left out for their name, or forms, that hold prose
        self.current: int | None = None
        self.holds_title: int | None = None
        self.titled = False

    def break_line(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(tuple(self.path)))
        else:
            self.lines[-1].path = tuple(self.path)

    def is_clutter(self, tag: str, named: dict[str, str | None]) -> bool:
        if tag in CLUTTER or (tag == "header" and not any(name in ("article", "main") for name, _ in self.path)):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        names = " ".join(str(named.get(key) or "") for key in ("class", "id", "role")).lower()
        return not CLUTTER_NAMES.isdisjoint(re.split(r"[^a-z]+", names))

    def leave_out(self, tag: str, element: int | None) -> None:
        self.clutter, self.depth, self.current, self.inside = tag, 1, element, Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.number += 1
        if (self.clutter in CLOSED_BY_BLOCK and tag in BLOCKS) or (self.clutter == "head" and tag == "body"):
            self.clutter = ""
        if not self.titled and tag in ("h1", "main", "article") and self.clutter != "header":
            self.titled, self.holds_title = True, self.current if self.clutter else None
        if self.clutter:
            self.depth += tag == self.clutter
            self.inside[tag] += 1
            return
        if tag in BLOCKS:
            self.break_line()
        if tag not in VOID:
            named = dict(attrs)
            if tag in UNREAD or "hidden" in named:
                return self.leave_out(tag, None)
            if self.number not in self.read and self.is_clutter(tag, named):
                return self.leave_out(tag, self.number)
        self.lines[-1].tags += 1
        if tag == "br":
            self.lines[-1].parts.append(" ")
        elif tag == "a":
            self.links = 1
        elif tag in CONTAINERS:
            self.path.append((tag, self.number))
            self.break_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.clutter:
            ends_parent = tag != self.clutter and not self.inside[tag] and any(name == tag for name, _ in self.path)
            self.depth -= tag == self.clutter
            self.inside[tag] -= self.inside[tag] > 0
            if self.depth == 0 or ends_parent:
                self.clutter = ""
            if not ends_parent:
                return
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            if any(name == tag for name, _ in self.path):
                while self.path.pop()[0] != tag:
                    pass
            self.break_line()

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        if not self.clutter:
            self.lines[-1].parts.append(data)
            self.lines[-1].linked += self.links * size
            self.shown += size
        elif self.current:
            self.left_out[self.current] = self.left_out.get(self.current, 0) + size
            if size >= PROSE and self.clutter not in CLUTTER - {"form"}:
                self.wrappers.add(self.current)

    def misjudged(self) -> int | None:
        """The element left out that holds most text and the page's first heading or article.

        On pages without these, the wrapper that holds nine tenths of the text.
        """
        total = self.shown + sum(self.left_out.values())
        for element, size in self.left_out.items():
            if size * 2 > total and (element == self.holds_title or (size * 10 > total * 9 and element in self.wrappers)):
                return element
        return None


def page_lines(html: str) -> list[Line]:
    read: frozenset[int] = frozenset()
    while True:
        parser = LineParser(read)
        parser.feed(html)
        parser.close()
        wrapper = parser.misjudged()
        if wrapper is None:
            return parser.lines
        read |= {wrapper}


def text_lines(ratios: np.ndarray) -> np.ndarray:
    """Smooth the ratios and mark the lines of the higher of two clusters."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * WIDTH**2))
    smooth = np.convolve(np.pad(ratios, 3, "edge"), kernel / kernel.sum(), "valid")
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        threshold = (smooth[high].mean() + smooth[~high].mean()) / 2
    return smooth >= threshold


def main_text(html: str) -> str:
    """The content region's lines, joined by line feeds; empty if there is no text."""
    lines = page_lines(html)
    for line in lines:
        line.text = " ".join("".join(line.parts).split())
    lines = [line for line in lines if line.text]
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], "float64")
    chosen = text_lines(sizes / [line.tags for line in lines])
    paths = [line.path for line, high in zip(lines, chosen, strict=True) if high]
    shared = [step for step in paths[0] if all(step in path for path in paths)]
    region = shared[-1] if shared else None
    articles: dict[tuple[str, int], float] = {}
    for path, size in zip(paths, sizes[chosen], strict=True):
        for element in path:
            if element[0] in ("article", "main"):
                articles[element] = articles.get(element, 0) + size
                break
    article = max(articles, key=articles.__getitem__, default=None)
    if article and articles[article] * 2 > sizes[chosen].sum():  # the page's own mark confirms or corrects the region
        kept = [line for line in lines if article in line.path]
    else:
        first, last = np.flatnonzero(chosen)[[0, -1]]
        kept = [
            line
            for i, line in enumerate(lines)
            if (not region or region in line.path) and (first <= i <= last or line.linked * 2 < len(line.text))
        ]
    return "\n".join(line.text for line in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    A null or empty page, or one without visible text, yields an empty text. Rows
    are independent: repeated rows and nulls elsewhere pass through. An existing
    ``text`` column is replaced.
    """

    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn("text", text(F.coalesce("html", F.lit(""))))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
