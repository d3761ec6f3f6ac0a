"""Main text of web pages: parser events cut a page into lines, and smoothed text-to-tag
ratios tell the region of the article from what surrounds it."""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that start and end a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text, whatever their ratio.
UNREAD = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
# Names in class, id or role that mark furniture of a page, alone or joined with each other and with words for a place or kind.
FURNITURE = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion recommended related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
PLACES = frozenset(
    "area articles bar block bottom box button buttons container count global group icons item items left links list main module panel posts primary right "
    "secondary section site slot stories tools top unit wrapper".split()
)
# Of these, the names that mark furniture whatever else a name says, as reader-comments does.
ALWAYS = frozenset("ad ads advert advertisement comment comments cookie cookies disqus footer newsletter promo sidebar sponsor sponsored".split())
ARTICLE = frozenset(("html", "body", "article", "main"))
WHOLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that can hold a whole article.
REGIONS = frozenset(("article", "body", "div", "main", "section", "td"))
# Width of the smoothing over lines, and the share of the ratios' mean above which a line counts as content.
SMOOTHING, THRESHOLD = 1.0, 0.5

_BLANKS = re.compile(r"\s+")
_WORDS = re.compile(r"[a-z]+")
# An open p, li or the like ends where the next one begins.
_CLOSED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def _is_furniture(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether a name says so, and whether it may as well describe a page around an article, as has-sidebar does."""
    names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
    found = [words for words in (set(_WORDS.findall(name)) for name in names) if words & ALWAYS or (words & FURNITURE and words <= FURNITURE | PLACES)]
    return bool(found), all(words & ALWAYS == {"sidebar"} and not words <= FURNITURE | PLACES for words in found)


@dataclass(slots=True)
class _Element:
    """An element with its place: the lines from `start` up to `end` lie in it, and the elements numbered up to `last`."""

    number: int
    article: bool
    region: bool  # whether it can hold a whole article
    parent: int | None  # the next region around it
    start: int
    end: int = 0
    last: int = 0


class _Lines(HTMLParser):
    """Collects lines with their text and number of tags, and the elements that may hold the article or furniture.

    Elements nest, so the lines within one follow each other: an element keeps their range, and no
    step goes through all open elements.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number of the element, whether it is left out
        self.places: dict[str, list[int]] = {}  # per tag, where its elements stand in `open`
        self.blocks: list[int] = []
        self.around: list[int] = []  # open regions
        self.elements: dict[int, _Element] = {}
        # Elements that look like furniture, and whether they wrap the article if they hold most of the text.
        self.marked: dict[int, bool] = {}
        self.mains: list[int] = []
        # The marked elements around the first article and the first h1.
        self.article_marks: set[int] | None = None
        self.title_marks: set[int] | None = None
        self.lines: list[tuple[str, int, bool]] = []  # text, tags, whether it is left out
        self.articles: set[int] = set()
        self.headings: set[int] = set()  # lines within h1 to h6
        self.text: list[str] = []
        self.tags = self.count = 0

    def marks(self) -> set[int]:
        return {n for _, n, _ in self.open if n in self.marked}

    def within(self, tags: frozenset[str]) -> bool:
        return any(self.places.get(tag) for tag in tags)

    def end_line(self) -> None:
        text = _BLANKS.sub(" ", "".join(self.text)).strip()
        if text:
            if self.within(HEADINGS):
                self.headings.add(len(self.lines))
            self.lines.append((text, self.tags, bool(self.open) and self.open[-1][2]))
            self.tags = 0
        self.text = []

    def end_elements(self, place: int) -> None:
        """Close the open elements from a place on."""
        while len(self.open) > place:
            tag, number, _ = self.open.pop()
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()
            if tag in REGIONS:
                self.around.pop()
            if number in self.elements:
                self.elements[number].end, self.elements[number].last = len(self.lines), self.count

    def close(self) -> None:
        super().close()
        self.end_line()
        self.end_elements(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.blocks and tag in _CLOSED_BY.get(self.open[self.blocks[-1]][0], ()):
                self.end_elements(self.blocks[-1])
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        self.count += 1
        out = bool(self.open) and self.open[-1][2]
        if not out:
            out = tag in UNREAD or (tag == "header" and not self.within(WHOLE))
        if not out:
            furniture, wraps = (True, True) if tag == "form" else _is_furniture(attrs)
            if tag == "main":
                self.mains.append(self.count)
            elif tag == "article" and not furniture and self.article_marks is None:
                self.article_marks = self.marks()
            elif tag == "h1" and self.title_marks is None:
                self.title_marks = self.marks()
            if furniture and tag not in ARTICLE:
                self.marked[self.count] = wraps
        if tag in WHOLE:
            self.articles.add(self.count)
        if tag in REGIONS or self.count in self.marked:
            self.elements[self.count] = _Element(self.count, tag in ARTICLE, tag in REGIONS, self.around[-1] if self.around else None, len(self.lines))
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        if tag in REGIONS:
            self.around.append(self.count)
        self.open.append((tag, self.count, out))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        place = self.places.get(tag)
        # An inline element doesn't end across the borders of a block.
        if place and (tag in BLOCKS or not self.blocks or place[-1] > self.blocks[-1]):
            self.end_elements(place[-1])

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][0] not in ("script", "style"):
            self.text.append(data)

    def read_lines(self) -> np.ndarray:
        """Which lines lie outside furniture.

        What looks like furniture is the wrapper of the article if it holds a main element, or
        most of the text and the first article (without any, the first h1). A form with most of
        the text is one too. A page of nothing but furniture has no lines.
        """
        read = np.array([not out for _, _, out in self.lines], dtype=bool)
        before = _sums(np.array([len(text) for text, _, _ in self.lines]) * read)
        first = self.article_marks if self.article_marks is not None else self.title_marks or set()
        left_out = np.zeros(len(self.lines) + 1, dtype=np.int64)
        for n, wraps in self.marked.items():
            element = self.elements[n]
            holds_main = bisect_right(self.mains, element.last) > bisect_right(self.mains, n)
            holds_most = before[element.end] - before[element.start] > before[-1] / 2
            if not (holds_main or (holds_most and (n in first or wraps))):
                left_out[element.start] += 1
                left_out[element.end] -= 1
        return read & (np.cumsum(left_out)[:-1] == 0)


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate([[0], np.cumsum(values)])


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the content cluster, by their smoothed ratios."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(ratios, kernel, "same") if len(ratios) >= len(kernel) else np.convolve(ratios, kernel)[3:-3]
    smooth /= np.convolve(np.ones(len(ratios)), kernel)[3:-3]
    return smooth >= THRESHOLD * smooth.mean()


def _widened(region: _Element, page: _Lines, sizes: np.ndarray, fitting: np.ndarray) -> _Element:
    """The article or main element around a region, or else the largest element that adds mostly fitting lines.

    Titles and leads often stand beside the element with the body of an article. Both sums are
    those of the first 0, 1, 2, ... lines.
    """
    around = [region]
    while around[-1].parent is not None:
        around.append(page.elements[around[-1].parent])
    for element in around:
        if element.number in page.articles:
            return element
    for element in around[1:]:
        all_added, fitting_added = (s[element.end] - s[element.start] - s[region.end] + s[region.start] for s in (sizes, fitting))
        if fitting_added < 0.5 * all_added:
            break
        region = element
    return region


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by empty lines.

    White space within a block becomes one blank and character references are decoded. A
    null page, and one without text, gives an empty text.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    read = page.read_lines() if page.lines else np.zeros(0, dtype=bool)
    if not read.any():
        return ""
    sizes = np.array([len(text) for text, _, _ in page.lines], dtype=np.float64)
    content = np.zeros(len(read), dtype=bool)
    content[read] = content_lines((sizes / np.maximum([tags for _, tags, _ in page.lines], 1))[read])
    held, count = _sums(sizes * content), _sums(read)
    # The region is the innermost element around nearly all content; short lines inside belong to it.
    # An element of one line is a paragraph, unless it is marked as an article.
    most = 0.9 * held[-1]
    regions = [e for e in page.elements.values() if e.region and held[e.end] - held[e.start] >= most]
    region = max((e for e in regions if count[e.end] - count[e.start] > (0 if e.article else 1)), key=lambda e: e.number, default=None)
    start, end = 0, len(read)
    if region is not None:
        heading = np.zeros(len(read), dtype=bool)
        heading[list(page.headings)] = True
        region = _widened(region, page, _sums(sizes * read), _sums(sizes * (read & (content | heading))))
        start, end = region.start, region.end
    return "\n\n".join(page.lines[k][0] for k in range(start, end) if read[k])


def extract_text(html: Column) -> Column:
    """A column with the main text of each page's html."""

    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)

    return F.pandas_udf(extract, "string")(html)
