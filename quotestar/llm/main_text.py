"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element becomes a line. The text length
of each line is summed over a sliding window of lines: over an article these
sums surge, and where it ends they dive to nothing. The text between is kept.

Lines of page furniture (menus, footers, notices, adverts, forms, reader
comments) count as lines without text. They so separate the article from its
surroundings, and one inside the article is left out without ending it. On a
page with <article> or <main>, a line inside weighs enough for a surge of its
own and one outside weighs nothing; elsewhere linked text weighs nothing and
a main heading is enough for a surge.

A page is read once from start to end, so time grows with its length, however
broken its markup is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotestar.llm.texts import map_texts

WINDOW = 3
# Characters in a window from which on text surges; the usual value for line-block distributions.
SURGE = 86

TAG_START = re.compile(r"<(?:(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)|[!?/])")
# What ends a tag, or a quoted value in which a ">" does not end it.
TAG_STOP = re.compile(r">|=\s*+([\"'])")
# Elements whose content is no text of the page.
UNREAD = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
    for name in "script style template noscript textarea title iframe svg".split()
}
# Those in which markup means nothing, so that one without an end reaches to the end of the page.
RAW = frozenset("script style textarea title iframe".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold text, or whose start and end tags mean nothing here.
NEVER_OPEN = frozenset("area base col embed hr input link meta param source track option html body".split())
# Elements whose end tag may be left out, with those that they end when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("nav header footer aside form menu dialog button select".split())
# Words that name page furniture in a class, id or role.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice popup promo "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
# Words beside them that say where or in what it stands; any other word gives the name another meaning.
PLACE_WORDS = frozenset(
    "area articles bar block bottom box buttons consent container content form global icons inner left links list main "
    "outer page panel posts primary right secondary section signup site slot stories thread top unit widget wrap wrapper".split()
)
NAMES = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.IGNORECASE)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture, by its tag or by the whole of a name given to it."""
    words = FURNITURE_WORDS
    if in_article:  # the header of an article holds its title
        words = words - {"header"}
        if name == "header":
            return False
    if name in FURNITURE:
        return True
    for given in NAMES.findall(attributes) if "=" in attributes else ():
        for label in "".join(given).lower().split():
            parts = {part.rstrip("0123456789") for part in re.split("[-_]+", label)} - {""}
            if parts & words and parts <= words | PLACE_WORDS:
                return True
    return False


def _pieces(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """The text before each tag, with the tag's name, whether it closes, and its attributes.

    Comments and unread elements are left out. As in browsers, a tag, comment or
    script that never ends takes the rest of the page.
    """
    at, end = 0, len(page)
    quotes_hold = True
    without_end: set[str] = set()
    start = 0
    while found := TAG_START.search(page, start):
        yield page[at : found.start()], "", False, ""
        name = (found["name"] or "").lower()
        if not name:
            comment = page.startswith("<!--", found.start())
            stop = page.find("-->" if comment else ">", found.start() + 2 if comment else found.end())
            at = start = end if stop < 0 else stop + (3 if comment else 1)
            continue
        stop = _tag_end(page, found.end()) if quotes_hold else -1
        if stop < 0:  # a quoted value without an end: from here on, the next ">" ends a tag
            quotes_hold = False
            stop = page.find(">", found.end())
        if stop < 0:
            return
        at = start = stop + 1
        if name not in UNREAD:
            yield "", name, bool(found["close"]), page[found.end() : stop]
        elif not found["close"] and name not in without_end:
            closing = UNREAD[name].search(page, at)
            if closing:
                at = start = closing.start()
            elif name in RAW:
                return
            else:
                without_end.add(name)
    yield page[at:], "", False, ""


def _tag_end(page: str, at: int) -> int:
    """Where the ">" of a tag is whose name ends at `at`, or -1."""
    while stop := TAG_STOP.search(page, at):
        if not stop[1]:
            return stop.start()
        at = page.find(stop[1], stop.end()) + 1
        if not at:
            return -1
    return -1


class _Lines:
    """The lines of one page that hold text: the text, how much of it is linked, and where it stands."""

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.linked: list[int] = []
        self.heading: list[bool] = []
        self.article: list[bool] = []
        self.furniture: list[bool] = []
        self._in_article = self._in_furniture = 0
        self._parts: list[str] = []
        self._linked = 0
        self._link: int | None = None  # how many elements were open where the current link began
        self._open: list[tuple[str, bool, bool]] = []
        self._names: Counter[str] = Counter()
        for text, name, closes, attributes in _pieces(page):
            if text:
                self._parts.append(text)
                self._linked += len(text) * (self._link is not None)
            elif name == "a":
                self._link = None if closes or "href" not in attributes.lower() else len(self._open)
            elif name == "br":
                self._parts.append(" ")
            elif name and name not in INLINE:
                self._end_line()
                if closes:
                    self._leave(name)
                elif name not in NEVER_OPEN:
                    self._enter(name, attributes)
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        if text:
            self.texts.append(text)
            self.linked.append(self._linked)
            self.heading.append(self._names["h1"] > 0)
            self.article.append(self._in_article > 0)
            self.furniture.append(self._in_furniture > 0)
        self._parts, self._linked = [], 0

    def _enter(self, name: str, attributes: str) -> None:
        if self._open and self._open[-1][0] == "p":
            self._close_last()
        while self._open and self._open[-1][0] in ENDS.get(name, ()):
            self._close_last()
        article = name in ARTICLE
        furniture = not article and _is_furniture(name, attributes, self._in_article > 0)
        self._open.append((name, article, furniture))
        self._names[name] += 1
        self._in_article += article
        self._in_furniture += furniture

    def _close_last(self) -> str:
        name, article, furniture = self._open.pop()
        self._names[name] -= 1
        self._in_article -= article
        self._in_furniture -= furniture
        return name

    def _leave(self, name: str) -> None:
        if self._names[name]:
            while self._close_last() != name:
                pass
            if self._link is not None and len(self._open) < self._link:
                self._link = None  # a link without an end tag ends with the element around it

    def weights(self, surge: int) -> np.ndarray:
        """How much each line counts, and for nothing if it is not part of the page's content."""
        lengths = np.array([len(text) for text in self.texts], np.int64)
        if any(self.article):
            weights = np.where(self.article, np.maximum(lengths, surge), 0)
        else:
            weights = np.where(self.heading, np.maximum(lengths, surge), np.maximum(lengths - self.linked, 0))
        return np.where(self.furniture, 0, weights)


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The text of the article on `page`, its blocks joined by an empty line.

    Stretches of text too short for a surge are kept between two that surge. If
    none does, the one with most text is taken.
    """
    lines = _Lines(page or "")
    if not lines.texts:
        return ""
    marked = any(lines.article)
    weights = lines.weights(surge)
    sums = np.convolve(weights, np.ones(window, np.int64))  # sums[i] is over the lines up to i
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]]))).reshape(-1, 2)
    least = min(surge, max(sums.max(), 1))
    surges = [i for i, (rise, dive) in enumerate(edges) if sums[rise:dive].max() >= least]
    kept: list[str] = []
    for rise, dive in edges[surges[0] : surges[-1] + 1] if surges else ():
        # A line counts in `window` sums, so the last line with text lies that much before the dive.
        for i in range(rise, dive - window + 1):
            if not lines.furniture[i] and (lines.article[i] or not marked):
                kept.append(lines.texts[i])
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Return the columns in `keep`, text and n_chars (its code points) for every page.

    A null or empty page, and one without an article, gives an empty text.
    Rows are independent of each other: nulls and repeated values in other
    columns are returned as they are.
    """

    def extract(found: list[str | None]) -> list[pa.Array]:
        texts = [main_text(page) for page in found]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return map_texts(pages, html_col, "text string, n_chars long", extract, keep)
