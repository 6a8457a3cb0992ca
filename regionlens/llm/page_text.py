"""The main text of web pages, by text-to-tag ratios.

A page is read as a stream of events of the standard library's HTML parser.
Text gathers in lines, which block elements end, and every line counts the tags
that stood in it.  Lines of an article hold much text for few tags; menus and
footers are the other way round.  The ratios are smoothed with a Gaussian over
neighbouring lines, so that a short paragraph between long ones stays with them,
and lines above a threshold of the ratios' spread form the content.

The page's own structure sharpens the edges.  What it marks as something else
(navigation, headers, footers, sidebars, notices, adverts, forms, comments,
scripts, styles) never counts as content.  An article's own header does, and so
does a form around an article or around most of a page without one.  Where the
chosen lines lie in an article or main part, all such parts of the page are
content from their first lines to their last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas head title select textarea".split())
# Elements that may stand in a head; any other one ends it.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements that hold something other than the main text.
ASIDE = frozenset("nav header footer aside button dialog menu".split())
MAIN = frozenset(("article", "main"))
# Elements that begin and end a line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
# Classes, ids and roles that mark an element as something other than the main text: names
# made up of these words and neutral ones only.  "cookie-banner" and "comment-list" are such;
# "content-sidebar-wrap" and "comments-open" say something about an element that may hold the article.
ASIDE_WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav[a-z]*|newsletter|notice|"
    r"popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)")
NEUTRAL_WORD = r"(?:area|bar|block|box|container|form|item|items|links?|list|section|site|slot|thread|unit|user)"
ASIDE_NAME = re.compile(
    rf"(?<!\S)(?:{NEUTRAL_WORD}[_-]+)*{ASIDE_WORD}(?:[_-]+(?:{ASIDE_WORD}|{NEUTRAL_WORD}))*(?!\S)", re.I)
SPACE = re.compile(r"\s+")


class PageLines(HTMLParser):
    """Collects lines of text with the tags in them and where they stand."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, number of its main part and form, or 0
        self.text: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, int]] = []  # element, and what it adds: 1 hidden, 2 aside, 4 main, 8 form
        self.named: Counter = Counter()  # open elements by name
        self.hidden = self.aside = self.main = self.part = self.forms = self.form = 0
        self.forms_around_parts: set[int] = set()

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text and not self.aside:
            self.lines.append((text, self.tags, self.part if self.main else 0, self.form if self.forms else 0))
        self.tags = 0
        self.text.clear()

    def count(self, kind: int, by: int) -> None:
        self.hidden += by * (kind & 1)
        self.aside += by * (kind >> 1 & 1)
        self.main += by * (kind >> 2 & 1)
        self.forms += by * (kind >> 3 & 1)

    def leave(self, at: int) -> None:
        """Closes the open elements from the one at ``at``."""
        for name, kind in self.open[at:]:
            self.count(kind, -1)
            self.named[name] -= 1
        del self.open[at:]

    def end_head(self) -> None:
        """Ends an open head, whose end tag may be left out."""
        at = next((i for i, (name, _) in enumerate(self.open) if name == "head"), None)
        if at is not None:
            self.leave(at)
            self.end_line()

    def in_head(self) -> bool:
        """Whether a head is the innermost open element."""
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or tag not in HEAD and self.in_head():
            self.end_head()
        if tag in BLOCK:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in MAIN and not self.main:
            self.part += 1
            if self.forms:
                self.forms_around_parts.add(self.form)
        if tag == "form" and not self.forms:
            self.form += 1
        aside = tag in ASIDE and not (tag == "header" and self.main)
        kind = (tag in HIDDEN) + 2 * aside + 4 * (tag in MAIN) + 8 * (tag == "form")
        if not kind & 2 and tag not in MAIN and tag not in ("html", "body") and any(
                value and name in ("class", "id", "role") and ASIDE_NAME.search(value) for name, value in attrs):
            kind += 2
        if kind or self.open:
            self.open.append((tag, kind))
            self.named[tag] += 1
            self.count(kind, 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
            return
        if tag not in HEAD and self.in_head():
            self.end_head()
        if tag in BLOCK:
            self.end_line()
        self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        self.tags += 1
        if not self.named[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            name, kind = self.open[at]
            if name == tag:
                self.leave(at)
                break
            if kind and tag not in BLOCK:
                break  # an inline end tag doesn't close a region around it

    def handle_data(self, data: str) -> None:
        if self.in_head() and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.text.append(data)


    def text_lines(self) -> list[tuple[str, int, int]]:
        """Text, tags and main part of the lines that no mere form holds."""
        sizes = Counter()
        for text, _, _, form in self.lines:
            sizes[form] += len(text)
        most = None if self.part else next((form for form, n in sizes.items() if 2 * n > sizes.total()), None)
        return [(text, tags, part) for text, tags, part, form in self.lines
                if not form or form == most or form in self.forms_around_parts]


def content_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0, spread: float = 0.5) -> np.ndarray:
    """Which lines are content: their smoothed ratio of characters to tags lies
    above ``spread`` standard deviations of all ratios or above their mean.
    Lines that only their neighbours lift don't begin or end a run."""
    ratios = lengths / np.maximum(tags, 1)
    reach = int(np.ceil(2 * sigma))
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma**2))
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    smooth = np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weight
    limit = min(spread * ratios.std(), ratios.mean(), smooth.max())
    keep, full = smooth >= limit, ratios >= limit
    for order in (slice(None), slice(None, None, -1)):
        # Within its run, a line stays if a full one stands at or before it.
        run = np.cumsum(~keep[order])
        seen = np.zeros(run[-1] + 1, bool)
        for i, (own, is_full) in enumerate(zip(run, full[order])):
            seen[own] |= is_full
            keep[order][i] &= seen[own]
    return keep


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, one a line, with character
    references decoded and white space inside a block as one space.  Empty for
    a null or empty page and for one without text."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.text_lines()
    if not lines:
        return ""
    texts, tags, parts = zip(*lines)
    content = content_lines(np.array([len(t) for t in texts], float), np.array(tags, float))
    in_parts = any(keep and part for part, keep in zip(parts, content))
    return "\n".join(text for text, part, keep in zip(texts, parts, content) if (in_parts if part else keep))


def _extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the column ``text_col``, the main text of ``html_col``
    (replaced where it exists).  Every row comes back."""
    return pages.withColumn(text_col, F.pandas_udf(_extract, "string")(F.col(html_col)))
