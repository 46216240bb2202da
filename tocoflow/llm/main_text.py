"""Main text of web pages: parser events, text density per line, and clustering of dense regions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements whose text never belongs to the article. Forms are judged like page furniture: some wrap the whole page.
UNWANTED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select",
            "textarea", "iframe", "svg", "object", "menu", "dialog"}

#: Words in class, id or role that mark page furniture.
FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "sponsor", "promo", "promotion",
             "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead",
             "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "share", "sharing",
             "social", "related", "recommended", "widget", "search", "login", "complementary", "contentinfo", "alert"}

#: Words that mark what readers wrote.
COMMENTS = {"comment", "comments", "disqus", "respond", "reply", "replies"}

#: First and last words of names that tell what an element has or is set to, not what it is: has-sidebar, comments-open.
HAVING = {"has", "have", "no", "not", "with", "without", "is", "show", "hide"}
SETTING = {"open", "closed", "enabled", "disabled", "page", "layout", "template"}

#: Elements that keep text on the line it is on.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}

LANDMARKS = {"article", "main"}
#: Characters from which a line counts as running text when a wrapper is judged.
PROSE_CHARS = 80
SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


def name_words(attrs: list[tuple[str, str | None]]) -> list[list[str]]:
    """The words of every class, id and role name, without names that only tell a state."""
    names = [re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower())
             for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
    return [words for words in names if words and words[0] not in HAVING and (len(words) == 1 or words[-1] not in SETTING)]


@dataclass
class Line:
    """Text between two block boundaries, the tags in it, and where it is.

    ``landmark`` numbers the article or main element around it (0: none), ``marks``
    the elements around it that look like page furniture.
    """

    landmark: int
    marks: tuple[int, ...] = ()
    pieces: list[str] = field(default_factory=list)
    tags: int = 1

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class PageLines(HTMLParser):
    """Collects the lines of a page outside of page furniture, as the parser meets them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines = [Line(0)]
        self._open: list[tuple[str, bool, int, tuple[int, ...]]] = []
        self._landmarks = 0
        self._marks = 0

    def _state(self) -> tuple[bool, int, tuple[int, ...]]:
        return self._open[-1][1:] if self._open else (False, 0, ())

    def _break(self) -> None:
        _, landmark, marks = self._state()
        last = self.lines[-1]
        if last.pieces or (last.landmark, last.marks) != (landmark, marks):
            self.lines.append(Line(landmark, marks))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._open = []
        if tag not in INLINE:
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i][0] == "p" or self._open[i][0] == tag == "li":
                    del self._open[i:]
                    break
                if self._open[i][0] not in INLINE:
                    break
        hidden, landmark, marks = self._state()
        if tag not in VOID:
            names = [] if tag in ("html", "body") else name_words(attrs)
            # articles carry their topics as classes, so only the first word of a name tells that one is a comment
            by_readers = any(COMMENTS.intersection(words[:1] if tag in LANDMARKS else words) for words in names)
            furniture = tag == "form" or (tag not in LANDMARKS and any(FURNITURE.intersection(words) for words in names))
            hidden = hidden or tag in UNWANTED or (tag == "header" and not landmark) or by_readers \
                or (furniture and tag in INLINE) or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
            if furniture:
                self._marks += 1
                marks = (*marks, self._marks)
            if tag in LANDMARKS and not landmark:
                self._landmarks += 1
                landmark = self._landmarks
            self._open.append((tag, hidden, landmark, marks))
        if tag not in INLINE:
            self._break()
        self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.lines[-1].pieces.append(data)


def dense_lines(density: np.ndarray) -> np.ndarray:
    """Which lines belong to dense regions: smoothed densities split into two clusters by their means."""
    if len(density) < 2:
        return np.ones(len(density), bool)
    weights = np.convolve(np.ones(len(density)), SMOOTHING, "full")[2:-2]
    smooth = np.convolve(density, SMOOTHING, "full")[2:-2] / weights
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    # clusters of nearly equal density are one region
    return upper if high > 3 * low else np.ones(len(density), bool)


def misread_wrappers(lines: list[tuple[Line, str]]) -> set[int]:
    """Marks of the elements that look like page furniture but hold the page's main text.

    Where an article or main element has running text, only such text counts. The elements
    around most of it are wrappers if what lies outside of all marks is less than a quarter of that.
    """
    prose = [(line, len(text)) for line, text in lines if len(text) >= PROSE_CHARS]
    sizes: dict[tuple[int, ...], int] = {(): 0}
    for line, size in [p for p in prose if p[0].landmark] or prose:
        sizes[line.marks] = sizes.get(line.marks, 0) + size
    largest = max(sizes, key=sizes.get)
    return set(largest) if 4 * sizes[()] < sizes[largest] else set()


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; "" for a null or empty page.

    Lines are the text between block elements. Page furniture is left out as its
    tags name it: menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, comments. A name alone doesn't hide the main text: a wrapper or form
    around it counts as content. The rest is scored by characters per tag, and regions of
    dense lines are content. If most of it lies in an article or main element,
    that element's lines are the result, short ones included.
    """
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    found = [(line, text) for line in parser.lines if (text := line.text())]
    wrappers = misread_wrappers(found)
    lines = [(line.landmark, text, len(text) / line.tags) for line, text in found if wrappers.issuperset(line.marks)]
    if not lines:
        return ""
    chosen = dense_lines(np.array([density for _, _, density in lines]))
    sizes: dict[int, int] = {}
    for (landmark, text, _), dense in zip(lines, chosen):
        if dense:
            sizes[landmark] = sizes.get(landmark, 0) + len(text)
    if 2 * sizes.get(0, 0) < sum(sizes.values()):
        return " ".join(text for landmark, text, _ in lines if landmark and landmark in sizes)
    return " ".join(text for (_, text, _), dense in zip(lines, chosen) if dense)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
