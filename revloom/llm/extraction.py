"""Extract the main text of web pages based on line-level text density.

Markup is stripped so that each text block becomes a line and each layout tag inserts blank
lines. Summing line lengths over a sliding window gives a density curve that rises sharply where
the article begins and drops to zero where it ends. The text between those points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from revloom.llm.batches import annotate_texts
from revloom.operators.skew import repartition_if_small

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# HTML elements grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = set(
    "article aside body center div footer form header main nav section table".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p "
    "pre summary td th tr ul".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_][\w-]+|[a-z]+")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")

_BLANKS_PER_LAYOUT_TAG = 2
_WEIGHT_OUTSIDE_ARTICLE = 0.1


class Line(NamedTuple):
    """A block's text, its effective length for scoring, and whether it is inside an ``article``."""

    text: str = ""
    length: int = 0
    in_article: bool = False


class _Element(NamedTuple):
    name: str = ""
    attributes: str = ""
    furniture: bool = False
    in_link: bool = False
    in_article: bool = False


def _is_boilerplate(name: str, attributes: str, parent: _Element) -> bool:
    if name in ("html", "body", "main"):
        return False
    if parent.furniture or name in _BOILERPLATE_TAGS:
        return True
    words = {name}
    if attributes:
        lowered = attributes.lower()
        if (
            _DISPLAY_NONE_PATTERN.search(lowered)
            or "hidden" in _QUOTED_VALUE_PATTERN.sub("", lowered).split()
        ):
            return True
        words.update(
            _ATTRIBUTE_WORD_PATTERN.findall(
                " ".join(_CLASS_ID_ROLE_PATTERN.findall(lowered))
            )
        )
    return bool(words & _BOILERPLATE_KEYWORDS) or (
        "header" in words and not parent.in_article
    )


class _LineBuilder:
    """Builds lines from a page's tags and text in order. Tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._depths: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._last_box: _Element | None = None

    def text(self, raw: str) -> None:
        if raw and not self._open[-1].furniture:
            decoded = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._texts.append(decoded)
            self._linked += len(decoded) + 1 if self._open[-1].in_link else 0

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end("p")
            self.end_line()
        if name in _SIBLING_CLOSED_TAGS and self._open[-1].name == name:
            self.end(name)
        if name in _VOID_TAGS or (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            return
        parent = self._open[-1]
        in_article = parent.in_article or name == "article"
        in_link = (parent.in_link or name == "a") and not in_article
        is_boilerplate = _is_boilerplate(name, attributes, parent)
        element = _Element(name, attributes, is_boilerplate, in_link, in_article)
        if attributes and element == self._last_box:
            # Treat adjacent containers with identical attributes as paragraphs of the same text.
            del self.lines[-_BLANKS_PER_LAYOUT_TAG:]
            self._last_box = None
        elif self._leave_gap(element):
            self._last_box = None
        self._open.append(element)
        self._depths[name] += 1

    def end(self, name: str) -> None:
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_line()
            element = self._open.pop()
            self._depths[element.name] -= 1
            if self._leave_gap(element):
                self._last_box = element

    def end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            length = max(len(text) - self._linked, 0)
            self.lines.append(Line(text, length, self._open[-1].in_article))
            self._last_box = None
        self._texts, self._linked = [], 0

    def _leave_gap(self, element: _Element) -> bool:
        needs_gap = element.name in _LAYOUT_TAGS and not (
            element.furniture or self._open[-1].in_article
        )
        if needs_gap:
            self.lines += [Line()] * _BLANKS_PER_LAYOUT_TAG
        return needs_gap


def strip_markup(html: str) -> list[Line]:
    """Return the lines of a page with tags, scripts and boilerplate elements removed."""
    builder, position = _LineBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.text(html[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            builder.end(markup["name"].lower())
        elif markup["name"]:
            builder.start(markup["name"].lower(), markup["attributes"].strip())
    builder.text(html[position:])
    builder.end_line()
    return builder.lines


def find_text_spans(
    lengths: Sequence[float], window: int, surge: float, share: float
) -> list[range]:
    """Return the line ranges with high text density.

    Density is the rolling sum over ``window`` lines. A span is a run of nonzero density that
    reaches the ``surge`` threshold, or the page's peak if that is lower. Spans with less than
    ``share`` of the longest span's text are dropped.
    """
    window_ends = range(1, len(lengths) + window)
    densities = [sum(lengths[max(end - window, 0) : end]) for end in window_ends]
    surge = min(surge, max(densities, default=0))
    spans = []
    start = 0
    for has_text, run in groupby(densities, bool):
        run_densities = list(run)
        if has_text and max(run_densities) >= surge:
            spans.append(
                (
                    sum(run_densities),
                    range(start, start + len(run_densities) - window + 1),
                )
            )
        start += len(run_densities)
    max_score = max((score for score, _ in spans), default=0)
    return [span for score, span in spans if score >= share * max_score]


def extract_page_text(
    html: str, window: int = 3, surge: float = 100, share: float = 0.25
) -> str:
    """Extract a page's main text. If it has an ``article``, lines outside it are weighted 0.1."""
    lines = strip_markup(html)
    outside_weight = (
        _WEIGHT_OUTSIDE_ARTICLE if any(line.in_article for line in lines) else 1
    )
    lengths = [
        line.length * (1 if line.in_article else outside_weight) for line in lines
    ]
    spans = find_text_spans(lengths, window, surge, share)
    return " ".join(
        lines[index].text for span in spans for index in span if lengths[index]
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 100, share: float = 0.25
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of ``html``; see :func:`find_text_spans`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in page order. Null, empty or boilerplate-only pages yield an empty string. There is no limit
    on page length or nesting depth, truncated pages are parsed up to the cutoff, and spans of equal
    length are all kept. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input yields empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [
                extract_page_text(html, window, surge, share)
                for html in html_batch.to_pylist()
            ]
        ]

    projected = repartition_if_small(pages.select("page_id", "url", "html"), "page_id")
    return annotate_texts(
        projected, ["page_id", "url"], "html", extract_batch, "text string"
    )
