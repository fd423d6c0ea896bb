"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Events from the standard library's HTML parser are accumulated into lines, one per block, without
building a DOM tree. Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and the
values are split into two clusters. Lines in the upper cluster are classified as content, along with
other lines in the same container, which recovers headings and short paragraphs.

Text in links and in elements marked as boilerplate counts as markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from fleetgauge.llm.documents import repartition_if_small
from fleetgauge.llm.tasks import Batches, split_batches_by_size, map_batches


def _parse_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their role in a page.
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_names(
    "script style title template noscript iframe object svg button select textarea"
)
_BOILERPLATE_TAGS = _parse_names("nav menu header footer aside dialog")
_ARTICLE_TAGS = _parse_names("article main")
_CONTAINER_TAGS = (
    _ARTICLE_TAGS
    | _BOILERPLATE_TAGS
    | _parse_names("html body div section center td form")
)
_BLOCK_TAGS = _CONTAINER_TAGS | _parse_names(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address details "
    "summary fieldset table caption tr th br hr"
)
_SIBLING_CLOSED_TAGS = _parse_names("li dt dd td th tr")

# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = _parse_names(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar complementary "
    "widget related share social cookie cookies consent notice alert popup modal newsletter "
    "subscribe comment comments reply replies"
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's contents, not its role.
_MODIFIER_WORDS = _parse_names("has with no without tag category")

# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_BATCH_BYTES = 4 << 20


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Apply `main_text` to each page's html and return page_id, url, text and n_chars.

    Null or empty html, or a page without content, produces an empty text. Long pages are not
    truncated. Rows are processed independently, so null and duplicate ids and urls pass through.
    Empty input produces an empty result, and other columns are ignored.
    """
    html_df = pages.select(*(col(name) for name in ("page_id", "url", "html")))
    schema = html_df.withColumnRenamed("html", "text").schema.toDDL()
    text_df = map_batches(
        repartition_if_small(html_df, "page_id"),
        partial(_extract_batches, sigma),
        schema,
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's content blocks, one per line, with entities decoded and whitespace collapsed.

    `sigma` is the standard deviation of the Gaussian smoothing kernel, in lines.
    """
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    lines = parser.lines
    ratios = np.array(
        [0.0 if line.is_furniture else line.prose / line.tags for line in lines]
    )
    if not ratios.any():
        return ""
    smoothed = _smooth(ratios, sigma)
    threshold = min(_cluster_threshold(smoothed), smoothed[ratios > 0].max())
    regions = {
        lines[i].element.region
        for i in np.flatnonzero((smoothed >= threshold) & (ratios > 0))
    }
    regions = {region for region in regions if region.tag in _ARTICLE_TAGS} or regions
    return "\n".join(line.text for line in lines if line.belongs_to(regions))


@dataclass(eq=False, slots=True)
class _Element:
    """An open HTML element and its inherited flags.

    `region` is the nearest enclosing article, or the nearest container if there is none.
    """

    tag: str
    is_unseen: bool = False
    is_furniture: bool = False
    is_link: bool = False
    is_heading: bool = False
    is_form: bool = False
    region: _Element | None = None


@dataclass(slots=True)
class _Line:
    text: str
    prose: int
    tags: int
    element: _Element

    @property
    def is_furniture(self) -> bool:
        return self.element.is_furniture or self.element.is_form

    def belongs_to(self, regions: set[_Element]) -> bool:
        is_link_list = not self.prose and not self.element.is_heading
        return (
            self.element.region in regions
            and not self.is_furniture
            and not is_link_list
        )


class _LineParser(HTMLParser):
    """Parse HTML into lines. Unclosed elements are closed with their enclosing element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = _Element("")
        root.region = root
        self.lines: list[_Line] = []
        self._open, self._open_counts = [root], Counter()
        self._parts = []
        self._prose = 0
        self._tags = 0
        self._holder = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close_up_to("p" if tag != "br" else None)
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close_up_to(tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        has_boilerplate_attr = any(_is_boilerplate_attribute(*attr) for attr in attrs)
        in_article = parent.region.tag == "article"
        if tag in ("html", "body", "main"):
            is_boilerplate = False
        elif tag == "header" and in_article:
            is_boilerplate = parent.is_furniture
        else:
            is_boilerplate = (
                parent.is_furniture or has_boilerplate_attr or tag in _BOILERPLATE_TAGS
            )
        element = _Element(
            tag,
            parent.is_unseen
            or tag in _IGNORED_TAGS
            or (has_boilerplate_attr and tag not in _BLOCK_TAGS),
            is_boilerplate,
            parent.is_link or (tag == "a" and any(name == "href" for name, _ in attrs)),
            parent.is_heading or tag in ("h1", "h2", "h3"),
            # Some site generators wrap the whole page, including the article, in one form.
            tag == "form" or (parent.is_form and tag not in _ARTICLE_TAGS),
            parent.region,
        )
        if tag in _ARTICLE_TAGS or (
            tag in _CONTAINER_TAGS and parent.region.tag not in _ARTICLE_TAGS
        ):
            element.region = element
        self._open.append(element)
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close_up_to(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unseen:
            return
        self._parts.append(data)
        if visible_text := data.strip():
            self._holder = self._holder or element
            self._prose += 0 if element.is_link else len(visible_text)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class fails on all but a few keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close_up_to(self, tag: str | None) -> None:
        open_count = self._open_counts[tag]
        while open_count and self._open_counts[tag] == open_count:
            self._open_counts[self._open.pop().tag] -= 1

    def _end_line(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.lines.append(
                _Line(text, self._prose, max(1, self._tags), self._holder)
            )
            self._prose, self._tags, self._holder = 0, 0, None
        self._parts = []


def _is_boilerplate_attribute(name: str, value: str | None) -> bool:
    if name in ("class", "id", "role"):
        return any(map(_is_boilerplate_name, (value or "").split()))
    if name == "style":
        return "display:none" in (value or "").replace(" ", "")
    return name == "hidden" or (name == "aria-hidden" and value == "true")


@lru_cache(maxsize=1 << 14)
def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    return bool(words & _BOILERPLATE_WORDS) and not words & _MODIFIER_WORDS


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def _cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) decision boundary with the lower centroid fixed at zero.

    Fixing the centroid prevents a page that is entirely content from being split in two.
    """
    threshold = 0.0
    while (boundary := values[values >= threshold].mean() / 2) > threshold:
        threshold = boundary
    return threshold


def _extract_batches(sigma: float, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, _BATCH_BYTES, "html"):
        texts = [main_text(html or "", sigma) for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )
