"""Main content extraction from web pages based on the text-to-tag ratio.

Articles have a high text-to-tag ratio; menus, teasers and comment threads have a low one. Per-line ratios are
smoothed with a Gaussian kernel so that short lines score like their neighbours, and two-means clustering of the
smoothed ratios gives a per-page threshold. The dense lines locate the content region, which is expanded to
their enclosing element so that an article's short first and last lines are included.
"""

import re
from collections import Counter
from collections.abc import Callable
from itertools import accumulate, pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketmill.llm.batches import vectorised_udf
from marketmill.llm.frames import pack_columns, text_of, unpack_columns
from marketmill.llm.page_lines import HEADINGS, Block, Line, is_hidden, read_lines

SMOOTHING_LINES = 1.0
KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)

# A line is boilerplate if its non-link text ratio or its characters per inline tag fall below these thresholds.
MIN_NON_LINK_RATIO = 0.4
BYLINE_CHARS_PER_TAG = 25
# A container is prose if it has more than this many prose lines per run of boilerplate lines.
PROSE_LINES_PER_BREAK = 3
# Maximum distance, in lines, from a headline to the text below it.
MAX_HEADLINE_DISTANCE = 3
# A line of this length gets half weight in its container's score, which down-weights slogans and labels.
SHORT_LINE_CHARS = 80
# Score multiplier applied once per article signal: a nearby headline, or explicit article markup.
ARTICLE_BONUS = 8

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright discussion foot footer header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe topbar widget""".split()
)
# Tags that structure running text rather than act as containers for it.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
TABLE_TAGS = frozenset("table tbody tfoot thead tr".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace `text` with the main content extracted from the full `html`. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines in document order. Null or empty pages, and pages without an article, give an empty string.
    Truncated or badly nested markup is tolerated. Ties between regions go to the first. No rows are dropped.
    """
    extract_udf = vectorised_udf(
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()), "string"
    )
    return unpack_columns(
        pack_columns(pages, text=extract_udf(text_of("html"))), "text"
    )


def main_text(html: str) -> str:
    page = _Page(html)
    ratios = np.array([line.ratio for line in page.lines])
    ratios[[line.block in page.frame for line in page.lines]] = 0
    if not ratios.any():
        return ""
    smoothed = smooth(np.log1p(ratios))
    is_dense = (ratios > 0) & (
        smoothed >= min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    )
    return "\n".join(
        line.text
        for line in page.content_around(
            [page.lines[i] for i in np.flatnonzero(is_dense)]
        )
    )


def smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = len(KERNEL) // 2
    return np.convolve(values, KERNEL / KERNEL.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the boundary between two clusters. One centroid is fixed at 0, so a text-only page is all content."""
    descending = np.sort(values)[::-1]
    means = np.cumsum(descending) / np.arange(1, len(values) + 1)
    return means[np.argmax(means * np.cumsum(descending))] / 2


class _Page:
    """A parsed page: its lines, boilerplate blocks (`frame`), and each block's article and container (`_box`).

    A container is the nearest multi-line element that is not itself running text such as a list.
    """

    def __init__(self, html: str):
        self.lines, self._blocks = read_lines(html)
        self._chars_before = [0, *accumulate(line.own_chars for line in self.lines)]
        self._holds_landmark = {
            block for block in self._blocks if block.tag in ("h1", "main")
        }
        for block in reversed(self._blocks):
            if block in self._holds_landmark:
                self._holds_landmark.add(block.parent)
        self.frame: set[Block] = set()
        self._article: dict[Block | None, Block | None] = {None: None}
        self._box: dict[Block, Block] = {}
        for block in self._blocks:
            self._article[block] = (
                block if _declares_article(block) else self._article[block.parent]
            )
            self._box[block] = (
                self._box[block.parent]
                if block.parent and _is_running_text(block)
                else block
            )
            if block.parent in self.frame or self._declares_frame(block):
                self.frame.add(block)
        boilerplate_mask = [
            line.block not in self.frame and _is_boilerplate_line(line)
            for line in self.lines
        ]
        self._prose_before = [
            0,
            *accumulate(not is_boilerplate for is_boilerplate in boilerplate_mask),
        ]
        self._breaks_before = [
            0,
            *accumulate(
                curr > prev for prev, curr in pairwise([False, *boilerplate_mask])
            ),
        ]

    def content_around(self, dense_lines: list[Line]) -> list[Line]:
        """Return the headline and body lines around the container with the highest dense-text score."""
        blocks = [line.block for line in self.lines]
        headline_indices = [
            i
            for i, block in enumerate(blocks)
            if block.tag == "h1" and block not in self.frame
        ]
        near_headline = {
            self._box[block]
            for i in headline_indices
            for block in blocks[i : i + MAX_HEADLINE_DISTANCE]
        }
        scores: Counter[Block] = Counter()
        for line in dense_lines:
            scores[self._box[line.block]] += line.own_chars**2 / (
                line.own_chars + SHORT_LINE_CHARS
            )
        main_container = max(
            scores,
            key=lambda container: scores[container]
            * ARTICLE_BONUS
            ** (bool(self._article[container]) + (container in near_headline)),
        )
        region = self._region(main_container, scores)
        is_content = _build_content_filter(
            [line for line in dense_lines if self._box[line.block] is main_container]
        )
        indices = [
            i
            for i, line in enumerate(self.lines)
            if line.block in region and is_content(line)
        ]
        if indices and not set(indices) & set(headline_indices):
            indices[:0] = [
                i
                for i in headline_indices
                if 0 < indices[0] - i <= MAX_HEADLINE_DISTANCE
            ][-1:]
        return [self.lines[i] for i in indices]

    def _region(self, main_container: Block, scores: Counter[Block]) -> set[Block]:
        """Expand the main container to its article, or else its sibling sections, skipping non-prose containers."""
        article = self._article[main_container]
        ancestor_path = [main_container]
        while article and ancestor_path[-1] is not article:
            ancestor_path.append(ancestor_path[-1].parent)
        region = set(ancestor_path)
        for block in self._blocks:
            is_candidate = (
                block.parent in region
                or not article
                and _is_continuation(block, main_container, scores)
            )
            if (
                is_candidate
                and block not in self.frame
                and self._article[block] is article
            ):
                if self._box[block] is not block or self._is_prose(block):
                    region.add(block)
        return region

    def _is_prose(self, container: Block) -> bool:
        """Return whether a container is prose. Comment threads and teasers have a byline or link every few lines."""
        breaks = (
            self._breaks_before[container.stop] - self._breaks_before[container.start]
        )
        return (
            self._prose_before[container.stop] - self._prose_before[container.start]
            > PROSE_LINES_PER_BREAK * breaks
        )

    def _declares_frame(self, block: Block) -> bool:
        """Return whether a block is hidden or marked as boilerplate. Markers on article wrappers are ignored."""
        attributes = block.attributes
        if (
            not attributes
            and block.tag not in BOILERPLATE_TAGS
            or block.tag in ("body", "main")
        ):
            return False
        name_parts = NAME_PART.findall(f"{block.classes} {attributes.get('id') or ''}")
        markers = {block.tag} & BOILERPLATE_TAGS | {
            attributes.get("role")
        } & BOILERPLATE_ROLES
        markers |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, name_parts))
        text_fraction = (
            self._chars_before[block.stop] - self._chars_before[block.start]
        ) / max(self._chars_before[-1], 1)
        is_article_header = markers == {"header"} and (
            self._article[block.parent] or block.parent.tag == "main"
        )
        is_exempt = block in self._holds_landmark and (
            text_fraction > 0.5 or is_article_header
        )
        return is_hidden(attributes) or bool(markers) and not is_exempt


def _declares_article(block: Block) -> bool:
    return block.tag == "article" or block.attributes.get("role") == "article"


def _is_running_text(block: Block) -> bool:
    is_one_line = block.stop - block.start == 1 and not _declares_article(block)
    return is_one_line or block.tag in TEXT_TAGS or block.tag in TABLE_TAGS


def _is_outside_text_element(line: Line) -> bool:
    """Return whether a line belongs to an element that is not intended for text."""
    return line.block.tag not in TEXT_TAGS and line.block.tag not in (
        "article",
        "caption",
        "td",
        "th",
    )


def _is_boilerplate_line(line: Line) -> bool:
    """Return whether a line is mostly link text or markup, such as a menu entry or byline."""
    if line.block.tag == "p" or line.block.tag in HEADINGS:
        return False
    is_markup_heavy = (
        line.inline_tags > 0
        and line.own_chars < BYLINE_CHARS_PER_TAG * line.inline_tags
    )
    return (
        line.own_chars < MIN_NON_LINK_RATIO * len(line.text)
        or _is_outside_text_element(line)
        and is_markup_heavy
    )


def _build_content_filter(dense_lines: list[Line]) -> Callable[[Line], bool]:
    """Build a predicate that selects the content lines of a region.

    A line outside a text element must match the body text's markup or reach its mean text-to-tag ratio.
    """
    reference_block = max(dense_lines, key=lambda line: line.own_chars).block
    compare_classes = (
        sum(line.block.classes == reference_block.classes for line in dense_lines)
        > len(dense_lines) / 2 + 1
    )
    mean_ratio = fmean(line.ratio for line in dense_lines)

    def is_content(line: Line) -> bool:
        same_markup = line.block.tag == reference_block.tag and (
            line.block.classes == reference_block.classes or not compare_classes
        )
        return not _is_boilerplate_line(line) and (
            not _is_outside_text_element(line)
            or same_markup
            or line.ratio >= mean_ratio
        )

    return is_content


def _is_continuation(
    container: Block, main_container: Block, scores: Counter[Block]
) -> bool:
    """Return whether a container continues the main container's text.

    It must be a sibling with the same markup that has a class, is a `section`, or scores at least half as much.
    """
    is_matching_sibling = (container.parent, container.tag, container.classes) == (
        main_container.parent,
        main_container.tag,
        main_container.classes,
    )
    return is_matching_sibling and (
        bool(container.classes)
        or container.tag == "section"
        or 2 * scores[container] >= scores[main_container]
    )
