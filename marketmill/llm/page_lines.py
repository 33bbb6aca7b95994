"""Parse possibly malformed HTML into lines of text and their enclosing block elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

FEED_CHARS = 1 << 16

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that start a new line.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead
    tr ul""".split()
)
# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML elements whose content is not readable page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the page's lines from `start` (inclusive) to `stop` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Block | None" = field(repr=False)
    start: int
    stop: int = 0

    @property
    def classes(self) -> str:
        return self.attributes.get("class") or ""


@dataclass(slots=True)
class Line:
    """Text between two block boundaries. `own_chars` counts the characters outside links.

    `tags` counts the elements opened since the previous line, and `inline_tags` those within this line.
    """

    text: str
    own_chars: int
    tags: int
    inline_tags: int
    block: Block

    @property
    def ratio(self) -> float:
        """Text-to-tag ratio, excluding link text."""
        return self.own_chars / max(self.tags, 1)


def read_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return the visible lines and all blocks in document order. The first block is the document root."""
    reader = _LineReader()
    html = OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    for start in range(0, len(html), FEED_CHARS):
        reader.feed(html[start : start + FEED_CHARS])
    reader.close()
    return reader.lines, reader.blocks


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._block = Block("", {}, None, 0)
        self.lines: list[Line] = []
        self.blocks = [self._block]
        self._open_blocks: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._inline_tags = 0
        self._in_link = False
        self._skipped_tag = ""
        self._open_in_skipped: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_tag:
            self._open_in_skipped[tag] += 1
            return
        attributes = dict(attrs)
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_line()
        elif tag in BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in SKIPPED_TAGS or is_hidden(attributes):
            self._skipped_tag, self._open_in_skipped = tag, Counter([tag])
        else:
            self._in_link |= tag == "a" and "href" in attributes
            self._inline_tags += 1
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_tag and self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped_tag]:
                self._skipped_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open_blocks[tag]:
            while self._close_block() != tag:
                pass
            self._in_link, self._skipped_tag = False, ""

    def handle_data(self, data: str) -> None:
        if not self._skipped_tag:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard library parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._block:
            self._close_block()

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_line()
        while self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_block()
        self._block = Block(tag, attributes, self._block, len(self.lines))
        self.blocks.append(self._block)
        self._open_blocks[tag] += 1

    def _close_block(self) -> str:
        self._end_line()
        closed, self._block = self._block, self._block.parent
        closed.stop = len(self.lines)
        self._open_blocks[closed.tag] -= 1
        return closed.tag

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            non_link_chars = max(len(text) - self._link_chars, 0)
            self.lines.append(
                Line(text, non_link_chars, self._tags, self._inline_tags, self._block)
            )
            self._tags = 0
        self._pieces, self._link_chars, self._inline_tags = [], 0, 0


def is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        attributes.get("style") and HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
