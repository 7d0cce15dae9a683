"""Parse an HTML page into a flat list of text blocks with shallow text features.

No DOM tree is built. A single pass over the tags keeps a stack of the open elements' flags, and
ends a block at every non-inline tag (Kohlschütter, Fankhauser and Nejdl, 2010).
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "run_share",
    "is_heading",
    "is_furniture",
    "is_content",
    "is_outside_content",
)

# HTML tag categories.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords that identify page sections in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr legal login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

# Bit flags inherited from open elements. _FRAME is boilerplate unless it encloses the main content.
_LINK, _HEADING, _HIDDEN, _FRAME, _FURNITURE, _NAMED, _ARTICLE = (
    1 << bit for bit in range(7)
)
_CONTENT_FLAGS = _NAMED | _ARTICLE

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
          |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    is_heading: bool
    is_furniture: bool
    content_marks: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    blocks = []
    for runs in _iter_block_runs(html):
        run_sizes = [(len(text.strip()), flags) for text, flags in runs]
        words = "".join(text for text, _ in runs).split()
        if words:
            total_chars, flags = sum(size for size, _ in run_sizes), max(run_sizes)[1]
            link_chars = sum(size for size, flags in run_sizes if flags & _LINK)
            boilerplate_chars = sum(
                size for size, flags in run_sizes if flags & (_FURNITURE | _FRAME)
            )
            blocks.append(
                Block(
                    text=" ".join(words),
                    words=len(words),
                    link_density=link_chars / total_chars,
                    is_heading=bool(flags & _HEADING),
                    is_furniture=boilerplate_chars == total_chars,
                    content_marks=flags & _ARTICLE or flags & _NAMED,
                )
            )
    return blocks


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return the feature vector of each block, in ``FEATURES`` order.

    A run is a sequence of blocks uninterrupted by boilerplate or link lists; ``run_share`` is its
    word count relative to the page's longest run. The content region is set by the page's
    highest-priority flag: an article element, or else a main element or a content keyword.
    """
    run_word_counts = []
    for is_plain, run in groupby(
        blocks, lambda b: not b.is_furniture and b.link_density < 0.8
    ):
        word_counts = [block.words for block in run]
        run_word_counts += [is_plain * sum(word_counts)] * len(word_counts)
    max_run_words = max([1, *run_word_counts])
    top_flag = max(
        (b.content_marks for b, count in zip(blocks, run_word_counts) if count),
        default=0,
    )
    sentinel = Block("", 0, 0.0, False, False, 0)
    padded = [sentinel, *blocks, sentinel]
    return [
        (
            block.words,
            block.link_density,
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
            run_words / max_run_words,
            block.is_heading,
            block.is_furniture,
            block.content_marks >= top_flag > 0,
            block.content_marks < top_flag,
        )
        for prev_block, block, next_block, run_words in zip(
            padded, blocks, padded[2:], run_word_counts
        )
    ]


class _OpenElements:
    """A stack of open tags, each with its flags and the nearest enclosing non-inline tag."""

    def __init__(self):
        self._stack = [("", 0, "")]
        self._counts = Counter()
        self.marks = 0

    def open(self, tag: str, attributes: str) -> None:
        enclosing_tag = self._stack[-1][2]
        if tag == "a":
            self.close(tag)
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self.close(enclosing_tag)
            enclosing_tag = tag
        self.marks = _get_element_flags(tag, attributes, self.marks)
        self._stack.append((tag, self.marks, enclosing_tag))
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the tag and its unclosed descendants. An inline tag never closes a block element."""
        while self._counts[tag] and (
            tag not in _INLINE_TAGS or self._stack[-1][0] in _INLINE_TAGS
        ):
            closed_tag = self._stack.pop()[0]
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                break
        self.marks = self._stack[-1][1]


def _iter_block_runs(html: str) -> Iterator[list[tuple[str, int]]]:
    """Yield each block's (text, flags) runs. One ``<br>`` is a space; two in a row end a block."""
    elements = _OpenElements()
    runs, position, after_break = [], 0, False
    while position < len(html):
        match = _MARKUP_PATTERN.search(html, position)
        text = html[position : match.start() if match else None]
        if text and not elements.marks & _HIDDEN:
            runs.append((_decode_entities(text), elements.marks))
            after_break = after_break and text.isspace()
        if not match:
            break
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            continue
        if tag == "br" and not after_break:
            runs.append((" ", elements.marks))
        elif runs and not (
            tag in _INLINE_TAGS or tag in _IGNORED_TAGS or elements.marks & _HIDDEN
        ):
            yield runs
            runs = []
        after_break = tag == "br"
        if closing:
            elements.close(tag)
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            elements.open(tag, attributes)
    yield runs


def _decode_entities(text: str) -> str:
    # Truncate numeric entities: int() rejects thousands of digits, and eight are already out of range.
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _get_element_flags(tag: str, attributes: str, flags: int) -> int:
    keywords: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "href" and tag == "a":
                flags |= _LINK
            elif name == "hidden" or (
                name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                flags |= _HIDDEN
            elif name in ("class", "role", "itemprop") or (
                name == "id" and tag not in _HEADING_TAGS
            ):
                for token in value.split():
                    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(token)}
                    keywords |= set() if words & _LAYOUT_WORDS else words

    if tag in _IGNORED_TAGS:
        flags |= _HIDDEN
    if tag in _HEADING_TAGS:
        flags |= _HEADING
    if tag == "main":
        return flags & ~(_FURNITURE | _FRAME) | _NAMED
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES:
        return flags | _FURNITURE
    if tag == "article":
        return flags & ~_FRAME | _ARTICLE
    if (
        keywords & _CONTENT_NAMES
        and tag not in _INLINE_TAGS
        and "header" not in keywords
    ):
        return flags | _NAMED
    is_page_header = (
        tag == "header" or "header" in keywords
    ) and not flags & _CONTENT_FLAGS
    return flags | _FRAME if tag == "form" or is_page_header else flags
