"""Executor-side helpers for parsing HTML into a flat list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
_INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_MAIN_CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address blockquote body caption center details div dl fieldset figcaption figure hr html ol p"
    " pre section summary table tbody tfoot thead ul".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _ITEM_TAGS
    | _MAIN_CONTENT_TAGS
    | _BOILERPLATE_TAGS
    | _OTHER_BLOCK_TAGS
)

# Keywords that commonly indicate boilerplate in `class`, `id` and `role` attributes.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu nav navbar navigation"
    " newsletter notice popup promo related share sidebar social sponsor sponsored"
    " subscribe".split()
)
_DEFINITE_BOILERPLATE_KEYWORDS = frozenset(
    {"comment", "comments", "promo", "related", "sponsored"}
)
_LAYOUT_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


class Region(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to be main content."""

    FURNITURE = 0
    BESIDE_MAIN = 1
    UNMARKED = 2
    MAIN = 3


class TextBlock(NamedTuple):
    """A text segment between block-level tags."""

    text: str
    n_words: int
    n_link_words: int
    is_heading: bool
    region: Region


class _Element(NamedTuple):
    """An open element and the state inherited by its text."""

    tag: str = ""
    block_tag: str = ""
    region: Region = Region.UNMARKED
    is_surely_furniture: bool = False
    in_link: bool = False
    unseen: bool = False


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible text blocks, with HTML entities decoded and whitespace collapsed."""
    parser = _TextBlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser would raise an error.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [_Element()]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_link_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS:
            self._at_block_edge()
            enclosing_tag = self._open[-1].block_tag
            if enclosing_tag == "p" or (enclosing_tag == tag and tag in _ITEM_TAGS):
                self.handle_endtag(enclosing_tag)
        if tag not in _VOID_TAGS:
            self._open.append(_create_child_element(self._open[-1], tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._at_block_edge()
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.in_link:
                self._n_link_words += len(data.split())

    def _at_block_edge(self) -> None:
        if self._pieces and not self._open[-1].unseen:
            self.end_block()

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element = self._open[-1]
            n_link_words = min(self._n_link_words, len(words))
            is_heading = element.block_tag in _HEADING_TAGS
            self.blocks.append(
                TextBlock(
                    " ".join(words),
                    len(words),
                    n_link_words,
                    is_heading,
                    element.region,
                )
            )
        self._pieces, self._n_link_words = [], 0


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    child = parent._replace(
        tag=tag,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        unseen=parent.unseen
        or tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or "display:none" in style,
    )
    if tag not in _BLOCK_TAGS or tag in ("html", "body"):
        return child
    names = (
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        .lower()
        .split()
    )
    semantic_names = {
        tag,
        *(name for name in names if not name.startswith(_LAYOUT_PREFIXES)),
    }
    region, is_definite_boilerplate = _classify_region(parent, semantic_names)
    return child._replace(
        block_tag=tag, region=region, is_surely_furniture=is_definite_boilerplate
    )


def _classify_region(parent: _Element, names: set[str]) -> tuple[Region, bool]:
    """Return a block element's region and whether it is definitely boilerplate.

    `names` holds the element's tag and its class, id and role values. Comments and teasers often
    use `article` themselves, so only `main` overrides definite boilerplate. A form, or a compound
    name such as `sidebar-left`, may wrap the whole page, so both `main` and `article` override it.
    """
    if "main" in names:
        return Region.MAIN, False
    words = {word for name in names for word in re.findall("[a-z]+", name)}
    hints = (words & _BOILERPLATE_TAGS) | (words & _BOILERPLATE_KEYWORDS)
    if parent.region is Region.MAIN:
        hints.discard("header")
    if parent.is_surely_furniture or hints & (
        _DEFINITE_BOILERPLATE_KEYWORDS | (names - {"form"})
    ):
        return Region.FURNITURE, True
    if hints:
        return Region.FURNITURE, False
    return (Region.MAIN if "article" in names else parent.region), False
