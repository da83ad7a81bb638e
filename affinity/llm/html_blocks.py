"""Split an HTML page into text blocks annotated with markup features. No readable text is dropped at this stage."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void elements, grouping containers, elements that end a text block, and elements implicitly
# closed by the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_GROUPING_TAGS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = (_GROUPING_TAGS | HEADING_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())

# Elements whose content is not part of the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements and ARIA roles that by definition are not main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords that indicate user comments, other boilerplate, or layout only.
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS.union(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies copyright dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global inline inner item "
    "layout left links list main media page panel post posts primary reader right secondary section signup site slot "
    "sticky stories text thread top unit user widget wrap wrapper".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# How strongly the markup indicates boilerplate. Classes, ids and forms are weak signals, as they can wrap whole pages.
OPEN, HINTED, ASIDE = range(3)


class Block(NamedTuple):
    """A block of text, with character references decoded and whitespace collapsed, and the tag of its element.

    ``box`` identifies the nearest grouping element, such as a ``div``. ``region`` identifies the nearest element marked
    up as an article or boilerplate, or is 0. ``is_article`` and ``apart`` (the boilerplate level) describe that region.
    """

    text: str
    tag: str
    is_link: bool
    box: int
    region: int
    is_article: bool
    apart: int


@dataclass(slots=True)
class _Element:
    """An open element, with the nearest block-level element as ``container`` and the metadata its blocks inherit."""

    tag: str
    container: _Element | None = None
    is_unread: bool = False
    box: int = 0
    region: tuple[int, bool, int] = (0, False, OPEN)
    within: str | None = None


def parse_page(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order. Like a browser, tolerate unclosed, unmatched and truncated tags."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some versions of html.parser fail on it.
    parser.feed(html.replace("<![", "<! ["))
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    if parser.has_article and not any(block.is_article for block in parser.blocks):
        # An empty article suggests that the page has no main content.
        return [
            block._replace(apart=max(block.apart, HINTED)) for block in parser.blocks
        ]
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = _Element("html")
        root.container = root
        self._open = [root]
        self._open_tags = Counter()
        self._containers = 0
        self.blocks = []
        self._pieces = []
        self._link_length = 0

    @property
    def has_article(self) -> bool:
        return "article" in self._open_tags or "main" in self._open_tags

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_LEVEL_TAGS and not self._open[-1].is_unread:
            self.end_block()
            enclosing_tag = self._open[-1].container.tag
            if enclosing_tag == "p" or enclosing_tag == tag in _OPTIONAL_END_TAGS:
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._describe(tag, dict(attributes)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.container is element:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].container
            is_link = 2 * self._link_length > len(text)
            self.blocks.append(
                Block(text, element.tag, is_link, element.box, *element.region)
            )
        self._pieces, self._link_length = [], 0

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1].container
        is_ignored = self._open[-1].is_unread or tag in _IGNORED_TAGS
        if attributes and tag not in ("html", "body"):
            is_ignored |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        if is_ignored or tag not in _BLOCK_LEVEL_TAGS:
            return _Element(tag, parent, is_ignored)

        self._containers += 1
        # Outside an article, tables are often used for page layout.
        is_grouping = tag in _GROUPING_TAGS or (tag == "td" and not parent.within)
        element = _Element(
            tag,
            None,
            False,
            self._containers if is_grouping else parent.box,
            parent.region,
            parent.within,
        )
        element.container = element
        if tag == "main" or attributes.get("role") == "main":
            element.region, element.within = (self._containers, True, OPEN), tag
        elif (
            level := _boilerplate_level(tag, attributes, parent.within)
        ) or tag == "article":
            element.region = (
                self._containers,
                tag == "article",
                max(level, parent.region[-1]),
            )
            element.within = tag if tag == "article" else parent.within
        return element


def _boilerplate_level(
    tag: str, attributes: dict[str, str | None], article_tag: str | None
) -> int:
    """Classify a block-level element by its own markup. ``article_tag`` is the tag of the enclosing article, if any."""
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (tag == "header" and not article_tag)
    ):
        return ASIDE
    matched_words = set()
    if attributes and tag not in HEADING_TAGS and tag not in ("html", "body", "pre"):
        class_indicators = (
            _BOILERPLATE_WORDS if article_tag else _BOILERPLATE_WORDS | {"header"}
        )
        # Inside an article, a section id is an anchor named after its topic, which could be "cookies" or "navigation".
        id_indicators = (
            _COMMENT_WORDS if article_tag and tag == "section" else class_indicators
        )
        matched_words = _match_indicator_words(
            attributes.get("class"), class_indicators
        ) | _match_indicator_words(attributes.get("id"), id_indicators)
    if matched_words & _COMMENT_WORDS:
        return ASIDE
    return (
        HINTED
        if matched_words or tag == "form" or tag == article_tag == "article"
        else OPEN
    )


def _match_indicator_words(names: str | None, indicators: frozenset[str]) -> set[str]:
    """Return the indicator words in class or id names that consist only of indicator and layout words.

    For example, ``related-posts`` matches but ``related-work`` does not.
    """
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} - _LAYOUT_WORDS
        for name in (names or "").split()
    )
    return set().union(*(words for words in word_sets if words <= indicators))
