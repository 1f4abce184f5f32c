"""Parse a web page into a sequence of text blocks, each linked to its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape


class ElementRole(IntEnum):
    """An element's semantic role in the HTML standard, derived from its tag or ARIA role."""

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    HEADER = 3
    CHROME = 4


class ContentHint(IntEnum):
    """Content type suggested by an element's class or id. These are free-form and may mislead."""

    NONE = 0
    CONTENT = 1
    HEADER = 2
    PARTLY_CHROME = 3
    CHROME = 4


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
_INLINE_TAGS = _parse_name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS | {"svg", "template"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Tags and ARIA roles that identify page regions.
_ROLES = {
    "article": ElementRole.ARTICLE,
    "main": ElementRole.MAIN,
    "header": ElementRole.HEADER,
    **dict.fromkeys(
        _parse_name_set("aside button dialog footer form label menu nav select"),
        ElementRole.CHROME,
    ),
    **dict.fromkeys(
        _parse_name_set(
            "alert alertdialog banner complementary contentinfo navigation search toolbar"
        ),
        ElementRole.CHROME,
    ),
}
# Keywords commonly used in class names and ids to identify page regions.
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright discussion disqus "
    "foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond responses search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_HEADER_WORDS = _parse_name_set("head header")
_CONTENT_WORDS = _parse_name_set(
    "article articlebody content entry main post prose story"
)
_HINT_ATTRIBUTES = ("class", "id", "itemprop")

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?"""
    r"|<!(?=--).*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A block-level element. ``chars`` and ``has_headline`` are aggregated over its subtree."""

    tag: str
    role: ElementRole = ElementRole.NONE
    names: str = ""
    parent: int = 0
    depth: int = 0
    chars: int = 0
    has_headline: bool = False

    @property
    def hint(self) -> ContentHint:
        """The content hint inferred from the element's class, id and itemprop values."""
        return _infer_hint(self.names) if self.names else ContentHint.NONE


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    element: int
    link_chars: int


@dataclass
class Page:
    """A parsed page: its elements (root first) and text blocks, both in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("")])
    blocks: list[Block] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse any text as HTML in linear time, tolerating unclosed and stray tags as browsers do."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag_name, attributes = match.groups()
        if not tag_name:
            continue
        tag = tag_name.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _NON_RENDERED_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _find_element_end(tag, html, position)
    parser.add_text(html[position:])
    return parser.finish()


def _find_element_end(tag: str, html: str, position: int) -> int:
    """Return an element's end offset. Raw text ends at the first end tag; other tags can nest."""
    if tag in _RAW_TEXT_TAGS:
        return _END_TAG_PATTERNS[tag].search(html, position).start()
    depth = 1
    for match in _MARKUP_PATTERN.finditer(html, position):
        closing_slash, tag_name, attributes = match.groups("")
        if tag_name.lower() == tag and not attributes.endswith("/"):
            depth += -1 if closing_slash else 1
        if not depth:
            return match.start()
    return len(html)


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self._page = Page()
        # Entries are (tag, index of its own or enclosing block-level element, text visibility).
        self._stack: list[tuple[str, int, bool]] = [("", 0, True)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and self._stack[-1][2]:
            decoded = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(decoded)
            if self._open_tags["a"]:
                self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag not in _INLINE_TAGS:
                self._pieces.append(" ")
            return
        elements, (role, names, is_hidden) = (
            self._page.elements,
            _parse_element_attributes(tag, attributes),
        )
        if tag in _INLINE_TAGS:
            _, element_idx, is_visible = self._stack[-1]
            self._stack.append((tag, element_idx, is_visible and not is_hidden))
        else:
            while _is_implicitly_closed_by(elements[self._stack[-1][1]].tag, tag):
                self.close(elements[self._stack[-1][1]].tag)
            parent_idx = self._stack[-1][1]
            role = ElementRole.CHROME if is_hidden else role
            self._end_block(parent_idx)
            elements.append(
                Element(tag, role, names, parent_idx, elements[parent_idx].depth + 1)
            )
            self._stack.append((tag, len(elements) - 1, True))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._pieces.append(" ")
            return
        element_idx = self._stack[-1][1]
        if tag in _INLINE_TAGS and self._stack[-1][0] not in _INLINE_TAGS:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop()[0]
            self._open_tags[closed_tag] -= 1
        if self._stack[-1][1] != element_idx:
            self._end_block(element_idx)

    def finish(self) -> Page:
        self._end_block(self._stack[-1][1])
        elements = self._page.elements
        for element in reversed(elements[1:]):
            element.has_headline |= element.tag in ("h1", "main")
            elements[element.parent].chars += element.chars
            elements[element.parent].has_headline |= element.has_headline
        for element in elements:
            # Some frameworks wrap the whole page in a form.
            wraps_page = element.has_headline and 2 * element.chars > elements[0].chars
            if wraps_page and element.tag == "form":
                element.role = ElementRole.NONE
        return self._page

    def _end_block(self, element_idx: int) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._page.blocks.append(Block(text, element_idx, self._link_chars))
                self._page.elements[element_idx].chars += len(text)
            self._pieces, self._link_chars = [], 0


def _is_implicitly_closed_by(open_tag: str, tag: str) -> bool:
    return open_tag in ("p", "head") or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())


def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[ElementRole, str, bool]:
    """Return an element's role, its class, id and itemprop values, and whether it is hidden."""
    role = _ROLES.get(tag, ElementRole.NONE)
    if not attributes or tag in ("html", "body"):
        return role, "", False
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        parsed_attrs[key] for key in _HINT_ATTRIBUTES if key in parsed_attrs
    )
    is_hidden = "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", "")
    return _ROLES.get(parsed_attrs.get("role"), role), names, is_hidden


@lru_cache(maxsize=4096)
def _infer_hint(names: str) -> ContentHint:
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in names.split()
    ]
    words = set().union(*word_sets)
    if any(word_set and word_set <= _BOILERPLATE_WORDS for word_set in word_sets):
        return ContentHint.CHROME
    if words & _BOILERPLATE_WORDS:
        return ContentHint.PARTLY_CHROME
    if words & _HEADER_WORDS:
        return ContentHint.HEADER
    return ContentHint.CONTENT if words & _CONTENT_WORDS else ContentHint.NONE
