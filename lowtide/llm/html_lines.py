"""Parse HTML into visible lines of text, annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags, grouped by how they affect text extraction.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
_VOID_INLINE_TAGS = set(
    "area base embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = set("br col head hr".split())
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select video".split()
)
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option p td th tr".split())
_ROOT_TAGS = {"html", "body"}

# Keywords in an id, class or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
# Prefixes of names that describe an element's state or topic rather than its role, as in "has-sidebar".
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Line(NamedTuple):
    """A block of text.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        is_furniture: Whether it is inside boilerplate, such as a menu, footer, advert, form or comment.
        in_article: Whether it is inside an element marked as an article.
        is_links: Whether all its alphanumeric characters are inside links.
        is_paragraph: Whether it is inside a ``p`` element.
        container: The id of its element's parent, or 0 for the page root.
    """

    text: str
    is_furniture: bool
    in_article: bool
    is_links: bool
    is_paragraph: bool
    container: int


class _Element(NamedTuple):
    name: str
    number: int = 0
    container: int = 0
    is_furniture: bool = False
    in_form: bool = False
    in_article: bool = False
    is_muted: bool = False


def parse_lines(html: str) -> list[Line]:
    """Return the non-empty text blocks in page order. Parses any string in linear time, including malformed HTML."""
    parser, position = _LineParser(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if name is None or (name := name.lower()) in _VOID_INLINE_TAGS:
            continue
        if name in _BREAK_TAGS:
            parser.end_line()
        elif closing_slash:
            parser.close(name)
        elif name not in _CLOSING_TAG_PATTERNS:
            parser.open(name, attributes, position)
        elif not attributes.endswith("/"):
            position = _CLOSING_TAG_PATTERNS[name].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks the stack of open elements and buffers the current line."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._has_link = self._has_plain_word = False

    def add_text(self, raw: str) -> None:
        if self._open[-1].is_muted:
            return
        text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._parts.append(text)
        if self._depths["a"]:
            self._has_link = True
        elif not self._has_plain_word:
            self._has_plain_word = any(map(str.isalnum, text))

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            is_link_only = self._has_link and not self._has_plain_word
            is_boilerplate = element.is_furniture or element.in_form
            is_paragraph = self._depths["p"] > 0
            self.lines.append(
                Line(
                    text,
                    is_boilerplate,
                    element.in_article,
                    is_link_only,
                    is_paragraph,
                    element.container,
                )
            )
        self._parts, self._has_link, self._has_plain_word = [], False, False

    def open(self, name: str, attributes: str, element_id: int) -> None:
        markers = (
            _parse_attribute_markers(attributes)
            if attributes and name not in _ROOT_TAGS
            else set()
        )
        if name in _INLINE_TAGS:
            parent = self._open[-1]
            skip_text = (
                parent.is_muted
                or "hidden" in markers
                or not (self._parts or markers.isdisjoint(_BOILERPLATE_KEYWORDS))
            )
            element = _Element(
                name,
                *parent[1:-1],
                skip_text and not (self._depths["code"] or self._depths["pre"]),
            )
        else:
            self.close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
                self.close(name)
            element = _build_block_element(
                name, markers, 0 if name in _ROOT_TAGS else element_id, self._open[-1]
            )
        self._open.append(element)
        self._depths[name] += 1

    def close(self, name: str) -> None:
        if name not in _INLINE_TAGS:
            self.end_line()
        while self._depths[name] and (
            name not in _INLINE_TAGS or self._open[-1].name in _INLINE_TAGS
        ):
            closed_name = self._open.pop().name
            self._depths[closed_name] -= 1
            if closed_name == name:
                break


def _build_block_element(
    name: str, markers: set[str], element_id: int, parent: _Element
) -> _Element:
    is_main = name == "main" or "role=main" in markers
    is_article = name == "article" or "role=article" in markers
    boilerplate_markers = (markers & _BOILERPLATE_KEYWORDS) | (
        {name} & _BOILERPLATE_TAGS - {"form"}
    )
    if parent.in_article:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_markers.discard("header")
    return _Element(
        name,
        element_id,
        parent.number,
        is_furniture=not is_main and (parent.is_furniture or bool(boilerplate_markers)),
        # Some sites wrap the whole page in one form.
        in_form=name == "form" or (parent.in_form and not (is_main or is_article)),
        in_article=parent.in_article or is_article,
        is_muted=parent.is_muted or "hidden" in markers,
    )


def _parse_attribute_markers(attributes: str) -> set[str]:
    """Extract boilerplate keywords, the role and a hidden marker from an element's attributes."""
    markers = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("id", "class", "role"):
            for words in (
                [word.lower() for word in _NAME_PART.findall(token)]
                for token in value.split()
            ):
                if _QUALIFIERS.isdisjoint(words):
                    markers.update(_BOILERPLATE_KEYWORDS.intersection(words))
        if name == "role":
            markers.add(f"role={value.lower()}")
        elif name == "itemprop" and value == "articleBody":
            markers.add("role=article")
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            markers.add("hidden")
    return markers
