"""A lenient HTML parser that extracts block elements and their text."""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Block-level tags: layout containers, headings, flow content and site boilerplate.
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre"
    " summary table tbody tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = CONTAINER_TAGS | _FLOW_TAGS | BOILERPLATE_TAGS

# Tags whose content is not page text, and void tags, which have no content.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply share sidebar"
    " social sponsor sponsored subscribe widget".split()
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """A block element.

    ``role`` is a hash of the tags and names on its path from the root. ``furniture`` flags it as
    boilerplate.
    """

    role: int
    parent: int
    tag: str
    name: str = ""
    furniture: bool = False


class TextBlock(NamedTuple):
    """A run of text, with the index of its element and the number of characters inside links."""

    element: int
    text: str
    linked: int


class Page:
    """A parsed page, with ``elements`` and ``blocks`` in document order. Element 0 is the root.

    Missing and extra end tags are tolerated. Scripts, styles, comments and hidden text are
    skipped, character references are decoded, and whitespace is collapsed.
    """

    def __init__(self, source: str):
        self.elements = [Element(0, 0, "html")]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._muted_by, self._muted_tags = "", Counter()
        leading_text, *rest = _MARKUP_RE.split(source)
        self._add_text(leading_text)
        for closing, tag, attributes, text in zip(
            *(rest[offset::5] for offset in (1, 2, 3, 4))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._muted_by:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        self._linked += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._open[-1], text, min(self._linked, len(text)))
            )
        self._parts, self._linked = [], 0

    def _start(self, tag: str, source: str) -> None:
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(source)
        }
        if self._muted_by:
            self._muted_tags[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self.elements[self._open[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
            self._push(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _NON_TEXT_TAGS or tag not in _VOID_TAGS and _is_hidden(attributes):
            self._muted_by, self._muted_tags = (
                "" if source.endswith("/") else tag
            ), Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes

    def _end(self, tag: str) -> None:
        if self._muted_by and self._muted_tags[tag]:
            self._muted_tags[tag] -= 1
            if not self._muted_tags[self._muted_by]:
                self._muted_by = ""
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_block()
            self._in_link, self._muted_by = False, ""
            while self._pop() != tag:
                pass

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        name, is_boilerplate = "", tag in BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(key, "") for key in ("class", "id", "role")
            ).split()
            words = {
                word.lower()
                for raw_name in names
                for word in _NAME_PART_RE.findall(raw_name)
            }
            is_boilerplate = (
                is_boilerplate
                or bool(words & _BOILERPLATE_KEYWORDS)
                or _is_hidden(attributes)
            )
            # Digits and additional classes often vary between pages, so omit them from the role hash.
            name = "-".join(_NAME_PART_RE.findall(names[0])) if names else ""
        parent = self._open[-1]
        role = token(self.elements[parent].role, f"<{tag} {name}>")
        self._open.append(len(self.elements))
        self._open_tags[tag] += 1
        self.elements.append(Element(role, parent, tag, name, is_boilerplate))

    def _pop(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def token(role: int, content: str) -> int:
    """Return a 63-bit hash of a tag or text, seeded with the enclosing element's ``role``."""
    return xxhash.xxh3_64_intdigest(content.encode(), role) >> 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
