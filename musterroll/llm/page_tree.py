"""Parse a possibly malformed HTML page into a tree of layout elements and their text blocks.

An element is identified by its path from the host, so the same element on two pages of a site has
the same id and their trees can be merged with a group-by. Plain paragraphs, headings and list items
do not get their own nodes: their text belongs to the enclosing element.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest


class Role(IntEnum):
    """The role of a subtree as declared by its markup. ``FURNITURE`` means boilerplate."""

    UNSTATED = 0
    CONTENT = 1
    FURNITURE = 2


# HTML elements, grouped by how they affect text extraction.
_CONTAINERS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol search section table td th ul".split()
)
_PASSAGES = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, ARIA roles and class name tokens that mark a subtree as content or boilerplate.
_CONTENT_NAMES = frozenset("article articlebody main".split())
_HEADER_NAMES = frozenset("header masthead".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer form menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related search share sidebar social"
    " sponsor sponsored subscribe".split()
)
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TO_SPACE = re.compile(r"[\t-\r]")
_SPACES = re.compile(r"  +")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A layout element of one page.

    ``style`` lists its children's tag signatures, with consecutive duplicates collapsed.
    """

    id: int
    parent: int
    role: Role
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0


class _Tag(NamedTuple):
    signature: str
    names: frozenset[str]
    declares_content: bool
    hidden: bool


class _OpenElement(NamedTuple):
    name: str
    node: int
    muted: bool


class PageTree:
    """A parsed page: its ``nodes``, parents first, and its ``blocks`` as (node index, text)."""

    def __init__(self, host: str, html: str) -> None:
        self.nodes = [Node(short_hash(host), -1, Role.UNSTATED)]
        self.blocks: list[tuple[int, str]] = []
        self._index = {self.nodes[0].id: 0}
        self._stack = [_OpenElement("", 0, False)]
        self._open = Counter()
        self._siblings = Counter()
        self._pending: list[str] = []
        self._in_link = False

        leading_text, *tokens = _MARKUP.split(html.removeprefix("﻿"))
        self._pending.append(leading_text)
        for closing, name, attributes, text in zip(
            *(tokens[offset::5] for offset in range(1, 5))
        ):
            if closing:
                self._close(name.lower())
            elif name:
                self._enter(name.lower(), attributes)
            if text and not self._stack[-1].muted:
                self._pending.append(text)
                if self._in_link:
                    self.nodes[self._stack[-1].node].link_chars += len(text.strip())
        self._end_block()

    def _enter(self, name: str, attributes: str) -> None:
        is_block = name in _CONTAINERS or name in _PASSAGES
        if name == "br":
            self._pending.append(" ")
        elif name == "hr":
            self._end_block()
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif is_block:
            self._enter_block(name, _parse_tag(name, attributes))
        elif (
            name not in _VOID_TAGS
            and name not in _DOCUMENT_TAGS
            and not attributes.endswith("/")
        ):
            tag = _parse_tag(name, attributes)
            parent = self._stack[-1]
            if name in _SKIPPED_TAGS or tag.hidden or parent.muted:
                self._push(_OpenElement(name, parent.node, True))

    def _enter_block(self, name: str, tag: _Tag) -> None:
        if not self._stack[-1].muted:
            self._end_block()
        while self._stack[-1].name in _IMPLIED_END_TAGS.get(name, {"p"}):
            self._open[self._stack.pop().name] -= 1
        _, index, is_skipped = self._stack[-1]
        is_skipped = is_skipped or tag.hidden
        parent = self.nodes[index]
        if not is_skipped and parent.style[-1:] != [tag.signature]:
            parent.style.append(tag.signature)
        if not is_skipped and (name in _CONTAINERS or tag.signature != name):
            self._siblings[index, tag.signature] += name in _CONTAINERS
            path_segment = f"{tag.signature} {self._siblings[index, tag.signature]}"
            node = Node(
                short_hash(path_segment, parent.id),
                index,
                self._role(name, tag, parent.role),
            )
            index = self._index.setdefault(node.id, len(self.nodes))
            if index == len(self.nodes):
                self.nodes.append(node)
        self._push(_OpenElement(name, index, is_skipped))

    def _role(self, name: str, tag: _Tag, parent_role: Role) -> Role:
        """Resolve an element's role. Boilerplate is inherited unless it wraps the main content."""
        if tag.declares_content and "main" in tag.names:
            return Role.CONTENT
        if (
            tag.names & _BOILERPLATE_NAMES
            or tag.names & _HEADER_NAMES
            and parent_role != Role.CONTENT
        ):
            return Role.FURNITURE
        if tag.declares_content and (
            parent_role != Role.FURNITURE or self._open["form"]
        ):
            return Role.CONTENT
        return parent_role

    def _push(self, element: _OpenElement) -> None:
        self._stack.append(element)
        self._open[element.name] += 1

    def _close(self, name: str) -> None:
        if name == "a" or name in _CONTAINERS:
            self._in_link = False
        if (name in _CONTAINERS or name in _PASSAGES) and not self._stack[-1].muted:
            self._end_block()
        while self._open.get(name):
            if not self._stack[-1].muted:
                self._end_block()
            closed_name = self._stack.pop().name
            self._open[closed_name] -= 1
            if closed_name == name:
                break

    def _end_block(self) -> None:
        if not self._pending:
            return
        text = "".join(map(_decode_entities, self._pending))
        text = _SPACES.sub(" ", _TO_SPACE.sub(" ", text)).strip(" ")
        self._pending.clear()
        if text and not text.isspace():
            self.nodes[self._stack[-1].node].texts.append(text)
            self.blocks.append((self._stack[-1].node, text))


def short_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash, which fits in a signed long."""
    return xxh64_intdigest(text.encode(), seed) >> 1


def _decode_entities(text: str) -> str:
    """Decode HTML entities.

    Numeric references are truncated first because Python refuses to parse thousands of digits.
    """
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> _Tag:
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = [
        c
        for c in attrs.get("class", "").split()
        if not c.startswith(_MODIFIER_PREFIXES)
    ]
    # A heading's id is often a slug of its text, so it does not indicate a role.
    element_id = attrs.get("id", "") if name in _CONTAINERS else ""
    semantic_names = {name, attrs.get("role"), attrs.get("itemprop")}
    label = re.sub(r"\d+", "", ".".join(filter(None, [element_id, *classes[:1]])))
    return _Tag(
        signature=f"{name}.{label}" if label else name,
        names=frozenset(re.findall("[a-z]+", " ".join([element_id, *classes]))).union(
            semantic_names
        ),
        declares_content=not _CONTENT_NAMES.isdisjoint(semantic_names),
        hidden="hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", ""),
    )
