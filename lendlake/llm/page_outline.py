"""Parse an HTML page into container nodes and text blocks in a single pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import xxhash

# HTML tags, grouped by how the parser handles them.
_CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset footer form header main menu nav ol section table td
    ul""".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary th
    tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id or role attributes, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies crumbs dialog discussion disqus foot footer gdpr menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing side sidebar signup social
    sponsor sponsored subscribe teaser toolbar topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Element(NamedTuple):
    tag: str
    # Key for merging nodes across a host's pages: the tag plus its classes, id and role, with digits removed.
    label: str
    is_block: bool
    is_node: bool
    is_hidden: bool
    # The role declared by the markup: "article", "main", "header", "furniture" (boilerplate) or "" for none.
    claim: str


@dataclass
class Node:
    """A container node. ``path`` hashes the labels from the root to it, and ``style`` lists its blocks' labels."""

    path: int
    parent: int
    element: Element
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    node: int
    text: str
    link_length: int
    is_headline: bool


class Outline:
    """A parsed page. ``nodes`` lists parents before children, root first. Siblings with the same class are merged."""

    def __init__(self, markup: str, host: str = ""):
        self.nodes = [
            Node(xxhash.xxh3_64_intdigest(host), 0, _parse_element("body", ""))
        ]
        self.blocks: list[Block] = []
        self._numbers = {}
        self._unnamed = Counter()
        self._depths = Counter()
        self._open, self._node, self._hidden = [], 0, 0
        self._parts = []
        self._link_length = 0
        self._is_after_break = False

        position = 0
        while token := _MARKUP_PATTERN.search(markup, position):
            if token.start() > position:
                self._text(markup[position : token.start()])
            position = token.end()
            is_end_tag, tag, attribute_text = token.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag and tag.lower() in _RAW_TEXT_END_PATTERNS:
                position = (
                    _RAW_TEXT_END_PATTERNS[tag.lower()].search(markup, position).end()
                )
            elif tag:
                self._start(
                    _parse_element(tag.lower(), attribute_text),
                    attribute_text.endswith("/"),
                )
        self._text(markup[position:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if not self._hidden:
            self._parts.append(
                text := html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text)
                )
            )
            self._is_after_break &= text.isspace()
            if self._depths["a"]:
                self._link_length += len(text.strip())

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on a second consecutive one."""
        if self._is_after_break:
            self._end_block()
        self._parts.append(" ")
        self._is_after_break = True

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        self._node,
                        text,
                        min(self._link_length, len(text)),
                        self._depths["h1"] > 0,
                    )
                )
            self._parts, self._link_length = [], 0

    def _start(self, element: Element, is_self_closing: bool) -> None:
        if element.tag == "a":
            self._end("a")
        if element.is_block:
            self._end("p")
            implied_end_tags = _IMPLIED_END_TAGS.get(element.tag, ())
            while (
                self._open
                and (innermost_block := self._open[-1][2]) in implied_end_tags
            ):
                self._end(innermost_block)
            self._end_block()
            style = self.nodes[self._node].style
            if not self._hidden and style[-1:] != [element.label]:
                style.append(element.label)
        if (
            element.tag in _VOID_TAGS
            or is_self_closing
            and not element.is_block
            and element.tag != "a"
        ):
            if element.tag == "br" and not self._hidden:
                self._line_break()
            return
        enclosing_block = (
            element.tag if element.is_block else self._open[-1][2] if self._open else ""
        )
        self._open.append((element, self._node, enclosing_block))
        self._depths[element.tag] += 1
        self._hidden += element.is_hidden
        if element.is_node and not self._hidden:
            self._node = self._child(element)

    def _child(self, element: Element) -> int:
        """Get or create a child node and return its index. Unnamed containers are keyed by sibling order."""
        label = element.label
        if label == element.tag:
            self._unnamed[self._node, label] += 1
            label += str(self._unnamed[self._node, label])
        path = xxhash.xxh3_64_intdigest(label, self.nodes[self._node].path)
        if path not in self._numbers:
            self._numbers[path] = len(self.nodes)
            self.nodes.append(Node(path, self._node, element))
        return self._numbers[path]

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        while self._depths[tag]:
            element, parent_node, _ = self._open.pop()
            if element.is_block:
                self._end_block()
            self._depths[element.tag] -= 1
            self._hidden -= element.is_hidden
            self._node = parent_node
            if element.tag == tag:
                return


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attribute_text: str) -> Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = {
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+|[A-Z]+",
            re.sub(r"\b(?:category|tag|has|with|no)-\S*", "", identifiers),
        )
    }
    is_block = tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS
    is_hidden = "hidden" in attributes or bool(
        re.search(r"display:\s*none|visibility:\s*hidden", attributes.get("style", ""))
    )
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS:
        role = "furniture"
    elif tag == "header" or keywords & {"header", "masthead"}:
        role = "header"
    else:
        role = next(
            (
                name
                for name in ("article", "main")
                if name in (tag, attributes.get("role"))
            ),
            "",
        )
    is_node = tag in _CONTAINER_TAGS or is_block and bool(keywords)
    is_hidden = tag in _HIDDEN_TAGS or is_hidden and tag not in ("html", "body")
    return Element(
        tag, " ".join([tag, *sorted(keywords)]), is_block, is_node, is_hidden, role
    )
