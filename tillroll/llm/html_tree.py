"""A lenient HTML parser that keeps only what extraction needs: the tree of block elements and their text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

# Number of levels that flattening preserves, counted from the root and from the leaves respectively.
OUTER_LEVELS = 100
INNER_LEVELS = 30

TEXT = "#text"

# HTML block elements, split into text content tags and page layout tags.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption address details summary hgroup".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset menu dialog center "
    "table caption thead tbody tfoot tr td th".split()
)

# Inline elements whose content is skipped, and void elements, which have no end tag.
_WIDGET_TAGS = frozenset("button select svg template object canvas audio video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A start tag implicitly closes an open element in the first set, unless one in the second set lies in between.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_LEAF_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

# Unterminated markup consumes the rest of the page, as in a browser, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)
      |(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """A block element, or a text block if the tag is ``TEXT``. ``names`` holds its class, id and role."""

    __slots__ = ("tag", "names", "children", "text", "chars", "link_chars")

    def __init__(self, tag: str, names: str = "", text: str = "", link_chars: int = 0):
        self.tag = tag
        self.names = names
        self.children: list[Node] = []
        self.text = text
        self.chars = len(text)
        self.link_chars = link_chars

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse(html: str, skipped_names: re.Pattern) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace.

    Scripts, styles, comments, widgets and hidden elements are dropped, as are inline elements whose
    names match ``skipped_names``. Missing end tags are inferred, and unmatched ones are ignored.
    """
    builder = _TreeBuilder(skipped_names)
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def flatten(root: Node, preserved_node: Node | None) -> None:
    """Limit tree depth for safe recursion by replacing elements between the outer and inner levels with their children.

    All text blocks are retained in order, and ``preserved_node`` is never removed.
    """
    level = [root]
    for _ in range(OUTER_LEVELS):
        if not (
            level := [
                child for node in level for child in node.children if child.children
            ]
        ):
            return
    for subtree_root in level:
        heights: dict[Node, int] = {}
        for node in reversed(list(subtree_root.walk())):
            heights[node] = 1 + max(map(heights.get, node.children), default=0)
        for parent in heights.keys() & {subtree_root, preserved_node}:
            stack, parent.children = parent.children[::-1], []
            while stack:
                node = stack.pop()
                if node is preserved_node or heights[node] <= INNER_LEVELS:
                    parent.children.append(node)
                else:
                    stack += reversed(node.children)


class _TreeBuilder:
    def __init__(self, skipped_names: re.Pattern):
        self.skipped_names = skipped_names
        self.stack = [Node("body")]
        # Index stack positions by tag to avoid linear searches of a deep stack.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.skipping_from: int | None = None
        self.pieces: list[str] = []
        self.in_link = False
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if self.skipping_from is None:
            self.pieces.append(
                _decode_character_references(text) if "&" in text else text
            )
            if self.in_link:
                self.link_chars += len(self.pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        names, is_hidden = _read_attributes(attributes) if attributes else ("", False)
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_implied(tag)
            self._end_block()
            self._push(Node(tag, names), is_hidden)
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
        elif (
            is_hidden
            or tag in _WIDGET_TAGS
            or (names and self.skipped_names.search(names))
        ):
            if not attributes.endswith("/"):
                self._push(Node(tag), skipped=True)
        elif self.skipping_from is not None:
            self._push(Node(tag), skipped=True)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if depths := self.depths.get(tag):
            self._pop_to(depths[-1])
        elif tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            self._end_block()

    def finish(self) -> Node:
        self._pop_to(1)
        self._end_block()
        return self.stack[0]

    def _push(self, node: Node, skipped: bool) -> None:
        if skipped and self.skipping_from is None:
            self.skipping_from = len(self.stack)
        self.depths[node.tag].append(len(self.stack))
        self.stack.append(node)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self.depths.get(tag))), default=0
        )

    def _end_implied(self, tag: str) -> None:
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            if (depth := self._innermost(tags_to_close)) > self._innermost(scope_tags):
                self._pop_to(depth)
        if self.stack[-1].tag in _LEAF_TAGS:
            self._pop_to(len(self.stack) - 1)

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._end_block()
            node = self.stack.pop()
            self.depths[node.tag].pop()
            if self.skipping_from is None:
                self.in_link = self.in_link and node.tag in _LEAF_TAGS
                self._attach(node)
            elif self.skipping_from == len(self.stack):
                self.skipping_from = None

    def _end_block(self) -> None:
        if self.pieces and self.skipping_from is None:
            text = " ".join("".join(self.pieces).split())
            self._attach(
                Node(TEXT, text=text, link_chars=min(self.link_chars, len(text)))
            )
            self.pieces, self.link_chars = [], 0

    def _attach(self, node: Node) -> None:
        if node.chars:
            parent = self.stack[-1]
            parent.children.append(node)
            parent.chars += node.chars
            parent.link_chars += node.link_chars


def _decode_character_references(text: str) -> str:
    """Unescape character references, replacing oversized decimal ones with U+FFFD.

    Python rejects integer strings with thousands of digits, and numbers that large are not valid code points anyway.
    """
    return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


@lru_cache(4096)
def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role, lowercased with page-specific numbers masked, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    names = re.sub(r"\d+", "0", re.sub(r"(?<=[a-z])(?=[A-Z])|_", "-", names)).lower()
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return " ".join(names.split()), is_hidden or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
