"""Induce a site's template from its pages by simple tree matching (Yang 1991; Zhai and Liu, WWW 2005).

The wrapper is a tree of slots. Each page shape is aligned with it in turn, and unmatched nodes are
inserted as new slots. Text that recurs on nearly all of a slot's pages is classified as template.
The content is the subtree whose slots hold the varying text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

from tillroll.llm.html_tree import LAYOUT_TAGS, PROSE_TAGS, TEXT, Node
from tillroll.llm.page_furniture import Page

# Text is constant if it appears on this fraction of a slot's pages. Two pages can suffice, but prose requires more.
CONSTANT_SHARE = 0.9
MIN_EVIDENCE_PAGES = 5

# A slot is treated as rotating boilerplate if at most this fraction of its text is new.
MAX_ROTATING_NOVELTY = 0.2

# Fraction of the varying text a child needs for the content search to descend into it; lower if it has the headline.
DOMINANT_SHARE = 0.7
HEADLINE_SHARE = 0.25

# An element with more children than this is treated as a list of records, even if they are unnamed.
MAX_LAYOUT_CHILDREN = 8

# Weight of one character, divided among the pages that repeat it. Integer weights keep sums order-independent.
CHAR_WEIGHT = 720_720

Shape = tuple[tuple[str, str], tuple["Shape", ...]]

_TEXT_SHAPE: Shape = ((TEXT, ""), ())


class Slot:
    """A node of the wrapper tree, with statistics on the page nodes aligned to it."""

    def __init__(self, label: tuple[str, str]):
        self.label = label
        self.children: list[Slot] = []
        self.pages_with: Counter[str] = Counter()
        self.pages = 0
        self.nodes = 0

    @cached_property
    def varying_chars(self) -> float:
        """The weighted character count of this subtree, with recurring text discounted."""
        own_weight = sum(
            len(text) * CHAR_WEIGHT // num_pages
            for text, num_pages in self.pages_with.items()
        )
        return own_weight + sum(child.varying_chars for child in self.children)

    @cached_property
    def novelty(self) -> float:
        """The fraction of this slot's own text that remains after deduplicating across pages."""
        return sum(map(len, self.pages_with)) / sum(
            len(text) * count for text, count in self.pages_with.items()
        )

    def shape(self) -> Shape:
        """Return the tree of labels, used to align one wrapper with another."""
        return self.label, tuple(child.shape() for child in self.children)

    def paths(self) -> Iterator[list[Slot]]:
        """Yield the path from this slot to itself and to each descendant, in preorder."""
        stack = [[self]]
        while stack:
            path = stack.pop()
            yield path
            stack += [[*path, child] for child in reversed(path[-1].children)]


def simple_tree_matching(
    slot: Slot, shape: Shape, memo: dict
) -> tuple[int, dict[int, Slot]]:
    """Return the size of the maximum matching that preserves order and ancestry, and each matched child's slot.

    The two roots must have the same label. ``memo`` caches the results for subtrees.
    """
    if not (slot.children and shape[1]):
        return 1, {}
    if (key := (slot, id(shape))) in memo:
        return memo[key]
    common_labels = {child.label for child in slot.children} & {
        child[0] for child in shape[1]
    }
    slots = [child for child in slot.children if child.label in common_labels]
    shapes = [
        (index, child)
        for index, child in enumerate(shape[1])
        if child[0] in common_labels
    ]

    scores = [[0] * (len(shapes) + 1)]
    for child in slots:
        prev_row, row = scores[-1], [0]
        for column, (_, child_shape) in enumerate(shapes):
            match_size = (
                simple_tree_matching(child, child_shape, memo)[0]
                if child.label == child_shape[0]
                else 0
            )
            row.append(
                max(row[-1], prev_row[column + 1], prev_row[column] + match_size)
            )
        scores.append(row)

    matches, row, column = {}, len(slots), len(shapes)
    while scores[row][column]:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            matches[shapes[column][0]] = slots[row]
    memo[key] = 1 + scores[-1][-1], matches
    return memo[key]


def extract_page_shape(page: Page) -> tuple[Shape, list[list[Node]]]:
    """Return the page's shape and the page nodes at each position in it, in preorder."""
    child_indices, node_groups = {}, []
    root_shape = _build_shape(page.root, child_indices)
    stack = [(root_shape, [page.root])]
    while stack:
        shape, nodes = stack.pop()
        node_groups.append(nodes)
        child_groups = [(child, []) for child in shape[1]]
        for node in nodes:
            for child in node.children:
                child_groups[child_indices[child]][1].append(child)
        stack += reversed(child_groups)
    return root_shape, node_groups


def align_shapes(shapes: Iterable[Shape]) -> tuple[Slot, dict[Shape, list[Slot]]]:
    """Merge the shapes into a wrapper; return its root and each shape's slots in preorder.

    Input order and duplicates do not affect the result.
    """
    root = Slot(("body", ""))
    largest_first = sorted(set(shapes), key=lambda shape: (-_size(shape), shape))
    return root, {shape: _align_shape(root, shape, {}) for shape in largest_first}


class Template:
    """Separates content from template, given a node-to-slot mapping and the site's number of distinct pages."""

    def __init__(self, node_to_slot: dict[Node, Slot], pages: int):
        self.slot_of = node_to_slot
        self.enough_pages = min(MIN_EVIDENCE_PAGES, max(2, pages / 2))

    def extract(self, page: Page) -> list[str]:
        """Return a page's content blocks. Removes the template nodes from the page's tree in place."""
        article_texts = (
            [node for node in page.article.walk() if node.text] if page.article else []
        )
        constant_chars = sum(
            node.chars
            for node in article_texts
            if self._is_constant(node, MIN_EVIDENCE_PAGES)
        )
        # A mostly constant article is a near-duplicate of other articles, not part of the template.
        is_near_duplicate = 2 * constant_chars > sum(
            node.chars for node in article_texts
        )
        self._remove_template(page.root, page.article, False, is_near_duplicate)
        return [
            node.text
            for subtree in self._content(page)
            for node in subtree.walk()
            if node.text
        ]

    def _is_constant(self, block: Node, min_pages: float) -> bool:
        slot = self.slot_of[block]
        return slot.pages_with[block.text] >= max(
            min_pages, CONSTANT_SHARE * slot.pages
        )

    def _is_template(
        self, block: Node, parent: Node, in_article: bool, is_near_duplicate: bool
    ) -> bool:
        slot = self.slot_of[block]
        is_prose = parent.tag in PROSE_TAGS and not parent.names
        if in_article and (is_prose or parent.tag == "h1"):
            return not is_near_duplicate and self._is_constant(
                block, MIN_EVIDENCE_PAGES
            )
        if (
            slot.pages >= MIN_EVIDENCE_PAGES
            and slot.novelty <= MAX_ROTATING_NOVELTY
            and not in_article
        ):
            return True
        is_varying_prose = is_prose and slot.pages and slot.novelty > 0.6
        return self._is_constant(
            block, MIN_EVIDENCE_PAGES if is_varying_prose else self.enough_pages
        )

    def _remove_template(
        self,
        node: Node,
        article: Node | None,
        in_article: bool,
        is_near_duplicate: bool,
    ) -> bool:
        """Prune template text under ``node`` in place, and return whether any text remains."""
        in_article = in_article or node is article

        def keep_child(child: Node) -> bool:
            if child.text:
                return not self._is_template(child, node, in_article, is_near_duplicate)
            return self._remove_template(child, article, in_article, is_near_duplicate)

        node.children = list(filter(keep_child, node.children))
        return bool(node.children)

    def _content(self, page: Page) -> list[Node]:
        """Find the content nodes by descending into the slots that hold the site's varying text.

        The weights are site-wide, so a short article is still found next to a long teaser.
        """
        node = page.root
        while node.children and not (node is page.article and node.tag != "body"):
            slots = [self.slot_of[child] for child in node.children]
            weights = {
                child: slot.varying_chars / max(slot.nodes, 1)
                for child, slot in zip(node.children, slots)
            }
            titled = [
                child
                for child in weights
                if any(n.tag == "h1" or n is page.article for n in child.walk())
            ]
            best_child = max(titled or weights, key=weights.get)
            min_weight = (HEADLINE_SHARE if titled else DOMINANT_SHARE) * sum(
                weights.values()
            )
            has_article = (
                page.article is not None
                and page.article.tag != "div"
                and page.article in best_child.walk()
            )
            has_peers = (
                not titled
                and _is_record(best_child)
                and any(_is_peer(best_child, child) for child in weights)
            )
            if (
                best_child.tag not in LAYOUT_TAGS
                or has_peers
                or not (has_article or weights[best_child] >= min_weight)
            ):
                start = node.children.index(titled[0]) if titled else 0
                return [
                    child
                    for i, child in enumerate(node.children)
                    if i >= start or child.tag not in LAYOUT_TAGS
                ]
            node = best_child
        return node.children


class Wrapper(Template):
    """A template induced from all of a site's pages in memory. Pages with identical text count once (the first)."""

    def __init__(self, pages: Sequence[Page]):
        page_shapes = [extract_page_shape(page) for page in pages]
        _, slots_by_shape = align_shapes(shape for shape, _ in page_shapes)
        node_to_slot, seen = {}, set()
        for page, (shape, node_groups) in zip(pages, page_shapes, strict=True):
            texts = tuple(node.text for node in page.root.walk() if node.text)
            is_new = texts not in seen
            seen.add(texts)
            for slot, nodes in zip(slots_by_shape[shape], node_groups, strict=True):
                node_to_slot.update(dict.fromkeys(nodes, slot))
                if is_new:
                    slot.pages += 1
                    slot.nodes += len(nodes)
                    slot.pages_with.update({node.text for node in nodes if node.text})
        super().__init__(node_to_slot, len(seen))


def _is_record(node: Node) -> bool:
    """Return whether sibling elements like this one are repeated records rather than distinct layout sections."""
    return bool(node.names) or node.tag not in ("div", "td", "tr", "table")


def _is_peer(node: Node, other: Node) -> bool:
    return other is not node and (other.tag, other.names) == (node.tag, node.names)


def _build_shape(node: Node, child_indices: dict[Node, int]) -> Shape:
    """Return the tree's structure without its text, collapsing repeated records such as paragraphs into one child.

    Fills ``child_indices`` with each node's index among the children of its parent's shape.
    """
    distinct: dict[Shape | Node, tuple[int, Shape]] = {}
    for child in node.children:
        shape = _TEXT_SHAPE if child.text else _build_shape(child, child_indices)
        should_collapse = len(node.children) > MAX_LAYOUT_CHILDREN or _is_record(child)
        child_indices[child] = distinct.setdefault(
            shape if should_collapse else child, (len(distinct), shape)
        )[0]
    return (node.tag, node.names.partition(" ")[0]), tuple(
        shape for _, shape in distinct.values()
    )


def _size(shape: Shape) -> int:
    return 1 + sum(map(_size, shape[1]))


def _align_shape(slot: Slot, shape: Shape, memo: dict) -> list[Slot]:
    """Return the slots of ``shape`` and its descendants in preorder, inserting new slots for unmatched children."""
    _, matches = simple_tree_matching(slot, shape, memo)
    slots, position = [slot], 0
    for index, child in enumerate(shape[1]):
        if index in matches:
            position = slot.children.index(matches[index], position)
        else:
            slot.children.insert(position, Slot(child[0]))
        slots += _align_shape(slot.children[position], child, memo)
        position += 1
    return slots
