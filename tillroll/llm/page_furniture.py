"""Markup-based boilerplate removal and article detection.

Ads, teasers and reader comments vary from page to page just as the article does, so alignment
cannot distinguish them from it. They are identified by tags, names and link density instead.
"""

import re
from dataclasses import dataclass
from functools import cache

from tillroll.llm.html_tree import LAYOUT_TAGS, Node, flatten, parse

BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())

# Words in a class, id or role that mark menus, footers, sidebars, notices, ads, forms and reader comments.
BOILERPLATE_WORDS = """
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    footer foot contentinfo copyright sidebar complementary related recommended share sharing social
    cookie cookies consent gdpr notice alert popup modal dialog banner
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    newsletter subscribe signup login search comment comments commentlist reply replies discussion
""".split()

MAX_LINK_DENSITY = 0.7

# A name such as 'has-sidebar' or 'tag-social' describes the page, not the element.
_BOILERPLATE = re.compile(
    rf"(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)\b(?:{'|'.join(BOILERPLATE_WORDS)})\b"
)
_INLINE_BOILERPLATE = re.compile(
    r"\b(?:ads?|advert\w*|sponsored|sr-only|screen-reader-text|skip-link)\b"
)
_HEADER = re.compile(r"\b(?:header|masthead)\b")


@dataclass(frozen=True)
class Page:
    """A page's DOM tree with markup-identified boilerplate removed, and its likely article element, if any."""

    root: Node
    article: Node | None

    @classmethod
    def read(cls, html: str) -> "Page":
        """Parse a page. The article's ancestors are kept even if they look like boilerplate, e.g. a page-wide form."""
        root = parse(html, _INLINE_BOILERPLATE)
        path = _find_article_path(root)
        article = path[-1] if path else None
        _remove_boilerplate(root, set(path), article)
        flatten(root, article)
        return cls(root, article)


def _has_boilerplate_markup(node: Node) -> bool:
    return node.tag in BOILERPLATE_TAGS or bool(
        node.names and _BOILERPLATE.search(node.names)
    )


def _is_header(node: Node) -> bool:
    return node.tag == "header" or bool(node.names and _HEADER.search(node.names))


def _score_article_candidate(
    node: Node, page_chars: int, is_boilerplate: bool, in_boilerplate: bool
) -> int:
    non_link_chars = node.chars - node.link_chars
    has_headline = any(child.tag == "h1" for child in node.children)
    if node.tag == "article" and (has_headline or not is_boilerplate):
        return (
            (2 * has_headline if 2 * non_link_chars >= page_chars else 0)
            if in_boilerplate
            else 4 + has_headline
        )
    if node.tag == "main":
        return 3
    has_headline_and_body = (
        has_headline and len(node.children) > 1 and not _is_header(node)
    )
    return int(
        has_headline_and_body
        and (2 if in_boilerplate or is_boilerplate else 4) * non_link_chars
        >= page_chars
    )


def _find_article_path(root: Node) -> list[Node]:
    """Return the path from the root to the highest-scoring article candidate, or an empty list if there is none."""
    best_rank, path_node, parents = (0, 0), None, {}
    stack = [(root, None, False)]
    while stack:
        node, parent, in_boilerplate = stack.pop()
        parents[node] = parent
        is_boilerplate = _has_boilerplate_markup(node) or _is_header(node)
        score = _score_article_candidate(
            node, root.chars - root.link_chars, is_boilerplate, in_boilerplate
        )
        if score and (rank := (score, node.chars - node.link_chars)) > best_rank:
            best_rank, path_node = rank, node
        in_boilerplate = in_boilerplate or is_boilerplate
        stack += [
            (child, node, in_boilerplate)
            for child in reversed(node.children)
            if child.tag in LAYOUT_TAGS
        ]
    path = []
    while path_node:
        path.append(path_node)
        path_node = parents[path_node]
    return path[::-1]


def _remove_boilerplate(root: Node, path: set[Node], article: Node | None) -> None:
    @cache
    def find_headline_containers() -> set[Node]:
        containers = set()
        for node in reversed(list(article.walk())):
            if node.tag == "h1" or not containers.isdisjoint(node.children):
                containers.add(node)
        return containers

    def is_boilerplate(child: Node, in_article: bool) -> bool:
        if _has_boilerplate_markup(child) or (_is_header(child) and not in_article):
            return True
        may_be_menu = (child.tag in LAYOUT_TAGS or child.tag == "ul") and (
            child.names or not in_article
        )
        is_menu = may_be_menu and child.link_chars > MAX_LINK_DENSITY * child.chars
        return is_menu and not (in_article and child in find_headline_containers())

    stack = [(root, root is article)]
    while stack:
        node, in_article = stack.pop()
        node.children = [
            child
            for child in node.children
            if child.text or child in path or not is_boilerplate(child, in_article)
        ]
        for child in node.children:
            if len(child.children) > 1 or (
                child.children and not child.children[0].text
            ):
                stack.append((child, in_article or child is article))
