"""Main content extraction from web pages using composite text density.

Each node gets a density (characters per tag, penalized for links) and the sum of its children's
densities. The subtree with the largest sum is the core of the article. Neighbouring nodes are
included if they reach a threshold of half the lowest density on the path from the body to the core.
Elements that the page marks as boilerplate, such as menus and comments, are removed first.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011).
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from lanegauge.llm.html_blocks import HEADING_TAGS, Node, parse_blocks

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_DISCUSSION_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _DISCUSSION_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts alert announcement aside banner breadcrumb
    breadcrumbs consent cookie cookies copyright disclaimer foot footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice notices pagination paywall popular popup promo
    promotion rail recommended related share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget widgets""".split()
)
# Qualified class names such as "has-sidebar" or "tag-social" do not describe the element's role.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements that hold a fragment of prose, and so are never the whole article.
_PROSE_TAGS = HEADING_TAGS | {
    "",
    *"blockquote dd dl dt figcaption figure li ol p pre table ul".split(),
}
# When selecting the core, prose scores higher than containers, especially after a title or inside
# an element marked as main content.
_PROSE_BONUS = 1
_TITLED_BONUS = 9
_DECLARED_FACTOR = 4
_MIN_CORE_SHARE = 0.2
_LINK_LIST_SHARE = 0.7


@dataclass
class _NodeStats:
    chars: int
    link_chars: int
    links: int
    tags: float
    density: float = 0.0
    density_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars``.

    The text is empty if the HTML is null or has no article. There is one output row per input row.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "") for page in batch], pa.string()
        )

    extracted = pages.select("page_id", "url", extract("html").alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(page: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed."""
    nodes = _remove_boilerplate(parse_blocks(page.removeprefix("\ufeff")))
    stats = _compute_node_stats(nodes)
    declared_content = set(_iter_matching_subtrees(nodes, _is_content_element))
    after_title = set(_find_nodes_after_title(nodes))

    def score_node(node: Node) -> float:
        bonus = sum(
            stats[child].density
            * (_TITLED_BONUS if child in after_title else _PROSE_BONUS)
            for child in node.children
            if child.tag in _PROSE_TAGS
        )
        return (stats[node].density_sum + bonus) * (
            _DECLARED_FACTOR if node in declared_content else 1
        )

    core = max((node for node in nodes if node.tag not in _PROSE_TAGS), key=score_node)
    path = list(_iter_self_and_ancestors(core))
    threshold = min(stats[node].density for node in path) / 2
    article = next((node for node in path if node.tag == "article"), None)
    content_roots = (
        {article}
        if article
        else {core, *_find_content_siblings(path, stats, threshold, declared_content)}
    )

    def is_link_list(node: Node) -> bool:
        node_stats = stats[node]
        return (
            node_stats.links > 1
            and node_stats.link_chars >= _LINK_LIST_SHARE * node_stats.chars
        )

    content = list(_iter_matching_subtrees(nodes, content_roots.__contains__))
    nodes_with_prose = _with_ancestors(
        node
        for node in content
        if node.pieces and node.links < 2 and node.parent.tag in ("h1", "p")
    )
    link_lists = set(
        _iter_matching_subtrees(
            content, lambda node: is_link_list(node) and node not in nodes_with_prose
        )
    )
    lines = (
        " ".join("".join(node.pieces).split())
        for node in content
        if node not in link_lists
    )
    return "\n".join(filter(None, lines))


def _compute_node_stats(nodes: list[Node]) -> dict[Node, _NodeStats]:
    """Compute counts and densities for each node.

    A block counts as one tag. A link counts fractionally, by the linked share of its text node.
    """
    stats = {}
    for node in nodes:
        chars = len("".join(node.pieces).strip())
        tags = node.links * node.link_chars / max(chars, 1)
        stats[node] = _NodeStats(chars, node.link_chars, node.links, tags)
    for node in reversed(nodes[1:]):
        node_stats = stats[node]
        parent_stats = stats[node.parent]
        parent_stats.chars += node_stats.chars
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.links += node_stats.links
        parent_stats.tags += node_stats.tags + bool(node.tag)
    body_stats = stats[nodes[0]]
    page_link_ratio = max(body_stats.link_chars, 1) / max(body_stats.chars, 1)
    for node in nodes:
        node_stats = stats[node]
        node_stats.density = _composite_density(node_stats, page_link_ratio)
        if node.parent:
            stats[node.parent].density_sum += node_stats.density
    return stats


def _composite_density(stats: _NodeStats, page_link_ratio: float) -> float:
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    non_link_chars = max(stats.chars - stats.link_chars, 1)
    link_penalty = (
        stats.chars / non_link_chars * stats.link_chars + page_link_ratio * stats.chars
    )
    text_link_ratio = (
        stats.chars / max(stats.link_chars, 1) * max(tags / max(stats.links, 1), 1)
    )
    # The e ** e offset keeps the logarithm's base away from 1 on pages with very few links.
    return (
        stats.chars
        / tags
        * math.log(1 + text_link_ratio, math.log(link_penalty + math.e**math.e))
    )


def _find_nodes_after_title(nodes: list[Node]) -> Iterator[Node]:
    """Yield the siblings that follow an ``h1``, and the children of its next sibling."""
    for parent in {node.parent for node in nodes if node.tag == "h1"}:
        _, *following = dropwhile(lambda child: child.tag != "h1", parent.children)
        yield from following
        yield from following[0].children if following else ()


def _find_content_siblings(
    path: list[Node],
    stats: dict[Node, _NodeStats],
    threshold: float,
    declared_content: set[Node],
) -> Iterator[Node]:
    """Yield the title and any siblings along ``path`` that continue the core's content.

    Nodes in the same container as both the title and the core need not be dense. Outside that
    container, only following siblings with matching styling can be included.
    """
    min_score = _MIN_CORE_SHARE * stats[path[0]].density_sum

    def get_style_signature(node: Node) -> tuple:
        densest_child = max(
            node.children, key=lambda child: stats[child].density, default=node
        )
        return node.tag, node.attributes.get(
            "class", node.tag == "section" or densest_child.tag
        )

    title_found = any(child.tag == "h1" for child in path[0].children)
    for node in path[:-1]:
        siblings, title = node.parent.children, None
        index = siblings.index(node)
        if title_found:
            siblings = siblings[index:]
        else:
            while index and not title:
                index -= 1
                candidates = (siblings[index], *siblings[index].children)
                title = next(
                    (candidate for candidate in candidates if candidate.tag == "h1"),
                    None,
                )
            siblings = siblings[index:]
        in_title_container = title in siblings and node.parent is not path[-1]
        in_content = in_title_container or (
            node.parent in declared_content and not title_found
        )
        is_styled = node.tag == "section" or "class" in node.attributes
        signature = get_style_signature(node)
        for sibling in siblings:
            sibling_stats = stats[sibling]
            is_dense = (
                sibling_stats.density >= threshold
                and max(sibling_stats.density, sibling_stats.density_sum) >= min_score
            )
            if sibling.tag in _PROSE_TAGS:
                include = in_content or (is_dense and not title_found)
            elif is_styled:
                include = get_style_signature(sibling) == signature and (
                    in_content or is_dense
                )
            else:
                include = (
                    get_style_signature(sibling) == signature
                    and is_dense
                    and not title_found
                )
            if include and sibling is not node:
                yield sibling
        if title:
            title_found = True
            yield title


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove subtrees marked as boilerplate, except for wrappers around the article.

    By HTML convention, an ``article`` nested in another is treated as a comment on it.
    """
    declared_content = set(_iter_matching_subtrees(nodes, _is_content_element))
    paragraph_parents = {node.parent for node in nodes if node.tag == "p"} - {nodes[0]}
    article_nodes = set(
        _iter_matching_subtrees(
            nodes, lambda node: node.tag == "article" and node in paragraph_parents
        )
    )
    flagged = {
        node
        for node in nodes
        if (node.tag == "article" and node.parent in article_nodes)
        or (
            node.tag
            and _is_boilerplate(
                node, node in declared_content or node.parent in paragraph_parents
            )
        )
    }
    discussion = set(
        _iter_matching_subtrees(
            nodes, lambda node: node in flagged and _is_discussion(node)
        )
    )
    landmarks = [
        node for node in nodes if _is_content_element(node) and node not in discussion
    ]
    boilerplate = set(_iter_matching_subtrees(nodes, flagged.__contains__))
    if not landmarks or boilerplate.issuperset(landmarks):
        stats = _compute_node_stats(nodes)
        half_page_chars = stats[nodes[0]].chars / 2
        headings = [node for node in nodes if node.tag == "h1"]
        wrappers = {
            node
            for node in _with_ancestors(landmarks or headings)
            if (landmarks or node.tag in ("div", "form", "section"))
            and stats[node].chars > half_page_chars
            and stats[node].link_chars < half_page_chars
        }
        flagged -= wrappers | _with_ancestors(
            node for node in landmarks if node.tag == "main"
        )
        boilerplate = set(_iter_matching_subtrees(nodes, flagged.__contains__))
    for parent in {node.parent for node in flagged}:
        parent.children = [child for child in parent.children if child not in flagged]
    return [node for node in nodes if node not in boilerplate]


def _is_boilerplate(node: Node, in_content: bool) -> bool:
    if (
        node.tag in _BOILERPLATE_TAGS
        or node.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    words = _extract_name_words(node)
    in_article = in_content or not words.isdisjoint(
        ("article", "entry", "post", "story")
    )
    is_header = node.tag == "header" or "header" in words
    return (is_header and not in_article) or not words.isdisjoint(_BOILERPLATE_WORDS)


def _is_discussion(node: Node) -> bool:
    return not _extract_name_words(node).isdisjoint(_DISCUSSION_WORDS)


def _extract_name_words(node: Node) -> set[str]:
    if not node.attributes:
        return set()
    names = (
        f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}".split()
    )
    tokenized = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized
        if _QUALIFIERS.isdisjoint(words[:-1])
        for word in words
    }


def _is_content_element(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def _iter_matching_subtrees(
    nodes: Iterable[Node], predicate: Callable[[Node], bool]
) -> Iterator[Node]:
    """Yield matching nodes and their descendants. ``nodes`` must be in document order."""
    matched = set()
    for node in nodes:
        if node.parent in matched or predicate(node):
            matched.add(node)
            yield node


def _with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited: set[Node] = set()
    for node in nodes:
        for ancestor in _iter_self_and_ancestors(node):
            if ancestor in visited:
                break
            visited.add(ancestor)
    return visited


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
