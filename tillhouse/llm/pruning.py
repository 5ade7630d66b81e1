"""Identify a page's noisy branches from the importance of their nodes in the site's style tree.

The main branch is the one whose paragraphs have the highest information score: characters times importance.
Other branches are scored relative to it, so articles are retained even when a site duplicates them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from tillhouse.llm.page_tree import PROSE_TAGS

# A node's presentation score has weight 1 - ATTENUATION^styles in its importance, capped at MAX_PRESENTATION_SHARE.
ATTENUATION, MAX_PRESENTATION_SHARE = 0.9, 0.3
# Information floor for duplicated text, so that length breaks the tie when all branches are duplicated.
MIN_INFORMATION = 0.05
# A sibling of the main branch continues the article if it has at least this share of the main branch's information.
CONTINUATION_SHARE = 0.5


class SiteNode(NamedTuple):
    """A page node with its site-level statistics. ``chars`` and ``plain_chars`` are per-page means."""

    path: int
    parent: int
    tag: str
    is_furniture: bool
    is_classed: bool
    pages: int
    styles: int
    presentation: float
    content: float
    chars: float
    plain_chars: float


def find_noisy_paths(
    nodes: Sequence[SiteNode], layout_pages: int, min_importance: float
) -> list[int]:
    """Return the paths whose direct text should be removed from the ``layout_pages`` pages sharing these nodes.

    ``nodes`` must list parents first. Within the main branch, plain prose is always kept because articles also
    repeat phrases, and other branches are kept if they meet the importance threshold. Outside it, a branch must
    meet the threshold and also be a headline or a continuation of the article.
    """
    boilerplate_mask = _flag_boilerplate(nodes)
    importance = _branch_importance(nodes, boilerplate_mask)
    information = _paragraph_information(nodes, boilerplate_mask)
    best_index = max(range(len(nodes)), key=information.__getitem__)
    ancestors = [best_index]
    while ancestors[-1]:
        ancestors.append(nodes[ancestors[-1]].parent)
    main_index = next(
        (index for index in ancestors if nodes[index].tag == "article"), best_index
    )
    # Content also repeated in the site's other layouts is template text, even if the page has nothing else.
    is_template = (
        importance[best_index] < MIN_INFORMATION
        and nodes[best_index].pages > layout_pages
    )
    if (
        not information[best_index]
        or is_template
        and nodes[main_index].tag not in ("article", "main")
    ):
        return [node.path for node in nodes]

    threshold = min_importance * importance[best_index]
    ancestor_set = set(ancestors)
    content_indices, noisy_paths = set(), []
    for index, node in enumerate(nodes):
        is_important = importance[index] >= threshold and not node.is_furniture
        if (
            index == main_index
            or index in ancestor_set
            and node.parent in content_indices
        ):
            is_content = True
        elif node.parent in content_indices:
            is_content = not boilerplate_mask[index] and (
                is_important or node.tag in PROSE_TAGS and not node.is_classed
            )
        else:
            is_continuation = (
                node.parent == nodes[main_index].parent
                and information[index] >= CONTINUATION_SHARE * information[best_index]
            )
            is_content = (
                is_important and is_continuation and nodes[main_index].tag != "article"
            )
        if is_content:
            content_indices.add(index)
        elif not (
            node.tag == "h1"
            and _is_headline(nodes, index, threshold, content_indices, ancestor_set)
        ):
            noisy_paths.append(node.path)
    return noisy_paths


def _flag_boilerplate(nodes: Sequence[SiteNode]) -> list[bool]:
    """Flag nodes in boilerplate subtrees, ignoring markers on wrappers around the page's main element or title."""
    contains_main_or_title = [node.tag in ("main", "h1") for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        contains_main_or_title[nodes[index].parent] |= contains_main_or_title[index]
    boilerplate_mask = [False]
    for index, node in enumerate(nodes[1:], 1):
        is_wrapper = contains_main_or_title[index] and node.tag in (
            "article",
            "div",
            "form",
            "main",
            "section",
        )
        boilerplate_mask.append(
            boilerplate_mask[node.parent] or node.is_furniture and not is_wrapper
        )
    return boilerplate_mask


def _branch_importance(
    nodes: Sequence[SiteNode], boilerplate_mask: Sequence[bool]
) -> list[float]:
    """Compute importance bottom-up from each node's presentation and the length-weighted scores of its text and children."""
    chars = [
        0.0 if is_boilerplate else node.chars
        for node, is_boilerplate in zip(nodes, boilerplate_mask)
    ]
    weighted_scores = [length * node.content for node, length in zip(nodes, chars)]
    parents = {node.parent for node in nodes}
    importance = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        if chars[index]:
            share = (
                min(1 - ATTENUATION**node.styles, MAX_PRESENTATION_SHARE)
                if index in parents
                else 0.0
            )
            importance[index] = (
                share * node.presentation
                + (1 - share) * weighted_scores[index] / chars[index]
            )
        if index:
            chars[node.parent] += chars[index]
            weighted_scores[node.parent] += chars[index] * importance[index]
    return importance


def _paragraph_information(
    nodes: Sequence[SiteNode], boilerplate_mask: Sequence[bool]
) -> list[float]:
    """Sum the information scores of each container's direct text, prose and lists."""
    parents = {node.parent for node in nodes}
    containers, information = [], [0.0] * len(nodes)
    for index, node in enumerate(nodes):
        is_unnamed_leaf = (
            node.tag == "div" and not node.is_classed and index not in parents
        )
        is_prose = (
            node.tag in ("ul", "ol", "dl")
            or node.tag in PROSE_TAGS
            and not (node.tag == "td" and index in parents)
        )
        containers.append(
            containers[node.parent] if is_prose or is_unnamed_leaf else index
        )
        if not boilerplate_mask[index]:
            information[containers[index]] += max(
                node.chars * node.content, node.plain_chars * MIN_INFORMATION
            )
    return information


def _is_headline(
    nodes: Sequence[SiteNode],
    index: int,
    threshold: float,
    content_indices: set[int],
    ancestors: set[int],
) -> bool:
    """Return whether an ``h1`` outside the article body is the article title rather than the site title."""
    heading, in_boilerplate = nodes[index], False
    while index not in content_indices and index not in ancestors:
        in_boilerplate = in_boilerplate or nodes[index].is_furniture
        index = nodes[index].parent
    if in_boilerplate and not (
        index in content_indices and nodes[index].tag in ("article", "main")
    ):
        return False
    return heading.content >= threshold and heading.plain_chars > 0
