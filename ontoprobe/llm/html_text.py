"""Extract the main text of web pages by composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). A node's density is its
characters per tag, penalized for links. The main content is the subtree with the largest sum of child densities,
plus the sibling blocks that reach the minimum density on the path from that subtree to the body.
Markup only weights those densities: a headline boosts its container's sum, while a boilerplate name or a
position outside the page's marked article lowers it.
"""

import math
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame

from ontoprobe.llm.batches import map_texts, to_utf8_bytes
from ontoprobe.llm.corpus import null_to_empty
from ontoprobe.llm.html_furniture import UNLIKELY, is_marked, assign_markup_weights
from ontoprobe.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    ancestors,
    select_subtrees,
    parse_elements,
)

_GROUPING_TAGS = CONTAINER_TAGS - {"td"} | {"dl", "ol", "table", "ul"}
# Multiplier for the density sum of the headline's container, so that a short article can outscore a long notice.
_HEADLINE_WEIGHT = 4
# Minimum link count, and maximum separator characters per link, for a line to count as a navigation bar.
_BAR_LINKS, _BAR_SEPARATOR_CHARS = 3, 5
# Floor for the page's link ratio. Below it, the formula gives a single line nearly the density of a long paragraph.
MIN_LINK_RATIO = 0.1


class PageAnalysis(NamedTuple):
    """Scored ``elements``, the ``path`` from the densest one up to the body, and the minimum density on that path."""

    elements: list[Element]
    path: list[Element]
    threshold: float
    headlines: set[Element]
    focus: set[Element]

    def reaches(self, node: Element, density: float) -> bool:
        """Return whether a density meets the threshold, scaled by the node's weight relative to the densest node."""
        return density * _effective_weight(
            node, self.focus
        ) >= self.threshold * _effective_weight(self.path[0], self.focus)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row of ``page_id``, ``url`` and ``html``, without a shuffle.

    The whole page is parsed, however long, deeply nested or malformed. Character references are decoded, and blocks
    are joined in document order with whitespace collapsed to single spaces. The text is empty if ``html`` is null or
    has no content. Ties between subtrees go to the first. IDs and URLs are passed through, even if null or
    duplicated. Other columns are ignored, whatever their names, and empty input gives an empty result.
    """
    return map_texts(
        pages.select("page_id", "url", null_to_empty("html").alias("text")),
        lambda batch: [
            [
                html_to_main_text(page.decode("utf-8-sig", "replace"))
                for page in to_utf8_bytes(batch)
            ]
        ],
        "text STRING",
    )


def html_to_main_text(html: str) -> str:
    page = analyze_page(html)
    if not page.path[0].density_sum:
        return ""

    def is_excluded(node: Element) -> bool:
        is_likely_boilerplate = node.weight < node.parent.weight and not page.reaches(
            node, node.peak_density
        )
        return (
            not node.weight
            or is_likely_boilerplate
            or (node.density < page.threshold and _is_navigation(node))
        )

    excluded = set(filter(is_excluded, page.elements[1:])).difference(page.path)
    return _render_text(_select_content(page, excluded), excluded)


def analyze_page(html: str) -> PageAnalysis:
    elements = parse_elements(html)
    assign_markup_weights(elements)
    _compute_densities(elements)
    excluded = {node for node in elements if node.weight <= UNLIKELY}
    headlines = _find_headlines(elements, excluded)
    article_scope = _find_article_scope(elements, headlines, excluded)
    path = [
        _find_densest_container(
            elements,
            _map_preceding_headlines(elements, headlines, excluded),
            article_scope,
        )
    ]
    while path[-1].parent:
        path.append(path[-1].parent)
    return PageAnalysis(
        elements, path, min(node.density for node in path), headlines, article_scope
    )


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Compute the paper's composite text density, treating zero counts as 1. Link-only text has density 0."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    link_term = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    text_term = chars / max(link_chars, 1) * tags / max(links, 1)
    return chars / tags * math.log1p(text_term) / math.log(math.log(link_term + math.e))


def _is_navigation(node: Element) -> bool:
    is_nav_bar = (
        node.links >= _BAR_LINKS
        and node.chars - node.link_chars <= _BAR_SEPARATOR_CHARS * node.links
    )
    is_line = node.tag == "p" or (node.tag == "td" and node.chars == node.parent.chars)
    return node.is_mostly_links and (
        node.tag in _GROUPING_TAGS or (is_line and is_nav_bar)
    )


def _compute_densities(elements: list[Element]) -> None:
    """Set each node's density, the peak density in its subtree, and the weighted sum of its children's densities.

    Text directly inside a container also counts as a child.
    """
    link_ratio = max(elements[0].link_chars / max(elements[0].chars, 1), MIN_LINK_RATIO)
    for node in reversed(elements):
        node.density = composite_density(
            node.chars, node.link_chars, node.tags, node.links, link_ratio
        )
        node.peak_density = max(node.peak_density, node.density)
        if node.tag in CONTAINER_TAGS:
            text_densities = (
                composite_density(length, 0, 0, 0, link_ratio)
                for length in node.text_lengths()
            )
            node.density_sum += node.weight * sum(text_densities)
        if node.parent and node.weight:
            node.parent.density_sum += node.weight * _child_contribution(node)
            node.parent.peak_density = max(node.parent.peak_density, node.peak_density)


def _child_contribution(node: Element) -> float:
    """Return the density that a node contributes to its parent's sum.

    A container's own tag is counted too, otherwise the parent of a one-paragraph article would outscore it.
    """
    tags = max(node.tags, 1)
    return node.density * (tags / (tags + 1) if node.tag in CONTAINER_TAGS else 1)


def _effective_weight(node: Element, article_scope: set[Element]) -> float:
    return node.weight * (1 if node in article_scope else UNLIKELY)


def _find_headlines(elements: list[Element], excluded: set[Element]) -> set[Element]:
    """Return the h1 headings, falling back to h2. Linked ones name the site or another page, so they are skipped."""
    candidates = {
        node
        for node in elements
        if node.tag in ("h1", "h2") and not node.is_mostly_links
    } - excluded
    return {node for node in candidates if node.tag == "h1"} or candidates


def _map_preceding_headlines(
    elements: list[Element], headlines: set[Element], excluded: set[Element]
) -> dict[Element, Element]:
    """Map each node without an opening heading to the headline directly before it, which may be inside a wrapper."""
    headline_by_wrapper = {node: node for node in headlines}
    for node in reversed(elements):
        if (
            node in headline_by_wrapper
            and node.parent
            and not _has_content_beyond_heading(node.parent, headline_by_wrapper[node])
        ):
            headline_by_wrapper[node.parent] = headline_by_wrapper[node]
    preceding_headlines, last_child = {}, {}
    for node in elements:
        if node.chars and node not in excluded:
            if (
                prev_sibling := last_child.get(node.parent)
            ) in headline_by_wrapper and not node.opening_heading():
                preceding_headlines[node] = headline_by_wrapper[prev_sibling]
            last_child[node.parent] = node
    return preceding_headlines


def _has_content_beyond_heading(node: Element, heading: Element) -> bool:
    """Return whether a node contains more than its heading and a short byline or date."""
    return node.chars > 2 * heading.chars


def _find_article_scope(
    elements: list[Element], headlines: set[Element], excluded: set[Element]
) -> set[Element]:
    """Return the nodes inside the article identified by markup or by the page title, falling back to all nodes.

    A marked container qualifies if it is the innermost one around a headline, or the only one on a page without an
    h1 headline.
    """
    containers = [
        node for node in elements if node.tag in CONTAINER_TAGS and node not in excluded
    ]
    headline_ancestors = ancestors(
        elements,
        lambda node: node in headlines or (node.tag == "h1" and node not in excluded),
    )
    marked = {
        node for node in containers if is_marked(node) and node.chars > node.link_chars
    }
    marked = marked & headline_ancestors or marked
    marked -= ancestors(elements, {node.parent for node in marked}.__contains__)
    if marked & headline_ancestors or (
        len(marked) == 1 and all(node.tag != "h1" for node in headlines)
    ):
        return select_subtrees(elements, marked.__contains__)
    scope_root = (
        _find_container_by_title(
            containers, elements[0].attributes.get("title", ""), excluded
        )
        or elements[0]
    )
    return select_subtrees(elements, lambda node: node is scope_root)


def _find_container_by_title(
    containers: list[Element], title: str, excluded: set[Element]
) -> Element | None:
    """Return the only container with a headline and paragraphs, if that headline makes up most of the page title.

    If another container has more paragraphs, this one may be just the article header, so density decides instead.
    """
    paragraph_counts = {
        node: sum(child.tag == "p" for child in node.child_elements())
        for node in containers
    }
    candidates = [
        node
        for node in containers
        if paragraph_counts[node] and node.has_child("h1", "h2")
    ]
    if len(candidates) != 1 or paragraph_counts[candidates[0]] < max(
        paragraph_counts.values()
    ):
        return None
    headline = _render_text(
        [
            child
            for child in candidates[0].child_elements()
            if child.tag in ("h1", "h2")
        ][:1],
        excluded,
    )
    return (
        candidates[0] if 2 * len(headline) > len(title) and headline in title else None
    )


def _find_densest_container(
    elements: list[Element],
    preceding_headlines: dict[Element, Element],
    article_scope: set[Element],
) -> Element:
    """Return the container with the largest density sum, boosting those that contain or follow an h1."""
    candidates = [node for node in elements if node.tag in CONTAINER_TAGS]

    def is_headed_by(node: Element, heading: Element) -> bool:
        return (
            heading.tag == "h1"
            and node.parent is not None
            and _has_content_beyond_heading(node, heading)
        )

    after_headline = {
        node
        for node, headline in preceding_headlines.items()
        if is_headed_by(node.parent, headline)
    }
    with_paragraphs = (node for node in candidates if node.has_child("p"))
    with_headline = {
        node
        for node in with_paragraphs
        if any(is_headed_by(node, child) for child in node.child_elements())
    }
    boosted = with_headline | after_headline | {node.parent for node in after_headline}

    def score_container(node: Element) -> float:
        return (
            node.density_sum
            * (_HEADLINE_WEIGHT if node in boosted else 1)
            * (1 if node in article_scope else UNLIKELY)
        )

    return max(candidates, key=score_container)


def _select_content(page: PageAnalysis, excluded: set[Element]) -> list[Element | str]:
    """Return the densest subtree plus, at each ancestor level, the siblings that belong to the same article."""
    if len(page.path) == 1 and page.path[0].has_child("p"):
        return _trim_boilerplate_edges(page.path[0].children, page.threshold)
    headline_ancestors = ancestors(page.elements, page.headlines.__contains__)
    before, after = [], []
    for node in page.path[:-1]:
        siblings = node.parent.children
        node_index = siblings.index(node)
        first, last = (
            (0, len(siblings))
            if node.parent.tag == "article"
            else _find_sibling_range(
                node_index, node, page, headline_ancestors, excluded
            )
        )
        before += [" ", *reversed(siblings[first:node_index])]
        after += [" ", *siblings[node_index + 1 : last + 1]]
    return [*reversed(before), page.path[0], *after]


def _find_sibling_range(
    node_index: int,
    node: Element,
    page: PageAnalysis,
    headline_ancestors: set[Element],
    excluded: set[Element],
) -> tuple[int, int]:
    """Return the indices of the first and last siblings to include with a node on the path.

    The range starts at the headline and ends at the last block that meets the threshold. Among layout regions, that
    block must also be similar to the node, or directly follow a headline with only a lead paragraph.
    """
    children = [
        (i, child)
        for i, child in enumerate(node.parent.children)
        if isinstance(child, Element) and child.chars
    ]
    siblings = {i: child for i, child in children if child not in excluded}
    is_region = _is_layout_region(node, page.path[-1], excluded)
    after_lead_index = (
        next((i for i in siblings if i > node_index), None)
        if node in headline_ancestors and _is_lead_paragraph(node)
        else None
    )

    def should_include(index: int, sibling: Element) -> bool:
        is_dense = page.reaches(sibling, _child_contribution(sibling))
        is_similar = _are_similar_elements(sibling, node)
        return (
            is_dense and (is_similar or index == after_lead_index)
            if is_region
            else is_dense or is_similar
        )

    content_indices = [
        i
        for i, sibling in siblings.items()
        if i == node_index or should_include(i, sibling)
    ]
    has_h1 = any(headline.tag == "h1" for headline in islice(page.headlines, 1))
    headline_indices = [
        i
        for i, sibling in siblings.items()
        if i <= node_index and sibling in headline_ancestors
    ]
    if is_region or not has_h1:
        prev_index = max((i for i, _ in children if i < node_index), default=None)
        headline_indices = [
            i
            for i in headline_indices
            if i in content_indices
            or (
                i == prev_index
                and node not in headline_ancestors
                and not node.opening_heading()
            )
        ]
    first, last = (
        min(
            headline_indices
            if headline_indices and has_h1
            else headline_indices + content_indices
        ),
        content_indices[-1],
    )
    if first < last and not is_region:
        container_indices = [
            i for i, sibling in siblings.items() if sibling.tag in CONTAINER_TAGS
        ]
        last = (
            min(
                (i for i in container_indices if i > last),
                default=len(node.parent.children),
            )
            - 1
        )
        first = (
            first
            if headline_indices and has_h1
            else max((i for i in container_indices if i < first), default=-1) + 1
        )
    return first, last


def _is_layout_region(node: Element, body: Element, excluded: set[Element]) -> bool:
    """Return whether the node's parent is a layout element: the body, a table, or a full-page wrapper with menus."""
    parent = node.parent
    if parent is body or node.tag in ("td", "tr"):
        return not _is_paragraph_row(node)
    menus = (
        child for child in parent.child_elements() if child in excluded and child.links
    )
    return parent.chars == body.chars and not is_marked(parent) and any(menus)


def _is_lead_paragraph(node: Element) -> bool:
    child_tags = [
        child.tag
        for child in node.child_elements()
        if child.chars and child.tag not in HEADING_TAGS
    ]
    return child_tags == ["p"]


def _is_paragraph_row(node: Element) -> bool:
    """Return whether the node is a table row with a single paragraph, as when a table lays out body text."""
    cells = (
        [cell for cell in node.child_elements() if cell.chars]
        if node.tag == "tr"
        else []
    )
    return (
        len(cells) == 1
        and sum(
            child.tag in BLOCK_TAGS
            for child in cells[0].child_elements()
            if child.chars
        )
        <= 1
    )


def _trim_boilerplate_edges(
    children: list[Element | str], threshold: float
) -> list[Element | str]:
    """Trim an article directly in the body to its first and last text lines, dropping low-density outer regions."""

    def is_text(child: Element | str) -> bool:
        if isinstance(child, str):
            return any(map(str.isalnum, child))
        if child.tag in CONTAINER_TAGS or child.tag == "address":
            return child.density >= threshold or child.has_child("h1")
        return child.tag == "p" or child.chars > child.link_chars

    def find_line_boundary(index: int, step: int) -> int:
        while 0 <= index + step < len(children) and not (
            is_block[index] or is_block[index + step]
        ):
            index += step
        return index

    is_block = [
        isinstance(child, Element) and child.tag in BLOCK_TAGS for child in children
    ]
    text_indices = [i for i, child in enumerate(children) if is_text(child)]
    return children[
        find_line_boundary(text_indices[0], -1) : find_line_boundary(
            text_indices[-1], 1
        )
        + 1
    ]


def _are_similar_elements(left: Element, right: Element) -> bool:
    """Return whether both elements are sections, or share the same tag and class."""
    is_same_tag = left.tag == right.tag != "td" and not (
        is_marked(left) or is_marked(right)
    )
    return is_same_tag and (
        left.tag == "section"
        or left.attributes.get("class", 0) == right.attributes.get("class")
    )


def _render_text(content: list[Element | str], excluded: set[Element]) -> str:
    parts, stack = [], content[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        else:
            separator = [" "] if node.tag in BLOCK_TAGS else []
            stack += (
                separator
                if node in excluded
                else [*separator, *reversed(node.children), *separator]
            )
    return " ".join("".join(parts).split())
