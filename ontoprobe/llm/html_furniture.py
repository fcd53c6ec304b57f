"""Detect boilerplate from HTML markup, expressed as a weight on each element's density.

Elements that HTML itself defines as navigation, peripheral or hidden content get zero weight. A class name or id is
only a hint, so it lowers the weight, and density decides whether the element is kept.
"""

import re

from ontoprobe.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    ancestors,
    select_subtrees,
)

# Weights for a clear boilerplate name such as "ad-slot", and for an ambiguous one such as "side-effects".
UNLIKELY, DOUBTFUL = 0.01, 0.8

# The tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer header label menu nav".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = "comment comments disqus replies reply".split()
_BOILERPLATE_WORDS = _COMMENT_WORDS + (
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright foot footer gdpr header masthead menu modal nav navigation newsletter notice pager pagination "
    "popup promo related share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
# Prefixes and suffixes that combine with a boilerplate word, as in "site-footer" and "commentlist".
_POSITION_PREFIXES = "bottom global inline left main page right site top".split()
_COMPONENT_SUFFIXES = (
    "area articles banner bar block box buttons container content form links list message panel posts section slot "
    "stories text unit widget wrap wrapper".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    rf"(?:{'|'.join(_POSITION_PREFIXES)})?({'|'.join(_BOILERPLATE_WORDS)})(?:{'|'.join(_COMPONENT_SUFFIXES)})?"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A name such as "has-sidebar" or "tag-social" describes the surrounding layout or the topic, not the element's role.
_LAYOUT_NAME_PATTERN = re.compile(
    r"\b(?:has|no|with|without|category|tag|content[-_]sidebar)[-_]\S*"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_TABLE_PART_TAGS = frozenset("caption tbody tfoot th thead tr".split())
# Headings and labels that identify a section as boilerplate, or as a possible comment thread.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies)(?: \(\d+\))?:?|\d+ responses?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
_THREAD_HEADING_PATTERN = re.compile(
    r"(?:join the )?(?:conversation|discussion|feedback|responses)(?: \(\d+\))?:?", re.I
)
_MAX_BYLINE_CHARS = 50
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_marked(node: Element) -> bool:
    """Return whether the node is marked up as an article or as the page's main content."""
    tag_and_role = node.tag, node.attributes.get("role")
    return (
        "article" in tag_and_role
        or "main" in tag_and_role
        or node.attributes.get("itemprop") == "articleBody"
    )


def assign_markup_weights(elements: list[Element]) -> None:
    """Set each node's ``weight`` to its own weight times its parent's. Article wrappers use 1, regardless of name."""
    body = elements[0]
    title_ancestors = ancestors(elements, lambda node: node.tag in ("h1", "main"))
    headline_ancestors = ancestors(elements, lambda node: node.tag in ("h1", "h2"))
    wrappers = ancestors(
        elements, lambda node: node in title_ancestors and is_marked(node)
    )
    in_main_content = select_subtrees(elements, is_marked)
    in_article = select_subtrees(
        elements, lambda node: node.tag == "article" and node in title_ancestors
    )
    in_code = select_subtrees(elements, lambda node: node.tag in ("code", "pre"))
    in_heading = select_subtrees(elements, lambda node: node.tag in HEADING_TAGS)
    paragraph_parents = {node.parent for node in elements if node.tag == "p"} - {body}

    def is_article_header(node: Element) -> bool:
        words = {node.tag}.union(*_tokenize_names(node))
        is_beside_text = node.parent in paragraph_parents and not node.links
        is_header = any("header" in word for word in words)
        return is_header and (
            node in in_main_content
            or is_beside_text
            or not _ARTICLE_WORDS.isdisjoint(words)
        )

    def compute_node_weight(node: Element) -> float:
        if node in wrappers or node in in_code:
            return 1
        # In HTML semantics, a nested article is a comment on the outer article.
        if node.tag == "article" and node.parent in in_article:
            return 0
        if (
            node.tag in CONTAINER_TAGS
            and node not in title_ancestors
            and _is_labeled_boilerplate(node, node in headline_ancestors)
        ):
            return 0
        weight = (
            0
            if _has_boilerplate_markup(node)
            else 1 if node in in_heading else _name_weight(node)
        )
        if weight == 1:
            return 1
        text_ratio = (
            0
            if node.tag == "header" or node.is_mostly_links
            else node.chars / max(body.chars, 1)
        )
        has_main_text = text_ratio > 0.5 and (
            node in title_ancestors or (weight and not _has_comment_name(node))
        )
        if node not in headline_ancestors:
            return 1 if has_main_text and body not in headline_ancestors else weight
        is_title_block = is_article_header(node) or (
            node in title_ancestors and node in in_article
        )
        return (
            1
            if text_ratio == 1
            or is_title_block
            or (
                has_main_text
                and (node in title_ancestors or body not in title_ancestors)
            )
            else weight
        )

    for node in elements[1:]:
        node.weight = node.parent.weight and node.parent.weight * compute_node_weight(
            node
        )


def _has_boilerplate_markup(node: Element) -> bool:
    attributes = node.attributes
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(
        node.tag in _BOILERPLATE_TAGS
        or is_hidden
        or attributes.get("role") in _BOILERPLATE_ROLES
    )


def _tokenize_names(node: Element) -> list[list[str]]:
    """Split each name in the ``class``, ``id`` and ``itemprop`` attributes into lowercase words."""
    names = _LAYOUT_NAME_PATTERN.sub(
        "",
        " ".join(node.attributes.get(key, "") for key in ("class", "id", "itemprop")),
    )
    return [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in names.split()
    ]


def _name_weight(node: Element) -> float:
    if node.tag == "form":
        return UNLIKELY
    # Inside a data table, "header" and "footer" refer to the table rather than the page.
    if not node.attributes or node.tag in _TABLE_PART_TAGS or _is_data_cell(node):
        return 1
    weight, heading = 1, node.opening_heading()
    for words in _tokenize_names(node):
        unmatched_words = [
            word for word in words if not _BOILERPLATE_NAME_PATTERN.fullmatch(word)
        ]
        if unmatched_words != words and all(
            word in _POSITION_PREFIXES or word in _COMPONENT_SUFFIXES
            for word in unmatched_words
        ):
            return UNLIKELY
        if unmatched_words != words and not (
            heading and words == _NAME_WORD_PATTERN.findall(heading.own_text().lower())
        ):
            weight = DOUBTFUL
    return UNLIKELY if weight < 1 and _has_comment_name(node) else weight


def _is_data_cell(node: Element) -> bool:
    return (
        node.tag == "td"
        and node.chars < node.parent.chars
        and not (node.parent.links or node.has_child(*BLOCK_TAGS))
    )


def _has_comment_name(node: Element) -> bool:
    matches = (
        _BOILERPLATE_NAME_PATTERN.fullmatch(word)
        for words in _tokenize_names(node)
        for word in words
    )
    return any(match[1] in _COMMENT_WORDS for match in matches if match)


def _is_labeled_boilerplate(node: Element, has_headline: bool) -> bool:
    """Return whether the node's heading or ARIA label indicates boilerplate, or it is a comment with a reply control."""
    heading = node.opening_heading()
    labels = node.attributes.get("aria-label", ""), (
        heading.own_text() if heading else ""
    )
    if any(map(_BOILERPLATE_HEADING_PATTERN.fullmatch, labels)):
        return True
    if any(map(_THREAD_HEADING_PATTERN.fullmatch, labels)):
        return _is_comment_thread(node)
    controls = (
        child for child in node.child_elements() if child.tag in ("a", "button")
    )
    return not (has_headline or is_marked(node)) and any(
        control.own_text().lower() == "reply" for control in controls
    )


def _is_comment_thread(node: Element) -> bool:
    """Return whether most of the node's text is in entries that start with a byline, rather than in plain prose."""

    def has_byline(entry: Element) -> bool:
        byline = entry.opening_element()
        while byline and 2 * byline.chars > entry.chars:
            byline = byline.opening_element()
        return (
            byline is not None
            and byline.tag not in HEADING_TAGS
            and byline.chars <= _MAX_BYLINE_CHARS
        )

    entries = [
        child
        for child in node.child_elements()
        if child.chars and child.tag not in HEADING_TAGS
    ]
    while len(entries) == 1 and not has_byline(entries[0]):
        entries = [child for child in entries[0].child_elements() if child.chars]
    return 2 * sum(entry.chars for entry in entries if has_byline(entry)) > node.chars
