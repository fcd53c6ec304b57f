"""A lenient HTML parser that builds an element tree in linear time.

The standard library's parser takes quadratic time on unclosed tags, and emits a truncated tag as text.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

# Groups of HTML element names.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend".split()
    )
    | frozenset("li menu ol p pre summary table tbody tfoot th thead tr ul".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_SKELETON_TAGS = frozenset("html head body".split())

# Matches a comment, tag or declaration. An unterminated one consumes the rest of the page, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"<!(?=--)(?s:.*?)(?:-->|\Z)"
    r"""|<(?P<ends>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}(?![^\s/>])|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Truncate to eight digits: that is already beyond the Unicode range, and Python refuses to parse thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop it from closing an outer one).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "main": (("nav", "header", "aside"), ()),
}


@dataclass(eq=False)
class Element:
    """A DOM node with its subtree counts and, once computed, its text densities."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: list["Element | str"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    weight: float = 1.0
    density: float = 0.0
    peak_density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    def child_elements(self) -> Iterator["Element"]:
        return (child for child in self.children if isinstance(child, Element))

    def has_child(self, *tags: str) -> bool:
        return any(child.tag in tags for child in self.child_elements())

    def text_lengths(self) -> Iterator[int]:
        """Yield the length of each direct text child, excluding leading and trailing whitespace."""
        return (len(child.strip()) for child in self.children if isinstance(child, str))

    def own_text(self) -> str:
        return " ".join(
            "".join(child for child in self.children if isinstance(child, str)).split()
        )

    def opening_element(self) -> "Element | None":
        """Return the first non-empty child if it is an element, otherwise None."""
        non_empty = (
            child
            for child in self.children
            if (child.strip() if isinstance(child, str) else child.chars)
        )
        return first if isinstance(first := next(non_empty, None), Element) else None

    def opening_heading(self) -> "Element | None":
        return (
            first
            if (first := self.opening_element()) and first.tag in HEADING_TAGS
            else None
        )


def parse_elements(html: str) -> list[Element]:
    """Parse HTML and return the visible elements in document order.

    The first element is always the body, even if the page has none. Its ``title`` attribute holds the page title.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["ends"]:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE_PATTERN.findall(markup["rest"])
                },
            )
            if tag in _INVISIBLE_TAGS and markup["rest"].endswith("/"):
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                if tag == "title":
                    builder.elements[0].attributes.setdefault(
                        tag,
                        " ".join(_decode_entities(html[markup.end() : pos]).split()),
                    )
    builder.add_text(html[pos:])
    _count(builder.elements)
    return builder.elements


def ancestors(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the nodes that match the predicate and all their ancestors."""
    selected = set()
    for node in reversed(elements):
        if node in selected or predicate(node):
            selected.update((node, node.parent))
    return selected


def select_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the nodes that match the predicate and all their descendants."""
    selected = set()
    for node in elements:
        if node.parent in selected or predicate(node):
            selected.add(node)
    return selected


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _count(elements: list[Element]) -> None:
    for node in reversed(elements):
        node.chars += sum(node.text_lengths())
        is_link = node.tag == "a" and "href" in node.attributes
        if is_link:
            node.link_chars = node.chars
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.links += node.links + is_link


class _TreeBuilder:
    """Build the element tree. Open elements are indexed by tag, so even deep or malformed nesting takes linear time."""

    def __init__(self) -> None:
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._unseen = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _SKELETON_TAGS:
            return
        if not self._unseen:
            self._end_implied_by(tag)
        element = Element(tag, attributes, self._open[-1])
        self._unseen += tag in _INVISIBLE_TAGS
        if not self._unseen:
            element.parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        depth = (
            self._innermost(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depths[tag][-1]
        )
        self._end_from(depth)
        if not depth and tag in BLOCK_TAGS:
            self.add_text(" ")

    def add_text(self, text: str) -> None:
        if text and not self._unseen:
            self._open[-1].children.append(_decode_entities(text))

    def _end_implied_by(self, tag: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._end_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, boundary_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > boundary_depth:
                self._end_from(close_depth)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max((self._depths[tag][-1] for tag in tags), default=0)

    def _end_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self._open.pop().tag
            self._depths[tag].pop()
            self._unseen -= tag in _INVISIBLE_TAGS
