"""Flatten a JSON-LD document into one row per value, including fields inherited from its ancestors and context.

``readers.jsonld`` validates each value for its position and converts it to triples.
"""

from collections.abc import Iterator
from itertools import count, permutations
from typing import NamedTuple

from ontoprobe.readers.helpers.json_text import any_depth, canonical_json, load_json
from ontoprobe.readers.helpers.jsonld_context import (
    KEYWORDS,
    Context,
    RemoteContexts,
    TermDefinition,
    as_list,
    require,
)

# ``shape`` lists an object's recognized keys: each keyword with the JSON type of its value, and "p" for any properties.
VALUE_SCHEMA = (
    "value_no BIGINT, g STRING, parent STRING, property STRING, is_reverse BOOLEAN, item_no INT, shape STRING, "
    "node STRING, types ARRAY<STRING>, map_type STRING, size INT, datatype STRING, language STRING, direction STRING, "
    "kind STRING, text STRING, scientific STRING, index STRING, error STRING"
)

_KIND_BY_TYPE = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "array",
    dict: "object",
}
_DEFAULT_TERM = TermDefinition()
# Maps the keys of a node reference or value object to its shape, assuming all values are strings.
_LEAF_SHAPES = {
    keys: " ".join(f"{key}:string" for key in keys)
    for names in (["@id"], ["@value"], ["@value", "@language"], ["@value", "@type"])
    for keys in permutations(names)
}
# Upper bound on the value numbers used per byte of JSON, so each part of a file can be numbered from its byte offset.
_VALUE_NUMBERS_PER_BYTE = 16


class _Slot(NamedTuple):
    context: Context
    key: str | None = None
    graph: str | None = None
    parent: str | None = None
    property: str | None = None
    is_reverse: bool = False
    item_numbers: Iterator[int] | None = None
    # Set inside an id, index or type map: the map's context, its term, and the value's map key (None for @none).
    in_map: tuple[Context, TermDefinition, str | None] | None = None


def iter_value_rows(
    base_iri: str, body: bytes, remote: RemoteContexts, byte_offset: int
) -> Iterator[tuple]:
    """Yield one row per value, followed by an error row if the JSON or one of its contexts is invalid."""
    first_value_no = byte_offset * _VALUE_NUMBERS_PER_BYTE
    try:
        document = load_json(body, byte_offset)
        require(
            isinstance(document, (dict, list)),
            "the document is neither an object nor an array",
        )
        # Run nested generators on an explicit stack so that deep nesting cannot overflow the call stack.
        stack = [
            _Flattener(document, first_value_no).value(
                _Slot(Context(remote, base_iri, base_iri)), document
            )
        ]
        with any_depth():
            while stack:
                step = next(stack[-1], None)
                if isinstance(step, tuple):
                    yield step
                elif step:
                    stack.append(step)
                else:
                    stack.pop()
    except (ValueError, OverflowError) as error:
        yield first_value_no, *[None] * 17, ascii(str(error))[1:-1]


def _encode_scalar(value: object) -> tuple:
    """Return the ``kind``, ``text`` and ``scientific`` column values. ``text`` is None for non-integral numbers."""
    kind = _KIND_BY_TYPE.get(type(value))
    if kind == "number":
        return kind, str(int(value)) if value == int(value) else None, f"{value:.15E}"
    return (
        kind,
        canonical_json(value) if kind == "boolean" else _string_or_none(value),
        None,
    )


def _string_or_none(value: object) -> str | None:
    return value if isinstance(value, str) else None


def _iter_expanded_entries(
    context: Context, element: dict
) -> Iterator[tuple[Context, str, str, object]]:
    """Yield ``(context, key, expanded key, value)`` for each recognized key, flattening entries under ``@nest``."""
    pending = [(context, element)]
    for context, element in pending:
        for key, value in element.items():
            name = context.expand_key(key)
            if name == "@nest":
                for nested in as_list(value):
                    require(
                        isinstance(nested, dict)
                        and not _has_keyword(context, nested, "@value"),
                        "invalid @nest",
                    )
                    pending.append((context.scoped(context.terms.get(key)), nested))
            elif name and name != "@context" and (":" in name or name in KEYWORDS):
                yield context, key, name, value


def _has_keyword(context: Context, value: object, keyword: str) -> bool:
    return isinstance(value, dict) and keyword in map(context.expand, value)


class _Flattener:
    def __init__(self, root: object, first_value_no: int):
        self.root, self.next_no = root, first_value_no
        self.indexes: dict[tuple, object] = {}

    def fresh_node(self) -> str:
        self.next_no += 1
        return f"_:#{self.next_no}"

    def row(
        self,
        slot,
        shape=None,
        node=None,
        types=None,
        size=None,
        literal=(None,) * 6,
        index=None,
    ):
        context, term, key = slot.in_map or (None, _DEFAULT_TERM, None)
        map_type = (
            (context.expand(key, relative=True) or "")
            if key is not None and "@type" in term.container
            else None
        )
        item_no = next(slot.item_numbers) if slot.item_numbers else None
        location = slot.graph, slot.parent, slot.property, slot.is_reverse, item_no
        index_property = term.options.get("@index")
        index = (
            key
            if index is None and index_property is None and "@index" in term.container
            else index
        )
        # Reserve one number for each triple this value may produce.
        value_no, self.next_no = self.next_no, self.next_no + 2 + len(types or ()) + (
            size or 0
        )
        yield value_no, *location, shape, node, types, map_type, size, *literal, index, None

        if key is not None and index_property is not None:
            yield self.value(
                _Slot(
                    context,
                    index_property,
                    slot.graph,
                    node,
                    context.expand(index_property),
                ),
                key,
            )
        if index is not None and node is not None:
            require(
                self.indexes.setdefault((slot.graph, node), index) == index,
                "conflicting indexes",
            )

    def leaf(self, slot, value):
        """Return the row for a node reference or string value object, or None if this fast path does not apply.

        This covers the common case, where no map or scoped context affects the value.
        """
        context = slot.context
        shape = (
            isinstance(value, dict)
            and len(value) <= 2
            and _LEAF_SHAPES.get(tuple(value))
        )
        if (
            not shape
            or slot.in_map
            or context.previous
            or {*map(type, value.values())} != {str}
        ):
            return None
        terms = context.terms
        datatype = value.get("@type")
        if (
            "@context" in terms.get(slot.key, _DEFAULT_TERM).options
            or "@context" in terms.get(datatype, _DEFAULT_TERM).options
        ):
            return None
        types = (
            [] if datatype is None else [context.expand(datatype, relative=True) or ""]
        )
        if types == ["@json"]:
            return None
        if "@id" in value:
            node = context.expand(value["@id"], False, relative=True) or ""
            literal = (None,) * 6
        else:
            node = None
            literal = (
                None,
                value.get("@language"),
                "null",
                "string",
                value["@value"],
                None,
            )
        item_no = next(slot.item_numbers) if slot.item_numbers else None
        location = slot.graph, slot.parent, slot.property, slot.is_reverse, item_no
        value_no, self.next_no = self.next_no, self.next_no + 2 + len(types)
        return value_no, *location, shape, node, types, None, None, *literal, None, None

    def value(self, slot, value):
        if isinstance(value, list):
            for item in value:
                yield self.leaf(slot, item) or self.value(slot, item)
        elif isinstance(value, dict):
            yield self.leaf(slot, value) or self.object(slot, value)
        elif value is not None and slot.property:
            context = slot.context.scoped(slot.context.terms.get(slot.key))
            term = context.terms.get(slot.key, _DEFAULT_TERM)
            if isinstance(value, str) and term.type in ("@id", "@vocab"):
                yield self.row(
                    slot,
                    node=context.expand(
                        value, vocabulary=term.type == "@vocab", relative=True
                    )
                    or "",
                )
            else:
                language = term.options.get("@language", context.language)
                yield self.row(
                    slot, literal=(term.type, language, None, *_encode_scalar(value))
                )

    def object(self, slot, value):
        untyped, context = slot.context.within(
            value, slot.key, propagate=bool(slot.in_map)
        )
        entries = [*_iter_expanded_entries(context, value)]
        keywords = {name: item for _, _, name, item in entries if name in KEYWORDS}
        keys = [
            f"{name}:{_KIND_BY_TYPE.get(type(item))}"
            for _, _, name, item in entries
            if name in keywords
        ]
        keys += ["p"] * any(
            name not in keywords and item is not None for _, _, name, item in entries
        )
        shape = " ".join(keys)
        raw_types = [
            _string_or_none(t)
            for _, _, name, item in entries
            if name == "@type"
            for t in as_list(item)
        ]
        types = [
            None if name is None else untyped.expand(name, relative=True) or ""
            for name in raw_types
        ]
        # Set objects, nulls and language-only objects are not values themselves, so their rows have no parent.
        detached_slot = _Slot(context)

        if "@value" in keywords or "@language" in keywords and len(keys) == 1:
            content, direction = keywords.get("@value"), keywords.get("@direction")
            scalar = (
                ("json", canonical_json(content), None)
                if types == ["@json"]
                else _encode_scalar(content)
            )
            literal = (
                None,
                _string_or_none(keywords.get("@language")),
                canonical_json(direction),
                *scalar,
            )
            yield self.row(
                slot if scalar[0] else detached_slot,
                shape,
                None,
                types,
                literal=literal,
            )
        elif "@set" in keywords:
            yield self.row(detached_slot, shape, None, types)
            yield self.value(slot._replace(context=context), keywords["@set"])
        elif "@list" in keywords:
            yield self.list(
                slot._replace(context=context), as_list(keywords["@list"]), shape
            )
        elif value is self.root and len(keys) == 1 and "@graph" in keywords:
            yield self.value(detached_slot, keywords["@graph"])
        else:
            map_context, map_term, name = slot.in_map or (None, _DEFAULT_TERM, None)
            if "@id" in keywords or "@id" not in map_term.container:
                map_context, name = context, _string_or_none(keywords.get("@id"))
            node = (
                self.fresh_node()
                if name is None
                else map_context.expand(name, False, relative=True) or ""
            )
            yield self.row(
                slot, shape, node, types, index=_string_or_none(keywords.get("@index"))
            )
            yield self.members(entries, slot.graph, node)

    def members(self, entries, graph, node, reverse=False):
        for context, key, name, value in entries:
            require(not reverse or name not in KEYWORDS, "@reverse holds a keyword")
            if name not in KEYWORDS:
                term = context.terms.get(key, _DEFAULT_TERM)
                slot = _Slot(context, key, graph, node, name, term.reverse != reverse)
                yield (
                    self.container(slot, term, value)
                    if term.container or term.type
                    else self.value(slot, value)
                )
            elif name == "@graph":
                yield self.value(_Slot(context, graph=node), value)
            elif name == "@included":
                yield self.value(_Slot(context, None, graph, node, name), value)
            elif name == "@reverse":
                require(isinstance(value, dict), "invalid @reverse")
                yield self.members(
                    _iter_expanded_entries(context.within(value, None)[0], value),
                    graph,
                    node,
                    reverse=True,
                )

    def container(self, slot, term, value):
        """Expand a value according to the container and type mappings of its term."""
        context = slot.context
        if term.type == "@json":
            yield self.row(
                slot, literal=(None, None, None, "json", canonical_json(value), None)
            )
        elif isinstance(value, dict) and term.container & {
            "@id",
            "@index",
            "@language",
            "@type",
        }:
            for key, items in value.items():
                inner = (
                    context
                    if "@index" in term.container
                    else context.previous or context
                )
                inner = (
                    inner.scoped(inner.terms.get(key), by_type=True)
                    if "@type" in term.container
                    else inner
                )
                in_map = context, term, None if context.expand(key) == "@none" else key
                item_slot = slot._replace(context=inner, in_map=in_map)
                yield from (
                    self.map_item(item_slot, item)
                    for item in as_list(items)
                    if item is not None
                )
        elif "@graph" in term.container:
            yield from (
                self.graph(slot, item, self.fresh_node())
                for item in as_list(value)
                if item is not None
            )
        elif (
            "@list" in term.container
            and value is not None
            and not _has_keyword(context, value, "@list")
        ):
            yield self.list(slot, as_list(value))
        else:
            yield self.value(slot, value)

    def map_item(self, slot, item):
        context, term, key = slot.in_map
        if "@language" in term.container:
            yield self.row(
                slot,
                "@value:any @language:string",
                literal=(None, key, None, *_encode_scalar(item)),
            )
        elif "@graph" in term.container and not _has_keyword(
            slot.context, item, "@graph"
        ):
            is_named = key is not None and "@id" in term.container
            yield self.graph(
                slot,
                item,
                is_named
                and context.expand(key, False, relative=True)
                or self.fresh_node(),
            )
        else:
            yield self.value(slot, item)

    def graph(self, slot, item, name):
        yield self.row(slot, node=name)
        yield self.value(_Slot(slot.context, slot.key, name), item)

    def list(self, slot, items, shape="@list:array"):
        item_slot = _Slot(
            slot.context,
            slot.key,
            slot.graph,
            self.fresh_node(),
            "@list",
            item_numbers=count(),
        )
        for item in items if slot.property else ():
            yield (self.list if isinstance(item, list) else self.value)(item_slot, item)
        yield self.row(slot, shape, item_slot.parent, size=next(item_slot.item_numbers))
