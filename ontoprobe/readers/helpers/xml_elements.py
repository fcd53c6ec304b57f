"""Flatten an XML document into one row per element, including the context inherited from its ancestors.

Spark's built-in XML functions match on prefixes rather than namespaces and do not support entities, so the
standard library parser is used instead. The elements are converted to RDF in ``readers.rdfxml``.
"""

import codecs
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from xml.parsers import expat
from xml.sax.saxutils import escape

from ontoprobe.readers.helpers.references import resolve
from ontoprobe.storage import CHUNK_BYTES, read_chunks
from ontoprobe.vocabulary import RDF

ELEMENT_SCHEMA = (
    "element_no BIGINT, top_no BIGINT, is_node BOOLEAN, name STRING, attributes MAP<STRING, STRING>, "
    "node STRING, parent_node STRING, item_no INT, members ARRAY<STRING>, text STRING, language STRING, error STRING"
)
# A byte range of a file, the envelope that makes it a complete document, its start position, and an ID already in use.
PART_SCHEMA = (
    "STRUCT<encoding STRING, opening STRING, closing STRING, start BIGINT, end BIGINT, line BIGINT, column BIGINT, "
    "taken_id STRING>"
)

_XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"
_ABOUT, _RESOURCE, _ID, _NODE_ID, _PARSE_TYPE = (
    RDF + n for n in ("about", "resource", "ID", "nodeID", "parseType")
)
_IRI_ATTRIBUTES = {_ABOUT, _RESOURCE, RDF + "datatype", RDF + "type"}
_ALLOWED_UNQUALIFIED_ATTRIBUTES = {"ID", "about", "resource", "parseType", "type"}
_NC_NAME = re.compile(r"[^\W\d][\w.\-\u00B7\u0300-\u036F\u203F\u2040]*")
_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*?encoding\s*=\s*["']([\w.\-]+)""")
# Encodings detected from their byte-order mark (BOM) or, without one, from how they encode "<".
_MARKED = ("utf-8", "utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")
_UNMARKED = ("utf-16-le", "utf-16-be")
_ATTRIBUTE_ESCAPES = {'"': "&quot;", "\t": "&#x9;", "\n": "&#xA;", "\r": "&#xD;"}
_SEPARATOR = "\x01"


def element_rows(
    base_iri: str,
    body: bytes,
    stored_at: str | None = None,
    skipped: int = 0,
    part: dict | None = None,
) -> Iterator[tuple]:
    """Yield one row per complete element, followed by an error row if the XML is not well-formed.

    If ``stored_at`` is set, that file or the given ``part`` of it (see ``PART_SCHEMA``) is streamed instead of
    ``body``. Element numbers are offset by ``skipped``.
    """
    flattener = Flattener(base_iri, skipped)
    try:
        yield from flattener.read(body, stored_at, part)
    finally:
        # Break the parser/handler reference cycle so the buffers are freed without waiting for garbage collection.
        del flattener.parser


def detect_encoding(header: bytes) -> tuple[str, int]:
    """Return a document's encoding, including its byte order, and the length of its BOM."""
    for encoding in _MARKED:
        if header.startswith(bom := "\ufeff".encode(encoding)):
            return encoding, len(bom)
    declaration_match = _DECLARED_ENCODING.match(header)
    candidates = (
        encoding for encoding in _UNMARKED if header.startswith("<".encode(encoding))
    )
    encoding = next(
        candidates, declaration_match[1].decode() if declaration_match else "utf-8"
    )
    # Reject codecs that are not text encodings, which the incremental decoders would accept.
    "".encode(encoding)
    return codecs.lookup(encoding).name, 0


def create_parser() -> "expat.XMLParserType":
    parser = expat.ParserCreate(namespace_separator=_SEPARATOR)
    parser.namespace_prefixes = parser.buffer_text = True
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_ALWAYS)
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = (
        _reject_external_entity
    )
    return parser


def _iter_text_chunks(
    body: bytes, stored_at: str | None, part: dict | None
) -> Iterator[str]:
    if part:
        encoding = part["encoding"]
        chunks = read_chunks(stored_at, part["start"], part["end"])
    else:
        body_chunks = (
            body[start : start + CHUNK_BYTES]
            for start in range(0, len(body), CHUNK_BYTES)
        )
        chunks = read_chunks(stored_at) if stored_at else body_chunks
        first_chunk = next(chunks, b"")
        encoding, text_start = detect_encoding(first_chunk)
        chunks = chain([first_chunk[text_start:]], chunks)
    try:
        text_chunks = codecs.iterdecode(chunks, encoding)
        yield from (
            filter(None, chain([part["opening"]], text_chunks, [part["closing"]]))
            if part
            else text_chunks
        )
    except UnicodeError:
        raise ValueError(f"the text is not {encoding.upper()}") from None


def _format_error_with_file_position(error: expat.ExpatError, part: dict) -> str:
    """Format a parse error from a part, with the line and column relative to the whole file."""
    line = error.lineno - len(re.findall(r"\r\n?|\n", part["opening"]))
    column = error.offset + (part["column"] if line == 1 else 0)
    return (
        f"{expat.ErrorString(error.code)}: line {part['line'] + line}, column {column}"
    )


def split_name(raw_name: str) -> tuple[str, str, str]:
    """Split an expat name into its namespace, local name and prefix."""
    parts = raw_name.split(_SEPARATOR)
    return ("", raw_name, "") if len(parts) == 1 else (*parts, "")[:3]


def _reject_external_entity(*_):
    raise ValueError("the document refers to an external entity")


@dataclass(slots=True)
class _Element:
    base: str
    language: str | None
    number: int = 0
    top_no: int = 0
    name: str = ""
    node: str | None = None
    holds_nodes: bool = True
    items: int = 0
    attributes: dict = field(default_factory=dict)
    members: list = field(default_factory=list)
    text: list = field(default_factory=list)


class Flattener:
    """Streaming parser for one document. ``ids`` holds the resolved ``rdf:ID`` values seen so far, in order."""

    def __init__(self, base_iri: str, skipped: int = 0):
        self.rows, self.count, self.ids = [], skipped, {}
        self.open = [_Element(base_iri, None)]
        # Stack of (end tag, declared namespaces) for each nesting level of the current XML literal.
        self.markup: list[tuple[str, dict]] = []
        self.parser = parser = create_parser()
        parser.StartElementHandler, parser.EndElementHandler = self.start, self.end
        parser.CharacterDataHandler = self.characters
        parser.CommentHandler = lambda text: self.keep_in_literal(f"<!--{text}-->")
        parser.ProcessingInstructionHandler = lambda *parts: self.keep_in_literal(
            f"<?{' '.join(filter(None, parts))}?>"
        )

    def read(
        self, body: bytes, stored_at: str | None, part: dict | None
    ) -> Iterator[tuple]:
        try:
            deque(_iter_text_chunks(body, stored_at, part), maxlen=0)
        except (ValueError, LookupError) as error:
            # A decoding error at any position invalidates the whole document.
            yield None, 0, *[None] * 9, str(error)
            return
        if part and part["taken_id"]:
            self.ids[part["taken_id"]] = None
        try:
            for text in chain(_iter_text_chunks(body, stored_at, part), [""]):
                self.parser.Parse(text, not text)
                yield from self.rows
                self.rows.clear()
        except (expat.ExpatError, ValueError) as error:
            yield from self.rows
            message = (
                _format_error_with_file_position(error, part)
                if part and isinstance(error, expat.ExpatError)
                else str(error)
            )
            yield None, self.open[-1].top_no or self.count + 1, *[None] * 9, message

    def start(self, raw_name: str, raw_attributes: dict) -> None:
        if self.markup:
            return self.start_markup(raw_name, raw_attributes)
        parent = self.open[-1]
        self.count += 1
        name = "".join(split_name(raw_name)[:2])
        element = _Element(
            parent.base, parent.language, self.count, parent.top_no or self.count, name
        )
        self.read_attributes(element, raw_attributes)
        attributes = element.attributes
        if len(self.open) == 1 and name == RDF + "RDF":
            element.top_no = 0
        else:
            iri = (
                attributes.get(_ABOUT) or attributes.get(_ID)
                if parent.holds_nodes
                else attributes.get(_RESOURCE)
            )
            element.node = iri or "_:" + attributes.get(_NODE_ID, f"#{self.count}")
            element.holds_nodes = (
                not parent.holds_nodes and attributes.get(_PARSE_TYPE) != "Resource"
            )
            if attributes.get(_PARSE_TYPE) not in (None, "Resource", "Collection"):
                self.markup.append(("", {"": "", "xml": _XML_NAMESPACE}))
        self.open.append(element)

    def read_attributes(self, element: _Element, raw_attributes: dict) -> None:
        attributes = element.attributes
        for raw_name, value in raw_attributes.items():
            namespace, local_name, prefix = split_name(raw_name)
            if namespace == _XML_NAMESPACE and local_name == "base":
                element.base = resolve(element.base, value)
            elif namespace == _XML_NAMESPACE and local_name == "lang":
                element.language = value or None
            elif (prefix or local_name)[:3].lower() != "xml":
                attributes[
                    (
                        RDF
                        if not namespace
                        and local_name in _ALLOWED_UNQUALIFIED_ATTRIBUTES
                        else namespace
                    )
                    + local_name
                ] = value
        for name, value in attributes.items():
            if name in _IRI_ATTRIBUTES:
                attributes[name] = resolve(element.base, value)
            elif name in (_ID, _NODE_ID) and not _NC_NAME.fullmatch(value):
                raise ValueError(f"{value!r} is not an XML name")
            elif name == _ID:
                attributes[name] = iri = resolve(element.base, "#" + value)
                if iri in self.ids:
                    raise ValueError(f"rdf:ID {value!r} is used twice")
                self.ids[iri] = None

    def end(self, _raw_name: str) -> None:
        if self.markup:
            self.open[-1].text.append(self.markup.pop()[0])
            if self.markup:
                return
        element = self.open.pop()
        parent = self.open[-1]
        if not element.top_no:
            return
        if parent.holds_nodes and parent.top_no:
            parent.members.append(element.node)
        parent.items += element.name == RDF + "li"
        self.rows.append(
            (
                element.number,
                element.top_no,
                parent.holds_nodes,
                element.name,
                list(element.attributes.items()),
            )
            + (
                element.node,
                parent.node,
                parent.items,
                element.members,
                "".join(element.text),
                element.language,
                None,
            )
        )

    def characters(self, text: str) -> None:
        element = self.open[-1]
        if element.top_no:
            element.text.append(escape(text, {"\r": "&#xD;"}) if self.markup else text)
        elif text.strip(" \t\r\n"):
            raise ValueError("text stands between top-level nodes")

    def keep_in_literal(self, text: str) -> None:
        if self.markup:
            self.open[-1].text.append(text)

    def start_markup(self, raw_name: str, raw_attributes: dict) -> None:
        """Serialize a start tag as exclusive canonical XML, sorted and declaring only newly used namespaces."""

        def format_qname(*parts: str) -> str:
            return ":".join(filter(None, parts))

        namespace, local_name, prefix = split_name(raw_name)
        attributes = sorted(
            (*split_name(raw_key), value) for raw_key, value in raw_attributes.items()
        )
        used_ns = {prefix: namespace} | {
            ns_prefix: iri for iri, _, ns_prefix, _ in attributes if ns_prefix
        }
        declared_ns = self.markup[-1][1]
        pairs = [
            (format_qname("xmlns", ns_prefix), iri)
            for ns_prefix, iri in sorted(used_ns.items())
            if declared_ns.get(ns_prefix) != iri
        ]
        pairs += [
            (format_qname(ns_prefix, name), value)
            for _, name, ns_prefix, value in attributes
        ]
        serialized_attributes = "".join(
            f' {name}="{escape(value, _ATTRIBUTE_ESCAPES).replace("&gt;", ">")}"'
            for name, value in pairs
        )
        self.keep_in_literal(
            f"<{format_qname(prefix, local_name)}{serialized_attributes}>"
        )
        self.markup.append(
            (f"</{format_qname(prefix, local_name)}>", declared_ns | used_ns)
        )
