"""Per-task scans of a single byte range of an RDF/XML file. ``readers.splitting`` combines the results."""

import codecs
import io
import re
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain
from xml.parsers import expat

import numpy as np

from ontoprobe.readers.helpers.xml_elements import (
    Flattener,
    detect_encoding,
    create_parser,
    split_name,
)
from ontoprobe.storage import CHUNK_BYTES, read_chunks, read_range
from ontoprobe.vocabulary import RDF

ENVELOPE_SCHEMA = "STRUCT<encoding STRING, text_start BIGINT, content_start BIGINT, opening STRING, closing STRING>"
OUTCOME = "deeper_by BIGINT, start_tags ARRAY<BIGINT>"
OUTLINE = "elements BIGINT, lines BIGINT, tail BIGINT, ids ARRAY<STRING>"

# Encodings in which a code unit below 128 always represents the corresponding ASCII character.
_SEEKABLE_ENCODINGS = re.compile(r"utf-8|utf-(16|32)-[lb]e|ascii|iso8859-\d+|cp125\d")
# A split starts at a "<", so never inside a tag. Each possible lexer state is identified by its opening delimiter.
_OPENING_DELIMITERS = (b"", b"<!--", b"<![CDATA[", b"<?")
_ATTRIBUTES = rb"""(?:[^<>"'/]++|"[^"<]*+"|'[^'<]*+')*+"""
_MARKUP = re.compile(
    rb"<(?:(?P<end>/)|!--.*?-->|!\[CDATA\[.*?]]>|\?.*?\?>|(?P<unclosed>!--|!\[CDATA\[|\?)|(?P<start>%s)(?P<empty>/)?)"
    % _ATTRIBUTES,
    re.DOTALL,
)
_ROOT_TAG = re.compile(rb"<([^\s>/]++)%s>" % _ATTRIBUTES)
_ID_ATTRIBUTE = re.compile(r"ID(?<=[\s:]ID)\s*+(?:=|\Z)")


def read_frame(uri: str) -> list[tuple]:
    """Return one row with the envelope (``ENVELOPE_SCHEMA``) that wraps each part of the file for parsing.

    Its opening text runs through the ``rdf:RDF`` start tag. The envelope is null if the root element is different or
    not in the first chunk, if the encoding is not seekable, or if the DTD adds elements or attributes that a byte scan
    would miss.
    """
    header = read_range(uri, 0, CHUNK_BYTES)
    parser = create_parser()
    roots = []
    dtd_additions = []
    parser.StartElementHandler = lambda name, _: roots or roots.append(
        (split_name(name), parser.CurrentByteIndex)
    )
    parser.EntityDeclHandler = (
        lambda _name, _is_parameter, value, *_: dtd_additions.append(
            "<" in (value or "")
        )
    )
    parser.AttlistDeclHandler = lambda *_: dtd_additions.append(True)
    with suppress(expat.ExpatError, ValueError, LookupError):
        encoding, text_start = detect_encoding(header)
        text = header[text_start:].decode(encoding, "replace")
        parser.Parse(text)
    if (
        roots
        and roots[0][0][:2] == (RDF, "RDF")
        and _SEEKABLE_ENCODINGS.fullmatch(encoding)
        and not any(dtd_additions)
    ):
        if root_match := _ROOT_TAG.match(text.encode(), roots[0][1]):
            opening = root_match.string[: root_match.end()].decode()
            content_start = text_start + len(opening.encode(encoding, "replace"))
            return [
                (
                    (
                        encoding,
                        text_start,
                        content_start,
                        opening + "\n",
                        f"</{root_match[1].decode()}>",
                    ),
                )
            ]
    return [(None,)]


def lex_split(uri: str, start: int, end: int, frame: dict) -> list[tuple]:
    """Scan a split from each possible lexer state and return one row with each end state and its ``OUTCOME`` fields.

    ``start_tags[n]`` is the offset of the first start tag n nesting levels above the start of the split.
    """
    code_unit = "<".encode(frame["encoding"])
    start, end = (
        max(offset - offset % len(code_unit), frame["content_start"])
        for offset in (start, end)
    )
    prefix, bracket, data = b"".join(
        _iter_ascii_chunks(uri, code_unit, start, end)
    ).partition(b"<")
    segments = [bracket, data]
    for chunk in _iter_ascii_chunks(uri, code_unit, end, None) if bracket else ():
        remainder, bracket, _ = chunk.partition(b"<")
        segments.append(remainder)
        if bracket:
            break

    def scan_from_state(delimiter: bytes) -> tuple:
        depth, start_tags = 0, [None]
        for token in _MARKUP.finditer(b"".join([delimiter, *segments])):
            if token.lastgroup == "unclosed":
                return _OPENING_DELIMITERS.index(token[0]), depth, start_tags
            if token.lastgroup == "end":
                depth -= 1
                start_tags += [None] * (-depth == len(start_tags))
            elif token.lastgroup:
                if depth <= 0 and start_tags[-depth] is None:
                    start_tags[-depth] = start + (
                        len(prefix) + token.start() - len(delimiter)
                    ) * len(code_unit)
                depth += token.lastgroup == "start"
        return 0, depth, start_tags

    return [(list(map(scan_from_state, _OPENING_DELIMITERS)),)]


def outline_part(base_iri: str, uri: str, part: dict) -> list[tuple]:
    """Return a part's ``OUTLINE`` row: an upper bound on its element count, newline count, last line length and IDs."""
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder(part["encoding"])("replace"), translate=True
    )
    max_elements = 1
    newline_count = 0
    last_line_length = 0
    has_ids = False
    overlap = ""
    for chunk in chain(read_chunks(uri, start=part["start"], end=part["end"]), [b""]):
        text = decoder.decode(chunk, final=not chunk)
        max_elements = max_elements + text.count("<")
        newline_count = newline_count + text.count("\n")
        last_line_length = (
            len(text) - text.rfind("\n") - 1 + (0 if "\n" in text else last_line_length)
        )
        has_ids = has_ids or _ID_ATTRIBUTE.search(overlap + text)
        overlap = text[-3:]
    flattener = Flattener(base_iri)
    if has_ids:
        deque(flattener.read(b"", uri, part), maxlen=0)
    return [(max_elements, newline_count, last_line_length, list(flattener.ids))]


def _iter_ascii_chunks(
    uri: str, code_unit: bytes, start: int, end: int | None
) -> Iterator[bytes]:
    """Yield chunks with one byte per code unit, mapping non-ASCII to 128. ``code_unit`` is the encoded "<"."""
    dtype = f"{'<' if code_unit[0] else '>'}u{len(code_unit)}"
    for chunk in read_chunks(uri, start=start, end=end):
        yield np.frombuffer(chunk, dtype, len(chunk) // len(code_unit)).clip(
            max=128
        ).astype(np.uint8).tobytes()
