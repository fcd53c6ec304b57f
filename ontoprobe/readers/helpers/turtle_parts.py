"""Scan one byte range of a Turtle file per task. ``readers.splitting`` combines the results.

This implements just enough of the grammar to distinguish directives and statement terminators from similar text in
other tokens. Bytes are passed as Latin-1 text so that invalid UTF-8 reaches the reader unchanged.
"""

import re

from ontoprobe.storage import read_range, seek_past

OUTCOME = "first_byte BIGINT, first_stop BIGINT, all_in_string BOOLEAN"
OUTLINE_SCHEMA = (
    "directives BIGINT, full_stops BIGINT, names ARRAY<STRING>, "
    "declarations ARRAY<STRUCT<prefix STRING, needs ARRAY<STRUCT<at BIGINT, text STRING>>, inherits BOOLEAN>>"
)

# A split starts after one of these bytes, so it never starts inside an IRI, name, escape sequence or run of quotes.
_SPLIT_BOUNDARY = re.compile(rb"[ \t\r\n>]")
# The possible lexer states at the start of a split, each identified by its opening delimiter.
_OPENING_DELIMITERS = (b"", b"#", b'"', b"'", b'"""', b"'''")
_STRING = rb'"""(?:[^"\\]++|\\.|"(?!""))*+"""|"(?!"")(?:[^"\\\r\n]++|\\.)*+["\r\n]'
_OPAQUE_TOKEN = b"|".join(
    [_STRING, _STRING.replace(b'"', b"'"), rb"<[^> \t\r\n]*+|#[^\r\n]*+[\r\n]|\\."]
)
_NAME_BYTE = rb"[\w:%\\\-\x80-\xff]"
_UNTIL_TERMINATOR = re.compile(
    rb"""(?:[^"'<#\\.]++|%s|\.(?=%s|\.))*+\.""" % (_OPAQUE_TOKEN, _NAME_BYTE), re.DOTALL
)
_UNTIL_UNCLOSED_TOKEN = re.compile(
    rb"""(?:[^"'<#\\]++|%s)*+""" % _OPAQUE_TOKEN, re.DOTALL
)

_WHITESPACE_OR_COMMENTS = rb"(?:[ \t\r\n]++|#[^\r\n]*+)*+"
_DIRECTIVE = (
    rb"(?:@(?:prefix(?![A-Za-z])%(gap)s[^\s:<#]*+:|base)%(gap)s<[^>\s]*+>%(gap)s\."
    rb"|(?:(?i:prefix)(?=[\s#])%(gap)s[^\s:<#]*+:|(?i:base))%(gap)s<[^>\s]*+>)"
    % {b"gap": _WHITESPACE_OR_COMMENTS}
)
_NAME = (
    rb"\A\xef\xbb\xbf|@[\w\-]++|:(?=\.)|(?:[A-Za-z_:\x80-\xff])(?:(?<!:)\.++(?=%s)|\\.|%s)*+"
    % (2 * (_NAME_BYTE,))
)
_UNTIL_DIRECTIVE = re.compile(
    rb"""(?:[\s;,>]++|%s|(?!%s)(?:%s|[^"'#]))*+(%s)"""
    % (_OPAQUE_TOKEN, _DIRECTIVE, _NAME, _DIRECTIVE),
    re.DOTALL,
)
# Cheap prefilter: every lowercased directive contains a match, so text without one can skip directive lexing.
_DIRECTIVE_HINT = re.compile(rb"prefix(?![a-z])|base[ \t\r\n]*+[#<]")
_DIRECTIVE_PARTS = re.compile(
    rb"@?[A-Za-z]++%s([^\s:<#]*+:)?+%s(<[^>]*+>)"
    % (_WHITESPACE_OR_COMMENTS, _WHITESPACE_OR_COMMENTS)
)
_ABSOLUTE_IRI = re.compile(r"<[A-Za-z][A-Za-z0-9+.\-]*+:")
_NAME_BEFORE_COLON = re.compile(
    rb"""%s|([\w.\-\x80-\xff]*+:)|[\w.\-\x80-\xff]++|["'#].*+""" % _OPAQUE_TOKEN,
    re.DOTALL,
)


def lex_split(uri: str, start: int, end: int) -> list[tuple]:
    """Lex a split from every possible start state. Return one row with the end state and ``OUTCOME`` for each."""
    first_byte = start and seek_past(uri, start, _SPLIT_BOUNDARY)
    data = read_range(uri, first_byte, seek_past(uri, end, _SPLIT_BOUNDARY))
    outcomes = []
    # States that reach the same terminator lex the tail identically, so cache the unclosed byte count by tail length.
    unclosed_len_cache = {}
    for opener in _OPENING_DELIMITERS:
        text = opener + b" " + data
        if match := _UNTIL_TERMINATOR.match(text):
            if (tail_len := len(text) - match.end()) not in unclosed_len_cache:
                unclosed_len_cache[tail_len] = (
                    len(text) - _UNTIL_UNCLOSED_TOKEN.match(text, match.end()).end()
                )
            unclosed_pos = len(text) - unclosed_len_cache[tail_len]
        else:
            unclosed_pos = _UNTIL_UNCLOSED_TOKEN.match(text).end()
        end_state = max(
            state
            for state, delim in enumerate(_OPENING_DELIMITERS)
            if text.startswith(delim, unclosed_pos)
        )
        all_in_string = unclosed_pos == 0 and opener != b"#"
        outcomes.append(
            (
                end_state,
                first_byte,
                match and first_byte + match.end() - len(opener) - 1,
                all_in_string,
            )
        )
    return [(outcomes,)]


def outline_part(uri: str, start: int, end: int) -> list[tuple]:
    """Return one ``OUTLINE_SCHEMA`` row with the prefix names and declarations in a range of complete statements.

    Only the last declaration of each prefix is returned. ``needs`` lists its own directive and the base directives
    it depends on. ``inherits`` is true if it also depends on the base IRI in effect at the start of the part.
    """
    text = read_range(uri, start, end)
    declarations = {}
    directive_count = 0
    pos = 0
    lowered = text.lower()
    while _DIRECTIVE_HINT.search(lowered, pos) and (
        match := _UNTIL_DIRECTIVE.match(text, pos)
    ):
        prefix, iri = (
            group.decode("latin-1")
            for group in _DIRECTIVE_PARTS.match(match[1]).groups(b"")
        )
        directive_count = directive_count + 1
        pos = match.end()
        bases, inherits = (
            ([], False)
            if _ABSOLUTE_IRI.match(iri)
            else declarations.get("", ([], True))
        )
        declarations[prefix] = [
            *bases,
            (start + pos, f"{'@prefix' if prefix else '@base'} {prefix} {iri} .\n"),
        ], inherits
    names = [name.decode("latin-1") for name in set(_NAME_BEFORE_COLON.findall(text))]
    return [
        (
            directive_count,
            text.count(b"."),
            names,
            [(prefix, *rest) for prefix, rest in declarations.items()],
        )
    ]


def read_part(uri: str, start: int, end: int, preamble: str | None) -> list[tuple]:
    # Prepend a space so that a byte-order mark in the middle of a file is not mistaken for a leading BOM.
    return [
        (
            (preamble or " " * bool(start)).encode("latin-1")
            + read_range(uri, start, end),
        )
    ]
