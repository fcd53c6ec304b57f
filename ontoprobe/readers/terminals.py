"""Grammar terminals shared by N-Triples, N-Quads and Turtle, as Java regular expressions.

Every quantifier is possessive. Java matches a greedy group recursively, which overflows the stack
on a literal of a few thousand characters. Long runs of one character class are written ``(?>[...]+)``, which is
equivalent to ``[...]++`` but which Java matches in a tighter loop.

Java tests the ranges of a character class sequentially, but uses a lookup table for single Latin-1 characters. The
classes applied to every character of a document therefore list their ASCII members explicitly and test those first.
"""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    decode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    translate,
    unhex,
    when,
)

_NON_ASCII_LETTERS = (
    r"\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
NAME_START = rf"[{ascii_letters}][\x80-\x{{EFFFF}}&&[{_NON_ASCII_LETTERS}]]"
NAME_PART = rf"[{ascii_letters}0123456789_\-][\x80-\x{{EFFFF}}&&[{_NON_ASCII_LETTERS}\u00B7\u0300-\u036F\u203F-\u2040]]"

_CONTROLS_AND_SPACE = "".join(rf"\x{code:02X}" for code in range(0x21))
IRI_CHARACTER = rf"""[^{_CONTROLS_AND_SPACE}<>"{{}}|^`\\]"""

HEX = "[0-9A-Fa-f]"
_SURROGATE = "[Dd][89A-Fa-f]"
_CODE_POINT = rf"\\(?:(?:u|U0000)(?!{_SURROGATE})|u[Dd][89ABab]{HEX}{{2}}\\u(?=[Dd][C-Fc-f])|U000[1-9A-Fa-f]|U0010){HEX}{{4}}"
# Characters not allowed in an IRI, even when escaped: control characters, space and <>"{}|^`\
_FORBIDDEN_IRI_ESCAPE = rf"\\(?:u|U0000)00(?:[01]{HEX}|2[02]|[35][CEce]|60|7[B-Db-d])"

ESCAPE = rf"""\\[tbnrf"'\\]|{_CODE_POINT}"""
IRI_TEXT = rf"(?:(?>{IRI_CHARACTER}+)|(?!{_FORBIDDEN_IRI_ESCAPE}){_CODE_POINT})*+"
LANGUAGE = "[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"


def quoted_text_pattern(quote: str) -> str:
    """Return a regex for the contents of a single-line string delimited by ``quote``."""
    return rf"(?:(?>[^{quote}\\\r\n]+)|{ESCAPE})*+"


def unescape(text: Column) -> Column:
    """Decode the backslash escapes in text that has already matched one of the terminals."""

    def decode_segment(segment: Column) -> Column:
        encoded_bytes = unhex(regexp_replace(segment, r"\\(?:u|U0000|U)", ""))
        return (
            when(~segment.startswith("\\"), segment)
            .when(
                length(segment) == 2,
                translate(substring(segment, 2, 1), "tbnrf", "\t\b\n\r\f"),
            )
            .when(segment.rlike(r"\A.(?:u|U0000)"), decode(encoded_bytes, "UTF-16BE"))
            .otherwise(decode(encoded_bytes, "UTF-32"))
        )

    segments = regexp_extract_all(text, lit(r"[^\\]++|(?:\\u.{4})++|\\U.{8}|\\."), 0)
    return when(
        text.contains("\\"), array_join(transform(segments, decode_segment), "")
    ).otherwise(text)
