"""A simple recursive-descent Turtle parser, used to parse expected graphs and as a reference for the Spark reader."""

import re
from itertools import count

from ontoprobe.readers.helpers.references import resolve
from ontoprobe.vocabulary import OWL, RDF, XSD

_ESCAPE = r"\\(?:[tbnrf\"'\\]|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})"
_LOCAL = r"(?:[\w:]|%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%])"
_PREFIX = r"(?:[^\W\d_](?:[\w.\-]*[\w\-])?)?:"
_NAME = rf"({_PREFIX})({_LOCAL}(?:(?:{_LOCAL}|[.\-])*(?:{_LOCAL}|-))?)?"
_NUMBERS = {
    "double": r"[+-]?(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+",
    "decimal": r"[+-]?\d*\.\d+",
    "integer": r"[+-]?\d+",
}
_WHITESPACE_OR_COMMENT = re.compile(r"(?:[ \t\r\n]|#[^\r\n]*)*")


def iri(text: str) -> tuple:
    return "iri", text, None, None


def literal(
    text: str, datatype: str | None = None, language: str | None = None
) -> tuple:
    return (
        "literal",
        text,
        None if datatype == XSD + "string" else datatype,
        language and language.lower(),
    )


def read(text: str, base: str, n3: bool = False) -> tuple[list[tuple], bool]:
    """Return the triples of all fully parsed statements, and whether the whole text was valid."""
    parser = _TurtleParser(text, base, n3)
    num_valid_triples = 0
    try:
        while not parser.take(r"\Z"):
            parser.statement()
            num_valid_triples = len(parser.triples)
    except (SyntaxError, KeyError):
        return parser.triples[:num_valid_triples], False
    return parser.triples, True


def _unescape(text: str) -> str:
    char_escapes = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\"))
    return re.sub(
        _ESCAPE,
        lambda match: char_escapes.get(match[0][1]) or chr(int(match[0][2:], 16)),
        text,
    )


class _TurtleParser:
    def __init__(self, text: str, base: str, n3: bool):
        self.text = text
        self.at = 0
        self.base = base
        self.n3 = n3
        self.prefixes, self.triples = {}, []
        self.fresh = (("bnode", f" {bnode_id}", None, None) for bnode_id in count())

    def take(self, pattern: str):
        match = re.compile(pattern).match(
            self.text, _WHITESPACE_OR_COMMENT.match(self.text, self.at).end()
        )
        self.at = match.end() if match else self.at
        return match

    def word(self, pattern: str):
        return self.take(f"(?!{_PREFIX})(?:{pattern})(?![A-Za-z])")

    def need(self, result):
        if not result:
            raise SyntaxError(self.at)
        return result

    def statement(self) -> None:
        if keyword := self.take("@(?:prefix|base)(?![A-Za-z])") or self.word(
            "(?i:prefix|base)"
        ):
            if keyword[0].lower().endswith("prefix"):
                prefix = self.need(self.take(_PREFIX))[0]
                self.prefixes[prefix] = self.need(self.reference())[1]
            else:
                self.base = self.need(self.reference())[1]
            if not keyword[0].startswith("@"):
                return
        elif subject := self.node():
            self.need(self.predicates(subject))
        else:
            self.predicates(self.need(self.described()))
        self.need(self.take(r"\.(?!\d)"))

    def predicates(self, subject: tuple) -> bool:
        has_predicate = False
        while True:
            keyword = self.n3 and self.word("has|is")
            verb = self.need(self.name()) if keyword else self.name()
            verb = (
                verb
                or self.word("a")
                and iri(RDF + "type")
                or self.n3
                and self.take("=")
                and iri(OWL + "sameAs")
            )
            if not verb:
                return has_predicate
            has_predicate = True
            is_inverse = keyword and keyword[0] == "is" and self.need(self.word("of"))
            while True:
                insert_pos = len(self.triples)
                obj = self.need(self.value())
                self.need(not is_inverse or obj[0] != "literal")
                self.triples.insert(
                    insert_pos,
                    (obj, verb, subject) if is_inverse else (subject, verb, obj),
                )
                if not self.take(","):
                    break
            if not self.take(";"):
                return True
            while self.take(";"):
                pass

    def reference(self):
        match = self.take(
            r"<((?:[^\x00-\x20<>\"{}|^`\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*)>"
        )
        return match and iri(resolve(self.base, _unescape(match[1])))

    def name(self):
        match = self.take(_NAME)
        return (
            iri(self.prefixes[match[1]] + (match[2] or "").replace("\\", ""))
            if match
            else self.reference()
        )

    def node(self):
        if match := self.take(r"_:\w(?:[\w.\-]*[\w\-])?"):
            return "bnode", match[0], None, None
        if self.take(rf"\[(?>{_WHITESPACE_OR_COMMENT.pattern})\]"):
            return next(self.fresh)
        if not self.take(r"\("):
            return self.name()
        members = list(iter(self.value, None))
        self.need(self.take(r"\)"))
        cells = [*(next(self.fresh) for _ in members), iri(RDF + "nil")]
        for cell, member, next_cell in zip(cells, members, cells[1:]):
            self.triples += [
                (cell, iri(RDF + "first"), member),
                (cell, iri(RDF + "rest"), next_cell),
            ]
        return cells[0]

    def described(self):
        if self.take(r"\["):
            node = next(self.fresh)
            return self.need(self.predicates(node) and self.take(r"\]")) and node

    def value(self):
        for type_name, pattern in _NUMBERS.items():
            if match := self.take(pattern):
                return literal(match[0], XSD + type_name)
        if match := self.word("true|false"):
            return literal(match[0], XSD + "boolean")
        for quote in "\"'":
            match = self.take(
                rf"{quote * 3}((?:{quote}{{0,2}}(?:[^{quote}\\]|{_ESCAPE}))*){quote * 3}"
            )
            if match := match or self.take(
                rf"{quote}((?:[^{quote}\\\r\n]|{_ESCAPE})*){quote}"
            ):
                lang_tag = self.take("@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)")
                datatype = (
                    None
                    if lang_tag
                    else self.take(r"\^\^") and self.need(self.name())[1]
                )
                return literal(_unescape(match[1]), datatype, lang_tag and lang_tag[1])
        return self.node() or self.described()
