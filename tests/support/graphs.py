"""Parse documents with Spark into plain Python graphs, and check graph isomorphism by brute force."""

from collections import Counter, defaultdict
from typing import NamedTuple

from ontoprobe.readers.documents import read_statements
from ontoprobe.vocabulary import OWL, RDF, XSD
from tests.support import turtle
from tests.support.tables import frame

BASE = "http://example.org/dir/doc"
PREFIXES = f"@prefix : <http://e/> . @prefix rdf: <{RDF}> . @prefix xsd: <{XSD}> . @prefix owl: <{OWL}> . "


class ParseResult(NamedTuple):
    statements: list[tuple]
    """Statements in document order, up to the first error. A statement in a named graph has a fourth term."""
    error: str | None


def parse_all(
    spark, documents: list[tuple[str, str | bytes]], contexts=None
) -> list[ParseResult]:
    """Parse ``(syntax, body)`` pairs in a single Spark job."""
    rows = [
        (doc_id, syntax, BASE, body if isinstance(body, bytes) else body.encode())
        for doc_id, (syntax, body) in enumerate(documents)
    ]
    documents_df = frame(
        spark, "doc_id INT, rdf_format STRING, base_iri STRING, body BINARY", rows
    )
    return collect_parse_results(
        read_statements(documents_df, contexts, {syntax for syntax, _ in documents}),
        len(documents),
    )


def collect_parse_results(statements_df, num_documents: int) -> list[ParseResult]:
    """Collect the reader output into one ``ParseResult`` per ``doc_id``, in order starting from 0."""
    statements, errors = defaultdict(list), {}
    for row in sorted(
        statements_df.toArrow().to_pylist(), key=lambda row: row["stmt_pos"]
    ):
        if row["error"] is not None:
            errors.setdefault(row["doc_id"], row["error"])
        elif row["doc_id"] not in errors:
            graph_term = (
                [
                    (
                        "bnode" if row["g"].startswith("_:") else "iri",
                        row["g"],
                        None,
                        None,
                    )
                ]
                if row["g"]
                else []
            )
            statements[row["doc_id"]].append((*row_to_triple(row), *graph_term))
    return [
        ParseResult(statements[doc_id], errors.get(doc_id))
        for doc_id in range(num_documents)
    ]


def row_to_triple(row: dict) -> tuple:
    object_term = (
        row["o_kind"],
        *turtle.literal(row["o"], row["o_datatype"], row["o_lang"])[1:],
    )
    return (row["s_kind"], row["s"], None, None), turtle.iri(row["p"]), object_term


def graph(text: str) -> set[tuple]:
    """Parse Turtle with ``PREFIXES`` predeclared. Statements after ``GRAPH name`` belong to that named graph."""
    default_section, *named_sections = text.split("GRAPH ")
    statements = []
    for graph_name, section in [
        (None, default_section),
        *(section.split(" ", 1) for section in named_sections),
    ]:
        triples, is_valid = turtle.read(PREFIXES + section, BASE)
        assert is_valid, section
        graph_term = (
            turtle.read(f"{PREFIXES} {graph_name} a :x .", BASE)[0][0][:1]
            if graph_name
            else ()
        )
        statements += [triple + graph_term for triple in triples]
    return set(statements)


def is_isomorphic(left, right) -> bool:
    """Check whether two sets of statements are equal up to blank node renaming, using backtracking search."""
    left, right = set(left), set(right)
    by_bnode = [defaultdict(list), defaultdict(list)]
    for statements, index in zip((left, right), by_bnode):
        for statement in statements:
            for node in {term for term in statement if term[0] == "bnode"}:
                index[node].append(statement)

    def mask_bnodes(statements, node=None) -> Counter:
        return Counter(
            tuple(term == node if term[0] == "bnode" else term for term in row)
            for row in statements
        )

    def extend_mapping(mapping: dict) -> bool:
        unmapped = [node for node in by_bnode[0] if node not in mapping]
        if not unmapped:
            return True
        node = max(
            unmapped,
            key=lambda node: sum(
                term in mapping for row in by_bnode[0][node] for term in row
            ),
        )
        for candidate in by_bnode[1].keys() - mapping.values():
            if mask_bnodes(by_bnode[0][node], node) == mask_bnodes(
                by_bnode[1][candidate], candidate
            ):
                extended = mapping | {node: candidate}
                fully_mapped = (
                    row
                    for row in by_bnode[0][node]
                    if all(term in extended or term[0] != "bnode" for term in row)
                )
                if all(
                    tuple(extended.get(term, term) for term in row) in right
                    for row in fully_mapped
                ) and extend_mapping(extended):
                    return True
        return False

    return (
        mask_bnodes(left) == mask_bnodes(right)
        and len(by_bnode[0]) == len(by_bnode[1])
        and extend_mapping({})
    )


def assert_parses_to(result: ParseResult, expected: str) -> None:
    assert result.error is None
    assert is_isomorphic(result.statements, graph(expected)), result.statements
