"""Check that graphs round-trip through all six RDF syntaxes and that corrupted input never fails a job."""

import json
import random
from collections import defaultdict
from xml.sax.saxutils import escape, quoteattr

import pytest

from ontoprobe import ingest
from ontoprobe.plans import ingestion
from ontoprobe.readers.documents import SYNTAXES
from ontoprobe.vocabulary import SYNTAX_BY_SUFFIX, XSD
from tests.support.graphs import BASE, is_isomorphic, row_to_triple
from tests.support.tables import START_TIME, frame, read_rows, write_tables
from tests.support.turtle import iri, literal


def generate_random_graph(rng: random.Random) -> list[tuple]:
    nodes = [iri(f"http://e/{name}") for name in ("a", "b#", "c?d&e", "\xe9")] + [
        ("bnode", f"b{n}", None, None) for n in range(3)
    ]

    def generate_object() -> tuple:
        text = "".join(
            rng.choices(
                ["a", "u", " ", *"\\\"'<>&#.@\t\r\n\xe9", chr(0x2028), chr(0x1F600)],
                k=rng.randrange(6),
            )
        )
        annotation = rng.choice(
            [
                (None, None),
                (XSD + "string", None),
                ("http://e/t", None),
                (None, "en-gb"),
            ]
        )
        return rng.choice([literal(text, *annotation), rng.choice(nodes)])

    triples = [
        (rng.choice(nodes), iri(f"http://e/{rng.choice('pq')}"), generate_object())
        for _ in range(rng.randrange(12))
    ]
    return triples + triples[:2]


def as_lines(triples) -> str:
    def serialize_term(kind, text, datatype, language) -> str:
        if kind != "literal":
            return f"<{text}>" if kind == "iri" else f"_:{text}"
        return json.dumps(text, ensure_ascii=False) + (
            f"^^<{datatype}>" if datatype else f"@{language}" if language else ""
        )

    return "".join(
        " ".join(serialize_term(*term) for term in triple) + " .\n"
        for triple in triples
    )


def as_xml(triples) -> str:
    def serialize_triple(subject, predicate, obj) -> str:
        kind, text, datatype, language = obj
        attribute_values = {
            "iri": {"r:resource": text},
            "bnode": {"r:nodeID": text},
        }.get(kind, {"r:datatype": datatype, "xml:lang": language})
        attributes = "".join(
            f" {name}={quoteattr(value)}"
            for name, value in attribute_values.items()
            if value
        )
        content, tag = (
            escape(text, {"\r": "&#13;"}) if kind == "literal" else ""
        ), predicate[1][-1]
        subject_attribute = (
            f"r:{'about' if subject[0] == 'iri' else 'nodeID'}={quoteattr(subject[1])}"
        )
        return f"<r:Description {subject_attribute}><{tag}{attributes}>{content}</{tag}></r:Description>"

    nodes = "".join(serialize_triple(*triple) for triple in triples)
    return f'<r:RDF xmlns:r="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="http://e/">{nodes}</r:RDF>'


def as_json(triples) -> str:
    def serialize_term(kind, text, datatype, language) -> dict:
        if kind != "literal":
            return {"@id": text if kind == "iri" else f"_:{text}"}
        return {"@value": text} | (
            {"@type": datatype}
            if datatype
            else {"@language": language} if language else {}
        )

    return json.dumps(
        [serialize_term(*s) | {p[1]: serialize_term(*o)} for s, p, o in triples]
    )


WRITERS = {
    "owl": (as_xml, ingestion.ingest_rdfxml),
    "TTL": (as_lines, ingestion.ingest_turtle),
    "n3": (as_lines, ingestion.ingest_n3),
    "json": (as_json, ingestion.ingest_jsonld),
    "nt": (as_lines, ingestion.ingest_ntriples),
    "nq": (as_lines, ingestion.ingest_nquads),
}
GRAPHS = [generate_random_graph(random.Random(seed)) for seed in range(200)]


@pytest.mark.parametrize("suffix", WRITERS)
def test_round_trip(spark, tmp_path, suffix):
    serialize, plan = WRITERS[suffix]
    files = [(n, f"{n}.{suffix}", serialize(graph)) for n, graph in enumerate(GRAPHS)]
    files += [
        (-1, f"bad.{suffix}", serialize(GRAPHS[0]) + "made-up junk"),
        (-2, "other.txt", serialize(GRAPHS[0])),
    ]
    data_dir = write_tables(
        tmp_path,
        rdf_files=[
            (n, path, BASE, START_TIME, body.encode()) for n, path, body in files
        ],
    )

    triples_by_file = defaultdict(list)
    for row in plan(spark, data_dir, str(tmp_path / "errors")).toArrow().to_pylist():
        bnode_labels = {
            position: row[f"{position}_label"]
            for position in "so"
            if row[f"{position}_kind"] == "bnode"
        }
        assert all(row[position] is None for position in bnode_labels)
        triples_by_file[row["file_id"]].append(row_to_triple(row | bnode_labels))
    assert min(triples_by_file) >= 0
    assert all(
        len(triples_by_file[n]) == len(set(graph))
        and is_isomorphic(triples_by_file[n], graph)
        for n, graph in enumerate(GRAPHS)
    )
    assert [
        row.doc_id for row in spark.read.parquet(str(tmp_path / "errors")).collect()
    ] == [-1]


def test_corrupted_bytes_never_fail_the_job(spark, sample_dir):
    # The corruption is synthetic: arbitrary bytes are spliced into sample files.
    rng, documents = random.Random(9), []
    splices = [
        b"\\uD800",
        b"\\U",
        b"\\",
        b'"',
        b"<",
        b"\xff",
        b"\0",
        b"&#xD800;",
        b"[",
        b"{",
        b"%",
        b"$1",
        b"",
    ]
    files = [
        row for row in read_rows(sample_dir, "rdf_files") if 0 < len(row["body"]) < 5000
    ]
    for doc_id in range(2000):
        file = rng.choice(files)
        offset = rng.randrange(len(file["body"]))
        body = (
            file["body"][:offset]
            + rng.choice([*splices, rng.randbytes(3)])
            + file["body"][offset + rng.choice([0, 1, 50]) :]
        )
        syntax = SYNTAX_BY_SUFFIX.get(
            file["file_path"].rpartition(".")[2]
        ) or rng.choice(SYNTAXES)
        documents.append((doc_id, syntax, rng.choice([BASE, "", "no scheme"]), body))
    status_rows = ingest(
        frame(
            spark,
            "doc_id INT, rdf_format STRING, base_iri STRING, body BINARY",
            documents,
        )
    ).status.collect()
    assert sorted(row.doc_id for row in status_rows) == list(range(2000))
    assert all(row.parsed_successfully == (row.detail is None) for row in status_rows)
