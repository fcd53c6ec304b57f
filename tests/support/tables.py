"""Builders for small test tables. All hosts, documents and errors in them are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontoprobe.sources.tables import SCHEMAS
from ontoprobe.vocabulary import ACCEPT_HEADERS, OWL, RDF, RDFS, SKOS, XSD

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null. ``schema`` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **rows) -> str:
    """Write every source table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate random low-cardinality rows, so that ties, duplicates, nulls, cycles and near-duplicates are common."""
    rng = random.Random(seed)
    hosts = [
        "https://a.example",
        "http://a.example",
        "HTTPS://u@B.example:8443",
        "https://c.example",
    ]
    urls = [
        host + path
        for host in hosts
        for path in ("", "/", "/x", "/d/x", "/d/y", "/d/x?q")
    ]
    padding = ["", "", " ", "\t", "\xa0", "\x1f", chr(0x3000), chr(0x200B)]
    raw_iris = [
        *urls,
        "",
        "urn:x",
        "a b",
        urls[2] + "#",
        "http:///x",
        urls[2] + " (old)",
    ]
    return {
        "iri_lines": [
            (3 * n, rng.choice(padding) + rng.choice(raw_iris) + rng.choice(padding))
            for n in range(90)
        ],
        "exchanges": _add_duplicates(rng, _generate_exchanges(rng, urls)),
        "audit_log": _add_duplicates(
            rng, _generate_audit_log(rng, [*urls[::2], "urn:x"])
        ),
        **_generate_archive(rng),
    }


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_exchanges(rng: random.Random, urls: list[str]) -> list:
    locations = [
        *urls,
        "x",
        "./y#f",
        "../x",
        "/d/../x",
        "?q",
        "#f",
        "",
        None,
        "//c.example/x",
        "..",
        "/gone",
    ]
    content_types = [
        "text/turtle",
        " text/n3 ;a=b",
        "Text/Turtle",
        "a/b.TTL",
        "a.nt/b",
        "text/html",
        "",
        "Unknown",
        None,
    ]
    return [
        (
            exchange_id,
            START_TIME
            + timedelta(
                seconds=30 * rng.randrange(400), microseconds=rng.choice([0, 0, 0, 1])
            ),
            rng.choice(urls),
            rng.choice(ACCEPT_HEADERS),
            rng.choice(
                [
                    200,
                    200,
                    200,
                    301,
                    301,
                    302,
                    303,
                    307,
                    308,
                    308,
                    300,
                    404,
                    429,
                    503,
                    None,
                ]
            ),
            rng.choice(locations),
            rng.choice(content_types),
            rng.choice([None, b"", b"<a:s> <a:p> <a:o> .", b"\xff"]),
            rng.choice([None] * 12 + ["timed out", ""]),
            rng.choice([None, 15000, rng.randrange(20000)]),
        )
        for exchange_id in range(400)
    ]


def _generate_audit_log(rng: random.Random, iris: list[str]) -> list:
    error_messages = [
        None,
        "",
        "HTTP 404",
        "Parse error: a",
        "Parse error:",
        "parse error: a",
        ' "two",\r\nlines\n\\',
    ]
    return [
        (
            row_id,
            (run_id := rng.choice([1, 2, 3, 5, 6, 8, 9, 12])),
            START_TIME + timedelta(days=7 * (run_id + rng.choice([0, 0, 0, -2]))),
            (iri := rng.choice(iris[: len(iris) - run_id // 3])),
            rng.choice([*ACCEPT_HEADERS, "text/html"]),
            rng.choice(["200", "200", "404", "ERROR"]),
            rng.choice(
                [None, "", iri, iri, f"https://files.example/{rng.randrange(300)}"]
            ),
            rng.choice([None, "Unknown", "text/turtle; a=b", "text/n3", "TEXT/N3"]),
            rng.random() < (0.15 if len(iri) % 2 else 0.7),
            rng.choice([None, "", "v1", "v1", "V1", "v2"]),
            rng.choice([None, None, None, "v0"]),
            rng.choice([0, 5, 10, 10, 10, 20, 21]),
            rng.choice(error_messages),
        )
        for row_id in range(900)
    ]


def _generate_archive(rng: random.Random) -> dict[str, list]:
    iris = [
        f"https://o.example/{name}"
        for name in ("a", "b", "c", "d#e", "d#f", "g/", "h", "i", "j", "k")
    ] + ["urn:z"]
    nodes = [(iri, "iri") for iri in iris] + [
        (label, "bnode") for label in ("b1", "b2", "b3", iris[0])
    ]
    lexical_forms = [
        "",
        " ",
        "a",
        "A",
        "1",
        "+01",
        "1.",
        ".",
        "true",
        "True",
        "1\n",
        iris[0],
        OWL + "Ontology",
        RDF + "nil",
    ]
    lexical_forms += [
        "2024-02-29Z",
        "2023-02-29",
        "0000-01-01",
        "2020-01-01+14:00",
        "2020-01-01-14:01",
        "1582-10-10",
    ]
    datatypes = [
        None,
        None,
        *(XSD + name for name in ("string", "boolean", "integer", "decimal", "date")),
    ]
    classes = [
        OWL + name
        for name in (
            "Ontology",
            "Ontology",
            "Class",
            "Class",
            "Restriction",
            "ObjectProperty",
        )
    ]
    link_predicates = [
        OWL + "versionIRI",
        OWL + "priorVersion",
        RDF + "first",
        RDF + "rest",
        RDFS + "domain",
    ]
    literal_predicates = [
        RDFS + "label",
        RDFS + "label",
        SKOS + "definition",
        OWL + "deprecated",
        "urn:p",
        *link_predicates[:4],
    ]
    literal_predicates += [
        f"https://v.example/{name}"
        for name in ("title", "x#license", "creator", "Title")
    ]

    def generate_triple() -> tuple:
        draw = rng.random()
        if draw < 0.3:
            return (
                *rng.choice(nodes),
                rng.choice([RDF + "type"] * 5 + link_predicates),
                rng.choice(classes),
                "iri",
                None,
                None,
            )
        if draw < 0.55:
            predicate = rng.choice(
                link_predicates * 2 + [OWL + "imports", RDFS + "subClassOf"] * 2
            )
            return (
                *rng.choice(nodes),
                predicate,
                *rng.choice([*nodes, ("urn:absent", "iri")]),
                None,
                None,
            )
        literal = (
            rng.choice(lexical_forms),
            "literal",
            rng.choice(datatypes),
            rng.choice([None, None, "", "en", "EN-gb", "de"]),
        )
        return *rng.choice(nodes[::3]), rng.choice(literal_predicates), *literal

    def generate_rdf_list() -> list[tuple]:
        cells = [(f"c{n}", "bnode") for n in range(rng.choice([1, 2, 6, 7, 40]))]
        terminators = [(RDF + "nil", "iri")] * 3 + [
            (RDF + "nil", "literal"),
            rng.choice(cells),
            rng.choice(nodes),
        ]
        rest_edges = [
            *zip(cells, [*cells[1:], rng.choice(terminators)]),
            (("side", "bnode"), rng.choice(cells)),
        ]
        first_triples = [
            (*cell, RDF + "first", *rng.choice(nodes), None, None)
            for cell, _ in rest_edges
        ]
        return first_triples + [
            (*cell, RDF + "rest", *next_cell, None, None)
            for cell, next_cell in rest_edges
        ]

    base_graphs = [
        [generate_triple() for _ in range(50)] + generate_rdf_list() for _ in range(5)
    ]
    quads = []
    for doc_id in range(3, 66):
        triples = [
            row
            for row in rng.choice(base_graphs)
            if rng.random() < 0.97 or doc_id % 3 == 0
        ]
        triples += [generate_triple() for _ in range(doc_id % 3 * 4)] + (
            generate_rdf_list() if doc_id % 5 == 0 else []
        )
        graph_names = [None] if doc_id % 3 == 0 else [None] * 30 + ["urn:g", ""]
        quads += [
            (doc_id, 2 * n, *row, rng.choice(graph_names))
            for n, row in enumerate(_add_duplicates(rng, triples))
        ]
    documents = [
        (
            n,
            rng.randrange(3),
            rng.choice(iris[:-2]),
            rng.choice(["xml", "nt"]),
            None,
            START_TIME,
        )
        for n in range(60)
    ]
    return {"archive_docs": documents, "quads": _add_duplicates(rng, quads)}
