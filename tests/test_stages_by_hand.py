"""Test each audit stage against hand-computed rows, using a small synthetic IRI list and archive."""

from hashlib import sha256

import pytest

from ontoprobe.plans import stages
from ontoprobe.vocabulary import ACCEPT_HEADERS, OWL, RDF
from tests.support.compare import to_multiset
from tests.support.tables import START_TIME, write_tables

XML, TURTLE, JSON, LINES, N3 = ACCEPT_HEADERS
ONE, TWO, FILE = (f"http://example.org/{name}" for name in ("one", "two", "one.ttl"))
ONTOLOGY, VERSION, PRIOR = (
    OWL + name for name in ("Ontology", "versionIRI", "priorVersion")
)
BODY, PAGE = b"<a:s> <a:p> <a:o> .", b"<html>"

LARGE_LINE_NUMBER = 5 << 20
RAW_IRI_ROWS = [
    (LARGE_LINE_NUMBER, ONE),
    (2, " \t"),
    (3, f"　{ONE} "),
    (4, ""),
    (9, TWO),
]
CLEANED_IRI_ROWS = [(3, ONE), (9, TWO), (LARGE_LINE_NUMBER, ONE)]
RECORDED_RESPONSES = {
    1: {
        "url": ONE,
        "accept_header": XML,
        "status_code": 200,
        "content_type": "text/html; charset=utf-8",
        "body": PAGE,
    },
    2: {
        "url": ONE,
        "accept_header": TURTLE,
        "status_code": 303,
        "location_header": "one.ttl",
    },
    3: {
        "url": FILE,
        "accept_header": TURTLE,
        "status_code": 200,
        "content_type": "text/turtle;q=1",
        "body": BODY,
    },
    4: {
        "url": ONE,
        "accept_header": JSON,
        "status_code": 406,
        "content_type": "text/plain",
    },
    5: {
        "url": ONE,
        "accept_header": LINES,
        "status_code": 200,
        "content_type": LINES,
        "error_text": "cut off",
    },
}
STATEMENT_ROWS = [
    (1, 0, "x", "iri", RDF + "type", ONTOLOGY, "iri"),
    (1, 1, "x", "iri", VERSION, "v2", "iri"),
    (1, 2, "x", "iri", PRIOR, "v1", "iri"),
    (1, 3, "x", "iri", VERSION, "v2", "iri"),
    (1, 4, "no-ontology", "iri", VERSION, "v9", "iri"),
    (1, 5, "x", "iri", VERSION, "v8", "iri", None, None, "graph"),
    (2, 0, "x", "bnode", VERSION, "v1", "literal"),
    (2, 1, "x", "bnode", "any-link", ONTOLOGY, "iri"),
    (2, 2, "x", "iri", PRIOR, "v0", "iri"),
    (2, 3, "y", "iri", RDF + "type", ONTOLOGY, "literal"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    exchanges = [
        {"exchange_id": exchange_id, "fetched_at": START_TIME} | response
        for exchange_id, response in RECORDED_RESPONSES.items()
    ]
    paths = ["a/b.ttl", "c.OWL", "d.nt.bak", "e.json/f", "g.nq"]
    return write_tables(
        tmp_path_factory.mktemp("stages"),
        iri_lines=RAW_IRI_ROWS,
        exchanges=exchanges * 2,
        rdf_files=[
            (file_id, path, ONE, START_TIME, b"") for file_id, path in enumerate(paths)
        ],
        archive_docs=[(1, 1, ONE, "nquads"), (2, 1, TWO, "nt"), (3, 2, TWO, "xml")],
        quads=STATEMENT_ROWS,
    )


PROBE_ROWS = [(*line, accept) for line in CLEANED_IRI_ROWS for accept in ACCEPT_HEADERS]
UNRECORDED_RESULT = (None, None, None, "No recorded response")
FETCH_RESULTS = [
    (XML, 200, 6, sha256(PAGE).hexdigest(), None),
    (TURTLE, 200, 19, sha256(BODY).hexdigest(), None),
    (JSON, 406, None, None, None),
    (LINES, None, None, None, "cut off"),
    (N3, *UNRECORDED_RESULT),
]
RESPONSES = [
    (XML, 200, ONE, "text/html; charset=utf-8"),
    (TURTLE, 200, FILE, "text/turtle;q=1"),
    (JSON, 406, ONE, "text/plain"),
]
MEDIA_TYPES = [
    (1, "text/html", None),
    (2, "Unknown", None),
    (3, TURTLE, "turtle"),
    (4, "text/plain", None),
    (5, LINES, "nt"),
]
EXPECTED_ROWS = {
    stages.clean_iris: CLEANED_IRI_ROWS,
    stages.expand_probes: PROBE_ROWS,
    stages.audit_order: [
        (position, *probe) for position, probe in enumerate(PROBE_ROWS, 1)
    ],
    stages.fetch_responses: [
        *(
            (line_no, *row)
            for line_no in (3, LARGE_LINE_NUMBER)
            for row in FETCH_RESULTS
        ),
        *((9, accept, *UNRECORDED_RESULT) for accept in ACCEPT_HEADERS),
    ],
    stages.response_metadata: [
        (line_no, *row) for line_no in (3, LARGE_LINE_NUMBER) for row in RESPONSES
    ],
    stages.status_gate: [(1, 2), (3, 2)],
    stages.unknown_format: [(1, ONE, "text/html; charset=utf-8")],
    stages.media_type: [row[:2] for row in MEDIA_TYPES],
    stages.rdf_format: MEDIA_TYPES,
    stages.format_from_suffix: [
        (0, "turtle"),
        (1, "xml"),
        (2, None),
        (3, None),
        (4, "nquads"),
    ],
    stages.ontology_subjects: [(1, "x", "iri"), (2, "x", "bnode")],
    stages.version_iris: [(1, 1, "x", "v2", "iri"), (2, 0, "x", "v1", "literal")],
    stages.prior_versions: [(1, 2, "x", "v1", "iri")],
    stages.term_text: [("v1", 1, 1, 0), ("v2", 1, 0, 0)],
    stages.attach_summaries: [
        (1, 1, ONE, "nquads", 4, "v2", "v1"),
        (2, 1, TWO, "nt", 4, "v1", None),
        (3, 2, TWO, "xml", 0, None, None),
    ],
}


@pytest.mark.parametrize("stage", EXPECTED_ROWS)
def test_stage_returns_expected_rows(spark, data_dir, stage):
    assert to_multiset(stage(spark, data_dir)) == to_multiset(EXPECTED_ROWS[stage])
