"""Check each report against hand-computed results on a small synthetic dataset with ties, nulls and duplicates."""

from datetime import timedelta

import pytest

from ontoprobe.plans import history, quality, traffic
from ontoprobe.vocabulary import OWL, RDF, RDFS, XSD
from tests.support.compare import to_multiset
from tests.support.tables import START_TIME, write_tables

TTL, N3 = "text/turtle", "text/n3"
A, B, C = "http://H/a", "http://h/b", "urn:c"
P, Q, R = "https://p/", "http://q/", "http://q/r"


def get_run_timestamp(run_no: int):
    return START_TIME + timedelta(weeks=run_no)


def make_log_row(
    run_no,
    iri,
    accept,
    status,
    triple_count=0,
    version=None,
    served=None,
    url=None,
    message=None,
) -> tuple:
    return (
        run_no,
        get_run_timestamp(run_no),
        iri,
        accept,
        status,
        url,
        served,
        triple_count > 0,
        version,
        None,
        triple_count,
        message,
    )


def hop(url, status, offset_seconds=0, location=None, served=None, accept=TTL) -> tuple:
    return (
        START_TIME + timedelta(seconds=offset_seconds),
        url,
        accept,
        status,
        location,
        served,
    )


def make_statement_row(
    doc_id, s, p, o, o_kind="iri", datatype=None, language=None, graph=None
) -> tuple:
    return (
        doc_id,
        s,
        "bnode" if s == "_:r" else "iri",
        p,
        o,
        o_kind,
        datatype,
        language,
        graph,
    )


LOG_ROWS = [
    make_log_row(1, A, TTL, "200", 10, "v1", TTL, "u"),
    make_log_row(1, A, N3, "200", 12, None, TTL + "; q"),
    # The next two rows tie on timestamp, so the later log entry takes precedence.
    make_log_row(2, A, TTL, "500"),
    make_log_row(2, A, TTL, "200", 10, "v2", TTL),
    make_log_row(3, A, TTL, "ERROR"),
    make_log_row(5, A, TTL, "200", served=None, message="Parse error: x"),
    make_log_row(6, A, TTL, "200", 20, "v1", TTL),
    make_log_row(7, A, TTL, "200", 21, "v1", TTL),
    make_log_row(1, B, TTL, "200", 5, None, TTL, "u"),
    make_log_row(7, C, N3, "404", url="u", message="HTTP 404"),
]
HOP_ROWS = [
    hop(P, 500),
    hop(P, 301, location=Q + "#x"),
    hop(Q, 302, 10, location="r"),
    hop(R, 200, 70, served=TTL + " ;x"),
    hop(R, 200, 70, accept=N3),
    hop(Q, 429, 71, accept=N3),
    hop("http://z/1", 302, location="2"),
    hop("http://z/2", 302, location="2"),
]
STATEMENT_ROWS = [
    make_statement_row(1, "x#Old", RDF + "type", OWL + "Class"),
    make_statement_row(2, "x", RDF + "type", OWL + "Ontology"),
    make_statement_row(2, "x", "d/title", " ", "literal"),
    make_statement_row(2, "x", "d/title", "T", "literal"),
    make_statement_row(2, "x", "d/title", "T", "literal", XSD + "string"),
    make_statement_row(2, "x#A", RDF + "type", OWL + "Class"),
    make_statement_row(2, "x#A", RDFS + "label", "a", "literal", None, "EN-gb"),
    make_statement_row(2, "x#A", RDFS + "label", "A", "literal", None, "en"),
    make_statement_row(2, "x#A", RDFS + "label", "a", "literal"),
    make_statement_row(2, "x#A", RDFS + "subClassOf", "x#Old"),
    make_statement_row(2, "_:r", OWL + "onProperty", "x#Old"),
    make_statement_row(2, "x#B", RDF + "type", OWL + "Class", graph="g"),
    *[make_statement_row(2, "x", "d/date", "2023-02-29", "literal", XSD + "date")] * 2,
]

EXPECTED_ROWS = {
    history.negotiation_matrix: [
        (A, 7, None, "served", None, None, None, 1),
        (B, 1, None, "served", None, None, None, 1),
        (C, 7, None, None, None, None, "404", 0),
    ],
    history.served_type_mismatches: [
        ("h", N3, TTL, 1, 1, 1, 1.0),
        ("h", TTL, "Unknown", 1, 1, 0, 1 / 6),
    ],
    history.syntax_agreement: [(1, A, 2, 10, 12, 10, [N3], False)],
    history.audit_changes: [
        (2, A, TTL, 1, "new_version", "200", "200", 0),
        (3, A, TTL, 2, "broke", "200", "ERROR", -10),
        (5, A, TTL, 3, "other_failure", "ERROR", "200", 0),
        (6, A, TTL, 5, "recovered", "200", "200", 20),
        (7, A, TTL, 6, "silent_edit", "200", "200", 1),
    ],
    history.outage_spans: [
        (A, 3, 5, 2, get_run_timestamp(3), get_run_timestamp(6), True),
        (C, 7, 7, 1, get_run_timestamp(7), None, False),
    ],
    history.triple_count_anomalies: [(7, A, TTL, 21, 10.0, "grown")],
    history.top_failure_causes: [
        ("h", 1, "ERROR", 1, 1, 3),
        ("h", 2, "Parse error", 1, 1, 5),
        ("", 1, "HTTP 404", 1, 1, 7),
    ],
    history.iri_aliases: [(A, A, 2), (B, A, 2), (C, C, 1)],
    history.recheck_list: [
        (P, 1, "never_audited", None),
        (B, 4, "overdue", get_run_timestamp(1)),
        (C, 5, "failing", get_run_timestamp(7)),
    ],
    history.version_history: [
        (A, 1, 2, "v1", 1, False),
        (A, 2, 6, "v2", 1, False),
        (A, 6, None, "v1", 2, True),
    ],
    history.audit_state_upsert: [
        (
            A,
            TTL,
            "200",
            None,
            TTL,
            True,
            "v1",
            None,
            21,
            None,
            7,
            get_run_timestamp(7),
            get_run_timestamp(1),
            get_run_timestamp(7),
        ),
        (
            A,
            N3,
            "200",
            None,
            TTL + "; q",
            True,
            None,
            None,
            12,
            None,
            1,
            get_run_timestamp(1),
            get_run_timestamp(1),
            get_run_timestamp(1),
        ),
        (
            B,
            TTL,
            "200",
            "u",
            TTL,
            True,
            None,
            None,
            5,
            None,
            1,
            get_run_timestamp(1),
            get_run_timestamp(1),
            get_run_timestamp(1),
        ),
        (
            C,
            N3,
            "404",
            "u",
            None,
            False,
            None,
            None,
            0,
            "HTTP 404",
            7,
            get_run_timestamp(7),
            get_run_timestamp(7),
            None,
        ),
    ],
    traffic.iri_list_check: [
        (1, P, "p", 1, None),
        (3, P, "p", 1, "repeated"),
        (4, B, "h", 4, None),
        (5, C, "", 5, "not_http"),
    ],
    traffic.detect_formats: [
        (TTL + " ;x", TTL, "turtle", False, 1),
        ("Unknown", "Unknown", None, False, 1),
    ],
    traffic.redirect_trails: [(P, TTL, [P, Q, R], [301, 302, 200], True, Q)],
    traffic.redirect_cycles: [(TTL, "http://z/2", 1, 1)],
    traffic.host_dependencies: [("p", 1, 1, 0, 1), ("q", 1, 1, 1, 1)],
    traffic.host_request_peaks: [
        ("p", 2, 0, 2, START_TIME),
        ("q", 4, 1, 3, START_TIME + timedelta(seconds=71)),
        ("z", 2, 0, 2, START_TIME),
    ],
    quality.ontology_profile: [
        (1, 1, 0, 0, 0, 0, 1, 0),
        (2, 1, 0, 0, 0, 1, 6, 6),
        (3, 0, 0, 0, 0, 0, 0, 0),
    ],
    quality.header_metadata: [
        ("x", 2, "T", None, 0, None, False),
        ("y", 3, None, None, 0, None, False),
    ],
    quality.label_coverage: [("x", 1, 1, 0, 1, ["en", "und"]), ("y", 0, 0, 0, 0, [])],
    quality.term_reference_check: [("x", "x#Old", "undeclared", 2)],
    quality.ill_typed_literals: [(2, 12, "x", "d/date", "2023-02-29", XSD + "date")],
    quality.namespace_reuse: [
        (RDF, 1, 2, 1, 1),
        (RDFS, 2, 4, 1, 1),
        (OWL, 3, 3, 1, 1),
        ("d/", 2, 3, 1, 1),
        ("x#", 2, 7, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the input tables, duplicating every log entry, exchange and statement to exercise deduplication."""
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        audit_log=[(n, *row) for n, row in enumerate(LOG_ROWS)] * 2,
        exchanges=[(n, *row) for n, row in enumerate(HOP_ROWS)] * 2,
        quads=[(doc_id, n, *row) for n, (doc_id, *row) in enumerate(STATEMENT_ROWS)]
        * 2,
        archive_docs=[(1, 1, "x"), (2, 1, "x"), (3, 1, "y")],
        iri_lines=enumerate([P, " \t", f"\xa0{P} ", B, C], start=1),
    )


@pytest.mark.parametrize("plan", EXPECTED_ROWS, ids=lambda plan: plan.__name__)
def test_report_matches_expected_rows(spark, data_dir, plan):
    assert to_multiset(plan(spark, data_dir)) == to_multiset(EXPECTED_ROWS[plan])


def test_availability_by_host(spark, data_dir):
    parsed_metrics = (1, 1, 0, 0, 0, 1.0)
    failed_metrics = (1, 0, 0, 0, 1, 0.0)
    assert to_multiset(
        history.availability_by_host(spark, data_dir)
        .filter("run_no = 7")
        .drop("run_no")
    ) == to_multiset(
        [
            *[
                ("host_accept", "h", TTL, *parsed_metrics),
                ("host", "h", "*", *parsed_metrics),
                ("accept", "*", TTL, *parsed_metrics),
            ],
            *[
                ("host_accept", "", N3, *failed_metrics),
                ("host", "", "*", *failed_metrics),
                ("accept", "*", N3, *failed_metrics),
            ],
            ("run", "*", "*", 2, 1, 0, 0, 1, 0.5),
        ]
    )
