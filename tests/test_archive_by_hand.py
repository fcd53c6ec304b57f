"""Check the version, diff and import reports of a small synthetic archive against hand-computed rows."""

import pytest

from ontoprobe.plans import lineage, stages, statements
from ontoprobe.vocabulary import OWL, RDF, XSD
from tests.support.compare import to_multiset
from tests.support.tables import write_tables

TYPE = RDF + "type"
ONTOLOGY = OWL + "Ontology"
IMPORTS = OWL + "imports"
VERSION = OWL + "versionIRI"
PRIOR = OWL + "priorVersion"

DOCUMENTS = [(1, 1, "x", "nt"), (2, 3, "x", "nt"), (3, 1, "y", "nt")]
STATEMENTS = [
    (1, 0, "x", TYPE, ONTOLOGY, "iri"),
    (1, 1, "x", VERSION, "v1", "iri"),
    (1, 2, "x", PRIOR, "v0", "iri"),
    (1, 3, "old", "p", "text", "literal"),
    (1, 4, "old", "p", "text", "literal", XSD + "string"),
    (2, 0, "x", "p", ONTOLOGY, "iri"),
    (2, 1, "x", VERSION, "draft", "literal"),
    (2, 2, "x", VERSION, "v2", "iri"),
    (2, 3, "x", VERSION, "draft", "literal"),
    (2, 4, "x", PRIOR, "v1", "iri"),
    (2, 5, "new", VERSION, "v9", "iri"),
    (2, 6, "x", IMPORTS, "y", "iri"),
    (3, 0, "y", IMPORTS, "x", "iri"),
    (3, 1, "y", IMPORTS, "gone", "iri"),
    (3, 2, "y", IMPORTS, "gone", "iri", None, None, "graph"),
]

EXPECTED = {
    statements.version_declarations: [
        (1, 1, "current", "x", "v1", "iri", "reported"),
        (1, 2, "previous", "x", "v0", "iri", "reported"),
        (2, 1, "current", "x", "draft", "literal", "overridden"),
        (2, 2, "current", "x", "v2", "iri", "reported"),
        (2, 4, "previous", "x", "v1", "iri", "reported"),
        (2, 5, "current", "new", "v9", "iri", "ignored"),
    ],
    statements.release_diff: [
        (2, "x", 1, "edited", 5, 3),
        (2, "new", 1, "added", 1, 0),
        (2, "old", 1, "removed", 0, 1),
    ],
    statements.approx_popular_terms: [
        (ONTOLOGY, 2),
        ("v1", 2),
        *((term, 1) for term in "v0 v2 v9 x y gone".split()),
    ],
    lineage.version_lineage: [
        ("v1", "v0", 1, "v0", "gap"),
        ("v2", "v1", 2, "v0", "gap"),
    ],
    lineage.import_closure: [
        *[("x", "y", 1, True), ("x", "x", 2, True), ("x", "gone", 2, False)],
        *[("y", "x", 1, True), ("y", "y", 2, True), ("y", "gone", 1, False)],
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write the archive tables with every statement duplicated."""
    quads = [
        (doc_id, stmt_pos, subject, "iri", *rest)
        for doc_id, stmt_pos, subject, *rest in STATEMENTS
    ]
    return write_tables(
        tmp_path_factory.mktemp("archive"), archive_docs=DOCUMENTS, quads=quads * 2
    )


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_report_matches_expected_rows(spark, data_dir, plan):
    assert to_multiset(plan(spark, data_dir)) == to_multiset(EXPECTED[plan])


def test_deduplicates_equivalent_statements_keeping_first_position(spark, data_dir):
    first_positions = [row[:2] for row in STATEMENTS if row[:2] not in [(1, 4), (2, 3)]]
    compacted_df = statements.compact_statements(spark, data_dir).select(
        "doc_id", "stmt_pos", "times_stated"
    )
    assert to_multiset(compacted_df) == to_multiset(
        (*position, 1 + (position in [(1, 3), (2, 1)])) for position in first_positions
    )
    assert to_multiset(
        stages.distinct_triples(spark, data_dir).select("doc_id", "stmt_pos")
    ) == to_multiset(first_positions[:-1])


def test_import_rank_matches_twenty_pagerank_iterations(spark, data_dir):
    x = y = gone = 1 / 3
    for _ in range(20):
        x, y, gone = [
            0.05 + 0.85 * (incoming_rank + gone / 3)
            for incoming_rank in (y / 2, x, y / 2)
        ]
    assert to_multiset(lineage.import_rank(spark, data_dir)) == to_multiset(
        [("x", 1, x), ("y", 1, y), ("gone", 1, gone)]
    )
