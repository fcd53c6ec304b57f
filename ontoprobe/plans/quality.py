"""Profiling and data quality queries over the archived ontologies."""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.analytics import quality
from ontoprobe.plans.shared_sql import (
    CURRENT_TRIPLES_CTE,
    TRIPLES_CTE,
    VERSIONS_CTE,
    strip_whitespace,
)
from ontoprobe.sources.tables import read_archive, read_table
from ontoprobe.vocabulary import OWL, RDF, RDFS, SKOS, XSD


def ontology_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's classes, properties, individuals, restrictions, blank nodes, predicates and literals."""
    return quality.ontology_profile(*read_archive(spark, data_dir))


ONTOLOGY_PROFILE_SQL = f"""
WITH {TRIPLES_CTE},
typed AS (SELECT *, if(p = '{RDF}type' AND o_kind = 'iri', o, NULL) AS class FROM triples),
blanks AS (
    SELECT doc_id, s FROM triples WHERE s_kind = 'bnode' UNION SELECT doc_id, o FROM triples WHERE o_kind = 'bnode')
SELECT doc_id, count(DISTINCT s) FILTER (s_kind = 'iri' AND class = '{OWL}Class') AS classes,
       count(DISTINCT s) FILTER (s_kind = 'iri'
           AND class IN ('{OWL}ObjectProperty', '{OWL}DatatypeProperty', '{OWL}AnnotationProperty')) AS properties,
       count(DISTINCT s) FILTER (s_kind = 'iri' AND class = '{OWL}NamedIndividual') AS individuals,
       count(DISTINCT [s, s_kind]) FILTER (class = '{OWL}Restriction') AS restrictions,
       (SELECT count(*) FROM blanks WHERE blanks.doc_id = archive_docs.doc_id) AS blank_nodes,
       count(DISTINCT p) AS predicates, count(*) FILTER (o_kind = 'literal') AS literal_triples
FROM archive_docs LEFT JOIN typed USING (doc_id) GROUP BY doc_id
"""


def header_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ontology's header metadata, flagging those missing a title, license, creator or version."""
    return quality.header_metadata(*read_archive(spark, data_dir))


HEADER_METADATA_SQL = f"""
WITH {CURRENT_TRIPLES_CTE}, {VERSIONS_CTE},
fields AS (SELECT doc_id, stmt_pos, o, regexp_extract(p, '[^#/]*$') AS field FROM header WHERE {strip_whitespace('o')} <> '')
SELECT iri, doc_id, arg_min(o, stmt_pos) FILTER (field = 'title') AS title,
       arg_min(o, stmt_pos) FILTER (field = 'license') AS license,
       count(DISTINCT o) FILTER (field = 'creator') AS creators, current_version,
       title IS NOT NULL AND license IS NOT NULL AND current_version IS NOT NULL AND creators > 0 AS is_complete
FROM current_docs LEFT JOIN versions USING (doc_id) LEFT JOIN fields USING (doc_id)
GROUP BY iri, doc_id, current_version
"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label, definition and language coverage of each ontology's classes."""
    return quality.label_coverage(*read_archive(spark, data_dir))


LABEL_COVERAGE_SQL = f"""
WITH {CURRENT_TRIPLES_CTE},
classes AS (
    SELECT DISTINCT iri, s, s_kind FROM current_triples
    WHERE s_kind = 'iri' AND p = '{RDF}type' AND o = '{OWL}Class' AND o_kind = 'iri'),
texts AS (
    SELECT iri, s, s_kind, p, o, if(lang <> '', split_part(lang, '-', 1), 'und') AS language,
           count(DISTINCT o) OVER (PARTITION BY iri, s, s_kind, p, language) AS wordings
    FROM current_triples WHERE o_kind = 'literal' AND {strip_whitespace('o')} <> '')
SELECT iri, count(DISTINCT s) AS classes, count(DISTINCT s) FILTER (p = '{RDFS}label') AS labelled,
       count(DISTINCT s) FILTER (p IN ('{SKOS}definition', '{RDFS}comment')) AS defined,
       count(DISTINCT s) FILTER (p = '{RDFS}label' AND wordings > 1) AS ambiguous,
       coalesce(list_sort(list(DISTINCT language) FILTER (p = '{RDFS}label')), []) AS languages
FROM current_docs LEFT JOIN classes USING (iri) LEFT JOIN texts USING (iri, s, s_kind) GROUP BY iri
"""


def term_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to undeclared or deprecated terms."""
    return quality.broken_references(*read_archive(spark, data_dir))


TERM_REFERENCE_CHECK_SQL = f"""
WITH {CURRENT_TRIPLES_CTE},
named AS (SELECT * FROM current_triples WHERE s_kind = 'iri'),
judged AS (
    SELECT iri, o AS term,
           CASE WHEN o IN (SELECT s FROM named
                           WHERE p = '{OWL}deprecated' AND o_kind = 'literal' AND o IN ('true', '1'))
                THEN 'deprecated'
                WHEN o NOT IN (SELECT s FROM named WHERE p = '{RDF}type') THEN 'undeclared' END AS problem
    FROM current_triples
    WHERE p IN ('{RDFS}subClassOf', '{RDFS}domain', '{RDFS}range', '{OWL}onProperty', '{OWL}someValuesFrom',
                '{OWL}allValuesFrom', '{RDF}first')
      AND o_kind = 'iri' AND NOT (o ^@ '{RDF}' OR o ^@ '{RDFS}' OR o ^@ '{OWL}' OR o ^@ '{XSD}'))
SELECT iri, term, problem, count(*) AS reference_count FROM judged WHERE problem IS NOT NULL GROUP BY ALL
"""


def ill_typed_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find literals that parse as RDF but are not valid for their datatype."""
    return quality.ill_typed_literals(read_table(spark, data_dir, "quads"))


ILL_TYPED_LITERALS_SQL = rf"""
WITH {TRIPLES_CTE}
SELECT doc_id, stmt_pos, s, p, o, datatype AS o_datatype FROM triples
WHERE o_kind = 'literal' AND NOT CASE datatype
    WHEN '{XSD}boolean' THEN o IN ('true', 'false', '1', '0')
    WHEN '{XSD}integer' THEN regexp_full_match(o, '[+-]?\d+')
    WHEN '{XSD}decimal' THEN regexp_full_match(o, '[+-]?\d*[.]?\d*') AND regexp_matches(o, '\d')
    WHEN '{XSD}date' THEN regexp_full_match(o, '\d\d\d\d-\d\d-\d\d(Z|[+-]\d\d:[0-5]\d)?') AND o[1:4] <> '0000'
                          AND o[12:] <= '14:00' AND TRY_CAST(o[1:10] AS DATE) IS NOT NULL
    ELSE true END
"""


def namespace_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage of each namespace, including how many other ontologies reuse it."""
    return quality.namespace_reuse(*read_archive(spark, data_dir))


NAMESPACE_REUSE_SQL = f"""
WITH {CURRENT_TRIPLES_CTE},
uses AS (
    SELECT iri, s AS term, p = '{RDF}type' AS declares FROM current_triples WHERE s_kind = 'iri'
    UNION ALL SELECT iri, p, false FROM current_triples
    UNION ALL SELECT iri, o, false FROM current_triples WHERE o_kind = 'iri'),
placed AS (
    SELECT *, regexp_extract(term, '(?s)^.*[#/]') AS namespace_iri,
           bool_or(declares) OVER (PARTITION BY iri, namespace_iri) AS owns
    FROM uses)
SELECT namespace_iri, count(DISTINCT term) AS terms, count(*) AS mentions, count(DISTINCT iri) AS ontologies,
       count(DISTINCT iri) FILTER (NOT owns) AS reusing_ontologies
FROM placed WHERE namespace_iri <> '' GROUP BY ALL
"""
