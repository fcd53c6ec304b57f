"""Queries that count, match and compare the archived statements in ``quads``."""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.analytics import comparison, mirrors, statistics
from ontoprobe.operators import statements, versions
from ontoprobe.operators.scratch import scratch_path
from ontoprobe.plans.shared_sql import CURRENT_TRIPLES_CTE, TRIPLES_CTE, VERSIONS_CTE
from ontoprobe.sinks.output import write_table
from ontoprobe.sources.tables import read_archive, read_table
from ontoprobe.vocabulary import OWL, RDF, RDFS, XSD

TRIPLE_PATTERNS = {
    "ontology": ("?", "?", OWL + "Ontology"),
    "imports": ("?", OWL + "imports", "?"),
    "restriction": ("?", RDF + "type", OWL + "Restriction"),
    "own_parent": ("?x", RDFS + "subClassOf", "?x"),
}


def triple_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct triple count of each archived document."""
    return statements.triple_counts(*read_archive(spark, data_dir))


TRIPLE_COUNTS_SQL = f"""
WITH stated AS (
    SELECT doc_id, g, [s, s_kind, p, o, o_kind, nullif(o_datatype, '{XSD}string'), lower(o_lang)] AS triple FROM quads)
SELECT doc_id, count(DISTINCT triple) FILTER (g IS NULL) AS triple_count, count(DISTINCT triple) AS all_graphs_count,
       count(DISTINCT g) AS named_graphs
FROM archive_docs FULL JOIN stated USING (doc_id) GROUP BY doc_id
"""


def version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous ontology versions declared by each document."""
    return versions.version_summary(*read_archive(spark, data_dir))


VERSION_SUMMARY_SQL = f"""
WITH {TRIPLES_CTE}, {VERSIONS_CTE}
SELECT * FROM (SELECT doc_id FROM archive_docs UNION SELECT doc_id FROM quads) LEFT JOIN versions USING (doc_id)
"""


def version_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each version statement as reported, overridden or ignored by the audit."""
    return versions.version_declarations(read_table(spark, data_dir, "quads"))


VERSION_DECLARATIONS_SQL = f"""
WITH {TRIPLES_CTE}, {VERSIONS_CTE},
judged AS (
    SELECT doc_id, stmt_pos,
           if(stmt_pos = max(stmt_pos) OVER (PARTITION BY doc_id, p), 'reported', 'overridden') AS outcome
    FROM header)
SELECT doc_id, stmt_pos, if(p = '{OWL}versionIRI', 'current', 'previous') AS version_field, s, o, o_kind,
       coalesce(outcome, 'ignored') AS outcome
FROM triples LEFT JOIN judged USING (doc_id, stmt_pos) WHERE p IN ('{OWL}versionIRI', '{OWL}priorVersion')
"""


def compact_statements(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Deduplicate the statement table, write it to ``path`` and read it back."""
    compacted = statements.compact_statements(read_table(spark, data_dir, "quads"))
    return write_table(compacted, path or scratch_path(spark, "compacted"))


COMPACT_STATEMENTS_SQL = f"""
SELECT doc_id, min(stmt_pos) AS stmt_pos, s, s_kind, p, o, o_kind, nullif(o_datatype, '{XSD}string') AS o_datatype,
       lower(o_lang) AS o_lang, g, count(DISTINCT stmt_pos) AS times_stated
FROM quads GROUP BY ALL
"""


def match_triple_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ontology headers, imports, restrictions and self-referencing subclass triples across all documents."""
    return statements.match_patterns(
        read_table(spark, data_dir, "quads"), TRIPLE_PATTERNS
    )


MATCH_TRIPLE_PATTERNS_SQL = f"""
WITH {TRIPLES_CTE}, shown AS (SELECT doc_id, stmt_pos, s, s_kind, p, o, o_kind FROM triples)
SELECT 'ontology' AS pattern_name, * FROM shown WHERE o = '{OWL}Ontology' AND o_kind = 'iri'
UNION ALL SELECT 'imports', * FROM shown WHERE p = '{OWL}imports'
UNION ALL SELECT 'restriction', * FROM shown WHERE p = '{RDF}type' AND o = '{OWL}Restriction' AND o_kind = 'iri'
UNION ALL SELECT 'own_parent', * FROM shown WHERE p = '{RDFS}subClassOf' AND s = o AND s_kind = o_kind
"""


def cross_syntax_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the triple differences between serializations of the same ontology by predicate."""
    return comparison.diff_across_syntaxes(*read_archive(spark, data_dir))


CROSS_SYNTAX_DIFF_SQL = f"""
WITH {TRIPLES_CTE},
pairs AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY harvest_no, iri) AS baseline_doc_id FROM archive_docs
    QUALIFY doc_id <> baseline_doc_id),
sides AS (SELECT *, doc_id AS member, 1 AS sign FROM pairs UNION ALL SELECT *, baseline_doc_id, -1 FROM pairs),
balances AS (
    SELECT sides.doc_id, baseline_doc_id, s, s_kind, p, o, o_kind, datatype, lang, ground, sum(sign) AS balance
    FROM sides JOIN triples ON triples.doc_id = member GROUP BY ALL)
SELECT doc_id, p, baseline_doc_id, count(*) FILTER (ground AND balance < 0) AS missing,
       count(*) FILTER (ground AND balance > 0) AS extra, sum(if(ground, 0, balance))::BIGINT AS blank_delta
FROM balances GROUP BY ALL HAVING missing <> 0 OR extra <> 0 OR blank_delta <> 0
"""


def same_graph_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the serializations served for an IRI are isomorphic graphs, including blank nodes."""
    return comparison.check_graph_isomorphism(*read_archive(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a changelog of the terms added, removed or edited between harvests."""
    return comparison.diff_releases(*read_archive(spark, data_dir))


RELEASE_DIFF_SQL = f"""
WITH {TRIPLES_CTE},
pairs AS (
    SELECT max(doc_id) AS new_id, lag(max(doc_id)) OVER (PARTITION BY iri, rdf_format ORDER BY harvest_no) AS old_id
    FROM archive_docs GROUP BY iri, rdf_format, harvest_no QUALIFY old_id IS NOT NULL),
facts AS (SELECT doc_id, s, [s_kind, p, o, o_kind, datatype, lang] AS fact FROM triples WHERE ground),
newer AS (SELECT new_id, old_id, s, fact, 1 AS in_new FROM pairs JOIN facts ON doc_id = new_id),
older AS (SELECT new_id, old_id, s, fact, 1 AS in_old FROM pairs JOIN facts ON doc_id = old_id)
SELECT new_id AS doc_id, s AS term, old_id AS old_doc_id,
       CASE WHEN count(in_old) = 0 THEN 'added' WHEN count(in_new) = 0 THEN 'removed' ELSE 'edited' END AS change_kind,
       count(*) - count(in_old) AS added_triples, count(*) - count(in_new) AS removed_triples
FROM newer FULL JOIN older USING (new_id, old_id, s, fact)
GROUP BY ALL HAVING added_triples + removed_triples > 0
"""


def find_ontology_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IRIs that serve near-duplicate graphs, such as mirrors, stale copies and version IRIs."""
    return mirrors.find_mirrors(*read_archive(spark, data_dir))


FIND_ONTOLOGY_MIRRORS_SQL = f"""
WITH {CURRENT_TRIPLES_CTE},
facts AS (
    SELECT iri, [s, s_kind, p, o, o_kind, datatype, lang] AS fact, count(*) OVER (PARTITION BY iri) AS size
    FROM current_triples WHERE ground)
SELECT a.iri AS iri_a, b.iri AS iri_b, count(*) AS shared_triples,
       count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM facts a JOIN facts b ON a.fact = b.fact AND a.iri < b.iri GROUP BY ALL HAVING overlap >= 0.6
"""


def approx_predicate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct document, subject and object counts for each predicate."""
    return statistics.predicate_statistics(read_table(spark, data_dir, "quads"))


def approx_popular_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently referenced terms in the archive."""
    return statistics.popular_terms(read_table(spark, data_dir, "quads"))


APPROX_POPULAR_TERMS_SQL = """
SELECT o AS term, count(DISTINCT doc_id) AS estimated_uses FROM quads WHERE o_kind = 'iri' GROUP BY o
QUALIFY 1000 * estimated_uses >= sum(estimated_uses) OVER ()
"""
