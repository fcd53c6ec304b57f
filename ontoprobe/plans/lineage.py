"""Recursive graph queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.analytics import lineage
from ontoprobe.plans.shared_sql import CURRENT_TRIPLES_CTE, TRIPLES_CTE, VERSIONS_CTE
from ontoprobe.sources.tables import read_archive, read_table
from ontoprobe.vocabulary import OWL, RDF, RDFS

_IMPORT_EDGES_CTE = f"""edges AS (
    SELECT DISTINCT iri AS source, o AS target FROM current_triples WHERE p = '{OWL}imports' AND o_kind = 'iri')"""

_PATHS_CTE = """paths(source, target, distance) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.source, e.target, p.distance + 1
    FROM paths p JOIN edges e ON e.source = p.target
    ANTI JOIN recurring.paths known ON known.source = p.source AND known.target = e.target)"""


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow prior-version links back to the first release, reporting gaps and cycles."""
    return lineage.version_lineage(read_table(spark, data_dir, "quads"))


VERSION_LINEAGE_SQL = f"""
WITH RECURSIVE {TRIPLES_CTE}, {VERSIONS_CTE},
releases AS (
    SELECT current_version AS version_iri, arg_max(previous_version, doc_id) AS predecessor
    FROM versions WHERE current_version IS NOT NULL GROUP BY ALL),
walks AS (
    SELECT version_iri, predecessor, [version_iri] AS seen FROM releases
    UNION ALL
    SELECT w.version_iri, w.predecessor, list_append(seen, r.predecessor)
    FROM walks w JOIN releases r ON r.version_iri = seen[-1] WHERE NOT list_contains(seen, r.predecessor))
SELECT w.version_iri, w.predecessor, (len(seen) - 1)::INT AS earlier_versions, seen[-1] AS oldest_version,
       CASE WHEN r.predecessor IS NOT NULL THEN 'cycle' WHEN r.version_iri IS NULL THEN 'gap'
            ELSE 'first_release' END AS ending
FROM walks w LEFT JOIN releases r ON r.version_iri = seen[-1]
QUALIFY row_number() OVER (PARTITION BY w.version_iri ORDER BY len(seen) DESC) = 1
"""


def import_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of each ontology's imports, including missing and circular imports."""
    return lineage.import_closure(*read_archive(spark, data_dir))


IMPORT_CLOSURE_SQL = f"""
WITH RECURSIVE {CURRENT_TRIPLES_CTE}, {_IMPORT_EDGES_CTE}, {_PATHS_CTE}
SELECT source AS iri, target AS imported_iri, distance, target IN (SELECT iri FROM archive_docs) AS is_archived
FROM paths
"""


def import_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ontologies by PageRank over the import graph."""
    return lineage.import_rank(*read_archive(spark, data_dir))


IMPORT_RANK_SQL = f"""
WITH RECURSIVE {CURRENT_TRIPLES_CTE}, {_IMPORT_EDGES_CTE},
links AS (SELECT *, count(*) OVER (PARTITION BY source) AS degree FROM edges WHERE source <> target),
nodes AS (SELECT iri, count(*) OVER () AS n FROM (SELECT iri FROM archive_docs UNION SELECT target FROM edges)),
scores AS (
    SELECT iri, n, 1 / n AS score, 0 AS pass FROM nodes
    UNION ALL
    SELECT iri, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN links ON source = iri) / n),
           pass + 1
    FROM scores LEFT JOIN (
        SELECT target AS iri, sum(score / degree) AS received FROM scores JOIN links ON source = iri GROUP BY target
    ) USING (iri)
    WHERE pass < 20)
SELECT iri, (SELECT count(*) FROM links WHERE target = iri) AS importers, score FROM scores WHERE pass = 20
"""


def class_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ancestor count, depth and root of each class across all ontologies, and flag cycles."""
    return lineage.class_hierarchy(*read_archive(spark, data_dir))


CLASS_HIERARCHY_SQL = f"""
WITH RECURSIVE {CURRENT_TRIPLES_CTE},
edges AS (
    SELECT DISTINCT s AS source, o AS target FROM current_triples
    WHERE p = '{RDFS}subClassOf' AND s_kind = 'iri' AND o_kind = 'iri' AND s <> o),
{_PATHS_CTE},
ancestry AS (
    SELECT *, target NOT IN (SELECT source FROM edges) AS is_root
    FROM (SELECT * FROM paths UNION SELECT target, target, 0 FROM edges))
SELECT source AS class_iri, count(*) FILTER (distance = 1) AS parents, count(*) FILTER (target <> source) AS ancestors,
       bool_or(target = source AND distance > 0) AS in_cycle, min(distance) FILTER (is_root) AS depth,
       first(target ORDER BY distance, target) FILTER (is_root) AS root_iri
FROM ancestry GROUP BY source
"""


def rdf_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered members of every RDF list, flagging malformed lists as cyclic, forked or broken."""
    return lineage.list_members(read_table(spark, data_dir, "quads"))


RDF_LIST_MEMBERS_SQL = f"""
WITH RECURSIVE {TRIPLES_CTE},
cells AS (
    SELECT doc_id, [s, s_kind] AS node, list(o) FILTER (p = '{RDF}first') AS firsts,
           list([o, o_kind]) FILTER (p = '{RDF}rest') AS rests
    FROM triples WHERE p IN ('{RDF}first', '{RDF}rest') GROUP BY ALL),
followers AS (SELECT doc_id, [o, o_kind] AS node FROM triples WHERE p = '{RDF}rest' AND [o, o_kind] <> [s, s_kind]),
walks AS (
    SELECT doc_id, node AS head, node, []::VARCHAR[][] AS seen, []::VARCHAR[] AS members
    FROM cells ANTI JOIN followers USING (doc_id, node)
    UNION ALL
    SELECT doc_id, head, rests[1], list_append(seen, node), list_append(members, firsts[1])
    FROM walks JOIN cells USING (doc_id, node)
    WHERE node <> ['{RDF}nil', 'iri'] AND NOT list_contains(seen, node) AND len(firsts) = 1 AND len(rests) = 1)
SELECT doc_id, walks.head[1] AS head, walks.head[2] AS head_kind, members, len(members)::INT AS member_count,
       CASE WHEN node = ['{RDF}nil', 'iri'] THEN 'ok' WHEN list_contains(seen, node) THEN 'cycle'
            WHEN len(firsts) > 1 OR len(rests) > 1 THEN 'forked' ELSE 'broken' END AS ending
FROM walks LEFT JOIN cells USING (doc_id, node)
QUALIFY row_number() OVER (PARTITION BY doc_id, walks.head ORDER BY len(members) DESC) = 1
"""
