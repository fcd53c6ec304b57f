"""Queries over ``audit_log``, which holds the results of previous audit runs."""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.analytics import history
from ontoprobe.jobs.audit_state import (
    AuditState,
    VersionHistory,
    split_into_run_batches,
)
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.operators.scratch import materialize, scratch_path
from ontoprobe.plans.shared_sql import IRIS_CTE, RESULTS_CTE, host, media_type
from ontoprobe.sinks.output import write_lines
from ontoprobe.sources.tables import read_table, read_tables


def availability_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's successes and failures by host and media type, with subtotals."""
    return history.availability_by_host(read_table(spark, data_dir, "audit_log"))


AVAILABILITY_BY_HOST_SQL = f"""
WITH {RESULTS_CTE}, outcomes AS (
    SELECT run_no, {host('iri')} AS h, accept_header AS a,
           CASE WHEN parsed_successfully THEN 'parsed' WHEN http_status IN ('ERROR', '200') THEN http_status
                ELSE 'other' END AS outcome
    FROM results)
SELECT run_no, ['host_accept', 'host', 'accept', 'run'][grouping(h, a) + 1] AS grain,
       coalesce(h, '*') AS host, coalesce(a, '*') AS accept_header, count(*) AS probes,
       count(*) FILTER (outcome = 'parsed') AS parsed, count(*) FILTER (outcome = 'ERROR') AS request_errors,
       count(*) FILTER (outcome = '200') AS unusable, count(*) FILTER (outcome = 'other') AS http_errors,
       parsed / probes AS parsed_share
FROM outcomes GROUP BY run_no, CUBE (h, a)
"""


def negotiation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each IRI's latest run into one row with the content negotiation outcome per media type."""
    return history.negotiation_matrix(read_table(spark, data_dir, "audit_log"))


NEGOTIATION_MATRIX_SQL = f"""
WITH {RESULTS_CTE}, answers AS (
    SELECT iri, run_no, accept_header AS a,
           CASE WHEN parsed_successfully AND {media_type('content_type')} = accept_header THEN 'served'
                WHEN parsed_successfully THEN 'other_syntax' WHEN http_status = '200' THEN 'unusable'
                ELSE http_status END AS answer
    FROM results QUALIFY run_no = max(run_no) OVER (PARTITION BY iri)),
cards AS (
    SELECT iri, run_no, max(answer) FILTER (a = 'application/rdf+xml') AS rdfxml,
           max(answer) FILTER (a = 'text/turtle') AS turtle, max(answer) FILTER (a = 'application/ld+json') AS jsonld,
           max(answer) FILTER (a = 'application/n-triples') AS ntriples, max(answer) FILTER (a = 'text/n3') AS n3
    FROM answers GROUP BY ALL)
SELECT *, len([x FOR x IN [rdfxml, turtle, jsonld, ntriples, n3] IF x = 'served'])::INT AS served_count FROM cards
"""


def served_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that ignore the Accept header and the media types they serve instead."""
    return history.served_type_mismatches(read_table(spark, data_dir, "audit_log"))


SERVED_TYPE_MISMATCHES_SQL = f"""
WITH {RESULTS_CTE}, served AS (
    SELECT *, {host('iri')} AS host, {media_type('content_type')} AS served_type,
           count(*) OVER (PARTITION BY host, accept_header) AS total
    FROM results WHERE http_status = '200')
SELECT host, accept_header, served_type, count(*) AS results, count(DISTINCT iri) AS iris,
       count(*) FILTER (parsed_successfully) AS parsed, count(*) / max(total) AS mismatch_share
FROM served WHERE served_type <> accept_header GROUP BY ALL
"""


def syntax_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each IRI's triple count and versions are consistent across the media types that parsed."""
    return history.syntax_agreement(read_table(spark, data_dir, "audit_log"))


SYNTAX_AGREEMENT_SQL = f"""
WITH {RESULTS_CTE}, parsed AS (
    SELECT *, count(*) OVER (PARTITION BY run_no, iri, triple_count) AS votes FROM results WHERE parsed_successfully),
judged AS (
    SELECT *, first(triple_count) OVER (PARTITION BY run_no, iri ORDER BY votes DESC, triple_count) AS usual
    FROM parsed)
SELECT run_no, iri, count(*)::INT AS parsed_probes, min(triple_count) AS min_triples, max(triple_count) AS max_triples,
       max(usual) AS usual_triples,
       coalesce(list(accept_header ORDER BY accept_header) FILTER (triple_count <> usual), []) AS deviating,
       count(DISTINCT [current_version, previous_version]) = 1 AS versions_agree
FROM judged GROUP BY run_no, iri HAVING count(*) >= 2
"""


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failures, recoveries, URL changes and content changes between consecutive audits of each probe."""
    return history.audit_changes(read_table(spark, data_dir, "audit_log"))


AUDIT_CHANGES_SQL = f"""
WITH {RESULTS_CTE}
SELECT n.run_no, n.iri, n.accept_header, o.run_no AS previous_run_no,
       CASE WHEN o.parsed_successfully AND NOT n.parsed_successfully THEN 'broke'
            WHEN n.parsed_successfully AND NOT o.parsed_successfully THEN 'recovered'
            WHEN NOT n.parsed_successfully THEN CASE WHEN n.http_status <> o.http_status THEN 'other_failure' END
            WHEN n.current_version IS DISTINCT FROM o.current_version THEN 'new_version'
            WHEN n.triple_count <> o.triple_count THEN 'silent_edit'
            WHEN n.final_url IS DISTINCT FROM o.final_url THEN 'moved' END AS change_kind,
       o.http_status AS old_status, n.http_status AS new_status, n.triple_count - o.triple_count AS triple_delta
FROM results n ASOF JOIN results o ON n.iri = o.iri AND n.accept_header = o.accept_header AND n.run_no > o.run_no
WHERE change_kind IS NOT NULL
"""


def outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which an IRI served no parseable RDF in any media type."""
    return history.outage_spans(read_table(spark, data_dir, "audit_log"))


OUTAGE_SPANS_SQL = f"""
WITH {RESULTS_CTE}, runs AS (
    SELECT iri, run_no, min(audited_at) AS first_at, min(audited_at) FILTER (parsed_successfully) AS parsed_at
    FROM results GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER w AS place, lead(parsed_at) OVER w AS next_parsed_at
    FROM runs WINDOW w AS (PARTITION BY iri ORDER BY run_no)),
down AS (
    SELECT *, place - row_number() OVER (PARTITION BY iri ORDER BY run_no) AS stretch
    FROM numbered WHERE parsed_at IS NULL)
SELECT iri, min(run_no) AS first_run_no, max(run_no) AS last_run_no, count(*)::INT AS down_runs,
       arg_min(first_at, run_no) AS started_at, max(next_parsed_at) AS recovered_at, min(place) > 1 AS worked_before
FROM down GROUP BY iri, stretch
"""


def triple_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parsed responses whose triple count is under half or over twice the rolling median."""
    return history.triple_count_anomalies(read_table(spark, data_dir, "audit_log"))


TRIPLE_COUNT_ANOMALIES_SQL = f"""
WITH {RESULTS_CTE}, compared AS (
    SELECT run_no, iri, accept_header, triple_count, median(triple_count) OVER w AS usual_triples
    FROM results WHERE parsed_successfully
    WINDOW w AS (PARTITION BY iri, accept_header ORDER BY run_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w >= 3)
SELECT *, CASE WHEN 2 * triple_count < usual_triples THEN 'shrunk'
               WHEN triple_count > 2 * usual_triples THEN 'grown' END AS direction
FROM compared WHERE direction IS NOT NULL
"""


def top_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common failure causes for each host."""
    return history.top_failure_causes(read_table(spark, data_dir, "audit_log"))


TOP_FAILURE_CAUSES_SQL = f"""
WITH {RESULTS_CTE}, causes AS (
    SELECT {host('iri')} AS host,
           CASE WHEN message LIKE 'Parse error:%' THEN 'Parse error'
                ELSE coalesce(nullif(message, ''), http_status) END AS cause,
           count(*) AS failures, count(DISTINCT iri) AS iris, max(run_no) AS last_run_no
    FROM results WHERE NOT parsed_successfully GROUP BY ALL)
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY failures DESC, cause))::INT AS cause_rank,
       cause, failures, iris, last_run_no
FROM causes QUALIFY cause_rank <= 3
"""


def iri_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IRIs into connected components, linking those that have resolved to the same final URL."""
    return history.iri_aliases(read_table(spark, data_dir, "audit_log"))


IRI_ALIASES_SQL = """
WITH RECURSIVE files AS (SELECT DISTINCT iri, final_url FROM audit_log WHERE parsed_successfully AND final_url <> ''),
reached AS (
    SELECT iri, iri AS other FROM audit_log
    UNION
    SELECT r.iri, b.iri FROM reached r JOIN files a ON a.iri = r.other JOIN files b USING (final_url))
SELECT iri, min(other) AS group_iri, count(DISTINCT other) AS group_size FROM reached GROUP BY iri
"""


def recheck_list(
    spark: SparkSession, data_dir: str, list_path: str | None = None
) -> DataFrame:
    """Return the listed IRIs that are new, failing or overdue, and write them to ``list_path`` for the next audit."""
    lines, audit_log = read_tables(spark, data_dir, "iri_lines", "audit_log")
    due_iris = materialize(history.due_for_recheck(clean_iris(lines), audit_log))
    write_lines(
        due_iris.withColumnRenamed("iri", "line_text"),
        list_path or scratch_path(spark, "recheck"),
    )
    return due_iris


RECHECK_LIST_SQL = f"""
WITH {IRIS_CTE}, {RESULTS_CTE},
seen AS (SELECT iri, max(audited_at) AS last_audited_at, max(run_no) AS run_no FROM audit_log GROUP BY iri),
known AS (
    SELECT iri, last_audited_at, bool_or(parsed_successfully) AS works
    FROM seen JOIN results USING (iri, run_no) GROUP BY ALL)
SELECT * FROM (
    SELECT iri, line_no,
           CASE WHEN works IS NULL THEN 'never_audited' WHEN NOT works THEN 'failing'
                WHEN (SELECT epoch_us(max(audited_at)) FROM audit_log) - epoch_us(last_audited_at) > 168 * 3600e6
                THEN 'overdue' END AS reason,
           last_audited_at
    FROM (SELECT iri, min(line_no) AS line_no FROM iris GROUP BY iri) LEFT JOIN known USING (iri))
WHERE reason IS NOT NULL
"""


def audit_state_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert each probe's latest result into the state table at ``path``, in ``loads`` batches of runs."""
    state = AuditState(spark, path or scratch_path(spark, "state"))
    for batch in split_into_run_batches(
        read_table(spark, data_dir, "audit_log"), loads
    ):
        state.load(batch)
    return state.read()


AUDIT_STATE_UPSERT_SQL = """
SELECT * EXCLUDE (entry_id, run_no, audited_at), run_no, audited_at, min(audited_at) OVER probe AS first_seen,
       max(audited_at) FILTER (parsed_successfully) OVER probe AS last_parsed_at
FROM audit_log WINDOW probe AS (PARTITION BY iri, accept_header)
QUALIFY row_number() OVER (PARTITION BY iri, accept_header ORDER BY audited_at DESC, entry_id DESC) = 1
"""


def version_history(
    spark: SparkSession, data_dir: str, path: str | None = None, loads: int = 2
) -> DataFrame:
    """Load the versions each IRI served into the SCD Type 2 table at ``path``, in ``loads`` batches of runs."""
    history_table = VersionHistory(spark, path or scratch_path(spark, "versions"))
    for batch in split_into_run_batches(
        read_table(spark, data_dir, "audit_log"), loads
    ):
        history_table.load(batch)
    return history_table.read()


VERSION_HISTORY_SQL = f"""
WITH {RESULTS_CTE}, served AS (
    SELECT iri, run_no, current_version FROM results WHERE parsed_successfully AND current_version IS NOT NULL
    GROUP BY iri, run_no, current_version
    QUALIFY row_number() OVER (PARTITION BY iri, run_no ORDER BY count(*) DESC, current_version) = 1),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY iri ORDER BY run_no)
              - row_number() OVER (PARTITION BY iri, current_version ORDER BY run_no) AS stretch
    FROM served),
spans AS (
    SELECT iri, current_version, min(run_no) AS from_run_no, count(*)::INT AS seen_runs
    FROM marked GROUP BY iri, current_version, stretch)
SELECT iri, from_run_no, lead(from_run_no) OVER (PARTITION BY iri ORDER BY from_run_no) AS to_run_no, current_version,
       seen_runs, from_run_no > min(from_run_no) OVER (PARTITION BY iri, current_version) AS rolled_back
FROM spans
"""
