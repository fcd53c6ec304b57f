"""Audit pipeline stages exposed as standalone queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from ontoprobe.functions import media
from ontoprobe.operators import iri_list, statements, versions
from ontoprobe.operators.audit import (
    AUDIT_COLUMNS,
    accept_header_position,
    audit_failed_requests,
)
from ontoprobe.operators.audit_records import parse_audit_records
from ontoprobe.operators.inspection import ingest, is_success
from ontoprobe.operators.numbering import running_total
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.operators.scratch import materialize, scratch_path
from ontoprobe.plans import shared_sql
from ontoprobe.plans.audit import audit_iris, listed_iris
from ontoprobe.plans.ingestion import uploaded_documents
from ontoprobe.plans.shared_sql import (
    ACCEPT_HEADERS_SQL,
    IRIS_CTE,
    RESOLVED_CTE,
    TRIPLES_CTE,
    VERSIONS_CTE,
)
from ontoprobe.plans.traffic import resolve_redirects
from ontoprobe.sinks import audit_csv
from ontoprobe.sinks.markdown import compute_column_layout, render_markdown
from ontoprobe.sinks.output import write_lines
from ontoprobe.sources.csv_tables import parse_csv
from ontoprobe.sources.tables import read_archive, read_table, read_tables
from ontoprobe.vocabulary import ACCEPT_HEADERS, OWL


def clean_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IRI list with whitespace trimmed and blank lines dropped."""
    return listed_iris(spark, data_dir)


CLEAN_IRIS_SQL = f"WITH {IRIS_CTE} SELECT * FROM iris"


def expand_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each listed IRI into five probes, one per Accept header."""
    return iri_list.expand_probes(listed_iris(spark, data_dir))


EXPAND_PROBES_SQL = (
    f"WITH {IRIS_CTE} SELECT *, unnest({ACCEPT_HEADERS_SQL}) AS accept_header FROM iris"
)


def audit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each probe its record number in the audit file."""
    lines = listed_iris(spark, data_dir).selectExpr(
        "*", "shiftright(line_no, 20) AS block", "1 AS one"
    )
    record_offset = (col("running_total") - 1) * len(ACCEPT_HEADERS)
    probes = iri_list.expand_probes(running_total(lines, [], "block", "line_no", "one"))
    return probes.select(
        (record_offset + accept_header_position()).alias("record_no"),
        "line_no",
        "iri",
        "accept_header",
    )


AUDIT_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no, list_position({ACCEPT_HEADERS_SQL}, accept_header)) AS record_no, *
FROM ({EXPAND_PROBES_SQL})
"""


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded response for each probe, with the size and SHA-256 of its body."""
    responses = RecordedWeb(read_table(spark, data_dir, "exchanges")).fetch(
        expand_probes(spark, data_dir)
    )
    return responses.selectExpr(
        "line_no",
        "accept_header",
        "status_code",
        "length(body) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
        "error_text",
    )


FETCH_RESPONSES_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE}
SELECT DISTINCT line_no, r.accept_header, e.status_code, octet_length(body)::INT AS body_bytes,
       sha256(body) AS body_sha256, failure AS error_text
FROM resolved r LEFT JOIN exchanges e ON e.exchange_id = if(failure IS NULL, r.exchange_id, NULL)
"""


def response_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status code, final URL and Content-Type of each probe that received a response."""
    responses = resolve_redirects(spark, data_dir).filter("error_text IS NULL")
    return responses.select(
        "line_no", "accept_header", "status_code", "final_url", "content_type"
    )


RESPONSE_METADATA_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE}
SELECT line_no, accept_header, status_code, urls[-1] AS final_url, content_type FROM resolved WHERE failure IS NULL
"""


def status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the probes that resolve to each successful exchange. The audit inspects only these exchanges' bodies."""
    return (
        resolve_redirects(spark, data_dir)
        .filter(is_success())
        .groupBy("exchange_id")
        .agg(count("*").alias("probes"))
    )


STATUS_GATE_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE}
SELECT exchange_id, count(*) AS probes FROM resolved WHERE failure IS NULL AND status_code = 200 GROUP BY ALL
"""


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows for requests that received no response."""
    return audit_failed_requests(
        listed_iris(spark, data_dir),
        RecordedWeb(read_table(spark, data_dir, "exchanges")),
    )


def unknown_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses that are not parsed because their Content-Type maps to no RDF syntax."""
    unrecognized_responses = read_table(spark, data_dir, "exchanges").filter(
        is_success() & media.served_syntax("content_type").isNull()
    )
    return unrecognized_responses.select(
        "exchange_id", "url", "content_type"
    ).distinct()


UNKNOWN_FORMAT_SQL = f"""
SELECT DISTINCT exchange_id, url, content_type
FROM (SELECT *, {shared_sql.media_type('content_type')} AS m FROM exchanges)
WHERE status_code = 200 AND error_text IS NULL
  AND coalesce({shared_sql.syntax_from_media_type('m')}, {shared_sql.syntax_from_suffix('m')}) IS NULL
"""


def media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Content-Type of each exchange with its parameters stripped."""
    exchanges = read_table(spark, data_dir, "exchanges")
    return exchanges.select(
        "exchange_id", media.media_type("content_type").alias("media_type")
    ).distinct()


MEDIA_TYPE_SQL = f"SELECT DISTINCT exchange_id, {shared_sql.media_type('content_type')} AS media_type FROM exchanges"


def rdf_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exchange's media type to its RDF syntax, or to null if it is not a registered RDF media type."""
    return media_type(spark, data_dir).withColumn(
        "rdf_format", media.syntax_for_media_type(col("media_type"))
    )


RDF_FORMAT_SQL = f"SELECT *, {shared_sql.syntax_from_media_type('media_type')} AS rdf_format FROM ({MEDIA_TYPE_SQL})"


def format_from_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the RDF syntax of each uploaded file from its file extension."""
    return uploaded_documents(spark, data_dir).selectExpr(
        "doc_id AS file_id", "rdf_format"
    )


FORMAT_FROM_SUFFIX_SQL = f"SELECT file_id, {shared_sql.syntax_from_suffix('file_path')} AS rdf_format FROM rdf_files"


def parse_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status of each uploaded file, with its counts and versions or its first error."""
    uploads = uploaded_documents(spark, data_dir).repartition("doc_id")
    return ingest(uploads, read_table(spark, data_dir, "jsonld_contexts")).status


def distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated triples of each archived document."""
    return statements.distinct_triples(read_table(spark, data_dir, "quads"))


DISTINCT_TRIPLES_SQL = f"""
WITH {TRIPLES_CTE} SELECT doc_id, s, s_kind, p, o, o_kind, datatype AS o_datatype, lang AS o_lang, stmt_pos FROM triples
"""


def ontology_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects linked to ``owl:Ontology`` in each archived document."""
    return versions.ontology_subjects(read_table(spark, data_dir, "quads"))


ONTOLOGY_SUBJECTS_SQL = (
    f"WITH {TRIPLES_CTE}, {VERSIONS_CTE} SELECT DISTINCT doc_id, s, s_kind FROM header"
)


def version_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``owl:versionIRI`` triples of the ontology subjects."""
    return versions.version_statements(read_table(spark, data_dir, "quads"), "current")


VERSION_IRIS_SQL = f"""
WITH {TRIPLES_CTE}, {VERSIONS_CTE} SELECT doc_id, stmt_pos, s, o, o_kind FROM header WHERE p = '{OWL}versionIRI'
"""


def prior_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``owl:priorVersion`` triples of the ontology subjects."""
    return versions.version_statements(read_table(spark, data_dir, "quads"), "previous")


PRIOR_VERSIONS_SQL = f"""
WITH {TRIPLES_CTE}, {VERSIONS_CTE} SELECT doc_id, stmt_pos, s, o, o_kind FROM header WHERE p = '{OWL}priorVersion'
"""


def term_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each version string, as shown in the audit, occurs as an IRI, literal or blank node."""
    version_triples = versions.version_statements(
        read_table(spark, data_dir, "quads"), "current", "previous"
    )
    kind_counts = (
        count_if(col("o_kind") == kind).alias(f"as_{kind}")
        for kind in ("iri", "literal", "bnode")
    )
    return version_triples.groupBy(col("o").alias("version")).agg(*kind_counts)


TERM_TEXT_SQL = f"""
WITH {TRIPLES_CTE}, {VERSIONS_CTE}
SELECT o AS version, count(*) FILTER (o_kind = 'iri') AS as_iri, count(*) FILTER (o_kind = 'literal') AS as_literal,
       count(*) FILTER (o_kind = 'bnode') AS as_bnode
FROM header WHERE p IN ('{OWL}versionIRI', '{OWL}priorVersion') GROUP BY o
"""


def attach_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived request to the triple count and versions of the document it returned."""
    documents, quads = read_archive(spark, data_dir)
    counts = statements.triple_counts(documents, quads).select("doc_id", "triple_count")
    requests = documents.select("doc_id", "harvest_no", "iri", "rdf_format")
    return requests.join(counts, "doc_id").join(
        versions.declared_versions(quads), "doc_id", "left"
    )


ATTACH_SUMMARIES_SQL = f"""
WITH {TRIPLES_CTE}, {VERSIONS_CTE}
SELECT doc_id, harvest_no, iri, rdf_format, count(p) AS triple_count, current_version, previous_version
FROM archive_docs LEFT JOIN versions USING (doc_id) LEFT JOIN triples USING (doc_id) GROUP BY ALL
"""


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit results projected to the ten columns of the audit file."""
    return audit_iris(spark, data_dir).select(*AUDIT_COLUMNS)


def outcome_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit probes by HTTP status and message."""
    return (
        audit_iris(spark, data_dir)
        .groupBy("http_status", "message")
        .agg(count("*").alias("probes"))
    )


def union_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the audit log with the valid records from the CSV files, keeping duplicates."""
    audit_log, csv_files = read_tables(spark, data_dir, "audit_log", "csv_files")
    return audit_log.select(*AUDIT_COLUMNS).union(
        parse_audit_records(parse_csv(csv_files))
        .filter("is_valid")
        .select(*AUDIT_COLUMNS)
    )


def write_audit_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the audit log to ``path`` as an audit CSV ordered by ``entry_id``, then read it back."""
    path = path or scratch_path(spark, "csv")
    entries = read_table(spark, data_dir, "audit_log").distinct()
    audit_csv.write_audit_csv(
        entries.selectExpr("*", "entry_id AS line_no", "string(NULL) AS detail"), path
    )
    return audit_csv.read_audit_csv(spark, path)


WRITE_AUDIT_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY entry_id) AS record_no,
       {", ".join(f"nullif({name}::VARCHAR, '') AS {name}" for name in AUDIT_COLUMNS)}
FROM (SELECT DISTINCT * REPLACE (if(parsed_successfully, 'True', 'False') AS parsed_successfully) FROM audit_log)
"""


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every readable CSV file as arrays of cells."""
    return parse_csv(read_table(spark, data_dir, "csv_files")).readable_records


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width and alignment of each column in each CSV file's Markdown report."""
    return compute_column_layout(parse_csv(read_table(spark, data_dir, "csv_files")))


def write_markdown(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a Markdown table under ``path`` for each readable CSV file and return the rendered lines."""
    lines = materialize(
        render_markdown(parse_csv(read_table(spark, data_dir, "csv_files")))
    )
    write_lines(lines, path or scratch_path(spark, "reports"), folder_by="csv_id")
    return lines
