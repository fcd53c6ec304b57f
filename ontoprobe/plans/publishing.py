"""Queries that export files for downstream consumers and return the exported content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ontoprobe.filesystem import qualified_path
from ontoprobe.jobs import host_reports, syntax_repair
from ontoprobe.jobs.nquads_dump import export_nquads, format_nquads_line
from ontoprobe.operators.audit import recorded_responses
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.operators.scratch import scratch_path
from ontoprobe.session import get_shuffle_partitions
from ontoprobe.sources.folders import read_file_lines
from ontoprobe.sources.tables import read_archive, read_table, read_tables
from ontoprobe.storage import read_chunks


def publish_host_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each host's latest audit to ``folder`` as CSV and Markdown, then read back and return the report lines."""
    audit_log = read_table(spark, data_dir, "audit_log")
    reports = host_reports.publish_host_reports(
        audit_log, folder or scratch_path(spark, "reports")
    )
    return read_file_lines(reports).selectExpr(
        "report_name",
        "line_no",
        "string(content) AS line_text",
        "csv_name",
        "csv_records",
    )


def export_nquads_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current ontologies to ``output`` and return each triple's N-Quads line, or null if quarantined.

    In the returned rows, blank node labels are moved out of the line into ``s_label`` and ``o_label``.
    """
    dump = export_nquads(
        *read_archive(spark, data_dir), output or scratch_path(spark, "dump")
    )
    label_cols = {
        f"{term}_label": expr(f"if({term}_kind = 'bnode', {term}, NULL)")
        for term in "so"
    }
    unlabelled_cols = {
        term: expr(f"if({term}_kind = 'bnode', '_:', {term})") for term in "so"
    }
    unlabelled = dump.exported.withColumns(label_cols).withColumns(unlabelled_cols)
    lines = unlabelled.select(
        "doc_id", "stmt_pos", format_nquads_line().alias("line_text"), *label_cols
    )
    return lines.unionByName(
        dump.quarantine.select("doc_id", "stmt_pos"), allowMissingColumns=True
    )


def fill_missing_syntaxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each working IRI's missing serializations under ``output`` and return every repair with its file text."""
    lines, exchanges, contexts = read_tables(
        spark, data_dir, "iri_lines", "exchanges", "jsonld_contexts"
    )
    responses = recorded_responses(
        clean_iris(lines).select("iri").distinct(), RecordedWeb(exchanges)
    )
    output = qualified_path(spark, output or scratch_path(spark, "repairs"))
    index = syntax_repair.fill_missing_syntaxes(responses, output, contexts).index

    def read_content(file_name: str | None) -> list[tuple]:
        return [(file_name and b"".join(read_chunks(f"{output}/files/{file_name}")),)]

    repartitioned = index.repartition(
        get_shuffle_partitions(spark), "iri", "accept_header"
    )
    return flat_map(
        repartitioned, index.columns, read_content, ["file_name"], "content BINARY"
    ).selectExpr(
        *index.columns[:4],
        "reason IS NULL AS written",
        "file_name",
        "string(content) AS file_text",
    )
