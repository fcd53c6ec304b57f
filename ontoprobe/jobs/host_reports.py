"""Publish the latest audit results per host, under stable file names that can be shared with its operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from ontoprobe.functions.urls import host_of
from ontoprobe.operators.audit import AUDIT_COLUMNS, accept_header_position
from ontoprobe.operators.scratch import materialize
from ontoprobe.sinks.audit_csv import write_audit_csvs_by_path
from ontoprobe.sinks.markdown import render_markdown
from ontoprobe.sinks.output import write_lines_by_path
from ontoprobe.sinks.stored_table import StoredTable
from ontoprobe.sources.csv_tables import read_listed_csv_files

OTHER_SITE = "_other"
RETIRED_NOTICE = "No IRI of this site is in the audit log any longer."


def publish_host_reports(log: DataFrame, folder: str) -> DataFrame:
    """Write ``audit-SITE.csv`` and ``audit-SITE.md`` into ``folder`` from the latest log entry for each probe.

    SITE is the host if it is safe to use in a file name, otherwise ``_other``. Existing files with these names are
    overwritten, and published names are tracked in the table ``folder/_published``. When a site is no longer in the
    log, its CSV is truncated to the header and its report is replaced with a notice. Other files are not modified.
    Large sites are sorted and rendered in parallel; only the final concatenation runs in a single task.

    Returns each current report's ``uri``, ``size`` and ``report_name`` with its ``csv_name`` and ``csv_records``.
    """
    latest_entry = F.max(struct("audited_at", "entry_id", *AUDIT_COLUMNS[2:])).alias(
        "newest"
    )
    host = host_of("iri")
    site = when(host.rlike(r"\A[a-z0-9.\-]{1,240}\z"), host).otherwise(OTHER_SITE)
    audits = (
        log.groupBy("iri", "accept_header")
        .agg(latest_entry)
        .select("iri", "accept_header", "newest.*")
    )
    audits_with_path = materialize(
        audits.withColumn("file_path", format_string("audit-%s.csv", site))
    )
    _retire_stale_reports(audits_with_path.select("file_path").distinct(), folder)
    sort_keys = (
        "iri",
        nullif(accept_header_position(), lit(0)).asc_nulls_last(),
        "accept_header",
    )
    tables = read_listed_csv_files(
        write_audit_csvs_by_path(audits_with_path, folder, *sort_keys)
    )

    report_name = regexp_replace("csv_id", r"csv\z", "md").alias("file_path")
    lines = materialize(
        render_markdown(tables).select(report_name, "line_no", "line_text")
    )
    reports = write_lines_by_path(lines, folder)
    csv_metadata = tables.files.select(
        report_name, col("csv_id").alias("csv_name"), "record_count"
    )
    return reports.join(csv_metadata, "file_path").withColumnsRenamed(
        {"file_path": "report_name", "record_count": "csv_records"}
    )


def _retire_stale_reports(current_paths: DataFrame, folder: str) -> None:
    """Record the current paths and overwrite stale CSVs and reports with placeholders.

    Paths are recorded before their files are written, so an interrupted run leaves no untracked files.
    """
    manifest = StoredTable(
        current_paths.sparkSession, f"{folder}/_published", "file_path STRING"
    )
    previous_paths = manifest.read()
    manifest.append(current_paths.subtract(previous_paths))
    if not (
        stale_paths := materialize(previous_paths.subtract(current_paths))
    ).isEmpty():
        csv_headers = stale_paths.select(
            "file_path", lit(1), lit(",".join(AUDIT_COLUMNS))
        )
        notices = stale_paths.select(
            regexp_replace("file_path", r"csv\z", "md"), lit(1), lit(RETIRED_NOTICE)
        )
        write_lines_by_path(
            csv_headers.union(notices).toDF("file_path", "line_no", "line_text"), folder
        )
