"""Audit published ontologies and analyse RDF archives with Spark."""

from ontoprobe.jobs.audit_files import audit_and_report, audit_file, csv_to_markdown
from ontoprobe.operators.audit import (
    live_auditor,
    recorded_auditor,
    unknown_format_as_error,
)
from ontoprobe.operators.inspection import ingest, inspect_responses
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.operators.versions import declared_versions
from ontoprobe.session import build_session

__all__ = [
    "audit_and_report",
    "audit_file",
    "build_session",
    "clean_iris",
    "csv_to_markdown",
    "declared_versions",
    "ingest",
    "inspect_responses",
    "live_auditor",
    "recorded_auditor",
    "unknown_format_as_error",
]
