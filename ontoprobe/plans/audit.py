"""Audit queries over the IRI list in ``iri_lines``."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds

from ontoprobe.analytics import spot_checks
from ontoprobe.jobs import import_crawl
from ontoprobe.jobs.resumable_audit import open_audit_store, resume_audit
from ontoprobe.jobs.summary_store import SummaryStore
from ontoprobe.operators.audit import (
    Auditor,
    live_auditor,
    recorded_auditor,
    recorded_responses,
    build_sample_auditor,
    unknown_format_as_error,
)
from ontoprobe.operators.inspection import inspect_responses, is_success
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.operators.scratch import scratch_path
from ontoprobe.sources.tables import read_table, read_tables


def listed_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of the IRI list with surrounding whitespace stripped."""
    return clean_iris(read_table(spark, data_dir, "iri_lines"))


def build_auditor(spark: SparkSession, data_dir: str) -> Auditor:
    """Build an auditor that replays the HTTP traffic recorded in ``data_dir``."""
    return recorded_auditor(
        *read_tables(spark, data_dir, "exchanges", "jsonld_contexts")
    )


def audit_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the HTTP status, parse outcome, triple count and versions for each IRI and media type."""
    return build_auditor(spark, data_dir)(listed_iris(spark, data_dir))


def audit_unknown_as_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit with unknown formats reported as errors, for comparison with older audit files."""
    return unknown_format_as_error(audit_iris(spark, data_dir)).drop("detail")


def audit_live(spark: SparkSession, data_dir: str, **fetch_options) -> DataFrame:
    """Run the audit against live servers. This sends HTTP requests from the executors."""
    return live_auditor(
        read_table(spark, data_dir, "jsonld_contexts"), **fetch_options
    )(listed_iris(spark, data_dir))


def audit_resume(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run a resumable audit stored at ``path`` and return each row with the ``attempt`` that wrote it.

    The first attempt stops after half of the list, the second finishes it, and the third confirms that
    nothing is left to process.
    """
    path = path or scratch_path(spark, "audit")
    iris = listed_iris(spark, data_dir)
    auditor = build_auditor(spark, data_dir)
    resume_audit(
        iris,
        auditor,
        path,
        batch_lines=max(1, math.ceil(iris.count() / 2)),
        max_batches=1,
    )
    resume_audit(iris, auditor, path)
    resume_audit(iris, auditor, path)
    return open_audit_store(spark, path).read()


def inspect_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the syntax, parse outcome, triple count and versions of every successful response."""
    exchanges, contexts = read_tables(spark, data_dir, "exchanges", "jsonld_contexts")
    return inspect_responses(exchanges.filter(is_success()), contexts)


def summary_store(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally load document summaries into ``path`` and return each with the runs that saw and parsed it.

    The first run processes the first day of the crawl without any remote contexts. The second processes all days
    with contexts, and the third confirms that nothing is left to parse.
    """
    exchanges, contexts = read_tables(spark, data_dir, "exchanges", "jsonld_contexts")
    store = SummaryStore(spark, path or scratch_path(spark, "summaries"))
    responses = exchanges.filter(is_success())
    utc_day = floor(unix_seconds("fetched_at") / 86_400)
    store.inspect(
        responses.filter(utc_day == exchanges.select(F.min(utc_day)).first()[0])
    )
    store.inspect(responses, contexts)
    store.inspect(responses, contexts)
    return store.read(contexts).drop("detail")


def version_iri_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each declared version IRI resolves and serves the matching release."""
    return spot_checks.check_version_iris(
        listed_iris(spark, data_dir), build_auditor(spark, data_dir)
    )


def sampled_host_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the availability of each host's IRIs from a deterministic sample of 20."""
    auditor = build_sample_auditor(
        *read_tables(spark, data_dir, "exchanges", "jsonld_contexts")
    )
    return spot_checks.estimate_availability(listed_iris(spark, data_dir), auditor)


def crawl_imports(
    spark: SparkSession, data_dir: str, list_path: str | None = None
) -> DataFrame:
    """Report which ontologies load with all their imports, and write the discovered IRIs to ``list_path``."""
    exchanges, contexts = read_tables(spark, data_dir, "exchanges", "jsonld_contexts")
    fetch_responses = partial(recorded_responses, web=RecordedWeb(exchanges))
    list_path = list_path or scratch_path(spark, "list")
    return import_crawl.crawl_imports(
        listed_iris(spark, data_dir), fetch_responses, list_path, contexts
    )
