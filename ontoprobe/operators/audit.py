"""Audit whether each IRI resolves and parses in each RDF media type, and summarize its content."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from ontoprobe.functions.columns import null_string
from ontoprobe.operators.inspection import UNKNOWN_FORMAT, inspect_responses, is_success
from ontoprobe.operators.iri_list import expand_probes
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.operators.scratch import materialize
from ontoprobe.sources.web import fetch_hops, get_final_responses
from ontoprobe.vocabulary import ACCEPT_HEADERS

# The columns of an audit file, in order.
AUDIT_COLUMNS = (
    "iri",
    "accept_header",
    "http_status",
    "final_url",
    "content_type",
    "parsed_successfully",
    "current_version",
    "previous_version",
    "triple_count",
    "message",
)
# Storage schema for the audit of a line-numbered IRI list.
AUDIT_SCHEMA = (
    "line_no BIGINT, iri STRING, accept_header STRING, http_status STRING, final_url STRING, content_type STRING, "
    "parsed_successfully BOOLEAN, current_version STRING, previous_version STRING, triple_count BIGINT, "
    "message STRING, detail STRING"
)

ERROR_STATUS = "ERROR"
# The message that legacy audit files use for a response with no recognized RDF syntax.
LEGACY_UNKNOWN_FORMAT = "not enough values to unpack (expected 4, got 3)"

# Maps a DataFrame with an ``iri`` column to its audit. Jobs accept one so they can run on recorded or live traffic.
Auditor = Callable[[DataFrame], DataFrame]
# Either ``inspect_responses`` or ``SummaryStore.inspect``, which parses only previously unseen documents.
Inspector = Callable[[DataFrame, DataFrame | None, DataFrame | None], DataFrame]


class Responses(NamedTuple):
    probes: DataFrame
    """One row per input row and ``accept_header``, with the final response excluding its body."""
    documents: DataFrame
    """Successful responses, in the input schema of ``inspect_responses``."""
    reached: DataFrame | None
    """The ``exchange_id`` of each document that a probe resolves to, or None if that covers all documents."""


def recorded_auditor(
    exchanges: DataFrame,
    contexts: DataFrame | None = None,
    inspect: Inspector = inspect_responses,
) -> Auditor:
    """Return an auditor backed by recorded traffic. Redirects are resolved only once."""
    return partial(
        audit_recorded, web=RecordedWeb(exchanges), contexts=contexts, inspect=inspect
    )


def build_sample_auditor(
    exchanges: DataFrame, contexts: DataFrame | None = None
) -> Auditor:
    """Return an auditor for a small sample of IRIs in a large recording. It resolves only the sample's redirects."""

    def audit(iris: DataFrame) -> DataFrame:
        iris = materialize(iris)
        return audit_recorded(
            iris, RecordedWeb(exchanges, only=expand_probes(iris)), contexts
        )

    return audit


def live_auditor(
    contexts: DataFrame | None = None,
    inspect: Inspector = inspect_responses,
    **fetch_options
) -> Auditor:
    """Return an auditor that sends live HTTP requests."""
    return partial(audit_live, contexts=contexts, inspect=inspect, **fetch_options)


def audit_recorded(
    iris: DataFrame,
    web: RecordedWeb,
    contexts: DataFrame | None = None,
    inspect: Inspector = inspect_responses,
) -> DataFrame:
    """Audit the ``iri`` column against recorded traffic, returning five rows per input row even on failure.

    The result has the input columns, ``AUDIT_COLUMNS`` and the parse error ``detail``. Only the
    bodies that a probe resolves to are parsed, each of them once.
    """
    return _build_audit_rows(
        recorded_responses(_pack_input_columns(iris), web), contexts, inspect, iris
    )


def audit_live(
    iris: DataFrame,
    contexts: DataFrame | None = None,
    inspect: Inspector = inspect_responses,
    **fetch_options
) -> DataFrame:
    """Like ``audit_recorded``, but against live servers. Duplicate IRIs are requested once.

    Responses are persisted as they arrive, so downstream stages and their retries do not repeat
    requests. ``fetch_options`` are passed to ``sources.web.fetch_hops``.
    """
    return _build_audit_rows(
        fetch_live_responses(_pack_input_columns(iris), **fetch_options),
        contexts,
        inspect,
        iris,
    )


def recorded_responses(iris: DataFrame, web: RecordedWeb) -> Responses:
    probes = materialize(web.resolve(expand_probes(iris)))
    documents = web.exchanges.filter(is_success()).select(
        "exchange_id", "url", "content_type", "body"
    )
    return Responses(
        probes, documents, probes.filter(is_success()).select("exchange_id").distinct()
    )


def fetch_live_responses(iris: DataFrame, **fetch_options) -> Responses:
    hops = fetch_hops(iris, **fetch_options)
    return Responses(
        iris.join(materialize(get_final_responses(hops)), "iri"),
        hops.filter(is_success()),
        None,
    )


def audit_failed_requests(iris: DataFrame, web: RecordedWeb) -> DataFrame:
    """Return the audit rows for requests that received no response, without reading any response bodies."""
    failed = web.resolve(expand_probes(_pack_input_columns(iris))).filter(
        "error_text IS NOT NULL"
    )
    null_columns = dict.fromkeys(
        ("current_version", "previous_version", "message", "detail"), null_string()
    )
    return _select_audit_columns(
        failed.withColumns(
            null_columns
            | {"parsed_successfully": lit(False), "triple_count": expr("0L")}
        ),
        iris,
    )


def unknown_format_as_error(audit: DataFrame) -> DataFrame:
    """Report responses with no recognized RDF syntax as failed requests, for comparison with legacy audit files."""
    is_unknown = (col("http_status") == "200") & (col("message") == UNKNOWN_FORMAT)
    legacy = {
        "http_status": ERROR_STATUS,
        "final_url": None,
        "content_type": None,
        "message": LEGACY_UNKNOWN_FORMAT,
    }
    return audit.withColumns(
        {
            name: when(is_unknown, value).otherwise(col(name))
            for name, value in legacy.items()
        }
    )


def accept_header_position() -> Column:
    """Return the 1-based position of a row's ``accept_header`` in ``ACCEPT_HEADERS``."""
    return array_position(lit(list(ACCEPT_HEADERS)), col("accept_header"))


def sort_by_list_order(audit: DataFrame) -> DataFrame:
    """Sort by input line number, then by media type. Only needed for human-readable output."""
    return audit.orderBy("line_no", accept_header_position())


def _pack_input_columns(iris: DataFrame) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with intermediate audit columns."""
    return iris.select("iri", struct("*").alias("given"))


def _build_audit_rows(
    responses: Responses,
    contexts: DataFrame | None,
    inspect: Inspector,
    iris: DataFrame,
) -> DataFrame:
    inspected = inspect(responses.documents, contexts, responses.reached)
    return _select_audit_columns(
        responses.probes.join(inspected, "exchange_id", "left"), iris
    )


def _select_audit_columns(results: DataFrame, iris: DataFrame) -> DataFrame:
    status = col("status_code").cast("string")
    rows = results.withColumns(
        {
            "http_status": coalesce(status, lit(ERROR_STATUS)),
            "parsed_successfully": coalesce("parsed_successfully", lit(False)),
            "triple_count": zeroifnull("triple_count"),
            "message": coalesce("error_text", "message", concat(lit("HTTP "), status)),
        }
    )
    audit_cols = (*AUDIT_COLUMNS, "detail")
    return rows.select(
        *(
            col("given")[name].alias(name)
            for name in iris.columns
            if name not in audit_cols
        ),
        *audit_cols
    )
