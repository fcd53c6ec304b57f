"""Prefetch the remote JSON-LD contexts that documents reference, so that parsing can run offline."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from ontoprobe.operators.closure import transitive_closure
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.readers.helpers.json_text import load_json
from ontoprobe.readers.jsonld import extract_context_urls
from ontoprobe.sinks.output import write_table
from ontoprobe.sources.web import fetch_hops, get_final_responses

# Takes distinct values of ``url`` and adds ``status_code``, ``error_text`` and ``body``.
ContextSource = Callable[[DataFrame], DataFrame]

_ACCEPT_HEADER = "application/ld+json"


def live_source(**fetch_options) -> ContextSource:
    """Return a source that fetches over HTTP. ``fetch_options`` are passed to ``sources.web.fetch_hops``."""

    def fetch(urls: DataFrame) -> DataFrame:
        hops = fetch_hops(
            urls.toDF("iri"),
            accept_headers=[_ACCEPT_HEADER],
            inline_bytes=None,
            **fetch_options,
        )
        return get_final_responses(hops, "body").withColumnRenamed("iri", "url")

    return fetch


def table_source(contexts: DataFrame) -> ContextSource:
    """Return a source backed by a table of ``url`` and ``body``. Unmatched URLs get status 404."""
    responses = contexts.selectExpr(
        "url",
        "200 AS status_code",
        "string(NULL) AS error_text",
        "binary(body) AS body",
    )
    return lambda urls: urls.join(responses, "url", "left").fillna({"status_code": 404})


def fetch_contexts(
    documents: DataFrame, source: ContextSource, output: str
) -> DataFrame:
    """Fetch each context referenced directly or transitively by JSON-LD documents (``doc_id, base_iri, body``) once.

    Writes valid contexts to ``output/contexts`` (``url`` and ``body``, the input for audits and ingests) and the rest
    to ``output/failures`` with a ``reason``. Returns one row per URL with its ``outcome``, stored ``body``, ``depth``
    (1 for a direct reference) and the number of ``documents`` that depend on it.
    """
    direct_refs = extract_context_urls(documents)
    frontier = materialize(direct_refs.select("url").distinct())
    levels = []
    nested_refs = []
    while not levels or not frontier.isEmpty():
        levels.append(
            materialize(
                _validate_responses(source(frontier)).withColumn(
                    "depth", lit(len(levels) + 1)
                )
            )
        )
        valid_contexts = (
            levels[-1]
            .filter("outcome = 'stored'")
            .selectExpr("url AS doc_id", "url AS base_iri", "body")
        )
        nested_refs.append(extract_context_urls(valid_contexts))
        fetched = reduce(DataFrame.union, levels)
        frontier = materialize(
            nested_refs[-1].select("url").distinct().join(fetched, "url", "left_anti")
        )

    stored = write_table(
        fetched.filter("outcome = 'stored'").select("url", "body"), f"{output}/contexts"
    )
    write_table(
        fetched.filter("outcome != 'stored'").select("url", "outcome", "reason"),
        f"{output}/failures",
    )

    closure = transitive_closure(
        reduce(DataFrame.union, nested_refs).toDF("source", "target")
    )
    reachable = closure.selectExpr("source AS url", "target").union(
        fetched.selectExpr("url", "url")
    )
    doc_counts = (
        join_lookup(direct_refs, reachable, "url")
        .groupBy("target")
        .agg(count_distinct("doc_id"))
        .toDF("url", "documents")
    )
    summary = fetched.drop("body").join(stored, "url", "left").join(doc_counts, "url")
    return summary.select("url", "outcome", "body", "depth", "documents")


def _validate_responses(responses: DataFrame) -> DataFrame:
    def validate(
        status_code: int | None, error_text: str | None, body: bytes | None
    ) -> Iterator[tuple]:
        if error_text or status_code != 200:
            yield "unavailable", error_text or f"HTTP {status_code}", None
            return
        try:
            payload = load_json(body or b"")
            if not (isinstance(payload, dict) and "@context" in payload):
                raise ValueError("not an object with the key @context")
        except ValueError as error:
            yield "malformed", str(error), None
        else:
            yield "stored", None, body

    output_schema = "outcome STRING, reason STRING, body BINARY"
    validated = flat_map(
        responses,
        ["url"],
        validate,
        ["status_code", "error_text", "body"],
        output_schema,
    )
    return validated.withColumn("body", col("body").cast("string"))
