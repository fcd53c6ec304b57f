"""A persistent cache of per-document parse summaries, so that repeated audits parse incrementally.

Documents are keyed by URL, syntax and body hash. JSON-LD output also depends on remote contexts, so its summary
lists the contexts it references, each with a fingerprint of all contexts reachable from it. Cache invalidation
therefore only compares hashes and never reads a body.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, sha2, struct

from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.operators.closure import transitive_closure
from ontoprobe.operators.inspection import (
    OUTCOME_COLUMNS,
    UNKNOWN_FORMAT,
    inspect_staged,
    list_responses,
    stage_bodies,
)
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.readers import jsonld
from ontoprobe.sinks.stored_table import StoredTable

_DOCUMENT_KEY = ("url", "rdf_format", "body_sha256")
_CONTEXT_STATE_TYPE = "STRUCT<high BIGINT, low BIGINT>"
_SUMMARIES_SCHEMA = (
    "doc_id BINARY, url STRING, rdf_format STRING, body_sha256 STRING, parsed_successfully BOOLEAN, "
    "triple_count BIGINT, current_version STRING, previous_version STRING, message STRING, detail STRING, "
    f"first_run INT, parsed_in_run INT, contexts ARRAY<STRUCT<url STRING, state {_CONTEXT_STATE_TYPE}>>"
)


class SummaryStore:
    """Cache of parse summaries. Runs are numbered from 1 and must not overlap. An interrupted run changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path, _SUMMARIES_SCHEMA, key=["doc_id"])

    def inspect(
        self,
        responses: DataFrame,
        contexts: DataFrame | None = None,
        reached: DataFrame | None = None,
    ) -> DataFrame:
        """Execute one run. Auditors accept this method as a drop-in replacement for ``inspect_responses``.

        Bodies are hashed without a shuffle. Only those with a missing or stale summary are re-read, shuffled and
        parsed. Parse errors are cached like any other result.
        """
        run_no = self._table.next_load_no() + 1
        context_states = self._context_states(contexts)
        exchanges = list_responses(responses, reached, "url", "body_sha256")
        stored = self._table.read()
        documents = exchanges.filter("doc_id IS NOT NULL").groupBy(
            "doc_id", *_DOCUMENT_KEY
        )
        cache_misses = materialize(
            documents.agg(F.min("exchange_id").alias("exchange_id"))
            .join(stored.select("doc_id", "first_run"), "doc_id", "left")
            .join(
                _find_stale_summaries(stored, context_states).withColumn(
                    "is_outdated", lit(True)
                ),
                "doc_id",
                "left",
            )
            .filter("first_run IS NULL OR is_outdated")
        )
        if cache_misses.isEmpty():
            self._table.append(stored.limit(0))
        else:
            summaries = _parse_documents(
                responses, cache_misses, contexts, context_states
            ).fillna({"first_run": run_no})
            self._table.replace(
                cache_misses.filter("is_outdated"),
                summaries.withColumn("parsed_in_run", lit(run_no)),
            )

        results = exchanges.join(
            self._table.read().select("doc_id", *OUTCOME_COLUMNS), "doc_id", "left"
        )
        unknown_format_defaults = {
            "parsed_successfully": False,
            "triple_count": 0,
            "message": UNKNOWN_FORMAT,
        }
        return results.fillna(unknown_format_defaults).select(
            "exchange_id", "rdf_format", *OUTCOME_COLUMNS
        )

    def read(self, contexts: DataFrame | None = None) -> DataFrame:
        """Return the summaries that are still valid for ``contexts``, with ``first_run`` and ``parsed_in_run``."""
        stored = self._table.read()
        valid = stored.join(
            _find_stale_summaries(stored, self._context_states(contexts)),
            "doc_id",
            "left_anti",
        )
        return valid.drop("doc_id", "contexts")

    def _context_states(self, contexts: DataFrame | None) -> DataFrame:
        """Return the ``state`` of each supplied ``url``: a fingerprint of the supplied contexts reachable from it."""
        if contexts is None:
            return self._spark.range(0).selectExpr(
                "'' AS url", f"CAST(NULL AS {_CONTEXT_STATE_TYPE}) AS state"
            )
        edges = jsonld.extract_context_urls(
            contexts.selectExpr("url AS doc_id", "url AS base_iri", "body")
        )
        reachable = transitive_closure(edges.toDF("source", "target")).filter(
            "source != target"
        )
        dependencies = reachable.selectExpr("source", "target AS url").union(
            contexts.select("url", "url")
        )
        versions = contexts.select(
            "url", fingerprint("url", sha2("body", 256)).alias("version")
        )
        states = (
            dependencies.join(versions, "url")
            .groupBy("source")
            .agg(multiset_fingerprint("version"))
        )
        return materialize(states.toDF("url", "state"))


def _find_stale_summaries(stored: DataFrame, context_states: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of summaries that reference a context that has since been added, removed or changed."""
    context_refs = stored.select("doc_id", inline("contexts")).withColumnRenamed(
        "state", "state_then"
    )
    changed = join_lookup(context_refs, context_states, "url", "left").filter(
        "state IS DISTINCT FROM state_then"
    )
    return changed.select("doc_id").distinct()


def _parse_documents(
    responses: DataFrame,
    documents: DataFrame,
    contexts: DataFrame | None,
    context_states: DataFrame,
) -> DataFrame:
    staged = stage_bodies(responses, documents)
    context_refs = jsonld.extract_context_urls(
        staged.filter(col("rdf_format").isin(*jsonld.SYNTAXES))
    )
    refs_by_doc = join_lookup(context_refs, context_states, "url", "left").groupBy(
        "doc_id"
    )
    doc_contexts = refs_by_doc.agg(
        collect_set(struct("url", "state")).alias("contexts")
    )
    return inspect_staged(documents, staged, contexts).join(
        doc_contexts, "doc_id", "left"
    )
