"""Replay HTTP requests and follow their redirects using a table of recorded hops."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when, zeroifnull

from ontoprobe.functions.media import content_type_or_unknown
from ontoprobe.functions.urls import resolve_reference, strip_fragment
from ontoprobe.operators.chains import follow_chains
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30

# Error messages for replayed requests.
TOO_MANY_REDIRECTS = f"Exceeded {MAX_REDIRECTS} redirects."
NOT_RECORDED = "No recorded response"
NO_STATUS = "No status"

_REQUEST_KEY = ["url", "accept_header"]
_HOPS_PER_PASS = 3


def get_latest_hops(exchanges: DataFrame) -> DataFrame:
    """Return the latest exchange for each ``url`` and ``accept_header``, with its redirect target as ``next_url``.

    Bodies are not read.
    """
    record = struct(
        "fetched_at",
        "exchange_id",
        "status_code",
        "location_header",
        "content_type",
        "error_text",
    )
    latest = exchanges.groupBy("url", "accept_header").agg(
        F.max(record).alias("newest")
    )
    location = col("location_header")
    is_redirect = (
        isnull("error_text")
        & col("status_code").isin(*REDIRECT_STATUSES)
        & (location != "")
    )
    return (
        latest.select("url", "accept_header", "newest.*")
        .withColumn(
            "next_url",
            when(is_redirect, strip_fragment(resolve_reference(col("url"), location))),
        )
        .drop("fetched_at", "location_header")
    )


def find_reachable_hops(hops: DataFrame, probes: DataFrame) -> DataFrame:
    """Find the materialized ``hops`` reachable from each ``iri`` and ``accept_header`` by breadth-first search."""
    visited = materialize(
        probes.select(strip_fragment("iri").alias("url"), "accept_header").distinct()
    )
    frontier = visited
    redirects = hops.filter("next_url IS NOT NULL")
    for _ in range(0, MAX_REDIRECTS, _HOPS_PER_PASS):
        levels = [frontier]
        for _ in range(_HOPS_PER_PASS):
            levels.append(
                redirects.join(levels[-1], _REQUEST_KEY)
                .selectExpr("next_url AS url", "accept_header")
                .distinct()
            )
        discovered = reduce(DataFrame.union, levels[1:]).distinct()
        frontier = materialize(discovered.join(visited, _REQUEST_KEY, "left_anti"))
        if frontier.isEmpty():
            break
        visited = visited.union(frontier)
    return hops.join(visited, _REQUEST_KEY, "left_semi")


class RecordedWeb:
    """Recorded HTTP traffic with precomputed redirect chains, for resolving any list of probes.

    If ``only`` is a small DataFrame of probes, just their chains are followed and no others can be resolved.
    With ``trails``, results include a ``trail`` column listing the ``url`` and ``status_code`` of each redirect.

    Every join here is between materialized tables, so adaptive query execution (AQE) handles the skew when many
    requests end at the same page.
    """

    def __init__(
        self, exchanges: DataFrame, trails: bool = False, only: DataFrame | None = None
    ):
        self.exchanges = exchanges
        self._carried = {"trail": "concat"} if trails else {}
        hops = materialize(get_latest_hops(exchanges))
        hops = hops if only is None else materialize(find_reachable_hops(hops, only))
        # Follow chains by exchange ID, which is much smaller than a URL. An unrecorded target is null.
        targets = hops.selectExpr(
            "url AS next_url", "accept_header", "exchange_id AS next"
        )
        redirects = hops.filter("next_url IS NOT NULL").join(
            targets, ["next_url", "accept_header"], "left"
        )
        redirects = redirects.withColumn(
            "trail", expr("array(struct(url, status_code))")
        )
        redirects = materialize(
            redirects.selectExpr("exchange_id AS node", "next", *self._carried)
        )
        start_nodes = hops.selectExpr("url", "accept_header", "exchange_id AS node")
        chains = start_nodes.join(
            follow_chains(redirects, MAX_REDIRECTS, self._carried), "node", "left"
        )
        final_exchange_id = expr("if(steps IS NULL, node, ahead) AS exchange_id")
        responses = hops.drop("accept_header", "next_url").withColumnRenamed(
            "url", "final_url"
        )
        chain_ends = chains.select(
            *_REQUEST_KEY, final_exchange_id, "steps", "ended", *self._carried
        )
        self._answers = materialize(chain_ends.join(responses, "exchange_id", "left"))

    def resolve(self, probes: DataFrame) -> DataFrame:
        """Add the final response for each ``iri`` and ``accept_header``, or ``error_text`` if the request failed.

        The response columns are ``exchange_id, status_code, final_url, content_type, redirects``.
        """
        requests = probes.select(
            struct("*").alias("probe"),
            strip_fragment("iri").alias("url"),
            "accept_header",
        )
        resolved = requests.join(self._answers, _REQUEST_KEY, "left")
        error_text = (
            when(~col("ended") | (col("steps") > MAX_REDIRECTS), TOO_MANY_REDIRECTS)
            .when(isnull("exchange_id"), NOT_RECORDED)
            .otherwise(coalesce("error_text", when(isnull("status_code"), NO_STATUS)))
        )
        response = struct(
            "exchange_id",
            "status_code",
            "final_url",
            content_type_or_unknown("content_type").alias("content_type"),
            zeroifnull("steps").cast("int").alias("redirects"),
            *self._carried,
        )
        return (
            resolved.withColumn("error_text", error_text)
            .withColumn("response", when(isnull("error_text"), response))
            .select("probe.*", "response.*", "error_text")
        )

    def fetch(self, probes: DataFrame) -> DataFrame:
        """Resolve the probes as in ``resolve`` and add the ``body`` of each response."""
        bodies = (
            self.exchanges.filter("body IS NOT NULL")
            .select("exchange_id", "body")
            .dropDuplicates(["exchange_id"])
        )
        return join_lookup(
            materialize(self.resolve(probes)), bodies, "exchange_id", "left"
        )
