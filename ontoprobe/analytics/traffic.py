"""Reports over recorded HTTP traffic. Duplicate rows share an ``exchange_id`` and are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    nullifzero,
    percentile_approx,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from ontoprobe.functions.media import (
    media_type,
    syntax_for_media_type,
    served_syntax,
    content_type_or_unknown,
)
from ontoprobe.functions.urls import host_of, strip_fragment
from ontoprobe.operators.chains import trace_chains
from ontoprobe.operators.frontier import crawl_frontier, prefilter_by_requests
from ontoprobe.operators.inspection import is_success
from ontoprobe.operators.iri_list import expand_probes
from ontoprobe.operators.numbering import running_total
from ontoprobe.operators.redirects import RecordedWeb, get_latest_hops
from ontoprobe.operators.scratch import materialize
from ontoprobe.sources.web import TIMEOUT_SECONDS

_PERMANENT_STATUSES = (301, 308)
_MICROS_PER_SECOND = 1_000_000


def served_formats(exchanges: DataFrame) -> DataFrame:
    """Count successful responses by Content-Type and map each type to its RDF syntax."""
    response_counts = (
        exchanges.filter(is_success())
        .groupBy(content_type_or_unknown("content_type").alias("content_type"))
        .agg(count_distinct("exchange_id").alias("responses"))
    )
    media = media_type("content_type")
    syntax = served_syntax("content_type")
    by_suffix = syntax.isNotNull() & syntax_for_media_type(media).isNull()
    return response_counts.select(
        "content_type",
        media.alias("media_type"),
        syntax.alias("rdf_format"),
        by_suffix.alias("by_suffix"),
        "responses",
    )


def _resolve_redirect_chains(iris: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return the ``urls`` and ``statuses``, in request order, of each distinct probe that gets a response."""
    resolved = RecordedWeb(exchanges, trails=True).resolve(
        expand_probes(iris.select("iri").distinct())
    )
    return resolved.filter("error_text IS NULL").selectExpr(
        "iri",
        "accept_header",
        "array_append(coalesce(trail.url, array()), final_url) AS urls",
        "array_append(coalesce(trail.status_code, array()), status_code) AS statuses",
    )


def redirect_chains(iris: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return each redirected probe's chain, whether it downgrades to HTTP, and its permanent redirect target."""
    schemes = array_join(
        transform("urls", lambda url: regexp_extract(url, r"(?i)\Ahttps?://", 0)), " "
    )
    permanent_flags = transform(
        "statuses", lambda status: status.isin(*_PERMANENT_STATUSES)
    )
    first_non_permanent = nullifzero(array_position(permanent_flags, False).cast("int"))
    target_position = coalesce(first_non_permanent, size("urls"))
    return (
        _resolve_redirect_chains(iris, exchanges)
        .filter(size("urls") > 1)
        .withColumn("downgraded", schemes.rlike("(?i)https:// http://"))
        .withColumn(
            "permanent_url",
            when(target_position > 1, element_at("urls", target_position)),
        )
    )


def host_dependencies(iris: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Count, per host, the successful probes routed through it and the IRIs that would be unreachable without it."""
    successful = _resolve_redirect_chains(iris, exchanges).filter(
        element_at("statuses", -1) == 200
    )
    # An IRI has at most five probes, so the collected list stays small.
    per_iri = successful.groupBy("iri").agg(
        collect_list(array_distinct(transform("urls", host_of))).alias("routes")
    )
    iri_hosts = per_iri.select(
        "*", explode(array_distinct(flatten("routes"))).alias("host")
    )
    routes_via_host = expr("size(filter(routes, route -> array_contains(route, host)))")
    return iri_hosts.groupBy("host").agg(
        F.sum(routes_via_host).alias("probes"),
        count("*").alias("iris"),
        count_if(host_of("iri") != col("host")).alias("foreign_iris"),
        count_if(routes_via_host == size("routes")).alias("lost_iris"),
    )


def redirect_cycles(exchanges: DataFrame) -> DataFrame:
    """Find redirect cycles of any length and count the other URLs that lead into each one."""
    redirects = get_latest_hops(exchanges).filter("next_url IS NOT NULL")
    edges = redirects.selectExpr(
        "struct(url, accept_header) AS node",
        "struct(next_url AS url, accept_header) AS next",
    )
    return (
        trace_chains(materialize(edges))
        .filter("cycle IS NOT NULL")
        .groupBy(
            col("cycle.accept_header").alias("accept_header"),
            col("cycle.url").alias("first_url"),
        )
        .agg(
            expr("count_if(steps = 0) AS cycle_length"),
            expr("count_if(steps > 0) AS feeder_urls"),
        )
    )


def host_request_peaks(exchanges: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each host's peak request count over a sliding window and its number of HTTP 429 responses.

    Each request emits +1 when it is made and -1 one window later. The load is the running total of these
    deltas, which can be computed in one-second buckets and so scales to the busiest host.
    """
    requests = exchanges.select(
        "exchange_id", host_of("url").alias("host"), "fetched_at", "status_code"
    ).distinct()
    load_deltas = materialize(
        requests.selectExpr("*", "explode(array(1, -1)) AS change")
        .withColumn(
            "at",
            expr(
                f"unix_micros(fetched_at) + if(change < 0, {window_seconds * _MICROS_PER_SECOND}L, 0)"
            ),
        )
        .groupBy("host", "at")
        .agg(
            F.sum("change").alias("change"),
            expr("count_if(change > 0) AS requests"),
            expr("count_if(change > 0 AND status_code = 429) AS throttled"),
        )
        .withColumn("second", expr(f"at DIV {_MICROS_PER_SECOND}"))
    )
    return (
        running_total(load_deltas, ["host"], "second", "at", "change")
        .groupBy("host")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("throttled").alias("throttled"),
            F.max("running_total").alias("peak_requests"),
            expr("timestamp_micros(min_by(at, struct(-running_total, at))) AS peak_at"),
        )
    )


def latency_quantiles(exchanges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return approximate p50, p95 and p99 latency per host, with a relative rank error of ``1 / accuracy``."""
    latencies = exchanges.filter("elapsed_ms IS NOT NULL").select(
        "exchange_id", host_of("url").alias("host"), "elapsed_ms"
    )
    return (
        latencies.distinct()
        .groupBy("host")
        .agg(
            count("*").alias("requests"),
            count_if(col("elapsed_ms") >= TIMEOUT_SECONDS * 1000).alias("at_timeout"),
            percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "host",
            "requests",
            "at_timeout",
            "q[0] AS p50_ms",
            "q[1] AS p95_ms",
            "q[2] AS p99_ms",
        )
    )


def request_frontier(iris: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Simulate a live audit on recorded traffic, counting ``requests`` and ``redirects`` by ``hop`` and ``host``.

    The hosts with the most requests in a hop are the bottleneck of that pass, and may not be in the input list.
    """
    edge_exprs = (
        "struct(url, accept_header) AS request",
        "struct(next_url AS url, accept_header) AS next",
    )
    edges = materialize(
        get_latest_hops(exchanges)
        .filter("next_url IS NOT NULL")
        .selectExpr(*edge_exprs)
    )
    seeds = expand_probes(iris).select(
        struct(strip_fragment("iri").alias("url"), "accept_header").alias("request")
    )
    hops = crawl_frontier(
        seeds,
        lambda requests: requests.join(
            prefilter_by_requests(edges, requests), "request", "left"
        ),
    )
    by_host = hops.groupBy("hop", host_of("request.url").alias("host"))
    return by_host.agg(count("*").alias("requests"), count("next").alias("redirects"))
