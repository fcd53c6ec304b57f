"""Queries over the recorded HTTP traffic in ``exchanges`` and the IRI list in ``iri_lines``."""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.analytics import traffic
from ontoprobe.jobs.body_store import BodyStore
from ontoprobe.operators.iri_list import check_iri_list, clean_iris, expand_probes
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.operators.scratch import scratch_path
from ontoprobe.plans.shared_sql import (
    HOPS_CTE,
    IRIS_CTE,
    RESOLVED_CTE,
    WHITESPACE_PATTERN,
    host,
    media_type,
    syntax_from_media_type,
    syntax_from_suffix,
)
from ontoprobe.sources.tables import read_table, read_tables


def iri_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned IRI list, flagging invalid and duplicate lines before any request is sent."""
    return check_iri_list(clean_iris(read_table(spark, data_dir, "iri_lines")))


IRI_LIST_CHECK_SQL = f"""
WITH {IRIS_CTE}
SELECT line_no, iri, {host('iri')} AS host, min(line_no) OVER (PARTITION BY iri) AS first_line_no,
       CASE WHEN host = '' THEN 'not_http' WHEN regexp_matches(iri, '{WHITESPACE_PATTERN}') THEN 'inner_space'
            WHEN line_no <> first_line_no THEN 'repeated' END AS problem
FROM iris
"""


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the recorded redirects to the final response for each IRI and Accept header."""
    lines, exchanges = read_tables(spark, data_dir, "iri_lines", "exchanges")
    return RecordedWeb(exchanges).resolve(expand_probes(clean_iris(lines)))


RESOLVE_REDIRECTS_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE}
SELECT line_no, iri, accept_header, exchange_id, status_code, urls[-1] AS final_url, content_type,
       (len(urls) - 1)::INT AS redirects
FROM resolved WHERE failure IS NULL
UNION ALL BY NAME
SELECT line_no, iri, accept_header, failure AS error_text FROM resolved WHERE failure IS NOT NULL
"""


def request_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests a live audit would send per host and redirect hop, to help plan rate limits."""
    lines, exchanges = read_tables(spark, data_dir, "iri_lines", "exchanges")
    return traffic.request_frontier(clean_iris(lines), exchanges)


REQUEST_FRONTIER_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE},
sent AS (SELECT urls[-1] AS url, accept_header, min(len(urls) - 1)::INT AS hop FROM requests GROUP BY ALL)
SELECT hop, {host('url')} AS host, count(*) AS requests, count(next_url) AS redirects
FROM sent LEFT JOIN hops USING (url, accept_header) WHERE hop <= 30 GROUP BY ALL
"""


def detect_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served Content-Type with its RDF syntax and response count."""
    return traffic.served_formats(read_table(spark, data_dir, "exchanges"))


DETECT_FORMATS_SQL = f"""
WITH served AS (
    SELECT coalesce(content_type, 'Unknown') AS content_type, count(DISTINCT exchange_id) AS responses
    FROM exchanges WHERE status_code = 200 AND error_text IS NULL GROUP BY 1)
SELECT content_type, {media_type('content_type')} AS media_type,
       coalesce({syntax_from_media_type('media_type')}, {syntax_from_suffix('media_type')}) AS rdf_format,
       {syntax_from_suffix('media_type')} IS NOT NULL AS by_suffix, responses
FROM served
"""


def redirect_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redirect chain of each redirected request, noting HTTPS-to-HTTP downgrades and permanent redirects."""
    lines, exchanges = read_tables(spark, data_dir, "iri_lines", "exchanges")
    return traffic.redirect_chains(clean_iris(lines), exchanges)


REDIRECT_TRAILS_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE}
SELECT DISTINCT iri, accept_header, urls, statuses,
       len([i FOR i IN range(1, len(urls)) IF urls[i] ILIKE 'https://%' AND urls[i + 1] ILIKE 'http://%']) > 0
           AS downgraded,
       urls[nullif([i FOR i IN range(1, len(urls) + 1) IF statuses[i] NOT IN (301, 308) OR i = len(urls)][1], 1)]
           AS permanent_url
FROM resolved WHERE failure IS NULL AND len(urls) > 1
"""


def redirect_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redirect cycles and count the URLs that lead into each one."""
    return traffic.redirect_cycles(read_table(spark, data_dir, "exchanges"))


REDIRECT_CYCLES_SQL = f"""
WITH RECURSIVE {HOPS_CTE},
reached AS (
    SELECT accept_header, url AS start, next_url AS url FROM hops WHERE next_url IS NOT NULL
    UNION
    SELECT accept_header, start, next_url FROM reached JOIN hops USING (accept_header, url) WHERE next_url IS NOT NULL),
fates AS (
    SELECT accept_header, start, min(url) AS first_url, bool_or(url = start) AS inside
    FROM reached SEMI JOIN (SELECT * FROM reached WHERE url = start) USING (accept_header, url) GROUP BY ALL)
SELECT accept_header, first_url, count(*) FILTER (inside) AS cycle_length, count(*) FILTER (NOT inside) AS feeder_urls
FROM fates GROUP BY ALL
"""


def host_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each host, count the listed IRIs that would stop resolving if it went down."""
    lines, exchanges = read_tables(spark, data_dir, "iri_lines", "exchanges")
    return traffic.host_dependencies(clean_iris(lines), exchanges)


HOST_DEPENDENCIES_SQL = f"""
WITH RECURSIVE {RESOLVED_CTE},
working AS (SELECT DISTINCT iri, accept_header, urls FROM resolved WHERE failure IS NULL AND status_code = 200),
visits AS (
    SELECT iri, {host('url')} AS host, count(DISTINCT accept_header) AS through
    FROM (SELECT *, unnest(urls) AS url FROM working) GROUP BY ALL)
SELECT host, sum(through)::BIGINT AS probes, count(*) AS iris, count(*) FILTER ({host('iri')} <> host) AS foreign_iris,
       count(*) FILTER (through = total) AS lost_iris
FROM visits JOIN (SELECT iri, count(*) AS total FROM working GROUP BY iri) USING (iri) GROUP BY host
"""


def host_request_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak request count over a one-minute sliding window and its throttled request count."""
    return traffic.host_request_peaks(read_table(spark, data_dir, "exchanges"))


HOST_REQUEST_PEAKS_SQL = f"""
WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY host ORDER BY epoch_us(fetched_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM (SELECT DISTINCT exchange_id, {host('url')} AS host, fetched_at, status_code FROM exchanges))
SELECT host, count(*) AS requests, count(*) FILTER (status_code = 429) AS throttled, max(recent) AS peak_requests,
       first(fetched_at ORDER BY recent DESC, fetched_at) AS peak_at
FROM loads GROUP BY host
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response latency quantiles per host, to help tune the request timeout."""
    return traffic.latency_quantiles(read_table(spark, data_dir, "exchanges"))


def body_store(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the response bodies into the store at ``path`` and return how often each was served."""
    store = BodyStore(spark, path or scratch_path(spark, "bodies"))
    store.load(read_table(spark, data_dir, "exchanges"))
    return store.usage()


BODY_STORE_SQL = """
SELECT sha256(body) AS body_sha256, octet_length(body) AS body_bytes, count(DISTINCT exchange_id) AS responses,
       count(DISTINCT url) AS urls, count(DISTINCT content_type) AS content_types,
       first(url ORDER BY fetched_at, exchange_id) AS first_url
FROM exchanges WHERE status_code = 200 AND error_text IS NULL AND body IS NOT NULL GROUP BY body
"""
