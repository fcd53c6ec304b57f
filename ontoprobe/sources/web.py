"""Live HTTP fetching on the executors, one redirect hop at a time."""

import json
import os
import sys
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontoprobe.filesystem import qualified_path
from ontoprobe.functions.media import content_type_or_unknown
from ontoprobe.functions.urls import host_of, strip_fragment
from ontoprobe.operators.frontier import crawl_frontier, resolve_final_responses
from ontoprobe.operators.scratch import scratch_path
from ontoprobe.session import get_shuffle_partitions
from ontoprobe.storage import file_sha256, write_chunks
from ontoprobe.vocabulary import ACCEPT_HEADERS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 15
REQUESTS_PER_TASK = 5
# Larger response bodies are streamed to a file on shared scratch storage and parsed from there.
MAX_INLINE_BYTES = 16 << 20

_HOPS_PER_BATCH, _BYTES_PER_BATCH = 1000, 4 << 20
_REQUEST_TYPE = "STRUCT<url STRING, accept_header STRING, cookies STRING>"
_HOP_SCHEMA = (
    f"request {_REQUEST_TYPE}, next {_REQUEST_TYPE}, fetched_at TIMESTAMP, elapsed_ms INT, url STRING, status_code INT, "
    "content_type STRING, error_text STRING, uri STRING, size BIGINT, file_sha256 STRING, body BINARY"
)


def http_session():
    """Create a ``requests`` session. The package is imported lazily because only live audits need it."""
    import requests

    session = requests.Session()
    # With trust_env enabled, every request rescans the environment, so enable it only if there are settings to read.
    session.trust_env = bool(
        requests.utils.getproxies()
        or {"NETRC", "REQUESTS_CA_BUNDLE", "CURL_CA_BUNDLE"}.intersection(os.environ)
        or any(
            os.path.exists(os.path.expanduser(f"~/{name}"))
            for name in requests.utils.NETRC_FILES
        )
    )
    return session


def fetch_hops(
    iris: DataFrame,
    session_factory: Callable = http_session,
    timeout: float = TIMEOUT_SECONDS,
    tasks_per_host: int = 8,
    tasks: int | None = None,
    accept_headers: Sequence[str] = ACCEPT_HEADERS,
    inline_bytes: int | None = MAX_INLINE_BYTES,
) -> DataFrame:
    """Request every ``iri`` with every Accept header, follow redirects, and return one materialized row per hop.

    Requests are not retried; a failure produces a row with ``error_text``. Each host, including redirect targets, is
    fetched by at most ``tasks_per_host`` tasks, each with up to ``REQUESTS_PER_TASK`` concurrent requests. Redirects
    to the same URL are deduplicated per Accept header unless their cookies differ; cookies are scoped to their own
    redirect chain. A body larger than ``inline_bytes`` is written to a file, and the row holds that file's ``uri``,
    ``size`` and ``file_sha256`` instead.
    """
    spark = iris.sparkSession
    schema = StructType.fromDDL(_HOP_SCHEMA)
    store_body = partial(
        _store_body, inline_bytes, qualified_path(spark, scratch_path(spark, "bodies"))
    )
    fetch_partition = partial(
        _send_requests,
        session_factory,
        partial(_send_request, timeout, store_body),
        to_arrow_schema(schema),
    )
    salted_host_key = host_of("request.url"), pmod(
        xxhash64("request.url"), lit(tasks_per_host)
    )

    def fetch_responses(requests: DataFrame) -> DataFrame:
        responses = requests.repartition(
            tasks or get_shuffle_partitions(spark), *salted_host_key
        ).mapInArrow(fetch_partition, schema)
        return responses.withColumn("exchange_id", monotonically_increasing_id())

    probes = iris.select(
        "iri", explode(lit(list(accept_headers))).alias("accept_header")
    )
    hops = crawl_frontier(
        probes.selectExpr(
            "struct(iri AS url, accept_header, '[]' AS cookies) AS request"
        ),
        fetch_responses,
    )
    return hops.withColumn(
        "exchange_id", expr("exchange_id + shiftleft(bigint(hop), 56)")
    )


def get_final_responses(hops: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the final response per ``iri`` and ``accept_header`` from ``fetch_hops``, plus any ``extra_columns``."""
    return resolve_final_responses(hops).select(
        col("request.url").alias("iri"),
        "request.accept_header",
        "exchange_id",
        "status_code",
        col("url").alias("final_url"),
        when(isnull("error_text"), content_type_or_unknown("content_type")).alias(
            "content_type"
        ),
        "error_text",
        *extra_columns,
    )


def record_traffic(iris: DataFrame, **fetch_options) -> DataFrame:
    """Run ``fetch_hops`` and return rows in the ``exchanges`` schema, so that audits can be replayed offline."""
    return fetch_hops(iris, inline_bytes=None, **fetch_options).select(
        "exchange_id",
        "fetched_at",
        strip_fragment("request.url").alias("url"),
        "request.accept_header",
        "status_code",
        col("next.url").alias("location_header"),
        "content_type",
        "body",
        "error_text",
        "elapsed_ms",
    )


def _send_requests(
    session_factory, send, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        sessions = [
            stack.enter_context(session_factory()) for _ in range(REQUESTS_PER_TASK)
        ]
        pool = stack.enter_context(ThreadPoolExecutor(len(sessions)))
        hops, buffered_bytes = [], 0
        for requests in batched(
            chain.from_iterable(batch["request"].to_pylist() for batch in batches),
            len(sessions),
        ):
            for hop in pool.map(send, requests, sessions):
                hops.append(hop)
                buffered_bytes += len(hop.get("body", b""))
            if len(hops) >= _HOPS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(hops, schema)
                hops, buffered_bytes = [], 0
        if hops:
            yield pa.RecordBatch.from_pylist(hops, schema)


def _store_body(inline_bytes: int | None, folder: str, chunks: Iterator[bytes]) -> dict:
    body = bytearray()
    for chunk in chunks:
        body += chunk
        if inline_bytes is not None and len(body) > inline_bytes:
            uri = f"{folder}/{uuid.uuid4().hex}"
            return {
                "uri": uri,
                "size": write_chunks(uri, chain([body], chunks)),
                "file_sha256": file_sha256(uri),
            }
    return {"body": bytes(body)}


def _send_request(
    timeout: float, keep: Callable[[Iterator[bytes]], dict], request: dict, session
) -> dict:
    request_fields = {"request": request, "fetched_at": datetime.now(UTC)}
    start_time = time.monotonic()
    session.cookies.clear()
    for name, value, domain, path, secure in json.loads(request["cookies"]):
        session.cookies.set(name, value, domain=domain, path=path, secure=secure)
    try:
        headers = {"Accept": request["accept_header"]}
        with session.get(
            request["url"],
            headers=headers,
            timeout=timeout,
            stream=True,
            allow_redirects=False,
        ) as response:
            result = {
                "url": response.url,
                "status_code": response.status_code,
                "content_type": response.headers.get("Content-Type"),
            }
            if response.next:
                cookies = [
                    (
                        cookie.name,
                        cookie.value,
                        cookie.domain,
                        cookie.path,
                        cookie.secure,
                    )
                    for cookie in session.cookies
                ]
                result["next"] = request | {
                    "url": response.next.url,
                    "cookies": json.dumps(cookies),
                }
            else:
                chunks = response.iter_content(1 << 16)
                result |= keep(chunks) if response.status_code == 200 else {}
                # Drain the body so that a truncated response counts as a failure regardless of its status code.
                deque(chunks, maxlen=0)
    except Exception as error:
        # Malformed URLs and misbehaving servers raise many exception types besides the HTTP library's own.
        result = {"error_text": str(error) or type(error).__name__}
    return (
        request_fields
        | result
        | {"elapsed_ms": round(1000 * (time.monotonic() - start_time))}
    )
