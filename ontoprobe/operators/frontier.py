"""Follow redirects breadth-first, using a frontier of deduplicated requests.

Many input hosts redirect to the same few hosts. If each task followed its own redirects, those hosts would get
concurrent requests from all tasks, often for the same URL. Instead, each pass sends every pending request once,
and the resulting redirects become the next pass's requests, which can be repartitioned by target host.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, when, xxhash64

from ontoprobe.operators.chains import follow_chains
from ontoprobe.operators.joins import MAX_BROADCAST_IDS
from ontoprobe.operators.redirects import MAX_REDIRECTS, TOO_MANY_REDIRECTS
from ontoprobe.operators.scratch import materialize, scratch_path


def crawl_frontier(
    requests: DataFrame, fetch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one materialized row per distinct ``request`` within the redirect limit, with its 0-based ``hop``.

    ``fetch`` adds the response to each ``request``, plus the ``next`` request for redirects. Each pass is persisted
    before the next starts, so losing an executor reruns only its own task. Redirect loops stop at the first repeat.
    """
    spark = requests.sparkSession
    hops_dir = scratch_path(requests.sparkSession, "hops")
    frontier = requests.select("request").distinct()
    for hop in range(MAX_REDIRECTS + 1):
        responses = fetch(frontier)
        responses.write.parquet(f"{hops_dir}/hop={hop}")
        hops = spark.read.schema(responses.withColumn("hop", lit(hop)).schema).parquet(
            hops_dir
        )
        next_requests = hops.filter(f"hop = {hop} AND next IS NOT NULL").selectExpr(
            "next AS request"
        )
        if next_requests.isEmpty():
            break
        frontier = materialize(
            next_requests.distinct().join(
                prefilter_by_requests(hops, next_requests), "request", "left_anti"
            )
        )
    return hops


def prefilter_by_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop nearly all non-matching rows before a join on ``request``, using a broadcast semi-join on its hash.

    A few long chains keep a crawl going for many passes, each of which would otherwise shuffle the whole table.
    """
    if requests.count() > MAX_BROADCAST_IDS:
        return df
    hashes = broadcast(requests.select(xxhash64("request").alias("wanted")))
    return df.join(hashes, xxhash64("request") == col("wanted"), "left_semi")


def resolve_final_responses(hops: DataFrame) -> DataFrame:
    """Return the final response columns for each initial ``request`` of a crawl, or ``error_text`` on failure."""
    links = hops.filter("next IS NOT NULL").selectExpr("request AS node", "next")
    initial_requests = hops.filter("hop = 0").selectExpr("request AS node")
    final_requests = initial_requests.join(
        follow_chains(links, MAX_REDIRECTS), "node", "left"
    ).selectExpr(
        "node",
        f"CASE WHEN steps IS NULL THEN node WHEN ended AND steps <= {MAX_REDIRECTS} THEN ahead END AS request",
    )
    error_text = when(isnull("request"), TOO_MANY_REDIRECTS).otherwise(
        col("error_text")
    )
    responses = (
        materialize(final_requests)
        .join(hops, "request", "left")
        .withColumn("error_text", error_text)
    )
    return responses.drop("request", "next", "hop").withColumnRenamed("node", "request")
