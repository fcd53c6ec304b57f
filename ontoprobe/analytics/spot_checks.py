"""Audits of IRIs derived from the input list: declared version IRIs and per-host samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    row_number,
    sha2,
    when,
)

from ontoprobe.functions.text import strip
from ontoprobe.functions.urls import host_of
from ontoprobe.operators.audit import Auditor
from ontoprobe.operators.scratch import materialize


def check_version_iris(iris: DataFrame, audit: Auditor) -> DataFrame:
    """Audit each version IRI declared by the input IRIs and check that it serves the matching release."""
    versions = explode(array_compact(array("current_version", "previous_version")))
    version_iris = materialize(
        audit(iris.select("iri").distinct())
        .filter("parsed_successfully")
        .select("iri", versions.alias("version_iri"))
        .groupBy("version_iri")
        .agg(count_distinct("iri").alias("declared_by"))
    )
    probe_counts = (
        audit(
            version_iris.select(
                "version_iri", strip("version_iri").alias("iri")
            ).filter("iri != ''")
        )
        .filter("parsed_successfully")
        .groupBy("version_iri")
        .agg(
            expr("int(count(*)) AS parsed_probes"),
            expr("int(count_if(current_version = version_iri)) AS matching_probes"),
        )
    )
    parsed_count = col("parsed_probes")
    matching_count = col("matching_probes")
    verdict = (
        when(parsed_count == 0, "unavailable")
        .when(matching_count == 0, "other_release")
        .when(matching_count < parsed_count, "mixed")
        .otherwise("ok")
    )
    return (
        version_iris.join(probe_counts, "version_iri", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def estimate_availability(
    iris: DataFrame, audit: Auditor, per_host: int = 20
) -> DataFrame:
    """Estimate the number of usable IRIs per host from a deterministic sample (the lowest SHA-256 hashes)."""
    host_iris = (
        iris.select("iri")
        .distinct()
        .withColumn("host", host_of("iri"))
        .filter("host != ''")
    )
    # Spark also applies the rank limit before the shuffle, so even a skewed host shuffles only a few rows per task.
    rank = row_number().over(Window.partitionBy("host").orderBy(sha2("iri", 256)))
    sample = (
        host_iris.withColumn("rank", rank).filter(col("rank") <= per_host).drop("rank")
    )
    sample_counts = (
        audit(sample)
        .groupBy("host", "iri")
        .agg(bool_or("parsed_successfully").alias("usable"))
        .groupBy("host")
        .agg(
            count("*").alias("sampled_iris"), count_if("usable").alias("usable_sampled")
        )
    )
    host_counts = host_iris.groupBy("host").agg(count("*").alias("listed_iris"))
    return host_counts.join(sample_counts, "host").selectExpr(
        "*", "listed_iris * usable_sampled / sampled_iris AS estimated_usable"
    )
