"""A content-addressed store of response bodies, deduplicated by SHA-256."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    isnotnull,
    length,
    min_by,
    sha2,
    struct,
)

from ontoprobe.operators.inspection import is_success
from ontoprobe.sinks.stored_table import StoredTable

_BODIES_SCHEMA = "body_sha256 STRING, body_bytes BIGINT, body BINARY"
_INDEX_SCHEMA = "exchange_id BIGINT, body_sha256 STRING, fetched_at TIMESTAMP, url STRING, content_type STRING"


class BodyStore:
    """Stores one row per hash in ``bodies`` and one row per exchange in ``index``."""

    def __init__(self, spark: SparkSession, path: str):
        self.bodies = StoredTable(spark, f"{path}/bodies", _BODIES_SCHEMA)
        self.index = StoredTable(spark, f"{path}/index", _INDEX_SCHEMA)

    def load(self, exchanges: DataFrame) -> None:
        """Append new successful exchanges. Bodies are written first, so the index never has dangling references."""
        hashed = exchanges.filter(is_success() & isnotnull("body")).withColumn(
            "body_sha256", sha2("body", 256)
        )
        bodies = hashed.dropDuplicates(["body_sha256"]).withColumn(
            "body_bytes", length("body").cast("bigint")
        )
        self.bodies.append(bodies.join(self.bodies.read(), "body_sha256", "left_anti"))
        index_entries = hashed.select(
            "exchange_id", "body_sha256", "fetched_at", "url", "content_type"
        ).distinct()
        self.index.append(
            index_entries.join(self.index.read(), "exchange_id", "left_anti")
        )

    def usage(self) -> DataFrame:
        """Count the responses, distinct URLs and distinct content types for each stored body."""
        usage_stats = (
            self.index.read()
            .groupBy("body_sha256")
            .agg(
                count("*").alias("responses"),
                count_distinct("url").alias("urls"),
                count_distinct("content_type").alias("content_types"),
                min_by("url", struct("fetched_at", "exchange_id")).alias("first_url"),
            )
        )
        return self.bodies.read().drop("body").join(usage_stats, "body_sha256")
