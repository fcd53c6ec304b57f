"""Exact deduplication against a persistent index of SHA-256 digests, using only built-in Spark functions."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex, xxhash64

from ontoprobe.filesystem import list_entry_names, qualified_path
from ontoprobe.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    only,
    null_to_empty,
    exclude_documents,
)
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.session import get_shuffle_partitions


class DigestIndex:
    """A persistent mapping from the ``digest`` of every text seen so far to ``keep_id``, its retained document.

    The index is a Parquet table under ``path``, bucketed and sorted by digest, so a batch can be joined to it
    without shuffling the index. Any later session can open the same path, with one writer at a time.
    ``buckets`` applies only to a new index, and defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        # Parquet files do not record the bucket count, so it is encoded in the directory name.
        bucket_counts = [
            int(match[1])
            for name in list_entry_names(spark, path)
            if (match := re.fullmatch(r"buckets-(\d+)", name))
        ]
        self.buckets = (
            bucket_counts[0]
            if bucket_counts
            else buckets or get_shuffle_partitions(spark)
        )
        self._spark, self._location = (
            spark,
            f"{qualified_path(spark, path)}/buckets-{self.buckets}",
        )

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the files as an external table, since Spark reads bucketing only from its catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return a snapshot of the index. Later batches do not change the returned DataFrame."""
        with self._table() as table_name:
            return self._spark.table(table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not indexed, using a sort-merge anti-join with one task per bucket."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, documents: DataFrame) -> DataFrame:
        """Append the digests of a batch's new texts, and return the retained document for each input row.

        Returns ``doc_id``, ``text_key``, ``digest``, ``keep_id``, ``group_size`` (the batch's row count for that
        text) and ``kept``. Texts are compared in full without normalization, and null equals empty. A document
        from an earlier batch takes precedence; otherwise the largest id is kept, with nulls last. Each duplicate
        row is counted and gets its own output row. Adding a batch is idempotent, so it can be retried after a crash.
        """
        digests = materialize(
            select_keyed_texts(documents).select(
                *DOCUMENT_KEY, unhex(sha2("text", 256)).alias("digest")
            )
        )
        # Materialize, or the optimizer would join a small index first and shuffle every duplicate of a common text.
        groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        )
        with self._table() as table_name:
            self.unseen(groups.select("digest", "keep_id")).write.insertInto(table_name)
        retained = groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        return join_lookup(digests, retained, "digest").select(
            *DOCUMENT_KEY,
            "digest",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        )


def drop_exact_duplicates(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index, and return the deduplicated rows with all their columns.

    Among rows with the same id and text, an arbitrary one is kept. Only those rows are shuffled to choose it.
    """
    key_counts = (
        index.add(documents)
        .filter("group_size > 1 OR NOT kept")
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT kept"))
    unique_rows = exclude_documents(documents, duplicate_keys)
    repeated_kept_keys = duplicate_keys.filter("kept")
    if repeated_kept_keys.isEmpty():
        return unique_rows
    text_key = xxhash64(null_to_empty("text")).alias("text_key")
    repeated_rows = only(documents, repeated_kept_keys).select(
        "doc_id", text_key, struct("*").alias("row")
    )
    return unique_rows.union(repeated_rows.dropDuplicates(DOCUMENT_KEY).select("row.*"))
