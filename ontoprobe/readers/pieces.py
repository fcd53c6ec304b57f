"""Repartition the chunks of large documents across the cluster without shuffling small documents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

_LARGE_DOCUMENT_BYTES = 256 << 10


def chunk_and_repartition(
    documents: DataFrame, chunk_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Chunk documents and repartition the large ones. ``chunk_fn`` must return ``doc_id`` and ``piece_no`` columns."""
    is_large = octet_length("body") > _LARGE_DOCUMENT_BYTES
    return chunk_fn(documents.filter(~is_large)).unionByName(
        chunk_fn(documents.filter(is_large)).repartition("doc_id", "piece_no")
    )
