"""Helpers for processing whole texts in size-limited Arrow batches, to bound Python worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontoprobe.operators.scratch import materialize
from ontoprobe.session import overriding

SLICE_BYTES = 2 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` of ``text``, excluding the first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    columns_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with ``columns_ddl``, computed by ``func`` from each array of texts."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def materialize_from_texts(df: DataFrame) -> DataFrame:
    """Materialize a Python transformation over texts with a byte limit on Arrow batches.

    Spark would otherwise buffer 10,000 texts at a time in both the JVM and the Python worker.
    """
    with overriding(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * SLICE_BYTES}
    ):
        return materialize(df)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to ``bytes``, whose ``lower`` and ``split`` handle only A-Z and ASCII whitespace."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of integers with the given ``lengths``. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - segment_starts(lengths), lengths
    )


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values`` with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the consecutive segments of ``values`` ending at ``end_offsets``."""
    byte_offsets = np.concatenate([[0], end_offsets]).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(end_offsets),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )
