"""Flat-map a Python function over DataFrame rows using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20
# Each row is a whole document that takes many times its size in Python memory. Spark defaults to 10,000 per batch.
DOCUMENT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20,
}


def flat_map(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Iterable],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols``. Output rows have ``passthrough_cols``, then the ``output_ddl`` columns.

    Put large binary values in the last column of ``output_ddl``, where they count towards the batch size limit.
    """
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(output_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    last_is_binary = pa.types.is_binary(arrow_schema.types[-1])

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [
                *(batch[name].take(row_indices) for name in passthrough_cols),
                *zip(*results),
            ],
            schema=arrow_schema,
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, num_bytes = [], [], 0
            for row_index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                for result in func(*values):
                    row_indices.append(row_index)
                    results.append(result)
                    num_bytes += last_is_binary and len(result[-1] or b"")
                    if len(results) == _ROWS_PER_BATCH or num_bytes >= _BYTES_PER_BATCH:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results, num_bytes = [], [], 0
            if results:
                yield build_batch(batch, row_indices, results)

    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        map_batches, schema
    )
