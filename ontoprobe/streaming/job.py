"""Base class and partitioning helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, pmod, unix_seconds, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ontoprobe.operators.scratch import materialize, scratch_scope
from ontoprobe.session import overriding
from ontoprobe.sinks.stored_table import StoredTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def hash_partition(*key_cols: Column | str, buckets: int = 32) -> Column:
    """Return an expression that hash-partitions a stored table, for keys that arrive in no particular order."""
    return pmod(xxhash64(*key_cols), lit(buckets))


def day_partition(time_col: Column | str) -> Column:
    """Return an expression that partitions a stored table by UTC day."""
    return floor(unix_seconds(time_col) / 86400)


class StreamingJob(ABC):
    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at a ``trigger_interval`` such as ``"1 minute"``.

        ``num_partitions`` sets the number of state partitions. It defaults to the session's shuffle partitions and
        cannot change after the first run. State is kept off-heap in RocksDB unless the session sets another provider.
        """
        writer = (
            self._prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        settings = (
            {"spark.sql.shuffle.partitions": num_partitions} if num_partitions else {}
        )
        with overriding(
            self._spark,
            settings
            | {
                _STATE_STORE_PROVIDER_KEY: self._spark.conf.get(
                    _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
                )
            },
        ):
            return writer.start(checkpointLocation=f"{self._path}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch first: stateful operators must run exactly once per micro-batch,
        # but a handler may read it several times, or not at all on a replay.
        with scratch_scope(self._spark):
            self._apply(materialize(batch), batch_id)

    def _table(
        self,
        name: str,
        schema: str,
        key_cols: Sequence[str] = (),
        part: Column | None = None,
    ) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/{name}", schema, key_cols, part)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables from a micro-batch. Must be idempotent: a crash replays the same batch and ID."""
