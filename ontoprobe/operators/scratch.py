"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results reused by several branches of a plan, or by the next iteration of a loop, are written there as Parquet.
Unlike cached blocks they survive executor loss, and unlike ``DataFrame.checkpoint`` they give later stages
column pruning and accurate size statistics for join planning.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.filesystem import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    # In local mode all executors run on this machine, so they can share its temp directory.
    return f"file:{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _application_folders:
        _application_folders[scratch_root] = TemporaryFolder(spark, scratch_root)
    return _scope_folder.get() or _application_folders[scratch_root]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block on exit, so they do not accumulate across batches."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.cleanup()


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path on shared storage, valid until the current ``scratch_scope`` or the application ends."""
    return f"{_get_current_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
