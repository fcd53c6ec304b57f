"""A merge-on-read Parquet table with atomic, incremental loads.

Each load writes a new directory and is committed once Spark adds the ``_SUCCESS`` marker. Files are never
overwritten or deleted, so an interrupted load leaves the previous state readable. A load that replaces
rows also writes tombstones for their keys, and reads filter out earlier rows with those keys. Only one
job may write to a table at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, regexp_extract, when
from pyspark.sql.types import StructType

from ontoprobe import filesystem
from ontoprobe.operators.joins import join_lookup

_LOAD_DIR_PATTERN = r"load-(\d+)-[0-9a-f]+"
_PARTITION_DIR_PATTERN = r"part=(-?\d+)-(full|delta)"


class StoredTable:
    """A table that replaces rows by the non-null ``key`` columns, or is append-only if there is no key.

    ``part`` is an integer partition expression derived from the key, such as a day or hash bucket, that enables
    partition pruning. Once a partition accumulates ``max_deltas`` deltas, the next load compacts it and its
    older directories are no longer read. Appends add little read overhead, so append-only tables default to a
    much higher limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        part: Column | None = None,
        max_deltas: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._part = part
        self._max_deltas = max_deltas or (20 if key else 500)
        self._schema = f"{schema}, is_key BOOLEAN"
        self._columns = StructType.fromDDL(schema).names
        # Committed loads are immutable, so their directory listings are cached.
        self._complete: dict[str, list[str]] = {}

    def read(
        self, partition_filter: Callable[[int], bool] = lambda part: True
    ) -> DataFrame:
        """Read the partitions matching ``partition_filter`` as of the latest committed load."""
        return self._rows(
            [dirs for part, dirs in self._folders().items() if partition_filter(part)]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self.read(
            {
                part for (part,) in df.select(self._part).distinct().collect()
            }.__contains__
        )

    def next_load_no(self) -> int:
        """Return the latest committed load number plus one, or 0 if there is none."""
        self._folders()
        return max(
            (
                int(re.fullmatch(_LOAD_DIR_PATTERN, name)[1]) + 1
                for name in self._complete
            ),
            default=0,
        )

    def append(self, df: DataFrame, load_no: int | None = None) -> None:
        """Append rows. An already committed ``load_no`` is skipped, so replaying a batch is idempotent."""
        self.replace(None, df, load_no)

    def replace(
        self, keys: DataFrame | None, df: DataFrame, load_no: int | None = None
    ) -> None:
        """Atomically delete the rows matching ``keys`` and insert ``df``."""
        to_compact = {
            part: dirs
            for part, dirs in self._folders().items()
            if len(dirs) > self._max_deltas
        }
        next_load_no = self.next_load_no()
        if load_no is not None and load_no < next_load_no:
            return
        delete_keys = (
            keys.select(*self._key).distinct()
            if keys is not None and next_load_no
            else None
        )
        part = lit(0) if self._part is None else self._part
        is_compacted = part.isin(*to_compact)
        output = df.select(*self._columns)
        if to_compact:
            existing = self._rows(list(to_compact.values()))
            retained = (
                existing
                if delete_keys is None
                else join_lookup(existing, delete_keys, self._key, "left_anti")
            )
            output = output.unionByName(retained)
        if delete_keys is not None:
            tombstones = delete_keys.filter(~is_compacted).withColumn(
                "is_key", lit(True)
            )
            output = output.unionByName(tombstones, allowMissingColumns=True)
        output = output.withColumn(
            "part",
            format_string("%d-%s", part, when(is_compacted, "full").otherwise("delta")),
        )
        writer = (
            output if self._part is None else output.hint("rebalance", "part")
        ).write.partitionBy("part")
        load_dir = f"{self._path}/load-{next_load_no if load_no is None else load_no:010d}-{uuid.uuid4().hex}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            load_dir
        )

    def _folders(self) -> dict[int, list[str]]:
        """Map each partition to its committed directories, starting from its latest compaction."""
        for load in filesystem.list_entry_names(self._spark, self._path):
            if load not in self._complete and re.fullmatch(_LOAD_DIR_PATTERN, load):
                names = filesystem.list_entry_names(self._spark, f"{self._path}/{load}")
                if "_SUCCESS" in names:
                    self._complete[load] = names
        partition_dirs = defaultdict(list)
        for load, names in sorted(self._complete.items()):
            for match in filter(
                None, (re.fullmatch(_PARTITION_DIR_PATTERN, name) for name in names)
            ):
                if match[2] == "full":
                    partition_dirs[int(match[1])].clear()
                partition_dirs[int(match[1])].append(f"{self._path}/{load}/{match[0]}")
        return partition_dirs

    def _rows(self, partition_dirs: list[list[str]]) -> DataFrame:
        load_no = regexp_extract(
            "_metadata.file_path", rf"/{_LOAD_DIR_PATTERN}/[^/]*/[^/]*\z", 1
        ).cast("bigint")
        scan = (
            self._spark.read.schema(self._schema)
            .parquet(*chain(*partition_dirs))
            .withColumn("load_no", load_no)
        )
        rows = scan.filter("is_key IS NULL")
        if self._key and any(len(dirs) > 1 for dirs in partition_dirs):
            tombstones = (
                scan.filter("is_key")
                .groupBy(*self._key)
                .agg(F.max("load_no").alias("replaced_in"))
            )
            rows = join_lookup(rows, tombstones, self._key, "left").filter(
                "load_no >= coalesce(replaced_in, 0)"
            )
        return rows.select(*self._columns)
