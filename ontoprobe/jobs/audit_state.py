"""Tables updated incrementally from audit runs. Loads are idempotent, and runs may arrive out of order."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from ontoprobe.analytics.history import PROBE_KEY, get_run_results, version_intervals
from ontoprobe.operators.audit import AUDIT_COLUMNS
from ontoprobe.operators.scratch import materialize
from ontoprobe.sinks.stored_table import StoredTable
from ontoprobe.sources.tables import SCHEMAS

_STATE_SCHEMA = (
    f"{SCHEMAS['audit_log']}, first_seen TIMESTAMP, last_parsed_at TIMESTAMP"
)
_RESULTS_SCHEMA = (
    "run_no INT, iri STRING, accept_header STRING, audited_at TIMESTAMP, entry_id BIGINT, "
    "parsed_successfully BOOLEAN, current_version STRING"
)
_INTERVALS_SCHEMA = "iri STRING, from_run_no INT, to_run_no INT, current_version STRING, seen_runs INT, rolled_back BOOLEAN"


def split_into_run_batches(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into batches of complete runs, oldest first, so that a failed load affects only one batch."""
    min_run, max_run = log.select(
        zeroifnull(F.min("run_no")), zeroifnull(F.max("run_no"))
    ).first()
    bounds = [
        min_run + (max_run + 1 - min_run) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        log.filter(col("run_no").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


class AuditState:
    """The latest result for each probe, with its first-seen and last successful parse timestamps."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _STATE_SCHEMA, key=PROBE_KEY)

    def load(self, log: DataFrame) -> None:
        """Upsert audit log rows, rewriting only the affected probes."""
        updates = log.selectExpr(
            "*",
            "audited_at AS first_seen",
            "if(parsed_successfully, audited_at, NULL) AS last_parsed_at",
        )
        affected_keys = log.select(*PROBE_KEY).distinct()
        existing = self._table.read().join(affected_keys, list(PROBE_KEY), "left_semi")
        value_columns = [name for name in AUDIT_COLUMNS if name not in PROBE_KEY]
        merged = (
            existing.unionByName(updates)
            .groupBy(*PROBE_KEY)
            .agg(
                F.max(struct("audited_at", "entry_id", "run_no", *value_columns)).alias(
                    "newest"
                ),
                F.min("first_seen").alias("first_seen"),
                F.max("last_parsed_at").alias("last_parsed_at"),
            )
        )
        self._table.replace(affected_keys, merged.select("*", "newest.*"))

    def read(self) -> DataFrame:
        return self._table.read().select(
            *AUDIT_COLUMNS, "run_no", "audited_at", "first_seen", "last_parsed_at"
        )


class VersionHistory:
    """The versions each IRI served, stored as intervals of run numbers.

    A late-arriving run can split an interval, so the underlying results are stored alongside the intervals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._results = StoredTable(spark, f"{path}/results", _RESULTS_SCHEMA)
        self._spans = StoredTable(
            spark, f"{path}/spans", _INTERVALS_SCHEMA, key=["iri"]
        )

    def load(self, log: DataFrame) -> None:
        """Append new results from the log and recompute the intervals of the affected IRIs."""
        results = materialize(get_run_results(log, "current_version"))
        self._results.append(
            results.join(self._results.read(), "entry_id", "left_anti")
        )
        self._spans.replace(
            results,
            version_intervals(self._results.read().join(results, "iri", "left_semi")),
        )

    def read(self) -> DataFrame:
        return self._spans.read()
