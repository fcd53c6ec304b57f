"""Streaming jobs for continuous audits and probe failure alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from ontoprobe.analytics.history import PROBE_KEY
from ontoprobe.operators.audit import AUDIT_SCHEMA, Auditor
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.operators.joins import join_lookup
from ontoprobe.streaming.job import StreamingJob, hash_partition
from ontoprobe.streaming.tails import STATE_BUCKETS, track_probe_tails

_ENTRIES_SCHEMA = (
    "iri STRING, accept_header STRING, audited_at TIMESTAMP, entry_id BIGINT, parsed_successfully BOOLEAN, "
    "http_status STRING"
)
_ALERTS_SCHEMA = (
    "iri STRING, accept_header STRING, last_parsed_at TIMESTAMP, failing_since TIMESTAMP, failures BIGINT, "
    "last_status STRING"
)
_ORDERING_KEY = "struct(audited_at, entry_id)"


class ContinuousAudit(StreamingJob):
    """Audits a stream of ``iri_lines``, deduplicated by ``line_no``, and appends the results to a table."""

    def __init__(self, spark: SparkSession, path: str, auditor: Auditor):
        super().__init__(spark, path)
        self._audit = auditor
        self._results = self._table("results", AUDIT_SCHEMA)

    def read(self) -> DataFrame:
        return self._results.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return clean_iris(stream).dropDuplicates(["line_no"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._results.append(self._audit(batch), batch_id)


class ProbeAlerts(StreamingJob):
    """Monitors a stream of ``audit_log`` rows for probes that have failed repeatedly since their last successful parse.

    Each probe's last success and subsequent failures are kept in one of ``buckets`` state rows, and a micro-batch
    reads only the rows it affects. The bucket count must never change, and should be large enough to limit each bucket
    to a few thousand probes. Only probes with more than ``max_state_entries`` entries spill to an overflow table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_failures: int = 3,
        max_state_entries: int = 1000,
        buckets: int = STATE_BUCKETS,
    ):
        super().__init__(spark, path)
        self._min_failures = min_failures
        self._max_held = max_state_entries
        self._buckets = buckets
        self._overflow = self._table(
            "overflow", _ENTRIES_SCHEMA, part=hash_partition("iri")
        )
        self._alerts = self._table(
            "alerts", _ALERTS_SCHEMA, PROBE_KEY, hash_partition("iri")
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return track_probe_tails(stream, self._max_held, self._buckets)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        alerts = (
            self._whole_tails(batch, batch_id)
            .groupBy(*PROBE_KEY)
            .agg(
                expr(
                    "max(audited_at) FILTER (WHERE parsed_successfully) AS last_parsed_at"
                ),
                expr(
                    "min(audited_at) FILTER (WHERE NOT parsed_successfully) AS failing_since"
                ),
                expr("count_if(NOT parsed_successfully) AS failures"),
                expr(f"max_by(http_status, {_ORDERING_KEY}) AS last_status"),
            )
            .filter(
                isnotnull("last_parsed_at") & (col("failures") >= self._min_failures)
            )
        )
        self._alerts.replace(batch, alerts, batch_id)

    def _whole_tails(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append evicted entries to the overflow table, and return complete tails by merging state with overflow."""
        state_entries = batch.filter("NOT is_evicted").drop("is_evicted", "is_partial")
        partial_keys = batch.filter("is_partial").select(*PROBE_KEY)
        if partial_keys.isEmpty():
            return state_entries
        self._overflow.append(batch.filter("is_evicted"), batch_id)
        overflow_entries = join_lookup(
            self._overflow.read_near(partial_keys),
            partial_keys.distinct(),
            PROBE_KEY,
            "left_semi",
        )
        entries = state_entries.unionByName(overflow_entries)
        last_successes = (
            entries.filter("parsed_successfully")
            .groupBy(*PROBE_KEY)
            .agg(expr(f"max({_ORDERING_KEY}) AS last_success"))
        )
        with_last_success = join_lookup(
            entries.distinct(), last_successes, PROBE_KEY, "left"
        )
        return with_last_success.filter(
            f"last_success IS NULL OR {_ORDERING_KEY} >= last_success"
        )
