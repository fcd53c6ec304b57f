"""Streaming jobs that monitor a running crawl from its ``exchanges``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    window,
)

from ontoprobe.functions.urls import host_of
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.sinks.stored_table import StoredTable
from ontoprobe.streaming.job import StreamingJob, day_partition

_HOURLY_STATS_SCHEMA = (
    "host STRING, hour_start TIMESTAMP, requests BIGINT, transport_errors BIGINT, ok BIGINT, redirected BIGINT, "
    "http_errors BIGINT, body_bytes BIGINT, mean_elapsed_ms DOUBLE"
)
_FAILURES_SCHEMA = "host STRING, fetched_at TIMESTAMP, url STRING"
_BURSTS_SCHEMA = "host STRING, started_at TIMESTAMP, ended_at TIMESTAMP, failures BIGINT, urls BIGINT"


class HostHealth(StreamingJob):
    """Aggregates requests, failures, bytes and latency per host and UTC hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._hours = self._table(
            "hours",
            _HOURLY_STATS_SCHEMA,
            ["host", "hour_start"],
            day_partition("hour_start"),
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.select(
            "exchange_id",
            host_of("url").alias("host"),
            window("fetched_at", "1 hour")["start"].alias("hour_start"),
            expr("if(error_text IS NULL, status_code, NULL) AS status"),
            expr("coalesce(length(body), 0) AS body_bytes"),
            "elapsed_ms",
        )
        return (
            requests.dropDuplicates(["exchange_id"])
            .groupBy("host", "hour_start")
            .agg(
                count("*").alias("requests"),
                expr("count_if(status IS NULL) AS transport_errors"),
                expr("count_if(status = 200) AS ok"),
                expr("count_if(status BETWEEN 300 AND 399) AS redirected"),
                expr("count_if(status >= 400) AS http_errors"),
                F.sum("body_bytes").alias("body_bytes"),
                avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.replace(batch, batch, batch_id)


class ErrorBursts(StreamingJob):
    """Detects error bursts per host: two or more failures, each within ``gap`` of the next.

    A late-arriving failure can merge two bursts, so each micro-batch recomputes a host's bursts from the
    earliest one it can affect. Bursts are partitioned by end date, so earlier partitions are pruned.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, path)
        self._gap = gap
        self._failures = self._table(
            "failures", _FAILURES_SCHEMA, part=day_partition("fetched_at")
        )
        self._bursts = self._table(
            "bursts", _BURSTS_SCHEMA, ["host", "ended_at"], day_partition("ended_at")
        )

    def read(self) -> DataFrame:
        return self._bursts.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                "error_text IS NOT NULL OR status_code IS NULL OR status_code = 429 OR status_code >= 500"
            )
            .select("exchange_id", host_of("url").alias("host"), "fetched_at", "url")
            .dropDuplicates(["exchange_id"])
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._failures.append(batch, batch_id)
        lookback_bounds = batch.groupBy("host").agg(
            (F.min("fetched_at") - self._gap).alias("since")
        )
        stale_bursts = _read_rows_since(self._bursts, "ended_at", lookback_bounds)
        recompute_bounds = (
            lookback_bounds.union(stale_bursts.select("host", "started_at"))
            .groupBy("host")
            .agg(F.min("since").alias("since"))
        )
        recent_failures = materialize(
            _read_rows_since(
                self._failures, "fetched_at", materialize(recompute_bounds)
            )
        )
        self._bursts.replace(
            stale_bursts, sessionize_failures(recent_failures, self._gap), batch_id
        )


def _read_rows_since(
    table: StoredTable, time_col: str, lower_bounds: DataFrame
) -> DataFrame:
    """Read the rows at or after ``since`` for each ``host`` in ``lower_bounds``.

    The table must be partitioned by the day of ``time_col``.
    """
    first_day = lower_bounds.agg(F.min(day_partition("since"))).first()[0]
    rows = table.read(lambda day: first_day is not None and day >= first_day)
    return join_lookup(rows, lower_bounds, "host").filter(col(time_col) >= col("since"))


def sessionize_failures(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize ``host, fetched_at, url`` rows into bursts.

    Failures in the same tumbling window (slot) of length ``gap`` always belong to the same burst, so the
    per-host sort handles only one row per slot, regardless of how many failures the host has.
    """
    failures_with_slot = failures.withColumn(
        "slot", window("fetched_at", f"{gap // timedelta(microseconds=1)} microseconds")
    )
    host_window = Window.partitionBy("host").orderBy("first")
    is_burst_start = col("first") > lag("last").over(host_window) + gap
    slots = (
        failures_with_slot.groupBy("host", "slot")
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        .select(
            "host", "slot", count_if(is_burst_start).over(host_window).alias("burst")
        )
    )
    return (
        join_lookup(failures_with_slot, slots, ["host", "slot"])
        .groupBy("host", "burst")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
            count_distinct("url").alias("urls"),
        )
        .filter("failures >= 2")
        .drop("burst")
    )
