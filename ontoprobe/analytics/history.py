"""Reports over the log of previous audit runs.

The log may contain several rows for a probe in one run; the latest is the probe's *result*. Rows are
deduplicated with an aggregation first, so window partitions over a probe's history have at most one row per run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    equal_null,
    expr,
    get,
    grouping_id,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    mode,
    row_number,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from ontoprobe.functions.media import media_type
from ontoprobe.functions.urls import host_of
from ontoprobe.operators.audit import ERROR_STATUS
from ontoprobe.operators.components import connected_components
from ontoprobe.operators.inspection import PARSE_ERROR
from ontoprobe.operators.iri_list import deduplicate_iris
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.vocabulary import ACCEPT_HEADERS

PROBE_KEY = ("iri", "accept_header")
_SCORECARD_COLUMNS = dict(
    zip(("rdfxml", "turtle", "jsonld", "ntriples", "n3"), ACCEPT_HEADERS)
)


def get_run_results(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest log entry for each run and probe.

    The output has ``run_no, iri, accept_header, audited_at, entry_id, parsed_successfully`` plus ``columns``.
    """
    latest_entry = F.max(
        struct("audited_at", "entry_id", "parsed_successfully", *columns)
    )
    return (
        log.groupBy("run_no", *PROBE_KEY)
        .agg(latest_entry.alias("newest"))
        .select("run_no", *PROBE_KEY, "newest.*")
    )


def availability_by_host(log: DataFrame) -> DataFrame:
    """Count probe outcomes per run, host and media type. Subtotal rows use ``*`` for rolled-up dimensions."""
    failed = ~col("parsed_successfully")
    status = col("http_status")
    counts = {
        "probes": F.count("*"),
        "parsed": count_if("parsed_successfully"),
        "request_errors": count_if(failed & (status == ERROR_STATUS)),
        "unusable": count_if(failed & (status == "200")),
        "http_errors": count_if(failed & ~status.isin(ERROR_STATUS, "200")),
    }
    base_counts = (
        get_run_results(log, "http_status")
        .groupBy("run_no", host_of("iri").alias("host"), "accept_header")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    grains = {
        "host_accept": ["host", "accept_header"],
        "host": ["host"],
        "accept": ["accept_header"],
        "run": [],
    }
    grain = get(lit(list(grains)), grouping_id().cast("int"))
    return (
        base_counts.groupingSets(
            [["run_no", *dims] for dims in grains.values()],
            "run_no",
            "host",
            "accept_header",
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in counts))
        .fillna("*", ["host", "accept_header"])
        .selectExpr(
            "run_no",
            "grain",
            "host",
            "accept_header",
            *counts,
            "parsed / probes AS parsed_share",
        )
    )


def negotiation_matrix(log: DataFrame) -> DataFrame:
    """Pivot content negotiation outcomes by media type, using each IRI's latest audit run."""
    parsed = col("parsed_successfully")
    outcome = (
        when(parsed & (media_type("content_type") == col("accept_header")), "served")
        .when(parsed, "other_syntax")
        .when(col("http_status") == "200", "unusable")
        .otherwise(col("http_status"))
    )
    pivot_columns = (
        F.max(when(col("accept_header") == accept, col("answer"))).alias(name)
        for name, accept in _SCORECARD_COLUMNS.items()
    )
    served_count = size(
        F.filter(array(*_SCORECARD_COLUMNS), lambda value: value == "served")
    )
    return (
        get_run_results(log, outcome.alias("answer"))
        .groupBy("iri", "run_no")
        .agg(*pivot_columns)
        .groupBy("iri")
        .agg(F.max(struct("run_no", *_SCORECARD_COLUMNS)).alias("last"))
        .select("iri", "last.*")
        .withColumn("served_count", served_count)
    )


def served_type_mismatches(log: DataFrame) -> DataFrame:
    """Summarize, per host, HTTP 200 responses whose media type differs from the requested one."""
    type_counts = (
        get_run_results(log, "http_status", "content_type")
        .filter("http_status = '200'")
        .groupBy(
            host_of("iri").alias("host"),
            "accept_header",
            media_type("content_type").alias("served_type"),
        )
        .agg(
            F.count("*").alias("results"),
            count_distinct("iri").alias("iris"),
            count_if("parsed_successfully").alias("parsed"),
        )
    )
    share = col("results") / F.sum("results").over(
        Window.partitionBy("host", "accept_header")
    )
    return type_counts.withColumn("mismatch_share", share).filter(
        "served_type != accept_header"
    )


def syntax_agreement(log: DataFrame) -> DataFrame:
    """Check, per run and IRI, whether the successfully parsed media types agree on triple count and versions."""
    versions = struct("current_version", "previous_version")
    return (
        get_run_results(log, "triple_count", "current_version", "previous_version")
        .filter("parsed_successfully")
        .groupBy("run_no", "iri")
        .agg(
            F.count("*").cast("int").alias("parsed_probes"),
            F.min("triple_count").alias("min_triples"),
            F.max("triple_count").alias("max_triples"),
            mode("triple_count", deterministic=True).alias("usual_triples"),
            sort_array(collect_list(struct("accept_header", "triple_count"))).alias(
                "deviating"
            ),
            (F.min(versions) == F.max(versions)).alias("versions_agree"),
        )
        .filter("parsed_probes >= 2")
        .withColumn(
            "deviating",
            expr(
                "filter(deviating, probe -> probe.triple_count != usual_triples).accept_header"
            ),
        )
    )


def audit_changes(log: DataFrame) -> DataFrame:
    """Detect and classify changes in each probe's result since its previous audit."""
    tracked_columns = ("http_status", "current_version", "triple_count", "final_url")
    probe_window = Window.partitionBy(*PROBE_KEY).orderBy("run_no")
    previous_result = lag(
        struct("run_no", "parsed_successfully", *tracked_columns)
    ).over(probe_window)

    def has_changed(name: str) -> Column:
        return ~equal_null(name, f"old.{name}")

    parsed = col("parsed_successfully")
    change_kind = (
        when(
            has_changed("parsed_successfully"),
            when(parsed, "recovered").otherwise("broke"),
        )
        .when(~parsed, when(has_changed("http_status"), "other_failure"))
        .when(has_changed("current_version"), "new_version")
        .when(has_changed("triple_count"), "silent_edit")
        .when(has_changed("final_url"), "moved")
    )
    return (
        get_run_results(log, *tracked_columns)
        .withColumn("old", previous_result)
        .withColumn("change_kind", change_kind)
        .filter("old IS NOT NULL AND change_kind IS NOT NULL")
        .selectExpr(
            "run_no",
            *PROBE_KEY,
            "old.run_no AS previous_run_no",
            "change_kind",
            "old.http_status AS old_status",
            "http_status AS new_status",
            "triple_count - old.triple_count AS triple_delta",
        )
    )


def outage_spans(log: DataFrame) -> DataFrame:
    """Return each IRI's outages (consecutive runs in which no media type parsed) and their recovery times."""
    runs = (
        get_run_results(log)
        .groupBy("iri", "run_no")
        .agg(
            F.min("audited_at").alias("audited_at"),
            expr("min(audited_at) FILTER (WHERE parsed_successfully)").alias(
                "parsed_at"
            ),
        )
    )
    preceding_window = (
        Window.partitionBy("iri")
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: an outage and its recovery run share the same count of preceding successful runs.
    return (
        runs.withColumn("working_runs", F.count("parsed_at").over(preceding_window))
        .groupBy("iri", "working_runs")
        .agg(
            F.min("run_no").alias("first_run_no"),
            expr("max(run_no) FILTER (WHERE parsed_at IS NULL)").alias("last_run_no"),
            count_if(isnull("parsed_at")).cast("int").alias("down_runs"),
            min_by("audited_at", "run_no").alias("started_at"),
            F.max("parsed_at").alias("recovered_at"),
        )
        .filter("down_runs > 0")
        .withColumn("worked_before", col("working_runs") > 0)
        .drop("working_runs")
    )


def version_intervals(log: DataFrame) -> DataFrame:
    """Build each IRI's version history as run intervals, using each run's most frequent version, and flag rollbacks."""
    iri_window = Window.partitionBy("iri").orderBy("run_no")
    version_changed = ~equal_null(
        "current_version", lag("current_version").over(iri_window)
    )
    intervals = (
        get_run_results(log, "current_version")
        .filter("parsed_successfully AND current_version IS NOT NULL")
        .groupBy("iri", "run_no")
        .agg(mode("current_version", deterministic=True).alias("current_version"))
        .withColumn("stretch", count_if(version_changed).over(iri_window))
        .groupBy("iri", "stretch", "current_version")
        .agg(
            F.min("run_no").alias("run_no"), F.count("*").cast("int").alias("seen_runs")
        )
    )
    occurrence_no = row_number().over(
        Window.partitionBy("iri", "current_version").orderBy("run_no")
    )
    return intervals.select(
        "iri",
        col("run_no").alias("from_run_no"),
        lead("run_no").over(iri_window).alias("to_run_no"),
        "current_version",
        "seen_runs",
        (occurrence_no > 1).alias("rolled_back"),
    )


def due_for_recheck(
    iris: DataFrame, log: DataFrame, max_age_hours: int = 168
) -> DataFrame:
    """Return the input IRIs that are ``never_audited``, ``failing`` or ``overdue`` as of the latest log timestamp."""
    latest_status = (
        get_run_results(log)
        .groupBy("iri")
        .agg(
            F.max("audited_at").alias("last_audited_at"),
            F.max(struct("run_no", "parsed_successfully"))["parsed_successfully"].alias(
                "works"
            ),
        )
    )
    age_micros = log.select(unix_micros(F.max("audited_at"))).scalar() - unix_micros(
        "last_audited_at"
    )
    reason = (
        when(isnull("works"), "never_audited")
        .when(~col("works"), "failing")
        .when(age_micros > max_age_hours * 3_600_000_000, "overdue")
    )
    iri_status = deduplicate_iris(iris).join(latest_status, "iri", "left")
    return iri_status.select(
        "iri", "line_no", reason.alias("reason"), "last_audited_at"
    ).filter("reason IS NOT NULL")


def triple_count_anomalies(
    log: DataFrame, history: int = 5, min_history: int = 3, factor: float = 2.0
) -> DataFrame:
    """Return parsed results whose triple count is over ``factor`` times above or below the probe's trailing median."""
    trailing_window = (
        Window.partitionBy(*PROBE_KEY).orderBy("run_no").rowsBetween(-history, -1)
    )
    median = expr(
        "get(past, int((size(past) - 1) / 2)) / 2 + get(past, int(size(past) / 2)) / 2"
    )
    count = col("triple_count")
    baseline = col("usual_triples")
    return (
        get_run_results(log, "triple_count")
        .filter("parsed_successfully")
        .withColumn(
            "past", sort_array(collect_list("triple_count").over(trailing_window))
        )
        .filter(size("past") >= min_history)
        .select("run_no", *PROBE_KEY, "triple_count", median.alias("usual_triples"))
        .withColumn(
            "direction",
            when(count < baseline / factor, "shrunk").when(
                count > baseline * factor, "grown"
            ),
        )
        .filter("direction IS NOT NULL")
    )


def top_failure_causes(log: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most common failure causes per host. All parse errors count as one cause."""
    message = col("message")
    cause = (
        when(message.startswith(PARSE_ERROR), PARSE_ERROR.rstrip(":"))
        .when(message != "", message)
        .otherwise(col("http_status"))
    )
    rank = row_number().over(
        Window.partitionBy("host").orderBy(desc("failures"), "cause")
    )
    return (
        get_run_results(log, cause.alias("cause"))
        .filter("NOT parsed_successfully")
        .groupBy(host_of("iri").alias("host"), "cause")
        .agg(
            F.count("*").alias("failures"),
            count_distinct("iri").alias("iris"),
            F.max("run_no").alias("last_run_no"),
        )
        .select(
            "host", rank.alias("cause_rank"), "cause", "failures", "iris", "last_run_no"
        )
        .filter(col("cause_rank") <= top_n)
    )


def iri_aliases(log: DataFrame) -> DataFrame:
    """Group IRIs into connected components, linking those that resolved to the same successfully parsed URL."""
    parsed_url = expr(
        "if(parsed_successfully AND final_url != '', final_url, NULL) AS final_url"
    )
    iri_urls = materialize(log.select("iri", parsed_url).distinct())
    parsed = iri_urls.filter("final_url IS NOT NULL")
    # Linking each IRI to the smallest IRI for its URL gives the same components without generating all pairs.
    min_iri_by_url = parsed.groupBy("final_url").agg(F.min("iri").alias("b"))
    components = connected_components(
        join_lookup(parsed, min_iri_by_url, "final_url").selectExpr("iri AS a", "b")
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    alias_groups = join_lookup(
        components, component_sizes, "component"
    ).withColumnRenamed("node", "iri")
    return (
        iri_urls.select("iri")
        .distinct()
        .join(alias_groups, "iri", "left")
        .selectExpr(
            "iri",
            "coalesce(component, iri) AS group_iri",
            "coalesce(size, 1) AS group_size",
        )
    )
