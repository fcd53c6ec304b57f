"""Test that the amount of data held by each task stays bounded as the tables grow."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from ontoprobe.operators import joins, spreading
from ontoprobe.operators.statements import compact_statements, triple_counts
from ontoprobe.plans import audit, quality, stages, statements
from ontoprobe.readers import jsonld, turtle
from ontoprobe.readers.documents import materialize_statements
from ontoprobe.readers.helpers.scopes import scopes_of_all
from ontoprobe.sources.tables import read_table
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.tables import START_TIME, make_arrow_table, write_tables


def find_statement_shuffles_and_aggregations(df) -> list[str]:
    """Return the shuffles and aggregations keyed on full statements, in execution order starting from the scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"(Exchange|Aggregate)(?: hashpartitioning\(|\(keys?=\[)[^]]*?\b(?:o_lang|item)#",
        plan,
    )[::-1]


def test_partition_count_scales_with_table_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", 1 << 10)
    quads_df = read_table(spark, sample_dir, "quads")
    base_count, doubled_count = (
        spreading.repartition_by_size(df, "s").rdd.getNumPartitions()
        for df in (quads_df, quads_df.union(quads_df))
    )
    assert doubled_count == pytest.approx(2 * base_count, abs=1)


def test_namespace_reuse_avoids_shuffling_a_document_to_one_task(
    spark, awkward_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    reuse_df = quality.namespace_reuse(spark, awkward_dir)
    assert find_statement_shuffles_and_aggregations(reuse_df)[0] == "Exchange"
    assert not re.search(
        "SortMergeJoin|Expand", reuse_df._jdf.queryExecution().executedPlan().toString()
    )


def test_namespace_reuse_matches_sql_when_ids_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    assert_matches_sql(
        quality.namespace_reuse(spark, awkward_dir),
        awkward_dir,
        quality.NAMESPACE_REUSE_SQL,
    )


@pytest.mark.parametrize("count, size, most", [(5000, 100, 256), (200, 100_000, 20)])
def test_reader_batch_size_is_bounded(spark, count, size, most):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    documents_df = spark.range(count, numPartitions=1).selectExpr(
        f"rpad(id, {size}, ' ') AS body"
    )
    batch_sizes = [
        num_rows
        for (num_rows,) in materialize_statements(
            documents_df.mapInArrow(count_batch_rows, "rows BIGINT")
        ).collect()
    ]
    assert sum(batch_sizes) == count and max(batch_sizes) <= most


def test_compaction_shuffles_statements_once(spark, awkward_dir):
    plan_nodes = find_statement_shuffles_and_aggregations(
        compact_statements(read_table(spark, awkward_dir, "quads"))
    )
    assert plan_nodes[0] == "Exchange" and plan_nodes.count("Exchange") == 1


def test_profile_items_are_repartitioned_before_deduplication(spark, awkward_dir):
    assert (
        find_statement_shuffles_and_aggregations(
            quality.ontology_profile(spark, awkward_dir)
        )[0]
        == "Exchange"
    )


@pytest.fixture
def crowded_dir(spark, tmp_path, monkeypatch):
    """Write synthetic traffic with 3,000 documents and patch the Turtle reader to fail on oversized batches."""

    def scopes_with_batch_limit(bases: pa.Array, outlines: pa.Array) -> pa.Array:
        if len(bases) > 256:
            raise MemoryError(f"{len(bases)} documents at once")
        return scopes_of_all(bases, outlines)

    monkeypatch.setattr(turtle, "scopes_of_all", scopes_with_batch_limit)
    lines = [(n, f"http://a.example/{n}") for n in range(3000)]
    exchanges = [
        (n, START_TIME, url, "text/turtle", 200, None, "text/turtle", b"<> <a:p> 1 .")
        for n, url in lines
    ]
    return write_tables(tmp_path, iri_lines=lines, exchanges=exchanges)


def test_documents_are_inspected_in_small_batches(spark, crowded_dir):
    assert to_multiset(
        audit.inspect_documents(spark, crowded_dir).select("triple_count")
    ) == {(1,): 3000}


def test_triples_are_repartitioned_before_deduplication(spark, awkward_dir):
    assert (
        find_statement_shuffles_and_aggregations(
            stages.distinct_triples(spark, awkward_dir)
        )[0]
        == "Exchange"
    )


def test_summaries_repartition_triples_for_both_counts_and_versions(spark, awkward_dir):
    assert find_statement_shuffles_and_aggregations(
        stages.attach_summaries(spark, awkward_dir)
    ) == 2 * ["Exchange", "Aggregate", "Aggregate"]


def test_triples_are_repartitioned_before_counting(spark, awkward_dir):
    assert (
        find_statement_shuffles_and_aggregations(
            statements.triple_counts(spark, awkward_dir)
        )[0]
        == "Exchange"
    )


def test_documents_are_audited_in_small_batches(spark, crowded_dir):
    assert to_multiset(audit.audit_iris(spark, crowded_dir).select("triple_count")) == {
        (1,): 3000,
        (0,): 12_000,
    }


def test_triple_counts_use_small_input_splits_at_high_task_counts(
    spark, tmp_path, monkeypatch
):
    rows = [(1, n, f"a:{n}", "iri", "a:p", "x", "literal") for n in range(4000)]
    pq.write_table(
        make_arrow_table("quads", rows),
        path := tmp_path / "quads.parquet",
        row_group_size=500,
    )
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", path.stat().st_size // 201)
    quads_by_split_df = read_table(spark, str(tmp_path), "quads").withColumn(
        "doc_id", spark_partition_id()
    )
    assert to_multiset(
        triple_counts(spark.range(0).toDF("doc_id"), quads_by_split_df).select(
            "triple_count"
        )
    ) == {(500,): 8}


def test_documents_with_distinct_contexts_are_audited_in_small_batches(
    spark, tmp_path, monkeypatch
):
    """Audit 3,000 synthetic documents, each with its own context, with mapInArrow patched to fail on oversized batches."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if len(batch) > 256:
            raise MemoryError(f"{len(batch)} documents at once")
        return batch

    def map_with_batch_limit(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_batch_limit)
    monkeypatch.setattr(jsonld, "BROADCAST_CONTEXT_BYTES", 0)
    lines = [(n, f"http://a.example/{n}/") for n in range(3000)]
    media_type = "application/ld+json"
    exchanges = [
        (
            n,
            START_TIME,
            url,
            media_type,
            200,
            None,
            media_type,
            b'{"@context": "c", "p": 1}',
        )
        for n, url in lines
    ]
    contexts = [(url + "c", '{"@context": {"p": "a:p"}}') for _, url in lines]
    data_dir = write_tables(
        tmp_path, iri_lines=lines, exchanges=exchanges, jsonld_contexts=contexts
    )
    assert to_multiset(audit.audit_iris(spark, data_dir).select("triple_count")) == {
        (1,): 3000,
        (0,): 12_000,
    }
