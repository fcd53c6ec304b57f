"""Test incrementally loaded tables under repeated, out-of-order and interrupted loads."""

import pytest
from pyspark.sql.functions import length, lit, raise_error

from ontoprobe.jobs.audit_state import AuditState, VersionHistory
from ontoprobe.jobs.body_store import BodyStore
from ontoprobe.jobs.resumable_audit import open_audit_store, resume_audit
from ontoprobe.plans.history import (
    AUDIT_STATE_UPSERT_SQL,
    VERSION_HISTORY_SQL,
    recheck_list,
)
from ontoprobe.plans.traffic import BODY_STORE_SQL
from ontoprobe.sinks.stored_table import StoredTable
from ontoprobe.sources.tables import read_table
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.files import read_part_files, write_files
from tests.support.tables import frame
from tests.support.web import unreachable_auditor

SCHEMA = "key STRING, value INT"


def test_replace_by_key_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=2)
    expected = {}
    assert table.read().count() == 0
    for load_no, (replaced_keys, written_keys) in enumerate(
        [("abc", "aabc"), ("a", "a"), ("b", ""), ("ad", "dd"), ("b", "b")]
    ):
        rows = [(key, load_no) for key in written_keys]
        table.replace(
            frame(spark, "key STRING", [(key,) for key in replaced_keys]),
            frame(spark, SCHEMA, rows),
        )
        expected |= {
            key: [row for row in rows if row[0] == key] for key in replaced_keys
        }
        assert to_multiset(table.read()) == to_multiset(sum(expected.values(), []))
    assert len(list(tmp_path.glob("*/*-full"))) == 1


def test_unaffected_partitions_are_not_read_or_rewritten(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["key"], length("key"), max_deltas=2
    )
    table.append(frame(spark, SCHEMA, [("a", 0), ("b", 0), ("cold", 0)]))
    for value in range(1, 5):
        updates_df = frame(spark, SCHEMA, [("a", value)])
        table.replace(updates_df, updates_df)
    assert to_multiset(table.read()) == to_multiset([("a", 4), ("b", 0), ("cold", 0)])
    assert to_multiset(table.read_near(updates_df)) == to_multiset([("a", 4), ("b", 0)])
    assert {
        path.split("/")[-2] for path in table.read_near(updates_df).inputFiles()
    } == {"part=1-full", "part=1-delta"}
    assert len(list(tmp_path.glob("*/part=4-*"))) == 1


def test_failed_partial_and_replayed_loads_are_ignored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1)])
    table.append(df, load_no=0)
    table.append(df, load_no=0)
    with pytest.raises(Exception, match="made-up crash"):
        table.append(
            df.repartition(1).withColumn(
                "value", raise_error(lit("made-up crash")).cast("int")
            ),
            load_no=1,
        )
    write_files(
        tmp_path / "load-0000000001-abc", {"part=0-delta/part-0.parquet": "half a file"}
    )
    assert to_multiset(table.read()) == {("a", 1): 1}
    table.append(df, load_no=1)
    assert to_multiset(table.read()) == {("a", 1): 2}


@pytest.mark.parametrize(
    "kind, sql",
    [(AuditState, AUDIT_STATE_UPSERT_SQL), (VersionHistory, VERSION_HISTORY_SQL)],
    ids=["state", "versions"],
)
def test_overlapping_and_out_of_order_loads_match_sql(
    spark, awkward_dir, tmp_path, kind, sql
):
    log_df = read_table(spark, awkward_dir, "audit_log")
    for predicate in ("run_no IN (2, 6, 12)", "entry_id < 500", "entry_id >= 400"):
        kind(spark, str(tmp_path)).load(log_df.filter(predicate))
    assert_matches_sql(kind(spark, str(tmp_path)).read(), awkward_dir, sql)


def test_body_store_deduplicates_bodies(spark, awkward_dir, tmp_path):
    store = BodyStore(spark, str(tmp_path))
    exchanges_df = read_table(spark, awkward_dir, "exchanges")
    for batch_df in (
        exchanges_df.filter("length(body) < 2 AND exchange_id > 100"),
        exchanges_df,
        exchanges_df,
    ):
        store.load(batch_df)
    assert_matches_sql(store.usage(), awkward_dir, BODY_STORE_SQL)
    assert sorted(row.body for row in store.bodies.read().collect()) == [
        b"",
        b"<a:s> <a:p> <a:o> .",
        b"\xff",
    ]


def test_audit_resumes_after_last_committed_batch(spark, tmp_path):
    iris_df = frame(
        spark, "line_no BIGINT, iri STRING", [(10 * n, f"a:{n % 4}") for n in range(6)]
    )
    requested_batches = []

    def flaky_auditor(batch_df):
        requested_batches.append(sorted(row.line_no for row in batch_df.collect()))
        if len(requested_batches) == 3:
            raise ConnectionError("made-up crash")
        return unreachable_auditor(batch_df)

    assert (
        resume_audit(
            iris_df, flaky_auditor, str(tmp_path), batch_lines=2, max_batches=1
        )
        == 2
    )
    with pytest.raises(ConnectionError):
        resume_audit(iris_df, flaky_auditor, str(tmp_path), batch_lines=2)
    assert (
        resume_audit(iris_df, flaky_auditor, str(tmp_path))
        == resume_audit(iris_df, flaky_auditor, str(tmp_path))
        == 0
    )
    assert requested_batches == [[0, 10], [20, 30], [40, 50], [40, 50]]
    assert to_multiset(
        open_audit_store(spark, str(tmp_path)).read().select("line_no", "attempt")
    ) == {(10 * n, n // 2 + 1): 5 for n in range(6)}


def test_recheck_list_is_written_in_line_order(spark, awkward_dir, tmp_path):
    due_rows = (
        recheck_list(spark, awkward_dir, str(tmp_path)).orderBy("line_no").collect()
    )
    assert "".join(read_part_files(tmp_path)) == "".join(
        f"{row.iri}\n" for row in due_rows
    )
