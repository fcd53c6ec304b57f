"""Test document summaries persisted across runs. All documents and contexts are synthetic."""

import hashlib
import json

import pytest

from ontoprobe import inspect_responses, live_auditor
from ontoprobe.jobs import summary_store
from ontoprobe.jobs.summary_store import SummaryStore
from ontoprobe.plans import audit as plans
from tests.support import web
from tests.support.compare import to_multiset
from tests.support.tables import frame, read_rows
from tests.support.web import HOST

JSON_LD = "application/ld+json"


def responses(spark, documents: dict[str, tuple]):
    rows = [
        (n, HOST + path, content_type, body and body.encode())
        for n, (path, (content_type, body)) in enumerate(documents.items())
    ]
    return frame(
        spark,
        "exchange_id BIGINT, url STRING, content_type STRING, body BINARY",
        rows * 2,
    )


def make_jsonld_response(context) -> tuple:
    return JSON_LD, json.dumps({"@context": context, "@id": "a:s", "p": 1, "q": 2})


def contexts(spark, **definitions):
    rows = [
        (HOST + path, json.dumps({"@context": definition}))
        for path, definition in definitions.items()
    ]
    return frame(spark, "jsonld_contexts", rows)


def kept(store, contexts_df=None):
    rows = (
        store.read(contexts_df)
        .select("url", "triple_count", "first_run", "parsed_in_run")
        .collect()
    )
    return sorted((url.removeprefix(HOST), *rest) for url, *rest in rows)


def forbid_parsing(monkeypatch):
    monkeypatch.setattr(
        summary_store,
        "stage_bodies",
        lambda *_: pytest.fail("a body was read to be parsed"),
    )


def test_parses_only_new_documents_and_those_with_changed_contexts(
    spark, tmp_path, monkeypatch
):
    documents = {
        "turtle": ("text/turtle", web.HEADER),
        "broken": ("text/turtle", web.HEADER + "oops"),
        "empty": ("text/n3", None),
        "page": ("text/html", "<html>"),
        "inline": make_jsonld_response({"p": "a:p"}),
        "direct": make_jsonld_response("steady"),
        "indirect": make_jsonld_response("outer"),
        "waiting": make_jsonld_response("late"),
    }
    store = SummaryStore(spark, str(tmp_path))
    initial_contexts = {"steady": {"p": "a:p"}, "outer": "inner", "inner": {"p": "a:p"}}
    store.inspect(
        responses(spark, documents | {"unvisited": make_jsonld_response("outer")}),
        contexts(spark, **initial_contexts),
    )

    new_contexts_df = contexts(
        spark, **initial_contexts | {"inner": {"@vocab": "a:"}, "late": {"q": "a:q"}}
    )
    new_responses_df = responses(
        spark,
        documents
        | {"turtle": ("text/turtle", "<s> <p> <o> ."), "empty": ("text/n3", "")},
    )
    expected = to_multiset(inspect_responses(new_responses_df, new_contexts_df))
    assert to_multiset(store.inspect(new_responses_df, new_contexts_df)) == expected
    forbid_parsing(monkeypatch)
    assert (
        to_multiset(
            SummaryStore(spark, str(tmp_path)).inspect(
                new_responses_df, new_contexts_df
            )
        )
        == expected
    )
    assert kept(store, new_contexts_df) == [
        ("broken", 0, 1, 1),
        ("direct", 1, 1, 1),
        ("empty", 0, 1, 1),
        ("indirect", 2, 1, 2),
        ("inline", 1, 1, 1),
        ("turtle", 1, 2, 2),
        ("turtle", 3, 1, 1),
        ("waiting", 1, 1, 2),
    ]
    assert {path for path, *_ in kept(store)} == {"broken", "empty", "inline", "turtle"}


def test_interrupted_run_can_be_retried(spark, tmp_path):
    first_df, second_df = (
        responses(spark, {path: ("application/n-triples", web.HEADER)}) for path in "ab"
    )
    for batch_df in (first_df, second_df):
        SummaryStore(spark, str(tmp_path)).inspect(batch_df)
    (max(tmp_path.glob("load-*")) / "_SUCCESS").unlink()
    store = SummaryStore(spark, str(tmp_path))
    assert kept(store) == [("a", 3, 1, 1)]
    store.inspect(second_df)
    assert kept(store) == [("a", 3, 1, 1), ("b", 3, 2, 2)]


def test_repeated_live_audit_skips_parsing_regardless_of_body_storage(
    spark, tmp_path, monkeypatch
):
    session_factory = web.ReplayAdapter(web.exchanges(), str(tmp_path / "log")).session
    iris_df = frame(spark, "iri STRING", [(HOST + "good",)])
    store = SummaryStore(spark, str(tmp_path / "store"))
    for inline_bytes in (100, 100, None):
        audit_df = live_auditor(
            inspect=store.inspect,
            session_factory=session_factory,
            inline_bytes=inline_bytes,
        )(iris_df)
        assert to_multiset(
            audit_df.select("triple_count", "current_version", "previous_version")
        ) == {(3, *web.VERSIONS): 5}
        forbid_parsing(monkeypatch)


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_three_incremental_runs_match_full_inspection(spark, request, data):
    data_dir = request.getfixturevalue(data)
    inspections_by_id = {
        row.exchange_id: row
        for row in plans.inspect_documents(spark, data_dir).collect()
        if row.rdf_format
    }
    exchanges = sorted(
        read_rows(data_dir, "exchanges"), key=lambda row: row["fetched_at"]
    )
    first_runs = {}
    for row in exchanges:
        if inspection := inspections_by_id.get(row["exchange_id"]):
            document = (
                row["url"],
                inspection.rdf_format,
                hashlib.sha256(row["body"] or b"").hexdigest(),
                *inspection[2:-1],
            )
            first_runs.setdefault(
                document,
                1 + (row["fetched_at"].date() > exchanges[0]["fetched_at"].date()),
            )
    stored_rows = plans.summary_store(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in stored_rows) == to_multiset(
        (*document, run) for document, run in first_runs.items()
    )
    reparsed = {
        (row.rdf_format, row.parsed_in_run)
        for row in stored_rows
        if row.parsed_in_run != row.first_run
    }
    assert reparsed <= {("json-ld", 2)}
