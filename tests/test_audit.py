import hashlib
from collections import Counter

import pytest

from ontoprobe import (
    clean_iris,
    live_auditor,
    recorded_auditor,
    unknown_format_as_error,
)
from ontoprobe.analytics.spot_checks import check_version_iris, estimate_availability
from ontoprobe.operators.audit import (
    AUDIT_COLUMNS,
    LEGACY_UNKNOWN_FORMAT,
    build_sample_auditor,
)
from ontoprobe.operators.inspection import OUTCOME_COLUMNS
from ontoprobe.operators.iri_list import expand_probes
from ontoprobe.operators.redirects import (
    RecordedWeb,
    get_latest_hops,
    find_reachable_hops,
)
from ontoprobe.operators.scratch import materialize
from ontoprobe.plans import audit as plans
from ontoprobe.plans import stages
from ontoprobe.plans.traffic import RESOLVE_REDIRECTS_SQL
from ontoprobe.vocabulary import ACCEPT_HEADERS
from tests.support import web
from tests.support.compare import to_multiset, run_sql
from tests.support.tables import frame, write_tables
from tests.support.web import HOST, VERSIONS

NO_DOCUMENT = (False, None, None, 0)
REQUESTED_CONTENT_TYPE = "{accept}; charset=latin-1"

# Per path: status, final path, content type, parsed flag, current and previous version, triple count, message.
EXPECTED_OUTCOMES = {
    "good": ("200", "good", REQUESTED_CONTENT_TYPE, True, *VERSIONS, 3, "Parsed"),
    "good#": ("200", "good", REQUESTED_CONTENT_TYPE, True, *VERSIONS, 3, "Parsed"),
    "dir/moved": ("200", "good", REQUESTED_CONTENT_TYPE, True, *VERSIONS, 3, "Parsed"),
    "hop/29": ("200", "good", REQUESTED_CONTENT_TYPE, True, *VERSIONS, 3, "Parsed"),
    "always-xml": (
        "200",
        "always-xml",
        "application/rdf+xml",
        True,
        *VERSIONS,
        3,
        "Parsed",
    ),
    "quads": ("200", "quads", "application/n-quads", True, *VERSIONS, 3, "Parsed"),
    "relative": (
        "200",
        "relative",
        "text/turtle",
        True,
        HOST + "relative#v",
        None,
        2,
        "Parsed",
    ),
    "empty": ("200", "empty", "text/turtle", True, None, None, 0, "Parsed"),
    "broken": (
        "200",
        "broken",
        "application/n-triples",
        False,
        *VERSIONS,
        0,
        "Parse error:",
    ),
    "page": ("200", "page", "text/html", *NO_DOCUMENT, "Unknown format"),
    "partial": ("206", "partial", "text/turtle", *NO_DOCUMENT, "HTTP 206"),
    "missing": ("404", "missing", "Unknown", *NO_DOCUMENT, "HTTP 404"),
    "nowhere": ("302", "nowhere", "Unknown", *NO_DOCUMENT, "HTTP 302"),
    "hop/30": ("ERROR", None, None, *NO_DOCUMENT, "Exceeded 30 redirects."),
    "loop": ("ERROR", None, None, *NO_DOCUMENT, "Exceeded 30 redirects."),
    "slow": ("ERROR", None, None, *NO_DOCUMENT, "timed out"),
    "unheard-of": ("ERROR", None, None, *NO_DOCUMENT, "No recorded response"),
}
PATHS = [*EXPECTED_OUTCOMES, "quads"]


def expected_rows() -> list[tuple]:
    rows = []
    for line_no, path in enumerate(PATHS):
        status, final_path, content_type, *rest = EXPECTED_OUTCOMES[path]
        for accept in ACCEPT_HEADERS:
            rows.append(
                (
                    line_no,
                    HOST + path,
                    accept,
                    status,
                    final_path and HOST + final_path,
                    content_type and content_type.format(accept=accept),
                    *rest,
                )
            )
    return rows


@pytest.fixture(scope="module")
def iris(spark):
    return clean_iris(
        frame(
            spark,
            "iri_lines",
            [*enumerate(f"\t{HOST}{path} " for path in PATHS), (99, " ")],
        )
    )


@pytest.fixture(scope="module")
def audit(spark, iris):
    return recorded_auditor(frame(spark, "exchanges", web.exchanges() * 2))(iris)


def test_audit_reports_expected_outcomes(audit):
    assert audit.columns == ["line_no", *AUDIT_COLUMNS, "detail"]
    assert to_multiset(audit.drop("detail")) == to_multiset(expected_rows())
    assert set(
        to_multiset(audit.filter("detail IS NOT NULL").select("iri", "detail"))
    ) == {(HOST + "broken", "line 4 is not a statement")}


def test_passes_through_input_columns_unless_named_like_audit_columns(spark):
    input_df = frame(
        spark,
        "url STRING, iri STRING, rdf_format STRING, message STRING",
        [("u", HOST + "good", "f", "old")],
    )
    audit_df = recorded_auditor(frame(spark, "exchanges", web.exchanges()))(input_df)
    assert to_multiset(audit_df.select("url", "rdf_format", "message")) == {
        ("u", "f", "Parsed"): 5
    }


def test_redirect_loop_fails_without_other_redirects(spark):
    loops_df = frame(
        spark,
        "exchanges",
        [row for row in web.exchanges() if row["url"] == HOST + "loop"],
    )
    resolved_df = RecordedWeb(loops_df).resolve(
        loops_df.selectExpr("url AS iri", "accept_header")
    )
    assert to_multiset(resolved_df.select("error_text")) == {
        ("Exceeded 30 redirects.",): 5
    }


def test_resumed_audit_matches_single_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        exchanges=web.exchanges(),
        iri_lines=enumerate(HOST + path for path in PATHS),
    )
    resumed_df = plans.audit_resume(spark, data_dir)
    assert to_multiset(resumed_df.drop("detail", "attempt")) == to_multiset(
        expected_rows()
    )
    assert to_multiset(resumed_df.select("line_no", "attempt")) == {
        (n, 1 + 2 * n // len(PATHS)): 5 for n in range(len(PATHS))
    }


def test_unknown_format_as_error(audit):
    legacy_outcome = ("ERROR", None, None, *NO_DOCUMENT, LEGACY_UNKNOWN_FORMAT)
    expected = [
        row[:3] + legacy_outcome if row[-1] == "Unknown format" else row
        for row in expected_rows()
    ]
    assert to_multiset(unknown_format_as_error(audit).drop("detail")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "inline_bytes", [1 << 20, 100], ids=["bodies in rows", "bodies in files"]
)
def test_live_audit_matches_recorded_audit_without_duplicate_requests(
    iris, tmp_path, monkeypatch, inline_bytes
):
    monkeypatch.setattr("ontoprobe.sources.folders.SPLIT_BYTES", inline_bytes)
    log_path = tmp_path / "requests.log"
    session_factory = web.ReplayAdapter(web.exchanges(), str(log_path)).session
    live_df = live_auditor(session_factory=session_factory, inline_bytes=inline_bytes)(
        iris
    ).drop("detail")
    assert to_multiset(live_df) == to_multiset(live_df) == to_multiset(expected_rows())
    request_counts = Counter(log_path.read_text().splitlines())
    assert all(
        request_counts[f"{HOST}{path} {accept} 15"] == 1
        for path in ("quads", "slow")
        for accept in ACCEPT_HEADERS
    )


def test_live_audit_reports_invalid_urls_as_errors(spark, tmp_path):
    invalid_df = frame(
        spark, "iri STRING", [("# remark",), ("urn:x",), ("http://[",), ("http://",)]
    )
    rows = live_auditor(
        session_factory=web.ReplayAdapter([], str(tmp_path / "log")).session
    )(invalid_df).collect()
    assert len(rows) == 20
    assert all(row.http_status == "ERROR" and row.message for row in rows)


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_audit_joins_final_responses_with_inspection_results(spark, request, data):
    data_dir = request.getfixturevalue(data)
    inspections_by_id = {
        row.exchange_id: row
        for row in plans.inspect_documents(spark, data_dir).collect()
    }
    expected = []
    for row in run_sql(data_dir, RESOLVE_REDIRECTS_SQL).to_pylist():
        outcome = (
            False,
            0,
            None,
            None,
            row["error_text"] or f"HTTP {row['status_code']}",
            None,
        )
        if row["status_code"] == 200:
            outcome = tuple(
                inspections_by_id[row["exchange_id"]][name] for name in OUTCOME_COLUMNS
            )
        expected.append(
            (
                row["line_no"],
                row["accept_header"],
                str(row["status_code"] or "ERROR"),
                row["final_url"],
                *outcome,
            )
        )
    assert to_multiset(
        plans.audit_iris(spark, data_dir).select(
            "line_no", "accept_header", "http_status", "final_url", *OUTCOME_COLUMNS
        )
    ) == to_multiset(expected)


def make_stub_auditor(spark, responses: list[tuple], requested_iris: list):
    """Return a stub auditor that marks only the probes in ``responses`` as parsed.

    Each response is an ``(iri, accept_header, current_version, previous_version)`` tuple.
    Audited IRIs are appended to ``requested_iris``.
    """
    responses_df = frame(
        spark,
        "iri STRING, accept_header STRING, current_version STRING, previous_version STRING",
        responses,
    )

    def audit(iris):
        requested_iris.extend(row.iri for row in iris.collect())
        parsed_df = responses_df.selectExpr("*", "true AS parsed_successfully")
        return (
            expand_probes(iris)
            .join(parsed_df, ["iri", "accept_header"], "left")
            .fillna(False)
        )

    return audit


def test_version_iris_are_checked_non_recursively(spark):
    xml, turtle = ACCEPT_HEADERS[:2]
    responses = [
        ("a", xml, "ok", "gone"),
        ("a", turtle, "ok", " ok"),
        ("b", xml, "mixed", "ok"),
        ("b", turtle, "stale", " "),
    ]
    responses += [
        ("ok", xml, "ok", "older"),
        ("mixed", xml, "mixed", None),
        ("mixed", turtle, None, None),
        ("stale", xml, "ok", None),
    ]
    result_df = check_version_iris(
        frame(spark, "iri STRING", [("a",), ("a",), ("b",)]),
        make_stub_auditor(spark, responses, []),
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("ok", 2, 1, 1, "ok"),
            (" ok", 1, 1, 0, "other_release"),
            ("stale", 1, 1, 0, "other_release"),
            ("mixed", 1, 2, 1, "mixed"),
            ("gone", 1, 0, 0, "unavailable"),
            (" ", 1, 0, 0, "unavailable"),
        ]
    )


def test_availability_estimate_probes_only_sampled_iris(spark):
    big_host_iris = [f"http://big.example/{n}" for n in range(50)]
    sample = sorted(
        big_host_iris, key=lambda iri: hashlib.sha256(iri.encode()).digest()
    )[:20]
    responses = [
        (iri, accept, None, None)
        for iri in big_host_iris[:25]
        for accept in ACCEPT_HEADERS[:2]
    ]
    iris_df = frame(
        spark,
        "iri STRING",
        [
            (iri,)
            for iri in [*big_host_iris, *big_host_iris, "http://small.example", "urn:x"]
        ],
    )
    requested_iris = []
    estimates = to_multiset(
        estimate_availability(
            iris_df, make_stub_auditor(spark, responses, requested_iris)
        )
    )
    usable_count = len(set(sample) & set(big_host_iris[:25]))
    assert estimates == to_multiset(
        [
            ("big.example", 50, 20, usable_count, 2.5 * usable_count),
            ("small.example", 1, 1, 0, 0.0),
        ]
    )
    assert sorted(requested_iris) == sorted([*sample, "http://small.example"])


def test_sample_auditor_follows_only_reachable_redirects(spark, iris):
    exchanges_df = frame(spark, "exchanges", web.exchanges())
    probes_df = expand_probes(
        frame(
            spark,
            "iri STRING",
            [(HOST + "hop/3#x",), (HOST + "loop",), (HOST + "unrecorded",)],
        )
    )
    reachable_df = find_reachable_hops(
        materialize(get_latest_hops(exchanges_df)), probes_df
    ).select("url")
    assert to_multiset(reachable_df) == {
        (HOST + path,): 5
        for path in ("hop/3", "hop/2", "hop/1", "hop/0", "good", "loop")
    }
    assert to_multiset(
        build_sample_auditor(exchanges_df)(iris).drop("detail")
    ) == to_multiset(expected_rows())


def test_stages_return_audit_rows_errors_and_outcome_counts(spark, tmp_path):
    lines = enumerate(HOST + path for path in ("quads", "slow", "missing", "slow"))
    data_dir = write_tables(tmp_path, exchanges=web.exchanges(), iri_lines=lines)
    outcomes = {
        "quads": (
            "200",
            HOST + "quads",
            "application/n-quads",
            True,
            "a:2",
            '1, "old"',
            3,
            "Parsed",
        ),
        "slow": ("ERROR", None, None, False, None, None, 0, "timed out"),
        "missing": (
            "404",
            HOST + "missing",
            "Unknown",
            False,
            None,
            None,
            0,
            "HTTP 404",
        ),
    }
    assert to_multiset(stages.audit_rows(spark, data_dir)) == to_multiset(
        (HOST + path, accept, *outcomes[path])
        for path in [*outcomes, "slow"]
        for accept in ACCEPT_HEADERS
    )
    assert to_multiset(stages.error_rows(spark, data_dir)) == to_multiset(
        (line_no, HOST + "slow", accept, *outcomes["slow"], None)
        for line_no in (1, 3)
        for accept in ACCEPT_HEADERS
    )
    assert to_multiset(stages.outcome_message(spark, data_dir)) == to_multiset(
        [("200", "Parsed", 5), ("ERROR", "timed out", 10), ("404", "HTTP 404", 5)]
    )
