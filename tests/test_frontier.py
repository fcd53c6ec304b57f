"""Tests for live HTTP requests using a stub transport adapter. All hosts and cookies are synthetic."""

import io
import sys
from collections import Counter
from email.message import Message
from functools import partial
from types import SimpleNamespace

import requests
from pyspark import TaskContext, cloudpickle

from ontoprobe.analytics.traffic import request_frontier
from ontoprobe.operators.iri_list import expand_probes
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.sources.tables import SCHEMAS
from ontoprobe.sources.web import (
    fetch_hops,
    http_session,
    get_final_responses,
    record_traffic,
)
from ontoprobe.vocabulary import ACCEPT_HEADERS
from tests.support import web
from tests.support.compare import to_multiset
from tests.support.plans import get_shuffle_write_bytes
from tests.support.tables import START_TIME, frame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CookieRedirectAdapter(requests.adapters.BaseAdapter):
    """Stub adapter that redirects every other host to ``shared.example``.

    On that host, ``/gate`` sets a cookie and redirects to itself until the request includes a cookie.
    """

    def __init__(self, log: str):
        self.log = log

    def send(self, request, **_):
        with open(self.log, "a") as log_file:
            log_file.write(
                f"{request.url} {request.headers['Accept']} {TaskContext.get().taskAttemptId()}\n"
            )
        response, cookies = requests.Response(), Message()
        response.request, response.url, response.status_code, response.raw = (
            request,
            request.url,
            302,
            io.BytesIO(),
        )
        response.raw._original_response = SimpleNamespace(msg=cookies)
        if "//shared.example" not in request.url:
            response.headers["Location"] = f"//shared.example{request.path_url}"
        elif request.path_url == "/gate" and "Cookie" not in request.headers:
            response.headers["Location"], cookies["Set-Cookie"] = (
                "gate",
                "visit=1; Path=/",
            )
        else:
            response.status_code, response.headers["Content-Type"] = (
                200,
                request.headers.get("Cookie", "no cookie"),
            )
        return response

    def close(self):
        pass


def session(log: str) -> requests.Session:
    stub_session = requests.Session()
    stub_session.mount("http://", CookieRedirectAdapter(log))
    return stub_session


def test_per_host_task_limit_applies_to_redirect_targets(spark, tmp_path):
    iris = [f"http://host{n}.example/{n % 30}" for n in range(90)]
    session_factory = partial(session, str(tmp_path / "log"))
    hops_df = fetch_hops(
        frame(spark, "iri STRING", zip(iris * 2)),
        session_factory,
        tasks_per_host=2,
        tasks=16,
    )
    final_urls_df = get_final_responses(hops_df).select("iri", "final_url")
    assert to_multiset(final_urls_df) == {
        (iri, f"http://shared.example/{n % 30}"): 5 for n, iri in enumerate(iris)
    }

    sent_requests = [
        line.split() for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert (
        len({task_id for url, _, task_id in sent_requests if "shared" not in url}) > 8
    )
    assert len({task_id for url, _, task_id in sent_requests if "shared" in url}) <= 2
    assert list(
        Counter((url, accept) for url, accept, _ in sent_requests).values()
    ) == [1] * (90 + 30) * len(ACCEPT_HEADERS)
    assert hops_df.select("exchange_id").distinct().count() == len(sent_requests)


def test_cookies_are_scoped_to_their_redirect_chain(spark, tmp_path):
    iris = [
        "http://a.example/gate",
        "http://shared.example/gate",
        *(f"http://b.example/{n}" for n in range(20)),
    ]
    session_factory = partial(session, str(tmp_path / "log"))
    hops_df = fetch_hops(
        frame(spark, "iri STRING", zip(iris)),
        session_factory,
        tasks=1,
        accept_headers=["text/n3"],
    )
    expected = [(iri, 200, "visit=1" if "gate" in iri else "no cookie") for iri in iris]
    assert to_multiset(
        get_final_responses(hops_df).select("iri", "status_code", "content_type")
    ) == to_multiset(expected)


def test_replayed_traffic_matches_original_responses(spark, tmp_path):
    paths = ["good#part", "dir/moved", "hop/2", "loop", "slow", "missing", "nowhere"]
    iris_df = frame(spark, "iri STRING", [(web.HOST + path,) for path in paths])
    recorded_df = record_traffic(
        iris_df,
        session_factory=web.ReplayAdapter(
            web.exchanges(), str(tmp_path / "log")
        ).session,
    )
    original_df = frame(spark, SCHEMAS["exchanges"], web.exchanges())
    assert recorded_df.dtypes == original_df.dtypes
    replayed_df, expected_df = (
        RecordedWeb(df).fetch(expand_probes(iris_df))
        for df in (recorded_df, original_df)
    )
    assert to_multiset(replayed_df.drop("exchange_id")) == to_multiset(
        expected_df.drop("exchange_id")
    )
    assert (tmp_path / "log").read_text().count("/loop ") == len(ACCEPT_HEADERS)


def test_long_redirect_chain_does_not_reshuffle_all_traffic_per_iteration(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    iris_df = frame(spark, "iri STRING", [(f"{web.HOST}{n}/0",) for n in range(5000)])

    def measure_shuffle_bytes(chain_length: int) -> int:
        hops = [
            (n, hop_no)
            for n in range(5000)
            for hop_no in range(1 if n else chain_length)
        ]
        rows = [
            (
                exchange_id,
                START_TIME,
                f"{web.HOST}{n}/{hop_no}",
                "text/n3",
                302,
                str(hop_no + 1),
            )
            for exchange_id, (n, hop_no) in enumerate(hops)
        ]
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            len(request_frontier(iris_df, frame(spark, "exchanges", rows)).collect())
            == chain_length + 1
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(7) < 1.2 * measure_shuffle_bytes(1)


def test_trust_env_is_enabled_only_with_proxy_ca_bundle_or_netrc(monkeypatch, tmp_path):
    def trusts_env(**env_vars: str) -> bool:
        with monkeypatch.context() as patch:
            patch.setattr("os.environ", {"HOME": str(tmp_path), **env_vars})
            return http_session().trust_env

    assert not trusts_env()
    assert trusts_env(https_proxy="http://proxy.example") and trusts_env(
        REQUESTS_CA_BUNDLE="roots.pem"
    )
    (tmp_path / ".netrc").touch()
    assert trusts_env()
