"""Synthetic HTTP exchanges, and a ``requests`` transport adapter that replays them without network access."""

import io
import sys
from urllib.parse import urldefrag

import requests
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ontoprobe.operators.audit import AUDIT_SCHEMA
from ontoprobe.operators.iri_list import expand_probes
from ontoprobe.vocabulary import ACCEPT_HEADERS, OWL, RDF
from tests.support.tables import START_TIME

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOST = "http://example.org/"
HEADER = rf"""<a:o> <{RDF}type> <{OWL}Ontology> .
<a:o> <{OWL}versionIRI> <a:2> .
<a:o> <{OWL}priorVersion> "1, \"old\"" .
"""
VERSIONS = ("a:2", '1, "old"')
BODIES = {
    "application/rdf+xml": (
        f'<Ontology xmlns="{OWL}" xmlns:r="{RDF}" r:about="a:o"><versionIRI r:resource="a:2"/>'
        '<priorVersion>1, "old"</priorVersion></Ontology>'
    ),
    "text/turtle": HEADER * 2,
    "application/ld+json": (
        f'{{"@context": {{"@vocab": "{OWL}"}}, "@id": "a:o", "@type": "Ontology", "versionIRI": {{"@id": "a:2"}},'
        ' "priorVersion": "1, \\"old\\""}'
    ),
    "application/n-triples": HEADER,
    "text/n3": HEADER,
}


def _content_response(
    content_type: str | None, body: str | None, status: int = 200
) -> dict:
    return {
        "status_code": status,
        "content_type": content_type,
        "body": body and body.encode(),
    }


def _redirect_response(location: str | None, status: int = 302) -> dict:
    return {"status_code": status, "location_header": location}


def exchanges() -> list[dict]:
    rows = []
    for accept in ACCEPT_HEADERS:
        responses = {
            "good": _content_response(f"{accept}; charset=latin-1", BODIES[accept]),
            "dir/moved": _redirect_response("../good", 301),
            "always-xml": _content_response(
                "application/rdf+xml", BODIES["application/rdf+xml"]
            ),
            "quads": _content_response(
                "application/n-quads", HEADER + f"<a:o> <{OWL}versionIRI> <a:3> <a:g> ."
            ),
            "relative": _content_response(
                "text/turtle", f"<> a <{OWL}Ontology> ; <{OWL}versionIRI> <#v> ."
            ),
            "empty": _content_response("text/turtle", None),
            "broken": _content_response(
                "application/n-triples",
                HEADER + f"oops\n<a:o> <{OWL}versionIRI> <a:3> .",
            ),
            "page": _content_response("text/html", "<html>"),
            "partial": _content_response("text/turtle", HEADER, 206),
            "missing": _content_response(None, None, 404),
            "nowhere": _redirect_response(None),
            "loop": _redirect_response("loop", 307),
            "slow": {"error_text": "timed out"},
            "hop/0": _redirect_response("/good", 303),
            **{f"hop/{n}": _redirect_response(str(n - 1), 308) for n in range(1, 31)},
        }
        for path, response in responses.items():
            rows.append(
                {
                    "exchange_id": len(rows),
                    "fetched_at": START_TIME,
                    "url": HOST + path,
                    "accept_header": accept,
                }
                | response
            )
    return rows


class ReplayAdapter(requests.adapters.BaseAdapter):
    """Transport adapter that replays recorded exchanges and appends each request to the file at ``log_path``."""

    def __init__(self, recorded: list[dict], log_path: str):
        self.answers = {(row["url"], row["accept_header"]): row for row in recorded}
        self.log = log_path

    def send(self, request, timeout=None, **_):
        url = urldefrag(request.url).url
        accept = request.headers["Accept"]
        with open(self.log, "a") as log_file:
            log_file.write(f"{url} {accept} {timeout}\n")
        exchange = self.answers.get(
            (url, accept), {"error_text": "No recorded response"}
        )
        if "error_text" in exchange:
            raise requests.ConnectionError(exchange["error_text"])
        response = requests.Response()
        response.request, response.url, response.status_code = (
            request,
            url,
            exchange["status_code"],
        )
        response.raw = io.BytesIO(exchange.get("body") or b"")
        headers = {
            "Content-Type": exchange.get("content_type"),
            "Location": exchange.get("location_header"),
        }
        response.headers.update(
            {name: value for name, value in headers.items() if value}
        )
        return response

    def close(self):
        pass

    def session(self) -> requests.Session:
        session = requests.Session()
        session.adapters.clear()
        session.mount("http", self)
        return session


def unreachable_auditor(iris: DataFrame) -> DataFrame:
    """Mark every probe as ``ERROR`` without sending requests. A stub for testing code that depends on an auditor."""
    empty_df = iris.sparkSession.createDataFrame([], AUDIT_SCHEMA)
    return empty_df.unionByName(expand_probes(iris), allowMissingColumns=True).fillna(
        {"http_status": "ERROR"}
    )
