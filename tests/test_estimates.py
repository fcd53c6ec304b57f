"""Tests that compare approximate aggregates with exact results and check models on held-out data."""

import hashlib
import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ontoprobe.learning.probe_failure import predict_last_run
from ontoprobe.plans import statements, traffic
from ontoprobe.plans.shared_sql import CURRENT_TRIPLES_CTE, host
from ontoprobe.sources.tables import read_table
from ontoprobe.vocabulary import OWL, RDF, RDFS, SKOS
from tests.support.compare import to_multiset, run_sql


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_approx_predicate_statistics_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_sql(
        data_dir,
        """SELECT p, count(DISTINCT doc_id), count(DISTINCT s) FILTER (s_kind = 'iri'),
                  count(DISTINCT o) FILTER (o_kind = 'iri'), count(DISTINCT o) FILTER (o_kind = 'literal')
           FROM quads GROUP BY p""",
    )
    estimated = {
        p: counts
        for p, *counts in to_multiset(
            statements.approx_predicate_statistics(spark, data_dir)
        )
    }
    assert estimated == {
        p: pytest.approx(counts, rel=0.03) for p, *counts in to_multiset(exact)
    }


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_approx_latency_quantiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT {host('url')}, list(elapsed_ms ORDER BY elapsed_ms)
              FROM (SELECT DISTINCT * FROM exchanges WHERE elapsed_ms IS NOT NULL) GROUP BY 1"""
    latencies_by_host = dict(to_multiset(run_sql(data_dir, sql)).keys())
    for row in traffic.approx_latency_quantiles(spark, data_dir).collect():
        latencies = latencies_by_host.pop(row.host)
        assert (row.requests, row.at_timeout) == (
            len(latencies),
            sum(latency >= 15000 for latency in latencies),
        )
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:]):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - quantile * len(latencies)) <= 0.005 * len(latencies) + 1
                for rank in ranks
            )
    assert not latencies_by_host


def test_predict_last_run_has_no_target_leakage(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "audit_log")
    flipped_df = log_df.withColumns(
        {
            "parsed_successfully": expr("parsed_successfully != (run_no = 12)"),
            "http_status": expr("if(run_no = 12, '410', http_status)"),
        }
    )
    assert to_multiset(predict_last_run(log_df).drop("failed")) == to_multiset(
        predict_last_run(flipped_df).drop("failed")
    )


KNOWN_MATCHES_SQL = f"""
WITH {CURRENT_TRIPLES_CTE}, classes AS (
    SELECT iri, s FROM current_triples WHERE p = '{RDF}type' AND o = '{OWL}Class'
    INTERSECT SELECT iri, s FROM current_triples WHERE p = '{RDFS}label')
SELECT DISTINCT link.s, link.o
FROM current_triples link JOIN classes own ON own.s = link.s JOIN classes other ON other.s = link.o
JOIN current_triples import ON import.iri = own.iri AND import.o = other.iri AND import.p = '{OWL}imports'
WHERE link.p = '{SKOS}exactMatch' AND link.s <> link.o
"""
