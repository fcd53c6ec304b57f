"""Test serializing ontologies to the syntaxes their IRIs fail to serve. The edge-case documents are synthetic."""

import json
import re
import time
from xml.etree import ElementTree

from pyspark.sql.functions import count_distinct, lit, nullif

from ontoprobe.cli import main
from ontoprobe.jobs import syntax_repair
from ontoprobe.operators.audit import recorded_responses
from ontoprobe.operators.inspection import ingest_staged, stage_responses
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.plans.audit import audit_iris
from ontoprobe.plans.publishing import fill_missing_syntaxes
from ontoprobe.sinks import rdf_text
from ontoprobe.vocabulary import ACCEPT_HEADERS, RDF, SYNTAX_BY_MEDIA_TYPE
from tests.support import turtle
from tests.support.compare import to_multiset
from tests.support.files import write_files
from tests.support.graphs import PREFIXES, graph, is_isomorphic, parse_all
from tests.support.plans import executed_plans
from tests.support.tables import START_TIME, frame, write_tables
from tests.support.web import HOST

XML, TURTLE, JSON_LD, N_TRIPLES, N3 = ACCEPT_HEADERS

TURTLE_GRAPHS = {
    "literals": r""":s a owl:Class, :T ; :p "", " a\r\n\tb ", "<&>]]>\"\\", "é😀\u0085\uFEFF"@de-CH, ""@en, ""^^:t, 01,
        1.50e0, true, "<b>x"^^rdf:XMLLiteral, "{ }"^^rdf:JSON, "_:a", "@id", "http://e/o", :o .""",
    "nodes": "_:a :p _:b, _:a, ( 1 [ a [] ] ) . _:b.1 :q _:b . <a:x&y'> a 'a literal' ; rdf:_1 rdf:, owl:a.b .",
    "names": "<http://e/a/../b> <http://e/größe> 1 ; <http://e/1a> 2 ; <http://e/?a&b=c> 3 ; <http://e/名> 4 .",
    "hub": ":hub " + " ; ".join(f":p{n % 3} {n}" for n in range(50)) + " .",
    "empty": "",
    "control": r':s :p "\u0001" .',
    "nameless": ":s <http://e/1> :o .",
    "reserved": ":s rdf:li :o .",
    "unusable": ":s <http://www.w3.org/2000/xmlns/p> :o .",
}
XML_UNSERIALIZABLE_GRAPHS = {"control", "nameless", "reserved", "unusable"}


def served(*responses):
    return [
        (n, START_TIME, HOST + path, accept, 200, None, content_type, body.encode())
        for n, (path, accept, content_type, body) in enumerate(responses)
    ]


def test_output_files_are_isomorphic_to_source_graphs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rdf_text, "TRIPLES_PER_DESCRIPTION", 20)
    exchanges = served(
        *((path, XML, TURTLE, PREFIXES + text) for path, text in TURTLE_GRAPHS.items())
    )
    data_dir = write_tables(
        tmp_path,
        exchanges=exchanges,
        iri_lines=enumerate(HOST + path for path in TURTLE_GRAPHS),
    )
    rows = fill_missing_syntaxes(spark, data_dir, str(tmp_path / "out")).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (
            HOST + path,
            accept,
            XML,
            len(graph(text)),
            accept != XML or path not in XML_UNSERIALIZABLE_GRAPHS,
        )
        for path, text in TURTLE_GRAPHS.items()
        for accept in ACCEPT_HEADERS
    )
    assert all(
        (row.file_name, row.file_text) == (None, None)
        for row in rows
        if not row.written
    )
    index_df = spark.read.parquet(str(tmp_path / "out/index"))
    assert index_df.agg(count_distinct("reason")).first()[0] == len(
        XML_UNSERIALIZABLE_GRAPHS
    )

    written_rows = [row for row in rows if row.written]
    files = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "out/files").iterdir()
    }
    assert sorted(files.items()) == sorted(row[5:] for row in written_rows)
    parse_results = parse_all(
        spark,
        [
            (SYNTAX_BY_MEDIA_TYPE[row.accept_header], row.file_text)
            for row in written_rows
        ],
    )
    for row, result in zip(written_rows, parse_results):
        expected = graph(TURTLE_GRAPHS[row.iri.removeprefix(HOST)])
        assert result.error is None and is_isomorphic(
            result.statements, expected
        ), row.file_text
        if row.accept_header in (XML, JSON_LD):
            {XML: ElementTree.fromstring, JSON_LD: json.loads}[row.accept_header](
                row.file_text
            )
        else:
            triples, is_valid = turtle.read(row.file_text, "other:base")
            assert is_valid and is_isomorphic(triples, expected)


def test_invalid_terms_are_reported_as_unserializable(spark):
    objects = [
        ("rel", "iri"),
        ("x", "literal", "a:type", "en"),
        ("x", "literal", "rel"),
        ("x", "literal", None, ""),
    ]
    triples_df = frame(
        spark, "quads", [(1, 0, "a:s", "iri", "a:p", *term) for term in objects]
    )
    assert all(
        map(
            all, triples_df.select(*map(rdf_text.obstacle, ("xml", "turtle"))).collect()
        )
    )


def test_repair_selects_sources_fills_gaps_and_retires_files_on_rerun(spark, tmp_path):
    xml_with_space_in_iri = (
        f'<r:Description xmlns:r="{RDF}" r:about="a:two words" r:value="x"/>'
    )
    responses = [
        ("a", XML, XML, "<cut"),
        ("a", TURTLE, "text/html", "<html>"),
        (
            "a",
            JSON_LD,
            "application/n-quads",
            "<a:s> <a:p> <a:o> .\n<a:s> <a:p> <a:named> <a:g> .",
        ),
        ("a", N_TRIPLES, f" {N_TRIPLES} ; charset=utf-8", "<a:s> <a:p> <a:other> ."),
        ("dead", XML, XML, "<cut"),
        ("spaced", N3, XML, xml_with_space_in_iri),
    ]
    data_dir = write_tables(tmp_path, exchanges=served(*responses))

    def run_repair(*paths):
        write_files(tmp_path, {"list": "\n".join(HOST + path for path in paths)})
        main(
            [
                "repair",
                f"{tmp_path}/list",
                f"{tmp_path}/out",
                "--recorded",
                f"{data_dir}/exchanges.parquet",
            ]
        )
        return spark.read.parquet(f"{tmp_path}/out/index").collect()

    first_index = run_repair("a", "a", "a#", "dead", "spaced")
    assert to_multiset(
        (*row[:4], row.reason is None) for row in first_index
    ) == to_multiset(
        [
            (HOST + path, accept, JSON_LD, 1, True)
            for path in ("a", "a#")
            for accept in (XML, TURTLE, JSON_LD, N3)
        ]
        + [(HOST + "spaced", accept, N3, 1, accept == XML) for accept in ACCEPT_HEADERS]
    )
    second_index = run_repair("a")
    assert sorted(second_index) == sorted(
        row for row in first_index if row.iri == HOST + "a"
    )
    retired_files = [
        (row.file_name,)
        for row in first_index
        if row.file_name and row not in second_index
    ]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/retired")) == to_multiset(
        retired_files
    )
    (turtle_file,) = (
        row.file_name for row in second_index if row.accept_header == TURTLE
    )
    assert (
        (tmp_path / "out/files" / turtle_file)
        .read_text()
        .endswith(" .\n\n<a:s>\n    <a:p> <a:o> .\n")
    )


def test_statement_tables_are_scanned_at_most_twice(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    configure("spark.sql.maxMetadataStringLength", 2000)
    exchanges = served(
        ("a", XML, TURTLE, PREFIXES + TURTLE_GRAPHS["hub"]),
        ("a", N3, N3, "<a:s> <a:p> <a:o> . <cut"),
    )
    data_dir = write_tables(tmp_path, exchanges=exchanges, iri_lines=[(1, HOST + "a")])
    with executed_plans(spark) as plans:
        assert [
            row.triple_count for row in fill_missing_syntaxes(spark, data_dir).collect()
        ] == [50] * 5
    write_pattern = r"(table-\w+), false, (?:\[\S+\], )?Parquet, .*\bo_kind, "
    materialized_tables = {
        table for plan in plans for table in re.findall(write_pattern, plan)
    }
    assert [
        sum(f"{table}]\n" in plan for plan in plans) for table in materialized_tables
    ] == [2, 2]


def test_only_large_graphs_are_rescanned_for_key_counts(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    configure("spark.sql.maxMetadataStringLength", 2000)
    monkeypatch.setattr(rdf_text, "TRIPLES_PER_DESCRIPTION", 20)
    bodies = {
        str(size): "".join(f"<a:s> <a:p> {n} ." for n in range(size)) * 2
        for size in (0, 20, 21)
    }
    exchanges = served(*((path, TURTLE, TURTLE, body) for path, body in bodies.items()))
    data_dir = write_tables(
        tmp_path,
        exchanges=exchanges,
        iri_lines=enumerate(HOST + path for path in bodies),
    )
    with executed_plans(spark) as plans:
        rows = fill_missing_syntaxes(spark, data_dir).collect()
    description_counts = {
        row.triple_count: row.file_text.count("<a:s>")
        for row in rows
        if row.accept_header == N3
    }
    assert description_counts == {0: 0, 20: 1, 21: 2}
    assert (
        sum(
            bool(re.search(r"PartitionFilters: .*in_large_graph", plan))
            for plan in plans
        )
        == 1
    )
    (materialized_table,) = {
        table
        for plan in plans
        for table in re.findall(r"(table-\w+), false, Parquet, .*\bvalues, ", plan)
    }
    assert sum(f"{materialized_table}]\n" in plan for plan in plans) == 2


def test_null_and_duplicate_iris(spark, tmp_path):
    web = RecordedWeb(
        frame(spark, "exchanges", served(("a", TURTLE, TURTLE, "<a:s> <a:p> <a:o> .")))
    )
    iris_df = frame(
        spark, "iri STRING", [(HOST + "a",), (HOST + "a",), (HOST + "a#",), (None,)]
    )
    responses = recorded_responses(iris_df, web)
    probes_with_nulls_df = responses.probes.withColumn(
        "iri", nullif("iri", lit(HOST + "a#"))
    )
    index_df = syntax_repair.fill_missing_syntaxes(
        responses._replace(probes=probes_with_nulls_df), str(tmp_path)
    ).index
    expected = {
        (HOST + "a", accept, TURTLE, 1, None): 2
        for accept in (XML, JSON_LD, N_TRIPLES, N3)
    }
    assert to_multiset(index_df.drop("file_name")) == expected


def test_statements_filter_by_doc_id_and_exclude_invalid_documents(spark):
    bodies = ["<a:s> <a:p> 0 .", "<a:s> <a:p> 1 . <cut", "<a:s> <a:p> 2 .", ""]
    exchanges_df = frame(
        spark,
        "exchanges",
        served(*((str(n), TURTLE, TURTLE, body) for n, body in enumerate(bodies))),
    )
    listing_df, staged = stage_responses(exchanges_df)
    parsed = ingest_staged(listing_df, staged)
    doc_ids_df = listing_df.filter("exchange_id != 2").select("doc_id")
    doc_ids_df = doc_ids_df.union(doc_ids_df).union(
        frame(spark, "doc_id BINARY", [(None,)])
    )
    assert to_multiset(parsed.statements(doc_ids_df).select("o")) == to_multiset(
        [("0",)]
    )
    assert to_multiset(parsed.statements().select("o")) == to_multiset([("0",), ("2",)])


def test_repairs_match_audit_results(spark, sample_dir):
    probes = {
        (row.iri, row.accept_header): row
        for row in audit_iris(spark, sample_dir).collect()
    }
    expected = []
    for (iri, accept), row in probes.items():
        sources = [
            probes[iri, header]
            for header in ACCEPT_HEADERS
            if probes[iri, header].parsed_successfully
        ]
        if sources and not (
            row.parsed_successfully
            and row.content_type.partition(";")[0].strip() == accept
        ):
            expected.append(
                (iri, accept, sources[0].accept_header, sources[0].triple_count)
            )
    rows = fill_missing_syntaxes(spark, sample_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert {row.accept_header for row in rows if not row.written} <= {XML}


def test_empty_tables(spark, empty_dir):
    assert fill_missing_syntaxes(spark, empty_dir).collect() == []


def test_xml_local_name_search_skips_namespace(spark):
    is_valid_by_suffix = {
        "name": True,
        "Name1": True,
        "名": True,
        "1": False,
        "": False,
    }
    rows = [
        (1, 0, "a:s", "iri", f"a:{'x' * 200_000}/{suffix}", suffix, "literal")
        for suffix in is_valid_by_suffix
    ]
    triples_df = frame(spark, "quads", rows)
    start_time = time.monotonic()
    assert (
        dict(triples_df.select("o", rdf_text.obstacle("xml").isNull()).collect())
        == is_valid_by_suffix
    )
    # Searching from every offset in namespaces this long would take many minutes.
    assert time.monotonic() - start_time < 60
