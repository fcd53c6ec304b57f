"""Test that reading a file in splits matches reading it in one task. All documents and their errors are synthetic."""

import json
import random
from collections import Counter

import pytest

from ontoprobe.operators.scratch import materialize
from ontoprobe.readers import jsonld
from ontoprobe.readers.documents import read_statements
from ontoprobe.readers.files import read_document_files
from tests import test_read_jsonld as linked
from tests import test_read_rdfxml as xml
from tests import test_read_turtle as turtle
from tests.support.files import write_files
from tests.support.graphs import BASE, PREFIXES, parse_all, collect_parse_results
from tests.support.tables import frame

SPLIT_BYTES = 61

XML_NODES = [
    '<T r:about="#a" e:q="a > b /> c"><p r:nodeID="shared"/></T>',
    "<T r:nodeID='shared'><p><T><p><T><q>deep é 😀</q></T></p></T></p></T>\r\n",
    f"<!-- {'<T><p>no node</p> ' * 8} <![CDATA[ <? -->",
    f"<T><p><![CDATA[{'</p></T><T><p>' * 8} <!-- ]]></p></T>\n",
    f"<?note {'</r:RDF> <T/> ' * 8}?>",
    '<T><p r:parseType="Literal"><b><T/></b></p><q r:parseType="Collection"><T/><T/></q></T>\r',
    f'<T xml:lang="de"><p>{"long text " * 20}&word;</p></T>',
    "<T/>",
]
XML_PROLOG = '<!DOCTYPE r:RDF [<!-- <T> " --><!ENTITY word "a > b">]>\n'

TURTLE_STATEMENTS = [
    f':s :p """{'no. @prefix : <no> . "" \\""" stop. ' * 5}""" .\n',
    f":s :p '{'one. two. ' * 10}', '''a\n. \"\"\" .\n''' . ",
    f"# {'a. \"\"\" ' * 15}\n",
    "@prefix p: <sub/> . p:s p:BASE <o#.> .",
    "BASE <deeper/> PREFIX\n  p:\n  <x#>\n",
    "@base <http://f/a/b> . <> :p <../c> .\r\n",
    '_:shared :p ( 1.5 "x"@base <o> [ :q 2.e3 ] ), 7. ',
    ':a\\. :p "x"@en.p:s :p _:shared .',
    "@prefix : <http://g/> .",
]

JSON_NODES = [
    {"@id": "_:shared", "p": ['], "[{, \\', "\\" * 70, "é 😀" * 20]},
    {"p": {"@list": [1, [2.5, []], {"q": {"@id": "_:shared"}}]}, "@type": ["T", "U"]},
    {"@id": "#g", "@graph": [{"p": n} for n in range(3)]},
    {"@context": {"@vocab": "http://f/"}, "p": '"],' * 30},
    [{"http://e/p": {"http://e/p": [[[{"http://e/p": True}]]]}}, None],
    {},
]
JSON_TEMPLATES = [
    "[%s]",
    '\ufeff {"@context": ["near", {"@vocab": "http://e/"}], "@graph": [%s]}\n',
    '{"@graph": [%s], "@id": "_:shared", "@context": {"@vocab": "http://e/", "@language": "en", "@base": "b/"}}',
    '[{"@context": {"@vocab": "http://e/", "@propagate": false}, "@id": "#all", "@graph": [%s]}]',
]


def corrupt_text(text: str, rng: random.Random, insertions: list[str]) -> str:
    offset = rng.randrange(len(text))
    return (
        text[:offset]
        + rng.choice(["", *insertions])
        + text[offset + rng.choice([0, 1, 2, len(text)]) :]
    )


def read_split_documents(spark, directory, documents):
    bodies = [
        body if isinstance(body, bytes) else body.encode() for _, body in documents
    ]
    write_files(directory, {str(n): body for n, body in enumerate(bodies)})
    files = [
        (n, syntax, BASE, f"file:{directory}/{n}", len(bodies[n]))
        for n, (syntax, _) in enumerate(documents)
    ]
    files_df = frame(
        spark,
        "doc_id INT, rdf_format STRING, base_iri STRING, uri STRING, size BIGINT",
        files,
    )
    return materialize(read_document_files(files_df, SPLIT_BYTES))


def normalize_parse_result(result):
    """Number blank nodes by first appearance and normalize Turtle errors, whose wording depends on the split's text."""
    bnode_ids = {}
    terms = [
        [bnode_ids.setdefault(t, len(bnode_ids)) if t[0] == "bnode" else t for t in row]
        for row in result.statements
    ]
    return terms, result.error and result.error.partition(" near ")[0].replace(
        "unexpected token", "invalid text"
    )


def assert_split_parse_matches_unsplit(spark, splits_df, documents):
    results = collect_parse_results(
        read_statements(splits_df, None, {syntax for syntax, _ in documents}),
        len(documents),
    )
    for actual, expected, (_, text) in zip(
        results, parse_all(spark, documents), documents
    ):
        assert normalize_parse_result(actual) == normalize_parse_result(expected), text
    return results


def test_rdfxml_split_parse_matches_unsplit(spark, tmp_path):
    rng = random.Random(0)
    large_doc = xml.document("".join(XML_NODES * 10), XML_PROLOG).replace(
        "<r:RDF ", '<r:RDF xml:base="b/" xml:lang="en" '
    )
    splittable_docs = [
        large_doc,
        *(
            f"\ufeff{large_doc}".encode(codec)
            for codec in ("utf-8", "utf-16-le", "utf-16-be", "utf-32-le")
        ),
    ]
    splittable_docs.append(
        f'<?xml version="1.0" encoding="ISO-8859-1"?>{large_doc}'.encode(
            "latin-1", "xmlcharrefreplace"
        )
    )
    nodes_with_ids = "".join(
        f'<T r:ID="n{n}"><p r:ID = "s{n}">x</p></T>' for n in range(20)
    )
    other_docs = [
        xml.document(nodes_with_ids + '<T xml:base="other" r:ID="n3"/>'),
        xml.document(nodes_with_ids + '<T/><T r:ID="s7"/><T r:ID="n0"/><T/>'),
        xml.document(
            "<T/>&two;" * 30, '<!DOCTYPE r:RDF [<!ENTITY two "&#60;T/>&#60;T/>">]>'
        ),
        xml.document("<T/>" * 40) + xml.document("<T/>" * 40),
        large_doc.encode()[:-50] + b"\xff" + large_doc.encode()[-50:],
        *(text for text, _ in xml.VALID.values()),
        *(text for name, text in xml.INVALID.items() if "e10" not in str(text)),
    ]
    for _ in range(250):
        text = xml.document("".join(rng.choices(XML_NODES, k=6)), XML_PROLOG)
        other_docs.append(
            corrupt_text(text, rng, [*"<>\"'&/ \n", "<!--", "]]>", "<T>", "</T>", "<?"])
        )
    documents = [("xml", text) for text in splittable_docs + other_docs]

    splits_df = read_split_documents(spark, tmp_path, documents)
    results = assert_split_parse_matches_unsplit(spark, splits_df, documents)
    assert [result.error for result in results[: len(splittable_docs) + 2]] == [
        None
    ] * 7 + ["rdf:ID 's7' is used twice"]
    assert 50 < sum(result.error is None for result in results) < len(results) - 50
    split_sizes = (
        splits_df.filter(f"doc_id < {len(splittable_docs)}")
        .selectExpr("doc_id", "part.end - part.start")
        .collect()
    )
    assert all(size < len(splittable_docs[doc_id]) / 10 for doc_id, size in split_sizes)


def test_turtle_and_n3_split_parse_matches_unsplit(spark, tmp_path):
    rng, header = random.Random(0), PREFIXES + "PREFIX p: <p#> "
    splittable_docs = [
        "\ufeff" + header + " ".join(TURTLE_STATEMENTS * 10),
        "".join(
            f"@prefix ns{n}: <{n}#> . ns{n}:s ns{n // 2}:p ns0:o . " for n in range(300)
        ),
        "<s><p><o>." * 500,
        header + ':s :p :o . :s :p """' + " :s :p :o ." * 500,
    ]
    other_docs = [
        splittable_docs[3].encode() + b"\xff",
        *(header + text for text, _ in [*turtle.VALID.values(), turtle.N3_VERBS_CASE]),
    ]
    other_docs = [text for text in other_docs if len(text) < 10_000] + [
        f"{header}{text} :s :p :o ." for text in turtle.INVALID
    ]
    for _ in range(400):
        other_docs.append(
            corrupt_text(
                header + " ".join(rng.choices(TURTLE_STATEMENTS, k=6)),
                rng,
                [*" .<>\"'#\\\n\ufeff", '"""'],
            )
        )
    documents = [
        (rng.choice(["turtle", "n3"]), text) for text in splittable_docs + other_docs
    ]

    splits_df = read_split_documents(spark, tmp_path, documents)
    results = assert_split_parse_matches_unsplit(spark, splits_df, documents)
    assert [result.error is None for result in results[:4]] == [True, True, True, False]
    assert 50 < sum(result.error is None for result in results) < len(results) - 50
    split_sizes = (
        splits_df.filter(f"doc_id < {len(splittable_docs)}")
        .selectExpr("doc_id", "length(body)")
        .collect()
    )
    assert all(size < len(splittable_docs[doc_id]) / 10 for doc_id, size in split_sizes)


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["broadcast contexts", "joined contexts"]
)
def test_jsonld_split_parse_matches_unsplit(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def serialize_nodes(nodes):
        return ",\n".join(json.dumps(node, ensure_ascii=False) for node in nodes)

    monkeypatch.setattr(jsonld, "BROADCAST_CONTEXT_BYTES", broadcast_bytes)
    rng = random.Random(0)
    nodes_json = serialize_nodes(JSON_NODES * 15)
    indexed_template = (
        '[{"@id": "a:n", "@index": "i"}, %s, {"@id": "a:n", "@index": "%s"}]'
    )
    valid = [
        *(template % nodes_json for template in JSON_TEMPLATES),
        indexed_template % (nodes_json, "i"),
    ]
    invalid = [
        indexed_template % (nodes_json, "j"),
        f"[{nodes_json}{' ' * 99},{' ' * 99}]",
        valid[1][:-200],
        f"[{nodes_json}] []",
    ]
    unsplittable_templates = [
        '[{"@graph": [%s]}]',
        '{"a:p": {"a:p": 1}, "@graph": [%s]}',
        '{"@graph": [%s], "@graph": [0]}',
    ]
    texts = [
        *valid,
        *invalid,
        *(template % nodes_json for template in unsplittable_templates),
    ]
    texts.append(
        f"[{serialize_nodes(document for document, _ in linked.VALID_CASES.values())}]"
    )
    texts += [
        f"[{serialize_nodes([*JSON_NODES, bad_doc])}]"
        for bad_doc in linked.INVALID_DOCUMENTS
        if isinstance(bad_doc, dict)
    ]
    for _ in range(300):
        texts.append(
            corrupt_text(
                rng.choice(JSON_TEMPLATES)
                % serialize_nodes(rng.choices(JSON_NODES, k=6)),
                rng,
                [*'[]{},"\\ '],
            )
        )
    documents = [("json-ld", text) for text in texts]
    contexts_df = frame(
        spark,
        "jsonld_contexts",
        [(url, json.dumps(body)) for url, body in linked.REMOTE_CONTEXTS.items()],
    )

    splits_df = read_split_documents(spark, tmp_path, documents)
    results = collect_parse_results(
        read_statements(splits_df, contexts_df, jsonld.SYNTAXES), len(documents)
    )
    for actual, expected, text in zip(
        results, parse_all(spark, documents, contexts_df), texts
    ):
        assert normalize_parse_result(actual) == normalize_parse_result(expected), text
    assert [result.error for result in results[: len(valid) + 1]] == [None] * len(
        valid
    ) + ["conflicting indexes"]
    assert (
        results[len(valid + invalid) - 1].error
        == f"Extra data at byte {len(nodes_json.encode()) + 3}"
    )
    assert 50 < sum(result.error is None for result in results) < len(results) - 50
    split_sizes = (
        splits_df.filter(f"doc_id < {len(valid + invalid) - 1}")
        .selectExpr("doc_id", "length(body)")
        .collect()
    )
    assert all(size < len(texts[doc_id]) / 10 for doc_id, size in split_sizes)


@pytest.mark.parametrize(
    "syntax, text",
    [
        ("xml", xml.document("<T/>" * 500)),
        ("turtle", "<s> <p> [] .\n" * 200),
        ("json-ld", json.dumps([{}] * 500)),
    ],
    ids=["xml", "turtle", "json-ld"],
)
def test_file_splits_are_distributed_across_tasks(spark, tmp_path, syntax, text):
    splits_df = read_split_documents(spark, tmp_path, [(syntax, text)])
    assert splits_df.filter("skipped = 0").count() == 1
    splits_per_task = Counter(
        row[0] for row in splits_df.selectExpr("_metadata.file_name").collect()
    )
    assert len(splits_per_task) >= min(spark.sparkContext.defaultParallelism, 4)
