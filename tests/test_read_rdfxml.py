"""Tests for the RDF/XML reader. The invalid and malicious documents are synthetic."""

import gc

import pytest

from ontoprobe.readers.helpers.xml_elements import Flattener, element_rows
from ontoprobe.vocabulary import RDF
from tests.support.graphs import BASE, assert_parses_to, graph, parse_all

NAMESPACES = f'xmlns:r="{RDF}" xmlns="http://e/" xmlns:e="http://e/"'


def document(content: str, prolog: str = "") -> str:
    return f"{prolog}<r:RDF {NAMESPACES}>{content}</r:RDF>"


def make_subject_document(properties: str, prolog: str = "") -> str:
    return document(
        f'<r:Description r:about="http://e/s">{properties}</r:Description>', prolog
    )


def make_encoded_document(encoding: str, text: str) -> bytes:
    return make_subject_document(
        f"<p>{text}</p>", f'<?xml version="1.0" encoding="{encoding}"?>'
    ).encode(encoding)


VALID = {
    "no nodes": (document(" <!-- c --> ") + "<!-- end -->", ""),
    "node as root": (f'<T {NAMESPACES} r:about=""><p>x</p></T>', '<> a :T ; :p "x" .'),
    "typed nodes": (
        document('<T r:about="#a"/><e:T r:ID="b"/><T/><r:Description/>'),
        "<#a> a :T . <#b> a :T . [] a :T .",
    ),
    "literals": (
        make_subject_document(
            '<p/><p> a\r\n&lt;<![CDATA[&]]><!-- c -->&#233;</p><p r:datatype="#t">01</p><q r:datatype="#t"/>'
        ),
        ':s :p "", " a\\n<&\xe9", "01"^^<#t> ; :q ""^^<#t> .',
    ),
    "inherited language": (
        document(
            '<T xml:lang="DE" e:a="1"><p>2</p><p xml:lang="">3</p><p r:datatype="#t">4</p><p/></T>'
        ),
        '[] a :T ; :a "1"@de ; :p "2"@de, "3", "4"^^<#t>, ""@de .',
    ),
    "inherited base": (
        document(
            '<T xml:base="http://f/a/b#c" r:about=""><p xml:base="d/" r:resource="e"/><p r:resource="#g"/></T>'
        ),
        "<http://f/a/b> a :T ; :p <http://f/a/d/e>, <http://f/a/b#g> .",
    ),
    "nested and labelled nodes": (
        make_subject_document(
            '<p r:nodeID="n"/><q> <T><p><T r:nodeID="n"/></p></T> </q>'
        ),
        ":s :p _:n ; :q [ a :T ; :p _:n ] . _:n a :T .",
    ),
    "property attributes": (
        make_subject_document(
            '<p e:a="1" r:type="#T"/><q r:resource="http://e/o" e:a="2"/>'
        ),
        ':s :p [ :a "1" ; a <#T> ] ; :q :o . :o :a "2" .',
    ),
    "unqualified attributes": (
        document('<T about="#a" xmlfoo="x"><p resource="#b"/></T>'),
        "<#a> a :T ; :p <#b> .",
    ),
    "resource": (
        make_subject_document(
            '<p r:parseType="Resource"><q>x</q><q r:parseType="Resource"/></p>'
        ),
        ':s :p [ :q "x", [] ] .',
    ),
    "collections": (
        make_subject_document(
            '<p r:parseType="Collection"><T r:about="#a"/> <T/></p><q r:parseType="Collection"/>'
        ),
        ":s :p ( <#a> [ a :T ] ) ; :q () . <#a> a :T .",
    ),
    "containers": (
        make_subject_document(
            "<r:li>a</r:li><r:_5>b</r:_5><r:li><r:Seq><r:li>c</r:li></r:Seq></r:li><r:li>d</r:li>"
        ),
        ':s rdf:_1 "a" ; rdf:_5 "b" ; rdf:_2 [ a rdf:Seq ; rdf:_1 "c" ] ; rdf:_3 "d" .',
    ),
    "reification": (
        make_subject_document('<p r:ID="i" xml:lang="en">x</p>'),
        ':s :p "x"@en . <#i> a rdf:Statement ; rdf:subject :s ; rdf:predicate :p ; rdf:object "x"@en .',
    ),
    "xml literal": (
        make_subject_document(
            """<p r:parseType="Literal" xml:lang="en">a&amp;<b z='"' e:y=">" a="1"><c/><d xmlns=""/></b><!--c--></p>"""
        ),
        """:s :p 'a&amp;<b xmlns="http://e/" xmlns:e="http://e/" a="1" z="&quot;" e:y=">"><c></c><d xmlns=""></d></b>"""
        "<!--c-->'^^rdf:XMLLiteral .",
    ),
    "other parse type": (
        make_subject_document('<p r:parseType="Other"/><q>x</q>'),
        ':s :p ""^^rdf:XMLLiteral ; :q "x" .',
    ),
    "internal entities": (
        make_subject_document(
            '<p r:resource="&b;"/><p>&a;</p>',
            '<!DOCTYPE r:RDF [<!ENTITY a "http://e/"><!ENTITY b "&a;o">]>',
        ),
        ':s :p :o, "http://e/" .',
    ),
    "latin-1": (make_encoded_document("ISO-8859-1", "\xe9"), ':s :p "\xe9" .'),
    "utf-16": (
        make_encoded_document("UTF-16", chr(0x1F600)),
        f':s :p "{chr(0x1F600)}" .',
    ),
    "shift-jis": (
        make_encoded_document("Shift_JIS", chr(0x30AB)),
        f':s :p "{chr(0x30AB)}" .',
    ),
    "byte-order mark": (
        b"\xef\xbb\xbf" + make_encoded_document("UTF-8", "\xe9"),
        ':s :p "\xe9" .',
    ),
}

BILLION_LAUGHS_ENTITIES = "".join(
    f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10)
)
INVALID = {
    "empty": "",
    "web page": "<html><body/></html>",
    "unknown encoding": '<?xml version="1.0" encoding="nothing"?><a/>',
    "binary codec as encoding": '<?xml version="1.0" encoding="zlib"?><a/>',
    "external entity": make_subject_document(
        "<p>&x;</p>", '<!DOCTYPE r:RDF [<!ENTITY x SYSTEM "file:///nonexistent">]>'
    ),
    "external subset": make_subject_document(
        '<p r:resource="&x;"/>', '<!DOCTYPE r:RDF SYSTEM "http://example.org/a.dtd">'
    ),
    "entity bomb": make_subject_document(
        "<p>&e10;</p>", f'<!DOCTYPE r:RDF [<!ENTITY e0 "ha">{BILLION_LAUGHS_ENTITIES}]>'
    ),
    **{
        content: document(content)
        for content in (
            *(
                "text",
                "<T>text</T>",
                "<x:T/>",
                "<r:li/>",
                "<r:RDF/>",
                '<T r:about="a" r:nodeID="b"/>',
                '<T r:ID="1"/>',
            ),
            *(
                '<T r:nodeID="a:b"/>',
                '<T r:resource="a"/>',
                '<T r:bagID="a"/>',
                '<T r:li="a"/>',
                '<T other="a"/>',
            ),
        )
    },
    **{
        content: make_subject_document(content)
        for content in (
            *(
                "<r:Description/>",
                "<r:about/>",
                "<p><T/><T/></p>",
                "<p>x<T/></p>",
                '<p r:resource="a">x</p>',
                "<p>&x;</p>",
            ),
            *(
                '<p r:resource="a" r:nodeID="b"/>',
                '<p r:resource="a"><T/></p>',
                '<p e:a="1">x</p>',
                '<p r:about="a"/>',
            ),
            *(
                '<p r:parseType="Literal" r:resource="a"/>',
                '<p r:parseType="Resource" e:a="1"/>',
                '<p r:ID="a"/><p r:ID="a"/>',
            ),
        )
    },
}

COMPLETE_NODE = '<T r:about="http://e/s"/>'
PARTIALLY_VALID_DOCUMENTS = {
    "cut off inside a node": document(COMPLETE_NODE + "<T><p>x</p></T>")[:-14],
    "cut off between nodes": document(COMPLETE_NODE)[:-8],
    "fault deep in a node": document(
        COMPLETE_NODE
        + "<T><p>x</p><p><T><r:about/></T></p></T>"
        + COMPLETE_NODE.replace("/s", "/t")
    ),
    "fault in a start tag": document(COMPLETE_NODE + '<T r:ID="1"/>'),
    "junk after the root": document(COMPLETE_NODE) + "<x/>",
}


@pytest.fixture(scope="module")
def readings(spark):
    bodies = [
        *(body for body, _ in VALID.values()),
        *INVALID.values(),
        *PARTIALLY_VALID_DOCUMENTS.values(),
    ]
    return dict(zip(bodies, parse_all(spark, [("xml", body) for body in bodies])))


@pytest.mark.parametrize("name", VALID)
def test_parses_valid_document(readings, name):
    body, expected = VALID[name]
    assert_parses_to(readings[body], expected)


@pytest.mark.parametrize("name", INVALID)
def test_rejects_invalid_document(readings, name):
    assert readings[INVALID[name]].error
    assert readings[INVALID[name]].statements == []


@pytest.mark.parametrize("name", PARTIALLY_VALID_DOCUMENTS)
def test_keeps_only_complete_top_level_nodes_before_error(readings, name):
    assert readings[PARTIALLY_VALID_DOCUMENTS[name]].error
    assert set(readings[PARTIALLY_VALID_DOCUMENTS[name]].statements) == graph(
        ":s a :T ."
    )


def test_undecodable_body_yields_error_and_no_statements(spark):
    (result,) = parse_all(
        spark, [("xml", document(COMPLETE_NODE).encode() + b"<!-- \xff -->")]
    )
    assert result.error and not result.statements


def test_large_document_yields_all_statements_in_order(spark):
    (result,) = parse_all(
        spark,
        [
            (
                "xml",
                document(
                    "".join(f'<T r:about="#{n}"/>{" " * 80}' for n in range(25_000))
                ),
            )
        ],
    )
    assert [subject[1] for subject, _, _ in result.statements] == [
        f"{BASE}#{n}" for n in range(25_000)
    ]


@pytest.mark.parametrize(
    "body", [b'<e:T xmlns:e="http://e/"><e:p>x</e:p></e:T>', b"<unclosed>"]
)
def test_parser_is_freed_without_garbage_collection(body):
    gc.collect()
    gc.disable()
    try:
        assert list(element_rows("http://e/", body))
        assert not [obj for obj in gc.get_objects() if type(obj) is Flattener]
    finally:
        gc.enable()
