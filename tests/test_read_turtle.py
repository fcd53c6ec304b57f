"""Tests for the Turtle and N3 reader. The invalid and fuzzed documents are synthetic."""

import random

import pyarrow as pa
import pytest

from ontoprobe.readers.helpers import nesting
from ontoprobe.readers.turtle import STATEMENTS_PER_CHUNK
from tests.support import turtle
from tests.support.graphs import (
    BASE,
    PREFIXES,
    assert_parses_to,
    is_isomorphic,
    parse_all,
)
from tests.support.tables import read_rows

# PREFIXES is prepended to each document. The expected graph is written without the feature under test.
VALID = {
    "only directives": ("# nothing", ""),
    "lists of predicates and objects": (
        ":s :p :a, :b ;; a :T ; .",
        ":s :p :a . :s :p :b . :s rdf:type :T .",
    ),
    "redefined prefix": (
        ":s :p :o . PrEfIx : <http://f/> :s :p :o .",
        ":s :p :o . <http://f/s> <http://f/p> <http://f/o> .",
    ),
    "prefixes like keywords": (
        "@prefix a:<http://e/>.@prefix true: <http://e/> . PREFIX base: <http://e/> base:s a: true:o .",
        ":s <http://e/> :o .",
    ),
    "document base": (
        "<> <#p> <../o> .",
        f"<{BASE}> <{BASE}#p> <http://example.org/o> .",
    ),
    "chained bases": (
        "@base <http://e/a/> . BASE <b/> @prefix x: <c#> . @base <//f> . <s> x:p <?q> .",
        "<http://f/s> <http://e/a/b/c#p> <http://f?q> .",
    ),
    "local names": (
        r":1 :a.b:c :%20\,\. . :s :p :o.",
        "<http://e/1> <http://e/a.b:c> <http://e/%20,.> . :s :p :o .",
    ),
    "numbers": (
        ":s :p +01, -.50, 1.e3, 2E-1, true . :s :q 7.",
        ':s :p "+01"^^xsd:integer, "-.50"^^xsd:decimal, "1.e3"^^xsd:double, "2E-1"^^xsd:double, "true"^^xsd:boolean ;'
        ' :q "7"^^xsd:integer .',
    ),
    "quotes": (
        """:s :p '', "'", '''a'b''c''', \"\"\"\"x\r\n\\\"\"\"\", '''''' .""",
        r""":s :p "", "'", "a'b''c", "\"x\r\n\"" .""",
    ),
    "annotations": (
        ':s :p "a"@EN, "b" ^^ :t, "c"^^xsd:string, "d"@base .',
        ':s :p "a"@en, "b"^^<http://e/t>, "c", "d"@base .',
    ),
    "escapes": (
        ':s :p "\\u00e9\\t\\\\t", <\\U00000061:b> .',
        ':s :p "\xe9\t\\\\t", <a:b> .',
    ),
    "syntax in strings and comments": (
        ':s :p "# . @prefix : <x> ." # " . [\n .',
        ':s :p "# . @prefix : <x> ." .',
    ),
    "nested nodes": (
        "[] :p [ :q [ #c\n ] ; ] . [ :r _:x ] . [ :r _:x ] :p :o .",
        "_:a :p _:b . _:b :q _:c . _:d :r _:x . _:e :r _:x ; :p :o .",
    ),
    "collections": (
        '( :a ) :p ( "x"@en () ( [ :q 1 ] ) ), () .',
        '_:a rdf:first :a ; rdf:rest rdf:nil ; :p _:b, rdf:nil . _:b rdf:first "x"@en ; rdf:rest _:c .'
        " _:c rdf:first rdf:nil ; rdf:rest _:d . _:d rdf:first _:e ; rdf:rest rdf:nil ."
        " _:e rdf:first _:f ; rdf:rest rdf:nil . _:f :q 1 .",
    ),
    "long literal": (
        f':s :p """{"long\n" * 60_000}""" .',
        f':s :p "{"long\\n" * 60_000}" .',
    ),
}
N3_VERBS_CASE = (
    ":a = :b ; has :p :c, 1 ; is :q of :d, [ :r :e ] .",
    ":a owl:sameAs :b ; :p :c, 1 . :d :q :a . [ :r :e ] :q :a .",
)
INVALID = [
    *(
        ":s :p :o",
        ":s :p .",
        ":s .",
        "[] .",
        "( :a ) .",
        ".",
        ":s :p :o , .",
        ":s ; :p :o .",
        ":s :p :o :g .",
        "x:s :p :o .",
    ),
    *(
        '"s" :p :o .',
        "1 :p :o .",
        ":s _:p :o .",
        ":s [] :o .",
        ":s () :o .",
        "a :p :o .",
        ":s :p a .",
        ":s A :o .",
    ),
    *(
        ":s :p TRUE .",
        ":s :p 1e .",
        ':s :p "\\q" .',
        ':s :p "a\nb" .',
        ':s :p """a" .',
        ':s :p "a"@en^^:t .',
        ":s :p 1@en .",
    ),
    *(
        ':s :p "a"^^x:t .',
        ':s :p "a"^^"t" .',
        ":s :p <a b> .",
        ":s :p :-o .",
        ":s :p :%2 .",
        ":s :p [ :q :o .",
        ":s :p :o ] .",
    ),
    *(
        ":s :p [ :q :o . ] .",
        ":s :p ( :a ] .",
        ":s :p ( :a, :b ) .",
        ":s :p [ ; ] .",
        "@prefix x: <y>",
        "PREFIX x: <y> .",
    ),
    *(
        "@PREFIX x: <y> .",
        "@prefix x <y> .",
        ":s :p @prefix x: <y> . :o .",
        "<html lang=en>",
    ),
    *(
        "{ :a :b :c } :p :o .",
        ":s :p ?x .",
        ":s!:p :q :o .",
        ":s => :o .",
        ":s <= :o .",
        "@forAll :x .",
        ":s is :p :o .",
    ),
]


@pytest.fixture(scope="module")
def readings(spark):
    texts = [text for text, _ in VALID.values()] + INVALID + [N3_VERBS_CASE[0]]
    cases = [(syntax, text) for text in texts for syntax in ("turtle", "n3")]
    return dict(
        zip(
            cases,
            parse_all(spark, [(syntax, PREFIXES + text) for syntax, text in cases]),
        )
    )


def assert_matches_reference_parser(spark, documents: list[tuple[str, str]]) -> int:
    valid_count = 0
    for (syntax, text), result in zip(documents, parse_all(spark, documents)):
        expected, is_valid = turtle.read(text, BASE, n3=syntax == "n3")
        assert (result.error is None) == is_valid, text
        assert is_isomorphic(result.statements, expected), text
        valid_count += is_valid
    return valid_count


@pytest.mark.parametrize("syntax", ["turtle", "n3"])
@pytest.mark.parametrize("name", VALID)
def test_parses_valid_document(readings, name, syntax):
    text, expected = VALID[name]
    assert_parses_to(readings[syntax, text], expected)


@pytest.mark.parametrize("syntax", ["turtle", "n3"])
@pytest.mark.parametrize("text", INVALID)
def test_rejects_invalid_document(readings, text, syntax):
    assert readings[syntax, text].error
    assert readings[syntax, text].statements == []


def test_error_messages_include_cause_and_location(readings):
    assert readings["turtle", "x:s :p :o ."].error == "undeclared prefix near 'x:s'"
    assert (
        readings["turtle", ":s :p :o"].error == "unfinished statement near ':s :p :o'"
    )
    assert readings["turtle", ":s :p ?x ."].error == "invalid text near ':s :p'"


def test_n3_verbs_are_accepted_only_in_n3(readings):
    assert_parses_to(readings["n3", N3_VERBS_CASE[0]], N3_VERBS_CASE[1])
    assert readings["turtle", N3_VERBS_CASE[0]].error


def test_rejects_literal_subject_in_inverse_statement(spark):
    (result,) = parse_all(spark, [("n3", PREFIXES + ':a is :p of "x" .')])
    assert result.error


def test_empty_and_undecodable_bodies(spark):
    empty, bom_only, undecodable = parse_all(
        spark,
        [
            ("turtle", b""),
            ("turtle", b"\xef\xbb\xbf"),
            ("turtle", b"<a:s> a <a:o> . #\xff"),
        ],
    )
    assert empty == bom_only == ([], None)
    assert undecodable.error and not undecodable.statements


def test_preserves_prefix_scope_bnode_labels_and_order_across_chunks(spark):
    count = 2 * STATEMENTS_PER_CHUNK + 1
    statement_block = "".join(f"_:hub :p{n} [] ." for n in range(count))
    (result,) = parse_all(
        spark,
        [
            (
                "turtle",
                f"{PREFIXES}{statement_block} @prefix : <http://f/> . {statement_block} oops . :s :p :o .",
            )
        ],
    )
    subjects, predicates, objects = zip(*result.statements)
    assert [name for _, name, _, _ in predicates] == [
        f"http://{host}/p{n}" for host in "ef" for n in range(count)
    ]
    assert (len(set(subjects)), len(set(objects))) == (1, 2 * count)
    assert result.error


def test_resolves_thousands_of_interleaved_prefix_declarations(spark):
    text = "".join(
        f'@prefix ns{n}: <{n}#> . <s> <p> "x"@en.ns{n}:s ns{n // 2}:p ns0:o .'
        for n in range(20_000)
    )
    (result,) = parse_all(spark, [("turtle", text)])
    assert (len(result.statements), result.error) == (40_000, None)
    assert result.statements[-1][1] == turtle.iri("http://example.org/dir/9999#p")


def test_rejects_pathological_repetition_in_linear_time(spark):
    fragments = [
        "a.",
        "a1",
        '"\\',
        '\\"',
        "<",
        "[ ",
        "1.",
        "@a",
        "e1",
        "_:",
        "..:",
        "'''x",
    ]
    assert all(
        result.error
        for result in parse_all(
            spark, [("turtle", fragment * 200_000) for fragment in fragments]
        )
    )


def test_tokenizes_keywords_adjacent_to_numbers_of_any_length(spark):
    digits = "1" * 500
    bodies = [
        f"<a:s> <a:p> (true-{digits}false.5true+1true1e+2) .",
        f"<a:s> <a:p> ({'true1' * 30_000}) .",
    ]
    mixed_result, long_result = parse_all(spark, [("turtle", body) for body in bodies])
    assert_parses_to(
        mixed_result, f"<a:s> <a:p> (true -{digits} false .5 true +1 true 1e+2) ."
    )
    assert (len(long_result.statements), long_result.error) == (120_001, None)


def test_nesting_has_no_depth_limit(spark):
    (result,) = parse_all(
        spark, [("turtle", f"{PREFIXES}:s :p {'[ :p ' * 20_000}:o{' ]' * 20_000} .")]
    )
    assert (len(result.statements), result.error) == (20_001, None)


def test_fuzzed_documents_match_reference_parser(spark):
    rng = random.Random(3)
    texts = [text for text, _ in [*VALID.values(), N3_VERBS_CASE] if len(text) < 1000]
    documents = []
    for _ in range(3000):
        characters = list("\n".join(rng.sample(texts, 3)))
        offset = rng.randrange(len(characters))
        characters[offset : offset + rng.randrange(3)] = rng.choice(
            ["", *" .;,:[]()<>\"'#@^_a1-\n"]
        )
        documents.append((rng.choice(["turtle", "n3"]), PREFIXES + "".join(characters)))
    assert 300 < assert_matches_reference_parser(spark, documents) < 2700


def test_sample_files_match_reference_parser(spark, large_sample_dir):
    syntax_by_suffix = {"ttl": "turtle", "n3": "n3"}
    documents = [
        (syntax_by_suffix[suffix], row["body"].decode("utf-8-sig", "replace"))
        for row in read_rows(large_sample_dir, "rdf_files")
        if (suffix := row["file_path"].rpartition(".")[2]) in syntax_by_suffix
    ]
    assert assert_matches_reference_parser(spark, documents) > 100


def test_repeated_symbol_sequences_are_parsed_once(monkeypatch):
    chunks = [
        "IaI;IS@,S^I." * 200 + "IiIoI.(NN)I[IN]." * 200,
        "",
        "III.II.III.",
        "III.I[I.",
        "III.II",
    ]
    original_arrange, calls = nesting.arrange, []
    monkeypatch.setattr(
        nesting,
        "arrange",
        lambda symbols: calls.append(symbols) or original_arrange(symbols),
    )
    triples_per_chunk = nesting.arrange_all(pa.array(chunks)).to_pylist()
    assert [
        [tuple(triple.values()) for triple in triples] for triples in triples_per_chunk
    ] == [*map(original_arrange, chunks)]
    assert sum(map(len, calls)) < 50
    assert nesting.arrange_all(pa.array([""])).to_pylist() == [[]]
