"""Tests for the JSON-LD reader. The contexts and invalid documents are synthetic."""

import gc
import json
import random
import tracemalloc

import pytest

from ontoprobe.readers import jsonld
from ontoprobe.readers.helpers import jsonld_values
from ontoprobe.readers.helpers.jsonld_context import KEYWORDS, Context, RemoteContexts
from ontoprobe.vocabulary import XSD
from tests.support.graphs import assert_parses_to, parse_all
from tests.support.tables import frame

E = "http://e/"
REMOTE_CONTEXTS = {
    "http://example.org/dir/near": {"@context": ["../far", {"p": "e:p"}]},
    "http://example.org/far": {
        "@context": {"e": E, "q": "e:q", "@base": "http://ignored/"}
    },
    "http://c/loop": {"@context": ["http://c/loop"]},
    "http://c/own": {"@context": {"@vocab": "#"}},
    "http://c/again": {
        "@context": {"p": {"@id": E + "p", "@context": {"@import": "http://c/again"}}}
    },
    "http://c/bare": {"e": E},
    "http://c/tree": {"@context": {"p": {"@id": E + "p", "@context": "http://c/tree"}}},
}


def make_subject_node(context: dict | None = None, **entries) -> dict:
    """Build a node ``:s`` with ``:`` as its vocabulary. Underscores in keyword argument names become ``@``."""
    properties = {key.replace("_", "@"): value for key, value in entries.items()}
    return {
        "@context": {"@vocab": E, "e": E, **(context or {})},
        "@id": "e:s",
        **properties,
    }


def make_node_with_term_definition(value, **definition) -> dict:
    return make_subject_node(
        {"p": {"@" + key: option for key, option in definition.items()}}, p=value
    )


VALID_CASES = {
    "empty": ([], ""),
    "free-floating values": ([1, {"@id": E}, {"@value": "x"}, {"@list": [1]}], ""),
    "types and nesting": (
        make_subject_node(_type=["T", "_:t"], p={"q": {"@id": "_:t"}}),
        ":s a :T, _:t ; :p [ :q _:t ] .",
    ),
    "native values": (
        make_subject_node(p=["x", True, 5, 5.0, -0.25, 1e21, None, [[7]]]),
        ':s :p "x", true, 5, 7, "-2.5E-1"^^xsd:double, "1.0E21"^^xsd:double .',
    ),
    "value objects": (
        make_subject_node(
            p=[
                {"@value": 1, "@type": XSD + "double"},
                {"@value": "x", "@language": "EN", "@direction": "rtl"},
                {"@value": None},
            ]
        ),
        ':s :p "1.0E0"^^xsd:double, "x"@en .',
    ),
    "coercion": (
        make_subject_node(
            {"p": {"@type": "@id"}, "q": {"@type": "@vocab"}, "r": {"@type": "T"}},
            p=["#a", 1],
            q="b",
            r=["c", 1.5],
        ),
        ':s :p <#a>, 1 ; :q :b ; :r "c"^^:T, "1.5E0"^^:T .',
    ),
    "languages": (
        make_subject_node(
            {"@language": "en", "q": {"@language": None}, "r": {"@language": "de"}},
            p=["a", 1, {"@value": "b"}],
            q="c",
            r="d",
        ),
        ':s :p "a"@en, 1, "b" ; :q "c" ; :r "d"@de .',
    ),
    "aliases": (
        {
            "@context": {"id": "@id", "a": "@type"},
            "id": "",
            "a": "T",
            "unmapped": 1,
            "@odd": 1,
        },
        "<> a <T> .",
    ),
    "terms defined by later terms": (
        make_subject_node({"p": "x:p", "x": "y:", "y": "http://f/"}, p=1),
        ":s <http://f/p> 1 .",
    ),
    "prefixes need a delimiter": (
        make_subject_node(
            {"x": E + "x", "y": {"@id": E + "y", "@prefix": True}},
            **{"x:a": 1, "y:a": 2},
        ),
        ":s <x:a> 1 ; :ya 2 .",
    ),
    "base and relative vocabulary": (
        {"@context": {"@base": "../b", "@vocab": "#"}, "@id": "", "p": 1},
        "</b> </b#p> 1 .",
    ),
    "ill-formed terms are dropped": (
        make_subject_node(
            {"@base": None, "b": "_:b", "n": None},
            b=1,
            n=2,
            p=[{"@id": "r"}, {"@id": "e:a b"}, {"@value": "x", "@language": "a b"}, 3],
        ),
        ":s :p 3 .",
    ),
    "nulled context": (
        make_subject_node(p={"@context": None, "@id": "e:o", "q": 1}),
        ":s :p <e:o> .",
    ),
    "lists and sets": (
        make_subject_node(p={"@list": [1, None, {"@list": []}]}, q={"@set": [2]}),
        ":s :p ( 1 () ) ; :q 2 .",
    ),
    "list container": (
        make_node_with_term_definition([1, [2], {"q": 3}], container="@list"),
        ":s :p ( 1 ( 2 ) [ :q 3 ] ) .",
    ),
    "list in a list container": (
        make_node_with_term_definition({"@list": [1]}, container="@list"),
        ":s :p ( 1 ) .",
    ),
    "reverse": (
        make_subject_node(
            {"r": {"@reverse": "q", "@type": "@id"}},
            r="e:a",
            _reverse={"p": {"@id": "e:b"}, "r": "e:c"},
        ),
        ":a :q :s . :b :p :s . :s :q :c .",
    ),
    "context within reverse": (
        {
            "@id": E + "s",
            "@reverse": {"@context": {"k": E + "k"}, "k": {"@id": E + "o"}},
        },
        ":o :k :s .",
    ),
    "json numbers": (
        make_node_with_term_definition(
            [0.00001, 1e-7, 1e21, 1e20, -0.0, 1.5e300, 2**70], type="@json"
        ),
        ":s :p '[0.00001,1e-7,1e+21,100000000000000000000,0,1.5e+300,1.1805916207174113e+21]'^^rdf:JSON .",
    ),
    "an index stated twice": (
        make_subject_node(_index="i", p={"@id": "e:s", "@index": "i"}),
        ":s :p :s .",
    ),
    "remote vocabulary relative to the document": (
        {"@context": "http://c/own", "@id": "", "p": 1},
        "<> <#p> 1 .",
    ),
    "scope that imports itself": (
        {"@context": {"@import": "http://c/again"}, "p": {"p": 1}},
        "[] :p [ :p 1 ] .",
    ),
    "language map": (
        make_node_with_term_definition(
            {"de": ["a", None], "@none": "b"}, container="@language"
        ),
        ':s :p "a"@de, "b" .',
    ),
    "index map": (
        make_node_with_term_definition(
            {"k": [1, {"q": 2}]}, container=["@index", "@set"]
        ),
        ":s :p 1, [ :q 2 ] .",
    ),
    "property index": (
        make_node_with_term_definition(
            {"k": {"@id": "e:a"}, "@none": {"@id": "e:b"}},
            container="@index",
            index="q",
        ),
        ':s :p :a, :b . :a :q "k" .',
    ),
    "id map": (
        make_node_with_term_definition(
            {"e:a": {"q": 1}, "e:b": {"@id": "e:c"}}, container="@id"
        ),
        ":s :p :a, :c . :a :q 1 .",
    ),
    "type map": (
        make_node_with_term_definition(
            {"T": "e:a", "@none": {"q": 1}}, container="@type"
        ),
        ":s :p :a, [ :q 1 ] . :a a :T .",
    ),
    "default graph": ({"@context": {"@vocab": E}, "@graph": [{"p": 1}]}, "[] :p 1 ."),
    "named graph": (
        make_subject_node(p=1, _graph={"@id": "e:a", "p": 2}),
        ":s :p 1 . GRAPH :s :a :p 2 .",
    ),
    "anonymous graph": ([{"@graph": [make_subject_node(p=1)]}], "GRAPH _:g :s :p 1 ."),
    "graph container": (
        make_node_with_term_definition({"@id": "e:a", "q": 1}, container="@graph"),
        ":s :p _:g . GRAPH _:g :a :q 1 .",
    ),
    "graph map": (
        make_node_with_term_definition(
            {"e:g": {"@id": "e:a", "q": 1}}, container=["@graph", "@id"]
        ),
        ":s :p :g . GRAPH :g :a :q 1 .",
    ),
    "nest and included": (
        make_subject_node(
            {"n": "@nest"}, n={"p": 1}, _included=[{"@id": "e:a", "p": 2}]
        ),
        ":s :p 1 . :a :p 2 .",
    ),
    "json literal": (
        make_node_with_term_definition({"b": [1.0, None], "a": "x"}, type="@json"),
        """:s :p '{"a":"x","b":[1,null]}'^^rdf:JSON .""",
    ),
    "property scope propagates": (
        make_node_with_term_definition({"q": {"q": 1}}, context={"q": "e:r"}),
        ":s :p [ :r [ :r 1 ] ] .",
    ),
    "type scope does not": (
        make_subject_node({"T": {"@context": {"q": "e:r"}}}, _type="T", q={"q": 1}),
        ":s a :T ; :r [ :q 1 ] .",
    ),
    "protected term restated": (
        make_subject_node(
            {"@protected": True, "p": "e:p"}, q={"@context": {"p": E + "p"}, "p": 1}
        ),
        ":s :q [ :p 1 ] .",
    ),
    "remote contexts": (
        {"@context": "near", "@id": "", "p": 1, "q": 2},
        "<> :p 1 ; :q 2 .",
    ),
    "imported context": (
        {"@context": {"@import": "../far", "e": "http://f/"}, "@id": E, "q": 1},
        ": <http://f/q> 1 .",
    ),
    "context scoped to itself": (
        {"@context": "http://c/tree", "p": {"p": 1}},
        "[] :p [ :p 1 ] .",
    ),
}
INVALID_DOCUMENTS = [
    *("", "{", "1", '{"a:p": NaN}', '{"a:p": "\\ud800"}', b'{"a:p": "\xff"}'),
    *(
        {"@context": context}
        for context in (
            "http://c/absent",
            "http://c/loop",
            "http://c/bare",
            "http://c/cut",
            1,
        )
    ),
    *(
        {"@context": context}
        for context in (
            {"a": "b:x", "b": "a:x"},
            {"p": 1},
            {"p": {}},
            {"p": "q"},
            {"@id": "a:b"},
        )
    ),
    *(
        make_subject_node(context)
        for context in (
            {"@vocab": 1},
            {"@version": 1.0},
            {"@language": 1},
            {"c": "@context"},
            {"": "e:p"},
        )
    ),
    *(
        make_node_with_term_definition(1, **definition)
        for definition in (
            {"container": "@x"},
            {"type": "_:t"},
            {"other": 1},
            {"id": 1},
        )
    ),
    *(
        make_subject_node(**entries)
        for entries in (
            {"_id": 1},
            {"_type": 1},
            {"_reverse": 1},
            {"_reverse": {"p": 1}},
            {"_index": 1},
        )
    ),
    *(
        make_subject_node(p={"@value": "x", **extra_entries})
        for extra_entries in (
            {"q": 1},
            {"@id": "a"},
            {"@type": "T", "@language": "en"},
            {"@type": "_:t"},
        )
    ),
    *(
        make_subject_node(p=value)
        for value in (
            {"@value": [1]},
            {"@value": 1, "@language": "en"},
            {"@list": [], "@id": "a"},
        )
    ),
    make_subject_node({"id": "@id"}, id="e:t"),
    make_subject_node(
        {"@protected": True, "p": "e:p"}, q={"@context": {"p": "e:other"}}
    ),
    make_node_with_term_definition({"en": 1}, container="@language"),
    make_subject_node(_included={"@list": ["x"]}),
    make_subject_node(_index="i", p={"@id": "e:s", "@index": "j"}),
    make_node_with_term_definition(
        {"i": {"@id": "e:a"}, "j": {"@id": "e:a"}}, container="@index"
    ),
]


def serialize_document(document) -> str | bytes:
    return document if isinstance(document, (str, bytes)) else json.dumps(document)


@pytest.fixture(scope="module")
def contexts(spark):
    rows = [(url, json.dumps(body)) for url, body in REMOTE_CONTEXTS.items()]
    return frame(
        spark, "jsonld_contexts", [*rows, ("http://c/cut", '{"@context": {"a')]
    )


@pytest.fixture(scope="module", params=["broadcast", "joined"])
def readings(spark, contexts, request):
    bodies = [
        serialize_document(document)
        for document in [
            *(document for document, _ in VALID_CASES.values()),
            *INVALID_DOCUMENTS,
        ]
    ]
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "joined":
            patch.setattr(jsonld, "BROADCAST_CONTEXT_BYTES", 0)
        return dict(
            zip(
                bodies,
                parse_all(spark, [("json-ld", body) for body in bodies], contexts),
            )
        )


@pytest.mark.parametrize("name", VALID_CASES)
def test_parses_valid_document(readings, name):
    document, expected = VALID_CASES[name]
    assert_parses_to(readings[serialize_document(document)], expected)


@pytest.mark.parametrize("document", INVALID_DOCUMENTS, ids=repr)
def test_rejects_invalid_document(readings, document):
    assert readings[serialize_document(document)].error
    assert readings[serialize_document(document)].statements == []


def test_parses_deeply_nested_documents(spark):
    depth = 30_000
    json_literal_body = '{"a:p": {"@type": "@json", "@value": %s}}' % (
        "[" * depth + "]" * depth
    )
    nodes_result, arrays_result = parse_all(
        spark,
        [
            ("json-ld", '{"a:p":' * depth + "1" + "}" * depth),
            ("json-ld", json_literal_body),
        ],
    )
    assert (
        len(nodes_result.statements),
        nodes_result.error,
        len(arrays_result.statements),
        arrays_result.error,
    ) == (depth, None, 1, None)


def test_arbitrary_json_never_fails_the_job(spark, contexts):
    rng = random.Random(5)
    tokens = [
        *sorted(KEYWORDS),
        *["@context", "@id", "@type", "p", "q"] * 6,
        "e:p",
        "_:b",
        "",
        E,
        "near",
        "a/b",
    ]

    def generate_value(depth: int):
        sample = rng.random()
        if depth and sample < 0.55:
            return {
                rng.choice(tokens): generate_value(depth - 1)
                for _ in range(rng.randrange(4))
            }
        if depth and sample < 0.65:
            return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return rng.choice([*tokens, None, None, None, True, 1.1])

    seed_documents = [
        document for document, _ in VALID_CASES.values() if isinstance(document, dict)
    ]
    documents = [
        rng.choice(seed_documents) | {rng.choice(tokens): generate_value(4)}
        for _ in range(15_000)
    ]
    documents += [
        make_subject_node(
            {"p": generate_value(2), "q": generate_value(2)},
            p=generate_value(3),
            q=generate_value(2),
        )
        for _ in range(15_000)
    ]
    results = parse_all(
        spark, [("json-ld", json.dumps(document)) for document in documents], contexts
    )
    assert 0 < sum(result.error is None for result in results) < len(results)


def flattened(document) -> list[tuple]:
    remote_contexts = RemoteContexts(
        {url: json.dumps(context) for url, context in REMOTE_CONTEXTS.items()}, {}
    )
    return list(
        jsonld_values.iter_value_rows(
            "http://example.org/dir/doc",
            json.dumps(document).encode(),
            remote_contexts,
            0,
        )
    )


def test_repeated_keys_are_expanded_once(monkeypatch):
    original_expand, calls = Context.expand, []

    def spy_expand(context, value, *args, **kwargs):
        calls.append(value)
        return original_expand(context, value, *args, **kwargs)

    monkeypatch.setattr(Context, "expand", spy_expand)
    assert (
        len(
            flattened(
                [{E + "p": [{"@value": str(n), "@language": "en"}]} for n in range(500)]
            )
        )
        == 1000
    )
    assert calls == [E + "p"]


def test_leaf_fast_path_matches_general_path(monkeypatch):
    typed_values = [
        {"@value": "x", "@type": name} for name in ("e:T", "T", "@json", "@other")
    ]
    leaves = [
        {"@id": "e:o"},
        {"@id": 1},
        {"@value": ""},
        {"@language": "en", "@value": "x"},
        *typed_values,
    ]
    scoped_term = {"@id": "e:x", "@context": {"e": "http://other/"}}
    documents = [
        make_subject_node(context, p=leaves, q={"@list": leaves})
        for context in ({}, {"p": scoped_term}, {"T": scoped_term})
    ]
    documents += [
        document
        for document, _ in VALID_CASES.values()
        if isinstance(document, (dict, list))
    ]
    fast_path_rows = [*map(flattened, documents)]
    monkeypatch.setattr(jsonld_values._Flattener, "leaf", lambda *_: None)
    assert fast_path_rows == [*map(flattened, documents)]


def resolve_property_iri(url: str, remote_contexts: RemoteContexts) -> str | None:
    """Return the IRI that the term ``p0`` expands to in a document that references the context at ``url``."""
    body = json.dumps({"@context": url, "p0": 1}).encode()
    return [*jsonld_values.iter_value_rows(E, body, remote_contexts, 0)][-1][3]


def make_context_json(namespace: str, terms: int = 1, padding: int = 0) -> str:
    return (
        json.dumps({"@context": {f"p{n}": f"{namespace}#p{n}" for n in range(terms)}})
        + " " * padding
    )


@pytest.mark.parametrize(
    "count, terms, padding",
    [(200, 10, 0), (6, 10_000, 0), (10, 1, 200_000)],
    ids=["many", "large", "padded"],
)
def test_context_cache_memory_is_bounded(count, terms, padding):
    cache = {}

    def measure_memory_after_loading(context_ids: range) -> int:
        for url in (f"http://c/{n}" for n in context_ids):
            remote_contexts = RemoteContexts(
                {url: make_context_json(url, terms, padding)}, cache
            )
            assert resolve_property_iri(url, remote_contexts) == f"{url}#p0"
        gc.collect()
        return tracemalloc.get_traced_memory()[0]

    tracemalloc.start()
    try:
        midpoint_bytes = measure_memory_after_loading(range(count))
        final_bytes = measure_memory_after_loading(range(count, 2 * count))
    finally:
        tracemalloc.stop()
    assert final_bytes < 1.2 * midpoint_bytes


def test_context_cache_retains_hot_entry_and_recompiles_evicted_entries():
    urls = [f"http://c/{n}" for n in range(300)]
    remote_contexts = RemoteContexts(
        {url: make_context_json(url) for url in (E, *urls)}, {}
    )
    assert resolve_property_iri(E, remote_contexts) == f"{E}#p0"
    hot_entry = remote_contexts.compiled[E]
    for url in 2 * urls:
        assert url not in remote_contexts.compiled
        assert (
            resolve_property_iri(url, remote_contexts),
            resolve_property_iri(E, remote_contexts),
        ) == (f"{url}#p0", f"{E}#p0")
    assert remote_contexts.compiled[E] is hot_entry
