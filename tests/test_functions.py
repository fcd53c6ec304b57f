import sys

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.functions.literals import is_ill_typed
from ontoprobe.functions.media import served_syntax, syntax_from_suffix
from ontoprobe.functions.text import natural_order, strip, utf8_text
from ontoprobe.functions.urls import host_of, namespace_of, resolve_reference
from ontoprobe.readers.helpers.references import resolve
from ontoprobe.vocabulary import XSD
from tests.support.tables import frame

batch_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

# Examples from RFC 3986, section 5.4 (base URI http://a/b/c/d;p?q), plus cases that preserve empty components.
RFC_3986_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/../g": "http://a/g",
    "g..": "http://a/b/c/g..",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "g#": "http://a/b/c/g#",
    "g//h?": "http://a/b/c/g//h?",
}


def evaluate(spark, function, inputs, schema="a STRING") -> list:
    df = frame(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return df.select(function(*map(col, df.columns))).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, function, expected: dict, schema="a STRING") -> None:
    assert dict(zip(expected, evaluate(spark, function, expected, schema))) == expected


def test_strip_matches_python_strip(spark):
    texts = [f"{chr(code)}a b{chr(code)}" for code in range(0x3100)]
    assert all(not chr(code).isspace() for code in range(0x3100, sys.maxunicode))
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]


def test_strip_runs_in_linear_time_on_long_inner_whitespace(spark):
    text = "a" + " " * 1_000_000 + "b"
    assert evaluate(spark, strip, [text + "\n"]) == [text]


def test_host(spark):
    expected = {
        "HTTPS://Me:x@Example.ORG:8443/a@b": "example.org",
        "http://a@b@c?d": "c",
        "http://[::1]:80#x": "[::1]",
        "http://h:port/": "h:port",
        "http:///x": "",
        "ftp://h/": "",
        "example.org/x": "",
    }
    assert_evaluates_to(spark, host_of, expected)


def test_namespace(spark):
    assert_evaluates_to(
        spark,
        namespace_of,
        {
            "http://a/b#c": "http://a/b#",
            "http://a#b/c": "http://a#b/",
            "a/": "a/",
            "urn:x": "",
        },
    )


def test_reference_resolution_follows_rfc_3986(spark):
    base = "http://a/b/c/d;p?q"
    assert_evaluates_to(
        spark,
        lambda reference: resolve_reference(lit(base), reference),
        RFC_3986_EXAMPLES,
    )
    assert {
        reference: resolve(base, reference) for reference in RFC_3986_EXAMPLES
    } == RFC_3986_EXAMPLES


@batch_settings
@given(
    pairs=st.lists(
        st.tuples(
            st.sampled_from(
                [
                    "http://a",
                    "http://a?q/r",
                    "http://a/",
                    "http://a/b//c?d#e/f",
                    "urn:x",
                    "tag:a/b",
                    "file:/a",
                ]
            ),
            st.lists(
                st.sampled_from(["/", "/", ".", "..", "x", "?", "#", "y:"]), max_size=7
            ).map("".join),
        ),
        min_size=200,
        max_size=200,
    )
)
def test_spark_resolver_matches_python_resolver(spark, pairs):
    assert evaluate(spark, resolve_reference, pairs, "a STRING, b STRING") == [
        resolve(*pair) for pair in pairs
    ]


def test_served_syntax(spark):
    unknown = [
        "Text/Turtle",
        "text/html",
        "text/plain",
        "application/xml",
        "application/json",
        "a.ttl/b",
        "",
        None,
    ]
    known = {
        "text/turtle; charset=utf-8": "turtle",
        'application/n-quads\t ; p="a;b"': "nquads",
        "a/vnd.b.OWL": "xml",
    }
    assert_evaluates_to(spark, served_syntax, known | dict.fromkeys(unknown))


def test_syntax_from_suffix(spark):
    assert_evaluates_to(
        spark,
        syntax_from_suffix,
        {
            "a/b (2).TTL": "turtle",
            "a.nt.bak": None,
            "a.nt/b": None,
            "ttl": None,
            ".json": "json-ld",
        },
    )


def test_utf8_decoding_is_strict(spark):
    # Synthetic invalid sequences: overlong encodings, a surrogate, an out-of-range code point, truncated input.
    invalid = [
        b"\xc0\xaf",
        b"\xe0\x80\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"a\xe2\x82",
        b"\xff",
    ]
    valid = {
        b"": "",
        b"\xef\xbb\xbfa": "a",
        b"\xef\xbb\xbf" * 2: chr(0xFEFF),
        b"\xf0\x9f\x98\x80": chr(0x1F600),
    }
    assert_evaluates_to(spark, utf8_text, valid | dict.fromkeys(invalid), "a BINARY")


def test_ill_typed_literals(spark):
    valid_and_invalid = {
        "boolean": (["true", "0"], ["True", "", "1\n"]),
        "integer": (["+01", "9" * 50], [" 1", "1.0", "-", chr(0x661)]),
        "decimal": (["1.", "-.5", "7"], [".", "1e3", "1.2.3"]),
        "date": (
            ["2024-02-29", "1582-10-10Z", "0001-01-01-14:00"],
            ["1900-02-29", "0000-01-01", "2024-1-01", "2024-01-01+14:01"],
        ),
        "double": (["unchecked"], []),
    }
    expected = {
        (text, XSD + datatype): bool(is_invalid)
        for datatype, groups in valid_and_invalid.items()
        for is_invalid, texts in enumerate(groups)
        for text in texts
    }
    assert_evaluates_to(spark, is_ill_typed, expected, "a STRING, b STRING")


def test_natural_order(spark):
    names = [
        "part-00002-c999",
        "part-00002-c1000",
        "part-99999-c000",
        "part-100000-c000",
    ]
    sort_keys = evaluate(spark, natural_order, names)
    assert sort_keys == sorted(sort_keys)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    fingerprints = evaluate(spark, fingerprint, pairs, "a STRING, b STRING")
    assert len({tuple(value.values()) for value in fingerprints}) == len(pairs)


def test_multiset_fingerprint_ignores_order_but_not_multiplicity(spark):
    df = frame(
        spark,
        "name STRING, item STRING",
        [(name, item) for name in ("aab", "aba", "abb", "b") for item in name],
    )
    fingerprints = dict(
        df.withColumn("item", fingerprint("item"))
        .groupBy("name")
        .agg(multiset_fingerprint("item"))
        .collect()
    )
    assert fingerprints["aab"] == fingerprints["aba"]
    assert len(set(fingerprints.values())) == 3
