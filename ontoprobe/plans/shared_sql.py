"""DuckDB SQL expressions and CTEs shared by several plans."""

from ontoprobe.vocabulary import (
    ACCEPT_HEADERS,
    OWL,
    SYNTAX_BY_MEDIA_TYPE,
    SYNTAX_BY_SUFFIX,
    XSD,
)

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
ACCEPT_HEADERS_SQL = str(list(ACCEPT_HEADERS))


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def host(url: str) -> str:
    authority = f"regexp_extract({url}, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1)"
    return f"lower(regexp_replace(regexp_replace({authority}, '^.*@', ''), ':[0-9]+$', ''))"


def media_type(content_type: str) -> str:
    return strip_whitespace(f"split_part(coalesce({content_type}, 'Unknown'), ';', 1)")


def _case_expression(expr: str, mapping: dict[str, str]) -> str:
    return (
        f"CASE {expr} "
        + " ".join(f"WHEN '{key}' THEN '{result}'" for key, result in mapping.items())
        + " END"
    )


def syntax_from_media_type(media_type_expr: str) -> str:
    return _case_expression(media_type_expr, SYNTAX_BY_MEDIA_TYPE)


def syntax_from_suffix(name: str) -> str:
    return _case_expression(
        f"lower(regexp_extract({name}, '[.]([^./]*)$', 1))", SYNTAX_BY_SUFFIX
    )


IRIS_CTE = f"iris AS (SELECT line_no, {strip_whitespace('line_text')} AS iri FROM iri_lines WHERE iri <> '')"

RESULTS_CTE = """results AS (
    SELECT * FROM audit_log
    QUALIFY row_number() OVER (PARTITION BY run_no, iri, accept_header ORDER BY audited_at DESC, entry_id DESC) = 1)"""

TRIPLES_CTE = f"""triples AS (
    SELECT doc_id, s, s_kind, p, o, o_kind, nullif(o_datatype, '{XSD}string') AS datatype, lower(o_lang) AS lang,
           s_kind <> 'bnode' AND o_kind <> 'bnode' AS ground, min(stmt_pos) AS stmt_pos
    FROM quads WHERE g IS NULL GROUP BY ALL)"""

CURRENT_TRIPLES_CTE = f"""{TRIPLES_CTE},
current_docs AS (
    SELECT iri, doc_id FROM archive_docs
    QUALIFY row_number() OVER (PARTITION BY iri ORDER BY harvest_no DESC, doc_id DESC) = 1),
current_triples AS (SELECT * FROM triples JOIN current_docs USING (doc_id))"""

# Requires TRIPLES_CTE earlier in the WITH clause.
VERSIONS_CTE = f"""header AS (
    SELECT * FROM triples
    SEMI JOIN (SELECT * FROM triples WHERE o = '{OWL}Ontology' AND o_kind = 'iri') USING (doc_id, s, s_kind)),
versions AS (
    SELECT doc_id, arg_max(o, stmt_pos) FILTER (p = '{OWL}versionIRI') AS current_version,
           arg_max(o, stmt_pos) FILTER (p = '{OWL}priorVersion') AS previous_version
    FROM header GROUP BY doc_id)"""

HOPS_CTE = r"""recordings AS (
    SELECT *, split_part(location_header, '#', 1) AS target, regexp_extract(url, '^[^/]*//[^/?]*') AS origin
    FROM exchanges
    QUALIFY row_number() OVER (PARTITION BY url, accept_header ORDER BY fetched_at DESC, exchange_id DESC) = 1),
merged AS (
    SELECT *, regexp_extract(
        CASE WHEN target LIKE '//%' THEN split_part(url, '/', 1) || target
             WHEN target LIKE '/%' THEN origin || target
             WHEN split_part(url, '?', 1) = origin THEN origin || '/' || target
             ELSE regexp_extract(split_part(url, '?', 1), '^.*/') || target END,
        '^([^/]*//[^/?]*)([^?]*)(.*)', ['origin', 'path', 'query']) AS part
    FROM recordings),
hops AS (
    SELECT url, accept_header, exchange_id, status_code, content_type, error_text,
        CASE WHEN (error_text IS NULL AND status_code IN (301, 302, 303, 307, 308) AND location_header <> '')
                  IS NOT TRUE THEN NULL
             WHEN regexp_matches(target, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN target
             WHEN target = '' THEN url
             WHEN target LIKE '?%' THEN split_part(url, '?', 1) || target
             ELSE part.origin || list_reduce(
                 string_split(regexp_replace(part.path, '(/[.][.]?)$', '\1/'), '/'),
                 lambda path, segment: CASE segment WHEN '.' THEN path
                     WHEN '..' THEN regexp_replace(path, '/[^/]*$', '') ELSE path || '/' || segment END
             ) || part.query END AS next_url
    FROM merged)"""

# Requires WITH RECURSIVE.
RESOLVED_CTE = f"""{IRIS_CTE}, {HOPS_CTE},
requests AS (
    SELECT line_no, iri, unnest({ACCEPT_HEADERS_SQL}) AS accept_header, [split_part(iri, '#', 1)] AS urls, []::INT[] AS statuses
    FROM iris
    UNION ALL
    SELECT line_no, iri, r.accept_header, list_append(urls, next_url), list_append(statuses, status_code)
    FROM requests r JOIN hops h ON h.url = urls[-1] AND h.accept_header = r.accept_header
    WHERE next_url IS NOT NULL AND len(statuses) <= 30),
resolved AS (
    SELECT line_no, iri, r.accept_header, urls, list_append(statuses, status_code) AS statuses,
           exchange_id, status_code, coalesce(content_type, 'Unknown') AS content_type,
           CASE WHEN len(urls) > 31 THEN 'Exceeded 30 redirects.' WHEN url IS NULL THEN 'No recorded response'
                WHEN error_text IS NOT NULL THEN error_text WHEN status_code IS NULL THEN 'No status' END AS failure
    FROM requests r LEFT JOIN hops h ON h.url = urls[-1] AND h.accept_header = r.accept_header
    QUALIFY row_number() OVER (PARTITION BY line_no, r.accept_header ORDER BY len(urls) DESC) = 1)"""
