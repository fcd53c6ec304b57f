"""RFC 3986 reference resolution. ``urllib.parse.urljoin`` would drop the ``#`` that ends most namespaces."""

import re

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_IRI_COMPONENTS = re.compile(
    rf"({_SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(.*)", re.DOTALL
)

has_scheme = re.compile(_SCHEME).match


def resolve(base: str | None, reference: str) -> str:
    if base is None or has_scheme(reference):
        return reference
    scheme, base_authority, base_path, base_query, _ = _IRI_COMPONENTS.match(
        base
    ).groups("")
    _, authority, path, query, fragment = _IRI_COMPONENTS.match(reference).groups("")
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        path = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        ) + path
    return (
        scheme
        + (authority or base_authority)
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    segments, normalized = path.split("/"), []
    for segment in segments + [""] * (segments[-1] in (".", "..")):
        if segment == "..":
            normalized = [""] if len(normalized) == 1 else normalized[:-1]
        elif segment != ".":
            normalized.append(segment)
    return "/".join(normalized)
