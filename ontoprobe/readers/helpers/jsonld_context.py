"""JSON-LD 1.1 context processing: term definitions and IRI expansion."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from ontoprobe.readers.helpers.json_text import load_json
from ontoprobe.readers.helpers.references import has_scheme, resolve

_CONTEXT_KEYWORDS = {
    "@base",
    "@direction",
    "@import",
    "@language",
    "@propagate",
    "@protected",
    "@version",
    "@vocab",
}
_CONTAINER_KEYWORDS = {"@graph", "@id", "@index", "@language", "@list", "@set", "@type"}
_TERM_OPTIONS = set(
    "@container @context @direction @id @index @language @nest @prefix @protected @reverse @type".split()
)
KEYWORDS = (
    _CONTEXT_KEYWORDS
    | _CONTAINER_KEYWORDS
    | _TERM_OPTIONS
    | {"@included", "@json", "@none", "@value"}
)

# Size limits for each task's LRU cache of remote contexts. Evicted contexts are recompiled on demand.
_KEPT_CONTEXTS, _KEPT_TERMS = 128, 50_000

_is_reserved = re.compile("@[A-Za-z]+").fullmatch


def require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(message)


def as_list(value: object) -> list:
    return value if isinstance(value, list) else [value]


class RemoteContexts(NamedTuple):
    texts: Mapping[str, str]
    compiled: "dict[str, Context | None]"
    """Per-task LRU cache of ``as_first`` results, least recently used first."""

    def load(self, url: str) -> object:
        require(url in self.texts, f"context {url} is not available")
        document = load_json(self.texts[url])
        require(
            isinstance(document, dict) and "@context" in document,
            f"{url} is not a context",
        )
        return document["@context"]

    def as_first(self, url: str) -> "Context | None":
        """Compile and cache ``url`` as a document's first context. Return None if it depends on the document."""
        cache = self.compiled
        if url in cache:
            cache[url] = cache.pop(url)
            return cache[url]
        try:
            context = Context(self, None, None).extended(self.load(url), url, (url,))
            # The context texts may belong to a single document, so the cache must not retain them.
            cache[url] = (
                None
                if context.previous
                else replace(context, remote=RemoteContexts({}, {}))
            )
        except ValueError:
            cache[url] = None
        while len(cache) > 1 and self._keeps_too_much():
            del cache[next(iter(cache))]
        return cache[url]

    def _keeps_too_much(self) -> bool:
        term_count = sum(
            len(context.terms) for context in self.compiled.values() if context
        )
        return len(self.compiled) > _KEPT_CONTEXTS or term_count > _KEPT_TERMS


@dataclass
class TermDefinition:
    iri: str | None = None
    reverse: bool = False
    is_prefix: bool = False
    type: str | None = None
    container: frozenset = frozenset()
    # Raw values of @context, @direction, @index, @language and @nest.
    options: dict = field(default_factory=dict)
    source: str | None = field(default=None, compare=False)
    protected: bool = field(default=False, compare=False)


@dataclass
class Context:
    remote: RemoteContexts
    document_iri: str | None
    base: str | None
    vocabulary: str | None = None
    language: str | None = None
    terms: dict[str, TermDefinition] = field(default_factory=dict)
    # The context that nested nodes revert to when this one does not propagate.
    previous: "Context | None" = None
    _scopes: dict = field(default_factory=dict, init=False)
    _keys: dict = field(default_factory=dict, init=False)

    def expand(
        self, value: str, vocabulary: bool = True, relative: bool = False, define=None
    ) -> str | None:
        """Expand a term, compact IRI or IRI reference, first calling ``define`` on the terms it depends on."""
        if _is_reserved(value):
            return value if value in KEYWORDS else None
        if define:
            define(value)
        term = self.terms.get(value)
        if term and (vocabulary or term.iri in KEYWORDS):
            return term.iri
        prefix, colon, suffix = value.partition(":")
        if prefix and colon:
            if prefix == "_":
                # Escape "#" because a single "#" is reserved for generated blank node labels.
                return value.replace("#", "##")
            if suffix.startswith("//"):
                return value
            if define:
                define(prefix)
            term = self.terms.get(prefix)
            if term and term.iri and term.is_prefix:
                return term.iri + suffix
            if has_scheme(value):
                return value
        if vocabulary and self.vocabulary is not None:
            return self.vocabulary + value
        return resolve(self.base, value) if relative else value

    def expand_key(self, key: str) -> str | None:
        """Expand an object key, memoizing the result because keys repeat. The context must be fully built."""
        if key not in self._keys:
            self._keys[key] = self.expand(key)
        return self._keys[key]

    def within(
        self, element: dict, key: str | None, propagate: bool = False
    ) -> tuple["Context", "Context"]:
        """Return the active context of an object under ``key``, before and after applying type-scoped contexts."""
        untyped = self
        if self.previous and not propagate:
            expanded_keys = [self.expand(name) for name in element]
            untyped = (
                self
                if "@value" in expanded_keys or expanded_keys == ["@id"]
                else self.previous
            )
        untyped = untyped.scoped(self.terms.get(key))
        if "@context" in element:
            untyped = untyped.extended(element["@context"], self.document_iri)
        typed = untyped
        for type_key in sorted(
            name for name in element if untyped.expand_key(name) == "@type"
        ):
            for name in sorted(
                name for name in as_list(element[type_key]) if isinstance(name, str)
            ):
                typed = typed.scoped(untyped.terms.get(name), by_type=True)
        return untyped, typed

    def scoped(self, term: TermDefinition | None, by_type: bool = False) -> "Context":
        """Return this context with the term's property-scoped or type-scoped context applied, if it has one."""
        if not term or "@context" not in term.options:
            return self
        if (id(term), by_type) not in self._scopes:
            scope = self.extended(
                term.options["@context"],
                term.source,
                unprotect=not by_type,
                propagate=not by_type,
            )
            self._scopes[id(term), by_type] = scope, term
        return self._scopes[id(term), by_type][0]

    def extended(
        self, local, source, chain=(), unprotect=False, propagate=True, checking=False
    ) -> "Context":
        """Return a copy of this context merged with ``local``, a ``@context`` value loaded from ``source``."""
        if isinstance(local, dict):
            propagate = local.get("@propagate", propagate)
        result = replace(
            self,
            terms=dict(self.terms),
            previous=self.previous or (None if propagate else self),
        )
        for entry in as_list(local):
            if entry is None:
                require(
                    unprotect
                    or not any(term.protected for term in result.terms.values()),
                    "protected context",
                )
                previous = None if propagate else result.previous
                result = Context(
                    self.remote, self.document_iri, self.document_iri, previous=previous
                )
            elif isinstance(entry, str):
                url = resolve(source, entry)
                require(checking or url not in chain, f"context {url} includes itself")
                if not chain and (compiled := result._compiled(url)):
                    result = compiled
                elif url not in chain:
                    result = result.extended(
                        self.remote.load(url),
                        url,
                        (*chain, url),
                        unprotect,
                        checking=checking,
                    )
            else:
                require(isinstance(entry, dict), "invalid local context")
                imports = ()
                if "@import" in entry:
                    require(isinstance(entry["@import"], str), "invalid @import")
                    imports = (("@import", resolve(source, entry["@import"])),)
                    if imports[0] in chain:
                        continue
                    imported = self.remote.load(imports[0][1])
                    require(
                        isinstance(imported, dict) and "@import" not in imported,
                        "invalid imported context",
                    )
                    entry = imported | entry
                result._apply_settings(entry, is_remote=bool(chain))
                result._define_terms(entry, source, chain + imports, unprotect)
        return result

    def _compiled(self, url: str) -> "Context | None":
        """Apply a cached remote context. Return None unless this context is empty and the base IRI has no effect."""
        if (
            self.terms
            or self.vocabulary
            or self.language
            or self.previous
            or self.base != self.document_iri
        ):
            return None
        if (cached := self.remote.as_first(url)) is None:
            return None
        return replace(
            self,
            vocabulary=cached.vocabulary,
            language=cached.language,
            terms=dict(cached.terms),
        )

    def _apply_settings(self, local: dict, is_remote: bool) -> None:
        _validate_options(local)
        require(local.get("@version", 1.1) == 1.1, "invalid @version")
        if "@base" in local and not is_remote:
            self.base = (
                None if local["@base"] is None else resolve(self.base, local["@base"])
            )
            require(self.base is None or has_scheme(self.base), "invalid @base")
        if "@vocab" in local:
            self.vocabulary = (
                None
                if local["@vocab"] is None
                else self.expand(local["@vocab"], relative=True)
            )
            require(self.vocabulary is None or ":" in self.vocabulary, "invalid @vocab")
        self.language = local.get("@language", self.language)

    def _define_terms(
        self, local: dict, source: str, chain: tuple, unprotect: bool
    ) -> None:
        defined: dict[str, bool] = {}

        def define(name: str) -> None:
            if name not in local or name in _CONTEXT_KEYWORDS or defined.get(name):
                return
            require(
                name and name not in defined,
                f"term {name!r} is empty or defined by itself",
            )
            defined[name] = False
            previous_term = self.terms.pop(name, None)
            term = self._term(name, local[name], define)
            defined[name] = True
            if term is None:
                return
            if term.iri and not term.reverse and (":" in name[1:-1] or "/" in name):
                require(
                    self.expand(name, define=define) == term.iri,
                    f"term {name!r} looks like another IRI",
                )
            options = local[name] if isinstance(local[name], dict) else {}
            term.source, term.protected = source, options.get(
                "@protected", local.get("@protected", False)
            )
            if previous_term and previous_term.protected and not unprotect:
                require(term == previous_term, f"protected term {name!r} is redefined")
                term = previous_term
            self.terms[name] = term

        for name in local:
            define(name)
        for definition in local.values():
            if isinstance(definition, dict) and "@context" in definition:
                self.extended(
                    definition["@context"], source, chain, unprotect=True, checking=True
                )

    def _term(self, name: str, definition: object, define) -> TermDefinition | None:
        """Parse and validate a term definition. Return None if the specification says to ignore it."""
        require(
            definition is None or isinstance(definition, (str, dict)),
            f"invalid definition of {name!r}",
        )
        options = definition if isinstance(definition, dict) else {"@id": definition}
        if _is_reserved(name):
            is_type_set = (
                name == "@type"
                and options
                and options.get("@container", "@set") == "@set"
            )
            is_allowed = is_type_set and options.keys() <= {"@container", "@protected"}
            return require(
                is_allowed or name not in KEYWORDS, f"keyword {name} is redefined"
            )
        require(options.keys() <= _TERM_OPTIONS, f"invalid definition of {name!r}")
        _validate_options(options)

        raw_options = {
            key: options[key]
            for key in ("@context", "@direction", "@index", "@language", "@nest")
            if key in options
        }
        term = TermDefinition(
            reverse="@reverse" in options,
            container=_parse_container(options),
            options=raw_options,
        )
        target = options.get("@reverse", options.get("@id", name))
        if target is not None:
            if _is_reserved(target) and target not in KEYWORDS:
                return None
            term.iri = self.expand(
                target, define=lambda other: other == name == target or define(other)
            )
            require(
                term.iri in KEYWORDS - {"@context"} or ":" in (term.iri or ":"),
                f"{name!r} maps to no IRI",
            )
        if "@type" in options:
            term.type = self.expand(options["@type"], define=define) or ""
            require(
                term.type in ("@id", "@json", "@none", "@vocab")
                or has_scheme(term.type),
                "invalid type mapping",
            )
        if "@type" in term.container:
            term.type = term.type or "@id"
            require(term.type in ("@id", "@vocab"), "invalid type mapping")
        if term.reverse:
            has_valid_options = term.container <= {
                "@set",
                "@index",
            } and not options.keys() & {"@id", "@nest"}
            require(
                has_valid_options and ":" in (term.iri or ""),
                f"invalid reverse property {name!r}",
            )

        is_simple = ":" not in name and "/" not in name
        is_namespace = bool(term.iri) and (
            term.iri[-1] in ":/?#[]@" or term.iri.startswith("_:")
        )
        term.is_prefix = options.get(
            "@prefix", is_simple and isinstance(definition, str) and is_namespace
        )
        require(
            "@prefix" not in options
            or is_simple
            and not (term.is_prefix and term.iri in KEYWORDS),
            "invalid @prefix",
        )
        require(
            "@index" not in options
            or "@index" in term.container
            and options["@index"][:1] != "@",
            "invalid @index",
        )
        require(options.get("@nest") not in KEYWORDS - {"@nest"}, "invalid @nest")
        return term


_OPTION_TYPES = (
    dict.fromkeys(("@prefix", "@propagate", "@protected"), bool)
    | dict.fromkeys(("@index", "@nest", "@reverse"), str)
    | dict.fromkeys(("@base", "@id", "@language", "@vocab"), (str, type(None)))
)


def _validate_options(options: dict) -> None:
    for key in options.keys() & _OPTION_TYPES.keys():
        require(isinstance(options[key], _OPTION_TYPES[key]), f"invalid {key}")
    require(options.get("@direction") in (None, "ltr", "rtl"), "invalid @direction")


def _parse_container(options: dict) -> frozenset:
    require(isinstance(options.get("@type", ""), str), "invalid type mapping")
    raw_container = options.get("@container", [])
    names = (
        []
        if raw_container is None and "@reverse" in options
        else as_list(raw_container)
    )
    require(
        all(isinstance(name, str) and name in _CONTAINER_KEYWORDS for name in names),
        "invalid @container",
    )
    container = frozenset(names)
    kinds = container - {"@set"}
    is_valid_combination = len(kinds) <= 1 or kinds in (
        {"@graph", "@id"},
        {"@graph", "@index"},
    )
    require(
        is_valid_combination and container != {"@list", "@set"}, "invalid @container"
    )
    return container
