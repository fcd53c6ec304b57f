"""Media types, RDF syntax names and W3C namespaces used by the jobs."""

# Accept headers sent for every IRI, in reporting order.
ACCEPT_HEADERS = (
    "application/rdf+xml",
    "text/turtle",
    "application/ld+json",
    "application/n-triples",
    "text/n3",
)

# Maps each registered RDF media type to its syntax.
SYNTAX_BY_MEDIA_TYPE = {
    "application/rdf+xml": "xml",
    "text/turtle": "turtle",
    "application/ld+json": "json-ld",
    "application/n-triples": "nt",
    "application/n-quads": "nquads",
    "text/n3": "n3",
}

# Maps common file extensions to the same syntaxes.
SYNTAX_BY_SUFFIX = {
    "rdf": "xml",
    "owl": "xml",
    "xml": "xml",
    "ttl": "turtle",
    "jsonld": "json-ld",
    "json": "json-ld",
    "nt": "nt",
    "nq": "nquads",
    "nquads": "nquads",
    "n3": "n3",
}

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
