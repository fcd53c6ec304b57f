"""Spark readers that parse a DataFrame of RDF documents into a DataFrame of statements.

Each syntax has its own reader. Every reader takes ``doc_id, rdf_format, base_iri, body`` and returns
``doc_id, stmt_pos, s, p, o, is_literal, o_datatype, o_lang, g, error``, with blank nodes written as
``_:label``. A parse error never fails a task: it is emitted as a row with ``error`` set, positioned after
the statements fully parsed before it. ``documents.read_statements`` combines the readers.

A reader's large column expressions take about a second to build from Python, so they are built only once.
"""
