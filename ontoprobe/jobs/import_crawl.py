"""Audit the transitive imports of the listed ontologies and report which ontologies are fully loadable."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from ontoprobe.operators.audit import Responses
from ontoprobe.operators.inspection import stage_responses
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.readers.documents import read_statements, materialize_statements
from ontoprobe.sinks.output import write_lines
from ontoprobe.vocabulary import OWL


def crawl_imports(
    iris: DataFrame,
    fetch: Callable[[DataFrame], Responses],
    list_path: str,
    contexts: DataFrame | None = None,
) -> DataFrame:
    """Crawl ``owl:imports`` breadth-first from the seed IRIs in column ``iri``, fetching each IRI once.

    ``fetch`` is ``operators.audit.fetch_live_responses``, or ``recorded_responses`` bound to recorded traffic.
    Discovered IRIs that are not seeds are written to ``list_path`` as an input list for a later audit.

    Returns one row per IRI with its ``depth`` (0 for seeds), ``parsed_probes`` and ``direct_imports``. An IRI is
    broken if none of its probes parse. ``blocked_by`` is the nearest broken IRI (ties go to the smallest), and
    ``blocked_steps`` is its distance in imports. An IRI with no blocker is ``loadable``.
    """
    frontier = materialize(iris.select("iri").distinct())
    levels = []
    level_edges = []
    while not levels or not frontier.isEmpty():
        parse_counts, imports = _audit_level(fetch(frontier), contexts)
        levels.append(materialize(parse_counts.withColumn("depth", lit(len(levels)))))
        level_edges.append(materialize(imports))
        audited = reduce(DataFrame.union, levels)
        frontier = materialize(
            level_edges[-1]
            .selectExpr("target AS iri")
            .distinct()
            .join(audited, "iri", "left_anti")
        )

    imports = materialize(reduce(DataFrame.union, level_edges))
    write_lines(
        audited.filter("depth > 0").selectExpr(
            "struct(depth, iri) AS line_no", "iri AS line_text"
        ),
        list_path,
    )
    blocked = _find_blocking_imports(audited.filter("parsed_probes = 0"), imports)
    return (
        audited.join(imports.groupBy("iri").count(), "iri", "left")
        .join(blocked, "iri", "left")
        .selectExpr(
            "iri",
            "depth",
            "parsed_probes",
            "coalesce(count, 0) AS direct_imports",
            "blocked_by",
            "blocked_steps",
            "blocked_by IS NULL AS loadable",
        )
    )


def _audit_level(
    responses: Responses, contexts: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return parse counts (``iri, parsed_probes``) and import edges (``iri, target``) for one crawl level.

    Statements are filtered to imports and parse errors as they are read.
    """
    exchanges, documents = stage_responses(responses.documents, responses.reached)
    syntaxes = [
        syntax
        for (syntax,) in exchanges.select("rdf_format").dropna().distinct().collect()
    ] or ["nt"]
    is_import = (col("p") == OWL + "imports") & expr("o_kind = 'iri' AND g IS NULL")
    imports_and_errors = read_statements(documents, contexts, syntaxes).filter(
        isnotnull("error") | is_import
    )
    imports_and_errors = materialize_statements(
        imports_and_errors.selectExpr(
            "doc_id", "if(error IS NULL, o, NULL) AS target"
        ).distinct()
    )

    valid = exchanges.filter("rdf_format IS NOT NULL").join(
        imports_and_errors.filter("target IS NULL"), "doc_id", "left_anti"
    )
    probes = materialize(
        responses.probes.select("iri", "exchange_id").join(valid, "exchange_id", "left")
    )
    parse_counts = probes.groupBy("iri").agg(
        count("doc_id").cast("int").alias("parsed_probes")
    )
    return (
        parse_counts,
        join_lookup(probes, imports_and_errors, "doc_id")
        .select("iri", "target")
        .distinct(),
    )


def _find_blocking_imports(broken_iris: DataFrame, imports: DataFrame) -> DataFrame:
    """Search breadth-first from broken IRIs to their importers, visiting each IRI once via a shortest path."""
    levels = [broken_iris.selectExpr("iri", "iri AS blocked_by", "0 AS blocked_steps")]
    while not levels[-1].isEmpty():
        importers = join_lookup(
            imports, levels[-1].withColumnRenamed("iri", "target"), "target"
        )
        nearest_blockers = importers.groupBy("iri").agg(
            F.min("blocked_by").alias("blocked_by")
        )
        newly_blocked = nearest_blockers.join(
            reduce(DataFrame.union, levels), "iri", "left_anti"
        )
        levels.append(
            materialize(newly_blocked.withColumn("blocked_steps", lit(len(levels))))
        )
    return reduce(DataFrame.union, levels)
