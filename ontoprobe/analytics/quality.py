"""Profiling and data quality checks for archived ontologies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from ontoprobe.analytics.archive import current_documents, current_statements
from ontoprobe.functions.literals import is_ill_typed
from ontoprobe.functions.text import is_blank
from ontoprobe.functions.urls import local_name, namespace_of
from ontoprobe.operators.joins import join_lookup, filter_by_ids
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.spreading import repartition_by_size
from ontoprobe.operators.statements import (
    TRIPLE_COLUMNS,
    declares_type,
    default_graph,
    distinct_triples,
)
from ontoprobe.operators.versions import (
    declared_versions,
    is_header_statement,
    ontology_subjects,
)
from ontoprobe.vocabulary import OWL, RDF, RDFS, SKOS, XSD

_REFERRING_PREDICATES = (
    RDFS + "subClassOf",
    RDFS + "domain",
    RDFS + "range",
    OWL + "onProperty",
    OWL + "someValuesFrom",
    OWL + "allValuesFrom",
    RDF + "first",
)


def ontology_profile(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Count each document's classes, properties, individuals, restrictions, blank nodes, predicates and literals.

    Each statement is exploded into (measure, item) rows, so six distinct counts share one scan and one shuffle.
    Predicates have low cardinality, so they are deduplicated separately to benefit from map-side aggregation.
    """
    has_iri_subject = col("s_kind") == "iri"
    is_property = declares_type(
        OWL + "ObjectProperty", OWL + "DatatypeProperty", OWL + "AnnotationProperty"
    )
    measure_specs = (
        ("classes", has_iri_subject & declares_type(OWL + "Class"), "s"),
        ("properties", has_iri_subject & is_property, "s"),
        ("individuals", has_iri_subject & declares_type(OWL + "NamedIndividual"), "s"),
        ("restrictions", declares_type(OWL + "Restriction"), "s", "s_kind"),
        ("blank_nodes", col("s_kind") == "bnode", "s"),
        ("blank_nodes", col("o_kind") == "bnode", "o"),
        ("literal_triples", col("o_kind") == "literal", *TRIPLE_COLUMNS),
    )
    items = (
        when(
            condition,
            struct(lit(measure).alias("measure"), array(*key_columns).alias("item")),
        )
        for measure, condition, *key_columns in measure_specs
    )
    statements = default_graph(quads)
    exploded = statements.select("doc_id", inline(array(*items))).filter(
        "measure IS NOT NULL"
    )
    predicates = (
        statements.select("doc_id", "p")
        .distinct()
        .selectExpr("doc_id", "'predicates' AS measure")
    )
    measure_rows = (
        repartition_by_size(exploded, *exploded.columns)
        .distinct()
        .drop("item")
        .union(predicates)
    )
    measures = (
        "classes",
        "properties",
        "individuals",
        "restrictions",
        "blank_nodes",
        "predicates",
        "literal_triples",
    )
    counts = measure_rows.groupBy("doc_id").agg(
        *(count_if(col("measure") == name).alias(name) for name in measures)
    )
    return documents.select("doc_id").join(counts, "doc_id", "left").fillna(0)


def header_metadata(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Extract the title, licence, creator count and version from each current ontology header.

    Title, licence and creator predicates are matched by local name, so any vocabulary is accepted.
    """
    field = local_name("p")
    is_metadata = field.isin("title", "license", "creator") & ~is_blank("o")
    current_docs = current_documents(documents)
    header_quads = quads.filter(isnull("g") & (is_metadata | is_header_statement()))
    header = materialize(join_lookup(header_quads, current_docs, "doc_id", "left_semi"))
    first_values = (
        min_by("o", when(field == name, col("stmt_pos"))).alias(name)
        for name in ("title", "license")
    )
    metadata = (
        join_lookup(
            header.filter(is_metadata),
            ontology_subjects(header),
            ["doc_id", "s", "s_kind"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(
            *first_values,
            count_distinct(when(field == "creator", col("o"))).alias("creators"),
        )
    )
    return (
        current_docs.join(metadata, "doc_id", "left")
        .join(declared_versions(header), "doc_id", "left")
        .select(
            "iri",
            "doc_id",
            "title",
            "license",
            zeroifnull("creators").alias("creators"),
            "current_version",
        )
        .withColumn(
            "is_complete",
            expr(
                "title IS NOT NULL AND license IS NOT NULL AND current_version IS NOT NULL AND creators > 0"
            ),
        )
    )


def label_coverage(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Count labelled, defined and ambiguously labelled classes per current ontology, and list the label languages."""
    is_text = (col("o_kind") == "literal") & ~is_blank("o")
    is_class = declares_type(OWL + "Class")
    is_label = (col("p") == RDFS + "label") & is_text
    is_definition = col("p").isin(SKOS + "definition", RDFS + "comment") & is_text
    language = when(col("o_lang") != "", substring_index("o_lang", "-", 1)).otherwise(
        "und"
    )
    label = when(is_label, col("o"))
    classes = (
        current_statements(
            documents,
            quads.filter(
                (col("s_kind") == "iri") & (is_class | is_label | is_definition)
            ),
        )
        .groupBy("iri", "s", when(is_label, language).alias("language"))
        .agg(
            bool_or(is_class).alias("is_class"),
            bool_or(is_definition).alias("defined"),
            (F.min(label) != F.max(label)).alias("ambiguous"),
        )
        .groupBy("iri", "s")
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("is_class", "defined", "ambiguous")
            ),
            collect_set("language").alias("languages"),
        )
        .filter("is_class")
    )
    is_first_row = expr("coalesce(pos, 0) = 0")
    coverage = (
        classes.select("*", posexplode_outer("languages").alias("pos", "language"))
        .groupBy("iri")
        .agg(
            count_if(is_first_row).alias("classes"),
            count_if(col("pos") == 0).alias("labelled"),
            count_if(is_first_row & col("defined")).alias("defined"),
            count_if(is_first_row & col("ambiguous")).alias("ambiguous"),
            sort_array(collect_set("language")).alias("languages"),
        )
    )
    all_ontologies = documents.select("iri").distinct().join(coverage, "iri", "left")
    return all_ontologies.fillna(0).withColumn(
        "languages", coalesce("languages", array())
    )


def broken_references(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Find references in current ontologies to terms that are ``deprecated`` in any or ``undeclared`` in all of them."""
    is_standard = concat(substring_index("o", "#", 1), lit("#")).isin(
        RDF, RDFS, OWL, XSD
    ) & col("o").contains("#")
    is_reference = (
        col("p").isin(*_REFERRING_PREDICATES) & (col("o_kind") == "iri") & ~is_standard
    )
    references = materialize(
        current_statements(documents, quads.filter(is_reference))
        .select("iri", *TRIPLE_COLUMNS)
        .distinct()
        .groupBy("iri", col("o").alias("term"))
        .agg(count("*").alias("reference_count"))
    )
    is_deprecation = (col("p") == OWL + "deprecated") & expr(
        "o_kind = 'literal' AND o IN ('true', '1')"
    )
    declarations = quads.filter(
        (col("s_kind") == "iri") & ((col("p") == RDF + "type") | is_deprecation)
    )
    declared_terms = (
        current_statements(documents, declarations)
        .groupBy(col("s").alias("term"))
        .agg(bool_or(is_deprecation).alias("deprecated"))
    )
    problem = when(col("deprecated"), "deprecated").when(
        isnull("deprecated"), "undeclared"
    )
    joined = join_lookup(references, declared_terms, "term", "left")
    return joined.select(
        "iri", "term", problem.alias("problem"), "reference_count"
    ).filter("problem IS NOT NULL")


def ill_typed_literals(quads: DataFrame) -> DataFrame:
    """Return triples whose boolean, integer, decimal or date literal is invalid for its datatype."""
    invalid = quads.filter(
        (col("o_kind") == "literal") & is_ill_typed(col("o"), col("o_datatype"))
    )
    return distinct_triples(invalid).select(
        "doc_id", "stmt_pos", "s", "p", "o", "o_datatype"
    )


def namespace_reuse(documents: DataFrame, quads: DataFrame) -> DataFrame:
    """Summarize namespace usage across current ontologies.

    An ontology *reuses* a namespace if it mentions terms from that namespace without declaring any of them.
    """
    current_triples = filter_by_ids(
        default_graph(quads), current_documents(documents).select("doc_id")
    ).select("doc_id", *TRIPLE_COLUMNS)
    # Each mention is counted twice: once for its term and once for its document.
    mention_counts = (
        repartition_by_size(current_triples, *current_triples.columns)
        .distinct()
        .selectExpr(
            "doc_id",
            f"stack(3, s, s_kind, p = '{RDF}type', p, 'iri', false, o, o_kind, false) AS (term, kind, declared)",
        )
        .filter("kind = 'iri'")
        .withColumn("namespace_iri", namespace_of("term"))
        .selectExpr(
            "namespace_iri",
            "declared",
            "stack(2, term, NULL, NULL, doc_id) AS (term, doc_id)",
        )
        .groupBy("namespace_iri", "term", "doc_id")
        .agg(count("*").alias("mentions"), bool_or("declared").alias("declared"))
    )
    return (
        mention_counts.groupBy("namespace_iri")
        .agg(
            count("term").alias("terms"),
            expr("sum(mentions) FILTER (WHERE term IS NOT NULL) AS mentions"),
            count("doc_id").alias("ontologies"),
            expr(
                "count(doc_id) FILTER (WHERE declared IS NOT TRUE) AS reusing_ontologies"
            ),
        )
        .filter("namespace_iri != ''")
    )
