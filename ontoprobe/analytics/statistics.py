"""Archive-wide statistics of predicates and terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)


def predicate_statistics(quads: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct documents, IRI subjects, IRI objects and literals per predicate.

    Only HyperLogLog sketches of ``2 ** precision`` buckets are shuffled; a precision of 14 gives about 1% error.
    """
    measure_specs = {
        "documents": ("doc_id", "true"),
        "iri_subjects": ("s", "s_kind = 'iri'"),
        "iri_objects": ("o", "o_kind = 'iri'"),
        "literal_values": ("o", "o_kind = 'literal'"),
    }
    # Hash the values first because the sketch ignores empty strings.
    return quads.groupBy("p").agg(
        *(
            hll_sketch_estimate(
                hll_sketch_agg(when(expr(condition), xxhash64(column)), precision)
            ).alias(name)
            for name, (column, condition) in measure_specs.items()
        )
    )


def popular_terms(quads: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return object IRIs that account for at least ``min_share`` of all uses, counting each once per document.

    Deduplication is the only large shuffle, so computing exact counts afterwards adds little cost.
    """
    doc_terms = quads.filter("o_kind = 'iri'").select("doc_id", "o").distinct()
    counts = doc_terms.groupBy(col("o").alias("term")).agg(
        count("*").alias("estimated_uses")
    )
    total = counts.select(F.sum("estimated_uses")).scalar()
    return counts.filter(col("estimated_uses") / total >= min_share)
