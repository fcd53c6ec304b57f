"""Cluster ontologies into subject areas using the words in their labels and definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from ontoprobe.analytics.archive import current_statements
from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.functions.text import words
from ontoprobe.learning.kmeans import sparse_kmeans
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.vocabulary import RDFS, SKOS

_TEXT_PREDICATES = (RDFS + "label", RDFS + "comment", SKOS + "definition")


def cluster_ontologies(documents: DataFrame, quads: DataFrame, k: int = 8) -> DataFrame:
    """Return ``iri, word_count, cluster_no`` from k-means over L2-normalized binary bag-of-words vectors.

    Each word that occurs in more than one ontology is a dimension. Ontologies with identical word sets are
    deduplicated into one weighted point, so they always share a cluster.
    """
    text_quads = quads.filter(
        col("p").isin(*_TEXT_PREDICATES) & (col("o_kind") == "literal")
    )
    iri_words = materialize(
        current_statements(documents, text_quads)
        .select("iri", explode(words("o")).alias("word"))
        .distinct()
    )
    shared_words = materialize(iri_words.groupBy("word").count().filter("count > 1"))
    iri_words = materialize(join_lookup(iri_words, shared_words, "word", "left_semi"))
    signatures = materialize(
        iri_words.withColumn("hashed", fingerprint("word"))
        .groupBy("iri")
        .agg(
            count("*").alias("word_count"),
            multiset_fingerprint("hashed").alias("point"),
        )
    )
    points = signatures.groupBy("point", "word_count").agg(
        F.min("iri").alias("iri"), count("*").alias("copies")
    )
    entries = iri_words.join(materialize(points), "iri").selectExpr(
        "point", "copies", "word AS feature", "1 / sqrt(word_count) AS value"
    )
    assignments = sparse_kmeans(materialize(entries), k)
    return signatures.join(assignments, "point").select(
        "iri", "word_count", "cluster_no"
    )
