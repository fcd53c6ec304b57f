"""Find IRIs that serve near-duplicate graphs using an exact Jaccard similarity join.

Three optimizations avoid an all-pairs comparison. Triples that occur in exactly the same documents are merged
into one weighted *block*. Documents with identical blocks are deduplicated to one representative.
Two documents become a candidate pair only if they share one of their rarest blocks (prefix filtering; Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", WWW 2008), so boilerplate declarations common to most
ontologies do not generate candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ontoprobe.analytics.archive import current_documents, current_statements
from ontoprobe.functions.columns import fingerprint, multiset_fingerprint
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.numbering import running_total
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS, is_ground


def find_mirrors(
    documents: DataFrame, quads: DataFrame, min_overlap: float = 0.6
) -> DataFrame:
    """Return all IRI pairs whose current documents have a Jaccard similarity of at least ``min_overlap``.

    Triples with blank nodes are ignored.
    """
    ground_triples = current_statements(documents, quads.filter(is_ground()))
    doc_blocks = _build_triple_blocks(
        materialize(
            ground_triples.select(
                "doc_id", fingerprint(*TRIPLE_COLUMNS).alias("block")
            ).distinct()
        )
    )
    doc_fingerprints = doc_blocks.groupBy("doc_id").agg(
        F.sum("weight").alias("size"), multiset_fingerprint("block").alias("content")
    )
    members = materialize(doc_fingerprints.join(current_documents(documents), "doc_id"))
    representatives = members.groupBy("content", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    content_blocks = join_lookup(doc_blocks, representatives, "doc_id").drop("doc_id")

    identical_pairs = representatives.selectExpr(
        "content AS small",
        "content AS large",
        "size AS shared_triples",
        "1D AS overlap",
    )
    pairs = _find_similar_pairs(content_blocks, min_overlap).unionByName(
        identical_pairs
    )
    # A group of duplicates fans out into many pairs, so repartition by IRI before the second join to avoid skew.
    left_expanded = join_lookup(
        members.selectExpr("content AS small", "iri AS one"),
        materialize(pairs),
        "small",
    )
    return (
        join_lookup(
            left_expanded.repartition("one"),
            members.selectExpr("content AS large", "iri AS other"),
            "large",
        )
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS iri_a",
            "greatest(one, other) AS iri_b",
            "shared_triples",
            "overlap",
        )
    )


def _build_triple_blocks(triples: DataFrame) -> DataFrame:
    """Merge triples that occur in the same documents into blocks, returning ``doc_id, block, weight, holders``.

    ``block`` is the smallest fingerprint among the block's ``weight`` triples; ``holders`` is its document frequency.
    """
    doc_frequencies = (
        triples.withColumn("holder", fingerprint("doc_id"))
        .groupBy("block")
        .agg(
            count("*").alias("holders"), multiset_fingerprint("holder").alias("held_by")
        )
    )
    blocks = doc_frequencies.groupBy("held_by", "holders").agg(
        F.min("block").alias("block"), count("*").alias("weight")
    )
    return materialize(join_lookup(triples, blocks.drop("held_by"), "block"))


def _find_similar_pairs(content_blocks: DataFrame, min_overlap: float) -> DataFrame:
    """Return similar pairs of distinct contents (``small``, ``large``) with exact ``shared_triples`` and ``overlap``."""
    ranked = running_total(content_blocks, ["content"], "holders", "block", "weight")
    ranked = materialize(
        ranked.selectExpr(
            "content",
            "size",
            "block",
            "weight",
            "size - running_total + weight AS rest",
        )
    )

    # A pair's intersection must be at least this fraction of its combined size, and lies entirely
    # in the suffixes that start at the pair's rarest common block.
    min_shared_ratio = min_overlap / (1 + min_overlap) - 1e-9
    suffix_size, size = col("rest"), col("size")
    small_prefixes = ranked.filter(
        suffix_size >= 2 * min_shared_ratio * size
    ).selectExpr("block", "struct(size, content, rest) AS small")
    large_prefixes = ranked.filter(
        suffix_size >= (1 + min_overlap) * min_shared_ratio * size
    ).selectExpr("block", "struct(size, content, rest) AS large")
    candidates = materialize(
        join_lookup(large_prefixes, small_prefixes, "block")
        .filter(
            f"small < large AND least(small.rest, large.rest) >= {min_shared_ratio}D * (small.size + large.size)"
        )
        .selectExpr(
            "small.content AS small",
            "large.content AS large",
            "small.size + large.size AS sizes",
        )
        .distinct()
    )
    candidate_blocks = join_lookup(
        ranked.selectExpr("content AS small", "block", "weight"), candidates, "small"
    )
    return (
        candidate_blocks.join(
            ranked.selectExpr("content AS large", "block"),
            ["large", "block"],
            "left_semi",
        )
        .groupBy("small", "large", "sizes")
        .agg(F.sum("weight").alias("shared_triples"))
        .selectExpr(
            "small",
            "large",
            "shared_triples",
            "shared_triples / (sizes - shared_triples) AS overlap",
        )
        .filter(col("overlap") >= min_overlap)
    )
