"""Detect license text by diagonal voting, using only built-in Spark functions.

Each word k-gram of a document is joined on its hash to its positions in the templates. Each match votes
for the diagonal ``text position - template position``. A verbatim copy puts all its votes on one diagonal,
and each inserted or deleted word shifts the remaining votes to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ontoprobe.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    tokenize_words,
    join_findings,
)
from ontoprobe.llm.license_templates import TEMPLATES, LicenseTemplate
from ontoprobe.operators.scratch import materialize


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words`` and the verified ``spans``, in text order, for each input row.

    A span has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template`` (an index into
    ``templates``), ``label`` and ``score``: the number of words matched in order, divided by the longer of the span
    and template lengths. Diagonals at most ``max_drift`` apart are merged. Spans of different templates may overlap,
    and all are reported.

    Texts are scanned in full; a null or empty text has no words and no spans. IDs may be null, and duplicate rows
    each produce an output row.
    """
    template_index = _build_template_index(
        documents.sparkSession, templates, ngram_size
    )
    texts = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, tokenize_words("text").alias("words")
    )
    matches = materialize(_match_template_ngrams(texts, template_index, ngram_size))
    # All later steps are per document. Deduplicate votes from duplicate rows before they land in the same partition.
    votes = matches.filter("template IS NOT NULL").distinct().repartition(*DOCUMENT_KEY)
    diagonals = votes.groupBy(
        *DOCUMENT_KEY, "template", (col("pos") - col("template_pos")).alias("diagonal")
    ).agg(collect_list(struct("pos", "template_pos")).alias("votes"))
    spans = _merge_nearby_diagonals(diagonals, max_drift).select(
        *DOCUMENT_KEY, _verify_span().alias("span")
    )
    spans_by_doc = materialize(
        spans.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_list("span")).alias("spans")
        )
    )
    word_counts = matches.filter("template IS NULL").select(
        *DOCUMENT_KEY, col("pos").cast("long").alias("n_words")
    )
    return join_findings(word_counts, spans_by_doc)


def _rolling_ngrams(ngram_size: int) -> Column:
    """Explode ``words`` into ``pos`` and ``gram``, plus an end-of-text sentinel row. Trailing n-grams are null-padded."""
    with_sentinel = concat("words", array(lit(None).cast("string"))).alias("w0")
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"w{shift}")
        for shift in range(1, ngram_size)
    ]
    return posexplode_outer(arrays_zip(with_sentinel, *shifted)).alias("pos", "gram")


def _ngram_prefix_columns(count: int) -> list[Column]:
    return [col(f"gram.w{shift}") for shift in range(count)]


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per template k-gram. A template shorter than ``ngram_size`` yields a single, shorter n-gram."""
    if not templates:
        raise ValueError("A licence scan needs at least one template.")
    template_structs = [
        struct(*(lit(value).alias(name) for name, value in entry._asdict().items()))
        for entry in templates
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(array(*template_structs)).alias("index", "given")
    )
    length = F.size("words")
    template = struct(
        "index",
        "given.label",
        "given.min_score",
        length.alias("length"),
        least(length, lit(ngram_size)).alias("k"),
    )
    ngrams = templates_df.withColumn("words", tokenize_words("given.text")).select(
        template.alias("template"), _rolling_ngrams(ngram_size)
    )
    return ngrams.filter("pos + template.k <= template.length").select(
        "template",
        col("pos").alias("template_pos"),
        xxhash64("template.k", *_ngram_prefix_columns(ngram_size)).alias(
            "template_hash"
        ),
        F.slice(array(*_ngram_prefix_columns(ngram_size)), 1, col("template.k")).alias(
            "template_words"
        ),
    )


def _match_template_ngrams(
    texts: DataFrame, template_index: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the k-grams each text shares with a template, plus one end-of-text sentinel row with a null template."""
    sizes = [
        size for (size,) in template_index.select("template.k").distinct().collect()
    ] or [ngram_size]
    hashes = array(*(xxhash64(lit(k), *_ngram_prefix_columns(k)) for k in sizes))
    hashed = texts.select(*DOCUMENT_KEY, _rolling_ngrams(ngram_size)).select(
        "*", posexplode(hashes).alias("size_no", "hash")
    )
    words_match = F.slice(
        array(*_ngram_prefix_columns(ngram_size)), 1, col("template.k")
    ) == col("template_words")
    joined = hashed.join(
        broadcast_if_small(template_index),
        (col("hash") == col("template_hash")) & words_match,
        "left",
    )
    is_sentinel = expr("gram.w0 IS NULL AND size_no = 0")
    return joined.filter(col("template").isNotNull() | is_sentinel).select(
        *DOCUMENT_KEY, "template", "pos", "template_pos"
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into bands. Exact-match templates keep one band per occurrence."""
    window = Window.partitionBy(*DOCUMENT_KEY, "template.index").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window)
    is_same_band = (
        (col("template.min_score") < 1)
        & (drift <= max_drift)
        & (drift < col("template.length"))
    )
    with_band_starts = diagonals.withColumn("opens", when(is_same_band, 0).otherwise(1))
    bands = with_band_starts.withColumn("band", F.sum("opens").over(window)).groupBy(
        *DOCUMENT_KEY, "template", "band"
    )
    return bands.agg(sort_array(flatten(collect_list("votes"))).alias("votes"))


def _verify_span() -> Column:
    """Return the span covered by a band's ``votes``, or null if too few words match in template order."""
    k = col("template.k")

    def build_state(matched: Column, end: Column, template_end: Column) -> Column:
        return struct(
            matched.alias("matched"),
            end.alias("end"),
            template_end.alias("template_end"),
        )

    def merge_vote(acc: Column, vote: Column) -> Column:
        end = vote["pos"] + k
        template_end = vote["template_pos"] + k
        newly_matched = least(k, end - acc["end"], template_end - acc["template_end"])
        return when(
            newly_matched > 0,
            build_state(acc["matched"] + newly_matched, end, template_end),
        ).otherwise(acc)

    def finalize_span(acc: Column) -> Column:
        start = col("votes")[0]["pos"]
        score = acc["matched"] / greatest("template.length", acc["end"] - start)
        span = struct(
            start.cast("long").alias("start"),
            acc["end"].cast("long").alias("end"),
            col("template.index").alias("template"),
            col("template.label").alias("label"),
            score.alias("score"),
        )
        return when(score >= col("template.min_score"), span)

    return when(
        k.isNotNull(),
        aggregate(
            "votes", build_state(lit(0), lit(0), lit(0)), merge_vote, finalize_span
        ),
    )
