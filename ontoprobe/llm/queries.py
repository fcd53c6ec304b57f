"""Queries that run each corpus operator on the full tables of a data directory, with production parameters.

The ``*_SQL`` constants are the equivalent DuckDB queries, where the result can be expressed in SQL.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from ontoprobe.llm.batches import segment_sums, to_utf8_bytes
from ontoprobe.llm.corpus import null_to_empty
from ontoprobe.llm.decontamination import find_contamination
from ontoprobe.llm.exact_dedup import DigestIndex
from ontoprobe.llm.filter_audit import LATER_COPY, audit_filters
from ontoprobe.llm.html_text import extract_main_text
from ontoprobe.llm.language_model import score_texts
from ontoprobe.llm.license_templates import BASE_PHRASES, TEMPLATES
from ontoprobe.llm.licenses import scan_licenses
from ontoprobe.llm.packing import pack_pieces
from ontoprobe.llm.quality import score_quality
from ontoprobe.llm.sharding import write_shards
from ontoprobe.llm.simhash import find_near_duplicate_groups
from ontoprobe.llm.tables import read_corpus_table, resolve_tokenizer_path
from ontoprobe.llm.token_alignment import (
    ID_PAIRS_SCHEMA,
    ArrowColumns,
    align_tokens,
    score_links,
)
from ontoprobe.llm.token_counts import count_tokens, read_piece_scores
from ontoprobe.llm.token_pieces import tokenize_into_pieces
from ontoprobe.llm.toxicity import fit_toxicity_model
from ontoprobe.operators.scratch import scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
WINDOW_WORDS = 10
NUM_SHARDS = 16
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5
SEQUENCE_TOKENS, END_ID = 2048, 0
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _concat_sorted_distinct(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the document to keep for each distinct text, loading the table as the first batch of a new digest index."""
    index = DigestIndex(spark, scratch_path(spark, "digests"))
    return index.add(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "leader.doc_id AS component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions, the positions of its base phrases, and its highest span score."""
    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(
            [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
        ),
    )
    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), TEMPLATES
    ).withColumn("base", base_spans)
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _concat_sorted_distinct(col("base.label")).alias("base_labels"),
        _concat_sorted_distinct(col("spans.label")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a bigram model trained on 90% of the documents."""
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), held_out=_assign_fold(10) == 0
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes, pre-tokens and unigram tokens in each document."""
    piece_scores = read_piece_scores(resolve_tokenizer_path(PIECE_MODEL))
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), piece_scores
    ).drop("text_key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
        ).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (size("spans") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), {WINDOW_WORDS}) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i + 1:i + n], ' ') || ' ' FOR i IN range(len(words) - n + 1)]) AS run
    FROM items WHERE n > 0),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM texts),
ahead AS (
    SELECT doc_id, pos, list(word) OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING) AS words
    FROM placed),
runs AS (SELECT doc_id, pos, n, array_to_string(words[:n], ' ') || ' ' AS run
         FROM ahead, (SELECT DISTINCT n FROM windows)),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(pos, pos + n)) AS hit
         FROM runs JOIN windows USING (n, run)),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS hit_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit_words IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of nearly equal byte size, and return a manifest of their contents."""
    shards_df = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    return shards_df.select(
        "document.doc_id",
        "size",
        crc32(null_to_empty("document.text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


# Omits the checksum column because DuckDB has no CRC-32.
SHARD_ASSIGNMENTS_SQL = f"""
WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents),
cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS} // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized)
SELECT doc_id, size, 'bytes' AS law, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       NULL::INT AS grown_shard
FROM cut
"""


def _is_quality_holdout() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the quality classifier, holding out 25% for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, and whether it meets the threshold."""
    scores_df = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = tokenize_into_pieces(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    metadata_df = pieces_df.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(metadata_df, SEQUENCE_TOKENS).select(
        "item.*", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``packed_pieces`` on the full documents table."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"))


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document, and score its links by corpus frequency."""
    metrics_schema = (
        "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING"
    )
    tokenizer_paths = resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(
        PIECE_MODEL
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_links(
        align_tokens(
            documents,
            *tokenizer_paths,
            f"{metrics_schema}, {ID_PAIRS_SCHEMA}",
            _measure_alignments,
        )
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _measure_alignments(alignment: ArrowColumns) -> ArrowColumns:
    """Return each alignment's token, group and link counts, and a digest of its groups as ``a1,a2|b1;a3|b2,b3``."""
    a_groups, b_groups = (
        alignment[name].flatten() for name in ("a_groups", "b_groups")
    )
    n_groups = alignment["a_groups"].value_lengths().to_numpy()
    group_strings = pc.binary_join_element_wise(
        *(
            pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
            for ids in (a_groups, b_groups)
        ),
        "|",
    )
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(alignment["a_groups"].offsets, group_strings), ";"
    )
    return {
        "n_a": segment_sums(a_groups.value_lengths().to_numpy(), n_groups),
        "n_b": segment_sums(b_groups.value_lengths().to_numpy(), n_groups),
        "n_groups": n_groups,
        "n_links": alignment["links"].value_lengths(),
        "groups_sha256": [
            hashlib.sha256(text).hexdigest() if text else ""
            for text in to_utf8_bytes(serialized)
        ],
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, total and labelled, that five cleaning filters remove per source in every filter order."""
    filters = {
        "A": expr("size(words) < 50"),
        "B": expr("100L * size(array_distinct(words)) < 65L * size(words)"),
        "C": expr("100L * regexp_count(text, '[A-Z]') > 5L * length(text)"),
        "D": expr("text RLIKE '[#$%&*|]'"),
        "E": LATER_COPY,
    }
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    label_flags_df = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(documents, filters, "source", label_flags_df)


# Evaluates every filter order by brute force, without using coalitions or potentials.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS runs
    FROM documents),
marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS bad FROM labels GROUP BY doc_id),
judged AS (
    SELECT part, good, bad, concat(
        if(len(runs) < 50, 'A', ''),
        if(100 * len(list_distinct(runs)) < 65 * len(runs), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS fails
    FROM texts LEFT JOIN marks USING (doc_id)),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5),
applied AS (
    SELECT *, coalesce(list_min([i FOR i IN range(1, 6) IF contains(fails, filter_order[i])]), 6) AS leaves_at
    FROM kinds, orders),
steps AS (
    SELECT part, filter_order, step::INT AS step,
           sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
           sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
           sum(if(leaves_at < step AND contains(fails, filter_order[step]), n, 0))::BIGINT AS redundant,
           sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(leaves_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(leaves_at = step AND bad, n, 0))::BIGINT AS toxic_lost
    FROM applied, range(1, 6) AS numbers(step) GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, holding out 20% of the labels for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(5).eqNullSafe(0)
    scores_df = fit_toxicity_model(documents, labels.filter(~held_out)).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
