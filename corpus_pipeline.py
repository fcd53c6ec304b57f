"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. The four filter stages accept any additional columns and
preserve the input schema; the last stage returns one row per packed chunk. Null text is treated as an empty string.
Rows with a null or duplicate id are distinguished by their text, and rows with the same id and text are deduplicated
in the second stage. Very long texts are filtered in full and split only for packing. Empty input produces empty
output. See the operators' docstrings for tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.llm import queries
from ontoprobe.llm.decontamination import drop_contaminated
from ontoprobe.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from ontoprobe.llm.quality import drop_low_quality
from ontoprobe.llm.simhash import drop_near_duplicates
from ontoprobe.llm.tables import read_corpus_table
from ontoprobe.operators.scratch import materialize, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset of ``docs``."""
    return drop_low_quality(
        docs, queries.training_labels(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, scratch_path(spark, "digests"))
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that shares a word n-gram with the benchmark."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
