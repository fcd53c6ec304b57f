"""Clean and validate the list of IRIs to audit, and expand it into requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from ontoprobe.functions.text import has_whitespace, strip
from ontoprobe.functions.urls import host_of
from ontoprobe.operators.joins import join_lookup
from ontoprobe.vocabulary import ACCEPT_HEADERS


def clean_iris(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and ``iri`` for each non-blank ``line_text``, without validating or deduplicating."""
    return lines.select("line_no", strip("line_text").alias("iri")).filter("iri != ''")


def deduplicate_iris(iris: DataFrame) -> DataFrame:
    """Return each distinct ``iri`` with the ``line_no`` of its first occurrence."""
    return iris.groupBy("iri").agg(F.min("line_no").alias("line_no"))


def check_iri_list(iris: DataFrame) -> DataFrame:
    """Flag lines that are ``not_http``, have an ``inner_space`` or are ``repeated``."""
    first_occurrences = deduplicate_iris(iris).withColumnRenamed(
        "line_no", "first_line_no"
    )
    problem = (
        when(col("host") == "", "not_http")
        .when(has_whitespace("iri"), "inner_space")
        .when(col("line_no") != col("first_line_no"), "repeated")
    )
    iris_with_host = join_lookup(iris, first_occurrences, "iri").withColumn(
        "host", host_of("iri")
    )
    return iris_with_host.select(
        "line_no", "iri", "host", "first_line_no", problem.alias("problem")
    )


def expand_probes(iris: DataFrame) -> DataFrame:
    """Explode each input row into one row, or *probe*, per ``accept_header``."""
    return iris.withColumn("accept_header", explode(lit(list(ACCEPT_HEADERS))))
