"""Repair audit failures by converting each parseable ontology to the syntaxes that its IRI fails to serve."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    left,
    lit,
    regexp_replace,
    sha2,
    struct,
    when,
)

from ontoprobe import filesystem
from ontoprobe.functions.columns import translate
from ontoprobe.functions.media import media_type, syntax_for_media_type
from ontoprobe.operators.audit import Responses, accept_header_position
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.inspection import (
    ParsedDocuments,
    ingest_staged,
    inspect_staged,
    stage_responses,
)
from ontoprobe.operators.scratch import materialize, scratch_path
from ontoprobe.readers.documents import stage_by_syntax
from ontoprobe.readers.files import read_document_files
from ontoprobe.session import overriding, get_shuffle_partitions
from ontoprobe.sinks.output import write_table
from ontoprobe.sinks.rdf_text import is_large, write_graphs
from ontoprobe.sources.folders import list_folder
from ontoprobe.storage import file_sha256, read_chunks, write_chunks

# Conventional file extension for each output syntax.
EXTENSION_BY_FORMAT = {
    "xml": "rdf",
    "turtle": "ttl",
    "json-ld": "jsonld",
    "nt": "nt",
    "n3": "n3",
}


class RepairResult(NamedTuple):
    index: DataFrame
    """``iri, accept_header, source_accept, triple_count``, plus either a ``file_name`` or a failure ``reason``."""
    retired: DataFrame
    """The ``file_name`` of every file that is not in the index, such as repairs that are no longer needed."""


def fill_missing_syntaxes(
    responses: Responses, output: str, contexts: DataFrame | None = None
) -> RepairResult:
    """Write ``output/files``, ``output/index`` and ``output/retired`` for the responses to distinct IRIs.

    An IRI's source is its first response that parses. For each response that fails to parse or has a different media
    type than requested, the source's default graph is written to a file. Each conversion is run and validated once,
    even if several IRIs share it, and is published only if re-parsing it gives the same triple count. Tables and files
    from a previous run are overwritten; files that are not rewritten are listed as retired but never deleted.
    """
    spark = responses.probes.sparkSession
    parsed = ingest_staged(
        *stage_responses(responses.documents, responses.reached), contexts
    )
    missing = materialize(
        _find_missing_syntaxes(
            responses.probes.join(
                parsed.status.drop("rdf_format"), "exchange_id", "left"
            )
        )
    )

    conversions = missing.select("doc_id", "rdf_format", "triple_count").distinct()
    conversions = materialize(
        conversions.withColumn("file_path", _file_name(F.hex("doc_id")))
    )
    triples = _materialize_source_triples(parsed, conversions)
    drafts, rejected = write_graphs(
        triples, conversions, scratch_path(spark, "drafts"), col("in_large_graph")
    )
    validation_results = _validate_drafts(materialize(drafts)).unionByName(
        rejected, allowMissingColumns=True
    )

    repairs = missing.join(
        validation_results.select("doc_id", "rdf_format", "uri", "reason"),
        ["doc_id", "rdf_format"],
    )
    repairs = materialize(
        repairs.withColumn(
            "file_name", when(isnull("reason"), _file_name(_file_stem(col("iri"))))
        )
    )
    folder = filesystem.qualified_path(spark, f"{output}/files")
    _publish_repairs(repairs.filter("reason IS NULL"), folder)
    index_rows = repairs.select(
        "iri", "accept_header", "source_accept", "triple_count", "file_name", "reason"
    )
    index = write_table(index_rows, f"{output}/index")

    indexed_files = index.select("file_name")
    existing_files = (
        list_folder(spark, folder).select("file_path")
        if filesystem.exists(spark, folder)
        else indexed_files.limit(0)
    )
    return RepairResult(
        index,
        write_table(
            existing_files.toDF("file_name").subtract(indexed_files),
            f"{output}/retired",
        ),
    )


def _find_missing_syntaxes(probes: DataFrame) -> DataFrame:
    """Return the probes that need repair, each with its requested ``rdf_format`` and its IRI's source document."""
    source = struct(
        accept_header_position(),
        col("accept_header").alias("source_accept"),
        "doc_id",
        "triple_count",
    )
    # Each IRI has one probe per media type, so the window partitions stay small.
    first_parsed = F.min(when(col("parsed_successfully"), source)).over(
        Window.partitionBy("iri")
    )
    is_served = col("parsed_successfully") & (
        media_type("content_type") == col("accept_header")
    )
    return (
        probes.filter("iri IS NOT NULL")
        .withColumns(
            {
                "source": first_parsed,
                "rdf_format": syntax_for_media_type(col("accept_header")),
            }
        )
        .filter(isnotnull("source") & ~is_served.eqNullSafe(True))
        .select(
            "iri",
            "accept_header",
            "rdf_format",
            "source.source_accept",
            "source.doc_id",
            "source.triple_count",
        )
    )


def _materialize_source_triples(
    parsed: ParsedDocuments, conversions: DataFrame
) -> DataFrame:
    """Materialize the source triples, partitioned by ``in_large_graph`` so large graphs can be read separately."""
    sources = conversions.withColumn("in_large_graph", is_large("triple_count"))
    triples = parsed.statements(sources, "in_large_graph").filter("g IS NULL")
    # With more concurrent writers than partition directories, tasks stream rows out instead of sorting them first.
    with overriding(
        conversions.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        return materialize(triples, partition_by=["in_large_graph"])


def _validate_drafts(drafts: DataFrame) -> DataFrame:
    """Parse each draft and add a rejection ``reason``, which is null if the draft can be published."""
    files = drafts.selectExpr(
        "file_path AS doc_id", "rdf_format", "uri AS base_iri", "uri", "size"
    )
    documents = drafts.selectExpr(
        "struct(*) AS draft", "file_path AS doc_id", "rdf_format"
    )
    count_mismatch_message = format_string(
        "the file would hold %d triples", "triple_count"
    )
    reason = coalesce(
        concat(lit("the file would not parse: "), "detail"),
        when(col("triple_count") != col("draft.triple_count"), count_mismatch_message),
    )
    return inspect_staged(
        documents, stage_by_syntax(read_document_files(files))
    ).select("draft.*", reason.alias("reason"))


def _publish_repairs(repairs: DataFrame, folder: str) -> None:
    def copy_and_verify(draft_uri: str, file_name: str) -> list[tuple]:
        size = write_chunks(f"{folder}/{file_name}", read_chunks(draft_uri))
        if file_sha256(f"{folder}/{file_name}") != file_sha256(draft_uri):
            raise OSError(f"{folder}/{file_name} does not read back as it was written.")
        return [(size,)]

    repartitioned = repairs.repartition(
        get_shuffle_partitions(repairs.sparkSession), "file_name"
    )
    flat_map(
        repartitioned, [], copy_and_verify, ["uri", "file_name"], "size BIGINT"
    ).write.format("noop").mode("append").save()


def _file_stem(iri: Column) -> Column:
    """Build a human-readable slug from the IRI, with a hash suffix for uniqueness."""
    slug = regexp_replace(regexp_replace(iri, r"\A\w+://", ""), "[^A-Za-z0-9]+", "-")
    return concat(left(slug, lit(80)), lit("-"), left(sha2(iri, 256), lit(32)))


def _file_name(stem: Column) -> Column:
    return concat(stem, lit("."), translate(col("rdf_format"), EXTENSION_BY_FORMAT))
