"""Load folders of RDF files into statement tables, inferring each file's syntax from its suffix.

With ``unpack``, a compression suffix may follow, as in ``dump.nq.gz``. Corrupt files are reported and never
partially loaded.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    left,
    length,
    lit,
    replace,
    sort_array,
    url_encode,
    when,
)

from ontoprobe.functions.columns import null_string
from ontoprobe.functions.media import syntax_from_suffix
from ontoprobe.operators.inspection import PARSE_ERROR, IngestResult, ingest
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS
from ontoprobe.readers import lines
from ontoprobe.readers.documents import SYNTAXES, with_term_kinds
from ontoprobe.readers.files import read_document_files
from ontoprobe.sinks.output import write_table
from ontoprobe.sources.folders import list_folder, read_file_lines
from ontoprobe.sources.packed_files import get_compression_suffix, decompress_files


class LoadedDumps(NamedTuple):
    statements: DataFrame
    quarantine: DataFrame
    summary: DataFrame
    """``file_path, good_lines, bad_lines, bad_line_nos`` for every dump, including empty ones."""


def ingest_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    contexts: DataFrame | None = None,
    bases: DataFrame | None = None,
    split_bytes: int | None = None,
    unpack: bool = False,
) -> IngestResult:
    """Load files of any size in mixed syntaxes, all-or-nothing per file. ``doc_id`` is the file's relative path.

    Writes ``statements``, ``status`` and ``quarantine`` under ``output``, overwriting any previous load.
    ``bases`` maps each ``file_path`` to the ``base_iri`` it was published at; the default is the file's own URI.
    Files larger than ``split_bytes`` are parsed by multiple tasks, which does not affect the result.
    """
    files = _list_rdf_files(spark, folder, SYNTAXES, unpack)
    files_with_base = (
        files.withColumn("base_iri", null_string())
        if bases is None
        else files.join(bases, "file_path", "left")
    )
    documents = files_with_base.select(
        col("file_path").alias("doc_id"),
        "rdf_format",
        coalesce("base_iri", _escape_path(col("listed_as"))).alias("base_iri"),
        "uri",
        "size",
        "damage",
    )
    ingested = ingest(
        read_document_files(
            documents.filter("damage IS NULL").drop("damage"), split_bytes
        ),
        contexts,
    )
    failure_status = {
        "parsed_successfully": False,
        "triple_count": 0,
        "message": PARSE_ERROR,
        "stored_statements": 0,
    }
    corrupt_files = (
        documents.filter("damage IS NOT NULL")
        .drop("uri", "size")
        .withColumnRenamed("damage", "detail")
    )
    corrupt_files = corrupt_files.withColumns(
        {name: lit(value) for name, value in failure_status.items()}
    )

    statements = write_table(ingested.statements, f"{output}/statements")
    status = write_table(
        ingested.status.unionByName(corrupt_files, allowMissingColumns=True),
        f"{output}/status",
    )
    write_table(
        status.filter("NOT parsed_successfully").select("doc_id", "message", "detail"),
        f"{output}/quarantine",
    )
    return IngestResult(statements, status)


def _list_rdf_files(
    spark: SparkSession, folder: str, syntaxes: Collection[str], unpack: bool
) -> DataFrame:
    """Return ``list_folder`` plus ``rdf_format``, ``damage`` and ``listed_as``, the URI before decompression.

    Files that match none of ``syntaxes`` have a null format and are not decompressed.
    """
    path = col("file_path")
    if unpack:
        path = left(path, length(path) - length(get_compression_suffix(path)))
    syntax = syntax_from_suffix(path)
    metadata_cols = {
        "rdf_format": when(syntax.isin(*syntaxes), syntax),
        "listed_as": col("uri"),
    }
    files = list_folder(spark, folder).withColumns(metadata_cols)
    if not unpack:
        return files.withColumn("damage", null_string())
    decompressed = decompress_files(files.filter("rdf_format IS NOT NULL"))
    return decompressed.unionByName(
        files.filter("rdf_format IS NULL"), allowMissingColumns=True
    )


def _escape_path(path: Column) -> Column:
    escaped = url_encode(path)
    for encoded, replacement in {"%2F": "/", "%3A": ":", "+": "%20"}.items():
        escaped = replace(escaped, lit(encoded), lit(replacement))
    return escaped


def load_dumps(
    spark: SparkSession, folder: str, output: str, unpack: bool = False
) -> LoadedDumps:
    """Load N-Triples and N-Quads files of any size in splits, tolerating malformed lines.

    Valid lines go to ``output/statements``. Malformed lines go to ``output/quarantine`` with their line number and
    raw bytes. A file that cannot be decompressed is reported as a single bad line with line number 0.
    """
    dumps = _list_rdf_files(spark, folder, lines.SYNTAXES, unpack).filter(
        "rdf_format IS NOT NULL"
    )
    readable_files = dumps.filter("damage IS NULL").drop("damage", "listed_as")
    numbered_lines = read_file_lines(readable_files).withColumn(
        "line_text", expr("try_validate_utf8(string(content))")
    )
    parsed = lines.parse_lines(numbered_lines)
    validated = materialize(
        with_term_kinds(parsed).select(
            "file_path",
            "line_no",
            *TRIPLE_COLUMNS,
            "g",
            "error",
            expr("if(error IS NULL, NULL, content) AS content"),
        )
    )
    statements = write_table(
        validated.filter("error IS NULL").drop("error", "content"),
        f"{output}/statements",
    )
    corrupt_files = dumps.filter("damage IS NOT NULL").selectExpr(
        "file_path", "0L", "damage", "NULL"
    )
    bad_lines = (
        validated.filter("error IS NOT NULL")
        .drop(*TRIPLE_COLUMNS, "g")
        .union(corrupt_files)
    )
    quarantine = write_table(bad_lines, f"{output}/quarantine")

    summary = (
        statements.selectExpr("file_path", "line_no AS good", "NULL AS bad")
        .union(quarantine.selectExpr("file_path", "NULL", "line_no"))
        .union(dumps.selectExpr("file_path", "NULL", "NULL"))
        .groupBy("file_path")
        .agg(
            count("good").alias("good_lines"),
            count("bad").alias("bad_lines"),
            sort_array(collect_list("bad")).alias("bad_line_nos"),
        )
    )
    return LoadedDumps(statements, quarantine, summary)
