"""Load RDF files of any size as reader input rows, without requiring a file to fit in a single row."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from ontoprobe.operators.flat_map import flat_map
from ontoprobe.readers import jsonld, lines, rdfxml, turtle
from ontoprobe.readers.splitting import split_jsonld, split_rdfxml, split_turtle
from ontoprobe.session import get_shuffle_partitions
from ontoprobe.sources import folders
from ontoprobe.storage import read_chunks


def read_document_files(files: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Replace ``uri`` and ``size`` in a materialized ``doc_id, rdf_format, base_iri`` table with reader input columns.

    A file larger than ``split_bytes`` is split into rows that are parsed independently; the first has ``skipped`` = 0.
    XML parts and large unsplittable files are referenced by ``stored_at`` instead of being loaded. Files with an
    unknown syntax are not read.
    """
    split_bytes = split_bytes or folders.SPLIT_BYTES

    def read_unsplit_file(rdf_format: str | None, uri: str, size: int) -> list[tuple]:
        return [
            (
                (0, uri, None)
                if rdf_format is None or size > split_bytes
                else (0, None, b"".join(read_chunks(uri)))
            )
        ]

    readers = lines, rdfxml, turtle, jsonld
    is_lines, is_xml, is_turtle, is_json = (
        col("rdf_format").isin(*reader.SYNTAXES) for reader in readers
    )
    is_large = col("size") > split_bytes
    unsplit_files = files.filter(
        ~(is_lines | is_large & (is_xml | is_turtle | is_json)).eqNullSafe(True)
    )
    repartitioned_files = unsplit_files.repartition(
        get_shuffle_partitions(files.sparkSession), "uri"
    )
    output_schema = "skipped BIGINT, stored_at STRING, body BINARY"
    # Prefix later blocks with a space so that a mid-file byte-order mark is not mistaken for a leading one.
    padded_body = expr("if(skipped = 0, body, concat(X'20', body))")
    dfs = [
        flat_map(
            repartitioned_files,
            files.columns,
            read_unsplit_file,
            ["rdf_format", "uri", "size"],
            output_schema,
        ),
        folders.read_line_blocks(files.filter(is_lines), split_bytes).withColumn(
            "body", padded_body
        ),
    ]
    has_large_xml, has_large_turtle, has_large_json = (
        files.filter(is_large)
        .select(*map(bool_or, (is_xml, is_turtle, is_json)))
        .first()
    )
    if has_large_xml:
        dfs.append(
            split_rdfxml(files.filter(is_large & is_xml), split_bytes).withColumn(
                "stored_at", col("uri")
            )
        )
    if has_large_turtle:
        dfs.append(split_turtle(files.filter(is_large & is_turtle), split_bytes))
    if has_large_json:
        dfs.append(split_jsonld(files.filter(is_large & is_json), split_bytes))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).drop(
        "uri", "size"
    )
