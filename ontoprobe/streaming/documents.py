"""Streaming jobs for documents that arrive incrementally or are re-uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ontoprobe.functions.columns import fingerprint
from ontoprobe.functions.media import syntax_from_suffix
from ontoprobe.operators.inspection import ingest
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.operators.statements import TRIPLE_COLUMNS, normalize_literals
from ontoprobe.operators.versions import declared_versions, is_header_statement
from ontoprobe.sources.tables import SCHEMAS
from ontoprobe.streaming.job import StreamingJob, hash_partition

_SUMMARIES_SCHEMA = "doc_id BIGINT, triple_count BIGINT, current_version STRING, previous_version STRING"
_UPLOADS_SCHEMA = (
    "doc_id BIGINT, file_path STRING, modified_at TIMESTAMP, parsed_successfully BOOLEAN, stored_statements BIGINT, "
    "current_version STRING, message STRING, detail STRING"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['rdf_files']}, message STRING, detail STRING"


class DocumentSummaries(StreamingJob):
    """Maintains triple counts and declared versions from a stream of ``quads`` that may arrive out of order.

    Triples are deduplicated in streaming state, so counts only need to be incremented. Versions depend on
    statement positions and are recomputed from each document's few header statements.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        # Documents that arrive together tend to have nearby IDs, so partition by ID range.
        partition_expr = hash_partition(shiftright("doc_id", 12), buckets=1024)
        self._headers = self._table("headers", SCHEMAS["quads"], part=partition_expr)
        self._summaries = self._table(
            "summaries", _SUMMARIES_SCHEMA, ["doc_id"], partition_expr
        )

    def read(self) -> DataFrame:
        return self._summaries.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        roles = when(is_header_statement(), lit(["counted", "header"])).otherwise(
            lit(["counted"])
        )
        triple = when(
            expr("role = 'counted' AND g IS NULL"), fingerprint(*TRIPLE_COLUMNS)
        )
        header = when(expr("role = 'header'"), struct("stmt_pos", *TRIPLE_COLUMNS, "g"))
        return (
            normalize_literals(stream)
            .withColumn("role", explode(roles))
            .select("doc_id", triple.alias("triple"), header.alias("header"))
            .dropDuplicates()
            .selectExpr("doc_id", "triple IS NOT NULL AS is_triple", "header")
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._headers.append(
            batch.filter("header IS NOT NULL").select("doc_id", "header.*"), batch_id
        )
        count_deltas = materialize(
            batch.groupBy("doc_id").agg(count_if("is_triple").alias("added"))
        )
        versions = declared_versions(
            join_lookup(
                self._headers.read_near(count_deltas),
                count_deltas,
                "doc_id",
                "left_semi",
            )
        )
        summaries = (
            count_deltas.join(
                self._summaries.read_near(count_deltas).select(
                    "doc_id", "triple_count"
                ),
                "doc_id",
                "left",
            )
            .join(versions, "doc_id", "left")
            .withColumn("triple_count", zeroifnull("triple_count") + col("added"))
        )
        self._summaries.replace(count_deltas, summaries, batch_id)


class StatementStore(StreamingJob):
    """Stores the statements of each path's latest successfully parsed upload from a stream of ``rdf_files``.

    The state store tracks each path's latest upload, which takes precedence if it parses. The upload history table
    is read only for paths whose latest valid upload in the micro-batch is older than that.
    """

    def __init__(
        self, spark: SparkSession, path: str, contexts: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self._contexts = contexts
        partition_expr = hash_partition("file_path")
        self._uploads = self._table("uploads", _UPLOADS_SCHEMA, part=partition_expr)
        self.statements = self._table(
            "statements",
            f"file_path STRING, {SCHEMAS['quads']}",
            ["file_path"],
            partition_expr,
        )
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA)

    def read(self) -> DataFrame:
        """Return each path's latest upload ID, and the ID, statement count and version of its stored upload."""
        statement_counts = self.statements.read().groupBy("file_path").count()
        return (
            _summarize_uploads(self._uploads.read())
            .join(statement_counts, "file_path", "left")
            .select(
                "file_path",
                "newest_file_id",
                "stored_file_id",
                zeroifnull("count").alias("stored_statements"),
                "current_version",
            )
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        uploads = stream.dropDuplicates(["file_id"]).withColumns(
            {"doc_id": col("file_id"), "rdf_format": syntax_from_suffix("file_path")}
        )
        latest_ids = stream.groupBy("file_path").agg(
            expr("max(struct(modified_at, file_id)).file_id AS newest_file_id")
        )
        return uploads.unionByName(latest_ids, allowMissingColumns=True)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.filter("newest_file_id IS NULL").drop("newest_file_id")
        latest_ids = batch.filter("newest_file_id IS NOT NULL").selectExpr(
            "newest_file_id AS doc_id"
        )
        ingested = ingest(files, self._contexts)
        uploads = materialize(
            ingested.status.select(*StructType.fromDDL(_UPLOADS_SCHEMA).names)
        )
        self._uploads.append(uploads, batch_id)
        parse_errors = uploads.filter("NOT parsed_successfully").select(
            "doc_id", "message", "detail"
        )
        self.quarantine.append(files.join(parse_errors, "doc_id"), batch_id)

        candidates = _get_latest_parsed_uploads(uploads)
        late_paths = materialize(
            candidates.join(latest_ids, "doc_id", "left_anti").select("file_path")
        )
        latest_in_history = _get_latest_parsed_uploads(
            join_lookup(
                self._uploads.read_near(late_paths),
                late_paths,
                "file_path",
                "left_semi",
            )
        )
        to_upsert = materialize(
            candidates.join(
                latest_ids.union(latest_in_history.select("doc_id")),
                "doc_id",
                "left_semi",
            )
        )
        self.statements.replace(
            to_upsert, join_lookup(ingested.statements, to_upsert, "doc_id"), batch_id
        )


def _get_latest_parsed_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of the latest successfully parsed upload for each path."""
    return _summarize_uploads(uploads.filter("parsed_successfully")).selectExpr(
        "file_path", "stored_file_id AS doc_id"
    )


def _summarize_uploads(uploads: DataFrame) -> DataFrame:
    upload = struct("modified_at", "doc_id", "current_version")
    return (
        uploads.groupBy("file_path")
        .agg(
            F.max(upload).alias("newest"),
            F.max(when(col("parsed_successfully"), upload)).alias("stored"),
        )
        .selectExpr(
            "file_path",
            "newest.doc_id AS newest_file_id",
            "stored.doc_id AS stored_file_id",
            "stored.current_version",
        )
    )
