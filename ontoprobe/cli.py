"""Command-line interface. Run with ``python -m ontoprobe <command>`` or through ``spark-submit``."""

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ontoprobe.functions.media import served_syntax
from ontoprobe.jobs import (
    audit_files,
    context_fetch,
    csv_folder,
    host_reports,
    rdf_folder,
    syntax_repair,
)
from ontoprobe.jobs.summary_store import SummaryStore
from ontoprobe.operators.audit import (
    live_auditor,
    fetch_live_responses,
    recorded_auditor,
    recorded_responses,
    unknown_format_as_error,
)
from ontoprobe.operators.inspection import inspect_responses
from ontoprobe.operators.iri_list import clean_iris
from ontoprobe.operators.redirects import RecordedWeb
from ontoprobe.session import build_session
from ontoprobe.sinks.output import write_table
from ontoprobe.sources.tables import SCHEMAS
from ontoprobe.sources.text_files import read_numbered_lines
from ontoprobe.sources.web import record_traffic


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    master = options.pop("master")
    checkpoint_dir = options.pop("checkpoint_dir")
    handler(
        build_session(
            master, {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else None
        ),
        **options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ontoprobe", description="Audit published ontologies with Spark."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--checkpoint-dir",
        help="shared folder for intermediate tables, if the cluster names none",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    audit = add_command(
        "audit", _audit, "audit a list of IRIs into a CSV", "list_path", "csv_path"
    )
    audit.add_argument("--report", help="also render the CSV as Markdown here")
    audit.add_argument(
        "--summaries",
        help="keep what parsing finds in this folder, and parse only what is new to it",
    )
    audit.add_argument(
        "--unknown-as-error",
        action="store_true",
        help="report unknown formats as older audit files do",
    )
    report = add_command(
        "report",
        audit_files.csv_to_markdown,
        "render a CSV as Markdown",
        "csv_path",
        "report_path",
    )
    add_command(
        "report-folder",
        csv_folder.report_csv_folder,
        "render every CSV of a folder",
        "folder",
        "output",
    )
    add_command(
        "combine",
        csv_folder.combine_audit_csvs,
        "load a folder of audit CSVs into one table",
        "folder",
        "output",
    )
    ingest = add_command(
        "ingest",
        _run_ingest,
        "load a folder of RDF files into a statement table",
        "folder",
        "output",
    )
    dumps = add_command(
        "load-dumps",
        rdf_folder.load_dumps,
        "load N-Triples and N-Quads leniently",
        "folder",
        "output",
    )
    add_command(
        "fetch-contexts",
        _run_fetch_contexts,
        "fetch the JSON-LD contexts that a list needs",
        "list_path",
        "output",
    )
    add_command(
        "record",
        _run_record,
        "request a list and keep every hop as a table of exchanges",
        "list_path",
        "output",
    )
    repair = add_command(
        "repair",
        _run_repair,
        "write the syntaxes that the listed IRIs fail to serve",
        "list_path",
        "output",
    )
    add_command(
        "host-reports",
        _run_host_reports,
        "write a CSV and a report per host from an audit log",
        "log_path",
        "folder",
    )
    add_command(
        "plan",
        _run_plan,
        "run a query such as history.outage_spans into a Parquet table",
        "name",
        "data_dir",
        "output",
    )
    for subparser in (audit, repair):
        subparser.add_argument(
            "--recorded",
            help="answer from this Parquet table of exchanges instead of the network",
        )
    for subparser in (audit, repair, ingest):
        subparser.add_argument(
            "--contexts",
            help="Parquet table of the remote JSON-LD contexts that may be used",
        )
    for subparser in (ingest, dumps):
        subparser.add_argument(
            "--unpack",
            action="store_true",
            help="also load packed files, such as dump.nq.gz",
        )
    for subparser in (audit, report):
        subparser.add_argument(
            "--single-file",
            action="store_true",
            help="write files, not folders of parts",
        )
    return parser


def _table(spark: SparkSession, name: str, path: str | None) -> DataFrame | None:
    return spark.read.schema(SCHEMAS[name]).parquet(path) if path else None


def _audit(
    spark,
    list_path,
    csv_path,
    report,
    recorded,
    contexts,
    summaries,
    unknown_as_error,
    single_file,
) -> None:
    inspect = SummaryStore(spark, summaries).inspect if summaries else inspect_responses
    parse_args = _table(spark, "jsonld_contexts", contexts), inspect
    auditor = (
        recorded_auditor(_table(spark, "exchanges", recorded), *parse_args)
        if recorded
        else live_auditor(*parse_args)
    )

    def audit(iris: DataFrame) -> DataFrame:
        return (
            unknown_format_as_error(auditor(iris))
            if unknown_as_error
            else auditor(iris)
        )

    audit_files.audit_file(spark, list_path, csv_path, audit, single_file)
    if report:
        audit_files.csv_to_markdown(spark, csv_path, report, single_file)


def _run_ingest(spark, folder, output, contexts, unpack) -> None:
    rdf_folder.ingest_folder(
        spark, folder, output, _table(spark, "jsonld_contexts", contexts), unpack=unpack
    )


def _run_fetch_contexts(spark, list_path, output) -> None:
    responses = fetch_live_responses(
        clean_iris(read_numbered_lines(spark, list_path))
    ).documents
    jsonld_responses = responses.filter(served_syntax("content_type") == "json-ld")
    documents = jsonld_responses.selectExpr(
        "exchange_id AS doc_id", "url AS base_iri", "body", "uri AS stored_at"
    )
    context_fetch.fetch_contexts(documents, context_fetch.live_source(), output)


def _run_record(spark, list_path, output) -> None:
    write_table(
        record_traffic(clean_iris(read_numbered_lines(spark, list_path))), output
    )


def _run_repair(spark, list_path, output, recorded, contexts) -> None:
    iris = clean_iris(read_numbered_lines(spark, list_path)).select("iri").distinct()
    exchanges = _table(spark, "exchanges", recorded)
    responses = (
        recorded_responses(iris, RecordedWeb(exchanges))
        if recorded
        else fetch_live_responses(iris)
    )
    syntax_repair.fill_missing_syntaxes(
        responses, output, _table(spark, "jsonld_contexts", contexts)
    )


def _run_host_reports(spark, log_path, folder) -> None:
    host_reports.publish_host_reports(_table(spark, "audit_log", log_path), folder)


def _run_plan(spark, name, data_dir, output) -> None:
    module_name, _, function_name = name.partition(".")
    try:
        plan = getattr(
            importlib.import_module(f"ontoprobe.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise SystemExit(f"There is no plan {name}: {error}") from None
    write_table(plan(spark, data_dir), output)
