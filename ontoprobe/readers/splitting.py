"""Split large RDF/XML, Turtle and JSON-LD files into independently parsed parts, so that no task reads a whole file.

A task that starts mid-file cannot know whether it is inside a string or a comment. It therefore lexes its split once
for every possible start state, and a prefix scan over those few results selects the correct one, as in Hillis and
Steele, "Data Parallel Algorithms" (1986). This gives each split its first safe boundary. A second pass scans the parts
between boundaries for the context that later parts inherit. Windows here have at most one row per split of a file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    length,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.scratch import materialize
from ontoprobe.readers.helpers import json_parts, turtle_parts, xml_parts
from ontoprobe.readers.turtle import STATEMENTS_PER_CHUNK
from ontoprobe.sources.folders import Splits, compute_splits

# Every part of a JSON-LD file repeats the envelope around its nodes, which is mostly the JSON-LD context.
_MAX_FRAME_BYTES = 16 << 20


def split_rdfxml(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files (``doc_id, base_iri, uri, size``) into one row per group of top-level nodes, with ``skipped`` and ``part``.

    A boundary is a start tag where the prefix sum of the nesting depth is 1. Each part is wrapped in the file's own
    prolog and an end tag, and records its line, its column and the first ``rdf:ID`` already used by an earlier part.
    The statements and the first error therefore match those of the whole file. A file for which
    ``xml_parts.read_frame`` finds no envelope yields one row with a null ``part``.
    """
    envelopes = materialize(
        flat_map(
            files,
            files.columns,
            xml_parts.read_frame,
            ["uri"],
            f"frame {xml_parts.ENVELOPE_SCHEMA}",
        )
    )
    splits = compute_splits(envelopes.filter("frame IS NOT NULL"), split_bytes)
    lexed = _lex_splits(splits, xml_parts.lex_split, xml_parts.OUTCOME, "frame")
    depth = 1 + _exclusive_prefix_sum("deeper_by")
    boundary = when(col("start") == 0, col("frame.text_start")).otherwise(
        get("start_tags", (depth - 1).cast("int"))
    )

    def build_part(line: Column, column: Column, duplicate_id: Column) -> Column:
        return struct(
            "frame.encoding",
            expr("if(start = frame.text_start, '', frame.opening) AS opening"),
            expr("if(end = size, '', frame.closing) AS closing"),
            "start",
            "end",
            line.cast("bigint").alias("line"),
            column.cast("bigint").alias("column"),
            duplicate_id.cast("string").alias("taken_id"),
        )

    parts = _align_splits_to_boundaries(boundary, lexed, splits)
    initial_parts = parts.withColumn("part", build_part(lit(0), lit(0), lit(None)))
    arg_cols = ["base_iri", "uri", "part"]
    part_metadata = materialize(
        flat_map(
            initial_parts,
            parts.columns,
            xml_parts.outline_part,
            arg_cols,
            xml_parts.OUTLINE,
        )
    )
    ids = part_metadata.select("doc_id", "start", posexplode("ids").alias("pos", "id"))
    duplicate_ids = ids.withColumn(
        "first", F.min("start").over(Window.partitionBy("doc_id", "id"))
    ).filter("start > first")
    first_duplicates = duplicate_ids.groupBy("doc_id", "start").agg(
        min_by("id", "pos").alias("taken_id")
    )
    parts_with_offsets = (
        part_metadata.drop("ids")
        .join(first_duplicates, ["doc_id", "start"], "left")
        .withColumns(
            {
                "skipped": _exclusive_prefix_sum("elements"),
                "last_line": F.sum("lines").over(_document_window()),
            }
        )
        .withColumn("last_column", F.sum("tail").over(_document_window("last_line")))
        .withColumn("column", lag("last_column", default=0).over(_document_window()))
        .withColumn(
            "part",
            build_part(expr("last_line - lines"), col("column"), col("taken_id")),
        )
    )
    unsplit_files = envelopes.filter("frame IS NULL").selectExpr(
        *files.columns, "0L", "NULL"
    )
    return (
        parts_with_offsets.select(*files.columns, "skipped", "part")
        .union(unsplit_files)
        .repartition(splits.tasks, "doc_id", "skipped")
    )


def split_turtle(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files (``doc_id, uri, size``) into one row per group of statements, with ``skipped`` and ``body``.

    A boundary follows a period outside strings, IRIs and comments. Each body is prefixed with the directives it needs
    from earlier parts, so it parses as a standalone document. ``skipped`` reserves chunk numbers for earlier parts.
    """
    splits = compute_splits(files, split_bytes)
    lexed = _lex_splits(splits, turtle_parts.lex_split, turtle_parts.OUTCOME)
    # An unterminated string invalidates the rest of the file, which then only needs UTF-8 validation.
    in_unterminated_string = bool_and("all_in_string").over(
        Window.partitionBy("doc_id").orderBy(desc("start"))
    )
    boundary = (
        when(col("start") == 0, 0)
        .when(in_unterminated_string, col("first_byte"))
        .otherwise(col("first_stop"))
    )
    parts = _align_splits_to_boundaries(boundary, lexed, splits)
    range_cols = ["uri", "start", "end"]
    part_metadata = materialize(
        flat_map(
            parts,
            parts.columns,
            turtle_parts.outline_part,
            range_cols,
            turtle_parts.OUTLINE_SCHEMA,
        )
    )

    chunk_counts = part_metadata.selectExpr(
        *parts.columns,
        f"directives + full_stops DIV {STATEMENTS_PER_CHUNK} + 2 AS pieces",
    )
    parts_with_offsets = chunk_counts.withColumn(
        "skipped", _exclusive_prefix_sum("pieces")
    )
    parts_with_preambles = parts_with_offsets.join(
        _resolve_inherited_directives(part_metadata), ["doc_id", "start"], "left"
    )
    repartitioned = parts_with_preambles.repartition(splits.tasks, "doc_id", "skipped")
    return flat_map(
        repartitioned,
        [*files.columns, "skipped"],
        turtle_parts.read_part,
        [*range_cols, "preamble"],
        "body BINARY",
    )


def split_jsonld(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files (``doc_id, uri, size``) into one row per group of nodes, with the bytes ``skipped`` and a ``body``.

    A boundary is a comma in the node array. That array is either the document itself, or the ``@graph`` of its only
    object, provided the object has at most a context and an id before or after it. Each body wraps some of the nodes
    in that envelope, so it parses as a standalone document. An offset in the body plus ``skipped`` is the offset in
    the file. A file with any other structure is not read here and yields one row with its URI in ``stored_at``.
    """
    splits = compute_splits(files, split_bytes)
    lexed = _lex_splits(
        splits, json_parts.lex_split, json_parts.SCAN_RESULT_SCHEMA
    ).withColumn("depth", _exclusive_prefix_sum("deeper_by"))
    delimiters = lexed.select(*files.columns, "depth", inline("marks")).withColumn(
        "level", expr("depth + level")
    )
    commas = materialize(
        _match_commas_to_arrays(
            delimiters.filter(col("level").between(1, json_parts.MAX_DEPTH))
        )
    )

    array_cols = ["level", "opened_at", "closed_at"]
    comma_counts = commas.groupBy(*files.columns, *array_cols).count()
    longest_arrays = (
        comma_counts.groupBy(*files.columns)
        .agg(F.max(struct("count", *array_cols)).alias("most"))
        .select("*", "most.*")
    )
    candidate_arrays = longest_arrays.filter(
        f"opened_at + size - coalesce(closed_at, size) <= {_MAX_FRAME_BYTES}"
    )
    passthrough_cols = [*files.columns, "opened_at"]
    output_schema = "head BINARY, tail BINARY"
    envelopes = materialize(
        flat_map(
            candidate_arrays,
            passthrough_cols,
            json_parts.read_frame,
            ["uri", "size", *array_cols],
            output_schema,
        )
    )

    skipped_expr = (
        f"at - opened_at - 1 - {len(json_parts.OTHER_ITEMS_PLACEHOLDER)} AS skipped"
    )
    comma_boundaries = commas.selectExpr(
        "doc_id", "opened_at", "at AS start", skipped_expr
    ).filter("skipped > 0")
    boundaries = comma_boundaries.union(
        envelopes.selectExpr("doc_id", "opened_at", "0L", "0L")
    )
    byte_ranges = boundaries.withColumn(
        "end", lead("start").over(_document_window("opened_at"))
    ).join(envelopes, ["doc_id", "opened_at"])
    repartitioned = byte_ranges.withColumn("end", coalesce("end", "size")).repartition(
        splits.tasks, "doc_id", "skipped"
    )
    arg_cols = ["uri", "size", "start", "end", "head", "tail"]
    bodies = flat_map(
        repartitioned,
        [*files.columns, "skipped"],
        json_parts.read_part,
        arg_cols,
        "body BINARY",
    )
    unsplit_files = files.join(envelopes.select("doc_id"), "doc_id", "left_anti")
    return bodies.unionByName(
        unsplit_files.selectExpr("*", "0L AS skipped", "uri AS stored_at"),
        allowMissingColumns=True,
    )


def _match_commas_to_arrays(delimiters: DataFrame) -> DataFrame:
    """Return array commas with ``opened_at`` and ``closed_at``, the nearest same-level brackets across all splits."""
    level_window = Window.partitionBy("doc_id", "level")
    last_bracket = last(
        when(col("mark") != ",", struct("mark", "at")), ignorenulls=True
    )
    prev_bracket = last_bracket.over(level_window.orderBy("at"))
    next_bracket = last_bracket.over(level_window.orderBy(desc("at")))
    commas = delimiters.withColumns(
        {"before": prev_bracket, "after": next_bracket}
    ).filter("mark = ',' AND before.mark = '['")
    return commas.selectExpr(
        "*", "before.at AS opened_at", "after.at AS closed_at"
    ).drop("before", "after")


def _lex_splits(
    splits: Splits, lex_split: Callable, result_schema: str, *extra_arg_cols: str
) -> DataFrame:
    """Run ``lex_split`` on each split and add the ``result_schema`` fields for the split's actual start state."""
    split_rows = splits.spread
    output_schema = f"outcomes ARRAY<STRUCT<end_state INT, {result_schema}>>"
    lexed = materialize(
        flat_map(
            split_rows,
            split_rows.columns,
            lex_split,
            ["uri", "start", "end", *extra_arg_cols],
            output_schema,
        )
    )
    # "leads_to" maps the state before a range of splits to the state after it. Each step doubles that range.
    lexed = lexed.withColumn("leads_to", col("outcomes.end_state"))
    for step in range((splits.most_per_file - 1).bit_length()):
        lexed = lexed.withColumn(
            "earlier", lag("leads_to", 1 << step).over(_document_window())
        )
        lexed = lexed.withColumn(
            "leads_to",
            expr("coalesce(transform(earlier, state -> leads_to[state]), leads_to)"),
        )
    lexed = lexed.withColumn(
        "state", lag(col("leads_to")[0], default=0).over(_document_window())
    )
    return lexed.withColumn("outcome", expr("outcomes[state]")).select(
        *split_rows.columns, "outcome.*"
    )


def _align_splits_to_boundaries(
    boundary: Column, lexed: DataFrame, splits: Splits
) -> DataFrame:
    """Align ``start`` and ``end`` to consecutive boundaries. A split without one is merged into the previous part."""
    boundaries = lexed.withColumn("cut", boundary).filter("cut IS NOT NULL")
    parts = boundaries.withColumns(
        {
            "start": col("cut"),
            "end": coalesce(lead("cut").over(_document_window()), "size"),
        }
    )
    return (
        parts.filter("start < end")
        .select(*splits.rows.columns)
        .repartition(splits.tasks, "doc_id", "start")
    )


def _resolve_inherited_directives(part_metadata: DataFrame) -> DataFrame:
    """Return the directives each part inherits, using an as-of join of the prefixes it may use to their declarations.

    The base is treated as the empty prefix. For a relative declaration, ``needs`` also includes the preceding bases.
    """
    bases = (
        part_metadata.selectExpr(
            "doc_id",
            "start",
            "get(filter(declarations, d -> d.prefix = ''), 0) AS base",
        )
        .withColumn(
            "absolute_bases", count_if(~col("base.inherits")).over(_document_window())
        )
        .withColumn(
            "chain",
            flatten(
                collect_list("base.needs").over(_document_window("absolute_bases"))
            ),
        )
        .select(
            "doc_id",
            "start",
            coalesce(lag("chain").over(_document_window()), array()).alias("bases"),
        )
    )
    declarations = part_metadata.select("doc_id", "start", inline("declarations"))
    resolved_declarations = declarations.join(bases, ["doc_id", "start"]).selectExpr(
        "doc_id",
        "start",
        "prefix",
        "if(inherits, concat(bases, needs), needs) AS needs",
    )
    # A name can follow the previous token without whitespace, so any suffix of it may be the namespace prefix.
    prefix_lengths = declarations.groupBy("doc_id").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    prefix_usages = (
        part_metadata.join(materialize(prefix_lengths), "doc_id")
        .select(
            "doc_id",
            "start",
            "lengths",
            explode(array_append("names", "")).alias("name"),
        )
        .selectExpr(
            "doc_id",
            "start",
            "explode(transform(lengths, n -> right(name, n))) AS prefix",
        )
        .distinct()
    )
    usages_first_window = Window.partitionBy("doc_id", "prefix").orderBy(
        "start", isnotnull("needs")
    )
    combined = resolved_declarations.unionByName(
        prefix_usages, allowMissingColumns=True
    )
    matched_usages = combined.withColumn(
        "in_force", last("needs", ignorenulls=True).over(usages_first_window)
    ).filter("needs IS NULL")
    directives = sort_array(array_distinct(flatten(collect_list("in_force"))))
    return matched_usages.groupBy("doc_id", "start").agg(
        array_join(directives["text"], "").alias("preamble")
    )


def _document_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy("doc_id", *partition_cols).orderBy("start")


def _exclusive_prefix_sum(col_name: str) -> Column:
    return F.sum(col_name).over(_document_window()) - col(col_name)
