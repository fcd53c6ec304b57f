"""Read plain text files in splits and assign line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from ontoprobe.functions.text import natural_order
from ontoprobe.operators.joins import join_lookup
from ontoprobe.operators.scratch import materialize
from ontoprobe.sources.folders import list_folder, read_file_lines
from ontoprobe.sources.packed_files import decompress_files


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line_text`` from a file, or from all files under a folder in natural path order.

    ``path`` is not a glob, and hidden files are included. Compressed files are decompressed. A corrupt file or a
    missing path raises an error, so the result is never silently truncated. Headers, quotes and comments are not
    interpreted: the text is read verbatim, regardless of how it was split into part files. Only a byte-order mark
    at the very start of the input is stripped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    files = decompress_files(list_folder(spark, path))
    if corrupt_file := files.filter("damage IS NOT NULL").first():
        raise ValueError(f"Cannot read {corrupt_file.uri}: {corrupt_file.damage}.")
    text = make_valid_utf8(col("content").cast("string")).alias("text")
    lines = materialize(
        read_file_lines(files, keep_marks=True).select("file_path", "line_no", text)
    )

    line_counts = lines.groupBy("file_path").count()
    running_total = F.sum("count").over(
        Window.orderBy(natural_order("file_path"), "file_path")
    )
    with_offsets = join_lookup(
        lines,
        line_counts.select("file_path", (running_total - col("count")).alias("before")),
        "file_path",
    )
    return with_offsets.selectExpr(
        "before + line_no AS line_no",
        "if(before + line_no = 1 AND startswith(text, '\ufeff'), substr(text, 2), text) AS line_text",
    )
