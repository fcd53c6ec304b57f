"""Tests for writing text output partitioned by name or file path."""

import pytest

from ontoprobe.sinks import output
from ontoprobe.storage import is_reachable
from tests.support.compare import to_multiset
from tests.support.files import read_part_files, write_files
from tests.support.tables import frame

LINES_SCHEMA = "name STRING, line_no BIGINT, line_text STRING"


def read_texts_by_folder(path):
    return {
        folder.name: "".join(read_part_files(folder))
        for folder in path.iterdir()
        if folder.is_dir()
    }


def test_only_files_at_batch_boundaries_are_staged_as_parts(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    monkeypatch.setattr(output, "scratch_path", lambda *_: str(tmp_path / "parts"))
    lines_by_file = {
        f"{n:03}.txt": [f"{n} {line_no}" for line_no in range(900 if n == 150 else 2)]
        for n in range(300)
    }
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines)
    ]
    lines_df = frame(
        spark, "file_path STRING, line_no BIGINT, line_text STRING", rows[::-1]
    )
    written_df = output.write_lines_by_path(lines_df, str(tmp_path / "texts"))

    expected_texts = {
        name: "".join(line + "\n" for line in lines)
        for name, lines in lines_by_file.items()
    }
    assert {
        file.name: file.read_text() for file in (tmp_path / "texts").iterdir()
    } == expected_texts
    manifest_df = written_df.selectExpr(
        "file_path", "size", "endswith(uri, '/texts/' || file_path)"
    )
    assert to_multiset(manifest_df) == {
        (name, len(text), True): 1 for name, text in expected_texts.items()
    }
    assert len(list((tmp_path / "parts").glob("*/*"))) < 50


def test_direct_write_overwrites_partitions_and_leaves_only_part_files(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output.write_lines(
        frame(spark, LINES_SCHEMA, [("gone", 1, "x"), ("short", 1, "x")]),
        str(tmp_path),
        folder_by="name",
    )
    rows = [
        ("short", 1, "y"),
        *(("long", line_no, str(line_no)) for line_no in range(400)),
    ]
    output.write_lines(
        frame(spark, LINES_SCHEMA, rows[::-1]), str(tmp_path), folder_by="name"
    )

    assert {file.name[:5] for file in tmp_path.glob("name=*/*")} == {"part-"}
    assert read_texts_by_folder(tmp_path) == {
        "name=short": "y\n",
        "name=long": "".join(f"{line_no}\n" for line_no in range(400)),
    }
    assert (
        len(read_part_files(tmp_path / "name=long")) > 1
        and (tmp_path / "_SUCCESS").exists()
    )


def test_direct_write_matches_builtin_writer_on_edge_case_names_and_lines(
    spark, tmp_path, monkeypatch
):
    names = [
        None,
        "",
        "..",
        "größe.csv.gz",
        "sub dir/a%41.csv",
        *(f"a{chr(code)}b" for code in range(1, 128)),
    ]
    lines = [(1, "é\r"), (2, None), (3, ""), (4, "twice"), (4, "twice")]
    lines_df = frame(
        spark, LINES_SCHEMA, [(name, *line) for name in names for line in lines]
    )
    output.write_lines(lines_df, str(tmp_path / "by tasks%20"), folder_by="name")
    monkeypatch.setattr(output, "is_reachable", lambda _: False)
    output.write_lines(lines_df, str(tmp_path / "built-in"), folder_by="name")

    assert read_texts_by_folder(tmp_path / "by tasks%20") == read_texts_by_folder(
        tmp_path / "built-in"
    )
    assert len(read_texts_by_folder(tmp_path / "built-in")) == len(names) - 1
    assert is_reachable(f"file:{tmp_path}/new") and not is_reachable(
        "unknown://store/folder"
    )


def test_empty_input_clears_previous_output_and_unrelated_files_are_never_overwritten(
    spark, tmp_path
):
    for rows in ([("gone", 1, "x")], []):
        output.write_lines(
            frame(spark, LINES_SCHEMA, rows), str(tmp_path / "out"), folder_by="name"
        )
    assert read_texts_by_folder(tmp_path / "out") == {}

    unrelated_dir = write_files(tmp_path / "foreign", {"notes.txt": "keep"})
    with pytest.raises(FileExistsError):
        output.write_lines(
            frame(spark, LINES_SCHEMA, [("a", 1, "x")]), unrelated_dir, folder_by="name"
        )
    assert [file.name for file in (tmp_path / "foreign").iterdir()] == ["notes.txt"]
