"""Tests for reading compressed and archived CSV and RDF files. The corrupt files are synthetic."""

import bz2
import gzip
import io
import lzma
import tarfile
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from ontoprobe import csv_to_markdown
from ontoprobe.jobs.csv_folder import report_csv_folder
from ontoprobe.jobs.rdf_folder import ingest_folder, load_dumps
from ontoprobe.sources import folders, packed_files
from ontoprobe.sources.csv_tables import TYPE_PATTERNS
from ontoprobe.sources.folders import list_folder
from ontoprobe.sources.packed_files import COMPRESSION_SUFFIXES, decompress_files
from ontoprobe.storage import read_chunks
from tests.support import csv_rules
from tests.support.compare import to_multiset
from tests.support.files import write_files
from tests.support.plans import executed_plans

TEXT = "\ufeffn,remark\r\n" + "".join(
    f'{n / 7},"line {n}\nwith ""é"""\r\n' for n in range(120)
)


def zipped(members: dict[str, bytes]) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def tarred(members: dict[str, bytes]) -> bytes:
    with tarfile.open(fileobj=(buffer := io.BytesIO()), mode="w") as archive:
        for name, data in members.items():
            member = tarfile.TarInfo(name)
            member.size, member.type = len(data), (
                tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            )
            archive.addfile(member, io.BytesIO(data))
    return buffer.getvalue()


COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zst": lambda d: pa.compress(d, "zstd", True),
}
ARCHIVERS = {"zip": zipped, "tar": tarred}


def compress_bytes(data: bytes, extension: str) -> bytes:
    for suffix in extension.split(".")[1:]:
        data = (
            COMPRESSORS[suffix](data)
            if suffix in COMPRESSORS
            else ARCHIVERS[suffix]({"long näme " * 20: data})
        )
    return data


def unpacked(spark, folder, files: dict[str, bytes]) -> dict[str, bytes | None]:
    rows = decompress_files(list_folder(spark, write_files(folder, files))).collect()
    return {
        row.file_path: None if row.damage else b"".join(read_chunks(row.uri))
        for row in rows
    }


@pytest.mark.parametrize("split_bytes", [500, 1 << 20])
def test_compression_does_not_change_reports_and_corrupt_files_are_rejected(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(folders, "SPLIT_BYTES", split_bytes)
    valid_files = {
        f"a.csv{extension.title()}": compress_bytes(TEXT.encode(), extension)
        for extension in ("", *COMPRESSION_SUFFIXES)
    }
    invalid_files = {
        "cut.csv.gz": valid_files["a.csv.Gz"][:-9],
        "quote.csv.xz": compress_bytes(b'a\n"', ".xz"),
        "unnamed.csv": valid_files["a.csv.Gz"],
    }
    reports = report_csv_folder(
        spark,
        write_files(tmp_path / "in", valid_files | invalid_files),
        str(tmp_path / "out"),
    )
    assert to_multiset(reports.lines) == to_multiset(
        (name, *line)
        for name in valid_files
        for line in enumerate(csv_rules.reference_markdown(TEXT), 1)
    )
    assert {
        name: error.partition(":")[0] for name, error in reports.unreadable.collect()
    } == {
        "cut.csv.gz": "cannot unpack .gz",
        "quote.csv.xz": "a quote is misplaced or not closed",
        "unnamed.csv": "the text is not UTF-8",
    }
    assert len(list((tmp_path / "out/reports").glob("csv_id=*"))) == len(valid_files)


def test_compressed_file_is_parsed_twice_per_report(spark, tmp_path):
    write_files(
        tmp_path, {"_audit.csv.tar.xz": compress_bytes(TEXT.encode(), ".tar.xz")}
    )
    with executed_plans(spark) as plans:
        csv_to_markdown(
            spark,
            str(tmp_path / "_audit.csv.tar.xz"),
            str(tmp_path / "a.md"),
            single_file=True,
        )
    assert (tmp_path / "a.md").read_text().splitlines() == csv_rules.reference_markdown(
        TEXT
    )
    assert sum("regexp_extract_all" in plan for plan in plans) == 2


def test_cell_types_are_inferred_once_for_compressed_files(spark, tmp_path):
    text = 'n,ok,note\n1.50,tRUE,"a,b"\n1.50,tRUE,"a,b"\nNA\n,,\n-007,false,x'
    texts = {"odd.csv.gz": text, "header.csv.gz": "n", "empty.csv.gz": ""}
    folder = write_files(
        tmp_path / "in",
        {name: gzip.compress(text.encode()) for name, text in texts.items()},
    )
    with executed_plans(spark) as plans:
        reports = report_csv_folder(spark, folder, str(tmp_path / "out"))
    expected = [
        (name, *line)
        for name, text in texts.items()
        for line in enumerate(csv_rules.reference_markdown(text), 1)
    ]
    assert to_multiset(reports.lines) == to_multiset(expected)
    assert dict(reports.unreadable.collect()) == {"empty.csv.gz": "there is no header"}
    assert (
        max(
            plan_line.count(TYPE_PATTERNS["decimal"])
            for plan in plans
            for plan_line in plan.splitlines()
        )
        == 1
    )


def test_corrupt_files_are_never_silently_truncated(spark, tmp_path):
    data, files = TEXT.encode(), {}
    for extension in COMPRESSION_SUFFIXES:
        compressed = compress_bytes(data, extension)
        end = (
            compressed.index(data) + len(data) + 1
            if extension == ".tar"
            else len(compressed)
        )
        files |= {
            f"cut {offset}{extension}": compressed[:offset]
            for offset in [*range(1, end, end // 20), end - 1]
        }
        files[f"plain{extension}"] = data
    for suffix, compress in COMPRESSORS.items():
        files[f"bad second stream.{suffix}"] = (
            compress(data) + b"?" + compress(data)[1:]
        )
    for suffix, make_archive in ARCHIVERS.items():
        contents = {
            "none": {},
            "folder": {"d/": b""},
            "two": {"a": data, "b": b""},
            "nested": {"d/": b"", "d/a": data},
        }
        files |= {
            f"{name}.{suffix}": make_archive(members)
            for name, members in contents.items()
        }
    files["checksum.tar.gz"] = compress_bytes(data, ".tar.gz")[:-8] + bytes(8)
    assert unpacked(spark, tmp_path, files) == dict.fromkeys(files)


def test_decompresses_concatenated_streams_and_empty_files(spark, tmp_path):
    files = {
        f"two.{suffix}": compress(b"one") + compress(b"") + compress(b"two")
        for suffix, compress in COMPRESSORS.items()
    }
    files["padded.xz"] = (
        lzma.compress(b"one") + bytes(8) + lzma.compress(b"two") + bytes(4)
    )
    empty_files = {
        f"empty{extension}": compress_bytes(b"", extension)
        for extension in COMPRESSION_SUFFIXES
    }
    assert unpacked(spark, tmp_path, files | empty_files) == dict.fromkeys(
        files, b"onetwo"
    ) | dict.fromkeys(empty_files, b"")


@pytest.mark.parametrize("packing", [".tar.gz", ".zip", ".zst"])
def test_decompression_uses_bounded_memory(tmp_path, packing):
    write_files(tmp_path, {"large": compress_bytes(b"x" * (64 << 20), packing)})
    tracemalloc.start()
    size = sum(
        map(len, packed_files._read_decompressed(f"file:{tmp_path}/large", packing))
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 64 << 20 and peak_memory < 16 << 20


@pytest.mark.parametrize("packing", COMPRESSION_SUFFIXES)
def test_storage_errors_are_not_treated_as_corruption(monkeypatch, packing):
    class FailingFile(io.BytesIO):
        def size(self):
            return 100

        def read_at(self, *_):
            raise OSError("connection reset")

    monkeypatch.setattr(packed_files, "open_file", lambda uri: FailingFile())
    with pytest.raises(packed_files._StorageReadError):
        list(packed_files._read_decompressed("s3://bucket/key", packing))


def test_compressed_rdf_files_are_ingested_like_uncompressed_files(spark, tmp_path):
    turtle = "".join(f"<a:s> <a:p> <a:{n}> .\n" for n in range(50)).encode()
    jsonld_nodes = ",".join(
        f'{{"@id": "a:s", "a:p": {{"@id": "a:{n}"}}}}' for n in range(50)
    )
    valid_files = {
        f"a.ttl{extension}": compress_bytes(turtle, extension)
        for extension in COMPRESSION_SUFFIXES
    }
    valid_files |= {
        "b.nt": turtle,
        "c.JSONLD.GZ": gzip.compress(f"[{jsonld_nodes}]".encode()),
    }
    edge_case_files = {
        "cut.nt.gz": gzip.compress(turtle)[:-9],
        "notes.gz": b"?",
        "own.n3.gz": gzip.compress(b"<> <a:p> 1 ."),
    }
    write_files(tmp_path / "in", valid_files | edge_case_files)

    statements_df, status_df = ingest_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", split_bytes=300, unpack=True
    )
    expected = [(name, "a:s", f"a:{n}") for name in valid_files for n in range(50)]
    base_iri = status_df.filter("doc_id = 'own.n3.gz'").first().base_iri
    assert base_iri.endswith("/in/own.n3.gz")
    assert to_multiset(statements_df.select("doc_id", "s", "o")) == to_multiset(
        [*expected, ("own.n3.gz", base_iri, "1")]
    )
    quarantined = {
        row.doc_id: row
        for row in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    }
    messages = {name: row.message for name, row in quarantined.items()}
    assert messages == {"notes.gz": "Unknown format", "cut.nt.gz": "Parse error:"}
    assert quarantined["cut.nt.gz"].detail.startswith("cannot unpack .gz")

    no_unpack_status_df = ingest_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/plain"
    ).status
    assert to_multiset(
        no_unpack_status_df.filter("message != 'Unknown format'").select("doc_id")
    ) == to_multiset([("b.nt",)])


def test_compressed_dumps_preserve_line_numbers_and_corrupt_dumps_load_no_statements(
    spark, tmp_path
):
    dump = b"<a:s> <a:p> <a:o> .\nno statement\n<a:s> <a:p> <a:o> <a:g> .\n"
    files = {
        "a.nq": dump,
        "b.nq.bz2": bz2.compress(dump),
        "cut.nq.gz": gzip.compress(dump)[:-4],
        "c.ttl.gz": b"?",
    }
    write_files(tmp_path / "in", files)
    summary_df = load_dumps(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", unpack=True
    ).summary
    expected = [("a.nq", 2, 1, [2]), ("b.nq.bz2", 2, 1, [2]), ("cut.nq.gz", 0, 1, [0])]
    assert sorted(map(tuple, summary_df.collect())) == expected
