"""Executor-side file I/O on shared storage, for cases that Spark's built-in sources and sinks do not support.

Spark skips empty files and names that start with ``_`` or ``.``, loads a whole file into one row, and generates
its own output file names. Paths here are fully qualified and unescaped, as returned by ``filesystem.qualified_path``.
"""

import hashlib
import re
import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

_ROOT_AND_PATH = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)
_LINE_END = re.compile(rb"\n|\r(?!\n)")
_QUOTE_OR_LINE_END = re.compile(rb'["\r\n]')
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _ROOT_AND_PATH.fullmatch(uri).groups("")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, root_path = _filesystem_cache[root_uri]
    return filesystem, root_path.rstrip("/") + path


def is_reachable(uri: str) -> bool:
    """Return whether PyArrow can access the URI's filesystem. Spark's sources and sinks support more filesystems."""
    try:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def list_entries(uri: str, recursive: bool) -> Iterator[tuple[str, int | None]]:
    """Yield the path and size of a file, or of each entry in a directory. The size of a directory is ``None``."""
    filesystem, path = _resolve_filesystem(uri)
    info = filesystem.get_file_info(path)
    for entry in (
        [info]
        if info.is_file
        else filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    ):
        yield uri + entry.path[len(path) :], entry.size


def read_chunks(uri: str, start: int = 0, end: int | None = None) -> Iterator[bytes]:
    with open_file(uri) as file:
        end = file.size() if end is None else min(end, file.size())
        for chunk_start in range(start, end, CHUNK_BYTES):
            yield file.read_at(min(CHUNK_BYTES, end - chunk_start), chunk_start)


def read_range(uri: str, start: int, end: int) -> bytes:
    return b"".join(read_chunks(uri, start, end))


def file_sha256(uri: str) -> str:
    digest = hashlib.sha256()
    for chunk in read_chunks(uri):
        digest.update(chunk)
    return digest.hexdigest()


def seek_past(uri: str, offset: int, byte_pattern: re.Pattern) -> int:
    """Return the offset just after the next byte matching ``byte_pattern``, or the file size if there is none."""
    for chunk_index, chunk in enumerate(read_chunks(uri, offset)):
        if match := byte_pattern.search(chunk):
            return offset + chunk_index * CHUNK_BYTES + match.end()
    with open_file(uri) as file:
        return file.size()


def write_chunks(uri: str, chunks: Iterable[bytes]) -> int:
    """Write to a temporary file and rename it, so that readers never see a partial file. Return the size in bytes."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as file:
            size = sum(map(file.write, chunks))
        filesystem.move(temp_path, path)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    return size


def count_delimiters(uri: str, start: int, end: int, count_quotes: bool) -> int:
    """Count the double quotes in a byte range if ``count_quotes`` is set, otherwise the line endings."""
    with open_file(uri) as file:
        data = file.read_at(end - start + 1, start)
        size = end - start
    if count_quotes:
        return data.count(b'"', 0, size)
    return data.count(b"\n", 0, size) + data.count(b"\r", 0, size) - data.count(b"\r\n")


def read_whole_lines(uri: str, start: int, end: int) -> bytes:
    """Read a byte range with both ends advanced past the next line ending, so each line falls in exactly one split."""
    with open_file(uri) as file:
        aligned_start = start and _seek_past_line_end(file, start)
        aligned_end = _seek_past_line_end(file, end)
        return file.read_at(aligned_end - aligned_start, aligned_start)


def _seek_past_line_end(file: pa.NativeFile, offset: int) -> int:
    for chunk_start in range(offset, file.size(), CHUNK_BYTES):
        match = _LINE_END.search(file.read_at(CHUNK_BYTES + 1, chunk_start))
        if match and match.start() < CHUNK_BYTES:
            return chunk_start + match.end()
    return file.size()


def read_whole_records(
    uri: str, start: int, end: int, quotes_before: int, quotes_within: int
) -> bytes:
    """Read a byte range aligned to CSV record boundaries.

    A line ending terminates a record only after an even number of quotes. The first split includes the header.
    """
    with open_file(uri) as file:
        header_start = _find_content_start(file) if start or end < file.size() else 0
        aligned_start = start and _seek_past_record_end(
            file, max(start, header_start), quotes_before
        )
        aligned_end = _seek_past_record_end(
            file, max(end, header_start), quotes_before + quotes_within
        )
        return file.read_at(aligned_end - aligned_start, aligned_start)


def _find_content_start(file: pa.NativeFile) -> int:
    for chunk_start in range(
        3 * (file.read_at(3, 0) == "\ufeff".encode()), file.size(), CHUNK_BYTES
    ):
        if match := re.search(rb"[^\r\n]", file.read_at(CHUNK_BYTES, chunk_start)):
            return chunk_start + match.start()
    return file.size()


def _seek_past_record_end(file: pa.NativeFile, offset: int, quote_count: int) -> int:
    for chunk_start in range(offset, file.size(), CHUNK_BYTES):
        for match in _QUOTE_OR_LINE_END.finditer(
            file.read_at(CHUNK_BYTES, chunk_start)
        ):
            if match[0] == b'"':
                quote_count += 1
            elif quote_count % 2 == 0:
                return chunk_start + match.end()
    return file.size()
