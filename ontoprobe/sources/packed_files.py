"""Decompress files and extract archives on the executors, choosing the codec by file extension.

Compressed streams are not splittable, so one task streams each file to scratch storage in bounded memory. The
uncompressed copy can then be read in splits by many tasks. Spark's built-in codecs support neither archives
nor xz, and fail the whole job on a single corrupt file.
"""

import bz2
import gzip
import io
import lzma
import sys
import tarfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_extract

from ontoprobe.filesystem import qualified_path
from ontoprobe.functions.columns import ColumnOrName, null_string
from ontoprobe.operators.flat_map import flat_map
from ontoprobe.operators.scratch import materialize, scratch_path
from ontoprobe.sources.folders import estimate_task_count
from ontoprobe.storage import CHUNK_BYTES, open_file, write_chunks

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Supported compression and archive suffixes. Matching is case-insensitive and uses the longest match.
COMPRESSION_SUFFIXES = (
    ".gz",
    ".bz2",
    ".xz",
    ".zst",
    ".zip",
    ".tar",
    ".tar.gz",
    ".tar.bz2",
    ".tar.xz",
)


class _CorruptFileError(Exception):
    """The content is not valid for the format indicated by the file extension."""


class _StorageReadError(Exception):
    """Reading from storage failed. The file may still be valid, so the task fails and is retried."""


def get_compression_suffix(name: ColumnOrName) -> Column:
    """Return the suffix from ``COMPRESSION_SUFFIXES`` that a file name ends with, or an empty string."""
    return lower(
        regexp_extract(
            name, rf"(?i)(?:{'|'.join(COMPRESSION_SUFFIXES).replace('.', '[.]')})\z", 0
        )
    )


def decompress_files(files: DataFrame) -> DataFrame:
    """Decompress the compressed files in a materialized listing, updating ``uri`` and ``size`` and adding ``damage``.

    A truncated or corrupt file, or an archive that does not contain exactly one file, gets size 0 and an error
    message in ``damage``. Any partial output is discarded.
    """
    spark = files.sparkSession
    listing = files.withColumn("packing", get_compression_suffix("uri"))
    uncompressed = listing.filter("packing = ''").select(
        *files.columns, null_string().alias("damage")
    )
    compressed = listing.filter("packing != ''")
    num_files, total_bytes = compressed.selectExpr("count(*)", "sum(size)").first()
    if not num_files:
        return uncompressed
    output_dir = qualified_path(spark, scratch_path(spark, "unpacked"))

    def decompress_file(uri: str, compression: str) -> list[tuple]:
        output_uri = f"{output_dir}/{uuid.uuid4().hex}"
        try:
            return [
                (
                    output_uri,
                    write_chunks(output_uri, _read_decompressed(uri, compression)),
                    None,
                )
            ]
        except _CorruptFileError as error:
            return [(uri, 0, f"cannot unpack {compression}: {error}")]

    repartitioned = compressed.repartition(
        estimate_task_count(spark, num_files, total_bytes), "uri"
    )
    passthrough_columns = files.drop("uri", "size").columns
    output_schema = "uri STRING, size BIGINT, damage STRING"
    return uncompressed.unionByName(
        materialize(
            flat_map(
                repartitioned,
                passthrough_columns,
                decompress_file,
                ["uri", "packing"],
                output_schema,
            )
        )
    )


def _read_decompressed(uri: str, compression: str) -> Iterator[bytes]:
    with open_file(uri) as file:
        try:
            stream = io.BufferedReader(_StorageReader(file), CHUNK_BYTES)
            for suffix in reversed(compression.split(".")[1:]):
                stream = io.BufferedReader(_ChunkStream(_DECOMPRESSORS[suffix](stream)))
            yield from _chunks(stream)
        except (_StorageReadError, MemoryError):
            raise
        except Exception as error:
            # Catch broadly: the decoders raise many different exception types, including OSError.
            raise _CorruptFileError(str(error) or type(error).__name__) from error


def _chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def _decompress_multistream(new_decoder: Callable, stream: BinaryIO) -> Iterator[bytes]:
    """Decompress concatenated streams. ``bz2.open`` and ``lzma.open`` silently treat a corrupt later one as padding."""
    decoder = new_decoder()
    for data in _chunks(stream):
        while data := data.lstrip(b"\0") if decoder.eof else data:
            decoder = new_decoder() if decoder.eof else decoder
            yield decoder.decompress(data, CHUNK_BYTES)
            while not (decoder.eof or decoder.needs_input):
                yield decoder.decompress(b"", CHUNK_BYTES)
            data = decoder.unused_data
    if not decoder.eof:
        raise EOFError("the stream is cut off")


def _extract_zip(stream: BinaryIO) -> Iterator[bytes]:
    with zipfile.ZipFile(stream) as archive:
        members = archive.infolist()
        if len(members) != 1 or members[0].is_dir():
            raise ValueError("the archive does not hold exactly one file")
        yield from _chunks(archive.open(members[0]))


def _extract_tar(stream: BinaryIO) -> Iterator[bytes]:
    """Extract a single-file tar. ``tarfile`` parses only the header, as it accepts a truncated or corrupt trailer."""
    member = tarfile.open(fileobj=stream, mode="r|", bufsize=tarfile.BLOCKSIZE).next()
    if member is None or not member.isfile() or member.issparse():
        raise ValueError("the archive does not hold exactly one file")
    for offset in range(0, member.size, CHUNK_BYTES):
        yield stream.read(min(CHUNK_BYTES, member.size - offset))
    padding_bytes = 0
    for chunk in _chunks(stream):
        if chunk.strip(b"\0"):
            raise ValueError("the archive does not hold exactly one file")
        padding_bytes += len(chunk)
    if padding_bytes < tarfile.BLOCKSIZE:
        raise EOFError("the archive is cut off")


_DECOMPRESSORS = {
    "gz": lambda stream: _chunks(gzip.GzipFile(fileobj=stream, mode="rb")),
    "bz2": partial(_decompress_multistream, bz2.BZ2Decompressor),
    "zst": lambda stream: _chunks(pa.CompressedInputStream(stream, "zstd")),
    "xz": partial(
        _decompress_multistream, partial(lzma.LZMADecompressor, lzma.FORMAT_XZ)
    ),
    "zip": _extract_zip,
    "tar": _extract_tar,
}


class _StorageReader(io.RawIOBase):
    """File wrapper that raises ``_StorageReadError`` to distinguish I/O failures from decoder errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = min(max((0, self._at, self._size)[whence] + offset, 0), self._size)
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(min(len(buffer), self._size - self._at), self._at)
        except OSError as error:
            raise _StorageReadError(str(error)) from error
        buffer[: len(data)], self._at = data, self._at + len(data)
        return len(data)


class _ChunkStream(io.RawIOBase):
    """Readable stream backed by an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
