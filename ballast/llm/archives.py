"""Split plain or gzipped web archive (WARC) files into records and report unreadable data."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ballast.llm.tables import BLOCK_SIZE, column, map_blocks

GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
LENGTH_FIELD = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r?\n")
# Number of compressed bytes to decompress at a time. Deflate's maximum expansion ratio is about 1000:1.
READ_CHUNK_BYTES = 2**13

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "place": pa.int64(),
        "record": pa.binary(),
        "problem": pa.string(),
    }
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into records using ``split_archives``. Spark limits each file to 2 GB."""
    return split_archives(
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def split_archives(
    files: DataFrame, name_column: str = "path", content_column: str = "content"
) -> DataFrame:
    """Return one row per record for ``parse_records``: ``file``, ``place`` (1-based index), ``record``, ``problem``.

    Records are split by Content-Length, so a payload may contain anything, including other records. Each file is held
    in memory as stored and decompressed in chunks. Corruption only loses the affected records. ``problem`` codes are:

    - ``not_warc``: bytes that do not belong to any record; ``no_length``: a record without a Content-Length.
    - ``cut_short``: the file ends mid-record. The truncated record is returned.
    - ``corrupt_gzip``: a gzip member fails to decompress. Reading resumes at the next member.

    Null and empty files produce no rows, duplicate files are not deduplicated, and other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        rows, buffered_bytes = [], 0
        for file_name, content in zip(
            batch["file"].to_pylist(), batch["content"].fill_null(b"")
        ):
            for position, (record, error_code) in enumerate(
                _iter_file_records(memoryview(content.as_buffer())), 1
            ):
                rows.append((file_name, position, record, error_code))
                buffered_bytes += len(record or error_code)
                if buffered_bytes >= BLOCK_SIZE:
                    yield _to_arrow_columns(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _to_arrow_columns(rows)

    input_df = files.select(
        column(name_column).cast("string").alias("file"),
        column(content_column).alias("content"),
    )
    return map_blocks(
        input_df,
        split_batch,
        "file string, place long, record binary, problem string",
        "content",
    )


def _to_arrow_columns(rows: list[tuple]) -> dict:
    return {
        field.name: pa.array(values, field.type)
        for field, values in zip(_RECORD_SCHEMA, zip(*rows))
    }


class _MultiMemberGzipReader(io.RawIOBase):
    """Stream that decompresses concatenated gzip members. ``member`` is the current member's start offset."""

    def __init__(self, data: memoryview, start: int) -> None:
        self.data = data
        self.member = start
        self.at = start
        self.inflater = zlib.decompressobj(wbits=31)
        self.ready = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self.ready.readinto(buffer)):
            if self.inflater.eof:
                if self.at == len(self.data):
                    break
                self.member, self.inflater = self.at, zlib.decompressobj(wbits=31)
            elif self.at == len(self.data):
                raise zlib.error("The member is cut short")
            chunk = self.data[self.at : self.at + READ_CHUNK_BYTES]
            self.ready = io.BytesIO(self.inflater.decompress(chunk))
            self.at += len(chunk) - len(self.inflater.unused_data)
        return bytes_read


def _iter_file_records(data: memoryview) -> Iterator[tuple[bytes | None, str | None]]:
    gzip_match = GZIP_MAGIC.match(data)
    if not gzip_match:
        yield from _iter_stream_records(io.BufferedReader(pa.BufferReader(data)))
    while gzip_match:
        stream = _MultiMemberGzipReader(data, gzip_match.start())
        try:
            yield from _iter_stream_records(io.BufferedReader(stream))
            return
        except zlib.error:
            yield None, "corrupt_gzip"
            gzip_match = GZIP_MAGIC.search(data, stream.member + 1)


def _iter_stream_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[bytes | None, str | None]]:
    is_resyncing = False
    while line := stream.readline(BLOCK_SIZE):
        if not VERSION_LINE.match(line):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield None, "not_warc"
            continue
        record = bytearray(line)
        while line.strip(b"\r\n"):
            record += (line := stream.readline())
        length_match = LENGTH_FIELD.search(bytes(record))
        if is_resyncing := not length_match:
            yield None, "no_length"
            continue
        expected_size = len(record) + int(length_match[1])
        while chunk := stream.read(min(expected_size - len(record), BLOCK_SIZE)):
            record += chunk
        yield bytes(record), "cut_short" if len(record) < expected_size else None
