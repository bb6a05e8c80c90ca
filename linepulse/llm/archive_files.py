"""Shared helpers for the ARC and WARC readers. Spark loads whole files, and each task parses those it is assigned."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_END_OF_HEADERS = re.compile(rb"\n\r?\n|\Z")


class ArchiveCursor:
    """Sequential archive reader that decompresses lazily. ``offset`` is the position in uncompressed bytes."""

    def __init__(self, content: bytes) -> None:
        stream = io.BytesIO(content)
        self._stream = (
            gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
        )
        self.offset = 0

    def lines(self) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start offset, stripped line)`` for each remaining line. Calls to ``block`` may be interleaved."""
        while line := self._stream.readline():
            self.offset += len(line)
            yield self.offset - len(line), line.strip()

    def block(self, length: int) -> bytes:
        """Read up to ``length`` bytes, in chunks so that an untrusted length cannot force a huge allocation."""
        chunks = []
        while length > 0 and (chunk := self._stream.read(min(length, _BATCH_BYTES))):
            chunks.append(chunk)
            self.offset, length = self.offset + len(chunk), length - len(chunk)
        return b"".join(chunks)


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[ArchiveCursor], Iterator[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Read the files under ``path`` with ``parse``. Each record includes ``archive``, ``offset`` and ``problem``.

    A task holds one raw file in memory (limited to 2 GB by Spark), plus a few megabytes of parsed records.
    """
    schema = StructType.fromDDL(
        f"archive string, offset bigint, problem string, {fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                cursor = ArchiveCursor(content.as_py())
                buffer = []
                flushed_offset = 0
                for record in _parse_until_corrupt(parse, cursor):
                    buffer.append(record | {"archive": archive})
                    if cursor.offset - flushed_offset > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, flushed_offset = [], cursor.offset
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_partition, schema)


def _parse_until_corrupt(
    parse: Callable[[ArchiveCursor], Iterator[dict]], cursor: ArchiveCursor
) -> Iterator[dict]:
    try:
        yield from parse(cursor)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": cursor.offset, "problem": "damaged_compression"}


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a captured response into ``http_headers`` (including the terminating blank line) and ``payload``."""
    headers_end = (
        _END_OF_HEADERS.search(block).end() if block.startswith(b"HTTP/") else 0
    )
    return {"http_headers": block[:headers_end], "payload": block[headers_end:]}
