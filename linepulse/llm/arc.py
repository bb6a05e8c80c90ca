"""Read legacy ARC web archives (versions 1 and 2) and convert them to WARC records.

An ARC file starts with a ``filedesc://`` record that declares its version. Each record is a header line ending in a
length, followed by that many bytes. Only record parsing runs in Python; the conversion uses Spark built-in functions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    rpad,
    substring,
    substring_index,
    translate,
    when,
)

from linepulse.llm.archive_files import ArchiveCursor, read_records, split_http

# Header patterns by version. Old crawlers left spaces in URLs and content types, so the match anchors on the date.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>.*?) (?P<ip_address>\S+) (?P<date>\d{12}|\d{14,17}) (?P<content_type>.*)"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb" (?P<length>\d{1,18})"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ (?P<length>\d{1,18})"
    ),
}
_FILE_HEADER_PREFIX = "filedesc://"
_RECORD_SCHEMA = (
    "version int, url string, ip_address string, date string, content_type string, result_code string, "
    "checksum string, location string, length bigint, http_headers binary, payload binary"
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files under ``path`` into one row per record, with its header fields and content.

    Corrupt input never fails the job. It produces a row with ``problem`` set to ``unreadable_header`` (data skipped
    up to the next header line), ``truncated`` (the file ends before the declared length), ``wrong_length`` (the
    record does not end at the declared length) or ``damaged_compression``. Fields missing from an ARC version are
    null, and empty files produce no rows.
    """
    return read_records(spark, path, _parse_records, _RECORD_SCHEMA)


def _parse_records(cursor: ArchiveCursor) -> Iterator[dict]:
    version, is_resyncing = 1, False
    for offset, line in cursor.lines():
        if not line:
            continue
        # The version can change mid-stream in concatenated files.
        if is_file_header := line.startswith(_FILE_HEADER_PREFIX.encode()):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        header = _HEADER_PATTERNS[version].fullmatch(line)
        if not header and not is_resyncing:
            yield {"offset": offset, "version": version, "problem": "unreadable_header"}
        if is_resyncing := not header:
            continue

        length = int(header["length"])
        block = cursor.block(length)
        problem = "truncated" if len(block) < length else None
        if is_file_header:
            version = 2 if block.startswith(b"2") else 1
        elif is_resyncing := cursor.block(1) not in (b"", b"\n", b"\r"):
            problem = "wrong_length"
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
        }
        yield fields | split_http(block) | {
            "offset": offset,
            "version": version,
            "length": length,
            "problem": problem,
        }


def to_warc(records_df: DataFrame) -> DataFrame:
    """Convert the valid records from ``read_arc`` to the schema expected by ``warc.write_warc``.

    File headers map to ``warcinfo``, captured HTTP and DNS responses to ``response``, and the rest to ``resource``.
    The record id is a name-based UUID of the file name, offset, URL, date and payload, so ids are stable across runs
    and distinct for repeated captures. Dates are UTC; invalid dates fall back to the Unix epoch.
    """
    is_header = col("url").startswith(_FILE_HEADER_PREFIX)
    is_dns = col("url").startswith("dns:")
    is_http = F.length("http_headers") > 0
    date_digits = rpad("date", 14, "0")
    date_parts = (
        substring(date_digits, start, size)
        for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
    )
    iso_date = format_string("%s-%s-%sT%s:%s:%sZ", *date_parts)
    uuid_name = concat_ws(
        " ",
        substring_index("archive", "/", -1),
        "offset",
        "url",
        "date",
        "payload_sha1",
    )
    valid_df = records_df.filter(col("problem").isNull()).withColumn(
        "payload_sha1", F.sha1("payload")
    )
    hashed_df = valid_df.withColumn(
        "name_sha1",
        F.sha1(concat(lit(uuid.NAMESPACE_URL.bytes), uuid_name.cast("binary"))),
    )
    return hashed_df.select(
        _uuid_urn(col("name_sha1")).alias("record_id"),
        when(is_header, "warcinfo")
        .when(is_http | is_dns, "response")
        .otherwise("resource")
        .alias("record_type"),
        when(~is_header, replace("url", lit(" "), lit("%20"))).alias("target_uri"),
        when(iso_date.try_cast("timestamp").isNotNull(), iso_date)
        .otherwise("1970-01-01T00:00:00Z")
        .alias("date"),
        when(
            ~is_header & ~col("ip_address").isin("-", "0", "0.0.0.0"), col("ip_address")
        ).alias("ip_address"),
        when(is_http, "application/http; msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
        .alias("content_type"),
        "http_headers",
        "payload",
        "payload_sha1",
    )


def _uuid_urn(sha1: Column) -> Column:
    """Build a version 5 UUID URN (RFC 4122) from the hex SHA-1 digest of its namespace and name."""
    variant = translate(substring(sha1, 17, 1), "01234567cdef", "89ab89ab89ab")
    head = [substring(sha1, start, size) for start, size in ((1, 8), (9, 4), (14, 3))]
    tail = [substring(sha1, start, size) for start, size in ((18, 3), (21, 12))]
    return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *head, variant, *tail)
