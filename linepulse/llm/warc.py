"""Read and write WARC 1.1 archives (ISO 28500), and deduplicate payloads with revisit records.

A records DataFrame has the columns in ``HEADERS``, followed by ``payload_sha1`` (hexadecimal), ``http_headers`` and
``payload``. The columns that describe a revisit's original record are optional.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    translate,
    unix_micros,
    when,
)

from linepulse.llm.archive_files import ArchiveCursor, read_records, split_http
from linepulse.llm.corpus import assign_columns, temp_column_name
from linepulse.llm.workspace import materialize_table
from linepulse.sources.folders import Folder

MIN_REVISIT_BYTES = 1000

# Maps column names to the standard WARC header fields.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SHA1_PATTERN = re.compile(r"sha-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", re.IGNORECASE)
_RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in [*HEADERS, "payload_sha1"])
    + ", http_headers binary, payload binary"
)


def mark_revisits(
    records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES, rank: Column | None = None
) -> DataFrame:
    """Deduplicate responses with identical payloads of at least ``min_bytes`` by converting all but one to revisits.

    The response with the highest ``rank`` is kept, by default the earliest. Null ranks are lowest, and the record id
    breaks ties. A revisit keeps its HTTP headers and payload digest, but its payload is emptied.
    """
    rank = -unix_micros(col("date").try_cast("timestamp")) if rank is None else rank
    is_eligible = (col("record_type") == "response") & (length("payload") >= min_bytes)
    temp_column = temp_column_name()
    top_ranked = F.max(
        struct(rank.alias("rank"), "record_id", "target_uri", "date")
    ).alias(temp_column)
    payloads = (
        records.filter(is_eligible)
        .groupBy("payload_sha1")
        .agg(top_ranked, count("*").alias("count"))
    )
    originals = materialize_table(
        payloads.filter(col("count") > 1).drop("count"), "originals"
    )

    is_revisit = is_eligible & (col(temp_column)["record_id"] != col("record_id"))
    original = when(is_revisit, col(temp_column))
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        "profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
    }
    return assign_columns(
        records.join(originals, "payload_sha1", "left"), columns
    ).drop(temp_column)


def write_warc(
    records: DataFrame, path: str, records_per_file: int = 50_000, gzip_level: int = 1
) -> None:
    """Write ``.warc.gz`` files to the new directory ``path``, with one gzip member per record.

    Files are capped at ``records_per_file`` records so that each fits in a single read task. Null fields are omitted,
    null content is written as empty, and line breaks in a field are replaced with spaces.
    """
    headers = {
        header: col(name) for name, header in HEADERS.items() if name in records.columns
    }
    has_payload = ~col("record_type").isin("warcinfo", "metadata")
    headers["WARC-Payload-Digest"] = when(
        has_payload, _format_digest(col("payload_sha1"))
    )
    block = concat(*(coalesce(name, lit(b"")) for name in ("http_headers", "payload")))
    blocks = records.select(
        _format_header_lines(headers).alias("named"), block.alias("block")
    )
    block_headers = {
        "WARC-Block-Digest": _format_digest(col("sha1")),
        "Content-Length": length("block").cast("string"),
    }
    warc_header = concat(
        lit("WARC/1.1\r\n"), "named", _format_header_lines(block_headers), lit("\r\n")
    ).cast("binary")

    # Spark has no raw binary writer, but its text writer copies each value unchanged and appends a separator. A gzip
    # member ends with the high byte of its uncompressed size, which is zero below 16 MB, so it serves as the separator.
    def compress_records(serialised: pa.Array) -> pa.Array:
        compressed = (
            gzip.compress(record.as_py(), gzip_level, mtime=0) for record in serialised
        )
        padded = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in compressed
        )
        return pa.array((member[:-1] for member in padded), pa.binary())

    member = arrow_udf(compress_records, "binary")(
        concat(warc_header, "block", lit(b"\r\n\r\n"))
    )
    writer = (
        blocks.withColumn("sha1", F.sha1("block")).select(member.cast("string")).write
    )
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\x00"
    )
    folder = Folder(records.sparkSession, path)
    for name in folder.names("part-*.txt"):
        (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the plain or gzipped WARC files under ``path`` and verify their digests.

    Corrupt data never fails the job. It produces a row with a ``problem``: ``unreadable_header``, ``truncated``,
    ``wrong_digest`` or ``damaged_compression``. For a revisit, ``payload_sha1`` is the digest declared in its header.
    """
    return read_records(spark, path, _parse_records, _RECORD_SCHEMA)


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``original``: a struct of the row that each revisit refers to, or null. Prune unneeded columns first."""
    records = materialize_table(records, "records")
    revisits = records.filter(col("refers_to").isNotNull())
    targets = records.select(
        col("record_id").alias("refers_to"), struct("*").alias("original")
    )
    originals = targets.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    resolved = revisits.drop("original").join(
        materialize_table(originals, "revisited"), "refers_to", "left"
    )
    return (
        records.filter(col("refers_to").isNull())
        .drop("original")
        .unionByName(resolved, allowMissingColumns=True)
    )


def http_header(name: str) -> Column:
    """Extract a header value from a record's ``http_headers``, or null if it is missing or empty."""
    headers = make_valid_utf8(col("http_headers").cast("string"))
    return nullif(
        regexp_extract(headers, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _format_header_lines(headers: dict[str, Column]) -> Column:
    def format_line(header: str, value: Column) -> Column:
        return concat(
            lit(f"{header}: "), regexp_replace(value, r"[\r\n]", " "), lit("\r\n")
        )

    return concat_ws(
        "", *(format_line(header, value) for header, value in headers.items())
    )


def _format_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 to the conventional Base32 form. Every ten hex digits map to eight Base32 characters."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return concat(
        lit("sha1:"), translate(concat(*groups), _BASE_32_DIGITS, _BASE_32_LETTERS)
    )


def _parse_records(cursor: ArchiveCursor) -> Iterator[dict]:
    is_resyncing = False
    for offset, line in cursor.lines():
        if not line:
            continue
        fields = _fields(cursor) if line.startswith(b"WARC/") else {}
        length_match = re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
        if length_match:
            yield _build_record(fields, cursor.block(int(length_match[0]))) | {
                "offset": offset
            }
        elif not is_resyncing:
            yield {"offset": offset, "problem": "unreadable_header"}
        is_resyncing = not length_match


def _fields(cursor: ArchiveCursor) -> dict[str, str]:
    fields = {}
    for _, line in cursor.lines():
        if not line:
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> dict:
    record = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
    is_http = fields.get("content-type", "").startswith("application/http")
    record |= split_http(block) if is_http else {"http_headers": b"", "payload": block}
    block_digest, payload_digest = (
        _parse_declared_sha1(fields.get(f"warc-{part}-digest", ""))
        for part in ("block", "payload")
    )
    is_revisit = record["record_type"] == "revisit"
    record["payload_sha1"] = (
        payload_digest if is_revisit else hashlib.sha1(record["payload"]).hexdigest()
    )
    if len(block) < int(fields["content-length"]):
        record["problem"] = "truncated"
    elif payload_digest not in (None, record["payload_sha1"]) or block_digest not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        record["problem"] = "wrong_digest"
    return record


def _parse_declared_sha1(value: str) -> str | None:
    digest = _SHA1_PATTERN.fullmatch(value)
    return digest and (
        base64.b32decode(digest[1].upper()).hex() if digest[1] else digest[2].lower()
    )
