"""Tests for ARC parsing and WARC round trips. All captures and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

from pyspark.sql.functions import col, length, substring, substring_index

from linepulse.llm import arc, warc
from linepulse.llm.__main__ import main
from tests.compare import assert_rows
from tests.llm.texts import add_conflicting_columns

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# Contains every byte value, plus lines that look like record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x.example/ 192.0.2.9 19990101000000 text/html 3\r\n\r\nWARC/1.1\r\n"
)


def make_archive_record(
    url: str,
    content: bytes,
    version: int = 1,
    date: str = "19990102030405",
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def opening(version: int = 1) -> bytes:
    return make_archive_record(
        "filedesc://old.arc",
        f"{version} 0 Tester\nURL ...\n".encode(),
        version,
        kind="text/plain",
    )


def write_files(path: Path, **files: bytes) -> str:
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(content)
    return str(path)


def split_gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_reads_arc_v1_and_v2_using_declared_lengths(spark, tmp_path):
    records = [
        opening(1),
        make_archive_record(
            "http://a.example/two words",
            HTTP_OK_HEADER + EDGE_CASE_PAYLOAD,
            kind="text/html; charset=x",
        ),
        opening(2),
        make_archive_record("ftp://b.example/", b"", 2, date="199901020304"),
    ]
    input_dir = write_files(
        tmp_path / "in",
        plain=b"".join(records),
        packed=b"".join(map(gzip.compress, records)),
        empty=b"",
    )
    captures_df = arc.read_arc(spark, input_dir).filter(
        ~col("url").startswith("filedesc") | col("problem").isNotNull()
    )
    expected = [
        (
            len(records[0]),
            1,
            "http://a.example/two words",
            "text/html; charset=x",
            None,
            HTTP_OK_HEADER,
            EDGE_CASE_PAYLOAD,
        ),
        (
            len(b"".join(records[:3])),
            2,
            "ftp://b.example/",
            "text/html",
            "200",
            b"",
            b"",
        ),
    ]
    columns = [
        "offset",
        "version",
        "url",
        "content_type",
        "result_code",
        "http_headers",
        "payload",
    ]
    assert_rows(captures_df.select(*columns), expected * 2)


def test_cli_reports_corrupt_records_and_converts_valid_ones(
    spark, tmp_path, monkeypatch
):
    valid_record = make_archive_record("http://sound.example/", HTTP_OK_HEADER)
    files = {
        "noise": opening() + b"no header\nat all\n" + valid_record,
        "short": opening()
        + valid_record
        + make_archive_record("http://cut.example/", b"12345").replace(
            b" 5\n", b" 99999999999999\n"
        ),
        "wrong": opening()
        + make_archive_record("http://long.example/", b"12345").replace(
            b" 5\n", b" 2\n"
        )
        + valid_record,
        "broken": gzip.compress(opening() + valid_record)
        + gzip.compress(EDGE_CASE_PAYLOAD)[:12],
    }
    monkeypatch.setattr("linepulse.llm.__main__.build_session", lambda: spark)
    main(["convert_archives", write_files(tmp_path / "in", **files), str(tmp_path)])
    errors_df = spark.read.parquet(str(tmp_path / "damage")).select(
        substring_index("archive", "/", -1), "problem"
    )
    assert_rows(
        errors_df,
        zip(
            files,
            ["unreadable_header", "truncated", "wrong_length", "damaged_compression"],
        ),
    )
    converted_df = warc.read_warc(spark, str(tmp_path / "warc"))
    assert_rows(
        converted_df.select("target_uri").dropna(), [("http://sound.example/",)] * 4
    )


def test_converted_record_matches_expected_bytes(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        old=opening()
        + make_archive_record(
            "http://a.example/é x", HTTP_OK_HEADER + EDGE_CASE_PAYLOAD
        ),
    )
    warc.write_warc(
        arc.to_warc(add_conflicting_columns(arc.read_arc(spark, input_dir))),
        str(tmp_path / "out"),
    )
    [output_file] = (tmp_path / "out").glob("*.warc.gz")
    warcinfo, response = split_gzip_members(output_file.read_bytes())

    record_key = f"old {len(opening())} http://a.example/é x 19990102030405 {hashlib.sha1(EDGE_CASE_PAYLOAD).hexdigest()}"
    payload_digest, block_digest = (
        base64.b32encode(hashlib.sha1(part).digest()).decode()
        for part in (EDGE_CASE_PAYLOAD, HTTP_OK_HEADER + EDGE_CASE_PAYLOAD)
    )
    expected_header = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>\r\n"
        "WARC-Date: 1999-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.example/é%20x\r\nWARC-IP-Address: 192.0.2.1\r\n"
        f"Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:{payload_digest}\r\n"
        f"WARC-Block-Digest: sha1:{block_digest}\r\nContent-Length: {len(HTTP_OK_HEADER + EDGE_CASE_PAYLOAD)}\r\n\r\n"
    )
    assert (
        response
        == expected_header.encode() + HTTP_OK_HEADER + EDGE_CASE_PAYLOAD + b"\r\n\r\n"
    )
    assert (
        warcinfo.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and b"Target-URI" not in warcinfo
    )

    corrupt_warc = (
        response.replace(b"made-up", b"altered") + b"noise\n" + response + response[:-9]
    )
    rows = (
        warc.read_warc(spark, write_files(tmp_path / "damaged", file=corrupt_warc))
        .sort("offset")
        .collect()
    )
    assert [row.problem for row in rows] == [
        "wrong_digest",
        "unreadable_header",
        None,
        "truncated",
    ]


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    page = b"p" * 1000
    small_payload = b"s" * 999
    large_payload = b"h" * (17 << 20)
    captures = [
        ("http://later/", HTTP_OK_HEADER + page, "20010101000000"),
        ("http://later/", HTTP_OK_HEADER + page, "20010101000000"),
        ("http://first/", HTTP_OK_HEADER + page, "20000101000000"),
        ("ftp://file/", page, "200001010000"),
        ("http://small/", HTTP_OK_HEADER + small_payload, "20001399000000"),
        ("http://small/", HTTP_OK_HEADER + small_payload, "20001399000000"),
        ("dns:huge", large_payload, "20000101000000"),
    ]
    input_dir = write_files(
        tmp_path / "in",
        old=b"".join(
            make_archive_record(url, block, date=date) for url, block, date in captures
        ),
    )
    records_df = warc.mark_revisits(
        add_conflicting_columns(arc.to_warc(arc.read_arc(spark, input_dir)))
    )
    warc.write_warc(records_df, str(tmp_path / "out"), records_per_file=3)

    result_df = warc.read_warc(spark, str(tmp_path / "out")).filter("problem is null")
    result_df = warc.with_originals(
        result_df.withColumns(
            {"payload": length("payload"), "server": warc.http_header("server")}
        )
    )
    expected = [
        *[("http://later/", "revisit", "2001", 0, "made-up", "http://first/", page)]
        * 2,
        ("http://first/", "response", "2000", 1000, "made-up", None, page),
        ("ftp://file/", "resource", "2000", 1000, None, None, page),
        *[("http://small/", "response", "1970", 999, "made-up", None, small_payload)]
        * 2,
        ("dns:huge", "response", "2000", len(large_payload), None, None, large_payload),
    ]
    columns = [
        "target_uri",
        "record_type",
        substring("date", 1, 4),
        "payload",
        "server",
        "original.target_uri",
    ]
    assert_rows(
        result_df.select(*columns, "payload_sha1"),
        [(*row, hashlib.sha1(payload).hexdigest()) for *row, payload in expected],
    )


def test_writer_rolls_over_at_records_per_file_limit(spark, tmp_path):
    captures = b"".join(
        make_archive_record(f"http://a.example/{i}", HTTP_OK_HEADER) for i in range(7)
    )
    records_df = arc.to_warc(
        arc.read_arc(spark, write_files(tmp_path / "in", old=captures))
    )
    warc.write_warc(records_df, str(tmp_path / "out"), records_per_file=3)
    assert sorted(
        len(split_gzip_members(file.read_bytes()))
        for file in (tmp_path / "out").glob("*.warc.gz")
    ) == [1, 3, 3]


def test_empty_input_directory_produces_no_records(spark, tmp_path):
    records_df = warc.mark_revisits(
        arc.to_warc(arc.read_arc(spark, write_files(tmp_path / "in")))
    )
    warc.write_warc(records_df, str(tmp_path / "out"))
    assert warc.read_warc(spark, str(tmp_path / "out")).collect() == []
