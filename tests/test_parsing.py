"""Tests for wire format parsing and serialization. The malformed lines are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import coalesce, col, unix_millis

from linepulse import schemas
from linepulse.functions.clock import parse_time
from linepulse.functions.text import split_and_trim
from linepulse.operators import parsing
from tests.compare import assert_rows
from tests.rows import make_dataframe, line, millis_at, make_record


def make_lines_df(spark, raw_lines):
    return make_dataframe(spark, "line string", [(text,) for text in raw_lines])


def test_derives_dslam_from_nas_port(spark):
    expected = {
        line(): "10.0.0.4/1",
        line(nas_port=0x123456): "10.0.0.4/291",
        line(nas_port=0x123456, session_id="x-atm-1"): "10.0.0.4/18",
        line(nas_port=0x123456, session_id="x-ATM-1"): "10.0.0.4/291",
        line(nas_port=0x81022FFF): "10.0.0.4/34",
        line(nas_port=-1): "10.0.0.4/4095",
        line(nas_port=" +04936\t", bras=" b "): "b/1",
    }
    assert_rows(
        parsing.parse_valid_records(make_lines_df(spark, expected)).select(
            "line", "dslam"
        ),
        expected.items(),
    )


def test_termination_cause_defaults_to_none_only_if_empty_before_trimming(spark):
    expected = {
        line(termination_cause=""): "none",
        line(termination_cause="", last_server=""): "none",
        line(termination_cause=" "): "",
        line(termination_cause="\tLost Carrier\xa0 "): "Lost Carrier\xa0",
    }
    assert_rows(
        parsing.parse_valid_records(make_lines_df(spark, expected)).select(
            "line", "termination_cause"
        ),
        expected.items(),
    )


def test_rejected_line_reports_first_validation_failure(spark):
    expected = {
        "": "blank",
        " \t\x00": "blank",
        " , ": "field_count",
        line(login='"a,b"'): "field_count",
        ",".join(schemas.WIRE_FIELDS): "nas_port",
        line(bytes_down="1.5", duration="x"): "bytes_down",
        line(bytes_up=2**63): "bytes_up",
        line(duration=""): "duration",
        line(duration="1 2"): "duration",
        line(duration="12\x7f"): "duration",
    }
    lines_df = make_lines_df(
        spark, [*expected, line(bytes_up=2**63 - 1, last_update="never")]
    )
    assert_rows(
        parsing.get_rejected_lines(lines_df).select("line", "reason"), expected.items()
    )


def test_lenient_parser_accepts_extra_fields_and_invalid_numbers(spark):
    lines_df = make_lines_df(
        spark,
        [line(duration="x") + ",more", line(nas_port="x", termination_cause=""), "a,b"],
    )
    parsed_df = parsing.parse_records_leniently(lines_df).select(
        "duration", "termination_cause", "dslam"
    )
    assert_rows(parsed_df, [("x", "Idle", "10.0.0.4/1"), ("0", "", None)])


def test_split_and_trim_matches_per_field_strip(spark):
    rng = random.Random(3)
    raw_lines = [
        "".join(rng.choices("ab,, \t\x00\xa0\U0001f600", k=rng.randrange(9)))
        for _ in range(3000)
    ]
    raw_lines += ["a b" * 50_000, "a" + " " * 100_000 + "b"]
    expected = [
        (text, [field.strip(" \t\x00") for field in text.split(",")])
        for text in raw_lines
    ]
    assert_rows(
        make_lines_df(spark, raw_lines).select("line", split_and_trim(col("line"))),
        expected,
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_formats(spark):
    expected = {
        "2024-01-01 00:00:05": millis_at(5),
        "2024/03/10 02:30:00": millis_at(69 * 86_400 + 9000),
        "2024-02-30 00:00:00": None,
        "2024-01-01 23:59:60": None,
        "2024-1-1 00:00:05": None,
        "2024/01-01 00:00:05": None,
        "2024-01-01T00:00:05": None,
        "2024-01-01 00:00:05.5": None,
    }
    assert_rows(
        make_lines_df(spark, expected).select(
            "line", unix_millis(parse_time(col("line")))
        ),
        expected.items(),
    )


def test_lenient_parsing_requires_only_minimum_field_count_and_valid_port(spark):
    raw_lines = [
        f"{line()},more,",
        line(duration="1.5"),
        line(nas_port="x"),
        line().rpartition(",")[0],
    ]
    assert_rows(
        parsing.parse_lines(make_lines_df(spark, raw_lines), lenient=True).select(
            "reason", "duration", "termination_cause"
        ),
        [
            (None, 0, "Idle"),
            (None, None, "Idle"),
            ("nas_port", 0, "Idle"),
            ("field_count", 0, None),
        ],
    )


def test_formatting_truncates_fractional_seconds_and_reports_unserializable_fields(
    spark,
):
    records = [
        make_record(46_800.9, login=' "x" '),
        make_record(0, duration=None),
        make_record(0, login="a\rb"),
    ]
    formatted_df = parsing.format_records(
        make_dataframe(spark, schemas.RECORDS_SCHEMA, records)
    )
    assert_rows(
        formatted_df.select(coalesce("reason", "line")),
        zip(
            [
                '2024-01-01 13:00:00,,s1,A,p1, "x" ,4096,b,0,0,0,,,',
                "duration is missing",
                "login holds a separator",
            ]
        ),
    )
