"""Parse wire-format lines into records and serialize them back. Supports batch and streaming DataFrames.

A line has 14 comma-separated fields, with no quoting. It is *valid* if it has exactly 14 fields and its port,
byte counters and duration are integers. Input columns other than ``line`` are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    get,
    inline,
    size,
    struct,
    when,
    xxhash64,
)

from linepulse.functions.clock import format_time, parse_time
from linepulse.functions.records import dslam_name
from linepulse.functions.text import strip, split_and_trim, to_integer
from linepulse.schemas import INTEGER_FIELDS, TEXT_FIELDS, TIME_FIELDS, WIRE_FIELDS

NO_CAUSE = "none"
RECORD_COLUMNS = [*WIRE_FIELDS, "dslam"]

# Values of the ``outcome`` partition column, which separates valid from invalid rows in job output.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def parse_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse each line into typed fields, adding ``field_count`` and, for invalid lines, a rejection ``reason``.

    The reason is ``blank``, ``field_count`` or the name of the first integer field that fails to parse.
    If ``lenient``, fields after the 14th are ignored, and unparseable numbers other than the port become null.
    """
    line = col("line")
    raw_fields = _raw_field_columns()
    integer_fields = struct(
        *(to_integer(raw_fields.pop(name)).alias(name) for name in INTEGER_FIELDS)
    )
    extra_field_count = size("_fields") - len(WIRE_FIELDS)
    is_cause_missing = line.endswith(",") & (extra_field_count == 0)
    raw_fields["termination_cause"] = when(is_cause_missing, NO_CAUSE).otherwise(
        raw_fields["termination_cause"]
    )
    malformed_reason = when(strip(line) == "", "blank").otherwise("field_count")
    reason = when(
        extra_field_count < 0 if lenient else extra_field_count != 0, malformed_reason
    )
    for name in ["nas_port"] if lenient else INTEGER_FIELDS:
        reason = reason.when(col(name).isNull(), name)
    return (
        _split_fields(lines)
        .select("*", inline(array(integer_fields)))
        .withColumns(raw_fields | {"field_count": size("_fields")})
        .withColumns({"dslam": dslam_name(col("nas_port")), "reason": reason})
        .drop("_fields")
    )


def is_valid() -> Column:
    """Return whether a parsed line has no rejection reason."""
    return col("reason").isNull()


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Return valid lines with their typed fields and ``dslam``. Both timestamp fields remain strings."""
    return parse_lines(lines).filter(is_valid()).drop("reason", "field_count")


def parse_typed_records(lines: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse a feed's valid lines into the stored record schema. Unparseable timestamps become null.

    Feeds have no ``record_id``, so a hash of the file name and line serves as a deterministic tie-breaker.
    """
    return (
        parse_valid_records(lines)
        .withColumns({name: parse_time(col(name), time_format) for name in TIME_FIELDS})
        .select(
            xxhash64("file_name", "line").alias("record_id"), "arrived_at", *WIRE_FIELDS
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, with ``reason`` and ``field_count``."""
    return (
        parse_lines(lines)
        .filter(~is_valid())
        .select(*lines.columns, "reason", "field_count")
    )


def validation_outcome() -> Column:
    """Return ``ACCEPTED`` for rows without a ``reason`` and ``QUARANTINED`` otherwise."""
    return when(is_valid(), ACCEPTED).otherwise(QUARANTINED).alias("outcome")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return records and rejected lines together, so one pass can write both, partitioned by ``outcome``."""
    valid = is_valid()
    return parse_lines(lines).select(
        *(name for name in lines.columns if name != "line"),
        *(when(valid, col(name)).alias(name) for name in RECORD_COLUMNS),
        when(~valid, col("line")).alias("line"),
        "reason",
        validation_outcome(),
    )


def accepted_part(triaged: DataFrame) -> DataFrame:
    """Return the accepted, typed records from the output of ``classify_lines``."""
    return triaged.filter(col("outcome") == ACCEPTED).drop("line", "reason", "outcome")


def quarantined_part(triaged: DataFrame) -> DataFrame:
    """Return the quarantined raw lines and their ``reason`` from the output of ``classify_lines``."""
    return triaged.filter(col("outcome") == QUARANTINED).drop(
        *RECORD_COLUMNS, "outcome"
    )


def parse_records_leniently(lines: DataFrame) -> DataFrame:
    """Parse the first 14 fields as strings, dropping shorter lines. An unparseable port yields no ``dslam``."""
    return (
        _split_fields(lines)
        .filter(size("_fields") >= len(WIRE_FIELDS))
        .withColumns(_raw_field_columns())
        .withColumn("dslam", dslam_name(to_integer(col("nas_port"))))
        .drop("_fields")
    )


def format_records(records: DataFrame) -> DataFrame:
    """Serialize typed records to ``line``, setting ``reason`` for those the wire format cannot represent."""
    string_fields = [
        format_time(col(name)) if name in TIME_FIELDS else col(name).cast("string")
        for name in WIRE_FIELDS
    ]
    null_errors = [
        when(col(name).isNull(), f"{name} is missing") for name in INTEGER_FIELDS
    ]
    delimiter_errors = [
        when(_contains_delimiter(col(name)), f"{name} holds a separator")
        for name in TEXT_FIELDS
    ]
    return records.withColumns(
        {
            "line": array_join(array(*string_fields), ",", ""),
            "reason": coalesce(*null_errors, *delimiter_errors),
        }
    )


def _contains_delimiter(text: Column) -> Column:
    return text.contains(",") | text.contains("\n") | text.contains("\r")


def _split_fields(lines: DataFrame) -> DataFrame:
    # Catalyst inlines a projected expression into every filter that uses it, but never a generator's output.
    # Exploding a single-element array, here and for the integer fields, ensures one evaluation per line.
    return lines.withColumn("_fields", explode(array(split_and_trim(col("line")))))


def _raw_field_columns() -> dict[str, Column]:
    return {name: get("_fields", index) for index, name in enumerate(WIRE_FIELDS)}
