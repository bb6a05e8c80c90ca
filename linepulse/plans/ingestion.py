"""Ingestion and export queries: parse the feed, profile and slice archives, and export records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.jobs import files
from linepulse.operators import archive, masks, parsing
from linepulse.operators.placement import resolve_dslam
from linepulse.plans import shared_sql as sql
from linepulse.schemas import (
    ELEMENT_KEYS,
    INTEGER_FIELDS,
    TEXT_FIELDS,
    TIME_FIELDS,
    WIRE_FIELDS,
)
from linepulse.sources.folders import Folder
from linepulse.sources.mask_lists import read_masks
from linepulse.sources.scratch import create_scratch_folder
from linepulse.sources.tables import read_table

_TIMED_ARCHIVE = f"""
    SELECT *, epoch_ms({sql.parse_timestamp("last_update")}) AS millis FROM ({sql.select_parsed_lines("cdr_archive")})
"""


def cdr_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into a typed record table, quarantining invalid lines, and return the table."""
    write_result = files.ingest_lines(
        read_table(spark, data_dir, "cdr_lines"), create_scratch_folder(spark, "ingest")
    )
    return write_result.accepted.select("line_id", *parsing.RECORD_COLUMNS)


CDR_INGEST_SQL = f"""
    SELECT line_id, {", ".join(WIRE_FIELDS)}, dslam FROM ({sql.select_parsed_lines("cdr_lines")}) WHERE reason IS NULL
"""


def cdr_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines rejected by the parser, with reasons, to help trace a faulty sender."""
    rejected = parsing.get_rejected_lines(read_table(spark, data_dir, "cdr_lines"))
    return rejected.select("line_id", "file_name", "reason", "field_count", "line")


CDR_REJECTS_SQL = f"""
    SELECT line_id, file_name, reason, len(fields)::INT AS field_count, line
    FROM ({sql.select_parsed_lines("cdr_lines")}) WHERE reason IS NOT NULL
"""


def parse_cdr_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into string columns, tolerating extra fields and malformed numbers."""
    return parsing.parse_records_leniently(
        read_table(spark, data_dir, "cdr_lines")
    ).select("line_id", *parsing.RECORD_COLUMNS)


PARSE_CDR_RAW_SQL = f"""
    SELECT line_id, {", ".join(WIRE_FIELDS)}, bras || '/' || {sql.extract_vlan(sql.parse_integer("nas_port"))} AS dslam
    FROM ({sql.select_text_fields("cdr_lines")}) WHERE len(fields) >= 14
"""


def cdr_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of each archive file without replaying it."""
    return archive.scan_archive(read_table(spark, data_dir, "cdr_archive"))


CDR_ARCHIVE_SCAN_SQL = f"""
    SELECT archive_name, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS valid_lines,
        count(millis) AS timed_lines, min(millis) AS first_millis, max(millis) AS last_millis,
        count(*) FILTER (millis < reached) AS out_of_order
    FROM (SELECT *, max(millis) OVER (PARTITION BY archive_name ORDER BY line_id) AS reached FROM ({_TIMED_ARCHIVE}))
    GROUP BY ALL
"""


def archive_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into ten-minute slices, write them as text files and summarize each slice."""
    write_result = files.slice_archive(
        read_table(spark, data_dir, "cdr_archive"),
        create_scratch_folder(spark, "slices"),
    )
    return archive.summarize_slices(write_result.accepted)


ARCHIVE_TIME_SLICES_SQL = f"""
    SELECT (millis - earliest) // 600000 + 1 AS slice_no, count(*) AS line_count, sum(length(line))::BIGINT AS chars,
        min(millis) AS first_millis, max(millis) AS last_millis
    FROM (SELECT *, min(millis) OVER () AS earliest FROM ({_TIMED_ARCHIVE}) WHERE millis IS NOT NULL) GROUP BY ALL
"""


def cdr_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored records as text files that the streaming jobs can read, and return the lines written."""
    return files.export_records(
        read_table(spark, data_dir, "cdr_records"),
        create_scratch_folder(spark, "export"),
    ).accepted


_WIRE_TEXTS = [
    (
        f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
        if name in TIME_FIELDS
        else f"{name}::VARCHAR"
    )
    for name in WIRE_FIELDS
]
CDR_EXPORT_SQL = rf"""
    SELECT concat_ws(',', {", ".join(f"coalesce({text}, '')" for text in _WIRE_TEXTS)}) AS line FROM cdr_records
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in INTEGER_FIELDS)}
        AND NOT regexp_matches(concat({", ".join(TEXT_FIELDS)}), '[,\r\n]')
"""


def exclude_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out records from equipment that was masked as faulty or under maintenance at the time."""
    records = resolve_dslam(read_table(spark, data_dir, "cdr_records"))
    unmasked_records = masks.exclude_masked(
        records, read_table(spark, data_dir, "element_masks")
    )
    return unmasked_records.select("record_id", "session_id", *ELEMENT_KEYS)


EXCLUDE_ELEMENTS_SQL = f"SELECT record_id, session_id, bras, dslam FROM ({sql.RECORDS_WITH_DSLAM}) r WHERE NOT {sql.IS_MASKED}"


def mask_list_audit(
    spark: SparkSession, data_dir: str, masks_path: str | None = None
) -> DataFrame:
    """Audit each maintenance mask for validity, matched records and overlap with other masks.

    ``masks_path`` overrides the stored mask table with a Parquet table or a hand-edited text file.
    """
    mask_lists = (
        read_masks(Folder(spark, masks_path))
        if masks_path
        else read_table(spark, data_dir, "element_masks")
    )
    return masks.audit_masks(
        resolve_dslam(read_table(spark, data_dir, "cdr_records")), mask_lists
    )


MASK_LIST_AUDIT_SQL = f"""
    WITH covered AS (
        SELECT mask_id, record_id, dslam, count(*) OVER (PARTITION BY record_id) = 1 AS alone
        FROM ({sql.MASKS}) JOIN ({sql.RECORDS_WITH_DSLAM}) r ON {sql.MASK_MATCH_CONDITION}
    )
    SELECT mask_id, CASE
            WHEN list_kind NOT IN ('bras', 'dslam', 'vlan') THEN 'unknown_kind'
            WHEN name IS NULL OR list_kind = 'vlan' AND NOT regexp_full_match(name, '[0-9]+') THEN 'unreadable'
            WHEN count(record_id) = 0 THEN 'unused' WHEN NOT bool_or(alone) THEN 'redundant' ELSE 'effective'
        END AS status,
        count(record_id) AS records, count(DISTINCT dslam) AS dslams, count(*) FILTER (alone) AS sole_records
    FROM ({sql.MASKS}) LEFT JOIN covered USING (mask_id) GROUP BY mask_id, list_kind, name
"""
