"""Building blocks of the SQL statements beside the queries, in DuckDB's dialect."""

from linepulse.schemas import INTEGER_FIELDS, WIRE_FIELDS


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def parse_timestamp(text: str) -> str:
    shape = r"(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d) \d\d:\d\d:\d\d"
    return f"""CASE WHEN regexp_full_match({text}, '{shape}') AND {text} NOT LIKE '0000%'
        THEN try_strptime(replace({text}, '/', '-'), '%Y-%m-%d %H:%M:%S') END"""


def floor_div(value: str, step: int) -> str:
    """Division that rounds down; ``//`` cuts toward zero, which is wrong for times before 1970."""
    return f"({value} // {step} - ({value} % {step} < 0)::INT)"


def interval_end(timestamp: str, length_millis: int = 120_000) -> str:
    return f"({floor_div(f'epoch_us({timestamp})', length_millis * 1000)} + 1) * {length_millis}"


def to_epoch_millis(timestamp: str) -> str:
    return floor_div(f"epoch_us({timestamp})", 1000)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def percentile(value: str, percent: int) -> str:
    """The least value with ``percent`` of the values at or below it."""
    return f"list({value} ORDER BY {value} NULLS LAST)[(count({value}) * {percent} + 99) // 100]"


def extract_vlan(port: str = "nas_port") -> str:
    return f"(({port} & 16777215) >> CASE WHEN contains(session_id, 'atm') THEN 16 ELSE 12 END)"


RECORDS_WITH_DSLAM = f"""
    SELECT *, {extract_vlan()} AS vlan, bras || '/' || {extract_vlan()} AS dslam, {interval_end("arrived_at")} AS time_millis
    FROM cdr_records WHERE session_id IS NOT NULL AND bras IS NOT NULL AND nas_port IS NOT NULL
"""

RECORDS_BY_RECORD_TIME = f"""
    SELECT * REPLACE ({interval_end("last_update")} AS time_millis) FROM ({RECORDS_WITH_DSLAM}) WHERE last_update IS NOT NULL
"""

RECORDS_WITH_DUPLICATE_FLAG = f"""
    SELECT *, (arrived_at <= lag(arrived_at) OVER copies + INTERVAL 1 HOUR) IS TRUE AS resent FROM cdr_records
    WINDOW copies AS (PARTITION BY {", ".join(WIRE_FIELDS)} ORDER BY arrived_at, record_id)
"""

NEWEST_FIRST = (
    "last_update DESC NULLS LAST, state IS DISTINCT FROM 'A' DESC, record_id DESC"
)

IS_ALERT = """(
    cdr_rate_change <= -0.5 OR start_ratio <= 0.2
    OR cdr_rate_change >= 1.5 AND NOT isnan(cdr_rate_change)
    OR short_stop_ratio >= 0.3 AND NOT isnan(short_stop_ratio)
)"""

MASKS = f"SELECT *, {strip_whitespace('entry')} AS name FROM element_masks"

# Whether a row of MASKS covers the located record r.
MASK_MATCH_CONDITION = """
    listed_from <= r.arrived_at AND (listed_until IS NULL OR r.arrived_at < listed_until)
    AND CASE list_kind WHEN 'bras' THEN name = r.bras WHEN 'dslam' THEN name = r.dslam
        WHEN 'vlan' THEN regexp_full_match(name, '[0-9]+') AND TRY_CAST(name AS BIGINT) = r.vlan END
"""

IS_MASKED = f"EXISTS (SELECT 1 FROM ({MASKS}) WHERE {MASK_MATCH_CONDITION})"

HOUR_OF_INTERVAL = "(time_millis - 1) // 3600000 * 3600000"

RATES = """
    SELECT time_millis, bras, dslam, max(cdr_rate) AS cdr_rate FROM stats_history WHERE isfinite(cdr_rate) GROUP BY ALL
"""

# The stretches of intervals for which a session is open on an element; the last one has no end.
OPEN_SESSION_SPANS = f"""
    SELECT bras, dslam, time_millis AS since,
        lead(time_millis) OVER (PARTITION BY session_id ORDER BY time_millis) AS until
    FROM (SELECT * FROM ({RECORDS_WITH_DSLAM})
          QUALIFY row_number() OVER (PARTITION BY session_id, time_millis ORDER BY {NEWEST_FIRST}) = 1)
    QUALIFY state = 'A'
"""


def select_text_fields(table: str) -> str:
    """A table of lines with each line's first 14 fields, stripped."""
    columns = ", ".join(
        f"{strip_whitespace(f'fields[{i}]')} AS {name}"
        for i, name in enumerate(WIRE_FIELDS, 1)
    )
    return f"SELECT *, {columns} FROM (SELECT *, string_split(line, ',') AS fields FROM {table})"


def select_parsed_lines(table: str) -> str:
    """A table of lines with their typed fields, and the ``reason`` for which each invalid one is refused."""
    integers = ", ".join(f"{parse_integer(name)} AS {name}" for name in INTEGER_FIELDS)
    failures = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in INTEGER_FIELDS)
    return f"""
        SELECT *, bras || '/' || {extract_vlan()} AS dslam,
            CASE WHEN {strip_whitespace("line")} = '' THEN 'blank' WHEN len(fields) <> 14 THEN 'field_count' {failures}
            END AS reason
        FROM (SELECT * REPLACE ({integers}, if(fields[14] = '', 'none', termination_cause) AS termination_cause)
              FROM ({select_text_fields(table)}))
    """


def select_feed_records(
    interval_millis: int = 120_000, table: str = "cdr_lines", clock: str = "arrived_at"
) -> str:
    """The valid lines of a feed in their intervals of arrival."""
    time = interval_end(clock, interval_millis)
    return f"SELECT *, {time} AS time_millis FROM ({select_parsed_lines(table)}) WHERE reason IS NULL"


def select_backfilled_statistics(statistics: str) -> str:
    """Statistics in which the rows ``recomputed`` from the archive replace those of the same time and element."""
    recorded = select_feed_records(
        table="cdr_archive", clock=parse_timestamp("last_update")
    )
    return f"""
        WITH fresh AS ({select_health_metrics(select_counters(f"{recorded} AND time_millis IS NOT NULL"))})
        SELECT *, true AS recomputed FROM fresh
        UNION ALL SELECT *, false FROM ({statistics}) ANTI JOIN fresh USING (time_millis, bras, dslam)
    """


def select_counters(records: str, node: str = "bras, dslam") -> str:
    """The four counters per node and interval."""
    return f"""
        SELECT time_millis, {node}, count(*) AS total, count(*) FILTER (state = 'A') AS starts,
            count(*) FILTER (state = 'C' AND duration < 5) AS short_stops,
            count(*) FILTER (state = 'C' AND duration >= 5) AS long_stops
        FROM ({records}) GROUP BY ALL
    """


def select_health_metrics(counted: str, node: str = "bras, dslam") -> str:
    """The four health measures, from counters."""
    return f"""
        SELECT time_millis, {node}, total / 120 AS cdr_rate,
            if(p > 10, (total - p) / p, 0) AS cdr_rate_change,
            if(total > 10, starts / total, 1) AS start_ratio,
            if(total > 10, short_stops / total, 0) AS short_stop_ratio
        FROM (SELECT *, lag(total) OVER (PARTITION BY {node} ORDER BY time_millis) AS p FROM ({counted}))
    """


def scores(records: str, until: str = "SELECT max(time_millis) FROM counted") -> str:
    """Each count against the non-empty ones among its last three intervals."""
    return f"""
        WITH counted AS ({select_counters(records)}),
        scored AS (
            SELECT DISTINCT time_millis + ahead AS time_millis, bras, dslam
            FROM (SELECT *, unnest([0, 120000, 240000]) AS ahead FROM counted)
        ),
        sums AS (
            SELECT s.time_millis, s.bras, s.dslam, count(*) AS m, sum(total) AS s1, sum(total * total) AS s2,
                coalesce(max(total) FILTER (c.time_millis = s.time_millis), 0) AS n
            FROM scored s JOIN counted c ON s.bras = c.bras AND s.dslam = c.dslam
                AND c.time_millis BETWEEN s.time_millis - 240000 AND s.time_millis
            WHERE s.time_millis <= ({until}) GROUP BY ALL
        )
        SELECT time_millis, bras, dslam, n / 120 AS cdr_rate, s1 / m / 120 AS mean_rate,
            sqrt(m * s2 - s1 * s1) / m / 120 AS stdev_rate,
            if(m * s2 = s1 * s1, 0, (m * n - s1) / sqrt(m * s2 - s1 * s1)) AS sigmas
        FROM sums
    """


def select_open_sessions(
    records: str, newest_first: str = f"time_millis DESC, {NEWEST_FIRST}"
) -> str:
    """The sessions whose deciding record is active."""
    return f"""
        SELECT session_id, phone, user_ip, bras, dslam, last_server FROM ({records})
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY {newest_first}) = 1 AND state = 'A'
    """
