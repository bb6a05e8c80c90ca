"""Column lists and table schemas.

A *record* (CDR) describes one subscriber session. A *bras* is an access server, a *dslam* is an access node
under it, and a (bras, dslam) pair identifies an *element*. ``time_millis`` is always the end of an interval.
"""

# The fields of one line of the wire format, in order.
WIRE_FIELDS = [
    "last_update",
    "start_time",
    "session_id",
    "state",
    "phone",
    "login",
    "nas_port",
    "bras",
    "bytes_down",
    "bytes_up",
    "duration",
    "user_ip",
    "last_server",
    "termination_cause",
]
TIME_FIELDS = ["last_update", "start_time"]
INTEGER_FIELDS = ["nas_port", "bytes_down", "bytes_up", "duration"]
TEXT_FIELDS = [name for name in WIRE_FIELDS if name not in TIME_FIELDS + INTEGER_FIELDS]

ELEMENT_KEYS = ["bras", "dslam"]
ELEMENT_INTERVAL_KEYS = ["time_millis", *ELEMENT_KEYS]
COUNTER_COLUMNS = ["total", "starts", "short_stops", "long_stops"]
METRIC_COLUMNS = ["cdr_rate", "cdr_rate_change", "start_ratio", "short_stop_ratio"]
SESSION_COLUMNS = ["session_id", "phone", "user_ip", "bras", "dslam", "last_server"]

RECORDS_SCHEMA = (
    "record_id bigint, arrived_at timestamp, last_update timestamp, start_time timestamp, session_id string, "
    "state string, phone string, login string, nas_port bigint, bras string, bytes_down bigint, "
    "bytes_up bigint, duration bigint, user_ip string, last_server string, termination_cause string"
)
FEED_LINES_SCHEMA = (
    "line_id bigint, file_name string, arrived_at timestamp, line string"
)
DELAYED_LINES_SCHEMA = "line_id bigint, file_name string, modified_at timestamp, visible_at timestamp, line string"
ARCHIVE_LINES_SCHEMA = "line_id bigint, archive_name string, line string"
OPEN_SESSIONS_SCHEMA = "session_id string, phone string, user_ip string, bras string, dslam string, last_server string"
STATISTICS_SCHEMA = (
    "time_millis bigint, bras string, dslam string, "
    "cdr_rate double, cdr_rate_change double, start_ratio double, short_stop_ratio double"
)
SCORES_SCHEMA = (
    "time_millis bigint, bras string, dslam string, "
    "cdr_rate double, mean_rate double, stdev_rate double, sigmas double"
)
INTERVAL_COUNTERS_SCHEMA = "time_millis bigint, bras string, dslam string, total bigint, starts bigint, short_stops bigint, long_stops bigint"
EVENT_LOG_SCHEMA = "bras string, dslam string, events array<struct<time_millis: bigint, sigmas: double>>"
SILENCE_ALARMS_SCHEMA = "time_millis bigint, bras string, dslam string, records_before bigint, cleared_millis bigint"
SESSION_CHANGES_SCHEMA = "time_millis bigint, session_id string, change_kind string, from_dslam string, to_dslam string"
SESSION_COUNTS_SCHEMA = "time_millis bigint, bras string, dslam string, sessions bigint"
OVERDUE_RECORDS_SCHEMA = (
    "file_name string, modified_at timestamp, arrived_at timestamp, "
    "time_millis bigint, bras string, dslam string, records bigint"
)
FAULT_TICKETS_SCHEMA = "ticket_id bigint, bras string, dslam string, opened_at timestamp, closed_at timestamp, fault_kind string"
LINE_ACTIVITY_SCHEMA = "seq bigint, client bigint, ts timestamp"
IP_LOOKUPS_SCHEMA = "lookup_id bigint, user_ip string, seen_at timestamp"
ELEMENT_MASKS_SCHEMA = "mask_id bigint, list_kind string, entry string, listed_from timestamp, listed_until timestamp"
