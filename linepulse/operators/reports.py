"""Build the dashboard's three JSON reports.

Entries are serialized and sorted in parallel as fragments; only the final concatenation runs in one task per
document. For documents too large for a single value, the ``*_lines`` functions skip that step: their rows, read
in order, form the same JSON with line breaks between the fragments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    element_at,
    format_string,
    inline,
    lit,
    nullif,
    regexp_extract,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from linepulse.functions.clock import DAY_MILLIS, floor_to_multiple, hour_of_interval
from linepulse.functions.json_text import (
    concat_sorted,
    json_array,
    json_fixed_point,
    json_number,
    json_object,
    json_string,
)
from linepulse.functions.values import finite_or_null, all_not_null
from linepulse.operators.dashboard import (
    DEFAULT_DSLAM,
    rate_change_band,
    get_latest_snapshot,
    sum_sessions,
    with_age,
)
from linepulse.schemas import ELEMENT_KEYS
from linepulse.sources.scratch import materialize

_RATE_DECIMALS = 6


def build_sessions_report(session_counts: DataFrame) -> DataFrame:
    """Build one JSON report of open sessions per access node and per access server in the latest snapshot."""
    nodes, servers = _build_session_fragments(session_counts)
    report = json_object(
        sessionsPerDslam=json_array(concat_sorted(col("nodes"), "place")),
        sessionsPerBras=json_array(concat_sorted(col("servers"), "place")),
    )
    fragments = nodes.unionByName(servers, allowMissingColumns=True)
    return fragments.agg(
        F.max("time_millis").alias("time_millis"), report.alias("report")
    )


def build_sessions_report_lines(session_counts: DataFrame) -> DataFrame:
    """Return the ``build_sessions_report`` document as ordered lines of ``text``."""
    nodes, servers = _build_session_fragments(session_counts)
    single_row = session_counts.sparkSession.range(1)
    null_sort_key = lit(None)
    return _fragments_to_lines(
        single_row.select(null_sort_key, lit('{"sessionsPerDslam":[')),
        nodes.select("place", "nodes"),
        single_row.select(null_sort_key, lit('],"sessionsPerBras":[')),
        servers.select("place", "servers"),
        single_row.select(null_sort_key, lit("]}")),
    )


def _build_session_fragments(session_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    snapshot = get_latest_snapshot(session_counts)
    server = json_string(col("bras"))
    sessions = json_number(col("sessions"))
    node_entry = json_array(json_string(col("dslam")), server, sessions)
    # Names sharing a prefix up to the first slash sort contiguously, so grouping by it preserves the order.
    nodes = snapshot.groupBy(
        "time_millis", regexp_extract("dslam", r"\A[^/]*/?", 0).alias("place")
    ).agg(concat_sorted(node_entry, "dslam", "bras", "sessions").alias("nodes"))
    servers = sum_sessions(snapshot, "bras").select(
        col("bras").alias("place"), json_array(server, sessions).alias("servers")
    )
    return nodes, servers


def build_rate_change_report(
    statistics: DataFrame, now_millis: int | None = None
) -> DataFrame:
    """Build one JSON report per hour with its banded rate changes, access node ID-to-name map and age."""
    servers = _build_rate_change_fragments(statistics, now_millis)
    report = json_object(
        dslamMap=json_object(concat_sorted(col("members"), "bras")),
        events=json_array(concat_sorted(col("entries"), "bras")),
        maxTime=json_number(F.min("age")),
    )
    return servers.groupBy("hour_millis").agg(
        zeroifnull(F.sum("size")).alias("events"), report.alias("report")
    )


def build_rate_change_report_lines(
    statistics: DataFrame, now_millis: int | None = None
) -> DataFrame:
    """Return the ``build_rate_change_report`` documents as ordered lines of ``text``, earliest hour first."""
    servers = materialize(
        _build_rate_change_fragments(statistics, now_millis), "fragments"
    )
    hours = servers.groupBy("hour_millis").agg(F.min("age").alias("age"))
    null_sort_key = lit(None)
    return _fragments_to_lines(
        hours.select("hour_millis", null_sort_key, lit('{"dslamMap":{')),
        servers.select("hour_millis", "bras", "members"),
        hours.select("hour_millis", null_sort_key, lit('},"events":[')),
        servers.select("hour_millis", "bras", "entries"),
        hours.select(
            "hour_millis",
            null_sort_key,
            format_string('],"maxTime":%s}', json_number(col("age"))),
        ),
    )


def _build_rate_change_fragments(
    statistics: DataFrame, now_millis: int | None
) -> DataFrame:
    """Build JSON fragments per hour and access server, offsetting node IDs by the preceding servers' node count."""
    # Most rows only record a node's presence. Deduplicate them and count repeated events before collecting lists.
    time = col("time_millis")
    band = rate_change_band()
    preaggregated = statistics.groupBy(
        hour_of_interval(time).alias("hour_millis"),
        *ELEMENT_KEYS,
        band.alias("band"),
        when(band.isNotNull(), time),
    ).agg(F.max(time).alias("time_millis"), count("*").alias("repeats"))
    event = when(
        all_not_null("band"), struct("time_millis", "band", "seconds_ago", "repeats")
    )
    nodes = (
        with_age(preaggregated, statistics, now_millis)
        .groupBy("hour_millis", "dslam")
        .agg(
            F.min("bras").alias("bras"),
            F.min("seconds_ago").alias("age"),
            F.sum(event["repeats"]).alias("size"),
            sort_array(collect_list(event)).alias("events"),
        )
    )
    rank = row_number().over(Window.partitionBy("hour_millis", "bras").orderBy("dslam"))
    indexed_nodes = nodes.join(_compute_id_offsets(statistics), ["hour_millis", "bras"])
    indexed_nodes = indexed_nodes.withColumn("id", col("first_id") + rank - 1)
    node_id = col("id").cast("string")

    def serialize_event(node_event: Column) -> Column:
        entry = json_array(
            json_number(node_event["seconds_ago"]),
            node_id,
            json_number(node_event["band"]),
        )
        return concat(entry, repeat(concat(lit(","), entry), node_event["repeats"] - 1))

    map_entry = concat(lit('"'), node_id, lit('":'), json_string(col("dslam")))
    events_json = when(
        all_not_null("size"), array_join(transform("events", serialize_event), ",")
    )
    return indexed_nodes.groupBy("hour_millis", "bras").agg(
        concat_sorted(map_entry, "id").alias("members"),
        nullif(concat_sorted(events_json, "id"), lit("")).alias("entries"),
        F.min("age").alias("age"),
        F.sum("size").alias("size"),
    )


def _compute_id_offsets(statistics: DataFrame) -> DataFrame:
    """Compute each access server's node ID offset per hour: the number of nodes on all preceding servers."""

    def append_running_total(totals: Column, node_count: Column) -> Column:
        return array_append(totals, element_at(totals, -1) + node_count)

    nodes = statistics.groupBy(
        hour_of_interval(col("time_millis")).alias("hour_millis"), "dslam"
    )
    counts = (
        nodes.agg(F.min("bras").alias("bras")).groupBy("hour_millis", "bras").count()
    )
    hours = counts.groupBy("hour_millis").agg(
        sort_array(collect_list(struct("bras", "count"))).alias("servers")
    )
    first_ids = aggregate(
        col("servers.count"), array(lit(0).cast("bigint")), append_running_total
    )
    server_offsets = arrays_zip(
        col("servers.bras").alias("bras"), first_ids.alias("first_id")
    )
    return hours.select("hour_millis", inline(server_offsets))


def build_rate_history_reports(
    statistics: DataFrame, now_millis: int | None = None
) -> DataFrame:
    """Build one JSON report per access node with all its rates, oldest first."""
    fragments = _build_daily_rate_fragments(
        with_age(statistics, statistics, now_millis)
    )
    return fragments.groupBy("dslam").agg(*_history_columns(col("dslam")))


def build_rate_history_report(
    statistics: DataFrame, dslam: str = DEFAULT_DSLAM, now_millis: int | None = None
) -> DataFrame:
    """Build the rate history report for one access node. The rate list is empty if the node is unknown."""
    fragments = _build_daily_rate_fragments(
        with_age(statistics.filter(col("dslam") == dslam), statistics, now_millis)
    )
    return fragments.agg(lit(dslam).alias("dslam"), *_history_columns(lit(dslam)))


def build_rate_history_report_lines(
    statistics: DataFrame, dslam: str = DEFAULT_DSLAM, now_millis: int | None = None
) -> DataFrame:
    """Return the ``build_rate_history_report`` document as ordered lines of ``text``."""
    fragments = _build_daily_rate_fragments(
        with_age(statistics.filter(col("dslam") == dslam), statistics, now_millis)
    )
    single_row = statistics.sparkSession.range(1)
    null_sort_key = lit(None)
    return _fragments_to_lines(
        single_row.select(null_sort_key, lit('{"cdrRates":[')),
        fragments.select("day", "entries"),
        single_row.select(
            null_sort_key, format_string('],"dslam":%s}', json_string(lit(dslam)))
        ),
    )


def _build_daily_rate_fragments(statistics_with_age: DataFrame) -> DataFrame:
    entry = json_array(
        json_number(col("seconds_ago")), json_fixed_point(col("rate"), _RATE_DECIMALS)
    )
    return (
        statistics_with_age.withColumn("rate", finite_or_null("cdr_rate"))
        .withColumn("entry", entry)
        .groupBy(
            "dslam", floor_to_multiple(col("time_millis"), DAY_MILLIS).alias("day")
        )
        .agg(
            count("*").alias("points"),
            concat_sorted(col("entry"), "time_millis", "rate").alias("entries"),
        )
    )


def _history_columns(dslam: Column) -> list[Column]:
    report = json_object(
        cdrRates=json_array(concat_sorted(col("entries"), "day")),
        dslam=json_string(dslam),
    )
    return [zeroifnull(F.sum("points")).alias("points"), report.alias("report")]


def _fragments_to_lines(*sections: DataFrame) -> DataFrame:
    """Union and sort the fragments of all sections, prefixing all but the first of each section with a comma.

    Section columns are positional: the document keys (if there are multiple documents), the sort key and the text.
    """
    document_keys = sections[0].columns[:-2]
    section_keys = [*document_keys, "section"]
    sort_key = struct("place")
    indexed_sections = (
        section.toDF(*document_keys, "place", "text").withColumn("section", lit(index))
        for index, section in enumerate(sections)
    )
    fragments = materialize(
        reduce(DataFrame.union, indexed_sections).filter(all_not_null("text")), "lines"
    )
    min_sort_keys = fragments.groupBy(*section_keys).agg(F.min(sort_key).alias("first"))
    text = concat(when(sort_key == col("first"), "").otherwise(","), "text")
    return (
        fragments.join(min_sort_keys, section_keys)
        .orderBy(*section_keys, "place")
        .select(text.alias("text"))
    )
