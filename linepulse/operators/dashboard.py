"""Operations dashboard tables, derived from the two result tables.

Ages are measured from ``now_millis``, which defaults to the latest timestamp in the statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nanvl,
    row_number,
    when,
    zeroifnull,
)

from linepulse.functions.clock import seconds_ago
from linepulse.functions.values import max_time_millis, all_not_null
from linepulse.operators.health import ROOT_NODE
from linepulse.operators.ordering import with_global_row_number
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS

# The access node whose history is shown when none is specified.
DEFAULT_DSLAM = "10.0.0.1/2"

# The chart's rate change bands and the thresholds between them.
BANDS = {"below_50": -2, "below_25": -1, "above_25": 1, "above_50": 2}
_SMALL_CHANGE_THRESHOLD = 0.25
_LARGE_CHANGE_THRESHOLD = 0.5


def get_latest_snapshot(session_counts: DataFrame) -> DataFrame:
    """Return the rows at the latest timestamp. An element missing from the snapshot has no sessions."""
    return session_counts.filter(col("time_millis") == max_time_millis(session_counts))


def sum_sessions(snapshot: DataFrame, *keys: str) -> DataFrame:
    """Sum a snapshot's sessions by the given keys, treating null counts as zero."""
    return snapshot.groupBy(*keys).agg(zeroifnull(F.sum("sessions")).alias("sessions"))


def build_topology_rollup(snapshot: DataFrame) -> DataFrame:
    """Sum sessions per access node, per access server and overall. Unlike ``rollup``, empty input yields a total."""
    nodes = sum_sessions(snapshot, *ELEMENT_KEYS)
    return (
        nodes.withColumn("tier", lit("dslam"))
        .unionByName(
            sum_sessions(nodes, "bras").withColumn("tier", lit("bras")),
            allowMissingColumns=True,
        )
        .unionByName(
            sum_sessions(nodes).withColumn("tier", lit("global")),
            allowMissingColumns=True,
        )
        .select("tier", *ELEMENT_KEYS, "sessions")
    )


def build_topology_tree(snapshot: DataFrame) -> DataFrame:
    """Build node-parent rows for a treemap. Internal nodes have 0 sessions because the chart sums the leaves."""
    leaves = snapshot.select(
        col("dslam").alias("node"), col("bras").alias("parent"), "sessions"
    )
    servers = snapshot.select("bras").distinct().select("bras", lit(ROOT_NODE), lit(0))
    root = snapshot.sparkSession.range(1, numPartitions=1).select(
        lit(ROOT_NODE), lit(None), lit(0)
    )
    return leaves.union(servers).union(root)


def build_dslam_index(statistics: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign dense, zero-based ids to access nodes, ordered by their minimum ``bras`` and then by name.

    ``extra_cols`` lists additional columns to keep, each of which must have a single value per node.
    """
    # ``min`` on a string column would sort every row of the table, whereas ``distinct`` uses hash aggregation.
    rank = row_number().over(Window.partitionBy("dslam").orderBy("bras"))
    elements = statistics.select(*ELEMENT_KEYS, *extra_cols).distinct()
    nodes = elements.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")
    return with_global_row_number(nodes, ELEMENT_KEYS, "dslam_id", first=0).select(
        "dslam", "dslam_id", "bras", *extra_cols
    )


def rate_change_band(four_bands: bool = False) -> Column:
    """Return a row's rate change band, or null for a small change. Increases share one band unless ``four_bands``."""
    change = nanvl("cdr_rate_change", lit(0.0))
    return (
        when(change < -_LARGE_CHANGE_THRESHOLD, BANDS["below_50"])
        .when(change < -_SMALL_CHANGE_THRESHOLD, BANDS["below_25"])
        .when(
            change > _LARGE_CHANGE_THRESHOLD,
            BANDS["above_50" if four_bands else "above_25"],
        )
        .when(change > _SMALL_CHANGE_THRESHOLD, BANDS["above_25"])
    )


def with_age(
    df: DataFrame, statistics: DataFrame, now_millis: int | None = None
) -> DataFrame:
    """Add ``seconds_ago`` to a DataFrame derived from ``statistics``."""
    now = max_time_millis(statistics) if now_millis is None else lit(now_millis)
    return df.withColumn("seconds_ago", seconds_ago(now, col("time_millis")))


def get_rate_change_events(
    statistics: DataFrame, now_millis: int | None = None, four_bands: bool = False
) -> DataFrame:
    """Return the statistics rows whose rate change falls in a band, with their age and access node id."""
    events = statistics.withColumn("band", rate_change_band(four_bands)).filter(
        all_not_null("band")
    )
    return (
        with_age(events, statistics, now_millis)
        .join(build_dslam_index(statistics).drop("bras"), "dslam")
        .select("time_millis", "dslam", "dslam_id", "seconds_ago", "band")
    )


def pivot_bands(events: DataFrame) -> DataFrame:
    """Build one chart series per band, keeping one row per event. ``pivot`` would merge simultaneous events."""
    series = (
        when(col("band") == band, col("dslam_id")).alias(name)
        for name, band in BANDS.items()
    )
    return events.select("seconds_ago", *series)


def rate_history(
    statistics: DataFrame,
    dslam: str | Column = DEFAULT_DSLAM,
    now_millis: int | None = None,
) -> DataFrame:
    """Return all rates for one access node, numbered chronologically."""
    rates = statistics.filter(col("dslam") == dslam).select(
        "time_millis", "dslam", "cdr_rate"
    )
    points = with_global_row_number(rates, ["time_millis", "cdr_rate"], "point_no")
    return with_age(points, statistics, now_millis).select(
        "point_no", "dslam", "seconds_ago", "cdr_rate"
    )


def get_rate_history_by_id(
    statistics: DataFrame, dslam_id: int, now_millis: int | None = None
) -> DataFrame:
    """Return the rate history for an access node id from ``build_dslam_index``, or no rows for an unknown id."""
    selected_dslam = (
        build_dslam_index(statistics)
        .filter(col("dslam_id") == dslam_id)
        .select("dslam")
    )
    return rate_history(statistics, selected_dslam.scalar(), now_millis)


def compute_data_freshness(statistics: DataFrame, now_millis: int) -> DataFrame:
    """Compute the age of the latest row per element and overall. The overall row has null element keys."""
    elements = statistics.groupBy(*ELEMENT_KEYS).agg(
        F.max("time_millis").alias("newest_millis")
    )
    overall = elements.agg(F.max("newest_millis").alias("newest_millis"))
    return elements.unionByName(overall, allowMissingColumns=True).withColumn(
        "seconds_ago", seconds_ago(lit(now_millis), col("newest_millis"))
    )


def build_node_overview(
    statistics: DataFrame, snapshot: DataFrame, now_millis: int | None = None
) -> DataFrame:
    """Summarize each access node: id, number of ``points``, data age, event counts for the four bands, and sessions.

    The statistics are scanned once; the ids and the latest timestamp are derived from the aggregates.
    """
    band = rate_change_band(four_bands=True)
    node_window = Window.partitionBy("dslam")
    elements = statistics.groupBy(*ELEMENT_KEYS).agg(
        count("*").alias("points"),
        F.max("time_millis").alias("time_millis"),
        *(count_if(band == value).alias(name) for name, value in BANDS.items()),
    )
    aggregates = {name: F.sum(name).over(node_window) for name in ("points", *BANDS)}
    aggregates["time_millis"] = F.max("time_millis").over(node_window)
    nodes = build_dslam_index(elements.withColumns(aggregates), *aggregates)
    return (
        with_age(nodes.filter(all_not_null("dslam")), nodes, now_millis)
        .join(sum_sessions(snapshot, "dslam"), "dslam", "left")
        .select(
            "dslam",
            "dslam_id",
            "points",
            "seconds_ago",
            *BANDS,
            zeroifnull("sessions").alias("sessions"),
        )
    )


def get_rate_changes_by_element(statistics: DataFrame) -> DataFrame:
    """Return all rate changes with a global row number ordered by element and time."""
    changes = statistics.select(*ELEMENT_INTERVAL_KEYS, "cdr_rate_change")
    return with_global_row_number(
        changes, [*ELEMENT_KEYS, "time_millis", "cdr_rate_change"], "row_no"
    )
