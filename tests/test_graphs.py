"""Tests for subscriber and alert grouping against a brute-force pairwise reference."""

from __future__ import annotations

import itertools
import random
import string
from collections import Counter, defaultdict

import pytest

from linepulse.operators.components import connected_components
from linepulse.plans.faults import incident_clusters
from linepulse.plans.shared_sql import IS_ALERT
from linepulse.plans.subscribers import account_groups
from tests.compare import assert_rows, sql_rows
from tests.rows import make_dataframe


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("scattered", [False, True])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, request, scattered
):
    if scattered:
        request.getfixturevalue("uncoalesced")
    rng = random.Random(4)
    edges = [
        *itertools.pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1400)),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(170)]
    actual = defaultdict(set)
    for node, component in connected_components(
        make_dataframe(spark, "a bigint, b bigint", [*edges, *edges, (5, 5)])
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == find_connected_components(
        itertools.chain(*edges), edges
    )
    assert all(component in members for component, members in actual.items())


def test_node_ids_differing_only_after_null_byte_are_distinct(spark):
    edges_df = make_dataframe(
        spark,
        "a string, b string",
        [("x\0a", "left"), ("x\0b", "right"), ("", "right")],
    )
    assert_rows(
        connected_components(edges_df).groupBy("component").count().select("count"),
        [(2,), (3,)],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_account_groups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    accounts = sql_rows(
        "SELECT DISTINCT phone, coalesce(login, '') FROM cdr_records WHERE phone <> ''",
        data_dir,
    )
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    phones_by_login = defaultdict(set)
    for phone, login in accounts:
        phones_by_login[
            login.strip("".join(map(chr, range(33)))).translate(lowercase_table)
        ].add(phone)
    edges = (
        pair
        for login, phones in phones_by_login.items()
        if login
        for pair in itertools.combinations(phones, 2)
    )
    groups = find_connected_components((phone for phone, _ in accounts), edges)
    assert_rows(
        account_groups(spark, data_dir),
        [(phone, min(group), len(group)) for group in groups for phone in group],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_incident_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    distinct_sql = "SELECT DISTINCT time_millis, bras, dslam FROM stats_history"
    alerts = sql_rows(f"{distinct_sql} WHERE {IS_ALERT}", data_dir)

    def get_vlan_key(row):
        return row[0], row[2].rpartition("/")[2]

    reporting_counts = Counter(map(get_vlan_key, sql_rows(distinct_sql, data_dir)))
    alert_counts = Counter(map(get_vlan_key, alerts))

    def are_linked(a, b):
        is_vlan_wide = (
            get_vlan_key(a) == get_vlan_key(b)
            and alert_counts[get_vlan_key(a)] * 2 > reporting_counts[get_vlan_key(a)]
        )
        return is_vlan_wide or (a[1] == b[1] and abs(a[0] - b[0]) <= 120_000)

    incidents = find_connected_components(
        alerts,
        (pair for pair in itertools.combinations(alerts, 2) if are_linked(*pair)),
    )
    expected = [
        (
            *min(incident),
            max(incident)[0],
            len(incident),
            len({alert[1:] for alert in incident}),
            len({alert[1] for alert in incident}),
        )
        for incident in incidents
    ]
    assert any(row[-1] > 1 for row in expected)
    assert_rows(incident_clusters(spark, data_dir), expected)
